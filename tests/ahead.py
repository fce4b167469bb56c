"""Run test jobs concurrently, since running them sequentially leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

CONCURRENT_JOBS = 5


def prefetch_test_results(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for each selected test that uses the calling fixture.

    Each job receives the test's ``name`` parameter. Yields a dict of futures keyed by that name.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)
