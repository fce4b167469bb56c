"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Blocks until all actions finish and returns their results in input order. The Spark jobs inherit
    the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize(action: Callable[[], T]) -> Callable[[], T]:
    """Wrap ``action`` in a thread-safe cache. One thread runs it while other callers block."""
    cached_action, lock = cache(action), Lock()

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper
