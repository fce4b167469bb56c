"""Fault injection helpers for crashing a job mid-run and inspecting its partial output."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from pathlib import Path
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def crash_before_call(
    target: object, method_name: str, call_number: int
) -> AbstractContextManager:
    """Raise `Stopped` instead of running the ``call_number``-th method call (1-based)."""
    return _inject_crash(target, method_name, call_number, let_it_finish=False)


def crash_after_call(
    target: object, method_name: str, call_number: int
) -> AbstractContextManager:
    """Raise `Stopped` right after the ``call_number``-th method call completes."""
    return _inject_crash(target, method_name, call_number, let_it_finish=True)


def read_file_contents(directory: str) -> dict[str, bytes]:
    """Return the contents of all files under ``directory`` by relative path, skipping checksums."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {
        str(path.relative_to(directory)): path.read_bytes() for path in sorted(files)
    }


def _inject_crash(
    target: object, method_name: str, call_number: int, let_it_finish: bool
) -> AbstractContextManager:
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if let_it_finish:
            original(*args, **kwargs)
        raise Stopped

    return patch.object(target, method_name, wrapper)
