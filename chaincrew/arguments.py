"""Validation helpers for report arguments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import TypeVar

T = TypeVar("T")


def lookup_choice(label: str, name: str, choices: Mapping[str, T]) -> T:
    """Return ``choices[name]``, or raise a ValueError that lists the valid names."""
    if name not in choices:
        raise ValueError(f"Unknown {label} {name!r}; choose from: {', '.join(choices)}")
    return choices[name]


def require_non_empty_distinct(label: str, values: Iterable[T]) -> list[T]:
    """Deduplicate ``values``, preserving order. Raise a ValueError if there are none."""
    distinct = list(dict.fromkeys(values))
    if not distinct:
        raise ValueError(f"The list of {label} is empty; give at least one")
    return distinct
