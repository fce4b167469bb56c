"""Reference SQL definitions of job results.

Most jobs have a DuckDB query in an adjacent ``sql`` directory that defines the expected output,
written for clarity rather than scale. The tests compare each job's result with its definition.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql_definition(job: Callable) -> bool:
    return _get_definition_path(job).is_file()


def load_definition_sql(job: Callable) -> str:
    """Load the job's SQL definition as one statement over views named after the input tables."""
    return with_shared_ctes(_get_definition_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prefix ``query`` with the CTEs shared by all definitions."""
    shared_ctes = (files("chaincrew") / "sql" / "common_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{query})"


def _get_definition_path(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{job.__name__}.sql"
