"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each file in ``adtide/plans/sql`` is named after the query whose result it states
and reads the input tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("adtide.plans").joinpath("sql")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return _FOLDER.joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {name: sql(name) for name in names()}
