"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is an independent DuckDB statement of what the query
returns for the default run date (2020-02-01), written in the plain join form over
the source tables registered as views under their names. The tests compare each
query with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    path = resources.files("shelfmart.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("shelfmart.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
