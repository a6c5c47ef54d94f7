"""SQL statements that state what some jobs return, kept beside the jobs as ``<name>.sql``.

Each statement reads the tables of a data folder registered as views under their
table names. They are written for DuckDB and serve as independent checks of the
Spark jobs, which compute the same results with partitioned, shuffle-aware plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
