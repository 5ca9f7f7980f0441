"""SQL statements (DuckDB dialect) of what queries return, for the queries whose result SQL can state.

Each ``<query>.sql`` file reads the change logs and API listings as views named after their tables. They
are statements of what the Spark jobs compute, used to test them; the jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL statement of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries with a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
