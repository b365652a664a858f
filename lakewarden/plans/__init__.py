"""Concrete jobs: refinement, quality, catalog, lineage, metrics, runs and the daily flow.

Some jobs come with a DuckDB statement beside their code (``<name>.sql``)
that states the same result in plain SQL; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of job ``name`` kept beside its code."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
