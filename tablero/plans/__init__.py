"""The report's metrics.

Each metric is a function of input DataFrames and a :class:`Period`; each has
a companion ``*_job(spark, root, month=...)`` that reads the tables under
``root`` and returns the lazy result.  Where SQL can state exactly what a
metric returns, ``sql/<metric>.sql`` holds that statement for DuckDB over the
same tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

# Report month used when a job is called without one.
DEFAULT_MONTH = "2026-03"

_SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(name: str, month: str = DEFAULT_MONTH) -> str:
    """The SQL statement describing metric ``name`` for ``month`` (YYYY-MM),
    over views named like the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text().replace("{month}", month)


def sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
