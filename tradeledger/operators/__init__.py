"""The shop's jobs, each a function of DataFrames plus a ``*_job(spark, root)`` form.

Beside a job's module lies ``<job>.sql``: the same result stated in plain SQL
over the tables as views (DuckDB dialect), used by the tests as an
independent statement of what the job returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The plain-SQL statement of job ``name``'s result."""
    return (_HERE / f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
