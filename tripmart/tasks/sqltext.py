"""Check SQL shipped beside the jobs: an independent statement of each job's result."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def check_sql() -> dict[str, str]:
    """Map each job name that has check SQL to that SQL text.

    The SQL reads the stored tables as views named after them and states the
    job's result independently of its Spark plan.
    """
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
