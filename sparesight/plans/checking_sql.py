"""SQL statements that state what a job returns, for checking jobs with DuckDB.

Each ``sql/<job>.sql`` file is written independently of the Spark plan, over
the ERP tables registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def checked_jobs() -> list[str]:
    """Jobs that have a checking statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def checking_sql(name: str) -> str:
    """The checking statement of job ``name``.

    ``{{other}}`` inside a statement stands for the statement of job
    ``other`` as a subquery, so reports built on a job reuse its statement.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", "(\n" + checking_sql(other) + "\n)")
    return text
