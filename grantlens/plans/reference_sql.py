"""Reference SQL for the queries, written independently of the DataFrame
plans and run on DuckDB over the raw extracts (registered as views under
their extract names) to cross-check results.

``sql/clean_model.sql`` defines the clean model as common table
expressions; ``sql/<query>.sql`` states one query over it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
MODEL_FILE = "clean_model.sql"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != MODEL_FILE)


def with_model(body: str) -> str:
    """``body`` (one SQL statement, optionally starting with WITH) preceded
    by the clean-model common table expressions."""
    model = (SQL_DIR / MODEL_FILE).read_text().rstrip()
    body = body.strip()
    m = re.match(r"(?is)^WITH\s+", body)
    if m:
        return f"{model},\n{body[m.end():]}"
    return f"{model}\n{body}"


def reference_sql(name: str) -> str:
    """The complete SQL statement for query ``name``."""
    return with_model((SQL_DIR / f"{name}.sql").read_text())
