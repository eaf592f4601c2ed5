"""Reference SQL for the reports, as DuckDB-compatible text.

Each ``<name>.sql`` file beside the jobs states, over the raw drop tables
registered as views under their entity names, what the job of that name
returns.  Files may include a shared common table expression with a
``{{name}}`` placeholder, which is replaced by the text of ``name.sql``
wrapped as a subquery.  Tests compare each job with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        return "(" + load_sql(m.group(1)).rstrip().rstrip(";") + ")"

    return _PLACEHOLDER.sub(expand, text)


def oracle_queries() -> dict[str, str]:
    """Every job with reference SQL, by job name (fragments start with _)."""
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
