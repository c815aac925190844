"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file beside this module is a plain-SQL statement of one
query's result over views named after the input tables. Tests run it in an
in-process DuckDB over the same Parquet files and compare it with the
Spark job. Statements over the cleaned bookings read a view ``visits``
(``clean_visits.sql``), BI views read ``bi`` (``bi_export.sql``) and master
reports read ``master`` (``build_master.sql``); :func:`statement` inlines
those as common table expressions so each result is one self-contained
statement over the raw tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

_DERIVED = {
    "visits": "clean_visits",
    "bi": "bi_export",
    "master": "build_master",
}


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The self-contained statement for ``name``, with derived views inlined."""
    body = _strip_comments(text(name)).strip().rstrip(";")
    used = set(re.findall(r"\b(?:from|join)\s+(visits|bi|master)\b", body, flags=re.IGNORECASE))
    used = {u.lower() for u in used}
    views = [v for v in ("visits", "bi", "master") if v in used and _DERIVED[v] != name]
    if "bi" in views and "visits" not in views:
        views.insert(0, "visits")
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_strip_comments(text(_DERIVED[v])).strip()}\n)" for v in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
