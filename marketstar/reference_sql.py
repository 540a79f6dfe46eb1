"""Reference SQL for the queries whose result SQL can state, one file per query.

The files sit next to the code they describe (``operators/sql``,
``plans/sql``, ``streaming/sql``) and are written for DuckDB over the nine
raw tables registered as views under their own names. Tests run both sides
and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("operators/sql", "plans/sql", "streaming/sql")


def reference_sql() -> dict[str, str]:
    """Query name → SQL text."""
    root = Path(__file__).parent
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((root / folder).glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out
