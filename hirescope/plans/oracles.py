"""Reference SQL for the reports, as DuckDB queries over the tables as named views.

Each ``sql/<query>.sql`` file states what one report returns in plain SQL;
the tests run it next to the Spark job and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES = load()
