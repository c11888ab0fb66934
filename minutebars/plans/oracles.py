"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file in ``sql/`` is named for the query it states and reads
the tables as views under their own names.  The coverage queries share
their inputs: ``sql/coverage/_common.sql`` holds the common table
expressions and each ``sql/coverage/<query>.sql`` the final SELECT.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    out = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
    common = (_SQL_DIR / "coverage" / "_common.sql").read_text(encoding="utf-8")
    for p in sorted((_SQL_DIR / "coverage").glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        out[p.stem] = "WITH " + common.strip() + "\n" + p.read_text(encoding="utf-8")
    return out
