"""Expected results stated in DuckDB SQL, one ``<query>.sql`` file per query beside the job code.

Each file states, over the tables registered as views under their own names,
what the job of the same name returns; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def expected_sql() -> dict[str, str]:
    """{query name: SQL text} for every query whose result is stated in SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
