"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``<query>.sql`` file in this folder computes one query's rows from the
input tables registered as views under their own names.  Tests run the query
in Spark and the SQL in DuckDB over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside the plan modules."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
