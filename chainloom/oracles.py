"""Reference SQL of the jobs whose result plain SQL can state.

Each job with such SQL has a ``NAME.sql`` file beside the module that
implements it, written for DuckDB over the input tables registered as views
under their own names. Tests compare each job's DataFrame with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_oracle_sql() -> dict[str, str]:
    """Job name to reference SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
