"""Reference SQL of the jobs, for DuckDB over the same tables registered as views.

Each ``<query>.sql`` file beside this module states in plain SQL what the job
of the same name returns; the tests run both and compare. Jobs whose result
is not fixed (trained forests, streams, file exports) have no SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
