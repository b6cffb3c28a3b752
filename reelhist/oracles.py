"""Reference SQL for queries whose result plain SQL can state.

Each statement lives in a ``.sql`` file beside the code of the query it
checks, named for what it computes, and runs on DuckDB over the input tables
registered as views under their own names.  Tests compare the Spark job's
rows with the statement's rows.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).parent


def all_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(ROOT.rglob("*.sql"))}
