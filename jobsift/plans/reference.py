"""Reference SQL of the jobs, one ``<job>.sql`` file beside the plans.

Each file states, in DuckDB SQL over the input tables registered as views
under their names, what the job of the same name returns.  The tests run
both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
