"""SQL statements of what some jobs compute, written for DuckDB.

Each ``<job>.sql`` file beside the plan modules states, in plain SQL over
the staging tables (registered as views under their names), the rows that
job must return; ``{name}`` in a statement stands for that of another job.  The test suite runs both and compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def job_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda found: f"({job_sql(found[1])})", text)


def all_sql() -> dict[str, str]:
    return {p.stem: job_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))}
