"""Reference SQL queries for independently verifying job results.

A job's query, if it has one, is stored next to its module as ``<job>.sql``. Queries use the DuckDB dialect, refer
to source tables by their original names, and may use the relations defined in ``plans/site_relations.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS = Path(__file__).parent / "plans" / "site_relations.sql"


def with_shared_relations(query: str) -> str:
    """Prepend the shared relation definitions to make a query self-contained."""
    return f"{SHARED_RELATIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def expected_sql(job: Callable) -> str | None:
    """Return the job's reference query for default settings, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )
