"""SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the job's result directly from the input
tables, registered as views under their table names. Tests run both and
compare; the SQL shares no code with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    folder = resources.files("creatorlake.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
