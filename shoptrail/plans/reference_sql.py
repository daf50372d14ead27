"""DuckDB SQL stating what the reports return, used to test the Spark jobs.

Each ``sql/<name>.sql`` file computes one report over the raw tables
(``event_lines``, ``landed_files``, ``product_catalog``, ``job_runs``,
``run_files``) registered as views. Reports read two shared relations,
``clean_events`` and ``raw_event_parse``, which :func:`reference_sql` supplies
as common table expressions.
"""

from __future__ import annotations

from importlib import resources

CLEAN_COLUMNS_SQL = (
    "event_ts, event_date, user_id, session_id, event_type, product_id, quantity, price, "
    'category, search_query, revenue, "year", "month", "day", "hour"'
)


def _read(name: str) -> str:
    return resources.files("shoptrail.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("shoptrail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """A self-contained DuckDB query for report ``name``."""
    return self_contained(f"SELECT {CLEAN_COLUMNS_SQL} FROM clean_events" if name == "clean_events" else _read(name))


def self_contained(body: str) -> str:
    """A query over the raw tables that may also read the two shared relations."""
    clean = _read("clean_events")
    raw = _read("raw_event_parse")
    return (
        f"WITH clean_events AS ({clean}),\nraw_event_parse AS ({raw})\n"
        f"SELECT * FROM (\n{body}\n) AS report"
    )
