"""DuckDB statements that state what some jobs return, keyed by job name.

Each statement reads the project's tables registered as views under their
own names.  They live beside their jobs; this module only gathers them.
"""

from __future__ import annotations

from vitalclean.plans import history_jobs, store_jobs

ORACLE_SQL: dict[str, str] = {
    "stored_marker_documents": store_jobs.MARKER_DOCUMENTS_SQL,
    "repeated_stored_keys": store_jobs.REPEATED_STORED_KEYS_SQL,
    "hourly_vitals_from_store": store_jobs.HOURLY_VITALS_SQL,
    "daily_wearer_activity_from_store": store_jobs.DAILY_WEARER_ACTIVITY_SQL,
    "daily_vitals_by_facet": store_jobs.DAILY_VITALS_BY_FACET_SQL,
    "load_history_typed": history_jobs.HISTORY_TYPED_SQL,
    "history_column_fill": history_jobs.HISTORY_COLUMN_FILL_SQL,
    "trim_history_leading_hours": history_jobs.TRIMMED_HISTORY_SQL,
    "distinct_history_hours": history_jobs.DISTINCT_HISTORY_HOURS_SQL,
    "first_calories_hour": history_jobs.FIRST_CALORIES_HOUR_SQL,
}
