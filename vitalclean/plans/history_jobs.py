"""Jobs over the history export: typing, pruning, trimming, packing and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.operators import history as h
from vitalclean.operators.clean import clean_readings
from vitalclean.operators.ingest import ingest_readings
from vitalclean.plans.tables import history
from vitalclean.spec import HEALTH
from vitalclean.workspace import fresh_path, materialize

# Readings in a message where nothing depends on the size of messages.
REPLAY_READINGS = 1000
TRIM_COLUMNS = ["row_index", *HEALTH.fields, "time"]


def load_history_typed(spark: SparkSession, tables: str) -> DataFrame:
    """The export with missing spellings as null and numeric text as numbers."""
    return h.typed_history(history(spark, tables))


def history_column_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Per column: present values, rows, and whether the 30% fill rule keeps it."""
    return h.column_fill(history(spark, tables))


def _typed(spark: SparkSession, tables: str) -> DataFrame:
    """The export typed once and staged; later steps read typed columns only."""
    return materialize(h.replay_input(history(spark, tables)), "history")


def _hour_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with a valid hour, after the fill check, before any trim."""
    return h.replay_rows(_typed(spark, tables), trim_col=None)


def trim_history_leading_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Rows ready for replay: pruned, 11 fields, hour time, leading hours cut."""
    return h.replay_rows(_typed(spark, tables)).select(*TRIM_COLUMNS)


def trim_history_positional(spark: SparkSession, tables: str) -> DataFrame:
    """The cut by row position of the first calories value, as a positional replay does."""
    return h.trim_positional(_hour_rows(spark, tables)).select(*TRIM_COLUMNS)


def first_calories_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The first hour with calories data, and how many hours and rows come before it."""
    rows = _hour_rows(spark, tables)
    first = rows.where(F.col("calories").isNotNull()).agg(F.min("time").alias("first_time"))
    cutoff = h.first_valid(rows, "calories")
    earlier = rows.where(F.col("time") < cutoff).agg(
        F.count_distinct("time").alias("hours_before"), F.count(F.lit(1)).alias("rows_before")
    )
    return first.where(F.col("first_time").isNotNull()).withColumns(
        {
            "hours_before": earlier.select("hours_before").scalar(),
            "rows_before": earlier.select("rows_before").scalar(),
        }
    ).select("first_time", F.col("hours_before").cast("bigint"), F.col("rows_before").cast("bigint"))


def distinct_history_hours(spark: SparkSession, tables: str) -> DataFrame:
    """The hours the replay sends, numbered in order, with their sizes."""
    return h.distinct_hours(trim_history_leading_hours(spark, tables))


def prepare_history_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One JSON array message per hour of the trimmed history."""
    return h.pack_messages(trim_history_leading_hours(spark, tables))


def pack_messages_split(spark: SparkSession, tables: str, max_readings: int = 10) -> DataFrame:
    """The trimmed history as hourly messages of at most ``max_readings`` readings each."""
    packed = h.pack_messages(trim_history_leading_hours(spark, tables), max_readings=max_readings)
    return packed.select("time", "part", "parts", "readings", "value")


def replay_history_to_topic(spark: SparkSession, tables: str, topic=None) -> DataFrame:
    """Publish the hourly messages, one keyless message per hour in time order.

    ``topic`` is any object with ``publish(df)`` taking ``(time, value)``
    rows already in time order, such as ``KafkaTopic``; by default a topic
    table on shared storage stands in.  The returned rows are the messages
    written.
    """
    from vitalclean.sources.topic import TopicTable

    packed = materialize(prepare_history_messages(spark, tables), "replay")
    topic = topic or TopicTable(fresh_path(spark, "topic"))
    topic.publish(packed)
    return packed


def clean_history_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed history rows that pass validation, cleaned with per-day statistics."""
    rows = h.valid_history_rows(trim_history_leading_hours(spark, tables))
    return clean_readings(rows, HEALTH, ["date"]).select(*TRIM_COLUMNS)


def history_end_to_end_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the history into hourly messages, ingest them as the stream does, clean per hour."""
    packed = h.pack_messages(trim_history_leading_hours(spark, tables), max_readings=REPLAY_READINGS)
    topic_like = packed.select(F.col("time").alias("msg_time"), F.col("value").cast("binary").alias("value"))
    rows = materialize(ingest_readings(topic_like, HEALTH, keep=("msg_time",)), "end_to_end")
    cleaned = clean_readings(rows, HEALTH, ["time"])
    return cleaned.select(*HEALTH.fields, "time")


def _missing_list() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in h.HISTORY_MISSING)


def _typed_sql_column(c: str) -> str:
    text = f"CASE WHEN {c} IN ({_missing_list()}) THEN NULL ELSE {c} END"
    if c in h.HISTORY_NUMERIC:
        num = f"TRY_CAST({text} AS DOUBLE)"
        return f"CASE WHEN isfinite({num}) THEN {num} END AS {c}"
    if c in h.HISTORY_DATES:
        return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END AS {c}"
    if c == "row_index":
        return c
    return f"{text} AS {c}"


# DuckDB statements over the ``fitness_history`` table that state what the
# typing and fill-rule jobs return; the tests run both and compare.
HISTORY_TYPED_SQL = "SELECT " + ", ".join(_typed_sql_column(c) for c in h.HISTORY_COLUMNS) + " FROM fitness_history"

HISTORY_COLUMN_FILL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL"
    + ("" if c == "row_index" else f" AND CAST({c} AS VARCHAR) NOT IN ({_missing_list()})")
    + f") AS present, count(*) AS total, "
    + ("true" if c == "row_index" else f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_missing_list()})) >= 0.3 * count(*)")
    + " AS kept FROM fitness_history"
    for c in h.HISTORY_COLUMNS
)

_HOUR_ROWS_SQL = f"""
WITH typed AS ({HISTORY_TYPED_SQL}),
hours AS (
  SELECT row_index, id, temperature, date, CAST(trunc(hour) AS INTEGER) AS hour, calories, distance, bpm, steps,
         age, gender, bmi
  FROM typed WHERE date IS NOT NULL AND hour IS NOT NULL AND trunc(hour) BETWEEN 0 AND 23
)
SELECT *, CAST(date AS TIMESTAMP) + to_hours(hour) AS time FROM hours
"""

TRIMMED_HISTORY_SQL = f"""
WITH rows AS ({_HOUR_ROWS_SQL})
SELECT * FROM rows WHERE time >= (SELECT min(time) FROM rows WHERE calories IS NOT NULL)
"""

DISTINCT_HISTORY_HOURS_SQL = f"""
SELECT time, row_number() OVER (ORDER BY time) AS hour_number, readings
FROM (SELECT time, count(*) AS readings FROM ({TRIMMED_HISTORY_SQL}) GROUP BY time)
"""

FIRST_CALORIES_HOUR_SQL = f"""
WITH rows AS ({_HOUR_ROWS_SQL}), first AS (SELECT min(time) AS first_time FROM rows WHERE calories IS NOT NULL)
SELECT first_time,
       (SELECT count(DISTINCT time) FROM rows, first f WHERE time < f.first_time) AS hours_before,
       (SELECT count(*) FROM rows, first f WHERE time < f.first_time) AS rows_before
FROM first WHERE first_time IS NOT NULL
"""
