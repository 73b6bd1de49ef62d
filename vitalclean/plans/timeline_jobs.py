"""Jobs that join topic, store and history into one view of each wearer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalclean.operators.timeline import sessions, unite_hours
from vitalclean.plans.history_jobs import clean_history_by_day
from vitalclean.plans.tables import stored
from vitalclean.plans.topic_jobs import clean_topic_by_day
from vitalclean.spec import HEALTH
from vitalclean.workspace import fresh_path


def build_wearer_timeline(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """One row per wearer and hour, from the topic, else the store, else the history.

    The timeline is written as a table to ``path``, a new folder (in the work
    area by default), and read back from there.
    """
    path = path or fresh_path(spark, "timeline")
    sources = {
        "topic": clean_topic_by_day(spark, tables),
        "store": stored(spark, tables),
        "history": clean_history_by_day(spark, tables),
    }
    unite_hours(sources, HEALTH.mean_cols).write.mode("errorifexists").parquet(path)
    columns = ["id", "time", "source", "readings", "temperature", "calories", "distance", "bpm", "steps"]
    return spark.read.parquet(path).select(*columns)


def wear_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """When each wearer's device reported without a break, and how long it was silent before."""
    return sessions(build_wearer_timeline(spark, tables))
