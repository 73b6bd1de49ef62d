"""Loading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalclean.operators.ingest import ingest_readings
from vitalclean.sources.topic import read_topic_table
from vitalclean.spec import HEALTH
from vitalclean.workspace import materialize


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A topic saved in few large row groups scans as a handful of tasks, and
    JSON parsing is the costly step, so it is worth one small shuffle of the
    messages to parse them on every core.  Two partitions per core even out
    messages of very different sizes.  A large table already scans as many
    partitions and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(2 * cores) if df.rdd.getNumPartitions() < cores else df


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The readings topic as saved, spread over the cores for parsing."""
    return spread(read_topic_table(spark, table_path(tables, "reading_messages")))


def readings(spark: SparkSession, tables: str, keep=("msg_offset",)) -> DataFrame:
    """Typed, validated readings of every topic message (lazy)."""
    return ingest_readings(messages(spark, tables), HEALTH, keep)


def staged_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings parsed once and written to the work folder, for multi-pass jobs."""
    return materialize(readings(spark, tables), "readings")


def history(spark: SparkSession, tables: str) -> DataFrame:
    """The history export, every field as text, spread over the cores for typing."""
    return spread(spark.read.parquet(table_path(tables, "fitness_history")))


def stored(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "stored_readings"))
