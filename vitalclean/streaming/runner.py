"""Micro-batch jobs over a topic stream, with restartable, idempotent writes.

Every job is ``writeStream.foreachBatch`` with a checkpoint location: Spark
records the source offsets (or files) of each batch, so a stopped or failed
query restarts where it left off.  A batch that is replayed after a failure
gets the same batch id, and every sink here keys its output by that id (or
by the hours it rewrites), so a replay replaces its earlier attempt instead
of adding rows twice.

* ``stream_raw_to_store``: typed, validated readings, appended per batch.
* ``stream_clean_per_batch``: each micro-batch cleaned with its own
  statistics, the way a plain per-batch job cleans.
* ``stream_clean_by_hour``: statistics per event hour over all readings that
  have arrived for that hour.  Each batch stores its raw readings by hour,
  recomputes the cleaned rows of only the hours it touched and overwrites
  those hours in the clean store, so late or redelivered readings are
  folded into their hour and the store converges to the batch result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitalclean.operators.clean import clean_readings
from vitalclean.operators.ingest import ingest_readings
from vitalclean.spec import HEALTH, ReadingSpec
from vitalclean.workspace import materialize, scratch_scope

HOUR_KEY = "hour_key"


def run_stream(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
):
    """Start ``process(batch_df, batch_id)`` on every micro-batch of ``source``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` for a bounded run or
    ``{"processingTime": "5 seconds"}``); by default the next batch starts
    when the previous one ends.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def resume_stream(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
):
    """``run_stream`` that must resume: the checkpoint location is required.

    Started again with the same ``checkpoint``, the query continues after
    the last committed batch and re-runs an uncommitted one with its old
    batch id.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is needed to resume a stream")
    return run_stream(source, process, checkpoint, trigger, name)


def stream_number(checkpoint: str) -> int:
    """A 31-bit number that stays the same for a checkpoint location.

    Batch ids start from 0 under every checkpoint, so a store that several
    streams write to tells their batches apart by this number.
    """
    return int.from_bytes(hashlib.sha256(checkpoint.rstrip("/").encode()).digest()[:4], "big") >> 1


def batch_key(checkpoint: str, batch_id: int) -> str:
    return f"{stream_number(checkpoint)}-{batch_id}"


def _keep(source: DataFrame, wanted: Sequence[str]) -> tuple[str, ...]:
    return tuple(c for c in wanted if c in source.columns)


def batch_readings(batch: DataFrame, spec: ReadingSpec = HEALTH, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Typed, validated readings of a micro-batch, whose messages are first dealt evenly over all cores.

    A micro-batch has as many partitions as its topic partitions or files,
    often few and of unequal size, and parsing is the costly step.
    """
    tasks = max(2 * batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions())
    return ingest_readings(batch.repartition(tasks), spec, _keep(batch, keep))


def stream_raw_to_store(
    source: DataFrame,
    store,
    checkpoint: str,
    spec: ReadingSpec = HEALTH,
    trigger: dict | None = None,
    keep: Sequence[str] = ("msg_offset",),
):
    """Append typed, validated readings of each micro-batch to ``store``.

    ``store.append(df, batch_id)`` must replace an earlier attempt of the
    same batch (``ParquetCollection`` does; a key-based upsert does for
    databases).  ``keep`` names the message columns carried into each row;
    offsets are unique per topic partition, so a topic with several
    partitions should keep ``msg_partition`` too.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        store.append(batch_readings(batch, spec, keep), batch_key(checkpoint, batch_id))

    return run_stream(source, process, checkpoint, trigger, "raw_to_store")


def stream_clean_per_batch(
    source: DataFrame,
    store,
    checkpoint: str,
    spec: ReadingSpec = HEALTH,
    by: Sequence[str] = (),
    trigger: dict | None = None,
    keep: Sequence[str] = ("msg_offset",),
):
    """Clean each micro-batch with statistics of that batch alone, then append it.

    With ``by=()`` the statistics cover exactly one batch, so results depend on
    how readings fall into batches.  The batch is written to the work folder
    once, so the statistics rounds do not re-read the source.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            rows = materialize(batch_readings(batch, spec, keep), f"batch-{batch_id}")
            store.append(clean_readings(rows, spec, by), batch_key(checkpoint, batch_id))

    return run_stream(source, process, checkpoint, trigger, "clean_per_batch")


def hour_key(time_col: str = "time"):
    """Partition label of an event hour; rows without one share ``none``."""
    return F.coalesce(F.date_format(F.col(time_col), "'h'yyyyMMddHH"), F.lit("none"))


class HourPartitionedStore:
    """Readings on shared storage partitioned by event hour.

    ``write_hours`` overwrites exactly the hour partitions present in the
    given rows (dynamic partition overwrite), which makes rewriting a
    recomputed hour atomic per partition and idempotent.  Rows are brought
    together by hour first, large hours split, so an hour is few files.
    It returns the labels of the hours written.
    """

    def __init__(self, path: str, schema: str, extra_partition: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.extra_partition = extra_partition

    def _read_schema(self) -> str:
        parts = f", {HOUR_KEY} string"
        if self.extra_partition:
            parts += f", {self.extra_partition} bigint"
        return self.schema + parts

    def write_hours(self, df: DataFrame, extra_value: int | None = None) -> list[str]:
        out = df.withColumn(HOUR_KEY, hour_key())
        cols = [HOUR_KEY]
        if self.extra_partition:
            out = out.withColumn(self.extra_partition, F.lit(int(extra_value)).cast("bigint"))
            cols.append(self.extra_partition)
        # Above the shuffle: below it, an input without rows would leave nothing to observe.
        noted = Observation()
        (
            out.hint("rebalance", HOUR_KEY)
            .observe(noted, F.collect_set(HOUR_KEY).alias("hours"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(self.path)
        )
        return noted.get["hours"]

    def read(self, spark, hours: Sequence[str] | None = None) -> DataFrame:
        """All rows, or those of the listed hour partitions, which must exist.

        Only the folders of the requested hours are listed and read, however
        many hours the store holds.
        """
        paths = [self.path] if hours is None else [f"{self.path}/{HOUR_KEY}={h}" for h in hours]
        df = spark.read.schema(self._read_schema()).option("basePath", self.path).parquet(*paths)
        drop = [HOUR_KEY] + ([self.extra_partition] if self.extra_partition else [])
        return df.drop(*drop)


class HourVersions:
    """What each touched event hour held after each step of a stream.

    A step adds the new contents of its hours under its own name and changes
    nothing older, so late and redelivered data can be followed step by step.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def keep(self, hours: DataFrame, step: str) -> None:
        """Store ``hours``, all rows of the hours that ``step`` touched; a repeated step replaces itself."""
        hours.write.mode("overwrite").parquet(f"{self.path}/step={step}")

    def read(self, spark) -> DataFrame:
        """All versions, with the ``step`` that wrote each."""
        return spark.read.schema(f"{self.schema}, step string").parquet(self.path)

    def after(self, spark, step: str) -> DataFrame:
        """The store as it stood after ``step``: of each hour the latest version up to it."""
        kept = self.read(spark).where(F.col("step") <= step).withColumn(HOUR_KEY, hour_key())
        latest = kept.groupBy(HOUR_KEY).agg(F.max("step").alias("step"))
        return kept.join(latest, [HOUR_KEY, "step"], "left_semi").drop(HOUR_KEY, "step")


READING_DDL = (
    "msg_partition int, msg_offset bigint, pos int, id string, temperature double, date date, hour double, calories double, "
    "distance double, bpm double, steps int, age string, gender string, bmi string, time timestamp_ntz"
)
CLEAN_DDL = READING_DDL.replace("steps int", "steps double")


def stream_clean_by_hour(
    source: DataFrame,
    raw_path: str,
    clean_path: str,
    checkpoint: str,
    spec: ReadingSpec = HEALTH,
    trigger: dict | None = None,
    on_clean: Callable[[DataFrame, int], None] | None = None,
):
    """Clean readings with statistics of their event hour as messages arrive.

    Per batch: ingest its readings and store them by (hour, batch); read
    every stored reading of the hours written; clean them per hour; overwrite
    those hours in the clean store.  A batch costs what the hours it touches
    hold; readings without a time count as one hour.
    ``on_clean`` (for example an upsert into a document store keyed by topic
    partition, offset and position) receives the rewritten rows.
    """
    raw = HourPartitionedStore(raw_path, READING_DDL, extra_partition="batch")
    clean = HourPartitionedStore(clean_path, CLEAN_DDL)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = (stream_number(checkpoint) << 32) + batch_id
        touched = raw.write_hours(batch_readings(batch, spec, ("msg_partition", "msg_offset")), number)
        if not touched:
            return
        with scratch_scope(spark):  # the cleaner's statistics tables
            clean.write_hours(clean_readings(raw.read(spark, touched), spec, ["time"]))
        if on_clean is not None:
            on_clean(clean.read(spark, touched), batch_id)

    return run_stream(source, process, checkpoint, trigger, "clean_by_hour")
