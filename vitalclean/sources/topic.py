"""The readings topic, as a Kafka source or as a table shaped like one.

A topic table has the columns a Kafka source returns, under these names:
``msg_offset``, ``msg_partition``, ``topic``, ``msg_key``, ``value``,
``published_at`` and ``ts_type``.  ``from_kafka`` renames a live Kafka
DataFrame to that shape, so every operator works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.workspace import path_exists

# Kafka source column -> topic table column.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "key": "msg_key",
    "value": "value",
    "timestamp": "published_at",
    "timestampType": "ts_type",
}

TOPIC_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_key binary, value binary, "
    "published_at timestamp, ts_type int"
)


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the columns of a Kafka source DataFrame to the topic-table names."""
    return df.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to one topic; extra options (offsets, ``minPartitions``) pass through.

    ``minPartitions`` splits the offset ranges of a topic with few
    partitions across more tasks, so parsing is not bound to one core per
    topic partition.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka(reader.load())


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A topic saved as a table (Parquet)."""
    return spark.read.parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic-table Parquet files read as a stream.

    New files become new micro-batches; the checkpoint of the query records
    which files were read, so a restarted query continues where it stopped.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def topic_payloads(messages: DataFrame) -> DataFrame:
    """Every message with its body decoded as UTF-8 text; nothing parsed or dropped."""
    return messages.select(
        "msg_offset",
        "msg_partition",
        "published_at",
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def write_kafka(df: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish the ``value`` column (``key`` and ``partition`` too, if present) as messages of one topic."""
    cols = [c for c in ("key", "value", "partition") if c in df.columns]
    writer = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def ordered_messages(df: DataFrame, order: str = "time", partitions: int = 1) -> DataFrame:
    """Keyless UTF-8 messages with the topic ``partition`` they go to, each partition's in ``order``.

    A topic partition is an ordered log, so one task writes it; topics with
    more ``partitions`` are written by as many tasks.
    """
    return (
        df.select(
            F.lit(None).cast("binary").alias("key"),
            F.encode(F.col("value"), "UTF-8").alias("value"),
            F.pmod(F.xxhash64(order), F.lit(partitions)).cast("int").alias("partition"),
            order,
        )
        .repartition(partitions, "partition")
        .sortWithinPartitions(order)
    )


class KafkaTopic:
    """A Kafka topic to publish hourly messages to, in time order within each of its ``partitions``."""

    def __init__(self, servers: str, topic: str, partitions: int = 1, **options: str):
        self.servers, self.topic, self.partitions, self.options = servers, topic, partitions, options

    def publish(self, df: DataFrame, order: str = "time") -> None:
        msgs = ordered_messages(df, order, self.partitions)
        write_kafka(msgs.select("key", "value", "partition"), self.servers, self.topic, **self.options)


class TopicTable:
    """A topic kept as a table on shared storage, with the Kafka column layout.

    Offsets follow ``order`` and continue after the stored ones, so reading
    the table back by offset replays the messages in the order published.
    """

    def __init__(self, path: str, topic: str = "vitals-hourly", partition: int = 0):
        self.path, self.topic, self.partition = path, topic, partition

    def publish(self, df: DataFrame, order: str = "time") -> None:
        """Add messages; only the counts per value of ``order`` are numbered in one task, not the messages."""
        spark, start = df.sparkSession, 0
        if path_exists(spark, self.path):
            last = self.read(spark).where(F.col("msg_partition") == self.partition).agg(F.max("msg_offset")).first()[0]
            start = 0 if last is None else last + 1
        earlier = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        firsts = df.groupBy(F.col(order).alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
        firsts = firsts.select("_at", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
        place = F.row_number().over(Window.partitionBy(order).orderBy("value")) - 1
        placed = df.select(order, "value", place.alias("_place")).join(firsts, F.col(order).eqNullSafe(F.col("_at")))
        rows = placed.select(
            (F.lit(start) + F.col("_first") + F.col("_place")).cast("bigint").alias("msg_offset"),
            F.lit(self.partition).cast("int").alias("msg_partition"),
            F.lit(self.topic).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.encode(F.col("value"), "UTF-8").alias("value"),
            F.current_timestamp().alias("published_at"),
            F.lit(0).alias("ts_type"),
        )
        rows.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.path)
