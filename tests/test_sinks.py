"""Sink configuration and the replay safety of the file stand-ins."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vitalclean.sources import sinks
from vitalclean.sources.topic import KAFKA_COLUMNS, TopicTable, from_kafka, ordered_messages


def test_mongo_and_cassandra_options_come_from_the_caller():
    # Connection values below are made up for the test.
    opts = sinks.mongo_options("healthcare", "streaming", uri="mongodb://example.invalid/db")
    assert opts == {"database": "healthcare", "collection": "streaming", "connection.uri": "mongodb://example.invalid/db"}
    assert "connection.uri" not in sinks.mongo_options("healthcare", "streaming")
    c = sinks.cassandra_options("ks", "readings", bundle="/secure/bundle.zip", username="u", password="p")
    assert c["keyspace"] == "ks" and c["table"] == "readings"
    assert c["spark.cassandra.connection.config.cloud.path"] == "/secure/bundle.zip"
    assert c["spark.cassandra.auth.username"] == "u" and c["spark.cassandra.auth.password"] == "p"


def test_collection_batch_ids_make_replays_idempotent(spark):
    store = sinks.ParquetCollection(tempfile.mkdtemp(prefix="vitalclean-collection-"))
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    store.append(df, batch_id=0)
    store.append(df, batch_id=0)
    store.append(df.limit(2), batch_id=1)
    assert store.read(spark, "id bigint, v bigint").count() == 7
    store.append(df)
    assert store.read(spark, "id bigint, v bigint").count() == 12


def test_replace_by_key_keeps_null_keys_and_other_rows(spark):
    stored = spark.createDataFrame([("a", 1, "old"), ("a", 2, "old"), ("b", None, "old"), ("a", 1, "dup")], "id string, t int, s string")
    updates = spark.createDataFrame([("a", 1, "new"), ("c", 3, "new")], "id string, t int, s string")
    got = sorted(map(tuple, sinks.replace_by_key(stored, updates, ["id", "t"]).collect()), key=repr)
    assert got == sorted([("a", 2, "old"), ("b", None, "old"), ("a", 1, "new"), ("c", 3, "new")], key=repr)


def test_kafka_columns_and_ordered_topic_table(spark):
    kafka_like = spark.createDataFrame(
        [(bytearray(b"k"), bytearray(b"[]"), "t", 0, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    assert from_kafka(kafka_like).columns == list(KAFKA_COLUMNS.values())
    msgs = spark.createDataFrame([("2024-01-01 02:00:00", "[2]"), ("2024-01-01 01:00:00", "[1]")], "time string, value string")
    msgs = msgs.withColumn("time", F.col("time").cast("timestamp_ntz"))
    ordered = ordered_messages(msgs)
    assert ordered.rdd.getNumPartitions() == 1
    assert [bytes(r["value"]) for r in ordered.collect()] == [b"[1]", b"[2]"]
    topic = TopicTable(tempfile.mkdtemp(prefix="vitalclean-topic-") + "/t")
    topic.publish(msgs)
    back = topic.read(spark).orderBy("msg_offset").collect()
    assert [(r["msg_offset"], bytes(r["value"])) for r in back] == [(0, b"[1]"), (1, b"[2]")]
    assert all(r["msg_key"] is None for r in back)


def test_scratch_scope_removes_only_what_it_staged(spark):
    import os

    from vitalclean.workspace import materialize, scratch_scope

    kept = materialize(spark.range(3), "kept")
    with scratch_scope(spark) as created:
        inner = materialize(spark.range(4), "inner")
        assert inner.count() == 4
    assert len(created) == 1
    assert not os.path.exists(created[0].replace("file:", ""))
    assert kept.count() == 3
