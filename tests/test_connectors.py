"""What the Kafka, MongoDB and Cassandra connectors are handed, recorded without a server."""

from __future__ import annotations

import datetime as dt

import pytest

from vitalclean.operators.history import read_history
from vitalclean.plans import topic_jobs
from vitalclean.sources import sinks, topic

# Addresses and rows are made up for the tests.
SERVERS = "broker.example.invalid:9092"


@pytest.fixture
def written(spark, monkeypatch):
    """Format, mode, options, column types and rows of each batch saved."""
    calls = []
    writer = type(spark.range(1).write)

    def call(self) -> dict:
        return self.__dict__.setdefault("_call", {"options": {}})

    def note(self, **what):
        call(self).update(what)
        return self

    def options(self, **given):
        call(self)["options"].update(given)
        return self

    def save(self, *_):
        calls.append(call(self) | {"types": dict(self._df.dtypes), "rows": self._df.collect()})

    monkeypatch.setattr(writer, "format", lambda self, name: note(self, format=name))
    monkeypatch.setattr(writer, "mode", lambda self, name: note(self, mode=name))
    monkeypatch.setattr(writer, "option", lambda self, k, v: options(self, **{k: v}))
    monkeypatch.setattr(writer, "options", options)
    monkeypatch.setattr(writer, "save", save)
    return calls


def hours(spark):
    rows = [(dt.datetime(2024, 5, 1, h), f"[{h}]") for h in (3, 1, 2, 0)] + [(None, "[]")]
    return spark.createDataFrame(rows, "time timestamp_ntz, value string")


def test_database_writers_append_instants(spark, written):
    sinks.write_mongo(hours(spark), "healthcare", "streaming")
    sinks.write_cassandra(hours(spark), "ks", "readings", username="u", password="p")
    mongo, cassandra = written
    assert (mongo["format"], mongo["mode"]) == ("mongodb", "append")
    assert mongo["options"] == {"database": "healthcare", "collection": "streaming"}
    assert (cassandra["format"], cassandra["mode"]) == ("org.apache.spark.sql.cassandra", "append")
    assert (cassandra["options"]["keyspace"], cassandra["options"]["table"]) == ("ks", "readings")
    for call in written:
        assert call["types"]["time"] == "timestamp"
        stamps = {r.value: r.time and r.time.timestamp() for r in call["rows"]}
        assert stamps["[3]"] == dt.datetime(2024, 5, 1, 3, tzinfo=dt.timezone.utc).timestamp()
        assert stamps["[]"] is None


def test_stream_to_mongo_appends_instants_from_a_checkpoint(spark, monkeypatch):
    stream = spark.readStream.format("rate").load().selectExpr("cast(timestamp as timestamp_ntz) as time", "value")
    call = {}
    writer = type(stream.writeStream)
    monkeypatch.setattr(writer, "format", lambda self, name: call.update(format=name) or self)
    monkeypatch.setattr(writer, "options", lambda self, **given: call.update(given) or self)
    monkeypatch.setattr(writer, "option", lambda self, k, v: call.update({k: v}) or self)
    monkeypatch.setattr(writer, "outputMode", lambda self, mode: call.update(mode=mode) or self)
    monkeypatch.setattr(writer, "start", lambda self: dict(self._df.dtypes))
    assert sinks.stream_to_mongo(stream, "healthcare", "streaming", "/ckpt/raw") == {"time": "timestamp", "value": "bigint"}
    assert call == {
        "format": "mongodb", "database": "healthcare", "collection": "streaming", "checkpointLocation": "/ckpt/raw",
        "mode": "append",
    }


def test_streams_need_a_keyed_mongo_collection(spark, written):
    with pytest.raises(ValueError, match="keys"):
        sinks.MongoCollection("healthcare", "streaming").append(hours(spark), batch_id="1-0")
    sinks.MongoCollection("healthcare", "streaming", keys=("value",)).append(hours(spark), batch_id="1-0")
    assert [c["options"]["idFieldList"] for c in written] == ["value"]


def test_kafka_writer_keeps_time_order_within_partitions(spark, written):
    topic.KafkaTopic(SERVERS, "readings", partitions=2).publish(hours(spark))
    call = written[0]
    assert (call["format"], call["options"]) == ("kafka", {"kafka.bootstrap.servers": SERVERS, "topic": "readings"})
    assert all(r.key is None for r in call["rows"]) and len(call["rows"]) == 5
    for part in (0, 1):
        values = [bytes(r.value) for r in call["rows"] if r.partition == part]
        assert values == sorted(values, key=lambda v: (v != b"[]", v))


def test_kafka_reader_subscribes_and_renames(spark, monkeypatch):
    options = {}
    reader = type(spark.read)
    columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    monkeypatch.setattr(reader, "format", lambda self, name: options.update(format=name) or self)
    monkeypatch.setattr(reader, "option", lambda self, k, v: options.update({k: v}) or self)
    monkeypatch.setattr(reader, "load", lambda self: spark.createDataFrame([], columns))
    found = topic.read_kafka(spark, SERVERS, "readings", stream=False, startingOffsets="earliest")
    assert found.columns == list(topic.KAFKA_COLUMNS.values())
    assert options == {
        "format": "kafka", "kafka.bootstrap.servers": SERVERS, "subscribe": "readings", "startingOffsets": "earliest",
    }


def test_published_offsets_continue(spark, tmp_path):
    table = topic.TopicTable(str(tmp_path / "topic"))
    table.publish(hours(spark))
    table.publish(hours(spark).limit(2))
    rows = table.read(spark).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in rows] == list(range(7))
    assert [bytes(r.value) for r in rows] == [b"[]", b"[0]", b"[1]", b"[2]", b"[3]", b"[1]", b"[3]"]


def test_upsert_hands_over_only_new_documents(spark, odd):
    class Recorder:
        def replace(self, df, keys):
            self.rows, self.keys = df.collect(), keys

    store = Recorder()
    merged = topic_jobs.upsert_clean_readings(spark, odd, store).where("origin = 'topic'").collect()
    assert store.keys == ["id", "time"]
    assert {r.doc_id for r in store.rows} == {r.doc_id for r in merged} and len(store.rows) == len(merged)
    assert all(r.time is not None for r in store.rows)


def test_csv_history(spark, tmp_path):
    (tmp_path / "export.csv").write_text('id,calories,device_note\na,1.5,"said ""ok"", left"\nb,,\n')
    rows = read_history(spark, str(tmp_path / "export.csv")).collect()
    assert [tuple(r) for r in rows] == [("a", "1.5", 'said "ok", left'), ("b", None, None)]
