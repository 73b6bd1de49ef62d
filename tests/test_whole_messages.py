"""Messages that aren't one whole JSON value, and streams that share a store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitalclean.operators.audit import repeated_keys
from vitalclean.operators.clean import clean_readings
from vitalclean.operators.ingest import ingest_readings, parse_readings, problem_of_messages
from vitalclean.sources.sinks import ParquetCollection
from vitalclean.sources.topic import TOPIC_SCHEMA, read_topic_stream
from vitalclean.streaming import HourPartitionedStore, runner, stream_clean_by_hour, stream_raw_to_store
from vitalclean.streaming.runner import CLEAN_DDL

# Made-up readings for the tests.
READING = '{"id":"w1","temperature":1.5,"date":"2026-03-02","hour":3,"calories":80,"bpm":70,"steps":12}'


def messages(spark, bodies):
    rows = [(i, 0, "vitals-hourly", None, b.encode(), None, 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


BROKEN = [
    f"[{READING}] junk",
    f"[{READING}]]",
    f"[{READING}][{READING}]",
    f"{READING} x",
    f"[{READING}]".replace('"', "'"),
    f'{READING},"x":2',
    f'[{READING}],"x":[1]',
    f"{READING},{READING}",
    f'[{READING}],[{{"id":"1"}}]]',
    f"[{READING},]",
]


@pytest.mark.parametrize("body", BROKEN)
def test_broken_text_gives_no_readings_and_is_listed(spark, body):
    found = messages(spark, [body, f"[{READING}]"])
    assert [r.msg_offset for r in ingest_readings(found).collect()] == [1]
    texts = found.withColumn("payload", F.col("value").cast("string"))
    assert [r.reason for r in problem_of_messages(texts).orderBy("msg_offset").collect()] == ["malformed", None]


@pytest.mark.parametrize(
    "spelled, text",
    [
        ("NaN", None),
        ('"NaN"', None),
        ('""', None),
        (r'"\"NaN\""', '"NaN"'),
        (r'"\u0022NaN\u0022"', '"NaN"'),
        (r'"a \"NaN\""', 'a "NaN"'),
        (r'"\"NaN\" b"', '"NaN" b'),
    ],
)
def test_only_a_bare_nan_is_a_gap_where_a_text_holds_quotes(spark, spelled, text):
    found = messages(spark, ["[" + READING[:-1] + f',"bmi":{spelled}' + "}]"])
    assert [r.bmi for r in parse_readings(found).collect()] == [text]
    assert [r.bmi for r in ingest_readings(found).collect()] == [text]


def test_repeated_keys_tell_a_gap_from_its_neighbour(spark):
    rows = [("a", 1, "x", None), ("a", 1, None, "x"), ("b", 1, None, "x"), ("b", 2, None, "x"), ("c", 1, "x", "x")]
    found = repeated_keys(spark.createDataFrame(rows, "k string, msg_offset int, u string, v string"), ["k"], ["u", "v"])
    assert sorted(tuple(r) for r in found.collect()) == [("a", 2, 1, False), ("b", 2, 2, True)]


def test_late_readings_rewrite_their_hour_alone(spark, tmp_path):
    landing, clean = str(tmp_path / "landing"), str(tmp_path / "clean")
    late, other = READING.replace('"bpm":70', '"bpm":NaN'), READING.replace('"hour":3', '"hour":4')
    untimed = READING.replace('"hour":3', '"hour":24')
    steps = [[f"[{READING},{other}]"], ["junk"], [f"[{late},{untimed}]"]]
    everything = messages(spark, [b for step in steps for b in step])
    kept = []
    for i in range(len(steps)):
        everything.where(F.col("msg_offset") == i).write.mode("append").parquet(landing)
        source = read_topic_stream(spark, landing)
        paths = (str(tmp_path / "raw"), clean, str(tmp_path / "checkpoint"))
        stream_clean_by_hour(source, *paths, trigger={"availableNow": True}).awaitTermination()
        kept.append({p.name for p in (tmp_path / "clean" / "hour_key=h2026030204").glob("*.parquet")})
    assert kept[0] and kept[0] == kept[2]
    expected = clean_readings(ingest_readings(everything), by=["time"])
    stored = HourPartitionedStore(clean, CLEAN_DDL).read(spark).select(*expected.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_streams_with_own_checkpoints_share_a_store(spark, tmp_path):
    messages(spark, [f"[{READING},{READING}]"]).write.parquet(str(tmp_path / "landing"))
    store = ParquetCollection(str(tmp_path / "store"))
    for checkpoint in ("a", "b", "b"):
        source = read_topic_stream(spark, str(tmp_path / "landing"))
        stream_raw_to_store(source, store, str(tmp_path / checkpoint), trigger={"availableNow": True}).awaitTermination()
    assert store.read(spark).count() == 4


def test_messages_of_one_file_are_parsed_on_all_cores(spark, tmp_path, monkeypatch):
    messages(spark, [f"[{READING}]"] * 3).coalesce(1).write.parquet(str(tmp_path / "landing"))
    parts = []

    def ingest(batch, *args):
        parts.append(batch.rdd.getNumPartitions())
        return ingest_readings(batch, *args)

    monkeypatch.setattr(runner, "ingest_readings", ingest)
    source = read_topic_stream(spark, str(tmp_path / "landing"))
    paths = [str(tmp_path / p) for p in ("raw", "clean", "checkpoint")]
    stream_clean_by_hour(source, *paths, trigger={"availableNow": True}).awaitTermination()
    assert parts and min(parts) > spark.sparkContext.defaultParallelism
    assert HourPartitionedStore(paths[1], CLEAN_DDL).read(spark).count() == 3
