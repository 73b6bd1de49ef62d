"""Alerts for heart rates outside a wearer's historical range, on messages made up for the tests."""

from __future__ import annotations

import json

import pytest

from vitalclean.sources.topic import TOPIC_SCHEMA, read_topic_stream
from vitalclean.streaming.alerts import stream_range_alerts, wearer_ranges

ALERT = "id string, date date, hour double, bpm double, time timestamp_ntz, side string, mean double, sd double"


def reading(wearer, hour, bpm):
    return {"id": wearer, "date": "2026-03-02", "hour": hour, "bpm": bpm, "calories": 1, "steps": 2}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]])
def test_each_reading_raises_one_alert_whenever_it_arrives(spark, tmp_path, order):
    history = [(i, "w", 60.0 + i % 3, None) for i in range(9)] + [(0, "w", 60.0, None)] * 50 + [(1, "once", 60.0, "x"), (2, "w", None, None)]
    ranges = wearer_ranges(spark.createDataFrame(history, "row_index int, id string, bpm double, note string"))
    (r,) = ranges.collect()
    assert (r.id, r["mean"], round(r.sd, 6)) == ("w", 61.0, 0.866025)

    batches = [
        [reading("w", 1, 63.6), reading("w", 2, 61), reading("w", 3, None)],
        [reading("w", 1, 63.6), reading("w", 1, 58), reading("once", 1, 999), reading("new", 1, 999)],
        [reading("w", 99, 200), reading("w", 1, 63.6)],
        [reading("w", 1, 58.0), reading("w", 2, 63.59)],
    ]
    landing, alerts, checkpoint = (str(tmp_path / d) for d in ("landing", "alerts", "checkpoint"))
    for i in order:
        message = [(i, 0, "t", None, json.dumps(batches[i]).encode(), None, 0)]
        spark.createDataFrame(message, TOPIC_SCHEMA).write.mode("append").parquet(landing)
        query = stream_range_alerts(read_topic_stream(spark, landing), ranges, alerts, checkpoint, trigger={"availableNow": True})
        query.awaitTermination()
    found = spark.read.schema(ALERT).parquet(alerts).collect()
    assert sorted((r.hour, r.bpm, r.side, r.time is None) for r in found) == [
        (1.0, 58.0, "low", False), (1.0, 63.6, "high", False), (99.0, 200.0, "high", True),
    ]
