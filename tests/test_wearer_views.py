"""Timelines, sessions, facets, reconciliation, repair and schema profile against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import brute
from vitalclean.operators.profile import field_kinds
from vitalclean.operators.timeline import sessions, unite_hours
from vitalclean.plans import history_jobs, store_jobs, timeline_jobs, topic_jobs
from vitalclean.sources.topic import TOPIC_SCHEMA
from vitalclean.spec import HEALTH

MEASURES = list(HEALTH.mean_cols)
MARKERS = ('"NaN"', "NaN", "")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def gap(v):
    """None for every way in which pandas and Spark hold a missing value."""
    return None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)) else v


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_timeline_and_sessions(spark, folder):
    sources = {
        "topic": topic_jobs.clean_topic_by_day(spark, folder),
        "store": spark.read.parquet(os.path.join(folder, "stored_readings.parquet")),
        "history": history_jobs.clean_history_by_day(spark, folder),
    }
    held = {}
    for name, df in sources.items():
        rows = defaultdict(set)
        for r in df.select("id", "time", *MEASURES).collect():
            if r.id is not None and r.time is not None:
                rows[r.id, r.time].add(tuple(gap(v) for v in r[2:]))
        for key, values in rows.items():
            held.setdefault(key, (name, values))
    found = {(r.id, r.time): r for r in timeline_jobs.build_wearer_timeline(spark, folder).collect()}
    assert found.keys() == held.keys()
    for key, (name, values) in held.items():
        assert (found[key].source, found[key].readings) == (name, len(values))
        for i, m in enumerate(MEASURES):
            present = [v[i] for v in values if v[i] is not None]
            assert close(found[key][m], math.fsum(present) / len(present) if present else None), (key, m)

    expected = []
    hours = defaultdict(list)
    for wearer, time in sorted(held):
        hours[wearer].append(time)
    for wearer, times in hours.items():
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > dt.timedelta(hours=1):
                silent = (times[start] - times[start - 1]) // dt.timedelta(hours=1) if start else None
                expected.append((wearer, times[start], times[i - 1], i - start, silent))
                start = i
    assert sorted(map(tuple, timeline_jobs.wear_sessions(spark, folder).collect())) == sorted(expected)


def test_sessions_are_stitched_across_stretches(spark):
    start = dt.datetime(2025, 12, 30)
    times = [start + dt.timedelta(hours=i) for i in range(2000) if i not in (700, 701, 1500)]
    df = spark.createDataFrame([("w", t) for t in times] + [(None, start)], "id string, time timestamp_ntz")
    for stretch in ("week", "month", "year"):
        found = {(r.id, r.hours, r.silent_hours) for r in sessions(df, stretch=stretch).collect()}
        assert found == {(None, 1, None), ("w", 700, None), ("w", 798, 3), ("w", 499, 2)}
    assert sessions(df.limit(0)).count() == 0


def test_copies_count_once_within_a_source_only(spark):
    t = dt.datetime(2026, 3, 1, 5)
    ddl = "id string, time timestamp_ntz, bpm double"
    a = spark.createDataFrame([("w", t, 60.0), ("w", t, 60.0), ("w", t, float("nan")), ("w", None, 1.0)], ddl)
    b = spark.createDataFrame([("w", t, 99.0), ("v", t, None)], ddl)
    found = {r.id: tuple(r)[2:] for r in unite_hours({"a": a, "b": b}, ["bpm"]).collect()}
    assert found == {"w": ("a", 2, 60.0), "v": ("b", 1, None)}


def test_reconciliation(spark, folder):
    topic = brute.ingest(pd.read_parquet(os.path.join(folder, "reading_messages.parquet")))
    docs = pd.read_parquet(os.path.join(folder, "stored_readings.parquet"))

    def keys(df):
        return Counter((gap(i), str(gap(d))[:10], gap(h)) for i, d, h in zip(df["id"], df["date"], df["hour"]))

    a, b = keys(topic), keys(docs)
    expected = {}
    for k in a.keys() | b.keys():
        if a[k] != b[k]:
            state = "topic_only" if not b[k] else "stored_only" if not a[k] else "too_few" if b[k] < a[k] else "too_many"
            expected[k] = (a[k], b[k], state)
    found = store_jobs.reconcile_topic_with_store(spark, folder).collect()
    assert {(r.id, str(r.date), r.hour): tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert sum(r.topic_readings - r.stored_docs for r in found) == len(topic) - len(docs)


def test_repair(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "stored_readings.parquet")).collect()
    smallest = {}
    for r in docs:
        key = tuple(repr(v) for v in tuple(r)[1:])
        smallest[key] = min(smallest.get(key, r), r, key=lambda x: x.doc_id)
    days = defaultdict(list)
    for r in smallest.values():
        days[r.date].append(r)
    found = {r.doc_id: r for r in store_jobs.repair_stored_readings(spark, folder).collect()}
    assert found.keys() == {r.doc_id for r in smallest.values()}
    for rows in days.values():
        labels = {f: [None if r[f] in MARKERS else r[f] for r in rows] for f in ("age", "gender", "bmi")}
        drawn = {found[r.doc_id].bmi for r, label in zip(rows, labels["bmi"]) if label is None}
        assert len(drawn) <= 1 and drawn <= (set(labels["bmi"]) - {None} or {None})
        for i, r in enumerate(rows):
            new = found[r.doc_id]
            assert new.gaps == sum(labels[f][i] is None for f in labels)
            for f, default in (("gender", "MALE"), ("age", "<30")):
                counts = Counter(labels[f])
                best = min(counts, key=lambda v: (-counts[v], v is None, v or ""))
                assert new[f] == (labels[f][i] or best or default)
            assert labels["bmi"][i] in (None, new.bmi)
            same = [c for c in r.asDict() if c not in labels]
            assert [repr(new[c]) for c in same] == [repr(r[c]) for c in same]


def kind(value):
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    return kinds.get(type(value), "nan" if value != value else "number")


def test_schema_profile(spark, folder):
    rows = pd.read_parquet(os.path.join(folder, "reading_messages.parquet"))
    held = defaultdict(list)
    for offset, value, published in zip(rows["msg_offset"], rows["value"], rows["published_at"]):
        for reading in brute._elements(value) or []:
            for name, v in reading.items():
                held[name, kind(v)].append((offset, published.tz_localize(None).to_pydatetime()))
    expected = {
        k: (len(v), len({o for o, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in held.items()
    }
    found = {(r.field, r.kind): tuple(r)[2:] for r in topic_jobs.topic_schema_profile(spark, folder).collect()}
    assert found == expected


def test_unknown_fields_of_every_kind(spark):
    # Readings made up for the test.
    reading = {"a b": 'x "1", NaN: \\', 'q"': "1", "n": 1, "t": True, "o": {"x": [None]}, "l": [1], "z": None, "A B": -2.5e3, "é": "NaN", "": ""}
    bodies = [json.dumps(reading)[:-1] + ', "bare": NaN}', json.dumps([{"n": "1"}, {}]), "[1]", "junk"]
    at = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(i, 0, "t", None, b.encode(), at, 0) for i, b in enumerate(bodies)], TOPIC_SCHEMA)
    found = {(r.field, r.kind): r.readings for r in field_kinds(df).collect()}
    assert found == dict.fromkeys([(k, kind(v)) for k, v in reading.items()] + [("bare", "nan"), ("n", "string")], 1)
