"""Hand-built inputs for the edge cases of parsing, validation and cleaning.

All ids, labels and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalclean import workspace
from vitalclean.operators.audit import quarantined_messages
from vitalclean.operators.clean import clean_readings, clip_iqr, clip_sigma, impute_draw, impute_mean, impute_mode
from vitalclean.operators.ingest import ingest_readings, parse_readings
from vitalclean.operators.history import pack_messages, trim_leading, trim_positional
from vitalclean.operators.stats import quartiles
from vitalclean.spec import HEALTH

FULL = {"id": "u1", "temperature": "-1.5", "date": "2024-01-01", "hour": "0.0", "calories": "90.5",
        "distance": "98.0", "bpm": "66.5", "steps": "134.0", "age": "<30", "gender": "MALE", "bmi": "<19"}


def _messages(spark, bodies):
    rows = [(i, 0, None if b is None else bytearray(b.encode("utf-8"))) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, value binary").withColumn(
        "published_at", F.current_timestamp()
    )


def _one(**fields):
    rec = dict(FULL)
    rec.update(fields)
    return json.dumps([rec])


def test_unusable_messages_yield_nothing(spark):
    bodies = ["[]", "junk", '[{"id":"a"', '[{"id":"a"},5]', None, "[null]", '[{"id":"a"},null]', "5", "NaN"]
    msgs = _messages(spark, bodies)
    assert parse_readings(msgs).count() == 0
    reasons = {r["msg_offset"]: r["reason"] for r in quarantined_messages(msgs).collect()}
    assert reasons == {0: "empty_array", 1: "malformed", 2: "malformed", 3: "bad_element", 4: "null_value",
                       5: "bad_element", 6: "bad_element", 7: "not_array", 8: "not_array"}


def test_lone_object_and_bare_nan(spark):
    body = '{"id":"a","temperature":NaN,"date":"2024-01-01","hour":3,"bpm":70,"steps":"NaN","age":""}'
    rows = parse_readings(_messages(spark, [body])).collect()
    assert len(rows) == 1 and rows[0]["pos"] == 0
    assert rows[0]["temperature"] is None and rows[0]["steps"] is None and rows[0]["age"] is None
    assert float(rows[0]["bpm"]) == 70.0


@pytest.mark.parametrize("text,want", [("134.0", 134), ("134.9", 134), ("-7.9", -7), ("abc", None), ("3e10", None), ("1e3", 1000)])
def test_steps_cast(spark, text, want):
    rows = ingest_readings(_messages(spark, [_one(steps=text)])).collect()
    assert rows[0]["steps"] == want


@pytest.mark.parametrize("hour,want", [(0, 0), (7.9, 7), (23, 23), (24, None), (-1, None), (-0.5, None), (123, None), (1e12, None)])
def test_event_time(spark, hour, want):
    rows = ingest_readings(_messages(spark, [_one(hour=hour)])).collect()
    assert len(rows) == 1
    t = rows[0]["time"]
    assert (t is None) if want is None else (t == dt.datetime(2024, 1, 1, want))


def test_validation(spark):
    keys_plus_two = {"id": "u1", "date": "2024-01-01", "hour": 1, "bpm": 60, "steps": 3}
    keys_plus_one = {"id": "u1", "date": "2024-01-01", "hour": 1, "bpm": 60}
    bodies = [json.dumps([keys_plus_two]), json.dumps([keys_plus_one]), _one(id=None), _one(hour=None), _one(date="05/24/2021")]
    rows = ingest_readings(_messages(spark, bodies)).collect()
    assert [r["msg_offset"] for r in rows] == [0]


def _rows(spark, col, values, ddl="double"):
    conv = float if ddl == "double" else int
    data = [(i, "2024-01-01", None if v is None else conv(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, f"k long, date string, {col} {ddl}")


def test_iqr_clip_and_mean_fill(spark):
    df = _rows(spark, "calories", [10, 11, 12, 13, 14, 15, 16, 1000, None])
    clipped = {r["k"]: r["calories"] for r in clip_iqr(df, ["calories"], ["date"]).collect()}
    assert clipped[7] == 27 and clipped[8] is None and clipped[0] == 10
    filled = impute_mean(clip_iqr(df, ["calories"], ["date"]), ["calories"], ["date"])
    assert {r["k"]: r["calories"] for r in filled.collect()}[8] == pytest.approx(14.75)
    low = _rows(spark, "calories", [-500, 10, 11, 12, 13, 14, 15, 16])
    assert {r["k"]: r["calories"] for r in clip_iqr(low, ["calories"], ["date"]).collect()}[0] == -2


def test_collapsed_quartiles(spark):
    df = _rows(spark, "steps", [0, 0, 0, 0, 0, 0, 0, 500], "int")
    assert {r["steps"] for r in clip_iqr(df, ["steps"], ["date"]).collect()} == {0.0}


@pytest.mark.parametrize("large", [0, 1 << 80])
def test_quartiles_of_a_large_group(spark, monkeypatch, large):
    """One group with most rows, values of both signs and all sizes, gaps, and groups with little or nothing."""
    monkeypatch.setattr(workspace, "LARGE_INPUT_BYTES", large)
    rng = np.random.default_rng(5)
    big = np.concatenate([rng.normal(0, 1e-3, 4000), rng.lognormal(3, 4, 9000), -rng.lognormal(2, 3, 5000), np.zeros(900), np.full(700, 36.6)])
    groups = {
        "big": [*big.tolist(), *[None] * 500],
        "close": (36 + rng.random(3000) / 100).tolist(),
        "odd": [float("inf"), -float("inf"), 1e308, -0.0, 5e-324, 0.0],
        "one": [7.0],
        "gaps": [None, None],
        None: [3.0, 1.0, 2.0, 2.0, None],
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, x double").repartition(7)

    def want(values):
        held = sorted(v for v in values if v is not None)
        return (len(held), *[held[-(-len(held) * q // 4) - 1] if held else None for q in (1, 3)])

    got = {r["g"]: (r["n"], r["q1"], r["q3"]) for r in quartiles(df, ["x"], ["g"]).collect()}
    assert got == {g: want(vs) for g, vs in groups.items()}
    whole = quartiles(df, ["x"]).collect()
    assert [(r["n"], r["q1"], r["q3"]) for r in whole] == [want([v for vs in groups.values() for v in vs])]
    assert quartiles(df.limit(0), ["x"], ["g"]).collect() == []


def test_cleaner_is_the_same_for_large_inputs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    days = ["2024-01-01", "2024-01-02", None]
    rows = [
        (i, days[min(i % 10, 2)], *[None if rng.random() < 0.1 else float(rng.lognormal(3, 2)) for _ in range(5)], *[str(rng.choice(["a", "b"])) for _ in range(3)])
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "k long, date string, calories double, distance double, steps double, bpm double, temperature double, age string, gender string, bmi string")
    for by in (["date"], []):
        results = []
        for large in (0, 1 << 80):
            monkeypatch.setattr(workspace, "LARGE_INPUT_BYTES", large)
            results.append(clean_readings(df, by=by).orderBy("k").toPandas())
        pd.testing.assert_frame_equal(*results, rtol=1e-9)


def test_sigma_clip(spark):
    df = _rows(spark, "bpm", [60.0] * 15 + [220.0, None])
    got = {r["k"]: r["bpm"] for r in clip_sigma(df, ["bpm"], ["date"]).collect()}
    assert got[15] == pytest.approx(190.0) and got[16] is None
    low = _rows(spark, "bpm", [200.0] * 15 + [40.0])
    assert {r["k"]: r["bpm"] for r in clip_sigma(low, ["bpm"], ["date"]).collect()}[15] == pytest.approx(70.0)
    single = _rows(spark, "bpm", [70.0])
    assert clip_sigma(single, ["bpm"], ["date"]).collect()[0]["bpm"] == 70.0


@pytest.mark.parametrize(
    "values,count_missing,want",
    [
        (["FEMALE", "FEMALE", "MALE", None], True, "FEMALE"),
        ([None, None, "FEMALE"], True, "MALE"),
        ([None, None, "FEMALE"], False, "FEMALE"),
        (["MALE", "FEMALE", None], True, "FEMALE"),
        ([None, None], False, "MALE"),
    ],
)
def test_mode_fill(spark, values, count_missing, want):
    df = spark.createDataFrame([(i, "d", v) for i, v in enumerate(values)], "k long, date string, gender string")
    out = impute_mode(df, {"gender": "MALE"}, ["date"], count_missing)
    assert {r["gender"] for r in out.collect() if values[r["k"]] is None} == {want}


def test_draw_is_one_label_per_group_and_seeded(spark):
    df = spark.createDataFrame([(i, "d", v) for i, v in enumerate(["<19", "22", "22", None, None])], "k long, date string, bmi string")
    a = [r["bmi"] for r in impute_draw(df, ["bmi"], ["date"], seed=1).orderBy("k").collect()]
    b = [r["bmi"] for r in impute_draw(df, ["bmi"], ["date"], seed=1).orderBy("k").collect()]
    assert a == b and a[3] == a[4] and a[3] in {"<19", "22"} and a[:3] == ["<19", "22", "22"]
    picks = {impute_draw(df, ["bmi"], ["date"], seed=s).where("k = 3").first()["bmi"] for s in range(40)}
    assert picks == {"<19", "22"}
    empty = spark.createDataFrame([(0, "d", None)], "k long, date string, bmi string")
    assert impute_draw(empty, ["bmi"], ["date"]).first()["bmi"] is None


def test_clean_keeps_rows_and_empty_input(spark):
    msgs = _messages(spark, [json.dumps([FULL, dict(FULL, id="u2", bpm=None, steps=None)])])
    rows = ingest_readings(msgs)
    out = clean_readings(rows, HEALTH, ["date"])
    got = out.collect()
    assert len(got) == 2 and dict(out.dtypes)["steps"] == "double"
    assert {r["steps"] for r in got} == {134.0} and {r["bpm"] for r in got} == {66.5}
    empty = clean_readings(rows.limit(0), HEALTH, ())
    assert empty.count() == 0 and empty.columns == rows.columns


def test_trims(spark):
    data = [(0, 0, None), (1, 0, None), (2, 1, 5.0), (3, 2, 6.0), (4, 3, 7.0)]
    df = spark.createDataFrame(data, "row_index long, h int, calories double").withColumn(
        "time", F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(1), F.col("h"), F.lit(0), F.lit(0))
    )
    assert sorted(r["h"] for r in trim_leading(df).collect()) == [1, 2, 3]
    assert sorted(r["h"] for r in trim_positional(df).collect()) == [2, 3]
    none = df.withColumn("calories", F.lit(None).cast("double"))
    assert trim_leading(none).count() == 0


def test_pack_then_ingest_round_trips(spark):
    msgs = _messages(spark, [json.dumps([FULL, dict(FULL, id="u2", hour="0")])])
    rows = ingest_readings(msgs)
    packed = pack_messages(rows.withColumn("hour", F.col("hour").cast("int")))
    back = ingest_readings(packed.select(F.col("time").alias("t"), F.col("value").cast("binary").alias("value")), keep=("t",))
    cols = list(HEALTH.fields) + ["time"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, rows.select(*cols).collect()))


def _history(spark, bpm_values):
    # Made-up export rows: ten hours of one wearer, every field as text.
    rows = [
        (i, "w1", "2024-01-01", f"{i}.0", "0.1", "80.0", "10.0",
         bpm_values[i] if i < len(bpm_values) else "NA", "5.0", "<30", "MALE", "<19")
        for i in range(10)
    ]
    schema = ("row_index long, id string, date string, hour string, temperature string, calories string, "
              "distance string, bpm string, steps string, age string, gender string, bmi string")
    return spark.createDataFrame(rows, schema)


def test_fill_rule_names_a_lost_required_field(spark):
    from vitalclean.operators.history import column_fill, replay_input, replay_rows

    ok = _history(spark, ["60", "61", "62"])
    fill = {r["column_name"]: r["kept"] for r in column_fill(ok).collect()}
    assert fill["bpm"] is True
    assert replay_rows(replay_input(ok)).count() == 10
    sparse = _history(spark, ["60", "61"])
    assert {r["column_name"]: r["kept"] for r in column_fill(sparse).collect()}["bpm"] is False
    with pytest.raises(ValueError, match="bpm"):
        replay_rows(replay_input(sparse))


def test_pack_split_keeps_every_reading(spark):
    bodies = [json.dumps([dict(FULL, id=f"u{i}") for i in range(50)])]
    rows = ingest_readings(_messages(spark, bodies)).withColumn("hour", F.col("hour").cast("int"))
    whole = pack_messages(rows).collect()
    assert len(whole) == 1 and whole[0]["readings"] == 50
    parts = pack_messages(rows, max_readings=10).collect()
    assert sum(r["readings"] for r in parts) == 50 and len({r["part"] for r in parts}) > 1
    ids = sorted(o["id"] for r in parts for o in json.loads(r["value"]))
    assert ids == sorted(f"u{i}" for i in range(50))


def test_top_values_and_prepare_history(spark):
    from vitalclean.operators.history import prepare_history
    from vitalclean.operators.stats import top_values

    df = spark.createDataFrame([("d", "a"), ("d", "b"), ("d", "b"), ("e", "c")], "date string, gender string")
    top = {r["date"]: (r["gender"], r["count"]) for r in top_values(df, "gender", ["date"]).collect()}
    assert top == {"d": ("b", 2), "e": ("c", 1)}
    msgs = prepare_history(_history(spark, ["60", "61", "62"])).collect()
    assert sum(r["readings"] for r in msgs) == 10 and len(msgs) == 10


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_late_messages_across_offset_blocks(spark, block):
    from vitalclean.operators.audit import late_messages

    # Made-up message hours, out of order, over two topic partitions.
    hours = [(0, 0, 5), (0, 1, 3), (0, 2, 7), (0, 3, 4), (0, 4, 9), (0, 5, 1), (0, 6, 8), (1, 3, 2), (1, 4, 6), (1, 9, 1)]
    df = spark.createDataFrame(
        [(p, o, dt.datetime(2024, 1, 1, h)) for p, o, h in hours], "msg_partition int, msg_offset long, message_hour timestamp_ntz"
    )
    got = {(r["msg_offset"], r["hours_behind"]) for r in late_messages(df, block=block).collect()}
    want = set()
    for p, o, h in hours:
        earlier = [h2 for p2, o2, h2 in hours if p2 == p and o2 < o]
        if earlier and max(earlier) > h:
            want.add((o, max(earlier) - h))
    assert got == want


def test_shuffle_join_path_gives_the_same_rows(spark, data_root):
    import os

    from vitalclean.plans.tables import readings

    rows = readings(spark, os.path.join(data_root, "odd"))
    cols = [c for c in rows.columns if c != "bmi"]
    broadcast = clean_readings(rows, HEALTH, ["id"]).select(*cols)
    shuffled = clean_readings(rows, HEALTH, ["id"], max_broadcast_rows=0).select(*cols)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0
