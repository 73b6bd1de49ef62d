"""Property tests of the cleaner on random small inputs (all values made up)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from tests.test_topic_against_brute import _compare
from vitalclean.operators.clean import clean_readings
from vitalclean.spec import HEALTH

SCHEMA = (
    "msg_offset bigint, pos int, id string, temperature double, date date, hour double, calories double, "
    "distance double, bpm double, steps int, age string, gender string, bmi string, time timestamp_ntz"
)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


measure = st.one_of(st.integers(-50, 400).map(float), st.sampled_from([0.0, 1e4, -1e4]))
row = st.fixed_dictionaries(
    {
        "day": st.integers(0, 2),
        "temperature": maybe(st.floats(-3, 3, allow_nan=False)),
        "calories": maybe(measure),
        "distance": maybe(measure),
        "bpm": maybe(st.floats(40, 200, allow_nan=False)),
        "steps": maybe(st.integers(0, 3000)),
        "age": maybe(st.sampled_from(["<30", "30-39", ">=50"])),
        "gender": maybe(st.sampled_from(["MALE", "FEMALE", "female "])),
        "bmi": maybe(st.sampled_from(["<19", "19-24", ">=30"])),
    }
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_clean_matches_brute_and_keeps_rows(spark, rows):
    data = []
    for i, r in enumerate(rows):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=r["day"])
        data.append((i, 0, f"w{i % 3}", r["temperature"], d, 5.0, r["calories"], r["distance"], r["bpm"],
                     r["steps"], r["age"], r["gender"], r["bmi"], dt.datetime(d.year, d.month, d.day, 5)))
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = clean_readings(df, HEALTH, ["date"]).toPandas()
    frame = pd.DataFrame(data, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    frame["steps"] = pd.array(frame["steps"], dtype="Int64")
    want = brute.clean(frame, ["date"])
    _compare(got, want, [f for f in brute.FIELDS if f != "bmi"] + ["time"])
    assert got[list(HEALTH.mean_cols) + ["gender", "age"]].notna().all().all()
    for (d,), g in brute.group_rows(frame, ["date"]):
        pool = set(g["bmi"].dropna())
        out = got[got["date"] == d]
        if pool:
            assert out["bmi"].notna().all() and set(out["bmi"]) <= pool
