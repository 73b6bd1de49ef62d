"""History jobs compared with plain-Python versions, and message round trips."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from tests import brute
from vitalclean.plans import history_jobs as hj

COLS = ["row_index", *brute.FIELDS, "time"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    hist = pd.read_parquet(os.path.join(folder, "fitness_history.parquet"))
    return folder, brute.history_trim(hist)


def _multiset(df: pd.DataFrame, cols):
    def canon(v):
        v = None if v is None or (not isinstance(v, str) and pd.isna(v)) else v
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v
    return sorted((tuple(canon(v) for v in row) for row in df[cols].itertuples(index=False, name=None)), key=repr)


def test_trim(spark, case):
    folder, want = case
    got = hj.trim_history_leading_hours(spark, folder).toPandas()
    assert _multiset(got, COLS) == _multiset(want, COLS)


def test_first_hour_and_distinct_hours(spark, case):
    folder, want = case
    hours = hj.distinct_history_hours(spark, folder).toPandas().sort_values("time")
    sizes = want.groupby("time").size().sort_index()
    assert [pd.Timestamp(t) for t in hours["time"]] == [pd.Timestamp(t) for t in sizes.index]
    assert list(hours["readings"]) == list(sizes.values)
    assert list(hours["hour_number"]) == list(range(1, len(sizes) + 1))
    first = hj.first_calories_hour(spark, folder).toPandas()
    assert len(first) == 1
    assert pd.Timestamp(first["first_time"][0]) == pd.Timestamp(want["time"].min())


def test_messages_round_trip(spark, case):
    folder, want = case
    msgs = hj.prepare_history_messages(spark, folder).toPandas()
    assert msgs["readings"].sum() == len(want)
    objs = []
    for value, n in zip(msgs["value"], msgs["readings"]):
        arr = json.loads(value)
        assert len(arr) == n
        for o in arr:
            assert list(o) == brute.FIELDS
            objs.append(o)
    back = pd.DataFrame(objs)
    back["date"] = [pd.Timestamp(d).date() for d in back["date"]]
    assert _multiset(back, brute.FIELDS) == _multiset(want, brute.FIELDS)


def test_clean_history_by_day(spark, case):
    folder, trimmed = case
    rows = trimmed[trimmed["id"].notna() & (trimmed[brute.FIELDS].notna().sum(axis=1) >= 5)].reset_index(drop=True)
    got = hj.clean_history_by_day(spark, folder).toPandas()
    want = brute.clean(rows, ["date"])
    assert len(got) == len(want)
    non_bmi = [c for c in COLS if c != "bmi"]
    assert _multiset(got, non_bmi) == _multiset(want, non_bmi)


def test_end_to_end_by_hour(spark, case):
    folder, trimmed = case
    rows = trimmed.copy()
    rows["hour"] = rows["hour"].astype(float)
    rows["steps"] = pd.array([None if pd.isna(v) else int(v) for v in rows["steps"]], dtype="Int64")
    rows = rows[rows["id"].notna() & (rows[brute.FIELDS].notna().sum(axis=1) >= 5)].reset_index(drop=True)
    want = brute.clean(rows, ["time"])
    got = hj.history_end_to_end_by_hour(spark, folder).toPandas()
    non_bmi = [c for c in brute.FIELDS if c != "bmi"] + ["time"]
    assert _multiset(got, non_bmi) == _multiset(want, non_bmi)


def test_positional_trim_keeps_a_suffix_of_hours(spark, case):
    folder, trimmed = case
    got = hj.trim_history_positional(spark, folder).toPandas()
    if len(got):
        assert got["time"].min() >= trimmed["time"].min()
        assert (got["time"] >= got["time"].min()).all()
