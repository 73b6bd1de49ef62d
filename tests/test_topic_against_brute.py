"""Topic jobs compared with plain-Python versions on whole tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tests import brute
from vitalclean.plans import topic_jobs as tj

KEY = ["msg_offset", "pos"]
TABLE_SETS = ["sf0.01", "odd"]


def _messages(folder):
    return pd.read_parquet(os.path.join(folder, "reading_messages.parquet"))


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _compare(got: pd.DataFrame, want: pd.DataFrame, cols, key=KEY):
    assert len(got) == len(want)
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for c in key:
        assert list(got[c]) == list(want[c]), c
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c], want[c])):
            if not _same(a, b):
                bad.append((c, got.loc[i, key].tolist(), a, b))
    assert not bad, bad[:10]


@pytest.mark.parametrize("which", TABLE_SETS)
def test_ingest_matches_brute(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = tj.ingest_topic_readings(spark, folder).toPandas()
    want = brute.ingest(_messages(folder))
    _compare(got, want, brute.FIELDS + ["time"])


@pytest.mark.parametrize("which", TABLE_SETS)
def test_parse_matches_brute_by_value(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = tj.parse_message_readings(spark, folder).toPandas()
    want = brute.parse(_messages(folder))
    assert len(got) == len(want)
    got = got.sort_values(KEY).reset_index(drop=True)
    want = want.sort_values(KEY).reset_index(drop=True)
    for f in brute.FIELDS:
        for a, b in zip(got[f], want[f]):
            if a is None or b is None:
                assert a is None and b is None, (f, a, b)
                continue
            na, nb = brute._number(a), brute._number(b)
            if na is not None and nb is not None and f in brute.DOUBLES | {"steps"}:
                assert na == nb, (f, a, b)
            else:
                assert a == b or (na is not None and na == nb), (f, a, b)


@pytest.mark.parametrize("which", TABLE_SETS)
@pytest.mark.parametrize(
    "job,by",
    [
        ("clean_topic_by_day", ["date"]),
        ("clean_topic_whole_input", []),
        ("clean_topic_by_wearer", ["id"]),
        ("append_clean_to_store", ["date"]),
    ],
)
def test_clean_matches_brute(spark, data_root, which, job, by):
    folder = os.path.join(data_root, which)
    got = getattr(tj, job)(spark, folder).toPandas()
    rows = brute.ingest(_messages(folder))
    want = brute.clean(rows, by)
    _compare(got, want, [f for f in brute.FIELDS if f != "bmi"] + ["time"])
    # bmi: present labels unchanged; every gap of a group takes one label of the group's pool.
    merged = got.merge(rows[KEY + ["bmi"] + by].rename(columns={"bmi": "raw_bmi"}), on=KEY + by)
    kept = merged[merged["raw_bmi"].notna()]
    assert (kept["bmi"] == kept["raw_bmi"]).all()
    groups = merged.groupby(by, dropna=False) if by else [((), merged)]
    for _, g in groups:
        pool = set(g["raw_bmi"].dropna())
        filled = set(g.loc[g["raw_bmi"].isna(), "bmi"].map(_norm))
        if pool:
            assert len(filled) <= 1 and filled <= pool
        else:
            assert filled <= {None}


@pytest.mark.parametrize("which", TABLE_SETS)
def test_read_topic_messages(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = {(r.msg_partition, r.msg_offset): r for r in tj.read_topic_messages(spark, folder).collect()}
    table = _messages(folder)
    assert len(got) == len(table)
    for part, offset, value in zip(table["msg_partition"], table["msg_offset"], table["value"]):
        assert got[part, offset]["payload"] == (None if value is None else value.decode("utf-8", "replace"))


@pytest.mark.parametrize("which", TABLE_SETS)
def test_bmi_gaps_of_a_day_take_one_of_its_labels(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = brute.ingest(_messages(folder)).set_index(KEY)
    filled = tj.impute_bmi_draw_by_day(spark, folder).toPandas().set_index(KEY)
    assert len(filled) == len(rows)
    for _, day in rows.groupby("date"):
        labels, now = set(day["bmi"].dropna()), filled.loc[day.index, "bmi"]
        assert (now[day["bmi"].notna()] == day["bmi"].dropna()).all()
        drawn = set(now[day["bmi"].isna()].map(_norm))
        assert len(drawn) <= 1 and drawn <= (labels or {None})
