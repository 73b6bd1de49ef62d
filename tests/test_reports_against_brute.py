"""Audit, report and single-step jobs compared with plain-Python versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests import brute
from tests.test_topic_against_brute import _compare, _messages, _norm, _same
from vitalclean.plans import topic_jobs as tj

TABLE_SETS = ["sf0.01", "odd"]


def _key(v) -> str:
    v = _norm(v)
    return "" if v is None else str(pd.Timestamp(v))


@pytest.fixture(scope="module", params=TABLE_SETS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    msgs = _messages(folder)
    return folder, msgs, brute.ingest(msgs)


def _frame_equal(got: pd.DataFrame, want: pd.DataFrame, key):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    _compare(got, want[list(got.columns)], [c for c in got.columns if c not in key], key=key)


def test_quarantine(spark, case):
    folder, msgs, _ = case
    got = tj.quarantine_bad_messages(spark, folder).toPandas()
    reasons = [(int(o), brute.message_problem(v)) for o, v in zip(msgs["msg_offset"], msgs["value"])]
    want = sorted((o, r) for o, r in reasons if r is not None)
    assert sorted(zip(got["msg_offset"].astype(int), got["reason"])) == want


def test_rejected(spark, case):
    folder, msgs, _ = case
    got = tj.rejected_readings(spark, folder).toPandas()
    want = brute.rejected(msgs)
    _frame_equal(got, want, ["msg_offset", "pos"])


@pytest.mark.parametrize("job,by", [("iqr_bounds_by_day", ["date"]), ("iqr_bounds_by_hour", ["time"])])
def test_iqr_reports(spark, case, job, by):
    folder, _, rows = case
    got = getattr(tj, job)(spark, folder).toPandas()
    want = brute.iqr_report(rows, by)
    for df in (got, want):
        df["_k"] = [_key(v) for v in df[by[0]]]
    _frame_equal(got.drop(columns=by), want.drop(columns=by), ["_k", "measure"])


def test_approx_quartiles_within_rank_error(spark, case):
    folder, _, rows = case
    got = tj.approx_iqr_bounds_by_day(spark, folder).toPandas()
    for _, r in got.iterrows():
        vals = sorted(brute._present(rows.loc[rows["date"] == r["date"], r["measure"]]))
        n = len(vals)
        assert r["n"] == n
        if n == 0:
            assert pd.isna(r["q1"]) and pd.isna(r["q3"])
            continue
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            exact = -(-int(p * 4) * n // 4)
            ranks = [i for i, v in enumerate(vals, start=1) if v == q]
            assert ranks and min(abs(i - exact) for i in ranks) <= 0.01 * n + 1e-9
        assert _same(r["lower"], r["q1"] - 3 * (r["q3"] - r["q1"]))


@pytest.mark.parametrize("job,by", [("bpm_sigma_bounds_by_day", ["date"]), ("bpm_sigma_bounds_by_hour", ["time"])])
def test_sigma_reports(spark, case, job, by):
    folder, _, rows = case
    got = getattr(tj, job)(spark, folder).toPandas()
    want = brute.sigma_report(rows, by)
    for df in (got, want):
        df["_k"] = [_key(v) for v in df[by[0]]]
    _frame_equal(got.drop(columns=by), want.drop(columns=by), ["_k"])


@pytest.mark.parametrize("job,by", [("category_modes_by_day", ["date"]), ("category_modes_by_hour", ["time"])])
def test_mode_reports(spark, case, job, by):
    folder, _, rows = case
    got = getattr(tj, job)(spark, folder).toPandas()
    want = brute.modes_report(rows, by)
    for df in (got, want):
        df["_k"] = [_key(v) for v in df[by[0]]]
    _frame_equal(got.drop(columns=by), want.drop(columns=by), ["_k"])


@pytest.mark.parametrize("job,by", [("fill_means_by_day", ["date"]), ("fill_means_by_hour", ["time"])])
def test_fill_means(spark, case, job, by):
    folder, _, rows = case
    got = getattr(tj, job)(spark, folder).toPandas()
    want = brute.fill_means(rows, by)
    for df in (got, want):
        df["_k"] = [_key(v) for v in df[by[0]]]
    _frame_equal(got.drop(columns=by), want.drop(columns=by), ["_k"])


def test_single_steps(spark, case):
    folder, _, rows = case
    cols = brute.FIELDS + ["time"]
    _compare(tj.clip_iqr_by_day(spark, folder).toPandas(), brute.clean_clip_only(rows, ["date"], sigma=False), cols)
    _compare(tj.clip_sigma_by_day(spark, folder).toPandas(), brute.clean_clip_only(rows, ["date"], iqr=False), cols)
    means = rows.copy()
    means = means.astype({c: object for c in brute.MEANS})
    for _, g in brute.group_rows(rows, ["date"]):
        for c in brute.MEANS:
            vals = brute._present(g[c])
            fill = sum(vals) / len(vals) if vals else 0.0
            means.loc[g.index, c] = [fill if pd.isna(v) else float(v) for v in g[c]]
    _compare(tj.impute_mean_by_day(spark, folder).toPandas(), means, cols)
    for job, count_missing in (("impute_mode_by_day", True), ("impute_mode_ignore_missing", False)):
        want = rows.copy()
        for _, g in brute.group_rows(rows, ["date"]):
            for c, d in brute.MODE_DEFAULTS.items():
                vals = [None if pd.isna(v) else v for v in g[c]]
                fill = brute._mode(vals, d, count_missing)
                want.loc[g.index, c] = [fill if v is None else v for v in vals]
        _compare(getattr(tj, job)(spark, folder).toPandas(), want, cols)


def test_counts_and_repeats(spark, case):
    folder, msgs, rows = case
    got = tj.reading_counts_by_day(spark, folder).toPandas().set_index("date").sort_index()
    g = rows.groupby("date")
    want = pd.DataFrame({
        "readings": g.size(),
        "messages": g["msg_offset"].nunique(),
        "wearers": g["id"].nunique(),
        "hours": g["time"].nunique(),
    }).sort_index()
    assert (got[want.columns].values == want.values).all()
    keys = tj.repeated_reading_keys(spark, folder).toPandas()
    dup = rows.groupby(["id", "date", "hour"]).filter(lambda x: len(x) > 1)
    assert len(keys) == dup.groupby(["id", "date", "hour"]).ngroups
    assert keys["readings"].sum() == len(dup)
    fields = ["temperature", "calories", "distance", "bpm", "steps", "age", "gender", "bmi"]
    agree = dup.groupby(["id", "date", "hour"]).apply(lambda x: len(x[fields].drop_duplicates()) == 1)
    assert keys["identical"].sum() == agree.sum()
    late = tj.late_arriving_messages(spark, folder).toPandas()
    want_late = brute.late_messages(rows, msgs)
    assert sorted(late["msg_offset"]) == sorted(want_late["msg_offset"])
    merged = late.merge(want_late, on="msg_offset")
    assert (merged["hours_behind_x"] == merged["hours_behind_y"]).all()
    rep = tj.repeated_messages(spark, folder).toPandas()
    present = msgs[msgs["value"].notna()].copy()
    present["v"] = present["value"].map(bytes)
    grp = present.groupby("v")["msg_offset"].agg(["min", "max", "count"])
    grp = grp[grp["count"] > 1]
    assert sorted(zip(rep["first_offset"], rep["last_offset"], rep["copies"])) == sorted(
        zip(grp["min"], grp["max"], grp["count"])
    )


def test_clip_and_missing_counts(spark, case):
    folder, _, rows = case
    got = tj.clip_counts_by_day(spark, folder).toPandas()
    want = []
    for (d,), g in brute.group_rows(rows, ["date"]):
        for c in brute.IQR:
            vals = brute._present(g[c])
            q1, q3 = brute.quartile(vals, 1), brute.quartile(vals, 3)
            lo = hi = None
            if q1 is not None:
                lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            want.append((d, c, len(vals), sum(lo is not None and v < lo for v in vals), sum(hi is not None and v > hi for v in vals)))
        vals = brute._present(g["bpm"])
        lo = hi = None
        if len(vals) >= 2:
            m = sum(vals) / len(vals)
            sd = (sum((x - m) ** 2 for x in vals) / (len(vals) - 1)) ** 0.5
            lo, hi = m - 3 * sd, m + 3 * sd
        want.append((d, "bpm", len(vals), sum(lo is not None and v < lo for v in vals), sum(hi is not None and v > hi for v in vals)))
    assert sorted(map(tuple, got[["date", "measure", "present", "clipped_low", "clipped_high"]].values.tolist())) == sorted(want)
    miss = tj.missing_counts_by_day(spark, folder).toPandas()
    fields = ["temperature", "calories", "distance", "bpm", "steps", "age", "gender", "bmi", "time"]
    want_m = []
    for (d,), g in brute.group_rows(rows, ["date"]):
        for f in fields:
            want_m.append((d, f, int(sum(brute._cell(v) is None for v in g[f])), len(g)))
    assert sorted(map(tuple, miss[["date", "field", "missing", "readings"]].values.tolist())) == sorted(want_m)


def test_bmi_reports_and_hourly_counts(spark, case):
    folder, _, rows = case
    dom = tj.bmi_domain_by_day(spark, folder).toPandas()
    present = rows[rows["bmi"].notna()]
    want = present.groupby(["date", "bmi"]).size()
    assert sorted((d, b, int(n)) for d, b, n in dom[["date", "bmi", "readings"]].values.tolist()) == sorted(
        (d, b, int(n)) for (d, b), n in want.items()
    )
    mode = tj.bmi_mode_by_day(spark, folder).toPandas()
    want_mode = []
    for (d,), g in brute.group_rows(rows, ["date"]):
        vals = [brute._cell(v) for v in g["bmi"]]
        want_mode.append((d, brute._mode(vals, "<30"), sum(v is None for v in vals)))
    assert sorted(map(tuple, mode[["date", "bmi_mode", "missing_bmi"]].values.tolist())) == sorted(want_mode)
    hourly = tj.reading_counts_by_hour(spark, folder).toPandas()
    want_h = []
    for (t,), g in brute.group_rows(rows, ["time"]):
        want_h.append((_key(t), len(g), g["msg_offset"].nunique(), g["id"].nunique()))
    got_h = [(_key(t), int(a), int(b), int(c)) for t, a, b, c in hourly[["time", "readings", "messages", "wearers"]].values.tolist()]
    assert sorted(got_h) == sorted(want_h)
