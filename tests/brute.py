"""Plain-Python versions of the jobs, written straight from their definitions.

They run on a few thousand rows with pandas and the standard library and
serve as the brute-force side of the comparisons in the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

FIELDS = ["id", "temperature", "date", "hour", "calories", "distance", "bpm", "steps", "age", "gender", "bmi"]
DOUBLES = {"temperature", "hour", "calories", "distance", "bpm"}
IQR = ["calories", "distance", "steps"]
MEANS = ["temperature", "calories", "distance", "bpm", "steps"]
MODE_DEFAULTS = {"gender": "MALE", "age": "<30"}
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _elements(value):
    if value is None:
        return None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if isinstance(obj, dict):
        return [obj]
    if isinstance(obj, list) and obj and all(isinstance(e, dict) for e in obj):
        return obj
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    if v in ("", "NaN"):
        return None
    return v


def _number(t):
    if t is None:
        return None
    try:
        d = float(t.strip())
    except ValueError:
        return None
    return d if math.isfinite(d) else None


def _date(t):
    if t is None or not DATE_RE.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def parse(messages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for off, value in zip(messages["msg_offset"], messages["value"]):
        els = _elements(value)
        if els is None:
            continue
        for pos, e in enumerate(els):
            rows.append({"msg_offset": int(off), "pos": pos, **{f: _text(e.get(f)) for f in FIELDS}})
    return pd.DataFrame(rows, columns=["msg_offset", "pos", *FIELDS])


def typed(parsed: pd.DataFrame) -> pd.DataFrame:
    out = parsed[["msg_offset", "pos"]].copy()
    for f in FIELDS:
        col = parsed[f]
        if f in DOUBLES:
            out[f] = [_number(t) for t in col]
        elif f == "steps":
            vals = []
            for t in col:
                d = _number(t)
                vals.append(None if d is None or not (-(2**31) <= math.trunc(d) < 2**31) else math.trunc(d))
            out[f] = pd.array(vals, dtype="Int64")
        elif f == "date":
            out[f] = [_date(t) for t in col]
        else:
            out[f] = col
    out["present"] = out[FIELDS].notna().sum(axis=1)
    return out


def _time(date, hour):
    if date is None or hour is None or not (0 <= hour < 24):
        return None
    return dt.datetime(date.year, date.month, date.day, int(math.floor(hour)))


def ingest(messages: pd.DataFrame) -> pd.DataFrame:
    t = typed(parse(messages))
    keep = (t["present"] >= 5) & t["id"].notna() & t["date"].notna() & t["hour"].notna()
    t = t[keep].drop(columns="present").copy()
    t["time"] = [_time(d, h) for d, h in zip(t["date"], t["hour"])]
    return t.reset_index(drop=True)


def quartile(values, p):
    vals = sorted(values)
    n = len(vals)
    if n == 0:
        return None
    for i, v in enumerate(vals, start=1):
        if i * 4 >= p * n:
            return v
    return vals[-1]


def _mode(values, default, count_missing=True):
    counts = {}
    for v in values:
        if v is None and not count_missing:
            continue
        counts[v] = counts.get(v, 0) + 1
    if not counts:
        return default
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0][0]
    return default if best is None else best


def _clip(v, lo, hi):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hi is not None and v > hi:
        return hi
    if lo is not None and v < lo:
        return lo
    return v


def _present(series):
    return [float(v) for v in series if v is not None and not pd.isna(v)]


def clean(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """Clip and fill every group; bmi gaps are left for the caller to check."""
    out = []
    for _, g in group_rows(rows, by):
        g = g.copy()
        for c in IQR:
            vals = _present(g[c])
            q1, q3 = quartile(vals, 1), quartile(vals, 3)
            lo = hi = None
            if q1 is not None:
                lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            g[c] = [_clip(None if pd.isna(v) else float(v), lo, hi) for v in g[c]]
        vals = _present(g["bpm"])
        lo = hi = None
        if len(vals) >= 2:
            m = sum(vals) / len(vals)
            sd = math.sqrt(sum((x - m) ** 2 for x in vals) / (len(vals) - 1))
            lo, hi = m - 3 * sd, m + 3 * sd
        g["bpm"] = [_clip(None if pd.isna(v) else float(v), lo, hi) for v in g["bpm"]]
        for c in MEANS:
            vals = _present(g[c])
            mean = sum(vals) / len(vals) if vals else 0.0
            g[c] = [mean if v is None or pd.isna(v) else float(v) for v in g[c]]
        for c, d in MODE_DEFAULTS.items():
            vals = [None if pd.isna(v) else v for v in g[c]]
            fill = _mode(vals, d)
            g[c] = [fill if v is None else v for v in vals]
        out.append(g)
    return pd.concat(out, ignore_index=True) if out else rows.iloc[0:0]


def message_problem(value):
    if value is None:
        return "null_value"
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if isinstance(obj, dict):
        return None
    if not isinstance(obj, list):
        return "not_array"
    if not obj:
        return "empty_array"
    if any(not isinstance(e, dict) for e in obj):
        return "bad_element"
    return None


def rejected(messages: pd.DataFrame) -> pd.DataFrame:
    t = typed(parse(messages))
    raw = parse(messages)
    keys_missing = t["id"].isna() | t["date"].isna() | t["hour"].isna()
    reason = [
        "sparse" if p < 5 else ("missing_key" if k else None) for p, k in zip(t["present"], keys_missing)
    ]
    out = pd.DataFrame({"msg_offset": t["msg_offset"], "pos": t["pos"], "id": raw["id"], "present": t["present"], "reason": reason})
    return out[out["reason"].notna()].reset_index(drop=True)


def _cell(v):
    return None if v is None or v is pd.NaT or (not isinstance(v, str) and pd.isna(v)) else v


def group_rows(rows: pd.DataFrame, by: list[str]):
    """(key tuple, rows) per group; a null key value forms its own group."""
    if not by:
        return [((), rows)]
    index: dict = {}
    for i, key in zip(rows.index, zip(*[rows[b] for b in by])):
        index.setdefault(tuple(_cell(k) for k in key), []).append(i)
    return [(k, rows.loc[ix]) for k, ix in index.items()]


def iqr_report(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    out = []
    for key, g in group_rows(rows, by):
        key = key if isinstance(key, tuple) else (key,)
        for c in IQR:
            vals = _present(g[c])
            q1, q3 = quartile(vals, 1), quartile(vals, 3)
            lo = hi = None
            if q1 is not None:
                lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            out.append({**dict(zip(by, key)), "measure": c, "n": len(vals), "q1": q1, "q3": q3, "lower": lo, "upper": hi})
    return pd.DataFrame(out)


def sigma_report(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    out = []
    for key, g in group_rows(rows, by):
        key = key if isinstance(key, tuple) else (key,)
        vals = _present(g["bpm"])
        n = len(vals)
        mean = sum(vals) / n if n else None
        sd = math.sqrt(sum((x - mean) ** 2 for x in vals) / (n - 1)) if n >= 2 else None
        lo = mean - 3 * sd if sd is not None else None
        hi = mean + 3 * sd if sd is not None else None
        out.append({**dict(zip(by, key)), "n": n, "mean": mean, "sd": sd, "lower": lo, "upper": hi})
    return pd.DataFrame(out)


def modes_report(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    out = []
    for key, g in group_rows(rows, by):
        key = key if isinstance(key, tuple) else (key,)
        rec = dict(zip(by, key))
        for c, d in MODE_DEFAULTS.items():
            vals = [None if pd.isna(v) else v for v in g[c]]
            rec[f"{c}_mode"] = _mode(vals, d)
            rec[f"missing_{c}"] = sum(v is None for v in vals)
        out.append(rec)
    return pd.DataFrame(out)[[*by, "gender_mode", "age_mode", "missing_gender", "missing_age"]]


def fill_means(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    cleaned_keep = clean_clip_only(rows, by)
    out = []
    for key, g in group_rows(cleaned_keep, by):
        key = key if isinstance(key, tuple) else (key,)
        rec = dict(zip(by, key))
        for c in MEANS:
            vals = _present(g[c])
            rec[c] = sum(vals) / len(vals) if vals else 0.0
        out.append(rec)
    return pd.DataFrame(out)


def clean_clip_only(rows: pd.DataFrame, by: list[str], iqr=True, sigma=True) -> pd.DataFrame:
    out = []
    for _, g in group_rows(rows, by):
        g = g.copy()
        if iqr:
            for c in IQR:
                vals = _present(g[c])
                q1, q3 = quartile(vals, 1), quartile(vals, 3)
                lo = hi = None
                if q1 is not None:
                    lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
                g[c] = [_clip(None if pd.isna(v) else float(v), lo, hi) for v in g[c]]
        if sigma:
            vals = _present(g["bpm"])
            lo = hi = None
            if len(vals) >= 2:
                m = sum(vals) / len(vals)
                sd = math.sqrt(sum((x - m) ** 2 for x in vals) / (len(vals) - 1))
                lo, hi = m - 3 * sd, m + 3 * sd
            g["bpm"] = [_clip(None if pd.isna(v) else float(v), lo, hi) for v in g["bpm"]]
        out.append(g)
    return pd.concat(out, ignore_index=True) if out else rows.iloc[0:0]


def late_messages(rows: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
    hours = rows[rows["time"].notna()].groupby("msg_offset")["time"].max()
    part = dict(zip(messages["msg_offset"], messages["msg_partition"]))
    out = []
    items = sorted(hours.items())
    for off, h in items:
        earlier = [h2 for o2, h2 in items if o2 < off and part[o2] == part[off]]
        if earlier and max(earlier) > h:
            m = max(earlier)
            out.append({"msg_offset": off, "message_hour": h, "max_earlier_hour": m, "hours_behind": int((m - h).total_seconds() // 3600)})
    return pd.DataFrame(out, columns=["msg_offset", "message_hour", "max_earlier_hour", "hours_behind"])


HISTORY_MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def history_trim(history: pd.DataFrame) -> pd.DataFrame:
    """Typed, 11 fields, integer hour in 0..23, time, rows from the first calories hour on."""
    rows = []
    for r in history.itertuples(index=False):
        rec = r._asdict()

        def txt(c):
            v = rec.get(c)
            return None if v is None or v in HISTORY_MISSING else v

        date, hour = _date(txt("date")), _number(txt("hour"))
        if date is None or hour is None:
            continue
        h = math.trunc(hour)
        if not 0 <= h <= 23:
            continue
        out = {"row_index": rec["row_index"], "id": txt("id"), "temperature": _number(txt("temperature")), "date": date, "hour": h}
        for c in ("calories", "distance", "bpm", "steps"):
            out[c] = _number(txt(c))
        for c in ("age", "gender", "bmi"):
            out[c] = txt(c)
        out["time"] = dt.datetime(date.year, date.month, date.day, h)
        rows.append(out)
    df = pd.DataFrame(rows)
    cal = df[df["calories"].notna()]
    if cal.empty:
        return df.iloc[0:0]
    return df[df["time"] >= cal["time"].min()].reset_index(drop=True)
