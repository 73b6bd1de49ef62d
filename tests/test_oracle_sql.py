"""Jobs compared with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from vitalclean.plans import history_jobs, store_jobs
from vitalclean.plans.oracles import ORACLE_SQL

JOBS = {
    "stored_marker_documents": store_jobs.stored_marker_documents,
    "repeated_stored_keys": store_jobs.repeated_stored_keys,
    "hourly_vitals_from_store": store_jobs.hourly_vitals_from_store,
    "daily_wearer_activity_from_store": store_jobs.daily_wearer_activity_from_store,
    "daily_vitals_by_facet": store_jobs.daily_vitals_by_facet,
    "load_history_typed": history_jobs.load_history_typed,
    "history_column_fill": history_jobs.history_column_fill,
    "trim_history_leading_hours": history_jobs.trim_history_leading_hours,
    "distinct_history_hours": history_jobs.distinct_history_hours,
    "first_calories_hour": history_jobs.first_calories_hour,
}
TABLES = ("reading_messages", "fitness_history", "stored_readings")


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("~null",)
    if hasattr(v, "item") and not isinstance(v, (str, bytes, pd.Timestamp)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_pydatetime().replace(tzinfo=None))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if isinstance(v, (bool, int)) and not isinstance(v, bool):
        return ("f", float(v))
    return (type(v).__name__, v)


def _rows(df: pd.DataFrame):
    return sorted(tuple(_canon(v) for v in row) for row in df.itertuples(index=False, name=None))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, which, name):
    folder = os.path.join(data_root, which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = con.execute(ORACLE_SQL[name]).df()
    got = JOBS[name](spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
