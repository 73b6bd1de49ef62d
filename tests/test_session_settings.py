"""Results do not depend on ANSI mode or the session time zone."""

from __future__ import annotations

import os

from vitalclean.plans import history_jobs as hj
from vitalclean.plans import topic_jobs as tj


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ansi_mode_and_time_zone_do_not_change_results(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        base = (_rows(tj.ingest_topic_readings(spark, folder)), _rows(hj.trim_history_leading_hours(spark, folder)))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = (_rows(tj.ingest_topic_readings(spark, folder)), _rows(hj.trim_history_leading_hours(spark, folder)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert base == other
