"""Cleaned readings appended to an existing wide-column table."""

from __future__ import annotations

from collections import Counter

import pytest

from vitalclean.plans import topic_jobs
from vitalclean.sources.sinks import ParquetTable


def test_rows_are_added_to_a_table_that_is_there(spark, odd, tmp_path):
    table = ParquetTable(str(tmp_path), "healthcare", "readings")
    with pytest.raises(LookupError, match="healthcare.readings"):
        topic_jobs.append_clean_to_wide_table(spark, odd, table)
    assert not list(tmp_path.iterdir())

    cleaned = topic_jobs.clean_topic_by_hour(spark, odd)
    cleaned.limit(0).write.parquet(table.path)
    appended = topic_jobs.append_clean_to_wide_table(spark, odd, table)
    topic_jobs.append_clean_to_wide_table(spark, odd, table)

    def rows(df):
        return Counter(repr((r.msg_offset, r.pos, r.id, r.time, r.gender, r.age, r.bmi)) for r in df.collect())

    assert rows(appended) == rows(cleaned)
    assert rows(table.read(spark)) == rows(cleaned) + rows(cleaned)


def test_a_table_with_other_columns_is_left_as_it_is(spark, odd, tmp_path):
    table = ParquetTable(str(tmp_path), "healthcare", "readings")
    spark.range(1).write.parquet(table.path)
    with pytest.raises(ValueError, match="columns"):
        topic_jobs.append_clean_to_wide_table(spark, odd, table)
    assert table.read(spark).count() == 1
