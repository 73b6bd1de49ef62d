"""Reading CSV exports exactly, and packing hours into messages of limited size."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from vitalclean.operators.history import HISTORY_COLUMNS, import_history, read_history
from vitalclean.operators.numbering import numbered_rows
from vitalclean.plans import history_jobs

# Made-up texts that are hard to carry through CSV.
NOTES = ["a,b", '"', '""', 'a"b', "\\", '\\"', '"\\', "a\nb", "a\r\nb", "\r", " x ", "\t", "#c", "'", "é😀 ", ' "a"\n,"b" ', "plain"]


def quoted(*cells):
    return ",".join('"' + c.replace('"', '""') + '"' for c in cells) + "\n"


def test_texts_survive_and_fields_are_found_by_name(spark, tmp_path):
    export = tmp_path / "export"
    export.mkdir()
    first = quoted("", "id", "device_note") + "".join(quoted(str(i), "a", n) for i, n in enumerate(NOTES))
    second = "﻿" + quoted("device_note", "", "id") + "".join(quoted(n, str(i), "b") for i, n in enumerate(NOTES))
    (export / "1.csv").write_bytes(first.encode())
    (export / "2.csv").write_bytes(second.encode())
    (export / "3.csv").write_bytes(quoted("id", "", "device_note").encode())
    rows = read_history(spark, str(export)).collect()
    assert sorted((r.id, int(r.row_index), r.device_note) for r in rows) == [(f, i, n) for f in "ab" for i, n in enumerate(NOTES)]


def test_import_types_the_export_in_order_of_time(spark, tmp_path):
    export = "row_index,id,date,hour,calories,age\n1,w,2026-01-02,5.0,NA,<30\n1,w,2026-01-02,5.0,NA,<30\n2,,2026-01-01,3,7.5,\n"
    (tmp_path / "export.csv").write_text(export)
    table = import_history(spark, str(tmp_path / "export.csv"), str(tmp_path / "table"))
    row = (1, "w", dt.date(2026, 1, 2), 5.0, None, "<30")
    assert [tuple(r) for r in table.coalesce(1).collect()] == [(2, None, dt.date(2026, 1, 1), 3.0, 7.5, None), row, row]
    assert table.columns == [c for c in HISTORY_COLUMNS if c in export.split("\n")[0].split(",")]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_split_messages_hold_every_reading_once(spark, data_root, which):
    folder = os.path.join(data_root, which)

    def readings(rows):
        return Counter((r.time, json.dumps(x, sort_keys=True)) for r in rows for x in json.loads(r.value))

    whole = history_jobs.prepare_history_messages(spark, folder).collect()
    sizes = {r.time: r.readings for r in whole}
    for most in (10, 1):
        parts = history_jobs.pack_messages_split(spark, folder, most).collect()
        assert readings(parts) == readings(whole)
        assert Counter(r.time for r in parts) == {t: -(-n // most) for t, n in sizes.items()}
        assert all(r.readings == len(json.loads(r.value)) <= most and 1 <= r.part <= r.parts == -(-sizes[r.time] // most) for r in parts)
        assert len({(r.time, r.part) for r in parts}) == len(parts)


def test_identical_rows_of_a_large_group_are_numbered_apart(spark):
    df = spark.createDataFrame([("a", 1)] * 500 + [(None, 2)] * 30 + [("b", 3)], "k string, v int").repartition(7)
    rows = numbered_rows(df, ["k"]).collect()
    for key, total in (("a", 500), (None, 30), ("b", 1)):
        assert sorted(r.number for r in rows if r.k == key) == list(range(total))
        assert {r.total for r in rows if r.k == key} == {total}
