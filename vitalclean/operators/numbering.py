"""Numbering the rows of large groups with many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalclean.workspace import attach, materialize

# A group's rows are numbered in at most so many pieces.
PIECES = 256


def numbered_rows(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` with ``number``, gapless from 0 within each group, and the group's ``total``.

    A group is cut by the tasks that wrote its rows out, each piece is counted
    and numbered on its own and starts where the pieces before it end, so no
    task handles a whole group.  Null keys are equal, and identical rows get
    numbers of their own.
    """
    by = list(by)
    staged = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    cut = staged.withColumn("_piece", (F.shiftright("_row", 33) % PIECES).cast("int"))
    counts = cut.groupBy(*by, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *by, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("total")
    )
    within = F.row_number().over(Window.partitionBy(*by, "_piece").orderBy("_row")) - 1
    placed = attach(cut.withColumn("_at", within), starts, [*by, "_piece"])
    return placed.withColumn("number", F.col("_start") + F.col("_at")).select(*rows.columns, "number", "total")
