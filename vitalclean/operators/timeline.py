"""Hourly timelines of wearers, and the sessions in which a device kept reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = "INTERVAL '1' HOUR"


def unite_hours(
    sources: Mapping[str, DataFrame], measures: Sequence[str], keys: Sequence[str] = ("id", "time")
) -> DataFrame:
    """One row per key found in any source, from the first source that holds it.

    ``sources`` come best first.  Within a source, rows that agree in keys and
    ``measures`` count once; a NaN measure is missing.  Rows with a null key
    are left out.  Returns the keys, ``source``, ``readings`` (rows of that
    source, copies counted once) and the mean of each measure over them.

    Copies are dropped by one aggregation and all sources are summed side by
    side in a second, so a key's rows are combined before they are shuffled.
    """
    keys, names = list(keys), list(sources)

    def tagged(i: int, rows: DataFrame) -> DataFrame:
        values = [F.nanvl(F.col(m).cast("double"), F.lit(None)).alias(m) for m in measures]
        return rows.dropna(subset=keys).select(*keys, F.lit(i).alias("_source"), *values)

    rows = reduce(DataFrame.unionByName, [tagged(i, sources[s]) for i, s in enumerate(names)]).distinct()
    sums = []
    for i in range(len(names)):
        own = F.col("_source") == i
        sums.append(F.count(F.when(own, 1)).alias(f"_n{i}"))
        sums += [F.avg(F.when(own, F.col(m))).alias(f"_{m}{i}") for m in measures]
    wide = rows.groupBy(*keys).agg(*sums)

    def best(column) -> Column:
        return F.coalesce(*[F.when(F.col(f"_n{i}") > 0, F.struct(column(i).alias("v"))) for i in range(len(names))])["v"]

    return wide.select(
        *keys,
        best(lambda i: F.lit(names[i])).alias("source"),
        best(lambda i: F.col(f"_n{i}")).alias("readings"),
        *[best(lambda i, m=m: F.col(f"_{m}{i}")).alias(m) for m in measures],
    )


def _numbered_runs(rows: DataFrame, order: Window, start: str, last_end: Column, gap: str) -> DataFrame:
    """Number the runs of ``rows`` in which each starts within ``gap`` of the end before it."""
    fresh = F.coalesce((F.col(start) - last_end > F.expr(gap)).cast("int"), F.lit(1))
    return rows.withColumn("_fresh", fresh).withColumn("_run", F.sum("_fresh").over(order))


def sessions(
    rows: DataFrame, by: Sequence[str] = ("id",), time: str = "time", gap: str = HOUR, stretch: str = "month"
) -> DataFrame:
    """The longest runs of rows in which each comes at most ``gap`` after the one before.

    Returns ``by``, ``started``, ``ended``, ``hours`` (rows in the run) and
    ``silent_hours``: whole hours from the end of the run before, null for the
    first.  Rows are first joined into runs within each ``stretch`` of the
    calendar, so that one long history is many tasks; only those runs, far
    fewer than the rows, are then stitched across the edges.
    """
    by = list(by)
    parts = [*by, "_stretch"]
    cut = rows.select(*by, F.col(time).alias("_at"), F.trunc(F.to_date(time), stretch).alias("_stretch"))
    order = Window.partitionBy(*parts).orderBy("_at")
    runs = _numbered_runs(cut, order, "_at", F.lag("_at").over(order), gap).groupBy(*parts, "_run").agg(
        F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.count(F.lit(1)).alias("_rows")
    )
    order = Window.partitionBy(*by).orderBy("_from")
    whole = _numbered_runs(runs.drop("_run"), order, "_from", F.lag("_to").over(order), gap).groupBy(*by, "_run").agg(
        F.min("_from").alias("started"), F.max("_to").alias("ended"), F.sum("_rows").alias("hours")
    )
    silence = F.col("started") - F.lag("ended").over(Window.partitionBy(*by).orderBy("started"))
    return whole.withColumn("_silence", silence).select(
        *by, "started", "ended", "hours", F.expr("CAST(CAST(_silence AS INTERVAL HOUR) AS BIGINT)").alias("silent_hours")
    )
