"""Per-group statistics that drive clipping and gap filling.

``by`` names the columns that define a statistics group; ``by=()`` is the
whole input.  Every statistic is an aggregation with map-side partial
aggregation, so a hot group (one shared device id can hold a large share of
all rows) is reduced on the executors before anything is shuffled, and no
group is ever collected into one buffer:

* quartiles go through a (group, measure, value) count table and a running
  count, which is exact.  For a large input the table is cut into narrow value
  ranges, and only the ranges that hold a quartile are ranked;
  ``rel_error > 0`` uses the fixed-size quantile sketch of
  ``percentile_approx`` instead;
* moments, means and counts are algebraic;
* modes count (group, label) pairs, then keep the best pair per group;
* the seeded draw keeps, per group, the label with the smallest seeded hash.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalclean.functions import key_eq
from vitalclean.workspace import is_large

# Spark's quantile sketch can exceed its nominal rank error slightly after
# merging partial summaries; building it this many times tighter keeps the
# stated bound.
SKETCH_MARGIN = 4

# Value ranges for each doubling of a value: a range is about 0.3 % wide, and
# no group can have more than some 500,000 of them.
RANGES_PER_DOUBLING = 256

# How ``running_quartiles`` are brought together for a group.
QUARTILE_AGGS = {"n": "max", "q1": "min", "q3": "min"}


def sketch_accuracy(rel_error: float) -> int:
    """``percentile_approx`` accuracy that guarantees rank error ``rel_error``."""
    return max(1, int(math.ceil(SKETCH_MARGIN / rel_error)))


def _long_measures(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Stack ``cols`` into (by..., measure, v) with ``v`` as double."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])
    )
    return df.select(*by, stacked.alias("_m")).select(*by, "_m.measure", "_m.v")


def batch_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def running_quartiles(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Each counted value with its group's present count ``n``, and as ``q1`` and ``q3`` where it reaches that quartile.

    The smallest ``q1`` and ``q3`` of a group are its exact quartiles.  One
    task ranks all distinct values of a group; ``counted_quartiles`` spreads
    them.
    """
    v = F.col(value)
    present = F.when(v.isNotNull(), F.col(count)).otherwise(0)
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(v.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("*", F.sum(present).over(upto).alias("_cum"), F.sum(present).over(whole).alias("n"))
    marks = {f"q{q}": F.when(F.col("_cum") * 4 >= F.col("n") * q, v) for q in (1, 3)}
    return ranked.withColumns(marks).drop("_cum")


def counted_quartiles(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Exact quartiles of each group from a table of its distinct values and their counts.

    One row per group: ``n`` present values, ``q1`` and ``q3``.  The values
    are summed up by range, the running count over the ranges tells which
    ones hold the quartiles, and only the values of those are ranked.  So a
    group with very many distinct values is never sorted by one task.
    """
    keys = list(keys)
    v = F.col(value)
    # Never falls as the value grows, so all values of a range follow those of the ranges before it.
    ranges = F.signum(v) * F.rint(F.log2(F.abs(v) + 1) * RANGES_PER_DOUBLING)
    cut = counts.select(*keys, v.alias("_v"), F.when(v.isNotNull(), F.col(count)).otherwise(0).alias("_c"), ranges.alias("_range"))
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(F.col("_range").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (
        cut.groupBy(*keys, "_range")
        .agg(F.sum("_c").alias("_held"))
        .select(*keys, "_range", "_held", F.sum("_held").over(upto).alias("_cum"), F.sum("_held").over(whole).alias("n"))
    )
    # The first range that reaches the quartile; that of the nulls only where nothing is present.
    place = F.struct("_cum", F.col("_range").isNull().alias("none"), "_range", (F.col("_cum") - F.col("_held")).alias("before"))
    quarters = (1, 3)
    found = summed.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.array(*[F.struct(F.lit(q).alias("quarter"), F.min(F.when(F.col("_cum") * 4 >= F.col("n") * q, place)).alias("at")) for q in quarters]).alias("_q"),
    )
    names = [f"_k{i}" for i in range(len(keys))]
    marks = found.select(*[F.col(k).alias(name) for k, name in zip(keys, names)], "n", F.explode("_q").alias("_q")).select(
        *names, "n", "_q.quarter", F.col("_q.at._range").alias("_at"), F.col("_q.at.before").alias("_before")
    )
    inside = cut.join(marks, key_eq(cut, marks, [*keys, "_range"], [*names, "_at"]), "inner")
    order = Window.partitionBy(*keys, "quarter").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(*keys, "n", "quarter", "_v", (F.col("_before") + F.sum("_c").over(order)).alias("_cum"))
    reached = F.col("_cum") * 4 >= F.col("n") * F.col("quarter")
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"), *[F.min(F.when(reached & (F.col("quarter") == q), F.col("_v"))).alias(f"q{q}") for q in quarters]
    )


def quartiles(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), rel_error: float = 0.0) -> DataFrame:
    """First and third quartiles of the present values of each column.

    One row per (group, measure): ``n`` present values, ``q1`` and ``q3``.
    Exact quartiles are the smallest value with at least 25% (75%) of the
    present values at or below it, always an observed value.  With
    ``rel_error > 0`` each quartile is an observed value whose rank is
    within ``rel_error * n`` of the exact one.  No present value gives null
    quartiles and ``n = 0``.
    """
    by = list(by)
    long = _long_measures(df, cols, by)
    if rel_error > 0:
        accuracy = sketch_accuracy(rel_error)
        agg = long.groupBy(*by, "measure").agg(
            F.count("v").alias("n"),
            F.percentile_approx("v", [0.25, 0.75], accuracy).alias("_q"),
        )
        return agg.select(*by, "measure", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    counts = long.groupBy(*by, "measure", "v").agg(F.count(F.lit(1)).alias("_c"))
    keys = [*by, "measure"]
    if is_large(df):
        return counted_quartiles(counts, keys, "v", "_c")
    return running_quartiles(counts, keys, "v", "_c").groupBy(*keys).agg(*[getattr(F, f)(c).alias(c) for c, f in QUARTILE_AGGS.items()])


def iqr_fences(quarts: DataFrame, k: float = 3.0) -> DataFrame:
    """Add ``lower = q1 - k*IQR`` and ``upper = q3 + k*IQR``."""
    iqr = F.col("q3") - F.col("q1")
    return quarts.withColumns({"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr})


def moments(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 3.0) -> DataFrame:
    """Present count, mean, sample deviation and the ``k``-sigma bounds.

    Fewer than two values give a null deviation and null bounds.
    """
    sd = F.stddev_samp(col)
    mean = F.avg(col)
    return df.groupBy(*by).agg(
        F.count(col).alias("n"),
        mean.alias("mean"),
        sd.alias("sd"),
        (mean - F.lit(k) * sd).alias("lower"),
        (mean + F.lit(k) * sd).alias("upper"),
    )


def column_means(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), default: float = 0.0) -> DataFrame:
    """Mean of present values per column, ``default`` when there are none."""
    return df.groupBy(*by).agg(
        *[F.coalesce(F.avg(c).cast("double"), F.lit(float(default))).alias(c) for c in cols]
    )


def mode_struct(count_col: str = "_c", value_col: str = "v"):
    """Ordering key of a (value, count) pair: highest count, present, smallest."""
    return F.struct(
        (-F.col(count_col)).alias("neg_count"),
        F.col(value_col).isNull().alias("missing"),
        F.col(value_col).alias("value"),
    )


def column_modes(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    count_missing: bool = True,
) -> DataFrame:
    """Most frequent value of each label column, one row per (group, field).

    ``mode`` is the winner: highest count, then a present value over the
    missing one, then the smallest text by code point.  With
    ``count_missing`` the missing value competes as one value and can win
    (``mode`` is then null); otherwise only present values compete.
    ``missing`` counts the rows where the field is null.
    """
    by = list(by)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("v")) for c in cols]))
    long = df.select(*by, stacked.alias("_m")).select(*by, "_m.field", "_m.v")
    counts = long.groupBy(*by, "field", "v").agg(F.count(F.lit(1)).alias("_c"))
    key = mode_struct()
    if not count_missing:
        key = F.when(F.col("v").isNotNull(), key)
    best = counts.groupBy(*by, "field").agg(
        F.min(key).alias("_best"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("missing"),
    )
    return best.select(*by, "field", F.col("_best.value").alias("mode"), "missing")


def seeded_draw(col: str, by: Sequence[str] = (), seed: int = 0):
    """Aggregate: one present value of ``col``, drawn by a seeded hash.

    Every distinct present value has the same chance, whatever its count,
    because duplicates share a hash; the same input and seed give the same
    value, and no present value gives null.
    """
    order = F.xxhash64(F.lit(int(seed)), *[F.col(b) for b in by], F.col(col))
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def value_domain(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct present values of ``col`` per group, with their row counts."""
    return df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("readings"))


def widen(long: DataFrame, by: Sequence[str], key: str, names: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """Pivot a (by..., key, values...) table to one row per group.

    ``values`` maps a value column to the suffix of its wide columns, named
    ``{name}_{suffix}`` for each ``name`` in ``names``.
    """
    aggs = [
        F.max(F.when(F.col(key) == F.lit(n), F.col(v))).alias(f"{n}_{suffix}")
        for n in names
        for v, suffix in values.items()
    ]
    return long.groupBy(*by).agg(*aggs)


def top_values(df: DataFrame, col: str, by: Sequence[str] = (), k: int = 1) -> DataFrame:
    """The ``k`` most frequent values of ``col`` per group, with their counts.

    Ties go to the smaller value.  The ranking window runs over the
    (group, value) count table, not over the rows.
    """
    by, order = list(by), [F.col("count").desc(), F.col(col).asc_nulls_last()]
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("count"))
    if not by:
        # Each task hands on its own k best, so one task ranks few rows.
        counts = counts.orderBy(*order).limit(int(k))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= int(k))
