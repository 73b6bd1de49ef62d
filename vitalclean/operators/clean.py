"""Outlier clipping and gap filling, per statistics group.

Statistics are computed as small per-group tables and joined back to the rows
(``vitalclean.workspace.attach``), so the rows themselves are never shuffled
by group and a group of any size is handled the same way.  Clipping replaces
a value beyond a fence by that fence; it never drops a row and leaves nulls
alone.  ``clean_readings`` fuses the whole cleaner into two statistics
rounds: fences, modes and draws first, then the means of the clipped values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalclean.functions import clip, key_eq
from vitalclean.operators.stats import (
    column_means,
    column_modes,
    counted_quartiles,
    iqr_fences,
    mode_struct,
    quartiles,
    running_quartiles,
    seeded_draw,
    sketch_accuracy,
    widen,
)
from vitalclean.spec import HEALTH, ReadingSpec
from vitalclean.workspace import MAX_BROADCAST_ROWS, attach, attach_measured, is_large


def iqr_bounds(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = 3.0, rel_error: float = 0.0) -> DataFrame:
    """Wide fences: one row per group with ``{col}_lo`` and ``{col}_hi``."""
    fences = iqr_fences(quartiles(df, cols, by, rel_error), k)
    return widen(fences, by, "measure", cols, {"lower": "lo", "upper": "hi"})


def sigma_bound_aggs(cols: Sequence[str], k: float = 3.0) -> list:
    aggs = []
    for c in cols:
        mean, sd = F.avg(c), F.stddev_samp(c)
        aggs += [(mean - F.lit(k) * sd).alias(f"{c}_lo"), (mean + F.lit(k) * sd).alias(f"{c}_hi")]
    return aggs


def sigma_bounds(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = 3.0) -> DataFrame:
    """Wide ``k``-sigma bounds around the mean; under two values, null."""
    return df.groupBy(*by).agg(*sigma_bound_aggs(cols, k))


def _apply_clip(df: DataFrame, cols: Sequence[str], as_double: bool) -> dict:
    out = {}
    for c in cols:
        v = F.col(c).cast("double") if as_double else F.col(c)
        out[c] = clip(v, F.col(f"{c}_lo"), F.col(f"{c}_hi"))
    return out


def clip_iqr(
    df: DataFrame,
    cols: Sequence[str] = HEALTH.iqr_cols,
    by: Sequence[str] = (),
    k: float = HEALTH.iqr_k,
    rel_error: float = 0.0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Clip ``cols`` to [Q1 - k*IQR, Q3 + k*IQR] of their group; clipped columns become double."""
    joined = attach(df, iqr_bounds(df, cols, by, k, rel_error), by, max_broadcast_rows)
    return joined.withColumns(_apply_clip(joined, cols, True)).select(*df.columns)


def clip_sigma(
    df: DataFrame,
    cols: Sequence[str] = HEALTH.sigma_cols,
    by: Sequence[str] = (),
    k: float = HEALTH.sigma_k,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Clip ``cols`` to mean +- k sample deviations of their group."""
    joined = attach(df, sigma_bounds(df, cols, by, k), by, max_broadcast_rows)
    return joined.withColumns(_apply_clip(joined, cols, False)).select(*df.columns)


def impute_mean(
    df: DataFrame,
    cols: Sequence[str] = HEALTH.mean_cols,
    by: Sequence[str] = (),
    default: float = HEALTH.mean_default,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fill gaps with the group mean of present values, ``default`` if none."""
    means = column_means(df, cols, by, default).withColumnsRenamed({c: f"{c}_fill" for c in cols})
    joined = attach(df, means, by, max_broadcast_rows)
    return joined.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"{c}_fill")) for c in cols}).select(*df.columns)


def mode_fills(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), count_missing: bool = True) -> DataFrame:
    """Wide modes: one row per group with ``{col}_fill`` (null if missing won)."""
    return widen(column_modes(df, cols, by, count_missing), by, "field", cols, {"mode": "fill"})


def impute_mode(
    df: DataFrame,
    defaults: Mapping[str, str] = HEALTH.modes,
    by: Sequence[str] = (),
    count_missing: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fill label gaps with the group mode; the default when missing wins or nothing is present."""
    cols = list(defaults)
    joined = attach(df, mode_fills(df, cols, by, count_missing), by, max_broadcast_rows)
    fills = {c: F.coalesce(F.col(c), F.col(f"{c}_fill"), F.lit(defaults[c])) for c in cols}
    return joined.withColumns(fills).select(*df.columns)


def draw_fills(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), seed: int = 0) -> DataFrame:
    present = df.select(*by, *cols).distinct()
    return present.groupBy(*by).agg(*[seeded_draw(c, by, seed).alias(f"{c}_fill") for c in cols])


def impute_draw(
    df: DataFrame,
    cols: Sequence[str] = HEALTH.draw_cols,
    by: Sequence[str] = (),
    seed: int = 0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fill every gap of a group with one seeded draw from its distinct present values."""
    joined = attach(df, draw_fills(df, cols, by, seed), by, max_broadcast_rows)
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}_fill")) for c in cols}).select(*df.columns)


def impute_labels(df: DataFrame, spec: ReadingSpec = HEALTH, by: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """Fill the gaps of all label columns: modes and defaults for some, one draw per group for others."""
    frames = [mode_fills(df, list(spec.modes), by, True), draw_fills(df, spec.draw_cols, by, seed)]
    joined = attach(df, join_stats(frames, by), by)
    fills = {c: F.coalesce(F.col(c), F.col(f"{c}_fill"), F.lit(spec.modes.get(c))) for c in [*spec.modes, *spec.draw_cols]}
    return joined.withColumns(fills).select(*df.columns)


def join_stats(frames: Sequence[DataFrame], by: Sequence[str]) -> list[DataFrame]:
    """Join statistics tables that each hold one row per group.

    Whole-input statistics stay separate one-row tables; ``attach`` turns
    each into a scalar subquery.
    """
    by = list(by)
    if not by:
        return list(frames)
    out = frames[0]
    keys = [f"_k{i}" for i in range(len(by))]
    for other in frames[1:]:
        right = other.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], *[c for c in other.columns if c not in by])
        out = out.join(right, key_eq(out, right, by, keys), "inner").drop(*keys)
    return [out]


def _value_counts(df: DataFrame, spec: ReadingSpec, by: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """One count table for every statistic that depends on value frequencies.

    Rows are (by..., m, x, s, c): measure or label name ``m``, its numeric
    value ``x`` or text value ``s``, and how many rows hold it.  Measures
    clipped by quartiles and the label columns have few distinct values per
    group, so map-side aggregation shrinks this table before the shuffle.
    """
    labels = list(spec.modes) + [c for c in spec.draw_cols if c not in spec.modes]
    parts = [F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("x"), F.lit(None).cast("string").alias("s")) for c in numeric]
    parts += [F.struct(F.lit(c).alias("m"), F.lit(None).cast("double").alias("x"), F.col(c).alias("s")) for c in labels]
    long = df.select(*by, F.explode(F.array(*parts)).alias("_v")).select(*by, "_v.m", "_v.x", "_v.s")
    return long.groupBy(*by, "m", "x", "s").agg(F.count(F.lit(1)).alias("c"))


def _frequency_stats(df: DataFrame, spec: ReadingSpec, by: Sequence[str], seed: int, count_missing: bool, exact: bool) -> DataFrame:
    """Exact quartile fences, label modes and label draws of each group, in one wide row."""
    by = list(by)
    numeric = list(spec.iqr_cols) if exact else []
    counts = _value_counts(df, spec, by, numeric)
    rows, aggs = counts, []
    if numeric and is_large(df):
        quarts = counted_quartiles(counts.where(F.col("m").isin(numeric)), [*by, "m"], "x", "c")
        rows = counts.where(~F.col("m").isin(numeric)).select(*by, "m", "s", "c").unionByName(quarts, allowMissingColumns=True)
    elif numeric:
        rows = running_quartiles(counts, [*by, "m"], "x", "c")
    for c in numeric:
        aggs += [F.min(F.when(F.col("m") == c, F.col(q))).alias(f"_{c}_{q}") for q in ("q1", "q3")]
    for c in spec.modes:
        key = mode_struct("c", "s")
        cond = F.col("m") == c
        if not count_missing:
            cond = cond & F.col("s").isNotNull()
        aggs.append(F.min(F.when(cond, key)).alias(f"_{c}_best"))
    for c in spec.draw_cols:
        order = F.xxhash64(F.lit(int(seed)), *[F.col(b) for b in by], F.col("s"))
        aggs.append(F.min_by(F.col("s"), F.when((F.col("m") == c) & F.col("s").isNotNull(), order)).alias(f"{c}_fill"))
    wide = rows.groupBy(*by).agg(*aggs)
    out = [F.col(b) for b in by]
    k = F.lit(spec.iqr_k)
    for c in numeric:
        q1, q3 = F.col(f"_{c}_q1"), F.col(f"_{c}_q3")
        out += [(q1 - k * (q3 - q1)).alias(f"{c}_lo"), (q3 + k * (q3 - q1)).alias(f"{c}_hi")]
    out += [F.col(f"_{c}_best.value").alias(f"{c}_fill") for c in spec.modes]
    out += [F.col(f"{c}_fill") for c in spec.draw_cols]
    return wide.select(*out)


def _row_stats(df: DataFrame, spec: ReadingSpec, by: Sequence[str], rel_error: float) -> DataFrame:
    """Sigma bounds (and sketch quartile fences when approximate), one pass over the rows."""
    aggs = sigma_bound_aggs(spec.sigma_cols, spec.sigma_k)
    post = [F.col(c) for c in [*by]] + [F.col(f"{c}_{e}") for c in spec.sigma_cols for e in ("lo", "hi")]
    if rel_error > 0:
        accuracy = sketch_accuracy(rel_error)
        k = F.lit(spec.iqr_k)
        for c in spec.iqr_cols:
            aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(f"_{c}_q"))
            q1, q3 = F.col(f"_{c}_q")[0], F.col(f"_{c}_q")[1]
            post += [(q1 - k * (q3 - q1)).alias(f"{c}_lo"), (q3 + k * (q3 - q1)).alias(f"{c}_hi")]
    return df.groupBy(*by).agg(*aggs).select(*post)


def first_round_stats(
    df: DataFrame,
    spec: ReadingSpec = HEALTH,
    by: Sequence[str] = (),
    rel_error: float = 0.0,
    seed: int = 0,
    count_missing: bool = True,
) -> list[DataFrame]:
    """Fences, label modes and draws of each group, in one wide row.

    Two aggregations over the rows: a value-count table (exact quartiles,
    modes, draws) and a moments pass (sigma bounds, and sketch quartiles when
    ``rel_error > 0``).
    """
    freq = _frequency_stats(df, spec, by, seed, count_missing, exact=rel_error <= 0)
    rows = _row_stats(df, spec, by, rel_error)
    return join_stats([freq, rows], by)


def clip_bounds(
    df: DataFrame,
    spec: ReadingSpec = HEALTH,
    by: Sequence[str] = (),
    rel_error: float = 0.0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows with their group's fences attached as ``{col}_lo`` and ``{col}_hi``."""
    frames = [
        iqr_bounds(df, spec.iqr_cols, by, spec.iqr_k, rel_error),
        sigma_bounds(df, spec.sigma_cols, by, spec.sigma_k),
    ]
    return attach(df, join_stats(frames, by), by, max_broadcast_rows)


def clipped_readings(
    df: DataFrame,
    spec: ReadingSpec = HEALTH,
    by: Sequence[str] = (),
    rel_error: float = 0.0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Interquartile and sigma clipping of a group, no gap filled."""
    joined = clip_bounds(df, spec, by, rel_error, max_broadcast_rows)
    clipped = {**_apply_clip(joined, spec.iqr_cols, True), **_apply_clip(joined, spec.sigma_cols, False)}
    return joined.withColumns(clipped).select(*df.columns)


def clean_readings(
    df: DataFrame,
    spec: ReadingSpec = HEALTH,
    by: Sequence[str] = (),
    rel_error: float = 0.0,
    seed: int = 0,
    count_missing: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The whole cleaner; keeps every row and every column.

    Round one: interquartile fences of ``spec.iqr_cols``, sigma bounds of
    ``spec.sigma_cols`` (mean and deviation before clipping), the label
    modes and the seeded label draws.  Round two: the means of the clipped
    values.  Gaps then take the means, modes (the default when missing
    wins) and draws; clipped columns become double.
    """
    by = list(by)
    cols = df.columns
    stats = first_round_stats(df, spec, by, rel_error, seed, count_missing)
    joined, small = attach_measured(df, stats, by, max_broadcast_rows)
    clipped = joined.withColumns(
        {**_apply_clip(joined, spec.iqr_cols, True), **_apply_clip(joined, spec.sigma_cols, False)}
    )
    fill_cols = [c for c in joined.columns if c.endswith("_fill") and c not in cols]
    clipped = clipped.select(*cols, *fill_cols)
    means = column_means(clipped, spec.mean_cols, by, spec.mean_default).withColumnsRenamed(
        {c: f"{c}_mean" for c in spec.mean_cols}
    )
    # One row per group, narrower than the measured first-round table.
    filled, _ = attach_measured(clipped, means, by, max_broadcast_rows, known_small=small)
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col(f"{c}_mean")) for c in spec.mean_cols}
    fills.update({c: F.coalesce(F.col(c), F.col(f"{c}_fill"), F.lit(d)) for c, d in spec.mode_defaults})
    fills.update({c: F.coalesce(F.col(c), F.col(f"{c}_fill")) for c in spec.draw_cols})
    return filled.withColumns(fills).select(*cols)
