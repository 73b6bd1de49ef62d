"""Alerts for readings outside a wearer's own historical range, raised once each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalclean.operators.ingest import ingest_readings
from vitalclean.spec import HEALTH, ReadingSpec
from vitalclean.workspace import attach

ALERT_KEYS = ("id", "date", "hour", "bpm")


def wearer_ranges(history: DataFrame, measure: str = "bpm", by: Sequence[str] = ("id",)) -> DataFrame:
    """``mean`` and sample deviation ``sd`` of a measure over each wearer's distinct history rows.

    Wearers with fewer than two present values have no range.  Whole rows are
    compared by two 64-bit hashes, so long texts in them aren't shuffled.
    """
    parts = [c for name in history.columns for c in (F.col(name).isNull(), F.col(name))]
    present = history.dropna(subset=[*by, measure])
    rows = present.select(*by, measure, *[F.xxhash64(F.lit(seed), *parts).alias(f"_h{seed}") for seed in (0, 1)]).distinct()
    stats = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(measure).alias("mean"), F.stddev_samp(measure).alias("sd")
    )
    return stats.where("_n > 1").drop("_n")


def out_of_range(readings: DataFrame, ranges: DataFrame, measure: str = "bpm", k: float = 3.0) -> DataFrame:
    """Readings above (``side`` high) or below (low) their wearer's mean by over ``k`` deviations.

    ``readings`` may be a stream; the ranges are a table that doesn't change
    while it runs, broadcast where its measured size allows.
    """
    joined = attach(readings, ranges, ["id"])
    value, reach = F.col(measure), F.lit(k) * F.col("sd")
    side = F.when(value > F.col("mean") + reach, F.lit("high")).when(value < F.col("mean") - reach, F.lit("low"))
    return joined.withColumn("side", side).where(F.col("side").isNotNull())


def stream_range_alerts(
    source: DataFrame,
    ranges: DataFrame,
    path: str,
    checkpoint: str,
    spec: ReadingSpec = HEALTH,
    trigger: dict | None = None,
):
    """Append an alert to ``path`` for each heart rate outside its wearer's range.

    A reading that arrives again, however much later, raises no second alert:
    the keys of all alerts raised are the query's state, kept without a time
    limit.  Only alerts are remembered, never ordinary readings, and the file
    sink commits each batch once, so a restart from the checkpoint adds nothing
    twice.
    """
    rows = ingest_readings(source, spec, ()).where(F.col("bpm").isNotNull())
    alerts = out_of_range(rows, ranges).dropDuplicates(list(ALERT_KEYS))
    writer = (
        alerts.select(*ALERT_KEYS, spec.time_col, "side", "mean", "sd")
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("range_alerts")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
