"""Data-quality reports over messages and readings.

These are the checks a team runs beside the cleaner: what was quarantined or
rejected and why, which readings or message bodies arrived more than once,
which messages arrived out of order, and how many gaps each day carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalclean.operators.ingest import decode_payload, problem_of_messages, reject_reason
from vitalclean.spec import HEALTH, ReadingSpec

# Offsets per block in the blocked prefix maximum of ``late_messages``.
OFFSET_BLOCK = 1 << 16


def quarantined_messages(messages: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """Messages that yield no readings, with ``reason`` and the raw ``value`` bytes."""
    flagged = problem_of_messages(decode_payload(messages), spec).drop("payload")
    return flagged.where(F.col("reason").isNotNull())


def rejected(typed: DataFrame, spec: ReadingSpec = HEALTH) -> DataFrame:
    """Typed readings that validation drops, with ``reason``."""
    return typed.withColumn("reason", reject_reason(spec)).where(F.col("reason").isNotNull())


def missing_counts(rows: DataFrame, fields: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row per (group, field): rows with the field null, and rows in the group."""
    by = list(by)
    wide = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(F.col(f).isNull().cast("bigint")).alias(f) for f in fields],
    )
    long = wide.unpivot(by + ["readings"], list(fields), "field", "missing")
    return long.select(*by, "field", F.col("missing").cast("bigint").alias("missing"), "readings")


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], source: str | None = "msg_offset"
) -> DataFrame:
    """Keys held by more than one row: rows, distinct sources, and whether all rows agree.

    Rows agree when all ``values`` are equal, nulls equal.  They are compared
    by two 64-bit hashes, so every step is a hash aggregation that combines
    map-side, and no row is sorted or carries its values through a shuffle.
    With ``source`` None there is no ``messages`` column and one step less.
    """
    keys = list(keys)
    parts = [c for v in values for c in (F.col(v).isNull(), F.col(v))]
    hashed = rows.select(
        *keys,
        *([source] if source else []),
        *[F.xxhash64(F.lit(seed), *parts).alias(f"_h{seed}") for seed in (0, 1)],
    )
    ends = [(f"{end}{seed}", f"_h{seed}", pick) for seed in (0, 1) for end, pick in (("_lo", F.min), ("_hi", F.max))]
    counted = [F.count(F.lit(1)).alias("readings"), *[pick(h).alias(name) for name, h, pick in ends]]
    if source:
        per_source = hashed.groupBy(*keys, source).agg(*counted)
        counted = [
            F.sum("readings").alias("readings"),
            F.count(F.lit(1)).alias("messages"),
            *[pick(name).alias(name) for name, _, pick in ends],
        ]
        hashed = per_source
    return hashed.groupBy(*keys).agg(*counted).where(F.col("readings") > 1).select(
        *keys,
        "readings",
        *(["messages"] if source else []),
        ((F.col("_lo0") == F.col("_hi0")) & (F.col("_lo1") == F.col("_hi1"))).alias("identical"),
    )


def repeated_bodies(messages: DataFrame) -> DataFrame:
    """Message bodies present at more than one offset, compared byte for byte.

    A SHA-256 pass finds candidate bodies first, so only repeated bodies
    (not the whole topic) are shuffled for the exact byte comparison.
    """
    present = messages.where(F.col("value").isNotNull()).withColumn("_h", F.sha2(F.col("value"), 256))
    repeated_hashes = present.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = present.join(repeated_hashes, "_h", "left_semi")
    grouped = candidates.groupBy("_h", "value").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("msg_offset").alias("copies"),
        ((F.unix_micros(F.max("published_at")) - F.unix_micros(F.min("published_at"))) / F.lit(1e6)).alias(
            "spread_seconds"
        ),
    )
    return grouped.where(F.col("copies") > 1).select(
        "first_offset", "last_offset", F.col("copies").cast("bigint"), F.col("spread_seconds").cast("double")
    )


def late_messages(message_hours: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose hour is earlier than that of some earlier message in their partition.

    ``message_hours`` has ``msg_partition``, ``msg_offset`` and
    ``message_hour``.  The running maximum over earlier offsets is computed
    in two levels so that a topic partition is not one sequential task:
    a maximum per (partition, offset block), a running maximum over blocks
    (few rows per partition), and a running maximum within each block.
    """
    blocked = message_hours.withColumn("_block", F.floor(F.col("msg_offset") / F.lit(block)))
    within = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = blocked.withColumn("_within", F.max("message_hour").over(within))
    per_block = blocked.groupBy("msg_partition", "_block").agg(F.max("message_hour").alias("_bmax"))
    earlier_blocks = Window.partitionBy("msg_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("msg_partition", "_block", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    joined = local.join(carry, ["msg_partition", "_block"], "left")
    earlier = F.greatest("_within", "_carry")
    late = joined.withColumn("max_earlier_hour", earlier).where(F.col("max_earlier_hour") > F.col("message_hour"))
    behind = F.timestamp_diff("HOUR", F.col("message_hour"), F.col("max_earlier_hour"))
    return late.select("msg_offset", "message_hour", "max_earlier_hour", behind.cast("bigint").alias("hours_behind"))
