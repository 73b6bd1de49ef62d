"""Uniform shuffle of rows into shards of exact sizes.

Every partition of the input deals its rows to the shards by counts drawn in
advance: the communication matrix, whose rows add up to the partitions and
whose columns add up to the shards.  In a uniform shuffle that matrix follows
the multivariate hypergeometric law, so drawing it first and permuting rows
before and after the exchange gives every arrangement the same chance, while
no shard's size is left to luck.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import fresh_name, read_table
from vitalclean.workspace import materialize

SHARDS = 40
# The matrix is drawn on Spark's driver: input partitions are joined into at most so many groups.
MOST_GROUPS = 2048
# Rows that one task numbers inside a shard, on average.
STRETCH_ROWS = 1_000_000


def draw_hypergeometric(rng: np.random.Generator, marked: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are ``marked``.

    Exact for any size: counts within 12 standard deviations of the most
    likely one carry all the probability that doubles can show.
    """
    total = marked + others
    low, high = max(0, drawn - others), min(marked, drawn)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))
    share = marked / total
    spread = int(12 * (drawn * share * (1 - share) * (total - drawn) / max(total - 1, 1)) ** 0.5) + 12
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    odds = np.log((marked - k[:-1]) / (k[1:]) * (drawn - k[:-1]) / (others - drawn + k[1:]))
    weight = np.concatenate([[0.0], np.cumsum(odds)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right")])


def communication_matrix(groups: Sequence[int], shards: Sequence[int], seed: int = 0) -> np.ndarray:
    """Rows that each group sends to each shard; both sides add up to the sizes given."""
    rng = np.random.default_rng(seed)
    room = [int(n) for n in shards]
    matrix = np.zeros((len(groups), len(room)), dtype=np.int64)
    for i, size in enumerate(groups):
        left, rest = int(size), sum(room)
        for j, free in enumerate(room):
            rest -= free
            matrix[i, j] = draw_hypergeometric(rng, free, rest, left)
            left -= int(matrix[i, j])
            room[j] = free - int(matrix[i, j])
    return matrix


def shard_rows(df: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``df`` in random order over ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, from 0
    without gaps; a name that ``df`` already has, in any letter case, gets
    underscores appended.  Rows are never looked into, so nulls, empty or very long values and
    repeated rows are all the same to it: each row gets a place of its own.
    An empty table gives an empty one.  The rows are written out first, so
    that the places stay the same when a lost task runs again.
    """
    spark = df.sparkSession
    row = fresh_name("row_number", df.columns)
    rows = materialize(df.withColumn(row, F.monotonically_increasing_id()), "to-shard")
    # The partition that wrote a row is in the upper bits of its number.
    numbers = rows.select(F.col(row).alias("row"), (F.shiftright(row, 33) % MOST_GROUPS).cast("int").alias("group"))
    sizes = {r["group"]: r["count"] for r in numbers.groupBy("group").count().collect()}
    total = sum(sizes.values())
    full = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([sizes[g] for g in sorted(sizes)], full, seed)

    ends = [(g, [int(n) for n in np.cumsum(line)]) for g, line in zip(sorted(sizes), matrix)]
    dealt = F.broadcast(spark.createDataFrame(ends, "group int, ends array<bigint>"))
    permuted = numbers.withColumn(
        "at", F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64(F.lit(seed), "row"), "row"))
    )
    sent = permuted.join(dealt, "group").select(
        "row", F.size(F.filter("ends", lambda end: end < F.col("at"))).alias("shard")
    )
    # The second permutation: a random stretch of the shard, then a random place in it.
    stretches = max(full) // STRETCH_ROWS + 1
    chance = F.xxhash64(F.lit(seed + 1), "row")
    sent = materialize(
        sent.select("row", "shard", F.pmod(chance, F.lit(stretches)).alias("stretch"), F.xxhash64(F.lit(seed + 2), "row").alias("key")),
        "sent",
    )
    counted = sent.groupBy("shard", "stretch").count()
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    at = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("key", "row"))
    shard, slot = fresh_name("shard", df.columns), fresh_name("slot", df.columns)
    placed = sent.withColumn("at", at).join(starts, ["shard", "stretch"]).select(
        F.col("row").alias(row), F.col("shard").alias(shard), (F.col("start") + F.col("at") - 1).alias(slot)
    )
    return rows.join(placed, row).select(*df.columns, shard, slot)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and place of every document, shards of equal row counts."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
