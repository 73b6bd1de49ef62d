"""Hard negatives found by the threshold algorithm.

For each anchor, the rows of its label with the highest inner products are its
positives, and the best rows of other labels whose score lies in a window set
by the positive's score are its hard negatives.  Rows are dealt into blocks.
A block keeps a sorted list of its rows for each dimension; an anchor reads
each list from the end that its own sign favours, scores every row it meets by
its whole vector, and stops once no unread row can reach a window's last place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table
from vitalclean.workspace import materialize, materialize_counted

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores from 30 to 90 hundredths of the positive.
WINDOW = (30, 90)
# One task compares so many rows with so many anchors.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 4096
FIRST_READ = 16


def integer_vectors(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """A row of ``floor(scale * x)`` for each vector; a shorter one ends in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


class SortedBlock:
    """Rows of a block, and for each dimension their numbers in ascending order of that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0).T)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], most: int) -> Iterator[tuple]:
        """For each window ``(low, high)``, ids and scores of its ``most`` best rows, ties by smaller id."""
        count, up = len(self.ids), anchor >= 0
        dims = np.arange(len(anchor))
        unread, scores = allowed.copy(), np.full(count, np.iinfo(np.int64).min)
        still_open = dict(enumerate(windows))
        depth, step = 0, FIRST_READ
        while still_open and depth < count and unread.any():
            end = min(count, depth + step)
            met = np.zeros(count, dtype=bool)
            met[self.order[up, count - end : count - depth]] = True
            met[self.order[~up, depth:end]] = True
            rows = np.flatnonzero(met & unread)
            unread[rows] = False
            scores[rows] = self.vectors[rows] @ anchor
            last = np.where(up, self.order[:, count - end], self.order[:, end - 1])
            threshold = int(self.vectors[last, dims] @ anchor)
            for i, (low, high) in list(still_open.items()):
                held = scores[(scores >= low) & (scores <= high)]
                least = np.partition(held, -most)[-most] if len(held) >= most else low
                if threshold < least:
                    del still_open[i]
            depth, step = end, 2 * step
        for low, high in windows:
            rows = np.flatnonzero((scores >= low) & (scores <= high))
            rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:most]]
            yield self.ids[rows], scores[rows]


def one_per_id(table: pa.Table) -> pa.Table:
    """The rows with the lowest row number of each id."""
    ids = table["id"].to_numpy()
    order = np.lexsort((table["row"].to_numpy(), ids))
    return table.take(order[np.unique(ids[order], return_index=True)[1]])


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type whose inner products of such rows are exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def block_search(scale: int, positives: int, negatives: int):
    """Finds the best rows of a block for its anchors: positives, or with ``found`` the negatives of each."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and anchors.num_rows:
            rows, anchors = one_per_id(rows), one_per_id(anchors)
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (rows, anchors)), 1)
            vectors, wanted = (integer_vectors(t["vector"], width, scale) for t in (rows, anchors))
            exact = exact_type(vectors, wanted)
            wanted = wanted.astype(exact)
            block = SortedBlock(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(exact))
            found = anchors["found"].to_pylist() if "found" in anchors.column_names else None
            everything = [(np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max)]
            for i, (anchor, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
                same = block.labels == label
                if found is None:
                    (ids, scores), = block.best(wanted[i], same & (block.ids != anchor), everything, positives)
                    out += [(anchor, None, None, *x) for x in zip(ids.tolist(), scores.tolist())]
                    continue
                windows = [(-(-WINDOW[0] * p["score"] // 100), WINDOW[1] * p["score"] // 100) for p in found[i]]
                for p, (ids, scores) in zip(found[i], block.best(wanted[i], ~same, windows, negatives)):
                    out += [(anchor, p["id"], p["score"], *x) for x in zip(ids.tolist(), scores.tolist())]
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
        columns = list(zip(*out)) if out else [()] * len(names)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return search


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """The hard negatives of each anchor and positive, ranked from 1.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    are ignored.  Rows with a null id, label or vector, or with a null or
    non-finite component take no part.  Of rows that share an id the first
    read counts.
    Vectors of different lengths are compared as if the shorter ended in
    zeros, an empty one included.  An anchor whose label no other row has
    gives no row, and neither does a positive without rows in its window.
    Scores are exact as long as they fit 64 bits.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    fields = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    rows, count = materialize_counted(usable.select(*fields, is_anchor.alias("anchor"), F.monotonically_increasing_id().alias("row")), "vectors")
    anchors, asking = materialize_counted(rows.where("anchor").drop("anchor"), "anchors")
    blocks, parts = count // BLOCK_ROWS + 1, asking // BLOCK_ANCHORS + 1

    def deal(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).alias(name)

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")).alias(name)

    keys = ["block", "part"]
    dealt = rows.select("id", "row", "label", "vector", deal("block", blocks), every("part", parts)).groupBy(*keys)
    schema = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"

    def search(wanted: DataFrame) -> DataFrame:
        asked = wanted.select("*", deal("part", parts), every("block", blocks)).groupBy(*keys)
        return dealt.cogroup(asked).applyInArrow(block_search(scale, positives, negatives), schema)

    def ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("found_score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = ranked(search(anchors), ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("found")
    )
    asked = anchors.join(best, anchors["id"] == best["anchor_id"]).select("id", "row", "label", "vector", "found")
    asked = materialize(asked, "positives")
    return ranked(search(asked), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"),
    )


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector, a seventh of the labels being moved on by one."""
    vectors = read_table(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
