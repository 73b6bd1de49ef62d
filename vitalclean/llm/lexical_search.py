"""Ranked lexical search by the best position algorithm.

Texts are ranked for each query by the weights of the terms they share with
it, rarer terms weighing more and long texts less.  A block of texts keeps an
impact list for each query term: the texts that hold it, highest score first.
A query reads its lists side by side and looks up each text it meets in all of
them, which also marks the text's places there.  The best position of a list
is the end of its unbroken run of marked places; no unseen text scores more
than the impacts that follow the best positions, so once their sum is strictly
below the last place of the ranking, the ranking is final.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table
from vitalclean.workspace import materialize

MOST = 10
# Share of a text's length, in hundredths, that its score is divided by.
LENGTH_SHARE = 90
# Queries are searched in batches of about so many bytes; a batch's terms are sent to every task.
BATCH_BYTES = 16 << 20
FIRST_READ = 8
# Bytes of UTF-8 text with A-Z lower-cased and all that separates terms as a space.
TERM_BYTES = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits or b > 127 else 32 for b in range(128)
) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with only A-Z lower-cased."""
    return text.translate(TERM_BYTES).split() if text else []


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def term_counter(numbers: dict[bytes, int]):
    """Counts the numbered terms of each text, and all its terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = [(numbers[w], n) for w, n in Counter(words).items() if w in numbers]
                lengths.append(len(words))
                terms += [t for t, _ in found]
                counts += [n for _, n in found]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"]
            )

    return count


class ImpactLists:
    """Impact lists of a block of texts, with each text's places in them."""

    def __init__(self, docs, lengths, terms, counts, sizes, weights: np.ndarray):
        self.docs, self.sizes = docs, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.terms = terms
        text = np.repeat(np.arange(len(docs)), sizes)
        self.impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths[text]))
        order = np.lexsort((-self.impact, terms))
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.text_at, self.impact_at = text[order], self.impact[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(weights)))])
        self.marked = np.zeros(len(order), dtype=bool)
        self.seen = np.zeros(len(docs), dtype=bool)
        self.asked = np.zeros(len(weights), dtype=bool)

    def search(self, query: np.ndarray, ranking: tuple, most: int) -> tuple:
        """``ranking``, scores and ids of the best texts so far, with this block's texts in it."""
        starts, ends = self.first[query], self.first[query + 1]
        starts, ends = starts[starts < ends], ends[starts < ends]
        self.asked[query] = True
        best, read, step = starts.copy(), starts, FIRST_READ
        scores, ids = ranking
        texts, marks = [], []
        while True:
            # No text that is still unseen scores more than this.
            follow = best < ends
            threshold = self.impact_at[best[follow]].sum()
            if threshold < (scores[-1] if len(scores) == most else 1):
                break
            until = np.minimum(read + step, ends)
            met = np.unique(self.text_at[ranges(read, until - read)])
            met = met[~self.seen[met]]
            read, step = until, 2 * step
            if len(met):
                self.seen[met] = True
                texts.append(met)
                own = ranges(self.starts[met], self.sizes[met])
                wanted = self.asked[self.terms[own]]
                total = np.zeros(len(met), dtype=np.int64)
                np.add.at(total, np.repeat(np.arange(len(met)), self.sizes[met])[wanted], self.impact[own[wanted]])
                marks.append(self.place[own[wanted]])
                self.marked[marks[-1]] = True
                scores, ids = np.concatenate([scores, total]), np.concatenate([ids, self.docs[met]])
                top = np.lexsort((ids, -scores))[:most]
                top = top[scores[top] > 0]
                scores, ids = scores[top], ids[top]
            for i in np.flatnonzero(follow):
                run = self.marked[best[i] : ends[i]]
                gap = int(run.argmin())
                best[i] = ends[i] if run[gap] else best[i] + gap
        self.asked[query] = False
        for part in texts:
            self.seen[part] = False
        for part in marks:
            self.marked[part] = False
        return scores, ids


def block_search(queries: dict[int, np.ndarray], weights: np.ndarray, texts: int, length: int, most: int):
    """Ranks the texts of a partition, one Arrow batch after the other, for every query."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}
        for batch in batches:
            terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            lengths = batch["length"].to_numpy()
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * texts // max(length, 1)
            sizes = batch["terms"].value_lengths().to_numpy().astype(np.int64)
            lists = ImpactLists(batch["doc_id"].to_numpy(), damping, terms, counts, sizes, weights)
            for q, query in queries.items():
                rankings[q] = lists.search(query, rankings[q], most)
        for q, (scores, ids) in rankings.items():
            columns = [pa.array([q] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return search


def search_batch(docs: DataFrame, items: list, most: int) -> DataFrame:
    """The best texts of each partition for a bounded batch of queries."""
    queries: dict = {}
    for item in items:
        queries.setdefault(item["item_id"], set()).update(terms_of(bytes(item["text"] or b"")))
    numbers = {w: i for i, w in enumerate(sorted(set().union(*queries.values())))}
    counted = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        term_counter(numbers), "doc_id long, length long, terms array<int>, counts array<int>"
    )
    counted = materialize(counted, "terms")
    totals = counted.where("length > 0").agg(F.count(F.lit(1)).alias("texts"), F.sum("length").alias("length")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * totals["texts"] + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))],
        dtype=np.int64,
    )
    asked = {q: np.array(sorted(numbers[w] for w in words), dtype=np.int64) for q, words in queries.items()}
    search = block_search(asked, weights, totals["texts"], totals["length"] or 0, most)
    return counted.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_texts(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` highest-scoring texts of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  A null text has no terms, and a text or query
    without terms is never ranked.  Texts without an id count in the
    statistics and aren't ranked; repeated ones are ranked each.  Queries that
    share an id, a null one included, are one query with the terms of all.
    Equal scores are ranked by ascending id, and only scores above 0.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // BATCH_BYTES + 1
    batch = F.pmod(F.xxhash64("item_id"), F.lit(batches))
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    found = [search_batch(docs, texts.where(batch == i).collect(), most) for i in range(batches)]
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = materialize(best, "ranked").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_texts(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
