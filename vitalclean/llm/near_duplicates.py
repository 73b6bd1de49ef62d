"""Near duplicates by exact Jaccard similarity of word shingles.

Comparing every pair of documents is out of the question, so documents are
first partitioned into groups of similar ones, and a group is opened only by
documents that can have a partner in it:

1. ``part_tokens``: a document's shingles are dealt by hash into one more
   part than the number of shingles by which two documents above the
   threshold can differ.  Two such documents agree on at least one whole
   part, so they share at least one part token.
2. ``similar_groups``: documents connected by part tokens form a group.  No
   pair above the threshold spans two groups.
3. Within a group, the token union keeps the shingles that two members or
   more hold.  A document's overlap with that union bounds its overlap with
   every member; documents below the bound aren't compared with any.  In
   large groups they are taken out first, and the others grouped anew.
4. ``link_members``: what is left is compared exactly, as products of
   document-shingle matrices.  Large groups are dealt into blocks: all blocks
   meet the most central members first, and after that only members outside
   the largest class found so far meet the others.

Equal sets are merged before step 1, so copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import join_small, numbered, read_table
from vitalclean.workspace import materialize, materialize_counted

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Members of a group that one task compares with each other.
BLOCK = 400
# Parts into which even short documents may be dealt.
DEALS = 2
FEWEST_PARTS = 24


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out + hashes[i : i + len(out)])
    return np.unique(out)


@lru_cache
def size_bands(percent: int, upto: int) -> np.ndarray:
    """First sizes of bands such that partners lie in one band or in neighbouring ones."""
    first = [1]
    while first[-1] <= upto:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def part_tokens(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes that two sets with a similarity of ``percent`` or more share at least once.

    A set of size a and a larger one of size at most ``100 a / percent``
    differ in at most ``a (100 - percent) / percent`` shingles, so among one
    part more than that, one part is the same in both.  A set takes part in
    its own band, and in the one below as the larger partner.

    Parts of few shingles would be the same by chance, so a set isn't dealt
    into many more parts than one per nine shingles.  From 90 % on this changes
    nothing and no pair is missed.  At 80 %, sets of over 100 shingles have fewer
    parts than the guarantee needs, and of these only the ones with four
    shingles or more count, so that a shared passage alone connects nothing.
    Such sets are dealt ``DEALS`` times, independently, as a pair right at the
    threshold can miss each other in one deal.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    first = size_bands(percent, 1 << (len(shingles).bit_length() + 1))
    band = int(np.searchsorted(first, len(shingles), "right")) - 1
    out = []
    for b in range(max(band - 1, 0), band + 1):
        largest = int(first[b + 1]) - 1
        enough = largest * (100 - percent) // percent + 1
        parts = min(enough, max(largest // 9 + 1, FEWEST_PARTS))
        mixed = _mix(shingles)
        for deal in range(1 if parts == enough else DEALS):
            cards = _mix(mixed + np.uint64(deal)) if deal else shingles
            dealt = ((cards >> np.uint64(11)) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, dealt, mixed)
            tokens = _mix(sums + _mix(np.arange(parts, dtype=np.uint64) + np.uint64((b << 40) + (deal << 32))))
            out.append(tokens if parts == enough else tokens[np.bincount(dealt, minlength=parts) > 3])
    return np.unique(np.concatenate(out)).view(np.int64)


def sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``digest`` of the shingle set and its part tokens, written out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, tokens = [], [], []
            for text in batch["text"]:
                own = shingle_set(text.as_py(), width)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                tokens.append(part_tokens(own, percent))
            found = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))]
            names = ["row", "doc_id", "n_shingles", "digest", "tokens"]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *found], names)

    schema = "row long, doc_id long, n_shingles long, digest binary, tokens array<long>"
    return materialize(docs.select("row", "doc_id", "text").mapInArrow(sketch, schema), "sketches")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that the edges (``a``, ``b``) connect it with.

    Each round points every node at its smallest neighbour, then at that
    one's, and replaces the edges by edges between the nodes pointed at,
    until none is left.  Nodes without edges aren't returned.
    """
    spark = edges.sparkSession
    found = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "to")
        up = both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("up"))
        up, nodes = materialize_counted(up, "up")
        if not nodes:
            break
        again = up.select(F.col("node").alias("up"), F.col("up").alias("root"))
        step = materialize(up.join(again, "up").select("node", "root"), "step")
        if found is None:
            found = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            found = found.join(later, "root", "left").select("node", F.coalesce("higher", "root").alias("root"))
            found = materialize(found, "roots")
        a, b = step.toDF("a", "ra"), step.toDF("b", "rb")
        edges = edges.join(a, "a").join(b, "b").where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        edges = edges.distinct()
    return found if found is not None else spark.createDataFrame([], "node long, root long")


def similar_groups(sets: DataFrame) -> DataFrame:
    """``row``, ``group`` and ``n_shared`` (part tokens shared with others) of sets that share one.

    A token connects its holders with the first of them.  Each set is joined
    to the smallest of the first holders it meets, and these to one another;
    the many sets of a group of copies meet the same ones, so the edges
    between them are few.
    """
    holders = Window.partitionBy("token")
    used = sets.select("row", F.explode("tokens").alias("token"))
    used = used.withColumns({"first": F.min("row").over(holders), "last": F.max("row").over(holders)})
    held = used.where("first < last").groupBy("row").agg(
        F.min("first").alias("root"), F.collect_set("first").alias("firsts"), F.count(F.lit(1)).alias("n_shared")
    )
    held = materialize(held, "shared")
    met = held.select(F.explode("firsts").alias("a"), F.col("root").alias("b")).distinct()
    edges = held.select(F.col("row").alias("a"), F.col("root").alias("b")).union(met).where("a <> b")
    groups = connected(materialize(edges, "edges"))
    return held.join(groups.toDF("row", "group"), "row").select("row", "group", "n_shared")


def link_members(members: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that link the members of a group as all pairs above the threshold would.

    ``asks`` marks the members to compare with all others.
    """
    sizes = np.array([len(s) for s in members])
    tokens, counts = np.unique(np.concatenate(members), return_counts=True)
    union = tokens[counts > 1]
    held = []
    for s in members:
        at = np.searchsorted(union, s)
        at[at == len(union)] = 0
        held.append(at[union[at] == s] if len(union) else at[:0])
    bound = np.array([len(h) for h in held])
    opens = np.flatnonzero((bound * 100 >= percent * sizes) & (sizes > 0))
    asking = opens[asks[opens]]
    if len(opens) < 2 or not len(asking):
        return []
    overlap = np.zeros((len(asking), len(opens)), np.float32)
    for lo in range(0, len(union), 4096):
        tile = np.zeros((len(members), 4096), np.float32)
        for i in opens:
            own = held[i]
            tile[i, own[np.searchsorted(own, lo) : np.searchsorted(own, lo + 4096)] - lo] = 1
        overlap += tile[asking] @ tile[opens].T
    whole = sizes[asking][:, None] + sizes[opens][None, :] - overlap
    root = {}

    def top(i: int) -> int:
        while root.get(i, i) != i:
            i = root[i]
        return i

    links = []
    for i, j in zip(*np.nonzero(overlap * 100 >= percent * whole)):
        a, b = top(int(asking[i])), top(int(opens[j]))
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append((int(asking[i]), int(opens[j])))
    return links


def _links(cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges found in each cell, from rows with ``cell``, ``row``, ``asks`` and ``text``."""

    def compare(rows: dict[int, tuple[bool, str]]) -> list[tuple[int, int]]:
        numbers = list(rows)
        members = [shingle_set(text, width) for _, text in rows.values()]
        asks = np.array([asks for asks, _ in rows.values()])
        return [(numbers[i], numbers[j]) for i, j in link_members(members, asks, percent)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, rows, now = [], {}, None
        for batch in batches:
            for cell, row, asks, text in zip(batch["cell"], batch["row"], batch["asks"], batch["text"]):
                if cell != now:
                    links += compare(rows) if rows else []
                    rows, now = {}, cell
                if asks or row not in rows:
                    rows[row] = (asks, text)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
            links = []
        if rows:
            yield pd.DataFrame(compare(rows), columns=["a", "b"], dtype="int64")

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(scan, "a long, b long")


def _cells(members: DataFrame, asking: DataFrame) -> DataFrame:
    """Every block of a large group together with each block of members that ask (``row``, ``ask_block``)."""
    ask = members.join(asking, "row")
    key = F.xxhash64("group", "block", "ask_block").alias("cell")
    own = members.join(ask.select("group", "ask_block").distinct(), "group")
    visiting = ask.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return own.select(key, "row", F.lit(False).alias("asks"), "text").union(
        visiting.select(key, "row", F.lit(True).alias("asks"), "text")
    )


def _with_blocks(groups: DataFrame, block: int) -> DataFrame:
    """Deal the members of each group into ``blocks`` of about ``block`` members."""
    blocks = F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")
    placed = groups.join(groups.groupBy("group").agg(blocks), "group").select("row", "group", "n_shared", "blocks")
    return placed.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))


def _within_bound(members: DataFrame, width: int, percent: int) -> DataFrame:
    """``row`` of the members whose overlap with their group's token union allows for a partner.

    The union holds the shingles of two members or more.
    """

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, row, text in zip(batch["group"], batch["row"], batch["text"]):
                own = shingle_set(text, width).view(np.int64)
                yield pd.DataFrame({"group": group, "row": row, "shingle": own, "size": len(own)})

    held = members.select("group", "row", "text").mapInPandas(shingles, "group long, row long, shingle long, size int")
    held = held.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("group", "shingle")))
    bound = held.where("holders > 1").groupBy("row", "size").agg(F.count(F.lit(1)).alias("overlap"))
    return bound.where(100 * F.col("overlap") >= percent * F.col("size")).select("row")


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """The class of near duplicates of each document.

    Two documents are linked when 100 times the shingles they share are at
    least ``percent`` times the shingles that either holds; a class is what
    links connect.  ``docs`` needs ``row`` (a number of its own for every
    row), ``doc_id`` and ``text``.  Texts without words, null ones included,
    have no shingles and are linked with nothing.  Returns ``row``,
    ``doc_id``, ``n_shingles`` and ``class_row``, the smallest ``row`` of the
    class.
    """
    sketched = sketches(docs, width, percent)
    full = sketched.where("n_shingles > 0")
    sets = full.groupBy("digest").agg(F.min("row").alias("row"))
    firsts = full.join(sets.select("row"), "row", "left_semi")
    groups = _with_blocks(materialize(similar_groups(firsts), "groups"), block)
    crowd = groups.where("blocks > 1").join(docs.select("row", "text").hint("merge"), "row")
    able = materialize(_within_bound(crowd, width, percent), "able")
    again = _with_blocks(similar_groups(firsts.join(able, "row", "left_semi")), block)
    placed = groups.where("blocks = 1").union(again)
    placed = materialize(placed.join(docs.select("row", "text").hint("merge"), "row"), "members")
    small, large = placed.where("blocks = 1"), placed.where("blocks > 1")

    small = small.select(F.col("group").alias("cell"), "row", F.lit(True).alias("asks"), "text")
    central = large.groupBy("group", F.expr("block % 16")).agg(F.max(F.struct("n_shared", "row")).alias("top"))
    central = central.select(F.col("top.row").alias("row"), F.lit(0).alias("ask_block"))
    links = materialize(_links(small.union(_cells(large, central)), width, percent), "links")

    classes = connected(links).toDF("row", "class_row")
    strays = materialize(_outside_main_class(large.select("row", "group"), classes, block), "strays")
    if not strays.isEmpty():
        links = links.union(_links(_cells(large, strays), width, percent))
        classes = connected(materialize(links, "links")).toDF("row", "class_row")

    found = sets.join(classes, "row", "left").select("digest", F.coalesce("class_row", "row").alias("class_row"))
    alone = F.when(F.col("n_shingles") > 0, F.col("class_row")).otherwise(F.col("row"))
    out = sketched.join(found, "digest", "left")
    return out.select("row", "doc_id", "n_shingles", alone.alias("class_row"))


def _outside_main_class(members: DataFrame, classes: DataFrame, block: int) -> DataFrame:
    """``row`` and ``ask_block`` of the members of large groups outside their group's largest class."""
    own = members.join(classes, "row", "left").withColumn("class_row", F.coalesce("class_row", "row"))
    sizes = own.groupBy("group", "class_row").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("group").agg(F.max(F.struct("n", "class_row")).alias("top"), F.sum("n").alias("all"))
    rest = F.ceil((F.col("all") - F.col("top.n")) / block)
    strays = own.join(main, "group").where("class_row <> top.class_row")
    return strays.select("row", F.pmod(F.xxhash64("row"), rest).cast("int").alias("ask_block"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, row: str | None = None) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns as they were.

    The document with the most shingles stays, then the one with the
    smallest ``doc_id``; of repeated rows one stays, and every text without
    words, null ones included.  ``row`` names a column that numbers the rows,
    which isn't returned; without it they are numbered in a table written here.
    """
    docs, row, columns = numbered(docs, row)
    found = materialize(similar_classes(docs.select(F.col(row).alias("row"), "doc_id", "text"), width, percent), "classes")
    order = F.struct("n_shingles", -F.col("doc_id"), "row")
    kept = found.groupBy("class_row").agg(F.max(order).alias("top")).select("top.row")
    dropped = found.select("row").join(kept, "row", "left_anti").select(F.col("row").alias(row))
    return join_small(docs, dropped, row, "left_anti").select(*columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its class of texts that share 90 % of their three-word shingles."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    numbered = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    found = materialize(similar_classes(numbered, width=3, percent=90), "classes")
    smallest = found.groupBy("class_row").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "class_row").select("doc_id", "n_shingles", "component_id")
