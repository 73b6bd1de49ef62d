"""Exact duplicates found by comparing recipes of content-defined chunks.

Each text is cut where its content says so, which gives equal texts equal
chunks.  A chunk's identifier is a 64-bit hash that is verified against the
chunk's SHA-256: where two different chunks share a hash, every text that
holds one of them is identified by its digests instead.  Two texts are equal
when their ordered lists of identifiers are equal, so only these short lists
are shuffled; a text is read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.llm.common import ascii_lower, join_small, numbered, read_table, text_or_empty
from vitalclean.workspace import materialize, materialize_counted

# A chunk ends after a sentence or line whose successor starts with a letter
# from a to f, once it has 1,024 characters, and at 16,384 at the latest.
CHUNK = r"(?s).{1024,16384}?(?<=[.!?\n])(?=\s?[a-f])|.{1,16384}"


def text_recipes(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``text_sha256`` and ``recipe`` of each document, written out without the texts.

    ``row`` names a column that numbers the rows; without it they are
    numbered here.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    norm = docs.select(number.alias("row"), "doc_id", ascii_lower(text_or_empty()).alias("norm"))
    chunks = norm.select(
        "row",
        "doc_id",
        F.sha2("norm", 256).alias("text_sha256"),
        F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0)).alias("chunks"),
    )
    hashed = F.transform("chunks", lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
    staged = materialize(chunks.select("row", "doc_id", "text_sha256", hashed.alias("chunks")), "recipes")

    def recipe(unsafe: Column) -> Column:
        return F.struct("chunks.id", F.when(unsafe, F.col("chunks.digest")).alias("digest")).alias("recipe")

    used = staged.select("row", F.inline("chunks"))
    shared = used.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b").select("id")
    shared, collisions = materialize_counted(shared, "collisions")
    if not collisions:
        return staged.select("row", "doc_id", "text_sha256", recipe(F.lit(False)))
    unsafe = join_small(used, shared, "id", "left_semi").select("row").distinct().withColumn("unsafe", F.lit(True))
    return staged.join(unsafe, "row", "left").select("row", "doc_id", "text_sha256", recipe(F.col("unsafe")))


def exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are equal when identical after lower-casing A-Z; a null text is an empty
    one.  The largest ``doc_id`` stays (a null one only if there is no other),
    and of rows that repeat it exactly one.  Returns a row for every input
    row: ``row`` (number of the row in this run), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    rows = text_recipes(docs, row)
    groups = rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return rows.join(groups, "recipe").select(
        "row",
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    ``row`` names a column that numbers the rows, which isn't returned;
    without it the rows are numbered in a table written here.
    """
    docs, row, columns = numbered(docs, row)
    dropped = exact_duplicates(docs, row).where(~F.col("kept")).select(F.col("row").alias(row))
    return join_small(docs, dropped, row, "left_anti").select(*columns)


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays for it."""
    found = exact_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
