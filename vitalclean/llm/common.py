"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.workspace import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, materialize, materialize_measured

# The white space that separates words: space, and tab to carriage return.
WORD_BREAK = r"[ \t-\r]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a text of white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK, -1))


def fresh_name(stem: str, taken: list[str]) -> str:
    """A column name that starts with ``stem`` and clashes with none of ``taken`` in any letter case."""
    used = {c.lower() for c in taken}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def number_file_rows(docs: DataFrame, row: str) -> DataFrame:
    """``docs``, a table read from Parquet files, with ``row``: a number of its own for every row.

    It is made of the file and the place in it, so it is the same each time
    the table is read and no row is copied.  The list of files is broadcast;
    Spark's driver holds it anyway.
    """
    file, number, place = (fresh_name(stem, [*docs.columns, row]) for stem in ("file", "number", "place"))
    path = F.col("_metadata.file_path").alias(file)
    files = docs.select(path).distinct().withColumn(number, F.row_number().over(Window.orderBy(file)).cast("long"))
    placed = docs.select("*", path, F.col("_metadata.row_index").alias(place))
    placed = placed.join(F.broadcast(materialize(files, "files")), file)
    return placed.select(*docs.columns, (F.shiftleft(number, 40) + F.col(place)).alias(row))


def numbered(docs: DataFrame, row: str | None) -> tuple[DataFrame, str, list[str]]:
    """``docs`` with a column that numbers the rows, its name, and the other columns.

    Without ``row``, the name of such a column, the rows are written out with
    new numbers, so that these stay the same when a lost task runs again.
    """
    if row:
        return docs, row, [c for c in docs.columns if c != row]
    row = fresh_name("row_number", docs.columns)
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row, docs.columns


def join_small(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a table that is broadcast where its measured size allows, so that ``rows`` needn't move."""
    table, n, size = materialize_measured(table, "joined")
    small = n <= MAX_BROADCAST_ROWS and size <= MAX_BROADCAST_BYTES
    return rows.join(F.broadcast(table) if small else table, key, how)
