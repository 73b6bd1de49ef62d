"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns the ones
it keeps, with the same columns; the last returns where each document's tokens
go.  ``run`` writes every stage's result to the session's checkpoint folder, so
a lost executor never sets the run back by more than a stage, and removes
what the stage itself had written for its own use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalclean.llm.common import number_file_rows, read_table
from vitalclean.llm.exact_dedup import drop_exact_duplicates
from vitalclean.llm.mixing import mixed_documents
from vitalclean.llm.near_duplicates import drop_near_duplicates
from vitalclean.llm.packing import pack_documents, tokenizer_path
from vitalclean.llm.toxicity import drop_toxic
from vitalclean.workspace import fresh_path, scratch_scope

# Numbers the rows of a stage's input, which is read from Parquet files.
ROW = "_file_row"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(number_file_rows(docs, ROW), row=ROW)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class linked by 80 % of common five-word shingles."""
    return drop_near_duplicates(number_file_rows(docs, ROW), width=5, percent=80, row=ROW)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixed_documents(number_file_rows(docs, ROW), most_repeated=2.0, row=ROW)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near duplicates", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
