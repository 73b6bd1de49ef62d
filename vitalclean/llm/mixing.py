"""Mixing of sources by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (shares as they are).  The exponent is found by
bisection: the smallest that keeps both a repetition limit and a target
entropy.  The weights are then realised within a token budget.  Each source
is dealt into blocks; every pass over a source takes its blocks in a new
order, and the last pass ends where the source's part of the budget does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import fresh_name, join_small, numbered, read_table, text_or_empty
from vitalclean.workspace import materialize

# Bytes of UTF-8 that one token stands for in the estimate of a text's tokens.
BYTES_PER_TOKEN = 4
SEGMENTS = 1024
# Steps of a source's size, on a natural logarithmic scale, that the search for the exponent tells apart.
LEVELS = 256


def temperature(totals: DataFrame, most_repeated: float, evenness: float) -> DataFrame:
    """One row with ``a``, the smallest exponent that keeps the limits, by 40 bisections of 0 to 1.

    ``totals`` has a row for each source with ``total``, its tokens.  At an
    exponent a, the smallest source is repeated (largest / smallest) ** (1 - a)
    times as often as the largest.  ``evenness`` limits the entropy of the
    weights as a share of the entropy of equal ones.  Sources whose totals
    differ by less than 1 part in ``LEVELS`` enter the entropy together, at
    their mean, so that millions of them take a few thousand values.
    """
    size = F.log(F.col("total").cast("double"))
    levels = totals.groupBy(F.floor(size * LEVELS).alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(size).alias("x"), F.min(size).alias("low"), F.max(size).alias("high")
    )
    span = levels.agg(
        F.collect_list(F.struct("n", "x")).alias("levels"),
        F.sum("n").cast("double").alias("sources"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    logs = F.transform("levels", lambda s: F.struct(s["n"].alias("n"), (s["x"] - F.col("high")).alias("x")))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def keeps(a: Column) -> Column:
        mass = total(F.transform("logs", lambda s: s["n"] * F.exp(a * s["x"])))
        entropy = F.log(mass) - a * total(F.transform("logs", lambda s: s["n"] * s["x"] * F.exp(a * s["x"]))) / mass
        repeated = F.exp((1 - a) * (F.col("high") - F.col("low")))
        return (repeated <= most_repeated) & (entropy <= evenness * F.log("sources") + 1e-12)

    def halve(s: Column, _: Column) -> Column:
        mid = (s["lo"] + s["hi"]) / 2
        good = keeps(mid)
        lo, hi = F.when(good, s["lo"]).otherwise(mid), F.when(good, mid).otherwise(s["hi"])
        return F.struct(lo.alias("lo"), hi.alias("hi"))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    exponent = F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, halve, lambda s: s["hi"])
    return span.select("low", "high", "sources", logs.alias("logs")).select(exponent.alias("a"))


def mix_sources(
    docs: DataFrame,
    most_repeated: float = 2.0,
    evenness: float = 1.0,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
    row: str | None = None,
) -> DataFrame:
    """The documents to train on, in order, so that sources have their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source is one of
    its own, and an empty or null text counts as one token.  ``budget`` is the
    number of tokens to draw; without it, it is the smallest that uses every
    document at least once.  Returns a row per use of a document: ``row``
    (from the column of that name, else numbered here), ``doc_id``, ``source``,
    ``weight`` of the source, ``epoch`` (pass over the source, from 0),
    ``block``, ``position`` (from 0 to 1: ordered by it, every stretch of the
    result has about the target weights) and ``tokens``.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    tokens = F.greatest(F.ceil(F.octet_length(text_or_empty()) / BYTES_PER_TOKEN), F.lit(1))
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(number.alias("row"), "doc_id", "source", name.alias("name"), tokens.alias("tokens"))
    rows = materialize(rows.withColumn("deal", F.xxhash64("row", F.lit(seed))), "sized")

    totals = rows.groupBy("name").agg(F.sum("tokens").alias("total"))
    exponent = temperature(totals, most_repeated, evenness).scalar()
    raised = totals.withColumn("raised", F.pow(F.col("total").cast("double"), exponent))
    sums = raised.agg(F.sum("raised").alias("all"), F.max(F.col("total") / F.col("raised")).alias("least"))
    whole = sums.select("all").scalar()
    drawn = sums.select(F.lit(budget).cast("double") if budget else F.col("all") * F.col("least")).scalar()
    weight = F.col("raised") / whole
    sources = materialize(
        raised.select(
            "name",
            "total",
            weight.alias("weight"),
            F.round(weight * drawn).cast("long").alias("quota"),
            F.ceil(F.col("total") / block_tokens).alias("blocks"),
        ),
        "sources",
    )

    dealt = rows.join(sources.select("name", "blocks"), "name").withColumn("block", F.pmod("deal", "blocks")).drop("blocks")
    blocks = dealt.groupBy("name", "block").agg(F.sum("tokens").alias("size")).join(sources, "name")
    passes = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("quota") / F.col("total")) - 1)
    blocks = blocks.where("quota > 0").withColumn("epoch", F.explode(passes))
    order = F.xxhash64("name", "block", "epoch", F.lit(seed))
    blocks = blocks.withColumn("order", order).withColumn("segment", F.pmod("order", F.lit(SEGMENTS)))
    before = _before() + F.col("epoch") * F.col("total")
    blocks = _with_segment_starts(blocks).withColumn("before", before).where("before < quota")
    plan = blocks.select("name", "block", "epoch", "weight", "size", "quota", "before")

    used = dealt.join(plan, ["name", "block"])
    own = Window.partitionBy("name", "epoch", "block").orderBy("deal", "row")
    ahead = F.sum("tokens").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    whole_block = used.where("before + size <= quota")
    cut = used.where("before + size > quota").withColumn("ahead", ahead).where("before + ahead < quota").drop("ahead")
    # A block's documents are spread over its stretch, so many small sources don't all start at 0.
    chance = F.pmod(F.xxhash64("row", "epoch", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    position = (F.col("before") + chance * F.least("size", F.col("quota") - F.col("before"))) / F.col("quota")
    used = whole_block.union(cut).withColumn("position", position)
    return used.select("row", "doc_id", "source", "weight", "epoch", "block", "position", "tokens")


def _with_segment_starts(blocks: DataFrame) -> DataFrame:
    """Add ``start``: tokens in the earlier segments of the same pass.

    A pass may have millions of blocks, so its running total is taken over
    segments first and then within each.
    """
    sums = blocks.groupBy("name", "epoch", "segment").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("name", "epoch").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("name", "epoch", "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return blocks.join(starts, ["name", "epoch", "segment"])


def _before() -> Column:
    """Tokens in the blocks of the same pass that come before this one."""
    own = Window.partitionBy("name", "epoch", "segment").orderBy("order", "block")
    return F.col("start") + F.coalesce(F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mixed_documents(docs: DataFrame, row: str | None = None, **options) -> DataFrame:
    """``docs`` as mixed, all columns as they were: a row for each use of a document, in the order of the mix.

    Null and empty texts count as one token and are used like any other,
    repeated rows each for itself, and a null source is one of its own.
    ``row`` names a column that numbers the rows, which isn't returned;
    without it they are numbered in a table written here.
    """
    docs, row, columns = numbered(docs, row)
    place = fresh_name("place", docs.columns)
    order = F.struct("position", "block", "epoch").alias(place)
    mixed = join_small(docs, mix_sources(docs, row=row, **options).select(F.col("row").alias(row), order), row)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Positions are spread evenly from 0 to 1, so ranges of them are partitions of about one size.
    mixed = mixed.repartitionById(parts, F.least(F.floor(F.col(place)["position"] * parts), F.lit(parts - 1)).cast("int"))
    return mixed.sortWithinPartitions(place, F.xxhash64(row)).select(*columns)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, small sources repeated up to twice as often as the largest."""
    return mix_sources(read_table(spark, tables, "documents")).drop("row")
