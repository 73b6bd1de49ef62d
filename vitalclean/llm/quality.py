"""Quality rules for texts, and their distance from ordinary text of their language.

A document's characters by class and its common words form two histograms.
Each is compared with that of all documents in the same language that pass
the simple rules, by the Jensen-Shannon distance.  How far common words may be
off is learned from the distances of these documents.  Documents too short for
a histogram aren't judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table, text_or_empty, words_of
from vitalclean.workspace import attach, materialize

# Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "der", "die", "und", "von", "zu", "das",
    "de", "la", "le", "et", "les", "que", "el", "los", "en", "a",
)
CLASSES = ("lower", "upper", "digit", "punctuation", "symbol", "space", "other")
SYMBOLS = "[#*$%&|<>]"


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each document (``doc_id``, ``text``, ``lang``), written out without the texts.

    ``chars`` counts characters by class in the order of ``CLASSES``, and
    ``common`` the words of ``COMMON_WORDS``, then all others.
    """
    text = F.col("text")

    def without(c: Column | str, pattern: str) -> Column:
        return F.regexp_replace(c, pattern, "")

    rows = docs.select("doc_id", "lang", text_or_empty().alias("text"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    rows = rows.select(
        "doc_id",
        "lang",
        F.char_length("text").alias("length"),
        words_of(text).alias("words"),
        without("text", "[a-z \t-\r]+").alias("rest"),
        lines.alias("lines"),
    )
    # Windows of three words by hash, and each with its position if any repeats.
    window = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    rows = rows.withColumn("windows", F.when(F.size("words") > 2, window))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    twice = F.filter(
        "placed",
        lambda w, i: (w["h"] == F.get("placed", i - 1)["h"]).eqNullSafe(True)
        | (w["h"] == F.get("placed", i + 1)["h"]).eqNullSafe(True),
    )
    rows = rows.withColumn("repeated", F.array_sort(F.transform(twice, lambda w: w["i"])))
    covered = F.transform(
        "repeated", lambda at, i: F.least(F.coalesce(F.get("repeated", i + 1) - at, F.lit(3)), F.lit(3)).cast("long")
    )
    n_words = F.size("words").cast("long")
    rows = rows.select(
        "doc_id",
        "lang",
        "length",
        "rest",
        n_words.alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda s, n: s + n), F.lit(0)).alias("n_repeat_words"),
        F.filter("words", lambda w: w.isin(*COMMON_WORDS)).alias("known"),
    )
    counts = {
        "upper": F.char_length(without("rest", "[^A-Z]+")),
        "digit": F.char_length(without("rest", "[^0-9]+")),
        "punctuation": F.char_length(without("rest", "[^.,;:!?'\"()-]+")),
        "symbol": F.char_length(without("rest", SYMBOLS.replace("[", "[^") + "+")),
    }
    rows = rows.withColumns({f"n_{k}": v.cast("long") for k, v in counts.items()})
    space = F.col("length") - F.col("word_chars")
    other = F.char_length("rest") - sum((F.col(f"n_{k}") for k in counts), F.lit(0))
    parts = {"lower": F.col("length") - F.char_length("rest") - space, "space": space, "other": other}
    chars = [(parts[c] if c in parts else F.col(f"n_{c}")).cast("long") for c in CLASSES]
    common = [(F.size("known") - F.size(F.array_remove("known", w))).cast("long") for w in COMMON_WORDS]
    return materialize(
        rows.select(
            "doc_id",
            "lang",
            "n_words",
            "word_chars",
            F.col("n_symbol").alias("n_symbols"),
            "n_dup_lines",
            "n_repeat_words",
            F.array(*chars).alias("chars"),
            F.array(*common, F.col("n_words") - F.size("known")).alias("common"),
        ),
        "measures",
    )


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance from 0 to 1 of two arrays of counts; null if either is all zeros."""

    def shares(counts: Column) -> Column:
        whole = F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x).cast("double")
        return F.transform(counts, lambda x: F.when(whole > 0, x / whole))

    def term(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).when(x == 0, 0.0)

    parts = F.zip_with(shares(a), shares(b), lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def word_limits(rows: DataFrame, spreads: float, least: float) -> DataFrame:
    """``lang`` and ``word_limit``: the upper quartile of ``word_distance`` plus ``spreads`` interquartile ranges.

    Quartiles hardly move with the share of odd texts, which would widen a
    standard deviation until it covers them.  No limit is below ``least``, so
    that languages whose texts are all alike, or hold no common words, keep
    texts that are a little different.
    """
    # Rounded, so that a group's quartiles need at most 1,001 counts.
    low, high = (F.percentile(F.round("word_distance", 3), F.lit(q)) for q in (0.25, 0.75))
    limit = F.greatest(high + spreads * (high - low), F.lit(least))
    return rows.groupBy("lang").agg(F.coalesce(limit, F.lit(least)).alias("word_limit"))


def judge_quality(
    docs: DataFrame,
    furthest_chars: float = 0.25,
    word_spreads: float = 3.0,
    least_word_limit: float = 0.2,
    least_chars: int = 200,
    least_words: int = 100,
) -> DataFrame:
    """Counts, rule results and distances of each document (``doc_id``, ``text``, ``lang``).

    Words are runs without white space.  ``n_dup_lines`` counts lines that
    equal an earlier one, ``n_repeat_words`` the words in three-word windows
    that occur twice or more.  ``base_failed`` is true below 50 words, or if
    over half of the words are in such windows.  ``kept`` is false then, or
    if a distance is over its limit; a distance of a text with fewer than
    ``least_chars`` characters or ``least_words`` words isn't judged.  The limit
    of common words is that of ``word_limits`` for the language.  A null
    text has no words; documents with a null language form one of their own.
    """
    rows = text_measures(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    sizes = {"chars": len(CLASSES), "common": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.get(c, F.lit(i))).alias(f"{c}_{i}") for c, n in sizes.items() for i in range(n)]
    usual = rows.where(~F.col("base_failed")).groupBy("lang").agg(*sums)
    usual = usual.select("lang", *[F.array(*[f"{c}_{i}" for i in range(n)]).alias(f"usual_{c}") for c, n in sizes.items()])
    rows = attach(rows, usual, ["lang"])
    rows = rows.withColumn("char_distance", distance(F.col("chars"), F.col("usual_chars")))
    rows = rows.withColumn("word_distance", distance(F.col("common"), F.col("usual_common")))
    judged = ~F.col("base_failed") & (F.col("n_words") >= least_words)
    rows = attach(rows, word_limits(rows.where(judged), word_spreads, least_word_limit), ["lang"])
    n_chars = F.aggregate("chars", F.lit(0).cast("long"), lambda s, x: s + x)
    strange = (n_chars >= least_chars) & (F.col("char_distance") > furthest_chars)
    strange = strange | (F.col("n_words") >= least_words) & (F.col("word_distance") > F.col("word_limit"))
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).drop(
        "chars", "common", "usual_chars", "usual_common", "word_limit"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables, "documents")).drop("lang")
