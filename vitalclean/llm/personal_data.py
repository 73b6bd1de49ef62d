"""Personal data in texts: fixed patterns, and spans found by weak supervision.

E-mail and IP addresses, card and phone numbers have patterns that decide by
themselves.  Other spans (keys, identity numbers, names) are candidates on
which three labelers vote or abstain: a pattern, a gazetteer and the words
before the span.  Expectation-maximisation over the vote patterns of the whole
corpus estimates how reliable each labeler is, and the resulting probabilities
train a naive Bayes classifier of a span's own features, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table, text_or_empty
from vitalclean.workspace import materialize

# Possessive forms, which start only where a run of their characters starts or
# the last match ended; they match what the plain ones do, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GIVEN_NAMES = (
    "Alice|Andrea|Anna|Antonio|Carlos|Carmen|Charles|Christine|David|Elena|Emily|Emma|Hans|James|Jean|Jennifer|John|"
    "Juan|Julia|Klaus|Laura|Linda|Lucas|Luis|Maria|Marie|Mary|Michael|Michel|Nicolas|Patricia|Peter|Pierre|Robert|"
    "Sarah|Sophie|Stefan|Susan|Thomas|William"
)
# Words that announce a name and aren't part of it.
LEADS = "mr|mrs|ms|dr|dear|contact|called|signed|name"
CAPITALISED = r"\p{Lu}\p{L}+(?:['’-]\p{L}+)*+"
# Keys of letters and digits, identity numbers, IBANs in groups, runs of capitalised
# words that start at a known given name if they hold one, and single ones after a lead.
CANDIDATE = (
    r"(?<![\w\p{L}])(?:(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+|[0-9]{3}-[0-9]{2}-[0-9]{4}|"
    r"[A-Z]{2}[0-9]{2}(?: (?:[0-9]{4}|[A-Z0-9]{4}(?= [0-9]))){2,7}(?: [0-9]{1,3})?|"
    rf"(?!(?i:{LEADS})\b)(?:(?=(?:{GIVEN_NAMES})\b)|(?!{CAPITALISED} (?:{GIVEN_NAMES})\b)){CAPITALISED}(?: {CAPITALISED})++|"
    rf"(?<=\b(?i:{LEADS})[.:]? )(?!(?i:{LEADS})\b){CAPITALISED})(?![\w\p{{L}}])"
)
KINDS = [*PATTERNS, "id", "name", "secret"]

LABELERS = {
    "pattern": (r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^[A-Z]{2}[0-9]{2} |^[A-Z0-9]{16,}$|(?<![0-9])(?:[0-9]++[A-Za-z]++){4}", r"^[A-Za-z]+[0-9]{1,4}$"),
    "gazetteer": (rf"^(?:AKIA|ASIA|AIza|gh[pos]_|github_pat_|sk_|pk_|xox|eyJ|(?:{GIVEN_NAMES})\b)", r"^(?i:utf|sha|md|iso|ieee|covid|windows|version)"),
    "context": (
        r"(?i)\b(?:account|api|called|contact|dear|dr|iban|key|mr|mrs|ms|name|passw(?:or)?d|secret|signed|ssn|token)\W{0,12}(?:is\W{1,4})?$",
        r"(?i)\b(?:figure|file|isbn|model|page|part|section|serial|version)\W{0,4}$",
    ),
}


def found_spans(text: Column, kind: str, pattern: str) -> Column:
    """Each match of ``pattern``, with the characters since the last one and the text around it."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    both = F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    spans = F.transform(
        F.filter(both, lambda b: b["hit"].isNotNull()),
        lambda b, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            b["hit"].alias("hit"),
            F.char_length(b["gap"]).cast("long").alias("gap"),
            F.right(b["gap"], F.lit(40)).alias("before"),
        ),
    )
    return F.when(text.rlike(pattern), spans)


def is_valid() -> Column:
    """Whether a match of a fixed pattern is what the pattern looks for."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    size = F.char_length(digits)
    parts = F.transform(F.split("hit", r"\."), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))
    return (
        F.when(F.col("kind") == "ip", F.forall(parts, lambda p: p))
        .when(F.col("kind") == "card", size.between(12, 19) & F.when(size.between(12, 19), F.call_function("luhn_check", digits)))
        .when(F.col("kind") == "phone", size.between(9, 15))
        .otherwise(F.lit(True))
    )


def reliabilities(patterns: list[Row], rounds: int = 50) -> dict[tuple, float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    ``patterns`` has a row for each combination of the labelers' votes (true,
    false or null) with its count ``n``.
    """
    names = list(LABELERS)
    votes = {tuple(r[k] for k in names): r["n"] for r in patterns}
    share = {v: (1 + sum(x is True for x in v)) / (2 + sum(x is not None for x in v)) for v in votes}
    for _ in range(rounds):
        yes = sum(n * share[v] for v, n in votes.items())
        prior = (yes + 1) / (sum(votes.values()) + 2)
        odds = dict.fromkeys(votes, math.log(prior / (1 - prior)))
        for j in range(len(names)):
            # Agreement with each truth, starting from four votes in five right.
            right = {True: [4.0, 1.0], False: [4.0, 1.0]}
            for v, n in votes.items():
                if v[j] is not None:
                    right[True][not v[j]] += n * share[v]
                    right[False][v[j]] += n * (1 - share[v])
            good = {t: a / (a + b) for t, (a, b) in right.items()}
            for v in votes:
                if v[j] is not None:
                    on_yes, on_no = (good[True], 1 - good[False]) if v[j] else (1 - good[True], good[False])
                    odds[v] += math.log(on_yes / on_no)
        share = {v: 1 / (1 + math.exp(-max(min(x, 500), -500))) for v, x in odds.items()}
    return share


def span_features() -> dict[str, Column]:
    """Features of a candidate with few values each; words look alike, so what the labelers said counts for them."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("hit", r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), "[0-9]+", "9")
    digits = F.char_length(F.regexp_replace("hit", "[^0-9]", "")) / F.char_length("hit")
    return {
        "shape": F.substring(shape, 1, 3),
        "length": F.least(F.floor(F.char_length("hit") / 4), F.lit(8)).cast("string"),
        "digits": F.floor(digits * 5).cast("string"),
        "lead": F.regexp_extract("before", r"(\W?)\s?$", 1),
        "said": F.when(F.col("hit").rlike("[0-9]"), "").otherwise(
            F.concat(*[F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in LABELERS])
        ),
    }


def classified(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``chance``, the classifier's probability that a span is personal data."""

    def vote(name: str) -> Column:
        yes, no = LABELERS[name]
        seen = F.col("before" if name == "context" else "hit")
        return F.when(seen.rlike(yes), True).when(seen.rlike(no), False)

    voted = candidates.withColumns({k: vote(k) for k in LABELERS})
    # Capitalised words that nobody votes on are taken for ordinary ones.
    ordinary = F.coalesce(*LABELERS).isNull() & ~F.col("hit").rlike("[0-9]")
    patterns = voted.where(~ordinary).groupBy(*LABELERS).agg(F.count(F.lit(1)).alias("n")).collect()  # at most 27 rows
    chance = F.lit(None).cast("double")
    for votes, share in reliabilities(patterns).items():
        same = [F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(LABELERS, votes)]
        chance = F.when(same[0] & same[1] & same[2], share).otherwise(chance)

    taught = voted.withColumn("chance", F.when(ordinary, 0.01).otherwise(chance)).withColumns(span_features())
    names = list(span_features())
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), F.col(k).alias("value")) for k in names]))
    sums = taught.select("chance", pairs.alias("f")).groupBy("f").agg(F.sum("chance").alias("yes"), F.count(F.lit(1)).alias("n"))
    rows = sums.orderBy(F.desc("n"), "f").limit(500).collect()  # rarer values have no weight
    yes = sum(r.yes for r in rows) / len(names)
    no = sum(r.n for r in rows) / len(names) - yes
    odds = F.lit(math.log((yes + 1) / (no + 1)))
    for name in names:
        weight = F.lit(0.0)
        for r in (r for r in rows if r.f.feature == name):
            log = math.log((r.yes + 0.5) / (yes + 1)) - math.log((r.n - r.yes + 0.5) / (no + 1))
            weight = F.when(F.col(name) == r.f.value, log).otherwise(weight)
        odds = odds + weight
    return taught.withColumn("chance", 1 / (1 + F.exp(-odds))).select(*candidates.columns, "chance")


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``row``, ``doc_id`` and ``spans`` (``start``, ``end``, ``kind``, ``base``) of each document, in order.

    ``docs`` needs ``doc_id`` and ``text``.  Positions count code points, the
    end is exclusive.  ``base`` marks spans of the fixed patterns; a span added
    by the classifier overlaps none of them and has a chance of ``threshold``
    or more.  A null or empty text has no spans; repeated rows stay.
    """
    text = F.col("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_or_empty().alias("text"))
    none = F.array().cast("array<struct<kind:string,i:int,hit:string,gap:bigint,before:string>>")
    every = [F.coalesce(found_spans(text, k, p), none) for k, p in (PATTERNS | {"": CANDIDATE}).items()]
    rows = materialize(rows.select("row", "doc_id", F.concat(*every).alias("hits")), "hits")

    hits = rows.where(F.size("hits") > 0).repartition("row").select("row", F.inline("hits"))
    size = F.char_length("hit")
    end = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "kind").orderBy("i"))
    hits = hits.withColumn("end", end).withColumn("start", F.col("end") - size)
    hits = materialize(hits.select("row", "kind", "hit", "before", "start", "end").where(is_valid()), "spans")

    base = hits.where("kind <> ''").select("row", "start", "end", "kind", F.lit(True).alias("base"))
    added = classified(hits.where("kind = ''")).where(F.col("chance") >= threshold)
    kind = F.when(~F.col("hit").rlike("[0-9]"), "name").when(F.col("hit").rlike("^[0-9A-Z]+[ -]"), "id")
    added = added.select("row", "start", "end", F.coalesce(kind, F.lit("secret")).alias("kind"), F.lit(False).alias("base"))

    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    spans = base.union(added).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", rank, "end", "kind", "base"))).alias("spans"))
    fixed = F.filter("spans", lambda s: s["base"])
    clear = F.filter(
        "spans", lambda s: s["base"] | ~F.exists("fixed", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    spans = spans.withColumn("fixed", fixed).select("row", clear.alias("spans"))
    out = rows.select("row", "doc_id").join(spans, "row", "left")
    empty = F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string,base:boolean>>")
    return out.select("row", "doc_id", F.coalesce("spans", empty).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        new = F.struct(F.concat(s["done"], gap, F.lit("["), x["kind"], F.lit("]")).alias("done"), x["end"].alias("at"))
        return F.when(x["start"] >= s["at"], new).otherwise(s)

    def finish(s: Column) -> Column:
        return F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text)))

    return F.aggregate(spans, start, step, finish)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of the fixed patterns."""
    found = find_personal_data(read_table(spark, tables, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
