"""Toxicity scores that see through disguised spelling.

A word written as ``1d10t``, ``i.d.i.o.t``, ``i d i o t`` or ``idiooot`` is the
output of a noisy channel: letters were swapped for look-alikes, set apart or
repeated.  ``restore`` spans the lattice of letters that each character may
stand for and takes the path that a character language model of the corpus
finds likeliest.  Texts are then scored by the words they hold after
restoration, with weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.llm.common import fresh_name, read_table
from vitalclean.workspace import materialize

# Letters that a character may stand for; a star hides any letter.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "abcdefghijklmnopqrstuvwxyz",
}
SEPARATORS = " .-_*~'"
# Log-probabilities of the channel: a look-alike, and a character that stands for no letter.
SWAPPED, DROPPED = -0.5, -2.5
# Longer tokens are decoded by the parts that signs set apart, and of a longer part only the start can tell.
LONGEST_WORD = 30
APART = re.compile(r"[^\w@$!|+(€*]+|_+")
# Letters at the start of a word that stand for all its forms.
BEGINNING = 4

# Standard deviations by which the toxic texts with a word must exceed their expected number.
CLEARLY = 3.0

PUNCTUATION = " \t\n\r\x0b\f.,;:!?\"'()[]{}<>-_*~`«»“”„…¿¡"
SPACED = re.compile(r"(?:(?<= )|^)\S(?: \S){3,}(?= |$)", re.M)
REPEATED = re.compile(r"(.)\1\1+")
# Numbers, amounts, dates and hexadecimal keys, which are no disguised words.
NUMBER_OR_KEY = re.compile(r"[$€+(]*\d[\d.,:/+()-]*[%€$!+]?|(?=.*\d)(?:0x)?[0-9a-f]{12,}")

LETTER = np.zeros(256, np.int64)
LETTER[97:123] = np.arange(1, 27)
LETTER[65:91] = np.arange(1, 27)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts, word ends counting as a letter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for value in batch["text"]:
                if text := value.as_py():
                    c = LETTER[np.frombuffer(f"  {text} ".encode("utf-8", "replace"), np.uint8)]
                    total += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at.astype(np.int32), "n": total[at]})

    rows = docs.select("text").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n"))
    out = np.zeros(27**3)
    for at, n in rows.collect():  # at most 27^3 rows
        out[at] = n
    return out.reshape(27, 27, 27)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others, smoothed by the shorter contexts."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + 27)
    two = (counts.sum(0) + 20 * one) / (counts.sum((0, 2))[:, None] + 20)
    return np.log((counts + 5 * two) / (counts.sum(2)[:, :, None] + 5))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised word (Viterbi over its letter lattice)."""
    best = {(0, 0): (0.0, "")}
    repeats = {i for m in REPEATED.finditer(token) for i in range(m.start() + 1, m.end())}
    for i, c in enumerate(token):
        options = [(c, 0.0)] if "a" <= c <= "z" else [(x, SWAPPED) for x in LOOKALIKES.get(c, "")]
        if c in SEPARATORS or i in repeats or not options:
            options.append(("", 0.0 if c in SEPARATORS and c != "*" else DROPPED))
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in best.items():
            for letter, cost in options:
                state, s = (a, b), score + cost
                if letter:
                    x = ord(letter) - 96
                    state, s = (b, x), s + model[a, b, x]
                if state not in after or s > after[state][0]:
                    after[state] = (s, word + letter)
        best = after
    return max((score + model[a, b, 0], word) for (a, b), (score, word) in best.items())[1]


def may_be_disguised(word: str) -> bool:
    """Whether letters and look-alikes make up a third of a word at least, and it is no number or key."""
    if len(word) < 3 or NUMBER_OR_KEY.fullmatch(word):
        return False
    return sum("a" <= c <= "z" or c in LOOKALIKES for c in word) * 3 >= len(word)


class Words:
    """The features of texts: their restored words, and beginnings that the forms of a word share.

    With ``telling``, only features among these.  Tokens mostly repeat, so
    their features are remembered.
    """

    def __init__(self, model: np.ndarray, telling: dict[str, float] | None = None, remembered: int = 100_000):
        self.model, self.telling, self.known, self.remembered = model, telling, {}, remembered

    def features(self, token: str) -> tuple[str, ...]:
        word = token.strip(PUNCTUATION)
        if word.isalpha() and not REPEATED.search(word):
            return self.among(word)
        short = REPEATED.sub(r"\1\1\1", token)
        if ")" in short:  # a bracket, not a look-alike
            short = short.strip(PUNCTUATION)
        if len(short) > LONGEST_WORD:
            parts = [p for p in APART.split(short) if p]
            if len(parts) > 1:
                return tuple({f for p in parts for f in self.features(p)})
            short = short[:LONGEST_WORD]
        if may_be_disguised(short.strip(PUNCTUATION)):
            word = restore(short.rstrip(",.;:?"), self.model)
        return self.among(word)

    def spaced(self, run: str) -> Iterator[str]:
        """Features of letters set apart by spaces: the word they spell, and telling words among them."""
        letters = run[::2]
        for i in range(0, len(letters), LONGEST_WORD):
            word = restore(letters[i : i + 2 * LONGEST_WORD], self.model)
            yield from self.among(word)
            if self.telling is not None:
                ends = range(BEGINNING, LONGEST_WORD + 1)
                yield from {word[a : a + n] for a in range(len(word)) for n in ends} & self.telling.keys()

    def among(self, word: str) -> tuple[str, ...]:
        both = (word, word[:BEGINNING] + "-") if len(word) > BEGINNING else (word,) if word else ()
        return both if self.telling is None else tuple(f for f in both if f in self.telling)

    def of(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        known, found = self.known, set()
        for token in set(text.split()):
            features = known.get(token)
            if features is None:
                if len(known) >= self.remembered:
                    known.clear()
                features = known[token] = self.features(token)
            if features:
                found.update(features)
        for m in SPACED.finditer(text):
            found.update(self.spaced(m[0]))
        return found


@dataclass
class ToxicityModel:
    """Letter model, log-odds without any telling word, and log-odds that each telling word adds."""

    letters: np.ndarray
    prior: float = -2.0
    weights: dict[str, float] = field(default_factory=dict)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(held: np.ndarray, words: np.ndarray, toxic: np.ndarray, n_words: int, least: float = 1.0) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty: prior log-odds and a weight for each word.

    Text ``held[i]`` holds word ``words[i]``; the steps are accelerated
    proximal gradient steps.  The penalty ``least`` is about
    the number of toxic texts that only a given word explains before it gets
    a weight, so words that merely come along with a telling one get none.
    """
    prior = math.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    weights = ahead = np.zeros(n_words)
    scale = np.sqrt(np.bincount(words, minlength=n_words) + 1.0)
    crowd = np.bincount(held, weights=1 / scale[words], minlength=len(toxic))
    rate = 4 / max(1e-9, (np.bincount(words, weights=crowd[held], minlength=n_words) / scale).max(initial=0))
    t = 1.0
    for _ in range(1_000):
        odds = prior + np.bincount(held, weights=(ahead / scale)[words], minlength=len(toxic))
        miss = toxic - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        step = ahead + rate * np.bincount(words, weights=miss[held], minlength=n_words) / scale
        after = np.sign(step) * np.maximum(np.abs(step) - rate * least / scale, 0)
        t, last = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
        ahead = after + (last - 1) / t * (after - weights)
        moved, weights = np.abs(after - weights).max(initial=0), after
        if moved < 1e-3:
            break
    return prior, weights / scale


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 30_000) -> ToxicityModel:
    """Learn from the labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic``; a document counts as toxic if
    any of its labels says so, and null labels are ignored.  The weights are
    fitted on ``max_labels`` labels at most, drawn by a hash of the id, and
    on every word that clearly more toxic texts hold than chance explains; the
    letter model covers all of ``docs``.  Without labels of both kinds no word
    has a weight.
    """
    model = ToxicityModel(letter_model(letter_counts(docs)))
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
    usable = usable.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    usable = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    letters = model.letters

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Words(letters)
        for batch in batches:
            for i in range(0, len(batch), 200):  # the words of many texts take more memory than the texts
                part = batch.slice(i, 200)
                found = pa.array([list(reader.of(t.as_py())) for t in part["text"]], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part["toxic"], found], ["toxic", "words"])

    held = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
    held = held.mapInArrow(words, "toxic int, words array<string>")
    held = materialize(held.withColumn("row", F.monotonically_increasing_id()), "labelled")
    toxic, clean = held.select(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not clean:
        return model
    t, n, share = F.col("t"), F.col("n"), toxic / (toxic + clean)
    pairs = held.select("row", "toxic", F.explode("words").alias("word"))
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n"))
    clearly = t - n * share > CLEARLY * F.sqrt(n * share * (1 - share))
    vocabulary = sorted(r.word for r in counts.where((t > 1) & clearly).select("word").collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(vocabulary)), "number int, word string")
    found = pairs.join(F.broadcast(numbers), "word").select("row", "number").toArrow()  # of max_labels texts at most
    texts = held.select("row", "toxic").orderBy("row").toArrow()
    held_by = np.searchsorted(texts["row"].to_numpy(), found["row"].to_numpy())
    labelled = texts["toxic"].to_numpy().astype(float)
    model.prior, weights = fit(held_by, found["number"].to_numpy(), labelled, len(vocabulary))
    model.weights = {w: float(x) for w, x in zip(vocabulary, weights) if x}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that a text is toxic.

    The whole text counts.  Null, empty and word-free texts get the share of
    toxic documents.  An existing column of that name is replaced.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Words(model.letters, model.weights)
        for texts in batches:
            odds = np.array([sum(model.weights[f] for f in reader.of(t.as_py())) for t in texts], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(odds + model.prior, -500, 500))))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, all columns as they were.

    Each row is judged by its own text, repeated ones alike; null and empty
    texts stay unless half of all labelled documents are toxic.
    """
    text = fresh_name("toxicity", docs.columns)
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), train(docs, labels))
    return scored.withColumnRenamed("toxicity", text).where(F.col(text) < threshold).select("doc.*")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with the prediction at one half."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, read_table(spark, tables, "labels")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
