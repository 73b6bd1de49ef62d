"""Ranked search, hard negatives and sharding, compared with plain versions on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalclean.llm import hard_negatives, lexical_search, sharding

NAN = float("nan")


def plain_ranking(docs, items, most):
    """Scores every text for every query from the formula alone."""

    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    texts = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, query in queries.items():
        scored = []
        for doc_id, count in counts:
            m = 100 - 90 + (90 * sum(count.values()) * texts) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                for t in query
                if count[t]
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:most])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ["ab", "Cd", "éf", "g7", "日"] for b in "uvwxyz"] + ["the", "the", "the", "of"]
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(700)]
    odd = [(900, None), (901, ""), (902, "--- ..."), (None, "abu of no id"), (903, "cdv " * 50_000), (904, rows[5][1]), (904, rows[5][1])]
    return [*rows, *odd]


@pytest.mark.parametrize("most", [1, 10])
def test_ranked_texts(spark, texts, most, monkeypatch):
    rng = random.Random(5)
    items = [(i, rng.choice(texts[:700])[1]) for i in range(25)] + [(3, "abu the"), (40, None), (41, "nowhere"), (None, "Cdv!")]
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    expected = plain_ranking(texts, items, most)
    assert sorted(map(tuple, lexical_search.ranked_texts(docs, asked, most).collect()), key=str) == expected
    monkeypatch.setattr(lexical_search, "BATCH_BYTES", 2000)
    assert sorted(map(tuple, lexical_search.ranked_texts(docs, asked, most).collect()), key=str) == expected
    assert lexical_search.ranked_texts(docs.limit(0), asked).count() == 0
    assert lexical_search.ranked_texts(docs, asked.limit(0)).count() == 0


def test_search_stops_before_all_texts_are_seen():
    # One rare term ranks two texts far above the thousand that share only a common one.
    terms = np.array([0, 1, 0, 1, *[1] * 1000])
    sizes = np.array([2, 2, *[1] * 1000])
    counts, lengths = np.ones(len(terms), np.int64), np.full(1002, 100)
    lists = lexical_search.ImpactLists(np.arange(1002), lengths, terms, counts, sizes, np.array([5000, 10]))
    looked_up = []
    lists.place = type("Places", (), {"__getitem__": lambda _, i, p=lists.place: looked_up.extend(i) or p[i]})()
    scores, ids = lists.search(np.array([0, 1]), (np.zeros(0, np.int64), np.zeros(0, np.int64)), 2)
    assert ids.tolist() == [0, 1] and len(looked_up) < 50


def plain_negatives(rows, is_anchor, positives, negatives):
    kept = {}
    for vec_id, vector, label in rows:
        fine = None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
        if fine and vec_id not in kept:
            kept[vec_id] = ([math.floor(256 * x) for x in vector], label)

    def score(a, b):
        return sum(x * y for x, y in zip(kept[a][0], kept[b][0]))

    out = []
    for a in filter(is_anchor, kept):
        same = sorted((-score(a, i), i) for i in kept if i != a and kept[i][1] == kept[a][1])[:positives]
        other = sorted((-score(a, i), i) for i in kept if kept[i][1] != kept[a][1])
        for p, positive in same:
            fit = [(s, i) for s, i in other if 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize(("scale_up", "block"), [(1.0, 8192), (1.0, 40), (30_000.0, 100)])
def test_hard_negatives(spark, monkeypatch, scale_up, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 9))
    rows = [(i, [float(np.float32(x * scale_up)) for x in centres[i % 4] + rng.normal(size=9)], i % 4) for i in range(400)]
    odd = [
        (500, None, 1), (501, [1.0] * 9, None), (502, [NAN] * 9, 1), (503, [None] * 9, 1), (504, [float("inf")] * 9, 2),
        (505, [], 3), (510, [0.0] * 9, 3), (520, [2.0] * 4, 3), (530, [1.0] * 9, 77), (None, [1.0] * 9, 1), rows[7], rows[10],
    ]
    rows += odd + [(600 + i, rows[20][1], i % 4) for i in range(12)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, rank int").repartition(5)
    found = sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert found == plain_negatives(rows, lambda i: i % 10 == 0, 5, 10)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_threshold_stops_before_all_rows_are_read():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, size=(5000, 2)).astype(float)
    vectors[17] = [500, 500]
    block = hard_negatives.SortedBlock(np.arange(5000), np.zeros(5000), vectors)
    scored = []
    block.vectors = type("Rows", (), {"__getitem__": lambda _, i: scored.append(np.size(i)) or vectors[i]})()
    (ids, scores), = block.best(np.array([1.0, 1.0]), np.ones(5000, bool), [(0, 10**6)], 1)
    assert ids.tolist() == [17] and scores.tolist() == [1000] and sum(scored) < 500


@pytest.mark.parametrize(("rows", "shards", "parts", "stretch"), [(1003, 40, 7, 5), (17, 40, 3, 10**6), (0, 5, 1, 10**6), (300, 1, 4, 50)])
def test_shards_are_even_and_whole(spark, monkeypatch, rows, shards, parts, stretch):
    monkeypatch.setattr(sharding, "STRETCH_ROWS", stretch)
    values = [(i % 900 if i % 11 else None, "x" * (i % 50), i) for i in range(rows)]
    df = spark.createDataFrame(values, "doc_id long, text string, Shard int").repartition(parts)
    found = sharding.shard_rows(df, shards).collect()
    assert sorted((r.Shard, r.doc_id, r.text) for r in found) == sorted((i, d, t) for d, t, i in values) if rows else found == []
    slots = {}
    for r in found:
        slots.setdefault(r.shard_, []).append(r.slot)
    sizes = [len(slots.get(i, [])) for i in range(shards)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_communication_matrix_follows_its_law():
    groups, shards = [30, 50, 20], [40, 35, 25]
    draws = np.array([sharding.communication_matrix(groups, shards, seed) for seed in range(4000)])
    assert (draws.sum(axis=2) == groups).all() and (draws.sum(axis=1) == shards).all() and (draws >= 0).all()
    expected = np.outer(groups, shards) / 100
    assert np.abs(draws.mean(axis=0) - expected).max() < 0.15
    variance = 30 * 0.4 * 0.6 * 70 / 99
    assert abs(draws[:, 0, 0].var() - variance) < 0.1 * variance
    # Sizes that numpy's own generator refuses.
    large = sharding.communication_matrix([3 * 10**9, 2 * 10**9], [10**9] * 5)
    assert large.sum(axis=1).tolist() == [3 * 10**9, 2 * 10**9] and abs(large[0] - 6 * 10**8).max() < 10**6
