"""Operators on documents, compared with plain versions on small rows with odd ones among them.

All texts, toxic words and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from vitalclean.llm import exact_dedup, mixing, near_duplicates, packing, personal_data, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, row_number int"


def make_texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["ab", "Cd", "éf", "gh", "the", "of", "Ij.", "kl,", "mn", "op"]
    base = [" ".join(rng.choices([f"{a}{b}" for a in words for b in words], k=rng.randint(3, 160))) for _ in range(25)]
    near = [t + " tail" for t in base[:8]] + [" ".join(t.split()[1:]) for t in base[8:14]]
    return [*base, *near, base[0].upper(), base[1], base[1], None, "", "   ", "x", "line\nline\n\nline", base[2] * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1) for i, t in enumerate(make_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "of no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(ascii_lower(r.text), []).append(r.doc_id)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == docs.count() and sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = next(v for v in groups.values() if r.doc_id in v)
        assert r.group_size == len(ids) and (r.keep_id == max(ids) if None not in ids else r.keep_id is None)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 400), (5, 80, 400), (3, 90, 3)])
def test_near_duplicates(docs, width, percent, block):
    rows = [(i, r.doc_id, r.text) for i, r in enumerate(docs.collect())]
    numbered = docs.sparkSession.createDataFrame(rows, "row long, doc_id long, text string")
    sets = []
    for _, _, text in rows:
        w = [x for x in re.split(r"[ \t-\r]+", ascii_lower(text)) if x]
        sets.append({tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.row: r for r in near_duplicates.similar_classes(numbered, width, percent, block).collect()}
    assert [found[i].class_row for i in range(len(rows))] == root
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]


def test_packing_is_gapless_and_full():
    lengths = {n: 3 + n % 7 for n in range(1, 65)} | {64: 50}
    used, fills = {}, {}
    for length, first, count, sequence, offset in packing.plan_sequences(lengths, 64).tolist():
        assert first == used.get(length, 0)
        used[length] = first + count
        for s in range(sequence, sequence + count):
            fills.setdefault(s, []).append((offset, length))
    assert used == lengths
    for parts in fills.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(fills) <= 1.05 * sum(n * c for n, c in lengths.items()) / 64


def test_packed_tokens_are_the_tokenizers(docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=64, with_ids=True).collect()
    for r in docs.where("doc_id is not null and doc_id <> 3").collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        want = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert [i for p in own for i in p.ids] == want
    reader = packing.TokenBytes(path)
    for text in ("ÉTÉ é ΣΑΣ", "it's 12ab, x.. <|endoftext|> Z", " a b", "İI ß😀."):
        assert np.frombuffer(reader.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mixture_uses_every_document_and_meets_weights(docs):
    used = mixing.mix_sources(docs, most_repeated=1.5).toPandas()
    assert set(used["row"].value_counts()) <= {1, 2} and used["row"].nunique() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    few = mixing.mix_sources(docs, budget=1000, block_tokens=50).toPandas()
    assert 1000 <= few["tokens"].sum() <= 1000 + 5 * few["tokens"].max()


def plain_exponent(totals, most_repeated, evenness):
    logs = np.log(totals / totals.max())
    lo, hi = 0.0, 1.0
    for _ in range(40):
        a = (lo + hi) / 2
        share = np.exp(a * logs) / np.exp(a * logs).sum()
        even = -(share * np.log(share)).sum() <= evenness * np.log(len(totals)) + 1e-12
        lo, hi = (lo, a) if even and np.exp((a - 1) * logs.min()) <= most_repeated else (a, hi)
    return hi


@pytest.mark.parametrize("sources", [1, 2, 7, 20_000])
@pytest.mark.parametrize("most_repeated, evenness", [(2.0, 1.0), (1e9, 0.9), (1e9, 1.0), (1.0, 1.0)])
def test_exponent_keeps_the_limits(spark, sources, most_repeated, evenness):
    totals = np.random.default_rng(sources).lognormal(9, 2, sources).astype(int) + 1
    table = spark.createDataFrame([(int(t),) for t in totals], "total long")
    found = mixing.temperature(table, most_repeated, evenness).first().a
    assert found == pytest.approx(plain_exponent(totals, most_repeated, evenness), abs=1e-4)


def test_weights_are_shares_raised_to_the_exponent(spark):
    rows = [(i, "x" * 40, "large" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(docs, most_repeated=3.0, block_tokens=50).toPandas()
    shares = np.array([0.9, 0.1]) ** plain_exponent(np.array([900, 100]), 3.0, 1.0)
    for name, weight in zip(["large", "small"], shares / shares.sum()):
        rows = used[used["source"] == name]
        assert rows["weight"].tolist() == pytest.approx([weight] * len(rows))
        assert rows["tokens"].sum() / used["tokens"].sum() == pytest.approx(weight, abs=0.02)


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, text in texts.items():
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        lines = [x for x in text.split("\n") if x.strip(" \t\r")]
        windows = list(zip(words, words[1:], words[2:]))
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        got = found[i]
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert (got.n_dup_lines, got.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert got.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_long_texts_without_common_words_are_rejected(spark):
    rng = random.Random(5)
    rare = ["".join(rng.choices("etaonirsh", k=rng.randint(2, 8))) for _ in range(500)]

    def prose(n, common=0.13):
        return " ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < common else rng.choice(rare) for _ in range(n))

    rows = [(i, prose(rng.randint(150, 600)), "en") for i in range(200)]
    rows += [(i, prose(400, common=0), "en") for i in range(200, 215)]
    # A language without any of the common words, and one of its texts that quotes a few.
    rows += [(i, prose(300, common=0.01 * (i == 300)), "fi") for i in range(300, 310)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(200, 215))


def test_personal_data(spark):
    text = "é me.x+y@ex-a.org, 10.0.0.1 or 10.0.0.999; +1 (555) 555-0100 4111 1111 1111 1111 4111111111111112"
    rows = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    spans = {r.doc_id: [(s["kind"], text[s["start"] : s["end"]]) for s in r.spans] for r in rows.collect()}
    assert spans[2] == [] and ("email", "me.x+y@ex-a.org") in spans[1] and ("ip", "10.0.0.1") in spans[1]
    assert not any("999" in s or s.endswith("1112") for _, s in spans[1])


def test_unlisted_names_long_keys_and_lettered_ibans_are_found(spark):
    # Names, keys and account numbers are made up for this test.
    key = "github_pat_" + "1aB2cD3eF4" * 8 + "xY"
    wanted = ["Smith", "Aisha Khan", "Hans Müller", "GB82 WEST 1234 5698 7654 32", key]
    text = "Dear Mr {}, please contact {} or {}; iban {}, token: {} for the Green River Bridge.".format(*wanted)
    known = "Yesterday Anna Miller and Peter Jones signed; contact Maria Lopez, key sk_1a2b3c4d5e6f7g."
    usual = "The Old Town lies at the Blue Lake, near Stone Hill and North Gate."
    rows = [(0, text)] + [(i, known) for i in range(1, 20)] + [(i, usual) for i in range(20, 200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [s for s in r.spans if not s["base"]] for r in found}
    assert [text[s["start"] : s["end"]] for s in spans[0]] == wanted
    assert [s["kind"] for s in spans[0]] == ["name", "name", "name", "id", "secret"]
    assert [known[s["start"] : s["end"]] for s in spans[1]][:3] == ["Anna Miller", "Peter Jones", "Maria Lopez"]
    assert not spans[20]


def test_toxic_words_are_seen_through_disguise(spark):
    rng = random.Random(3)
    plain = ["stone", "river", "cloud", "paper", "green", "table", "light", "music"]
    rows = [(i, " ".join(rng.choices(plain, k=12)) + (" grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.drop("toxic"), data.drop("text"))
    tests = ["river gr0bn1k", "river g r o b n i k", "grobniiiik", "green table", "", None]
    strong = [
        "river 6r08n1k", "(6r08n!k)", "grobn" + "i" * 40 + "k", "a g r o b n i k", "x " * 70 + "g r o b n i k it",
        "stone/river/cloud/paper/green/gr0bnik/table",
    ]
    scored = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in strong], "text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in scored] == [True] * 6
    scored = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in tests], "text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in scored] == [True, True, True, False, False, False]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_of_any_size_share_a_part(percent):
    rng = np.random.default_rng(4)
    pairs = missed = 0
    for larger in (30, 110, 240, 287, 360, 1000):
        for _ in range(60):
            whole = np.unique(rng.integers(0, 2**63, larger, dtype=np.uint64))
            inside = np.sort(rng.choice(whole, -(-len(whole) * percent // 100), replace=False))
            parts = [near_duplicates.part_tokens(s, percent) for s in (whole, inside)]
            pairs, missed = pairs + 1, missed + (not len(np.intersect1d(*parts)))
    assert missed <= (0 if percent >= 90 else 0.01 * pairs)


def test_mixing_spreads_repeats_over_the_whole_order(spark):
    rows = [(i, "x" * 40, "large" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.doc_id for r in mixing.mixed_documents(docs, block_tokens=100).collect()]
    places = {i: [at for at, d in enumerate(order) if d == i] for i in range(900, 1000)}
    assert sorted(set(order)) == list(range(1000)) and max(map(len, places.values())) == 2
    gaps = [p[1] - p[0] for p in places.values() if len(p) == 2]
    assert min(gaps) > 1 and sum(gaps) / len(gaps) > len(order) / 5
    fourths = [sum(d >= 900 for d in order[i * len(order) // 4 : (i + 1) * len(order) // 4]) for i in range(4)]
    assert max(fourths) < 2 * min(fourths)


def test_numbers_and_keys_are_no_disguised_words():
    for word in ("455", "$1,000", "10.5%", "2024-05-01", "+1(555)0100", "0x00ff00ff00ff", "что!где"):
        assert not toxicity.may_be_disguised(word)
    assert all(map(toxicity.may_be_disguised, ("5h17", "@$$h0l3", "4$$", "1d10t")))


def test_empty_tables(empty):
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert quality.judge_quality(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, packing.tokenizer_path()).count() == 0
    assert toxicity.drop_toxic(empty, empty.selectExpr("doc_id", "1 as toxic")).count() == 0
