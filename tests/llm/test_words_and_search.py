"""Spelling variants, language-model scores and ranked search against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from ghgledger.llm import language_model, lexical_search, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(21)
    words = ["".join(r.choices(("the", "ing", "ér", "an", "st"), k=r.randint(1, 5))) for _ in range(300)]
    rows = [" ".join(r.choices(words, range(1, 301), k=r.randint(1, 120))) for _ in range(150)]
    odd = [None, "", "  \n", "!?", "a" * 300_000, "Ünd ÜND und x1 漢字 漢字", rows[3], rows[3], "×÷ß" * 4]
    return [*rows, *odd]


def documents(spark, texts, extra="n long, rank int, score double, word string, terms string"):
    # The further columns have names that the operators use inside.
    rows = [(i, t, 1, 2, 3.0, "w", "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def test_near_words_equal_brute_force(spark, monkeypatch):
    r = random.Random(22)
    words = {"".join(r.choices("abcé", k=r.randint(1, 11))) for _ in range(900)} | {"a" * 50_000, "a" * 50_001}
    count = {w: r.choice([2, 3, 5, 50, 700, 9000]) for w in sorted(words)}
    near = defaultdict(set)
    for w in words:
        if len(w) < 100:
            for i in range(len(w) + 1):
                changed = {w[:i] + c + w[i:] for c in "abcé"} | {w[:i] + c + w[i + 1:] for c in "abcé" if i < len(w)}
                near[w] |= changed & words - {w}
        for v in near[w]:
            near[v].add(w)
    near["a" * 50_000], near["a" * 50_001] = {"a" * 50_001}, {"a" * 50_000}
    rows = spark.createDataFrame(list(count.items()), "word string, n long")
    for size in (50_000, 100):  # the second deals large partitions into blocks
        monkeypatch.setattr(spelling, "PARTITION_WORDS", size)
        found = spelling.near_words(rows).collect()
        assert sorted((x.word, x.near, x.near_n) for x in found) == sorted((w, v, count[v]) for w in near for v in near[w])
    forms = {x.word: x for x in spelling.spelling_forms(rows).collect()}
    for w in words:
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        usual = best if best and count[best] >= 10 * count[w] else None
        assert (forms[w].form, forms[w].n_near, forms[w].n) == (usual, len(near[w]), count[w])
        end = w
        while forms[end].form:
            end = forms[end].form
        assert forms[w].root == end and forms[w].form_n == (count[usual] if usual else None)


def test_words_are_counted_over_whole_texts(spark, texts):
    for noise in (False, True):
        want = Counter()
        for i, text in enumerate(texts):
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = run.translate(LOWER)
                h = crc32(f"{i}:{run}".encode())
                if noise and h % 31 == 0:
                    run = run[: h % len(run)] + run[h % len(run) + 1:]
                want[run] += len(run) >= 7
        got = spelling.count_words(documents(spark, texts), noise=noise).collect()
        assert {x.word: x.n for x in got} == {w: n for w, n in want.items() if n >= 2}
    none = spelling.count_words(documents(spark, texts).where("false"))
    assert spelling.spelling_forms(none).count() == 0


def test_search_equals_brute_force(spark, texts, monkeypatch):
    items = [(k, texts[k]) for k in range(0, 150, 15)] + [(500, None), (501, ""), (502, "Ünd 漢字 x1"), (502, "und"), (503, "nowhere")]
    terms = lambda text: re.findall(lexical_search.TERM, (text or "").translate(LOWER))
    held = [Counter(terms(t)) for t in texts]
    n = [sum(c.values()) for c in held]
    documents_, length = sum(map(bool, n)), sum(n)
    frequency = Counter(t for c in held for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    want = []
    for item, wanted in asked.items():
        scores = []
        for i, c in enumerate(held):
            norm = 10 + 90 * n[i] * documents_ // length
            scores.append((-sum(math.floor(1000 * math.log((2 * documents_ + 2) / (2 * frequency[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted & c.keys()), i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:10], 1)]
    queries = spark.createDataFrame(items, "item_id long, text string")
    for size in (200_000, 60):  # the second searches for the items in several blocks
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", size)
        monkeypatch.setattr(lexical_search, "_ROWS", 50)
        got = lexical_search.search(documents(spark, texts), queries).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert lexical_search.search(documents(spark, texts).where("false"), queries).count() == 0
    assert lexical_search.search(documents(spark, texts), queries.where("false")).count() == 0


def test_language_model_counts_and_normalises(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 700)
    docs = documents(spark, texts).drop("score")
    training = docs.where("doc_id % 4 > 0")
    counts = language_model.count_tokens(training)
    model = language_model.fit(training, counts)
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    want = Counter(w for i, t in enumerate(texts) if i % 4 for w in split(t))
    total, distinct = sum(want.values()), len(want)
    scored = language_model.score_texts(docs, model, counts).collect()
    assert len(scored) == len(texts)
    for x in scored:
        words = split(texts[x.doc_id])
        base = sum(math.log10((want[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert x.base_score == pytest.approx(base) and x.score < 0
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words), sum(want[w] > 0 for w in words), total)
    after = np.arange(language_model.CLASSES)
    context = np.full(2, 5)
    each = [language_model._log_probabilities(model, np.append(context, c))[-1] for c in after]
    assert sum(10**p for p in each) == pytest.approx(1)
    # Every class gives its whole mass to its words and one unseen word.
    assert model.mass.sum() == pytest.approx(total + 0.5 * (distinct + language_model.SHARED), abs=1)
    empty = language_model.fit(docs.where("false"), counts.where("false"))
    assert language_model.score_texts(docs.where("false"), empty, counts.where("false")).count() == 0


def test_language_model_learns_word_order(spark):
    r = random.Random(23)
    # Two made-up languages, each with its own words: a text stays in one.
    rows = [" ".join(f"{'xy'[i % 2]}{r.randrange(40)}" for _ in range(80)) for i in range(1500)]
    docs = documents(spark, rows).drop("score")
    training = docs.where("doc_id % 5 > 0")
    counts = language_model.count_tokens(training)
    scored = language_model.score_texts(docs.where("doc_id % 5 = 0"), language_model.fit(training, counts), counts)
    gain = scored.selectExpr("avg((score - base_score) / n_tokens)").first()[0]
    assert gain > 0.2  # knowing the language is worth log10(2) = 0.3 a word
