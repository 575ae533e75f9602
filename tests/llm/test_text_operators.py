"""Text operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ghgledger.llm import (byte_bpe, embeddings, html_text, jobs, mixing, personal_data, quality_rules, resampling,
                           secret_scan, simhash, toxicity)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, id long, candidate string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark, texts):
    """Documents with a null source and extra columns whose names operators use inside."""
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, None, 1.0, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, words=60):
    r = random.Random(seed)
    return " ".join(r.choice("river stone quiet lantern under maple seven clouds drift over old harbour".split())
                    + str(r.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i) for i in range(40)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", "   \n", "a" * 30_000, "é'll  漢字 \n\n x's"]
    # The credential is made up.
    return table(spark, texts + ["password=9f8e7d6c5b4a39281706 " + prose(90)])


def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    r = random.Random(2)
    texts = ["".join(r.choices(" \n\t'streDvlm.,1²é漢　\x1c", k=r.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "ab" * 5000, prose(1), "<|endoftext|>", "😀" * 50]
    v = byte_bpe.read_vocabulary(spark)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(v.tokens)}, special_tokens={})
    encoded = table(spark, texts).select("doc_id", "text", byte_bpe.bpe_encode(F.col("text"), v).alias("ids"))
    for row in encoded.withColumn("back", byte_bpe.bpe_decode(F.col("ids"), v)).collect():
        assert row.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_personal_data_equals_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return (kind == "email" or kind == "ip" and all(int(p) < 256 for p in text.split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn or kind == "phone" and 9 <= len(digits) <= 15)

    r = random.Random(4)
    # Made-up fragments of addresses and numbers, run together at random.
    parts = ["a.b@c-d.org", "@", "+49 (30) 123456", "1.2.3.4", ".5", "300.1.1.1", "4111 1111 1111 1111", "-", " ", "x", "é", "79927398713", "+", "12"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(400)] + [None, ""]
    found = table(spark, texts).select("text", personal_data.personal_data(F.col("text")).alias("spans")).collect()
    for row in found:
        want = sorted((m.start(), list(patterns).index(k), m.end()) for k, p in patterns.items()
                      for m in re.finditer(p, row.text or "") if valid(k, m.group()))
        assert [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in row.spans if s.kind in patterns] == want
    # Made-up addresses.
    text = "see https://example.org/a?b=1, IBAN DE89 3704 0044 0532 0130 00 or mail x@y.org."
    row = table(spark, [text]).select(personal_data.redact(F.col("text"), personal_data.personal_data(F.col("text")))).first()
    assert row[0] == "see [url], IBAN [account] or mail [email]."


def test_simhash_groups_equal_brute_force(spark, documents):
    rows = simhash.simhash_groups(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in rows:
        words = (texts[r.doc_id] or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else [0]
        assert r.fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (a.fingerprint % 2**64 ^ b.fingerprint % 2**64).bit_count() <= 4:
                    group[a.doc_id] = min(group[a.doc_id], group[b.doc_id])
        if all(group[group[k]] == group[k] for k in group):
            break
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash.keep_one_per_group(documents.unionByName(documents.where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_fingerprints_near_each_other_always_meet(spark):
    r = random.Random(6)
    base = [r.getrandbits(64) for _ in range(200)]
    near = [b ^ sum(1 << k for k in r.sample(range(64), 4)) for b in base]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    rows = spark.createDataFrame([(i, signed(x)) for i, x in enumerate(base + near)], "id long, fingerprint long")
    found = {x.id: x.component_id for x in simhash.fingerprint_components(rows).collect()}
    assert found == {**{i: i for i in range(200)}, **{i + 200: i for i in range(200)}}


def test_embedding_links_equal_brute_force(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(60, 8))
    x = np.concatenate([base, base[:20] + 0.1 * r.normal(size=(20, 8)), base[:5], 3 * base[5:8]])
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])] + [(500, [1.0, 2.0]), (501, [2.0, 4.0])]
    got = embeddings.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=10)
    got = {g.vec_id: g for g in got.collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in x:
        label = np.where(near, label[None, :], len(x)).min(1)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all(got[len(x) + k].n_links == 0 for k in range(len(odd)))
    assert (got[501].n_links, got[501].component_id) == (1, 500)


def test_vectors_without_structure_get_few_cells():
    r = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    loose = unit(r.normal(size=(300, 64)))
    assert len(embeddings.useful_pivots(loose[:150], loose[150:], 0.95)) <= embeddings.MAX_REACHED
    assert len(embeddings.useful_pivots(np.eye(64), unit(np.eye(64) + 0.001 * r.normal(size=(64, 64))), 0.95)) == 64


def test_blocks_of_several_tiles_keep_all_links(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(1500, 16))
    x = np.concatenate([base, base[:1500] + 0.05 * r.normal(size=(1500, 16)), base[:1] + 0.01 * r.normal(size=(2500, 16))])
    got = embeddings.embedding_links(spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())],
                                                           "vec_id long, embedding array<double>"), cell_rows=6000)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert {g.vec_id: g.n_links for g in got.collect()} == dict(enumerate(((unit @ unit.T >= 0.95).sum(1) - 1).tolist()))


def test_mixing_meets_targets(spark):
    r = random.Random(3)
    docs = table(spark, [" ".join(["w"] * r.randint(1, 60)) for _ in range(600)] + [None])
    rows, taken = mixing.mix_sources(docs)
    rows = rows.collect()
    sizes = Counter()
    for x in rows:
        sizes[x.source] += x["size"]
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2, 3)))
    total, target = 1.5 * sum(sizes.values()), {}
    while len(target) < len(sizes):
        level = (total - sum(target.values())) / sum(w for s, w in weight.items() if s not in target)
        full = {s: 2 * sizes[s] for s in sizes if s not in target and level * weight[s] >= 2 * sizes[s]}
        target |= full or {s: level * weight[s] for s in sizes if s not in target}
    for s in sizes:
        of = [x for x in rows if x.source == s]
        assert of[0].target == pytest.approx(target[s])
        assert sum(x["size"] * x.repeats for x in of) == pytest.approx(target[s], abs=60)
        assert all(x.repeats <= 2 for x in of)
    assert taken.count() == sum(x.repeats for x in rows) and taken.columns == docs.columns


def test_quality_measures_equal_brute_force(spark, documents):
    docs = documents.unionByName(table(spark, ["a b c " * 30, "x\nx\n\n \nx # | y", "a b c d a b c", "HI " * 60]))
    judged = quality_rules.apply_rules(docs, quality_rules.order_rules(docs)).collect()
    for r in judged:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", r.text or "") if x]
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r.base_failed and r.kept)
    assert all(r.kept for r in judged if r.doc_id == 20)


def test_main_text_of_pages(spark):
    # Made-up pages.
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy, buy, buy</div>{}'
            '<div class="comments"><p>First, I think, not.</p></div><footer>&copy; x</footer>')
    article = "<h1>A &amp; B</h1><p>One,\n two<br>three <b>four<p>Five<script>x</script></p><ul><li>six<li>seven</ul>"
    want = "A & B\nOne, two three four\nFive\nsix\nseven"
    pages = [None, "", "<p>", "plain, text", page.format(f"<article>{article}</article>"),
             page.format(f"<div id=content>{article.replace('Five', 'Five, ' * 40 + 'end')}</div>")]
    got = [r[0] for r in table(spark, pages).orderBy("doc_id").select(html_text.html_text(F.col("text"))).collect()]
    assert got == ["", "", "", "plain, text", want, want.replace("Five", "Five, " * 40 + "end")]


def test_main_text_of_pages_inside_marked_elements():
    # Made-up pages.
    article = "<h1>Title</h1><p>One, two, three, and a river.</p><p>Four, five, and the old stone bridge.</p>"
    want = "Title\nOne, two, three, and a river.\nFour, five, and the old stone bridge."
    comments = '<div class="comments-area">' + "<article><p>First, I think, not at all.</p></article>" * 5 + "</div>"
    for page in (f"<body><form action=x><div>{article}</div><input></form></body>",
                 f"<html><head><title>t</title><meta charset=utf-8><body><div>{article}</div>",
                 f"<head><title>t</title><div>{article}</div>",
                 f'<body><div class="has-sidebar">{article}<div class="sidebar">Buy</div></div><p class="share">x</p></body>',
                 f'<body><div id="no-comments">{article}</div></body>',
                 f"<body><div>{article}</div>{comments}</body>"):
        assert html_text.main_text(page) == want


def test_toxicity_of_long_clean_texts():
    texts = [prose(k, 30) + (". you zorgish" if k % 4 == 0 else "") for k in range(400)]  # made-up insult
    model = toxicity.fit_toxicity(texts, np.arange(400) % 4 == 0)
    plain = "The river is quiet and the old stone bridge stands. " * 80_000
    score, found = toxicity._score(model, pa.array([plain, plain + "you zorgish", None], pa.large_string()), 0.5)
    assert score[0] < 0.1 and score[1] > 0.5 and score[2] == 0 and [len(f) for f in found] == [0, 1, 0]


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(8)
    rows = []
    for i in range(600):
        sentences = [prose(1000 * i + k, 8) for k in range(4)]
        if i % 4 == 0:
            sentences[r.randrange(4)] += " " + r.choice(["zorgish", "zorgly", "blarfed"])  # made-up insults
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = jobs.toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    found = docs.withColumn("t", toxicity.toxicity(F.col("text"), model)).where(jobs.held_out(F.col("doc_id"))).collect()
    assert all((x.t.score >= 0.5) == bool(x.toxic) for x in found)
    for x in found:
        assert all(re.search("zorg|blarf", x.text[s.start:s.end]) for s in x.t.sentences)
    assert toxicity.fit_toxicity([None, ""], np.zeros(2)).bias < 0


def test_resampling_prefers_good_texts(spark):
    rows = [(i, prose(i) if i % 3 else "| # ".join("qx" + str(i) for _ in range(50)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, quality int")
    got = resampling.resample(docs.drop("quality"), docs.where("doc_id < 150").select("doc_id", "quality")).collect()
    assert len(got) == 301 and sum(g.kept for g in got) == round(301 * 2 / 3)
    assert np.mean([g.kept for g in got if g.doc_id % 3]) > 0.95


def test_secrets_are_found_and_masked(spark, documents):
    model = jobs.secret_filter(spark)
    unseen = secret_scan.labelled_findings(spark.newSession(), 260).withColumn("doc_id", F.monotonically_increasing_id())
    texts = unseen.select("doc_id", F.concat("before", "candidate", "after").alias("text"), "label")
    judged = secret_scan.scan_secrets(texts, model).join(texts, "doc_id")
    assert judged.where(F.col("is_secret") == (F.col("label") == 1)).count() > 0.97 * judged.count()
    masked = secret_scan.remove_secrets(documents, model)
    assert masked.count() == documents.count() and masked.columns == documents.columns
    assert masked.where(F.col("text").contains("password=[SECRET]")).count() == 1


def test_secrets_are_judged_at_every_place(spark):
    # Made-up keys; the first stands in a longer string too.
    key, other = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    text = f"é😀 see commit {key} and the " + "quiet river " * 30 + f'here the token = "{key}" of it'
    many = " ".join(f"see commit {other[k % 20:]}{k:04}" for k in range(600))
    docs = table(spark, [text, f"see commit {key} and the", f"x/{key}/y {key} and", many])
    found = secret_scan.scan_secrets(docs, jobs.secret_filter(spark)).collect()
    assert [(x.start, x["count"], x.is_secret) for x in found if x.doc_id == 0] == [(text.index(key), 2, True)]
    assert [x.is_secret for x in found if x.doc_id == 1] == [False]
    assert [x.start for x in found if x.doc_id == 2 and x.candidate == key] == [45]
    assert len(found) == 604 and all(many.index(x.candidate) == x.start for x in found if x.doc_id == 3)
    masked = {x.doc_id: x.text for x in secret_scan.remove_secrets(docs, jobs.secret_filter(spark)).collect()}
    assert key not in masked[0] and key in masked[1]


def test_assigned_values_are_secrets_whatever_their_form(spark):
    # Made-up credentials.
    secrets = {"password=hunter2pass": "hunter2pass", "password: Tr0ub4dor&3xyz!": "Tr0ub4dor&3xyz!",
               "secret = 'correct-horse-battery-staple'": "correct-horse-battery-staple",
               "api_key='qWeRtYuIoPaSdFgHjKlZxCvBnM'": "qWeRtYuIoPaSdFgHjKlZxCvBnM",
               '{"db_password": "two w\\"rds 7"}': 'two w\\"rds 7', "my_long_service_api_token=Zk3$x\\Ey9": "Zk3$x\\Ey9",
               "the password: sunshine": "sunshine"}
    harmless = ["password: required", "token = None", "a state-of-the-art internationalization", "-" * 40,
                "password=${DB_PASSWORD}", "There is a secret: she never came back"]
    texts = [f"{t} and the sunshine" for t in secrets] + harmless
    got = {x.doc_id: x.text for x in secret_scan.remove_secrets(table(spark, texts), jobs.secret_filter(spark)).collect()}
    assert [got[k] for k in range(len(texts))] == [
        f"{t.replace(s, '[SECRET]')} and the sunshine" for t, s in secrets.items()] + harmless


def test_pipeline_stages(spark, data_dir):
    result = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert result.count() > 0 and result.where("not lossless or n_tokens != size(ids)").count() == 0


def worst(operator):
    """Texts of about 1 MB in the form that costs an operator most; made up for the tests."""
    r = random.Random(12)
    letters = "".join(r.choices("etaoinshrdlu", k=1_000_000))
    nested = "<div>" * 100_000 + "text, text" + "</i>" * 100_000
    return {"pieces": [letters, "a" * 1_000_000, "ab" * 500_000],
            "pages": [nested, "<!--" * 250_000, "<br" * 300_000, "<![x" * 250_000 + ">", "</a " * 250_000],
            "numbers": ["1.2.3." + "0" * 5000 + "1", "1" * 1_000_000, "1.2.3.4." * 125_000, "a" * 1_000_000 + "@", "+1 " * 300_000],
            "secrets": ["token=a." + "ab." * 330_000, 'password="' + "a b " * 250_000 + '"',
                        " ".join(f"token=abc{i}xyz abc{i}xyz." for i in range(30_000))]}[operator]


def test_long_pieces_are_encoded_in_time(spark):
    v = byte_bpe.read_vocabulary(spark)
    for text in worst("pieces"):
        start = time.monotonic()
        ids = byte_bpe._encoded(pa.array([text]), v).to_pylist()[0]
        assert b"".join(v.tokens[i] for i in ids) == text.encode() and time.monotonic() - start < 60
    r = random.Random(13)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(v.tokens)}, special_tokens={})
    for letters in ("a", "ab", "aab", "etaoin", "é", "-="):
        text = "".join(r.choices(letters, k=4000)) + letters * 2000
        assert byte_bpe._encoded(pa.array([text]), v).to_pylist() == [own.encode_ordinary(text)]


def test_pieces_with_equal_hashes_stay_apart(spark):
    # Polynomial hashes modulo a power of two are equal for this word and its complement.
    bits = [0]
    for _ in range(10):
        bits += [1 - b for b in bits]
    word, other = ("".join(pair[b] for b in bits) for pair in ("ab", "ba"))
    v = byte_bpe.read_vocabulary(spark)
    got = table(spark, [f"{word} {other}", f"{other} x {word}"]).select("text", byte_bpe.bpe_round_trip(F.col("text"), v).alias("r"))
    same = got.select("r.*", F.sha2(F.col("text").cast("binary"), 256).alias("want")).where("want = decoded_sha256")
    assert same.count() == 2


def test_pages_and_numbers_of_any_form_are_read_in_time():
    start = time.monotonic()
    for page in worst("pages"):
        html_text.main_text(page)
    anchors = personal_data._automaton()
    found = [len(list(personal_data.find_spans(text, anchors))) for text in worst("numbers")]
    assert found[0] == 1 and time.monotonic() - start < 60
    assert html_text.main_text("<p>One, two</p><![x y]><p>three</p>") == "One, two\nthree"


def test_secrets_of_any_length_and_number_are_masked(spark):
    masked = secret_scan.remove_secrets(table(spark, worst("secrets")), jobs.secret_filter(spark)).orderBy("doc_id").collect()
    assert [len(masked[0].text), len(masked[1].text)] == [len("token=[SECRET]."), len('password="[SECRET]"')]
    assert "xyz" not in masked[2].text and masked[2].text.count("[SECRET]") == 60_000


def test_operators_accept_empty_tables(spark, documents):
    none = documents.where("false")
    vocabulary = byte_bpe.read_vocabulary(spark)
    assert simhash.keep_one_per_group(none).count() == 0
    assert mixing.mix_sources(none)[1].count() == 0
    assert none.select(byte_bpe.bpe_encode(F.col("text"), vocabulary)).count() == 0
    assert none.select(byte_bpe.bpe_round_trip(F.col("text"), vocabulary)).collect() == []
    assert none.select(html_text.html_text(F.col("text")), personal_data.personal_data(F.col("text"))).collect() == []
    assert quality_rules.apply_rules(none, quality_rules.order_rules(none)).count() == 0
    assert secret_scan.remove_secrets(none, jobs.secret_filter(spark)).count() == 0
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert resampling.resample(none, labels).count() == 0
    assert jobs.toxicity_model(none, labels).bias < 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.embedding_links(vectors).count() == 0
