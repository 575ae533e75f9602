"""Toxicity by multiple-instance learning: sentence scores combined by noisy-or.

Only whole documents carry labels.  A document is toxic if at least one of its
sentences is, so the probability of a document is 1 - prod(1 - p(sentence)).
Sentence probabilities are logistic in hashed words and word beginnings; their
weights are fitted so that the documents' probabilities match the labels.  A sentence
without evidence adds nothing, however many there are; toxicity that no word explains is
one term for each document.  The fitted weights then score every sentence, which also
locates the offending ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.llm.words import Words, mix, slices

FEATURE_BITS = 18
#: Beginnings let inflected forms of a word share weight.
BEGINNINGS = (4, 5, 6)
_SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
RESULT = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"


@dataclass
class ToxicityModel:
    """Weights by hashed feature, the bias of a sentence and the background of a document, both as log odds."""

    weights: np.ndarray
    bias: float
    background: float


def _evidence(z: np.ndarray, bias: float) -> np.ndarray:
    """What sentences of log odds ``z`` add to the negative log probability that their document is clean."""
    return np.maximum(np.logaddexp(0, z) - np.logaddexp(0, bias), 0)


def _features(words: Words) -> np.ndarray:
    """Feature ids, one column for the word and one for each of its beginnings (-1: too short)."""
    shift = np.uint64(64 - FEATURE_BITS)
    columns = [(words.hashes() >> shift).astype(np.int64)]
    for n in BEGINNINGS:
        ids = (mix(words.hashes(n), n) >> shift).astype(np.int64)
        columns.append(np.where(words.ends - words.starts >= n, ids, -1))
    return np.stack(columns, axis=1) if len(words) else np.zeros((0, 1 + len(BEGINNINGS)), np.int64)


def _sentences(words: Words) -> np.ndarray:
    """Index of the first word of each sentence."""
    if not len(words):
        return np.zeros(0, np.int64)
    ends = np.searchsorted(np.flatnonzero(_SENTENCE_END[words.data]), words.starts)
    new = (np.diff(ends) != 0) | (np.diff(words.row) != 0)
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def fit_toxicity(texts: list[str | None] | pa.Array, toxic: np.ndarray, sample_weight: np.ndarray | None = None,
                 steps: int = 200, rate: float = 0.1, penalty: float = 1e-5,
                 min_deviation: float = 4.0) -> ToxicityModel:
    """Fit sentence weights from document labels by gradient steps on the noisy-or likelihood.

    Only features whose number of toxic documents lies ``min_deviation`` standard
    deviations from what chance gives take part; rare features would merely let the
    model memorize the sample.  Without any toxic example the model calls everything
    clean; with nothing but toxic ones, toxic.
    """
    toxic = np.asarray(toxic, float)
    weights = np.zeros(1 << FEATURE_BITS)
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(weights, *((5.0, 5.0) if share else (-20.0, -20.0)))
    pairs, document = [], []
    seen = np.zeros((2, 1 << FEATURE_BITS))
    row = count = 0
    for part in slices(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()), 1 << 20):
        words = Words(part)
        first = _sentences(words)
        ids = _features(words)
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
        found = np.unique((of[:, None] * (1 << FEATURE_BITS) + ids)[ids >= 0])
        feature, sentence = found & ((1 << FEATURE_BITS) - 1), found >> FEATURE_BITS
        pairs.append(np.stack([feature, sentence + count]).astype(np.int32))
        document.append(words.row[first] + row)
        once = np.unique(document[-1][sentence] * (1 << FEATURE_BITS) + feature)
        seen[0] += np.bincount(once & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)
        seen[1] += np.bincount(once & ((1 << FEATURE_BITS) - 1), toxic[once >> FEATURE_BITS], 1 << FEATURE_BITS)
        row, count = row + len(part), count + len(first)
    expected = seen[0] * share
    frequent = np.abs(seen[1] - expected) >= min_deviation * np.sqrt(expected * (1 - share) + 0.25)
    feature, sentence = np.concatenate([p[:, frequent[p[0]]] for p in pairs], axis=1)
    document = np.concatenate(document)
    del pairs
    used, feature = np.unique(feature, return_inverse=True)

    scale = np.ones(len(toxic)) if sample_weight is None else np.asarray(sample_weight, float)
    scale = scale / scale.sum()
    theta, bias, background = np.zeros(len(used)), np.log(share / max(1.0, count / len(toxic))), np.log(share)
    filled = np.bincount(document, minlength=len(toxic)) > 0
    moments = np.zeros((2, len(used) + 1))
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, theta[feature], count)
        clean = np.exp(-np.bincount(document, _evidence(z, bias), len(toxic)) - filled * np.logaddexp(0, background))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * scale
        # Sentences below the bias keep their slope, so that their words can still gain weight.
        slope = pull[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, slope[sentence], len(used)) + penalty * theta,
                             pull[filled].sum() / (1 + np.exp(-background)))
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-7)
        theta, background = theta - change[:-1], background - change[-1]
    weights[used] = theta
    return ToxicityModel(weights, float(bias), float(background))


def _score(model: ToxicityModel, texts: pa.Array, threshold: float) -> tuple[np.ndarray, list[list[dict]]]:
    words = Words(texts)
    first = _sentences(words)
    if not len(first):
        return np.zeros(len(texts)), [[] for _ in range(len(texts))]
    ids = _features(words)
    # A feature counts once in a sentence, as in training.
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    value = np.append(model.weights, 0.0)[ids]
    row_at, column_at = np.nonzero(np.abs(value) > 1e-3)
    pairs, at = np.unique(of[row_at] * (1 << FEATURE_BITS) + ids[row_at, column_at], return_index=True)
    z = model.bias + np.bincount(pairs >> FEATURE_BITS, value[row_at, column_at][at], len(first))
    row = words.row[first]
    filled = np.bincount(row, minlength=len(texts)) > 0
    # Sentences that are more likely clean do not add up, or any long text would become toxic.
    # Half the evidence of the strongest of them ranks texts; alone it stays below 0.5.
    evidence = _evidence(z, model.bias)
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, row[z < 0], evidence[z < 0])
    total = np.bincount(row[z >= 0], evidence[z >= 0], len(texts)) + strongest / 2
    score = 1 - np.exp(-total - filled * np.logaddexp(0, model.background))
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    last = np.append(first[1:], len(words)) - 1
    for k in np.flatnonzero(z >= np.log(threshold / (1 - threshold))):
        begin = int(words.offsets[row[k]])
        start, end = int(words.starts[first[k]]), int(words.ends[last[k]])
        before = int(np.count_nonzero((words.data[begin:start] & 0xC0) != 0x80))
        size = int(np.count_nonzero((words.data[start:end] & 0xC0) != 0x80))
        found[row[k]].append({"start": before, "end": before + size, "score": float(1 / (1 + np.exp(-z[k])))})
    return score, found


def toxicity(text: Column, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """A struct of the document's score (0 to 1) and its sentences at or above ``threshold``.

    Sentence positions are code points, end exclusive.  Null and empty texts score 0.
    """

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        scores, found = [], []
        for part in slices(texts):
            score, spans = _score(model, part, threshold)
            scores.append(score)
            found += spans
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(found, kind)],
            names=["score", "sentences"])

    return scored(text)


def train_toxicity(documents: DataFrame, labels: DataFrame, max_per_label: int = 2500) -> ToxicityModel:
    """Fit a model on labelled documents: at most ``max_per_label`` toxic and as many clean ones.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0; null rows are ignored).  The sample is
    drawn by a hash of ``doc_id``; its ids are few enough to broadcast, so texts are
    never shuffled.  The classes are weighted back to their true shares.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    order = F.xxhash64(F.lit("toxicity sample"), "doc_id")
    one, zero = (labels.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_per_label) for k in (1, 0))
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(one.unionByName(zero)), "doc_id").orderBy("doc_id").toArrow())
    toxic = sample["toxic"].to_numpy().astype(float)
    weight = np.ones(len(sample))
    for k in (0, 1):
        weight[toxic == k] = sizes.get(k, 0) / max(1, (toxic == k).sum())
    return fit_toxicity(sample["text"].cast(pa.large_string()).combine_chunks(), toxic, weight)
