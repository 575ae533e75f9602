"""Scoring texts by a log-bilinear language model trained with noise-contrastive estimation.

Every word belongs to a class: the most frequent words have one of their own, all others share
the class of their last letters.  The model predicts the class of a word from the two words
before it, the word's share of its class gives the rest.  Each task trains on all texts of its
partition, and the parameters are averaged, so that training reads the whole corpus and sends
only parameters to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage

#: Classes of single words, and classes that rarer words share.
OWN, SHARED = 640, 384
CLASSES = OWN + SHARED
DIMENSIONS = 16
#: Words whose counts every worker knows; the counts of all others are joined.
KNOWN = 100_000
#: The token that ends a text; no word is empty.
END = b""
_HELD = 1_000_000
_BATCH = 1024


def tokens(text: pa.Scalar) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z lower-cased, and its end."""
    return [*(text.cast(pa.large_binary()).as_py() or b"").lower().split(), END]


def shared_class(word: bytes) -> int:
    """The class of a word that has none of its own: words that end alike are together."""
    return OWN + crc32(word[-3:]) % SHARED


def count_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` (occurrences); the empty word is the end of a text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(tokens(value))
                if len(counts) > _HELD:
                    yield _pairs(counts)
                    counts = Counter()
        yield _pairs(counts)

    return documents.select(text).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


@dataclass
class LanguageModel:
    """Counts of the known words, the mass of each class, and the parameters of the network.

    ``parameters`` joins the vectors of context words, the two matrices that turn them (for the
    last word and the one before), the vectors of predicted classes and, last, their biases.
    """

    counts: dict[bytes, int]
    own: dict[bytes, int]
    mass: np.ndarray
    total: int
    distinct: int
    parameters: np.ndarray

    def classes(self) -> _Classes:
        return _Classes(self.own)


class _Classes(dict):
    """The class of any word; remembers those it has met."""

    def __missing__(self, word: bytes) -> int:
        found = shared_class(word)
        if len(self) < _HELD:
            self[word] = found
        return found


def _split(parameters: np.ndarray) -> tuple[np.ndarray, ...]:
    c, d = CLASSES, DIMENSIONS
    edges = np.cumsum([c * d, d * d, d * d, c * d, c])
    parts = np.split(parameters, edges[:-1])
    return tuple(p.reshape(shape) for p, shape in zip(parts, ((c, d), (d, d), (d, d), (c, d), (c,))))


def _contexts(words: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the last word and of the one before it; texts start as if one had just ended."""
    last = np.append(end, words[:-1])
    before = np.append(end, last[:-1])
    before[last == end] = end
    return last, before


def _scatter(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` by class."""
    out = np.zeros(CLASSES * DIMENSIONS, np.float32)
    np.add.at(out, (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel(), values.ravel())
    return out


def train(parameters: np.ndarray, words: np.ndarray, share: np.ndarray, end: int, random: np.random.Generator,
          squares: np.ndarray, noise: int = 32, rate: float = 0.05) -> None:
    """One pass of noise-contrastive estimation over the classes of running text, changing ``parameters``.

    Each batch tells its true classes from ``noise`` classes drawn by their ``share``;
    ``squares`` gathers squared gradients, which scale the steps.
    """
    vectors, turn_last, turn_before, targets, bias = _split(parameters)
    last, before = _contexts(words, end)
    log_share, heaped = np.log(noise * share).astype(np.float32), np.cumsum(share)
    for at in range(0, len(words), _BATCH):
        word, a, b = (x[at: at + _BATCH] for x in (words, last, before))
        drawn = np.minimum(np.searchsorted(heaped, random.random(noise)), CLASSES - 1)
        x, y = vectors[a], vectors[b]
        predicted = x @ turn_last + y @ turn_before
        # How far each verdict is from the truth: 1 for the true class, 0 for noise.
        true = 1 / (1 + np.exp(np.einsum("ij,ij->i", predicted, targets[word]) + bias[word] - log_share[word]))
        false = -1 / (1 + np.exp(-(predicted @ targets[drawn].T + bias[drawn] - log_share[drawn])))
        pull = true[:, None] * targets[word] + false @ targets[drawn]
        change = np.concatenate([
            _scatter(a, pull @ turn_last.T) + _scatter(b, pull @ turn_before.T), (x.T @ pull).ravel(), (y.T @ pull).ravel(),
            _scatter(word, true[:, None] * predicted) + _scatter(drawn, false.T @ predicted),
            (np.bincount(word, true, CLASSES) + np.bincount(drawn, false.sum(0), CLASSES)).astype(np.float32)]) / np.float32(len(word))
        squares += change * change
        parameters += np.float32(rate) * change / np.sqrt(squares + np.float32(1e-8))


def _trained(documents: DataFrame, model: LanguageModel, text: str) -> np.ndarray:
    """The average of the parameters that the tasks reach from the model's, weighted by their tokens."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, parameters = model.classes(), model.parameters.copy()
        share, squares = model.mass / model.mass.sum(), np.zeros(len(parameters), np.float32)
        random, seen, held = np.random.default_rng(7), 0, []
        end = model.own[END]
        for value in (v for batch in batches for v in batch.column(0)):
            held += map(classes.__getitem__, tokens(value))
            if len(held) >= 64 * _BATCH:
                train(parameters, np.array(held), share, end, random, squares)
                seen, held = seen + len(held), []
        # One pass over a small partition takes too few steps, so it is read several times.
        for _ in range(1 if seen else 6) if held else ():
            train(parameters, np.array(held), share, end, random, squares)
        seen += len(held)
        if seen:
            yield pa.record_batch([pa.array(np.arange(len(parameters) // DIMENSIONS), pa.int32()), pa.array(np.full(len(parameters) // DIMENSIONS, float(seen))),
                                   pa.array(list(parameters.reshape(-1, DIMENSIONS).astype(float) * seen), pa.list_(pa.float64()))],
                                  names=["row", "seen", "sums"])

    rows = documents.select(text).mapInArrow(learned, "row int, seen double, sums array<double>")
    mean = rows.groupBy("row").agg(*(F.sum(F.col("sums")[k]) / F.sum("seen") for k in range(DIMENSIONS)))
    found = {r[0]: r[1:] for r in mean.collect()}
    return np.array([found[k] for k in range(len(found))], np.float32).ravel() if found else model.parameters


def fit(documents: DataFrame, counts: DataFrame, text: str = "text") -> LanguageModel:
    """Fit the model to all texts, given their :func:`count_tokens`.

    A first round over a sixteenth of the texts gives all tasks a common start.
    """
    # The counts fall into few magnitudes; take the highest that hold no more than KNOWN words.
    sizes = counts.groupBy(F.floor(8 * F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    reached = np.cumsum([r["count"] for r in sizes]) <= KNOWN
    least = sizes[int(reached.sum()) - 1]["size"] if reached.any() else math.inf
    known = sorted(counts.where(F.floor(8 * F.log2("n")) >= least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    total = counts.agg(F.sum("n"), F.count("n")).first()
    own = {bytes(r["word"]): k for k, r in enumerate(known[: OWN - 1])}
    own.setdefault(END, OWN - 1)
    # Half an occurrence is added to every word, and one such word stands for those never seen.
    shared = F.udf(lambda word: shared_class(bytes(word)), "int", useArrow=True)
    mass = np.zeros(CLASSES)
    mass[OWN:] = 0.5
    mass[: OWN] = 1e-9
    for r in known[: OWN - 1]:
        mass[own[bytes(r["word"])]] = r["n"] + 0.5
    if own[END] == OWN - 1:
        mass[OWN - 1] = max([r["n"] for r in known if not len(r["word"])], default=0) + 0.5
    rest = counts.where(~F.col("word").isin([bytearray(w) for w in own]))
    for r in rest.groupBy(shared("word").alias("class")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[r["class"]] += r["mass"]
    random = np.random.default_rng(5)
    start = np.concatenate([random.normal(0, 0.1, CLASSES * DIMENSIONS), np.eye(DIMENSIONS).ravel(), 0.5 * np.eye(DIMENSIONS).ravel(),
                            random.normal(0, 0.1, CLASSES * DIMENSIONS), np.log(mass / mass.sum())]).astype(np.float32)
    model = LanguageModel({bytes(r["word"]): r["n"] for r in known}, own, mass, total[0] or 0, total[1], start)
    for share in (16, 1):
        part = documents.where(F.pmod(F.xxhash64(text), F.lit(share)) == 0)
        model.parameters = _trained(part, model, text)
    return model


def _log_probabilities(model: LanguageModel, words: np.ndarray) -> np.ndarray:
    """The log10 probability of each class in running text, normalised over all classes."""
    vectors, turn_last, turn_before, targets, bias = _split(model.parameters)
    last, before = _contexts(words, model.own[END])
    # Equal contexts are worked out once.
    contexts, place = np.unique(last * CLASSES + before, return_inverse=True)
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(0, len(contexts) + 4096, 4096))
    out = np.zeros(len(words))
    from_last, from_before = vectors @ turn_last, vectors @ turn_before
    for k, at in enumerate(range(0, len(contexts), 4096)):
        some = contexts[at: at + 4096]
        scores = (from_last[some // CLASSES] + from_before[some % CLASSES]) @ targets.T + bias
        highest = scores.max(1)
        norm = highest + np.log(np.exp(scores - highest[:, None]).sum(1))
        here = order[edges[k]: edges[k + 1]]
        row = place[here] - at
        out[here] = scores[row, words[here]] - norm[row]
    return out / math.log(10)


def score_texts(documents: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to documents.

    ``base_score`` is the log10 probability of the text by word counts alone, ``score`` that
    by the model.  Null and empty texts have one token, their end.
    """
    result = "struct<n_tokens:long,n_known:long,counted:double,modelled:double,rare:array<binary>>"

    @F.arrow_udf(result)
    def scored(texts: pa.Array) -> pa.Array:
        classes, log_mass = model.classes(), np.log10(model.mass)
        rows: list[tuple[int, int, float, float]] = []
        rare: list[list[bytes]] = []
        held: list[int] = []
        counted: list[tuple[int, int, float]] = []

        def finish() -> None:
            if held:
                words = np.array(held)
                values = np.add.reduceat(_log_probabilities(model, words) - log_mass[words],
                                         np.cumsum([0, *(c[0] for c in counted[:-1])]))
                rows.extend((*c, v) for c, v in zip(counted, values.tolist()))
                held.clear()
                counted.clear()

        log_count = {w: math.log10(n + 0.5) for w, n in model.counts.items()}
        for value in texts:
            words = tokens(value)
            logs = [log_count[w] for w in words if w in log_count]
            rare.append([w for w in words if w not in log_count] if len(logs) < len(words) else [])
            counted.append((len(words), len(logs), math.fsum(logs)))
            held += map(classes.__getitem__, words)
            if len(held) > 2_000_000:
                finish()
        finish()
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(rare, pa.list_(pa.binary()))],
                                          names=["n_tokens", "n_known", "counted", "modelled", "rare"])

    others = [c for c in documents.columns if c != text]
    found = cut_lineage(documents.select(*others, F.monotonically_increasing_id().alias("_row"), scored(F.col(text)).alias("_found")))
    # Only the words that workers don't know are joined with their counts.
    words = found.select("_row", F.explode("_found.rare").alias("word")).groupBy("word", "_row").agg(F.count("*").alias("_times"))
    log = F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))
    rest = words.join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("_times")).otherwise(0)).alias("_known"), F.sum(F.col("_times") * log).alias("_counted"))
    none = lambda c: F.coalesce(c, F.lit(0))
    both = F.col("_found.counted") + none("_counted")
    norm = math.log10(model.total + 0.5 * (model.distinct + 1))
    return found.join(rest, "_row", "left").select(
        *others, F.col("_found.n_tokens").alias("n_tokens"),
        (F.col("_found.n_known") + none("_known")).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (both - F.col("_found.n_tokens") * norm).alias("base_score"), (both + F.col("_found.modelled")).alias("score"))
