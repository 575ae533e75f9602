"""Quality selection by importance resampling over hashed n-grams.

Two generative models, counts of hashed words, signs and pairs of them, describe the good texts and
all texts.  The log of the ratio of a document's probabilities under them is its weight;
adding Gumbel noise and taking the largest k draws documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.llm.words import Words, mix, slices
from ghgledger.session import cut_lineage

BUCKET_BITS = 14


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and each pair of neighbours, and the text it stands in."""
    hashes = words.hashes()
    pair = words.row[1:] == words.row[:-1]
    both = mix(hashes[:-1] * np.uint64(3) + hashes[1:], 2)[pair]
    shift = np.uint64(64 - BUCKET_BITS)
    return ((np.concatenate([hashes, both]) >> shift).astype(np.int64),
            np.concatenate([words.row, words.row[1:][pair]]))


def gram_counts(texts: DataFrame) -> np.ndarray:
    """Bucket counts of all texts (row 0) and of the good ones (row 1).

    ``texts`` has ``text`` and ``good``.  Every task sends one row for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                good = batch.column("good").slice(at, len(part)).to_numpy(zero_copy_only=False).astype(bool)
                bucket, row = _grams(Words(part, verbatim=True))
                total[0] += np.bincount(bucket, minlength=1 << BUCKET_BITS)
                total[1] += np.bincount(bucket[good[row]], minlength=1 << BUCKET_BITS)
                at += len(part)
        yield pa.record_batch([pa.array(np.arange(1 << BUCKET_BITS)), *map(pa.array, total)],
                              names=["bucket", "every", "good"])

    counted = texts.mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good"))
    out = np.zeros((2, 1 << BUCKET_BITS))
    for r in counted.collect():
        out[:, r.bucket] = r.every, r.good
    return out


def log_weight(text: Column, counts: np.ndarray, smoothing: float = 1.0) -> Column:
    """Log-probability of a text among the good ones less that among all; 0 for texts without words."""
    share = (counts + smoothing) / (counts + smoothing).sum(1, keepdims=True)
    ratio = np.log(share[1]) - np.log(share[0])

    @F.arrow_udf("double")
    def weighed(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            bucket, row = _grams(Words(part, verbatim=True))
            out.append(np.bincount(row, ratio[bucket], len(part)))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return weighed(text)


def top_cut(rows: DataFrame, key: str, k: int, small: int = 10_000) -> float:
    """The k-th largest value of ``key``.

    Counts by range narrow down where it lies; only a range of at most ``small`` distinct
    values reaches the driver.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0
    while True:
        inside = rows.where(F.col(key).between(low, high)).groupBy(key).count()
        if inside.limit(small + 1).count() <= small:
            for value, n in inside.orderBy(F.desc(key)).collect():
                above += n
                if above >= k:
                    return value
            return low
        width = (high - low) / 1024
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(1023))
        ranges = (rows.where(F.col(key).between(low, high)).groupBy(place.alias("at"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")))
        for r in ranges.orderBy(F.desc("at")).collect():
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, id: str = "doc_id",
             text: str = "text", max_good: int = 20_000, seed: int = 11) -> DataFrame:
    """One row per document: id, ``log_weight``, ``key`` (with noise) and ``kept`` (among the k largest keys).

    ``labels`` has the id and ``quality`` (1: good).  The good model learns from at most
    ``max_good`` labelled documents, the other one from all documents.  ``share`` sets k
    relative to all documents; by default it is the share of good ones among the labels.
    Documents with equal keys, such as repeated rows, are kept or dropped together.
    """
    labels = labels.where(F.col("quality").isin(0, 1))
    if share is None:
        share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = (labels.where("quality = 1").select(F.col(id).alias("_good")).distinct()
            .orderBy(F.xxhash64(F.lit(seed), "_good"), "_good").limit(max_good))
    flagged = documents.join(F.broadcast(good), F.col(id) == F.col("_good"), "left")
    counts = gram_counts(flagged.select(F.col(text).alias("text"), F.col("_good").isNotNull().alias("good")))
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, text), 11) + 0.5) / float(2**53)
    weighed = cut_lineage(documents.select(id, log_weight(F.col(text), counts).alias("log_weight"),
                                           (-F.log(-F.log(even))).alias("_noise")))
    keyed = weighed.select(id, "log_weight", (F.col("log_weight") + F.col("_noise")).alias("key"))
    cut = top_cut(keyed, "key", round(share * keyed.count()))
    return keyed.withColumn("kept", F.col("key") >= cut)
