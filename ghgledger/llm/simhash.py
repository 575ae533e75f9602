"""Near-duplicate texts by SimHash fingerprints compared around the words of a covering code.

Fingerprints within ``MAX_BITS`` = 4 bits of each other agree up to one bit in at least
one of three parts of the 64 bits.  The anchors of a part are the 4,096 words of the
perfect binary code of length 23, whose balls of radius 3 cover every value once.  A
fingerprint is at home at the anchor within radius 3; a copy goes to every anchor within
radius 3 + 1, so the two fingerprints of a pair meet at an anchor of one of them.  There
the whole fingerprints are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.llm.links import EDGE, block_links, blocks, components, with_component
from ghgledger.session import cut_lineage

MAX_BITS = 4
RADIUS = 3
#: First bit and width of the three parts; each is read as a 23-bit value.
PARTS = ((0, 23), (23, 23), (46, 18))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the perfect code.
GENERATOR = 0b101011100011


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text, as a long.

    A-Z are lower-cased and the text is split at ASCII white space.  Every run of
    ``shingle_words`` words (the whole text if it has fewer), repeats included, is
    hashed with XXH64; a bit is set if it is set in more than half of the hashes.
    Texts without words, null ones too, have fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        digest = xxhash.xxh64_intdigest
        out = np.zeros(len(texts), np.uint64)
        for k, value in enumerate(texts.cast(pa.large_binary())):
            words = (value.as_py() or b"").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            n = max(1, len(words) - shingle_words + 1)
            starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
            stops = ends[min(shingle_words, len(words)) - 1:].tolist()
            ones = np.zeros(64, np.int64)
            for at in range(0, n, 1 << 14):
                hashes = np.array([digest(joined[i:j], seed) for i, j in zip(starts[at: at + (1 << 14)],
                                                                              stops[at: at + (1 << 14)])], np.uint64)
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(0, dtype=np.int64)
            out[k] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
        return pa.array(out.view(np.int64))

    return hashed(text)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values divided by the generator polynomial."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= ((values >> bit) & 1) * (GENERATOR << (bit - 11))
    return values


def _offsets() -> np.ndarray:
    """By remainder, the differences to the anchors within RADIUS + 1, nearest first (-1: none)."""
    errors = [sum(1 << b for b in bits) for n in range(RADIUS + 2) for bits in combinations(range(23), n)]
    table: list[list[int]] = [[] for _ in range(1 << 11)]
    for error, remainder in zip(errors, _syndromes(np.array(errors)).tolist()):
        table[remainder].append(error)
    width = max(map(len, table))
    return np.array([x + [-1] * (width - len(x)) for x in table])


def anchors(value: Column) -> Column:
    """The anchors of a 23-bit value: its home first, then those it is copied to."""
    offsets = _offsets()

    @F.arrow_udf("array<int>")
    def near(values: pa.Array) -> pa.Array:
        data = values.to_numpy(zero_copy_only=False).astype(np.int64)
        errors = offsets[_syndromes(data)]
        found = data[:, None] ^ errors
        # A pair at home with different anchors needs to meet once: at the smaller of the two.
        keep = (errors >= 0) & (found <= found[:, :1])
        counts = np.concatenate([[0], np.cumsum(keep.sum(1))])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(found[keep], pa.int32()))

    return near(value)


def _similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left[:, None] ^ right[None, :]) <= MAX_BITS


def fingerprint_components(fingerprints: DataFrame) -> DataFrame:
    """Link distinct fingerprints (``fingerprint``, ``id``) at most MAX_BITS apart.

    Returns ``id`` and ``component_id`` (the smallest id reachable) for linked rows.
    """
    parts = F.array(*(F.struct(F.lit(k).alias("part"),
                               F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
                      for k, (at, width) in enumerate(PARTS)))
    rows = fingerprints.withColumn("_part", F.explode(parts)).select("id", "fingerprint", "_part.*")
    rows = rows.select("id", "fingerprint", "part", F.posexplode(anchors(F.col("value"))).alias("_k", "anchor"))
    rows = rows.select("part", "anchor", "id", "fingerprint", (F.col("_k") == 0).alias("home"))
    found = block_links(blocks(rows, ["part", "anchor"]), ["part", "anchor"], "fingerprint", None,
                        lambda column: column.to_numpy().view(np.uint64), _similar)
    return components(found.where(F.col("kind") == EDGE))


def simhash_groups(documents: DataFrame, id: str = "doc_id", text: str = "text",
                   shingle_words: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints at most
    four bits apart.  Equal fingerprints are compared once, whatever their number.
    Repeated rows stay; rows without an id link with nothing and get a null component.
    """
    rows = cut_lineage(documents.select(F.col(id), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    nodes = cut_lineage(rows.where(F.col(id).isNotNull()).groupBy("fingerprint").agg(F.min(id).cast("long").alias("id")))
    linked = with_component(nodes, fingerprint_components(nodes), F.col("id"))
    of = linked.select(F.col("fingerprint").alias("_print"), "component_id")
    return (rows.join(of, F.col(id).isNotNull() & (F.col("fingerprint") == F.col("_print")), "left")
            .select(id, "fingerprint", "component_id"))


def keep_one_per_group(documents: DataFrame, id: str = "doc_id", text: str = "text",
                       shingle_words: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat that id one stays.  Rows without an id can't be compared and stay.
    """
    groups = cut_lineage(simhash_groups(documents, id, text, shingle_words).where(F.col(id).isNotNull())
                         .groupBy(id).agg(F.count(F.lit(1)).alias("_n"), F.min("component_id").alias("_component")))
    dropped = groups.where(F.col(id) != F.col("_component")).select(id)
    repeated = groups.where((F.col(id) == F.col("_component")) & (F.col("_n") > 1)).select(id)
    if repeated.isEmpty():
        return documents.join(dropped, id, "left_anti").select(documents.columns)
    once = documents.join(repeated, id, "left_semi").dropDuplicates([id])
    rest = documents.join(dropped.unionByName(repeated), id, "left_anti")
    return rest.select(documents.columns).unionByName(once.select(documents.columns))
