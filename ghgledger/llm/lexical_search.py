"""Ranked lexical search: documents grouped by which of a query's terms they hold.

A first pass over the texts keeps, for each document, its number of terms and how often it
holds each term that some item asks for.  A second pass takes blocks of documents: for each item
a bitmap of the matched terms is made for every document, documents with the same bitmap
form a group, and the groups are scored from the highest possible score down until no
group left can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ghgledger.llm.words import Words, run_hashes, slices
from ghgledger.session import cut_lineage

#: Terms are runs of digits, letters and all characters outside ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Items are searched for in blocks of about this many terms, so that a block fits every worker.
BLOCK_TERMS = 200_000
_ROWS = 8192


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all runs, one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def term_counts(documents: DataFrame, terms: list[str], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with a term: id, ``n`` (terms, repeats included), ``terms`` (places in the list) and ``tf``."""
    encoded = [t.encode() for t in terms]
    letters = np.frombuffer(b"".join(encoded), np.uint8)
    sizes = np.array([len(t) for t in encoded], np.int64)
    starts = np.cumsum(sizes) - sizes
    hashes = run_hashes(letters, starts, starts + sizes)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("two terms share a hash; search for them in separate calls")
    kind = documents.schema[id].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(batch.column(1)):
                words = Words(part)
                at = np.minimum(np.searchsorted(hashes, found := words.hashes()), max(0, len(hashes) - 1))
                hit = np.flatnonzero(hashes[at] == found) if len(hashes) else np.zeros(0, np.int64)
                term, row = order[at[hit]] if len(hit) else hit, words.row[hit]
                # Equal hashes alone don't make equal words.
                size = words.ends[hit] - words.starts[hit]
                same = size == sizes[term]
                hit, term, row, size = hit[same], term[same], row[same], size[same]
                differ = _gathered(words.data, words.starts[hit], size) != _gathered(letters, starts[term], size)
                if differ.any():
                    wrong = np.unique(np.repeat(np.arange(len(hit)), size)[differ])
                    term, row = np.delete(term, wrong), np.delete(row, wrong)
                pairs, tf = np.unique(row * len(terms) + term, return_counts=True)
                n = np.bincount(words.row, minlength=len(part))
                edges = np.searchsorted(pairs, np.arange(len(part) + 1) * len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32()))
                         for x in (pairs % max(1, len(terms)), tf)]
                rows = pa.record_batch([batch.column(0).slice(first, len(part)), pa.array(n, pa.int64()), *lists],
                                       names=[id, "n", "terms", "tf"])
                yield rows.filter(pa.array(n > 0))
                first += len(part)

    return documents.select(id, text).mapInArrow(counted, f"`{id}` {kind}, n long, terms array<int>, tf array<int>")


class _Block:
    """The postings of a block of documents, ready to be searched."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, rows: np.ndarray, terms: np.ndarray, tf: np.ndarray,
                 weight: np.ndarray, documents: int, length: int):
        norm = 10 + 90 * n * documents // length
        self.ids = ids
        self.points = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[rows]))
        self.by_row = rows * len(weight) + terms
        order = np.argsort(terms, kind="stable")
        self.rows, self.n_terms = rows[order], len(weight)
        self.edges = np.searchsorted(terms[order], np.arange(len(weight) + 1))
        # No document of the block gets more points for a term.
        self.most = np.zeros(len(weight), np.int64)
        held = np.flatnonzero(np.diff(self.edges))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.points[order], self.edges[held])

    def search(self, wanted: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the documents that may be among the best ``k``, given the least score that still counts."""
        wanted = wanted[self.edges[wanted + 1] > self.edges[wanted]]
        masks = np.zeros((len(self.ids), (len(wanted) + 63) // 64), np.uint64)
        for bit, term in enumerate(wanted):
            masks[self.rows[self.edges[term]: self.edges[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
        matched = np.flatnonzero(masks.any(1))
        if not len(matched):
            return matched, matched
        masks = masks[matched]
        key = masks[:, 0] if masks.shape[1] == 1 else masks.view([("", np.uint64)] * masks.shape[1])[:, 0]
        _, one, group = np.unique(key, return_index=True, return_inverse=True)
        bits = np.unpackbits(masks[one].view(np.uint8), axis=1, bitorder="little")[:, : len(wanted)]
        bound = bits.astype(np.int64) @ self.most[wanted]
        rank = np.argsort(-bound, kind="stable")
        place = np.empty_like(rank)
        place[rank] = np.arange(len(rank))
        members = np.argsort(place[group], kind="stable")
        ends = np.cumsum(np.bincount(place[group], minlength=len(rank)))
        bound = bound[rank]
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, step = 0, 4 * k
        while first < len(bound) and bound[first] >= max(least, 1):
            # Whole groups, about ``step`` documents at a time.
            begin = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + step, side="right")))
            some = matched[members[begin: ends[last - 1]]]
            keys = some[:, None] * self.n_terms + wanted
            at = np.minimum(np.searchsorted(self.by_row, keys), len(self.by_row) - 1)
            rows = np.concatenate([rows, some])
            scores = np.concatenate([scores, np.where(self.by_row[at] == keys, self.points[at], 0).sum(1)])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            first, step = last, 2 * step
        good = scores >= max(least, 1)
        return rows[good], scores[good]


def _search_block(documents: DataFrame, asked: dict[int, list[str]], k: int, id: str, text: str) -> DataFrame:
    """The best documents for items given as lists of terms: ``_item`` (the key in ``asked``), id and ``score``."""
    terms = sorted({t for wanted in asked.values() for t in wanted})
    place = {t: i for i, t in enumerate(terms)}
    wanted = {item: np.array(sorted(place[t] for t in of), np.int64) for item, of in asked.items()}
    counts = cut_lineage(term_counts(documents, terms, id, text))
    total = counts.agg(F.count("n").alias("documents"), F.sum("n").alias("length")).first()
    held = np.zeros(len(terms))
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * d + 1))) for d in held], np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in wanted}
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                lists = batch.column("terms")
                rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
                numbers = [x.to_numpy(zero_copy_only=False).astype(np.int64)
                           for x in (batch.column(id), batch.column("n"), lists.flatten(), batch.column("tf").flatten())]
                block = _Block(numbers[0], numbers[1], rows, *numbers[2:], weight, total["documents"], total["length"])
                for item, of in wanted.items():
                    known = best[item]
                    found, scores = block.search(of, k, -known[-1][0] if len(known) >= k else 1)
                    if len(found):
                        best[item] = sorted([*known, *zip((-scores).tolist(), block.ids[found].tolist())])[:k]
        out = [(item, doc, -score) for item, known in best.items() for score, doc in known]
        columns = zip(*out) if out else ([], [], [])
        yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], names=["_item", id, "score"])

    return counts.where(F.col(id).isNotNull()).mapInArrow(searched, f"_item long, `{id}` long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: item id, ``rank`` (from 1), id and ``score``.

    Rare terms weigh more, repeats in a document count less and less, and long documents
    need more of them.  Only scores above 0 count; equal ones are ordered by id.  Rows of items that share an id are
    one query.  Null texts have no terms; documents without an id count, but are never returned.
    """
    lower = F.translate(item_text, _UPPER, _LOWER)
    asked = items.select(F.col(item_id).alias("_id"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("_term"))
    asked = cut_lineage(asked.groupBy("_id").agg(F.collect_set("_term").alias("_terms")))
    blocks = max(1, math.ceil((asked.agg(F.sum(F.size("_terms"))).first()[0] or 0) / BLOCK_TERMS))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == block).collect()
        names = documents.sparkSession.createDataFrame(
            [(i, r["_id"]) for i, r in enumerate(rows)], f"_item long, `{item_id}` {items.schema[item_id].dataType.simpleString()}")
        best = _search_block(documents, {i: r["_terms"] for i, r in enumerate(rows)}, k, id, text)
        best = best.join(F.broadcast(names), "_item").withColumn("_item", F.col("_item") * blocks + block)
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), id))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(item_id, "rank", id, "score")
