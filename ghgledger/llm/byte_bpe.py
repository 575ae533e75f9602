"""Byte-level byte-pair encoding and decoding of text columns with a given rank file.

Texts are cut into pieces (see :func:`split`), found by the classes of their characters.
The pieces that a task has not met yet are encoded together: they are put into padded
matrices by length, where each round merges the leftmost pair of lowest rank of
every row.  Pairs are looked up in a hash table of all pairs that form a token.  Rows
that have no pair left go out, and the columns close up as they empty.  Pieces are told
apart by a hash, so every result is decoded again and compared with the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ghgledger.llm.words import mix, run_hashes, slices

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Unicode's white space.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
_NONE = np.int32(2**31 - 1)
#: Longer pieces are encoded alone, see :func:`_encode_long`.
_LONG = 2048
#: Pieces a task remembers; beyond this it starts anew.
_REMEMBERED = 300_000


@dataclass
class Vocabulary:
    """Tokens by id, and a hash table from pairs of ids to the id they merge into."""

    tokens: list[bytes]
    keys: np.ndarray
    merged: np.ndarray
    probes: int
    classes: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """``ranks`` must hold all 256 single bytes and use the ids 0 to n - 1."""
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in tokens] != list(range(len(tokens))) or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("a rank file needs all single bytes and ids without gaps")
        pairs = [(ranks[t[:k]] << 32 | ranks[t[k:]], i) for i, t in enumerate(tokens)
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        keys = np.array([p[0] for p in pairs], np.int64)
        ids = np.array([p[1] for p in pairs], np.int32)
        size = 1 << max(4, int(len(pairs) * 3).bit_length())
        table, merged = np.full(size, -1, np.int64), np.full(size, _NONE, np.int32)
        left, probes = np.arange(len(keys)), 0
        while len(left):
            slot = (_slots(keys[left], size) + probes) % size
            free = table[slot] == -1
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            chosen = first[free[first]]
            table[slot[chosen]], merged[slot[chosen]] = keys[left[chosen]], ids[left[chosen]]
            left, probes = np.delete(left, chosen), probes + 1
        return cls(tokens, table, merged, probes, character_classes())

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ids that pairs merge into, or _NONE; a negative id has no partner."""
        keys = a.astype(np.int64) << 32 | b.astype(np.int64)
        slot = _slots(keys, len(self.keys))
        found = self.keys[slot]
        out = np.where(found == keys, self.merged[slot], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (b >= 0))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            at = (slot[open_] + probe) % len(self.keys)
            found = self.keys[at]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (found != -1)]
        return np.where(b >= 0, out, _NONE)


def character_classes() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    classes[[ord(c) for c in SPACES]] = _SPACE
    return classes


def split(points: np.ndarray, texts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces start in texts that are joined as code points.

    ``texts`` are the starts of the texts that are not empty.  The pieces are those of the
    usual pattern for byte-level vocabularies: runs of letters, of numbers and of other
    signs, each with one space before it; the endings 's 't 're 've 'm 'll 'd; and the
    white space that is left, of which the last character stands apart before a run.
    """
    n = len(points)
    kind = np.append(classes[points], 255)
    first = np.zeros(n + 1, bool)
    first[texts] = first[n] = True
    start = first.copy()
    start[1:n] |= kind[1:n] != kind[: n - 1]
    # The last white space of a run that something follows in the same text.
    last = np.flatnonzero((kind[: n - 1] == _SPACE) & (kind[1:n] != _SPACE) & ~first[1:n]) if n else np.zeros(0, int)
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    quotes = np.flatnonzero((points == 39) & start[:n] & (kind[1:] == _LETTER) & ~first[1:])
    if len(quotes):
        one = points[quotes + 1]
        two = points[np.minimum(quotes + 2, n - 1)]
        inside = ~first[quotes + 2]
        size = np.isin(one, [ord(c) for c in "stmd"]).astype(int)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b)) & inside] = 2
        quotes, size = quotes[size > 0], size[size > 0]
        start[quotes + 1] = False
        start[quotes + 1 + size] = True
    return np.flatnonzero(start[:n])


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) & np.uint64(size - 1)).astype(np.int64)


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a rank file (base64 token and rank on each line) from a path that Spark can open.

    Without a path: the multilingual file in the folder that TOKENIZER_DIR names.
    """
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as f:
            lines = f.read().splitlines()
    else:
        lines = [r[0].encode() for r in spark.read.text(path).collect()]
    return Vocabulary.of({base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, lines))})


def encode_pieces(vocabulary: Vocabulary, single: np.ndarray, pieces: list[bytes]) -> list[np.ndarray]:
    """Token ids of each piece.  ``single`` has the id of each byte."""
    out: list[np.ndarray] = [single[:0]] * len(pieces)
    sizes = np.array([len(p) for p in pieces])
    bucket = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
    for k in np.flatnonzero(sizes > _LONG):
        out[k], bucket[k] = _encode_long(vocabulary, single[np.frombuffer(pieces[k], np.uint8)]), 0
    for b in np.unique(bucket[bucket > 0]):
        rows = np.flatnonzero(bucket == b)
        # Long pieces go a few at a time, so a matrix stays small.
        step = max(1, (1 << 18) >> int(b))
        for at in range(0, len(rows), step):
            _encode_matrix(vocabulary, single, pieces, rows[at: at + step], out)
    return out


def _encode_matrix(vocabulary: Vocabulary, single: np.ndarray, pieces: list[bytes], rows: np.ndarray,
                   out: list[np.ndarray]) -> None:
    size = np.array([len(pieces[r]) for r in rows])
    width = int(size.max()) + 1
    ids = np.full((len(rows), width), -1, np.int32)
    ids[np.arange(width) < size[:, None]] = single[np.frombuffer(b"".join(pieces[r] for r in rows), np.uint8)]
    while True:
        # Columns have closed up: neighbours stand side by side again.
        n, width = ids.shape
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (n, 1))
        after[:, -1] = width - 1
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (n, 1))
        rank = np.full((n, width), _NONE, np.int32)
        rank[:, :-1] = vocabulary.merge(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, -1)
        active = np.arange(n)
        for _ in range(max(1, width // 2)):
            at = rank[active].argmin(1) if len(active) < n else rank.argmin(1)
            best = rank[active, at]
            more = best != _NONE
            if not more.all():
                active, at, best = active[more], at[more], best[more]
                if not len(active):
                    break
            gone = after[active, at]
            follows = after[active, gone]
            ids[active, at], ids[active, gone] = best, -2
            after[active, at], before[active, follows] = follows, at
            rank[active, gone] = _NONE
            rank[active, at] = vocabulary.merge(best, ids[active, follows])
            ahead = before[active, at]
            has = ahead >= 0
            rank[active[has], ahead[has]] = vocabulary.merge(ids[active[has], ahead[has]], best[has])
        done = np.ones(n, bool)
        done[active] = False
        for k in np.flatnonzero(done):
            out[rows[k]] = ids[k][ids[k] >= 0]
        if not len(active):
            return
        rows, ids = rows[active], ids[active]
        kept = ids >= 0
        closed = np.full((len(rows), int(kept.sum(1).max()) + 1), -1, np.int32)
        closed[np.arange(closed.shape[1]) < kept.sum(1)[:, None]] = ids[kept]
        ids = closed


def _encode_long(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Merge a single long row.

    A round merges the pairs of lowest rank from the left up to the first merge that opens a
    pair of a still lower rank: the same steps as one by one, in far fewer rounds.
    """
    while True:
        # Neighbours stand side by side; the last place has no partner.
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ids = np.append(ids, np.int32(-1))
        rank = np.append(vocabulary.merge(ids[:-1], ids[1:]), _NONE)
        left = n
        while 2 * left > n:
            best = rank.min()
            if best == _NONE:
                return ids[ids >= 0]
            at = np.flatnonzero(rank == best)
            # In a run such as aaaa every second pair overlaps the one before it.
            chained = np.append(False, after[at[:-1]] == at[1:])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            gone = after[at]
            follows, ahead = after[gone], before[at]
            merged = np.full(len(at), best, np.int32)
            # What each merge sees: merges on its left are done, those on its right are not.
            previous = np.where(ahead >= 0, ids[ahead], -1)
            previous[1:][ahead[1:] == gone[:-1]] = best
            to_left = np.where(previous >= 0, vocabulary.merge(previous, merged), _NONE)
            lower = np.flatnonzero(np.minimum(to_left, vocabulary.merge(merged, ids[follows])) < best)
            if len(lower):
                at, gone, follows = (x[: lower[0] + 1] for x in (at, gone, follows))
            ids[at], ids[gone], rank[gone] = best, -2, _NONE
            after[at] = follows
            before[follows[follows < n]] = at[follows < n]
            rank[at] = vocabulary.merge(ids[at], ids[follows])
            ahead = before[at]
            at, ahead = at[ahead >= 0], ahead[ahead >= 0]
            rank[ahead] = vocabulary.merge(ids[ahead], ids[at])
            left -= len(gone)
        ids = ids[ids >= 0]


class _Encoder:
    """Encodes slices of a text column and remembers the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.whole = {t: i for i, t in enumerate(vocabulary.tokens)}
        self.single = np.array([self.whole[bytes([b])] for b in range(256)], np.int32)
        self.letters = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.spelled = np.concatenate([[0], np.cumsum([len(t) for t in vocabulary.tokens])])
        self.forget()

    def forget(self) -> None:
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.store, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids = self.encode(pieces)
        self.store = np.concatenate([self.store, *ids])
        codes = np.arange(len(ids)) + len(self.starts) - 1
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids])])
        by_hash = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[by_hash])
        self.hashes, self.order = np.insert(self.hashes, at, hashes[by_hash]), np.insert(self.order, at, codes[by_hash])

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece; one that is itself a token stays whole."""
        found = [self.whole.get(p, -1) for p in pieces]
        ids = [self.single[:0] if i < 0 else np.array([i], np.int32) for i in found]
        hard = [k for k, i in enumerate(found) if i < 0]
        for k, i in zip(hard, encode_pieces(self.vocabulary, self.single, [pieces[k] for k in hard])):
            ids[k] = i
        return ids

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that joined ids stand for."""
        return _gather(self.letters, self.spelled, ids.astype(np.int64))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, joined, the number of ids of each text, and the bytes they decode to."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        raw = texts.buffers()[2].to_pybytes()[offsets[0]: offsets[-1]] if offsets[-1] > offsets[0] else b""
        data = np.frombuffer(raw, np.uint8)
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        filled = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
        starts = lead[split(points, np.searchsorted(lead, filled), self.vocabulary.classes)]
        ends = np.append(starts[1:], len(data))
        codes, hashes = pd.factorize(run_hashes(data, starts, ends))
        if len(self.hashes) > _REMEMBERED:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            one = np.zeros(len(hashes), np.int64)
            one[codes] = np.arange(len(codes))
            spans = zip(starts[one[new]].tolist(), ends[one[new]].tolist())
            self.learn(hashes[new], [raw[i:j] for i, j in spans])
            at = np.searchsorted(self.hashes, hashes)
        codes = self.order[at][codes] if len(hashes) else codes
        counts = np.concatenate([[0], np.cumsum(self.starts[codes + 1] - self.starts[codes])])
        edges = np.searchsorted(starts, offsets - offsets[0])
        ids = _gather(self.store, self.starts, codes)
        decoded = self.decode(ids)
        sizes = np.append(0, np.cumsum(np.diff(self.spelled)[ids]))[counts]
        if not (np.array_equal(sizes, np.append(starts, len(data))) and np.array_equal(decoded, data)):
            # Two pieces share a hash: tell the pieces of these texts apart by their bytes.
            pieces = [raw[i:j] for i, j in zip(starts.tolist(), ends.tolist())]
            known = dict.fromkeys(pieces)
            known = dict(zip(known, self.encode(list(known))))
            found = [known[p] for p in pieces]
            ids, counts = np.concatenate(found), np.append(0, np.cumsum([len(i) for i in found]))
            decoded = self.decode(ids)
        return ids, np.diff(counts[edges]), decoded


def _encoded(texts: pa.Array, vocabulary: Vocabulary, digests: list[str] | None = None) -> pa.ListArray:
    """The ids of each text; adds the SHA-256 of what they decode to to ``digests``."""
    encoder = _Encoder(vocabulary)
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in slices(texts, 1 << 20):
        found, sizes, decoded = encoder(part.fill_null(""))
        ids.append(found)
        counts.append(sizes)
        if digests is not None:
            ends = np.cumsum(np.append(0, np.diff(encoder.spelled)[found]))[np.append(0, np.cumsum(sizes))].tolist()
            digests += [hashlib.sha256(decoded[i:j]).hexdigest() for i, j in zip(ends, ends[1:])]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def bpe_encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids (array<int>) of a text, without special tokens; null and empty texts have none.

    Each piece of the text is encoded on its own; one that is itself a token stays whole.
    """
    return F.arrow_udf(lambda texts: _encoded(texts, vocabulary), "array<int>")(text)


def bpe_round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """A struct of the ``ids`` of :func:`bpe_encode` and ``decoded_sha256``, the digest of the bytes they decode to.

    Both come from one encoding, and the decoded text is never kept.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded_sha256:string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        digests: list[str] = []
        ids = _encoded(texts, vocabulary, digests)
        return pa.StructArray.from_arrays([ids, pa.array(digests, pa.string())], names=["ids", "decoded_sha256"])

    return round_trip(text)


def _gather(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Join the runs data[starts[c]:starts[c + 1]] for each c in codes."""
    first, size = starts[codes], starts[codes + 1] - starts[codes]
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)]


def bpe_decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null and empty arrays give empty bytes."""

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in vocabulary.tokens])])
        out: list[bytes] = []
        size = np.diff(tokens.offsets.to_numpy())
        at = 0
        while at < len(tokens):
            step = max(1, int(np.searchsorted(np.cumsum(size[at: at + 4096]), 1 << 19)))
            part = tokens.slice(at, step)
            codes = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            text = _gather(data, starts, codes).tobytes()
            ends = np.concatenate([[0], np.cumsum(starts[codes + 1] - starts[codes])])
            edges = ends[np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in part])])]
            out += [text[i:j] for i, j in zip(edges.tolist(), edges[1:].tolist())]
            at += step
        return pa.array(out, pa.binary())

    return decoded(ids)
