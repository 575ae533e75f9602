"""Words and word hashes of whole Arrow text columns, computed on the raw UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[128:] = True
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _LETTER[_c] = True
_SIGN = ~_LETTER
_SIGN[[9, 10, 11, 12, 13, 32]] = False
_SIGN[65:91] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    key = hex(base)
    if len(_powers.get(key, ())) < n:
        steps = np.full(max(n, _BLOCK + 4096), base, np.uint64)
        steps[0] = 1
        _powers[key] = np.cumprod(steps)
    return _powers[key][:n]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a multiply-and-shift finalizer)."""
    h = h + np.uint64((salt * _BASE + 1) % 2**64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Words:
    """The words of a text column: runs of letters and digits, A-Z lower-cased.

    Every byte of a character outside ASCII counts as a letter.  ``starts`` and
    ``ends`` are byte positions in ``data``, ``row`` is each word's text.  Null
    texts have no words.  With ``verbatim`` capitals stay, and runs of signs are words too.
    """

    def __init__(self, texts: pa.Array, verbatim: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.n_rows = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64, self.n_rows + 1, texts.offset * 8)
        raw = texts.buffers()[2]
        size = int(offsets[-1] - offsets[0])
        data = np.frombuffer(raw, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = data if verbatim else _LOWER[data]
        kind = _LETTER[_LOWER[data]].astype(np.uint8)
        if verbatim:
            kind[_SIGN[data]] = 2
        first = np.zeros(size + 1, bool)
        first[self.offsets] = True
        first[1:size] |= kind[1:] != kind[:-1]
        edges = np.flatnonzero(first)
        filled = kind[edges[:-1]] > 0
        self.starts, self.ends = edges[:-1][filled], edges[1:][filled]
        self.row = np.searchsorted(self.offsets, self.starts, side="right") - 1

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return run_hashes(self.data, self.starts, ends)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run data[start:end]; ``starts`` must ascend.

    The hash is a polynomial of the bytes, read off running sums, so that all runs of a
    block of text are hashed in a few array operations.
    """
    out = np.zeros(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(starts, starts[first] + _BLOCK))
        low, high = int(starts[first]), int(ends[last - 1])
        terms = (data[low:high].astype(np.uint64) + np.uint64(1)) * _power(_BASE, high - low)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * _power(inverse, high - low + 1)[a]
        first = last
    return mix(out)


def slices(texts: pa.Array, max_bytes: int = 1 << 20):
    """Cut a text column into runs of rows of about ``max_bytes`` (one row at least)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last
