"""Spelling variants by finite-state composition: acceptor, one edit, and the acceptor again.

Two words that differ by one character agree in their first or in their last half.  Words
are partitioned by half: all words of a partition leave from one initial state.  A task builds
one minimised acceptor for many partitions (states that accept the same endings are one state)
and composes it with the transducer of a single edit and itself: from each state
where words part, two paths go on past the edited character and must then read the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgledger.llm.words import mix
from ghgledger.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
#: Words a task counts before it passes them on.
_HELD = 500_000
#: Characters of the words in one acceptor.
_CHARACTERS = 2_000_000
#: A larger partition is compared in blocks, two at a time.
PARTITION_WORDS = 50_000


def noisy_word(word: str, document: object, every: int = 31) -> str:
    """The word, in one of ``every`` cases without one of its characters; which one depends on word and document."""
    h = crc32(f"{document}:{word}".encode())
    if h % every:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


def count_words(documents: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = 7, min_count: int = 2,
                noise: bool = False) -> DataFrame:
    """``word`` and ``n`` (occurrences) of all runs of letters, A-Z lower-cased.

    With ``noise`` the words pass :func:`noisy_word` first, which plants misspellings.  Null
    texts have no words; a null id reads as ``None``.
    """
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz").decode("latin-1")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
        counts: Counter[str] = Counter()
        table = str.maketrans({chr(c): lower[c] for c in range(65, 91)})
        for batch in batches:
            for document, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = runs.findall((value.as_py() or "").translate(table))
                if noise:
                    for word, n in Counter(found).items():
                        word = noisy_word(word, document)
                        if len(word) >= min_length:
                            counts[word] += n
                else:
                    counts.update(found)
                if len(counts) > _HELD:
                    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                    counts = Counter()
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    parts = documents.select(id, text).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """A minimised acceptor of sorted words with one initial state for each group.

    ``words`` is a matrix of characters, each row ended by 0 and filled up with 0; rows are
    sorted by group, then by word, without repeats.  A path of the acceptor is a range of rows:
    ``size`` is how many words a state accepts, ``skip`` how many rows come before a transition's.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, group: np.ndarray):
        n = len(words)
        differ = words[1:] != words[:-1]
        shared = np.append(-1, np.where(group[1:] != group[:-1], -1, np.where(differ.any(1), differ.argmax(1), lengths[1:])))
        self.at: list[np.ndarray] = []       # by depth, the first row of each node
        parent, character = [], []
        for depth in range(int(lengths.max()) + 2):
            rows = np.flatnonzero((shared < depth) & (depth <= lengths + 1))
            if depth:
                parent.append(np.searchsorted(self.at[-1], rows, side="right") - 1)
                character.append(words[rows, depth - 1].astype(np.int64))
            self.at.append(rows)
        first = np.cumsum([0, *map(len, self.at)])
        salt = 0
        while True:
            hashes = [np.zeros(0, np.uint64)] * len(self.at)
            hashes[-1] = np.zeros(len(self.at[-1]), np.uint64)
            for depth in range(len(self.at) - 1, 0, -1):
                # A state is told by the set of its transitions.
                step = mix(hashes[depth] + mix(character[depth - 1].astype(np.uint64), salt), salt + 1)
                sums = np.zeros(len(self.at[depth - 1]), np.uint64)
                np.add.at(sums, parent[depth - 1], step)
                hashes[depth - 1] = sums
            states, one, state = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            up = np.concatenate([p + f for p, f in zip(parent, first)]) if parent else np.zeros(0, np.int64)
            down = np.arange(len(self.at[0]), len(state))
            row = np.concatenate(self.at)
            characters = np.concatenate(character)
            degree = np.bincount(up, minlength=len(state))
            key = state[up] << 32 | characters
            chosen = np.flatnonzero(one[state[up]] == up)
            chosen = chosen[np.argsort(key[chosen])]
            self.key, self.next = key[chosen], state[down[chosen]]
            self.skip = (row[down] - row[up])[chosen]
            place = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            if (self.key[place] == key).all() and (self.next[place] == state[down]).all() and (degree == degree[one[state]]).all():
                break
            salt += 2
        self.edges = np.searchsorted(self.key, np.arange(len(states) + 1) << 32)
        nodes = np.concatenate([np.full(len(a), d) for d, a in enumerate(self.at)])
        self.nodes = np.flatnonzero(degree > 1)  # where words part
        self.depth, self.row, self.state = nodes[self.nodes], row[self.nodes], state[self.nodes]
        leaves = np.zeros(len(state), np.int64)
        leaves[degree == 0] = 1
        for depth in range(len(self.at) - 1, 0, -1):
            np.add.at(leaves, parent[depth - 1] + first[depth - 1], leaves[first[depth]: first[depth + 1]])
        self.size = leaves[one]

    def follow(self, state: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition of each state for a character, and whether there is one."""
        key = state << 32 | character
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return at, self.key[at] == key

    def one_edit_apart(self, from_depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all pairs of words of a group that differ by one edit at ``from_depth`` (by row) or later."""
        open_ = self.depth >= from_depth[self.row]
        state, row = self.state[open_], self.row[open_]
        degree = self.edges[state + 1] - self.edges[state]
        # Each transition with each later one of the same state.
        a = _ranges(self.edges[state], degree)
        later = np.repeat(self.edges[state + 1], degree) - a - 1
        row = np.repeat(np.repeat(row, degree), later)
        b = _ranges(a + 1, later)
        a = np.repeat(a, later)
        read_a, read_b = self.key[a] & 0xFFFFFFFF, self.key[b] & 0xFFFFFFFF
        both = (read_a > 0) & (read_b > 0)
        pairs = [(self.next[a][both], self.next[b][both], (row + self.skip[a])[both], (row + self.skip[b])[both])]
        for x, y, read_x, read_y in ((a, b, read_a, read_b), (b, a, read_b, read_a)):
            # The path of x has one more character, so it goes on with what y reads.
            at, found = self.follow(self.next[x], read_y)
            found &= read_x > 0
            pairs.append((self.next[at][found], self.next[y][found], (row + self.skip[x] + self.skip[at])[found],
                          (row + self.skip[y])[found]))
        p, q, i, j = (np.concatenate(x) for x in zip(*pairs))
        out = []
        while len(p):
            same = p == q
            size = self.size[p[same]]
            out.append((_ranges(i[same], size), _ranges(j[same], size)))
            p, q, i, j = (x[~same] for x in (p, q, i, j))
            degree = self.edges[p + 1] - self.edges[p]
            step = _ranges(self.edges[p], degree)
            q, i, j = (np.repeat(x, degree) for x in (q, i, j))
            at, found = self.follow(q, self.key[step] & 0xFFFFFFFF)
            step, at = step[found], at[found]
            p, q, i, j = self.next[step], self.next[at], i[found] + self.skip[step], j[found] + self.skip[at]
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, joined."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _compose(words: pa.Array, n: np.ndarray, shorter: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """All pairs of a group that are one edit apart, in both directions.

    ``shorter`` is the length of the shorter word of a pair; its first half is what the group shares.
    """
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    matrix = np.zeros((len(texts), int(lengths.max()) + 1), np.uint32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    i, j = Acceptor(matrix, lengths, group).one_edit_apart((shorter - 1) // 2)
    own = np.minimum(lengths[i], lengths[j]) == shorter[i]
    i, j = np.concatenate([i[own], j[own]]), np.concatenate([j[own], i[own]])
    return pa.record_batch([words.take(pa.array(i)), words.take(pa.array(j)), pa.array(n[j])], names=["word", "near", "near_n"])


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose sorted rows of partitions, as many at a time as fit one acceptor."""
    held: list[pa.RecordBatch] = []
    for batch in _then_none(batches):
        if batch is not None:
            held.append(batch)
        if not held or batch is not None and sum(b.num_rows for b in held) < 20_000:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        part, block = table["part"].to_numpy(), table["block"].to_numpy()
        new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (block[1:] != block[:-1])))
        # The last partition may go on in the next batch.
        end = table.num_rows if batch is None else int(new[-1])
        held = table.slice(end).to_batches()
        sizes = np.diff(np.append(new, table.num_rows))
        group = np.repeat(np.arange(len(new)), sizes)
        rows = np.flatnonzero((np.repeat(sizes, sizes) > 1) & (np.arange(table.num_rows) < end))
        table, group = table.take(pa.array(rows)).combine_chunks(), group[rows]
        shorter, n = table["shorter"].to_numpy(), table["n"].to_numpy()
        words = table["text"].chunk(0) if table["text"].num_chunks else pa.array([], pa.string())
        borders = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
        first = 0
        while first < len(group):
            # Whole partitions; rows come by length, so the last one of a matrix is the widest.
            fits = (borders - first) * (shorter[borders - 1] + 2) <= _CHARACTERS
            last = int(borders[(borders > first) & (fits | (borders == borders[borders > first][0]))][-1])
            yield _compose(words.slice(first, last - first), *(x[first:last] for x in (n, shorter, group)))
            first = last


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that differ by one character put in, left out or replaced.

    Returns ``word``, ``near`` and ``near_n`` in both directions, each pair once.
    """
    # A pair meets where the length of the shorter word and half of its characters are the same.
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    rows = words.select("word", "n", shorter).where("shorter > 0")
    sides = []
    for turn in (lambda word: word, F.reverse):
        half = F.substring(turn(F.col("word")), F.lit(1), F.floor((F.col("shorter") - 1) / 2).cast("int"))
        side = rows.select(turn(F.col("word")).alias("text"), F.col("n"), "shorter", F.xxhash64("shorter", half).alias("part"))
        side = _in_blocks(side).repartition("part", "block").sortWithinPartitions("shorter", "part", "block", "text")
        found = side.mapInArrow(_composed, "word string, near string, near_n long")
        sides.append(found.select(turn(F.col("word")).alias("word"), turn(F.col("near")).alias("near"), "near_n"))
    return sides[0].unionByName(sides[1]).distinct()


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Add ``block``: the words of a large partition are dealt into blocks, and each pair of blocks is compared."""
    sizes = rows.groupBy("part").count().where(F.col("count") > PARTITION_WORDS)
    sizes = cut_lineage(sizes.select("part", F.ceil(2 * F.col("count") / PARTITION_WORDS).alias("_blocks")))
    if sizes.isEmpty():
        return rows.withColumn("block", F.lit(0).cast("long"))
    own = F.pmod(F.xxhash64("text", F.lit("block")), F.col("_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
                        lambda other: F.least(own, other) * F.col("_blocks") + F.greatest(own, other))
    whole = F.array(F.lit(0).cast("long"))
    return rows.join(sizes, "part", "left").withColumn("block", F.explode(F.coalesce(pairs, whole))).drop("_blocks")


def spelling_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """Group the spelling variants of a vocabulary (``word``, ``n``).

    Returns ``word``, ``form`` (its most frequent near word, if at least ``factor`` times as
    frequent; ties: the first in code-point order), ``root`` (where the forms end), ``n``,
    ``n_near`` (near words) and ``form_n``.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    usual = -F.col("_best.less") >= factor * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("_best.less")).alias("form_n")))
    # Forms grow more frequent with every step, so chains are short; each round doubles what is followed.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        links = cut_lineage(links.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"),
                                                                       F.col("_further").isNotNull().alias("_moved")))
        if links.where("_moved").isEmpty():
            break
        links = links.drop("_moved")
    return found.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
