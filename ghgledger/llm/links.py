"""Similarity links: comparing the rows of cells in bounded blocks, and connected components.

A cell is a set of rows that may be similar.  Each pair of rows to compare has one
*home* row in the cell.  A cell of any size is compared as a grid of blocks, so a hot
cell is spread over many tasks, and a block reports its links as a spanning star
forest: at most one edge for each of its rows, however many pairs are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage

EDGES = "kind int, a long, b long"
EDGE, DEGREE = 0, 1
#: Rows of a block that are compared at once, with twice as many others.
TILE_ROWS = 2048
_SCHEMA = pa.schema([("kind", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])


def blocks(rows: DataFrame, cell: list[str], block_rows: int = 2048) -> DataFrame:
    """Deal the rows of each cell into a grid of blocks (``home_block``, ``other_block``).

    ``rows`` has the ``cell`` columns, ``id`` and ``home`` (boolean).  A home row is sent
    with ``as_home`` true to each block of its grid line, and every row with ``as_home``
    false to each block of its grid column.
    """
    sizes = rows.groupBy(*cell).agg(
        F.greatest(F.ceil(F.count_if("home") / block_rows), F.lit(1)).cast("int").alias("_lines"),
        F.ceil(F.count(F.lit(1)) / (2 * block_rows)).cast("int").alias("_columns"))
    spot = F.xxhash64(F.lit("block"), "id")
    dealt = rows.join(sizes, cell)
    line = F.pmod(spot, "_lines").cast("int")
    column = F.pmod(spot, "_columns").cast("int")
    count_up = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    at = lambda i, j, as_home: F.struct(i.alias("home_block"), j.alias("other_block"),
                                        F.lit(as_home).alias("as_home"))
    as_home = F.when(F.col("home"), F.transform(count_up("_columns"), lambda j: at(line, j, True)))
    as_other = F.transform(count_up("_lines"), lambda i: at(i, column, False))
    places = F.concat(F.coalesce(as_home, F.array().cast(
        "array<struct<home_block:int,other_block:int,as_home:boolean>>")), as_other)
    return dealt.withColumn("_at", F.explode(places)).select(*rows.columns, "_at.*").drop("_lines", "_columns")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the consecutive rows that share ``keys``, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _forest(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each linked id to the smallest id it reaches inside the block."""
    rows, columns = np.flatnonzero(similar.any(1)), np.flatnonzero(similar.any(0))
    similar = similar[np.ix_(rows, columns)]
    ids, place = np.unique(np.concatenate([left[rows], right[columns]]), return_inverse=True)
    of_left, of_right = place[: len(rows)], place[len(rows):]
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, of_left, np.where(similar, label[of_right][None, :], len(ids)).min(1))
        np.minimum.at(label, of_right, np.where(similar, label[of_left][:, None], len(ids)).min(0))
        label = label[label]
        if (label == before).all():
            break
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def block_links(dealt: DataFrame, cell: list[str], value: str, copies: str | None,
                values: Callable[[pa.ChunkedArray], np.ndarray],
                similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Compare the blocks made by :func:`blocks`, each tile by tile, so that memory is bound by a block's rows.

    Returns rows of ``kind``: EDGE links id ``a`` to the smaller id ``b``; DEGREE adds ``b``
    linked rows to ``a`` (only with ``copies``, the column that says how many equal rows
    an id stands for).
    """
    keys = [*cell, "home_block", "other_block"]
    names = [*keys, "id", "home", "as_home", value, *([copies] if copies else [])]

    def linked(tile: pa.Table, others: pa.Table, near: np.ndarray) -> pa.RecordBatch | None:
        if not near.any():
            return None
        left, right = tile["id"].to_numpy(), others["id"].to_numpy()
        near = near & (left[:, None] != right[None, :])
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            return None
        near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
        a, b = _forest(near, left, right)
        out = [(np.full(len(a), EDGE, np.int32), a, b)]
        if copies:
            # Two home rows meet twice, once in either order; a pair with a guest meets once.
            guest = ~others["home"].to_numpy()[columns]
            near = near.astype(np.float64)
            for who, links in ((left, near @ others[copies].to_numpy()[columns]),
                               (right[guest], tile[copies].to_numpy()[rows] @ near[:, guest])):
                some = links > 0
                out.append((np.full(some.sum(), DEGREE, np.int32), who[some], links[some].astype(np.int64)))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], schema=_SCHEMA)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            ids = group["id"].to_numpy()
            n_first = int(group["as_home"].to_numpy().sum())
            if not n_first or len(ids) < 3 and len(np.unique(ids)) < 2:
                continue
            for at in range(0, n_first, TILE_ROWS):
                tile = group.slice(at, min(TILE_ROWS, n_first - at))
                data = values(tile[value])
                for start in range(n_first, len(ids), 2 * TILE_ROWS):
                    others = group.slice(start, 2 * TILE_ROWS)
                    found = linked(tile, others, similar(data, values(others[value])))
                    if found is not None:
                        yield found

    # Home rows lead in each block.
    spread = dealt.select(*names).repartition(*keys).sortWithinPartitions(*keys, F.desc("as_home"))
    return spread.mapInArrow(compared, EDGES)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked id to the smallest id of its connected component (``id``, ``component_id``).

    Alternates the large-star and small-star steps, which keep connectivity while all
    edges turn towards the smallest id.  Each round is one aggregation per step, cut by
    a checkpoint; the number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges = cut_lineage(edges)
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = cut_lineage(small.select("e.*").where("a != b").distinct())


def with_component(rows: DataFrame, found: DataFrame, id: Column) -> DataFrame:
    """Add ``component_id`` to rows: what ``found`` maps ``id`` to, or the id itself."""
    found = found.select(F.col("id").alias("_member"), F.col("component_id").alias("_component"))
    return (rows.join(found, id == F.col("_member"), "left")
            .withColumn("component_id", F.coalesce("_component", id)).drop("_member", "_component"))
