"""Near-duplicate embeddings by an exact metric range join over pivot cells.

The angle between vectors is a metric.  Pivots taken from the data partition the vectors:
each is at home with its nearest pivot.  If x (home p) and y (home q) lie within an angle
r, the triangle inequality gives angle(y, p) <= angle(y, q) + 2 r, so sending copies of y
to all pivots within that range brings every linked pair together in one cell, and the
cells are compared independently.  Clustered vectors need few copies.  Vectors without
any structure need copies in most cells, as no metric bound can tell them apart.  They get
few, large cells, so that what is shuffled grows with the vectors; the comparisons alone
approach those of everything with everything.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.llm.links import DEGREE, EDGE, TILE_ROWS, block_links, blocks, components
from ghgledger.session import cut_lineage

#: Covers rounding of the cosines on which cells are chosen.
SLACK = 1e-6
#: Cells that a vector may reach on average.
MAX_REACHED = 10
#: A block holds three times as many bytes of vectors at most.
BLOCK_BYTES = 40 * 2**20


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision; all rows have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by the largest component first keeps squares of extreme values finite.
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def cells(embedding: Column, pivots: np.ndarray, min_cosine: float) -> Column:
    """The cells of a vector: that of its nearest pivot first, then those it is copied to.

    Of two linked vectors at home in different cells one copy suffices, so vectors are
    copied to cells numbered below their own only.
    """
    reach = 2 * math.acos(min_cosine) + SLACK

    @F.arrow_udf("array<int>")
    def near(vectors: pa.Array) -> pa.Array:
        counts, found = [0], []
        for at in range(0, len(vectors), 4096):
            data = _matrix(vectors.slice(at, 4096))
            if data.shape[1] != pivots.shape[1]:
                raise ValueError("pivots and vectors differ in length")
            angle = np.arccos(np.clip(data @ pivots.T, -1, 1))
            home = angle.argmin(1)
            near_enough = angle <= angle.min(1, keepdims=True) + reach
            for h, row in zip(home, near_enough):
                others = np.flatnonzero(row[:h])
                found.append(np.concatenate([[h], others]))
                counts.append(counts[-1] + len(others) + 1)
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()),
                                        pa.array(np.concatenate(found) if found else [], pa.int32()))

    return near(embedding)


def useful_pivots(pivots: np.ndarray, others: np.ndarray, min_cosine: float) -> np.ndarray:
    """As many of the pivots as leave ``others`` within reach of few cells on average."""
    reach = 2 * math.acos(min_cosine) + SLACK
    angle = np.arccos(np.clip(others @ pivots.T, -1, 1))
    n = len(pivots)
    while n > 1 and len(others) and (angle[:, :n] <= angle[:, :n].min(1, keepdims=True) + reach).sum(1).mean() > MAX_REACHED:
        n = (n + 1) // 2
    return pivots[:n]


def _alike(min_cosine: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Which unit vectors reach the cosine: ruled out in single precision, decided in double."""
    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        rounding = (x.shape[1] + 4) * 2.0**-22
        near = x.astype(np.float32) @ y.astype(np.float32).T >= min_cosine - rounding
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if len(rows):
            near[np.ix_(rows, columns)] = x[rows] @ y[columns].T >= min_cosine
        return near

    return alike


def embedding_links(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding",
                    min_cosine: float = 0.95, cell_rows: int = 4096) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine`` in double
    precision; ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the row that carries it.  Vectors that are null, zero or hold null or non-finite
    components, and rows without an id, link with nothing; so do vectors of different
    lengths.  Equal vectors are compared once.  The number of pivots, at most one for each
    ``cell_rows`` distinct vectors, sets the size of a cell and not the result.
    """
    rows = vectors.select(F.col(id), F.col(embedding).alias("_vector"))
    valid = rows.where(F.col(id).isNotNull() & usable(F.col("_vector")))
    distinct = cut_lineage(valid.groupBy("_vector").agg(F.min(id).cast("long").alias("id"),
                                                        F.count(F.lit(1)).alias("n")))
    edges, degrees = None, None
    for length, n in distinct.groupBy(F.size("_vector")).count().collect():
        own = distinct.where(F.size("_vector") == length)
        most = math.ceil(n / cell_rows)
        chosen = own.orderBy(F.xxhash64(F.lit("pivot"), "id")).limit(2 * most).select("_vector")
        sample = _matrix(pa.array([r[0] for r in chosen.collect()], pa.list_(pa.float64())))
        pivots = useful_pivots(sample[:most], sample[most:], min_cosine)
        # One cell may hold most vectors; it still makes some dozens of blocks.
        block_rows = max(TILE_ROWS, min(math.ceil(n / 8), BLOCK_BYTES // (8 * length)))
        placed = own.select("id", "n", "_vector", F.posexplode(cells(F.col("_vector"), pivots, min_cosine)).alias("_k", "cell"))
        placed = placed.withColumn("home", F.col("_k") == 0).drop("_k")
        found = cut_lineage(block_links(blocks(placed, ["cell"], block_rows), ["cell"], "_vector", "n", _matrix,
                                        _alike(min_cosine)))
        edges = found if edges is None else edges.unionByName(found)
    if edges is None:
        return rows.select(id, F.lit(0).cast("long").alias("n_links"), F.col(id).cast("long").alias("component_id"),
                           F.col(id).isNotNull().alias("kept"))
    degrees = edges.where(F.col("kind") == DEGREE).groupBy(F.col("a").alias("id")).agg(F.sum("b").alias("links"))
    joined = components(edges.where(F.col("kind") == EDGE))
    of = (distinct.join(degrees, "id", "left").join(joined, "id", "left")
          .select("_vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                  F.coalesce("component_id", "id").alias("component_id")))
    linked = valid.join(of, "_vector").select(id, "n_links", "component_id")
    alone = rows.where(~(F.col(id).isNotNull() & usable(F.col("_vector")))).select(
        id, F.lit(0).cast("long").alias("n_links"), F.col(id).cast("long").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(False)))
