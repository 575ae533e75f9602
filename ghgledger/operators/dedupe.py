"""Keep one row per key, chosen by an explicit order.

"First" has no meaning in a distributed table, so every choice names its order
columns.  The choice is an aggregation of ``min(struct(order..., payload...))``:
Spark combines map-side before the shuffle, so repeated keys are reduced where
they are read, and a hot key never has to be sorted in one task as a window
would require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` holds ascending sort expressions (negate a value for descending).
    Ties on the whole order are broken by the remaining columns, so the result
    is deterministic.  ``extra_aggs`` are further aggregates over each group.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, order_names)],
                      *[F.col(c) for c in payload])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"), *extra_aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_first"]
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload],
                      *extra_names)


def nulls_last(c: Column) -> Column:
    """Sort helper: 0 for a value, 1 for NULL, to place NULLs after values."""
    return F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))


def descending_time(c: Column) -> Column:
    """Sort helper turning a timestamp into an ascending key for newest-first order."""
    return -F.unix_micros(c)


def latest_version(df: DataFrame, key: str = "id", time_col: str = "submitted_at",
                   batch_col: str = "batch_id") -> DataFrame:
    """Resolve re-delivered ids: the row with the latest time, then largest batch.

    Identical copies collapse naturally.  Of conflicting copies sent in the same
    batch at the same time the smallest stays, compared column by column with
    NULL last.
    """
    order = [nulls_last(F.col(time_col)), descending_time(F.col(time_col)), -F.col(batch_col)]
    for c in df.columns:
        if c not in (key, time_col, batch_col):
            order += [nulls_last(F.col(c)), F.col(c)]
    return keep_first(df, [key], order)
