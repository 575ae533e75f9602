"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (sources, categories, warming potentials, country lists) hold at
# most a few hundred rows; anything beyond this bound is joined by shuffle instead.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count runs one cheap job over a dimension table; if the table turns out
    larger, it is returned unmarked and Spark plans a shuffle join (adaptive
    execution may still broadcast it from runtime statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

