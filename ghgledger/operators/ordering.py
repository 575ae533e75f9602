"""Global ordinal positions without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    The rows are range-partitioned and sorted (as ``orderBy`` does), frozen with a
    checkpoint so the partitioning is stable, and numbered as partition offset
    plus place within the partition.  Only one count per partition reaches the
    driver; a window without a partition key, which would sort everything in a
    single task, is avoided.
    """
    ranked = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mono"))
    ranked = cut_lineage(ranked)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"),
                                        F.min("_mono").alias("first")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["first"]))
        running += row["n"]
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    out = ranked.join(F.broadcast(table), "_pid")
    out = out.withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + 1)
    return out.drop("_pid", "_mono", "_offset", "_first")
