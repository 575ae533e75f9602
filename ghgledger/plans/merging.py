"""Merging actors that stand for the same place, with all their figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage


def follow_merges(merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow a merge list (``old_id``, ``new_id``) to its ends.

    Returns ``old_id`` and ``final_id``, and the ``old_id`` of merges that lead into a circle.
    Every round doubles the steps taken, so long chains take few rounds.  Of several merges of one
    actor the one into the smallest id counts.
    """
    links = cut_lineage(merges.where("old_id IS NOT NULL AND new_id IS NOT NULL")
                        .groupBy("old_id").agg(F.min("new_id").alias("final_id")))
    # Where each merge has got to, and whether that actor is merged itself.
    merged = links.select(F.col("old_id").alias("final_id"), F.lit(True).alias("_open"))
    state = cut_lineage(links.join(merged, "final_id", "left").select("old_id", "final_id", F.coalesce("_open", F.lit(False)).alias("open")))
    left = state.where("open").count()
    while left:
        on = state.select(F.col("old_id").alias("final_id"), F.col("final_id").alias("_next"), F.col("open").alias("_open"))
        state = cut_lineage(state.join(on, "final_id", "left").select(
            "old_id", F.coalesce("_next", "final_id").alias("final_id"), F.coalesce("_open", F.lit(False)).alias("open")))
        before, left = left, state.where("open").count()
        if left == before:  # no further merge has reached an end, so the rest go round
            break
    return state.where("NOT open").select("old_id", "final_id"), state.where("open").select("old_id")


def merge_actors(merges: DataFrame, actors: DataFrame, facts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the actors without the merged ones, and all fact tables with final ids, as new folders.

    ``facts`` are tables with an ``actor_id``; no row is dropped, also where both actors report
    the same year.  Merges that go round in a circle change nothing and are written to ``circles``.  Returns
    ``old_id``, ``final_id`` and ``n_facts``, the distinct rows that moved.
    """
    final, circles = follow_merges(merges)
    circles.write.parquet(f"{folder}/circles")
    actors.join(final.select(F.col("old_id").alias("id")), "id", "left_anti").select(actors.columns).write.parquet(f"{folder}/actor")
    moved = final.select(F.col("old_id").alias("actor_id"), "final_id")
    counts = []
    for name, df in facts.items():
        df.join(moved, "actor_id", "left").withColumn("actor_id", F.coalesce("final_id", "actor_id")).select(
            df.columns).write.parquet(f"{folder}/{name}")
        counts.append(df.join(moved, "actor_id", "left_semi").distinct().groupBy("actor_id").count())
    total = reduce(DataFrame.unionByName, counts).groupBy(F.col("actor_id").alias("old_id")).agg(F.sum("count").alias("n_facts"))
    return final.join(total, "old_id", "left").select("old_id", "final_id", F.coalesce("n_facts", F.lit(0).cast("long")).alias("n_facts"))
