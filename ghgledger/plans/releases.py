"""Comparing two releases of the location code list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgledger.plans.actors import harmonize_cities


def city_release_changes(old: DataFrame, new: DataFrame, known_ids: DataFrame, facts: DataFrame) -> DataFrame:
    """City actors that differ between two releases of location rows, with their number of facts.

    Both releases are harmonized against the same known actors.  ``facts`` has ``id`` and
    ``actor_id``; an id delivered several times counts once.
    """
    def side(locations: DataFrame, name: str) -> DataFrame:
        return harmonize_cities(locations, known_ids).select(
            "id", F.struct(F.col("name"), F.col("is_part_of").alias("parent")).alias(name))

    both = side(old, "old").join(side(new, "new"), "id", "full").where("NOT old <=> new")
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    counts = (facts.select("id", F.col("actor_id")).distinct()
              .join(both.select(F.col("id").alias("actor_id")), "actor_id", "left_semi")
              .groupBy("actor_id").agg(F.count(F.lit(1)).alias("n_facts")).withColumnRenamed("actor_id", "_actor"))
    return both.join(counts, F.col("id") == F.col("_actor"), "left").select(
        "id", status.alias("status"), F.col("old.name").alias("old_name"), F.col("new.name").alias("new_name"),
        F.col("old.parent").alias("old_parent"), F.col("new.parent").alias("new_parent"),
        F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts"))
