"""Queries over the actor hierarchy: closure, chains, subtrees and export order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.operators.hierarchy import (
    HierarchyCycleError,
    ancestor_closure,
    chains,
    climb,
    descend,
    edges_within,
    single_parent,
)
from ghgledger.operators.ordering import global_position
from ghgledger.plans.actors import actor_types, all_actors_of, countries_of, subdivisions_of
from ghgledger.session import cut_lineage, work_dir
from ghgledger.sources.tables import Tables


def actor_closure(actors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closure ``(ancestor_id, id, distance)`` of an actor table and its cycle ids."""
    return ancestor_closure(actors.select("id"), actors.select("id", "is_part_of"))


def actor_chains(actors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chain from the top down to each actor, and the ids whose chain revisits an id.

    Returns ``(id, path, depth, top_id, top_type)`` rows and ``(id)`` rows of
    actors on or below a cycle, which get no path.
    """
    ids = actors.select("id").distinct()
    edges = single_parent(actors.select("id", "is_part_of"), ids)
    tops, revisits = chains(ids, edges.select("child", "parent"))
    types = actor_types(actors).select(F.col("id").alias("top_id"), F.col("type").alias("top_type"))
    paths = tops.join(types, "top_id", "left").select(
        "id", F.reverse("chain").alias("path"), F.col("depth").cast("int").alias("depth"),
        "top_id", "top_type")
    return paths, revisits


def subtree_counts(closure: DataFrame, types: DataFrame) -> DataFrame:
    """Per actor with descendants: direct children, subdivisions and cities beneath it."""
    below = closure.where(F.col("distance") >= 1).join(types, "id", "left")
    return below.groupBy(F.col("ancestor_id").alias("id")).agg(
        F.count(F.when(F.col("distance") == 1, 1)).alias("direct_children"),
        F.count(F.when(F.col("type").isin("adm1", "adm2"), 1)).alias("n_subdivisions"),
        F.count(F.when(F.col("type") == "city", 1)).alias("n_cities"),
    )


def subtree_profile(paths: DataFrame, types: DataFrame) -> DataFrame:
    """Per top-level actor: depth of its subtree and how many actors of each type."""
    typed = paths.select("id", "top_id", "depth").join(types, "id", "left")
    return typed.groupBy("top_id").agg(
        F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(F.col("type") == "adm1", 1)).alias("n_adm1"),
        F.count(F.when(F.col("type") == "adm2", 1)).alias("n_adm2"),
        F.count(F.when(F.col("type") == "city", 1)).alias("n_city"),
        F.count(F.lit(1)).alias("n_total"),
    )


def parent_first_order(rows: DataFrame) -> DataFrame:
    """Export order in which every parent present precedes its children.

    Walking rows sorted by ``(type, id)`` and emitting each row's unseen
    ancestors top-down before it places an actor at the first walk step that
    reaches its subtree.  The same sequence is therefore the sort by (smallest
    ``(type, id)`` in the subtree, depth), computed from the closure with one
    aggregation and one distributed sort.  Raises on a parent cycle.
    """
    ids = rows.select("id", "type")
    edges = single_parent(rows.select("id", "is_part_of"), ids)
    walk = climb(ids.select("id"), edges)
    cyc = [r.id for r in walk.cycles.select("id").orderBy("id").collect()]
    if cyc:
        raise HierarchyCycleError(cyc)
    keyed = ids.select("id", F.struct("type", "id").alias("key"))
    pairs = walk.pairs.select(F.col("ancestor_id"), F.col("id").alias("member")).unionByName(
        ids.select(F.col("id").alias("ancestor_id"), F.col("id").alias("member")))
    subtree_min = (pairs.join(keyed.withColumnRenamed("id", "member"), "member")
                   .groupBy(F.col("ancestor_id").alias("id")).agg(F.min("key").alias("first_key")))
    depth = walk.tops.select("id", F.col("depth").cast("int").alias("depth"))
    ordered = subtree_min.join(depth, "id")
    return global_position(ordered, [F.col("first_key"), F.col("depth")]).select(
        "id", F.col("position").cast("bigint"), "depth")


def territories_by_sovereign(countries: DataFrame) -> DataFrame:
    """Territories grouped by sovereign code (NULL is one group), with its name."""
    terr = countries.where(F.col("type") == "territory").select("id", "sovereign_code")
    names = countries.groupBy(F.col("id").alias("sovereign_code")).agg(
        F.min("name").alias("sovereign_name"))
    grouped = terr.groupBy("sovereign_code").agg(
        F.count_distinct("id").alias("n_territories"),
        F.array_sort(F.collect_set("id")).alias("territory_ids"))
    return grouped.join(names, "sovereign_code", "left").select(
        "sovereign_code", "sovereign_name", "n_territories", "territory_ids")


def subdivision_orphans(subdivisions: DataFrame, countries: DataFrame) -> DataFrame:
    """Subdivisions whose parent is neither a listed subdivision nor a known country."""
    known = subdivisions.select("id").union(countries.select("id")).distinct()
    orphans = subdivisions.join(known.withColumnRenamed("id", "is_part_of"), "is_part_of",
                                "left_anti")
    return orphans.select("id", "is_part_of", "type",
                          F.when(F.col("is_part_of").contains("-"), F.lit("missing_subdivision"))
                          .otherwise(F.lit("missing_country")).alias("parent_kind"))


def busiest_location_country(locations: DataFrame) -> str:
    """Country code with the most location rows (ties: smallest code)."""
    top = (locations.groupBy("country").count()
           .orderBy(F.desc("count"), F.asc("country")).limit(1).collect())
    return top[0]["country"]


def actors_within(actors: DataFrame, root_id: str, wanted_types: tuple[str, ...] | None = None) -> DataFrame:
    """Every actor below ``root_id`` at any depth, with distance and type."""
    below = descend(edges_within(actors, actors), root_id)
    types = actor_types(actors.join(below, "id", "left_semi"))
    out = below.join(types, "id", "left").select("id", "type", "distance")
    if wanted_types is not None:
        out = out.where(F.col("type").isin(*wanted_types))
    return out


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def _actors(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(all_actors_of(Tables(spark, root)))


def ancestor_closure_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the closure table of the full hierarchy and a report of cycle ids."""
    closure, cycles = actor_closure(_actors(spark, root))
    out = work_dir(spark, "closure")
    closure.write.mode("overwrite").parquet(f"{out}/actor_closure")
    cycles.write.mode("overwrite").parquet(f"{out}/cycle_ids")
    return spark.read.parquet(f"{out}/actor_closure")


def actor_paths_job(spark: SparkSession, root: str) -> DataFrame:
    """Chains of containing actors, with a report of actors on or below a cycle."""
    paths, looping = actor_chains(_actors(spark, root))
    out = work_dir(spark, "paths")
    looping.write.mode("overwrite").parquet(f"{out}/looping_ids")
    return paths


def actors_within_job(spark: SparkSession, root: str) -> DataFrame:
    """Actors below the country that holds the most location rows."""
    t = Tables(spark, root)
    return actors_within(_actors(spark, root), busiest_location_country(t.location_codes))


def city_counts_by_parent_job(spark: SparkSession, root: str) -> DataFrame:
    """Direct children, subdivisions and cities beneath every actor that has descendants."""
    actors = _actors(spark, root)
    closure, _ = actor_closure(actors)
    return subtree_counts(closure, actor_types(actors))


def hierarchy_depth_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Depth and per-type actor counts of each top-level actor's subtree."""
    actors = _actors(spark, root)
    paths, _ = actor_chains(actors)
    return subtree_profile(paths, actor_types(actors))


def parent_first_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Export position of every subdivision, parents before children; fails on a cycle."""
    return parent_first_order(cut_lineage(subdivisions_of(Tables(spark, root))))


def territories_by_sovereign_job(spark: SparkSession, root: str) -> DataFrame:
    """Territories grouped by sovereign code, with the sovereign's name."""
    return territories_by_sovereign(countries_of(Tables(spark, root)))


def subdivision_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """Subdivisions whose parent is neither a listed subdivision nor a known country."""
    t = Tables(spark, root)
    return subdivision_orphans(subdivisions_of(t), countries_of(t))
