"""What would have to go if a data source were withdrawn: its rows and all that depend on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.plans.actors import all_actors_of
from ghgledger.session import cut_lineage
from ghgledger.sources.tables import Tables

FACT_TABLES = ("emission_facts", "total_facts", "target_facts", "indicator_values")


def _sources_lost(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` with ``sources``: those that take the row along, its own (``source``) included.

    ``gone`` lists for each lost actor the ``sources`` that it goes with.
    """
    for column in ("is_part_of", "sovereign_code"):
        rows = rows.join(bounded_broadcast(gone.select(F.col("id").alias(column), F.col("sources").alias(f"_{column}"))), column, "left")
    none = F.array().cast("array<string>")
    every = F.array_union(F.coalesce("_is_part_of", none), F.coalesce("_sovereign_code", none))
    return rows.select("id", "source", F.array_union(F.array_compact(F.array("source")), every).alias("sources"))


def _gone(lost: DataFrame) -> DataFrame:
    """(``source``, ``id``) of the actors all of whose rows go with the source."""
    each = lost.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"), F.flatten(F.collect_list("sources")).alias("sources"))
    single = each.where("n_rows = 1").select(F.explode("sources").alias("source"), "id")
    several = each.where("n_rows > 1").select(F.explode("sources").alias("source"), "id", "n_rows")
    return single.unionByName(several.groupBy("source", "id", "n_rows").agg(F.count(F.lit(1)).alias("n"))
                              .where("n = n_rows").select("source", "id"))


def withdrawn_actors(actors: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Actor rows and actors that go with each source, if it alone is withdrawn.

    A row goes with its own source, or when its parent or sovereign is gone; an actor is gone when all
    its rows are.  Most actors are cities that no row names, so the rounds run over the named
    actors alone, and all others follow from these at once.
    Returns rows (``source``, ``id``, ``own``) and actors (``source``, ``id``).
    """
    listed = bounded_broadcast(sources.select(F.col("id").alias("datasource_id"), F.col("id").alias("source")).distinct())
    rows = cut_lineage(actors.distinct().join(listed, "datasource_id", "left").select("id", "is_part_of", "sovereign_code", "source"))
    names = reduce(DataFrame.unionByName, (rows.select(F.col(c).alias("id")).distinct() for c in ("is_part_of", "sovereign_code")))
    named = cut_lineage(rows.join(bounded_broadcast(names.distinct()), "id", "left_semi"))
    gone, n_gone = named.sparkSession.createDataFrame([], "id string, sources array<string>"), 0
    while True:
        # What is gone stays gone, so the rounds end when their number stays the same.
        gone = cut_lineage(_gone(_sources_lost(named, gone)).groupBy("id").agg(F.collect_set("source").alias("sources")))
        n = gone.agg(F.sum(F.size("sources"))).first()[0] or 0
        if n == n_gone:
            break
        n_gone = n
    lost = cut_lineage(_sources_lost(rows, gone))
    each = lost.select("id", F.col("source").alias("_own"), F.explode("sources").alias("source"))
    return each.select("source", "id", F.col("source").eqNullSafe(F.col("_own")).alias("own")), cut_lineage(_gone(lost))


def withdrawal_impact(actors: DataFrame, tables: dict[str, DataFrame], sources: DataFrame) -> DataFrame:
    """Per source and table: its own rows (``n_own``) and other rows that go with them (``n_dependent``).

    ``tables`` are those with a ``datasource_id``; rows with an ``actor_id`` depend on that actor.
    Identical rows count once.  Rows of an unlisted or missing source can only go as dependents.
    """
    lost, gone = withdrawn_actors(actors, sources)
    listed = bounded_broadcast(sources.select(F.col("id").alias("source")).distinct())
    parts = [lost.select("source", F.lit("actor").alias("table"), F.col("own").cast("bigint").alias("n_own"),
                         (~F.col("own")).cast("bigint").alias("n_dependent"))]
    for name, df in tables.items():
        keys = [c for c in ("actor_id", "datasource_id") if c in df.columns]
        # Facts are counted per actor before they meet the hierarchy: a few actors have most of them.
        counts = cut_lineage(df.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        parts.append(counts.withColumnRenamed("datasource_id", "source").join(listed, "source")
                     .select("source", F.lit(name).alias("table"), F.col("n").alias("n_own"), F.lit(0).alias("n_dependent")))
        if "actor_id" in keys:
            others = counts.join(gone.withColumnRenamed("id", "actor_id"), "actor_id").where(
                ~F.col("datasource_id").eqNullSafe(F.col("source")))
            parts.append(others.select("source", F.lit(name).alias("table"), F.lit(0).alias("n_own"), F.col("n").alias("n_dependent")))
    return reduce(DataFrame.unionByName, parts).groupBy(F.col("source").alias("datasource_id"), "table").agg(
        F.sum("n_own").cast("bigint").alias("n_own"), F.sum("n_dependent").cast("bigint").alias("n_dependent"))


def source_withdrawal_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """What would go with each listed source, over the hierarchy, all facts and the warming potentials."""
    t = Tables(spark, root)
    tables = {name: getattr(t, name) for name in ("gwp_factors", *FACT_TABLES)}
    return withdrawal_impact(all_actors_of(t), tables, t.data_sources)
