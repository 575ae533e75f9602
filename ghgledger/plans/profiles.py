"""Summaries that bring an actor's place, emissions, context figures and pledges together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgledger.plans.actors import actor_types, all_actors_of
from ghgledger.plans.analysis import kept_targets, years_with_totals
from ghgledger.plans.facts import (
    co2_equivalent,
    gwp_factors,
    prefer_source,
    reported_totals,
    resolved_emissions,
    resolved_indicators,
    sector_catalog,
    total_excluding_lulucf,
)
from ghgledger.plans.hierarchy import actor_chains, actor_closure
from ghgledger.session import cut_lineage, work_dir
from ghgledger.sources.tables import Tables


def actor_profiles(actors: DataFrame, paths: DataFrame, totals: DataFrame, indicators: DataFrame,
                   targets: DataFrame) -> DataFrame:
    """One row per actor id; what is not reported for it is NULL.

    Facts are reduced to one row per actor before they are joined, so none multiplies a
    row, and facts of unlisted actors add none.
    """
    who = actors.groupBy("id").agg(F.min("name").alias("name"), F.min("type").alias("type"))
    latest = lambda name: F.max_by(F.when(F.col("indicator") == name, F.col("value")),
                                   F.when(F.col("indicator") == name, F.col("year"))).alias(name)
    context = indicators.groupBy(F.col("actor_id").alias("id")).agg(latest("population"), latest("gdp"))
    pledges = targets.groupBy(F.col("actor_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_targets"), F.max("target_year").alias("last_target_year"))
    last = years_with_totals(totals).select(F.col("actor_id").alias("id"), "latest_year",
                                            F.col("latest").alias("latest_total"))
    joined = who.join(paths.select("id", "top_id"), "id", "left")
    for facts in (last, context, pledges):
        joined = joined.join(facts, "id", "left")
    return joined.select("id", "name", "type", "top_id", "latest_year", "latest_total", "population", "gdp",
                         F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"), "last_target_year")


def country_pledge_coverage(both_totals: DataFrame, targets: DataFrame, types: DataFrame,
                            closure: DataFrame) -> DataFrame:
    """Per country and year, how much of its reported emissions lies under a pledge.

    ``both_totals`` has ``reported`` and ``computed`` per actor and year.  A pledge counts
    from its baseline year to its target year.  An actor inside another pledged actor
    of the same country is left out, since the outer one's emissions include it.
    """
    known = both_totals.select("actor_id", "year", "reported", F.coalesce("reported", "computed").alias("emissions"))
    spans = targets.where(F.col("baseline_year").isNotNull()).select(
        F.col("actor_id").alias("_actor"), "baseline_year", "target_year")
    pledged = cut_lineage(known.join(
        spans, (F.col("actor_id") == F.col("_actor")) & F.col("year").between(F.col("baseline_year"), F.col("target_year")),
        "left_semi"))
    up = closure.where("distance >= 1").select(F.col("id").alias("actor_id"), "ancestor_id", "distance")
    also = pledged.select(F.col("actor_id").alias("ancestor_id"), "year", F.lit(True).alias("_pledged"))
    above = pledged.join(up, "actor_id").join(also, ["ancestor_id", "year"], "left")
    nearest = F.min(F.when(F.col("_pledged"), F.col("distance"))).over(Window.partitionBy("actor_id", "year"))
    inside = (above.withColumn("_nearest", nearest).where("_nearest IS NULL OR distance <= _nearest")
              .groupBy(F.col("ancestor_id").alias("country_id"), "year")
              .agg(F.count(F.lit(1)).alias("n_inside"), F.sum("emissions").alias("covered_inside")))
    countries = types.where(F.col("type").isin("country", "territory")).select(F.col("id").alias("country_id"))
    own = pledged.select(F.col("actor_id").alias("country_id"), "year", F.lit(True).alias("_own"))
    rows = (known.where(F.col("reported").isNotNull())
            .select(F.col("actor_id").alias("country_id"), "year", F.col("reported").alias("total"))
            .join(countries, "country_id", "left_semi")
            .join(own, ["country_id", "year"], "left").join(inside, ["country_id", "year"], "left"))
    covered = F.coalesce("covered_inside", F.lit(0.0))
    return rows.select("country_id", "year", "total", F.coalesce("_own", F.lit(False)).alias("own_pledge"),
                       F.coalesce("n_inside", F.lit(0)).cast("bigint").alias("n_inside"),
                       covered.alias("covered_inside"),
                       F.when(F.col("_own"), 1.0).when(F.col("total") != 0, covered / F.col("total")).alias("share"))


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def actor_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the profile table: one summary row for every actor."""
    t = Tables(spark, root)
    actors = cut_lineage(all_actors_of(t))
    paths, _ = actor_chains(actors)
    profiles = actor_profiles(actors, paths, reported_totals(t.total_facts, t.data_sources),
                              resolved_indicators(t.indicator_values), kept_targets(t.target_facts))
    out = work_dir(spark, "profiles")
    profiles.write.parquet(f"{out}/actor_profile")
    return spark.read.parquet(f"{out}/actor_profile")


def country_pledge_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country's reported emissions under its own or its members' pledges."""
    t = Tables(spark, root)
    actors = cut_lineage(all_actors_of(t))
    closure, _ = actor_closure(actors)
    catalog, _ = sector_catalog(t.emission_categories)
    co2e = co2_equivalent(prefer_source(resolved_emissions(t.emission_facts), t.data_sources),
                          gwp_factors(t.gwp_factors))
    totals = total_excluding_lulucf(co2e, catalog, reported_totals(t.total_facts, t.data_sources))
    return country_pledge_coverage(totals, kept_targets(t.target_facts), actor_types(actors), closure)
