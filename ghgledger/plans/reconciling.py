"""Sector figures made to agree with the sums and totals that actors report.

An actor often reports a sector, some of the sectors beneath it and a total, and the figures
don't add up.  The reported sums and the total are kept here, and the other figures are
scaled to meet them, so that figures under the same sums keep their proportions.

Sums are nested and never overlap in part.  What is left of a sum after the sums directly
beneath it therefore goes to its own figures alone, and one factor for each sum settles
everything at once: no repeated fitting is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.plans import facts
from ghgledger.session import work_dir
from ghgledger.sources.tables import Tables

#: Sectors that stand for a whole inventory or for land use, which totals leave out.
NOT_IN_TOTALS = ("0", "M.0.EL", "M.LULUCF")
#: Differences below this share of a sum are rounding errors.
ROUNDING = 1e-9


def reconcile_figures(co2e: DataFrame, closure: DataFrame, totals: DataFrame) -> DataFrame:
    """Scale each actor-year's figures to its reported sums and total.

    ``co2e`` has one ``co2e_t`` per (actor_id, year, sector), ``closure`` the pairs
    (ancestor_id, id, distance) of the sector tree and ``totals`` one ``emissions`` per
    (actor_id, year).  A figure with others beneath it in the tree is a sum; the result has a
    row for every other figure.  Where no positive factors meet all sums, or a figure or the
    total is negative, ``possible`` is false for the whole actor-year and ``adjusted`` NULL.
    Actor-years without a total are left out.
    """
    # An actor-year has at most one figure for each sector of the tree, so its window is small.
    year = Window.partitionBy("actor_id", "year")
    chains = closure.groupBy(F.col("id").alias("sector")).agg(
        F.array_sort(F.collect_list(F.when(F.col("distance") > 0, F.struct("distance", "ancestor_id")))).alias("_c"))
    chains = bounded_broadcast(chains.select("sector", F.col("_c.ancestor_id").alias("_chain")))
    total = totals.where(F.col("emissions").isNotNull()).select("actor_id", "year", F.col("emissions").alias("_total"))
    figures = (co2e.where(~F.col("sector").isin(*NOT_IN_TOTALS) & F.col("co2e_t").isNotNull())
               .select("actor_id", "year", "sector", F.col("co2e_t").alias("given"))
               .join(chains, "sector").join(total, ["actor_id", "year"]))

    by_sector = F.map_from_entries(F.collect_list(F.struct("sector", "given")).over(year))
    figures = figures.withColumn("_given", by_sector)
    above = F.get(F.filter("_chain", lambda s: F.map_contains_key("_given", s)), F.lit(0))
    figures = figures.withColumn("_above", above)
    figures = figures.withColumn("_is_sum", F.array_contains(F.collect_set("_above").over(year), F.col("sector")))

    under_same = Window.partitionBy("actor_id", "year", "_above")
    share = lambda sums: F.sum(F.when(F.col("_is_sum") == sums, F.col("given")).otherwise(0.0)).over(under_same)
    goal = F.when(F.col("_above").isNull(), F.col("_total")).otherwise(F.try_element_at("_given", F.col("_above")))
    figures = figures.withColumn("_goal", goal).withColumn("_parts", share(False)).withColumn(
        "_left", F.col("_goal") - share(True))
    slack = F.col("_goal") * ROUNDING
    fits = F.when(F.col("_parts") > 0, F.col("_left") > slack).otherwise(F.abs("_left") <= slack)
    sound = fits & (F.col("given") >= 0) & (F.col("_total") >= 0)
    figures = figures.withColumn("possible", F.min(sound).over(year))
    scaled = F.when(F.col("_parts") > 0, F.col("given") * (F.col("_left") / F.col("_parts"))).otherwise(0.0)
    return figures.where(~F.col("_is_sum")).select(
        "actor_id", "year", "sector", "given", F.when(F.col("possible"), scaled).alias("adjusted"), "possible")


def reconcile_sector_figures_job(spark: SparkSession, root: str) -> DataFrame:
    """Write sector figures that add up to the reported totals, and the actor-years that can't be reconciled."""
    t = Tables(spark, root)
    preferred = facts.prefer_source(facts.resolved_emissions(t.emission_facts), t.data_sources)
    co2e = facts.co2_equivalent(preferred, facts.gwp_factors(t.gwp_factors))
    _, closure = facts.sector_catalog(t.emission_categories)
    out = work_dir(spark, "reconciled-figures")
    reconcile_figures(co2e, closure, facts.reported_totals(t.total_facts, t.data_sources)).write.parquet(f"{out}/figures")
    figures = spark.read.parquet(f"{out}/figures")
    figures.where(~F.col("possible")).select("actor_id", "year").distinct().write.parquet(f"{out}/impossible")
    return figures
