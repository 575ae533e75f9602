"""Analyses of reported totals, indicators and pledges.

All inputs are resolved first (one reported total per actor-year, one value per
actor-year-indicator), so joins below are one-to-one on ``(actor_id, year)``.
Per-actor windows hold at most one row per year and never a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgledger.functions.columns import parse_decimal, parse_integer, parse_whole_number, safe_ratio
from ghgledger.operators.dedupe import latest_version
from ghgledger.schemas import TARGET_TYPES


def per_capita(totals: DataFrame, wide: DataFrame) -> DataFrame:
    """Emissions per person where both a total and a population exist."""
    pop = wide.where(F.col("population").isNotNull()).select("actor_id", "year", "population")
    return totals.select("actor_id", "year", "emissions").join(pop, ["actor_id", "year"]).select(
        "actor_id", "year", "emissions", "population",
        safe_ratio("emissions", "population").alias("per_capita"))


def intensity(totals: DataFrame, wide: DataFrame) -> DataFrame:
    """Emissions per unit of GDP where both a total and GDP exist."""
    gdp = wide.where(F.col("gdp").isNotNull()).select("actor_id", "year", "gdp")
    return totals.select("actor_id", "year", "emissions").join(gdp, ["actor_id", "year"]).select(
        "actor_id", "year", "emissions", "gdp", safe_ratio("emissions", "gdp").alias("intensity"))


def kaya_factors(totals: DataFrame, wide: DataFrame, max_age: int = 0) -> DataFrame:
    """Emissions split into population x GDP/person x energy/GDP x emissions/energy.

    With ``max_age`` above 0, indicators up to that many years older than the total stand in for missing ones.
    """
    if max_age:
        wide = latest_known(wide, max_age)
    joined = totals.select("actor_id", "year", "emissions").join(wide, ["actor_id", "year"], "left")
    return joined.select(
        "actor_id", "year", "emissions", "population",
        safe_ratio("gdp", "population").alias("gdp_per_capita"),
        safe_ratio("energy", "gdp").alias("energy_per_gdp"),
        safe_ratio("emissions", "energy").alias("emissions_per_energy"))


def latest_known(wide: DataFrame, max_age: int = 5) -> DataFrame:
    """For every actor and year the latest indicators known by then, each at most ``max_age`` years old.

    Adds the year that each value is from.  A value is handed on to the years it may serve and
    the newest one stays, so the work spreads over actors and years however many values an actor has.
    """
    names = ["population", "gdp", "energy"]
    served = wide.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(max_age))))
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_from").alias("year"), F.col(c).alias("value")))).alias(c)
    best = served.select("actor_id", F.col("year").alias("_from"), (F.col("year") + F.col("_age")).alias("year"), *names).groupBy(
        "actor_id", "year").agg(*map(newest, names))
    return best.select("actor_id", "year", *[x for c in names for x in (
        F.col(f"{c}.value").alias(c), F.col(f"{c}.year").alias(f"{c}_year"))])


def totals_with_latest_context(totals: DataFrame, wide: DataFrame, max_age: int = 5) -> DataFrame:
    """Each reported total beside the latest population, GDP and energy use known for its year."""
    known = totals.where(F.col("emissions").isNotNull()).select("actor_id", "year", "emissions")
    joined = known.join(latest_known(wide, max_age), ["actor_id", "year"], "left")
    return joined.withColumns({"per_capita": safe_ratio("emissions", "population"), "per_gdp": safe_ratio("emissions", "gdp")})


def kaya_change_drivers(factors: DataFrame) -> DataFrame:
    """Each change in an actor's emissions, split into the effects of the four factors.

    Compares a year with the actor's previous one for which all factors are positive.  A
    factor's effect is the logarithmic mean of both emissions times the factor's log
    change, so the four effects add up to the whole change without a remainder.
    """
    names = ["population", "gdp_per_capita", "energy_per_gdp", "emissions_per_energy"]
    usable = factors.where(" AND ".join(f"{c} > 0" for c in ["emissions", *names]))
    w = Window.partitionBy("actor_id").orderBy("year")
    pairs = usable.select("*", F.lag(F.struct("year", "emissions", *names)).over(w).alias("prev")).where(
        F.col("prev").isNotNull())
    change = F.col("emissions") - F.col("prev.emissions")
    mean = F.when(change == 0, F.col("emissions")).otherwise(change / F.log1p(change / F.col("prev.emissions")))
    effects = {"population": "population_effect", "gdp_per_capita": "wealth_effect",
               "energy_per_gdp": "energy_effect", "emissions_per_energy": "carbon_effect"}
    return pairs.select("actor_id", "year", F.col("prev.year").alias("prev_year"), change.alias("change"),
                        *[(mean * F.log(F.col(c) / F.col(f"prev.{c}"))).alias(name) for c, name in effects.items()])


def emission_trend(totals: DataFrame) -> DataFrame:
    """Change from each actor's previous reported year."""
    w = Window.partitionBy("actor_id").orderBy("year")
    t = totals.select("actor_id", "year", "emissions",
                      F.lag("year").over(w).alias("prev_year"),
                      F.lag("emissions").over(w).alias("prev_emissions"))
    change = F.col("emissions") - F.col("prev_emissions")
    return t.select("actor_id", "year", "emissions", "prev_year", "prev_emissions",
                    change.alias("change"), safe_ratio(change, "prev_emissions").alias("pct_change"),
                    (F.col("year") - F.col("prev_year")).cast("int").alias("gap_years"))


def top_emitters(totals: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest country or territory totals per year.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so each year's partition receives at most ``k`` rows per task.
    """
    ids = countries.where(F.col("type").isin("country", "territory")).select(
        F.col("id").alias("actor_id")).distinct()
    rows = totals.join(ids, "actor_id", "left_semi")
    w = Window.partitionBy("year").orderBy(F.desc("emissions"), F.asc("actor_id"))
    ranked = rows.select("year", "actor_id", "emissions", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("year", F.col("rank").cast("int"), "actor_id",
                                                   "emissions")


def territory_emissions_to_sovereign(totals: DataFrame, countries: DataFrame) -> DataFrame:
    """Territories' totals attributed to their sovereign, beside its own total."""
    terr = (countries.where((F.col("type") == "territory") & F.col("sovereign_code").isNotNull())
            .select(F.col("id").alias("actor_id"), "sovereign_code").distinct())
    t = totals.select("actor_id", "year", "emissions")
    from_terr = t.join(terr, "actor_id").groupBy("sovereign_code", "year").agg(
        F.sum("emissions").alias("territories"), F.count(F.lit(1)).alias("n_territories"))
    sovereigns = terr.select(F.col("sovereign_code").alias("actor_id")).distinct()
    own = t.join(sovereigns, "actor_id", "left_semi").select(
        F.col("actor_id").alias("sovereign_code"), "year", F.col("emissions").alias("own"))
    both = own.join(from_terr, ["sovereign_code", "year"], "full")
    return both.select(
        "sovereign_code", "year", "own", "territories",
        F.coalesce("n_territories", F.lit(0)).cast("bigint").alias("n_territories"),
        (F.coalesce("own", F.lit(0.0)) + F.coalesce("territories", F.lit(0.0))).alias("combined"))


def reported_vs_children(totals: DataFrame, actors: DataFrame) -> DataFrame:
    """Each actor's total against the sum of its direct children's totals."""
    links = actors.select(F.col("id").alias("actor_id"), F.col("is_part_of").alias("parent")).where(
        F.col("parent").isNotNull()).distinct()
    t = totals.select("actor_id", "year", "emissions")
    children = t.join(links, "actor_id").groupBy(F.col("parent").alias("actor_id"), "year").agg(
        F.sum("emissions").alias("children_sum"), F.count(F.lit(1)).alias("n_children"))
    own = t.withColumnRenamed("emissions", "own")
    return own.join(children, ["actor_id", "year"]).select(
        "actor_id", "year", "own", "children_sum", "n_children",
        safe_ratio("children_sum", "own").alias("ratio"))


def years_with_totals(totals: DataFrame) -> DataFrame:
    """Per actor: latest year with a total and its value."""
    return totals.groupBy("actor_id").agg(
        F.max_by(F.struct("year", "emissions"), "year").alias("_l")).select(
        "actor_id", F.col("_l.year").alias("latest_year"), F.col("_l.emissions").alias("latest"))


def kept_targets(target_facts: DataFrame) -> DataFrame:
    """Latest version of each pledge that is an absolute reduction with readable numbers."""
    t = latest_version(target_facts.select("id", "actor_id", "target_type", "target_value",
                                           "baseline_year", "target_year", "batch_id",
                                           "submitted_at"))
    t = t.select("id", "actor_id", "target_type",
                 parse_decimal("target_value").alias("target_value"),
                 parse_integer("baseline_year").alias("baseline_year"),
                 parse_whole_number("target_year").alias("target_year"))
    return t.where(F.col("target_type").isin(*TARGET_TYPES) & F.col("target_value").isNotNull()
                   & F.col("target_year").isNotNull()).drop("target_type")


def target_progress(targets: DataFrame, totals: DataFrame) -> DataFrame:
    """Progress from the baseline toward the goal of each absolute pledge."""
    base = totals.select("actor_id", F.col("year").alias("baseline_year"),
                         F.col("emissions").alias("baseline"))
    t = targets.join(base, ["actor_id", "baseline_year"], "left").join(
        years_with_totals(totals), "actor_id", "left")
    goal = F.col("baseline") * (1 - F.col("target_value") / 100)
    t = t.withColumn("goal", goal)
    return t.select("id", "actor_id", "target_value", "baseline_year", "target_year", "baseline",
                    "latest_year", "latest", "goal",
                    safe_ratio(F.col("baseline") - F.col("latest"),
                               F.col("baseline") - F.col("goal")).alias("progress"))


def target_gap(progress: DataFrame) -> DataFrame:
    """Constant yearly reduction still needed from the latest figure to the goal."""
    p = progress.where(F.col("latest").isNotNull() & F.col("goal").isNotNull()
                       & (F.col("target_year") > F.col("latest_year")))
    years_left = (F.col("target_year") - F.col("latest_year")).cast("int")
    rate = F.when((F.col("goal") > 0) & (F.col("latest") > 0),
                  1 - F.pow(F.col("goal") / F.col("latest"), 1.0 / years_left))
    return p.select("id", "actor_id", years_left.alias("years_left"), rate.alias("required_rate"),
                    (F.col("latest") <= F.col("goal")).alias("on_track"))


def baseline_coverage(targets: DataFrame, totals: DataFrame) -> DataFrame:
    """Whether each pledge's baseline year has a total, and the nearest year that has one."""
    years = totals.select("actor_id", "year")
    j = targets.select("id", "actor_id", "baseline_year").join(years, "actor_id", "left")
    dist = F.abs(F.col("year") - F.col("baseline_year"))
    g = j.groupBy("id", "actor_id", "baseline_year").agg(
        F.max(F.col("year") == F.col("baseline_year")).alias("_has"),
        F.min(F.when(F.col("baseline_year").isNotNull() & F.col("year").isNotNull(),
                     F.struct(dist.alias("d"), F.col("year").alias("y")))).alias("_near"),
        F.count("year").alias("n_years_with_total"))
    return g.select("id", "actor_id", "baseline_year",
                    F.coalesce("_has", F.lit(False)).alias("has_baseline_total"),
                    F.col("_near.y").cast("int").alias("nearest_year"), "n_years_with_total")


def indicator_gap_fill(indicators: DataFrame) -> DataFrame:
    """Linear interpolation for years missing inside each indicator series."""
    w = Window.partitionBy("actor_id", "indicator").orderBy("year")
    s = indicators.select("actor_id", "indicator", "year", "value",
                          F.lead("year").over(w).alias("next_year"),
                          F.lead("value").over(w).alias("next_value"))
    gaps = s.where(F.col("next_year") > F.col("year") + 1)
    filled = gaps.select("actor_id", "indicator", F.col("year").alias("prev_year"),
                         F.col("value").alias("prev_value"), "next_year", "next_value",
                         F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("year"))
    frac = (F.col("year") - F.col("prev_year")) / (F.col("next_year") - F.col("prev_year"))
    return filled.select("actor_id", "indicator", F.col("year").cast("int"),
                         (F.col("prev_value") + frac * (F.col("next_value") - F.col("prev_value")))
                         .alias("value"), F.col("prev_year").cast("int"),
                         F.col("next_year").cast("int"))


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def _inputs(spark, root):
    from ghgledger.plans.facts import reported_totals
    from ghgledger.sources.tables import Tables

    t = Tables(spark, root)
    return t, reported_totals(t.total_facts, t.data_sources)


def _wide(t):
    from ghgledger.plans.facts import indicators_wide, resolved_indicators
    return indicators_wide(resolved_indicators(t.indicator_values))


def emissions_per_capita_job(spark, root) -> DataFrame:
    """Reported emissions per person where a total and a population exist."""
    t, totals = _inputs(spark, root)
    return per_capita(totals, _wide(t))


def emission_intensity_gdp_job(spark, root) -> DataFrame:
    """Reported emissions per unit of GDP where a total and GDP exist."""
    t, totals = _inputs(spark, root)
    return intensity(totals, _wide(t))


def kaya_factors_job(spark, root) -> DataFrame:
    """Reported emissions split into population, wealth, energy intensity and carbon intensity."""
    t, totals = _inputs(spark, root)
    return kaya_factors(totals, _wide(t))


def totals_with_latest_context_job(spark, root) -> DataFrame:
    """Reported totals beside the latest indicators of the five years up to them."""
    t, totals = _inputs(spark, root)
    return totals_with_latest_context(totals, _wide(t))


def kaya_change_drivers_job(spark, root) -> DataFrame:
    """Changes in emissions explained by population, wealth, energy and carbon intensity."""
    return kaya_change_drivers(kaya_factors_job(spark, root))


def emission_trend_job(spark, root) -> DataFrame:
    """Change in each actor's reported emissions since its previous reported year."""
    _, totals = _inputs(spark, root)
    return emission_trend(totals)


def top_emitters_by_year_job(spark, root) -> DataFrame:
    """The ten countries or territories with the largest reported totals in each year."""
    from ghgledger.plans.actors import countries_of
    t, totals = _inputs(spark, root)
    return top_emitters(totals, countries_of(t))


def territory_emissions_to_sovereign_job(spark, root) -> DataFrame:
    """Territories' totals attributed to their sovereign, beside its own total."""
    from ghgledger.plans.actors import countries_of
    t, totals = _inputs(spark, root)
    return territory_emissions_to_sovereign(totals, countries_of(t))


def reported_vs_children_job(spark, root) -> DataFrame:
    """Each actor's reported total against the sum of its direct children's totals."""
    from ghgledger.plans.actors import all_actors_of
    t, totals = _inputs(spark, root)
    return reported_vs_children(totals, all_actors_of(t))


def target_progress_job(spark, root) -> DataFrame:
    """Progress of each absolute reduction pledge from its baseline toward its goal."""
    t, totals = _inputs(spark, root)
    return target_progress(kept_targets(t.target_facts), totals)


def target_gap_job(spark, root) -> DataFrame:
    """Constant yearly reduction rate each pledge still needs from its latest figure."""
    t, totals = _inputs(spark, root)
    return target_gap(target_progress(kept_targets(t.target_facts), totals))


def baseline_coverage_job(spark, root) -> DataFrame:
    """Whether each pledge's baseline year has a reported total, and the nearest year with one."""
    t, totals = _inputs(spark, root)
    return baseline_coverage(kept_targets(t.target_facts), totals)


def indicator_gap_fill_job(spark, root) -> DataFrame:
    """Straight-line values for years missing inside each indicator series."""
    from ghgledger.plans.facts import resolved_indicators
    from ghgledger.sources.tables import Tables
    return indicator_gap_fill(resolved_indicators(Tables(spark, root).indicator_values))
