"""Estimates: sketches for distinct counts and percentiles, and least-squares fits.

Sketch aggregates (HyperLogLog, Greenwald-Khanna) are partial aggregates that
merge across tasks, so a hot group costs no more than any other.  Least-squares
fits reduce the data to a handful of centred sums in Spark; only those sums
reach the driver, where a 3x3 system is solved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgledger.operators.nearest import nearest_sites
from ghgledger.session import cut_lineage
from ghgledger.sources.tables import Tables

# Base-2 logarithm of the buckets of a distinct-count sketch: the relative standard
# error is about 0.6%, and counts up to a few thousand are practically exact.
DISTINCT_LG_BUCKETS = 15
# Percentile sketch accuracy: rank error at most n/10000, far inside 1% of n,
# and exact for fewer than 100 values.
PERCENTILE_ACCURACY = 10_000


def _distinct(value: Column) -> Column:
    sketch = F.hll_sketch_agg(value, DISTINCT_LG_BUCKETS)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_city_counts(locations: DataFrame) -> DataFrame:
    """Estimated distinct non-blank location codes per country."""
    loc = F.col("location")
    code = F.when(loc.isNotNull() & (loc != ""), loc)
    return locations.groupBy("country").agg(
        _distinct(code).alias("est_locations"))


def approx_reporters(resolved_or_raw: DataFrame) -> DataFrame:
    """Estimated distinct reporting actors per (year, source)."""
    return resolved_or_raw.groupBy("year", "datasource_id").agg(
        _distinct(F.col("actor_id")).alias("est_actors"))


def emission_percentiles(totals: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of actor totals per year."""
    p = F.percentile_approx("emissions", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = totals.groupBy("year").agg(F.count(F.lit(1)).alias("n_actors"), p.alias("_p"))
    return g.select("year", "n_actors", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99"))


def _solve(a: list[list[float]], b: list[float]) -> list[float] | None:
    """Solve a small dense system by Gaussian elimination with partial pivoting."""
    n = len(b)
    m = [row[:] + [b[i]] for i, row in enumerate(a)]
    for col in range(n):
        piv = max(range(col, n), key=lambda r: abs(m[r][col]))
        if abs(m[piv][col]) < 1e-300:
            return None
        m[col], m[piv] = m[piv], m[col]
        for r in range(n):
            if r != col:
                f = m[r][col] / m[col][col]
                for k in range(col, n + 1):
                    m[r][k] -= f * m[col][k]
    return [m[i][n] / m[i][i] for i in range(n)]


def log_linear_fit(kaya: DataFrame) -> DataFrame:
    """OLS of ln(emissions) on ln(population), ln(gdp per capita), ln(energy per gdp)."""
    names = ["population", "gdp_per_capita", "energy_per_gdp"]
    pos = F.lit(True)
    for c in ["emissions", *names]:
        pos = pos & (F.col(c) > 0)
    logs = kaya.where(pos).select(F.ln("emissions").alias("y"),
                                  *[F.ln(c).alias(f"x{i}") for i, c in enumerate(names)])
    xs = [f"x{i}" for i in range(len(names))]
    means = logs.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("y"),
                     *[F.avg(x).alias(x) for x in xs]).first()
    n = means["n"]
    spark = kaya.sparkSession
    schema = "term string, coefficient double, n_rows bigint, r2 double"
    terms = ["intercept", *names]
    if n == 0:
        return spark.createDataFrame([(t, None, 0, None) for t in terms], schema)
    cen = logs.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in ["y", *xs]])
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(xs)
            for b in xs[i:]] + [F.sum(F.col(x) * F.col("y")).alias(f"{x}_y") for x in xs] + [
        F.sum(F.col("y") * F.col("y")).alias("y_y")]
    s = cen.agg(*sums).first()

    def sxx(a: str, b: str) -> float:
        return s[f"{a}_{b}"] if f"{a}_{b}" in s.asDict() else s[f"{b}_{a}"]

    slopes = _solve([[sxx(a, b) for b in xs] for a in xs], [s[f"{x}_y"] for x in xs])
    if slopes is None:
        return spark.createDataFrame([(t, None, n, None) for t in terms], schema)
    intercept = means["y"] - sum(b * means[x] for b, x in zip(slopes, xs))
    sse = s["y_y"] - sum(b * s[f"{x}_y"] for b, x in zip(slopes, xs))
    r2 = 1 - sse / s["y_y"] if s["y_y"] > 0 else None
    coef = [intercept, *slopes]
    return spark.createDataFrame([(t, float(c), n, r2) for t, c in zip(terms, coef)], schema)


def linear_forecast(totals: DataFrame, year: int = 2030, min_years: int = 5) -> DataFrame:
    """Per actor with enough years: OLS trend of emissions on year, projected to ``year``."""
    w = Window.partitionBy("actor_id")
    t = totals.select("actor_id", "year", "emissions",
                      F.avg("year").over(w).alias("mx"), F.avg("emissions").over(w).alias("my"),
                      F.count(F.lit(1)).over(w).alias("n"))
    g = t.where(F.col("n") >= min_years).groupBy("actor_id").agg(
        F.first("n").alias("n_years"), F.first("mx").alias("mx"), F.first("my").alias("my"),
        F.sum((F.col("year") - F.col("mx")) * (F.col("emissions") - F.col("my"))).alias("sxy"),
        F.sum((F.col("year") - F.col("mx")) ** 2).alias("sxx"),
        F.max("year").alias("last_year"))
    slope = F.col("sxy") / F.col("sxx")
    return g.select("actor_id", F.col("n_years").cast("bigint"), slope.alias("slope"),
                    (F.col("my") + slope * (F.lit(year) - F.col("mx"))).alias(f"forecast_{year}"),
                    F.col("last_year").cast("int"))


def impute_missing_sectors(co2e: DataFrame, catalog: DataFrame, actors: DataFrame) -> DataFrame:
    """Estimated CO2e for leaf sectors an actor did not report in a year it reported others.

    A sector's share of an actor's yearly leaf total is averaged over the years
    the actor reported it (``own_share``); sectors the actor never reported use
    the average share among actors with the same parent (``sibling_share``).  The
    reported sectors stand for the sum of their own average shares, which gives the
    completed total and with it every gap, however many there are.  Sinks (zero or
    negative figures) have no share and take no part.
    """
    from ghgledger.plans.facts import leaf_sectors

    leaves = co2e.join(leaf_sectors(catalog), "sector", "left_semi").where("co2e_t > 0").select(
        "actor_id", "year", "sector", "co2e_t")
    yearly = leaves.groupBy("actor_id", "year").agg(F.sum("co2e_t").alias("total"))
    shares = leaves.join(yearly, ["actor_id", "year"]).withColumn("share", F.col("co2e_t") / F.col("total"))
    own = shares.groupBy("actor_id", "sector").agg(F.avg("share").alias("own_share"),
                                                   F.count(F.lit(1)).alias("own_years"))
    parents = (actors.select(F.col("id").alias("actor_id"), F.col("is_part_of").alias("parent"))
               .where(F.col("parent").isNotNull()).join(yearly.select("actor_id").distinct(), "actor_id", "left_semi")
               .dropDuplicates(["actor_id"]))
    sib = (shares.join(parents, "actor_id").groupBy("parent", "sector")
           .agg(F.avg("share").alias("sibling_share"), F.count(F.lit(1)).alias("sibling_years")))
    sectors = (own.select("actor_id", "sector", F.col("own_share").alias("share"), F.lit("own_share").alias("method"),
                          F.col("own_years").alias("basis_rows"))
               .unionByName(parents.join(sib, "parent").join(own, ["actor_id", "sector"], "left_anti").select(
                   "actor_id", "sector", F.col("sibling_share").alias("share"), F.lit("sibling_share").alias("method"),
                   F.col("sibling_years").alias("basis_rows"))))
    known = leaves.join(own, ["actor_id", "sector"]).groupBy("actor_id", "year").agg(
        F.sum("co2e_t").alias("total"), F.sum("own_share").alias("known"))
    gaps = known.join(sectors, "actor_id").join(leaves, ["actor_id", "year", "sector"], "left_anti")
    return gaps.select("actor_id", "year", "sector",
                       (F.col("total") * F.col("share") / F.col("known")).alias("estimate"), "share", "method",
                       F.col("basis_rows").cast("bigint").alias("basis_rows"))


def position_minutes(coordinates: Column) -> Column:
    """Coordinates written as 'ddmmN dddmmE' as a struct of ``lat`` and ``lon`` in minutes of arc.

    South and west are negative.  NULL for any other form and for values out of range.
    """
    part = lambda k: F.regexp_extract(coordinates, r"^([0-9]{2})([0-9]{2})([NS]) ([0-9]{3})([0-9]{2})([EW])\z", k)
    number = lambda k: F.try_to_number(part(k), F.lit("999")).cast("int")
    lat, lon = number(1) * 60 + number(2), number(4) * 60 + number(5)
    valid = (number(2) < 60) & (number(5) < 60) & (lat <= 90 * 60) & (lon <= 180 * 60)
    return F.when(valid, F.struct(F.when(part(3) == "S", -lat).otherwise(lat).alias("lat"),
                                  F.when(part(6) == "W", -lon).otherwise(lon).alias("lon")))


def nearest_reporting_city(cities: DataFrame, reporters: DataFrame) -> DataFrame:
    """For each city that reports no emissions, the nearest one that does and its distance.

    ``cities`` has ``id`` and ``coordinates``; ``reporters`` has the ``actor_id`` of everyone
    who reports.  Cities without usable coordinates take no part.
    """
    placed = cities.select("id", position_minutes(F.col("coordinates")).alias("p")).where("p IS NOT NULL")
    reports = reporters.select(F.col("actor_id").alias("id")).distinct().withColumn("reports", F.lit(True))
    placed = cut_lineage(placed.select("id", "p.*").join(reports, "id", "left"))
    silent = placed.where("reports IS NULL")
    return (silent.join(nearest_sites(silent, placed.where("reports")), ["lat", "lon"])
            .select("id", "nearest_id", "distance_km"))


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def approx_city_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct location codes per country (0.6% standard error sketch)."""
    return approx_city_counts(Tables(spark, root).location_codes)


def approx_reporters_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting actors per year and source."""
    return approx_reporters(Tables(spark, root).emission_facts)


def emission_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of reported totals per year."""
    from ghgledger.plans.facts import reported_totals
    t = Tables(spark, root)
    return emission_percentiles(reported_totals(t.total_facts, t.data_sources))


def emission_driver_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-linear least-squares fit of emissions on population, wealth and energy intensity."""
    from ghgledger.plans.analysis import kaya_factors_job
    return log_linear_fit(kaya_factors_job(spark, root))


def emissions_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's reported emissions projected to 2030 from its linear trend."""
    from ghgledger.plans.facts import reported_totals
    t = Tables(spark, root)
    return linear_forecast(reported_totals(t.total_facts, t.data_sources))


def impute_missing_sectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated CO2e for leaf sectors an actor skipped in years it reported others."""
    from ghgledger.plans.actors import all_actors_of
    from ghgledger.plans.facts import _co2e, sector_catalog
    t = Tables(spark, root)
    catalog, _ = sector_catalog(t.emission_categories)
    return impute_missing_sectors(_co2e(t), catalog, all_actors_of(t))


def nearest_reporting_city_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest city with emission figures for each city without, as a basis for estimates."""
    from ghgledger.plans.actors import choose_locations, countries_of, known_parent_ids, subdivisions_of
    from ghgledger.plans.facts import resolved_emissions
    t = Tables(spark, root)
    known = known_parent_ids(countries_of(t), subdivisions_of(t))
    cities = choose_locations(t.location_codes, known, ["id"], ("coordinates",))
    return nearest_reporting_city(cities, resolved_emissions(t.emission_facts))
