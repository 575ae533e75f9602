import math
import random

import numpy as np

from ghgledger.plans.estimates import (
    approx_city_counts,
    emission_percentiles,
    linear_forecast,
    log_linear_fit,
)


def test_log_linear_fit_matches_least_squares(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        pop, gpc, epg = rng.uniform(1e3, 1e7), rng.uniform(100, 5e4), rng.uniform(0.1, 10)
        em = math.exp(0.3 + 0.9 * math.log(pop) + 0.5 * math.log(gpc) + 1.1 * math.log(epg)
                      + rng.gauss(0, 0.2))
        rows.append((f"a{i}", 2000, em, pop, gpc, epg))
    rows.append(("neg", 2000, -1.0, 5.0, 5.0, 5.0))  # not positive: left out
    df = spark.createDataFrame(rows, "actor_id string, year int, emissions double, "
                                     "population double, gdp_per_capita double, energy_per_gdp double")
    got = {r.term: (r.coefficient, r.n_rows, r.r2) for r in log_linear_fit(df).collect()}
    x = np.array([[1, math.log(p), math.log(g), math.log(e)] for _, _, _, p, g, e in rows[:-1]])
    y = np.array([math.log(r[2]) for r in rows[:-1]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for term, b in zip(["intercept", "population", "gdp_per_capita", "energy_per_gdp"], beta):
        assert abs(got[term][0] - b) <= 1e-6 * max(1.0, abs(b))
        assert got[term][1] == 300 and abs(got[term][2] - r2) < 1e-9


def test_linear_forecast_matches_polyfit(spark):
    rows = [("A", y, 100.0 + 3.5 * (y - 2000) + ((y * 7) % 5)) for y in range(2000, 2012)]
    rows += [("B", y, 1.0) for y in range(2000, 2004)]  # too few years
    df = spark.createDataFrame(rows, "actor_id string, year int, emissions double")
    got = linear_forecast(df).collect()
    assert [r.actor_id for r in got] == ["A"]
    b, a = np.polyfit([r[1] for r in rows[:12]], [r[2] for r in rows[:12]], 1)
    assert abs(got[0].slope - b) < 1e-6 * abs(b)
    assert abs(got[0].forecast_2030 - (a + b * 2030)) < 1e-6 * abs(a + b * 2030)
    assert got[0].n_years == 12 and got[0].last_year == 2011


def test_distinct_estimate_within_bound(spark):
    rows = [("AA", f"L{i:05d}") for i in range(20000)] + [("AA", "")] + [("BB", None), ("BB", "")]
    rows += [("CC", f"L{i % 50}") for i in range(500)]
    df = spark.createDataFrame(rows, "country string, location string")
    got = {r.country: r.est_locations for r in approx_city_counts(df).collect()}
    assert abs(got["AA"] - 20000) <= 0.05 * 20000
    assert got["BB"] == 0 and abs(got["CC"] - 50) <= 2.5


def test_percentiles_are_nearest_rank_for_small_years(spark):
    values = [float(v) for v in [5, 1, 9, 3, 7, 2, 8]]
    df = spark.createDataFrame([(2000, f"a{i}", v) for i, v in enumerate(values)],
                               "year int, actor_id string, emissions double")
    r = emission_percentiles(df).collect()[0]
    s = sorted(values)
    rank = lambda p: s[math.ceil(p * len(s)) - 1]
    assert (r.n_actors, r.p50, r.p90, r.p99) == (7, rank(0.5), rank(0.9), rank(0.99))


def test_distinct_estimates_within_five_percent_of_every_group(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from ghgledger.plans.estimates import approx_city_counts, approx_reporters
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        rows = spark.read.parquet(os.path.join(data_dir, scale, "location_codes.parquet"))
        exact = rows.groupBy("country").agg(F.count_distinct(F.nullif("location", F.lit(""))).alias("n"))
        got = approx_city_counts(rows).join(exact, "country")
        assert got.where("abs(est_locations - n) > 0.05 * n").count() == 0
        facts = spark.read.parquet(os.path.join(data_dir, scale, "emission_facts.parquet"))
        exact = facts.groupBy("year", F.col("datasource_id").alias("source")).agg(F.count_distinct("actor_id").alias("n"))
        got = approx_reporters(facts).join(exact.withColumnRenamed("year", "y"), F.expr("year = y and datasource_id <=> source"))
        assert got.count() == exact.count() and got.where("abs(est_actors - n) > 0.05 * n").count() == 0
