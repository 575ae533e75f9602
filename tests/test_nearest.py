"""Nearest reporting cities against comparing every pair of positions."""

import random

import numpy as np

from pyspark.sql import functions as F

from ghgledger.operators.nearest import closest_rows, nearest_sites
from ghgledger.plans.estimates import nearest_reporting_city

CITY = "id string, coordinates string"


def written(lat, lon):
    return (f"{abs(lat) // 60:02}{abs(lat) % 60:02}{'S' if lat < 0 else 'N'} "
            f"{abs(lon) // 60:03}{abs(lon) % 60:02}{'W' if lon < 0 else 'E'}")


def unit(positions):
    lat, lon = np.radians(np.array(positions, float).reshape(-1, 2).T / 60)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def kilometres(a, b):
    chord = np.linalg.norm(unit(a)[:, None] - unit(b)[None], axis=2)
    return 2 * 6371 * np.arcsin(np.minimum(chord / 2, 1))


def check(spark, silent, reporting):
    rows = [(f"q{i}", written(*p)) for i, p in enumerate(silent)] + [(f"r{i}", written(*p)) for i, p in enumerate(reporting)]
    reports = spark.createDataFrame([(f"r{i}",) for i in range(len(reporting))] * 2, "actor_id string")
    got = {r.id: r for r in nearest_reporting_city(spark.createDataFrame(rows, CITY), reports).collect()}
    assert len(got) == len(silent)
    far = kilometres(silent, reporting)
    for i, row in enumerate(far):
        found = got[f"q{i}"]
        assert abs(found.distance_km - row.min()) < 1e-5 * max(1, row.min() / 1000)
        assert row[int(found.nearest_id[1:])] <= row.min() + 1e-3


def test_equals_all_pairs_everywhere(spark):
    rng = random.Random(4)
    anywhere = lambda: (rng.randint(-5400, 5400), rng.randint(-10800, 10800))
    around = lambda lat, lon: (lat + rng.randint(-90, 90), lon + rng.randint(-90, 90))
    edges = [(5400, 0), (-5400, 77), (5399, 10800), (0, -10800), (3, 10799), (0, 0), (0, 0)]
    check(spark, [anywhere() for _ in range(300)] + [around(2900, 700) for _ in range(100)] + edges,
          [anywhere() for _ in range(40)] + [around(2900, 700) for _ in range(150)] + [(1, -10790), (0, 0)])


def test_one_cluster_seen_from_far_away(spark):
    cluster = [(lat, lon) for lat in range(-40, 41, 4) for lon in range(-40, 41, 4)]
    check(spark, [(0, 10800), (5400, 0), (-3000, -9000), (10, 700)], cluster)


def test_unusable_coordinates_take_no_part(spark):
    bad = [None, "", "9001N 00000E", "4560N 00000E", "0000N 18001E", "4530N 0000E", "4530N 00000E\n", "x4530N 00000E"]
    rows = [(f"b{i}", c) for i, c in enumerate(bad)] + [("q", "4530N 00000E"), ("r", "4530N 00000E"), ("s", None)]
    cities = spark.createDataFrame(rows, CITY)
    reports = spark.createDataFrame([("r",), ("s",), ("b0",), ("elsewhere",)], "actor_id string")
    assert [tuple(r) for r in nearest_reporting_city(cities, reports).collect()] == [("q", "r", 0.0)]
    assert nearest_reporting_city(cities, reports.where("false")).collect() == []


def test_searches_keep_only_near_sites():
    rng = np.random.default_rng(5)
    places = unit(rng.integers(2000, 2128, (3000, 2)))
    # Far sites in large number, and many at one position.
    sites = unit(np.concatenate([rng.integers(1900, 2200, (2000, 2)), np.full((500, 2), 2050), rng.integers(-5400, 0, (3000, 2))]))
    row, square = closest_rows(places, sites)
    every = ((places[:, None] - sites[None]) ** 2).sum(axis=2)
    assert np.allclose(square, every.min(axis=1), rtol=0, atol=1e-18)
    assert np.allclose(every[np.arange(len(places)), row], square, rtol=0, atol=1e-18)


def test_only_sites_within_reach_go_to_an_area(spark):
    # A dense grid of places and sites: shuffled rows stay near the number of sites.
    grid = spark.range(1 << 18).selectExpr("cast(id % 512 as int) lat", "cast(id div 512 as int) lon", "id")
    places, sites = grid.where("id % 3 > 0"), grid.where("id % 3 = 0").selectExpr("lat", "lon", "cast(id as string) id")
    got = nearest_sites(places, sites).agg(F.count(F.lit(1)).alias("n"), F.max("distance_km").alias("far")).first()
    assert got.n == places.count() and got.far < 1.9
