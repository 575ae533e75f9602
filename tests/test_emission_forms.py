"""Common units, gas coverage, matching and estimates on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ghgledger.plans import estimates, facts, matching
from ghgledger.sources.provenance import source_record, source_record_job

ACTORS = "id string, name string, is_part_of string, type string"


def test_units_become_tonnes_and_equivalents(spark):
    rows = spark.createDataFrame(
        [("a", "CH4", 2.0, " kt"), ("b", "CH4", 5.0, "tCO2e"), ("c", None, 1.0, "t"), ("d", "CH4", 1.0, "KT"), ("e", "CH4", 1.0, None)],
        "id string, gas_id string, emissions double, units string").selectExpr(
            "*", "'x' actor_id", "2020 year", "'1' sector", "'s' datasource_id")
    gwp = spark.createDataFrame([("CH4", 28.0, "assess:fifth")], "gas_id string, gwp100 double, datasource_id string")
    done, aside = facts.harmonize_emissions(rows, gwp)
    assert {r.id: (r.emissions_t, r.co2e_t) for r in done.collect()} == {
        "a": (2000.0, 56000.0), "b": (None, 5.0), "c": (1.0, None)}
    assert sorted(r.id for r in aside.collect()) == ["d", "e"]


def test_gas_coverage_agrees_with_unexpected_gases(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = facts.sector_gas_coverage_job(spark, root)
    pairs = {(r.sector, g) for r in got.collect() for g in r.uncovered_gases}
    wrong = facts.unexpected_sector_gases_job(spark, root).collect()
    assert pairs == {(r.sector, r.gas_id) for r in wrong}
    assert got.agg(F.sum("n_uncovered_rows")).first()[0] == sum(r.n_rows for r in wrong)


def test_submissions_match_listed_places(spark):
    listed = spark.createDataFrame([("FR", "France", "EARTH", "country"), ("FRAAA", "Besançon", "FR-X", "city"),
                                    ("FRBBB", "Ville", "FR-X", "city"), ("FRCCC", "Ville", "FR-Y", "city")], ACTORS)
    sent = spark.createDataFrame([("f1", " FRANCE", None, "country"), ("f2", "besancon", "FR", "city"),
                                  ("f3", "Ville", "FR-X", "city"), ("f4", "Ville", "DE", "city")], ACTORS)
    got = matching.match_submitted_actors(sent.withColumn("batch_id", F.lit(1)), listed).collect()
    assert {(r.submitted_id, r.actor_id, r.same_parent, r.n_candidates) for r in got} == {
        ("f1", "FR", False, 1), ("f2", "FRAAA", False, 1), ("f3", "FRBBB", True, 2), ("f3", "FRCCC", False, 2)}


def test_hidden_figures_are_estimated(spark):
    shares = {"1": 0.5, "2": 0.3, "3": 0.2}
    rows = [("a", y, s, 100.0 * (y - 2000) * v) for y in (2001, 2002, 2003) for s, v in shares.items()
            if (y, s) not in ((2003, "2"), (2003, "3"))]
    co2e = spark.createDataFrame(rows, "actor_id string, year int, sector string, co2e_t double")
    catalog = spark.createDataFrame([(s, True) for s in shares], "id string, is_leaf boolean")
    actors = spark.createDataFrame([("a", "x", "p", "city")], ACTORS)
    got = {(r.year, r.sector): r.estimate for r in estimates.impute_missing_sectors(co2e, catalog, actors).collect()}
    # In 2003 only sector 1 reports: its average share over all years is (0.5 + 0.5 + 1) / 3.
    assert got == {(2003, "2"): pytest.approx(150 * 0.3 * 1.5), (2003, "3"): pytest.approx(150 * 0.2 * 1.5)}


def test_source_records_equal_the_listed_ones(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    same = ["id", "name", "version", "url"]
    listed = spark.read.parquet(os.path.join(root, "data_sources.parquet")).where("id like '_%:_%'")
    assert sorted(map(str, source_record_job(spark, root).select(same).collect())) == sorted(map(str, listed.select(same).collect()))
    with pytest.raises(ValueError):
        source_record(spark, "p", "d", "n", "2024-02-30")
