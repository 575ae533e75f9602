"""Reported totals over time, on small invented rows."""

import datetime as dt
import random

from ghgledger.plans.facts import reported_totals
from ghgledger.plans.history import preferred_over_time, reported_total_history
from pyspark.sql import functions as F

FACTS = ("id string, actor_id string, year int, emissions double, units string, datasource_id string, "
         "batch_id bigint, submitted_at timestamp")
SOURCES = "id string, published_date timestamp"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_corrections_end_and_resume_a_total(spark):
    row = lambda id, at, value, actor="A", unit="tCO2e", source="s", batch=1: (id, actor, 2020, value, unit, source, batch, day(at))
    facts = spark.createDataFrame([
        row("x", 1, 5.0), row("x", 2, 5.0), row("x", 3, None), row("x", 5, 5.0), row("x", 7, 5.0, unit="kt"),
        row("x", 8, 6.0, actor="B"), row("x", 8, 7.0, actor="B", batch=2), row("x", 8, 7.0, actor="B", batch=2),
    ], FACTS)
    sources = spark.createDataFrame([("s", None)], SOURCES)
    got = {tuple(r) for r in reported_total_history(facts, sources).collect()}
    assert got == {("A", 2020, day(1), day(3), 5.0, "s"), ("A", 2020, day(5), day(7), 5.0, "s"),
                   ("B", 2020, day(8), None, 7.0, "s")}
    assert reported_total_history(facts.limit(0), sources).isEmpty()


def test_open_spans_are_todays_totals(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/total_facts.parquet")
    sources = spark.read.parquet(f"{data_dir}/sf0.001/data_sources.parquet")
    now = reported_total_history(facts, sources).where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert sorted(map(str, now.collect())) == sorted(map(str, reported_totals(facts, sources).collect()))


def test_preferred_spans_equal_a_walk_through_all_moments(spark):
    rng = random.Random(7)
    spans = []
    for key in range(6):
        for _ in range((1, 2, 3, 17, 40, 90)[key]):
            a = rng.randrange(100)
            spans.append((key, a, a + 1 + rng.randrange(60), rng.randrange(1000), rng.randrange(3)))
    df = spark.createDataFrame(spans, "k int, valid_from int, valid_to int, rank int, v int")
    got = preferred_over_time(df, ["k"], [F.col("rank")], ["v"]).collect()
    at = {(r.k, m): r.v for r in got for m in range(r.valid_from, r.valid_to)}
    assert sum(r.valid_to - r.valid_from for r in got) == len(at)
    expected = {}
    for k, a, b, rank, v in spans:
        for m in range(a, b):
            expected[k, m] = min(expected.get((k, m), (rank, v)), (rank, v))
    assert at == {place: v for place, (_, v) in expected.items()}
    # Neighbouring rows differ, so each is as long as it can be.
    assert all(at.get((r.k, r.valid_to)) != r.v for r in got)
