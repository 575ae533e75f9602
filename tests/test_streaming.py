import os

from pyspark.sql import functions as F

from ghgledger.session import small_broadcasts
from ghgledger.streaming import jobs
from ghgledger.streaming.jobs import (
    append_emissions,
    compact,
    harmonize_cities_stream,
    latest_indicators_stream,
    maintained_totals,
    quarantined_emissions,
    source_year_totals_stream,
    stored_cities,
    stored_emissions,
    stored_indicators,
)

IND = ("id string, indicator string, year int, actor_id string, value double, "
       "datasource_id string, batch_id long, submitted_at timestamp")


def rows(spark):
    import datetime as dt
    t = lambda d: dt.datetime(2024, 1, d)
    return spark.createDataFrame([
        ("i1", "gdp", 2000, "NA", 1.0, "s", 1, t(1)),
        ("i2", "gdp", 2000, "NA", 2.0, "s", 2, t(5)),   # newer value for the same key
        ("i3", "gdp", 2000, "NA", 9.0, "s", 3, t(3)),   # arrives last but is older
        ("i4", "gdp", 2001, "NA", None, "s", 1, t(1)),  # no value: ignored
        ("i5", "population", 2000, "NA", 7.0, "s", 1, t(2)),
        ("i6", "population", 2000, "NA", 8.0, "s", 2, t(2)),  # same time, larger batch wins
    ], IND)


def run_split(spark, df, base, order, n, job):
    landing = os.path.join(base, "landing")
    ranked = df.orderBy(*order).collect()
    chunk = (len(ranked) + n - 1) // n
    for i in range(n):
        part = ranked[i * chunk:(i + 1) * chunk]
        if part:
            spark.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        job(stream, os.path.join(base, "store"), os.path.join(base, "checkpoint"))
    return os.path.join(base, "store")


def test_latest_indicator_independent_of_split_and_arrival(spark, scratch):
    df = rows(spark)
    results = []
    for k, (order, n) in enumerate([(["id"], 1), (["id"], 3), (["batch_id", "id"], 6)]):
        store = run_split(spark, df, os.path.join(scratch, str(k)), order, n,
                          latest_indicators_stream)
        results.append(sorted(tuple(r) for r in stored_indicators(spark, store).collect()))
    assert results[0] == results[1] == results[2]
    got = {(r[2], r[1]): (r[4], r[5]) for r in results[0]}
    assert got == {("gdp", 2000): ("i2", 2.0), ("population", 2000): ("i6", 8.0)}


def test_rows_written_twice_and_compacted_stores_change_nothing(spark, scratch):
    df = rows(spark)
    store = run_split(spark, df, os.path.join(scratch, "twice"), ["id"], 2, latest_indicators_stream)
    once = sorted(tuple(r) for r in stored_indicators(spark, store).collect())
    # A lost checkpoint makes the stream write all its rows again.
    landing = os.path.join(scratch, "twice", "landing")
    again = spark.readStream.schema(df.schema).parquet(landing)
    latest_indicators_stream(again, store, os.path.join(scratch, "twice", "new checkpoint"))
    assert sorted(tuple(r) for r in stored_indicators(spark, store).collect()) == once
    smaller = os.path.join(scratch, "smaller")
    compact(spark, store, smaller, "indicators")
    assert spark.read.parquet(f"{smaller}/indicators").count() == len(once)
    assert sorted(tuple(r) for r in stored_indicators(spark, smaller).collect()) == once


def test_corrections_replace_earlier_contributions(spark, scratch):
    import datetime as dt
    schema = ("id string, actor_id string, year int, sector string, gas_id string, "
              "emissions double, units string, datasource_id string, batch_id long, "
              "submitted_at timestamp")
    df = spark.createDataFrame([
        ("e1", "NA", 2000, "1.A", "CO2", 10.0, "t", "s", 1, dt.datetime(2024, 1, 1)),
        ("e2", "NA", 2000, "1.B", "CO2", 5.0, "t", "s", 1, dt.datetime(2024, 1, 1)),
        ("e1", "NA", 2000, "1.A", "CO2", 12.0, "t", "s", 2, dt.datetime(2024, 2, 1)),
        ("e2", "NA", 2000, "1.B", "CO2", None, "t", "s", 3, dt.datetime(2024, 3, 1)),
        ("e1", "NA", 2000, "1.A", "CO2", 10.0, "t", "s", 1, dt.datetime(2024, 1, 1)),
    ], schema)
    got = [("s", 2000, "t", 12.0, 1)]
    # Late arrival: the newest versions come first, older copies after.
    for k, order in enumerate([["submitted_at", "batch_id"], [F.desc("submitted_at")]]):
        store = run_split(spark, df, os.path.join(scratch, f"state{k}"), order, 3,
                          source_year_totals_stream)
        assert [tuple(r) for r in maintained_totals(spark, store).collect()] == got


def test_first_location_row_wins_in_any_arrival_order(spark, scratch):
    known = spark.createDataFrame([("NA",)], "id string")
    df = spark.createDataFrame([
        ("NA", "WDH", "Unknown parent", "ZZ", 1, 3), ("NA", "WDH", "Windhoek", None, 1, 7), ("NA", "WDH", "Later", None, 1, 9),
    ], "country string, location string, name_ascii string, subdivision string, file_part int, line_no long")
    for k, order in enumerate((["line_no"], [F.desc("line_no")])):
        store = run_split(spark, df, os.path.join(scratch, str(k)), order, 3,
                          lambda s, st, ck: harmonize_cities_stream(s, known, st, ck))
        assert [(r.id, r.name) for r in stored_cities(spark, store).collect()] == [("NAWDH", "Windhoek")]


def test_invalid_rows_keep_their_own_violations(spark, scratch):
    import datetime as dt
    schema = ("id string, actor_id string, year int, sector string, gas_id string, "
              "emissions double, units string, datasource_id string, batch_id long, submitted_at timestamp")
    day = lambda d: dt.datetime(2024, 1, d)
    df = spark.createDataFrame([
        ("e1", "XX", 2000, "1.A", "CO2", 1.0, "t", "s", 1, day(1)),
        ("e1", "NA", 2000, "9.Z", "CO2", 2.0, "t", "s", 1, day(2)),
        ("e1", "NA", 2000, "1.A", "CO2", 3.0, "t", "s", 2, day(3)),
        ("e1", "NA", 2000, "1.A", "CO2", 4.0, "t", "s", 3, day(4)),
        (None, "NA", 2000, "1.A", "CO2", 5.0, "t", "s", 3, day(5)),
    ], schema)
    ids = lambda *v: spark.createDataFrame([(x,) for x in v], "id string")
    refs = {"actor_id": ids("NA"), "datasource_id": ids("s"), "sector": ids("1.A"), "gas_id": ids("CO2")}
    store = run_split(spark, df, scratch, ["submitted_at"], 2, lambda s, st, ck: append_emissions(s, refs, st, ck))
    assert [r.emissions for r in stored_emissions(spark, store).collect()] == [3.0]
    found = {(r.emissions, r.rule, r.column) for r in quarantined_emissions(spark, store).collect()}
    assert found == {(1.0, "foreign_key", "actor_id"), (2.0, "foreign_key", "sector"), (5.0, "required", "id")}


def test_emission_rows_are_not_shuffled_to_find_their_actors(spark):
    schema = jobs.EMISSION_SCHEMA
    row = lambda id, actor: (id, actor, 2020, "1", "CO2", 1.0, "t", "s", 1, None)
    rows = spark.createDataFrame([row("a", "X"), row("b", "Y"), row("c", None), row("d", "null")], schema)
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "id string")
    refs = {"actor_id": ids("X", "Z"), "datasource_id": ids("s").hint("broadcast"), "sector": ids("1").hint("broadcast"),
            "gas_id": ids("CO2").hint("broadcast")}
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        flagged = jobs._flag_emissions(rows, jobs.normalize_nulls(rows), refs)
        assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
        found = {r.id: [tuple(v)[:2] for v in r["_found"]] for r in flagged.collect()}
    finally:
        spark.conf.set(limit, before)
    assert found == {"a": [], "b": [("foreign_key", "actor_id")], "c": [("required", "actor_id")], "d": [("required", "actor_id")]}


def test_micro_batches_do_not_broadcast_known_ids(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/landing")
    before, plans = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), []

    def handle(batch, epoch):
        joined = batch.join(batch.sparkSession.range(1000), "id", "left_semi")
        plans.append(joined._jdf.queryExecution().executedPlan().toString())

    jobs.run_stream(spark.readStream.schema("id long").parquet(f"{scratch}/landing"), handle, f"{scratch}/checkpoint")
    assert len(plans) == 1 and "BroadcastHashJoin" not in plans[0]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_broadcast_limit_is_only_lowered(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        for own, within in (("10MB", "256k"), ("10485760b", "256k"), ("100k", "100k"), ("-1", "-1")):
            spark.conf.set(key, own)
            with small_broadcasts(spark):
                assert spark.conf.get(key) == within
            assert spark.conf.get(key) == own
    finally:
        spark.conf.set(key, before)
