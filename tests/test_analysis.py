"""Reported totals beside indicators of earlier years, against brute force on rows made up for the test."""

import random

from ghgledger.plans import analysis


def test_latest_context_equals_brute_force(spark):
    r = random.Random(5)
    # One actor holds most of the rows.
    keys = sorted({(r.choice(["AA", "AA", "AA", "BB", "CC"]), r.randint(1990, 2024)) for _ in range(90)})
    wide = {k: tuple(r.choice([None, 0.0, float(r.randint(1, 99))]) for _ in range(3)) for k in keys[::2]}
    totals = {k: r.choice([None, 10.0, -3.0]) for k in {(a, y + r.randint(0, 9)) for a, y in keys} | {("DD", 2000)}}
    totals_df = spark.createDataFrame([(*k, e) for k, e in totals.items()], "actor_id string, year int, emissions double")
    wide_df = spark.createDataFrame([(*k, *v) for k, v in wide.items()],
                                    "actor_id string, year int, population double, gdp double, energy double")
    got = {(x.actor_id, x.year): x for x in analysis.totals_with_latest_context(totals_df, wide_df).collect()}
    assert set(got) == {k for k, e in totals.items() if e is not None}
    for (actor, year), row in got.items():
        for i, name in enumerate(("population", "gdp", "energy")):
            known = [(y, v[i]) for (a, y), v in wide.items() if a == actor and year - 5 <= y <= year and v[i] is not None]
            assert (row[f"{name}_year"], row[name]) == max(known, default=(None, None))
        assert row.per_capita == (row.emissions / row.population if row.population else None)
        assert row.per_gdp == (row.emissions / row.gdp if row.gdp else None)
    same_year = {(x.actor_id, x.year): x.population for x in analysis.kaya_factors(totals_df, wide_df).collect()}
    assert all(same_year[k] == x.population for k, x in got.items() if x.population_year == k[1])
    older = analysis.kaya_factors(totals_df, wide_df, max_age=5)
    assert {(x.actor_id, x.year): x.population for x in older.where("emissions IS NOT NULL").collect()} == {
        k: x.population for k, x in got.items()}
