import math

import pytest

from ghgledger.plans.analysis import kaya_change_drivers
from ghgledger.plans.profiles import country_pledge_coverage
from ghgledger.plans.releases import city_release_changes


def test_effects_add_up_to_the_change(spark):
    def row(actor, year, pop, gdp, energy, carbon):
        return actor, year, pop * gdp * energy * carbon, pop, gdp, energy, carbon

    df = spark.createDataFrame([
        row("A", 2000, 10.0, 2.0, 3.0, 4.0), row("A", 2001, 10.0, -1.0, 3.0, 4.0), row("A", 2003, 12.0, 2.5, 2.0, 4.0),
        row("A", 2004, 6.0, 5.0, 2.0, 4.0), row("B", 2000, 1.0, 1.0, 1.0, 1.0),
    ], "actor_id string, year int, emissions double, population double, gdp_per_capita double, energy_per_gdp double, "
       "emissions_per_energy double")
    got = {r.year: r for r in kaya_change_drivers(df).collect()}
    assert set(got) == {2003, 2004} and got[2003].prev_year == 2000
    for r in got.values():
        effects = r.population_effect + r.wealth_effect + r.energy_effect + r.carbon_effect
        assert effects == pytest.approx(r.change, abs=1e-9) and r.carbon_effect == 0
    # Equal emissions: the effects cancel out.
    assert got[2004].change == 0 and got[2004].population_effect == pytest.approx(240 * math.log(0.5))


def test_pledges_inside_other_pledges_count_once(spark):
    parents = {"S": "C", "T": "S", "U": "C"}
    closure = [(k, k, 0) for k in "CSTU"]
    for k in parents:
        at, distance = k, 0
        while at in parents:
            at, distance = parents[at], distance + 1
            closure.append((at, k, distance))
    totals = [("C", 2010, 100.0, None), ("S", 2010, 30.0, None), ("T", 2010, None, 10.0), ("U", 2010, 5.0, None),
              ("C", 2020, 50.0, None), ("T", 2020, 8.0, None)]
    targets = [("S", 2005, 2015), ("T", 2005, 2030), ("U", None, 2030), ("C", 2020, 2030)]
    got = country_pledge_coverage(
        spark.createDataFrame(totals, "actor_id string, year int, reported double, computed double"),
        spark.createDataFrame(targets, "actor_id string, baseline_year int, target_year int"),
        spark.createDataFrame([("C", "country"), ("S", "adm1"), ("T", "city"), ("U", "city")], "id string, type string"),
        spark.createDataFrame(closure, "ancestor_id string, id string, distance int"))
    assert sorted(map(tuple, got.collect())) == [
        ("C", 2010, 100.0, False, 1, 30.0, 0.3), ("C", 2020, 50.0, True, 1, 8.0, 1.0)]


def test_swapping_releases_swaps_the_changes(spark):
    schema = "country string, location string, name_ascii string, subdivision string, file_part int, line_no long"
    old = spark.createDataFrame([("NA", "AAA", "Same", None, 1, 1), ("NA", "BBB", "Old name", None, 1, 2),
                                 ("NA", "CCC", "Gone", None, 1, 3)], schema)
    new = spark.createDataFrame([("NA", "AAA", "Same", None, 1, 1), ("NA", "BBB", "Name", None, 1, 2),
                                 ("NA", "DDD", None, None, 1, 3)], schema)
    known = spark.createDataFrame([("NA",)], "id string")
    facts = spark.createDataFrame([("f1", "NABBB"), ("f1", "NABBB"), ("f2", "NABBB")], "id string, actor_id string")
    there = {tuple(r) for r in city_release_changes(old, new, known, facts).collect()}
    assert there == {("NABBB", "changed", "Old name", "Name", "NA", "NA", 2), ("NACCC", "removed", "Gone", None, "NA", None, 0),
                     ("NADDD", "added", None, None, None, "NA", 0)}
    back = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r[0], back[r[1]], r[3], r[2], r[5], r[4], r[6]) for r in city_release_changes(new, old, known, facts).collect()} == there
