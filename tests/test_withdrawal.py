"""Withdrawn sources against a plain walk to the fixed point, on small invented rows."""

import random
from collections import Counter

from ghgledger.plans import withdrawal
from ghgledger.plans.withdrawal import withdrawal_impact

ACTORS = "id string, name string, is_part_of string, sovereign_code string, datasource_id string"


def walk(actors, facts, sources):
    out = Counter()
    actors, facts = set(actors), set(facts)
    for s in sources:
        lost = {r for r in actors if r[4] == s}
        while True:
            gone = {r[0] for r in actors} - {r[0] for r in actors - lost}
            more = {r for r in actors if r[2] in gone or r[3] in gone} - lost
            if not more:
                break
            lost |= more
        for r in lost:
            out[s, "actor", r[4] == s] += 1
        for f in facts:
            if f[2] == s or f[1] in gone:
                out[s, "facts", f[2] == s] += 1
    return out


def test_equals_a_walk_to_the_fixed_point(spark):
    rng = random.Random(3)
    ids, sources = [f"a{i}" for i in range(60)], ["s1", "s2", "s3", "idle"]
    source = lambda: rng.choice(["s1", "s2", "s3", "unlisted", None])
    # Some ids have several rows, some parents don't exist, and circles occur.
    actors = [(rng.choice(ids[:50]), rng.choice("xy"), rng.choice([None, *ids]), rng.choice([None] * 60 + ids), source())
              for _ in range(70)]
    actors += actors[:5]
    facts = [(f"f{i}", rng.choice(ids), source()) for i in range(200)]
    facts += facts[:20]
    got = withdrawal_impact(spark.createDataFrame(actors, ACTORS),
                            {"facts": spark.createDataFrame(facts, "id string, actor_id string, datasource_id string")},
                            spark.createDataFrame([(s,) for s in sources], "id string")).collect()
    found = Counter()
    for r in got:
        assert r.n_own + r.n_dependent > 0
        found[r.datasource_id, r.table, True] += r.n_own
        found[r.datasource_id, r.table, False] += r.n_dependent
    expected = walk(actors, facts, sources)
    assert +found == +expected and any(not own for _, _, own in expected)


def test_empty_tables_lose_nothing(spark):
    none = spark.createDataFrame([], ACTORS)
    facts = spark.createDataFrame([("f", "nobody", None)], "id string, actor_id string, datasource_id string")
    assert withdrawal_impact(none, {"facts": facts}, spark.createDataFrame([("s",)], "id string")).isEmpty()


def test_rounds_leave_out_actors_that_no_row_names(spark, monkeypatch):
    sizes, cut = [], withdrawal.cut_lineage

    def counted(df):
        out = cut(df)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(withdrawal, "cut_lineage", counted)
    chain = [(f"n{i}", "n", f"n{i - 1}" if i else None, None, "other" if i else "s") for i in range(5)]
    cities = [(f"c{i}", "c", "n4", None, "s") for i in range(100)]
    _, gone = withdrawal.withdrawn_actors(spark.createDataFrame(chain + cities, ACTORS), spark.createDataFrame([("s",)], "id string"))
    assert gone.count() == 105
    # All rows are written once at the start and twice at the end, however many levels there are.
    assert sum(n >= 100 for n in sizes) <= 3
