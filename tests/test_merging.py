"""Merge lists followed to their ends, on small rows made up for the test."""

import random

from ghgledger.plans.merging import merge_actors


def test_merges_are_followed_and_no_fact_is_lost(spark, scratch):
    chain = [(f"a{i}", f"a{i + 1}") for i in range(45)]
    merges = [*chain, ("b", "a7"), ("x", "y"), ("y", "z"), ("z", "x"), ("w", "x"), ("s", "s"), (None, "a1"), ("q", None)]
    random.Random(3).shuffle(merges)
    ids = sorted({i for pair in merges for i in pair if i})
    facts = [(i, 2000 + k % 2, float(k)) for k, i in enumerate(ids * 2)] + [("b", 2000, -1.0)] * 2 + [(None, 2000, 5.0)]
    got = merge_actors(spark.createDataFrame(merges, "old_id string, new_id string"), spark.createDataFrame([(i, "n") for i in ids], "id string, name string"),
                       {"facts": spark.createDataFrame(facts, "actor_id string, year int, value double")}, f"{scratch}/out")
    merged = {r.old_id: (r.final_id, r.n_facts) for r in got.collect()}
    assert merged == {**{old: ("a45", 2) for old, _ in chain}, "b": ("a45", 3)}
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}").collect()
    assert sorted(r.old_id for r in read("circles")) == ["s", "w", "x", "y", "z"]
    assert sorted(r.id for r in read("actor")) == sorted(set(ids) - set(merged))
    assert sorted(map(str, read("facts"))) == sorted(
        str(r) for r in spark.createDataFrame([(merged.get(i, (i,))[0], y, v) for i, y, v in facts], "actor_id string, year int, value double").collect())
