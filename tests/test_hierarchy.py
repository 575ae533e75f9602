import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ghgledger.operators.hierarchy import (HierarchyCycleError, ancestor_closure, climb, edges_within,
                                           find_cycles)
from ghgledger.plans.hierarchy import actor_chains, parent_first_order


def brute_closure(links):
    """Shortest distances by walking every chain in Python."""
    nodes = {c for c, _ in links}
    parents = {}
    for c, p in links:
        if p is not None and p in nodes:
            parents.setdefault(c, set()).add(p)
    out = {}
    for n in nodes:
        frontier, seen, d = {n}, {n: 0}, 0
        while frontier:
            d += 1
            nxt = set()
            for x in frontier:
                for p in parents.get(x, ()):
                    if p not in seen:
                        seen[p] = d
                        nxt.add(p)
            frontier = nxt
        for a, dist in seen.items():
            out[(a, n)] = dist
    return out


def closure_of(spark, links):
    df = spark.createDataFrame(links, "id string, is_part_of string")
    closure, cycles = ancestor_closure(df.select("id"), df)
    return ({(r.ancestor_id, r.id): r.distance for r in closure.collect()},
            {r.id: r.cycle_length for r in cycles.collect()})


def test_closure_with_cycle_orphan_and_self_parent(spark):
    links = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"),  # zz is not a node
             ("x", "y"), ("y", "x"), ("s", "s"), ("t", "x")]
    got, cycles = closure_of(spark, links)
    assert got == brute_closure(links)
    assert got[("a", "c")] == 2 and ("zz", "d") not in got
    assert cycles == {"x": 2, "y": 2, "s": 1}


def test_closure_multi_parent_keeps_shortest(spark):
    links = [("r", None), ("m", "r"), ("k", "m"), ("k", "r")]
    got, _ = closure_of(spark, links)
    assert got[("r", "k")] == 1


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=2, max_value=30), st.integers(min_value=0, max_value=10**6))
def test_closure_matches_brute_force_on_random_graphs(spark, n, seed):
    rng = random.Random(seed)
    links = [(f"n{i}", (f"n{rng.randrange(n)}" if rng.random() < 0.8 else None)) for i in range(n)]
    got, _ = closure_of(spark, links)
    assert got == brute_closure(links)


def walk_order(rows):
    """The export order by its definition: sorted walk, unseen ancestors first."""
    by_id = {r[0]: r for r in rows}
    emitted, order = set(), []
    for r in sorted(rows, key=lambda r: (r[2].encode(), r[0].encode())):
        chain, cur = [], r[0]
        while cur in by_id and cur not in emitted and cur not in chain:
            chain.append(cur)
            cur = by_id[cur][1]
        for x in reversed(chain):
            emitted.add(x)
            order.append(x)
    return order


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=1, max_value=40), st.integers(min_value=0, max_value=10**6))
def test_parent_first_order_matches_sequential_walk(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        parent = f"s{rng.randrange(i)}" if i and rng.random() < 0.7 else rng.choice(["CC", "DD"])
        rows.append((f"s{i}", parent, "adm2" if parent.startswith("s") else "adm1"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id string, is_part_of string, type string")
    got = {r.id: r.position for r in parent_first_order(df).collect()}
    expected = walk_order(rows)
    assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1])] == expected
    assert sorted(got.values()) == list(range(1, n + 1))


def test_parent_first_order_fails_on_cycle(spark):
    df = spark.createDataFrame([("a", "b", "adm2"), ("b", "a", "adm2"), ("c", "XX", "adm1")],
                               "id string, is_part_of string, type string")
    with pytest.raises(HierarchyCycleError) as err:
        parent_first_order(df)
    assert err.value.ids == ["a", "b"]


def test_chains_skip_actors_below_a_cycle(spark):
    actors = spark.createDataFrame(
        [("E", None, "planet"), ("C", "E", "country"), ("c1", "C", "city"),
         ("x", "y", "city"), ("y", "x", "city"), ("z", "x", "city")],
        "id string, is_part_of string, type string")
    paths, looping = actor_chains(actors)
    got = {r.id: (r.path, r.depth, r.top_id, r.top_type) for r in paths.collect()}
    assert got["c1"] == (["E", "C", "c1"], 2, "E", "planet")
    assert set(got) == {"E", "C", "c1"}
    assert {r.id for r in looping.collect()} == {"x", "y", "z"}


def test_grouped_walk_shares_null_group_edges(spark):
    starts = spark.createDataFrame([(1, "a"), (2, "a")], "g long, id string")
    edges = spark.createDataFrame([(1, "a", "b"), (None, "b", "a")], "g long, child string, parent string")
    walk = climb(starts, edges, group="g")
    assert {(r.g, r.id, r.cycle_length) for r in walk.cycles.collect()} == {(1, "a", 2)}
    assert edges_within is not None


def test_deep_chain_and_many_paths(spark):
    chain = spark.createDataFrame([(f"n{i}", f"n{i + 1}" if i < 300 else None) for i in range(301)],
                                  "id string, is_part_of string")
    closure, cycles = ancestor_closure(chain.select("id"), chain)
    assert closure.count() == 301 * 302 // 2 and cycles.isEmpty()
    assert closure.where("id = 'n0' and ancestor_id = 'n300'").first().distance == 300
    # 14 levels of two ids, each part of both ids above: 2 ** 14 paths, 28 ancestors.
    rows = [("s", f"a1{k}") for k in "xy"] + [(f"a{i}{k}", f"a{i + 1}{m}") for i in range(1, 14) for k in "xy" for m in "xy"]
    web = spark.createDataFrame(rows + [("a14x", None), ("a14y", None)], "id string, is_part_of string")
    closure, _ = ancestor_closure(web.select("id"), web)
    assert closure.where("id = 's' and ancestor_id != 's'").count() == 28


def test_cycles_within_groups(spark):
    edges = spark.createDataFrame([(1, "a", "b"), (None, "b", "c"), (1, "c", "a"), (2, "c", "c"), (2, "a", "b")],
                                  "g long, child string, parent string")
    starts = spark.createDataFrame([(g, i) for g in (1, 2) for i in "abc"], "g long, id string")
    found = {(r.g, r.id): r.cycle_length for r in find_cycles(starts, edges, "g").collect()}
    assert found == {(1, "a"): 3, (1, "b"): 3, (1, "c"): 3, (2, "c"): 1}
