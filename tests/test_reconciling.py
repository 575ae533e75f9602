"""Reconciled figures against repeated proportional fitting, and repaired names against all comparisons."""

import random

from ghgledger.plans.reconciling import reconcile_figures
from ghgledger.plans.repairing import closest_names

PARENT = {"1": "M.0.EL", "1.A": "1", "1.A.1": "1.A", "1.A.2": "1.A", "1.B": "1", "2": "M.0.EL", "2.A": "2", "M.0.EL": "0"}


def above(sector):
    chain = []
    while sector in PARENT:
        sector = PARENT[sector]
        chain.append(sector)
    return chain


def fitted(figures, total, rounds=3000):
    """Scale the parts beneath each sum, and all parts to the total, again and again."""
    sums = {s for s in figures if any(s in above(x) for x in figures)}
    parts = {s: v for s, v in figures.items() if s not in sums}
    goals = [(total, list(parts))] + [(figures[s], [p for p in parts if s in above(p)]) for s in sums]
    if min([total, *figures.values()]) < 0:
        return None
    for _ in range(rounds):
        for goal, members in goals:
            now = sum(parts[p] for p in members)
            if (goal > 0) != (now > 0):
                return None
            for p in members if now else []:
                parts[p] *= goal / now
    off = max(abs(sum(parts[p] for p in m) - goal) / (goal or 1) for goal, m in goals)
    # Fitting can approach sums that only a factor of zero would meet.
    gone = any(v > 0 and parts[s] < 1e-3 * v for s, v in figures.items() if s in parts)
    return parts if off < 1e-6 and not gone else None


def test_figures_meet_sums_and_total_like_repeated_fitting(spark):
    rng = random.Random(5)
    cases = {("total only", 2000): ({}, 5.0), ("zeros", 2000): ({"1.A": 0.0, "2": 4.0}, 8.0),
             ("negative", 2000): ({"1.A": -1.0, "2": 4.0}, 8.0), ("zero total", 2000): ({"2": 4.0}, 0.0),
             ("all zero", 2000): ({"1": 0.0, "1.A": 0.0}, 0.0),
             ("sums agree", 2000): ({"1": 6.0, "1.A": 1.0, "1.B": 1.0, "2": 4.0, "2.A": 8.0}, 10.0),
             ("sums disagree", 2000): ({"1": 6.0, "1.A": 1.0, "2": 4.0, "2.A": 8.0}, 11.0)}
    sectors = [s for s in PARENT if s != "M.0.EL"]
    for k in range(60):
        chosen = rng.sample(sectors, rng.randint(1, len(sectors)))
        # A sum is usually above what is beneath it, as in real reports.
        size = {s: rng.choice([0, 1, 2, 5]) * 8.0 ** (4 - len(s.split("."))) for s in chosen}
        cases[f"a{k}", 2001] = (size, rng.choice([700.0, 9000.0]))
    figures = [(a, y, s, v) for (a, y), (f, _) in cases.items() for s, v in f.items()]
    extra = [("a1", 2001, "0", 1e6), ("a1", 2001, "unknown", 1e6), ("no total", 2001, "1", 3.0)]
    co2e = spark.createDataFrame(figures + extra, "actor_id string, year int, sector string, co2e_t double")
    totals = spark.createDataFrame([(a, y, t) for (a, y), (_, t) in cases.items()] + [("no total", 2001, None)],
                                   "actor_id string, year int, emissions double")
    tree = [(s, s, 0) for s in PARENT] + [(a, s, d + 1) for s in PARENT for d, a in enumerate(above(s))]
    got = {}
    closure = spark.createDataFrame(tree, "ancestor_id string, id string, distance int")
    for r in reconcile_figures(co2e, closure, totals).collect():
        got.setdefault((r.actor_id, r.year), {})[r.sector] = r
    assert set(got) == {k for k, (f, _) in cases.items() if f}
    outcomes = set()
    for key, rows in got.items():
        given, total = cases[key]
        want = fitted(given, total)
        outcomes.add(want is not None)
        assert all(r.possible == (want is not None) for r in rows.values()), (key, given, total, want)
        assert all(r.given == given[s] for s, r in rows.items())
        if want is None:
            assert all(r.adjusted is None for r in rows.values())
        else:
            assert set(rows) == set(want)
            assert all(abs(r.adjusted - want[s]) <= 1e-5 * max(1.0, want[s]) for s, r in rows.items()), (key, given, total)
    assert outcomes == {True, False}


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_equal_all_comparisons(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abé𝒳") for _ in range(rng.randint(0, 9)))
    official = [(rng.choice(["NA", "DE"]), word()) for _ in range(250)] + [("DE", "aaaaaaaaaaaa"), ("DE", "aaaaaaaaaaaa")]
    entries = [(rng.choice(["NA", "DE", "XX"]), word()) for _ in range(250)] + [
        ("DE", "aaaaaaaaaaaaaa"), ("DE", "bbaaaaaaaaaa"), ("DE", "aaaaaaaaaaaaaaa"), ("NA", None), (None, "ab")]
    got = closest_names(spark.createDataFrame(entries, "country string, entry string"),
                        spark.createDataFrame(official, "country string, name string")).collect()
    assert len(got) == len(set(entries))
    for r in got:
        near = {} if r.entry is None else {n: changes(r.entry, n) for c, n in official if c == r.country}
        best = min(near.values(), default=9)
        names = sorted(n for n, d in near.items() if d == best) if best <= 2 else []
        assert (r.distance, r.closest, r.n_closest) == ((best, names[0], len(names)) if names else (None, None, 0)), r
