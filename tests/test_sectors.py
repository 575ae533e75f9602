from pyspark.sql import functions as F

from ghgledger.plans.facts import sector_ancestor_candidates, sector_catalog


def test_ancestor_chains_follow_dots_then_fixed_totals(spark):
    codes = ["1.A.1", "3.A.1", "0", "M.LULUCF", "3.B", "X", "M.AG.ELV", "2"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r.code: r.chain for r in df.select("code", sector_ancestor_candidates(F.col("code"))
                                              .alias("chain")).collect()}
    assert got == {"1.A.1": ["1.A", "1", "M.0.EL", "0"], "3.A.1": ["3.A", "M.AG", "M.0.EL", "0"],
                   "0": [], "M.LULUCF": ["0"], "3.B": ["3"], "X": [],
                   "M.AG.ELV": ["M.AG", "M.0.EL", "0"], "2": ["M.0.EL", "0"]}


def test_catalog_levels_stop_at_missing_codes(spark):
    rows = [("0", "all", "all"), ("M.0.EL", "no land", None), ("1", "energy", "CO2, CH4"),
            ("1.A", "fuel", ""), ("1.A.1", "power", "CO2 ,, CH4"), ("3", "left out", None),
            ("3.B", "orphan", None), ("7.C.2", "no parent row", "prose (with words)")]
    df = spark.createDataFrame(rows, "code string, description string, gases_covered string")
    catalog, closure = sector_catalog(df)
    got = {r.id: (r.parent_id, r.level, r.is_leaf, r.gases) for r in catalog.collect()}
    assert got == {
        "0": (None, 0, False, ["all"]), "M.0.EL": ("0", 1, False, []),
        "1": ("M.0.EL", 2, False, ["CO2", "CH4"]), "1.A": ("1", 3, False, []),
        "1.A.1": ("1.A", 4, True, ["CO2", "CH4"]), "3.B": ("3", 0, True, []),
        "7.C.2": ("7.C", 0, True, ["prose (with words)"])}
    pairs = {(r.ancestor_id, r.id): r.distance for r in closure.collect()}
    assert pairs[("0", "1.A.1")] == 4 and ("3", "3.B") not in pairs
