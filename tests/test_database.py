"""The whole database on small rows made up for the tests: each key, dependents, circles and CSV folders."""

import os

from pyspark.sql import functions as F

from ghgledger.plans import database
from ghgledger.plans.database import TABLES

VALUES = {"string": "x", "double": 1.5, "int": 2001, "bigint": 7, "timestamp_ntz": None}


def rows(spark, **changes):
    """One good row in each table, whose id is the table's name; ``changes`` replaces values by table."""
    out = {}
    for name, table in TABLES.items():
        row = {c: VALUES[kind] for c, kind in table.columns.items()} | {"id": name}
        row |= {c: target if target != name else None for c, target in table.keys.items()}
        row |= {c: values[0] for c, values in table.allowed.items()} | changes.get(name, {})
        schema = ", ".join(f"{c} {'string' if isinstance(row[c], str) else kind}" for c, kind in table.columns.items())
        out[name] = spark.createDataFrame([tuple(row[c] for c in table.columns)], schema)
    return out


def set_aside(spark, given):
    stored, aside = database.check_database(spark, given)
    found = {(r.table, r.id): r.broken for r in aside.collect()}
    assert all(stored[name].count() == given[name].count() - sum(t == name for t, _ in found) for name in {t for t, _ in found})
    return found


KEYS = [(name, c) for name, table in TABLES.items() for c in table.keys]


def test_tables_come_after_those_they_refer_to():
    order = list(TABLES)
    assert all(order.index(target) <= order.index(name) for name, table in TABLES.items() for target in table.keys.values())
    assert len(KEYS) == 21


def test_every_key_is_checked(spark):
    given = rows(spark)
    for name, column in KEYS:
        bad = given[name].where(F.col("id") == name).withColumns({"id": F.lit(column), column: F.lit("nowhere")})
        given[name] = given[name].unionByName(bad)
    # A row below one that is set aside goes too, whatever else it refers to.
    low = given["emissions"].where("id = 'emissions'").withColumns({"id": F.lit("low"), "actor_id": F.lit("sovereign_code")})
    given["emissions"] = given["emissions"].unionByName(low)
    assert set_aside(spark, given) == {**{key: True for key in KEYS}, ("emissions", "low"): False}


def test_circles_dependents_and_values(spark):
    given = rows(spark, population={"population": "7.5"}, targets={"baseline_year": "20x5"}, gdp={"gdp": None})
    # b and c are each other's parents, d is below them; e and f are each other's sovereigns, which is fine.
    links = [("b", "c", None), ("c", "b", None), ("d", "c", None), ("e", None, "f"), ("f", "e", "e"), ("g", None, "d")]
    more = spark.createDataFrame([(i, "n", p, "city", s, None) for i, p, s in links], given["actor"].schema)
    given["actor"] = given["actor"].unionByName(more)
    found = set_aside(spark, given)
    assert found == {("population", "population"): True, ("targets", "targets"): True, ("gdp", "gdp"): True,
                     **{("actor", i): False for i in "bcdg"}}


def test_tables_are_loaded_from_csv_folders(spark, scratch):
    files = {"one": {"datasource": "id,name\ns1,\"a\nb\"\n", "gas": "id,name\nCO2,Carbon\n", "actor": "id,name,type\nNA,Namibia,country\n"},
             "two": {"population": "id,actor_id,year,population,datasource_id\np1,NA,2001,3000000000,s1\np2,ZZ,2001,5,s1\n",
                     "datasource": "name,id\nlater,s1\n", "notes": "x\n1\n"}, "unlisted": {"gas": "id,name\nCH4,Methane\n"}}
    for source, tables in files.items():
        os.makedirs(f"{scratch}/{source}")
        for name, text in tables.items():
            with open(f"{scratch}/{source}/{name}.csv", "w") as f:
                f.write(text)
    with open(f"{scratch}/manifest.txt", "w") as f:
        f.write("one\ntwo\n")
    aside = database.write_database(spark, database.folder_rows(spark, scratch, f"{scratch}/manifest.txt"), f"{scratch}/db")
    assert [(r.table, r.id, r.rules) for r in aside.collect()] == [("population", "p2", ["foreign_key actor_id"])]
    read = lambda name: spark.read.parquet(f"{scratch}/db/{name}").collect()
    assert read("population")[0].population == 3_000_000_000 and read("population")[0].created_at is not None
    assert read("datasource")[0].name == "a\nb" and [r.id for r in read("gas")] == ["CO2"] and read("emissions") == []
