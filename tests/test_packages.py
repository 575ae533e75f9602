"""Country packages: which rows they hold, and what is read back, on small invented rows."""

import datetime as dt
import os

from ghgledger.plans.packages import package_rows, publish_packages, read_packages

ACTORS = "id string, name string, is_part_of string, type string, sovereign_code string, datasource_id string"
FACTS = "id string, actor_id string, emissions double, datasource_id string, batch_id bigint, submitted_at timestamp"
SOURCES = "id string, name string, published_date timestamp_ntz"


def test_rows_read_back_from_their_package(spark, scratch):
    at = lambda day: dt.datetime(2024, 1, day, 10, 30, 0, 123456)
    actors = [("EARTH", "Earth", None, "planet", None, None), ("NA", "Namibia", None, "country", None, "iso"),
              ("NA1", 'A "quoted", name', "NA", "city", None, "loc"), ("NA1", "  two\nlines ", "NA", "city", None, "loc"),
              ("NAX", "null", "NA1", "city", "NA", "gone"), ("FR", "France", None, "country", None, "iso"),
              ("LOOP", "Loop", "LOOP", "city", None, "loc"), ("FR", "France", None, "country", None, "iso")]
    facts = [("f1", "NAX", 1.5, "rep", 1, at(1)), ("f1", "FR", 0.1 + 0.2, "rep", 2, at(2)), ("f2", "NAX", None, "rep", 1, at(1)),
             ("f3", "nobody", -1e-300, None, 1, at(3)), ("007", "NA", 1e22, "iso", 1, at(3))]
    sources = [("iso", "", dt.datetime(2020, 1, 1)), ("loc", "Places", None), ("rep", "Reports", None), ("idle", "Idle", None)]
    tables = package_rows(spark.createDataFrame(actors, ACTORS), {"facts": spark.createDataFrame(facts, FACTS)},
                          spark.createDataFrame(sources, SOURCES), spark.createDataFrame([("NA",), ("FR",), ("DE",)], "id string"))
    folder = os.path.join(scratch, "packages")
    publish_packages(spark, tables, folder)
    read = lambda name, schema: sorted((tuple(r) for r in read_packages(spark, folder, name, schema).collect()), key=str)
    home = {"EARTH": "other", "LOOP": "other", "FR": "FR"}
    assert read("actor", ACTORS) == sorted(((home.get(r[0], "NA"), *r) for r in set(actors)), key=str)
    assert read("facts", FACTS) == sorted(
        [("FR", *facts[1]), ("NA", *facts[2]), ("other", *facts[3]), ("NA", *facts[4])], key=str)
    named = {(p, s) for p, s, *_ in read("datasource", SOURCES)}
    assert named == {("NA", "iso"), ("NA", "loc"), ("NA", "rep"), ("FR", "iso"), ("FR", "rep"), ("other", "loc")}
    assert all(name is None for _, s, name, _ in read("datasource", SOURCES) if s == "iso")
    assert {d for d in os.listdir(folder) if d.startswith("run=")} and os.path.isdir(
        os.path.join(folder, next(d for d in os.listdir(folder) if d.startswith("run=")), "package=NA", "table=facts"))
    # A new publication replaces all packages; one that stopped before its manifest isn't seen.
    publish_packages(spark, {name: df.where("package = 'FR'") for name, df in tables.items()}, folder)
    tables["actor"].write.partitionBy("package").csv(f"{folder}/run=stopped")
    assert {p for p, *_ in read("actor", ACTORS)} == {"FR"}
    publish_packages(spark, {name: df.limit(0) for name, df in tables.items()}, os.path.join(scratch, "none"))
    assert read_packages(spark, os.path.join(scratch, "none"), "actor", ACTORS).isEmpty()
