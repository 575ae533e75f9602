"""The whole database: eleven tables whose keys and references all hold.

:data:`TABLES` describes every table once; load order, row checks and reference checks follow
from it.  Rows that can't be stored are set aside with the rules they break, and so are the rows
that depend on them; everything else is stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.functions.columns import normalize_nulls, parse_decimal, parse_integer
from ghgledger.operators.audit import stamp_audit
from ghgledger.operators.dedupe import keep_first, latest_version, nulls_last
from ghgledger.operators.hierarchy import shortest_pairs
from ghgledger.operators.violations import flag_rows
from ghgledger.plans.actors import all_actors_of
from ghgledger.plans.facts import sector_catalog
from ghgledger.schemas import ACTOR_TYPES, INDICATORS, STORED_TARGET_TYPE, TARGET_TYPES
from ghgledger.session import cut_lineage, work_dir
from ghgledger.sources.files import read_csv_strings, read_manifest
from ghgledger.sources.tables import Tables


@dataclass(frozen=True)
class Table:
    """Columns with their types, those that must be filled, allowed values, and what each key refers to."""

    columns: dict[str, str]
    required: tuple[str, ...] = ("id",)
    keys: dict[str, str] = field(default_factory=dict)
    allowed: dict[str, Sequence[str]] = field(default_factory=dict)
    #: The key that places a row under another of its table; its chains must end.
    parent: str | None = None


def _series(column: str, kind: str) -> Table:
    """A yearly figure for an actor."""
    columns = {"id": "string", "actor_id": "string", "year": "int", column: kind, "datasource_id": "string"}
    return Table(columns, tuple(columns), {"actor_id": "actor", "datasource_id": "datasource"})


#: All tables, each after those that it refers to.
TABLES = {
    "datasource": Table({"id": "string", "name": "string", "publisher": "string", "published_date": "timestamp_ntz",
                         "version": "string", "url": "string"}),
    "gas": Table({"id": "string", "name": "string"}, ("id", "name")),
    "gwp": Table({"id": "string", "name": "string", "gwp100": "double", "gas_id": "string", "datasource_id": "string"},
                 ("id", "name"), {"gas_id": "gas", "datasource_id": "datasource"}),
    "sector": Table({"id": "string", "name": "string", "parent_id": "string", "level": "int", "datasource_id": "string"},
                    keys={"parent_id": "sector", "datasource_id": "datasource"}, parent="parent_id"),
    "actor": Table({"id": "string", "name": "string", "is_part_of": "string", "type": "string", "sovereign_code": "string",
                    "datasource_id": "string"}, ("id", "name", "type"),
                   {"is_part_of": "actor", "sovereign_code": "actor", "datasource_id": "datasource"},
                   {"type": ACTOR_TYPES}, parent="is_part_of"),
    "emissionstotalexlulucf": Table(
        {"id": "string", "actor_id": "string", "year": "int", "emissions": "double", "units": "string", "datasource_id": "string"},
        ("id", "actor_id", "year", "emissions", "units", "datasource_id"), {"actor_id": "actor", "datasource_id": "datasource"}),
    "energyconsumption": _series("consumption", "double"),
    "gdp": _series("gdp", "double"),
    "population": _series("population", "bigint"),
    "targets": Table({"id": "string", "actor_id": "string", "target_type": "string", "target_value": "double",
                      "baseline_year": "int", "target_year": "int", "url": "string", "datasource_id": "string"},
                     ("id", "actor_id", "target_type", "target_value", "baseline_year", "target_year", "url", "datasource_id"),
                     {"actor_id": "actor", "datasource_id": "datasource"}, {"target_type": TARGET_TYPES}),
    "emissions": Table({"id": "string", "actor_id": "string", "year": "int", "sector": "string", "gas_id": "string",
                        "emissions": "double", "units": "string", "datasource_id": "string"},
                       ("id", "actor_id", "year", "sector", "emissions", "units", "datasource_id"),
                       {"actor_id": "actor", "sector": "sector", "gas_id": "gas", "datasource_id": "datasource"}),
}


def _typed(df: DataFrame, column: str, kind: str) -> Column:
    """A column as its table stores it; NULL where the value doesn't fit the type."""
    text = dict(df.dtypes)[column] == "string"
    if kind == "double":
        return parse_decimal(column) if text else F.col(column).cast(kind)
    if kind == "int":
        return parse_integer(column) if text else F.col(column).try_cast(kind)
    if kind == "bigint":
        number = parse_decimal(column) if text else F.col(column)
        return F.when(number == F.floor(number), number.try_cast(kind))
    return F.col(column) if kind == "string" else F.col(column).try_cast(kind)


def _first_row(df: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """One row per id: the first by ``order``, then the smallest, column by column with NULL last."""
    return keep_first(df, ["id"], [*order, *(x for c in df.columns if c != "id" for x in (nulls_last(F.col(c)), F.col(c)))])


def delivered_rows(t: Tables) -> dict[str, DataFrame]:
    """One row per id of every table, from the published lists and all deliveries.

    Of a fact the latest version counts.  A listed actor comes before a submitted one.
    """
    sectors, _ = sector_catalog(t.emission_categories)
    listed = all_actors_of(t).withColumn("batch_id", F.lit(None).cast("bigint"))
    actors = listed.withColumn("_rank", F.lit(0)).unionByName(t.actor_submissions.withColumn("_rank", F.lit(1)))
    indicators = normalize_nulls(t.indicator_values)
    value = {"energyconsumption": "consumption", "gdp": "gdp", "population": "population"}
    return {
        "datasource": _first_row(normalize_nulls(t.data_sources)),
        "gas": _first_row(normalize_nulls(t.gwp_factors.select(F.col("gas_id").alias("id"), F.col("gas_name").alias("name")))),
        "gwp": _first_row(normalize_nulls(t.gwp_factors.select("id", "name", "gwp100", "gas_id", "datasource_id"))),
        "sector": _first_row(normalize_nulls(sectors.select("id", "name", "parent_id", "level"))),
        "actor": _first_row(normalize_nulls(actors), [F.col("_rank"), nulls_last(F.col("batch_id")), F.col("batch_id")]),
        "emissionstotalexlulucf": latest_version(normalize_nulls(t.total_facts)),
        **{name: latest_version(indicators.where(F.col("indicator") == name)).withColumnRenamed("value", value[name])
           for name in INDICATORS},
        "targets": latest_version(normalize_nulls(t.target_facts)),
        "emissions": latest_version(normalize_nulls(t.emission_facts)),
    }


def folder_rows(spark: SparkSession, folder: str, manifest: str) -> dict[str, DataFrame]:
    """One row per id of every table that has CSV files in the source folders of a manifest.

    Files are named after their table; columns bind by name, and optional ones may be missing.
    Of rows with the same id that of the source listed first counts.
    """
    found: dict[str, list[DataFrame]] = {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for rank, source in enumerate(read_manifest(spark, manifest)):
        for name in TABLES:
            file = path(f"{folder.rstrip('/')}/{source}/{name}.csv")
            if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file):
                found.setdefault(name, []).append(read_csv_strings(spark, file.toString()).withColumn("_rank", F.lit(rank)))
    union = lambda a, b: a.unionByName(b, allowMissingColumns=True)
    return {name: _first_row(normalize_nulls(reduce(union, parts)), [F.col("_rank")]) for name, parts in found.items()}


def check_database(spark: SparkSession, rows: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Find the largest set of rows that can be stored together.

    ``rows`` has one row per id for each table; missing tables are empty and missing columns NULL.
    Returns the stored rows by table, and those set aside as ``table``, ``id``, ``broken`` and
    ``rules``.  ``broken`` rows fail by themselves or name an id that nobody delivered; the others
    only depend on rows set aside ('dependent') or lie on a circle of parents ('acyclic').
    """
    given = {}
    for name, table in TABLES.items():
        df = rows.get(name, spark.createDataFrame([], "id string"))
        absent = {c: F.lit(None).cast(kind) for c, kind in table.columns.items() if c not in df.columns}
        given[name] = cut_lineage(df.withColumns(absent).select(*table.columns))
    stored, lost, aside = {}, {}, []
    for name, table in TABLES.items():
        df = given[name]
        parsed = {c: _typed(df, c, kind) for c, kind in table.columns.items() if kind not in ("string", "timestamp_ntz")}
        flagged = flag_rows(df, table.required, table.allowed, parsed,
                            {c: given[target].select("id").where("id IS NOT NULL") for c, target in table.keys.items()})
        for c, target in table.keys.items():
            if target != name:
                gone = lost[target].select(F.col("id").alias(f"_gone_{c}"))
                flagged = flagged.join(gone, F.col(c) == F.col(f"_gone_{c}"), "left")
        outside = [F.col(f"_gone_{c}").isNotNull() for c, target in table.keys.items() if target != name]
        flagged = cut_lineage(flagged.select(*df.columns, "_found", reduce(Column.__or__, outside, F.lit(False)).alias("_dependent")))
        gone = flagged.where((F.size("_found") > 0) | F.col("_dependent")).select("id")
        circles = None
        if table.parent:
            circles = _circles(flagged, table.parent)
            gone = _with_dependents(flagged, gone.unionByName(circles).distinct(), [c for c, target in table.keys.items() if target == name])
        lost[name] = gone = cut_lineage(gone.distinct())
        missing = flagged.where(F.col("id").isNull()).withColumn("_circle", F.lit(False))
        named = flagged.join(gone, "id", "left_semi")
        named = (named.join(circles.withColumn("_circle", F.lit(True)), "id", "left") if circles is not None
                 else named.withColumn("_circle", F.lit(False)))
        broken, circle = F.size("_found") > 0, F.coalesce("_circle", F.lit(False))
        rules = F.concat(F.transform("_found", lambda v: F.concat_ws(" ", v["rule"], v["column"])),
                         F.when(circle, F.array(F.lit("acyclic"))).otherwise(F.array().cast("array<string>")),
                         F.when(~broken & ~circle, F.array(F.lit("dependent"))).otherwise(F.array().cast("array<string>")))
        aside.append(named.unionByName(missing).select(F.lit(name).alias("table"), "id", broken.alias("broken"), rules.alias("rules")))
        kept = flagged.where(F.col("id").isNotNull()).join(gone, "id", "left_anti")
        stored[name] = kept.select(*(_typed(df, c, kind).alias(c) for c, kind in table.columns.items()))
    stored["targets"] = stored["targets"].withColumn("target_type", F.lit(STORED_TARGET_TYPE))
    return stored, reduce(DataFrame.unionByName, aside)


def _circles(rows: DataFrame, parent: str) -> DataFrame:
    """Ids whose parents lead back to them.  Only rows that have both a parent and children can."""
    links = rows.where(F.col(parent).isNotNull()).select(F.col("id").alias("child"), F.col(parent).alias("parent"))
    inner = links.join(links.select(F.col("parent").alias("child")).distinct(), "child", "left_semi")
    return cut_lineage(shortest_pairs(inner).where("id = ancestor_id").select("id").distinct())


def _with_dependents(rows: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``gone`` and all ids that refer to them over any number of steps."""
    links = reduce(DataFrame.unionByName, (rows.where(F.col(c).isNotNull()).select("id", F.col(c).alias("_to")) for c in keys))
    links = cut_lineage(links.where("id IS NOT NULL"))
    every = latest = cut_lineage(gone)
    while not latest.isEmpty():
        further = links.join(latest.select(F.col("id").alias("_to")), "_to", "left_semi").select("id").distinct()
        latest = cut_lineage(further.join(every, "id", "left_anti"))
        every = cut_lineage(every.unionByName(latest))
    return every


def write_database(spark: SparkSession, rows: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the tables, with audit times, and ``set_aside`` as new Parquet folders; returns what was set aside."""
    stored, aside = check_database(spark, rows)
    for name, df in stored.items():
        none = F.lit(None).cast("timestamp")
        stamp_audit(df.withColumns({"created_at": none, "updated_at": none})).write.parquet(f"{folder}/{name}")
    aside.write.parquet(f"{folder}/set_aside")
    return spark.read.parquet(f"{folder}/set_aside")


def build_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Build all tables from everything delivered; returns the rows that can't be stored."""
    aside = write_database(spark, delivered_rows(Tables(spark, root)), work_dir(spark, "database"))
    return aside.select("table", "id", "broken")
