"""Download packages: one folder of CSV tables per country, listed in a manifest.

Layout under the published folder::

    run=<name>/package=<code>/table=<name>/*.csv     headered CSV, possibly in several files
    manifest/run=<name>/*.csv                        package, table, run, published_at

Readers go by the newest manifest, which is written last.  A new publication thus replaces the
packages of the one before at once, and one that stopped half-way is never seen.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.operators.dedupe import latest_version
from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.plans.actors import all_actors_of
from ghgledger.plans.hierarchy import actor_chains
from ghgledger.session import cut_lineage, work_dir
from ghgledger.sources.files import READ_OPTIONS, WRITE_OPTIONS
from ghgledger.sources.tables import Tables

FACT_TABLES = ("emission_facts", "total_facts", "target_facts", "indicator_values")

#: The package of everything that no listed country contains.
OTHER = "other"


def package_rows(actors: DataFrame, facts: dict[str, DataFrame], sources: DataFrame, countries: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table with the ``package`` that they belong to.

    An actor belongs to the country (an ``id`` of ``countries``) at the top of its chain, a fact to its
    actor's package.  Of each fact the latest version counts.  Sources go into every package that names them.
    """
    actors = cut_lineage(actors.distinct())
    listed = bounded_broadcast(countries.select(F.col("id").alias("top_id"), F.col("id").alias("package")).distinct())
    home = cut_lineage(actor_chains(actors)[0].join(listed, "top_id").select("id", "package"))
    place = F.coalesce("package", F.lit(OTHER)).alias("package")
    out = {"actor": cut_lineage(actors.join(home, "id", "left").select(place, *actors.columns))}
    for name, df in facts.items():
        latest = latest_version(df).select(*df.columns)
        out[name] = cut_lineage(latest.join(home.withColumnRenamed("id", "actor_id"), "actor_id", "left").select(place, *df.columns))
    named = reduce(DataFrame.unionByName, (df.select("package", F.col("datasource_id").alias("id")).distinct() for df in out.values()))
    out["datasource"] = cut_lineage(named.distinct().join(bounded_broadcast(sources), "id").select("package", *sources.columns))
    return out


def publish_packages(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write ``tables``, whose rows carry their ``package``, as the new packages of ``folder``.

    Large packages are written by several tasks, small ones share a task.
    """
    run = uuid.uuid4().hex
    listed = []
    for name, df in tables.items():
        text = df.select("package", F.lit(name).alias("table"), *(F.col(c).cast("string") for c in df.columns if c != "package"))
        (text.hint("rebalance", F.col("package")).write.mode("append").partitionBy("package", "table")
         .options(**WRITE_OPTIONS).csv(f"{folder}/run={run}"))
        listed.append(df.select("package", F.lit(name).alias("table")).distinct())
    manifest = reduce(DataFrame.unionByName, listed).select(
        "package", "table", F.lit(run).alias("run"), F.current_timestamp().cast("string").alias("published_at"))
    manifest.coalesce(1).write.options(**WRITE_OPTIONS).csv(f"{folder}/manifest/run={run}")


def published_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of each package of the newest publication: ``package``, ``table`` and ``run``."""
    rows = spark.read.schema("package string, table string, run string, published_at string").options(**READ_OPTIONS).csv(
        f"{folder}/manifest/*")
    newest = rows.agg(F.max(F.struct(F.col("published_at").cast("timestamp"), "run")).alias("newest")).select("newest.run")
    return rows.join(F.broadcast(newest), "run", "left_semi").select("package", "table", "run")


def read_packages(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """One table of all packages published last, with its ``package``; empty text is NULL.

    ``schema`` gives the columns in their published order.
    """
    kinds = spark.createDataFrame([], schema).dtypes
    run = published_manifest(spark, folder).where(F.col("table") == table).select("run").first()
    if run is None:
        return spark.createDataFrame([], f"package string, {schema}")
    text = ", ".join(f"`{c}` string" for c, _ in kinds)
    rows = (spark.read.schema(f"{text}, package string").options(**READ_OPTIONS, basePath=f"{folder}/run={run.run}")
            .csv(f"{folder}/run={run.run}/package=*/table={table}"))
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    return rows.select("package", *(filled(c).cast(kind).alias(c) for c, kind in kinds))


def publish_country_packages_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish a package per country; returns the rows and ids of each table, read back from the packages."""
    t = Tables(spark, root)
    tables = package_rows(all_actors_of(t), {name: getattr(t, name) for name in FACT_TABLES}, t.data_sources,
                          t.country_codes.select(F.col("country_code_alpha2").alias("id")))
    folder = work_dir(spark, "packages")
    publish_packages(spark, tables, folder)
    counts = []
    for name, df in tables.items():
        schema = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes if c != "package")
        counts.append(read_packages(spark, folder, name, schema).groupBy("package").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")).select(
            "package", F.lit(name).alias("table"), "n_rows", "n_ids"))
    return reduce(DataFrame.unionByName, counts)
