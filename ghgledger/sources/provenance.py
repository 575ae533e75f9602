"""Provenance rows describing where a table's rows come from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.session import work_dir
from ghgledger.sources.tables import read_table


SOURCE_PARTS = "publisher string, dataset string, name string, published string, version string, url string"


def source_records(parts: DataFrame) -> DataFrame:
    """One ``data_sources`` row with id ``publisher:dataset`` for each row of :data:`SOURCE_PARTS`."""
    return parts.select(
        F.concat_ws(":", "publisher", "dataset").alias("id"), "name", "publisher",
        F.to_timestamp_ntz("published", F.lit("yyyy-MM-dd")).alias("published_date"), "version", "url")


def source_record(spark: SparkSession, publisher: str, dataset: str, name: str,
                  published: str | None = None, version: str | None = None,
                  url: str | None = None) -> DataFrame:
    """One ``data_sources`` row with id ``publisher:dataset``.

    ``published`` is a ``yyyy-MM-dd`` date read into a timestamp without zone; any other
    text is refused.
    """
    if published is not None and date.fromisoformat(published).isoformat() != published:
        raise ValueError(f"not a date of the form yyyy-mm-dd: {published}")
    return source_records(spark.createDataFrame([(publisher, dataset, name, published, version, url)], SOURCE_PARTS))


def source_record_job(spark: SparkSession, root: str) -> DataFrame:
    """Make the provenance row of every listed source from its parts, and write them."""
    listed = read_table(spark, root, "data_sources").where(F.col("id").rlike("(?s)^[^:]+:.+"))
    parts = F.split("id", ":", 2)
    out = f"{work_dir(spark, 'sources')}/data_sources"
    source_records(listed.select(parts[0].alias("publisher"), parts[1].alias("dataset"), "name",
                                 F.date_format("published_date", "yyyy-MM-dd").alias("published"), "version", "url")).write.parquet(out)
    return spark.read.parquet(out)
