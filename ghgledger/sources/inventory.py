"""National inventories published as wide CSV files, with one column for each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.plans.facts import TONNES
from ghgledger.session import cut_lineage
from ghgledger.sources.files import read_csv_strings


def harmonize_inventory(spark: SparkSession, path: str, source_id: str, countries: DataFrame, sectors: DataFrame,
                        gases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Emission rows of an inventory, and the lines set aside with the reason.

    A line has ``area`` (three-letter country code), ``category``, ``entity`` (gas),
    ``unit`` and a column for every year.  It is set aside whole if its area is not the
    code of exactly one country, or if its category, gas or unit is unknown.
    ``countries`` is the country list; ``sectors`` and ``gases`` have ``id``.
    """
    lines = read_csv_strings(spark, path)
    years = [c for c in lines.columns if c.isdigit()]
    areas = bounded_broadcast(countries.groupBy(F.col("country_code_alpha3").alias("area")).agg(
        F.count(F.lit(1)).alias("_countries"), F.min("country_code_alpha2").alias("actor_id")))
    listed = lambda ids, name: bounded_broadcast(
        ids.select(F.col("id").alias(name), F.lit(True).alias(f"_{name}")).distinct())
    scale = F.element_at(F.create_map(*(F.lit(x) for pair in TONNES.items() for x in pair)), F.col("unit"))
    checked = (lines.join(areas, "area", "left").join(listed(sectors, "category"), "category", "left")
               .join(listed(gases, "entity"), "entity", "left")
               .withColumn("reason", F.when(F.coalesce("_countries", F.lit(0)) != 1, "unknown area")
                           .when(F.col("_category").isNull(), "unknown category")
                           .when(F.col("_entity").isNull(), "unknown gas").when(scale.isNull(), "unknown unit")))
    checked = cut_lineage(checked)
    figures = F.array(*(F.struct(F.lit(int(y)).alias("year"), F.col(f"`{y}`").try_cast("double").alias("value"))
                        for y in years))
    rows = (checked.where("reason IS NULL").withColumn("_figure", F.explode(figures)).where("_figure.value IS NOT NULL")
            .select(F.concat_ws(":", F.lit(source_id), "actor_id", "_figure.year", "category", "entity", "unit").alias("id"),
                    "actor_id", F.col("_figure.year").alias("year"), F.col("category").alias("sector"),
                    F.col("entity").alias("gas_id"), (F.col("_figure.value") * scale).alias("emissions"),
                    F.lit("t").alias("units"), F.lit(source_id).alias("datasource_id")))
    return rows, checked.where("reason IS NOT NULL").select(*lines.columns, "reason")
