"""Data-quality rules as DataFrames of violations.

Every rule returns rows ``(table, id, batch_id, rule, column, value)``: one per
offending value, so a batch reports all its problems at once instead of
stopping at the first bad row.  Reference checks are anti-joins against the
referenced ids; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("table", "id", "batch_id", "rule", "column", "value")
VIOLATION_SCHEMA = ("table string, id string, batch_id bigint, rule string, column string, "
                    "value string")


def _rows(df: DataFrame, table: str, rule: str, column: str, value) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.col("id"),
                     F.col("batch_id").cast("bigint").alias("batch_id"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column"), value.cast("string").alias("value"))


def required_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per NULL in a required column (value NULL)."""
    entries = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    missing = df.select("id", "batch_id", F.explode(F.array_compact(entries)).alias("_col"))
    return missing.select(F.lit(table).alias("table"), "id",
                          F.col("batch_id").cast("bigint").alias("batch_id"),
                          F.lit("required").alias("rule"), F.col("_col").alias("column"),
                          F.lit(None).cast("string").alias("value"))


def enum_violations(df: DataFrame, table: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``allowed`` (exact match)."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    return _rows(bad, table, "enum", column, F.col(column))


def missing_reference_violations(df: DataFrame, table: str, column: str, targets: DataFrame,
                                 rule: str = "foreign_key") -> DataFrame:
    """Non-NULL values of ``column`` that are not an ``id`` of ``targets``."""
    keys = targets.select(F.col("id").alias("_ref")).distinct()
    refs = df.where(F.col(column).isNotNull()).withColumn("_ref", F.col(column))
    bad = refs.join(keys, "_ref", "left_anti")
    return _rows(bad, table, rule, column, F.col(column))


def flag_rows(df: DataFrame, required: Sequence[str] = (), allowed: dict[str, Sequence[str]] | None = None,
              parsed: dict[str, Column] | None = None,
              references: dict[str, DataFrame] | None = None,
              unknown: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``_found`` to every row: its own violations as (rule, column, value).

    All rules are checked in one pass.  ``references`` maps a column to the ``id`` values
    it may hold, ``unknown`` to those it holds although they don't exist (see
    :func:`unknown_references`); each costs one lookup join, which keeps every row once.
    """
    entry = lambda rule, c, value: F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column"),
                                            value.cast("string").alias("value"))
    found = [F.when(F.col(c).isNull(), entry("required", c, F.lit(None))) for c in required]
    for c, values in (allowed or {}).items():
        found.append(F.when(~F.col(c).isin(*values), entry("enum", c, F.col(c))))
    for c, number in (parsed or {}).items():
        found.append(F.when(F.col(c).isNotNull() & number.isNull(), entry("type", c, F.col(c))))
    flagged = df
    for c, ids in [*(references or {}).items(), *(unknown or {}).items()]:
        listed = ids.select(F.col("id").alias(f"_k_{c}"), F.lit(True).alias(f"_ok_{c}")).distinct()
        flagged = flagged.join(listed, F.col(c) == F.col(f"_k_{c}"), "left")
        wrong = F.col(f"_ok_{c}").isNotNull() if c in (unknown or {}) else F.col(f"_ok_{c}").isNull()
        found.append(F.when(F.col(c).isNotNull() & wrong, entry("foreign_key", c, F.col(c))))
    none = F.array().cast("array<struct<rule:string,column:string,value:string>>")
    return flagged.select(*df.columns, (F.array_compact(F.array(*found)) if found else none).alias("_found"))


def unknown_references(tables: Sequence[DataFrame], column: str, ids: DataFrame) -> DataFrame:
    """Distinct values of ``column`` in any of ``tables`` that are no ``id`` of ``ids``.

    Only distinct values are shuffled, so a key that most rows name costs no more than a rare one.
    """
    used = [df.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct() for df in tables]
    return reduce(DataFrame.unionByName, used).distinct().join(ids.select("id"), "id", "left_anti")


def listed_violations(flagged: DataFrame, table: str) -> DataFrame:
    """The violations found by :func:`flag_rows`, one row each."""
    each = flagged.select("id", F.col("batch_id").cast("bigint").alias("batch_id"), F.explode("_found").alias("_v"))
    return each.select(F.lit(table).alias("table"), "id", "batch_id", "_v.*")


def union_violations(spark, parts: Sequence[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], VIOLATION_SCHEMA)
    for p in parts:
        out = out.unionByName(p.select(*VIOLATION_COLUMNS))
    return out.distinct()
