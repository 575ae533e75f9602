"""Finding repeated and equivalent places.

Candidate pairs are found by equi-joins on a blocking key (parent and normalized
name, or code), never by comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgledger.schemas import LOCATION_FIELDS
from ghgledger.sources.tables import Tables


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Location codes listed more than once, with how many versions they have."""
    loc = F.col("location")
    keyed = locations.where(loc.isNotNull() & (loc != "")).withColumn(
        "id", F.concat("country", "location"))
    g = keyed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_part").alias("n_file_parts"),
        F.count_distinct(F.struct(*LOCATION_FIELDS)).alias("n_versions"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"))
    return g.where(F.col("n_rows") >= 2)


def normalized_name(c) -> F.Column:
    """Name compared without case and surrounding spaces (accents still matter)."""
    return F.lower(F.trim(c))


def same_name_pairs(cities: DataFrame) -> DataFrame:
    """Pairs of distinct cities under one parent whose names match after normalizing."""
    c = cities.where(F.col("name").isNotNull()).select(
        "id", "is_part_of", normalized_name(F.col("name")).alias("key")).distinct()
    a, b = c.alias("a"), c.alias("b")
    pairs = a.join(b, [F.col("a.is_part_of") == F.col("b.is_part_of"),
                       F.col("a.key") == F.col("b.key"), F.col("a.id") < F.col("b.id")])
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                        F.col("a.is_part_of").alias("is_part_of"),
                        F.col("a.key").alias("name")).distinct()


def folded(c) -> F.Column:
    """Name compared without case, accents and surrounding spaces."""
    return F.collate(F.trim(c), "UNICODE_CI_AI")


def _places(actors: DataFrame) -> DataFrame:
    """The country that holds each actor (none for countries themselves) and its folded name."""
    within = F.when(F.col("type").isin("country", "territory"), F.lit("")).otherwise(
        F.substring("is_part_of", 1, 2))
    return actors.where(F.col("name").isNotNull() & within.isNotNull()).withColumns(
        {"country": within, "key": folded(F.col("name"))})


def match_submitted_actors(submissions: DataFrame, actors: DataFrame) -> DataFrame:
    """Submitted actors that denote a harmonized actor under another id.

    A match needs the same country, type and name apart from case and accents, and a
    different id.  ``match`` tells whether names are equal exactly, ``same_parent`` whether
    both lie under the same actor, and ``n_candidates`` how many actors a submission
    matches: over 1, the name alone does not settle it.
    """
    s = _places(submissions).select(
        "batch_id", F.col("id").alias("submitted_id"), F.col("name").alias("submitted_name"),
        "is_part_of", "type", "country", "key").dropDuplicates(
            ["batch_id", "submitted_id", "submitted_name", "is_part_of", "type"])
    a = _places(actors).select(F.col("id").alias("actor_id"), F.col("name").alias("actor_name"),
                               F.col("is_part_of").alias("_parent"), "type", "country", "key")
    j = s.join(a, ["country", "type", "key"]).where(F.col("submitted_id") != F.col("actor_id"))
    found = j.select("batch_id", "submitted_id", "submitted_name", "actor_id", "actor_name",
                     "is_part_of", "type",
                     F.when(F.col("submitted_name") == F.col("actor_name"), F.lit("exact_name"))
                     .otherwise(F.lit("folded_name")).alias("match"),
                     F.col("is_part_of").eqNullSafe(F.col("_parent")).alias("same_parent"))
    each = Window.partitionBy("batch_id", "submitted_id", "submitted_name", "is_part_of")
    return found.withColumn("n_candidates", F.count(F.lit(1)).over(each))


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def duplicate_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Location codes listed more than once, with parts, versions and line numbers."""
    return duplicate_locations(Tables(spark, root).location_codes)


def same_name_cities_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of cities under one parent whose names match ignoring case and spaces."""
    from ghgledger.plans.actors import cities_of
    return same_name_pairs(cities_of(Tables(spark, root)))


def match_submitted_actors_job(spark: SparkSession, root: str) -> DataFrame:
    """Submitted actors that denote a listed actor under another id."""
    from ghgledger.functions.columns import normalize_nulls
    from ghgledger.plans.actors import all_actors_of
    t = Tables(spark, root)
    return match_submitted_actors(normalize_nulls(t.actor_submissions), all_actors_of(t))
