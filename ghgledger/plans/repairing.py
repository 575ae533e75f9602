"""Repair name lists whose entries have drifted from the official names.

Name lists are kept by hand, and official lists change their spelling.  An entry that no
longer matches gets the official name of its country with the fewest changed characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.session import work_dir

MAX_CHANGES = 2


def _bounds(length: Column) -> list[Column]:
    """Where the thirds of a name begin and end."""
    return [F.lit(0), F.floor(length / 3).cast("int"), F.floor(length * 2 / 3).cast("int"), length]


def _official_keys(name: Column) -> Column:
    length = F.length(name)
    b = _bounds(length)
    return F.array(*[F.struct(length.alias("length"), F.lit(k).alias("third"),
                              F.substring(name, b[k] + 1, b[k + 1] - b[k]).alias("text")) for k in range(3)])


def _entry_keys(entry: Column) -> Column:
    """The thirds that an official name within two changes can share with an entry.

    Two changes leave one third of the official name as it is.  Changes before it move it
    by their surplus of inserted characters, changes after it account for the rest of the
    difference in length.
    """
    size, keys = F.length(entry), []
    for longer in range(-MAX_CHANGES, MAX_CHANGES + 1):
        length = size - longer
        b = _bounds(length)
        moves = [m for m in range(-MAX_CHANGES, MAX_CHANGES + 1) if abs(m) + abs(longer - m) <= MAX_CHANGES]
        for third, move in [(0, 0), *((1, m) for m in moves), (2, longer)]:
            start, end = b[third] + move, b[third + 1] + move
            key = F.struct(length.alias("length"), F.lit(third).alias("third"),
                           F.substring(entry, start + 1, end - start).alias("text"))
            keys.append(F.when((length >= 0) & (start >= 0) & (end <= size), key))
    return F.array_compact(F.array(*keys))


def closest_names(entries: DataFrame, official: DataFrame) -> DataFrame:
    """For each distinct (country, entry) the closest official ``name`` of the same country.

    ``distance`` counts inserted, deleted and replaced characters; of several names at the
    smallest distance ``closest`` is the first and ``n_closest`` their number.  Entries that
    need more than two changes have neither distance nor name.  Only names that share an
    unchanged third in a fitting place are compared.
    """
    entries = entries.select("country", "entry").distinct()
    ours = entries.select("country", "entry", F.inline(_entry_keys(F.col("entry"))))
    theirs = official.select("country", "name").distinct().select("country", "name", F.inline(_official_keys(F.col("name"))))
    distance = F.levenshtein("entry", "name", MAX_CHANGES)
    pairs = ours.join(theirs, ["country", "length", "third", "text"]).select(
        "country", "entry", "name", distance.alias("distance")).where("distance >= 0").distinct()
    levels = pairs.groupBy("country", "entry", "distance").agg(
        F.min("name").alias("closest"), F.count(F.lit(1)).alias("n_closest"))
    # Every entry takes part once without a name, so that those without a match stay.
    alone = entries.select("country", "entry", F.lit(None).cast("int").alias("distance"),
                           F.lit(None).cast("string").alias("closest"), F.lit(0).cast("bigint").alias("n_closest"))
    found = F.when(F.col("distance").isNotNull(), F.struct("distance", "closest", "n_closest"))
    best = levels.unionByName(alone).groupBy("country", "entry").agg(F.min(found).alias("best"))
    return best.select("country", "entry", "best.distance", "best.closest",
                       F.coalesce("best.n_closest", F.lit(0)).cast("bigint").alias("n_closest"))


def repair_names(spark: SparkSession, entries: DataFrame, official: DataFrame) -> DataFrame:
    """Write the closest official name of every entry, and the entries that have none."""
    out = work_dir(spark, "repaired-names")
    closest_names(entries, official).write.parquet(f"{out}/closest")
    repaired = spark.read.parquet(f"{out}/closest")
    repaired.where(F.col("distance").isNull()).select("country", "entry").write.parquet(f"{out}/unmatched")
    return repaired
