"""How reported totals changed as deliveries and corrections came in.

At any moment an actor-year has the total that the rows submitted until then give.  The figure that
holds at a moment is the preferred one of all versions valid then.  Instead of comparing every moment
with every version, each version's time is covered by a few blocks of 1, 2, 4, ... successive moments;
a block keeps its preferred version, and a moment looks into the blocks it lies in.  The work grows
with n log n in the versions of an actor-year, and the choices are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgledger.operators.dedupe import keep_first, nulls_last
from ghgledger.plans.facts import source_order
from ghgledger.schemas import EMISSION_SOURCE_RANKING, TOTAL_UNIT
from ghgledger.sources.tables import Tables

#: Stands for "still valid" while spans are compared.
OPEN_END = "9999-12-31 00:00:00"


def version_spans(facts: DataFrame) -> DataFrame:
    """Each version of an id with the time ``valid_to`` of the next one; ``submitted_at`` begins it.

    Of several versions of one moment the largest batch counts, then the smallest row.
    """
    rest = [c for c in facts.columns if c not in ("id", "submitted_at", "batch_id")]
    order = [-F.col("batch_id"), *(x for c in rest for x in (nulls_last(F.col(c)), F.col(c)))]
    versions = keep_first(facts, ["id", "submitted_at"], order)
    following = F.lead("submitted_at").over(Window.partitionBy("id").orderBy("submitted_at"))
    return versions.withColumn("valid_to", F.coalesce(following, F.lit(OPEN_END).cast("timestamp")))


def covering_blocks(first: Column, end: Column) -> Column:
    """The fewest blocks (``level``, ``place``) that cover positions ``first`` to ``end - 1``.

    A block of level k holds the 2^k positions from place * 2^k on.
    """
    def of_level(k: Column) -> Column:
        size = F.pow(F.lit(2), k)
        low, high = F.ceil(first / size).cast("int"), F.floor(end / size).cast("int")
        block = lambda place: F.struct(k.alias("level"), place.alias("place"))
        return F.array_compact(F.array(F.when((low < high) & (low % 2 == 1), block(low)),
                                       F.when((low < high) & (high % 2 == 1), block(high - 1))))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.floor(F.log2(end - first)).cast("int")), of_level))


def preferred_over_time(spans: DataFrame, keys: list[str], preference: list[Column], values: list[str]) -> DataFrame:
    """The first of ``spans`` by ``preference`` at every moment, as the longest times of equal ``values``.

    ``spans`` run from ``valid_from`` until before ``valid_to``; so do the rows returned.
    """
    times = spans.select(*keys, F.explode(F.array("valid_from", "valid_to")).alias("at")).distinct()
    whole = Window.partitionBy(*keys)
    moments = times.select(*keys, "at", (F.row_number().over(whole.orderBy("at")) - 1).alias("position"),
                           F.lead("at").over(whole.orderBy("at")).alias("next_at"), F.count(F.lit(1)).over(whole).alias("n"))
    edge = lambda name, position: moments.select(*keys, F.col("at").alias(name), F.col("position").alias(position))
    chosen = F.min(F.struct(*(c.alias(f"_{i}") for i, c in enumerate(preference)), *values))
    blocks = (spans.join(edge("valid_from", "_first"), [*keys, "valid_from"])
              .join(edge("valid_to", "_end"), [*keys, "valid_to"])
              .withColumn("_block", F.explode(covering_blocks(F.col("_first"), F.col("_end"))))
              .groupBy(*keys, "_block.level", "_block.place").agg(chosen.alias("_best")))
    levels = F.sequence(F.lit(0), F.floor(F.log2("n")).cast("int"))
    looks = moments.where("next_at IS NOT NULL").select(*keys, "at", "next_at", "position", F.explode(levels).alias("level"))
    looks = looks.withColumn("place", F.floor(F.col("position") / F.pow(F.lit(2), F.col("level"))).cast("int"))
    pieces = (looks.join(blocks, [*keys, "level", "place"]).groupBy(*keys, "at", "next_at")
              .agg(F.min("_best").alias("_best")).select(*keys, "at", "next_at", *(f"_best.{v}" for v in values)))
    in_time = whole.orderBy("at")
    same = F.lag("next_at").over(in_time).eqNullSafe(F.col("at"))
    for v in values:
        same = same & F.lag(v).over(in_time).eqNullSafe(F.col(v))
    numbered = pieces.withColumn("_new", (~same).cast("int")).withColumn("_span", F.sum("_new").over(in_time))
    return numbered.groupBy(*keys, "_span", *values).agg(
        F.min("at").alias("valid_from"), F.max("next_at").alias("valid_to")).drop("_span")


def reported_total_history(total_facts: DataFrame, sources: DataFrame) -> DataFrame:
    """Every reported total an actor-year ever had, with the time in which it held.

    ``valid_to`` is NULL for today's totals.  A correction to NULL or to another unit leaves a gap
    unless another source reports the year; an equal figure sent again changes nothing.
    """
    facts = total_facts.select("id", "actor_id", "year", "emissions", "units", "datasource_id", "batch_id", "submitted_at")
    valid = version_spans(facts).where(F.col("emissions").isNotNull() & (F.col("units") == TOTAL_UNIT))
    ranked, order = source_order(valid.withColumn("valid_from", F.col("submitted_at")), sources, EMISSION_SOURCE_RANKING)
    spans = preferred_over_time(ranked, ["actor_id", "year"], order, ["emissions", "datasource_id"])
    ended = F.when(F.col("valid_to") < F.lit(OPEN_END).cast("timestamp"), F.col("valid_to"))
    return spans.select("actor_id", "year", "valid_from", ended.alias("valid_to"), "emissions", "datasource_id")


def reported_total_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of all reported totals."""
    t = Tables(spark, root)
    return reported_total_history(t.total_facts, t.data_sources)
