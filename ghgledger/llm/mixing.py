"""Mixing sources to target weights by capped water-filling.

Every source has a weight, and gets words in proportion to it.  A source can't give more
than its words times the maximum number of epochs: it is clamped there, and what is left
over goes to the others by weight, until none is above its cap.  A target is then met by
whole repetitions of the source and one fractional one, a seeded sample of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgledger.operators.ordering import global_position
from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.session import cut_lineage

_KEY_BITS = 52
_BIN_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int, *columns: str) -> Column:
    """A reproducible number for a row, spread evenly over 0 .. 2**52 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _KEY_BITS)


def water_fill(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` to sources that have a ``weight`` and a ``cap``.

    Targets are ``level * weight``, but at most ``cap``; the level rises until the targets
    sum to ``total`` or every source is at its cap.  Each round is one aggregation, and
    only three sums reach the driver.
    """
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("cap")
        got = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("cap"))).alias("cap"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if got.n == clamped or not got.weight:
            return sources.withColumn("target", F.least(F.when(full, F.col("cap")).otherwise(
                F.col("weight") * F.lit(level)), F.col("cap")).cast("double"))
        clamped, level = got.n, (total - (got.cap or 0)) / got.weight


def sample_cuts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """By ``source``, the ``cut`` for which rows with ``key <= cut`` have sizes nearest to ``amount``.

    ``rows`` has ``source``, ``key`` (see :func:`draw`) and ``size``.  Sizes are summed by
    key range first; only the range in which the amount is reached, one in 4,096 of a
    source, is looked at row by row, so a source of any size spreads over many tasks.
    """
    shift = _KEY_BITS - _BIN_BITS
    bins = rows.groupBy("source", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size"))
    running = Window.partitionBy("source").orderBy("bin")
    bins = (bins.withColumn("upto", F.sum("size").over(running)).withColumn("before", F.col("upto") - F.col("size"))
            .join(wanted.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))))
    reached = (bins.where((F.col("before") < F.col("amount")) & (F.col("amount") <= F.col("upto")))
               .select("_source", "bin", "before", "amount"))
    inside = rows.join(reached, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.shiftright("key", shift) == F.col("bin")))
    inside = inside.groupBy("source", "bin", "before", "amount", "key").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    first = F.struct(F.abs(F.col("before") - F.col("amount")), (F.shiftleft("bin", shift) - 1).alias("cut"))
    return (inside.withColumn("here", F.struct(F.abs(upto - F.col("amount")), F.col("key").alias("cut")))
            .groupBy("source").agg(F.least(F.min("here"), F.min(first)).alias("best"))
            .select("source", F.col("best.cut").alias("cut")))


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
             max_epochs: float = 2.0) -> DataFrame:
    """What each source gives: ``source_size``, ``target``, ``whole`` repetitions and the ``cut`` of one more.

    ``rows`` has ``source``, ``key`` and ``size``.  The sources, ordered by code point with
    null last, take the weights in turn; ``share`` is the size of the mix relative to all rows.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_position(sizes, [F.col("source").asc_nulls_last()])
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = cut_lineage(placed.select("source", "source_size", turn.alias("weight"),
                                        (F.col("source_size") * F.lit(max_epochs)).alias("cap")))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    size = F.nullif(F.col("source_size"), F.lit(0))
    filled = (water_fill(sources, total)
              .withColumn("whole", F.coalesce(F.floor(F.col("target") / size), F.lit(0)).cast("int"))
              .withColumn("amount", F.col("target") - F.col("whole") * F.col("source_size")))
    cuts = sample_cuts(rows, filled.where("amount > 0").select("source", "amount")).withColumnRenamed("source", "_source")
    return cut_lineage(filled.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
                       .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")))


def mix_sources(documents: DataFrame, seed: int = 17, id: str = "doc_id", text: str = "text",
                source: str = "source", **options) -> tuple[DataFrame, DataFrame]:
    """The plan of a mix and its documents.

    Returns the ``rows`` (id, source, size, source_size, target, ``repeats``), one for each
    document, and the documents themselves, each as often as the mix takes it.  Documents
    without words add nothing and may be taken.  Rows equal in id and text are taken alike.
    """
    key = draw(seed, id, text)
    rows = cut_lineage(documents.select(F.col(id), F.col(source).alias("source"), key.alias("key"),
                                        word_count(F.col(text)).alias("size")))
    plan = bounded_broadcast(plan_mix(rows, **options).withColumnRenamed("source", "_source"))
    repeats = (F.col("whole") + (F.col("key") <= F.col("cut")).cast("int"))
    planned = (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
               .select(id, "source", "size", "source_size", "target", repeats.alias("repeats")))
    narrow = plan.select("_source", F.col("whole").alias("_whole"), F.col("cut").alias("_cut"))
    times = F.col("_whole") + (key <= F.col("_cut")).cast("int")
    taken = (documents.join(narrow, documents[source].eqNullSafe(F.col("_source")))
             .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*(documents[c] for c in documents.columns)))
    return planned, taken
