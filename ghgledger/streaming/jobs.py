"""Incremental jobs over delivery streams.

Every job reads a stream of rows (for example new Parquet files landing in a folder)
and appends what each micro-batch adds to plain Parquet tables with ``foreachBatch``.
Readers choose the row of each key in one aggregation.  The choice is a min or max over an
explicit order, so the result depends neither on how the stream was split into
micro-batches nor on late rows, and a micro-batch that is written twice after a crash
changes nothing.

Tables grow with every delivery.  While a stream is stopped, ``compact`` writes the chosen
rows to a new store, where the stream goes on with the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.functions.columns import normalize_nulls
from ghgledger.operators.dedupe import keep_first, latest_version, nulls_last
from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.operators.violations import VIOLATION_COLUMNS, VIOLATION_SCHEMA, flag_rows, listed_violations, unknown_references
from ghgledger.plans.actors import all_actors_of, choose_locations, city_actors
from ghgledger.schemas import ACTOR_COLUMNS, REQUIRED_COLUMNS
from ghgledger.session import cut_lineage, small_broadcasts

EMISSION_COLUMNS = ["id", "actor_id", "year", "sector", "gas_id", "emissions", "units",
                    "datasource_id", "batch_id", "submitted_at"]
EMISSION_SCHEMA = ("id string, actor_id string, year int, sector string, gas_id string, emissions double, "
                   "units string, datasource_id string, batch_id bigint, submitted_at timestamp")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    # Every micro-batch is joined with the known ids, which grow with the data; only marked tables are broadcast.
    with small_broadcasts(stream.sparkSession, "-1"):
        query = (stream.writeStream.foreachBatch(handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def _read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended so far; none before the first micro-batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Emission rows: validation, first valid version per id, quarantine.

def _first_valid(rows: DataFrame) -> DataFrame:
    return keep_first(rows.select(*EMISSION_COLUMNS), ["id"], [
        F.col("submitted_at"), F.col("batch_id"), nulls_last(F.col("emissions")), F.col("emissions")])


def _flag_emissions(batch: DataFrame, rows: DataFrame, refs: dict[str, DataFrame]) -> DataFrame:
    """The ``rows`` of a micro-batch with their violations.

    Few of the actors that rows name don't exist; rows are joined with those alone, not with all actors.
    """
    others = {c: ids for c, ids in refs.items() if c != "actor_id"}
    unknown = unknown_references([normalize_nulls(batch.select("actor_id"))], "actor_id", refs["actor_id"])
    return flag_rows(rows, REQUIRED_COLUMNS["emission_facts"], references=others,
                     unknown={"actor_id": bounded_broadcast(cut_lineage(unknown))})


def append_emissions(stream: DataFrame, refs: dict[str, DataFrame], store: str,
                     checkpoint: str) -> None:
    """Store the first valid version of each id; quarantine invalid rows with their violations."""
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = normalize_nulls(batch.select(*EMISSION_COLUMNS)).distinct()
        flagged = _flag_emissions(batch, rows, refs).persist()
        _append(_first_valid(flagged.where(F.size("_found") == 0)), f"{store}/emissions")
        # Each row carries its own violations, so rows that share an id stay apart.
        invalid = flagged.withColumn("_v", F.explode("_found")).select(*EMISSION_COLUMNS, "_v.*")
        _append(invalid, f"{store}/quarantine")
        flagged.unpersist()

    run_stream(stream, handle, checkpoint)


def stored_emissions(spark: SparkSession, store: str) -> DataFrame:
    """One row per id: its first valid version."""
    rows = _first_valid(_read_appended(spark, f"{store}/emissions", EMISSION_SCHEMA))
    return rows.select(*EMISSION_COLUMNS)


QUARANTINE_SCHEMA = f"{EMISSION_SCHEMA}, rule string, column string, value string"


def quarantined_emissions(spark: SparkSession, store: str) -> DataFrame:
    """Invalid rows, one for each of their violations."""
    return _read_appended(spark, f"{store}/quarantine", QUARANTINE_SCHEMA).distinct()


# ---------------------------------------------------------------------------
# Cities from a stream of location rows.

CITY_SCHEMA = ", ".join(f"{c} string" for c in ACTOR_COLUMNS) + ", line_no bigint"


def _first_line(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["id"], [F.col("line_no")])


def harmonize_cities_stream(stream: DataFrame, known_ids: DataFrame, store: str,
                            checkpoint: str) -> None:
    """Append city actors; of each id the kept location row with the smallest file position counts."""
    def handle(batch: DataFrame, epoch: int) -> None:
        chosen = choose_locations(batch, known_ids, ["id"])
        _append(_first_line(city_actors(chosen, ["line_no"])), f"{store}/actor")

    run_stream(stream, handle, checkpoint)


def stored_cities(spark: SparkSession, store: str) -> DataFrame:
    return _first_line(_read_appended(spark, f"{store}/actor", CITY_SCHEMA)).select(*ACTOR_COLUMNS)


# ---------------------------------------------------------------------------
# Latest indicator values.

INDICATOR_KEY = ["actor_id", "year", "indicator", "datasource_id"]
INDICATOR_SCHEMA = ("actor_id string, year int, indicator string, datasource_id string, id string, "
                    "value double, submitted_at timestamp, batch_id bigint")


def _latest(rows: DataFrame) -> DataFrame:
    """Per key the newest submission, then the largest batch, then the largest id."""
    newest = F.max(F.struct("submitted_at", "batch_id", "id", "value")).alias("_l")
    return rows.groupBy(*INDICATOR_KEY).agg(newest).select(*INDICATOR_KEY, "_l.*")


def latest_indicators_stream(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Append values; the newest per (actor, year, indicator, source) counts, late older rows lose."""
    run_stream(stream, lambda batch, epoch: _append(_latest(batch.where(F.col("value").isNotNull())),
                                                    f"{store}/indicators"), checkpoint)


def stored_indicators(spark: SparkSession, store: str) -> DataFrame:
    rows = _latest(_read_appended(spark, f"{store}/indicators", INDICATOR_SCHEMA))
    return rows.select(*INDICATOR_KEY, "id", "value", "submitted_at")


# ---------------------------------------------------------------------------
# Sums per source, year and unit over current versions.

SUM_KEY = ["datasource_id", "year", "units"]


def source_year_totals_stream(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Append the newest version of each id, from which the sums are taken."""
    run_stream(stream, lambda batch, epoch: _append(latest_version(batch.select(*EMISSION_COLUMNS)),
                                                    f"{store}/versions"), checkpoint)


def maintained_totals(spark: SparkSession, store: str) -> DataFrame:
    """Sums per (source, year, unit); a correction withdraws the version it replaces."""
    current = latest_version(_read_appended(spark, f"{store}/versions", EMISSION_SCHEMA))
    return current.where(F.col("emissions").isNotNull()).groupBy(*SUM_KEY).agg(
        F.sum("emissions").alias("emissions"), F.count("emissions").alias("n_ids"))


# ---------------------------------------------------------------------------
# Smaller stores.

#: Each table of a store: its columns and the choice of the rows that count.
_TABLES = {
    "emissions": (EMISSION_SCHEMA, _first_valid),
    "quarantine": (QUARANTINE_SCHEMA, DataFrame.distinct),
    "actor": (CITY_SCHEMA, _first_line),
    "indicators": (INDICATOR_SCHEMA, _latest),
    "versions": (EMISSION_SCHEMA, latest_version),
    "violations": (VIOLATION_SCHEMA, DataFrame.distinct),
}


def compact(spark: SparkSession, store: str, new_store: str, table: str) -> None:
    """Write the rows of a table that count to a new store; the old one stays as it is."""
    schema, choose = _TABLES[table]
    choose(_read_appended(spark, f"{store}/{table}", schema)).write.parquet(f"{new_store}/{table}")


# ---------------------------------------------------------------------------
# Violation counts per batch.

def violation_stream(stream: DataFrame, refs: dict[str, DataFrame], store: str,
                     checkpoint: str) -> None:
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = normalize_nulls(batch.select(*EMISSION_COLUMNS))
        flagged = _flag_emissions(batch, rows, refs)
        _append(listed_violations(flagged, "emission_facts").distinct(), f"{store}/violations")

    run_stream(stream, handle, checkpoint)


def violation_counts(spark: SparkSession, store: str) -> DataFrame:
    found = _read_appended(spark, f"{store}/violations", VIOLATION_SCHEMA)
    return found.select(*VIOLATION_COLUMNS).distinct().groupBy("batch_id", "rule", "column").agg(
        F.count(F.lit(1)).alias("n_violations"), F.count_distinct("id").alias("n_ids"))


def emission_refs(t) -> dict[str, DataFrame]:
    """Reference id sets for emission rows: actors, sources, sectors, gases."""
    return {
        "actor_id": cut_lineage(all_actors_of(t).select("id").distinct()),
        "datasource_id": bounded_broadcast(t.data_sources.select("id").distinct()),
        "sector": bounded_broadcast(t.emission_categories.select(F.col("code").alias("id")).distinct()),
        "gas_id": bounded_broadcast(t.gwp_factors.select(F.col("gas_id").alias("id")).distinct()),
    }
