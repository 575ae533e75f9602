"""Harmonizing code lists into one hierarchy of actors.

Countries come from the country list joined to its sovereignty list, subdivisions
from the subdivision list, cities from the trade-location list.  Each job is one
lazy plan; the country lists are fixed-size and broadcast, while subdivisions and
locations grow with the data and are joined by shuffle (adaptive execution turns
a join into a broadcast when the runtime size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.operators.dedupe import keep_first
from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.schemas import (
    ACTOR,
    ACTOR_COLUMNS,
    COUNTRY_SOURCE,
    LOCATION_SOURCE,
    ROOT_ID,
    ROOT_NAME,
    SUBDIVISION_SOURCE,
)
from ghgledger.sources.tables import Tables



def null_text() -> F.Column:
    """A typed NULL string column."""
    return F.lit(None).cast("string")


def _present(c) -> F.Column:
    """Non-NULL and non-empty text."""
    return c.isNotNull() & (c != "")


def actor_type_from_flag(flag) -> F.Column:
    """'country' for exactly 'true', 'territory' for exactly 'false', else NULL."""
    return F.when(flag == "true", F.lit("country")).when(flag == "false", F.lit("territory"))


def harmonize_countries(codes: DataFrame, status: DataFrame) -> DataFrame:
    """One country or territory actor per code and status listing.

    Inner join on the alpha-2 code: a code missing on either side gives no row
    and a code listed twice in the status list gives a row per listing.
    Identical output rows count once.  Names are carried, never joined on.
    """
    status = bounded_broadcast(status.select("country_code", "is_independent",
                                             "sovereign_country_code"))
    joined = codes.join(status, codes.country_code_alpha2 == status.country_code, "inner")
    return joined.select(
        F.col("country_code_alpha2").alias("id"),
        F.col("name_short").alias("name"),
        null_text().alias("is_part_of"),
        actor_type_from_flag(F.col("is_independent")).alias("type"),
        F.when(F.trim("sovereign_country_code") != "", F.col("sovereign_country_code"))
        .alias("sovereign_code"),
        F.lit(COUNTRY_SOURCE).alias("datasource_id"),
    ).distinct()


def root_actor(spark: SparkSession) -> DataFrame:
    """The single planet row at the top of the hierarchy."""
    return spark.createDataFrame([(ROOT_ID, ROOT_NAME, None, "planet", None, None)], ACTOR)


def attach_to_root(countries: DataFrame) -> DataFrame:
    """Countries and territories placed under the planet root, plus the root row."""
    linked = countries.withColumn("is_part_of", F.lit(ROOT_ID))
    return root_actor(countries.sparkSession).unionByName(linked.select(*ACTOR_COLUMNS))


def harmonize_subdivisions(subdivisions: DataFrame) -> DataFrame:
    """One adm1 or adm2 actor per subdivision code.

    A row with a parent subdivision is adm2 under that parent, otherwise adm1
    under its country.  For a repeated code an adm1 row beats any adm2 row, then
    the smallest file position wins.  Parents are not checked here.
    """
    parent = F.col("parent_subdivision")
    rows = subdivisions.select(
        F.col("subdivision_code").alias("id"),
        F.col("subdivision_name").alias("name"),
        F.when(_present(parent), parent).otherwise(F.col("country_code_alpha2")).alias("is_part_of"),
        F.when(_present(parent), F.lit("adm2")).otherwise(F.lit("adm1")).alias("type"),
        F.col("line_no"),
    )
    first = keep_first(rows, ["id"], [F.when(F.col("type") == "adm1", 0).otherwise(1),
                                      F.col("line_no")])
    return first.select("id", "name", "is_part_of", "type", null_text().alias("sovereign_code"),
                        F.lit(SUBDIVISION_SOURCE).alias("datasource_id"))


def location_keys(locations: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every location row with its derived city id and parent id, and ``extra`` columns.

    ``id`` is country + location (NULL when the location code is blank);
    ``is_part_of`` is ``country-subdivision`` when a subdivision is given, else
    the country.
    """
    loc, sub, country = F.col("location"), F.col("subdivision"), F.col("country")
    return locations.select(
        "line_no", "file_part", "name_ascii", *extra,
        F.when(_present(loc), F.concat(country, loc)).alias("id"),
        F.when(_present(sub), F.concat(country, F.lit("-"), sub)).otherwise(country)
        .alias("is_part_of"),
    )


def known_parent_ids(countries: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Ids that a city may hang under: harmonized countries and subdivisions."""
    return countries.select("id").union(subdivisions.select("id")).distinct()


def choose_locations(locations: DataFrame, known_ids: DataFrame, keys: list[str],
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Of the location rows with a code and a known parent, the first in file order per ``keys``."""
    keyed = location_keys(locations, extra).where(F.col("id").isNotNull())
    kept = keyed.join(known_ids.select(F.col("id").alias("is_part_of")), "is_part_of", "left_semi")
    return keep_first(kept.select("id", "file_part", "line_no", "name_ascii", "is_part_of", *extra),
                      keys, [F.col("line_no")])


def city_actors(chosen: DataFrame, extra: list[str]) -> DataFrame:
    """Chosen location rows as city actors, with ``extra`` columns carried along."""
    return chosen.select("id", F.col("name_ascii").alias("name"), "is_part_of",
                         F.lit("city").alias("type"), null_text().alias("sovereign_code"),
                         F.lit(LOCATION_SOURCE).alias("datasource_id"), *extra)


def harmonize_cities(locations: DataFrame, known_ids: DataFrame, per_file: bool = False) -> DataFrame:
    """One city actor per location whose parent is a known actor.

    Blank location codes are dropped; there is no fallback from an unknown
    subdivision to the country.  Among kept rows the smallest file position wins,
    across all parts by default or within each part when ``per_file``.
    """
    extra = ["file_part"] if per_file else []
    return city_actors(choose_locations(locations, known_ids, ["id", *extra]), extra)


def restrict_to_countries(locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Location rows whose country is a harmonized country or territory."""
    ids = bounded_broadcast(countries.select(F.col("id").alias("country")).distinct())
    return locations.join(ids, "country", "left_semi")


def require_fields(locations: DataFrame, columns=("name_ascii", "subdivision")) -> DataFrame:
    """Location rows carrying every one of ``columns`` (non-NULL, non-empty)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _present(F.col(c))
    return locations.where(cond)


def location_rejects(locations: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Every location row the city harmonization drops, with the reason.

    'blank_code' for a NULL or empty code, else 'unknown_parent' when the parent
    is not a known actor, else 'repeat' when a kept row with the same id has a
    smaller file position.
    """
    keyed = location_keys(locations)
    known = known_ids.select(F.col("id").alias("is_part_of"), F.lit(True).alias("_known"))
    tagged = keyed.join(known, "is_part_of", "left")
    kept = tagged.where(F.col("id").isNotNull() & F.col("_known"))
    first = kept.groupBy("id").agg(F.min("line_no").alias("_first"))
    tagged = tagged.join(first, "id", "left")
    reason = (F.when(F.col("id").isNull(), F.lit("blank_code"))
              .when(F.col("_known").isNull(), F.lit("unknown_parent"))
              .when(F.col("line_no") > F.col("_first"), F.lit("repeat")))
    return (tagged.select("line_no", "id", "is_part_of", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def override_names(actors: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace an official name by a common one where ``(name, id)`` both match.

    ``overrides`` has columns ``name``, ``id`` and ``common_name``; an entry that
    matches only one of name or id changes nothing.
    """
    o = bounded_broadcast(overrides.select("name", "id", "common_name").dropDuplicates(["name", "id"]))
    joined = actors.join(o, ["name", "id"], "left")
    return joined.select("id", F.coalesce("common_name", "name").alias("name"),
                         *[c for c in actors.columns if c not in ("id", "name")])


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def countries_of(t: Tables) -> DataFrame:
    return harmonize_countries(t.country_codes, t.country_status)


def subdivisions_of(t: Tables) -> DataFrame:
    return harmonize_subdivisions(t.subdivision_codes)


def cities_of(t: Tables, per_file: bool = False, locations: DataFrame | None = None) -> DataFrame:
    countries = countries_of(t)
    known = known_parent_ids(countries, subdivisions_of(t))
    return harmonize_cities(t.location_codes if locations is None else locations, known, per_file)


def all_actors_of(t: Tables) -> DataFrame:
    """The whole hierarchy: root, countries and territories, subdivisions, cities."""
    countries = countries_of(t)
    subdivisions = subdivisions_of(t)
    cities = harmonize_cities(t.location_codes, known_parent_ids(countries, subdivisions))
    return (root_actor(t.spark).unionByName(countries).unionByName(subdivisions)
            .unionByName(cities))


def actor_types(actors: DataFrame) -> DataFrame:
    """One type per actor id: the smallest non-NULL type of its rows."""
    return actors.groupBy("id").agg(F.min("type").alias("type"))


# ---------------------------------------------------------------------------
# Validation of a harmonized actor table.

def actor_violations(actors: DataFrame, cycle_ids: DataFrame) -> DataFrame:
    """Every rule an actor table breaks, as ``(table, id, rule, column, value)``.

    Required fields, allowed type, unique id, existing parent and sovereign, and
    no parent cycle.  Nothing is dropped: the rows are reported.
    """
    from ghgledger.operators.violations import (
        enum_violations,
        missing_reference_violations,
        required_violations,
    )
    from ghgledger.schemas import ACTOR_TYPES

    tagged = actors.withColumn("batch_id", F.lit(None).cast("bigint"))
    parts = [
        required_violations(tagged, "actor", ["id", "name", "type"]),
        enum_violations(tagged, "actor", "type", ACTOR_TYPES),
    ]
    ids = actors.select("id").distinct()
    for col in ("is_part_of", "sovereign_code"):
        parts.append(missing_reference_violations(tagged, "actor", col, ids, "self_reference"))
    dup = (actors.groupBy("id").count().where("count > 1")
           .select(F.lit("actor").alias("table"), "id", F.lit(None).cast("bigint").alias("batch_id"),
                   F.lit("primary_key").alias("rule"), F.lit("id").alias("column"),
                   F.col("id").alias("value")))
    cyc = cycle_ids.select(F.lit("actor").alias("table"), "id",
                           F.lit(None).cast("bigint").alias("batch_id"),
                           F.lit("acyclic").alias("rule"), F.lit("is_part_of").alias("column"),
                           F.col("id").alias("value"))
    out = dup.unionByName(cyc)
    for p in parts:
        out = out.unionByName(p)
    return out.distinct()


def provenance_rows(sources: DataFrame, ids: list[str]) -> DataFrame:
    """Rows of the source registry for the given source ids; a missing one is an error."""
    rows = sources.where(F.col("id").isin(*ids))
    missing = set(ids) - {r.id for r in rows.select("id").collect()}
    if missing:
        raise ValueError(f"no provenance row for {sorted(missing)}")
    return rows


def _export(spark: SparkSession, name: str, actors: DataFrame, sources: DataFrame,
            source_ids: list[str], violations: DataFrame | None = None) -> str:
    """Write the actor table (sorted by type, id), provenance and any violations.

    The actor table is written only when there are no violations.
    """
    from ghgledger.session import work_dir
    from ghgledger.sources.files import write_table_csv

    out = work_dir(spark, name)
    write_table_csv(provenance_rows(sources, source_ids), f"{out}/datasource", sort_by=["id"])
    clean = True
    if violations is not None:
        violations = violations.cache()
        violations.write.mode("overwrite").parquet(f"{out}/violations")
        clean = violations.isEmpty()
        violations.unpersist()
    if clean:
        write_table_csv(actors.select(*ACTOR_COLUMNS), f"{out}/actor", sort_by=["type", "id"])
    return out


def harmonize_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """Country actors: write the actor table, its provenance and rows without a type."""
    from ghgledger.session import cut_lineage

    t = Tables(spark, root)
    countries = cut_lineage(countries_of(t))
    out = _export(spark, "countries", countries, t.data_sources, [COUNTRY_SOURCE])
    countries.where(F.col("type").isNull()).write.mode("overwrite").parquet(f"{out}/untyped")
    return countries


def harmonize_countries_with_root_job(spark: SparkSession, root: str) -> DataFrame:
    """Countries and territories placed under the planet root, plus the root row; writes the
    actor table."""
    from ghgledger.session import cut_lineage

    t = Tables(spark, root)
    actors = cut_lineage(attach_to_root(countries_of(t)))
    _export(spark, "countries-rooted", actors, t.data_sources, [COUNTRY_SOURCE])
    return actors


def harmonize_subdivisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Subdivision actors, exported parents first; fails on a parent cycle."""
    from ghgledger.plans.hierarchy import parent_first_order
    from ghgledger.session import cut_lineage, work_dir
    from ghgledger.sources.files import write_table_csv

    t = Tables(spark, root)
    subs = cut_lineage(subdivisions_of(t))
    order = parent_first_order(subs)  # raises on a cycle before anything is written
    out = work_dir(spark, "subdivisions")
    write_table_csv(provenance_rows(t.data_sources, [SUBDIVISION_SOURCE]), f"{out}/datasource")
    write_table_csv(subs.join(order, "id").orderBy("position").select(*ACTOR_COLUMNS),
                    f"{out}/actor")
    return subs


def harmonize_cities_job(spark: SparkSession, root: str) -> DataFrame:
    """City actors with the rejected location rows written beside them."""
    from ghgledger.session import cut_lineage

    t = Tables(spark, root)
    countries = countries_of(t)
    known = cut_lineage(known_parent_ids(countries, subdivisions_of(t)))
    cities = cut_lineage(harmonize_cities(t.location_codes, known))
    out = _export(spark, "cities", cities, t.data_sources, [LOCATION_SOURCE])
    location_rejects(t.location_codes, known).write.mode("overwrite").parquet(f"{out}/rejects")
    return cities


def harmonize_cities_per_file_job(spark: SparkSession, root: str) -> DataFrame:
    """City actors deduplicated within each location file part only (one row per id and part)."""
    return cities_of(Tables(spark, root), per_file=True)


def restrict_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """City actors from location rows whose country is a harmonized country or territory."""
    t = Tables(spark, root)
    return cities_of(t, locations=restrict_to_countries(t.location_codes, countries_of(t)))


def require_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """City actors from location rows that carry both an ascii name and a subdivision."""
    t = Tables(spark, root)
    return cities_of(t, locations=require_fields(t.location_codes))


def location_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every location row the city harmonization drops, with the reason, beside the cities."""
    from ghgledger.session import cut_lineage, work_dir

    t = Tables(spark, root)
    known = cut_lineage(known_parent_ids(countries_of(t), subdivisions_of(t)))
    out = work_dir(spark, "location-rejects")
    harmonize_cities(t.location_codes, known).write.parquet(f"{out}/actor")
    location_rejects(t.location_codes, known).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def _validate_and_export(spark: SparkSession, actors: DataFrame, sources: DataFrame) -> None:
    from ghgledger.operators.hierarchy import cycle_members

    cycles = cycle_members(actors.select("id"), actors.select("id", "is_part_of"))
    _export(spark, "actors", actors, sources, [COUNTRY_SOURCE, SUBDIVISION_SOURCE, LOCATION_SOURCE],
            violations=actor_violations(actors, cycles))


def harmonize_all_actors_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole hierarchy; validated, written only when clean, violations reported."""
    from ghgledger.session import cut_lineage

    t = Tables(spark, root)
    actors = cut_lineage(all_actors_of(t))
    _validate_and_export(spark, actors, t.data_sources)
    return actors


def harmonize_published_lists(spark: SparkSession, countries: str, status: str, subdivisions: str,
                              locations: list[str], sources: DataFrame) -> DataFrame:
    """The whole hierarchy from the published files, validated and exported like the tables' one.

    ``countries``, ``status`` and ``subdivisions`` are headered CSV files, ``locations`` the
    headerless Latin-1 files in their order.  A line's place in its file decides between
    repeated codes, a lower location file before a higher one.  ``sources`` holds the
    provenance row of each list.
    """
    from ghgledger.session import cut_lineage
    from ghgledger.sources.files import read_code_list, read_location_parts

    listed = harmonize_countries(read_code_list(spark, countries), read_code_list(spark, status))
    parts = harmonize_subdivisions(read_code_list(spark, subdivisions, line_numbers=True))
    places = read_location_parts(spark, locations).withColumn(
        "line_no", F.shiftleft(F.col("file_part").cast("long"), 40) + F.col("line_in_part"))
    cities = harmonize_cities(places, known_parent_ids(listed, parts))
    actors = cut_lineage(root_actor(spark).unionByName(listed).unionByName(parts).unionByName(cities))
    _validate_and_export(spark, actors, sources)
    return actors


def write_table_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the actor table as processed CSV and read the text back."""
    from ghgledger.session import cut_lineage, work_dir
    from ghgledger.sources.files import read_table_csv, write_table_csv

    actors = cut_lineage(all_actors_of(Tables(spark, root)))
    folder = f"{work_dir(spark, 'export')}/actor"
    write_table_csv(actors, folder, sort_by=["type", "id"])
    return read_table_csv(spark, folder, ACTOR, keep_empty=True)
