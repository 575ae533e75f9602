"""Resolving fact deliveries and converting emissions.

Deliveries repeat rows, resend whole batches and correct values under the same
id.  Every analysis therefore starts from *id-resolved* rows (the latest version
of each id) and, where one figure per natural key is needed, from the
*preferred* row chosen by source rank.  All choices are ``keep_first``
aggregations, so repeats are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgledger.operators.dedupe import descending_time, keep_first, latest_version, nulls_last
from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.schemas import (
    EMISSION_SOURCE_RANKING,
    FLUORINATED_GASES,
    FLUORINATED_PREFIX,
    FLUORINATED_WORD,
    GWP_REVIEW,
    INDICATOR_SOURCE_RANKING,
    LAND_USE_SECTOR,
    MASS_UNIT,
    SECTOR_PARENT_OVERRIDES,
    SECTOR_ROOT,
    SECTORS_LEFT_OUT,
    TOTAL_UNIT,
)

EMISSION_KEY = ("actor_id", "year", "sector", "gas_id")


def source_rank(col: Column, ranking: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``ranking``; any other value (or NULL) ranks last."""
    pos = F.array_position(F.array(*[F.lit(s) for s in ranking]), col)
    return F.coalesce(F.when(pos > 0, pos), F.lit(len(ranking) + 1)).cast("int")


def resolve_ids(df: DataFrame, value: str | None = None) -> DataFrame:
    """Latest version of every id; rows whose ``value`` is NULL are then dropped."""
    out = latest_version(df)
    return out.where(F.col(value).isNotNull()) if value else out


def source_order(rows: DataFrame, sources: DataFrame | None, ranking: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """The order in which rows are preferred: best source rank, [newest publication, smallest source
    id,] latest submission, smallest id.  Returns the rows with what the order needs.

    Publications count if ``sources`` are given.
    """
    order = [source_rank(F.col("datasource_id"), ranking)]
    if sources is not None:
        pub = bounded_broadcast(sources.select(F.col("id").alias("datasource_id"),
                                               F.col("published_date").alias("_published")))
        rows = rows.join(pub, "datasource_id", "left")
        stamp = F.col("_published").cast("timestamp")
        order += [nulls_last(stamp), descending_time(stamp),
                  nulls_last(F.col("datasource_id")), F.col("datasource_id")]
    return rows, order + [descending_time(F.col("submitted_at")), F.col("id")]


def _ranked_choice(rows: DataFrame, keys: Sequence[str], sources: DataFrame,
                   ranking: Sequence[str], use_published: bool,
                   count_name: str | None = None) -> DataFrame:
    """The preferred row (see :func:`source_order`) per ``keys``."""
    rows, order = source_order(rows, sources if use_published else None, ranking)
    extra = [F.count(F.lit(1)).alias(count_name)] if count_name else []
    out = keep_first(rows, keys, order, extra)
    return out.drop("_published") if use_published else out


def resolved_emissions(emission_facts: DataFrame) -> DataFrame:
    """Id-resolved emission rows with a value."""
    cols = ["id", "actor_id", "year", "sector", "gas_id", "emissions", "units",
            "datasource_id", "batch_id", "submitted_at"]
    return resolve_ids(emission_facts.select(*cols), "emissions")


def prefer_source(resolved: DataFrame, sources: DataFrame) -> DataFrame:
    """One emission figure per (actor, year, sector, gas), by source preference.

    ``n_candidates`` counts the id-resolved rows sharing the key.
    """
    rows = resolved.select(*EMISSION_KEY, "id", "datasource_id", "emissions", "units",
                           "submitted_at")
    out = _ranked_choice(rows, EMISSION_KEY, sources, EMISSION_SOURCE_RANKING, True,
                         "n_candidates")
    return out.select(*EMISSION_KEY, "id", "datasource_id", "emissions", "units",
                      "submitted_at", "n_candidates")


def reported_totals(total_facts: DataFrame, sources: DataFrame) -> DataFrame:
    """One reported total (excluding land use) per actor and year, in tCO2e."""
    rows = resolve_ids(total_facts.select("id", "actor_id", "year", "emissions", "units",
                                          "datasource_id", "batch_id", "submitted_at"),
                       "emissions")
    rows = rows.where(F.col("units") == TOTAL_UNIT).select(
        "actor_id", "year", "id", "datasource_id", "emissions", "submitted_at")
    out = _ranked_choice(rows, ["actor_id", "year"], sources, EMISSION_SOURCE_RANKING, True)
    return out.select("actor_id", "year", "emissions", "datasource_id")


def resolved_indicators(indicator_values: DataFrame) -> DataFrame:
    """One value per (actor, year, indicator), by indicator source preference."""
    rows = resolve_ids(indicator_values.select("id", "indicator", "year", "actor_id", "value",
                                               "datasource_id", "batch_id", "submitted_at"),
                       "value")
    rows = rows.select("actor_id", "year", "indicator", "id", "datasource_id", "value",
                       "submitted_at")
    out = _ranked_choice(rows, ["actor_id", "year", "indicator"], None, INDICATOR_SOURCE_RANKING,
                         False)
    return out.select("actor_id", "year", "indicator", "value", "datasource_id", "id")


def indicators_wide(indicators: DataFrame) -> DataFrame:
    """Population, GDP and energy use side by side per (actor, year)."""
    def pick(name: str) -> Column:
        return F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(
            "energy" if name == "energyconsumption" else name)
    return indicators.groupBy("actor_id", "year").agg(
        pick("population"), pick("gdp"), pick("energyconsumption"))


# ---------------------------------------------------------------------------
# Sector taxonomy.

def sector_parent(code: Column) -> Column:
    """Parent category: fixed for totals, else the code without its last dotted part."""
    overrides = F.create_map(*[F.lit(x) for kv in SECTOR_PARENT_OVERRIDES.items() for x in kv])
    dotted = F.when(code.contains("."), F.regexp_extract(code, r"^(.*)\.[^.]*$", 1))
    return F.when(code == SECTOR_ROOT, F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(overrides, code), dotted))


def gas_list(text: Column) -> Column:
    """Comma-separated gas list as an array of trimmed, non-empty pieces."""
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: x != "")


def _override_chains() -> dict[str, list[str]]:
    """Ancestors of each overridden total, following the fixed overrides to the root."""
    chains = {SECTOR_ROOT: []}
    for code in SECTOR_PARENT_OVERRIDES:
        chain, cur = [], code
        while cur in SECTOR_PARENT_OVERRIDES:
            cur = SECTOR_PARENT_OVERRIDES[cur]
            if cur in chain or cur == code:
                raise ValueError(f"sector overrides loop through {cur}")
            chain.append(cur)
        chains[code] = chain
    return chains


def sector_ancestor_candidates(code: Column) -> Column:
    """The chain of parent codes above ``code`` by the parent rule, nearest first.

    Dotted codes climb by dropping their last part until a code with a fixed
    parent (or the root) is met; from there the fixed chain is appended.  Built
    from array functions in one expression, since the rule needs no data.
    """
    chains = _override_chains()
    chain_map = F.create_map(*[x for k, v in chains.items()
                               for x in (F.lit(k), F.array(*[F.lit(a) for a in v]).cast(
                                   "array<string>"))])
    parts = F.split(code, r"\.")
    n = F.size(parts)
    prefixes = F.when(n > 1, F.transform(F.sequence(n - 1, F.lit(1), F.lit(-1)),
                                         lambda i: F.array_join(F.slice(parts, F.lit(1), i), "."))
                      ).otherwise(F.array().cast("array<string>"))
    steps = F.concat(F.array(code), prefixes)
    fixed_at = F.array_position(F.transform(steps, lambda x: F.map_contains_key(chain_map, x)), True)
    return (F.when(fixed_at == 0, prefixes)
            .otherwise(F.concat(F.slice(steps, F.lit(2), (fixed_at - 1).cast("int")),
                                F.try_element_at(chain_map, F.element_at(steps, fixed_at.cast("int"))))))


def sector_catalog(categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sector table ``(id, name, parent_id, level, is_leaf, gases)`` and its closure.

    Category '3' overlaps two branches and is left out.  ``level`` counts the
    ancestors reachable within the catalog: a chain stops at the first code that
    is not a catalog row.  The closure holds ``(ancestor_id, id, distance)``
    including each sector with itself.  One plan, no iteration.
    """
    rows = categories.where(~F.col("code").isin(*SECTORS_LEFT_OUT)).select(
        F.col("code").alias("id"), F.col("description").alias("name"),
        sector_parent(F.col("code")).alias("parent_id"),
        gas_list(F.col("gases_covered")).alias("gases"))
    rows = bounded_broadcast(rows)
    ids = bounded_broadcast(rows.select(F.col("id").alias("ancestor_id"), F.lit(True).alias("_in")))
    steps = rows.select("id", F.posexplode(sector_ancestor_candidates(F.col("id")))
                        .alias("pos", "ancestor_id")).join(ids, "ancestor_id", "left")
    first_missing = steps.groupBy("id").agg(
        F.min(F.when(F.col("_in").isNull(), F.col("pos"))).alias("_stop"))
    up = steps.join(first_missing, "id").where(
        F.col("_stop").isNull() | (F.col("pos") < F.col("_stop"))).select(
        "ancestor_id", "id", (F.col("pos") + 1).cast("int").alias("distance"))
    closure = rows.select(F.col("id").alias("ancestor_id"), "id",
                          F.lit(0).alias("distance")).unionByName(up)
    levels = up.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("level"))
    parents = rows.select(F.col("parent_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    leaf = rows.join(parents.withColumn("_p", F.lit(True)), "id", "left")
    catalog = leaf.join(levels, "id", "left").select(
        "id", "name", "parent_id", F.coalesce("level", F.lit(0)).alias("level"),
        F.col("_p").isNull().alias("is_leaf"), "gases")
    return catalog, closure


def leaf_sectors(catalog: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    out = catalog.where(F.col("is_leaf")).select(F.col("id").alias("sector"))
    if exclude:
        out = out.where(~F.col("sector").isin(*exclude))
    return bounded_broadcast(out)


def gwp_factors(gwp: DataFrame, review: str = GWP_REVIEW) -> DataFrame:
    """``(gas_id, gwp100)`` of one review; identical repeated rows count once."""
    return bounded_broadcast(gwp.where(F.col("datasource_id") == review)
                             .select("gas_id", "gwp100").distinct())


def converted_rows(preferred: DataFrame, factors: DataFrame) -> DataFrame:
    """Preferred rows in tonnes with a warming potential, with ``co2e_t`` per row."""
    rows = preferred.where((F.col("units") == MASS_UNIT) & F.col("gas_id").isNotNull())
    return rows.join(factors, "gas_id").withColumn("co2e_t", F.col("emissions") * F.col("gwp100"))


def co2_equivalent(preferred: DataFrame, factors: DataFrame) -> DataFrame:
    """Carbon-dioxide equivalent per (actor, year, sector), with the gases summed."""
    return converted_rows(preferred, factors).groupBy("actor_id", "year", "sector").agg(
        F.sum("co2e_t").alias("co2e_t"), F.count_distinct("gas_id").alias("n_gases"))


def total_excluding_lulucf(co2e: DataFrame, catalog: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum of leaf sectors outside land use beside the reported total, per actor-year."""
    computed = (co2e.join(leaf_sectors(catalog, [LAND_USE_SECTOR]), "sector", "left_semi")
                .groupBy("actor_id", "year").agg(F.sum("co2e_t").alias("computed")))
    reported = totals.select("actor_id", "year", F.col("emissions").alias("reported"),
                             F.col("datasource_id").alias("reported_source"))
    both = computed.join(reported, ["actor_id", "year"], "full")
    return both.select(
        "actor_id", "year", "computed", "reported", "reported_source",
        (F.col("computed") - F.col("reported")).alias("difference"),
        F.when(F.col("reported") != 0, F.col("computed") / F.col("reported")).alias("ratio"))


def emissions_by_sector(co2e: DataFrame, catalog: DataFrame, closure: DataFrame) -> DataFrame:
    """Leaf figures summed up the taxonomy, with each sector's share of sector '0'."""
    from pyspark.sql import Window

    leaves = co2e.join(leaf_sectors(catalog), "sector", "left_semi")
    up = bounded_broadcast(closure.select(F.col("id").alias("sector"), "ancestor_id"))
    summed = (leaves.join(up, "sector").groupBy("actor_id", "year", "ancestor_id")
              .agg(F.sum("co2e_t").alias("co2e_t")).withColumnRenamed("ancestor_id", "sector"))
    whole = F.max(F.when(F.col("sector") == SECTOR_ROOT, F.col("co2e_t"))).over(
        Window.partitionBy("actor_id", "year"))
    return summed.select("actor_id", "year", "sector", "co2e_t",
                         F.when(whole != 0, F.col("co2e_t") / whole).alias("share"))


def gas_breakdown(preferred: DataFrame, factors: DataFrame, catalog: DataFrame) -> DataFrame:
    """CO2e per (actor, year, gas) over leaf sectors, with each gas's share."""
    from pyspark.sql import Window

    rows = converted_rows(preferred, factors).join(leaf_sectors(catalog), "sector", "left_semi")
    per_gas = rows.groupBy("actor_id", "year", "gas_id").agg(F.sum("co2e_t").alias("co2e_t"))
    whole = F.sum("co2e_t").over(Window.partitionBy("actor_id", "year"))
    return per_gas.select("actor_id", "year", "gas_id", "co2e_t",
                          F.when(whole != 0, F.col("co2e_t") / whole).alias("share"))


def _sector_gases(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows with a gas and a listed sector, with whether the sector's gas list covers the gas."""
    cat = bounded_broadcast(catalog.select(F.col("id").alias("sector"), "gases"))
    g, gas = F.col("gases"), F.col("gas_id")
    fluorinated = gas.isin(*FLUORINATED_GASES) | gas.startswith(FLUORINATED_PREFIX)
    covered = ((F.size(g) == 0) | F.array_contains(g, "all") | F.array_contains(g, gas)
               | (F.array_contains(g, FLUORINATED_WORD) & fluorinated))
    return resolved.where(gas.isNotNull()).join(cat, "sector").withColumn("covered", covered)


def unexpected_sector_gases(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """(sector, gas) pairs reported although the sector's gas list does not cover them."""
    return _sector_gases(resolved, catalog).where("not covered").groupBy("sector", "gas_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("actor_id").alias("n_actors"))


def sector_gas_coverage(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per sector: the reported gases that its gas list covers, those it does not, and their rows."""
    rows = _sector_gases(resolved, catalog).groupBy("sector").agg(
        F.array_sort(F.collect_set(F.when(F.col("covered"), F.col("gas_id")))).alias("covered_gases"),
        F.array_sort(F.collect_set(F.when(~F.col("covered"), F.col("gas_id")))).alias("uncovered_gases"),
        F.count_if("covered").alias("n_covered_rows"), F.count_if(~F.col("covered")).alias("n_uncovered_rows"))
    none = F.array().cast("array<string>")
    return catalog.select(F.col("id").alias("sector")).join(rows, "sector", "left").select(
        "sector", *(F.coalesce(c, none).alias(c) for c in ("covered_gases", "uncovered_gases")),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_covered_rows", "n_uncovered_rows")))


#: Tonnes in each unit of mass.
TONNES = {"t": 1.0, "kt": 1000.0, "Gg": 1000.0}


def harmonize_emissions(resolved: DataFrame, gwp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All figures in tonnes and CO2 equivalent, and the rows set aside for an unknown unit.

    Figures reported in ``tCO2e`` have no mass of their own; masses without a known
    warming potential have no equivalent.
    """
    factors = bounded_broadcast(gwp_factors(gwp).groupBy("gas_id").agg(F.min("gwp100").alias("gwp100")))
    unit = F.trim("units")
    scale = F.element_at(F.create_map(*(F.lit(x) for pair in TONNES.items() for x in pair)), unit)
    known = F.coalesce(unit.isin(*TONNES, TOTAL_UNIT), F.lit(False))
    mass = F.col("emissions") * scale
    rows = resolved.where(known).join(factors, "gas_id", "left").select(
        "id", "actor_id", "year", "sector", "gas_id", mass.alias("emissions_t"),
        F.when(unit == TOTAL_UNIT, F.col("emissions")).otherwise(mass * F.col("gwp100")).alias("co2e_t"),
        "datasource_id")
    return rows, resolved.where(~known)


def source_conflicts(resolved: DataFrame) -> DataFrame:
    """Figures for one (actor, year, sector, gas, unit) from two or more sources."""
    keys = ["actor_id", "year", "sector", "gas_id", "units"]
    g = resolved.groupBy(*keys).agg(
        F.count_distinct("datasource_id").alias("n_sources"),
        F.array_sort(F.collect_set("datasource_id")).alias("sources"),
        F.min("emissions").alias("min_value"), F.max("emissions").alias("max_value"))
    scale = F.greatest(F.abs("max_value"), F.abs("min_value"))
    return g.where(F.col("n_sources") >= 2).select(
        *keys, "n_sources", "sources", "min_value", "max_value",
        F.when(scale != 0, (F.col("max_value") - F.col("min_value")) / scale).alias("rel_spread"))


def reporting_coverage(resolved: DataFrame, catalog: DataFrame, totals: DataFrame) -> DataFrame:
    """Per actor-year: sources, leaf and other sectors, gases, and whether a total exists."""
    leaves = leaf_sectors(catalog).withColumn("_leaf", F.lit(True))
    rows = resolved.join(leaves, "sector", "left")
    g = rows.groupBy("actor_id", "year").agg(
        F.count_distinct("datasource_id").alias("n_sources"),
        F.count_distinct(F.when(F.col("_leaf"), F.col("sector"))).alias("n_leaf_sectors"),
        F.count_distinct(F.when(F.col("_leaf").isNull(), F.col("sector"))).alias("n_other_sectors"),
        F.count_distinct("gas_id").alias("n_gases"))
    has = totals.select("actor_id", "year", F.lit(True).alias("_t"))
    return g.join(has, ["actor_id", "year"], "left").select(
        "actor_id", "year", "n_sources", "n_leaf_sectors", "n_other_sectors", "n_gases",
        F.coalesce("_t", F.lit(False)).alias("has_total"))


def years_per_actor_source(resolved: DataFrame) -> DataFrame:
    """First and latest year, distinct years and rows per (actor, source)."""
    return resolved.groupBy("actor_id", "datasource_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("latest_year"),
        F.count_distinct("year").alias("n_years"), F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# Rollups over the actor hierarchy.

def drop_covered_by_ancestor(facts: DataFrame, closure: DataFrame, match: Sequence[str]) -> DataFrame:
    """Drop facts whose actor has a proper ancestor with a fact on the same ``match`` key.

    Each fact is joined to its own ancestors (a few rows per actor), then
    semi-joined to the fact keys; no descendant set is ever expanded.  NULL
    matches NULL in ``match``.
    """
    keys = facts.select(F.col("actor_id").alias("ancestor_id"), *match).distinct()
    up = closure.where(F.col("distance") >= 1).select(F.col("id").alias("actor_id"), "ancestor_id")
    candidates = facts.select("actor_id", *match).distinct().join(up, "actor_id")
    cond = [candidates.ancestor_id == keys.ancestor_id] + [
        candidates[c].eqNullSafe(keys[c]) for c in match]
    covered = candidates.join(keys, cond, "left_semi").select("actor_id", *match)
    cond2 = [facts.actor_id == covered.actor_id] + [facts[c].eqNullSafe(covered[c]) for c in match]
    return facts.join(covered, cond2, "left_anti")


def roll_up(facts: DataFrame, closure: DataFrame, group: Sequence[str], measures: dict) -> DataFrame:
    """Pre-aggregate facts per actor, then add each actor's figures to all its ancestors.

    ``measures`` maps output names to ``(pre-aggregate, re-aggregate)`` pairs.
    Aggregating per actor first keeps the join with the closure small, since the
    root and countries are hot keys.
    """
    pre = facts.groupBy("actor_id", *group).agg(
        *[m[0].alias(name) for name, m in measures.items()])
    up = closure.select(F.col("id").alias("actor_id"), "ancestor_id")
    return pre.join(up, "actor_id").groupBy("ancestor_id", *group).agg(
        *[m[1](name).alias(name) for name, m in measures.items()])


def emissions_rollup(resolved: DataFrame, catalog: DataFrame, actor_ids: DataFrame,
                     closure: DataFrame) -> DataFrame:
    """Emissions per ancestor, year, source and unit, without double counting."""
    facts = (resolved.join(leaf_sectors(catalog), "sector", "left_semi")
             .join(actor_ids.select(F.col("id").alias("actor_id")).distinct(), "actor_id",
                   "left_semi"))
    kept = drop_covered_by_ancestor(facts, closure, ["year", "sector", "gas_id", "datasource_id"])
    return roll_up(kept, closure, ["year", "datasource_id", "units"], {
        "emissions": (F.sum("emissions"), F.sum),
        "n_facts": (F.count(F.lit(1)), F.sum),
    }).select("ancestor_id", "year", "datasource_id", "units", "emissions",
              F.col("n_facts").cast("bigint").alias("n_facts"))


def country_co2e_rollup(co2e: DataFrame, catalog: DataFrame, types: DataFrame,
                        closure: DataFrame) -> DataFrame:
    """CO2e per country or territory and year from its own and subnational figures."""
    facts = (co2e.join(leaf_sectors(catalog), "sector", "left_semi")
             .join(types.select(F.col("id").alias("actor_id")), "actor_id", "left_semi"))
    kept = drop_covered_by_ancestor(facts, closure, ["year", "sector"])
    per_actor = kept.groupBy("actor_id", "year").agg(F.sum("co2e_t").alias("co2e_t"))
    countries = types.where(F.col("type").isin("country", "territory")).select(
        F.col("id").alias("ancestor_id"))
    up = closure.join(countries, "ancestor_id", "left_semi").select(
        F.col("id").alias("actor_id"), "ancestor_id")
    return per_actor.join(up, "actor_id").groupBy(F.col("ancestor_id").alias("country_id"), "year").agg(
        F.sum("co2e_t").alias("co2e_t"), F.count(F.lit(1)).alias("n_actors"))


# ---------------------------------------------------------------------------
# Jobs over the raw tables.

def _tables(spark, root):
    from ghgledger.sources.tables import Tables
    return Tables(spark, root)


def prefer_source_job(spark, root) -> DataFrame:
    """One emission figure per actor, year, sector and gas, chosen by source preference."""
    t = _tables(spark, root)
    return prefer_source(resolved_emissions(t.emission_facts), t.data_sources)


def sector_catalog_job(spark, root) -> DataFrame:
    """Write and return the sector table."""
    from ghgledger.session import work_dir

    catalog, _ = sector_catalog(_tables(spark, root).emission_categories)
    out = work_dir(spark, "sectors")
    catalog.write.mode("overwrite").parquet(f"{out}/sector")
    return spark.read.parquet(f"{out}/sector")


def _co2e(t):
    preferred = prefer_source(resolved_emissions(t.emission_facts), t.data_sources)
    return co2_equivalent(preferred, gwp_factors(t.gwp_factors))


def co2_equivalent_job(spark, root) -> DataFrame:
    """CO2 equivalent per actor, year and sector from tonnes and one review's warming potentials."""
    return _co2e(_tables(spark, root))


def total_excluding_lulucf_job(spark, root) -> DataFrame:
    """Sum of non-land-use leaf sectors beside the reported total, per actor and year."""
    t = _tables(spark, root)
    catalog, _ = sector_catalog(t.emission_categories)
    return total_excluding_lulucf(_co2e(t), catalog, reported_totals(t.total_facts, t.data_sources))


def emissions_by_sector_job(spark, root) -> DataFrame:
    """Leaf CO2e summed up the sector taxonomy, with each sector's share of the total."""
    t = _tables(spark, root)
    catalog, closure = sector_catalog(t.emission_categories)
    return emissions_by_sector(_co2e(t), catalog, closure)


def gas_breakdown_job(spark, root) -> DataFrame:
    """CO2e per actor, year and gas over leaf sectors, with each gas's share."""
    t = _tables(spark, root)
    catalog, _ = sector_catalog(t.emission_categories)
    preferred = prefer_source(resolved_emissions(t.emission_facts), t.data_sources)
    return gas_breakdown(preferred, gwp_factors(t.gwp_factors), catalog)


def unexpected_sector_gases_job(spark, root) -> DataFrame:
    """Sector and gas pairs reported although the sector's gas list does not cover the gas."""
    t = _tables(spark, root)
    catalog, _ = sector_catalog(t.emission_categories)
    return unexpected_sector_gases(resolved_emissions(t.emission_facts), catalog)


def sector_gas_coverage_job(spark, root) -> DataFrame:
    """Reported gases per sector that its category list covers or leaves out."""
    t = _tables(spark, root)
    catalog, _ = sector_catalog(t.emission_categories)
    return sector_gas_coverage(resolved_emissions(t.emission_facts), catalog)


def harmonize_emissions_job(spark, root) -> DataFrame:
    """Write all figures in one common form, and beside them the rows set aside."""
    from ghgledger.session import work_dir
    t = _tables(spark, root)
    rows, aside = harmonize_emissions(resolved_emissions(t.emission_facts), t.gwp_factors)
    out = work_dir(spark, "harmonized-emissions")
    rows.write.parquet(f"{out}/emissions")
    aside.write.parquet(f"{out}/set_aside")
    return spark.read.parquet(f"{out}/emissions")


def source_conflicts_job(spark, root) -> DataFrame:
    """Figures that two or more sources report for the same key and unit, with their spread."""
    return source_conflicts(resolved_emissions(_tables(spark, root).emission_facts))


def reporting_coverage_job(spark, root) -> DataFrame:
    """Per actor and year: sources, leaf and other sectors, gases, and whether a total exists."""
    t = _tables(spark, root)
    catalog, _ = sector_catalog(t.emission_categories)
    return reporting_coverage(resolved_emissions(t.emission_facts), catalog,
                              reported_totals(t.total_facts, t.data_sources))


def latest_year_per_actor_job(spark, root) -> DataFrame:
    """First and latest year, distinct years and rows per actor and source."""
    return years_per_actor_source(resolved_emissions(_tables(spark, root).emission_facts))


def emissions_rollup_job(spark, root) -> DataFrame:
    """Emissions per ancestor, year, source and unit, without counting a figure twice."""
    from ghgledger.plans.actors import all_actors_of
    from ghgledger.plans.hierarchy import actor_closure
    from ghgledger.session import cut_lineage

    t = _tables(spark, root)
    actors = cut_lineage(all_actors_of(t))
    closure, _ = actor_closure(actors)
    catalog, _ = sector_catalog(t.emission_categories)
    resolved = cut_lineage(resolved_emissions(t.emission_facts))
    return emissions_rollup(resolved, catalog, actors, closure)


def country_co2e_rollup_job(spark, root) -> DataFrame:
    """CO2e per country or territory and year from its own and subnational figures."""
    from ghgledger.plans.actors import actor_types, all_actors_of
    from ghgledger.plans.hierarchy import actor_closure
    from ghgledger.session import cut_lineage

    t = _tables(spark, root)
    actors = cut_lineage(all_actors_of(t))
    closure, _ = actor_closure(actors)
    catalog, _ = sector_catalog(t.emission_categories)
    co2e = cut_lineage(_co2e(t))
    return country_co2e_rollup(co2e, catalog, actor_types(actors), closure)
