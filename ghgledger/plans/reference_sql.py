"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the raw tables, registered as views
under their own names.  The tests compare the Spark jobs with these statements;
they are written independently of the DataFrame code (window ``row_number``
picks and recursive CTEs instead of aggregations and iterative joins).
"""

from __future__ import annotations

SOURCE_RANK = """CASE {col}
    WHEN 'inventoryhub:national-2024' THEN 1 WHEN 'inventoryhub:national-2023' THEN 2
    WHEN 'regionalstats:subnational' THEN 3 WHEN 'cityclimate:reports' THEN 4 ELSE 5 END"""

INDICATOR_RANK = """CASE {col}
    WHEN 'statsbank:gdp' THEN 1 WHEN 'worldfigures:economy' THEN 2
    WHEN 'statsbank:population' THEN 3 WHEN 'censusnet:population' THEN 4
    WHEN 'energywatch:consumption' THEN 5 ELSE 6 END"""

COUNTRIES_CTE = """countries AS (
  SELECT DISTINCT c.country_code_alpha2 AS id, c.name_short AS name,
    CAST(NULL AS VARCHAR) AS is_part_of,
    CASE s.is_independent WHEN 'true' THEN 'country' WHEN 'false' THEN 'territory' END AS type,
    CASE WHEN trim(s.sovereign_country_code) <> '' THEN s.sovereign_country_code END AS sovereign_code,
    'coderegistry:countries' AS datasource_id
  FROM country_codes c JOIN country_status s ON c.country_code_alpha2 = s.country_code)"""

SUBDIVISIONS_CTE = """sub_rows AS (
  SELECT subdivision_code AS id, subdivision_name AS name,
    CASE WHEN parent_subdivision <> '' THEN parent_subdivision ELSE country_code_alpha2 END AS is_part_of,
    CASE WHEN parent_subdivision <> '' THEN 'adm2' ELSE 'adm1' END AS type, line_no
  FROM subdivision_codes),
subdivisions AS (
  SELECT id, name, is_part_of, type, CAST(NULL AS VARCHAR) AS sovereign_code,
    'coderegistry:subdivisions' AS datasource_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY type, line_no) AS rn FROM sub_rows)
  WHERE rn = 1)"""


def cities_cte(source: str = "location_codes", per_file: bool = False) -> str:
    part = ", file_part" if per_file else ""
    return f"""loc_keys AS (
  SELECT line_no, file_part, name_ascii,
    CASE WHEN location <> '' THEN country || location END AS id,
    CASE WHEN subdivision <> '' THEN country || '-' || subdivision ELSE country END AS is_part_of
  FROM {source}),
known AS (SELECT id FROM countries UNION SELECT id FROM subdivisions),
city_rows AS (SELECT * FROM loc_keys WHERE id IS NOT NULL AND is_part_of IN (SELECT id FROM known)),
cities AS (
  SELECT id, name_ascii AS name, is_part_of, 'city' AS type, CAST(NULL AS VARCHAR) AS sovereign_code,
    'tradecodes:locations' AS datasource_id{part}
  FROM (SELECT *, row_number() OVER (PARTITION BY id{part} ORDER BY line_no) AS rn FROM city_rows)
  WHERE rn = 1)"""


ALL_ACTORS_CTE = f"""{COUNTRIES_CTE},
{SUBDIVISIONS_CTE},
{cities_cte()},
all_actors AS (
  SELECT 'EARTH' AS id, 'Earth' AS name, CAST(NULL AS VARCHAR) AS is_part_of, 'planet' AS type,
    CAST(NULL AS VARCHAR) AS sovereign_code, CAST(NULL AS VARCHAR) AS datasource_id
  UNION ALL SELECT * FROM countries
  UNION ALL SELECT * FROM subdivisions
  UNION ALL SELECT * FROM cities),
types AS (SELECT id, min(type) AS type FROM all_actors GROUP BY id),
ids AS (SELECT DISTINCT id FROM all_actors),
edges AS (SELECT DISTINCT id AS child, is_part_of AS parent FROM all_actors
          WHERE is_part_of IN (SELECT id FROM ids)),
walk(id, anc, dist, chain) AS (
  SELECT id, id, 0, [id] FROM ids
  UNION ALL
  SELECT w.id, e.parent, w.dist + 1, list_append(w.chain, e.parent)
  FROM walk w JOIN edges e ON e.child = w.anc
  WHERE NOT list_contains(w.chain, e.parent)),
closure AS (SELECT anc AS ancestor_id, id, CAST(min(dist) AS INTEGER) AS distance
            FROM walk GROUP BY anc, id)"""

HARMONIZE_COUNTRIES = f"WITH {COUNTRIES_CTE} SELECT * FROM countries"

HARMONIZE_COUNTRIES_WITH_ROOT = f"""WITH {COUNTRIES_CTE}
SELECT 'EARTH' AS id, 'Earth' AS name, CAST(NULL AS VARCHAR) AS is_part_of, 'planet' AS type,
  CAST(NULL AS VARCHAR) AS sovereign_code, CAST(NULL AS VARCHAR) AS datasource_id
UNION ALL SELECT id, name, 'EARTH', type, sovereign_code, datasource_id FROM countries"""

HARMONIZE_SUBDIVISIONS = f"WITH {SUBDIVISIONS_CTE} SELECT * FROM subdivisions"

HARMONIZE_CITIES = f"WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}, {cities_cte()} SELECT * FROM cities"

HARMONIZE_CITIES_PER_FILE = (f"WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}, "
                             f"{cities_cte(per_file=True)} SELECT * FROM cities")

RESTRICT_COUNTRIES = (f"WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}, "
                      "restricted AS (SELECT * FROM location_codes WHERE country IN "
                      "(SELECT id FROM countries)), "
                      f"{cities_cte('restricted')} SELECT * FROM cities")

REQUIRE_FIELDS = (f"WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}, "
                  "complete AS (SELECT * FROM location_codes WHERE name_ascii <> '' "
                  "AND subdivision <> ''), "
                  f"{cities_cte('complete')} SELECT * FROM cities")

HARMONIZE_ALL_ACTORS = f"WITH RECURSIVE {ALL_ACTORS_CTE} SELECT * FROM all_actors"

LOCATION_REJECTS = f"""WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}, {cities_cte()},
firsts AS (SELECT id, min(line_no) AS first_line FROM city_rows GROUP BY id)
SELECT k.line_no, k.id, k.is_part_of,
  CASE WHEN k.id IS NULL THEN 'blank_code'
       WHEN k.is_part_of NOT IN (SELECT id FROM known) THEN 'unknown_parent'
       ELSE 'repeat' END AS reason
FROM loc_keys k LEFT JOIN firsts f ON f.id = k.id
WHERE k.id IS NULL OR k.is_part_of NOT IN (SELECT id FROM known) OR k.line_no > f.first_line"""

ANCESTOR_CLOSURE = f"WITH RECURSIVE {ALL_ACTORS_CTE} SELECT * FROM closure"

ACTOR_PATHS = f"""WITH RECURSIVE {ALL_ACTORS_CTE},
sp AS (SELECT child, min(parent) AS parent FROM edges GROUP BY child),
walk1(id, anc, dist, chain) AS (
  SELECT id, id, 0, [id] FROM ids
  UNION ALL
  SELECT w.id, e.parent, w.dist + 1, list_append(w.chain, e.parent)
  FROM walk1 w JOIN sp e ON e.child = w.anc WHERE NOT list_contains(w.chain, e.parent))
SELECT w.id, list_reverse(w.chain) AS path, CAST(w.dist AS INTEGER) AS depth, w.anc AS top_id,
  t.type AS top_type
FROM walk1 w LEFT JOIN sp ON sp.child = w.anc LEFT JOIN types t ON t.id = w.anc
WHERE sp.child IS NULL"""

ACTORS_WITHIN = f"""WITH RECURSIVE {ALL_ACTORS_CTE},
busiest AS (SELECT country FROM location_codes GROUP BY country
            ORDER BY count(*) DESC, country LIMIT 1)
SELECT c.id, t.type, c.distance FROM closure c JOIN types t ON t.id = c.id
WHERE c.ancestor_id = (SELECT country FROM busiest) AND c.distance >= 1"""

CITY_COUNTS_BY_PARENT = f"""WITH RECURSIVE {ALL_ACTORS_CTE}
SELECT c.ancestor_id AS id, count(*) FILTER (WHERE c.distance = 1) AS direct_children,
  count(*) FILTER (WHERE t.type IN ('adm1', 'adm2')) AS n_subdivisions,
  count(*) FILTER (WHERE t.type = 'city') AS n_cities
FROM closure c LEFT JOIN types t ON t.id = c.id WHERE c.distance >= 1 GROUP BY c.ancestor_id"""

TERRITORIES_BY_SOVEREIGN = f"""WITH {COUNTRIES_CTE}
SELECT t.sovereign_code, (SELECT min(name) FROM countries c WHERE c.id = t.sovereign_code)
    AS sovereign_name,
  count(DISTINCT t.id) AS n_territories, list_sort(list(DISTINCT t.id)) AS territory_ids
FROM countries t WHERE t.type = 'territory' GROUP BY t.sovereign_code"""

SUBDIVISION_ORPHANS = f"""WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}
SELECT id, is_part_of, type,
  CASE WHEN contains(is_part_of, '-') THEN 'missing_subdivision' ELSE 'missing_country' END
    AS parent_kind
FROM subdivisions
WHERE is_part_of NOT IN (SELECT id FROM subdivisions) AND is_part_of NOT IN (SELECT id FROM countries)"""

DUPLICATE_LOCATIONS = """SELECT country || location AS id, count(*) AS n_rows,
  count(DISTINCT file_part) AS n_file_parts,
  count(DISTINCT (change, country, location, name, name_ascii, subdivision, function, status,
                  date, iata, coordinates, remarks)) AS n_versions,
  list_sort(list(line_no)) AS line_nos
FROM location_codes WHERE location <> '' GROUP BY 1 HAVING count(*) >= 2"""

NORMALIZE_NULLS = """SELECT
  CASE WHEN id IN ('', 'null') THEN NULL ELSE id END AS id,
  CASE WHEN name IN ('', 'null') THEN NULL ELSE name END AS name,
  CASE WHEN is_part_of IN ('', 'null') THEN NULL ELSE is_part_of END AS is_part_of,
  CASE WHEN type IN ('', 'null') THEN NULL ELSE type END AS type,
  CASE WHEN sovereign_code IN ('', 'null') THEN NULL ELSE sovereign_code END AS sovereign_code,
  CASE WHEN datasource_id IN ('', 'null') THEN NULL ELSE datasource_id END AS datasource_id,
  batch_id
FROM actor_submissions"""


def latest_cte(table: str, name: str, tie: str) -> str:
    """Latest version per id of a fact table (identical rows once).

    ``tie`` settles conflicting copies with the same time and batch: the smallest
    row, column by column, with NULL last.
    """
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY submitted_at DESC, batch_id DESC, {tie}) AS rn
    FROM (SELECT DISTINCT * FROM {table}))
  WHERE rn = 1)"""


def _nulls_last(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


EMISSION_TIE = _nulls_last("actor_id", "year", "sector", "gas_id", "emissions", "units", "datasource_id")
TOTAL_TIE = _nulls_last("actor_id", "year", "emissions", "units", "datasource_id")
INDICATOR_TIE = _nulls_last("indicator", "year", "actor_id", "value", "datasource_id")
TARGET_TIE = _nulls_last("actor_id", "target_type", "target_value", "baseline_year", "target_year")


RESOLVED_CTE = f"""{latest_cte('emission_facts', 'ef_latest', EMISSION_TIE)},
resolved AS (SELECT * FROM ef_latest WHERE emissions IS NOT NULL),
preferred AS (
  SELECT actor_id, year, sector, gas_id, id, datasource_id, emissions, units, submitted_at,
    n_candidates FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.actor_id, r.year, r.sector, r.gas_id
        ORDER BY {SOURCE_RANK.format(col='r.datasource_id')}, d.published_date DESC NULLS LAST,
                 r.datasource_id ASC NULLS LAST, r.submitted_at DESC, r.id) AS rn,
      count(*) OVER (PARTITION BY r.actor_id, r.year, r.sector, r.gas_id) AS n_candidates
    FROM resolved r LEFT JOIN data_sources d ON d.id = r.datasource_id)
  WHERE rn = 1),
factors AS (SELECT DISTINCT gas_id, gwp100 FROM gwp_factors WHERE datasource_id = 'assess:fifth'),
co2e AS (SELECT p.actor_id, p.year, p.sector, sum(p.emissions * f.gwp100) AS co2e_t,
           count(DISTINCT p.gas_id) AS n_gases
         FROM preferred p JOIN factors f ON f.gas_id = p.gas_id WHERE p.units = 't'
         GROUP BY p.actor_id, p.year, p.sector)"""

TOTALS_CTE = f"""{latest_cte('total_facts', 'tf_latest', TOTAL_TIE)},
totals AS (
  SELECT actor_id, year, emissions, datasource_id FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.actor_id, t.year
        ORDER BY {SOURCE_RANK.format(col='t.datasource_id')}, d.published_date DESC NULLS LAST,
                 t.datasource_id ASC NULLS LAST, t.submitted_at DESC, t.id) AS rn
    FROM tf_latest t LEFT JOIN data_sources d ON d.id = t.datasource_id
    WHERE t.emissions IS NOT NULL AND t.units = 'tCO2e')
  WHERE rn = 1)"""

REPORTED_TOTAL_HISTORY = f"""WITH rows AS (SELECT DISTINCT * FROM total_facts),
named AS (SELECT DISTINCT actor_id, year, id FROM rows),
moments AS (SELECT DISTINCT n.actor_id, n.year, r.submitted_at AS moment FROM named n JOIN rows r ON r.id = n.id),
known AS (
  SELECT m.actor_id AS a, m.year AS y, m.moment, r.*, row_number() OVER (PARTITION BY m.actor_id, m.year, m.moment, r.id
      ORDER BY r.submitted_at DESC, r.batch_id DESC, {", ".join(f"r.{c} ASC NULLS LAST" for c in (
          "actor_id", "year", "emissions", "units", "datasource_id"))}) AS version
  FROM moments m JOIN named n ON n.actor_id = m.actor_id AND n.year = m.year
  JOIN rows r ON r.id = n.id AND r.submitted_at <= m.moment),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY a, y, moment
      ORDER BY {SOURCE_RANK.format(col='k.datasource_id')}, d.published_date DESC NULLS LAST,
               k.datasource_id ASC NULLS LAST, k.submitted_at DESC, k.id) AS place
  FROM known k LEFT JOIN data_sources d ON d.id = k.datasource_id
  WHERE k.version = 1 AND k.actor_id = a AND k.year = y AND k.emissions IS NOT NULL AND k.units = 'tCO2e'),
states AS (
  SELECT m.actor_id, m.year, m.moment, r.id IS NOT NULL AS found, r.emissions, r.datasource_id,
    lag(struct_pack(f := r.id IS NOT NULL, e := r.emissions, d := r.datasource_id)) OVER w AS previous
  FROM moments m LEFT JOIN ranked r ON r.a = m.actor_id AND r.y = m.year AND r.moment = m.moment AND r.place = 1
  WINDOW w AS (PARTITION BY m.actor_id, m.year ORDER BY m.moment)),
changes AS (
  SELECT *, lead(moment) OVER (PARTITION BY actor_id, year ORDER BY moment) AS valid_to FROM states
  WHERE previous IS NULL OR previous.f <> found OR previous.e IS DISTINCT FROM emissions
    OR previous.d IS DISTINCT FROM datasource_id)
SELECT actor_id, year, moment AS valid_from, valid_to, emissions, datasource_id FROM changes WHERE found"""

CATALOG_CTE = r"""cat_rows AS (
  SELECT code AS id, description AS name,
    CASE WHEN code = '0' THEN NULL
         WHEN code IN ('M.0.EL', 'M.LULUCF') THEN '0'
         WHEN code IN ('1', '2', '4', '5', 'M.AG') THEN 'M.0.EL'
         WHEN code IN ('3.A', 'M.AG.ELV') THEN 'M.AG'
         WHEN contains(code, '.') THEN regexp_extract(code, '^(.*)\.[^.]*$', 1) END AS parent_id,
    list_filter(list_transform(string_split(coalesce(gases_covered, ''), ','), lambda x: trim(x)),
                lambda x: x <> '') AS gases
  FROM emission_categories WHERE code <> '3'),
cat_edges AS (SELECT id AS child, parent_id AS parent FROM cat_rows
              WHERE parent_id IN (SELECT id FROM cat_rows)),
cat_walk(id, anc, dist) AS (
  SELECT id, id, 0 FROM cat_rows
  UNION ALL
  SELECT w.id, e.parent, w.dist + 1 FROM cat_walk w JOIN cat_edges e ON e.child = w.anc),
leaves AS (SELECT id FROM cat_rows WHERE id NOT IN
           (SELECT parent_id FROM cat_rows WHERE parent_id IS NOT NULL))"""

PREFER_SOURCE = f"WITH {RESOLVED_CTE} SELECT * FROM preferred"

CO2_EQUIVALENT = f"WITH {RESOLVED_CTE} SELECT * FROM co2e"

SECTOR_CATALOG = f"""WITH RECURSIVE {CATALOG_CTE}
SELECT c.id, c.name, c.parent_id,
  CAST((SELECT count(*) - 1 FROM cat_walk w WHERE w.id = c.id) AS INTEGER) AS level,
  c.id IN (SELECT id FROM leaves) AS is_leaf, c.gases
FROM cat_rows c"""

TOTAL_EXCLUDING_LULUCF = f"""WITH RECURSIVE {RESOLVED_CTE}, {TOTALS_CTE}, {CATALOG_CTE},
computed AS (SELECT actor_id, year, sum(co2e_t) AS computed FROM co2e
             WHERE sector IN (SELECT id FROM leaves) AND sector <> 'M.LULUCF'
             GROUP BY actor_id, year)
SELECT coalesce(c.actor_id, t.actor_id) AS actor_id, coalesce(c.year, t.year) AS year,
  c.computed, t.emissions AS reported, t.datasource_id AS reported_source,
  c.computed - t.emissions AS difference,
  CASE WHEN t.emissions <> 0 THEN c.computed / t.emissions END AS ratio
FROM computed c FULL JOIN totals t ON c.actor_id = t.actor_id AND c.year = t.year"""

EMISSIONS_BY_SECTOR = f"""WITH RECURSIVE {RESOLVED_CTE}, {CATALOG_CTE},
summed AS (SELECT c.actor_id, c.year, w.anc AS sector, sum(c.co2e_t) AS co2e_t
           FROM co2e c JOIN cat_walk w ON w.id = c.sector
           WHERE c.sector IN (SELECT id FROM leaves) GROUP BY c.actor_id, c.year, w.anc)
SELECT s.actor_id, s.year, s.sector, s.co2e_t,
  CASE WHEN z.co2e_t <> 0 THEN s.co2e_t / z.co2e_t END AS share
FROM summed s LEFT JOIN summed z ON z.actor_id = s.actor_id AND z.year = s.year AND z.sector = '0'"""

GAS_BREAKDOWN = f"""WITH RECURSIVE {RESOLVED_CTE}, {CATALOG_CTE},
per_gas AS (SELECT p.actor_id, p.year, p.gas_id, sum(p.emissions * f.gwp100) AS co2e_t
            FROM preferred p JOIN factors f ON f.gas_id = p.gas_id
            WHERE p.units = 't' AND p.sector IN (SELECT id FROM leaves)
            GROUP BY p.actor_id, p.year, p.gas_id)
SELECT actor_id, year, gas_id, co2e_t,
  CASE WHEN sum(co2e_t) OVER (PARTITION BY actor_id, year) <> 0
       THEN co2e_t / sum(co2e_t) OVER (PARTITION BY actor_id, year) END AS share
FROM per_gas"""

UNEXPECTED_SECTOR_GASES = f"""WITH RECURSIVE {RESOLVED_CTE}, {CATALOG_CTE}
SELECT r.sector, r.gas_id, count(*) AS n_rows, count(DISTINCT r.actor_id) AS n_actors
FROM resolved r JOIN cat_rows c ON c.id = r.sector
WHERE r.gas_id IS NOT NULL AND NOT (
  len(c.gases) = 0 OR list_contains(c.gases, 'all') OR list_contains(c.gases, r.gas_id)
  OR (list_contains(c.gases, 'fluorinated')
      AND (r.gas_id IN ('SF6', 'NF3', 'CF4') OR starts_with(r.gas_id, 'HFC'))))
GROUP BY r.sector, r.gas_id"""

SOURCE_CONFLICTS = f"""WITH {RESOLVED_CTE}
SELECT actor_id, year, sector, gas_id, units, count(DISTINCT datasource_id) AS n_sources,
  list_sort(list(DISTINCT datasource_id) FILTER (WHERE datasource_id IS NOT NULL)) AS sources,
  min(emissions) AS min_value, max(emissions) AS max_value,
  CASE WHEN greatest(abs(max(emissions)), abs(min(emissions))) <> 0
       THEN (max(emissions) - min(emissions)) / greatest(abs(max(emissions)), abs(min(emissions)))
  END AS rel_spread
FROM resolved GROUP BY actor_id, year, sector, gas_id, units
HAVING count(DISTINCT datasource_id) >= 2"""

LATEST_YEAR_PER_ACTOR = f"""WITH {RESOLVED_CTE}
SELECT actor_id, datasource_id, min(year) AS first_year, max(year) AS latest_year,
  count(DISTINCT year) AS n_years, count(*) AS n_rows
FROM resolved GROUP BY actor_id, datasource_id"""

EMISSION_TREND = f"""WITH {TOTALS_CTE}
SELECT actor_id, year, emissions, prev_year, prev_emissions, emissions - prev_emissions AS change,
  CASE WHEN prev_emissions <> 0 THEN (emissions - prev_emissions) / prev_emissions END AS pct_change,
  CAST(year - prev_year AS INTEGER) AS gap_years
FROM (SELECT actor_id, year, emissions,
        lag(year) OVER (PARTITION BY actor_id ORDER BY year) AS prev_year,
        lag(emissions) OVER (PARTITION BY actor_id ORDER BY year) AS prev_emissions FROM totals)"""

INDICATORS_CTE = f"""{latest_cte('indicator_values', 'iv_latest', INDICATOR_TIE)},
indicators AS (
  SELECT actor_id, year, indicator, value FROM (
    SELECT *, row_number() OVER (PARTITION BY actor_id, year, indicator
        ORDER BY {INDICATOR_RANK.format(col='datasource_id')}, submitted_at DESC, id) AS rn
    FROM iv_latest WHERE value IS NOT NULL)
  WHERE rn = 1),
wide AS (SELECT actor_id, year,
           max(value) FILTER (WHERE indicator = 'population') AS population,
           max(value) FILTER (WHERE indicator = 'gdp') AS gdp,
           max(value) FILTER (WHERE indicator = 'energyconsumption') AS energy
         FROM indicators GROUP BY actor_id, year)"""

KAYA_FACTORS = f"""WITH {TOTALS_CTE}, {INDICATORS_CTE}
SELECT t.actor_id, t.year, t.emissions, w.population,
  CASE WHEN w.population <> 0 THEN w.gdp / w.population END AS gdp_per_capita,
  CASE WHEN w.gdp <> 0 THEN w.energy / w.gdp END AS energy_per_gdp,
  CASE WHEN w.energy <> 0 THEN t.emissions / w.energy END AS emissions_per_energy
FROM totals t LEFT JOIN wide w ON w.actor_id = t.actor_id AND w.year = t.year"""

EMISSIONS_PER_CAPITA = f"""WITH {TOTALS_CTE}, {INDICATORS_CTE}
SELECT t.actor_id, t.year, t.emissions, w.population,
  CASE WHEN w.population <> 0 THEN t.emissions / w.population END AS per_capita
FROM totals t JOIN wide w ON w.actor_id = t.actor_id AND w.year = t.year
WHERE w.population IS NOT NULL"""

EMISSION_INTENSITY_GDP = f"""WITH {TOTALS_CTE}, {INDICATORS_CTE}
SELECT t.actor_id, t.year, t.emissions, w.gdp,
  CASE WHEN w.gdp <> 0 THEN t.emissions / w.gdp END AS intensity
FROM totals t JOIN wide w ON w.actor_id = t.actor_id AND w.year = t.year WHERE w.gdp IS NOT NULL"""

TOP_EMITTERS_BY_YEAR = f"""WITH {TOTALS_CTE}, {COUNTRIES_CTE}
SELECT year, CAST(rank AS INTEGER) AS rank, actor_id, emissions FROM (
  SELECT year, actor_id, emissions,
    row_number() OVER (PARTITION BY year ORDER BY emissions DESC, actor_id) AS rank
  FROM totals WHERE actor_id IN (SELECT id FROM countries WHERE type IN ('country', 'territory')))
WHERE rank <= 10"""

TARGETS_CTE = latest_cte("target_facts", "tg_latest", TARGET_TIE) + r""",
targets AS (
  SELECT id, actor_id,
    CASE WHEN regexp_matches(trim(target_value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(target_value) AS DOUBLE) END AS target_value,
    CASE WHEN regexp_matches(trim(baseline_year), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(baseline_year) AS INTEGER) END AS baseline_year,
    CASE WHEN regexp_matches(trim(target_year), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
          AND CAST(trim(target_year) AS DOUBLE) = floor(CAST(trim(target_year) AS DOUBLE))
         THEN TRY_CAST(CAST(trim(target_year) AS DOUBLE) AS INTEGER) END AS target_year,
    target_type
  FROM tg_latest),
kept AS (SELECT * EXCLUDE (target_type) FROM targets
         WHERE target_type IN ('absolute reduction', 'absolute_reduction')
           AND target_value IS NOT NULL AND target_year IS NOT NULL)"""

TARGET_PROGRESS = f"""WITH {TOTALS_CTE}, {TARGETS_CTE},
latest AS (SELECT actor_id, max(year) AS latest_year, arg_max(emissions, year) AS latest
           FROM totals GROUP BY actor_id),
joined AS (
  SELECT k.*, b.emissions AS baseline, l.latest_year, l.latest,
    b.emissions * (1 - k.target_value / 100) AS goal
  FROM kept k LEFT JOIN totals b ON b.actor_id = k.actor_id AND b.year = k.baseline_year
  LEFT JOIN latest l ON l.actor_id = k.actor_id)
SELECT id, actor_id, target_value, baseline_year, target_year, baseline, latest_year, latest, goal,
  CASE WHEN baseline - goal <> 0 THEN (baseline - latest) / (baseline - goal) END AS progress
FROM joined"""

BASELINE_COVERAGE = f"""WITH {TOTALS_CTE}, {TARGETS_CTE}
SELECT k.id, k.actor_id, k.baseline_year,
  EXISTS (SELECT 1 FROM totals t WHERE t.actor_id = k.actor_id AND t.year = k.baseline_year)
    AS has_baseline_total,
  (SELECT t.year FROM totals t WHERE t.actor_id = k.actor_id AND k.baseline_year IS NOT NULL
   ORDER BY abs(t.year - k.baseline_year), t.year LIMIT 1) AS nearest_year,
  (SELECT count(*) FROM totals t WHERE t.actor_id = k.actor_id) AS n_years_with_total
FROM kept k"""

LATE_CORRECTIONS = """WITH v AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_versions,
    row_number() OVER (PARTITION BY id ORDER BY submitted_at, batch_id, emissions NULLS FIRST)
      AS first_rank,
    row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, batch_id DESC,
                       emissions DESC NULLS LAST) AS last_rank
  FROM (SELECT DISTINCT * FROM emission_facts))
SELECT f.id, f.n_versions, f.emissions AS first_value, f.submitted_at AS first_at,
  l.emissions AS last_value, l.submitted_at AS last_at,
  CAST(floor((epoch_us(l.submitted_at) - epoch_us(f.submitted_at)) / 86400000000.0) AS INTEGER)
    AS delay_days
FROM v f JOIN v l ON l.id = f.id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.n_versions >= 2"""

APPROX_CITY_COUNTS_EXACT = """SELECT country,
  CAST(count(DISTINCT location) FILTER (WHERE location <> '') AS DOUBLE) AS est_locations
FROM location_codes GROUP BY country"""

BY_QUERY = {
    "harmonize_countries": HARMONIZE_COUNTRIES,
    "harmonize_countries_with_root": HARMONIZE_COUNTRIES_WITH_ROOT,
    "harmonize_subdivisions": HARMONIZE_SUBDIVISIONS,
    "harmonize_cities": HARMONIZE_CITIES,
    "harmonize_cities_per_file": HARMONIZE_CITIES_PER_FILE,
    "restrict_countries": RESTRICT_COUNTRIES,
    "require_fields": REQUIRE_FIELDS,
    "harmonize_all_actors": HARMONIZE_ALL_ACTORS,
    "location_rejects": LOCATION_REJECTS,
    "ancestor_closure": ANCESTOR_CLOSURE,
    "actor_paths": ACTOR_PATHS,
    "actors_within": ACTORS_WITHIN,
    "city_counts_by_parent": CITY_COUNTS_BY_PARENT,
    "territories_by_sovereign": TERRITORIES_BY_SOVEREIGN,
    "subdivision_orphans": SUBDIVISION_ORPHANS,
    "duplicate_locations": DUPLICATE_LOCATIONS,
    "prefer_source": PREFER_SOURCE,
    "co2_equivalent": CO2_EQUIVALENT,
    "sector_catalog": SECTOR_CATALOG,
    "total_excluding_lulucf": TOTAL_EXCLUDING_LULUCF,
    "emissions_by_sector": EMISSIONS_BY_SECTOR,
    "gas_breakdown": GAS_BREAKDOWN,
    "unexpected_sector_gases": UNEXPECTED_SECTOR_GASES,
    "source_conflicts": SOURCE_CONFLICTS,
    "latest_year_per_actor": LATEST_YEAR_PER_ACTOR,
    "emission_trend": EMISSION_TREND,
    "kaya_factors": KAYA_FACTORS,
    "emissions_per_capita": EMISSIONS_PER_CAPITA,
    "emission_intensity_gdp": EMISSION_INTENSITY_GDP,
    "top_emitters_by_year": TOP_EMITTERS_BY_YEAR,
    "target_progress": TARGET_PROGRESS,
    "baseline_coverage": BASELINE_COVERAGE,
    "reported_total_history": REPORTED_TOTAL_HISTORY,
}


# ---------------------------------------------------------------------------
# Quality checks over the submitted tables (text tokens '' and 'null' are NULL).

TEXT_COLUMNS = {
    "actor_submissions": ("id", "name", "is_part_of", "type", "sovereign_code", "datasource_id"),
    "emission_facts": ("id", "actor_id", "sector", "gas_id", "units", "datasource_id"),
    "total_facts": ("id", "actor_id", "units", "datasource_id"),
    "target_facts": ("id", "actor_id", "target_type", "target_value", "baseline_year",
                     "target_year", "url", "datasource_id"),
    "indicator_values": ("id", "indicator", "actor_id", "datasource_id"),
}
REQUIRED = {
    "actor_submissions": ("id", "name", "type"),
    "emission_facts": ("id", "actor_id", "year", "sector", "emissions", "units", "datasource_id"),
    "total_facts": ("id", "actor_id", "year", "emissions", "units", "datasource_id"),
    "target_facts": ("id", "actor_id", "target_type", "target_value", "baseline_year",
                     "target_year", "url", "datasource_id"),
    "indicator_values": ("id", "indicator", "year", "actor_id", "value", "datasource_id"),
}


def normalized_cte(table: str) -> str:
    cols = ", ".join(f"CASE WHEN {c} IN ('', 'null') THEN NULL ELSE {c} END AS {c}"
                     for c in TEXT_COLUMNS[table])
    return f"n_{table} AS (SELECT * REPLACE ({cols}) FROM {table})"


NORMALIZED_CTE = ",\n".join(normalized_cte(t) for t in TEXT_COLUMNS)


def _violation(table: str, rule: str, column: str, value: str, where: str) -> str:
    return (f"SELECT '{table}' AS \"table\", id, CAST(batch_id AS BIGINT) AS batch_id, "
            f"'{rule}' AS rule, '{column}' AS \"column\", CAST({value} AS VARCHAR) AS value "
            f"FROM n_{table} WHERE {where}")


REQUIRED_SQL = " UNION ".join(_violation(t, "required", c, "NULL", f"{c} IS NULL")
                              for t, cols in REQUIRED.items() for c in cols)
ENUM_SQL = " UNION ".join([
    _violation("actor_submissions", "enum", "type", "type",
               "type IS NOT NULL AND type NOT IN "
               "('planet', 'country', 'territory', 'adm1', 'adm2', 'city')"),
    _violation("target_facts", "enum", "target_type", "target_type",
               "target_type IS NOT NULL AND target_type NOT IN "
               "('absolute reduction', 'absolute_reduction')")])
_DECIMAL = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"
_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
TYPES_SQL = " UNION ".join([
    _violation("target_facts", "type", "target_value", "target_value",
               f"target_value IS NOT NULL AND NOT regexp_matches({_STRIP.format(c='target_value')}, "
               f"{_DECIMAL})")] + [
    _violation("target_facts", "type", c, c,
               f"{c} IS NOT NULL AND (NOT regexp_matches({_STRIP.format(c=c)}, '^[+-]?[0-9]+$') "
               f"OR TRY_CAST({_STRIP.format(c=c)} AS INTEGER) IS NULL)")
    for c in ("baseline_year", "target_year")])
FOREIGN_KEYS_SQL = " UNION ".join(
    [_violation(t, "foreign_key", "actor_id", "actor_id",
                "actor_id IS NOT NULL AND actor_id NOT IN (SELECT id FROM ids)")
     for t in ("emission_facts", "total_facts", "target_facts", "indicator_values")]
    + [_violation(t, "foreign_key", "datasource_id", "datasource_id",
                  "datasource_id IS NOT NULL AND datasource_id NOT IN (SELECT id FROM data_sources)")
       for t in TEXT_COLUMNS]
    + [_violation("emission_facts", "foreign_key", "sector", "sector",
                  "sector IS NOT NULL AND sector NOT IN (SELECT code FROM emission_categories)"),
       _violation("emission_facts", "foreign_key", "gas_id", "gas_id",
                  "gas_id IS NOT NULL AND gas_id NOT IN (SELECT gas_id FROM gwp_factors)")])
SELF_REFERENCES_SQL = " UNION ".join(
    _violation("actor_submissions", "self_reference", c, c,
               f"{c} IS NOT NULL AND {c} NOT IN (SELECT id FROM ids) AND NOT EXISTS ("
               f"SELECT 1 FROM n_actor_submissions o WHERE o.batch_id = n_actor_submissions.batch_id "
               f"AND o.id = n_actor_submissions.{c})")
    for c in ("is_part_of", "sovereign_code"))

CHECK_REQUIRED = f"WITH {NORMALIZED_CTE} {REQUIRED_SQL}"
CHECK_ENUM = f"WITH {NORMALIZED_CTE} {ENUM_SQL}"
CHECK_TYPES = f"WITH {NORMALIZED_CTE} {TYPES_SQL}"
CHECK_FOREIGN_KEYS = f"WITH RECURSIVE {ALL_ACTORS_CTE}, {NORMALIZED_CTE} {FOREIGN_KEYS_SQL}"
CHECK_SELF_REFERENCES = f"WITH RECURSIVE {ALL_ACTORS_CTE}, {NORMALIZED_CTE} {SELF_REFERENCES_SQL}"
DATA_QUALITY_SUMMARY = f"""WITH RECURSIVE {ALL_ACTORS_CTE}, {NORMALIZED_CTE},
v AS ({REQUIRED_SQL} UNION {ENUM_SQL} UNION {TYPES_SQL} UNION {FOREIGN_KEYS_SQL}
      UNION {SELF_REFERENCES_SQL})
SELECT "table", rule, "column", count(*) AS n_violations, count(DISTINCT id) AS n_ids,
  count(DISTINCT batch_id) AS n_batches
FROM v GROUP BY "table", rule, "column\""""

CHECK_PRIMARY_KEY = f"""WITH RECURSIVE {ALL_ACTORS_CTE},
per_id AS (
  {" UNION ALL ".join(
      f"SELECT '{t}' AS tbl, id, count(*) AS n_rows, list_sort(list(DISTINCT batch_id)) AS batch_ids "
      f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY id" for t in TEXT_COLUMNS)})
SELECT tbl AS "table", id, 'duplicate' AS rule, n_rows, batch_ids FROM per_id WHERE n_rows >= 2
UNION ALL
SELECT tbl, id, 'exists', n_rows, batch_ids FROM per_id
WHERE tbl = 'actor_submissions' AND id IN (SELECT id FROM ids)"""

# ---------------------------------------------------------------------------
# Delivery audits.

_TABLE_COLUMNS = {
    "actor_submissions": "id, name, is_part_of, type, sovereign_code, datasource_id, batch_id",
    "emission_facts": "id, actor_id, year, sector, gas_id, emissions, units, datasource_id, "
                      "batch_id, submitted_at",
    "total_facts": "id, actor_id, year, emissions, units, datasource_id, batch_id, submitted_at",
    "target_facts": "id, actor_id, target_type, target_value, baseline_year, target_year, url, "
                    "datasource_id, batch_id, submitted_at",
    "indicator_values": "id, indicator, year, actor_id, value, datasource_id, batch_id, "
                        "submitted_at",
}

BATCH_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", CAST(batch_id AS BIGINT) AS batch_id, count(*) AS n_rows,
  count(DISTINCT ({cols})) AS n_distinct, count(DISTINCT id) AS n_ids,
  coalesce(list_sort(list(DISTINCT datasource_id) FILTER (WHERE datasource_id IS NOT NULL)),
           []) AS sources,
  {"min(submitted_at)" if "submitted_at" in cols else "CAST(NULL AS TIMESTAMPTZ)"} AS first_at,
  {"max(submitted_at)" if "submitted_at" in cols else "CAST(NULL AS TIMESTAMPTZ)"} AS last_at
FROM {t} GROUP BY batch_id""" for t, cols in _TABLE_COLUMNS.items())

SOURCE_USAGE = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", datasource_id, count(*) AS n_rows,
  count(DISTINCT actor_id) AS n_actors,
  {"CAST(min(year) AS INTEGER)" if t != "target_facts" else "CAST(NULL AS INTEGER)"} AS min_year,
  {"CAST(max(year) AS INTEGER)" if t != "target_facts" else "CAST(NULL AS INTEGER)"} AS max_year,
  coalesce(datasource_id IN (SELECT id FROM data_sources), false) AS listed
FROM (SELECT DISTINCT * FROM {t}) GROUP BY datasource_id"""
    for t in ("emission_facts", "total_facts", "indicator_values", "target_facts"))

CONFORM_TARGETS = f"""WITH n AS (
  SELECT * REPLACE ({", ".join(f"CASE WHEN {c} IN ('', 'null') THEN NULL ELSE {c} END AS {c}"
                               for c in TEXT_COLUMNS["target_facts"])})
  FROM (SELECT DISTINCT * FROM target_facts))
SELECT id, actor_id,
  CASE WHEN target_type = 'absolute reduction' THEN 'absolute_reduction' ELSE target_type END
    AS target_type,
  CASE WHEN regexp_matches({_STRIP.format(c='target_value')}, {_DECIMAL})
       THEN CAST({_STRIP.format(c='target_value')} AS DOUBLE) END AS target_value,
  CASE WHEN regexp_matches({_STRIP.format(c='baseline_year')}, '^[+-]?[0-9]+$')
       THEN TRY_CAST({_STRIP.format(c='baseline_year')} AS INTEGER) END AS baseline_year,
  CASE WHEN regexp_matches({_STRIP.format(c='target_year')}, '^[+-]?[0-9]+$')
       THEN TRY_CAST({_STRIP.format(c='target_year')} AS INTEGER) END AS target_year,
  url, datasource_id, batch_id, submitted_at
FROM n"""

UPSERT_TOUCH = """WITH rows AS (SELECT DISTINCT * FROM emission_facts),
b AS (SELECT batch_id, min(submitted_at) AS batch_at FROM rows GROUP BY batch_id),
r AS (SELECT rows.*, b.batch_at FROM rows JOIN b USING (batch_id)),
first AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_at, batch_id,
      emissions ASC NULLS LAST, units ASC NULLS LAST, actor_id ASC NULLS FIRST,
      year ASC NULLS FIRST, sector ASC NULLS FIRST, gas_id ASC NULLS FIRST,
      datasource_id ASC NULLS FIRST) AS rn FROM r) WHERE rn = 1),
last AS (SELECT id, arg_max(batch_at, (batch_at, batch_id)) AS updated_at FROM r GROUP BY id)
SELECT f.id, f.actor_id, f.year, f.sector, f.gas_id, f.emissions, f.units, f.datasource_id,
  f.batch_id, f.batch_at AS created_at, l.updated_at
FROM first f JOIN last l USING (id)"""

SAME_NAME_CITIES = f"""WITH {COUNTRIES_CTE}, {SUBDIVISIONS_CTE}, {cities_cte()},
c AS (SELECT DISTINCT id, is_part_of, lower(trim(name)) AS key FROM cities WHERE name IS NOT NULL)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, a.is_part_of, a.key AS name
FROM c a JOIN c b ON a.is_part_of = b.is_part_of AND a.key = b.key AND a.id < b.id"""

REPORTING_COVERAGE = f"""WITH RECURSIVE {RESOLVED_CTE}, {TOTALS_CTE}, {CATALOG_CTE}
SELECT r.actor_id, r.year, count(DISTINCT r.datasource_id) AS n_sources,
  count(DISTINCT r.sector) FILTER (WHERE r.sector IN (SELECT id FROM leaves)) AS n_leaf_sectors,
  count(DISTINCT r.sector) FILTER (WHERE r.sector NOT IN (SELECT id FROM leaves))
    AS n_other_sectors,
  count(DISTINCT r.gas_id) AS n_gases,
  EXISTS (SELECT 1 FROM totals t WHERE t.actor_id = r.actor_id AND t.year = r.year) AS has_total
FROM resolved r GROUP BY r.actor_id, r.year"""

# ---------------------------------------------------------------------------
# Rollups, pledges, interpolation.

EMISSIONS_ROLLUP = f"""WITH RECURSIVE {RESOLVED_CTE}, {CATALOG_CTE}, {ALL_ACTORS_CTE},
facts AS (SELECT * FROM resolved WHERE sector IN (SELECT id FROM leaves)
          AND actor_id IN (SELECT id FROM ids)),
kept AS (SELECT f.* FROM facts f WHERE NOT EXISTS (
  SELECT 1 FROM closure c JOIN facts g ON g.actor_id = c.ancestor_id
  WHERE c.id = f.actor_id AND c.distance >= 1 AND g.year = f.year AND g.sector = f.sector
    AND g.gas_id IS NOT DISTINCT FROM f.gas_id
    AND g.datasource_id IS NOT DISTINCT FROM f.datasource_id))
SELECT c.ancestor_id, k.year, k.datasource_id, k.units, sum(k.emissions) AS emissions,
  count(*) AS n_facts
FROM kept k JOIN closure c ON c.id = k.actor_id
GROUP BY c.ancestor_id, k.year, k.datasource_id, k.units"""

COUNTRY_CO2E_ROLLUP = f"""WITH RECURSIVE {RESOLVED_CTE}, {CATALOG_CTE}, {ALL_ACTORS_CTE},
facts AS (SELECT * FROM co2e WHERE sector IN (SELECT id FROM leaves)
          AND actor_id IN (SELECT id FROM ids)),
kept AS (SELECT f.* FROM facts f WHERE NOT EXISTS (
  SELECT 1 FROM closure c JOIN facts g ON g.actor_id = c.ancestor_id
  WHERE c.id = f.actor_id AND c.distance >= 1 AND g.year = f.year AND g.sector = f.sector))
SELECT c.ancestor_id AS country_id, k.year, sum(k.co2e_t) AS co2e_t,
  count(DISTINCT k.actor_id) AS n_actors
FROM kept k JOIN closure c ON c.id = k.actor_id JOIN types t ON t.id = c.ancestor_id
WHERE t.type IN ('country', 'territory')
GROUP BY c.ancestor_id, k.year"""

TERRITORY_EMISSIONS_TO_SOVEREIGN = f"""WITH {TOTALS_CTE}, {COUNTRIES_CTE},
terr AS (SELECT DISTINCT id, sovereign_code FROM countries
         WHERE type = 'territory' AND sovereign_code IS NOT NULL),
t_sum AS (SELECT sovereign_code, year, sum(emissions) AS territories, count(*) AS n
          FROM totals JOIN terr ON terr.id = totals.actor_id GROUP BY sovereign_code, year),
own AS (SELECT actor_id AS sovereign_code, year, emissions AS own FROM totals
        WHERE actor_id IN (SELECT sovereign_code FROM terr))
SELECT coalesce(o.sovereign_code, s.sovereign_code) AS sovereign_code,
  coalesce(o.year, s.year) AS year, o.own, s.territories,
  CAST(coalesce(s.n, 0) AS BIGINT) AS n_territories,
  coalesce(o.own, 0) + coalesce(s.territories, 0) AS combined
FROM own o FULL JOIN t_sum s ON s.sovereign_code = o.sovereign_code AND s.year = o.year"""

REPORTED_VS_CHILDREN = f"""WITH RECURSIVE {TOTALS_CTE}, {ALL_ACTORS_CTE},
links AS (SELECT DISTINCT id, is_part_of FROM all_actors WHERE is_part_of IS NOT NULL),
kids AS (SELECT l.is_part_of AS actor_id, t.year, sum(t.emissions) AS children_sum,
           count(*) AS n_children
         FROM totals t JOIN links l ON l.id = t.actor_id GROUP BY l.is_part_of, t.year)
SELECT o.actor_id, o.year, o.emissions AS own, k.children_sum, k.n_children,
  CASE WHEN o.emissions <> 0 THEN k.children_sum / o.emissions END AS ratio
FROM totals o JOIN kids k ON k.actor_id = o.actor_id AND k.year = o.year"""

TARGET_GAP = f"""WITH p AS ({TARGET_PROGRESS})
SELECT id, actor_id, CAST(target_year - latest_year AS INTEGER) AS years_left,
  CASE WHEN goal > 0 AND latest > 0
       THEN 1 - pow(goal / latest, 1.0 / (target_year - latest_year)) END AS required_rate,
  latest <= goal AS on_track
FROM p WHERE latest IS NOT NULL AND goal IS NOT NULL AND target_year > latest_year"""

INDICATOR_GAP_FILL = f"""WITH {INDICATORS_CTE},
s AS (SELECT actor_id, indicator, year, value,
        lead(year) OVER (PARTITION BY actor_id, indicator ORDER BY year) AS next_year,
        lead(value) OVER (PARTITION BY actor_id, indicator ORDER BY year) AS next_value
      FROM indicators),
g AS (SELECT *, unnest(range(year + 1, next_year)) AS y FROM s WHERE next_year > year + 1)
SELECT actor_id, indicator, CAST(y AS INTEGER) AS year,
  value + (y - year) * (next_value - value) / (next_year - year) AS value,
  CAST(year AS INTEGER) AS prev_year, CAST(next_year AS INTEGER) AS next_year
FROM g"""

BY_QUERY.update({
    "same_name_cities": SAME_NAME_CITIES,
    "reporting_coverage": REPORTING_COVERAGE,
    "emissions_rollup": EMISSIONS_ROLLUP,
    "country_co2e_rollup": COUNTRY_CO2E_ROLLUP,
    "territory_emissions_to_sovereign": TERRITORY_EMISSIONS_TO_SOVEREIGN,
    "reported_vs_children": REPORTED_VS_CHILDREN,
    "target_gap": TARGET_GAP,
    "indicator_gap_fill": INDICATOR_GAP_FILL,
})

HIERARCHY_DEPTH_BY_COUNTRY = ACTOR_PATHS.replace(
    "SELECT w.id, list_reverse(w.chain) AS path",
    "SELECT w.id, list_reverse(w.chain) AS path", 1).replace(
    "\nSELECT w.id, list_reverse(w.chain) AS path, CAST(w.dist AS INTEGER) AS depth, w.anc AS top_id,"
    "\n  t.type AS top_type\nFROM walk1 w",
    ",\npaths AS (SELECT w.id, CAST(w.dist AS INTEGER) AS depth, w.anc AS top_id\nFROM walk1 w", 1
) + """)
SELECT p.top_id, CAST(max(p.depth) AS INTEGER) AS max_depth,
  count(*) FILTER (WHERE t.type = 'adm1') AS n_adm1,
  count(*) FILTER (WHERE t.type = 'adm2') AS n_adm2,
  count(*) FILTER (WHERE t.type = 'city') AS n_city, count(*) AS n_total
FROM paths p LEFT JOIN types t ON t.id = p.id GROUP BY p.top_id"""

PARENT_FIRST_ORDER = f"""WITH RECURSIVE {SUBDIVISIONS_CTE},
e AS (SELECT id AS child, is_part_of AS parent FROM subdivisions
      WHERE is_part_of IN (SELECT id FROM subdivisions)),
w(id, anc, dist) AS (
  SELECT id, id, 0 FROM subdivisions
  UNION ALL SELECT w.id, e.parent, w.dist + 1 FROM w JOIN e ON e.child = w.anc),
k AS (SELECT w.anc AS id, min((s.type, s.id)) AS first_key FROM w JOIN subdivisions s ON s.id = w.id
      GROUP BY w.anc),
d AS (SELECT id, CAST(max(dist) AS INTEGER) AS depth FROM w GROUP BY id)
SELECT k.id, row_number() OVER (ORDER BY k.first_key, d.depth) AS position, d.depth
FROM k JOIN d USING (id)"""

EMISSIONS_FORECAST = f"""WITH {TOTALS_CTE}
SELECT actor_id, count(*) AS n_years, regr_slope(emissions, year) AS slope,
  regr_intercept(emissions, year) + regr_slope(emissions, year) * 2030 AS forecast_2030,
  CAST(max(year) AS INTEGER) AS last_year
FROM totals GROUP BY actor_id HAVING count(DISTINCT year) >= 5"""

BY_QUERY.update({
    "hierarchy_depth_by_country": HIERARCHY_DEPTH_BY_COUNTRY,
    "parent_first_order": PARENT_FIRST_ORDER,
    "emissions_forecast": EMISSIONS_FORECAST,
    "write_table_csv": HARMONIZE_ALL_ACTORS,
})
