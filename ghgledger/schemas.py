"""Stored table layouts, enumerations and fixed lookup values."""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed actor types, from the top of the hierarchy down.
ACTOR_TYPES = ("planet", "country", "territory", "adm1", "adm2", "city")
# Accepted spellings of the only target type; the underscore form is stored.
TARGET_TYPES = ("absolute reduction", "absolute_reduction")
STORED_TARGET_TYPE = "absolute_reduction"

# Tokens that the loader treats as a missing value (exact, case-sensitive).
NULL_TOKENS = ("", "null")

# The planet root of the actor hierarchy.
ROOT_ID = "EARTH"
ROOT_NAME = "Earth"

# Provenance ids of the three harmonized code lists.
COUNTRY_SOURCE = "coderegistry:countries"
SUBDIVISION_SOURCE = "coderegistry:subdivisions"
LOCATION_SOURCE = "tradecodes:locations"

# Emission sources in order of preference; any other source ranks after them.
EMISSION_SOURCE_RANKING = (
    "inventoryhub:national-2024",
    "inventoryhub:national-2023",
    "regionalstats:subnational",
    "cityclimate:reports",
)
# Indicator sources in order of preference; any other source ranks after them.
INDICATOR_SOURCE_RANKING = (
    "statsbank:gdp",
    "worldfigures:economy",
    "statsbank:population",
    "censusnet:population",
    "energywatch:consumption",
)
INDICATORS = ("population", "gdp", "energyconsumption")

# Warming-potential review used for carbon-dioxide equivalents.
GWP_REVIEW = "assess:fifth"
# Unit of emission masses that are converted, and of reported totals.
MASS_UNIT = "t"
TOTAL_UNIT = "tCO2e"

# Sector taxonomy: totals whose parent does not follow the dotted code.
SECTOR_ROOT = "0"
LAND_USE_SECTOR = "M.LULUCF"
SECTOR_PARENT_OVERRIDES = {
    "M.0.EL": "0",
    "M.LULUCF": "0",
    "1": "M.0.EL",
    "2": "M.0.EL",
    "4": "M.0.EL",
    "5": "M.0.EL",
    "M.AG": "M.0.EL",
    "3.A": "M.AG",
    "M.AG.ELV": "M.AG",
}
# Category '3' overlaps two branches and is left out of the catalog.
SECTORS_LEFT_OUT = ("3",)
# Gas-list word standing for every fluorinated gas, and the gases it covers.
FLUORINATED_WORD = "fluorinated"
FLUORINATED_GASES = ("SF6", "NF3", "CF4")
FLUORINATED_PREFIX = "HFC"

ACTOR_COLUMNS = ("id", "name", "is_part_of", "type", "sovereign_code", "datasource_id")

ACTOR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_part_of", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("sovereign_code", T.StringType()),
    T.StructField("datasource_id", T.StringType()),
])

EMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("actor_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("sector", T.StringType()),
    T.StructField("gas_id", T.StringType()),
    T.StructField("emissions", T.DoubleType()),
    T.StructField("units", T.StringType()),
    T.StructField("datasource_id", T.StringType()),
])

# The twelve positional fields of a trade-location code file.
LOCATION_FIELDS = ("change", "country", "location", "name", "name_ascii", "subdivision",
                   "function", "status", "date", "iata", "coordinates", "remarks")

# Submitted tables: their id, text and required columns.
SUBMITTED_TABLES = ("actor_submissions", "emission_facts", "total_facts",
                    "target_facts", "indicator_values")
REQUIRED_COLUMNS = {
    "actor_submissions": ("id", "name", "type"),
    "emission_facts": ("id", "actor_id", "year", "sector", "emissions", "units",
                       "datasource_id"),
    "total_facts": ("id", "actor_id", "year", "emissions", "units", "datasource_id"),
    "target_facts": ("id", "actor_id", "target_type", "target_value", "baseline_year",
                     "target_year", "url", "datasource_id"),
    "indicator_values": ("id", "indicator", "year", "actor_id", "value", "datasource_id"),
}
# Tables whose rows refer to an actor by ``actor_id``.
FACT_TABLES = ("emission_facts", "total_facts", "target_facts", "indicator_values")
# Load order of the submitted tables (actors first, pledges last).
LOAD_ORDER = ("actor_submissions", "emission_facts", "total_facts", "indicator_values",
              "target_facts")

# Layout of the submitted tables; numbers of pledges arrive as text.
SUBMITTED_SCHEMAS = {
    "actor_submissions": "id string, name string, is_part_of string, type string, sovereign_code string, "
                         "datasource_id string, batch_id bigint",
    "emission_facts": "id string, actor_id string, year int, sector string, gas_id string, emissions double, "
                      "units string, datasource_id string, batch_id bigint, submitted_at timestamp",
    "total_facts": "id string, actor_id string, year int, emissions double, units string, datasource_id string, "
                   "batch_id bigint, submitted_at timestamp",
    "indicator_values": "id string, indicator string, year int, actor_id string, value double, "
                        "datasource_id string, batch_id bigint, submitted_at timestamp",
    "target_facts": "id string, actor_id string, target_type string, target_value string, baseline_year string, "
                    "target_year string, url string, datasource_id string, batch_id bigint, submitted_at timestamp",
}
