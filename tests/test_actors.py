from ghgledger.plans.actors import (
    harmonize_cities,
    harmonize_countries,
    harmonize_subdivisions,
    known_parent_ids,
    location_rejects,
)

CODES = "country_code_alpha2 string, country_code_alpha3 string, numeric_code string, name_short string, name_long string"
STATUS = "country_code string, is_independent string, sovereign_country_code string"
SUBS = "country_code_alpha2 string, subdivision_code string, subdivision_name string, parent_subdivision string, line_no long"
LOCS = ("change string, country string, location string, name string, name_ascii string, "
        "subdivision string, function string, status string, date string, iata string, "
        "coordinates string, remarks string, file_part int, line_no long")


def countries(spark):
    codes = spark.createDataFrame([
        ("NA", "NAM", "516", "Namibia", "Republic of Namibia"),
        ("AA", "AAA", "1", 'Name, with "quotes"', "Long"),
        ("BB", "BBB", "2", "Bé", "Bé"),
        ("CC", "CCC", "3", "Same", "Same"),
        ("DD", "DDD", "4", "Same", "Same"),
        ("EE", "EEE", "5", "Missing status", "x"),
    ], CODES)
    status = spark.createDataFrame([
        ("NA", "true", None), ("AA", "false", "NA"), ("BB", "TRUE", None), ("CC", None, None),
        ("DD", "false", None), ("DD", "false", None), ("ZZ", "true", None),
    ], STATUS)
    return harmonize_countries(codes, status)


def test_countries_types_names_and_na_code(spark):
    got = {r.id: (r.name, r.type, r.sovereign_code) for r in countries(spark).collect()}
    assert got == {
        "NA": ("Namibia", "country", None),
        "AA": ('Name, with "quotes"', "territory", "NA"),
        "BB": ("Bé", None, None),
        "CC": ("Same", None, None),
        "DD": ("Same", "territory", None),
    }
    assert countries(spark).count() == 5


def test_subdivision_adm1_beats_adm2_and_deep_levels(spark):
    subs = spark.createDataFrame([
        ("NA", "NA-1", "one as adm2", "NA-9", 1),
        ("NA", "NA-1", "one", None, 5),
        ("NA", "NA-2", "two", "", 2),
        ("NA", "NA-3", " three ", "NA-2", 3),
        ("NA", "NA-4", "four", "NA-3", 4),
    ], SUBS)
    got = {r.id: (r.name, r.is_part_of, r.type) for r in harmonize_subdivisions(subs).collect()}
    assert got == {"NA-1": ("one", "NA", "adm1"), "NA-2": ("two", "NA", "adm1"),
                   "NA-3": (" three ", "NA-2", "adm2"), "NA-4": ("four", "NA-3", "adm2")}


def loc(country, location, sub, line, part=1, name="Place"):
    return (None, country, location, name, name, sub, "1-------", "AA", "2401", None, None, None,
            part, line)


def test_cities_known_parent_first_line_and_parts(spark):
    subs = harmonize_subdivisions(spark.createDataFrame([("NA", "NA-KH", "Khomas", None, 1)], SUBS))
    known = known_parent_ids(countries(spark), subs)
    locs = spark.createDataFrame([
        loc("NA", "WDH", None, 10),            # Namibian city with no subdivision: kept
        loc("NA", "XYZ", "ZZ", 11),            # unknown subdivision: no fallback to the country
        loc("NA", "XYZ", "KH", 12),            # same id, later valid row wins
        loc("NA", "", None, 13),               # blank code
        loc("NA", None, None, 14),             # missing code
        loc("NA", "WDH", None, 20, part=2),    # same id in another part
    ], LOCS)
    got = {r.id: (r.is_part_of, r.type) for r in harmonize_cities(locs, known).collect()}
    assert got == {"NAWDH": ("NA", "city"), "NAXYZ": ("NA-KH", "city")}
    per_file = harmonize_cities(locs, known, per_file=True)
    assert sorted((r.id, r.file_part) for r in per_file.collect()) == [
        ("NAWDH", 1), ("NAWDH", 2), ("NAXYZ", 1)]
    rejects = {r.line_no: r.reason for r in location_rejects(locs, known).collect()}
    assert rejects == {11: "unknown_parent", 13: "blank_code", 14: "blank_code", 20: "repeat"}
