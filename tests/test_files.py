import os

import pytest

from ghgledger.schemas import ACTOR, EMISSIONS
from ghgledger.sources import files


def test_actor_csv_round_trip_keeps_text(spark, scratch):
    rows = [("NA", "Namibia", None, "country", None, "src"),
            ("AA", 'Comma, and "quotes"', "NA", "territory", "NA", "src"),
            ("BB", "  padded  ", None, "country", None, "src"),
            ("CC", "Açaí", None, "country", None, None)]
    df = spark.createDataFrame(rows, ACTOR)
    path = os.path.join(scratch, "actor")
    files.write_table_csv(df, path, sort_by=["type", "id"])
    back = files.read_table_csv(spark, path, ACTOR, keep_empty=True)
    assert sorted(back.collect()) == sorted(df.collect())
    text = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path))
                    if f.endswith(".csv"))
    assert b"\r\n" in text and b'"Comma, and ""quotes"""' in text


def test_header_written_for_empty_table(spark, scratch):
    path = os.path.join(scratch, "actor")
    files.write_table_csv(spark.createDataFrame([], ACTOR), path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert parts
    assert open(os.path.join(path, parts[0])).read().startswith(
        "id,name,is_part_of,type,sovereign_code,datasource_id")


def test_read_binds_columns_by_header_name(spark, scratch):
    path = os.path.join(scratch, "e.csv")
    with open(path, "w") as f:
        f.write("units,emissions,year,actor_id,id\nt,1.5,2001,NA,e1\n,,2002,NA,e2\n")
    got = files.read_table_csv(spark, path, EMISSIONS).orderBy("id").collect()
    assert got[0].asDict() == {"id": "e1", "actor_id": "NA", "year": 2001, "sector": None,
                               "gas_id": None, "emissions": 1.5, "units": "t",
                               "datasource_id": None}
    assert got[1].units is None and got[1].emissions is None


def test_unknown_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "e.csv")
    with open(path, "w") as f:
        f.write("id,colour\ne1,red\n")
    with pytest.raises(ValueError):
        files.read_table_csv(spark, path, EMISSIONS)


def test_location_parts_latin1_and_line_numbers(spark, scratch):
    paths = []
    for part, lines in enumerate([['"","NA","WDH","Windhoek","Windhoek","","1","AA","2401","","",""',
                                   '"+","NA","ABC","Açores","Acores","KH","1","AA","2401","","","x, y"'],
                                  ['"","BB","QQQ","Zürich","Zurich","","1","AA","2401","","",""']], 1):
        p = os.path.join(scratch, f"part{part}.csv")
        with open(p, "wb") as f:
            f.write("\n".join(lines).encode("latin-1") + b"\n")
        paths.append(p)
    df = files.read_location_parts(spark, paths)
    got = sorted((r.file_part, r.line_in_part, r.location, r.name, r.subdivision, r.remarks)
                 for r in df.collect())
    assert got == [(1, 1, "WDH", "Windhoek", None, None), (1, 2, "ABC", "Açores", "KH", "x, y"),
                   (2, 1, "QQQ", "Zürich", None, None)]


def test_records_hold_line_breaks_and_broken_ones_are_set_aside(spark, scratch):
    # A deliberately damaged file, made up for the test.
    path = os.path.join(scratch, "e.csv")
    with open(path, "wb") as f:
        f.write(b'id,name,type\r\n"1","a\r\nb, ""c""","x"\r\n"2","d\re"\r\n"3","f\ng","x","y, z"\r\n"4",,"NA"\r\n'
                b'"5","\r","null"\r\n6,"h, i\nj"\r\n')
    rows = files.read_records(spark, path, line_end="\r\n")
    got = {r.record: (r.problem, r.id, r.name, r.type) for r in rows.collect()}
    assert got == {1: (None, "1", 'a\r\nb, "c"', "x"), 2: ("too few fields", None, None, None),
                   3: ("too many fields", None, None, None), 4: (None, "4", None, "NA"), 5: (None, "5", "\r", "null"),
                   6: ("too few fields", None, None, None)}
    whole, broken = files.set_broken_aside(rows, os.path.join(scratch, "out"))
    assert whole.count() == 3 and {r.original for r in broken.collect()} == {
        '"2","d\re"', '"3","f\ng","x","y, z"', '6,"h, i\nj"'}
    table = files.read_table_csv(spark, path, ACTOR, broken_to=os.path.join(scratch, "aside"))
    assert sorted(r.id for r in table.collect()) == ["1", "4", "5"]


def test_records_are_numbered_through_a_folder_of_files(spark, scratch):
    # Made up: the second of three records lacks a field.
    for name, text in (("a", b'id,name\r\n1,"x\r\ny"\r\n2\r\n'), ("b", b"id,name\r\n3,z\r\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "wb") as f:
            f.write(text)
    rows = files.read_records(spark, scratch, line_end="\r\n", through=True).collect()
    assert {r.record: (r.problem, r.id, r.name) for r in rows} == {
        1: (None, "1", "x\r\ny"), 2: ("too few fields", None, None), 3: (None, "3", "z")}


def test_scan_sources_reads_listed_folders_only(spark, scratch):
    for folder in ("src_a", "src_b", "legacy_unlisted"):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "emission_facts.csv"), "w") as f:
            f.write(f"id,emissions\n{folder}-1,1.0\n")
        with open(os.path.join(scratch, folder, "readme.csv"), "w") as f:
            f.write("note\nignored\n")
    with open(os.path.join(scratch, "manifest.txt"), "w") as f:
        f.write("src_b\nsrc_a\nmissing_source\n")
    names = files.read_manifest(spark, os.path.join(scratch, "manifest.txt"))
    df = files.scan_sources(spark, scratch, names, "emission_facts", EMISSIONS)
    assert sorted((r.id, r.source, r.rank) for r in df.collect()) == [
        ("src_a-1", "src_a", 2), ("src_b-1", "src_b", 1)]


from hypothesis import given, settings
from hypothesis import strategies as st

TEXT = st.one_of(st.none(), st.sampled_from(["NA", "null", " x ", "a,b", 'say "hi"', "Açaí", "", "a\nb", "a\r\nb", "\r"]),
                 st.text(alphabet='abcXYZ ,"éü-\n\r', min_size=1, max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=0, max_size=12))
def test_csv_round_trip_is_lossless(spark, values):
    import tempfile
    rows = [(f"id{i}", a, None, "city", b, "src") for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, ACTOR)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-prop-"), "actor")
    files.write_table_csv(df, path, sort_by=["type", "id"])
    back = files.read_table_csv(spark, path, ACTOR, keep_empty=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_sources_with_one_header_are_read_by_one_scan(spark, scratch):
    names = [f"source {i}, 5% é" for i in range(12)]
    for i, name in enumerate(names):
        os.makedirs(f"{scratch}/{name}")
        if i != 5:
            header, row = ("id,year", f"a{i},{2000 + i}") if i % 2 else ("year,id", f"{2000 + i},a{i}")
            with open(f"{scratch}/{name}/emission_facts.csv", "w") as f:
                f.write(f"{header}\n{row}\n")
    df = files.scan_sources(spark, scratch, [*names, names[3], "absent"], "emission_facts", EMISSIONS)
    assert sorted((r.rank, r.source, r.id, r.year) for r in df.collect()) == [
        *((i + 1, name, f"a{i}", 2000 + i) for i, name in enumerate(names) if i != 5), (13, names[3], "a3", 2003)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    assert files.scan_sources(spark, scratch, ["absent"], "emission_facts", EMISSIONS).isEmpty()


def test_lines_are_numbered_through_a_folder_of_files(spark, scratch):
    line = lambda name: ",".join(['""', '"AA"', f'"{name}"', *['""'] * 9])
    for part, files_of_part in enumerate((["a b", "c"], ["d"])):
        os.makedirs(f"{scratch}/{part}")
        for i, names in enumerate(files_of_part):
            with open(f"{scratch}/{part}/part-{i}", "w") as f:
                f.write("\n".join(map(line, names.split())) + "\n")
    got = files.read_location_parts(spark, [f"{scratch}/0", f"{scratch}/1"])
    assert sorted((r.file_part, r.line_in_part, r.location) for r in got.collect()) == [
        (1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "d")]


def test_code_list_lines_are_numbered_through_a_folder_of_files(spark, scratch):
    os.makedirs(f"{scratch}/list")
    for i, codes in enumerate((["a", "b"], ["c"])):
        with open(f"{scratch}/list/part-{i}", "w") as f:
            f.write("\n".join(["#code", *codes]) + "\n")
    got = files.read_code_list(spark, f"{scratch}/list", line_numbers=True).collect()
    assert sorted((r.line_no, r.code) for r in got) == [(1, "a"), (2, "b"), (3, "c")]
