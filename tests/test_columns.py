from pyspark.sql import functions as F

from ghgledger.functions.columns import (
    normalize_nulls,
    parse_decimal,
    parse_integer,
    parse_whole_number,
    safe_ratio,
)


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([("",), ("null",), ("NULL",), (" null",), ("Null",), ("x",), (None,)],
                               "v string")
    out = [r.v for r in normalize_nulls(df).collect()]
    assert out == [None, None, "NULL", " null", "Null", "x", None]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("", "a", 1), ("null", " null", 2)], "a string, b string, n long")
    once = normalize_nulls(df)
    assert sorted(normalize_nulls(once).collect()) == sorted(once.collect())


def test_number_parsing(spark):
    values = ["40", "40.0", "40%", " 40", "abc", "2030", "2030.0", "20x5", "-3", "+7", "1e3",
              "", None, "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_decimal("v").alias("d"), parse_integer("v").alias("i"),
                     parse_whole_number("v").alias("w")).collect()
    got = {r.v: (r.d, r.i, r.w) for r in rows}
    assert got["40"] == (40.0, 40, 40)
    assert got["40.0"] == (40.0, None, 40)
    assert got["40%"] == (None, None, None)
    assert got[" 40"] == (40.0, 40, 40)
    assert got["abc"] == (None, None, None)
    assert got["2030.0"] == (2030.0, None, 2030)
    assert got["20x5"] == (None, None, None)
    assert got["-3"] == (-3.0, -3, -3)
    assert got["+7"] == (7.0, 7, 7)
    assert got["1e3"] == (1000.0, None, 1000)
    assert got[""] == (None, None, None)
    assert got["99999999999"][1] is None


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r.q for r in df.select(safe_ratio("a", "b").alias("q")).collect()] == [None, None, 1.5]
    assert df.select(F.lit(1)).count() == 3
