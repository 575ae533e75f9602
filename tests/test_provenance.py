import datetime as dt
from ghgledger.sources.provenance import source_record, source_record_job


def test_source_record(spark):
    r = source_record(spark, "coderegistry", "countries", "Country code list", "2023-11-02",
                      "2023-11", "https://example.invalid/countries").collect()[0]
    assert r.id == "coderegistry:countries"
    assert r.published_date == dt.datetime(2023, 11, 2)
    assert source_record(spark, "p", "d", "n").collect()[0].published_date is None


def test_no_listed_source_gives_an_empty_table(spark, scratch):
    rows = spark.createDataFrame([("nocolon", "n", None, None, None, None)],
                                 "id string, name string, publisher string, published_date timestamp_ntz, version string, url string")
    rows.write.parquet(f"{scratch}/data_sources.parquet")
    assert source_record_job(spark, scratch).count() == 0
