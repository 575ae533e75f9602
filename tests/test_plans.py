"""Plan shape: no Python evaluation, no cartesian products, pruned scans."""

import pytest
from pyspark.sql import functions as F

from ghgledger.plans import actors, analysis, facts
from ghgledger.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _location_rejects(spark, root):
    t = Tables(spark, root)
    return actors.location_rejects(t.location_codes, t.country_codes.select(F.col("country_code_alpha2").alias("id")))


@pytest.mark.parametrize("job", [facts.prefer_source_job, facts.co2_equivalent_job,
                                 analysis.kaya_factors_job,
                                 _location_rejects, analysis.top_emitters_by_year_job])
def test_no_python_or_cartesian_nodes(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_location_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(_location_rejects(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "location" in line]
    assert schemas and all("remarks" not in line and "coordinates" not in line for line in schemas)
