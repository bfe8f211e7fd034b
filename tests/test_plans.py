"""Physical plan shape: no Python in the hot path, no cartesian products, stored
inputs, and cleaning that never puts all lines of one order into one task."""

import re

import pytest

from folders import sf_dir
from repeatlens import jobs
from repeatlens.operators import clean, orders


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.customer_base, jobs.cohort_retention, jobs.gateway_products, jobs.product_retention_tiers,
     jobs.repurchase_interval_by_vendor, jobs.kpi_cell_summary, jobs.dense_cohort_retention, jobs.cleaning_report],
)
def test_no_python_or_cartesian(spark, job):
    text = plan(job(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text
    # Distinct products or rates meet the rule table once, after aggregation.
    assert text.count("BroadcastNestedLoopJoin") == (job in (jobs.gateway_products, jobs.product_retention_tiers))


def test_analyses_read_only_stored_columns(spark):
    text = plan(jobs.monthly_order_volume(spark, sf_dir("sf0.001")))
    assert "order_lines.parquet" not in text and "/stored/" in text
    columns = re.findall(r"ReadSchema: struct<([^>]*)>", jobs.monthly_order_volume(spark, sf_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert columns and all("products_purchased" not in c for c in columns)
