"""The batch report writes every table, with the rows of the single jobs."""

from folders import sf_dir
from repeatlens import jobs


def test_report_tables_equal_their_jobs(spark):
    path = sf_dir("sf0.001")
    written = {r["table"]: r for r in jobs.retention_report_batch(spark, path).collect()}
    for name in ("clean_line_items", "customer_orders", "aov_overall", "dense_cohort_retention", "first_product_retention_skincare", "product_retention_tiers", "last_touch_coverage"):
        stored, single = spark.read.parquet(written[name]["path"]), getattr(jobs, name)(spark, path)
        assert stored.columns == single.columns, name
        assert stored.exceptAll(single).isEmpty() and single.exceptAll(stored).isEmpty(), name
        assert stored.count() == written[name]["rows"]
