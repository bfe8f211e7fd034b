"""The whole retention report in one run.

Cleaned line items, order facts and the customer base are each written once as
Parquet and read back, so every analysis starts from a materialised table (the
lineage is cut and nothing upstream is recomputed per table).  Each analysis and
dashboard table is then written next to them; the run returns a manifest of
what it wrote.  Every run writes into a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repeatlens.operators import (
    baskets, brand, discount, forecast, identity, journeys, kpi, orders, overlap, product, profile, ranges, retention, sequence, shrinkage, spelling, status, timing,
    turning_points,
)
from repeatlens.operators import clean as clean_ops
from repeatlens.plans.stored import store_lines_and_facts
from repeatlens.sources.sinks import export_customer_base, published, write_table
from repeatlens.sources.tables import ShopTables


def analyses(clean: DataFrame, orders_all: DataFrame, coc: DataFrame, base: DataFrame, tables: ShopTables) -> dict[str, DataFrame]:
    """Every analysis and dashboard table of the report, from materialised inputs."""
    cohorts = retention.cohort_retention(coc)
    tiers = product.product_retention_tiers(coc, clean, tables.retention_tiers)
    return {
        "cleaning_report": clean_ops.cleaning_report(tables.order_lines, clean),
        "status_breakdown": profile.status_breakdown(clean),
        "monthly_order_volume": orders.monthly_order_volume(coc),
        "excluded_vendor_check": orders.excluded_vendor_check(orders_all),
        "top_products": orders.top_products(clean),
        "aov_overall": orders.aov_overall(coc),
        "aov_by_vendor": orders.aov_by_vendor(coc),
        "brand_window_listing": orders.brand_window_listing(coc),
        "distinct_baskets": orders.distinct_baskets(coc),
        "null_order_dates": orders.null_order_dates(coc),
        "order_total_check": orders.order_total_check(clean),
        "attribution_coverage": profile.attribution_coverage(clean),
        "last_touch_coverage": profile.last_touch_coverage(clean),
        "date_range": profile.date_range(clean),
        "distinct_counts": profile.distinct_counts(clean),
        "null_counts": profile.null_counts(clean),
        "numeric_summary": profile.numeric_summary(tables.order_lines),
        "vendor_value_counts": profile.vendor_value_counts(clean),
        "duplicate_lines_by_file": clean_ops.duplicate_lines_by_file(tables.order_lines, clean),
        "vendor_spelling_audit": clean_ops.vendor_spelling_audit(tables.order_lines),
        "overall_retention": retention.overall_retention(coc),
        "new_vs_returning": retention.new_vs_returning(coc),
        "cohort_retention": cohorts,
        "dense_cohort_retention": retention.dense_cohort_retention(coc),
        "cohort_retention_by_brand": retention.cohort_retention_by_brand(coc),
        "period_ceiling": retention.period_ceiling(cohorts),
        "retention_by_first_vendor": retention.retention_by_first_vendor(coc),
        "retention_sales_by_vendor": retention.retention_sales_by_vendor(coc),
        "acquisitions_by_month": retention.acquisitions_by_month(coc),
        "cohort_ltv_curve": retention.cohort_ltv_curve(coc),
        "repurchase_interval_by_vendor": timing.repurchase_interval_by_vendor(coc),
        "median_days_to_second": timing.median_days_to_second(coc),
        "discount_retention": discount.discount_retention(coc),
        "discount_retention_by_vendor": discount.discount_retention(coc, by_vendor=True),
        "promo_dependency": discount.promo_dependency(coc),
        "excess_margin_cost": discount.excess_margin_cost(coc),
        "cross_brand_matrix": brand.cross_brand_matrix(coc),
        "ltv_by_first_vendor": brand.ltv_by_first_vendor(coc),
        "order_frequency_by_acquisition": brand.order_frequency_by_acquisition(coc),
        "order_frequency_by_vendor": brand.order_frequency_by_vendor(coc),
        "first_product_retention_by_vendor": product.first_product_retention_by_vendor(coc, clean),
        "first_product_retention_skincare": product.first_product_retention_by_vendor(coc, clean, vendor="lüma_skin", min_customers=50),
        "gateway_products": product.gateway_products(coc, tables.category_rules),
        "product_retention_tiers": tiers,
        "tier_rollup": product.tier_rollup(tiers),
        "bundle_candidates": baskets.bundle_candidates(coc, clean),
        "restock_calendar": baskets.restock_calendar(coc, clean),
        "customer_identity_map": identity.customer_identity_map(tables.order_lines),
        "kpi_cell_summary": kpi.kpi_cell_summary(base),
        "kpi_portfolio_ltv": kpi.kpi_portfolio_ltv(base),
        "kpi_repeat_interval": kpi.kpi_repeat_interval(base),
        "kpi_cross_shop": kpi.kpi_cross_shop(base),
        "kpi_repeat_revenue": kpi.kpi_repeat_revenue(base),
        "kpi_slicer_cube": kpi.kpi_slicer_cube(base),
        "net_revenue_by_month": orders.net_revenue_by_month(coc, clean),
        "order_status_history": status.order_status_history(tables.order_lines, tables.export_files),
        "order_volume_turning_points": turning_points.order_volume_turning_points(coc),
        "headline_finding_ranges": ranges.headline_finding_ranges(coc),
        "shrunk_product_retention": shrinkage.shrunk_product_retention(coc, clean),
        "purchase_sequences": journeys.purchase_sequences(coc, clean),
        "brand_month_overlap": overlap.brand_month_overlap(overlap.customer_sketches(coc)),
        "misspelt_vendors": spelling.misspelt_vendors(clean, tables.excluded_vendors),
        "expected_customer_value": forecast.expected_customer_value(coc),
    }


def run_report(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Run the chain once into a new folder under ``out_root``; returns the manifest
    (table, path, rows)."""
    out = f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    tables = ShopTables.load(spark, tables_dir)
    written = [(name, f"{out}/{name}") for name in ("clean_line_items", "customer_orders")]
    store_lines_and_facts(tables.order_lines, *[path for _, path in written])
    clean, orders_all = (spark.read.parquet(path) for _, path in written)
    coc = orders.customer_orders_clean(orders_all, tables.excluded_vendors)
    base = sequence.customer_base(coc)
    base = export_customer_base(base, f"{out}/customer_base").drop("seconds_to_second_order")
    written.append(("customer_base", published(spark, f"{out}/customer_base")))

    for name, df in analyses(clean, orders_all, coc, base, tables).items():
        written.append((name, write_table(df, f"{out}/{name}")))

    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    schema = T.StructType(
        [T.StructField("table", T.StringType()), T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)
