"""Runnable jobs: each reads the shop tables of a data folder and returns one result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``order_lines.parquet`` and the parameter tables.  Analyses start from the stored
cleaned lines and order facts, which the first of them builds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from repeatlens.operators import (
    baskets, brand, clean, discount, forecast, identity, journeys, kpi, orders, overlap, product, profile, ranges, retention, sequence, shrinkage, spelling, status, timing,
    turning_points,
)
from repeatlens.plans.stored import stored_table_summary, stored_tables
from repeatlens.sources.sinks import export_customer_base, publish
from repeatlens.sources.tables import ShopTables, parse_export_records, pin_utc


class Chain:
    """The shared stages of one run: raw rows → cleaned lines → order facts → clean view.

    Cleaned lines and order facts are stored on first use and read from then on.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables = ShopTables.load(spark, tables_dir)
        self._place = spark, tables_dir

    @cached_property
    def _stored(self) -> tuple[DataFrame, DataFrame]:
        return stored_tables(*self._place)

    @property
    def raw(self) -> DataFrame:
        return self.tables.order_lines

    def clean(self) -> DataFrame:
        return self._stored[0]

    def orders(self) -> DataFrame:
        return self._stored[1]

    def clean_orders(self) -> DataFrame:
        return orders.customer_orders_clean(self.orders(), self.tables.excluded_vendors)

    def customer_base(self) -> DataFrame:
        return sequence.customer_base(self.clean_orders())


# --- cleaning and profiling -------------------------------------------------------
def clean_line_items(spark, tables_dir):
    return Chain(spark, tables_dir).clean()


def cleaning_report(spark, tables_dir):
    return clean.cleaning_report(Chain(spark, tables_dir).raw)


def duplicate_lines_by_file(spark, tables_dir):
    return clean.duplicate_lines_by_file(Chain(spark, tables_dir).raw)


def vendor_spelling_audit(spark, tables_dir):
    return clean.vendor_spelling_audit(Chain(spark, tables_dir).raw)


def raw_row_count(spark, tables_dir):
    return profile.raw_row_count(Chain(spark, tables_dir).raw)


def preview_rows(spark, tables_dir):
    return profile.preview_rows(Chain(spark, tables_dir).raw)


def column_types(spark, tables_dir):
    return profile.column_types(Chain(spark, tables_dir).clean())


def null_counts(spark, tables_dir):
    return profile.null_counts(Chain(spark, tables_dir).clean())


def numeric_summary(spark, tables_dir):
    return profile.numeric_summary(Chain(spark, tables_dir).raw)


def vendor_value_counts(spark, tables_dir):
    return profile.vendor_value_counts(Chain(spark, tables_dir).clean())


def distinct_counts(spark, tables_dir):
    return profile.distinct_counts(Chain(spark, tables_dir).clean())


def attribution_coverage(spark, tables_dir):
    return profile.attribution_coverage(Chain(spark, tables_dir).clean())


def date_range(spark, tables_dir):
    return profile.date_range(Chain(spark, tables_dir).clean())


def status_breakdown(spark, tables_dir):
    return profile.status_breakdown(Chain(spark, tables_dir).clean())


def stored_analysis_tables(spark, tables_dir):
    return stored_table_summary(spark, tables_dir)


def last_touch_coverage(spark, tables_dir):
    return profile.last_touch_coverage(Chain(spark, tables_dir).clean())


def order_total_check(spark, tables_dir):
    return orders.order_total_check(Chain(spark, tables_dir).clean())


# --- order facts ------------------------------------------------------------------
def customer_orders(spark, tables_dir):
    return Chain(spark, tables_dir).orders()


def customer_orders_clean(spark, tables_dir):
    return Chain(spark, tables_dir).clean_orders()


def null_order_dates(spark, tables_dir):
    return orders.null_order_dates(Chain(spark, tables_dir).clean_orders())


def monthly_order_volume(spark, tables_dir):
    return orders.monthly_order_volume(Chain(spark, tables_dir).clean_orders())


def net_revenue_by_month(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return orders.net_revenue_by_month(c.clean_orders(), c.clean())


def order_volume_turning_points(spark, tables_dir):
    return turning_points.order_volume_turning_points(Chain(spark, tables_dir).clean_orders())


def brand_window_listing(spark, tables_dir):
    return orders.brand_window_listing(Chain(spark, tables_dir).clean_orders())


def excluded_vendor_check(spark, tables_dir):
    return orders.excluded_vendor_check(Chain(spark, tables_dir).orders())


def distinct_baskets(spark, tables_dir):
    return orders.distinct_baskets(Chain(spark, tables_dir).clean_orders())


def top_products(spark, tables_dir):
    return orders.top_products(Chain(spark, tables_dir).clean())


def aov_overall(spark, tables_dir):
    return orders.aov_overall(Chain(spark, tables_dir).clean_orders())


def aov_by_vendor(spark, tables_dir):
    return orders.aov_by_vendor(Chain(spark, tables_dir).clean_orders())


def order_status_history(spark, tables_dir):
    """Write every state that the exports gave each order as a table and read it back."""
    from repeatlens.plans.incremental import state_folder

    t = ShopTables.load(spark, tables_dir)
    history = status.order_status_history(t.order_lines, t.export_files)
    return spark.read.parquet(publish(history, state_folder(spark, tables_dir, "order-status-history")))


# --- retention --------------------------------------------------------------------
def overall_retention(spark, tables_dir):
    return retention.overall_retention(Chain(spark, tables_dir).clean_orders())


def new_vs_returning(spark, tables_dir):
    return retention.new_vs_returning(Chain(spark, tables_dir).clean_orders())


def cohort_retention(spark, tables_dir):
    return retention.cohort_retention(Chain(spark, tables_dir).clean_orders())


def cohort_retention_by_brand(spark, tables_dir):
    return retention.cohort_retention_by_brand(Chain(spark, tables_dir).clean_orders())


def dense_cohort_retention(spark, tables_dir):
    return retention.dense_cohort_retention(Chain(spark, tables_dir).clean_orders())


def retention_by_first_vendor(spark, tables_dir):
    return retention.retention_by_first_vendor(Chain(spark, tables_dir).clean_orders())


def retention_sales_by_vendor(spark, tables_dir):
    return retention.retention_sales_by_vendor(Chain(spark, tables_dir).clean_orders())


def period_ceiling(spark, tables_dir):
    return retention.period_ceiling(retention.cohort_retention(Chain(spark, tables_dir).clean_orders()))


def acquisitions_by_month(spark, tables_dir):
    return retention.acquisitions_by_month(Chain(spark, tables_dir).clean_orders())


def cohort_ltv_curve(spark, tables_dir):
    return retention.cohort_ltv_curve(Chain(spark, tables_dir).clean_orders())


# --- timing -----------------------------------------------------------------------
def repurchase_interval_by_vendor(spark, tables_dir):
    return timing.repurchase_interval_by_vendor(Chain(spark, tables_dir).clean_orders())


def median_days_to_second(spark, tables_dir):
    return timing.median_days_to_second(Chain(spark, tables_dir).clean_orders())


def second_order_curve(spark, tables_dir):
    chain = Chain(spark, tables_dir)
    return timing.second_order_curve(chain.clean_orders(), chain.customer_base())


def approx_repurchase_quantiles(spark, tables_dir):
    return timing.approx_repurchase_quantiles(Chain(spark, tables_dir).clean_orders())


# --- discounts --------------------------------------------------------------------
def discount_retention(spark, tables_dir):
    return discount.discount_retention(Chain(spark, tables_dir).clean_orders())


def discount_retention_by_vendor(spark, tables_dir):
    return discount.discount_retention(Chain(spark, tables_dir).clean_orders(), by_vendor=True)


def promo_dependency(spark, tables_dir):
    return discount.promo_dependency(Chain(spark, tables_dir).clean_orders())


def excess_margin_cost(spark, tables_dir):
    return discount.excess_margin_cost(Chain(spark, tables_dir).clean_orders())


def headline_finding_ranges(spark, tables_dir):
    return ranges.headline_finding_ranges(Chain(spark, tables_dir).clean_orders())


# --- brands and value -------------------------------------------------------------
def cross_brand_matrix(spark, tables_dir):
    return brand.cross_brand_matrix(Chain(spark, tables_dir).clean_orders())


def cross_brand_matrix_wide(spark, tables_dir):
    """The same counts with one column for each purchased brand, as the dashboard shows them."""
    return brand.cross_brand_matrix(Chain(spark, tables_dir).clean_orders(), wide=True)


def ltv_by_first_vendor(spark, tables_dir):
    return brand.ltv_by_first_vendor(Chain(spark, tables_dir).clean_orders())


def order_frequency_by_acquisition(spark, tables_dir):
    return brand.order_frequency_by_acquisition(Chain(spark, tables_dir).clean_orders())


def order_frequency_by_vendor(spark, tables_dir):
    return brand.order_frequency_by_vendor(Chain(spark, tables_dir).clean_orders())


def brand_month_overlap(spark, tables_dir):
    return overlap.brand_month_overlap(overlap.customer_sketches(Chain(spark, tables_dir).clean_orders()))


def expected_customer_value(spark, tables_dir):
    return forecast.expected_customer_value(Chain(spark, tables_dir).clean_orders())


def misspelt_vendors(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return spelling.misspelt_vendors(c.clean(), c.tables.excluded_vendors)


def approx_customers_by_month(spark, tables_dir):
    return brand.approx_customers_by_month(Chain(spark, tables_dir).clean_orders())


# --- products ---------------------------------------------------------------------
def first_product_retention_by_vendor(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return product.first_product_retention_by_vendor(c.clean_orders(), c.clean())


def first_product_retention_skincare(spark, tables_dir):
    """The same first-product table for the skincare brand, whose smaller customer
    base uses a floor of 50 customers per product."""
    c = Chain(spark, tables_dir)
    return product.first_product_retention_by_vendor(c.clean_orders(), c.clean(), vendor="lüma_skin", min_customers=50)


def bundle_candidates(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return baskets.bundle_candidates(c.clean_orders(), c.clean())


def purchase_sequences(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return journeys.purchase_sequences(c.clean_orders(), c.clean())


def restock_calendar(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return baskets.restock_calendar(c.clean_orders(), c.clean())


def product_retention_tiers(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return product.product_retention_tiers(c.clean_orders(), c.clean(), c.tables.retention_tiers)


def tier_rollup(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return product.tier_rollup(product.product_retention_tiers(c.clean_orders(), c.clean(), c.tables.retention_tiers))


def shrunk_product_retention(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return shrinkage.shrunk_product_retention(c.clean_orders(), c.clean())


def gateway_products(spark, tables_dir):
    c = Chain(spark, tables_dir)
    return product.gateway_products(c.clean_orders(), c.tables.category_rules)


# --- dashboard --------------------------------------------------------------------
def customer_base(spark, tables_dir):
    return Chain(spark, tables_dir).customer_base()


def customer_base_export(spark, tables_dir, fmt="parquet"):
    """Publish the customer table as Parquet or CSV under the shared state folder and read it back."""
    from repeatlens.plans.incremental import state_folder

    return export_customer_base(customer_base(spark, tables_dir), state_folder(spark, tables_dir, "customer-export"), fmt)


def customer_identity_map(spark, tables_dir):
    return identity.customer_identity_map(ShopTables.load(spark, tables_dir).order_lines)


def kpi_portfolio_ltv(spark, tables_dir):
    return kpi.kpi_portfolio_ltv(Chain(spark, tables_dir).customer_base())


def kpi_repeat_interval(spark, tables_dir):
    return kpi.kpi_repeat_interval(Chain(spark, tables_dir).customer_base())


def kpi_cross_shop(spark, tables_dir):
    return kpi.kpi_cross_shop(Chain(spark, tables_dir).customer_base())


def kpi_repeat_revenue(spark, tables_dir):
    return kpi.kpi_repeat_revenue(Chain(spark, tables_dir).customer_base())


def kpi_cell_summary(spark, tables_dir):
    return kpi.kpi_cell_summary(Chain(spark, tables_dir).customer_base())


def kpi_slicer_cube(spark, tables_dir):
    return kpi.kpi_slicer_cube(Chain(spark, tables_dir).customer_base())


# --- loading -------------------------------------------------------------------------
def csv_export_load(spark, tables_dir):
    """Land the CSV exports kept as text tables as a table of raw export rows and read it back."""
    from repeatlens.plans.incremental import state_folder

    pin_utc(spark)
    headers, records = (spark.read.parquet(f"{tables_dir}/export_{part}.parquet") for part in ("headers", "records"))
    return spark.read.parquet(publish(parse_export_records(headers, records), state_folder(spark, tables_dir, "order-lines")))


# --- incremental ingest and upserts -------------------------------------------------
INGEST_COLUMNS = (
    "line_id", "export_file", "order_name", "email", "paid_at", "financial_status", "vendor", "lineitem_name",
    "gross_revenue", "is_gratis",
)
UPSERT_BASE_COLUMNS = (
    "customer_id", "first_purchase_vendor", "first_order_date", "second_order_date", "total_orders", "total_revenue",
    "distinct_brands_purchased",
)
STATUS_COLUMNS = (
    "order_name", "financial_status", "paid_at", "cancelled_at", "total", "refunded_amount", "export_file", "times_listed",
)


def _incremental_shop(spark, tables_dir, keeps, files_per_batch: int = 2):
    from repeatlens.plans.incremental import IncrementalShop, state_folder

    t = ShopTables.load(spark, tables_dir)
    shop = IncrementalShop(spark, state_folder(spark, tables_dir, f"incremental-{keeps}", t.excluded_vendors), keeps=(keeps,))
    shop.run(t.order_lines, t.export_files, t.excluded_vendors, files_per_batch=files_per_batch)
    return shop


def incremental_export_ingest(spark, tables_dir):
    """Process the export files batch by batch into the stored cleaned table and read it back."""
    return _incremental_shop(spark, tables_dir, "customers").table("clean").select(*INGEST_COLUMNS)


def customer_base_upsert(spark, tables_dir):
    """Keep the stored customer table current batch by batch and read it back."""
    return _incremental_shop(spark, tables_dir, "customers").table("customers").select(*UPSERT_BASE_COLUMNS)


def order_status_upsert(spark, tables_dir):
    """Merge each batch's order headers into the stored status table and read it back."""
    return _incremental_shop(spark, tables_dir, "status").table("status").select(*STATUS_COLUMNS)


def streaming_order_volume(spark, tables_dir):
    """Stream the export rows into the monthly order volume and read the result."""
    from repeatlens.plans.incremental import state_folder
    from repeatlens.streaming.order_volume import OrderVolumeStream

    t = ShopTables.load(spark, tables_dir)
    job = OrderVolumeStream(spark, state_folder(spark, tables_dir, "stream", t.excluded_vendors), t.excluded_vendors)
    # As a pattern, since a stream takes a table in a single file no other way.
    job.start(f"{tables_dir}/order_lines.parque[t]", max_files_per_trigger=2).awaitTermination()
    return job.current()


def restock_reminder_stream(spark, tables_dir):
    """Stream the purchases into restock reminders and read those sent so far.

    The purchases are stored once for each version of the input; a run that was stopped goes on where it was.
    """
    from repeatlens.plans.incremental import state_folder
    from repeatlens.plans.stored import input_key
    from repeatlens.streaming.restock import RestockReminders, purchase_events

    c = Chain(spark, tables_dir)
    version = input_key(spark, f"{tables_dir}/order_lines.parquet")
    reminders = RestockReminders(spark, f"{state_folder(spark, tables_dir, 'restock', c.tables.excluded_vendors)}/{version}")
    source = reminders.prepared(lambda: purchase_events(c.clean_orders(), c.clean()), lambda: baskets.product_cycles(baskets.purchases(c.clean_orders(), c.clean())))
    reminders.start(source).awaitTermination()
    return reminders.sent()


def repeat_purchase_propensity(spark, tables_dir):
    """Score every identified customer's chance of a second order from the first order."""
    from repeatlens.operators import propensity

    return propensity.repeat_purchase_propensity(Chain(spark, tables_dir).clean_orders())


def retention_report_batch(spark, tables_dir):
    """Run the whole report once into a new folder under the shared checkpoint folder."""
    from repeatlens.plans.incremental import state_folder
    from repeatlens.plans.report import run_report

    return run_report(spark, tables_dir, state_folder(spark, tables_dir, "report"))
