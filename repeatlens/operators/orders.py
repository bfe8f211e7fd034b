"""Order facts: one row per (customer, order), the clean view and order-level checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatlens import schema as S
from repeatlens.functions import numeric
from repeatlens.functions.dates import month_date
from repeatlens.functions.sql import compose, sql_money_avg
from repeatlens.operators.clean import CLEAN_LINE_ITEMS_SQL

MAX_BROADCAST_ROWS = 100_000


def sized_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` only after checking it has at most ``max_rows`` rows;
    otherwise leave the join strategy to the planner (shuffle join)."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def paid_lines(clean: DataFrame) -> DataFrame:
    """Paid, non-gift lines with a payment time: the lines that make up order facts."""
    return clean.where(
        (F.col("financial_status") == S.PAID_STATUS) & ~F.col("is_gratis") & F.col("paid_at").isNotNull()
    )


def customer_orders(clean: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Roll paid, non-gift cleaned lines up to one row per (customer_id, order_name).

    Lines of an order sit in one partition after cleaning, so the partial
    aggregation collapses each order before the exchange.  ``carry`` columns
    must be constant within an order and pass through.
    """
    names = F.array_sort(F.collect_set("lineitem_name"))
    agg = paid_lines(clean).groupBy(F.col("email").alias("customer_id"), "order_name", *carry).agg(
        F.min("paid_at").alias("order_date"),
        F.sum("gross_revenue").cast(S.MONEY_SUM).alias("order_revenue"),
        F.max("discount_amount").alias("discount_amount"),
        F.max("discount_code").alias("discount_code"),
        F.max("vendor").alias("vendor"),
        F.when(F.size(names) > 0, F.array_join(names, S.PRODUCT_SEPARATOR)).alias("products_purchased"),
        F.sum("lineitem_quantity").cast("bigint").alias("total_items"),
        F.bool_or("accepts_marketing").alias("accepts_marketing"),
        F.max("billing_country").alias("billing_country"),
        F.max(F.nullif(F.col("tags"), F.lit(""))).alias("tags"),
    )
    return agg.select(*S.CUSTOMER_ORDER_COLUMNS, *carry)


def order_total_check(clean: DataFrame) -> DataFrame:
    """Paid orders whose lines, gifts included, don't add up to the subtotal on their first line, or that have no subtotal."""
    lines = clean.where((F.col("financial_status") == S.PAID_STATUS) & F.col("order_name").isNotNull())
    first = F.min(F.struct("line_id", "subtotal"))["subtotal"]
    revenue = F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(38,2)")
    agg = lines.groupBy("order_name").agg(F.count(F.lit(1)).alias("line_count"), revenue.alias("line_revenue"), first.alias("subtotal"))
    agg = agg.withColumn("difference", (F.col("subtotal") - F.col("line_revenue")).cast("decimal(38,2)"))
    return agg.where(F.col("difference").isNull() | (F.col("difference") != 0))


def customer_orders_clean(orders: DataFrame, excluded_vendors: DataFrame) -> DataFrame:
    """Order facts without the vendors excluded from analysis (exact label match)."""
    excluded = sized_broadcast(excluded_vendors.select("vendor").distinct())
    return orders.join(excluded, "vendor", "left_anti").select(*S.CUSTOMER_ORDER_COLUMNS)


def null_order_dates(coc: DataFrame) -> DataFrame:
    return coc.agg(F.count_if(F.col("order_date").isNull()).cast("bigint").alias("null_order_dates"))


def monthly_order_volume(coc: DataFrame) -> DataFrame:
    """Distinct orders per UTC calendar month."""
    return coc.groupBy(month_date(F.col("order_date")).alias("month")).agg(
        F.count_distinct("order_name").cast("bigint").alias("total_orders")
    )


def net_revenue_by_month(coc: DataFrame, clean: DataFrame) -> DataFrame:
    """What each brand keeps of its revenue per month after discounts and refunds.

    An order's discount and refund are the largest on any of its cleaned lines, whatever their status, gifts included: a discount may stand on a gift, and a
    refund may show in a later export only.  A refund counts in the month of its order.
    """
    taken = clean.groupBy(F.col("email").alias("_customer"), F.col("order_name").alias("_order")).agg(
        F.max("discount_amount").alias("discount"), F.max("refunded_amount").alias("refund")
    )
    facts = coc.select("customer_id", "order_name", "order_date", "vendor", "order_revenue")
    facts = facts.join(taken, F.col("customer_id").eqNullSafe(F.col("_customer")) & F.col("order_name").eqNullSafe(F.col("_order")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(S.MONEY_SUM)
    agg = facts.groupBy(month_date(F.col("order_date")).alias("month"), "vendor").agg(
        F.count(F.lit(1)).alias("orders"), total("order_revenue").alias("gross_revenue"), total("discount").alias("discounts"), total("refund").alias("refunds")
    )
    return agg.withColumn("net_revenue", (F.col("gross_revenue") - F.col("discounts") - F.col("refunds")).cast(S.MONEY_SUM))


def brand_window_listing(
    coc: DataFrame, vendor: str = "casa_terra", since: datetime = datetime(2024, 11, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """One brand's clean orders from ``since`` on, in date order, for spot checks.

    Orders that share a date and order number (one number reused by two
    customers) are further ordered by revenue, basket and tags, so that every run
    lists the rows in the same order.
    """
    return (
        coc.where((F.col("vendor") == vendor) & (F.col("order_date") >= F.lit(since)))
        .select("order_name", "order_date", "order_revenue", "products_purchased", "tags")
        .orderBy(
            "order_date",
            "order_name",
            F.col("order_revenue").asc_nulls_last(),
            F.col("products_purchased").asc_nulls_last(),
            F.col("tags").asc_nulls_last(),
        )
    )


def excluded_vendor_check(orders: DataFrame, vendor: str = "brand_x") -> DataFrame:
    """Profile the orders of one (excluded) vendor: count, revenue, dates, tags seen.

    ``sample_tags`` lists distinct tags sorted, with a missing tag kept as one
    null element at the end.
    """
    tags = F.array_sort(F.collect_set("tags"))
    agg = orders.where(F.col("vendor") == vendor).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_revenue").cast(S.MONEY_SUM).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.when(F.count_if(F.col("tags").isNull()) > 0, F.concat(tags, F.array(F.lit(None).cast("string"))))
        .otherwise(tags)
        .alias("sample_tags"),
    )
    return agg.where(F.col("order_count") > 0).select(
        F.lit(vendor).alias("vendor"),
        F.col("order_count").cast("bigint").alias("order_count"),
        "revenue",
        "first_order_date",
        "last_order_date",
        "sample_tags",
    )


def distinct_baskets(coc: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` smallest distinct basket texts (binary order), to design category rules."""
    return coc.select("products_purchased").distinct().orderBy(F.col("products_purchased").asc_nulls_last()).limit(n)


def top_products(clean: DataFrame, n: int = 30) -> DataFrame:
    """Products in the most paid orders (no vendor exclusion, no paid_at condition)."""
    lines = clean.where((F.col("financial_status") == S.PAID_STATUS) & ~F.col("is_gratis"))
    counts = lines.groupBy("lineitem_name").agg(F.count_distinct("order_name").cast("bigint").alias("order_count"))
    return counts.orderBy(F.col("order_count").desc(), F.col("lineitem_name").asc_nulls_last()).limit(n)


def aov_overall(coc: DataFrame) -> DataFrame:
    """Average order value: revenue over distinct orders, rounded to cents."""
    agg = coc.agg(F.sum("order_revenue").alias("rev"), F.count_distinct("order_name").alias("n"))
    return agg.select(numeric.money_avg(F.col("rev"), F.col("n")).alias("aov"))


def aov_by_vendor(coc: DataFrame) -> DataFrame:
    agg = coc.groupBy("vendor").agg(F.sum("order_revenue").alias("rev"), F.count_distinct("order_name").alias("n"))
    return agg.select(
        "vendor", numeric.money_avg(F.col("rev"), F.col("n")).alias("aov"), F.col("n").cast("bigint").alias("total_orders")
    )


# ---------------------------------------------------------------- reference SQL
CUSTOMER_ORDERS_SQL = """SELECT email AS customer_id, order_name,
    min(paid_at) AS order_date,
    sum(gross_revenue)::DECIMAL(38,2) AS order_revenue,
    max(discount_amount) AS discount_amount,
    max(discount_code) AS discount_code,
    max(vendor) AS vendor,
    string_agg(DISTINCT lineitem_name, ' | ' ORDER BY lineitem_name) AS products_purchased,
    sum(lineitem_quantity)::BIGINT AS total_items,
    bool_or(accepts_marketing) AS accepts_marketing,
    max(billing_country) AS billing_country,
    max(nullif(tags, '')) AS tags
FROM clean_line_items
WHERE financial_status = 'paid' AND NOT is_gratis AND paid_at IS NOT NULL
GROUP BY email, order_name"""

CLEAN_ORDERS_SQL = """SELECT * FROM customer_orders
WHERE vendor NOT IN (SELECT vendor FROM excluded_vendors)"""

# The CTE chain every order-level reference query starts from.
ORDER_CTES = (
    ("clean_line_items", CLEAN_LINE_ITEMS_SQL),
    ("customer_orders", CUSTOMER_ORDERS_SQL),
    ("clean_orders", CLEAN_ORDERS_SQL),
)


def over_clean_orders(body: str, *more: tuple[str, str]) -> str:
    """Reference SQL ``body`` reading the CTEs clean_line_items, customer_orders, clean_orders."""
    return compose(body, *ORDER_CTES, *more)


CUSTOMER_ORDERS_ORACLE_SQL = compose("SELECT * FROM customer_orders", *ORDER_CTES[:2])
CUSTOMER_ORDERS_CLEAN_SQL = over_clean_orders("SELECT * FROM clean_orders")
NULL_ORDER_DATES_SQL = over_clean_orders(
    "SELECT count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS null_order_dates FROM clean_orders"
)
MONTHLY_ORDER_VOLUME_SQL = over_clean_orders(
    """SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month,
       count(DISTINCT order_name)::BIGINT AS total_orders
FROM clean_orders GROUP BY 1"""
)
NET_REVENUE_BY_MONTH_SQL = over_clean_orders(
    """SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month, o.vendor, count(*) AS orders,
       coalesce(sum(order_revenue), 0)::DECIMAL(38,2) AS gross_revenue, sum(discount)::DECIMAL(38,2) AS discounts, sum(refund)::DECIMAL(38,2) AS refunds,
       (coalesce(sum(order_revenue), 0) - sum(discount) - sum(refund))::DECIMAL(38,2) AS net_revenue
FROM clean_orders o
JOIN (SELECT email, order_name, max(discount_amount) AS discount, max(refunded_amount) AS refund FROM clean_line_items GROUP BY ALL) l
  ON l.email IS NOT DISTINCT FROM o.customer_id AND l.order_name IS NOT DISTINCT FROM o.order_name
GROUP BY ALL"""
)
BRAND_WINDOW_LISTING_SQL = over_clean_orders(
    """SELECT order_name, order_date, order_revenue, products_purchased, tags
FROM clean_orders
WHERE vendor = 'casa_terra' AND order_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
ORDER BY order_date, order_name, order_revenue NULLS LAST, products_purchased NULLS LAST, tags NULLS LAST"""
)
EXCLUDED_VENDOR_CHECK_SQL = compose(
    """SELECT 'brand_x' AS vendor, count(*)::BIGINT AS order_count,
       sum(order_revenue)::DECIMAL(38,2) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       list_sort(list(DISTINCT tags) FILTER (WHERE tags IS NOT NULL))
         || CASE WHEN count(*) FILTER (WHERE tags IS NULL) > 0 THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END AS sample_tags
FROM customer_orders WHERE vendor = 'brand_x'
HAVING count(*) > 0""",
    *ORDER_CTES[:2],
)
DISTINCT_BASKETS_SQL = over_clean_orders(
    """SELECT DISTINCT products_purchased FROM clean_orders
ORDER BY products_purchased NULLS LAST LIMIT 200"""
)
TOP_PRODUCTS_SQL = compose(
    """SELECT lineitem_name, count(DISTINCT order_name)::BIGINT AS order_count
FROM clean_line_items WHERE financial_status = 'paid' AND NOT is_gratis
GROUP BY lineitem_name ORDER BY order_count DESC, lineitem_name NULLS LAST LIMIT 30""",
    ORDER_CTES[0],
)
AOV_OVERALL_SQL = over_clean_orders(
    f"SELECT {sql_money_avg('sum(order_revenue)', 'count(DISTINCT order_name)')} AS aov FROM clean_orders"
)
AOV_BY_VENDOR_SQL = over_clean_orders(
    f"""SELECT vendor, {sql_money_avg('sum(order_revenue)', 'count(DISTINCT order_name)')} AS aov,
       count(DISTINCT order_name)::BIGINT AS total_orders
FROM clean_orders GROUP BY vendor"""
)
