"""Customer sequence facts: first order, order count, second order, gaps.

Design for skew: one customer (a wholesale account, or the null guest id) may
own a large share of all orders, so nothing here is a window partitioned by
customer alone.  Per-customer facts are mergeable aggregates (``count``,
``min(struct(...))``, ``sum``) that combine map-side before the exchange; facts
reach the orders through a join on customer_id, whose hot partitions AQE splits
(the fact side holds one row per customer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatlens import schema as S

FIRST_FIELDS = ("vendor", "discount_amount", "order_revenue")


def rank_key(*fields: str) -> F.Column:
    """Struct ordering orders by order_date, then order_name in binary order with a
    missing order number last, followed by ``fields`` as payload."""
    return F.struct(
        F.col("order_date").alias("order_date"),
        F.col("order_name").isNull().alias("_name_missing"),
        F.col("order_name").alias("order_name"),
        *[F.col(c).alias(c) for c in fields],
    )


def rank_order() -> list[F.Column]:
    """Sort order matching ``rank_key``."""
    return [F.col("order_date").asc(), F.col("order_name").asc_nulls_last()]


def customer_facts(coc: DataFrame, extra_first: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer_id (null is a customer of its own).

    Columns: customer_id, n_orders, first_order_date, first_order_name,
    first_vendor, first_discount, first_revenue, total_revenue, n_vendors, and
    ``first_<c>`` for each column ``c`` of ``extra_first``.
    The first order is the smallest (order_date, order_name).
    """
    agg = coc.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min(rank_key(*FIRST_FIELDS, *extra_first)).alias("_first"),
        F.sum("order_revenue").cast(S.MONEY_SUM).alias("total_revenue"),
        F.size(F.collect_set("vendor")).cast("bigint").alias("n_vendors"),
    )
    return agg.select(
        "customer_id",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("_first.order_date").alias("first_order_date"),
        F.col("_first.order_name").alias("first_order_name"),
        F.col("_first.vendor").alias("first_vendor"),
        F.col("_first.discount_amount").alias("first_discount"),
        F.col("_first.order_revenue").alias("first_revenue"),
        "total_revenue",
        "n_vendors",
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in extra_first],
    )


def known_customers(coc: DataFrame) -> DataFrame:
    """Clean orders of identified customers only (guest orders dropped before any shuffle)."""
    return coc.where(F.col("customer_id").isNotNull())


def order_sequence(coc: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every clean order with its customer's facts and an ``is_first`` flag."""
    facts = customer_facts(coc) if facts is None else facts
    f = facts.withColumnRenamed("customer_id", "_cid")
    joined = coc.join(f, coc["customer_id"].eqNullSafe(f["_cid"]), "inner").drop("_cid")
    return joined.withColumn("is_first", F.col("order_name").eqNullSafe(F.col("first_order_name")))


def second_order_dates(seq: DataFrame) -> DataFrame:
    """customer_id and the order_date of each customer's rank-2 order."""
    return seq.where(~F.col("is_first")).groupBy("customer_id").agg(F.min("order_date").alias("second_order_date"))


def customer_base(coc: DataFrame) -> DataFrame:
    """One row per identified customer: first and second order, totals, repeat revenue,
    brands bought and the cross-shopper flag (the dashboard base table)."""
    known = known_customers(coc)
    facts = customer_facts(known)
    second = second_order_dates(order_sequence(known, facts))
    base = facts.join(second, "customer_id", "left")
    return base.select(
        "customer_id",
        F.col("first_vendor").alias("first_purchase_vendor"),
        "first_order_date",
        F.col("first_revenue").alias("first_order_revenue"),
        "second_order_date",
        (F.col("second_order_date") - F.col("first_order_date")).alias("days_to_second_order"),
        F.col("n_orders").alias("total_orders"),
        "total_revenue",
        (F.col("total_revenue") - F.col("first_revenue")).cast(S.MONEY_SUM).alias("repeat_order_revenue"),
        (F.col("n_orders") >= 2).cast("int").alias("is_repeat_customer"),
        F.col("n_vendors").alias("distinct_brands_purchased"),
        (F.col("n_vendors") > 1).cast("int").alias("is_cross_shopper"),
    )


# ---------------------------------------------------------------- reference SQL
RANKED_SQL = """SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_name) AS rn,
       count(*) OVER (PARTITION BY customer_id) AS n_orders
FROM clean_orders"""

CUSTOMER_BASE_BODY_SQL = """SELECT f.customer_id,
       f.vendor AS first_purchase_vendor,
       f.order_date AS first_order_date,
       f.order_revenue AS first_order_revenue,
       s.order_date AS second_order_date,
       s.order_date - f.order_date AS days_to_second_order,
       t.total_orders, t.total_revenue,
       (t.total_revenue - f.order_revenue)::DECIMAL(38,2) AS repeat_order_revenue,
       CASE WHEN t.total_orders >= 2 THEN 1 ELSE 0 END AS is_repeat_customer,
       t.distinct_brands_purchased,
       CASE WHEN t.distinct_brands_purchased > 1 THEN 1 ELSE 0 END AS is_cross_shopper
FROM ranked f
JOIN (SELECT customer_id, count(*)::BIGINT AS total_orders, sum(order_revenue)::DECIMAL(38,2) AS total_revenue,
             count(DISTINCT vendor)::BIGINT AS distinct_brands_purchased
      FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) t USING (customer_id)
LEFT JOIN ranked s ON s.customer_id = f.customer_id AND s.rn = 2
WHERE f.rn = 1 AND f.customer_id IS NOT NULL"""
