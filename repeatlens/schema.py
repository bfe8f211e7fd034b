"""Table schemas and default parameters of the shop data model."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

# Raw export rows: one row per line of an export file.
ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("order_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("financial_status", T.StringType()),
        T.StructField("cancelled_at", T.TimestampType()),
        T.StructField("subtotal", MONEY),
        T.StructField("total", MONEY),
        T.StructField("discount_code", T.StringType()),
        T.StructField("discount_amount", MONEY),
        T.StructField("refunded_amount", MONEY),
        T.StructField("accepts_marketing", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("lineitem_name", T.StringType()),
        T.StructField("lineitem_quantity", T.IntegerType()),
        T.StructField("lineitem_price", MONEY),
        T.StructField("lineitem_sku", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("shipping_country", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("note_attributes", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("payment_id", T.StringType()),
    ]
)

# Columns that identify where a raw row came from; every other column is content.
ROW_ORIGIN_COLUMNS = ("line_id", "export_file")
CONTENT_COLUMNS = tuple(f.name for f in ORDER_LINES.fields if f.name not in ROW_ORIGIN_COLUMNS)

# Order-level fields carried down to the later lines of an order.
FORWARD_FILLED = ("financial_status", "paid_at", "created_at", "subtotal", "total", "accepts_marketing")

EXPORT_FILES = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("covers_from", T.TimestampType()),
        T.StructField("covers_to", T.TimestampType()),
        T.StructField("shop", T.StringType()),
    ]
)

CATEGORY_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

RETENTION_TIERS = T.StructType(
    [
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("min_rate_pct", MONEY),
        T.StructField("retention_profile", T.StringType()),
    ]
)

EXCLUDED_VENDORS = T.StructType(
    [
        T.StructField("vendor", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Cleaned line items: the raw columns with order fields filled and derived features.
CLEAN_LINE_ITEMS = T.StructType(
    [
        (T.StructField(f.name, T.BooleanType()) if f.name == "accepts_marketing" else f)
        for f in ORDER_LINES.fields
    ]
    + [
        T.StructField("gross_revenue", MONEY_SUM),
        T.StructField("is_gratis", T.BooleanType()),
        T.StructField("first_touch_brand", T.StringType()),
        T.StructField("last_touch_brand", T.StringType()),
        T.StructField("has_attribution", T.BooleanType()),
    ]
)

CUSTOMER_ORDER_COLUMNS = (
    "customer_id",
    "order_name",
    "order_date",
    "order_revenue",
    "discount_amount",
    "discount_code",
    "vendor",
    "products_purchased",
    "total_items",
    "accepts_marketing",
    "billing_country",
    "tags",
)

CUSTOMER_BASE_COLUMNS = (
    "customer_id",
    "first_purchase_vendor",
    "first_order_date",
    "first_order_revenue",
    "second_order_date",
    "days_to_second_order",
    "total_orders",
    "total_revenue",
    "repeat_order_revenue",
    "is_repeat_customer",
    "distinct_brands_purchased",
    "is_cross_shopper",
)

# Defaults of the analysis parameters.
PAID_STATUS = "paid"
GIFT_TOKEN = "gratis"
NO_DISCOUNT_CODE = "NO_DISCOUNT"
MISSING_VENDOR_LABEL = "nan"
PRODUCT_SEPARATOR = " | "
