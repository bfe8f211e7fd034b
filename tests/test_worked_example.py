"""A small shop, made up for the test, with the figures of each analysis worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from repeatlens.operators import  clean, orders, sequence
from rows import header, line, money, raw, ts

ORDERS = [
    # customer, order, date, revenue, discount, brand
    ("ann", "#1", "2024-01-01T00:00:00", 10, 2, "casa"),
    ("ann", "#2", "2024-01-04T12:00:00", 20, 3, "luma"),
    ("ann", "#3", "2024-03-01T00:00:00", 30, 0, "casa"),
    ("bob", "#4", "2024-01-10T00:00:00", 15, 0, "casa"),
    ("cas", "#5", "2024-01-20T00:00:00", 40, 0, "casa"),
    ("cas", "#6", "2024-01-31T00:00:00", 5, 1, "casa"),
    ("dee", "#7", "2024-02-05T00:00:00", 8, 0, "luma"),
]
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    rows = [(c, o, ts(at), money(revenue), money(off), vendor) for c, o, at, revenue, off, vendor in ORDERS]
    kind = "customer_id string, order_name string, order_date timestamp, order_revenue decimal(38,2), discount_amount decimal(18,2), vendor string"
    return spark.createDataFrame(rows, kind)


def test_net_revenue_counts_discounts_on_gifts_and_later_refunds(spark):
    """The discount stands on the gift line, and a later export lists the order again as refunded."""
    lines = clean.clean_line_items(raw(spark, [
        header("#1", "a@x.test", "Casa", "Gratis Pen", 0, "2024-01-02", discount_amount=3),
        line("#1", "a@x.test", "Casa", "Cup", 20),
        header("#1", "a@x.test", "Casa", "Gratis Pen", 0, "2024-01-02", status="refunded", discount_amount=3, refunded_amount=8),
        header(None, None, "Casa", "Cup", 10, "2024-01-09", discount_amount=1),
    ]))
    found = orders.net_revenue_by_month(orders.customer_orders(lines), lines).collect()
    assert list(map(tuple, found)) == [(JAN, "casa", 2, D("30.00"), D("4.00"), D("8.00"), D("18.00"))]
