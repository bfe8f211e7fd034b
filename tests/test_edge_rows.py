"""Hand-made export rows for the cleaning, order and customer rules.

All e-mail addresses and order numbers below are made up for these tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from repeatlens.operators import clean, orders, sequence
from rows import header, line, raw, ts


def cleaned(spark, rows):
    return clean.clean_line_items(raw(spark, rows))


def test_forward_fill_within_order_only(spark):
    rows = [
        header("#1", "a@x.test", "Verde Home", "Gel", 5, "2024-01-02T10:00:00"),
        line("#1", "a@x.test", "Verde Home", "Tabs", 7),
        {"order_name": None, "email": "b@x.test", "financial_status": "paid", "lineitem_name": "Loose"},
        line("#2", "b@x.test", "Stripwise", "Strip", 3),
    ]
    out = {r["line_id"]: r for r in cleaned(spark, rows).collect()}
    assert out[1]["financial_status"] == "paid" and out[1]["paid_at"] == out[0]["paid_at"]
    assert out[2]["financial_status"] == "paid" and out[2]["paid_at"] is None  # no order number, no fill
    assert out[3]["financial_status"] is None  # another order's header does not leak


def test_duplicates_keep_lowest_line_and_empty_rows_go(spark):
    rows = [
        header("#1", "a@x.test", "Verde Home", "Gel", 5, "2024-01-02T10:00:00"),
        line("#1", "a@x.test", "Verde Home", "Tabs", 7),
        line("#1", "a@x.test", "Verde Home", "Tabs", 7),
        {},
        {"export_file": "f2.csv", **header("#1", "a@x.test", "Verde Home", "Gel", 5, "2024-01-02T10:00:00")},
    ]
    df = raw(spark, rows)
    out = clean.clean_line_items(df)
    assert sorted(r["line_id"] for r in out.collect()) == [0, 1]
    rep = clean.cleaning_report(df).first()
    assert (rep["rows_loaded"], rep["empty_rows"], rep["duplicate_rows"], rep["rows_kept"]) == (5, 1, 2, 2)
    per_file = {r["export_file"]: r for r in clean.duplicate_lines_by_file(df).collect()}
    assert per_file["f1.csv"]["duplicate_rows"] == 1 and per_file["f2.csv"]["duplicate_rows"] == 1
    assert per_file["f1.csv"]["empty_rows"] == 1 and per_file["f1.csv"]["kept_rows"] == 2


def test_order_facts(spark):
    rows = [
        header("#1", "a@x.test", "Verde Home", "b item", 5, "2024-01-02T10:00:00", qty=2, tags="vip", discount_amount=3),
        line("#1", "a@x.test", "Verde Home", "a item", 7),
        line("#1", "a@x.test", "Verde Home", "b item", 5),
        line("#1", "a@x.test", "Verde Home", "Gratis sample", 0),
        header("#2", None, "Stripwise", "Strip", 3, "2024-01-03T10:00:00"),
        header("#3", "c@x.test", "Stripwise", "Strip", 3, "2024-01-03T10:00:00", status="refunded"),
    ]
    co = {r["order_name"]: r for r in orders.customer_orders(cleaned(spark, rows)).collect()}
    assert set(co) == {"#1", "#2"}
    o = co["#1"]
    assert o["products_purchased"] == "a item | b item"
    assert o["order_revenue"] == Decimal("22.00") and o["total_items"] == 4
    assert o["tags"] == "vip" and o["discount_amount"] == Decimal("3.00") and o["vendor"] == "verde_home"
    assert co["#2"]["customer_id"] is None and co["#2"]["tags"] is None


def test_gift_header_loses_order_fields(spark):
    rows = [
        header("#1", "a@x.test", "Verde Home", "GRATIS bag", 0, "2024-01-02T10:00:00", discount_amount=10),
        line("#1", "a@x.test", "Verde Home", "Gel", 5),
        line("#1", "a@x.test", "Verde Home", "Tabs", 6),
    ]
    o = orders.customer_orders(cleaned(spark, rows)).first()
    assert o["discount_amount"] == Decimal("0.00")


def _coc(spark, rows, excluded=("brand_x",)):
    ex = spark.createDataFrame([(v, "test") for v in excluded], "vendor string, reason string")
    return orders.customer_orders_clean(orders.customer_orders(cleaned(spark, rows)), ex)


def test_missing_order_number_ranks_last(spark):
    rows = [
        header(None, "a@x.test", "Verde Home", "Gel", 5, "2024-01-02T10:00:00"),
        header("#9", "a@x.test", "Stripwise", "Strip", 9, "2024-01-02T10:00:00"),
    ]
    facts = sequence.customer_facts(_coc(spark, rows)).first()
    assert facts["first_order_name"] == "#9"


def test_excluded_vendor_profile_keeps_missing_tag_last(spark):
    rows = [
        header("#1", "a@x.test", "Brand X", "Gel", 5, "2024-01-02T10:00:00", tags="vip"),
        header("#2", "b@x.test", "Brand X", "Gel", 5, "2024-01-03T10:00:00"),
        header("#3", "b@x.test", "Brand X", "Gel", 5, "2024-01-04T10:00:00", tags="b2b"),
    ]
    r = orders.excluded_vendor_check(orders.customer_orders(cleaned(spark, rows))).first()
    assert r["order_count"] == 3 and r["sample_tags"] == ["b2b", "vip", None]


def test_forward_fill_carries_across_blocks(spark):
    rows = [
        header("#1", "a@x.test", "Verde Home", "Gel", 5, "2024-01-02T10:00:00"),
        line("#1", "a@x.test", "Verde Home", "Tabs", 7),
        line("#2", "b@x.test", "Stripwise", "Strip", 3),
        line("#1", "a@x.test", "Verde Home", "Soap", 2),
        line("#1", "a@x.test", "Verde Home", "Brush", 4),
        line("#1", "a@x.test", "Verde Home", "Cup", 1, financial_status="refunded"),
        line("#1", "a@x.test", "Verde Home", "Jar", 6),
        line("#1", "a@x.test", "Verde Home", "Lid", 8),
        header("#2", "b@x.test", "Stripwise", "Strip", 3, "2024-01-05T10:00:00"),
        line("#2", "b@x.test", "Stripwise", "Pad", 1),
    ]
    df = raw(spark, rows)
    status = {r["line_id"]: (r["financial_status"], r["paid_at"]) for r in clean.clean_with_copies(df, fill_block=2).collect()}
    paid = ts("2024-01-02T10:00:00").replace(tzinfo=None)  # the session runs in UTC
    assert [status[i] for i in (0, 1, 3, 4)] == [("paid", paid)] * 4
    assert status[5] == ("refunded", paid) and status[6] == ("refunded", paid) and status[7] == ("refunded", paid)
    assert status[2] == (None, None)  # before its order's header
    assert status[9] == ("paid", ts("2024-01-05T10:00:00").replace(tzinfo=None))


def test_blocked_fill_equals_one_window_per_order(spark):
    """Tiny blocks against a plain window over each whole order, on the dirty folder."""
    import os

    from pyspark.sql import Window

    from folders import sf_dir
    from repeatlens import schema as S
    from repeatlens.sources.tables import read_order_lines

    df = read_order_lines(spark, os.path.join(sf_dir("odd"), "order_lines.parquet"))
    unique = clean._dedup(df.where(~clean.is_empty_row(df))).where(F.col("order_name").isNotNull())
    w = Window.partitionBy("order_name").orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = unique.select("line_id", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in S.FORWARD_FILLED])
    for block in (1, 3, 1 << 16):
        blocked = clean._forward_fill(unique, block=block).select("line_id", *S.FORWARD_FILLED)
        got = {r["line_id"]: tuple(r)[1:] for r in blocked.collect()}
        want = {r["line_id"]: tuple(r)[1:] for r in plain.collect()}
        assert got == want, block


def test_rows_travel_once_unless_an_order_is_large(spark):
    """Made-up lines: order #1 has three, one of them twice, and one line has no order."""
    line = lambda order, name, **more: {"order_name": order, "lineitem_name": name, "email": "a@x.test", **more}
    df = raw(spark, [line("#1", "Cup", financial_status="paid"), line("#1", "Bowl"), line("#2", "Cup"), line("#1", "Bowl"), line(None, "Cup"), line("#1", "Jug")])
    cleaned = clean.clean_with_copies(df)
    assert cleaned._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r["line_id"], r["financial_status"], r["_copies"]) for r in cleaned.collect()}
    assert found == {(0, "paid", 1), (1, "paid", 2), (2, None, 1), (4, None, 1), (5, "paid", 1)}
    for block in (1, 3):
        assert sorted(map(str, clean.clean_with_copies(df, fill_block=block).collect())) == sorted(map(str, cleaned.collect()))


def test_cleaning_takes_more_tasks_for_more_lines(spark, monkeypatch):
    df = raw(spark, [line(f"#{k % 60}", "a@shop.example", "Casa", f"Cup {k % 150}", 5) for k in range(400)])
    usual = sorted(map(str, clean.clean_with_copies(df).collect()))
    monkeypatch.setattr(clean, "TASK_LINES", 10)
    cleaned = clean.clean_with_copies(df)
    assert cleaned.rdd.getNumPartitions() == 40
    assert sorted(map(str, cleaned.collect())) == usual
