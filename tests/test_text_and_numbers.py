import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from repeatlens.functions import numeric, text
from repeatlens.functions.dates import whole_days


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first()["x"]


def test_vendor_labels(spark):
    c = text.standardise_label(F.col("v"))
    assert one(spark, c, "  Fresh. Co!") == "fresh_co"
    assert one(spark, c, None) == "nan"
    assert one(spark, c, "Ünï-x  y") == "ünïx_y"
    assert one(spark, c, "Lüma Skin") == "luma_skin"  # decomposed ü loses its mark
    assert one(spark, c, " Verde Home　") == "verde_home"
    assert one(spark, c, "Verde Home !") == "verde_home_"


def test_pseudonyms(spark):
    c = text.pseudonymise(F.col("v"))
    assert one(spark, c, None) is None
    assert one(spark, c, " ") == " "
    assert one(spark, c, "a@b.c") == hashlib.sha256(b"a@b.c").hexdigest()[:12]
    assert one(spark, c, "A@b.c ") == hashlib.sha256(b"A@b.c ").hexdigest()[:12]


def test_gift_flag(spark):
    c = text.is_gift(F.col("v"))
    assert one(spark, c, "X GRATIS tube") is True
    assert one(spark, c, "Gratis tasje") is True
    assert one(spark, c, None) is False
    assert one(spark, c, "Dish gel") is False


def test_attribution_values(spark):
    c = text.attribute_value(F.col("v"), "pb_first_touch_brand")
    assert one(spark, c, "pb_first_touch_brand: q\nfoo") == "q"
    assert one(spark, c, "pb_last_touch_brand: z") is None
    assert one(spark, c, "pb_first_touch_brand: \npb_last_touch_brand: z") == "pb_last_touch_brand: z"
    assert one(spark, text.attribute_value(F.col("v"), "pb_first_touch_brand", strict=True), "pb_first_touch_brand:\nx") is None
    assert one(spark, c, "") is None


def test_exact_rounding(spark):
    def r(n, d, s):
        return spark.range(1).select(numeric.round_div(F.lit(n), F.lit(d), s).alias("x")).first()["x"]

    assert spark.range(1).select(numeric.pct(F.lit(201), F.lit(20000)).alias("x")).first()["x"] == Decimal("1.01")
    assert r(1, 8, 2) == Decimal("0.13")
    assert r(-1, 8, 2) == Decimal("-0.13")
    assert r(1, 3, 4) == Decimal("0.3333")
    assert r(5, 0, 2) is None
    assert r(Decimal(10**20 + 5), Decimal(10**21), 2) == Decimal("0.10")


def test_money_average_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.05"),), (Decimal("0.00"),)], "m decimal(18,2)")
    out = df.agg(numeric.money_avg(F.sum("m"), F.count("m")).alias("x")).first()["x"]
    assert out == Decimal("0.03")  # 0.025 rounds half away from zero


def test_whole_days_floor_24h(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 8, 23, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 10, 1, tzinfo=dt.timezone.utc))],
        "a timestamp, b timestamp",
    )
    assert df.select(whole_days(F.col("b"), F.col("a")).alias("d")).first()["d"] == 61
