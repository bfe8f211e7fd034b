"""Loading CSV text kept in tables, and publishing the customer table."""

import csv
import io

import pytest
from pyspark.sql import functions as F

import rows
from folders import sf_dir
from repeatlens import jobs, schema
from repeatlens.operators import sequence
from repeatlens.sources.sinks import export_customer_base, published
from repeatlens.sources.tables import EXPORT_HEADERS, parse_export_records


def test_records_equal_a_plain_csv_reader(spark):
    """Every text field of every record, against Python's CSV reader."""
    path = sf_dir("odd")
    headers = {r["export_file"]: r["header"] for r in spark.read.parquet(f"{path}/export_headers.parquet").collect()}
    loaded = {r["line_id"]: r for r in jobs.csv_export_load(spark, path).collect()}
    records = spark.read.parquet(f"{path}/export_records.parquet").collect()
    assert len(loaded) == len(records)
    columns = [f.name for f in schema.ORDER_LINES.fields][2:]
    texts = [(h, c) for h, c in zip(EXPORT_HEADERS, columns) if schema.ORDER_LINES[c].dataType.typeName() == "string"]
    for r in records:
        names, fields = next(csv.reader([headers[r["export_file"]]])), next(csv.reader(io.StringIO(r["record"], newline="")))
        want = dict(zip(names, fields))
        got = loaded[r["record_id"]]
        assert got["export_file"] == r["export_file"]
        assert {c: got[c] for _, c in texts} == {c: want.get(h) or None for h, c in texts}


def test_fields_with_quotes_breaks_and_offsets(spark):
    """Made-up records: columns in another order, unknown and missing ones."""
    headers = spark.createDataFrame([("a.csv", 'Notes,"Odd, one",Name,Paid at,Total')], "export_file string, header string")
    texts = ['" a ""b"",\r\nc\\ ",x,#1,2024-03-05 14:02:11 +0100,1.50', ",,,,", ' x ,"","#2",,']
    records = spark.createDataFrame([(i, "a.csv", t) for i, t in enumerate(texts)], "record_id bigint, export_file string, record string")
    loaded = parse_export_records(headers, records)
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in schema.ORDER_LINES]
    got = loaded.orderBy("line_id").select("notes", "order_name", F.unix_timestamp("paid_at"), "total", "vendor").collect()
    paid = int(rows.ts("2024-03-05T13:02:11").timestamp())
    assert [tuple(r) for r in got] == [(' a "b",\r\nc\\ ', "#1", paid, rows.money(1.5), None), (None,) * 5, (" x ", "#2", None, None, None)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_keeps_values_and_replaces_the_last_one(spark, tmp_path, fmt):
    """Made-up brands with every kind of character that CSV treats in its own way."""
    home = str(tmp_path / "customers")
    brands = ["", None, " outer ", 'say "x"', "a,b", "back\\slash", '\\"', "two\nlines", "cr\rlf\r\n", "lüma"]
    facts = [(f"c{i}", f"#{i}{k}", rows.ts(f"2024-01-0{k + 1}T10:00:00.00012{k}"), rows.money(5), b) for i, b in enumerate(brands) for k in range(1 + i % 2)]
    facts = spark.createDataFrame(facts, "customer_id string, order_name string, order_date timestamp, order_revenue decimal(38,2), vendor string")
    base = sequence.customer_base(facts.withColumn("discount_amount", F.lit(0)))
    export_customer_base(base.limit(1), home, fmt)
    first = published(spark, home)
    out = export_customer_base(base, home, fmt)
    assert published(spark, home) != first
    assert spark.table("customer_base").count() == len(brands)  # where the dashboard tool reads
    assert out.columns == [*base.columns, "seconds_to_second_order"]
    plain = lambda df: sorted(map(tuple, df.select(base.columns).collect()))
    assert plain(out) == plain(base)
    assert {r[0] for r in out.select("seconds_to_second_order").collect()} == {None, 86400.000001}
