"""Loading the raw exports and the small parameter tables with fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatlens import schema as S

_SCHEMAS = {
    "order_lines": S.ORDER_LINES,
    "export_files": S.EXPORT_FILES,
    "category_rules": S.CATEGORY_RULES,
    "retention_tiers": S.RETENTION_TIERS,
    "excluded_vendors": S.EXCLUDED_VENDORS,
}


def pin_utc(spark: SparkSession) -> None:
    """Months, days and order dates of the shop are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the shop with its declared schema (no inference)."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export rows from a Parquet file or folder."""
    return spark.read.schema(S.ORDER_LINES).parquet(path)


# Header names of the shop's CSV export for the 25 columns the analysis keeps,
# in the order of the ORDER_LINES schema (after line_id and export_file).
EXPORT_HEADERS = (
    "Name", "Email", "Created at", "Paid at", "Financial Status", "Cancelled at",
    "Subtotal", "Total", "Discount Code", "Discount Amount", "Refunded Amount",
    "Accepts Marketing", "Source", "Vendor", "Lineitem name", "Lineitem quantity",
    "Lineitem price", "Lineitem sku", "Billing Country", "Billing City",
    "Shipping Country", "Tags", "Note Attributes", "Notes", "Payment ID",
)


def export_headers(spark: SparkSession, paths: list[str]) -> list[tuple[str, str, str]]:
    """File, export file (the name of the given file or folder) and first line of each CSV file, in path order."""
    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start").where("file_block_start = 0")
    first = lines.groupBy("file_path").agg(F.first("value").alias("header")).collect()
    given = {urlparse(p).path.rstrip("/") for p in paths}

    def export(file: str) -> str:
        place = unquote(urlparse(file).path)
        while place not in given and place != "/":
            place = os.path.dirname(place)
        return os.path.basename(place)

    return sorted((r["file_path"], export(r["file_path"]), r["header"]) for r in first)


def read_csv_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw export rows straight from the shop's CSV export files.

    Only the 25 kept columns are selected (by header name), as text, then cast to
    the ORDER_LINES types.  All files with the same header are one read, so the plan grows with the number of
    different headers only.  Files are taken in sorted path order and ``line_id``
    numbers rows by file rank and position in the file, so "first" keeps meaning
    file order.  Fields may span lines (notes, note attributes), so files are read
    with ``multiLine`` and are not splittable: land them once as Parquet.
    Surrounding spaces are kept, since the vendor and tag spellings carry them.
    """
    content = [f for f in S.ORDER_LINES.fields if f.name not in S.ROW_ORIGIN_COLUMNS]
    found = export_headers(spark, paths)
    places = spark.createDataFrame([(file, rank, export) for rank, (file, export, _) in enumerate(found)], "_file string, _rank bigint, export_file string")
    frames = []
    for header in sorted({h for _, _, h in found}):
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv([unquote(file) for file, _, h in found if h == header])
        )
        present = set(raw.columns)
        cols = [(F.col(f"`{name}`") if name in present else F.lit(None).cast("string")).alias(field.name) for name, field in zip(EXPORT_HEADERS, content)]
        # A file lies in one partition as a whole, so the place in the partition orders its rows.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")
        frames.append(raw.select(F.col("_metadata.file_path").alias("_file"), place, *cols))
    out = reduce(DataFrame.unionByName, frames).join(places, "_file").withColumn("line_id", F.shiftleft("_rank", 33) + F.col("_place"))
    return out.select(
        *[
            (F.to_timestamp(F.col(f.name)) if f.dataType.typeName() == "timestamp" else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in S.ORDER_LINES.fields
        ]
    )


def parse_export_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Raw export rows from CSV text kept as tables: ``headers`` (export_file, header) and ``records`` (record_id,
    export_file, record).

    Fields go to their columns by the header names of their file, in any order.  A column that a header lacks is null, and so
    is an empty field.  ``line_id`` is the record's id.
    """
    width = headers.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","))))).first()[0] or 0
    fields = [f"f{i}" for i in range(width + 1)]
    csv = {"escape": '"', "multiLine": "true", "lineSep": "\n"}

    def split(text: str) -> F.Column:
        parsed = F.from_csv(text, ", ".join(f"{f} string" for f in fields), csv)
        return F.array(*[parsed[f] for f in fields])

    content = [f for f in S.ORDER_LINES.fields if f.name not in S.ROW_ORIGIN_COLUMNS]
    names = headers.select("export_file", split("header").alias("names"))
    places = names.select("export_file", *[F.array_position("names", h).alias(f.name) for h, f in zip(EXPORT_HEADERS, content)])
    rows = records.select("record_id", "export_file", split("record").alias("fields")).join(places, "export_file")

    def value(field) -> F.Column:
        text = F.nullif(F.get("fields", F.col(field.name).cast("int") - 1), F.lit(""))
        return text.cast(field.dataType).alias(field.name)

    return rows.select(F.col("record_id").alias("line_id"), "export_file", *[value(f) for f in content])


@dataclass(frozen=True)
class ShopTables:
    """The shop tables of one data folder."""

    order_lines: DataFrame
    export_files: DataFrame
    category_rules: DataFrame
    retention_tiers: DataFrame
    excluded_vendors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ShopTables":
        pin_utc(spark)
        return cls(**{name: read_table(spark, tables_dir, name) for name in _SCHEMAS})
