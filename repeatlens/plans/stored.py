"""Cleaned line items and order facts, stored once for all analyses.

Both tables are kept in the shared state folder under a key made of the input files (path, size, time of change) and of the code
that cleans them.  Changed input or changed rules thus lead to new tables, and nothing has to be marked as outdated.  A
record is added only after both are complete, so a run that stops midway leaves the last complete version in use.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatlens import schema
from repeatlens.functions import text
from repeatlens.operators import clean, orders
from repeatlens.sources.sinks import shared_state_dir, stored_once
from repeatlens.sources.tables import read_table

RECORD = "clean_line_items string, customer_orders string"


@lru_cache(1)
def rules_version() -> str:
    """Changes with the code that the stored rows come from."""
    return hashlib.sha256("".join(inspect.getsource(m) for m in (schema, text, clean, orders)).encode()).hexdigest()


def input_key(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of the files below ``path``; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return hashlib.sha256(f"{path} {count} {total} {rules_version()}".encode()).hexdigest()[:32]


def store_lines_and_facts(raw: DataFrame, lines: str, facts: str, carry: tuple[str, ...] = ()) -> None:
    """Clean ``raw`` and write cleaned line items and order facts to the new folders ``lines`` and ``facts``.

    The lines are written in buckets by order, in the parts in which they were cleaned, so the facts come from each bucket by itself and
    no line travels a second time.  Only orders too large for one part are brought together as usual.
    """
    spark = raw.sparkSession
    cleaned, large, parts = clean.clean_by_order(raw, carry)
    table = f"lines_by_order_{uuid.uuid4().hex}"
    cleaned.drop("_copies").write.option("compression", "zstd").bucketBy(parts, "order_name").option("path", lines).saveAsTable(table)
    orders.customer_orders(spark.table(table), carry).write.option("compression", "zstd").parquet(facts)
    spark.sql(f"DROP TABLE `{table}`")  # the files stay, as they have a path of their own
    if large is not None:
        large = stored_once(large.drop("_copies"))
        for df, path in ((large, lines), (orders.customer_orders(large, carry), facts)):
            df.write.option("compression", "zstd").mode("append").parquet(path)


def stored_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned line items and order facts of ``tables_dir``, built if this version of the input has none yet."""
    home = f"{shared_state_dir(spark)}/stored/{input_key(spark, f'{tables_dir}/order_lines.parquet')}"
    try:
        record = spark.read.schema(RECORD).parquet(f"{home}/complete").orderBy("clean_line_items").first()
    except AnalysisException:  # no such folder
        record = None
    if record is None:
        run = uuid.uuid4().hex
        record = [f"{home}/{run}/clean_line_items", f"{home}/{run}/customer_orders"]
        store_lines_and_facts(read_table(spark, tables_dir, "order_lines"), *record)
        spark.createDataFrame([tuple(record)], RECORD).coalesce(1).write.mode("append").parquet(f"{home}/complete")
    return spark.read.parquet(record[0]), spark.read.parquet(record[1])


def stored_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue of the stored tables."""
    lines, facts = stored_tables(spark, tables_dir)
    total = lambda df, name, revenue: df.agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    return total(lines, "clean_line_items", "gross_revenue").union(total(facts, "customer_orders", "order_revenue"))
