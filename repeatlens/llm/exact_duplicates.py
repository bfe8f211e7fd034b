"""Exact duplicates: equal texts found by a 128-bit hash and compared byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; plain ASCII takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are equal apart from the case of A to Z.

    One row per input row: the id, ``keep_id`` (the id that stays: the smallest, or the
    largest with ``keep="largest"``), ``group_size`` (rows with that text), ``kept`` and the
    SHA-256 of the normalised text.  A null text counts as empty, and all empty texts are
    one group.  Rows that repeat an id and its text are copies like any other: they all carry
    the flag of that id.  A null id never stays while its group has another.  No input
    rows give no output rows.

    Texts are aggregated by hash and text together.  That comparison of whole keys parts
    texts that only share a hash, and it folds copies before the exchange, so a very large
    group reaches it as one row per task.  Its ids then meet the groups in a plain join, which
    Spark splits if one key is hot.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    chosen = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(doc_id).alias("doc_id"), ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("normal")).withColumn("hash", F.unhex(F.md5("normal")))
    groups = rows.groupBy("hash", "normal").agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("hash", F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size")
    ids = rows.select("doc_id", "hash", F.sha2("normal", 256).alias("text_sha256"))
    return ids.join(groups, ["hash", "text_sha256"]).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def newest_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")
