"""Lines that many documents share, dropped through per-document keep bitmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatlens.llm.exact_duplicates import ascii_lower
from repeatlens.llm.storage import landed

BLANKS = " \t\n\x0b\x0c\r"
WORD = 64


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each input row as a struct, with its id, its text and a number that parts rows with one id."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), body.alias("body"), F.xxhash64(body).alias("version"))


def keep_bitmaps(rows: DataFrame, min_docs: int, min_length: int) -> DataFrame:
    """For each row that loses lines: ``keep`` and ``n_dropped``.

    ``keep`` maps the number of a block of 64 lines to their keep bits; blocks that keep all
    lines are left out, so its size follows what is dropped and not the document.

    Line hashes are range-partitioned together with the document and sorted by hash, document
    and position.  A line found everywhere is thereby cut at document borders, and the first
    occurrence in each document streams by in order.  Only those are counted.
    """
    key = F.transform(F.split(ascii_lower(F.col("body")), "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))
    lines = rows.select("doc", "version", F.posexplode(key).alias("line", "key")).where(F.char_length("key") >= min_length)
    lines = landed(lines.select("doc", "version", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "line-hashes")
    ordered = lines.select("h1", "h2", "doc", "version", "line").repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "version", "line")
    first = ordered.withColumn("nth", F.row_number().over(Window.partitionBy("h1", "h2", "doc").orderBy("version", "line"))).where("nth = 1")
    common = first.groupBy("h1", "h2").count().where(F.col("count") >= min_docs).select("h1", "h2")
    bits = lines.join(common, ["h1", "h2"]).groupBy("doc", "version", F.expr(f"line div {WORD}").cast("int").alias("block"))
    bits = bits.agg(F.bit_or(F.expr(f"shiftleft(1L, line % {WORD})")).alias("gone"))
    return bits.groupBy("doc", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("gone")))).alias("keep"),
        F.sum(F.bit_count("gone")).alias("n_dropped"),
    )


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    The key is the line without outer white space and with A to Z lower-cased; keys
    shorter than ``min_length`` characters are never dropped.  The input columns come back
    with the lines left in ``text``, joined by line feeds, next to ``n_lines`` (before dropping) and
    ``n_dropped``; input columns of these two names are replaced.

    A null or empty text is one empty line and comes back empty.  Rows with one id are one document when
    lines are counted, but each row loses its own lines.  A line repeated in one document counts once.
    An empty table gives an empty table.
    """
    rows = _rows(docs, doc_id, text)
    maps = keep_bitmaps(rows, min_docs, min_length).withColumnsRenamed({"doc": "map_doc", "version": "map_version"})
    joined = rows.join(maps, F.col("doc").eqNullSafe(F.col("map_doc")) & (F.col("version") == F.col("map_version")), "left")
    lines = F.split("body", "\n", -1)
    kept = F.filter(lines, lambda line, i: F.getbit(F.coalesce(F.try_element_at("keep", F.floor(i / WORD).cast("int")), F.lit(-1)), i % WORD) == 1)
    new = {text: F.when(F.col("keep").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n")), "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long")}
    old = [new.pop(c).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*old, *(value.alias(c) for c, value in new.items()))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
