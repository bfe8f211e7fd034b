"""From raw documents to packed training sequences, as stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatlens.llm import common_lines, language, near_duplicates, packing, personal_data
from repeatlens.llm.byte_pairs import tokenizer_path
from repeatlens.llm.storage import landed


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operator uses, so that columns which operators add replace none of them, and the new name of each column."""
    names = {c: f"own_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def restored(changed: DataFrame, names: dict[str, str], text: str | None = None) -> DataFrame:
    """Only the columns of the documents, under their old names; the text comes from the column ``text``, if given, and so does its length."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")} if text else {}
    return changed.select(*(new.get(c, F.col(own)).alias(c) for c, own in names.items()))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages.

    Texts that are null or have no letter are in no language and go.  Rows are judged each for itself, so repeated ids don't matter.
    """
    model = language.fit_language_model(docs)
    rows, names = renamed(docs)
    return restored(language.identify(rows, model, text=names["text"]).where("accepted"), names)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share.

    All rows stay; null texts become empty.  Rows that repeat an id are one document when lines are counted.
    """
    rows, names = renamed(docs)
    return restored(common_lines.drop_common_lines(rows, doc_id=names["doc_id"], text=names["text"]), names, names["text"])


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Each row is judged by itself: those without an id take part and come after all ids, and of rows that repeat an id only copies go.
    """
    rows, names = renamed(docs)
    doc_id, text = names["doc_id"], names["text"]
    rows = landed(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    found = near_duplicates.near_duplicates(rows, doc_id="row", text=text).select(F.col("doc_id").alias("row"), "n_shingles", "component_id")
    ids = rows.select("row", F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"))
    # Texts without words are in no group: they are copies only if they have one id and one text.
    wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    group = F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.when(wordless, F.col("version"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = found.join(ids, "row").groupBy(*(g.alias(f"group_{k}") for k, g in enumerate(group))).agg(first.alias("first")).select("first.row")
    return restored(rows.join(kept, "row", "left_semi"), names)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the words that give it away.

    All rows stay; null texts become empty.  Rows that repeat an id are searched each for itself.
    """
    rows, names = renamed(docs)
    return restored(personal_data.personal_data(rows, doc_id=names["doc_id"], text=names["text"]), names, "masked")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces and the sequence that each goes to; a null or empty text is the end id alone."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if k + 1 < len(STAGES):
            docs = landed(docs, name.replace(" ", "-"))
    return docs
