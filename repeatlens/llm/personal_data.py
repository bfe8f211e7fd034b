"""Personal data in texts, and the words around it that give it away, found with built-in functions only.

E-mail and IP addresses, card and phone numbers are protected entities.  Over the whole corpus, words near an entity are counted
by how many different neighbourhoods they share with it.  A word that is mostly seen with one entity tells a reader who is meant even
after the entity is masked.  Words above the disclosure thresholds are removed too.

The patterns match what their plain forms would, but never look back into what they have passed
(possessive repeats), and a run of local-part characters is tried once and not from each of its characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatlens.llm.exact_duplicates import ascii_lower
from repeatlens.llm.storage import landed

BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
# White space and signs end a word, except signs that names, addresses and numbers hold; those only count inside a word.
INNER = "'._@%+-"
BREAK = rf"[\s\p{{Z}}\p{{P}}\p{{S}}&&[^{INNER}]]"
UNBROKEN = rf"[[^\s\p{{Z}}\p{{P}}\p{{S}}]{INNER}]"
NEAR_CHARS, NEAR_WORDS = 120, 8


def passes_luhn(digits: Column) -> Column:
    """Check digit of card numbers: from the right, every second digit counts double."""
    turned = F.reverse(digits)
    digit = lambda i: F.substring(turned, i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), body.alias("body"), F.xxhash64(body).alias("version"))


def base_spans(rows: DataFrame) -> DataFrame:
    """Spans of the four base kinds, with the text just before and after each.

    A text is cut at the matches; the lengths of matches and of what lies between add up to places.
    """
    found = []
    for kind, pattern in KINDS.items():
        able = F.contains("body", F.lit({"email": "@", "phone": "+", "ip": "."}.get(kind, "")))
        matches = F.when(able, F.regexp_extract_all("body", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
        found.append(F.struct(F.lit(kind).alias("kind"), matches.alias("matches"), F.when(able, F.split("body", pattern, -1)).alias("gaps")))
    texts = rows.where(F.rlike("body", F.lit("[0-9@]"))).select("doc", "version", F.explode(F.array(*found)).alias("x")).select("doc", "version", "x.*").where(F.size("matches") > 0)
    gap = lambda i: F.get("gaps", i)
    piece = lambda m, i: F.struct(i.alias("nth"), m.alias("match"), F.char_length(gap(i)).alias("skipped"), F.right(gap(i), F.lit(NEAR_CHARS)).alias("before"), F.left(gap(i + 1), F.lit(NEAR_CHARS)).alias("after"))
    pieces = texts.select("doc", "version", "kind", F.inline(F.transform("matches", piece)))
    passed = Window.partitionBy("doc", "version", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    # Rows that repeat an id and its text hold the same spans.
    placed = pieces.distinct().withColumn("end", F.sum(F.col("skipped") + F.char_length("match")).over(passed))
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.char_length(digits)
    valid = F.when(F.col("kind") == "ip", F.rlike("match", F.lit(f"^{BYTE}(\\.{BYTE}){{3}}$"))).when(F.col("kind") == "phone", count.between(9, 15)).when((F.col("kind") == "card") & count.between(13, 19), passes_luhn(digits)).otherwise(F.col("kind") == "email")
    return placed.where(valid).select("doc", "version", "kind", (F.col("end") - F.char_length("match")).alias("start"), "end", "match", "before", "after")


def disclosing_terms(rows: DataFrame, spans: DataFrame, min_contexts: int, min_share: float, min_bits: float) -> DataFrame | None:
    """Words that reveal an entity, from counts over all texts; None if there are none.

    A neighbourhood is told by the two words on either side, so copies of a document count once.
    """

    def words(side: str, touching: str, far: str) -> Column:
        """Whole words of one side: without what touches the entity and, if the text was cut off there, the far end."""
        whole = F.when(F.char_length(side) < NEAR_CHARS, F.col(side)).otherwise(F.regexp_replace(side, far, ""))
        return bare_words(F.regexp_replace(whole, touching, ""))

    near = spans.select(F.concat_ws(":", "kind", ascii_lower(F.col("match"))).alias("entity"), "version", F.reverse(words("before", f"{UNBROKEN}+$", f"^{UNBROKEN}+")).alias("left"), words("after", f"^{UNBROKEN}+", f"{UNBROKEN}+$").alias("right"))
    near = near.select("entity", "version", F.xxhash64(F.slice("left", 1, 2), F.slice("right", 1, 2)).alias("context"), F.explode(F.concat(F.slice("left", 1, NEAR_WORDS), F.slice("right", 1, NEAR_WORDS))).alias("term"))
    near = near.where(F.rlike("term", F.lit(r"^[\p{L}'-]{3,}$")))
    pairs = near.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("version").alias("with_entity")).where(F.col("contexts") >= min_contexts)
    pairs = landed(pairs, "entity-terms")
    if pairs.isEmpty():
        return None
    seen = words_of(rows).join(pairs.select("term").distinct(), "term").groupBy("term").agg(F.count_distinct("version").alias("texts"))
    share = F.least(F.lit(1.0), F.col("contexts") / F.col("texts"))
    bits = F.log2(share * rows.count() / F.col("with_entity"))
    terms = landed(pairs.join(seen, "term").where((share >= min_share) & (bits >= min_bits)).select("term").distinct(), "disclosing-terms")
    return None if terms.isEmpty() else terms


def bare_words(text: Column) -> Column:
    """The words of a text in lower case, without the punctuation around them."""
    return F.filter(F.transform(F.split(ascii_lower(text), f"{BREAK}+"), lambda w: F.btrim(w, F.lit(INNER))), lambda w: w != "")


def words_of(rows: DataFrame) -> DataFrame:
    return rows.select("doc", "version", F.explode(bare_words(F.col("body"))).alias("term"))


def term_spans(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of the given words in all texts that hold one."""
    holding = landed(words_of(rows).join(terms, "term").select("doc", "version").distinct(), "texts-with-terms")
    texts = rows.select("doc", "version", "body").join(holding.withColumnsRenamed({"doc": "d", "version": "v"}), F.col("doc").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left_semi")
    words = texts.distinct().select("doc", "version", F.posexplode(F.split("body", BREAK, -1)).alias("nth", "word"))
    passed = Window.partitionBy("doc", "version").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = words.withColumn("end", F.sum(F.char_length("word") + 1).over(passed) - 1).withColumn("term", ascii_lower(F.btrim("word", F.lit(INNER))))
    start = F.col("end") - F.char_length(F.ltrim("word", F.lit(INNER)))
    return placed.join(terms, "term").select("doc", "version", F.lit(TERM).alias("kind"), start.alias("start"), (start + F.char_length("term")).alias("end"))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_contexts: int = 4, min_share: float = 0.5, min_bits: float = 4.0) -> DataFrame:
    """Add ``spans``, the personal data of each text, and ``masked``, the text without it; columns of these names are replaced.

    A span has kind (email, ip, card, phone or term), start and end in characters, end exclusive; spans are sorted by kind as
    listed and by start, and kinds may overlap.  A term is a word, without the punctuation around it, that is seen in ``min_contexts`` neighbourhoods of one entity, is near it in
    at least ``min_share`` of its texts, and makes it ``2 ** min_bits`` times as likely.  In ``masked`` each stretch of overlapping spans becomes its first
    kind in capitals and brackets.

    A null text counts as empty and has no spans; its ``masked`` is empty.  Rows that repeat an id are searched each for itself.  An empty
    table gives an empty table.
    """
    rows = _rows(docs, doc_id, text)
    base = landed(base_spans(rows), "base-spans")
    terms = disclosing_terms(rows, base, min_contexts, min_share, min_bits)
    spans = base.select("doc", "version", "kind", "start", "end")
    if terms is not None:
        spans = spans.union(term_spans(rows, terms))
    order = F.array_position(F.array(*(F.lit(k) for k in (*KINDS, TERM))), F.col("kind"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    by_text = spans.groupBy("doc", "version").agg(listed.alias("found")).withColumnsRenamed({"doc": "d", "version": "v"})
    joined = rows.join(by_text, F.col("doc").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left")
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    new = {"spans": F.coalesce("found", none), "masked": F.when(F.col("found").isNull(), F.col("body")).otherwise(masked(F.col("body"), F.col("found")))}
    return joined.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in new), *(v.alias(c) for c, v in new.items()))


def masked(text: Column, spans: Column) -> Column:
    """The text with each stretch of overlapping spans replaced by the kind of its first span."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done.at + 1).cast("int"), (s.start - done.at).cast("int"))
        label = F.concat(F.lit("["), F.upper(s.kind), F.lit("]"))
        parts = F.when(s.start >= done.at, F.concat(done.parts, F.array(gap, label))).otherwise(done.parts)
        return F.struct(F.greatest(done.at, s.end).alias("at"), parts.alias("parts"))

    return F.aggregate(by_place, start, add, lambda done: F.concat(F.array_join(done.parts, ""), F.substring(text, (done.at + 1).cast("int"), F.char_length(text))))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many addresses and numbers it holds, and where personal data lies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = personal_data(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    base = written(F.filter("spans", lambda s: s.kind != TERM))
    return found.select("doc_id", *map(count, KINDS), F.sha2(base, 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
