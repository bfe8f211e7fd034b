"""Phrases whose words belong together, mined for each language with stripes.

A stripe is a phrase's beginning with a counter of the words that follow it.  Tasks count stripes batch by batch, and equal stripes are merged
element by element, so the stripe of a very frequent beginning is spread over tasks.  The merged stripes are all that is needed:
their elements are the extensions of a beginning, a beginning's total is an element of the stripe that is one word shorter, and the largest
elements that hold a phrase tell whether it is only a part of a longer one.

Phrases grow by one word with each pass over the texts.  A phrase can only be frequent if both phrases that are one word shorter are,
which a bitmap of fixed size tells the tasks.  It lets some rare phrases through, which their counts then rule out.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatlens.llm.arrow_text import slices
from repeatlens.llm.byte_pairs import WordNumbers
from repeatlens.llm.storage import landed

BATCH_BYTES = 4 << 20
KNOWN_WORDS = 250_000
BITMAP_BITS = 1 << 27
UNKNOWN = "und"
#: A to Z become small, the marks that end a piece become full stops, and tabs become blanks.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
SPARK_SEED = 42


class Words(WordNumbers):
    """Numbers the words of texts; 0 is the end of a piece."""

    def __init__(self):
        super().__init__()
        self[b"."]
        self.hashes = np.zeros(1, np.uint64)

    def read(self, text: bytes) -> np.ndarray:
        found = text.translate(PLAIN).replace(b".", b" . ").split()
        found.append(b".")
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))

    def learn(self) -> pa.Array:
        """All words so far as text; those that are new also get a hash, the one that Spark gives them."""
        words = list(self)
        new = [xxhash.xxh64_intdigest(w, SPARK_SEED) for w in words[len(self.hashes) :]]
        self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
        return pa.array(words, pa.binary()).cast(pa.string())


def _frequent(hashes: np.ndarray, lang: str, size: int, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the phrase of ``size`` words that begins at each place."""
    count = max(0, len(hashes) - size + 1)
    place = np.full(count, xxhash.xxh64_intdigest(lang.encode(), SPARK_SEED), np.uint64)
    for k in range(size):
        place = place << np.uint64(1) ^ hashes[k : k + count]
    place &= np.uint64(BITMAP_BITS - 1)
    return bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _stripes_of(row: np.ndarray, words: Words, texts: pa.Array, lang: str, size: int, bitmap: np.ndarray | None) -> pa.RecordBatch:
    """Stripes of the phrases of ``size`` words in a row of word numbers."""
    count = max(0, len(row) - size + 1)
    whole = np.ones(count, bool)
    for k in range(size):
        whole &= row[k : k + count] != 0
    if bitmap is not None:
        shorter = _frequent(words.hashes[row], lang, size - 1, bitmap)
        whole &= shorter[:count] & shorter[1 : count + 1]
    at = np.flatnonzero(whole)
    beginning = np.zeros(len(at), np.int64)
    for k in range(size - 1):
        beginning = np.unique(beginning * len(words) + row[at + k], return_inverse=True)[1]
    own, first, times = np.unique(beginning * len(words) + row[at + size - 1], return_index=True, return_counts=True)
    opens = np.flatnonzero(np.diff(own // len(words), prepend=-1))
    place = at[first]
    following, prefix = texts.take(pa.array(row[place + size - 1])), pa.array([""] * len(opens), pa.string())
    if size > 1:
        prefix = pc.binary_join_element_wise(*(texts.take(pa.array(row[place[opens] + k])) for k in range(size - 1)), " ")
    else:  # the beginning without words also has its total
        following, times = pa.concat_arrays([following, pa.array([""])]), np.append(times, len(at))
        opens, prefix = np.zeros(1, np.int64), pa.array([""])
    offsets = pa.array(np.append(opens, len(times)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, v) for v in (following, pa.array(times, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(prefix), pa.string()), prefix, *lists], ["lang", "prefix", "next", "times"])


def _stripes(batches, size: int, bitmap: np.ndarray | None):
    words = Words()
    for batch in slices(batches, "text", BATCH_BYTES):
        if len(words) > KNOWN_WORDS:
            words = Words()
        rows: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            rows.setdefault(lang, []).append(words.read(text.as_py()))
        texts = words.learn()
        while rows:
            lang, own = rows.popitem()
            yield _stripes_of(np.concatenate(own), words, texts, lang, size, bitmap)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Bits set at the places of all phrases; its size doesn't depend on their number."""
    place = F.aggregate(F.split("phrase", " "), F.xxhash64("lang"), lambda h, word: F.shiftleft(h, 1).bitwiseXOR(F.xxhash64(word)))
    places = phrases.select(place.bitwiseAND(F.lit(BITMAP_BITS - 1)).alias("place"))
    bits = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language: lang, phrase, words, count.

    The phrase without words has the number of all words of the language.  The result is stored.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found, bitmap = [], None
    for size in range(1, max_words + 1):
        stripes = rows.mapInArrow(partial(_stripes, size=size, bitmap=bitmap), "lang string, prefix string, next array<string>, times array<long>")
        merged = stripes.select("lang", "prefix", F.inline(F.arrays_zip("next", "times"))).groupBy("lang", "prefix", "next").agg(F.sum("times").alias("count"))
        phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
        kept = merged.where((F.col("count") >= min_count) | ((F.col("prefix") == "") & (F.col("next") == "")))
        found.append(landed(kept.select("lang", phrase.alias("phrase"), F.lit(size).alias("words"), "count"), "phrases"))
        if size < max_words:
            bitmap = _bitmap(found[-1].where("phrase != ''"))
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return everything


def _part(words: F.Column, start, length) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two or more words of each language that belong together most.

    A to Z count as small letters.  ``.,;:!?`` and line breaks end a piece; words lie between blanks and tabs, and phrases within pieces.  With ``a``
    occurrences of a phrase, a cut into parts with ``l`` and ``r`` occurrences scores ``a * a / (l * r)`` in millionths, rounded down; the cut that scores
    lowest counts, and of equal ones the first.  A phrase is left out if a longer frequent phrase holds it and has at least ``covered_percent`` of its occurrences.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.  Phrases with equal scores are ordered by ``a``, largest first, and
    then by text.  A missing language is ``und``.  Null and empty texts have no words, each row counts by itself, and other columns are not read.
    """
    phrases = frequent_phrases(docs, max_words, min_count, text, lang)
    total = phrases.where("phrase = ''").select("lang", F.col("count").alias("n"))
    known = phrases.where("phrase != ''").select("lang", "phrase", "count")
    words = F.split("phrase", " ")
    long = phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(words, 1, F.col("k")), "right": _part(words, F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000), exact["l"] * exact["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = long.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    covers = inner.groupBy("lang", _part(words, F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
