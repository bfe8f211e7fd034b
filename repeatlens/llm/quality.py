"""Quality of documents: what a text shows, combined with how good its site is.

A logistic classifier over hashed words and writing style gives each document a probability.  Sites and their sections get
beta posteriors from the probabilities of all their documents: a section is shrunk toward its site and a site toward the corpus, the more
so the fewer documents it has.  A document's final odds are its own, times how much better or worse its section is than the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatlens.llm.arrow_text import LOWER, SEPARATOR, buffers, slices, words
from repeatlens.llm.language import labelled_sample
from repeatlens.llm.storage import landed

WORDS = 1 << 16
LEAST_TEXTS, LEAST_DEVIATIONS = 5, 4
BINS = 16
_KIND = np.zeros(256, np.int8)  # 0 lower case and other scripts, then upper case, digit, sign, white space
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 3
_KIND[SEPARATOR] = 4
STYLES = 7


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all rows in a row, and where each row's begin (one more at the end): hashed words, and style in bins."""
    data, offsets = buffers(column)
    kind = _KIND[data]
    letters = LOWER[data]
    letters[kind == 3] = 0x20
    found = words(letters, offsets)
    rows = found.row_of
    hashed = np.unique(rows << 16 | (found.hashes() >> np.uint64(48)).astype(np.int64))
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(found.rows), 1)
    sums = [np.concatenate([[0], np.cumsum(kind == k)])[offsets] for k in (1, 2, 3, 4)]
    shares = [np.diff(s) / size for s in sums]
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 0x0A)])[offsets]) / size
    distinct = np.bincount(hashed >> 16, minlength=len(size)) / count
    shares += [np.minimum(1, lines * 20), distinct, np.minimum(1, size / count / 20)]
    style = [k * BINS + np.minimum(BINS - 1, (np.sqrt(s) * BINS).astype(np.int64)) for k, s in enumerate(shares)]
    keys = np.concatenate([rows_first << 17 | f for rows_first, f in [(hashed >> 16, hashed & 0xFFFF), *((np.arange(len(size)), WORDS + s) for s in style)]])
    keys.sort()
    return keys & 0x1FFFF, np.searchsorted(keys >> 17, np.arange(len(size) + 1))


def train(texts: list[str], good: list[bool], kinds: list[str], epochs: int = 20, rate: float = 0.5, decay: float = 1e-4, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier.

    Features in fewer than ``LEAST_TEXTS`` texts stay at 0, and so do those that texts of each of the ``kinds`` have about as often as
    all texts.  A rare word that only toxic texts have is learned, while rare words that tell nothing can't outvote it.
    """
    rng = np.random.default_rng(seed)
    bags: list[np.ndarray] = []
    for batch in slices([pa.record_batch({"text": pa.array(texts, pa.string())})], "text"):
        found, starts = features(batch.column("text"))
        bags += np.split(found.astype(np.int32), starts[1:-1])
    truth = np.array(good, float)
    share = truth.mean() if 0 < truth.mean() < 1 else 0.5
    names, kind = np.unique(kinds, return_inverse=True)
    by_kind = np.zeros((len(names), 1 << 17))
    for bag, k in zip(bags, kind, strict=True):
        by_kind[k, bag] += 1
    seen, usual = by_kind.sum(0), (np.bincount(kind) / len(kind))[:, None]
    telling = np.abs(by_kind - seen * usual) >= LEAST_DEVIATIONS * np.sqrt(seen * usual * (1 - usual))
    known = (seen >= LEAST_TEXTS) & telling.any(0)
    bags = [bag[known[bag]] for bag in bags]
    worth = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share))  # both kinds count alike, however rare one is
    weights, squares, bias = np.zeros(1 << 17), np.full(1 << 17, 1e-2), 0.0
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            bag = bags[k]
            error = worth[k] * (1 / (1 + np.exp(-np.clip(weights[bag].sum() + bias, -30, 30))) - truth[k])
            squares[bag] += error**2
            weights[bag] -= rate * (error / np.sqrt(squares[bag]) / 10 + decay * weights[bag])
            bias -= rate * 0.01 * error
    return weights, bias


def _scored(batches, weights: np.ndarray, bias: float):
    for batch in slices(batches, "text"):
        found, starts = features(batch.column("text"))
        total = np.add.reduceat(weights[found], starts[:-1]) + bias
        columns = [batch.column(c) for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(1 / (1 + np.exp(-np.clip(total, -15, 15))))], [*(c for c in batch.schema.names if c != "text"), "text_score"])


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk(scores: DataFrame) -> DataFrame:
    """Posterior quality of each section (site, section), through its site, toward the corpus."""
    sections = landed(scores.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count(F.lit(1)).alias("n")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    mean, count = sections.agg(F.sum("good") / F.sum("n"), F.sum("n")).first()
    if not count:
        return sections.select("site", "section", F.lit(0.5).alias("section_rate"), F.lit(0.5).alias("corpus_rate"))
    # How far sites differ beyond chance says how many documents the prior is worth.
    spread = sites.agg(F.sum(F.col("site_n") * (F.col("site_good") / F.col("site_n") - mean) ** 2 - mean * (1 - mean)) / count).first()[0]
    strength = min(1e6, max(1.0, mean * (1 - mean) / max(spread, 1e-9) - 1))
    site_rate = (F.col("site_good") + strength * mean) / (F.col("site_n") + strength)
    rate = (F.col("good") + strength * site_rate) / (F.col("n") + strength)
    both = sections.join(sites.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
    return both.select("site", "section", rate.alias("section_rate"), F.lit(float(mean)).alias("corpus_rate"))


def quality(docs: DataFrame, labels: DataFrame, site: str, section: str, doc_id: str = "doc_id", text: str = "text", rows: int = 3000, least: float = 0.5) -> DataFrame:
    """Per document: ``text_score`` (its text alone), ``section_rate``, ``score`` (both together) and ``kept``.

    ``labels`` has ``doc_id``, a boolean ``good`` and, if known, a boolean ``toxic``.  The classifier learns from at most ``rows`` labelled documents
    each of the good, the toxic and the other bad ones, whole texts; toxic ones are few and differ by single words, so they are drawn by themselves.  Site statistics cover every document.  ``kept`` means a score of ``least`` or more.  A null text counts as empty.  Null sites
    are one site.  Without labels of both kinds every text scores 0.5 and is kept.  Documents with contradicting labels count as bad.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(site).alias("site"), F.col(section).alias("section"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    toxic = F.coalesce(F.max("toxic"), F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    judged = labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good"), toxic.alias("toxic"))
    judged = judged.select("doc_id", "good", F.when(F.col("good"), "good").when(F.col("toxic"), "toxic").otherwise("bad").alias("kind"))
    known = named.select("doc_id", "text").join(judged, "doc_id")
    picked = labelled_sample(judged, "doc_id", "kind", rows, 3)
    sample = sorted(known.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi").collect(), key=lambda r: (r["doc_id"], r["text"]))
    weights, bias = np.zeros(1 << 17), 0.0
    if len({r["good"] for r in sample}) == 2:
        weights, bias = train([r["text"] for r in sample], [r["good"] for r in sample], [r["kind"] for r in sample])
    kind = named.drop("text").schema.add("text_score", "double")
    scores = landed(named.mapInArrow(partial(_scored, weights=weights, bias=bias), kind), "text-scores")
    rates = shrunk(scores).withColumnsRenamed({"site": "of_site", "section": "of_section"})
    both = scores.join(rates, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
    safe = lambda c: F.least(F.greatest(F.col(c), F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = log_odds(safe("text_score")) + log_odds(safe("section_rate")) - log_odds(safe("corpus_rate"))
    score = 1 / (1 + F.exp(-odds))
    return both.select("doc_id", "text_score", "section_rate", score.alias("score"), (F.round(score, 9) >= least).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth training on: good ones that aren't toxic, judged by text, source and language."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", good.alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels, site="source", section="lang")
