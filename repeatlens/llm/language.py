"""Language identification with averaged embeddings of hashed subwords.

A text is the mean embedding of its hashed runs of three bytes, and a linear softmax on that mean gives
a probability for each language.  Both layers are trained together by stochastic gradient descent in numpy.  Held-back
training rows calibrate the scores.

A text in an unknown language can still score high, since some known language is always the nearest.  So a text is rejected, too, if its
subwords are not those of the language found.  How familiar they must be is set between held-back rows and the same rows judged as if
their own language were unknown.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repeatlens.llm.arrow_text import LOWER, SEPARATOR, buffers, slices

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Subwords never seen in a language count as so many occurrences.
UNSEEN = 0.1
#: A short text's mean familiarity may be so far off by chance, divided by the root of its number of subwords.
CHANCE = 6.0
#: Where the limit lies between unknown languages (0) and nearly all texts of known ones (1); low, as mixed texts and texts full of numbers should pass.
LENIENCE = 0.25


def subwords(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each place on; case of A to Z and kind of white space don't matter."""
    plain = LOWER[data].astype(np.uint32)
    plain[SEPARATOR[data]] = 0x20
    codes = plain[:-2] | plain[1:-1] << np.uint32(8) | plain[2:] << np.uint32(16) if len(plain) > 2 else np.zeros(0, np.uint32)
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def bounds(offsets: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last subword of each row of bytes."""
    return np.minimum(offsets[:-1], count), np.minimum(np.maximum(offsets[1:] - 2, offsets[:-1]), count)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``logits`` holds the embedding table times the output layer: what a subword adds to each language.

    ``familiar`` holds the logarithm of each subword's share in each language; ``least_familiar`` is the lowest mean of an accepted text.
    """

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float
    familiar: np.ndarray
    least_familiar: float

    def accepts(self, data: np.ndarray, offsets: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Whether each row is in a known language, given its ``scores``."""
        found = subwords(data)
        first, last = bounds(offsets, len(found))
        language = np.repeat(scores.argmax(1), np.diff(offsets))[: len(found)]
        total = np.concatenate([[0.0], np.cumsum(self.familiar[found, language], dtype=np.float64)])
        count = np.maximum(last - first, 1)
        return (scores.max(1) >= self.threshold) & ((total[last] - total[first]) / count + CHANCE / np.sqrt(count) >= self.least_familiar)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of each row's languages; rows under three bytes get those of an empty text."""
        found = subwords(data)
        first, last = bounds(offsets, len(found))
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            total = np.concatenate([[0.0], np.cumsum(self.logits[found, k], dtype=np.float64)])
            sums[:, k] = total[last] - total[first]
        return softmax((sums / np.maximum(last - first, 1)[:, None] + self.bias) * self.sharpness)


def train(texts: list[str], labels: list[str], size: int = 16, epochs: int = 8, rate: float = 0.5, rejected: float = 0.001, seed: int = 11) -> LanguageModel:
    """Fit embeddings and output layer; every fifth row is held back for calibration.

    The threshold is the score that a share ``rejected`` of the held-back rows stays below, halved, so that clean texts of the
    known languages pass.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    bags = [np.unique(subwords(np.frombuffer(t.encode(), np.uint8)), return_counts=True) for t in texts]
    truth = np.array([languages.index(x) for x in labels])
    rows = rng.permutation([k for k, bag in enumerate(bags) if len(bag[0])])
    held, used = rows[::5], np.delete(rows, np.s_[::5])
    embeddings, output, bias = rng.normal(0, 0.1, (BUCKETS, size)), np.zeros((size, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(used):
            found, counts = bags[k]
            weights = counts / counts.sum()
            mean = weights @ embeddings[found]
            error = softmax(mean @ output + bias)
            error[truth[k]] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embeddings[found] -= step * np.minimum(1, weights * 50)[:, None] * back
    logits = embeddings @ output
    if not len(held):
        held = rows
    raw = np.array([(bags[k][1] / bags[k][1].sum()) @ logits[bags[k][0]] + bias for k in held]).reshape(-1, len(languages))
    options = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(raw * s)[np.arange(len(held)), truth[held]] + 1e-9).mean() if len(held) else 0 for s in options]
    sharpness = float(options[int(np.argmin(loss))])
    best = softmax(raw * sharpness).max(1) if len(held) else np.ones(1)
    familiar, least = familiarity([bags[k] for k in used], truth[used], [bags[k] for k in held], raw, truth[held], rejected)
    return LanguageModel(languages, logits, bias, sharpness, float(np.quantile(best, rejected)) / 2, familiar, least)


def familiarity(bags: list, truth: np.ndarray, held: list, raw: np.ndarray, held_truth: np.ndarray, rejected: float) -> tuple[np.ndarray, float]:
    """The logarithm of each subword's share in each language, and the least mean of it at which a text is accepted.

    ``raw`` holds the held-back rows' logits.  With its own language left out, each of these rows shows how familiar an unknown language looks.
    """
    counts = np.full((BUCKETS, raw.shape[1]), UNSEEN)
    for (found, times), language in zip(bags, truth, strict=True):
        counts[found, language] += times
    familiar = np.log(counts / counts.sum(0)).astype(np.float32)
    if not held:
        return familiar, -np.inf
    means = np.array([times @ familiar[found] / times.sum() + CHANCE / np.sqrt(times.sum()) for found, times in held])
    rows = np.arange(len(held))
    own = float(np.quantile(means[rows, raw.argmax(1)], rejected))
    if raw.shape[1] == 1:
        return familiar, own - 1
    others = raw.copy()
    others[rows, held_truth] = -np.inf
    foreign = float(np.quantile(means[rows, others.argmax(1)], 0.99))
    return familiar, min(own, foreign + LENIENCE * (own - foreign))


def labelled_sample(docs: DataFrame, doc_id: str, label: str, rows: int, classes: int) -> DataFrame:
    """At most ``rows`` documents of each of the ``classes`` most frequent labels, picked by a hash of their id."""
    known = docs.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    frequent = known.groupBy(label).count().orderBy(F.desc("count"), label).limit(classes).collect()
    if not frequent:
        return known.limit(0)
    # Twice as many ids as needed lie below this hash, so a frequent label doesn't send all its ids to one task.
    highest = {name: min(2**63 - 1, int(2**64 * 2 * (rows + 50) / count) - 2**63) for name, count in frequent}
    below = F.create_map(*(F.lit(x) for pair in highest.items() for x in pair))[F.col(label)]
    picked = Window.partitionBy(label).orderBy(F.xxhash64(doc_id), doc_id)
    ids = known.where(F.xxhash64(doc_id) <= below).select(doc_id, label).withColumn("nth", F.row_number().over(picked)).where(F.col("nth") <= rows)
    return known.join(F.broadcast(ids.select(doc_id).distinct()), doc_id, "left_semi")  # at most rows * classes ids


def fit_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "lang", rows: int = 1000, classes: int = 200) -> LanguageModel:
    """Train on a bounded sample: at most ``rows`` documents of each of at most ``classes`` languages, whole texts."""
    sample = labelled_sample(docs.where(F.col(text).isNotNull()), doc_id, label, rows, classes).select(doc_id, label, text).collect()
    sample.sort(key=lambda r: (str(r[0]), r[1], r[2]))
    if not sample:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 0.0, np.zeros((BUCKETS, 1), np.float32), -np.inf)
    return train([r[2] for r in sample], [r[1] for r in sample])


def has_letter(data: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Whether each row holds a letter of any script."""
    lower = LOWER[data]
    count = np.concatenate([[0], np.cumsum((lower >= ord("a")) & (lower <= ord("z")))])
    found = np.diff(count[offsets]) > 0
    for k in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[k] = any(map(str.isalpha, texts[int(k)].as_py()))
    return found


def _identify(batches, text: str, model: LanguageModel):
    for batch in slices(batches, text, 1 << 20):
        column = batch.column(text)
        data, offsets = buffers(column)
        scores, letters = model.scores(data, offsets), has_letter(data, offsets, column)
        best, top = scores.argmax(1), np.where(letters, scores.max(1), 0.0)
        new = {
            "lang_pred": pa.array(np.where(letters, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
            "score": pa.array(top),
            "accepted": pa.array(letters & model.accepts(data, offsets, scores)),
        }
        columns = {c: batch.column(k) for k, c in enumerate(batch.schema.names)} | new
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted``, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0 and not accepted.  Other texts get the most
    likely known language, and are accepted if their score and the familiarity of their subwords reach the model's limits.  Rows don't depend on each other.
    """
    new = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}
    fields = {f.name: f for f in docs.schema.fields} | {c: T.StructField(c, kind) for c, kind in new.items()}
    return docs.mapInArrow(partial(_identify, text=text, model=model), T.StructType(list(fields.values())))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
