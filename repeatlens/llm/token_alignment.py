"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers cut the same bytes, so in a batch of documents every token has a place on one axis, on which each document owns a
range.  An as-of join finds, for each token start, the token of the other side that covers it.  Both directions together give
all overlaps, and tokens that start together open a group that ends where both sides end together.

How often each pair of ids is linked is counted over the whole corpus.  A batch keeps each document's pairs with their numbers, the
counts of the batch's pairs come back to it, and no table of all pairs is held in one place.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatlens.llm.arrow_text import slices
from repeatlens.llm.byte_pairs import PATTERN, tokenizer_path, vocabulary
from repeatlens.llm.storage import landed

BATCH_BYTES = 1 << 20
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, batch long, pairs array<long>, times array<int>"


class Side:
    """One tokenizer: its encoding function and the bytes of each of its tokens."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)


@lru_cache(2)
def byte_level(path: str) -> Side:
    """A byte-level BPE tokenizer file in JSON; special tokens written in a text are ordinary text."""
    vocab = vocabulary(path)
    special = set(vocab.special.values())
    ranks = {token: number for number, token in enumerate(vocab.tokens) if number not in special}
    encoding = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], vocab.tokens)


@lru_cache(2)
def piece_level(path: str) -> Side:
    """A sentencepiece model that puts a blank before the text and falls back to bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens)


def covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``starts``, the number of the last of ``others`` that is not after it."""
    left, right = pd.DataFrame({"at": starts}), pd.DataFrame({"at": others, "token": np.arange(len(others))})
    return pd.merge_asof(left, right, on="at")["token"].to_numpy(np.int64)


@lru_cache(2)
def _digits(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The decimal numbers up to ``size`` as bytes, each with room for a separator: where each starts, and its length."""
    texts = [b"%d," % k for k in range(size)]
    lengths = np.array([len(t) for t in texts], np.int32)
    return np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(lengths) - lengths).astype(np.int32), lengths


def group_texts(a: np.ndarray, b: np.ndarray, opens_a: np.ndarray, opens_b: np.ndarray, groups: np.ndarray) -> pa.Array:
    """The groups of each document as text, ``a1,a2|b1;a3|b2,b3``; ``groups`` is the number of groups of each document."""
    group_a, group_b = np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1
    n_a, n_b = (np.bincount(g, minlength=groups.sum()) for g in (group_a, group_b))
    end_b = np.cumsum(n_a + n_b)
    ids, separator = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a
    ids[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b
    separator[end_b - n_b - 1], separator[end_b - 1] = ord("|"), ord(";")
    digits, starts, lengths = _digits(1 << int(ids.max(initial=1)).bit_length())
    sizes = lengths[ids]
    ends = np.cumsum(sizes, dtype=np.int64)
    text = digits[np.repeat(starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    text[ends - 1] = separator
    last = np.cumsum(groups)[groups > 0] - 1  # no separator after a document's last group
    text = np.delete(text, ends[end_b[last] - 1] - 1)
    offsets = np.zeros(len(groups) + 1, np.int64)
    offsets[1:][groups > 0] = ends[end_b[last] - 1] - np.arange(1, len(last) + 1)
    return pa.LargeStringArray.from_buffers(len(groups), pa.py_buffer(np.maximum.accumulate(offsets)), pa.py_buffer(text)).cast(pa.string())


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the row of each."""
    lengths = [len(r) for r in rows]
    ids = np.fromiter((i for r in rows for i in r), np.int64, sum(lengths))
    return ids, np.repeat(np.arange(len(rows)), lengths)


def align_texts(texts: list[str | None], one: Side, two: Side) -> dict[str, pa.Array]:
    """Columns of ``ALIGNED`` for a batch of texts, without their ids."""
    filled = [t or "" for t in texts]
    rows = [[a, b] if t else [[], []] for t, a, b in zip(filled, one.encode(filled), two.encode(filled), strict=True)]
    for text, row in zip(filled, rows, strict=True):
        whole = f" {text}".encode()
        if any(b"".join(map(side.tokens.__getitem__, ids)) != whole for side, ids in zip((one, two), row, strict=True)):
            row[:] = [[], []]
    (a, row_a), (b, row_b) = (_flat([r[k] for r in rows]) for k in (0, 1))
    start_a, start_b = (np.cumsum(side.sizes[ids]) - side.sizes[ids] for side, ids in ((one, a), (two, b)))
    over_a, over_b = covering(start_a, start_b), covering(start_b, start_a)
    opens_a, opens_b = start_b[over_a] == start_a, start_a[over_b] == start_b
    # A token that opens a group is found from both sides.
    left, right = np.concatenate([np.arange(len(a)), over_b[~opens_b]]), np.concatenate([over_a, np.flatnonzero(~opens_b)])
    count = lambda places: np.bincount(places, minlength=len(texts))
    groups = count(row_a[opens_a])
    known, number = np.unique(a[left] << 32 | b[right], return_inverse=True)
    own, times = np.unique(row_a[left] * max(1, len(known)) + number, return_counts=True)
    offsets = pa.array(np.searchsorted(own, np.arange(len(texts) + 1) * max(1, len(known))).astype(np.int32))
    lists = lambda values, kind: pa.ListArray.from_arrays(offsets, pa.array(values, kind))
    numbers = {"n_a": count(row_a), "n_b": count(row_b), "n_groups": groups, "n_links": count(row_a[left])}
    return {k: pa.array(v, pa.int64()) for k, v in numbers.items()} | {
        "groups": group_texts(a, b, opens_a, opens_b, groups),
        "pairs": lists(known[own % max(1, len(known))], pa.int64()),
        "times": lists(times, pa.int32()),
    }


def _aligned(batches, path_a: str, path_b: str):
    one, two, part = byte_level(path_a), piece_level(path_b), TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches, "text", BATCH_BYTES)):
        found = align_texts(batch.column("text").to_pylist(), one, two)
        found |= {"doc_id": batch.column("doc_id"), "batch": pa.array(np.full(batch.num_rows, part << 32 | number))}
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        yield pa.RecordBatch.from_arrays([found[n] for n in names], names)


def align(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B), one row for each document.

    ``groups`` lists the ids between places where both sides end a token, as ``a1,a2|b1;a3|b2,b3``.  ``n_links`` counts the overlaps;
    ``pairs`` holds the different id pairs among them (A's id in the upper 32 bits) and ``times`` how often each occurs.
    ``batch`` numbers the rows that were aligned together.

    Null and empty texts have no tokens, and neither have texts that a tokenizer doesn't give back byte for byte.
    Rows don't depend on each other, repeated ids included; other columns are left out.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(partial(_aligned, path_a=path_a, path_b=path_b), ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of each id pair over all documents, and whether that is the most that its B id has with any A id: pair, links, best."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("own")).select(F.col("own.pairs").alias("pair"), "own.times")
    totals = each.groupBy("pair").agg(F.sum("times").alias("links")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    most = totals.groupBy("b").agg(F.max("links").alias("most"))
    return totals.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def _scored(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up each document's links with the counts of their pairs."""
    docs, counts = docs.combine_chunks(), counts.sort_by("pair")
    pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
    ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
    at = np.searchsorted(counts.column("pair").to_numpy(), pairs.flatten().to_numpy())
    times = times.flatten().to_numpy().astype(np.int64)
    for name, value in (("n_best", counts.column("best").to_numpy()), ("count_sum", counts.column("links").to_numpy())):
        sums = np.concatenate([[0], np.cumsum(value[at] * times, dtype=np.int64)])[ends]
        docs = docs.append_column(name, pa.array(np.diff(sums), pa.int64()))
    return docs.drop_columns(["batch", "pairs", "times"])


def score_links(aligned: DataFrame) -> DataFrame:
    """Add how firmly the corpus supports each document's links.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included, and ``count_sum`` adds up how often the
    pair of each link is linked anywhere.  ``aligned`` is a stored result of ``align``, read more than once.
    """
    needed = aligned.select(F.col("batch").alias("needed_by"), F.explode("pairs").alias("pair")).distinct()
    counts = needed.join(pair_counts(aligned), "pair").select("needed_by", "pair", "links", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("batch", "pairs", "times")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    return aligned.groupBy("batch").cogroup(counts.groupBy("needed_by")).applyInArrow(_scored, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents: their tokens, groups and links under both tokenizers, the support of the links, and a digest of the groups."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned = align(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = landed(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return score_links(stored).select(*columns)
