"""Packing tokenised documents into fixed-length sequences.

How many pieces there are of each length is all that a packing depends on, so the plan is made for counts by length: at most
``capacity`` numbers, whatever the size of the corpus.  First, sets that provably dominate all alternatives are fixed: a piece with
its exact complement, a piece that fits with nothing, and the largest partner of a piece that has room for one more only.  The
rest is packed best-fit, longest first.  Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from repeatlens.llm.arrow_text import slices
from repeatlens.llm.byte_pairs import PATTERN, byte_of_character, tokenizer_path
from repeatlens.llm.storage import landed

CAPACITY = 1024
GROUP_ROWS = 500_000


@lru_cache(2)
def _encoding(path: str) -> tuple[tiktoken.Encoding, set[str]]:
    """The tokenizer file's vocabulary, whose ids are its merge ranks."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = byte_of_character()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): number for token, number in spec["model"]["vocab"].items() if token not in special}
    # The 256 single bytes come first in an order of their own; merges follow in rank order.
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), set(special)


def _pieces(batches, path: str, capacity: int, end_id: int):
    encoding, special = _encoding(path)
    for batch in slices(batches, "text"):
        out: dict[str, list] = defaultdict(list)
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.array([*encoding.encode(text or "", allowed_special=special), end_id], "<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                for name, value in zip(("doc_id", "piece", "start", "length", "ids"), (doc, piece, a, b - a, ids[a:b].tobytes()), strict=True):
                    out[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()), pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()), pa.array(out["ids"], pa.binary())], list(out))


def token_pieces(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """Token ids of each document, ended by ``end_id``, in pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start, length, ids (little-endian unsigned 32-bit).  Only
    longer documents are cut; their first piece takes what whole pieces leave over.  A null or empty text is the end id alone.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(partial(_pieces, path=path, capacity=capacity, end_id=end_id), "doc_id long, piece int, start long, length long, ids binary")


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for so many pieces of each length, as (lengths, number of such sequences)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(lengths: tuple[int, ...], n: int) -> None:
        if n:
            plan.append((lengths, int(n)))
            for length in lengths:
                left[length] -= n

    changed = True
    while changed:
        before = int(left.sum())
        for size in range(capacity, 0, -1):
            room = capacity - size
            if left[size] and 0 < room:  # an exact complement dominates whatever else could fill the room
                fix((size, room), left[size] // 2 if size == room else min(left[size], left[room]))
            while left[size]:
                rest = left.copy()
                rest[size] -= 1
                small = np.flatnonzero(rest)[:2]
                if not len(small) or small[0] > room:
                    fix((size,), left[size] if size > room else 1)
                    continue
                second = small[0] if rest[small[0]] > 1 else small[1] if len(small) > 1 else capacity
                if small[0] + second <= room:
                    break
                partner = int(np.flatnonzero(rest[: room + 1])[-1])  # only one more fits, so the largest dominates
                fix((size, partner), left[size] // 2 if partner == size else min(left[size], left[partner]))
        changed = int(left.sum()) < before
    open_bins: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for size in range(capacity, 0, -1):
        n = int(left[size])
        while n:
            room = min((r for r, bins in open_bins.items() if r >= size and bins), default=0)
            if room:
                lengths, bins = open_bins[room].popitem()
            else:
                room, lengths, bins = capacity, (), n
            each = min(room // size, n)
            used = min(bins, n // each)
            if bins > used and lengths:
                open_bins[room][lengths] = bins - used
            filled = lengths + (size,) * each
            rest = room - each * size
            open_bins[rest][filled] = open_bins[rest].get(filled, 0) + used
            n -= used * each
    return plan + [(lengths, n) for bins in open_bins.values() for lengths, n in bins.items()]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number, first sequence, offset): where its pieces go by their number."""
    places, used, base = defaultdict(list), defaultdict(int), 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            places[length].append((used[length], base, offset))
            used[length] += n
            offset += length
        base += n
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _placed(batches, places: dict[int, np.ndarray]):
    for batch in batches:
        lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            first, base, at = places[int(length)].T
            k = np.searchsorted(first, numbers[rows], "right") - 1
            sequence[rows], offset[rows] = base[k] + numbers[rows] - first[k], at[k]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length`` between 1 and ``capacity``.

    The sequences are gapless from offset 0.  ``pieces`` is read three times, so pass a stored table.  Pieces of one length are numbered in groups by a
    hash of their id, so a length that most pieces have is not one task.  No pieces give no rows.  All columns of ``pieces`` stay as they are, except that any
    called ``sequence_id`` or ``offset`` are replaced.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = 1 + max(counts.values(), default=0) // GROUP_ROWS
    kept = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("row"), "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("dealt"))
    sizes = rows.groupBy("length", "dealt").count()
    earlier = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "dealt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("length", "dealt").orderBy("row.doc_id", "row.piece"))
    numbered = rows.withColumn("inside", inside).join(sizes, ["length", "dealt"]).select("row", "length", (F.col("earlier") + F.col("inside") - 1).alias("number"))
    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(partial(_placed, places=_places(plan_packing(counts, capacity))), schema).select("row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, path, capacity=capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(landed(pieces, "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path())
