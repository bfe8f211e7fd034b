"""Passages that repeat across documents, found by hashes of fixed windows of words.

The windows of all documents (one starts at each word) are split by their first words.
A prefix that is too frequent for one group is made longer, up to the whole window, so every group
fits into memory.  Within a group, windows with one hash are a repeat.  Longer repeats need no work of their
own, since each of their windows is a repeat too.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatlens.llm.arrow_text import buffers, mixed, slices, words

GROUP_SUFFIXES = 2_000_000
TASK_SUFFIXES = 1_000_000
PREFIXES = (1, 2, 4, 8)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)
SHIPPED = "part int, docs binary, counts binary, places binary, hashes binary"


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, one plane for each byte: equal planes compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def _values(planes: bytes, width: int, kind: type) -> np.ndarray:
    cells = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    out = np.zeros((cells.shape[0], np.dtype(kind).itemsize), np.uint8)
    out[:, :width] = cells
    return out.view(kind).ravel()


def _suffixes(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Row, place in the row, window hash and prefix hashes of each suffix of ``window`` words or more."""
    found = words(*buffers(batch.column("text")))
    hashes, rows = found.hashes(), found.row_of
    whole = np.flatnonzero(np.arange(len(hashes)) + window <= found.rows[1:][rows])
    total, prefixes = np.zeros(len(whole), np.uint64), []
    for k in range(window):
        total = total * STEP + hashes[whole + k]
        if k + 1 in PREFIXES and k + 1 < window:
            prefixes.append(mixed(total))
    return rows[whole], (whole - found.rows[rows[whole]]).astype(np.int32), mixed(total), prefixes


def _frequent_prefixes(batches, window: int, share: float):
    """Prefixes with at least ``share`` of a slice's suffixes, by their length's place in PREFIXES; -1 has the number of suffixes."""
    for batch in slices(batches, "text"):
        rows, _, _, prefixes = _suffixes(batch, window)
        out = [(-1, 0, len(rows))]
        for level, values in enumerate(prefixes):
            values, counts = np.unique(values, return_counts=True)
            heavy = counts > max(1, share * len(rows))
            out += zip([level] * int(heavy.sum()), values[heavy].view(np.int64).tolist(), counts[heavy].tolist(), strict=True)
        levels, values, counts = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(levels, pa.int32()), pa.array(values, pa.int64()), pa.array(counts, pa.int64())], ["level", "prefix", "n"])


def _packed(part: np.ndarray, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> pa.Table:
    """One row for each part: its documents, how many places each has in a row, the places, and hashes for parts from 0 on."""
    order = np.argsort(part, kind="stable")
    bounds = np.append(np.flatnonzero(np.concatenate([[True], np.diff(part[order]) != 0])), len(order)) if len(order) else [0]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        rows = order[a:b]
        owners = docs[rows]
        new = np.append(np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])), b - a)
        number = int(part[rows[0]])
        own = _planes(hashes[rows], 7) if hashes is not None and number >= 0 else b""
        out.append((number, owners[new[:-1]].tobytes(), np.diff(new).astype(np.int32).tobytes(), _planes(np.diff(places[rows], prepend=0).astype(np.int32), 4), own))
    columns = zip(*out, strict=True) if out else [[]] * 5
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, [pa.int32(), *[pa.binary()] * 4], strict=True)], ["part", "docs", "counts", "places", "hashes"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of each suffix in the rows of a part."""
    docs, counts, places = (table.column(c).to_pylist() for c in ("docs", "counts", "places"))
    docs = [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32)) for d, n in zip(docs, counts, strict=True)]
    return np.concatenate(docs), np.concatenate([np.cumsum(_values(x, 4, np.int32), dtype=np.int32) for x in places])


def _bucket(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _ship(batches, window: int, parts: int, frequent: list[np.ndarray]):
    """Rows of SHIPPED for each part: its suffixes, or (part -1 - bucket) those already known to repeat.

    Within a task, only the smallest document keeps the suffixes of a repeated window, so a
    passage found everywhere reaches its part a few times from each task and not once per document.
    """
    held: list[tuple] = []

    def flush():
        docs, places, hashes, where = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        least = np.empty(len(docs), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
        known = docs > least
        yield from _packed(np.where(known, -1 - _bucket(docs, parts), where), docs, places, hashes).to_batches()

    size = 0
    for batch in slices(batches, "text"):
        rows, places, hashes, prefixes = _suffixes(batch, window)
        if not len(rows):
            continue
        prefix, short = hashes.copy(), np.ones(len(rows), bool)
        for values, heavy in zip(prefixes, frequent, strict=True):
            if not len(heavy):
                split = np.zeros(len(rows), bool)
            else:
                split = heavy[np.minimum(np.searchsorted(heavy, values), len(heavy) - 1)] == values
            prefix = np.where(short & ~split, values, prefix)
            short &= split
        where = (mixed(prefix + np.uint64(1)) % np.uint64(parts)).astype(np.int32)
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[rows]
        held.append((docs, places, hashes, where))
        size += len(rows)
        if size >= TASK_SUFFIXES:
            yield from flush()
            size = 0
    if held:
        yield from flush()


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """The suffixes whose window a smaller document of the group has too, packed by bucket of their document."""
    docs, places = _unpacked(table)
    if table.column("part")[0].as_py() >= 0:
        hashes = np.concatenate([_values(x, 7, np.uint64) for x in table.column("hashes").to_pylist()])
        order = np.argsort(hashes)
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        least = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
        again = np.sort(order[docs[order] > least])
        docs, places = docs[again], places[again]
    return _packed(_bucket(docs, parts), docs, places)


def _starts(table: pa.Table) -> pa.Table:
    """The start places of each document in a bucket, as one list."""
    docs, places = _unpacked(table)
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    offsets = np.append(first, len(docs)).astype(np.int32)
    return pa.table({"doc_id": pa.array(docs[first]), "starts": pa.ListArray.from_arrays(pa.array(offsets), pa.array(places))})


def _without(batches, window: int):
    """Drop the words that the windows at ``starts`` cover."""
    for batch in slices(batches, "text"):
        found = words(*buffers(batch.column("text")))
        change = np.zeros(len(found.starts) + window + 1, np.int32)
        lists = batch.column("starts")
        counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        at = np.repeat(found.rows[:-1], counts) + lists.flatten().to_numpy()
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        keep = np.cumsum(change[: len(found.starts)]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[found.rows]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.rows)), pa.array(np.diff(found.rows) - np.diff(kept)), found.joined(keep)], ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined
    by one blank.  Windows are judged on the input.  A null text has no words; documents of fewer
    than ``window`` words lose nothing.  Repeats within one document stay.  Rows that repeat
    an id are judged as one document, and a place repeated in one of them goes in all of
    them, so ids should be unique.  A row without an id keeps its words.  An empty table gives an empty table.

    The number of groups follows the input.  Which prefixes are made longer is
    read from a sample of the rows, as for a range partitioning: it moves suffixes between groups and
    changes no result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.where("doc_id is not null")
    share = 0.002
    sample = known.sample(0.02, seed=7).mapInArrow(partial(_frequent_prefixes, window=window, share=share), "level int, prefix long, n long")
    counts = sample.groupBy("level", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") > 1)
    total = known.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / 6 / GROUP_SUFFIXES))
    seen = counts.where("level = -1").first()
    # At most 1 / share prefixes of each length pass.
    heavy = counts.where((F.col("level") >= 0) & (F.col("n") > share * (seen["n"] if seen else 0))).collect()
    frequent = [np.sort(np.array([r["prefix"] for r in heavy if r["level"] == k], np.int64).view(np.uint64)) for k, p in enumerate(PREFIXES) if p < window]
    shipped = known.mapInArrow(partial(_ship, window=window, parts=parts, frequent=frequent), SHIPPED)

    def repeats(table: pa.Table) -> pa.Table:
        return _repeats(table, parts)

    found = shipped.groupBy("part").applyInArrow(repeats, SHIPPED)
    starts = found.groupBy("part").applyInArrow(_starts, "doc_id long, starts array<int>")
    return rows.join(starts, "doc_id", "left").mapInArrow(partial(_without, window=window), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
