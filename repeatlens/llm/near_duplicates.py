"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact confirmation.

Documents with one shingle set are one node from the start, so copies cost nothing further.  Nodes that share a band of their signature are
candidates.  Each is tied to the smallest node with that band only, and what hangs together is a block.  A block is searched in chunks of bounded
size: signatures are compared a few hashes at a time, a pair is dropped once it is unlikely enough to be similar, and survivors are confirmed on full
sets.  Pairs already connected are skipped, and only links that connect something new are returned.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatlens.llm.arrow_text import LOWER, buffers, mixed, runs, slices, words
from repeatlens.llm.storage import landed

SHINGLE = 5
HASHES, STEP = 256, 32
CHUNK, SEEDS = 1024, 32
_SEEDS = np.random.default_rng(5).integers(1, 2**31, (2, HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``size`` words; a shorter row has its whole sequence."""
    data, offsets = buffers(column)
    found = words(LOWER[data], offsets)
    hashes = found.hashes()
    whole, sets = runs(hashes, size), []
    for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(whole[a : b - size + 1]))
        else:
            sets.append(runs(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash of the sets that begin at ``first`` in ``values``; none may be empty."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((short ^ _SEEDS[0, k]) * _SEEDS[1, k], first)
    return out


def band_rows(threshold: float, miss: float = 1e-4) -> int:
    """The most hashes a band can have while a pair at ``threshold`` shares none with a probability under ``miss``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** (HASHES // r) < miss)


def _bands(batches, size: int, rows: int):
    """Size and key of each shingle set, and a hash of each band of its signature."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        counts = np.array([len(s) for s in sets])
        filled = counts > 0
        count = HASHES // rows
        bands = np.zeros((0, count), np.uint64)
        if filled.any():
            signed = signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum(counts[filled])[:-1]]))
            grouped = signed[:, : count * rows].reshape(-1, count, rows).astype(np.uint64)
            bands = np.broadcast_to(np.arange(count, dtype=np.uint64), (len(signed), count))
            for k in range(rows):
                bands = mixed(bands + grouped[:, :, k])
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        offsets = np.concatenate([[0], np.cumsum(filled * count)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(bands).view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), lists], ["doc", "n", "set_key", "bands"])


def _sets(batches, size: int):
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), shingles], [*names, "shingles"])


def fewest_matches(hashes: int, threshold: float, miss: float) -> int:
    """Matches among ``hashes`` below which the similarity reaches ``threshold`` with a probability under ``miss``.

    With all similarities equally likely beforehand, the posterior is a beta distribution, whose tail is a binomial sum.
    """
    total = 0.0
    for matches in range(hashes + 1):
        total += math.comb(hashes + 1, matches) * threshold**matches * (1 - threshold) ** (hashes + 1 - matches)
        if total >= miss:
            return matches
    return hashes


def confirmed_links(table: pa.Table, percent: int, miss: float) -> pa.Table:
    """Links (a, b) that connect the rows of a chunk as far as their similarity does.

    Rows have doc, component, chunk and shingles.  Rows of different components are compared; if there are several chunks,
    only across them.
    """
    docs, chunk = table.column("doc").to_numpy(), table.column("chunk").to_numpy()
    lists = table.column("shingles").combine_chunks()
    values, offsets = lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    counts = np.diff(offsets)
    signed = signatures(values, offsets[:-1])
    component = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
    across = chunk.min() != chunk.max()
    least = [(n, fewest_matches(n, percent / 100, miss)) for n in range(STEP, HASHES + 1, STEP)]
    left, right = [], []
    for i in np.flatnonzero(chunk == chunk.min()) if across else range(len(docs) - 1):
        other = (component != component[i]) & (100 * np.minimum(counts, counts[i]) >= percent * np.maximum(counts, counts[i]))
        rows = np.flatnonzero(other & (chunk != chunk[i])) if across else i + 1 + np.flatnonzero(other[i + 1 :])
        matches = np.zeros(len(rows), np.int64)
        for n, fewest in least:
            if not len(rows):
                break
            matches += (signed[rows, n - STEP : n] == signed[i, n - STEP : n]).sum(1)
            alive = matches >= fewest
            rows, matches = rows[alive], matches[alive]
        if not len(rows):
            continue
        own = values[offsets[i] : offsets[i + 1]]
        ends = np.cumsum(counts[rows])
        theirs = values[np.repeat(offsets[rows] - (ends - counts[rows]), counts[rows]) + np.arange(ends[-1])]
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        both = np.add.reduceat(found.astype(np.int64), ends - counts[rows])
        for j in rows[100 * both >= percent * (counts[i] + counts[rows] - both)]:
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                left.append(min(docs[i], docs[j]))
                right.append(max(docs[i], docs[j]))
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) reaches, as (node, root).

    Each round points every node at its smallest neighbour, follows the pointers to their end, and keeps only the links between different
    ends, so the links soon vanish.
    """
    edges = landed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        ends, moved = landed(lowest.select("node", F.least("node", "low").alias("root")), "ends"), True
        while moved:
            further = ends.select(F.col("node").alias("via"), F.col("root").alias("far"))
            step = ends.join(further, ends.root == further.via).select("node", F.col("far").alias("root"), (F.col("root") != F.col("far")).alias("moved"))
            step = landed(step, "ends")
            ends, moved = step.select("node", "root"), not step.where("moved").isEmpty()
        of = lambda c: ends.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
        left = edges.join(of("a"), "a").join(of("b"), "b").select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
        edges = landed(left.where("a != b").distinct(), "links")
        if roots is not None:
            further = ends.select(F.col("node").alias("via"), F.col("root").alias("far"))
            ends = landed(roots.join(further, roots.root == further.via, "left").select("node", F.coalesce("far", "root").alias("root")), "roots")
        roots = ends
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def candidate_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes that hang together by shared bands, as (node, root)."""
    dealt = nodes.select("doc", F.explode("bands").alias("band"))
    first = dealt.groupBy("band").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1").select("band", "first")
    return connected(dealt.join(first, "band").where("doc != first").select(F.col("first").alias("a"), F.col("doc").alias("b")))


def links_in_blocks(sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Confirmed links in all blocks; ``sets`` has doc, block, chunk (of ``chunks`` in the block) and shingles.

    First, each chunk is searched on its own, together with a few nodes of the block that all its chunks get.  That
    connects a group of near copies in time that follows its size.  Only blocks that are still in several components, and have several chunks, are then
    searched chunk against chunk.
    """

    def search(table: pa.Table) -> pa.Table:
        return confirmed_links(table, percent, miss)

    members = sets.select("doc", "block", "chunk", "chunks")
    seeds = members.where("chunks > 1").withColumn("nth", F.row_number().over(Window.partitionBy("block").orderBy("doc"))).where(F.col("nth") <= SEEDS)
    seeds = sets.join(F.broadcast(seeds.select("doc")), "doc", "left_semi") if not seeds.isEmpty() else sets.limit(0)
    spread = seeds.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).where("to != chunk").withColumn("chunk", F.col("to")).drop("to")
    own = sets.unionByName(spread).withColumn("component", F.col("doc")).withColumn("part", F.col("chunk")).withColumn("chunk", F.lit(0))
    links = landed(own.groupBy("block", "part").applyInArrow(search, "a long, b long"), "links-in-chunks")
    large = members.where("chunks > 1")
    if large.isEmpty():
        return links
    roots = connected(links)
    placed = landed(large.join(roots, large.doc == roots.node, "left").select("doc", "block", F.coalesce("root", "doc").alias("component")), "placed")
    apart = placed.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("block")
    known = sets.where("chunks > 1").join(apart, "block").join(placed.select("doc", "component"), "doc")
    pair = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.struct(F.least(k, "chunk").alias("low"), F.greatest(k, "chunk").alias("high")))
    across = known.withColumn("pair", F.explode(pair)).where("pair.low != pair.high")
    return links.union(across.groupBy("block", "pair").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80, shingle: int = SHINGLE, miss: float = 1e-4) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` (whether it is
    the document's own).  Words are runs without white space, with A to Z lower-cased; a shingle is ``shingle`` words in a row, and a
    shorter text is one shingle.  A text without words, or null, is linked with nothing.  Rows that repeat an id are one node.  Rows without an
    id get the component of equal texts, or null.  An empty table gives an empty table.

    Every link is confirmed on full sets.  A pair just at the threshold is missed by the bands or by the pruning with a probability of ``miss`` each, and
    more similar ones far more rarely.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    bands = partial(_bands, size=shingle, rows=band_rows(percent / 100, miss))
    signed = landed(rows.mapInArrow(bands, "doc long, n long, set_key binary, bands array<long>"), "bands")
    nodes = signed.where("n > 0 and doc is not null").groupBy("set_key").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"))
    nodes = landed(nodes, "nodes")
    blocks = candidate_blocks(nodes)
    sizes = blocks.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    members = blocks.join(sizes, "root").select(F.col("node").alias("doc"), F.col("root").alias("block"), "chunks")
    members = members.withColumn("chunk", F.pmod(F.xxhash64("doc"), "chunks").cast("int"))
    schema = "doc long, block long, chunks int, chunk int, shingles array<long>"
    # The members grow with the corpus, so they are never broadcast.
    sets = rows.join(members.hint("merge"), "doc").select("doc", "text", "block", "chunks", "chunk").mapInArrow(partial(_sets, size=shingle), schema)
    roots = connected(links_in_blocks(landed(sets.where(F.size("shingles") > 0), "shingles"), percent, miss))
    groups = nodes.join(roots, nodes.doc == roots.node, "left").groupBy("set_key").agg(F.min(F.coalesce("root", "doc")).alias("component"))
    component = F.coalesce("component", "doc")
    found = signed.drop("bands").join(groups, "set_key", "left")
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)
