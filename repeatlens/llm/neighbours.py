"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

One more component makes all vectors equally long: then the largest inner product is the smallest distance, and the
triangle inequality holds.  A tree splits its vectors by their distance from a vantage point.  A search skips a
half that the triangle inequality rules out after the bound is tightened by ``relaxation``; 1 makes it exact.

A small tree over a sample divides space into regions, whose vectors form the shards.  Each query first searches one shard of its own region.
What it finds there is its bound for all others, so it is only sent to regions that may hold something nearer.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatlens.llm.storage import landed

LEAF = 256
SHARD_ROWS = 8192
QUERY_ROWS = 8192
REGION_LEVELS = 12
SAMPLED = 16
SLACK = 1e-7
TREE = "region int, part int, ids binary, points binary, vantages binary, radii binary"
FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """Halves of equally many points, ``levels`` times over, however many points are equal.

    Node ``i`` has the children ``2 i`` and ``2 i + 1``.  ``radii`` has how far its inner half reaches from its vantage point and where the outer one begins.
    """

    def __init__(self, vantages: np.ndarray, radii: np.ndarray):
        self.vantages, self.radii = vantages, radii

    @classmethod
    def grown(cls, points: np.ndarray, levels: int) -> tuple[VantageTree, np.ndarray]:
        """The tree, and the order of the points in which each leaf is one range."""
        tree = cls(np.zeros((1 << levels, points.shape[1])), np.zeros((1 << levels, 2)))
        order = np.arange(len(points))
        for level in range(levels):
            bounds = cls.bounds(len(points), level)
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                node, half = (1 << level) + k, (b - a) // 2
                tree.vantages[node] = points[order[a + half]]
                far = np.linalg.norm(points[order[a:b]] - tree.vantages[node], axis=1)
                near = np.argsort(far, kind="stable")
                order[a:b] = order[a:b][near]
                tree.radii[node] = far[near[half - 1]], far[near[half]]
        return tree, order

    @staticmethod
    def bounds(n: int, levels: int) -> list[int]:
        """Where the nodes of a level begin and end in the order of the points."""
        bounds = [0, n]
        for _ in range(levels):
            bounds = [0, *(x for a, b in zip(bounds[:-1], bounds[1:], strict=True) for x in (a + (b - a) // 2, b))]
        return bounds

    def visit(self, asked: np.ndarray, worst: np.ndarray, relaxation: float, slack: float, leaf: Callable[[int, np.ndarray], None]) -> None:
        """Call ``leaf`` with each leaf and the rows of ``asked`` for which it may hold a point nearer than ``worst``.

        The leaf on a row's own side always comes first.  ``leaf`` may lower ``worst`` on the way.
        """

        def at(node: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if node >= len(self.radii):
                leaf(node - len(self.radii), rows)
                return
            away = np.linalg.norm(asked[rows] - self.vantages[node], axis=1)
            reach, begin = self.radii[node]
            inside = away <= reach
            at(2 * node, rows[inside])
            at(2 * node + 1, rows[~inside])
            at(2 * node + 1, rows[inside & ((begin - away) * relaxation <= worst[rows] + slack)])
            at(2 * node, rows[~inside & ((away - reach) * relaxation <= worst[rows] + slack)])

        at(1, np.arange(len(asked)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def lifted(points: np.ndarray, radius: float) -> np.ndarray:
    """The points with one more component, which gives each the length ``radius``."""
    return np.hstack([points, np.sqrt(np.maximum(radius**2 - np.einsum("ij,ij->i", points, points), 0))[:, None]])


def _with_nothing(points: np.ndarray) -> np.ndarray:
    """Queries as points of the lifted space: their last component is 0, which leaves the products as they are."""
    return np.hstack([points, np.zeros((len(points), 1))])


def _regions(batches, tree: VantageTree, radius: float):
    """The region of each vector."""
    for batch in batches:
        points, region = lifted(_matrix(batch.column("vector")), radius), np.zeros(batch.num_rows, np.int32)

        def leaf(number: int, rows: np.ndarray, region: np.ndarray = region) -> None:
            region[rows] = number

        tree.visit(points, np.full(len(points), -np.inf), 1.0, 0.0, leaf)
        yield pa.RecordBatch.from_arrays([pa.array(region), batch.column("id"), batch.column("vector")], ["region", "id", "vector"])


def _visits(batches, tree: VantageTree, relaxation: float, radius: float):
    """One row for each region that a query has to search, and whether it is the query's own; a bound of minus infinity leaves only that."""
    for batch in batches:
        out, seen = [], np.zeros(batch.num_rows, bool)

        def leaf(number: int, rows: np.ndarray, out: list = out, seen: np.ndarray = seen) -> None:
            out.append((np.full(len(rows), number, np.int32), rows, ~seen[rows]))
            seen[rows] = True

        tree.visit(_with_nothing(_matrix(batch.column("vector"))), batch.column("worst").to_numpy(), relaxation, SLACK * radius, leaf)
        if out:
            region, rows, own = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(region), pa.array(own), *(batch.column(c).take(pa.array(rows)) for c in ("id", "vector", "worst"))], ["region", "own", "id", "vector", "worst"])


def _tree(shard: pa.Table, radius: float) -> pa.Table:
    """One shard as a row: its vectors in the order of the leaves, and the nodes of its tree."""
    points = lifted(_matrix(shard.column("vector")), radius)
    tree, order = VantageTree.grown(points, max(0, math.ceil(math.log2(len(points) / LEAF))))
    stored = [shard.column("id").to_numpy()[order], points[order], tree.vantages, tree.radii]
    return pa.table([*(shard.column(c)[:1] for c in ("region", "part")), *(pa.array([x.tobytes()], pa.binary()) for x in stored)], ["region", "part", "ids", "points", "vantages", "radii"])


def _search(shard: pa.Table, queries: pa.Table, k: int, relaxation: float, radius: float) -> pa.Table:
    """The best ``k`` rows of one shard for each query, as far as they can be nearer than its bound."""
    if not shard.num_rows or not queries.num_rows:
        return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])
    asked, query_ids = _matrix(queries.column("vector")), queries.column("id").to_numpy()
    ids = np.frombuffer(shard.column("ids")[0].as_py(), np.int64)
    widths = {"points": asked.shape[1] + 1, "vantages": asked.shape[1] + 1, "radii": 2}
    points, vantages, radii = (np.frombuffer(shard.column(c)[0].as_py()).reshape(-1, n) for c, n in widths.items())
    tree = VantageTree(vantages, radii)
    bounds = tree.bounds(len(ids), len(radii).bit_length() - 1)
    worst = np.abs(queries.column("worst").to_numpy())  # a first search has no bound yet: minus infinity
    found, products = np.full((len(asked), k), -1), np.full((len(asked), k), -np.inf)
    squares = np.einsum("ij,ij->i", asked, asked) + radius**2

    def leaf(number: int, rows: np.ndarray) -> None:
        a, b = bounds[number], bounds[number + 1]
        for some in np.array_split(rows, 1 + len(rows) // 1024):
            new = asked[some] @ points[a:b, :-1].T
            new[ids[None, a:b] == query_ids[some][:, None]] = -np.inf
            new = np.hstack([products[some], new])
            places = np.hstack([found[some], np.broadcast_to(np.arange(a, b), (len(some), b - a))])
            best = np.lexsort((np.where(places < 0, np.iinfo(np.int64).max, ids[places]), -new), axis=1)[:, :k]
            products[some] = np.take_along_axis(new, best, 1)
            found[some] = np.where(np.isneginf(products[some]), -1, np.take_along_axis(places, best, 1))
            worst[some] = np.minimum(worst[some], np.sqrt(np.maximum(squares[some] - 2 * products[some, -1], 0)))

    tree.visit(_with_nothing(asked), worst, relaxation, SLACK * radius, leaf)
    query, place = np.nonzero(found >= 0)
    best = found[query, place]
    return pa.table({"query_id": query_ids[query], "vec_id": ids[best], "score": np.einsum("ij,ij->i", asked[query], points[best, :-1])})


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Ids and double vectors without those that are null, zero, or hold a null or non-finite component."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def region_tree(points: DataFrame, rows: int, size: int, radius: float) -> VantageTree:
    """A tree whose leaves are the regions: about one for each shard, and at most 2 ** REGION_LEVELS.

    It is grown from about ``SAMPLED`` vectors for each region, which only decide where the borders are.
    """
    levels = min(REGION_LEVELS, math.ceil(math.log2(max(1, rows / SHARD_ROWS))))
    wanted, buckets = SAMPLED << levels, 1 << 40
    drawn = points.where(F.pmod(F.xxhash64("id"), F.lit(buckets)) < math.ceil(min(1, wanted / max(1, rows)) * buckets)).limit(2 * wanted)
    sample = np.array([r["vector"] for r in drawn.select("vector").collect()] if levels else [], float).reshape(-1, size)
    sample = np.random.default_rng(3).permutation(np.unique(sample, axis=0))
    tree, _ = VantageTree.grown(lifted(sample, radius), min(levels, max(0, len(sample).bit_length() - 1)))
    tree.radii[:] = tree.radii.mean(axis=1, keepdims=True)  # other vectors may lie between the halves
    return tree


def nearest(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 20, relaxation: float = 2.0) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product, as query_id, rank, vec_id, score.

    A query's own id is no candidate.  Ties go to the smaller id; with fewer candidates all are returned.  Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do those whose number of components isn't the most frequent one.  A repeated row
    counts once.  Ids should be unique: one id with several vectors is several candidates, and as a query it has the smallest of them.

    Each vector is stored once, in the tree of its shard; a region with many vectors has several shards.  A tree is sent out once for every
    ``QUERY_ROWS`` queries that have to search it.  Of equal vectors only the ``k + 1`` smallest ids can be an answer, so the
    others stay out of the trees; that loses nothing.
    """
    spark = vectors.sparkSession
    points, asked = usable(vectors, vec_id, embedding), usable(queries, vec_id, embedding)
    common = points.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).orderBy(F.desc("rows"), "n").first()
    size, rows, square = common or (1, 0, 0.0)
    radius = float(square) ** 0.5
    points = points.where(F.size("vector") == size)
    asked = landed(asked.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    regions = region_tree(points, rows, size, radius)

    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    points = points.withColumn("nth", nth).where(F.col("nth") <= k + 1).select("id", "vector").distinct()
    placed = landed(points.mapInArrow(partial(_regions, tree=regions, radius=radius), "region int, id long, vector array<double>"), "regions")
    # One row for each region, so a bounded number; the same holds for the counts of queries below.
    parts = {r["region"]: 1 + r["count"] // SHARD_ROWS for r in placed.groupBy("region").count().collect()}
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int")
    shards = placed.join(F.broadcast(spark.createDataFrame([*parts.items()], "region int, parts int")), "region").withColumn("part", part)

    def tree(shard: pa.Table) -> pa.Table:
        return _tree(shard, radius)

    trees = landed(shards.select("region", "part", "id", "vector").groupBy("region", "part").applyInArrow(tree, TREE), "trees")

    def searched(bounded: DataFrame, own: bool) -> DataFrame:
        """What queries find in one shard of their own region, or in all other shards that their bounds don't exclude."""
        visits = bounded.mapInArrow(partial(_visits, tree=regions, relaxation=relaxation, radius=radius), "region int, own boolean, id long, vector array<double>, worst double")
        blocks = [(r["region"], parts[r["region"]], 1 + r["count"] // QUERY_ROWS) for r in visits.groupBy("region").count().collect() if r["region"] in parts]
        layout = F.broadcast(spark.createDataFrame(blocks, "region int, parts int, blocks int"))
        block = F.pmod(F.xxhash64("id", F.lit(2)), "blocks").cast("int")
        visits = visits.join(layout, "region").withColumn("first", part).withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        visits = visits.where((F.col("own") & (F.col("part") == F.col("first"))) == own).select("region", "part", "block", "id", "vector", "worst")
        copies = trees.join(layout, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("parts", "blocks")
        search, key = partial(_search, k=k, relaxation=relaxation, radius=radius), ("region", "part", "block")
        return copies.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(search, FOUND)

    near = landed(searched(asked.withColumn("worst", F.lit(float("-inf"))), own=True), "nearest-in-one-shard")
    last = near.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("last"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    square = F.aggregate("vector", F.lit(radius**2), lambda s, x: s + x * x)
    worst = F.coalesce(F.sqrt(F.greatest(square - 2 * F.col("last"), F.lit(0.0))), F.lit(float("inf")))
    found = near.union(searched(asked.join(last, "id", "left").select("id", "vector", worst.alias("worst")), own=False))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
