"""Approximate nearest neighbours by inner product from a forest of random-projection trees.

Equal vectors are one node of the search, with their smallest ids: no more than ``k + 1`` of them can be among the ``k``
nearest of any query.  Trees are fitted on a bounded sample (``SAMPLE_ROWS``), and every vector is filed under its
leaf in each tree.  A query walks all trees through one priority queue, always going on at the split that it is least clearly
on the wrong side of, until it has visited ``VISITS`` leaves.  The vectors of those leaves are its candidates and are ranked by
their exact inner products.

An extra coordinate gives all vectors the same length, so that the largest inner product is also the smallest angle.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

TREES = 4
SAMPLE_ROWS = 20_000
LEAF_ROWS = 400
VISITS = 80
BLOCK_LEAVES = 5  # how many times a leaf's size in the sample one task ranks at once
NEIGHBOURS = 20
QUERY_STEP = 20


class Forest:
    """Splits of all trees in one list.  A child below zero is leaf ``-child - 1``."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 1):
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple[int, int]] = []
        self.leaves = 0
        random = np.random.default_rng(seed)
        self.roots = [self._grow(vectors, np.arange(len(vectors)), leaf_rows, random) for _ in range(trees)]
        width = vectors.shape[1]
        self.planes = np.array(self.normals).reshape(-1, width)

    def _grow(self, vectors: np.ndarray, rows: np.ndarray, leaf_rows: int, random: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            # The direction between two random rows follows the data more closely than any random direction.
            a, b = random.choice(rows, 2, replace=False)
            normal = vectors[a] - vectors[b]
            sides = vectors[rows] @ normal
            middle = float(np.median(sides))
            left = sides < middle
            if left.any():
                at = len(self.children)
                self.normals.append(normal / np.linalg.norm(normal))
                self.offsets.append(middle / float(np.linalg.norm(normal)))
                self.children.append((0, 0))
                self.children[at] = (self._grow(vectors, rows[left], leaf_rows, random),
                                     self._grow(vectors, rows[~left], leaf_rows, random))
                return at
        self.leaves += 1
        return -self.leaves

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Signed distances of vectors to every split."""
        return vectors @ self.planes.T - np.array(self.offsets)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        right = self.margins(vectors) >= 0
        children = np.array(self.children, int).reshape(-1, 2)
        out = np.empty((len(vectors), len(self.roots)), int)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                node[inner] = children[node[inner], right[inner, node[inner]].astype(int)]
            out[:, tree] = -node - 1
        return out

    def visit(self, margins: np.ndarray, visits: int = VISITS) -> list[int]:
        """The leaves that a query reaches first, from the queue shared by all trees."""
        queue = [(-math.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < visits:
            key, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                continue
            margin = float(margins[node])
            left, right = self.children[node]
            heapq.heappush(queue, (max(key, margin), left))
            heapq.heappush(queue, (max(key, -margin), right))
        return found


def usable(vector: Column) -> Column:
    """Vectors that are not null or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_column: str = "vec_id",
                       vector_column: str = "embedding", visits: int = VISITS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors but itself.

    Null, zero and non-finite vectors take no part, nor do rows without an id and vectors of another length than most.
    Repeated rows count once.  An empty table gives an empty result.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == widths["width"])

    in_class = Window.partitionBy("vector").orderBy("id")
    path = scratch_path(spark, "vector-classes")
    rows.withColumn("place", F.dense_rank().over(in_class)).where(F.col("place") <= k + 1) \
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")) \
        .withColumn("node", F.col("ids")[0]).write.parquet(path)
    classes = spark.read.parquet(path)
    path = scratch_path(spark, "vector-queries")
    rows.where("is_query").select("id", "vector").distinct().join(classes.select("vector", "node"), "vector") \
        .select("id", "node").write.parquet(path)
    queries = spark.read.parquet(path)

    size = classes.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    total, longest = size[0], size[1]
    share = min(1.0, SAMPLE_ROWS / total)
    sample = classes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, round(share * 1_000_000)))
    data = np.array([r[0] for r in sample.select("vector").limit(2 * SAMPLE_ROWS).collect()], float).reshape(-1, widths["width"])

    def level(x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, longest - np.einsum("ij,ij->i", x, x)))
        return np.column_stack((x, rest))

    forest = spark.sparkContext.broadcast(Forest(level(data)))
    blocks = math.ceil(total / SAMPLE_ROWS / BLOCK_LEAVES)  # so that a leaf's vectors stay as few per task as in the sample

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            x = np.array(batch.column(1).to_pylist(), float).reshape(len(nodes), -1)
            leaves = forest.value.leaves_of(level(x)) if len(nodes) else np.zeros((0, TREES), int)
            raw = [v.tobytes() for v in x]
            for tree in range(leaves.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves[:, tree]), pa.array(nodes % blocks), pa.array(nodes), pa.array(raw, pa.binary())],
                    ["leaf", "block", "node", "raw"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            x = np.array(batch.column(1).to_pylist(), float).reshape(len(nodes), -1)
            # A query has no extra coordinate: only the direction of its own ones counts.
            scale = math.sqrt(longest) / np.sqrt(np.einsum("ij,ij->i", x, x))
            margins = forest.value.margins(np.column_stack((x * scale[:, None], np.zeros(len(x)))))
            for node, vector, own in zip(nodes, x, margins):
                leaves = forest.value.visit(own, visits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves, pa.int64()), pa.array([node] * len(leaves), pa.int64()),
                     pa.array([vector.tobytes()] * len(leaves), pa.binary())], ["leaf", "query", "raw"])

    filed = classes.select("node", "vector").mapInArrow(file, "leaf long, block long, node long, raw binary")
    asked = classes.join(queries.select("node").distinct(), "node", "left_semi").select("node", "vector") \
        .mapInArrow(ask, "leaf long, query long, raw binary") \
        .withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def rank(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        nodes = candidates["node"].to_numpy()
        x, q = _matrix(candidates["raw"]), _matrix(queries["raw"])
        out = []
        if len(nodes):
            for first in range(0, len(q), 256):
                for query, scores in zip(queries["query"].to_numpy()[first:first + 256], q[first:first + 256] @ x.T):
                    best = _best(scores, nodes, k + 1)
                    out.append((query, nodes[best], scores[best]))
        return pa.table({"query": pa.array([o[0] for o in out], pa.int64()),
                         "nodes": pa.array([o[1] for o in out], pa.list_(pa.int64())),
                         "scores": pa.array([o[2] for o in out], pa.list_(pa.float64()))})

    found = filed.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")) \
        .applyInArrow(rank, "query long, nodes array<long>, scores array<double>")

    # The same vector may come from several trees, its score rounded in different ways.
    pairs = found.select("query", F.explode(F.arrays_zip("nodes", "scores")).alias("hit")) \
        .groupBy("query", F.col("hit.nodes").alias("node")).agg(F.max("hit.scores").alias("score"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    pairs = pairs.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
    ids = pairs.join(classes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    lists = ids.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1) \
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("hits"))
    own = queries.join(lists, queries["node"] == lists["query"])
    others = F.slice(F.filter("hits", lambda hit: hit["id"] != F.col("id")), 1, k)
    return own.select("id", F.posexplode(others).alias("at", "hit")).select(
        F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"),
        F.col("hit.score").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_STEP == 0)
