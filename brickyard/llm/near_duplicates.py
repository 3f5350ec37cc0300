"""Near-duplicate documents from bottom-k sketches of one hash function.

A document's set holds its distinct five-word shingles.  Documents link when the
Jaccard similarity of their sets reaches a threshold, and linked documents form
components.  The steps:

1. One pass hashes every shingle and keeps per document the ``SKETCH_SIZE`` smallest
   hashes and a fingerprint of the whole set.  Equal sets become one class.
2. Inverted lists count in how many classes each retained value occurs.  A class whose
   sketch shares too few values with any other has no partner; the others are candidates.
3. For candidates the full sets are inverted as well, rarest shingles first.  Two similar
   sets share one of their rarest shingles, and its places bound their overlap.
4. Each list proposes its most typical class as a hub, so a large group of copies needs one
   pair per member.  Afterwards only pairs between different components are proposed.
5. Every proposed pair is filtered by the estimate from its union sketch and then verified
   on the full sets.

No pair above the threshold is missed in steps 3 to 5.  Step 2 misses one at exactly the threshold
with a probability below ``MISS_CHANCE``, as the sketch is a random sample of the union.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickyard.llm.words import Words, mix, slices
from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
SKETCH_SIZE = 64
MISS_CHANCE = 1e-6
BROADCAST_ROWS = 2_000_000  # of one long each: at most about 50 MB as a hash table


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text the ascending distinct hashes of its shingles."""
    words = Words(texts)
    hashes = words.hashes(words.lowered())
    factors = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 2**64) | 1) for i in range(SHINGLE_WORDS)]
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        rolled += hashes[i:i + n] * factor
    rolled = mix(rolled).view(np.int64)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[begin:end - SHINGLE_WORDS + 1]))
        elif end > begin:
            few = hashes[begin:end] * np.array(factors[:end - begin], np.uint64)
            total = few.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - begin)
            sets.append(mix(total).view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    values = shingles.view(np.uint64)
    sums = [mix(values + np.uint64(salt)).sum(dtype=np.uint64) for salt in (0x51ED27, 0xC0FFEE1)]
    return int(sums[0].view(np.int64)), int(sums[1].view(np.int64))


def _longs(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists) if lists else [], pa.int64()))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(x.as_py() for x in batch.column(1)):
            sets = shingle_sets(texts)
            prints = [fingerprint(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([p[0] for p in prints], pa.int64()), pa.array([p[1] for p in prints], pa.int64()),
                 _longs([s[:SKETCH_SIZE] for s in sets])], ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of the rows that still are the class they were joined to; an id may stand on several texts."""
    for batch in batches:
        wanted = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
        for first, texts in slices(x.as_py() for x in batch.column(3)):
            sets = shingle_sets(texts)
            keep = [i for i, s in enumerate(sets) if fingerprint(s) == wanted[first + i]]
            nodes = batch.column(0).slice(first, len(texts)).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([nodes, _longs([sets[i] for i in keep])], ["node", "shingles"])


def least_shared(size: int = SKETCH_SIZE, similarity: float = SIMILARITY, chance: float = MISS_CHANCE) -> int:
    """How many sketch values a pair at the threshold shares, but for the given chance (binomial tail)."""
    tail = 0.0
    for shared in range(size + 1):
        tail += math.comb(size, shared) * similarity**shared * (1 - similarity)**(size - shared)
        if tail > chance:
            return shared
    return size


def _at_least(n: Column, share: float) -> Column:
    """The smallest whole number that is at least ``share`` of ``n``."""
    return F.ceil(n * F.lit(share) - F.lit(1e-9))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _small_or_shuffled(df: DataFrame) -> DataFrame:
    """Broadcast a stored table of one or a few longs per row while it is small; else it is shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``).

    Alternating star contraction: neighbours of a node move to its smallest neighbour, first the larger ones,
    then the smaller ones, until every component is a star.  It takes about log(nodes) steps.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node without larger neighbours keeps its link to the smallest one.
        large = large.union(low.where("low < a")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _stored(small.union(low).where("a <> b").distinct(), "links")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that the union sketch lets pass and the full sets confirm."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(left, "a").join(right, "b")
    sketch_a, sketch_b = (F.slice(c, 1, SKETCH_SIZE) for c in ("sa", "sb"))
    union = F.slice(F.sort_array(F.array_union(sketch_a, sketch_b)), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(F.array_intersect(sketch_a, sketch_b), union))
    may = (F.size(union) < SKETCH_SIZE) | (shared >= least_shared(similarity=similarity))
    common = F.size(F.array_intersect("sa", "sb"))
    percent = F.lit(round(100 * similarity))
    is_link = 100 * common >= percent * (F.size("sa") + F.size("sb") - common)
    return both.where(F.when(may, is_link).otherwise(False)).select("a", "b")


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` per row.

    Null, empty and blank texts have no shingles and stay alone.  Texts of fewer than five words are one
    shingle.  Repeated rows share a component; rows that share an id but not a text are separate
    documents.  Rows need a non-null id.  Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = docs.mapInArrow(_sketches, "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>")
    rows = _stored(rows.withColumn("row", F.monotonically_increasing_id()), "sketches")

    same_set = ["n_shingles", "print_a", "print_b"]
    classes = _stored(rows.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "classes")

    values = classes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    repeated = _stored(values.groupBy("value").count().where("count > 1").select("value"), "repeated-values")
    enough = F.when(F.col("n_shingles") <= math.floor(SKETCH_SIZE * similarity), _at_least(F.col("n_shingles"), similarity)) \
        .otherwise(least_shared(similarity=similarity))
    candidates = values.join(_small_or_shuffled(repeated), "value", "left_semi") \
        .groupBy("node", "n_shingles").count().where(F.col("count") >= enough).select("node")
    candidates = _stored(classes.drop("sketch").join(candidates, "node", "left_semi")
                         .select("node", "doc_id", "print_a", "print_b"), "candidates")

    texts = docs.join(_small_or_shuffled(candidates), "doc_id").select("node", "print_a", "print_b", "text")
    sets = _stored(texts.mapInArrow(_full_sets, "node long, shingles array<long>")
                   .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    postings = _stored(_rare_postings(sets, similarity), "postings")

    hubs = postings.groupBy("value").agg(F.max(F.struct("typical", -F.col("node"))).alias("hub")) \
        .select("value", (-F.col("hub.col2")).alias("hub"))
    pairs = postings.join(hubs, "value").where("node <> hub").select(
        F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    links = _stored(_verified(pairs, sets, similarity), "hub-links")
    joined = connected_components(links)

    place = postings.join(joined, "node", "left").select(
        "value", "node", "place", "size", "indexed", F.coalesce("component", "node").alias("component"))
    pairs = _cross_pairs(place, similarity)
    more = _stored(_verified(pairs, sets, similarity), "cross-links")
    if not more.isEmpty():
        joined = connected_components(links.union(more))

    # The smallest id of a component, brought back to its classes and their rows.
    named = classes.select("node", *same_set, "doc_id").join(joined, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select(*same_set, "component_id")
    return rows.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _rare_postings(sets: DataFrame, similarity: float) -> DataFrame:
    """Places of the rarest shingles of each set that occur in other sets too.

    A set of ``n`` shingles shares at least ``similarity * n`` with any partner, so one of its first
    ``n - similarity * n + 1`` in any common order.  Against a partner that is no smaller, the bound is
    tighter (``indexed``).  ``typical`` says how common the set's shingles are on average.
    """
    values = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("value"))
    counts = values.groupBy("value").count().where("count > 1")
    shared = values.join(counts, "value")
    of_set = Window.partitionBy("node")
    n = F.col("size")
    place = n - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("count", "value")) - 1
    shared = shared.withColumn("place", place).withColumn("typical", F.sum("count").over(of_set) / n)
    tight = 2 * similarity / (1 + similarity)
    return shared.where(F.col("place") <= n - _at_least(n, similarity)).select(
        "value", "node", "size", "place", "typical", (F.col("place") <= n - _at_least(n, tight)).alias("indexed"))


def _cross_pairs(place: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different components whose places in a common list allow the threshold."""
    mixed = place.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("value")
    place = place.join(mixed, "value", "left_semi")
    small, large = place.where("indexed").alias("s"), place.alias("l")
    bound = F.least(F.col("s.size") - F.col("s.place"), F.col("l.size") - F.col("l.place"))
    needed = _at_least(F.col("s.size") + F.col("l.size"), similarity / (1 + similarity))
    return small.join(large, (F.col("s.value") == F.col("l.value")) & (F.col("s.component") != F.col("l.component"))
                      & (F.struct("s.size", "s.node") < F.struct("l.size", "l.node"))
                      & (F.col("s.size") >= _at_least(F.col("l.size"), similarity)) & (bound >= needed)) \
        .select(F.greatest("s.node", "l.node").alias("a"), F.least("s.node", "l.node").alias("b")).distinct()


def without_near_duplicates(docs: DataFrame, **columns) -> DataFrame:
    """``docs`` with one document of each component left: the one with the smallest id.

    Rows that share an id are one document and stay or go together; rows without an id go.
    """
    result = near_duplicate_components(docs, **columns)
    id_column = columns.get("id_column", "doc_id")
    kept = result.where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col(id_column) == F.col("_kept_id"), "left_semi")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(load_table(spark, tables_dir, "documents"))
