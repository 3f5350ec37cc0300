"""Documents that share most of their four-word shingles, joined through trees of count vectors.

A document's shingles are hashed into ``GROUPS`` groups, and the number in each group makes it a point.  Two documents share
at most the sum of the smaller of their counts, group by group.  The same holds for a page of points and the largest
count of each group in it, so a search goes down from pages to points and stops where the bound stays below the overlap that
the similarity asks for.

Points of unrelated texts of one length look alike, so a single tree over all texts would exclude little.  The join grows a
forest instead, whose trees hold only texts that could be similar:

1. One pass counts how often shingles fall into each of ``LOADS`` hash ranges.  The counts put all shingles in one order, the
   rarer ranges first; any order is valid, and this one leaves common passages to the end.
2. Similar documents share one of the first shingles of each.  Documents with equal sets are one node, and the nodes that share such a
   shingle form a tree.  Trees with the same smallest node become one, so that texts with many common shingles meet in few trees.
3. First each point is compared with one page of its tree and proposes its best partner there, so that a large group of
   copies comes together with one pair per member.
4. Then pages are compared with each other, but for points already in one component, and every pair within the bound is proposed.

Proposed pairs are verified on the full sets.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.near_duplicates import connected_components
from brickyard.llm.words import HASH_BASE, Words, mix, slices
from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

SHINGLE_WORDS = 4
PERCENT = 85
GROUPS = 128
LOADS = 1 << 16
PAGE = 256
PAIRS_AT_ONCE = 1 << 16

POINT = "struct<node:long,component:long,size:long,counts:binary>"


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the ascending distinct hashes of its shingles; all its words are one if it has fewer than four."""
    words = Words(texts)
    hashes = words.hashes(words.lowered())
    for begin, end in zip(words.first[:-1], words.first[1:]):
        width = min(SHINGLE_WORDS, end - begin)
        total = np.full(max(0, end - begin - width + 1) if width else 0, width, np.uint64)
        for i in range(width):
            total = (total + hashes[begin + i:begin + i + len(total)]) * np.uint64(HASH_BASE)
        yield np.unique(mix(total))


def needed_overlap(sizes: np.ndarray) -> np.ndarray:
    """The least number of shared shingles of two similar sets, given the sum of their sizes."""
    return -(-PERCENT * sizes // (100 + PERCENT))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for first, texts in slices(x.as_py() for x in batch.column(1)):
        yield from enumerate(shingle_sets(texts), first)


def _loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LOADS, np.int64)
    for batch in batches:
        for _, shingles in _texts(batch):
            total += np.bincount((shingles >> np.uint64(48)).astype(np.int64), minlength=LOADS)
    ranges = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), pa.array(total[ranges])], ["part", "load"])


def fingerprint(shingles: np.ndarray) -> list[int]:
    """128 bits that tell sets apart."""
    return [int(mix(shingles + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (0x51ED27, 0xC0FFEE1)]


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(shingles), *fingerprint(shingles)) for _, shingles in _texts(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]], ["doc_id", "n_shingles", "print_a", "print_b"])


def _points(loads: np.ndarray):
    """Per text its set's size and fingerprint, its counts by group, and the shingles whose trees it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, counts, places = [], [], [], []
            for _, shingles in _texts(batch):
                n = len(shingles)
                order = np.argsort(loads[(shingles >> np.uint64(48)).astype(np.int64)], kind="stable")
                sizes.append(n)
                prints.append(fingerprint(shingles))
                groups = np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                counts.append(np.minimum(groups, 255).astype(np.uint8).tobytes())
                places.append(shingles[order[:n - -(-PERCENT * n // 100) + 1]].view(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([a for a, _ in prints], pa.int64()),
                 pa.array([b for _, b in prints], pa.int64()), pa.array(counts, pa.binary()), pa.array(places, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "counts", "places"])
    return run


def _similar_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of ``a, b`` whose texts have similar sets; the texts are the third and fourth column."""
    for batch in batches:
        kept = []
        for i in range(batch.num_rows):
            one, other = shingle_sets([batch.column(2)[i].as_py(), batch.column(3)[i].as_py()])
            shared = len(np.intersect1d(one, other, assume_unique=True))
            kept.append(shared >= needed_overlap(len(one) + len(other)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


class _Pages:
    """A column of pages as arrays: the points of page ``i`` are those from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, column: pa.Array):
        points = column.flatten()
        self.first = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.node, self.component, self.size = (points.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        self.counts = np.frombuffer(b"".join(points.field(3).to_pylist()), np.uint8).reshape(-1, GROUPS)
        self.excess = self.size - self.counts.sum(axis=1, dtype=np.int64)  # beyond the largest count that is kept


def _overlap_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum(a, b).sum(axis=1, dtype=np.int64)


def _descend(left: _Pages, right: _Pages, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of points of two pages that may be similar, and how far their bound exceeds the overlap they need."""
    a, b = (np.arange(pages.first[i], pages.first[i + 1]) for pages in (left, right))
    if len(b) > 8:  # points that the other page's largest counts exclude
        top, least = right.counts[b].max(axis=0), right.size[b].min()
        bound = _overlap_bound(left.counts[a], top) + np.minimum(left.excess[a], right.excess[b].max())
        a = a[bound >= needed_overlap(left.size[a] + least)]
    found = []
    step = max(1, PAIRS_AT_ONCE // max(len(b), 1))
    for begin in range(0, len(a), step):
        x, y = np.repeat(a[begin:begin + step], len(b)), np.tile(b, len(a[begin:begin + step]))
        open_pairs = left.component[x] != right.component[y]
        x, y = x[open_pairs], y[open_pairs]
        bound = _overlap_bound(left.counts[x], right.counts[y]) + np.minimum(left.excess[x], right.excess[y])
        bound = np.minimum(bound, np.minimum(left.size[x], right.size[y]))
        spare = bound - needed_overlap(left.size[x] + right.size[y])
        found.append((x[spare >= 0], y[spare >= 0], spare[spare >= 0]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _search(only_best: bool):
    """Pairs of nodes from pairs of pages; a null second page stands for the first one itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _Pages(batch.column(0)), _Pages(batch.column(1))
            alone = np.diff(right.first) == 0
            a, b = [], []
            for i in range(batch.num_rows):
                other = left if alone[i] else right
                x, y, spare = _descend(left, other, i)
                if only_best and len(x):
                    order = np.lexsort((-spare, x))
                    best = order[np.unique(x[order], return_index=True)[1]]
                    x, y = x[best], y[best]
                a.append(left.node[x])
                b.append(other.node[y])
            a, b = np.concatenate(a or [np.zeros(0, np.int64)]), np.concatenate(b or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _forest(nodes: DataFrame) -> DataFrame:
    """``tree`` and ``node`` of every tree with several nodes.

    Of two similar sets the smaller one has a common shingle among its first few already (``early``), as it must share more of its
    shingles.  A node stays with a shingle only if it finds a partner there by that rule and by size.
    """
    places = nodes.select("node", F.col("n_shingles").alias("size"), F.posexplode("places").alias("place", "shingle"))
    early = F.col("place") <= F.col("size") - F.ceil(2 * PERCENT * F.col("size") / (100 + PERCENT))
    by_size = Window.partitionBy("shingle").orderBy("size", "node")
    larger, smaller = F.lead("size").over(by_size), F.max(F.when(F.col("early"), F.col("size"))).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    partner = (F.col("early") & (PERCENT * larger <= 100 * F.col("size"))) | (100 * smaller >= PERCENT * F.col("size"))
    shared = places.select("node", "size", "shingle", early.alias("early")).withColumn("partner", partner).where("partner")
    return shared.select(F.min("node").over(Window.partitionBy("shingle")).alias("tree"), "node").distinct()


def _pages(forest: DataFrame, nodes: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The points of each tree in pages of about ``PAGE``, of trees that still hold several components.

    Components that fill a page have pages of their own, named by ``home``.  A page is ``alone`` if it holds its whole tree.
    """
    component = F.col("node")
    if labels is not None:
        forest = forest.join(labels, "node", "left")
        component = F.coalesce("component", "node")
    forest = forest.withColumn("component", component)
    counts = forest.groupBy("tree", "component").agg(F.count("*").alias("n"))
    home = F.when(F.col("n") >= PAGE, F.col("component"))
    sizes = counts.groupBy("tree").agg(F.sum(F.when(F.col("n") < PAGE, F.col("n"))).alias("pooled"), F.count("*").alias("components"),
                                       ((F.max("n") < PAGE) & (F.sum("n") <= PAGE)).alias("alone")) \
        .where("components > 1").select("tree", "pooled", "alone")
    homes = counts.where(home.isNotNull()).select("tree", "component", F.col("n").alias("own"))
    points = forest.join(sizes, "tree").join(homes, ["tree", "component"], "left").join(nodes.select("node", "n_shingles", "counts"), "node")
    parts = F.ceil(F.coalesce("own", "pooled") / PAGE)
    point = F.struct("node", "component", F.col("n_shingles").alias("size"), "counts")
    return points.groupBy("tree", "alone", F.when(F.col("own").isNotNull(), F.col("component")).alias("home"),
                          F.pmod(F.xxhash64("node"), parts).alias("part")).agg(F.collect_list(point).alias("points"))


def _proposed(pages: DataFrame, only_best: bool) -> DataFrame:
    """Pairs of nodes that the trees allow: with one page of each tree and only the best, or with all pages and all."""
    nothing = F.array().cast(f"array<{POINT}>")
    within = pages.where("home is null").select("points", nothing.alias("others"))
    key = F.struct(F.coalesce("home", F.lit(-1)).alias("h"), F.col("home").isNull().alias("p"), F.col("part").alias("n"))
    keyed = pages.where("not alone").withColumn("key", key)
    left, right = keyed.alias("l"), keyed.alias("r")
    if only_best:
        right = keyed.where("home is null and part = 0").alias("r")
        order = F.col("l.key") != F.col("r.key")
    else:
        order = (F.col("l.key") < F.col("r.key")) & (F.col("l.home").isNull() | F.col("r.home").isNull() | (F.col("l.home") != F.col("r.home")))
    across = left.join(right, (F.col("l.tree") == F.col("r.tree")) & order).select("l.points", F.col("r.points").alias("others"))
    return within.union(across).mapInArrow(_search(only_best), "a long, b long").distinct()


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored pairs whose full sets are similar enough.

    The texts are brought together and not their sets, which take several times the room once compressed.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _stored(docs.where("text is not null").join(wanted, "doc_id", "left_semi"), "candidate-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b").select("a", "b", "one", "other")
    return _stored(both.mapInArrow(_similar_texts, "a long, b long"), "links")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) per row.

    Null, empty and blank texts have no shingles and stay alone.  Repeated rows share a component.  Rows that share an id
    are versions of one document: what one of them links with, all do.  Rows without an id belong to the component of a document with
    the same set, or to none.  Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    loads = np.zeros(LOADS, np.int64)
    for part, load in docs.mapInArrow(_loads, "part int, load long").groupBy("part").agg(F.sum("load")).collect():
        loads[part] = load
    prints = _stored(docs.mapInArrow(_prints, "doc_id long, n_shingles long, print_a long, print_b long"), "prints")

    # Texts are hashed anew for the points: stored for every copy, they would take more room than the work is worth.
    same_set = ["n_shingles", "print_a", "print_b"]
    points = docs.where("doc_id is not null").mapInArrow(
        _points(loads), "doc_id long, n_shingles long, print_a long, print_b long, counts binary, places array<long>")
    nodes = _stored(points.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.first("counts").alias("counts"), F.first("places").alias("places")), "nodes")
    forest = _stored(_forest(nodes), "forest")

    pairs = _stored(_proposed(_pages(forest, nodes, None), True), "best-pairs")
    links = _links(pairs, docs)
    labels = _stored(connected_components(links), "components")
    others = _stored(_proposed(_pages(forest, nodes, labels), False).join(pairs, ["a", "b"], "left_anti"), "other-pairs")
    more = _links(others, docs)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    # Nodes are named by their smallest id, so the smallest node of a component is its smallest id.
    named = nodes.select(*same_set, "node").join(labels, "node", "left").select(*same_set, F.coalesce("component", "node").alias("c"))
    return prints.join(named, same_set, "left") \
        .select("doc_id", "n_shingles", F.coalesce("c", "doc_id").alias("component_id"))


def documents_with_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under links of similar shingle sets."""
    return similar_documents(load_table(spark, tables_dir, "documents"))
