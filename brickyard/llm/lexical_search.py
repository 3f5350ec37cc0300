"""Ranked lexical search over whole texts with integer scores.

A text's score for an item sums, over the item's terms, the term's weight times a saturating share of its occurrences
in the text, so rare terms and short texts count more.  All arithmetic is on whole numbers, so that ranks never depend on rounding.

1. One pass over the texts keeps the occurrences of the items' terms, each text's length, and the statistics of the whole table.
2. Each task turns its texts, some thousands at a time, into posting lists and searches them for every item.  Postings of short
   lists are summed into accumulators first, term at a time.  The accumulators then act as one more list with a known highest score
   beside the long lists, and texts are scored document at a time: lists whose highest scores together stay below the item's
   best results so far propose no text and are only looked up.
3. Each task returns its best texts per item, and the best of these are the result.

The items are taken in blocks, so that only a bounded number of terms is sent to the tasks, and of texts nothing but the results
leaves them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from brickyard.llm.words import Words, slices
from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

BEST = 20
BLOCK_ITEMS = 10_000
BLOCK_CHARS = 10_000_000
LONG_SHARE = 16  # a list is long if it holds more than one in so many texts
STRETCH = 2048  # texts that are scored at once


class Terms(Words):
    """The terms of some texts: runs of ASCII letters and digits and of all characters beyond ASCII."""

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        self.offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.offsets[1:])
        lower = self.codes | np.uint32(32)
        inside = (self.codes >= 128) | ((self.codes - np.uint32(48)) < 10) | ((lower - np.uint32(97)) < 26)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)


def _postings(vocabulary: np.ndarray):
    """Per text its number of terms, and which terms of the vocabulary it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(x.as_py() for x in batch.column(1)):
                terms = Terms(texts)
                hashes = terms.hashes(terms.lowered())
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                lengths = np.diff(terms.first)
                text = np.repeat(np.arange(len(texts)), lengths)[known]
                cells, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(cells % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])
    return run


class _Best:
    """The best texts of one item so far, best first."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A text below this score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Posting lists summed into one: ascending places and their total scores."""
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, index = np.unique(np.concatenate([p for p, _ in lists]), return_inverse=True)
    totals = np.zeros(len(places), np.int64)
    np.add.at(totals, index, np.concatenate([s for _, s in lists]))
    return places, totals


def search(lists: list[tuple[np.ndarray, np.ndarray]], n_texts: int, ids: np.ndarray, best: _Best) -> None:
    """Score the texts stretch by stretch, given lists of ascending places and their scores."""
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: int(x[1].max()))
    below = np.cumsum([0] + [int(scores.max()) for _, scores in lists])
    for begin in range(0, n_texts, STRETCH):
        # Texts that stand only in the first lists, whose highest scores sum to less than the least needed, are skipped.
        looked_up = int(np.searchsorted(below, best.least, "left")) - 1
        if looked_up >= len(lists):
            return
        stretch = []
        for places, scores in lists[looked_up:]:
            a, b = np.searchsorted(places, (begin, begin + STRETCH))
            stretch.append((places[a:b], scores[a:b]))
        places, totals = accumulate(stretch)
        for k in range(looked_up - 1, -1, -1):
            may = totals + below[k + 1] >= best.least
            places, totals = places[may], totals[may]
            if not len(places):
                break
            others, scores = lists[k]
            at = np.minimum(np.searchsorted(others, places), len(others) - 1)
            totals = totals + np.where(others[at] == places, scores[at], 0)
        good = totals >= best.least
        if good.any():
            best.add(ids[places[good]], totals[good])


def _rank(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, long: np.ndarray, n_texts: int, all_terms: int, k: int):
    """The best texts of a task for each item, given as its terms and their repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items]
        for batch in batches:
            ids, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            terms, counts = (batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
            places = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            length = 75 + 25 * lengths * n_texts // max(all_terms, 1)
            scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[places]))
            order = np.argsort(terms, kind="stable")
            terms, places, scores = terms[order], places[order], scores[order]
            bounds = np.searchsorted(terms, np.arange(len(weights) + 1))
            for item, (wanted, repeats) in enumerate(items):
                lists = [(places[bounds[t]:bounds[t + 1]], r * scores[bounds[t]:bounds[t + 1]]) for t, r in zip(wanted, repeats)]
                short = accumulate([x for x, t in zip(lists, wanted) if not long[t]])
                search([short, *[x for x, t in zip(lists, wanted) if long[t]]], len(ids), ids, best[item])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), [len(b.ids) for b in best]), pa.int32()),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["item", "doc_id", "score"])
    return run


def _blocks(items: DataFrame) -> Iterator[list]:
    """Rows of items in runs of bounded size; a single longer item is a run of its own."""
    block, chars = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or chars + len(row.text or "") > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(row)
        chars += len(row.text or "")
    if block:
        yield block


def _no_results(spark: SparkSession, item_type: DataType) -> DataFrame:
    return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")


def _term_weight(n_texts: int, held: Column) -> Column:
    return F.floor(1000 * F.log(F.lit(2.0 * n_texts + 2) / (2 * held + 1))).cast("long")


def _search_block(docs: DataFrame, block: list, item_type: DataType, k: int) -> DataFrame:
    spark = docs.sparkSession
    terms = Terms([row.text or "" for row in block])
    hashes = terms.hashes(terms.lowered())
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return _no_results(spark, item_type)
    items = [np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True) for a, b in zip(terms.first[:-1], terms.first[1:])]

    path = scratch_path(spark, "postings")
    docs.mapInArrow(_postings(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<long>").write.parquet(path)
    postings = spark.read.parquet(path)
    n_texts, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    weights, long = np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), bool)
    for term, count, weight in held.select("term", "held", _term_weight(n_texts, F.col("held"))).collect():
        weights[term], long[term] = weight, count * LONG_SHARE > n_texts

    found = postings.where("doc_id is not null and size(terms) > 0") \
        .mapInArrow(_rank(items, weights, long, n_texts, all_terms, k), "item int, doc_id long, score long")
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"place int, item_id {item_type.simpleString()}")
    top = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k) \
        .join(F.broadcast(names), F.col("item") == F.col("place")).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", k: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best texts with a score above 0 for every item.

    Equal scores rank by ``doc_id``.  Null and empty texts hold no term and are never found; items without a term find
    nothing.  Repeated rows of either table count each on its own.  Documents without an id count in the statistics
    but are not ranked.  Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    item_type = items.schema["item_id"].dataType
    results = [_search_block(docs, block, item_type, k) for block in _blocks(items)]
    return reduce(DataFrame.unionByName, results) if results else _no_results(docs.sparkSession, item_type)


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item by their terms."""
    return best_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
