"""Text quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader.

A text becomes a sparse vector: its tokens (runs of letters and digits, and runs of other
signs) and its pairs of neighbouring tokens are hashed into ``2**BITS`` places and counted, damped
by a logarithm and scaled to length one.  A score is the logistic function of the sparse dot product
with the weights.

Training reads a bounded sample of labelled texts (``MAX_TRAINING_ROWS``, by hashes of their ids).
Each of ``SHARDS`` tasks passes ``EPOCHS`` times over its share with follow-the-regularised-leader updates,
starting from the mean weights of the round before.  Only weight vectors reach the driver: their number and size
do not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.words import mix, slices, span_hashes
from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

BITS = 18
MAX_TRAINING_ROWS = 16_000
SHARDS = 8
ROUNDS = 3
EPOCHS = 4
ALPHA, BETA, L1, L2 = 5.0, 1.0, 0.002, 0.01
BIAS_VALUE = 0.5
AGAIN = 0x5EED5EED5EED5EED
ACCEPT = 0.7


def sparse_vectors(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature places and values of each text; both are empty for a text without tokens."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    upper = (codes - np.uint32(65)) < 26
    digit = (codes - np.uint32(48)) < 10
    codes = np.where(digit, np.uint32(48), codes + (upper.astype(np.uint32) << np.uint32(5)))
    letter = digit | ((codes - np.uint32(97)) < 26) | (codes >= 0xC0)
    space = (codes == 32) | ((codes - np.uint32(9)) < 5)
    kind = np.where(space, 0, np.where(letter, 1, 2)).astype(np.int8)
    edges = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    starts, ends = edges[:-1], edges[1:]
    token = kind[starts] > 0
    starts, ends = starts[token], ends[token]
    hashes = span_hashes(codes, starts, ends)
    # A token that comes again at once, or after one other, is the same feature whatever the token is.
    pairs = np.where(hashes[:-1] == hashes[1:], np.uint64(AGAIN), mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
    again = hashes[:-2] == hashes[2:]
    shift = np.uint64(64 - BITS)
    singles, pairs = (hashes >> shift).astype(np.int32), (pairs >> shift).astype(np.int32)
    first = np.searchsorted(starts, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))))
    for a, b in zip(first[:-1], first[1:]):
        repeats = np.full(np.count_nonzero(again[a:max(a, b - 2)]), AGAIN >> (64 - BITS), np.int32)
        places, counts = np.unique(np.concatenate((singles[a:b], pairs[a:max(a, b - 1)], repeats)), return_counts=True)
        values = np.log1p(counts)
        yield places, values / max(np.sqrt(values @ values), 1e-12)


class Leader:
    """Weights of a logistic regression under follow-the-regularised-leader updates."""

    def __init__(self, weights: np.ndarray):
        # The state whose solution is the given weights, with no gradient seen yet.
        self.n = np.zeros(len(weights))
        self.z = -weights * (BETA / ALPHA + L2) - np.sign(weights) * L1

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, places: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(places)
        g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        n = self.n[places]
        grown = n + g * g
        self.z[places] += g - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * w
        self.n[places] = grown


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most about ``max_rows`` labelled documents, picked by hash of their ids."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = known.withColumn("pick", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)))
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.col("pick") < round(share * 1_000_000)).drop("pick")
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")


def train(sample: DataFrame) -> np.ndarray:
    """Weights and, last, the bias.  With one label only, every text gets it; without any, 0.5."""
    path = scratch_path(sample.sparkSession, "quality-training")
    # Shuffled by hash into a fixed number of shards, each in an order that does not depend on the source files.
    shard = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(SHARDS))
    sample.withColumn("shard", shard).repartition(SHARDS, "shard") \
        .sortWithinPartitions(F.xxhash64("doc_id", F.lit(11)), "text", "label").write.parquet(path)
    rows = sample.sparkSession.read.parquet(path)
    weights = np.zeros((1 << BITS) + 1)
    seen = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        weights[-1] = 0.0 if not seen else 30 / BIAS_VALUE * (2 * seen.pop() - 1)
        return weights

    for _ in range(ROUNDS):
        start = sample.sparkSession.sparkContext.broadcast(weights)

        def learn(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leader, known = Leader(start.value), []
            for batch in batches:
                labels = batch.column("label").to_pylist()
                for first, texts in slices(x.as_py() for x in batch.column("text")):
                    for i, (places, values) in enumerate(sparse_vectors(texts), first):
                        known.append((np.append(places, 1 << BITS), np.append(values, BIAS_VALUE), labels[i]))
            for _ in range(EPOCHS):
                for places, values, label in known:
                    leader.learn(places, values, label)
            yield pa.RecordBatch.from_arrays([pa.array([leader.weights().tobytes()])], ["weights"])

        learned = rows.groupBy("shard").applyInArrow(learn, "weights binary").collect()
        weights = np.mean([np.frombuffer(r["weights"]) for r in learned], axis=0)
        start.unpersist()
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null or empty text scores by the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for batch in batches:
            for first, texts in slices(x.as_py() for x in batch.column(1)):
                sums = np.array([w[places] @ values for places, values in sparse_vectors(texts)]) + BIAS_VALUE * w[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))],
                    ["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")) \
        .mapInArrow(score, "doc_id long, score double")


def is_held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: a quarter, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fitted_weights(spark: SparkSession, tables_dir: str) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(~is_held_out())
    return train(training_sample(docs, labels))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    docs = load_table(spark, tables_dir, "documents")
    scores = score_texts(docs, fitted_weights(spark, tables_dir))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def accepted_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``ACCEPT``, columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        w, out = model.value, []
        for _, run in slices(texts):
            out += [w[places] @ values + BIAS_VALUE * w[-1] for places, values in sparse_vectors(run)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    return docs.where(score(F.col("text")) >= ACCEPT)
