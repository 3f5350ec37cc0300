"""Nearest neighbours against brute force, and the corpus pipeline from documents to sequences."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from brickyard.llm import vector_forest


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[7]  # one vector held by many rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>") \
        .withColumn("node", F.lit("x")).withColumn("vector", F.lit(1))
    got: dict = {}
    for r in vector_forest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    shared = 0
    for query, hits in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        assert len(hits) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in hits)
        shared += len({i for i, _ in hits} & set(best.tolist()))
    assert shared >= 0.9 * 20 * len(got)
    assert vector_forest.nearest_neighbours(table.where("vec_id >= 9000 and vec_id < 9080"), F.lit(True)).count() == 0


def test_pipeline_stages_keep_the_documents_schema(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    assert corpus_pipeline.run(spark, tables).where("length > 4096 or ids is null").count() == 0
