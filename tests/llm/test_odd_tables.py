"""Every operator and pipeline stage on empty tables, nulls in any column, repeated rows and clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brickyard.llm import (
    jaccard_join,
    language_spans,
    lexical_search,
    license_windows,
    line_rules,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    secrets,
    vector_forest,
)

# Names that operators use for columns of their own.
CLASHING = ["node", "size", "value", "rank", "target", "score", "words", "lines", "s", "source_size", "mix_key", "Kept"]


@pytest.fixture(scope="module")
def potentials(spark):
    return personal_data.learn_potentials(spark.createDataFrame([("call +1 974 555 3436",), (None,)], "text string"))


@pytest.fixture(scope="module")
def operators(spark, potentials):
    """Each operator on documents, as a function of the documents alone."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    return {
        "quality": lambda d: quality_model.score_texts(d, quality_model.train(quality_model.training_sample(d, no_labels))),
        "line rules": line_rules.judge_documents,
        "languages": lambda d: language_spans.label_languages(d, language_spans.train(d)),
        "personal data": lambda d: personal_data.personal_spans(d, potentials),
        "packing": lambda d: packing.pack_documents(d, tokenizer),
        "mixing": mixing.mix_sources,
        "secrets": secrets.secret_spans,
        "near duplicates": near_duplicates.near_duplicate_components,
        "similar documents": jaccard_join.similar_documents,
    }


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.lit("x").alias(name) for name in CLASHING])


def test_empty_tables_give_empty_results(spark, operators):
    docs = documents(spark, [])
    for name, operator in operators.items():
        assert operator(docs).count() == 0, name
    assert license_windows.license_notices(docs).count() == 0
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items).count() == 0 == lexical_search.best_documents(docs, items.limit(0)).count()
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_forest.nearest_neighbours(none, F.lit(True)).count() == 0


def test_null_and_repeated_rows_are_each_answered(spark, operators):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, None, None, None), (2, "", None, "a", 0), (3, text, None, None, None), (3, text, None, None, None),
            (None, text, "no", "a", 1), (None, None, None, None, None), (4, "z" * 300_000, "no", "a", 1), (5, text, "no", "b", 1)]
    docs = documents(spark, rows)
    for name, operator in operators.items():
        got = sorted((r[0] for r in operator(docs).select("doc_id").collect()), key=str)
        if name == "packing":  # one row per piece
            assert set(got) == {None, 1, 2, 3, 4, 5}
        else:
            assert got == [1, 2, 3, 3, 4, 5, None, None], name


def test_vectors_that_tie_are_ranked_by_id(spark):
    rows = [(i, [1.0, 0.0]) for i in (5, 3, 9, 7, 3)] + [(None, [1.0, 0.0]), (11, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got = vector_forest.nearest_neighbours(table, F.col("vec_id") == 5, k=2).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(5, 1, 3, 1.0), (5, 2, 7, 1.0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "", None, "a", 0), (2, "", None, "a", 0)]])
def test_pipeline_stages_take_odd_tables(spark, tables, rows):
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() <= 2 * len(rows), name
