"""TF-IDF + logistic-regression text classifiers on Spark ML.

Features follow the usual smoothed TF-IDF: terms are lower-cased maximal
runs of two or more word characters, ``idf = ln((1 + n) / (1 + df)) + 1`` and
each document vector is scaled to unit L2 length.  Spark's ``IDF`` leaves out
the ``+ 1``, so the weights are applied with ``ElementwiseProduct``.  The classifier is multinomial (binomial for two
labels) logistic regression with an L2 penalty of ``C = 1`` on the summed
loss, which is ``regParam = 1 / (C * rows)`` on Spark's averaged loss, no
feature standardisation and at most 100 iterations.  Labels are indexed in
alphabetical order.

Vocabularies, document counts and labels of any number of models come from one
pass over the training rows (:func:`count_terms`), so a fit only has to run the regression.

A fitted model is a ``PipelineModel``: it is saved and loaded with Spark ML
persistence, and scoring is a narrow JVM-side transform with no shuffle.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, IndexToString,
                                Normalizer, RegexTokenizer, StringIndexerModel)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_PATTERN = r"(?U)\w\w+"
SHARED_TERMS = "_terms"

TARGETS = ["Category", "Type", "Class"]
SUBSETS = ["Chicago", None]
SUBSET_FIELD = "CM_Juris_Name"
TEXT_FIELD = "DESCRIPTION_processed"


def subset_label(subset: str | None) -> str:
    return "None" if subset is None else subset


def in_subset(target: str, subset: str | None = None, subset_field: str | None = SUBSET_FIELD,
              text: str = TEXT_FIELD) -> Column:
    """Whether a row has a text and a target and is of the city (case-insensitive, null never matches)."""
    known = F.col(text).isNotNull() & F.col(target).isNotNull()
    if subset is None:
        return known
    if not subset_field:
        raise ValueError("a subset needs a subset field")
    return known & F.coalesce(F.lower(F.col(subset_field)) == subset.lower(), F.lit(False))


def training_subset(rows: DataFrame, target: str, subset: str | None = None,
                    subset_field: str | None = SUBSET_FIELD, text: str = TEXT_FIELD) -> DataFrame:
    """Text and target of the rows of one city, or of all rows, without nulls."""
    return rows.where(in_subset(target, subset, subset_field, text)).select(text, target)


def tokenizer(text: str, out: str) -> RegexTokenizer:
    return RegexTokenizer(inputCol=text, outputCol=out, pattern=TERM_PATTERN, gaps=False,
                          toLowercase=True, minTokenLength=1)


@dataclass(frozen=True)
class TermCounts:
    """What the features and labels of one classifier follow from."""

    rows: int
    labels: list[str]
    documents: dict[str, int]  # how many of the rows hold a term, the most frequent terms first

    def idf(self) -> DenseVector:
        return DenseVector([math.log((1 + self.rows) / (1 + n)) + 1 for n in self.documents.values()])


def count_terms(rows: DataFrame, jobs: list[tuple[str, str | None]], text: str = TEXT_FIELD) -> dict[tuple[str, str | None], TermCounts]:
    """The counts of every ``(target, subset)``, whose texts are split and counted once for all of them.

    Vocabularies come to Spark's driver, since the fitted models hold them.
    """
    member = [in_subset(target, subset, text=text) for target, subset in jobs]
    named = [f"_in_{i}" for i in range(len(jobs))]
    labels = [F.sort_array(F.collect_set(F.when(m, F.col(target).cast("string")))) for m, (target, _) in zip(member, jobs)]
    totals = rows.agg(*[F.count_if(m).alias(f"n_{i}") for i, m in enumerate(member)],
                      *[c.alias(f"labels_{i}") for i, c in enumerate(labels)]).first()
    texts = rows.where(F.col(text).isNotNull()).select(text, *[m.alias(n) for m, n in zip(member, named)])
    terms = tokenizer(text, SHARED_TERMS).transform(texts).select(F.explode(F.array_distinct(SHARED_TERMS)).alias("term"), *named)
    counts = terms.groupBy("term").agg(*[F.count_if(n).alias(n) for n in named]).collect()
    found = {}
    for i, job in enumerate(jobs):
        documents = sorted(((r["term"], r[named[i]]) for r in counts if r[named[i]]), key=lambda tn: (-tn[1], tn[0]))
        found[job] = TermCounts(totals[f"n_{i}"], totals[f"labels_{i}"], dict(documents))
    return found


def term_table(docs: DataFrame, text: str = TEXT_FIELD) -> DataFrame:
    """``term, doc_freq, idf`` over non-null texts; repeated rows count as documents.

    Computed with DataFrame aggregation: the term sets of documents are
    exploded and counted, so no vocabulary reaches the driver.
    """
    d = docs.where(F.col(text).isNotNull())
    n = d.count()
    terms = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM_PATTERN), 0))
    df = d.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("doc_freq"))
    return df.select("term", "doc_freq",
                     (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("doc_freq"))) + 1.0).alias("idf"))


def train(rows: DataFrame, target: str, text: str = TEXT_FIELD, tag: str | None = None,
          c: float = 1.0, max_iter: int = 100, counts: TermCounts | None = None) -> PipelineModel:
    """Fit TF-IDF and logistic regression on ``text`` -> ``target`` (string labels).

    ``counts`` are those of ``rows`` if the caller has them; otherwise they are taken here.
    """
    tag = tag or target.lower()
    docs = training_subset(rows, target, text=text)
    counts = counts or count_terms(docs, [(target, None)], text)[target, None]
    if not counts.rows:
        raise ValueError(f"no training rows for {target}")
    features = [
        tokenizer(text, f"{tag}_terms"),
        CountVectorizerModel.from_vocabulary(list(counts.documents), f"{tag}_terms", f"{tag}_tf"),
        ElementwiseProduct(scalingVec=counts.idf(), inputCol=f"{tag}_tf", outputCol=f"{tag}_tfidf"),
        Normalizer(p=2.0, inputCol=f"{tag}_tfidf", outputCol=f"{tag}_features"),
    ]
    indexer = StringIndexerModel.from_labels(counts.labels, target, f"{tag}_label")
    regression = LogisticRegression(featuresCol=f"{tag}_features", labelCol=f"{tag}_label",
                                    predictionCol=f"{tag}_index", probabilityCol=f"{tag}_probability",
                                    rawPredictionCol=f"{tag}_raw", regParam=1.0 / (c * counts.rows), elasticNetParam=0.0,
                                    standardization=False, maxIter=max_iter, family="auto", fitIntercept=True)
    fitted = regression.fit(PipelineModel([*features, indexer]).transform(docs))
    # The label indexer is only needed to fit; the scorer maps indexes back to labels.
    to_label = IndexToString(inputCol=f"{tag}_index", outputCol=f"{tag}_predicted", labels=counts.labels)
    return PipelineModel([*features, fitted, to_label])


def predicted_column(model: PipelineModel) -> str:
    return model.stages[-1].getOutputCol()


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def vocabulary_size(model: PipelineModel) -> int:
    return len(model.stages[1].vocabulary)


def score(models: dict[str, PipelineModel], df: DataFrame, text_col: str) -> DataFrame:
    """Append each model's label for ``text_col`` under the model's name in ``models``.

    The text is split into terms once for all models; intermediate columns are dropped.
    """
    scored = tokenizer(text_col, SHARED_TERMS).transform(df)
    for name, model in models.items():
        vectorizer = model.stages[1]
        shared = vectorizer.copy({vectorizer.inputCol: SHARED_TERMS})
        labelled = PipelineModel([shared, *model.stages[2:]]).transform(scored)
        scored = labelled.select(*[F.col(f"`{c}`") for c in scored.columns], F.col(predicted_column(model)).alias(name))
    return scored.drop(SHARED_TERMS)


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    _LOADED.pop(path, None)
    return path


_LOADED: dict[str, PipelineModel] = {}


def load(path: str) -> PipelineModel:
    """Load a saved model; each path is read once per process."""
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]


def model_path(root: str, target: str, subset: str | None) -> str:
    return os.path.join(root, f"permit_text_{target.lower()}_{subset_label(subset).lower()}")
