"""Held-out quality of the permit text classifiers, label by label."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import scratch_path
from brickyard.sources.tables import load_table
from brickyard.textmodels import classifier as M

PARTS = 5
FITS_AT_ONCE = 8


def label_quality(pairs: DataFrame) -> DataFrame:
    """Precision and recall of each label from ``target, subset, truth, predicted, n`` counts."""
    right = F.when(F.col("truth") == F.col("predicted"), F.col("n")).otherwise(0)
    sides = F.inline(F.array(
        F.struct(F.col("truth").alias("label"), F.col("n").alias("actual"), F.lit(0).cast("long").alias("guessed"), right.alias("hit")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("actual"), F.col("n").alias("guessed"),
                 F.lit(0).cast("long").alias("hit"))))
    counts = (pairs.select("target", "subset", sides).where("label is not null").groupBy("target", "subset", "label")
              .agg(F.sum("actual").alias("actual"), F.sum("guessed").alias("predicted"), F.sum("hit").alias("correct")))
    return (counts.withColumn("precision", F.try_divide("correct", "predicted"))
            .withColumn("recall", F.try_divide("correct", "actual")))


def text_model_evaluation(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Cross-validated precision and recall of the six classifiers.

    Rows are dealt to parts by a hash of their text, so equal texts share a part.  Each part is scored by
    a model fitted on the others; these models are not saved.  Where the other parts are empty, the
    part's rows count as not predicted.  Each fit stores only its counts by pair of labels.
    """
    rows = load_table(spark, tables_dir, "training_rows").cache()
    root = scratch_path(spark, "evaluation")

    def evaluate(job: tuple[str, str | None, int]) -> None:
        target, subset, part = job
        labelled = M.training_subset(rows, target, subset)
        own = F.pmod(F.xxhash64(M.TEXT_FIELD), F.lit(parts)) == part
        known, unseen = labelled.where(~own), labelled.where(own)
        if known.isEmpty():
            scored = unseen.withColumn("predicted", F.lit(None).cast("string"))
        else:
            model = M.train(known, target, tag=f"{target.lower()}_{part}")
            scored = M.score({"predicted": model}, unseen, M.TEXT_FIELD)
        (scored.groupBy(F.col(target).alias("truth"), "predicted").agg(F.count("*").alias("n")).coalesce(1)
         .write.parquet(os.path.join(root, f"target={target}", f"subset={M.subset_label(subset)}", f"part={part}")))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        list(pool.map(evaluate, [(t, s, p) for t in M.TARGETS for s in M.SUBSETS for p in range(parts)]))
    rows.unpersist()
    return label_quality(spark.read.schema("truth string, predicted string, n long, target string, subset string, part int")
                         .parquet(root))
