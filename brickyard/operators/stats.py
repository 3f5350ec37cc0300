"""Contingency tables and the chi-square test of independence, as aggregations.

Input pairs are ``feature, a, b`` rows (one per observation).  Counting is a
grouped aggregation with map-side partial counts.  Observed cells are joined to
the margins of their labels.  A cell that was never observed adds its expected
count, and all expected counts together are the number of observations, so the
empty cells add what the observed ones leave.  Only a table of two by two labels
needs each cell for itself.

Yates' continuity correction applies when the table has one degree of
freedom: ``|o - e|`` becomes ``max(|o - e| - 0.5, 0)``.  A table with no
degree of freedom gives statistic 0 and p-value 1.  The p-value is the
regularised upper incomplete gamma function ``Q(dof / 2, statistic / 2)``,
evaluated in the JVM by Apache Commons Math (bundled with Spark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNIFICANCE = 0.05


def contingency(pairs: DataFrame) -> DataFrame:
    """``feature, a, b, count`` for every observed label pair."""
    return pairs.groupBy("feature", "a", "b").agg(F.count("*").alias("count"))


def crosstab(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Pair counts of two label columns."""
    return pairs.groupBy(a, b).agg(F.count("*").alias("pair_count"))


def upper_gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma ``Q(a, x)``."""
    q = F.try_reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                      a.cast("double"), x.cast("double"))
    return q.cast("double")


def chi_square_from_cells(cells: DataFrame) -> DataFrame:
    """``feature, statistic, p_value, dof, significant`` from ``feature, a, b, count`` cells."""
    rows = cells.groupBy("feature", "a").agg(F.sum("count").alias("row_n"))
    cols = cells.groupBy("feature", "b").agg(F.sum("count").alias("col_n"))
    shape = (rows.groupBy("feature").agg(F.count("*").alias("r"), F.sum("row_n").cast("double").alias("n"))
             .join(cols.groupBy("feature").agg(F.count("*").alias("c")), "feature")
             .select("feature", "n", ((F.col("r") - 1) * (F.col("c") - 1)).cast("bigint").alias("dof")))
    observed = (cells.join(rows, ["feature", "a"]).join(cols, ["feature", "b"])
                .join(shape.where("dof <> 1"), "feature"))
    two_by_two = (rows.join(shape.where("dof = 1"), "feature").join(cols, "feature")
                  .join(cells, ["feature", "a", "b"], "left"))
    cell = observed.unionByName(two_by_two)
    expected = F.col("row_n") * F.col("col_n") / F.col("n")
    off = F.abs(F.coalesce("count", F.lit(0)) - expected)
    off = F.when(F.col("dof") == 1, F.greatest(off - 0.5, F.lit(0.0))).otherwise(off)
    t = cell.groupBy("feature", "dof", "n").agg(F.sum(off * off / expected).alias("seen"), F.sum(expected).alias("covered"))
    dof = F.col("dof")
    unseen = F.greatest(F.col("n") - F.col("covered"), F.lit(0.0))
    stat = F.when(dof == 0, F.lit(0.0)).otherwise(F.col("seen") + unseen)
    return (t.select("feature", stat.alias("statistic"), dof.alias("dof"))
            .withColumn("p_value", F.when(F.col("dof") == 0, F.lit(1.0))
                        .otherwise(upper_gamma_q(F.col("dof") / 2.0, F.col("statistic") / 2.0)))
            .select("feature", "statistic", "p_value", "dof",
                    (F.col("p_value") < SIGNIFICANCE).alias("significant")))
