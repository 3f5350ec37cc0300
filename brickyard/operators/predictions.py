"""Reshaping model predictions between long and wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_predictions(long_rows: DataFrame, keys: list[str], features: list[str],
                      subset: str = "subset", feature: str = "feature", value: str = "predicted") -> DataFrame:
    """One row per key and subset, one column per feature.

    A conditional aggregation per feature (a pivot with known values, so no
    extra pass to find them).  Two long rows for the same key, subset and
    feature are an error, not merged.
    """
    aggs = []
    for f in features:
        hit = F.col(feature) == f
        aggs += [F.max(F.when(hit, F.col(value))).alias(f), F.count_if(hit).alias(f"_n_{f}")]
    wide = long_rows.groupBy(*keys, subset).agg(*aggs)
    dup = None
    for f in features:
        cond = F.col(f"_n_{f}") > 1
        dup = cond if dup is None else (dup | cond)
    checked = [F.when(dup, F.raise_error(F.lit("duplicate prediction for one key, subset and feature")))
               .otherwise(F.col(features[0])).alias(features[0])] + [F.col(f) for f in features[1:]]
    return wide.select(*keys, subset, *checked)
