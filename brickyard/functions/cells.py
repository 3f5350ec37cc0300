"""Cell-level rules shared by every permit job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that count as a missing value in vendor CSV files (the default
# missing-value markers of the pandas CSV reader), matched exactly.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_empty(c: str | Column) -> Column:
    """An NA token becomes the empty string; null stays null."""
    c = col_of(c)
    return F.when(c.isin(NA_TOKENS), F.lit("")).otherwise(c)


def blank_cell(c: str | Column) -> Column:
    """An NA token or a null cell becomes the empty string."""
    c = col_of(c)
    return F.when(c.isNull() | c.isin(NA_TOKENS), F.lit("")).otherwise(c)


def file_name_of(path: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def folder_of(path: str | Column) -> Column:
    """Path up to (not including) its last '/'."""
    return F.regexp_extract(col_of(path), r"^(.*)/[^/]*$", 1)
