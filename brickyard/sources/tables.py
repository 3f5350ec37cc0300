"""Named input tables of a tables folder (one Parquet dataset per name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PERMIT_KEYS = ["file_name", "line_no"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def permit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vendor permit records, one row per CSV data record, cells as written."""
    return load_table(spark, tables_dir, "permit_rows")
