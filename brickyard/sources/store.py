"""Partitioned Parquet tables: replace-by-key writes and key-aware reads."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Positions of one key that go to one task.
BLOCK_ROWS = 1_000_000


def clustered(df: DataFrame, keys: list[str], position: str) -> DataFrame:
    """The rows gathered by key and block of positions.

    A small key is written by one task, and one that holds a large share of the rows by several.
    """
    return df.repartition(*keys, F.floor(F.col(position) / BLOCK_ROWS))


def write_partitions(df: DataFrame, root: str, partition_cols: list[str] | str,
                     sort_cols: list[str] | None = None, cluster_by: str | None = None) -> None:
    """Replace the stored partitions present in ``df``; other keys stay untouched.

    Dynamic partition overwrite only rewrites the keys that occur in the
    data, so an empty frame changes nothing.  ``sort_cols`` orders rows
    within each task (for example ``row_id``) without a shuffle.

    ``cluster_by`` names a column of row positions and gathers the rows of a key first (see :func:`clustered`).
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    if cluster_by:
        df = clustered(df, cols, cluster_by)
    if sort_cols or cluster_by:
        df = df.sortWithinPartitions(*cols, *(sort_cols or []))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(root))


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Store rows in buckets of their keys and return the stored table.

    Tables with the same keys and number of buckets (by default that of shuffle partitions) are joined on the keys without
    moving a row, however often they are joined.  :func:`read_bucketed` opens such a folder in another session.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    # Each task holds one whole bucket, so a bucket is one file.
    (df.repartition(buckets, *keys).write.format("parquet").option("path", path)
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
    return df.sparkSession.table(name)


def read_bucketed(spark: SparkSession, path: str, keys: list[str], buckets: int) -> DataFrame:
    """A folder written by :func:`write_bucketed`, with the keys and number of buckets it was written with."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    by = ", ".join(f"`{k}`" for k in keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    return spark.table(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, or the path itself if it exists."""
    fs, p = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, or any path of a glob pattern, exists."""
    return bool(matching_paths(spark, pattern))


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of a partition column that have a folder under ``root`` (folder listing only)."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    prefix = column + "="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(unquote(name[len(prefix):]))
    return sorted(out)


def with_string_partitions(schema: T.StructType, columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) if f.name in columns else f
                         for f in schema.fields])


def read_all_partitions(spark: SparkSession, root: str, partition_cols: list[str] | str = "partition_key",
                        schema: T.StructType | None = None) -> DataFrame:
    """Read every partition at once, merging partitions whose columns differ.

    Partition values stay strings (``01`` is not read as 1): the merged
    schema is read from the file footers, the partition columns are typed as
    strings, and the table is read again with that schema.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    if schema is None:
        merged = spark.read.option("mergeSchema", "true").parquet(root).schema
        schema = with_string_partitions(merged, cols)
    return spark.read.schema(schema).option("mergeSchema", "true").parquet(root)


def read_partition(spark: SparkSession, root: str, schema: T.StructType, key: str,
                   partition_col: str = "partition_key") -> DataFrame:
    """Rows of one stored partition; a missing table or key gives an empty frame.

    The key filter prunes the scan to that partition's folder.  A partition
    that exists but cannot be read raises.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("mergeSchema", "true").parquet(root)
            .where(F.col(partition_col) == F.lit(key)))


def read_with_ordinal(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Stored rows with ``file_row_number``: the 0-based row position in the Parquet file read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.select("*", F.col("_metadata.row_index").alias("file_row_number"))


def column_profile(rows: DataFrame, layouts: DataFrame, key: str = "partition_key") -> DataFrame:
    """``column_name``, ``column_type`` and ``filled`` (cells neither null nor empty) of each partition's own columns.

    ``layouts`` lists them per partition as ``column_names``.  Columns are counted in one pass before they become rows.
    """
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields if f.name != key}
    counts = rows.groupBy(key).agg(*[F.count_if(F.col(f"`{c}`").cast("string") != "").alias(c) for c in types])
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("column_type"), F.col(f"`{c}`").alias("filled"))
                               for c, t in types.items()]))
    return (counts.select(key, cells).join(layouts, key).where(F.array_contains("column_names", F.col("column_name")))
            .select(key, "column_name", "column_type", "filled"))
