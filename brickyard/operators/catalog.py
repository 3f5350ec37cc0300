"""File catalogue: manifests of landed files, routing, new-key detection, batches.

A *listing* is a DataFrame ``path, modification_time, length`` (one row per
listed file; folders listed without recursion).  It can come from
:func:`brickyard.sources.permit_csv.list_files` or from a stored listing table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.cells import file_name_of, folder_of
from brickyard.functions.names import canonical_name

# Default vendor file prefix and the weekly permit file pattern.
VENDOR_PREFIX = "acme-wk"
PERMIT_FILE_PATTERN = r"acme-wk-\d{4}-\d+\.csv"


def release_patterns(prefix: str = VENDOR_PREFIX) -> dict[str, str]:
    """Whole-name, case-sensitive patterns of the vendor's release files."""
    p = r"\Q" + prefix + r"\E"
    return {
        "permits": rf"^{p}-\d{{4}}-\d+\.csv$",
        "imputations": rf"^{p}-permit-imputations-\d{{4}}-\d+\.csv$",
        "issued_dates": rf"^{p}_issued-dates-\d{{4}}-\d{{2}}-\d{{2}}\.csv$",
    }


def manifest(listing: DataFrame, extension: str = "") -> DataFrame:
    """Files worth considering: non-empty, not hidden (``_`` or ``.``), one row per path.

    ``partition_name`` is the canonical key of the file name.
    """
    name = file_name_of("path")
    return (listing.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
            .dropDuplicates(["path"])
            .select(canonical_name(name, extension).alias("partition_name"),
                    F.col("path").alias("file_path"),
                    F.col("modification_time").alias("last_modified"),
                    F.col("length").alias("file_size")))


def matches_from_start(name, pattern: str, case_sensitive: bool = False):
    flags = "" if case_sensitive else "(?i)"
    return name.rlike(f"{flags}^(?:{pattern})")


def filter_files(listing: DataFrame, pattern: str = PERMIT_FILE_PATTERN,
                 case_sensitive: bool = False) -> DataFrame:
    """``file_path, file_name, kept``: does the file name match the pattern from its start."""
    name = file_name_of("path")
    return (listing.select("path").distinct()
            .select(F.col("path").alias("file_path"), name.alias("file_name"),
                    matches_from_start(name, pattern, case_sensitive).alias("kept")))


def classify_releases(listing: DataFrame, prefix: str = VENDOR_PREFIX) -> DataFrame:
    """``file_name, kind`` for distinct names matching a release pattern."""
    kind = None
    for k, rx in release_patterns(prefix).items():
        cond = F.col("file_name").rlike(rx)
        kind = F.when(cond, F.lit(k)) if kind is None else kind.when(cond, F.lit(k))
    return (listing.select(file_name_of("path").alias("file_name")).distinct()
            .select("file_name", kind.alias("kind")).where(F.col("kind").isNotNull()))


def candidate_files(listing: DataFrame, pattern: str = PERMIT_FILE_PATTERN) -> DataFrame:
    """Manifest rows whose name passes the permit filter and whose key is known."""
    m = manifest(listing)
    name = file_name_of("file_path")
    return m.where(matches_from_start(name, pattern) & F.col("partition_name").isNotNull())


def refused_names(name: Column, key: Column, pattern: str = PERMIT_FILE_PATTERN) -> Column:
    """Why a landed file is not a permit file: its ``name`` does not match, or names a ``week`` that does not exist; else null."""
    return F.when(~matches_from_start(name, pattern), F.lit("name")).when(key.isNull(), F.lit("week"))


def unseen_keys(candidates: DataFrame, known: DataFrame, key: str = "partition_name") -> DataFrame:
    """Distinct candidate keys not among the known keys (exact string match)."""
    return (candidates.select(F.col(key).alias("partition_key")).distinct()
            .join(known.select("partition_key"), "partition_key", "left_anti"))


def next_batch(candidates: DataFrame, known: DataFrame, batch_size: int = 4) -> DataFrame:
    """The first ``batch_size`` new files per folder, by file name then path.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per folder and a folder
    with a huge share of the files does not land whole in one task.
    """
    new = candidates.join(known.select(F.col("partition_key").alias("partition_name")),
                          "partition_name", "left_anti")
    new = new.select(folder_of("file_path").alias("folder"), "file_path",
                     file_name_of("file_path").alias("file_name"), "partition_name")
    w = Window.partitionBy("folder").orderBy("file_name", "file_path")
    return (new.withColumn("batch_rank", F.row_number().over(w))
            .where(F.col("batch_rank") <= batch_size))


def key_diff(wanted: DataFrame, existing: DataFrame) -> DataFrame:
    """Keys in exactly one of two sets: ``action`` is 'add' (only wanted) or 'remove'."""
    w = wanted.select(F.col("partition_key")).where(F.col("partition_key").isNotNull()).distinct() \
        .withColumn("_w", F.lit(True))
    e = existing.select(F.col("partition_key")).distinct().withColumn("_e", F.lit(True))
    both = w.join(e, "partition_key", "full_outer")
    return (both.where(F.col("_w").isNull() | F.col("_e").isNull())
            .select("partition_key",
                    F.when(F.col("_w").isNotNull(), F.lit("add")).otherwise(F.lit("remove")).alias("action")))


def redeliveries(candidates: DataFrame) -> DataFrame:
    """Keys delivered under two or more distinct paths, with first/last times and sizes."""
    return (candidates.groupBy(F.col("partition_name").alias("partition_key"))
            .agg(F.countDistinct("file_path").alias("deliveries"),
                 F.min("last_modified").alias("first_seen"),
                 F.max("last_modified").alias("last_seen"),
                 F.sort_array(F.collect_set("file_size")).alias("sizes"))
            .where(F.col("deliveries") >= 2))
