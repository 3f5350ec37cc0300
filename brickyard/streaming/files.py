"""Structured Streaming ingest of landed files.

Each stream watches a folder with the ``binaryFile`` source, reading only
file paths (never contents) and taking at most ``max_files`` new files per
trigger.  ``foreachBatch`` hands each micro-batch of paths to the batch
readers and writers, so streaming and batch share one code path:

* the batch's file keys are checked against the key ledger; keys already
  registered are skipped, so a later file with a known key is ignored;
* the new files are read and written with dynamic partition overwrite, so
  replaying a batch after a failure rewrites the same partitions;
* keys are registered only after their write succeeded.

The stream's checkpoint records which files were handed over; together with
the ledger a stop, restart or rerun adds, loses and changes no row.
The paths of one micro-batch (at most ``max_files``) are brought to the
driver to plan the batch read.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.functions.cells import file_name_of
from brickyard.functions.names import canonical_name
from brickyard.operators import survey as S
from brickyard.sources import store as ST
from brickyard.sources.ledger import Ledger
from brickyard.sources.permit_csv import list_files

# Copies may keep old timestamps; a file counts as new however old it is.
ANY_AGE = "36500d"

# Registry source of the paths that the permit stream has dealt with.
TAKEN_FILES = "permit_files_taken"

# Names of waiting files that are held at a time.
WINDOW_FILES = 1000

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def watch_files(spark: SparkSession, folder: str, max_files: int = 4, glob: str | None = None) -> DataFrame:
    """A stream of ``path, modificationTime, length`` for files landing in ``folder``."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select("path", "modificationTime", "length")


def run_to_completion(stream: DataFrame, process, checkpoint: str, available_now: bool = True,
                      processing_time: str = "30 seconds"):
    """Run ``process(batch_df, epoch_id)`` per micro-batch until the folder is drained.

    ``available_now`` processes what is there (in several bounded batches)
    and stops; otherwise the query keeps polling every ``processing_time``
    and the caller owns the returned query handle.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()


def new_keyed_files(batch: DataFrame, ledger: Ledger, source: str, key) -> list[tuple[str, str]]:
    """``(path, key)`` of the batch's files whose key the ledger does not hold, in name order.

    Of several files with one key in a batch, the first by name wins.
    """
    keyed = batch.select("path", key.alias("partition_key"), file_name_of("path").alias("_name"))
    fresh = ledger.unseen(keyed, source)
    first = (fresh.groupBy("partition_key")
             .agg(F.min_by("path", F.struct("_name", "path")).alias("path")))
    return sorted(((r["path"], r["partition_key"]) for r in first.collect()),
                  key=lambda pk: (pk[0].rsplit("/", 1)[-1], pk[0]))


def _path_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path`` of the few files of a trigger, held in the plan, so that looking at their names starts no task."""
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


class _WaitingFiles:
    """Files that no trigger has dealt with, taken in order of their names.

    The folder is listed once per ``WINDOW_FILES`` files and not at each trigger.
    """

    def __init__(self, folder: str, ledger: Ledger):
        self.folder, self.ledger, self.paths = folder, ledger, []

    def take(self, n: int) -> list[str]:
        if len(self.paths) < n:
            waiting = self.ledger.unseen(list_files(self.ledger.spark, self.folder), TAKEN_FILES, "path")
            self.paths = [r[0] for r in waiting.select("path").orderBy(file_name_of("path"), "path").limit(max(n, WINDOW_FILES)).collect()]
        taken, self.paths = self.paths[:n], self.paths[n:]
        return taken


def permit_file_stream(spark: SparkSession, watch_dir: str, store_root: str, checkpoint: str,
                       max_files: int = 4, encoding: str = "windows-1252",
                       ledger: Ledger | None = None, available_now: bool = True):
    """Ingest weekly permit files as they land, each canonical key once, in order of their names.

    The source hands files over by age.  A trigger therefore takes as many files as it was given, but those
    that come first by name among all that wait in the folder.  Files whose name is not that of a weekly permit file, or
    names a week that does not exist, are logged and left out.
    """
    from brickyard.plans.ingest import RAW_SOURCE, ingest_weekly_files, permit_files
    ledger = ledger or Ledger(spark, os.path.join(store_root, "ledger"))
    waiting = _WaitingFiles(watch_dir, ledger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        taken = _path_table(spark, waiting.take(batch.count()))
        new = new_keyed_files(permit_files(taken), ledger, RAW_SOURCE, F.col("partition_key"))
        if new:
            files = _path_table(spark, [p for p, _ in new])
            ingest_weekly_files(spark, None, store_root, ledger, encoding, files=files, keys_are_new=True,
                                file_keys=dict(new))
        ledger.record(taken.withColumnRenamed("path", "partition_key"), TAKEN_FILES, known_new=True)

    return run_to_completion(watch_files(spark, watch_dir, max_files), process, checkpoint, available_now)


def survey_file_stream(spark: SparkSession, watch_dir: str, store_root: str, checkpoint: str,
                       max_files: int = 4, name_pattern: str = r".*c\.txt$",
                       ledger: Ledger | None = None, available_now: bool = True):
    """Ingest survey release files as they appear into the long survey table, each file once."""
    ledger = ledger or Ledger(spark, os.path.join(store_root, "ledger"))
    table_root = os.path.join(store_root, "bps_survey_files")

    def process(batch: DataFrame, epoch_id: int) -> None:
        named = batch.where(file_name_of("path").rlike("^(?:" + name_pattern + ")"))
        new = new_keyed_files(named, ledger, "survey_releases", file_name_of("path"))
        if not new:
            return
        long_rows = S.long_survey(S.lines_of_files(spark, [p for p, _ in new]))
        ST.write_partitions(long_rows, table_root, "partition_key", sort_cols=["line_no"])
        stored = set(ST.partition_values(spark, table_root, "partition_key"))
        keys = spark.createDataFrame([(k,) for _, k in new if k in stored], "partition_key string")
        ledger.record(keys, "survey_releases", known_new=True)

    return run_to_completion(watch_files(spark, watch_dir, max_files), process, checkpoint, available_now)


def code_file_stream(spark: SparkSession, watch_dir: str, store_root: str, checkpoint: str,
                     max_files: int = 4, ledger: Ledger | None = None, available_now: bool = True):
    """Ingest county-code files as they appear, one partition per file key, each file once."""
    from brickyard.plans.survey import ingest_code_files
    ledger = ledger or Ledger(spark, os.path.join(store_root, "ledger"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        new = new_keyed_files(batch, ledger, "cousub_fips", file_name_of("path"))
        if not new:
            return
        ingest_code_files(spark, [p for p, _ in new], store_root)
        ledger.record(spark.createDataFrame([(k,) for _, k in new], "partition_key string"), "cousub_fips",
                      known_new=True)

    return run_to_completion(watch_files(spark, watch_dir, max_files), process, checkpoint, available_now)


def read_long_survey(spark: SparkSession, store_root: str) -> DataFrame:
    schema = T.StructType([T.StructField("line_no", T.LongType())] +
                          [T.StructField(c, T.StringType()) for c in S.LONG_COLUMNS
                           if c not in ("partition_key", "line_no")] +
                          [T.StructField("partition_key", T.StringType())])
    root = os.path.join(store_root, "bps_survey_files")
    if not ST.path_exists(spark, root):
        return spark.createDataFrame([], schema).select(*S.LONG_COLUMNS)
    return spark.read.schema(schema).parquet(root).select(*S.LONG_COLUMNS)
