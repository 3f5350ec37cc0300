"""Streams that keep derived tables current as their inputs arrive."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from brickyard.functions import fields as rules
from brickyard.functions.cells import file_name_of
from brickyard.operators import catalog as C
from brickyard.sources import store as ST
from brickyard.sources.ledger import Ledger
from brickyard.streaming.files import ANY_AGE, run_to_completion

# Keyed state lives in RocksDB, and a checkpoint of it holds only what a trigger changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DERIVED_COLUMNS = ["partition_key", "row_id", "jurisdiction", "state", "state_fips", "county_fips",
                   "permit_dwellings", "permit_month", "unit_group"]


def derive_fields(permits: DataFrame, keys: list[str]) -> DataFrame:
    """The v0.0.2 derived fields of stored permit rows (dates in coerce mode)."""
    jur = rules.jurisdiction_columns(permits.columns)
    return permits.select(*keys, *[c.alias(n) for n, c in jur.items()],
                          rules.permit_dwellings().alias("permit_dwellings"),
                          rules.permit_month().alias("permit_month"),
                          rules.unit_group().alias("unit_group"))


def incremental_derive(spark: SparkSession, permit_store: str, derived_root: str, checkpoint: str,
                       max_files: int = 64, available_now: bool = True):
    """Recompute a stored partition's derived fields whenever its files arrive or are replaced.

    The stored permit table is read as a file stream (partition folders
    discovered from the paths).  A micro-batch may hold only some files of a
    partition, so each partition it touches is read again whole, and its derived
    rows replace the earlier ones.
    """
    from brickyard.plans.ingest import STORED_SCHEMA
    schema = T.StructType([f for f in STORED_SCHEMA.fields if f.name != "partition_key"] +
                          [T.StructField("partition_key", T.StringType())])
    table = os.path.join(permit_store, "cm_permit_files")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .option("maxFileAge", ANY_AGE).option("basePath", table).parquet(table))

    def process(batch: DataFrame, epoch_id: int) -> None:
        # No more keys than files in a trigger.
        keys = [r[0] for r in batch.select("partition_key").distinct().collect()]
        rows = spark.read.schema(schema).parquet(table).where(F.col("partition_key").isin(keys))
        ST.write_partitions(derive_fields(rows, ["partition_key", "row_id"]), derived_root,
                            "partition_key", sort_cols=["row_id"])

    return run_to_completion(stream, process, checkpoint, available_now)


def read_derived(spark: SparkSession, derived_root: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.LongType() if c == "row_id" else T.StringType())
                           for c in DERIVED_COLUMNS if c != "partition_key"] +
                          [T.StructField("partition_key", T.StringType())])
    return spark.read.schema(schema).parquet(derived_root).select(*DERIVED_COLUMNS)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
])


TAKEN_SCHEMA = T.StructType([
    T.StructField("partition_key", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("file_size", T.LongType()),
])


class FirstDelivery(StatefulProcessor):
    """Hands over the first delivery of a key and remembers that the key is taken.

    Deliveries of one key in a batch pass one by one, and only the earliest (by time, then path) is held.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", "taken boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first = min(rows, key=lambda r: (r["last_modified"], r["file_path"]))
        if not self.taken.exists():
            self.taken.update((True,))
            yield Row(partition_key=key[0], file_path=first["file_path"], last_modified=first["last_modified"],
                      file_size=first["file_size"])

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self.taken.update((True,))

    def close(self) -> None:
        pass


def incremental_manifest(spark: SparkSession, listing_dir: str, out_root: str, checkpoint: str,
                         ledger: Ledger, pattern: str = C.PERMIT_FILE_PATTERN, max_files: int = 64,
                         available_now: bool = True, state_partitions: int = 8, max_new: int = 4):
    """Take each new permit file key from a stream of drop-folder listings exactly once.

    ``listing_dir`` receives listing snapshots (``path, modification_time,
    length``) in time order.  Two streams share the work.  The first reads up to ``max_files`` snapshots per trigger;
    candidates are the files the permit filter keeps with a known canonical key, and the first delivery per key
    (earliest time, then path) goes to a folder of waiting files, one row per file.  The second takes at most ``max_new``
    of them per trigger and stores their rows by key in ``out_root``.  So the number of triggers follows from the new
    files, not from all that is listed.  Both queries are returned.

    The keys taken so far are the stream's keyed state, which starts with those that ``ledger`` holds when the stream is
    first started.  A trigger looks up only the keys it was given, so its cost does not grow with the files seen
    before.  State is committed with the micro-batch: a stop at any point repeats the last one, and a file that waits
    twice replaces its own row.  Keys are added to ``ledger`` after their rows are stored, for other jobs to see.  The state is spread over
    ``state_partitions``, which is fixed by the first start.
    """
    # The stream has settings of its own, so that the caller's session keeps its state store and partitions.
    own = spark.newSession()
    for name, value in {**STATE_CONF, "spark.sql.shuffle.partitions": str(state_partitions),
                        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")}.items():
        own.conf.set(name, value)
    listing = (own.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", max_files)
               .option("maxFileAge", ANY_AGE)
               .parquet(listing_dir))
    deliveries = C.candidate_files(listing, pattern).select(
        F.col("partition_name").alias("partition_key"), "file_path", "last_modified", "file_size")
    known = Ledger(own, ledger.root).keys("cm_raw_files")
    first = deliveries.groupBy("partition_key").transformWithState(
        FirstDelivery(), TAKEN_SCHEMA, "Append", "None", initialState=known.groupBy("partition_key"))

    waiting = os.path.join(checkpoint, "waiting")
    spark.createDataFrame([], TAKEN_SCHEMA).write.mode("append").parquet(waiting)  # the folder has to be there

    def hand_over(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").option("maxRecordsPerFile", 1).parquet(waiting)

    def take(batch: DataFrame, epoch_id: int) -> None:
        new = batch.persist()
        if new.count():
            ST.write_partitions(new, out_root, "partition_key")
            ledger.record(new, "cm_raw_files", known_new=True)
        new.unpersist()

    listed = run_to_completion(first, hand_over, checkpoint, available_now)
    new_files = (spark.readStream.schema(TAKEN_SCHEMA).option("maxFilesPerTrigger", max_new).option("maxFileAge", ANY_AGE)
                 .parquet(waiting))
    return listed, run_to_completion(new_files, take, os.path.join(checkpoint, "waiting_taken"), available_now)


def classify_file_stream(spark: SparkSession, watch_dir: str, models: dict, lemmas: DataFrame,
                         store_root: str, checkpoint: str, record_key: str | None = None,
                         max_files: int = 64, encoding: str = "windows-1252", available_now: bool = True):
    """Score each newly landed permit file with saved classifiers as it arrives.

    ``models`` maps ``(target, subset)`` to saved model paths; they are
    loaded once per run.  Output rows (two per record: one per subset) are
    written partitioned by file name; ``record_key`` names a column of the
    files that identifies records (their position in the file otherwise).
    """
    from brickyard.functions import text as TX
    from brickyard.plans.classify import CCT_VERSION, score_all, wide_predictions
    from brickyard.sources.permit_csv import read_permit_files
    from brickyard.streaming.files import new_keyed_files, watch_files

    ledger = Ledger(spark, os.path.join(store_root, "ledger"))
    table_root = os.path.join(store_root, "cm_models_cct")
    lemma = TX.lemma_lookup(lemmas)

    def process(batch: DataFrame, epoch_id: int) -> None:
        new = new_keyed_files(batch, ledger, "cct_files", file_name_of("path"))
        if not new:
            return
        files = spark.createDataFrame([(p,) for p, _ in new], "path string")
        data = read_permit_files(spark, files, encoding)
        key = F.col(record_key).cast("long") if record_key else F.col("row_id")
        texts = data.select(F.col("partition_key").alias("file_name"), key.alias("line_no"),
                            TX.clean_text(TX.combine_description(), lemma).alias("clean"))
        wide = wide_predictions(score_all(texts, models), models, ["file_name", "line_no"]).select(
            "file_name", "line_no", "subset", "Category", "Class", "Type", F.lit(CCT_VERSION).alias("cct_version"))
        ST.write_partitions(wide, table_root, "file_name", sort_cols=["line_no", "subset"])
        ledger.record(spark.createDataFrame([(k,) for _, k in new], "partition_key string"), "cct_files",
                      known_new=True)

    return run_to_completion(watch_files(spark, watch_dir, max_files), process, checkpoint, available_now)


def read_classified(spark: SparkSession, store_root: str) -> DataFrame:
    return (spark.read.schema("line_no bigint, subset string, Category string, Class string, Type string, "
                              "cct_version string, file_name string")
            .parquet(os.path.join(store_root, "cm_models_cct"))
            .select("file_name", "line_no", "subset", "Category", "Class", "Type", "cct_version"))
