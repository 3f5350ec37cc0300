"""The partition-key registry: which keys each source has already stored.

The registry is an append-only Parquet log of ``partition_key, action,
recorded_at`` events partitioned by ``source``; a key is registered when its
latest event is ``add``.  Appending never rewrites a table that is being
read, so registering and removing keys needs no overwrite.

Every ``COMPACT_FILES`` event files, the latest event of each key is written to a
snapshot, together with the names of the files it covers.  Reading opens the
newest snapshot and the files it does not cover, so the number of files
stays bounded however often keys were recorded.  Naming the files means that events which
another writer appends meanwhile are never lost.  Event files and older snapshots are not removed.

Keys are recorded only after the data they stand for has been written, so a
failed run leaves its keys unrecorded and the next run picks them up again.
Recording is idempotent: keys already registered are not appended again.
"""

from __future__ import annotations

import os
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.sources.store import matching_paths

COMPACT_FILES = 64

LEDGER_SCHEMA = T.StructType([
    T.StructField("partition_key", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def create(cls, spark: SparkSession, root: str, initial: DataFrame | None = None) -> "Ledger":
        """A ledger at ``root``; a new one is seeded from a ``source, partition_key`` table."""
        ledger = cls(spark, root)
        if initial is not None and ledger.events().isEmpty():
            ledger._append(initial.select("source", "partition_key").distinct(), "add")
        return ledger

    def _append(self, rows: DataFrame, action: str) -> None:
        (rows.select("partition_key", F.lit(action).alias("action"),
                     F.current_timestamp().alias("recorded_at"), "source")
         .coalesce(1).write.mode("append").partitionBy("source").parquet(self.root))
        if len(self._files()[1]) >= COMPACT_FILES:
            self.compact()

    def _files(self) -> tuple[str | None, list[str]]:
        """The newest complete snapshot, and the event files it does not cover."""
        files = matching_paths(self.spark, os.path.join(self.root, "source=*", "*.parquet"))
        complete = matching_paths(self.spark, os.path.join(self.root, "_snapshot-*", "covered", "_SUCCESS"))
        if not complete:
            return None, files
        snapshot = os.path.dirname(os.path.dirname(max(complete)))
        covered = {r[0] for r in self.spark.read.text(os.path.join(snapshot, "covered")).collect()}
        return snapshot, [f for f in files if os.path.basename(f) not in covered]

    def _read(self, snapshot: str | None, files: list[str]) -> DataFrame:
        reader = self.spark.read.schema(LEDGER_SCHEMA)
        events = self.spark.createDataFrame([], LEDGER_SCHEMA)
        if files:
            events = reader.option("basePath", self.root).parquet(*files)
        return events.union(self.spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(snapshot, "events"))) if snapshot else events

    def compact(self) -> None:
        """Write a snapshot that covers all present event files."""
        files = matching_paths(self.spark, os.path.join(self.root, "source=*", "*.parquet"))
        snapshot, fresh = self._files()
        fresh = sorted(set(fresh) & set(files))
        latest = self._read(snapshot, fresh).groupBy("source", "partition_key").agg(
            F.max_by(F.struct("action", "recorded_at"), "recorded_at").alias("last"))
        target = os.path.join(self.root, f"_snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        latest.select("partition_key", "last.*", "source").repartition("source").write.partitionBy("source") \
            .parquet(os.path.join(target, "events"))
        names = self.spark.createDataFrame([(os.path.basename(f),) for f in files], "value string")
        names.coalesce(1).write.text(os.path.join(target, "covered"))

    def events(self) -> DataFrame:
        """Every recorded event, of compacted ones the latest of each key."""
        return self._read(*self._files())

    def keys(self, source: str) -> DataFrame:
        """Registered keys of one source (only its own files are opened)."""
        snapshot, files = self._files()
        own = [f for f in files if unquote(os.path.basename(os.path.dirname(f))) == f"source={source}"]
        return (self._read(snapshot, own).where(F.col("source") == source)
                .groupBy("partition_key").agg(F.max_by("action", "recorded_at").alias("action"))
                .where(F.col("action") == "add").select("partition_key"))

    def table(self) -> DataFrame:
        """``source, partition_key`` of every registered key."""
        return (self.events().groupBy("source", "partition_key")
                .agg(F.max_by("action", "recorded_at").alias("action"))
                .where(F.col("action") == "add").select("source", "partition_key"))

    def unseen(self, candidates: DataFrame, source: str, key: str = "partition_key") -> DataFrame:
        """Candidate rows whose key this source has not registered."""
        known = self.keys(source).withColumnRenamed("partition_key", key)
        return candidates.join(known, key, "left_anti")

    def record(self, keys: DataFrame, source: str, known_new: bool = False) -> None:
        """Register keys not yet registered for ``source``.

        ``known_new`` skips the check against the registry, for keys the
        caller has just found unseen.
        """
        new = keys.select("partition_key").where(F.col("partition_key").isNotNull()).distinct()
        if not known_new:
            new = new.join(self.keys(source), "partition_key", "left_anti")
        self._append(new.withColumn("source", F.lit(source)), "add")

    def apply_diff(self, diff: DataFrame, source: str) -> None:
        """Apply ``partition_key, action`` rows ('add' / 'remove') to one source's keys.

        Only registry rows change; no stored data is touched.
        """
        self._append(diff.where(F.col("action").isin("add", "remove"))
                     .select("partition_key", "action").withColumn("source", F.lit(source))
                     .where(F.col("action") == "remove"), "remove")
        self.record(diff.where(F.col("action") == "add"), source)
