"""Which landed files are ingested, and the registry of their keys.  All files and rows are made up."""

import logging
import os
from datetime import datetime
from brickyard.sources import ledger as registry


def test_reading_the_registry_opens_few_files(spark, tmp, monkeypatch):
    monkeypatch.setattr(registry, "COMPACT_FILES", 5)
    seed = spark.createDataFrame([("a", "k0"), ("b", "k0")], "source string, partition_key string")
    ledger = registry.Ledger.create(spark, os.path.join(tmp, "ledger"), seed)
    for i in range(1, 12):
        ledger.record(spark.createDataFrame([(f"k{i}",)], "partition_key string"), "a")
        assert len(ledger.events().inputFiles()) <= 8
    diff = spark.createDataFrame([("k3", "remove"), ("k99", "add")], "partition_key string, action string")
    ledger.apply_diff(diff, "a")
    ledger.compact()
    again = registry.Ledger.create(spark, os.path.join(tmp, "ledger"), seed)
    assert {r[0] for r in again.keys("a").collect()} == {f"k{i}" for i in range(12) if i != 3} | {"k99"}
    assert [r[0] for r in again.keys("b").collect()] == ["k0"]
