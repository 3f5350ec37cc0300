import os
from datetime import datetime, timedelta

import pytest

from brickyard.sources.ledger import Ledger
from brickyard.streaming import derive as SD

START = datetime(2024, 1, 1)


def deliver(spark, folder, number, names):
    """One more listing snapshot; its files are a minute apart and later than those of earlier snapshots."""
    rows = [(f"/drop/{name}", START + timedelta(hours=number, minutes=i), 10 * number + i) for i, name in enumerate(names)]
    spark.createDataFrame(rows, SD.MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stored(spark, root):
    rows = spark.read.schema(SD.TAKEN_SCHEMA).parquet(root)
    return {r.partition_key: (r.file_path, r.file_size) for r in rows.collect()}


@pytest.fixture()
def stream(spark, tmp):
    """Runs the stream over ``listing`` until it has taken all there is."""
    seed = spark.createDataFrame([("cm_raw_files", "cm_orig_2024_01_01")], "source string, partition_key string")
    ledger = Ledger.create(spark, os.path.join(tmp, "ledger"), seed)

    def run():
        return SD.incremental_manifest(spark, os.path.join(tmp, "listing"), os.path.join(tmp, "out"),
                                       os.path.join(tmp, "checkpoint"), ledger, max_files=1, state_partitions=2)
    run.ledger = ledger
    return run


def test_each_key_is_taken_once_over_restarts(spark, tmp, stream):
    listing, out = os.path.join(tmp, "listing"), os.path.join(tmp, "out")
    first_key = [r[0] for r in stream.ledger.keys("cm_raw_files").collect()]
    deliver(spark, listing, 1, ["acme-wk-2024-2.csv", "b/acme-wk-2024-2.csv", "notes.csv", "acme-wk-2024-60.csv", "acme-wk-2024-1.csv"])
    stream()
    taken = stored(spark, out)
    assert list(taken.values()) == [("/drop/acme-wk-2024-2.csv", 10)]
    # A later delivery of a taken key and a new key, after a restart.
    deliver(spark, listing, 2, ["c/acme-wk-2024-2.csv", "acme-wk-2024-3.csv"])
    stream()
    taken = stored(spark, out)
    assert sorted(taken.values()) == [("/drop/acme-wk-2024-2.csv", 10), ("/drop/acme-wk-2024-3.csv", 21)]
    stream()
    assert stored(spark, out) == taken
    assert {r[0] for r in stream.ledger.keys("cm_raw_files").collect()} == {*first_key, *taken}


def test_a_stop_before_the_keys_are_recorded_loses_nothing(spark, tmp, stream, monkeypatch):
    listing, out = os.path.join(tmp, "listing"), os.path.join(tmp, "out")
    deliver(spark, listing, 1, ["acme-wk-2024-2.csv"])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(stream.ledger, "record", stop)
        with pytest.raises(Exception, match="stopped"):
            stream()
    deliver(spark, listing, 2, ["b/acme-wk-2024-2.csv", "acme-wk-2024-3.csv"])
    stream()
    taken = stored(spark, out)
    assert sorted(taken.values()) == [("/drop/acme-wk-2024-2.csv", 10), ("/drop/acme-wk-2024-3.csv", 21)]
    assert set(taken) <= {r[0] for r in stream.ledger.keys("cm_raw_files").collect()}


def test_a_trigger_takes_at_most_four_new_files_however_many_are_listed(spark, tmp, stream, monkeypatch):
    listing, record, taken = os.path.join(tmp, "listing"), stream.ledger.record, []
    deliver(spark, listing, 1, [f"acme-wk-2024-{week}.csv" for week in range(1, 8)])
    monkeypatch.setattr(stream.ledger, "record", lambda new, *args, **kwargs: (taken.append(new.count()), record(new, *args, **kwargs)))
    stream()
    assert sum(taken) == 6 and max(taken) <= 4
    assert len(stored(spark, os.path.join(tmp, "out"))) == 6
