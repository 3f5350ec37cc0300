import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from brickyard.sources import store as ST
from brickyard.sources.ledger import Ledger


def write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("partition_key", T.StringType())])


def test_replace_by_key_and_empty_write(spark, tmp):
    root = os.path.join(tmp, "t")
    df = spark.createDataFrame([(i, f"v{i}", k) for k in ["01", "02"] for i in range(4)], SCHEMA)
    ST.write_partitions(df, root, "partition_key", sort_cols=["row_id"])
    ST.write_partitions(df.where((F.col("partition_key") == "01") & (F.col("row_id") % 2 == 0)), root,
                        "partition_key", sort_cols=["row_id"])
    ST.write_partitions(df.where(F.lit(False)), root, "partition_key")
    out = ST.read_all_partitions(spark, root).collect()
    assert sorted((r.partition_key, r.row_id) for r in out) == \
        [("01", 0), ("01", 2)] + [("02", i) for i in range(4)]
    assert ST.read_partition(spark, root, SCHEMA, "03").count() == 0
    assert ST.read_partition(spark, os.path.join(tmp, "missing"), SCHEMA, "01").count() == 0
    assert dict(ST.read_all_partitions(spark, root).dtypes)["partition_key"] == "string"


def test_ledger_diff_removes_keys_only(spark, tmp):
    seed = spark.createDataFrame([("s", "a"), ("s", "b")], "source string, partition_key string")
    ledger = Ledger.create(spark, os.path.join(tmp, "l"), seed)
    diff = spark.createDataFrame([("a", "remove"), ("c", "add")], "partition_key string, action string")
    ledger.apply_diff(diff, "s")
    assert sorted(r.partition_key for r in ledger.keys("s").collect()) == ["b", "c"]


def test_looking_up_keys_opens_only_the_files_of_their_source(spark, tmp):
    ledger = Ledger(spark, os.path.join(tmp, "ledger"))
    for source in ("a b=1", "other"):
        ledger.record(spark.createDataFrame([(f"{source} {i}",) for i in range(3)], "partition_key string"), source)
    keys = ledger.keys("a b=1")
    assert sorted(r[0] for r in keys.collect()) == ["a b=1 0", "a b=1 1", "a b=1 2"]
    assert len(keys.inputFiles()) == 1
