import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    jdir = s.sparkContext._jsc.sc().getCheckpointDir()
    if not s.conf.get("spark.checkpoint.dir", None) and not jdir.isDefined():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brickyard-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    return con


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)
