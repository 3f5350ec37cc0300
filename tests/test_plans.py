"""Physical plans keep the properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from brickyard.functions import fields as rules
from brickyard.plans import catalog, fields
from brickyard.sources import store
from tests.helpers import spark_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_folder_limits_before_the_shuffle(spark, tables):
    p = plan(catalog.next_permit_batch(spark, tables))
    assert p.count("WindowGroupLimit") >= 2


def test_aligned_fields_need_no_shuffle(spark, tables):
    p = plan(fields.aligned_fields_view(spark, tables))
    assert "Exchange" not in p and "Join" not in p


def test_bucketed_field_tables_join_without_a_shuffle(spark, tmp):
    permits = spark.range(500).select(
        F.concat(F.lit("it's "), F.col("id") % 7).alias("partition_key"), F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 > 0, "06/01/2024").alias("PMT_DATE"), (F.col("id") % 5).cast("string").alias("PMT_UNITS"),
        *[F.lit("1").alias(c) for c in ("SITE_JURIS", "SITE_STATE", "SITE_STATE_FIPS", "SITE_CNTY_FIPS")])
    keys = ["partition_key", "row_id"]
    tables = [
        permits.select(*keys, *[c.alias(n) for n, c in rules.jurisdiction_columns(permits.columns).items()]),
        permits.select(*keys, rules.permit_dwellings().alias("permit_dwellings")),
        permits.select(*keys, rules.permit_month().alias("permit_month")).where("permit_month is not null"),
        permits.select(*keys, rules.unit_group().alias("unit_group")),
    ]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        want = fields.align_derived_tables(*tables)
        assert "Exchange" in plan(want)
        stored = [store.write_bucketed(t, f"{tmp}/it's {i}", keys, 4) for i, t in enumerate(tables)]
        reopened = [store.read_bucketed(spark, f"{tmp}/it's {i}", keys, 4) for i in range(4)]
        for joined in (fields.align_derived_tables(*stored), fields.align_derived_tables(*reopened)):
            assert "Exchange" not in plan(joined) and "SortMergeJoin" in plan(joined)
            assert spark_rows(joined) == spark_rows(want) and joined.count() == 333
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
