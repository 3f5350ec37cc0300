"""The permit register: one current row per permit, and jobs that count permits by it.

Weekly vendor files report a permit again whenever its status changes.  The register keeps the latest
report of each permit.  It is built from one stored row per permit and file, so a file that arrives, or
arrives again, replaces only its own rows, and the order of arrival does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard import sqlparts as Q
from brickyard.functions import fields as rules
from brickyard.functions.cells import NA_TOKENS
from brickyard.functions.names import file_week
from brickyard.session import scratch_path
from brickyard.sources.store import write_partitions
from brickyard.sources.tables import permit_records

RECORD_COLUMNS = ["PMT_STATUS", "PMT_DATE", "PMT_UNITS", "SITE_JURIS", "SITE_STATE"]


def names_permit(permit_id: str = "PMT_ID") -> Column:
    """Whether a record says which permit it is about; a null or NA cell does not."""
    return F.col(permit_id).isNotNull() & ~F.col(permit_id).isin(NA_TOKENS)


def permit_reports(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record that names a permit, in the form that :func:`latest` merges.

    ``current`` orders reports: by week (none is oldest), then file name, then line.
    """
    current = F.struct(file_week("file_name").alias("week"), "file_name", "line_no", *(columns or RECORD_COLUMNS))
    return records.where(names_permit()).select("PMT_ID", current.alias("current"), F.lit(1).cast("long").alias("reports"))


def latest(reports: DataFrame, *keys: str | Column) -> DataFrame:
    """Merge reports by ``keys``; the result can be merged again."""
    return reports.groupBy(*keys).agg(F.max("current").alias("current"), F.sum("reports").alias("reports"),
                                      F.min("current.week").alias("first_week"), F.max("current.week").alias("last_week"))


def current_permits(reports: DataFrame) -> DataFrame:
    """One row per permit: its current record, number of reports, first and last week."""
    merged = latest(reports, "PMT_ID")
    fields = [f for f in merged.schema["current"].dataType.names if f != "week"]
    return merged.select("PMT_ID", *[F.col(f"current.{f}").alias(f) for f in fields], "reports", "first_week", "last_week")


def update_register(records: DataFrame, store_root: str) -> DataFrame:
    """Take in the records of whole files and return the stored register.

    ``reports`` holds one row per permit and file, and ``unnamed`` the records that name no permit.  Both are
    replaced file by file; the register is then merged anew from ``reports``, so a stopped run is mended by the next.
    """
    spark = records.sparkSession
    reports_root, register_root = os.path.join(store_root, "reports"), os.path.join(store_root, "register")
    by_file = latest(permit_reports(records), "PMT_ID", F.col("current.file_name").alias("file_key"))
    write_partitions(by_file.select("PMT_ID", "current", "reports", "file_key"), reports_root, "file_key",
                     cluster_by="current.line_no")
    write_partitions(records.where(~names_permit()).withColumn("file_key", F.col("file_name")),
                     os.path.join(store_root, "unnamed"), "file_key", cluster_by="line_no")
    stored = spark.read.schema(by_file.select("PMT_ID", "current", "reports").schema).parquet(reports_root)
    current_permits(stored.select("PMT_ID", "current", "reports")).write.mode("overwrite").parquet(register_root)
    return spark.read.parquet(register_root)


def permit_register(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The current record of every permit, stored so that new weekly files update it."""
    return update_register(permit_records(spark, tables_dir), store_root or scratch_path(spark, "permit-register"))


def reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's permits were first reported so many weeks after the month's end.

    Negative lags are reports from before the month's end.  ``reported`` adds up the permits up to a lag and
    ``share`` is their part of the month's permits; it shows when a month is complete enough to use.
    """
    permits = current_permits(permit_reports(permit_records(spark, tables_dir), ["PMT_DATE"]))
    month = rules.permit_month("PMT_DATE")
    next_month = F.add_months(F.to_date(F.concat("permit_month", F.lit("01")), "yyyyMMdd"), 1)
    lags = (permits.select(month.alias("permit_month"), "first_week").where("permit_month is not null and first_week is not null")
            .groupBy("permit_month", F.floor(F.date_diff("first_week", next_month) / 7).cast("int").alias("lag_weeks"))
            .agg(F.count("*").alias("permits")))
    of_month = Window.partitionBy("permit_month")
    return (lags.withColumn("reported", F.sum("permits").over(of_month.orderBy("lag_weeks")))
            .withColumn("share", F.col("reported") / F.sum("permits").over(of_month)))


# Reference SQL (DuckDB) of the jobs above, over the input tables as views.

REGISTER_PARTS_SQL = f"""
    named AS (
        SELECT *, CASE WHEN regexp_matches(file_name, {Q.WEEKLY})
                       THEN CAST(try_strptime({Q.canonical_name('file_name')}, 'cm_orig_%Y_%m_%d') AS DATE) END AS week
        FROM permit_rows WHERE PMT_ID IS NOT NULL AND PMT_ID NOT IN {Q.NA_LIST}),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY PMT_ID
                      ORDER BY week DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST) AS place,
               count(*) OVER (PARTITION BY PMT_ID) AS reports,
               min(week) OVER (PARTITION BY PMT_ID) AS first_week, max(week) OVER (PARTITION BY PMT_ID) AS last_week
        FROM named),
    register AS (
        SELECT PMT_ID, file_name, line_no, PMT_STATUS, PMT_DATE, PMT_UNITS, SITE_JURIS, SITE_STATE,
               reports, first_week, last_week
        FROM ranked WHERE place = 1)"""

PERMIT_REGISTER_SQL = f"WITH {REGISTER_PARTS_SQL} SELECT * FROM register"

PERMIT_REPORTING_LAG_SQL = f"""
WITH {REGISTER_PARTS_SQL},
    months AS (SELECT {Q.permit_month()} AS permit_month, first_week FROM register WHERE first_week IS NOT NULL),
    lags AS (
        SELECT permit_month, CAST(floor(date_diff('day', CAST(strptime(permit_month || '01', '%Y%m%d') + INTERVAL 1 MONTH AS DATE),
                                                  first_week) / 7) AS INTEGER) AS lag_weeks, count(*) AS permits
        FROM months WHERE permit_month IS NOT NULL GROUP BY 1, 2)
SELECT permit_month, lag_weeks, permits,
       CAST(sum(permits) OVER (PARTITION BY permit_month ORDER BY lag_weeks) AS BIGINT) AS reported,
       sum(permits) OVER (PARTITION BY permit_month ORDER BY lag_weeks) / sum(permits) OVER (PARTITION BY permit_month) AS share
FROM lags"""
