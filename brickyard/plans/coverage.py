"""How far the vendor's permits can stand in for the survey, place by place and month by month.

``place_coverage`` compares the two sources over the months that a place reports.  ``nonresponse_estimates`` uses that
comparison to fill the months that it doesn't report, and ``month_nowcast`` says how many permits a recent month will have once
all late reports are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard import sqlparts as Q
from brickyard.functions import fields as rules
from brickyard.plans.register import REGISTER_PARTS_SQL, current_permits, permit_reports
from brickyard.plans.survey import survey_units
from brickyard.session import scratch_path
from brickyard.sources.tables import load_table, permit_records

PLACE = ["state_code", "place"]
PLACE_MONTH = [*PLACE, "survey_month"]


def surveyed_places(units: DataFrame) -> DataFrame:
    """``survey_units`` per place and month that reports any, from the survey's units in long form."""
    value = F.col("value").try_cast("bigint")
    return (units.select(F.coalesce("State_Code", "FIPS_State").alias("state_code"), F.trim(F.upper("Place_Name")).alias("place"),
                         F.col("Survey_Date").alias("survey_month"), value.alias("units"))
            .dropna().groupBy(*PLACE_MONTH).agg(F.sum("units").alias("survey_units")))


def vendor_places(permits: DataFrame, county_codes: DataFrame) -> DataFrame:
    """``permit_units`` per place and month, from one record per permit.

    Permits are added up before their state's code is looked up, so a state with many permits moves few rows.
    """
    fields = rules.jurisdiction_columns(permits.columns)
    x = rules.unit_count("PMT_UNITS")
    counted = F.when((rules.unit_group_of(x) != "unknown") & ~F.isnan(x) & (F.abs(x) != float("inf")), x)
    totals = (permits.select(fields["state"].alias("state"), F.trim(fields["jurisdiction"]).alias("place"),
                             rules.permit_month("PMT_DATE").alias("survey_month"), counted.alias("units"))
              .where("survey_month is not null").groupBy("state", "place", "survey_month")
              .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")))
    codes = county_codes.where("STATE is not null").groupBy(F.col("STATE").alias("state")).agg(F.min("STATEFP").alias("state_code"))
    return totals.join(codes, "state").groupBy(*PLACE_MONTH).agg(F.sum("units").alias("permit_units"))


def coverage(surveyed: DataFrame, vendor: DataFrame) -> DataFrame:
    """One row per surveyed place; a reported month without permits counts as 0 units of the vendor.

    ``ratio`` is null where the survey has no units, and ``correlation`` where either side is the same in all months.
    """
    both = surveyed.join(vendor, PLACE_MONTH, "left").withColumn("vendor_units", F.coalesce("permit_units", F.lit(0.0)))
    spread = F.stddev_pop("survey_units") * F.stddev_pop("vendor_units")
    sums = both.groupBy(*PLACE).agg(
        F.count("*").alias("months"), F.count("permit_units").alias("permit_months"), F.sum("survey_units").alias("survey_units"),
        F.sum("vendor_units").alias("permit_units"),
        F.when(spread > 0, F.covar_pop("survey_units", "vendor_units") / spread).alias("correlation"))
    ratio = F.when(F.col("survey_units") != 0, F.col("permit_units") / F.col("survey_units"))
    return sums.select(*PLACE, "months", "permit_months", "survey_units", "permit_units", ratio.alias("ratio"), "correlation")


def _both_sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    permits = current_permits(permit_reports(permit_records(spark, tables_dir)))
    return surveyed_places(survey_units(spark, tables_dir)), vendor_places(permits, load_table(spark, tables_dir, "county_codes"))


def place_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each surveyed place, how closely the vendor's permits follow the survey over the months."""
    return coverage(*_both_sources(spark, tables_dir))


def nonresponse_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that a surveyed place probably authorised in each month it did not report.

    The vendor's units of the month are divided by the place's ratio of vendor to survey units.
    """
    surveyed, vendor = _both_sources(spark, tables_dir)
    dates = survey_units(spark, tables_dir).select("Survey_Date").where("Survey_Date is not null").distinct()
    months = F.array(*[F.lit(r[0]) for r in dates.collect()]).cast("array<string>")  # as many as the survey has months
    missing = surveyed.groupBy(*PLACE).agg(F.collect_set("survey_month").alias("reported")) \
        .select(*PLACE, F.explode(F.array_except(months, "reported")).alias("survey_month"))
    rows = missing.join(coverage(surveyed, vendor).select(*PLACE, "ratio"), PLACE).join(vendor, PLACE_MONTH, "left")
    units = F.coalesce("permit_units", F.lit(0.0))
    return rows.select(*PLACE_MONTH, units.alias("permit_units"), "ratio",
                       F.when(F.col("ratio") != 0, units / F.col("ratio")).alias("estimated_units"))


def nowcast(weeks: DataFrame) -> DataFrame:
    """Expected permits per month from ``permit_month``, ``first_week`` and the ``permits`` first reported in that week.

    A month that is ``age_weeks`` past its end grows like the older months did from that age on.  Months that begin before the
    first or after the last week are left out, as their reports are not all there.  The table has a row per month and week at
    most, however many permits there are.
    """
    start = F.to_date(F.concat("permit_month", F.lit("01")), "yyyyMMdd")
    span = weeks.agg(F.min("first_week").alias("a"), F.max("first_week").alias("b")).first()
    if span["a"] is None:
        return weeks.sparkSession.createDataFrame([], "permit_month string, age_weeks int, reported long, estimate double, share double")

    def lag(week):
        return F.floor(F.date_diff(week, F.add_months(start, 1)) / 7).cast("int")

    lags = weeks.where(start.between(F.lit(span["a"]), F.lit(span["b"]))) \
        .select("permit_month", lag(F.col("first_week")).alias("lag"), lag(F.lit(span["b"])).alias("age"), "permits")
    months = lags.groupBy("permit_month", "age").agg(F.sum("permits").alias("reported"))
    oldest = months.agg(F.max("age")).first()[0]

    # At each age, what the older months had by then and a week later.
    ages = lags.select("lag", "permits", F.explode(F.sequence(F.col("lag") - 1, F.col("age") - 1)).alias("at"))
    before = F.sum(F.when(F.col("lag") <= F.col("at"), F.col("permits")))
    growth = ages.groupBy("at").agg((F.sum("permits") / before).alias("growth"))
    steps = months.where(F.col("age") < F.lit(oldest)).select("permit_month", F.explode(F.sequence("age", F.lit(oldest - 1))).alias("at")) \
        .join(growth, "at", "left").groupBy("permit_month").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("growth"))
    estimate = F.col("reported") * F.coalesce("growth", F.lit(1.0))
    return months.join(steps, "permit_month", "left").select(
        "permit_month", F.col("age").alias("age_weeks"), "reported", estimate.alias("estimate"), (F.col("reported") / estimate).alias("share"))


def month_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many permits each month will have once all late reports are in."""
    permits = current_permits(permit_reports(permit_records(spark, tables_dir), ["PMT_DATE"]))
    path = scratch_path(spark, "first-weeks")
    permits.select(rules.permit_month("PMT_DATE").alias("permit_month"), "first_week").dropna() \
        .groupBy("permit_month", "first_week").agg(F.count("*").alias("permits")).write.parquet(path)
    return nowcast(spark.read.parquet(path))


# Reference SQL (DuckDB) of the jobs above, over the input tables as views.

_SOURCES = f"""{REGISTER_PARTS_SQL},
    units AS (
        SELECT COALESCE(State_Code, FIPS_State) AS state_code, trim(upper(Place_Name)) AS place, Survey_Date AS survey_month,
               TRY_CAST(value AS BIGINT) AS units
        FROM survey_long WHERE measure = 'Units'),
    surveyed AS (
        SELECT state_code, place, survey_month, sum(units) AS survey_units FROM units
        WHERE state_code IS NOT NULL AND place IS NOT NULL AND survey_month IS NOT NULL AND units IS NOT NULL GROUP BY ALL),
    states AS (SELECT STATE AS state, min(STATEFP) AS state_code FROM county_codes WHERE STATE IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT upper({Q.na('SITE_STATE')}) AS state, trim(upper({Q.na('SITE_JURIS')})) AS place,
               {Q.permit_month()} AS survey_month, {Q.unit_count()} AS x FROM register),
    vendor AS (
        SELECT state_code, place, survey_month,
               COALESCE(sum(x) FILTER (WHERE {Q.unit_group_of('x')} <> 'unknown' AND isfinite(x)), 0.0) AS permit_units
        FROM counts JOIN states USING (state) WHERE survey_month IS NOT NULL GROUP BY ALL),
    reported AS (
        SELECT s.*, v.permit_units AS found, COALESCE(v.permit_units, 0.0) AS vendor_units
        FROM surveyed s LEFT JOIN vendor v USING (state_code, place, survey_month)),
    covered AS (
        SELECT state_code, place, count(*) AS months, count(found) AS permit_months,
               CAST(sum(survey_units) AS BIGINT) AS survey_units, sum(vendor_units) AS permit_units,
               CASE WHEN sum(survey_units) <> 0 THEN sum(vendor_units) / sum(survey_units) END AS ratio,
               CASE WHEN min(survey_units) < max(survey_units) AND min(vendor_units) < max(vendor_units)
                    THEN corr(survey_units, vendor_units) END AS correlation
        FROM reported GROUP BY ALL)"""

PLACE_COVERAGE_SQL = f"WITH {Q.survey_long()}, {_SOURCES} SELECT * FROM covered"

NONRESPONSE_ESTIMATES_SQL = f"""
WITH {Q.survey_long()}, {_SOURCES},
    months AS (SELECT DISTINCT Survey_Date AS survey_month FROM survey_long WHERE Survey_Date IS NOT NULL)
SELECT c.state_code, c.place, m.survey_month, COALESCE(v.permit_units, 0.0) AS permit_units, c.ratio,
       CASE WHEN c.ratio <> 0 THEN COALESCE(v.permit_units, 0.0) / c.ratio END AS estimated_units
FROM covered c CROSS JOIN months m
ANTI JOIN surveyed s ON s.state_code = c.state_code AND s.place = c.place AND s.survey_month = m.survey_month
LEFT JOIN vendor v ON v.state_code = c.state_code AND v.place = c.place AND v.survey_month = m.survey_month"""

MONTH_NOWCAST_SQL = f"""
WITH {REGISTER_PARTS_SQL},
    permits AS (
        SELECT permit_month, first_week, CAST(strptime(permit_month || '01', '%Y%m%d') AS DATE) AS start
        FROM (SELECT {Q.permit_month()} AS permit_month, first_week FROM register)
        WHERE permit_month IS NOT NULL AND first_week IS NOT NULL),
    span AS (SELECT min(first_week) AS a, max(first_week) AS b FROM permits),
    lags AS (
        SELECT permit_month, floor(date_diff('day', CAST(start + INTERVAL 1 MONTH AS DATE), first_week) / 7) AS lag,
               CAST(floor(date_diff('day', CAST(start + INTERVAL 1 MONTH AS DATE), b) / 7) AS INTEGER) AS age
        FROM permits, span WHERE start BETWEEN a AND b),
    months AS (SELECT permit_month, age, count(*) AS reported FROM lags GROUP BY ALL),
    growth AS (
        SELECT l, COALESCE(count(*) FILTER (WHERE lag <= l + 1) / NULLIF(count(*) FILTER (WHERE lag <= l), 0), 1.0) AS growth
        FROM lags, (SELECT unnest(range(min(age), max(age))) AS l FROM months) WHERE age > l GROUP BY l),
    estimates AS (
        SELECT permit_month, age, reported, reported * COALESCE((SELECT product(growth) FROM growth WHERE l >= age), 1.0) AS estimate
        FROM months)
SELECT permit_month, age AS age_weeks, reported, estimate, reported / estimate AS share FROM estimates"""
