"""Jobs over survey releases and county codes, and permit-to-survey comparisons.

``survey_lines`` holds release files as ``file_url, line_no, line`` rows;
:func:`brickyard.operators.survey.lines_of_files` builds the same layout from
stored files.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard import sqlparts as Q
from brickyard.functions import fields as rules
from brickyard.operators import listing as L
from brickyard.operators import survey as S
from brickyard.plans.fields import aligned_fields_view
from brickyard.session import scratch_path
from brickyard.sources.ledger import Ledger
from brickyard.sources.store import write_partitions
from brickyard.sources.tables import PERMIT_KEYS, load_table, permit_records

SURVEY_REGIONS = ["Midwest", "Northeast", "South", "West"]
RELEASE_FILE_PATTERN = r".*c\.txt$"


def survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "survey_lines")


def merged_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey file's id column names, merged from its two header lines."""
    return S.merged_headers(survey_lines(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.header_layouts(survey_lines(spark, tables_dir))


def long_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All survey records in long form: 12 rows per record."""
    return S.long_survey(survey_lines(spark, tables_dir))


def read_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Survey release files of a folder as wide records: id columns by name and 12 measures."""
    return S.survey_records(S.lines_of_files(spark, folder))


def survey_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.state_totals(long_survey(spark, tables_dir))


def survey_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported units in long form: 4 rows per record."""
    return S.long_survey(survey_lines(spark, tables_dir), ["Units"])


def pair_permits_with_survey(permits: DataFrame, units: DataFrame, use_fips: bool = False) -> DataFrame:
    """Permit rows paired with survey unit rows of the same place, unit group and month.

    Equality is exact (upper-cased place name, nothing trimmed) and null
    never matches.  Place names repeat across states and files, so a permit
    can pair with several survey rows; every pair is kept.  AQE picks the
    join strategy from runtime sizes and splits skewed keys.
    """
    s = units.select(
        F.upper("Place_Name").alias("_place"), F.col("unit_group").alias("_ug"),
        F.col("Survey_Date").alias("_month"), F.col("partition_key").alias("survey_file"),
        F.col("line_no").alias("survey_line"), "Place_Name",
        S.state_code(units).alias("survey_state_code"),
        F.coalesce("County_Code", "FIPS_County").alias("_county"), F.col("value").alias("survey_units"))
    cond = [(permits["jurisdiction"] == s["_place"]), (permits["unit_group"] == s["_ug"]),
            (permits["permit_month"] == s["_month"])]
    if use_fips:
        cond += [(permits["state_fips"] == s["survey_state_code"]), (permits["county_fips"] == s["_county"])]
    return permits.join(s, cond, "inner")


def permit_survey_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each permit paired with the survey unit rows of its place, unit group and month."""
    permits = aligned_fields_view(spark, tables_dir)
    pairs = pair_permits_with_survey(permits, survey_units(spark, tables_dir))
    return pairs.select("file_name", "line_no", "jurisdiction", "state", "unit_group", "permit_month",
                        "survey_file", "survey_line", "Place_Name", "survey_state_code", "survey_units")


def compare_to_survey(spark: SparkSession, tables_dir: str, use_fips: bool = True) -> DataFrame:
    """Permits joined to survey unit rows, optionally also on state and county codes."""
    permits = aligned_fields_view(spark, tables_dir)
    pairs = pair_permits_with_survey(permits, survey_units(spark, tables_dir), use_fips)
    return pairs.select("file_name", "line_no", "survey_file", "survey_line", "survey_units")


def permit_survey_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permit counts and units by place, month and unit group next to survey units.

    Both sides are aggregated to the join key before the join, so the join
    moves one row per group instead of one per permit.
    """
    permits = permit_records(spark, tables_dir)
    x = rules.unit_count("PMT_UNITS")
    ug = rules.unit_group_of(x)
    p = (permits.select(rules.jurisdiction_columns(permits.columns)["jurisdiction"].alias("jurisdiction"),
                        rules.permit_month("PMT_DATE").alias("permit_month"), ug.alias("unit_group"),
                        F.when((ug != "unknown") & ~F.isnan(x) & (F.abs(x) != float("inf")), x).alias("_x"))
         .where(F.col("permit_month").isNotNull())
         .groupBy("jurisdiction", "permit_month", "unit_group")
         .agg(F.count("*").alias("permit_count"),
              F.coalesce(F.sum("_x"), F.lit(0.0)).alias("units_total")))
    units = survey_units(spark, tables_dir)
    s = (units.groupBy(F.upper("Place_Name").alias("jurisdiction"), F.col("Survey_Date").alias("permit_month"),
                       "unit_group")
         .agg(F.sum(F.col("value").try_cast("bigint")).alias("survey_units")))
    return p.join(s, ["jurisdiction", "permit_month", "unit_group"], "left")


def unmatched_permit_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permit jurisdictions that equal no survey place name, with record counts and states."""
    permits = permit_records(spark, tables_dir)
    cols = rules.jurisdiction_columns(permits.columns)
    p = permits.select(cols["jurisdiction"].alias("jurisdiction"), cols["state"].alias("state"))
    places = S.survey_records(survey_lines(spark, tables_dir)).select(
        F.upper("Place_Name").alias("jurisdiction")).where(F.col("jurisdiction").isNotNull()).distinct()
    return (p.join(places, "jurisdiction", "left_anti")
            .groupBy("jurisdiction")
            .agg(F.count("*").alias("records"), F.sort_array(F.collect_set("state")).alias("states")))


def region_release_candidates(spark: SparkSession, tables_dir: str, root_url: str,
                              regions: list[str] | None = None) -> DataFrame:
    """File entries of the region pages directly under the root page."""
    regions = regions or SURVEY_REGIONS
    region_urls = [root_url + r + "/" for r in regions]
    entries = L.parse_listing(load_table(spark, tables_dir, "index_pages"))
    return entries.where(F.col("url").isin(region_urls) & (F.trim("size") != "-"))


def survey_release_ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          root_url: str = "https://survey-files.example.net/permits/") -> DataFrame:
    """Ingest new monthly survey releases listed on the region pages.

    New files match the release pattern and are not registered under
    ``survey_releases``.  Their lines are read, reshaped to long form and
    written one partition per release file; each key is registered after its
    write.  Returns the stored long rows of this run's files.
    """
    root = store_root or scratch_path(spark, "survey-ingest")
    ledger = Ledger.create(spark, os.path.join(root, "ledger"), load_table(spark, tables_dir, "partition_ledger"))
    entries = region_release_candidates(spark, tables_dir, root_url)
    matches = F.col("filename").rlike("^(?:" + RELEASE_FILE_PATTERN + ")")
    named = entries.where(matches)
    skipped = entries.agg(F.count_if(~matches)).first()[0]
    logging.getLogger(__name__).info("survey releases: %d listed names skipped by the pattern", skipped)
    candidates = ledger.unseen(named.select("file_url", F.col("filename").alias("partition_key")),
                               "survey_releases").checkpoint(eager=True)
    lines = survey_lines(spark, tables_dir).join(candidates.select("file_url"), "file_url", "left_semi")
    long_rows = S.long_survey(lines)
    table_root = os.path.join(root, "bps_survey_files")
    write_partitions(long_rows, table_root, "partition_key", sort_cols=["line_no"], cluster_by="line_no")
    schema = T.StructType([T.StructField("line_no", T.LongType())] +
                          [T.StructField(c, T.StringType()) for c in S.LONG_COLUMNS if c not in ("partition_key", "line_no")] +
                          [T.StructField("partition_key", T.StringType())])
    stored = spark.read.schema(schema).parquet(table_root)
    ledger.record(stored.select("partition_key").distinct(), "survey_releases")
    return stored.join(candidates.select("partition_key"), "partition_key", "left_semi").select(*S.LONG_COLUMNS)


def read_code_file(spark: SparkSession, paths: list[str] | str, infer_integers: bool = False,
                   sep: str = "|", file_key: str | None = None) -> DataFrame:
    """Read delimited county-code files with headers; ``file_key`` names a column for the file name.

    By default every column is text, so leading zeros stay.  With
    ``infer_integers`` a column whose every value is an optionally signed
    integer literal becomes bigint (one aggregate pass decides), as a
    type-inferring reader would do.
    """
    # Each file has its own header, so files are bound by column name.
    files = [spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false")
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
             .csv(path) for path in ([paths] if isinstance(paths, str) else paths)]
    if file_key:
        files = [f.select(F.col("_metadata.file_name").alias(file_key), *f.columns) for f in files]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), files)
    if not infer_integers:
        return df
    checks = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(r"^[+-]?\d+$")).alias(c)
                      for c in df.columns]).first()
    return df.select(*[F.col(c).cast("bigint").alias(c) if checks[c] == 0 else F.col(c) for c in df.columns])


def ingest_code_files(spark: SparkSession, paths: list[str] | str, store_root: str) -> DataFrame:
    """Store county-code files as text, one partition per file key; return the stored table."""
    keyed = read_code_file(spark, paths, file_key="partition_key")
    table_root = os.path.join(store_root, "cousub_fips")
    write_partitions(keyed, table_root, "partition_key")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in keyed.columns[1:]] +
                          [T.StructField("partition_key", T.StringType())])
    return spark.read.schema(schema).parquet(table_root).select(*keyed.columns)


def permit_county_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County name of each permit from its state and county FIPS codes (exact text match).

    The code table is deduplicated to one row per (state, county) before a
    left join, so no permit is lost or repeated.
    """
    permits = permit_records(spark, tables_dir)
    cols = rules.jurisdiction_columns(permits.columns)
    p = permits.select(*PERMIT_KEYS, cols["state_fips"].alias("state_fips"), cols["county_fips"].alias("county_fips"))
    counties = (load_table(spark, tables_dir, "county_codes")
                .groupBy(F.col("STATEFP").alias("state_fips"), F.col("COUNTYFP").alias("county_fips"))
                .agg(F.min("COUNTYNAME").alias("county_name")))
    return p.join(counties, ["state_fips", "county_fips"], "left").select(
        *PERMIT_KEYS, "state_fips", "county_fips", "county_name")


# Reference SQL (DuckDB) of the jobs above, over the input tables as views.

_LONG_COLUMNS = ", ".join(S.LONG_COLUMNS)

MELT_SURVEY_SQL = f"WITH {Q.survey_long()} SELECT {_LONG_COLUMNS} FROM survey_long"

MERGE_HEADER_SQL = f"""
WITH {Q.survey_long()}
SELECT {Q.file_name('file_url')} AS partition_key, names AS id_columns FROM sl_layout"""

SURVEY_HEADER_LAYOUTS_SQL = f"""
WITH {Q.survey_long()}
SELECT array_to_string(names, ',') AS layout, count(*) AS files,
       min({Q.file_name('file_url')} COLLATE "C") AS first_file, max({Q.file_name('file_url')} COLLATE "C") AS last_file
FROM sl_layout GROUP BY 1"""

SURVEY_STATE_TOTALS_SQL = f"""
WITH {Q.survey_long()}
SELECT COALESCE(State_Code, FIPS_State) AS state_code, Survey_Date, unit_group, measure,
       count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS null_count,
       sum(TRY_CAST(value AS BIGINT)) AS total
FROM survey_long GROUP BY 1, 2, 3, 4"""

_PERMIT_FIELDS = f"""
    permits AS (
        SELECT file_name, line_no, {Q.jurisdiction_fields()}, {Q.permit_month()} AS permit_month,
               {Q.unit_group()} AS unit_group
        FROM permit_rows)"""

PERMIT_SURVEY_COMPARISON_SQL = f"""
WITH {Q.survey_long()}, {_PERMIT_FIELDS}
SELECT p.file_name, p.line_no, p.jurisdiction, p.state, p.unit_group, p.permit_month,
       s.partition_key AS survey_file, s.line_no AS survey_line, s.Place_Name,
       COALESCE(s.State_Code, s.FIPS_State) AS survey_state_code, s.value AS survey_units
FROM permits p JOIN survey_long s
  ON p.jurisdiction = upper(s.Place_Name) AND p.unit_group = s.unit_group AND p.permit_month = s.Survey_Date
WHERE s.measure = 'Units'"""

COMPARE_TO_SURVEY_SQL = f"""
WITH {Q.survey_long()}, {_PERMIT_FIELDS}
SELECT p.file_name, p.line_no, s.partition_key AS survey_file, s.line_no AS survey_line, s.value AS survey_units
FROM permits p JOIN survey_long s
  ON p.jurisdiction = upper(s.Place_Name) AND p.unit_group = s.unit_group AND p.permit_month = s.Survey_Date
 AND p.state_fips = COALESCE(s.State_Code, s.FIPS_State) AND p.county_fips = COALESCE(s.County_Code, s.FIPS_County)
WHERE s.measure = 'Units'"""

PERMIT_SURVEY_TOTALS_SQL = f"""
WITH {Q.survey_long()},
    x AS (SELECT upper({Q.na('SITE_JURIS')}) AS jurisdiction, {Q.permit_month()} AS permit_month,
                 {Q.unit_count()} AS x FROM permit_rows),
    g AS (SELECT jurisdiction, permit_month, {Q.unit_group_of('x')} AS unit_group, x FROM x
          WHERE permit_month IS NOT NULL),
    p AS (SELECT jurisdiction, permit_month, unit_group, count(*) AS permit_count,
                 COALESCE(sum(x) FILTER (WHERE unit_group <> 'unknown' AND isfinite(x)), 0.0) AS units_total
          FROM g GROUP BY 1, 2, 3),
    s AS (SELECT upper(Place_Name) AS jurisdiction, Survey_Date AS permit_month, unit_group,
                 sum(TRY_CAST(value AS BIGINT)) AS survey_units
          FROM survey_long WHERE measure = 'Units' GROUP BY 1, 2, 3)
SELECT p.*, s.survey_units FROM p LEFT JOIN s USING (jurisdiction, permit_month, unit_group)"""

UNMATCHED_PERMIT_PLACES_SQL = f"""
WITH {Q.survey_long()},
    places AS (SELECT DISTINCT upper(Place_Name) AS jurisdiction FROM survey_long WHERE Place_Name IS NOT NULL),
    p AS (SELECT {Q.jurisdiction_fields()} FROM permit_rows)
SELECT jurisdiction, count(*) AS records, list_sort(list_distinct(list(state))) AS states
FROM p WHERE jurisdiction NOT IN (SELECT jurisdiction FROM places) GROUP BY jurisdiction"""

PERMIT_FIPS_ENRICHMENT_SQL = f"""
WITH p AS (SELECT file_name, line_no, {Q.jurisdiction_fields()} FROM permit_rows),
    c AS (SELECT STATEFP, COUNTYFP, min(COUNTYNAME) AS county_name FROM county_codes GROUP BY 1, 2)
SELECT p.file_name, p.line_no, p.state_fips, p.county_fips, c.county_name
FROM p LEFT JOIN c ON p.state_fips = c.STATEFP AND p.county_fips = c.COUNTYFP"""

SURVEY_RELEASE_INGEST_SQL = f"""
WITH {Q.listing_entries()},
    cand AS (
        SELECT file_url, filename FROM entries
        WHERE url IN ('https://survey-files.example.net/permits/Midwest/',
                      'https://survey-files.example.net/permits/Northeast/',
                      'https://survey-files.example.net/permits/South/',
                      'https://survey-files.example.net/permits/West/')
          AND trim(size) <> '-' AND regexp_matches(filename, '^(?:.*c\\.txt$)')
          AND filename NOT IN (SELECT partition_key FROM partition_ledger WHERE source = 'survey_releases')),
    lines AS (SELECT * FROM survey_lines WHERE file_url IN (SELECT file_url FROM cand)),
    {Q.survey_long('lines')}
SELECT {_LONG_COLUMNS} FROM survey_long"""
