"""Jobs over file listings, index pages, key registries and transfer logs.

Inputs are tables of a tables folder: ``drop_listing`` (``path,
modification_time, length`` of the vendor drop folders), ``partition_ledger``
(registered keys per source), ``index_pages`` (stored HTML directory pages of
the survey site) and ``transfer_log`` (file-transfer results).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard import sqlparts as Q
from brickyard.functions import names as N
from brickyard.functions.cells import file_name_of
from brickyard.operators import catalog as C
from brickyard.operators import listing as L
from brickyard.session import scratch_path
from brickyard.sources.ledger import Ledger
from brickyard.sources.tables import load_table

SURVEY_ROOT_URL = "https://survey-files.example.net/permits/"
MONTHLY_RELEASE_NAME = r"\A[a-z]{2}[0-9]{2}(0[1-9]|1[0-2])c\.txt\z"
SURVEY_RELEASE_NAME = r"^[a-z]{2}\d{4}[a-z]\.txt$"


def drop_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "drop_listing")


def registered_keys(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return (load_table(spark, tables_dir, "partition_ledger")
            .where(F.col("source") == source).select("partition_key"))


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_listing(spark, tables_dir).select(file_name_of("path").alias("file_name")).distinct()


def canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, canonical`` for every distinct listed file name."""
    return file_names(spark, tables_dir).select("file_name", N.canonical_name("file_name").alias("canonical"))


def safe_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, safe_key`` for every distinct listed file name."""
    return file_names(spark, tables_dir).select("file_name", N.sanitize_key("file_name").alias("safe_key"))


def key_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition_key, file_date`` for every distinct registered key."""
    keys = load_table(spark, tables_dir, "partition_ledger").select("partition_key").distinct()
    return keys.select("partition_key", N.file_date("partition_key").alias("file_date"))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the drop folders: canonical key, path, modification time, size."""
    return C.manifest(drop_listing(spark, tables_dir))


def permit_file_filter(spark: SparkSession, tables_dir: str, pattern: str = C.PERMIT_FILE_PATTERN) -> DataFrame:
    """Which listed paths the permit file pattern keeps."""
    return C.filter_files(drop_listing(spark, tables_dir), pattern)


def release_sets(spark: SparkSession, tables_dir: str, prefix: str = C.VENDOR_PREFIX) -> DataFrame:
    """Vendor file names routed to permit, imputation and issued-date sets."""
    return C.classify_releases(drop_listing(spark, tables_dir), prefix)


def new_permit_keys(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Permit file keys in the drop folders that are not registered yet.

    The registry is seeded from ``partition_ledger``; the new keys are
    checkpointed and then appended to it, so each key is ingested once.
    """
    root = store_root or scratch_path(spark, "new-partitions")
    ledger = Ledger.create(spark, os.path.join(root, "ledger"), load_table(spark, tables_dir, "partition_ledger"))
    candidates = C.candidate_files(drop_listing(spark, tables_dir))
    new = C.unseen_keys(candidates, ledger.keys("cm_raw_files")).checkpoint(eager=True)
    ledger.record(new, "cm_raw_files")
    return new


def next_permit_batch(spark: SparkSession, tables_dir: str, batch_size: int = 4) -> DataFrame:
    """The next batch of at most ``batch_size`` new permit files per drop folder."""
    candidates = C.candidate_files(drop_listing(spark, tables_dir))
    known = registered_keys(spark, tables_dir, "cm_raw_files")
    return C.next_batch(candidates, known, batch_size).select(
        "folder", "file_path", "file_name", "partition_name", F.col("batch_rank").cast("int"))


def permit_key_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permit keys to add to (listed, not registered) or remove from the registry."""
    wanted = C.candidate_files(drop_listing(spark, tables_dir)).select(
        F.col("partition_name").alias("partition_key"))
    return C.key_diff(wanted, registered_keys(spark, tables_dir, "cm_raw_files"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permit keys delivered more than once, with first and last delivery."""
    return C.redeliveries(C.candidate_files(drop_listing(spark, tables_dir)))


def listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every stored index page."""
    return L.parse_listing(load_table(spark, tables_dir, "index_pages"))


def listing_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.split_listing(listing_entries(spark, tables_dir))


def survey_site_files(spark: SparkSession, tables_dir: str, root_url: str = SURVEY_ROOT_URL) -> DataFrame:
    """Every file reachable from the survey site's root page."""
    return L.flatten_tree(load_table(spark, tables_dir, "index_pages"), root_url)


def survey_folder_files(spark: SparkSession, tables_dir: str, folders: list[str] | None = None,
                        root_url: str = SURVEY_ROOT_URL) -> DataFrame:
    """Files under chosen folders of the survey site, on their own pages and on all levels below.

    ``recursive`` tells the two listings apart.  By default the Midwest and county folders are listed.
    """
    pages = load_table(spark, tables_dir, "index_pages")
    listed = [L.folder_files(pages, root_url, folders or ["Midwest/", "County/"], recursive)
              .select(F.lit(recursive).alias("recursive"), "folder", "parent_url", "filename", "file_url")
              for recursive in (False, True)]
    return listed[0].union(listed[1])


def survey_release_gaps(spark: SparkSession, tables_dir: str, root_url: str = SURVEY_ROOT_URL) -> DataFrame:
    """Months without a stored survey release, and whether the survey site lists one to fetch.

    A region's months run from its own first release, stored or listed, to the latest of any region.
    """
    stored = registered_keys(spark, tables_dir, "survey_releases").select(F.col("partition_key").alias("filename"))
    listed = survey_site_files(spark, tables_dir, root_url).select("filename")
    name = F.col("filename")
    year = F.substring(name, 3, 2).cast("int")
    month = F.make_date(year + F.when(year >= 50, 1900).otherwise(2000), F.substring(name, 5, 2).cast("int"), F.lit(1))
    releases = (stored.select("filename", F.lit(True).alias("is_stored"))
                .union(listed.select("filename", F.lit(False)))
                .where(name.rlike(MONTHLY_RELEASE_NAME))
                .groupBy(F.substring(name, 1, 2).alias("region"), month.alias("date"))
                .agg(F.max("is_stored").alias("is_stored"), F.count_if(~F.col("is_stored")).alias("listings")))
    latest = releases.agg(F.max("date").alias("latest"))
    spans = releases.groupBy("region").agg(F.min("date").alias("first")).join(latest, F.lit(True))
    months = spans.select("region", F.explode(F.expr("sequence(first, latest, interval 1 month)")).alias("date"))
    gaps = months.join(releases, ["region", "date"], "left").where(~F.coalesce("is_stored", F.lit(False)))
    return gaps.select("region", F.date_format("date", "yyyyMM").alias("month"),
                       F.concat("region", F.date_format("date", "yyMM"), F.lit("c.txt")).alias("filename"),
                       (F.coalesce("listings", F.lit(0)) > 0).alias("listed"))


def survey_file_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region, period and kind cut from each listed survey file name."""
    names = (listing_entries(spark, tables_dir).where(F.trim("size") != "-")
             .select("filename").distinct())
    return names.select("filename", *N.parse_filename("filename", N.SURVEY_NAME_FIELDS))


def survey_release_catalog(spark: SparkSession, tables_dir: str, root_url: str = SURVEY_ROOT_URL) -> DataFrame:
    """Survey releases reachable from the root page, by region and file kind."""
    files = survey_site_files(spark, tables_dir, root_url).where(F.col("filename").rlike(SURVEY_RELEASE_NAME))
    parts = files.select("file_url", *N.parse_filename("filename", N.SURVEY_NAME_FIELDS))
    return (parts.groupBy("region", "kind")
            .agg(F.countDistinct("file_url").alias("files"),
                 F.min("period").alias("first_period"), F.max("period").alias("last_period")))


def redacted_transfer_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer logs with HTTP Basic credentials masked."""
    log = load_table(spark, tables_dir, "transfer_log")
    return log.select("run_id", N.redact_credentials("stdout").alias("stdout_clean"),
                      N.redact_credentials("stderr").alias("stderr_clean"))


def failed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed transfers with credential-free error output."""
    log = load_table(spark, tables_dir, "transfer_log")
    return log.where(F.col("returncode") != 0).select(
        "run_id", "started_at", "returncode", "error", N.redact_credentials("stderr").alias("stderr_clean"))


# Reference SQL (DuckDB) of the jobs above, over the input tables as views.

_NAMES = f"(SELECT DISTINCT {Q.file_name('path')} AS file_name FROM drop_listing)"

CANONICAL_NAME_SQL = f"SELECT file_name, {Q.canonical_name('file_name')} AS canonical FROM {_NAMES}"

SANITIZE_KEY_SQL = f"""
SELECT file_name, left(regexp_replace(regexp_replace(regexp_replace(file_name, '[<>:"/\\\\|?*;=]', '_', 'g'),
                                                     '\\s+', '_', 'g'), '^[ ._]+|[ ._]+$', '', 'g'), 255) AS safe_key
FROM {_NAMES}"""

FILTER_FILES_SQL = f"""
SELECT DISTINCT path AS file_path, {Q.file_name('path')} AS file_name,
       regexp_matches({Q.file_name('path')}, '(?i)^(?:{C.PERMIT_FILE_PATTERN})') AS kept
FROM drop_listing"""

CLASSIFY_RELEASES_SQL = f"""
SELECT file_name, CASE
    WHEN regexp_full_match(file_name, 'acme-wk-\\d{{4}}-\\d+\\.csv') THEN 'permits'
    WHEN regexp_full_match(file_name, 'acme-wk-permit-imputations-\\d{{4}}-\\d+\\.csv') THEN 'imputations'
    WHEN regexp_full_match(file_name, 'acme-wk_issued-dates-\\d{{4}}-\\d{{2}}-\\d{{2}}\\.csv') THEN 'issued_dates'
    END AS kind
FROM {_NAMES}
WHERE regexp_full_match(file_name, 'acme-wk-\\d{{4}}-\\d+\\.csv|acme-wk-permit-imputations-\\d{{4}}-\\d+\\.csv|acme-wk_issued-dates-\\d{{4}}-\\d{{2}}-\\d{{2}}\\.csv')"""

_MANIFEST = f"""
    manifest AS (
        SELECT DISTINCT {Q.canonical_name(Q.file_name('path'))} AS partition_name, path AS file_path,
               modification_time AS last_modified, length AS file_size
        FROM drop_listing
        WHERE length > 0 AND NOT starts_with({Q.file_name('path')}, '_')
          AND NOT starts_with({Q.file_name('path')}, '.')),
    candidates AS (
        SELECT * FROM manifest
        WHERE regexp_matches({Q.file_name('file_path')}, '(?i)^(?:{C.PERMIT_FILE_PATTERN})')
          AND partition_name IS NOT NULL),
    known AS (SELECT partition_key FROM partition_ledger WHERE source = 'cm_raw_files')"""

LIST_FILES_SQL = f"WITH {_MANIFEST} SELECT * FROM manifest"

NEW_PARTITIONS_SQL = f"""
WITH {_MANIFEST}
SELECT DISTINCT partition_name AS partition_key FROM candidates
WHERE partition_name NOT IN (SELECT partition_key FROM known)"""

NEXT_BATCH_SQL = f"""
WITH {_MANIFEST},
    new_files AS (
        SELECT {Q.folder('file_path')} AS folder, file_path, {Q.file_name('file_path')} AS file_name, partition_name
        FROM candidates WHERE partition_name NOT IN (SELECT partition_key FROM known)),
    ranked AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY folder ORDER BY file_name COLLATE "C", file_path COLLATE "C")
                       AS INTEGER) AS batch_rank
        FROM new_files)
SELECT * FROM ranked WHERE batch_rank <= 4"""

SYNC_PARTITIONS_SQL = f"""
WITH {_MANIFEST},
    wanted AS (SELECT DISTINCT partition_name AS partition_key FROM candidates),
    existing AS (SELECT DISTINCT partition_key FROM known)
SELECT partition_key, 'add' AS action FROM wanted WHERE partition_key NOT IN (SELECT partition_key FROM existing)
UNION ALL
SELECT partition_key, 'remove' AS action FROM existing WHERE partition_key NOT IN (SELECT partition_key FROM wanted)"""

REDELIVERED_FILES_SQL = f"""
WITH {_MANIFEST}
SELECT partition_name AS partition_key, count(DISTINCT file_path) AS deliveries,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen,
       list_sort(list_distinct(list(file_size))) AS sizes
FROM candidates GROUP BY partition_name HAVING count(DISTINCT file_path) >= 2"""

FILE_DATE_SQL = """
WITH k AS (SELECT DISTINCT partition_key FROM partition_ledger),
    p AS (SELECT partition_key,
                 regexp_extract(partition_key, '(\\d{4}_\\d{2}_\\d{2})', 1) AS full_date,
                 TRY_CAST(regexp_extract(partition_key, '(\\d{4})_(\\d{2})', 1) AS INTEGER) AS y,
                 TRY_CAST(regexp_extract(partition_key, '(\\d{4})_(\\d{2})', 2) AS INTEGER) AS w
          FROM k)
SELECT partition_key, CASE
    WHEN full_date <> '' THEN CAST(try_strptime(full_date, '%Y_%m_%d') AS DATE)
    WHEN y IS NULL THEN NULL
    WHEN w = 0 THEN CAST(make_date(y, 1, 1) - (isodow(make_date(y, 1, 1)) - 1) * INTERVAL 1 DAY AS DATE)
    WHEN w <= 53 THEN CAST(make_date(y, 1, 1) + ((8 - isodow(make_date(y, 1, 1))) % 7) * INTERVAL 1 DAY
                           + (w - 1) * INTERVAL 7 DAY AS DATE)
    END AS file_date
FROM p"""

REDACT_CREDENTIALS_SQL = """
SELECT run_id,
       CASE WHEN stdout IS NULL OR stdout = '' THEN 'No output'
            ELSE regexp_replace(stdout, 'Authorization: Basic [A-Za-z0-9+/=]+', 'Authorization: Basic ***REDACTED***', 'g')
       END AS stdout_clean,
       CASE WHEN stderr IS NULL OR stderr = '' THEN 'No output'
            ELSE regexp_replace(stderr, 'Authorization: Basic [A-Za-z0-9+/=]+', 'Authorization: Basic ***REDACTED***', 'g')
       END AS stderr_clean
FROM transfer_log"""

FAILED_TRANSFERS_SQL = """
SELECT run_id, started_at, returncode, error,
       CASE WHEN stderr IS NULL OR stderr = '' THEN 'No output'
            ELSE regexp_replace(stderr, 'Authorization: Basic [A-Za-z0-9+/=]+', 'Authorization: Basic ***REDACTED***', 'g')
       END AS stderr_clean
FROM transfer_log WHERE returncode <> 0"""

PARSE_LISTING_SQL = f"WITH {Q.listing_entries()} SELECT url, type, filename, file_url, last_modified, size FROM entries"

SPLIT_LISTING_SQL = f"""
WITH {Q.listing_entries()}
SELECT url, filename, CASE WHEN trim(size) = '-' THEN 'folder' ELSE 'file' END AS kind FROM entries"""

PARSE_FILENAME_SQL = f"""
WITH {Q.listing_entries()},
    n AS (SELECT DISTINCT filename, replace(filename, '.txt', '') AS s FROM entries WHERE trim(size) <> '-')
SELECT filename, s[1:2] AS region, CASE WHEN length(s) > 3 THEN s[3:length(s)-1] ELSE '' END AS period,
       CASE WHEN length(s) > 0 THEN s[length(s):length(s)] ELSE '' END AS kind
FROM n"""

_TREE = f"""
    {Q.listing_entries()},
    pages(url, depth) AS (
        SELECT '{SURVEY_ROOT_URL}', 0
        UNION ALL
        SELECT e.file_url, p.depth + 1 FROM entries e JOIN pages p ON e.url = p.url
        WHERE trim(e.size) = '-' AND e.file_url IN (SELECT url FROM index_pages) AND p.depth < 32),
    reached AS (SELECT url, min(depth) AS depth FROM pages GROUP BY url),
    tree AS (
        SELECT e.url AS parent_url, e.file_url, e.filename, CAST(r.depth AS INTEGER) AS depth
        FROM entries e JOIN reached r ON e.url = r.url WHERE trim(e.size) <> '-')"""

FLATTEN_TREE_SQL = f"WITH RECURSIVE {_TREE} SELECT * FROM tree"

SURVEY_FOLDER_FILES_SQL = f"""
WITH RECURSIVE {Q.listing_entries()},
    chosen AS (SELECT filename AS folder, file_url AS url FROM entries
               WHERE url = '{SURVEY_ROOT_URL}' AND trim(size) = '-' AND filename IN ('Midwest/', 'County/')),
    below(folder, url) AS (
        SELECT folder, url FROM chosen
        UNION
        SELECT b.folder, e.file_url FROM entries e JOIN below b ON e.url = b.url WHERE trim(e.size) = '-'),
    pages AS (SELECT DISTINCT false AS recursive, folder, url FROM chosen
              UNION ALL SELECT true, folder, url FROM below)
SELECT recursive, folder, e.url AS parent_url, filename, file_url
FROM pages p JOIN entries e ON e.url = p.url WHERE trim(e.size) <> '-'"""

SURVEY_RELEASE_CATALOG_SQL = f"""
WITH RECURSIVE {_TREE},
    f AS (SELECT file_url, replace(filename, '.txt', '') AS s FROM tree
          WHERE regexp_full_match(filename, '[a-z]{{2}}\\d{{4}}[a-z]\\.txt'))
SELECT s[1:2] AS region, s[length(s):length(s)] AS kind, count(DISTINCT file_url) AS files,
       min(s[3:length(s)-1]) AS first_period, max(s[3:length(s)-1]) AS last_period
FROM f GROUP BY 1, 2"""
