"""Jobs that derive the versioned permit fields from raw permit records.

Each job takes ``(spark, tables_dir)``: the folder holding the input tables
(``permit_rows``, ``model_versions``, ...).  Jobs that store tables take a
``store_root``; when it is not given, a fresh folder under the session's
checkpoint root is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard import sqlparts as Q
from brickyard.functions import fields as rules
from brickyard.operators import imputation
from brickyard.operators import versions as V
from brickyard.session import scratch_path
from brickyard.sources.store import write_partitions
from brickyard.sources.tables import PERMIT_KEYS, load_table, permit_records


def _root(spark: SparkSession, store_root: str | None, name: str) -> str:
    return store_root or scratch_path(spark, name)


def permit_month_table(spark: SparkSession, tables_dir: str, mode: str = "coerce") -> DataFrame:
    """``file_name, line_no, permit_month`` (yyyyMM) per permit record."""
    return permit_records(spark, tables_dir).select(
        *PERMIT_KEYS, rules.permit_month("PMT_DATE", mode).alias("permit_month"))


def unit_group_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, unit_group`` per permit record."""
    return permit_records(spark, tables_dir).select(*PERMIT_KEYS, rules.unit_group().alias("unit_group"))


def jurisdiction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, jurisdiction, state, state_fips, county_fips`` per permit record."""
    permits = permit_records(spark, tables_dir)
    cols = rules.jurisdiction_columns(permits.columns)
    return permits.select(*PERMIT_KEYS, *[c.alias(n) for n, c in cols.items()])


def permit_dwellings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, permit_dwellings`` per permit record."""
    return permit_records(spark, tables_dir).select(
        *PERMIT_KEYS, rules.permit_dwellings().alias("permit_dwellings"))


def active_field_versions(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    return V.active_versions(load_table(spark, tables_dir, "model_versions"))


def model_combinations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of active field versions with its label."""
    combos = V.combinations(active_field_versions(spark, tables_dir))
    fields = V.COMBINATION_FIELDS
    schema = T.StructType([T.StructField("model_combo", T.StringType())] +
                          [T.StructField(f"{f}_version", T.StringType()) for f in fields])
    rows = [(V.combination_label(c), *[c[f] for f in fields]) for c in combos]
    return spark.createDataFrame(rows, schema)


def store_derived_tables(permits: DataFrame, active: dict[str, list[str]], store_root: str,
                         keys: list[str]) -> dict[tuple[str, str], str]:
    """Write one table per field and version, ``cm_models_<field>_<version>``.

    Each table holds the keys, the version's outputs and ``<field>_version``.
    Each write is a narrow projection of the scan (no shuffle); the writes
    run as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    paths = {(f, v): os.path.join(store_root, f"cm_models_{f}_{v}") for f in sorted(active) for v in active[f]}

    def write(item):
        (field, version), path = item
        V.derived_table(permits, field, version, keys).write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(paths)))) as pool:
        list(pool.map(write, paths.items()))
    return paths


def versioned_outputs_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every active version of each field model over all permits, outputs as a map.

    Stores each version's derived table, then returns one row per record and
    active version: ``file_name, line_no, field_name, version, outputs``.
    """
    root = _root(spark, store_root, "versioned-models")
    permits = permit_records(spark, tables_dir)
    active = active_field_versions(spark, tables_dir)
    store_derived_tables(permits, active, root, PERMIT_KEYS)
    return V.apply_versioned_models(permits, active, PERMIT_KEYS)


def imputed_dwellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwelling count of every permit; those without a usable one take it from a similar permit of their file."""
    return V.derived_table(permit_records(spark, tables_dir), "permit_dwellings", imputation.VERSION, PERMIT_KEYS)


ALIGNED_COLUMNS = ["file_name", "line_no", "model_combo", "jurisdiction", "state", "state_fips",
                   "county_fips", "permit_dwellings", "permit_month", "unit_group",
                   "jurisdiction_version", "permit_dwellings_version", "permit_month_version",
                   "unit_group_version"]

ALIGNED_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] +
    [T.StructField(c, T.StringType()) for c in ALIGNED_COLUMNS if c not in ("line_no", "model_combo", "file_name")] +
    [T.StructField("model_combo", T.StringType()), T.StructField("file_name", T.StringType())])


def aligned_fields(permits: DataFrame, active: dict[str, list[str]]) -> DataFrame:
    return V.aligned_fields(permits, active, PERMIT_KEYS).select(*ALIGNED_COLUMNS)


def aligned_permit_fields(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Month, unit group, jurisdiction and dwellings of every permit under each
    active model combination, side by side.

    Stores each field's derived table per version and the aligned table
    partitioned by combination and file key; returns the stored aligned table.
    All fields come from one projection of one scan, so aligning them needs
    no join.
    """
    root = _root(spark, store_root, "aligned-fields")
    permits = permit_records(spark, tables_dir)
    active = active_field_versions(spark, tables_dir)
    store_derived_tables(permits, active, root, PERMIT_KEYS)
    aligned_root = os.path.join(root, "cm_aggregate_model_combinations")
    write_partitions(aligned_fields(permits, active), aligned_root, ["model_combo", "file_name"],
                     sort_cols=["line_no"], cluster_by="line_no")
    return spark.read.schema(ALIGNED_SCHEMA).parquet(aligned_root).select(*ALIGNED_COLUMNS)


def aligned_fields_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned fields computed on the fly, without storing anything."""
    return aligned_fields(permit_records(spark, tables_dir), active_field_versions(spark, tables_dir))


def align_derived_tables(jurisdiction: DataFrame, dwellings: DataFrame, month: DataFrame,
                         unit_group: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Inner-join the four derived field tables of one combination on the row key.

    Tables stored in buckets of that key (``brickyard.sources.store.write_bucketed``) are joined without a shuffle.
    """
    keys = keys or ["partition_key", "row_id"]
    out = V.align_tables([jurisdiction, dwellings, month, unit_group], keys)
    return out.select(*keys, "jurisdiction", "state", "state_fips", "county_fips",
                      "permit_dwellings", "permit_month", "unit_group")


def combination_key_sync(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Model-combination keys to add to or remove from the key registry.

    The registry is seeded from the ``partition_ledger`` table, the diff is
    computed against it and then applied: only registry rows change, never
    stored data.  The diff is checkpointed first so the returned rows do not
    change once the registry has been updated.
    """
    from brickyard.operators.catalog import key_diff
    from brickyard.sources.ledger import Ledger
    root = _root(spark, store_root, "combination-sync")
    ledger = Ledger.create(spark, os.path.join(root, "ledger"), load_table(spark, tables_dir, "partition_ledger"))
    wanted = model_combinations_table(spark, tables_dir).select(F.col("model_combo").alias("partition_key"))
    diff = key_diff(wanted, ledger.keys("model_combinations")).checkpoint(eager=True)
    ledger.apply_diff(diff, "model_combinations")
    return diff


# Reference SQL (DuckDB) of the jobs above, over the input tables as views.

PERMIT_MONTH_SQL = f"SELECT file_name, line_no, {Q.permit_month()} AS permit_month FROM permit_rows"

UNIT_GROUP_SQL = f"SELECT file_name, line_no, {Q.unit_group()} AS unit_group FROM permit_rows"

JURISDICTION_SQL = f"SELECT file_name, line_no, {Q.jurisdiction_fields()} FROM permit_rows"

PERMIT_DWELLINGS_SQL = f"SELECT file_name, line_no, {Q.dwellings()} AS permit_dwellings FROM permit_rows"

IMPUTED_DWELLINGS_SQL = f"""
WITH counted AS (SELECT file_name, line_no, {Q.blank('EXTRACTED_DESCRIPTION')} AS kind, {Q.unit_count()} AS n FROM permit_rows),
    marked AS (SELECT *, CASE WHEN {Q.unit_group_of('n')} <> 'unknown' AND isfinite(n) THEN {{'line': line_no, 'n': n}} END AS known FROM counted),
    donors AS (SELECT *, COALESCE(
        last_value(known IGNORE NULLS) OVER (PARTITION BY file_name, kind ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        first_value(known IGNORE NULLS) OVER (PARTITION BY file_name, kind ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        ) AS donor FROM marked)
SELECT file_name, line_no, COALESCE(known.n, donor.n) AS permit_dwellings, CASE WHEN known IS NULL THEN donor.line END AS donor_line,
       'v0.0.3' AS permit_dwellings_version
FROM donors"""

_ACTIVE_VERSIONS = """
    active AS (SELECT DISTINCT field_name, version FROM model_versions
               WHERE active AND field_name IN ('jurisdiction', 'permit_dwellings', 'permit_month', 'unit_group')),
    combos AS (
        SELECT 'jurisdiction=' || replace(j.version, '.', '_') || ';permit_dwellings=' || replace(d.version, '.', '_')
               || ';permit_month=' || replace(m.version, '.', '_') || ';unit_group=' || replace(u.version, '.', '_')
               AS model_combo,
               j.version AS jurisdiction_version, d.version AS permit_dwellings_version,
               m.version AS permit_month_version, u.version AS unit_group_version
        FROM (SELECT version FROM active WHERE field_name = 'jurisdiction') j,
             (SELECT version FROM active WHERE field_name = 'permit_dwellings') d,
             (SELECT version FROM active WHERE field_name = 'permit_month') m,
             (SELECT version FROM active WHERE field_name = 'unit_group') u)"""

MODEL_COMBINATIONS_SQL = f"WITH {_ACTIVE_VERSIONS} SELECT * FROM combos"

ALIGNED_PERMIT_FIELDS_SQL = f"""
WITH {_ACTIVE_VERSIONS}
SELECT p.file_name, p.line_no, c.model_combo, {Q.jurisdiction_fields()},
       {Q.dwellings()} AS permit_dwellings, {Q.permit_month()} AS permit_month, {Q.unit_group()} AS unit_group,
       c.jurisdiction_version, c.permit_dwellings_version, c.permit_month_version, c.unit_group_version
FROM permit_rows p, combos c"""

COMBINATION_PARTITION_SYNC_SQL = f"""
WITH {_ACTIVE_VERSIONS},
    wanted AS (SELECT DISTINCT model_combo AS partition_key FROM combos),
    existing AS (SELECT DISTINCT partition_key FROM partition_ledger WHERE source = 'model_combinations')
SELECT partition_key, 'add' AS action FROM wanted WHERE partition_key NOT IN (SELECT partition_key FROM existing)
UNION ALL
SELECT partition_key, 'remove' AS action FROM existing WHERE partition_key NOT IN (SELECT partition_key FROM wanted)"""
