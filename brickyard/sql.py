"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state.

Each statement reads the input tables as views named after them and returns
what the job of the same name returns; the tests compare the two.  The
statements live beside the jobs they describe.
"""

from __future__ import annotations

from brickyard.plans import catalog, classify, coverage, fields, geography, permits, register, survey


def reference_sql() -> dict[str, str]:
    return {
        "permit_month": fields.PERMIT_MONTH_SQL,
        "unit_group": fields.UNIT_GROUP_SQL,
        "jurisdiction": fields.JURISDICTION_SQL,
        "permit_dwellings": fields.PERMIT_DWELLINGS_SQL,
        "dwelling_imputation": fields.IMPUTED_DWELLINGS_SQL,
        "model_combinations": fields.MODEL_COMBINATIONS_SQL,
        "aligned_permit_fields": fields.ALIGNED_PERMIT_FIELDS_SQL,
        "combination_partition_sync": fields.COMBINATION_PARTITION_SYNC_SQL,
        "canonical_name": catalog.CANONICAL_NAME_SQL,
        "sanitize_key": catalog.SANITIZE_KEY_SQL,
        "filter_files": catalog.FILTER_FILES_SQL,
        "classify_releases": catalog.CLASSIFY_RELEASES_SQL,
        "list_files": catalog.LIST_FILES_SQL,
        "new_partitions": catalog.NEW_PARTITIONS_SQL,
        "next_batch": catalog.NEXT_BATCH_SQL,
        "sync_partitions": catalog.SYNC_PARTITIONS_SQL,
        "redelivered_files": catalog.REDELIVERED_FILES_SQL,
        "file_date": catalog.FILE_DATE_SQL,
        "redact_credentials": catalog.REDACT_CREDENTIALS_SQL,
        "failed_transfers": catalog.FAILED_TRANSFERS_SQL,
        "parse_listing": catalog.PARSE_LISTING_SQL,
        "split_listing": catalog.SPLIT_LISTING_SQL,
        "parse_filename": catalog.PARSE_FILENAME_SQL,
        "flatten_tree": catalog.FLATTEN_TREE_SQL,
        "survey_folder_files": catalog.SURVEY_FOLDER_FILES_SQL,
        "survey_release_catalog": catalog.SURVEY_RELEASE_CATALOG_SQL,
        "permit_field_quality": permits.PERMIT_FIELD_QUALITY_SQL,
        "permit_quarantine": permits.PERMIT_QUARANTINE_SQL,
        "weekly_unit_group_counts": permits.WEEKLY_UNIT_GROUP_COUNTS_SQL,
        "late_permit_reports": permits.LATE_REPORTS_SQL,
        "permit_register": register.PERMIT_REGISTER_SQL,
        "permit_reporting_lag": register.PERMIT_REPORTING_LAG_SQL,
        "vendor_survey_coverage": coverage.PLACE_COVERAGE_SQL,
        "survey_nonresponse_estimates": coverage.NONRESPONSE_ESTIMATES_SQL,
        "permit_month_nowcast": coverage.MONTH_NOWCAST_SQL,
        "permit_geography_match": geography.PERMIT_GEOGRAPHY_MATCH_SQL,
        "melt_survey": survey.MELT_SURVEY_SQL,
        "merge_header": survey.MERGE_HEADER_SQL,
        "survey_header_layouts": survey.SURVEY_HEADER_LAYOUTS_SQL,
        "survey_state_totals": survey.SURVEY_STATE_TOTALS_SQL,
        "permit_survey_comparison": survey.PERMIT_SURVEY_COMPARISON_SQL,
        "compare_to_survey": survey.COMPARE_TO_SURVEY_SQL,
        "permit_survey_totals": survey.PERMIT_SURVEY_TOTALS_SQL,
        "unmatched_permit_places": survey.UNMATCHED_PERMIT_PLACES_SQL,
        "permit_fips_enrichment": survey.PERMIT_FIPS_ENRICHMENT_SQL,
        "survey_release_ingest": survey.SURVEY_RELEASE_INGEST_SQL,
        "training_subset": classify.TRAINING_SUBSET_SQL,
        "tfidf": classify.TFIDF_SQL,
        "noun_lemmas_by_rule": classify.NOUN_LEMMAS_BY_RULE_SQL,
        "lemmatize": classify.LEMMATIZE_SQL,
        "combine_description": classify.COMBINE_DESCRIPTION_SQL,
        "clean_text": classify.CLEAN_TEXT_SQL,
    }
