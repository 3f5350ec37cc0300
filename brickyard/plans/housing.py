"""New housing among the vendor permits, set beside the survey's reported units."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions import fields as rules
from brickyard.functions import text as TX
from brickyard.plans import classify
from brickyard.plans.register import RECORD_COLUMNS, current_permits, permit_reports
from brickyard.plans.survey import survey_units
from brickyard.session import scratch_path
from brickyard.sources.tables import load_table, permit_records

HOUSING_CLASSES = ["Single family", "Two family", "Multifamily"]
GROUP = ["jurisdiction", "permit_month", "unit_group"]


def labelled_permits(spark: SparkSession, tables_dir: str, store_root: str, models_root: str | None = None) -> DataFrame:
    """The current record of every permit with the ``Type`` and ``Class`` that the general models give it, stored."""
    models = {key: path for key, path in classify.saved_models(spark, tables_dir, models_root).items()
              if key in (("Type", None), ("Class", None))}
    columns = [*RECORD_COLUMNS, "EXTRACTED_DESCRIPTION", "PMT_DESCRP"]
    permits = current_permits(permit_reports(permit_records(spark, tables_dir), columns))
    texts = permits.select("PMT_ID", "file_name", "line_no", *RECORD_COLUMNS, TX.combine_description().alias("comb_desc"))
    clean = TX.clean_column(texts, "comb_desc", load_table(spark, tables_dir, "lemma_dict"))
    scored = classify.score_all(clean, models).withColumnsRenamed({"Type|None": "Type", "Class|None": "Class"})
    path = os.path.join(store_root, "permit_labels")
    scored.select("PMT_ID", "file_name", "line_no", *RECORD_COLUMNS, "Type", "Class").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def housing_counts(permits: DataFrame) -> DataFrame:
    """New-housing permits and their units by place, month and unit group."""
    x = rules.unit_count("PMT_UNITS")
    group = rules.unit_group_of(x)
    counted = F.when((group != "unknown") & ~F.isnan(x) & (F.abs(x) != float("inf")), x)
    new = permits.where((F.col("Type") == "New") & F.col("Class").isin(HOUSING_CLASSES))
    return (new.select(rules.jurisdiction_columns([])["jurisdiction"].alias("jurisdiction"),
                       rules.permit_month("PMT_DATE").alias("permit_month"), group.alias("unit_group"), counted.alias("units"))
            .where("permit_month is not null").groupBy(*GROUP)
            .agg(F.count("*").alias("new_permits"), F.coalesce(F.sum("units"), F.lit(0.0)).alias("new_units")))


def new_housing_and_survey(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           models_root: str | None = None) -> DataFrame:
    """New dwellings by the text models beside the survey's units, for every group that either side has.

    Both sides are aggregated before they are joined.
    """
    permits = labelled_permits(spark, tables_dir, store_root or scratch_path(spark, "new-housing"), models_root)
    surveyed = (survey_units(spark, tables_dir).where("Place_Name is not null and Survey_Date is not null")
                .groupBy(F.upper("Place_Name").alias("jurisdiction"), F.col("Survey_Date").alias("permit_month"), "unit_group")
                .agg(F.sum(F.col("value").try_cast("bigint")).alias("survey_units")))
    return housing_counts(permits).join(surveyed, GROUP, "full_outer").select(
        *GROUP, F.coalesce("new_permits", F.lit(0)).alias("new_permits"),
        F.coalesce("new_units", F.lit(0.0)).alias("new_units"), "survey_units")
