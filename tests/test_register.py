"""The permit register, place matching, new housing, folder reports and held-out label quality."""

import datetime
import os

from brickyard.plans import evaluate, geography, housing
from brickyard.plans.register import update_register
from tests.helpers import spark_rows

COLUMNS = "PMT_ID string, file_name string, line_no long, PMT_STATUS string, PMT_DATE string, PMT_UNITS string, " \
          "SITE_JURIS string, SITE_STATE string"


def record(permit, file, line, status):
    return permit, file, line, status, "2024-01-05", "1", "Oakton", "IL"


def test_register_is_the_same_in_any_order_and_after_a_repeat(spark, tmp):
    old = [record("A", "acme-wk-2024-2.csv", 1, "FILED"), record("B", "acme-wk-2024-2.csv", 2, "FILED")]
    new = [record("A", "acme-wk-2024-10.csv", 1, "ISSUED"), record("NA", "acme-wk-2024-10.csv", 2, "ISSUED"),
           record(None, "acme-wk-2024-10.csv", 3, "ISSUED"), record("A", "acme-wk-2024-99.csv", 9, "LOST")]

    def taken(folder, *batches):
        for batch in batches:
            out = update_register(spark.createDataFrame(batch, COLUMNS), os.path.join(tmp, folder))
        return spark_rows(out.select("PMT_ID", "PMT_STATUS", "reports", "first_week", "last_week"))

    first, last = datetime.date(2024, 1, 8), datetime.date(2024, 3, 4)
    assert taken("a", old, new) == [("A", "ISSUED", 3, first, last), ("B", "FILED", 1, first, first)]
    assert taken("b", new, old, new) == taken("c", old + new) == taken("a", old)
    assert spark.read.parquet(os.path.join(tmp, "b", "unnamed")).count() == 2


def test_places_fit_the_nearest_subdivision_of_their_state(spark):
    codes = spark.createDataFrame(
        [("IL", "17", "003", "x", "2", "Oakton township"), ("IL", "17", "001", "x", "9", "Oaktun"), ("WI", "55", "001", "x", "1", "Elm")],
        "STATE string, STATEFP string, COUNTYFP string, COUNTYNAME string, COUSUBFP string, COUSUBNAME string")
    places = spark.createDataFrame([("OAKTON", "IL"), ("OAKTAN", "IL"), ("ELM", "IL"), ("", "WI"), (None, "IL"), ("ELMS", "WI")],
                                   "place string, state string")
    found = geography.best_fits(places, codes).select("place", "fit.COUSUBNAME", "fit.distance")
    assert spark_rows(found) == [("ELMS", "Elm", 1), ("OAKTAN", "Oaktun", 1), ("OAKTON", "Oakton township", 0)]


def test_new_housing_counts_only_new_homes_with_a_month(spark):
    permits = spark.createDataFrame(
        [("New", "Single family", "2024-01-05", "1"), ("New", "Multifamily", "2024-01-09", "n/a"),
         ("New", "Commercial", "2024-01-05", "1"), ("Alteration", "Single family", "2024-01-05", "1"),
         ("New", "Two family", "soon", "2")],
        "Type string, Class string, PMT_DATE string, PMT_UNITS string").selectExpr("*", "'Oakton' SITE_JURIS", "'IL' SITE_STATE")
    assert spark_rows(housing.housing_counts(permits)) == [
        ("OAKTON", "202401", "1_unit", 1, 1.0), ("OAKTON", "202401", "unknown", 1, 0.0)]


def test_label_quality_counts_each_side_once(spark):
    pairs = spark.createDataFrame([("Type", "None", "New", "New", 6), ("Type", "None", "New", "Repair", 2),
                                   ("Type", "None", "Sign", "New", 1)],
                                  "target string, subset string, truth string, predicted string, n long")
    assert spark_rows(evaluate.label_quality(pairs)) == [
        ("Type", "None", "New", 8, 7, 6, round(6 / 7, 6), 0.75), ("Type", "None", "Repair", 0, 2, 0, 0.0, None),
        ("Type", "None", "Sign", 1, 0, 0, None, 0.0)]
