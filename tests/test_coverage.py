"""Vendor permits beside the survey, and the expected size of recent months."""

import datetime

import pytest

from brickyard.plans import coverage
from tests.helpers import spark_rows


def test_months_without_permits_count_as_none(spark):
    surveyed = spark.createDataFrame(
        [("17", "OAKTON", "202401", 10), ("17", "OAKTON", "202402", 20), ("17", "OAKTON", "202403", 30), ("17", "ELM", "202401", 0)],
        "state_code string, place string, survey_month string, survey_units long")
    vendor = spark.createDataFrame(
        [("17", "OAKTON", "202402", 6.0), ("17", "OAKTON", "202403", 12.0), ("17", "OAKTON", "202409", 99.0), ("55", "ELM", "202401", 4.0)],
        "state_code string, place string, survey_month string, permit_units double")
    assert spark_rows(coverage.coverage(surveyed, vendor)) == [
        ("17", "ELM", 1, 0, 0, 0.0, None, None), ("17", "OAKTON", 3, 2, 60, 18.0, 0.3, 1.0)]


def test_vendor_units_are_those_of_the_state_and_trimmed_place(spark):
    permits = spark.createDataFrame(
        [(" Oakton", "il", "2024-01-05", "2"), ("OAKTON ", "IL", "2024-01-09", "many"), ("Oakton", "ZZ", "2024-01-09", "5"),
         ("Oakton", "IL", "soon", "5")], "SITE_JURIS string, SITE_STATE string, PMT_DATE string, PMT_UNITS string")
    codes = spark.createDataFrame([("IL", "17"), ("IL", "17"), (None, "99")], "STATE string, STATEFP string")
    assert spark_rows(coverage.vendor_places(permits, codes)) == [("17", "OAKTON", "202401", 2.0)]


def test_a_month_grows_like_older_ones_did(spark):
    start = datetime.date(2024, 1, 1)

    def week(n):
        return start + datetime.timedelta(weeks=n)

    # January ends after week 4 and February after week 8; the last report is of week 12.
    rows = [("202401", week(5), 50), ("202401", week(8), 50), ("202401", week(9), 10), ("202402", week(9), 100), ("202402", week(12), 40),
            ("202312", week(0), 7), ("202405", week(12), 1)]
    weeks = spark.createDataFrame(rows, "permit_month string, first_week date, permits long")
    found = {r.permit_month: r for r in coverage.nowcast(weeks).collect()}
    assert set(found) == {"202401", "202402"}
    assert (found["202401"].reported, found["202401"].estimate, found["202401"].share) == (110, 110.0, 1.0)
    ages = {m: r.age_weeks for m, r in found.items()}
    january = [(datetime.date(2024, 2, 1), w, n) for m, w, n in rows if m == "202401"]
    grown = 1.0
    for age in range(ages["202402"], ages["202401"]):
        by = [sum(n for end, w, n in january if (w - end).days // 7 <= limit) for limit in (age, age + 1)]
        grown *= by[1] / by[0]
    assert found["202402"].estimate == pytest.approx(140 * grown) and grown > 1


def test_no_permits_give_no_months(spark):
    assert coverage.nowcast(spark.createDataFrame([], "permit_month string, first_week date, permits long")).count() == 0
