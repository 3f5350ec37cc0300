import datetime

from pyspark.sql import functions as F

from brickyard.functions import names as N


def col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_canonical_name(spark):
    got = col(spark, ["acme-wk-2024-46.csv", "acme-wk-2020-1.csv", "notes.csv", "Acme-WK-2024-46.CSV.part",
                      "acme-wk-2024-05.csv", "acme-wk-2021-53.csv", "acme-wk-2020-53.csv", "acme-wk-2020-0.csv"],
              N.canonical_name)
    assert got == ["cm_orig_2024_11_11", "cm_orig_2019_12_30", "notes.csv", "cm_orig_2024_11_11",
                   "cm_orig_2024_01_29", None, "cm_orig_2020_12_28", None]


def test_file_date(spark):
    got = col(spark, ["x_2024_11_11", "x_2020_41", "x_2024_13_45", "notes", "cm_orig_2021_00", "cm_orig_2024_00",
                      "cm_orig_2020_54"], N.file_date)
    d = datetime.date
    assert got == [d(2024, 11, 11), d(2020, 10, 12), None, None, d(2020, 12, 28), d(2024, 1, 1), None]


def test_sanitize_key(spark):
    got = col(spark, ["a=v1;b=v2", "_my  file?.csv.", "acme wk 2024 46 (copy).csv", "_acme-wk-2024-46.csv"],
              N.sanitize_key)
    assert got == ["a_v1_b_v2", "my_file_.csv", "acme_wk_2024_46_(copy).csv", "acme-wk-2024-46.csv"]


def test_redact_credentials(spark):
    # The credential below is made up for the test.
    got = col(spark, ["> Authorization: Basic YTpi\n< 200", "", None, "authorization: basic YTpi"],
              N.redact_credentials)
    assert got == ["> Authorization: Basic ***REDACTED***\n< 200", "No output", "No output",
                   "authorization: basic YTpi"]


def test_parse_filename_python_slices(spark):
    df = spark.createDataFrame([("so9508c.txt",), ("readme.txt",), ("ab",), ("x.txt.txt",)], "f string")
    out = df.select(*N.parse_filename(F.col("f"), N.SURVEY_NAME_FIELDS)).collect()
    expected = []
    for name in ["so9508c.txt", "readme.txt", "ab", "x.txt.txt"]:
        s = name.replace(".txt", "")
        expected.append((s[0:2], s[2:-1], s[-1:]))
    assert [tuple(r) for r in out] == expected
