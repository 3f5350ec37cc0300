import pytest
from pyspark.errors import PySparkException

from brickyard.functions import fields as F_
from brickyard.operators import versions as V
from brickyard.operators.imputation import imputed_dwellings


def one_col(spark, values, name):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_permit_month_layouts_and_coerce(spark):
    values = ["2024-11-05", "11/5/2024", "", "junk", "2023-02-30", "13/45/2021", "2024-11-05 00:00:00",
              " ", "00/00/0000", "NA", "#N/A", None, "2/29/2024", "2/29/2023"]
    df = one_col(spark, values, "PMT_DATE").select(F_.permit_month().alias("m"))
    assert [r.m for r in df.collect()] == ["202411", "202411", None, None, None, None, "202411",
                                           None, None, None, None, None, "202402", None]


def test_permit_month_strict_mode_fails_on_junk(spark):
    ok = one_col(spark, ["2024-11-05", "", "NA"], "PMT_DATE").select(F_.permit_month(mode="strict").alias("m"))
    assert [r.m for r in ok.collect()] == ["202411", None, None]
    bad = one_col(spark, ["junk"], "PMT_DATE").select(F_.permit_month(mode="strict").alias("m"))
    with pytest.raises(PySparkException):
        bad.collect()


def test_unit_group_rules(spark):
    cases = {"0": "0", "1": "1_unit", "2.0": "2_units", "3.5": "3_4_units", "5": "5+_units", "1e1": "5+_units",
             "2.5": "unknown", "4.5": "unknown", "-1": "unknown", "": "unknown", "abc": "unknown",
             "NaN": "unknown", "1d": "unknown", "3f": "unknown", "1,000": "unknown", "inf": "5+_units",
             "-inf": "unknown", "-0": "0", " 3": "3_4_units", "Infinity": "5+_units", "N/A": "unknown"}
    df = one_col(spark, list(cases) + [None], "PMT_UNITS").select("PMT_UNITS", F_.unit_group().alias("g"))
    got = {r.PMT_UNITS: r.g for r in df.collect()}
    assert got.pop(None) == "unknown"
    assert got == cases


def test_dwellings_keeps_text(spark):
    df = one_col(spark, ["3", "", None, "NA", "1,200", " 3"], "PMT_UNITS").select(F_.permit_dwellings().alias("d"))
    assert [r.d for r in df.collect()] == ["3", "", "0", "", "1,200", " 3"]


def test_jurisdiction_without_fips_columns(spark):
    df = spark.createDataFrame([(" Oakley ", "il"), ("NA", "n/a")], "SITE_JURIS string, SITE_STATE string")
    cols = F_.jurisdiction_columns(df.columns)
    out = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [tuple(r) for r in out] == [(" OAKLEY ", "IL", "", ""), ("", "", "", "")]


def test_fips_guarded_per_column(spark):
    df = spark.createDataFrame([("A", "tx", "48", None)],
                               "SITE_JURIS string, SITE_STATE string, SITE_STATE_FIPS string, SITE_CNTY_FIPS string")
    cols = F_.jurisdiction_columns(df.columns)
    r = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (r.state_fips, r.county_fips) == ("48", "")


def test_combinations_and_labels():
    active = {"jurisdiction": ["v0.0.2", "v0.0.3"], "permit_dwellings": ["v0.0.2"],
              "permit_month": ["v0.0.2"], "unit_group": ["v0.0.2"]}
    combos = V.combinations(active)
    assert len(combos) == 2
    assert V.combination_label(combos[0]) == \
        "jurisdiction=v0_0_2;permit_dwellings=v0_0_2;permit_month=v0_0_2;unit_group=v0_0_2"
    assert V.combinations({**active, "unit_group": []}) == []


def test_two_active_versions_give_two_rows_per_record(spark):
    @V.field_model("unit_group", "v9.9.9")
    def _always_one(columns):
        from pyspark.sql import functions as F
        return {"unit_group": F.lit("1_unit")}

    try:
        permits = spark.createDataFrame([("f.csv", 1, "2024-01-02", "7", "X", "y")],
                                        "file_name string, line_no long, PMT_DATE string, PMT_UNITS string, "
                                        "SITE_JURIS string, SITE_STATE string")
        active = {"jurisdiction": ["v0.0.2"], "permit_dwellings": ["v0.0.2"], "permit_month": ["v0.0.2"],
                  "unit_group": ["v0.0.2", "v9.9.9"]}
        out = V.aligned_fields(permits, active, ["file_name", "line_no"]).collect()
        assert sorted((r.unit_group, r.unit_group_version) for r in out) == [("1_unit", "v9.9.9"),
                                                                             ("5+_units", "v0.0.2")]
    finally:
        del V.FIELD_MODELS["unit_group"]["v9.9.9"]


def test_pandas_field_model_runs_in_the_projection(spark):
    def upper_state(pdf):
        return pdf.assign(jurisdiction=pdf["SITE_JURIS"].str.strip().str.upper(),
                          state=pdf["SITE_STATE"].str.upper(), state_fips="", county_fips="")

    V.pandas_field_model("jurisdiction", "v0.0.9", upper_state, ["SITE_JURIS", "SITE_STATE"],
                         ["jurisdiction", "state", "state_fips", "county_fips"])
    try:
        permits = spark.createDataFrame([("f.csv", 1, " Oakley ", "il", None, "3")],
                                        "file_name string, line_no long, SITE_JURIS string, SITE_STATE string, "
                                        "PMT_DATE string, PMT_UNITS string")
        active = {"jurisdiction": ["v0.0.9"], "permit_dwellings": ["v0.0.2"], "permit_month": ["v0.0.2"],
                  "unit_group": ["v0.0.2"]}
        r = V.aligned_fields(permits, active, ["file_name", "line_no"]).first()
        assert (r.jurisdiction, r.state, r.jurisdiction_version, r.unit_group) == ("OAKLEY", "IL", "v0.0.9",
                                                                                   "3_4_units")
        assert r.model_combo.startswith("jurisdiction=v0_0_9;")
    finally:
        del V.FIELD_MODELS["jurisdiction"]["v0.0.9"]


def test_versioned_outputs_equal_the_field_jobs(spark, tables):
    from brickyard.plans import fields as P

    out = P.versioned_outputs_table(spark, tables).collect()
    n = spark.read.parquet(tables + "/permit_rows.parquet").count()
    assert len(out) == 4 * n
    by_field = {}
    for r in out:
        assert r.version == "v0.0.2"
        by_field.setdefault(r.field_name, {})[(r.file_name, r.line_no)] = dict(r.outputs)
    jobs = {"jurisdiction": P.jurisdiction_table, "permit_dwellings": P.permit_dwellings_table,
            "permit_month": P.permit_month_table, "unit_group": P.unit_group_table}
    for field, job in jobs.items():
        expected = {(r.file_name, r.line_no): {k: r[k] for k in r.asDict() if k not in ("file_name", "line_no")}
                    for r in job(spark, tables).collect()}
        assert by_field[field] == expected


def test_models_that_see_whole_files(spark):
    """A user's function gets all records of a file, more than fit into one Arrow batch."""
    V.pandas_table_model("unit_group", "v9.9.9", lambda t: (t.assign(unit_group=(t.PMT_UNITS.astype(int) > t.PMT_UNITS.astype(int).median())
                                                                     .map({True: "above", False: "below"}))), ["PMT_UNITS"], ["unit_group"])
    try:
        permits = spark.range(25_001).selectExpr("'f' || id % 2 AS file_name", "id AS line_no", "cast(id AS string) AS PMT_UNITS").repartition(5)
        keys = ["file_name", "line_no"]
        table = V.derived_table(permits, "unit_group", "v9.9.9", keys)
        assert table.groupBy("file_name", "unit_group").agg({"line_no": "min"}).orderBy("file_name", "unit_group").collect() == \
            [("f0", "above", 12502), ("f0", "below", 0), ("f1", "above", 12501), ("f1", "below", 1)]
        both = V.apply_versioned_models(permits, {"unit_group": ["v0.0.2", "v9.9.9"]}, keys)
        assert both.where("line_no = 3").select("version", "outputs").orderBy("version").collect() == \
            [("v0.0.2", {"unit_group": "3_4_units"}), ("v9.9.9", {"unit_group": "below"})]
    finally:
        del V.FIELD_MODELS["unit_group"]["v9.9.9"], V.TABLE_MODELS["unit_group", "v9.9.9"]


def test_imputed_counts_do_not_depend_on_blocks(spark):
    rows = [("f", i, "roof" if i % 3 else "NA", "2" if i in (4, 7, 9, 31) else "x") for i in range(40)] + [("g", 5, "roof", "x")]
    permits = spark.createDataFrame(rows, "file_name string, line_no long, EXTRACTED_DESCRIPTION string, PMT_UNITS string")
    keys = ["file_name", "line_no"]
    small, large = (sorted(map(tuple, imputed_dwellings(permits, keys, size).collect())) for size in (3, 1000))
    assert small == large
    donors = {line: donor for file, line, _, donor in small if file == "f"}
    assert (donors[1], donors[5], donors[8], donors[30], donors[37], donors[0], donors[4]) == (4, 4, 7, 9, 31, 9, None)
    assert small[-1] == ("g", 5, None, None)
