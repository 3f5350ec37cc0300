import pytest
from brickyard.operators import survey as S
from brickyard.sources.store import column_profile

ROOT = "https://example.test/p/"


def page(url, rows):
    head = ("<table><tr><th>i</th></tr><tr><th colspan=5><hr></th></tr>"
            "<tr><td><img alt=\"[PARENTDIR]\"></td><td><a href=\"../\">Parent</a></td><td>&nbsp;</td>"
            "<td> - </td><td>&nbsp;</td></tr>")
    body = "".join(f"<tr><td valign=top><img src=x alt=\"[{t}]\"></td><td><a href=\"{n}\">{n} </a></td>"
                   f"<td align=right>2024-12-20 09:56  </td><td align=right>{s}</td><td>&nbsp;</td></tr>"
                   for t, n, s in rows)
    return (url, head + body + "<tr><td>broken</td><td>x</td><td>y</td></tr></table>")


LINES = [
    "Survey,State,County,Place,,1-unit,,,2-units,,,3-4 units,,,5+ units,",
    "Date,Code,Code,Name,Bldgs,Units,Value,Bldgs,Units,Value,Bldgs,Units,Value,Bldgs,Units,Value",
    "",
    '202411,17,031,"Chicago, city",10,10,2500000,2,4,600000,1,3,450000,1,40,',
    "",
]


def test_merge_header_and_melt(spark):
    lines = spark.createDataFrame([("u/so2411c.txt", i, line) for i, line in enumerate(LINES)],
                                  "file_url string, line_no long, line string")
    hdr = S.merged_headers(lines).first()
    assert hdr.id_columns == ["Survey_Date", "State_Code", "County_Code", "Place_Name"]
    rows = S.long_survey(lines).collect()
    assert len(rows) == 12
    last = [r for r in rows if r.unit_group == "5+_units" and r.measure == "Value"][0]
    assert last.value is None and last.Place_Name == "Chicago, city" and last.FIPS_State is None
    units = [r for r in rows if r.unit_group == "3_4_units" and r.measure == "Units"][0]
    assert units.value == "3"


def test_merge_header_cbsa_and_repeats(spark):
    lines = [" CBSA ,Survey,x,x,,1-unit,,,2-units,,,3-4 units,,,5+ units,",
             "Code ,Date,y,y,Bldgs,Units,Value,Bldgs,Units,Value,Bldgs,Units,Value,Bldgs,Units,Value",
             "", "1,202201,a,b,1,1,1,1,1,1,1,1,1,1,1,1"]
    df = spark.createDataFrame([("u/we2201c.txt", i, line) for i, line in enumerate(lines)],
                               "file_url string, line_no long, line string")
    assert S.merged_headers(df).first().id_columns == ["CBSA_Code", "Survey_Date", "x_y", "x_y_2"]


def test_stored_survey_partitions_have_their_own_columns(spark, tmp):
    lines = spark.createDataFrame([("u/so2411c.txt", i, line) for i, line in enumerate(LINES)],
                                  "file_url string, line_no long, line string")
    rows, columns = S.store_long_survey(lines, tmp + "/survey")
    assert {r.column_name: (r.column_type, r.filled) for r in column_profile(rows, columns).collect()} == {
        "line_no": ("bigint", 12), "value": ("string", 11),
        **{c: ("string", 12) for c in ["Survey_Date", "State_Code", "County_Code", "Place_Name", "unit_group", "measure"]}}
