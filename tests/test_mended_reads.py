"""Reads and writes that must hold when files, folders or tasks are not as usual.  All rows are made up."""

import os

import pytest

from brickyard.functions.names import canonical_name
from brickyard.operators import stats, survey
from brickyard.plans import catalog
from brickyard.plans.survey import read_code_file
from brickyard.sources.store import write_partitions


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="latin-1") as file:
        file.write(text)
    return path


def test_survey_lines_with_doubled_quotes_and_short_files(spark):
    head = ["Survey,State,County,Place", "Date,Code,Code,Name", ""]
    record = '202401,1,2,"St. ""X"", city",' + ",".join(map(str, range(12)))
    lines = spark.createDataFrame([("u/a", i, x) for i, x in enumerate([*head, record])], "file_url string, line_no long, line string")
    row = survey.survey_records(lines).first()
    assert row.Place_Name == 'St. "X", city' and row["5+_units|Value"] == "11"
    with pytest.raises(Exception, match="fewer than two lines"):
        survey.merged_headers(lines.where("line_no = 0")).collect()


def test_code_files_bind_by_name(spark, tmp):
    paths = [put(tmp, "a.txt", "STATE|STATEFP\nAL|01\n"), put(tmp, "b.txt", "STATEFP|STATE\n02|AK\n")]
    assert sorted((r.STATE, r.STATEFP) for r in read_code_file(spark, paths).collect()) == [("AK", "02"), ("AL", "01")]


def test_chi_square_of_many_labels_matches_the_full_grid(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    for shape in ((2, 2), (40, 3), (1, 4)):
        counts = rng.integers(0, 4, shape)
        counts[:, 0] += 1
        counts[0] += 1
        cells = [("f", str(i), str(j), int(n)) for (i, j), n in np.ndenumerate(counts) if n]
        got = stats.chi_square_from_cells(spark.createDataFrame(cells, "feature string, a string, b string, count long")).first()
        expected = counts.sum(1, keepdims=True) * counts.sum(0, keepdims=True) / counts.sum()
        off = np.abs(counts - expected)
        off = np.maximum(off - 0.5, 0) if shape == (2, 2) else off
        want = 0.0 if 1 in shape else float((off * off / expected).sum())
        assert got.dof == (shape[0] - 1) * (shape[1] - 1) and abs(got.statistic - want) < 1e-9


def test_gaps_between_survey_releases(spark, tmp):
    stored = [("survey_releases", n) for n in ("so9508c.txt", "so9510c.txt", "notes.txt")] + [("other", "so9509c.txt")]
    spark.createDataFrame(stored, "source string, partition_key string").write.parquet(os.path.join(tmp, "partition_ledger.parquet"))
    row = "<tr><td></td><td>ne9509c.txt</td><td></td><td>2K</td><td></td></tr>"
    spark.createDataFrame([("http://x/", "<tr></tr>" * 3 + row)], "url string, html string").write.parquet(
        os.path.join(tmp, "index_pages.parquet"))
    got = sorted(map(tuple, catalog.survey_release_gaps(spark, tmp, "http://x/").collect()))
    assert got == [("ne", "199509", "ne9509c.txt", True), ("ne", "199510", "ne9510c.txt", False), ("so", "199509", "so9509c.txt", False)]
