import math
import time

import numpy as np
from pyspark.sql import functions as F

from brickyard.functions import text as TX
from brickyard.operators import stats
from brickyard.textmodels import classifier as M


def test_stop_list_has_179_words():
    assert len(TX.ENGLISH_STOP_WORDS) == 179
    assert {"ll", "ve", "re", "s", "t"} <= set(TX.ENGLISH_STOP_WORDS)
    assert "would" not in TX.ENGLISH_STOP_WORDS


def test_clean_text_example(spark):
    lemmas = spark.createDataFrame([("houses", "house"), ("garages", "garage")], "token string, lemma string")
    df = spark.createDataFrame([("The 2 NEW houses, and garages!",), (None,), ("Café ½ m² façade",)], "t string")
    out = TX.clean_column(df, "t", lemmas, "clean").collect()
    assert [r.clean for r in out] == ["2 new house garage", "", "café ½ m² façade"]


def test_large_dictionaries_are_looked_up_like_small_ones(spark):
    lemmas = spark.range(5000).selectExpr("concat('w', id) token", "concat('l', id) lemma")
    df = spark.createDataFrame([(1, "w17 w4999, W3"), (2, None), (3, "w5000 w17 w17")], "k long, t string")
    clean = {r.k: r.clean for r in TX.clean_column(df, "t", lemmas).collect()}
    assert clean == {1: "l17 l4999 l3", 2: "", 3: "w5000 l17 l17"}
    assert TX.clean_column(df, "t", lemmas.limit(0)).where("k = 3").first().clean == "w5000 w17 w17"


def test_plurals_by_rule(spark):
    lemmas = spark.createDataFrame([("garages", "garage"), ("halves", "half"), ("x", "shelf"), ("y", "story")], "token string, lemma string")
    df = spark.createDataFrame([("Shelves, stories, garages & storys: glasses",), (None,)], "t string")
    assert [r.clean for r in TX.clean_column(df, "t", lemmas, by_rule=True).collect()] == ["shelf story garage story glasses", ""]


def test_large_dictionaries_do_not_slow_planning(spark):
    df = spark.createDataFrame([("w7 porch",)], "t string")
    lemmas = spark.range(150_000).selectExpr("concat('w', id) token", "concat('l', id) lemma")
    clean = TX.clean_column(df, "t", lemmas)
    start = time.perf_counter()
    clean._jdf.queryExecution().executedPlan()
    assert time.perf_counter() - start < 5
    assert clean.first().clean == "l7 porch"


def test_combine_description(spark):
    df = spark.createDataFrame([("New", "a\nb"), ("NA", "x"), (None, None)], "EXTRACTED_DESCRIPTION string, PMT_DESCRP string")
    assert [r[0] for r in df.select(TX.combine_description()).collect()] == ["New a\nb", " x", " "]


def test_tfidf_idf_offset(spark):
    docs = spark.createDataFrame([("roof deck",), ("roof",), ("fence",), ("pool x",)], "DESCRIPTION_processed string")
    terms = {r.term: (r.doc_freq, r.idf) for r in M.term_table(docs).collect()}
    assert terms["roof"][0] == 2 and math.isclose(terms["roof"][1], 1.5108256237659907)
    assert "x" not in terms


def test_classifier_learns_separable_labels_and_reloads(spark, tmp):
    rows = [("new roof shingles", "Roof"), ("reroof house", "Roof"), ("roof repair", "Roof"),
            ("wood fence", "Fence"), ("privacy fence install", "Fence"), ("fence repair", "Fence"),
            ("pool install", "Pool"), ("swimming pool", "Pool"), ("pool deck", "Pool")] * 3
    df = spark.createDataFrame(rows, "DESCRIPTION_processed string, Class string")
    model = M.train(df, "Class")
    scored = M.score({"predicted": model}, df, "DESCRIPTION_processed").collect()
    assert all(r.predicted == r.Class for r in scored)
    path = M.save(model, tmp + "/m")
    again = M.score({"predicted": M.load(path)}, df, "DESCRIPTION_processed").collect()
    assert [r.predicted for r in again] == [r.predicted for r in scored]
    assert sorted(M.model_labels(model)) == ["Fence", "Pool", "Roof"]


def test_terms_of_several_models_are_counted_together(spark):
    rows = [("New roof, new deck", "Roof", "a", "CHICAGO"), ("roof", None, "b", "Chicago"), ("fence of Wood x", "Fence", "b", "Reno"),
            (None, "Fence", "b", "Chicago"), ("", "Other", None, None), ("roof", "Roof", "a", "chicago")]
    df = spark.createDataFrame(rows, "DESCRIPTION_processed string, Class string, Type string, CM_Juris_Name string")
    counts = M.count_terms(df, [("Class", None), ("Class", "Chicago"), ("Type", None)])
    assert counts["Class", None] == M.TermCounts(4, ["Fence", "Other", "Roof"], {"roof": 2, "deck": 1, "fence": 1, "new": 1, "of": 1, "wood": 1})
    assert counts["Class", "Chicago"] == M.TermCounts(2, ["Roof"], {"roof": 2, "deck": 1, "new": 1})
    assert counts["Type", None].rows == 4 and counts["Type", None].documents["roof"] == 3
    for (target, subset), found in counts.items():
        alone = {r.term: (r.doc_freq, r.idf) for r in M.term_table(M.training_subset(df, target, subset)).collect()}
        assert {t: n for t, (n, _) in alone.items()} == found.documents
        assert np.allclose([alone[t][1] for t in found.documents], found.idf().toArray())


def brute_chi2(table):
    obs = np.array(table, dtype=float)
    r, c = obs.shape
    dof = (r - 1) * (c - 1)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    d = np.abs(obs - exp)
    if dof == 1:
        d = np.maximum(d - 0.5, 0)
    return float((d * d / exp).sum()), dof


def pairs_df(spark, feature, table, rows_labels, cols_labels):
    data = []
    for i, a in enumerate(rows_labels):
        for j, b in enumerate(cols_labels):
            data += [(feature, a, b)] * table[i][j]
    return spark.createDataFrame(data, "feature string, a string, b string")


def test_chi_square_yates_and_degenerate(spark):
    df = pairs_df(spark, "x", [[10, 5], [3, 12]], ["a1", "a2"], ["b1", "b2"])
    df = df.unionByName(spark.createDataFrame([("y", "p", "q")] * 3 + [("y", "p", "r")], "feature string, a string, b string"))
    out = {r.feature: r for r in stats.chi_square_from_cells(stats.contingency(df)).collect()}
    assert math.isclose(out["x"].statistic, 4.886877828054299, rel_tol=1e-9)
    assert math.isclose(out["x"].p_value, 0.0271, abs_tol=1e-4) and out["x"].significant
    assert (out["y"].statistic, out["y"].p_value, out["y"].dof, out["y"].significant) == (0.0, 1.0, 0, False)


def test_chi_square_matches_brute_force_with_zero_cells(spark):
    table = [[7, 0, 3], [0, 9, 1], [2, 2, 0]]
    df = pairs_df(spark, "z", table, ["r1", "r2", "r3"], ["c1", "c2", "c3"])
    r = stats.chi_square_from_cells(stats.contingency(df)).first()
    stat, dof = brute_chi2(table)
    assert r.dof == dof and math.isclose(r.statistic, stat, rel_tol=1e-9)
    # Survival function of the chi-square distribution with even dof: closed form.
    k = dof // 2
    sf = math.exp(-stat / 2) * sum((stat / 2) ** i / math.factorial(i) for i in range(k))
    assert math.isclose(r.p_value, sf, rel_tol=1e-6)


def test_crosstab_counts_sum_to_rows(spark):
    df = spark.createDataFrame([("a", ""), ("a", ""), ("b", "x")], "chicago_label string, general_label string")
    out = stats.crosstab(df, "chicago_label", "general_label")
    assert out.agg(F.sum("pair_count")).first()[0] == 3
