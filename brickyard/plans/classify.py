"""Text-classification jobs: training, scoring and comparing permit classifiers.

Six models are trained from ``training_rows``: targets Category, Type and
Class, each for the Chicago subset and for all cities.  Permits are scored
on ``clean_text(combine_description)`` by all six, whatever their city.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard import sqlparts as Q
from brickyard.functions import text as TX
from brickyard.operators import stats
from brickyard.session import scratch_path
from brickyard.sources.store import clustered, write_partitions
from brickyard.sources.tables import PERMIT_KEYS, load_table, permit_records
from brickyard.textmodels import classifier as M

CCT_VERSION = "v0.0.1"

# Models trained in this process, by (tables folder, models folder).
_TRAINED: dict[tuple[str, str], dict[tuple[str, str | None], str]] = {}


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "training_rows")


def training_subset_table(spark: SparkSession, tables_dir: str, target: str = "Class",
                          subset: str | None = "Chicago", subset_field: str | None = M.SUBSET_FIELD) -> DataFrame:
    """Labelled descriptions for one target, optionally one city."""
    return M.training_subset(training_rows(spark, tables_dir), target, subset, subset_field)


def tfidf_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary, document frequencies and smoothed IDF of the training descriptions."""
    return M.term_table(training_rows(spark, tables_dir))


def refit_models(spark: SparkSession, tables_dir: str, models_root: str | None = None,
                 targets: list[str] | None = None, subsets: list[str | None] | None = None) -> DataFrame:
    """Retrain and save the six classifiers; one summary row per target and subset.

    The training table is read once and cached for all fits, and one aggregation counts the terms and
    labels of all models.  The fits are small, latency-bound Spark ML jobs, so they run concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = models_root or scratch_path(spark, "text-models")
    targets = targets or M.TARGETS
    subsets = M.SUBSETS if subsets is None else subsets
    base = training_rows(spark, tables_dir).cache()
    jobs = [(t, s) for t in targets for s in subsets]
    counts = M.count_terms(base, jobs)

    def fit(job):
        target, subset = job
        model = M.train(M.training_subset(base, target, subset), target, counts=counts[job],
                        tag=f"{target.lower()}_{M.subset_label(subset).lower()}")
        path = M.save(model, M.model_path(root, target, subset))
        summary = (target, M.subset_label(subset), counts[job].rows, sorted(M.model_labels(model)),
                   M.vocabulary_size(model))
        return job, path, summary

    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        results = list(pool.map(fit, jobs))
    base.unpersist()
    _TRAINED[(tables_dir, root)] = {job: path for job, path, _ in results}
    return spark.createDataFrame([summary for _, _, summary in results],
                                 "target string, subset string, rows_used bigint, "
                                 "labels array<string>, vocabulary_size bigint")


def saved_models(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> dict:
    """Paths of the six saved models, training them once per process if needed."""
    if models_root is None:
        for (tdir, root), paths in _TRAINED.items():
            if tdir == tables_dir:
                return paths
        models_root = scratch_path(spark, "text-models")
    key = (tables_dir, models_root)
    if key not in _TRAINED:
        refit_models(spark, tables_dir, models_root)
    return _TRAINED[key]


def train_classifier(spark: SparkSession, tables_dir: str, target: str = "Class",
                     subset: str | None = "Chicago", models_root: str | None = None) -> DataFrame:
    """Fit and save one classifier, then score its own training rows with the saved model."""
    root = models_root or scratch_path(spark, "text-model")
    rows = M.training_subset(training_rows(spark, tables_dir), target, subset)
    model = M.train(rows, target)
    path = M.save(model, M.model_path(root, target, subset))
    return M.score({"predicted": M.load(path)}, rows, M.TEXT_FIELD).select(M.TEXT_FIELD, target, "predicted")


def permit_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, comb_desc`` per permit record."""
    return permit_records(spark, tables_dir).select(
        *PERMIT_KEYS, TX.combine_description().alias("comb_desc"))


def cleaned_permit_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, clean`` per permit record."""
    lemmas = load_table(spark, tables_dir, "lemma_dict")
    return TX.clean_column(permit_texts(spark, tables_dir), "comb_desc", lemmas).select(*PERMIT_KEYS, "clean")


def word_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training words with their dictionary lemma (or themselves)."""
    texts = training_rows(spark, tables_dir).where(F.col(M.TEXT_FIELD).isNotNull())
    ws = texts.select(F.explode(TX.words(F.col(M.TEXT_FIELD))).alias("token")).distinct()
    lemmas = load_table(spark, tables_dir, "lemma_dict").select("token", "lemma")
    return ws.join(lemmas, "token", "left").select("token", F.coalesce("lemma", "token").alias("lemma"))


def noun_lemmas_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, lemma`` of the distinct training and dictionary words, plurals reduced by spelling to a known noun."""
    lemmas = load_table(spark, tables_dir, "lemma_dict")
    words = word_lemmas(spark, tables_dir).select(F.col("token").alias("word")).union(lemmas.select("token")).distinct()
    nouns = lemmas.select(F.col("lemma").alias("form"), F.lit(True).alias("known")).distinct()
    forms = words.select("word", F.explode(TX.noun_forms("word")).alias("form")).join(nouns, "form", "left")
    shortest = F.min(F.when(F.col("known"), F.struct(F.length("form").alias("length"), "form")))
    return forms.groupBy("word").agg(shortest.alias("noun")).select("word", F.coalesce("noun.form", "word").alias("lemma"))


def score_all(permits: DataFrame, models: dict, text_col: str = "clean") -> DataFrame:
    """Add one ``<target>|<subset>`` label column per model (narrow transforms only)."""
    named = {f"{target}|{M.subset_label(subset)}": M.load(path) for (target, subset), path in models.items()}
    return M.score(dict(sorted(named.items())), permits, text_col)


def _model_columns(models: dict) -> list[tuple[str, str]]:
    return sorted((t, M.subset_label(s)) for t, s in models)


def apply_model(spark: SparkSession, tables_dir: str, target: str = "Class", subset: str | None = None,
                models_root: str | None = None) -> DataFrame:
    """Load one saved classifier and label every permit with it."""
    path = saved_models(spark, tables_dir, models_root)[(target, subset)]
    texts = cleaned_permit_texts(spark, tables_dir)
    return M.score({"predicted": M.load(path)}, texts, "clean").select(*PERMIT_KEYS, "predicted")


def stack_predictions(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Six labels per permit, stacked long: ``feature, subset, predicted``."""
    models = saved_models(spark, tables_dir, models_root)
    scored = score_all(cleaned_permit_texts(spark, tables_dir), models)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(t).alias("feature"), F.lit(s).alias("subset"), F.col(f"`{t}|{s}`").alias("predicted"))
        for t, s in _model_columns(models)]))
    return scored.select(*PERMIT_KEYS, stacked)


def wide_predictions(scored: DataFrame, models: dict, keys: list[str]) -> DataFrame:
    """Two rows per permit, one per subset, with one column per target."""
    subsets = sorted({s for _, s in _model_columns(models)})
    targets = sorted({t for t, _ in _model_columns(models)})

    def label(t: str, s: str) -> Column:
        return F.col(f"`{t}|{s}`") if (t, s) in set(_model_columns(models)) else F.lit(None).cast("string")

    rows = F.inline(F.array(*[
        F.struct(F.lit(s).alias("subset"), *[label(t, s).alias(t) for t in targets]) for s in subsets]))
    return scored.select(*keys, rows)


def classify_permits(spark: SparkSession, tables_dir: str, models_root: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Classify every permit with the six models: two rows per permit (one per subset).

    The wide predictions are written partitioned by file key with the row
    identity kept as columns; the stored table is returned.
    """
    models = saved_models(spark, tables_dir, models_root)
    # Gathered by file before scoring, so the write needs no further shuffle.
    texts = clustered(cleaned_permit_texts(spark, tables_dir), ["file_name"], "line_no")
    scored = score_all(texts, models)
    wide = wide_predictions(scored, models, PERMIT_KEYS).select(
        *PERMIT_KEYS, "subset", "Category", "Class", "Type", F.lit(CCT_VERSION).alias("cct_version"))
    root = os.path.join(store_root or scratch_path(spark, "classified"), "cm_models_cct")
    write_partitions(wide, root, "file_name", sort_cols=["line_no", "subset"])
    return (spark.read.schema("line_no bigint, subset string, Category string, Class string, Type string, "
                              "cct_version string, file_name string").parquet(root)
            .select(*PERMIT_KEYS, "subset", "Category", "Class", "Type", "cct_version"))


def prediction_label_counts(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """How often each label is predicted, per target and subset."""
    return (stack_predictions(spark, tables_dir, models_root)
            .groupBy("feature", "subset", "predicted").agg(F.count("*").alias("records")))


def subset_agreement_report(spark: SparkSession, tables_dir: str, models_root: str | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Chi-square test of association between city and general labels, per target.

    The contingency table of each target is stored next to the report.
    """
    models = saved_models(spark, tables_dir, models_root)
    scored = score_all(cleaned_permit_texts(spark, tables_dir), models)
    targets = sorted({t for t, _ in _model_columns(models)})
    pairs = scored.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("feature"), F.col(f"`{t}|Chicago`").alias("a"), F.col(f"`{t}|None`").alias("b"))
        for t in targets])))
    cells = stats.contingency(pairs).checkpoint(eager=True)
    root = store_root or scratch_path(spark, "subset-agreement")
    cells.write.mode("overwrite").partitionBy("feature").parquet(os.path.join(root, "contingency"))
    report = stats.chi_square_from_cells(cells)
    n_pairs = cells.groupBy("feature").agg(F.sum("count").alias("n_pairs"))
    return report.join(n_pairs, "feature").select("feature", "n_pairs", "statistic", "p_value", "dof",
                                                  "significant")


# Reference SQL (DuckDB) of the jobs above, over the input tables as views.

TRAINING_SUBSET_SQL = """
SELECT DESCRIPTION_processed, Class FROM training_rows
WHERE lower(CM_Juris_Name) = 'chicago' AND DESCRIPTION_processed IS NOT NULL AND Class IS NOT NULL"""

TFIDF_SQL = """
WITH d AS (SELECT row_number() OVER () AS doc, lower(DESCRIPTION_processed) AS t
           FROM training_rows WHERE DESCRIPTION_processed IS NOT NULL),
    n AS (SELECT count(*) AS n FROM d),
    terms AS (SELECT DISTINCT doc, unnest(regexp_extract_all(t, '[\\p{L}\\p{N}_]{2,}')) AS term FROM d)
SELECT term, count(*) AS doc_freq, ln((1 + n.n) / (1 + count(*))) + 1 AS idf
FROM terms, n GROUP BY term, n.n"""

LEMMATIZE_SQL = """
WITH w AS (SELECT DISTINCT unnest(regexp_split_to_array(DESCRIPTION_processed, '\\s+')) AS token
           FROM training_rows WHERE DESCRIPTION_processed IS NOT NULL)
SELECT w.token, COALESCE(l.lemma, w.token) AS lemma FROM w LEFT JOIN lemma_dict l ON w.token = l.token
WHERE w.token <> ''"""

NOUN_LEMMAS_BY_RULE_SQL = """
WITH words AS (SELECT DISTINCT unnest(regexp_split_to_array(DESCRIPTION_processed, '\\s+')) AS word FROM training_rows
               UNION SELECT token FROM lemma_dict),
    endings AS (SELECT unnest(['', 's', 'ses', 'ves', 'xes', 'zes', 'ches', 'shes', 'men', 'ies']) AS plural,
                       unnest(['', '', 's', 'f', 'x', 'z', 'ch', 'sh', 'man', 'y']) AS singular),
    forms AS (SELECT word, left(word, length(word) - length(plural)) || singular AS form FROM words, endings WHERE ends_with(word, plural)),
    ranked AS (SELECT word, form, row_number() OVER (PARTITION BY word ORDER BY length(form), form) AS rank
               FROM forms WHERE form IN (SELECT lemma FROM lemma_dict))
SELECT w.word, COALESCE(r.form, w.word) AS lemma
FROM words w LEFT JOIN ranked r ON w.word = r.word AND r.rank = 1 WHERE w.word <> ''"""

COMBINE_DESCRIPTION_SQL = f"""
SELECT file_name, line_no, {Q.blank('EXTRACTED_DESCRIPTION')} || ' ' || {Q.blank('PMT_DESCRP')} AS comb_desc
FROM permit_rows"""

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in TX.ENGLISH_STOP_WORDS) + "]"

CLEAN_TEXT_SQL = f"""
WITH m AS (SELECT map(list(token), list(lemma)) AS lemmas FROM lemma_dict),
    t AS (SELECT file_name, line_no,
                 regexp_replace(lower({Q.blank('EXTRACTED_DESCRIPTION')} || ' ' || {Q.blank('PMT_DESCRP')}),
                                '[^\\p{{L}}\\p{{N}}_\\s]', ' ', 'g') AS s
          FROM permit_rows),
    w AS (SELECT file_name, line_no,
                 list_filter(regexp_split_to_array(s, '\\s+'), lambda x: x <> '' AND NOT list_contains({_STOP_LIST}, x))
                 AS words
          FROM t)
SELECT file_name, line_no,
       array_to_string(list_transform(words, lambda x: COALESCE(m.lemmas[x], x)), ' ') AS clean
FROM w, m"""
