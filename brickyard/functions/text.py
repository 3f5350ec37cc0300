"""Permit description text: combine, clean, lemmatise.

Cleaning is a chain of built-in string and array expressions (lower-case,
punctuation to spaces, whitespace split, stop-word filter, dictionary lemma,
join), so it runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.cells import blank_cell, col_of

# English stop words of the NLTK stopwords corpus (179 words), in corpus order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself",
    "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them",
    "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
]

# Characters kept by cleaning: Unicode letters and digits, '_' and whitespace.
_NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s]"

# Endings of plural nouns, and what the singular has in their place.
NOUN_ENDINGS = {"s": "", "ses": "s", "ves": "f", "xes": "x", "zes": "z", "ches": "ch", "shes": "sh", "men": "man", "ies": "y"}

# Entries per map of the dictionary's hash table, on average.
BUCKET_ENTRIES = 16


def combine_description(extracted: str | Column = "EXTRACTED_DESCRIPTION",
                        free_text: str | Column = "PMT_DESCRP") -> Column:
    """``extracted + ' ' + free_text``; NA tokens and nulls count as empty."""
    return F.concat(blank_cell(extracted), F.lit(" "), blank_cell(free_text))


def words(text: Column) -> Column:
    """Non-empty whitespace-separated words."""
    return F.filter(F.split(text, r"(?U)\s+", -1), lambda w: w != "")


def normalised_words(text: str | Column, stop_words: list[str] | None = None) -> Column:
    """Lower-cased words without punctuation and stop words (null text gives none)."""
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    t = F.lower(F.coalesce(col_of(text), F.lit("")))
    t = F.regexp_replace(t, _NOT_WORD_OR_SPACE, " ")
    ws = words(t)
    if stop:
        ws = F.filter(ws, lambda w: ~w.isin(stop))
    return ws


def noun_forms(word: str | Column) -> Column:
    """A word and what it may be the plural of, by its endings."""
    word = col_of(word)
    singular = [F.when(word.endswith(ending), F.concat(word.substr(F.lit(1), F.length(word) - len(ending)), F.lit(other)))
                for ending, other in NOUN_ENDINGS.items()]
    return F.array_compact(F.array(word, *singular))


def _hash_table(entries: DataFrame) -> Callable[[Column], Column]:
    """A function that looks a word up in a ``token, lemma`` table (null if it is not there).

    The table becomes one constant: an array of small maps, of which a word's hash picks one, so a look-up costs the
    same for any number of entries.  It travels as one text, which the optimizer reads once, so that planning
    does not slow down with the dictionary either.
    """
    buckets = max(1, entries.count() // BUCKET_ENTRIES)

    def bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")

    filled = entries.groupBy("token").agg(F.min("lemma").alias("lemma")) \
        .groupBy(bucket(F.col("token")).alias("bucket")).agg(F.collect_list(F.struct("token", "lemma")).alias("entries"))
    every = entries.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(filled, "bucket", "left")
    maps = F.transform(F.array_sort(F.collect_list(F.struct("bucket", "entries"))),
                       lambda b: F.map_from_entries(F.coalesce(b["entries"], F.array().cast("array<struct<token:string,lemma:string>>"))))
    table = F.from_json(F.lit(every.agg(F.to_json(maps)).first()[0]), "array<map<string,string>>")
    return lambda word: F.element_at(F.get(table, bucket(word)), word)


def lemma_lookup(lemmas: DataFrame, by_rule: bool = False) -> Callable[[Column], Column]:
    """A function from a word to its lemma; a word that the ``token, lemma`` table does not hold stays.

    With ``by_rule``, such a word becomes the shortest noun of the table's lemmas that it may be the plural of.
    The dictionary passes through the driver once; its size depends on the language and not on the texts.
    """
    entries = lemmas.where("token is not null and lemma is not null").select("token", "lemma")
    look = _hash_table(entries)
    if not by_rule:
        return lambda word: F.coalesce(look(word), word)
    noun = _hash_table(entries.select(F.col("lemma").alias("token"), "lemma").distinct())

    def lemma(word: Column) -> Column:
        known = F.filter(noun_forms(word), lambda form: noun(form).isNotNull())
        shortest = F.array_min(F.transform(known, lambda form: F.struct(F.length(form).alias("length"), form.alias("form"))))
        return F.coalesce(look(word), shortest["form"], word)

    return lemma


def clean_text(text: str | Column, lemma: Callable[[Column], Column] | None = None,
               stop_words: list[str] | None = None) -> Column:
    """Lower-case, punctuation to spaces, whitespace split, drop stop words,
    replace words by their lemmas (see :func:`lemma_lookup`), join with single spaces."""
    ws = normalised_words(text, stop_words)
    return F.array_join(F.transform(ws, lemma) if lemma else ws, " ")


def clean_column(df: DataFrame, text: str | Column, lemmas: DataFrame, out: str = "clean",
                 stop_words: list[str] | None = None, by_rule: bool = False) -> DataFrame:
    """Add a cleaned-text column, with words replaced by their lemmas in the ``token, lemma`` table.

    ``by_rule`` also reduces plurals that the table does not list, by their spelling.
    """
    return df.withColumn(out, clean_text(text, lemma_lookup(lemmas, by_rule), stop_words))
