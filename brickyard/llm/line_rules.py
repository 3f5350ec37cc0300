"""Line-first cleaning of web text with DataFrame functions only.

Every line is judged on its own: a line of signs rather than letters, a line that shouts, a navigation line
(short items between separators), a boilerplate phrase or an earlier line again fails and is removed.  A document
that loses more than ``MAX_LOSS`` of its words is rejected.  Whole-text counts of symbols, repeated lines and repeated word
windows reject documents first.  All of it works within a row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.sources.tables import load_table

SPACES = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
MAX_LOSS = 0.3
WINDOW = 3

#: Phrases that mark a line as site furniture rather than text.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "click here", "read more", "sign in", "log in", "subscribe to our newsletter", "share on facebook",
    "share on twitter", "back to top", "skip to content", "enable javascript",
)
#: The phrases as whole words, and how many words a line needs beside them to be text that merely uses one.
PHRASE = rf"(?<![\p{{L}}\p{{M}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{M}}])"
TEXT_WORDS = 8
NAVIGATION = r"(^|\s)[|>»•·]\s\S+(\s\S+)?\s[|>»•·](\s|$)"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """The words of a text: its runs of anything but the six ASCII spaces."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text has twice or more.

    Window hashes carry their place in the low bits, so one sort of plain numbers brings equal windows together.
    Neighbours with equal hashes count as equal once their words are equal too.
    """
    n = F.size(words)

    def windows(w: Column, bits: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
        return F.sort_array(F.transform(places, lambda i: _keyed(w, i, bits)))

    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w).cast("long")))
        return let(bits, lambda b: let(windows(w, b), lambda keys: _covered(w, keys, b)))

    return F.when(n < WINDOW + 1, F.lit(0).cast("long")).otherwise(let(words, count))


def _keyed(words: Column, place: Column, bits: Column) -> Column:
    """A window's hash above, its place below."""
    window = F.xxhash64(*[F.element_at(words, place + i) for i in range(WINDOW)])
    return F.call_function("shiftleft", window, bits).bitwiseOR(place.cast("long"))


def _covered(words: Column, keys: Column, bits: Column) -> Column:
    """Words covered by the windows that equal a neighbour in ``keys``."""
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def same(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        equal = [F.element_at(words, i + k) == F.element_at(words, j + k) for k in range(WINDOW)]
        return (F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0) & equal[0] & equal[1] & equal[2]

    def repeated(key: Column, i: Column) -> Column:
        before = F.when(i > 0, same(key, F.get(keys, i - 1))).otherwise(False)
        return before | F.coalesce(same(key, F.get(keys, i + 1)), F.lit(False))

    places = F.sort_array(F.transform(F.filter(keys, repeated), lambda k: k.bitwiseAND(low)))
    # Each window adds the words that the window before it has not covered.
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).cast("long").alias("last"))
    return F.aggregate(places, start, lambda s, p: F.struct(
        (s["words"] + F.least(F.lit(WINDOW).cast("long"), p - s["last"])).alias("words"), p.alias("last")),
        lambda s: s["words"])


def line_fails(line: Column) -> Column:
    """Whether a line is not running text."""
    size = F.length(line)
    # Vowel signs and accents are marks, and belong to the letters; white space and joiners are neither text nor signs.
    letters = F.length(F.regexp_replace(line, r"[^\p{L}\p{M}]+", ""))
    visible = F.length(F.regexp_replace(line, r"[\s\p{Z}\p{Cf}]+", ""))
    signs = F.regexp_count(line, F.lit(r"[#*$%&|<>!]"))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    lower = F.lower(line)
    phrase = F.lit(False)
    for text in BOILERPLATE:
        phrase = phrase | F.contains(lower, F.lit(text))
    # The exact test of whole words is slower, so only lines with the letters of a phrase take it.
    beside = F.size(text_words(F.regexp_replace(lower, PHRASE, " ")))
    furniture = F.when(phrase, lower.rlike(PHRASE) & (beside < TEXT_WORDS)).otherwise(F.lit(False))
    return (signs * 12 > size) | (letters * 2 < visible) | ((letters >= 20) & (capitals * 2 > letters)) \
        | line.rlike(NAVIGATION) | furniture


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, verdicts and the cleaned text of every row.

    ``kept`` is false for rows that fail the whole-text rules (``base_failed``) or lose more than ``MAX_LOSS`` of
    their words with the failed lines.  Null, empty and blank texts have no words and fail.  Repeated rows are judged
    each on its own; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("words", text_words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"), lines.alias("lines"))
    distinct = F.array_distinct("lines")
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(distinct)).cast("long"))
    rows = rows.withColumn("clean", F.array_join(F.filter(distinct, lambda line: ~line_fails(line)), "\n")).drop("lines")
    left = F.size(text_words(F.col("clean")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return rows.withColumn("clean_words", left.cast("long")).withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & (F.col("clean_words") >= (1 - MAX_LOSS) * F.col("n_words")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return judge_documents(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_words")
