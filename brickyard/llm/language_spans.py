"""Language identification, word by word and with spans for texts that mix languages.

The script of a word's letters narrows the languages to those that were seen in it.  Each word gets a log
probability per language from the character trigrams it is made of.  The best path through a text pays
``SWITCH`` for every change of language, so single odd words do not start a span.  A document's language is
that of most of its letters.

Trigram counts come from a bounded sample of documents with a known language (``SAMPLE_ROWS``); their
number is fixed by the size of the hash table.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.words import Words, slices
from brickyard.sources.tables import load_table

SAMPLE_ROWS = 20_000
BITS = 15
SWITCH = 12.0
UNKNOWN = "und"
#: First code points of the ranges that the script of a letter is told by.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic scripts
    0x0E00,  # Thai, Lao, Tibetan and Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul jamo
    0x1200,  # other scripts of the basic plane
    0x1E00,  # Latin, extended
    0x1F00,  # Greek, extended
    0x2000,  # other signs
    0x3040,  # Japanese syllables
    0x3100,  # Chinese characters
    0xAC00,  # Hangul syllables
    0xD7B0,  # others
])
SCRIPTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0, 1, 10, 11, 12, 9, 10])


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For every code point its lower case, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


class Letters:
    """Trigram places, scripts and letter counts of the words of some texts."""

    def __init__(self, texts: list[str]):
        self.words = Words(texts)
        codes = letter_table()[self.words.codes]
        # A trigram lies around each letter; whatever is no letter counts as the edge of a word.
        around = np.concatenate(([0], codes, [0])).astype(np.uint64)
        mixed = (around[:-2] * np.uint64(0x9E3779B1) + around[1:-1]) * np.uint64(0x85EBCA77) + around[2:]
        self.places = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32)
        self.is_letter = codes > 0
        sums = np.concatenate(([0], np.cumsum(self.is_letter)))
        self.sizes = sums[self.words.ends] - sums[self.words.starts]
        # The first letter of a word stands for its script.
        places = np.flatnonzero(self.is_letter)
        first = places[np.minimum(sums[self.words.starts], max(0, len(places) - 1))] if len(places) else self.words.starts
        self.scripts = SCRIPTS[np.searchsorted(SCRIPT_STARTS, codes[first], "right") - 1]


class LanguageModel:
    """Log probabilities of trigrams and the scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        total = counts.sum(axis=0, keepdims=True)
        self.trigrams = np.log((counts + 0.2) / (total + 0.2 * len(counts))).astype(np.float32)
        # A language takes part in a script that holds a thousandth of its letters, or in any if no language does.
        seen = scripts > 0.001 * scripts.sum(axis=0, keepdims=True)
        seen[~seen.any(axis=1)] = True
        self.excluded = np.where(seen, 0.0, -1e4).astype(np.float32)

    def word_scores(self, letters: Letters) -> np.ndarray:
        """One row per word and one column per language; words without letters score 0 for all."""
        at = np.flatnonzero(letters.is_letter)
        sums = np.zeros((len(at) + 1, len(self.languages)))
        np.cumsum(self.trigrams[letters.places[at]], axis=0, out=sums[1:], dtype=float)
        before = np.searchsorted(at, letters.words.starts)
        scores = sums[before + letters.sizes] - sums[before]
        return scores + np.where(letters.sizes > 0, 1, 0)[:, None] * self.excluded[letters.scripts]


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the path with the highest sum of scores less ``switch`` per change."""
    total = scores.sum(axis=0)
    best = int(total.argmax())
    # No run of words gains as much as half a switch: no path with a change is better than the best language alone.
    gains = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, best:best + 1], axis=0)))
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= switch / 2:
        return np.full(len(scores), best)
    back = np.empty(scores.shape, np.int16)
    stay = list(range(scores.shape[1]))
    value = [0.0] * len(stay)
    for i, row in enumerate(scores.tolist()):
        top = max(stay, key=value.__getitem__)
        least = value[top] - switch
        back[i] = [k if value[k] >= least else top for k in stay]
        value = [max(v, least) + s for v, s in zip(value, row)]
    path = np.empty(len(scores), int)
    at = max(stay, key=value.__getitem__)
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = back[i, at]
    return path


def label_texts(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
    """Per text its main language, the share of letters times confidence, and spans in code points."""
    letters = Letters(texts)
    words = letters.words
    all_scores = model.word_scores(letters)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        sizes = letters.sizes[a:b]
        if not sizes.any():
            yield UNKNOWN, 0.0, []
            continue
        scores = all_scores[a:b]
        path = best_path(scores)
        share = np.bincount(path, sizes, len(model.languages))
        main = int(share.argmax())
        # How clearly the main language wins on its own words.
        total = scores[path == main].sum(axis=0)
        clear = 1 / np.exp(np.clip(total - total[main], -50, 0)).sum()
        starts = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1))
        ends = np.concatenate((starts[1:], [b - a])) - 1
        offset = words.offsets[i]
        spans = [(int(words.starts[a + s] - offset), int(words.ends[a + e] - offset), model.languages[path[s]])
                 for s, e in zip(starts, ends)]
        yield model.languages[main], float(clear * share[main] / share.sum()), spans


def train(known: DataFrame, max_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from ``text`` and ``lang``, counted on about ``max_rows`` rows.

    Every language has an equal part of them, or all its rows if they are fewer, so that rare languages are learned
    from tables of any size.  Rows are picked by hash of all their columns.
    """
    known = known.where("lang is not null and text is not null")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    picked = F.pmod(F.xxhash64(*known.columns, F.lit(7)), F.lit(1 << 40)) / float(1 << 40)
    shares = [(lang, max_rows / len(rows) / n) for lang, n in rows.items()]
    quotas = known.sparkSession.createDataFrame(shares, "_lang string, _share double")
    sample = known.join(F.broadcast(quotas), F.col("lang") == F.col("_lang")).where(picked < F.col("_share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        size = 1 << BITS
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for first, texts in slices(x.as_py() for x in batch.column(1)):
                letters = Letters(texts)
                for i, language in enumerate(languages[first:first + len(texts)]):
                    own = counts.setdefault(language, np.zeros(size + 13, np.int64))
                    a, b = letters.words.offsets[i:i + 2]
                    own[:size] += np.bincount(letters.places[a:b][letters.is_letter[a:b]], minlength=size)
                    a, b = letters.words.first[i:i + 2]
                    own[size:] += np.bincount(letters.scripts[a:b], letters.sizes[a:b], 13).astype(np.int64)
        for language, own in counts.items():
            places = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(places), pa.string()), pa.array(places), pa.array(own[places])], ["lang", "place", "n"])

    rows = sample.select("lang", "text").mapInArrow(count, "lang string, place long, n long") \
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in rows})
    table = np.zeros(((1 << BITS) + 13, len(languages)))
    for language, place, n in rows:
        table[place, languages.index(language)] = n
    return LanguageModel(languages, table[:1 << BITS], table[1 << BITS:])


def label_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``spans`` (``language:start:end``, comma-joined) per row.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if the model knows no
    language.  Repeated rows are labelled each on its own; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(x.as_py() for x in batch.column(1)):
                found = list(label_texts(texts, shared.value)) if shared.value.languages else [(UNKNOWN, 0.0, [])] * len(texts)
                spans = [",".join(f"{lang}:{a}:{b}" for a, b, lang in f[2]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([f[0] for f in found]),
                     pa.array([f[1] for f in found], pa.float64()), pa.array(spans)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")) \
        .mapInArrow(label, "doc_id long, lang_pred string, score double, spans string")


def documents_with_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
