"""Packing without joining documents: power-of-two pieces, bucketed by length.

Every document is tokenized and closed with an end id, then cut by the binary
form of its length: as many pieces of the full sequence length as fit, then one
piece for each set bit of the rest, longest first.  Each piece is a sequence of
its own, so no sequence crosses documents and none needs padding.  Each task hands its sequences
over in buckets of equal length, from which a trainer draws its batches.  Nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from unicodedata import normalize
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.words import slices
from brickyard.sources.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
KEPT = 300_000
SLICE_CHARS = 1_000_000  # the more texts at a time, the fewer lookups of the same word

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence long, "
              "ids binary")


class WordEncoder:
    """Token ids of texts, looked up by word and, for new words, by segment.

    The tokenizer composes characters (NFC), lower-cases, and then splits at white space and wherever letters
    meet other signs, except in contractions such as ``'s``.  A text's ids are therefore those of its
    segments in order.  At most ``KEPT`` words and twice as many segments are remembered.
    """

    SEGMENT = re.compile(r"[^\s']*'\S*|[^\W\d_]+|(?:[^\w\s']|[\d_])+")
    # Special tokens, and signs that Python takes for white space and the tokenizer does not.
    ODD = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Words of letters are normalized and split already, so for them the model alone is enough.
        parts = json.loads(definition)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        parts |= {"normalizer": None, "post_processor": None, "added_tokens": [],
                  "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}}
        self.letters = Tokenizer.from_str(json.dumps(parts))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        whole = [any(map(t.__contains__, self.ODD)) for t in texts]
        split = [[] if odd else normalize("NFC", t).replace("\u03a3", "\u03c3").lower().split()
                 for t, odd in zip(texts, whole)]
        if len(self.words) > KEPT:
            self.words = {}
        new = set().union(*split).difference(self.words)
        plain = {w for w in new if w.isalpha()}
        parts = {w: self.SEGMENT.findall(w) for w in new - plain}
        self._recall(plain.union(*parts.values()))
        known = self.known
        self.words.update((w, known[w]) for w in plain)
        self.words.update((w, b"".join([known[s] for s in segments])) for w, segments in parts.items())
        ids = self.words.__getitem__
        for text, words, odd in zip(texts, split, whole):
            yield self._plain(text) if odd else b"".join(map(ids, words))

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _recall(self, segments: set[str]) -> None:
        """Make the ids of the segments known; when there are too many, those not met lately go."""
        if len(self.known) > KEPT:
            self.older, self.known = self.known, {}
        new = segments.difference(self.known)
        self.known.update((s, self.older[s]) for s in new if s in self.older)
        self._learn([s for s in new if s not in self.older])

    def _learn(self, segments: list[str]) -> None:
        # Letters alone are one word each, so many can be encoded as one text and told apart by their last tokens.
        words = [s for s in segments if s.isalpha()]
        ids = np.array(self.letters.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if words else []
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends):
                self.known[word] = data[4 * start:4 * end]
                start = end
            segments = [s for s in segments if not s.isalpha()]
        self.known.update((s, self._plain(s)) for s in segments)


_ENCODERS: WeakKeyDictionary[Broadcast, WordEncoder] = WeakKeyDictionary()


def word_encoder(definition: Broadcast) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find the words that earlier ones have met.

    It goes with its broadcast, which a worker drops when it turns to another job; its words would else take memory from that job.
    """
    if definition not in _ENCODERS:
        _ENCODERS[definition] = WordEncoder(definition.value)
    return _ENCODERS[definition]


def piece_lengths(tokens: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """``tokens`` as full sequences and then falling powers of two; ``longest`` is a power of two."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   longest: int = SEQUENCE_LENGTH, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """One row per piece, which is also one sequence; in each partition, those of one length follow each other.

    Columns: ``doc_id``, ``start`` and ``length`` (the piece within its document's ids), ``ids``
    (little-endian unsigned 32-bit integers), ``ids_crc32``, ``doc_tokens`` and ``sequence_id``.
    With ``keep_ids=False``, ``ids`` is null, which spares copying them when only the layout is wanted.
    A null or empty text is the end id alone.  Repeated rows are packed each on its own, and
    other columns of ``docs`` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        sequence = 0
        for batch in batches:
            docs_of_batch = batch.column(0).to_pylist()
            for first, texts in slices((x.as_py() for x in batch.column(1)), SLICE_CHARS):
                rows = []
                for doc, ids in zip(docs_of_batch[first:], encoder.encode(texts)):
                    ids, start = ids + end, 0
                    total = len(ids) // 4
                    for length in piece_lengths(total, longest):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append((doc, start, length, zlib.crc32(piece), total, sequence, piece if keep_ids else None))
                        start += length
                        sequence += 1
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    pieces = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(pack, PIECES_DDL)
    # A task counts its own sequences; with its partition number the ids are unique in the whole table.
    numbered = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")
    return pieces.withColumn("sequence_id", numbered).drop("sequence").sortWithinPartitions("length", "sequence_id")


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences in one folder per length, from which batches of equal length are read."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_layout(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(docs, tokenizer_path, keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens; the folder of ``TOKENIZER_DIR`` holds the tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed_layout(load_table(spark, tables_dir, "documents"), path)
