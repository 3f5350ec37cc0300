"""Secrets in texts, with DataFrame functions only: known forms, and strings too random to be words.

Three patterns find assigned credentials, access key ids and long hexadecimal strings.  Other candidate strings
are judged by entropy: a window slides over the string, the counts of its characters are updated as one
character enters and one leaves, and the highest Shannon entropy of any window is compared with the threshold of the
string's character class.  Allow-listed forms, such as identifiers known to be public, are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.sources.tables import load_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
MISSED = 0.01  # share of random strings of one window's length that fall below the threshold of their class


def _partitions(total: int, largest: int) -> Iterator[list[int]]:
    """All ways to write ``total`` as a sum of falling positive numbers."""
    if total == 0:
        yield []
    for part in range(min(total, largest), 0, -1):
        for rest in _partitions(total - part, part):
            yield [part, *rest]


def least_entropy(letters: int, missed: float = MISSED, window: int = WINDOW) -> float:
    """The entropy in bits that all but a share ``missed`` of random strings over so many letters reach."""
    chances = []
    for counts in _partitions(window, window):
        if len(counts) <= letters:
            strings = math.perm(letters, len(counts)) * math.factorial(window)
            for same in Counter(counts).values():
                strings //= math.factorial(same)
            strings //= math.prod(map(math.factorial, counts))
            entropy = math.log2(window) - sum(c * math.log2(c) for c in counts) / window
            chances.append((entropy, strings / letters**window))
    below = 0.0
    for entropy, chance in sorted(chances):
        below += chance
        if below > missed:
            return entropy - 1e-9  # sums of the same terms in another order differ in the last digits
    return math.log2(window)


#: Character classes of candidate strings, the alphabet each is counted over, and the least entropy in bits of a secret.
CLASSES = (
    ("hex", r"^[0-9A-Fa-f-]+$", "0123456789ABCDEFabcdef-", least_entropy(16)),
    ("upper", r"^[0-9A-Z_-]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_-", least_entropy(36)),
    ("lower", r"^[0-9a-z_-]+$", "0123456789abcdefghijklmnopqrstuvwxyz_-", least_entropy(36)),
    ("mixed", r"^.+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", least_entropy(62)),
)
#: A candidate holds digits and letters; words joined by hyphens or underscores do not.  An equals sign parts a name from its
#: value, so it only belongs to a candidate as padding at the end.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?<!(?:md5|sha1|sha256|sha384|sha512)=)(?=[A-Za-z0-9+/_-]{20})"
             r"(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]++={0,2}+")
#: Forms that look random and are public: UUIDs, and checksums with their algorithm named.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(md5|sha1|sha256|sha384|sha512)[-_]",
)
#: One part of a name: a word with numbers after it.
NAME_PART = r"^([A-Z]?[a-z]+|[A-Z]*)[0-9]*$"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str, kind: str, least: int = 1, group: int = 0) -> Column:
    """Leftmost matches as structs of ``start``, ``end`` (code points), ``kind`` and ``value``.

    Spark returns the matches and, by splitting, the text between them; their lengths add up to the places.
    A match counts if its ``group`` has ``least`` characters at least.
    """
    number = KINDS.index(kind)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(number).alias("kind"), part["value"].alias("value"))
        holds = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(holds, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, begin, step, lambda state: state["spans"])


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any window of a string.

    With counts ``c`` the entropy is ``log2(w) - sum(c * log2(c)) / w``.  One character entering and one
    leaving change two counts, so the sum is updated by four looked-up terms.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    counts = F.array_repeat(F.lit(0), len(alphabet) + 1)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    start = F.struct(counts.alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def moved(codes: Column):
        def step(state: Column, i: Column) -> Column:
            new = F.get(codes, i)
            old = F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1))
            before, left = F.get(state["counts"], new), F.get(state["counts"], old)
            unchanged = new == old
            grown = F.when(unchanged, 0.0).otherwise(F.get(terms, before + 1) - F.get(terms, before))
            shrunk = F.when(unchanged | (old < 0), 0.0).otherwise(F.get(terms, left - 1) - F.get(terms, left))
            counts = F.transform(state["counts"], lambda c, k: c + (k == new).cast("int") - (k == old).cast("int"))
            total = state["sum"] + grown + shrunk
            least = F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))
        return step

    return let(codes, lambda c: F.aggregate(
        F.sequence(F.lit(0), F.size(c) - 1), start, moved(c),
        lambda state: F.lit(math.log2(window)) - state["least"] / window))


def is_name(value: Column) -> Column:
    """Whether a string is a path in lower case, or words with numbers after them, joined by hyphens, underscores or slashes.

    The parts are tested one by one: Java's patterns recurse over a repeated group, so a string of many parts would
    exhaust the stack of the task.
    """
    path = value.rlike("^[a-z0-9_/-]+$") & value.rlike("[a-z0-9_-]/") & ~value.contains("//")
    parts = F.split(value, "[_/-]")
    return path | ((F.size(parts) > 1) & F.forall(parts, lambda part: part.rlike(NAME_PART)))


def is_random(value: Column) -> Column:
    """Whether a candidate's entropy reaches the threshold of its class, unless it is allow-listed.

    Parts between slashes are judged each on its own, so that a path does not hide a token in it.  A slash is also a letter of
    Base64: a candidate without a part as long as a window is judged as a whole.
    """
    def judge(part: Column) -> Column:
        judged = F.lit(False)
        for _, pattern, alphabet, least in reversed(CLASSES):
            judged = F.when(part.rlike(pattern), window_entropy(part, alphabet) >= least).otherwise(judged)
        allowed = is_name(part)
        for pattern in ALLOWED:
            allowed = allowed | part.rlike(pattern)
        return F.when(allowed, F.lit(False)).otherwise(judged)

    def long_parts(value: Column) -> Column:
        return F.filter(F.split(value, "/"), lambda part: F.length(part) >= WINDOW)

    judged = let(long_parts(value), lambda parts: F.when(F.size(parts) > 0, parts).otherwise(F.array(value)))
    return F.exists(judged, lambda part: part.rlike("[0-9]") & part.rlike("[A-Za-z]") & judge(part))


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the ``known`` spans by pattern and the ``random`` ones by entropy, ordered by start.

    A span is a struct of ``start``, ``end`` (code points, end exclusive), ``kind`` (place in ``KINDS``) and ``value``.
    Random strings that overlap a known span are part of it and not listed again.  Null texts count as empty;
    repeated rows are searched each on its own, and other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")

    def where(pattern: str, found: Column) -> Column:
        return F.when(F.col("text").rlike(pattern), found).otherwise(none)

    t = F.col("text")
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id", where(ASSIGN, matches(t, ASSIGN, "assign", 12, 1)).alias("assign"),
        where(ACCESS, matches(t, ACCESS, "access", 18)).alias("access"),
        where(HEX, matches(t, HEX, "hex")).alias("hex"),
        where(CANDIDATE, matches(t, CANDIDATE, "entropy")).alias("candidates"))
    known = F.array_sort(F.concat("assign", "access", "hex"))
    free = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    return rows.withColumn("known", known).select("doc_id", "known", F.filter(free, lambda c: is_random(c["value"])).alias("random"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.size(F.filter(spans, lambda span: span["kind"] == number)).cast("long").alias(f"n_{kind}")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a checksum of the pattern spans, and all spans."""
    found = secret_spans(load_table(spark, tables_dir, "documents"))
    counts = [_count(F.col("known"), kind) for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("known", "random"))).alias("spans"))
