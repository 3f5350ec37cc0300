"""Personal data in texts: patterns, and a skip-chain random field that carries labels to repeated tokens.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Every token with an
``@`` or at least seven digits is also a node of a random field over its document.  A node's own potential comes from its shape.
Nodes in sequence are linked.  Nodes that repeat each other or share their last seven digits or their local part are
each linked to one shared node.  What a pattern matches is fixed to its kind, and so is the shared node of its group.  Loopy
message passing over these links labels a token that no pattern matches, such as a phone number written without its country
code, when the same number is recognised elsewhere in the document, however often and however far away it is repeated.

The potentials are log ratios counted on all documents, labelled by the patterns.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.words import slices
from brickyard.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
SIMILAR_DIGITS = 7
STEPS = 12
DAMPING = 0.3
NEVER = -1e9  # log potential of the other kinds at a node whose kind is known, beyond what any number of links can add

# A start inside a run of digits can only match if the start of the run does, so looking back changes no match.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT = re.compile(r"[0-9]")
NUMBER = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}(?![A-Za-z0-9])")
AT_WORD = re.compile(r"[^\s@]*@[^\s@]*[A-Za-z0-9]")
Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns, by kind and then start, in code points."""
    spans, last = [], 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                last = match.end()
                spans.append((0, start, last))
    first = DIGIT.search(text)
    if first:
        at = first.start()
        for match in IP.finditer(text, at):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
                spans.append((1, *match.span()))
        for match in CARD.finditer(text, at):
            if match.end() - match.start() >= 16:
                digits = match.group().replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((2, *match.span()))
        if "+" in text:
            for match in PHONE.finditer(text):
                if 8 <= sum(map(str.isdigit, match.group())) <= 15:
                    spans.append((3, *match.span()))
    return spans


def _nodes(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, shape and likeness key of the tokens that may be personal data."""
    nodes = []
    if "@" in text:
        for match in AT_WORD.finditer(text):
            word = match.group().lower()
            local, _, domain = word.partition("@")
            nodes.append((*match.span(), "@." if "." in domain else "@", "@" + local if local else word + "@"))
    first = DIGIT.search(text)
    if first:
        for match in NUMBER.finditer(text, max(0, first.start() - 1)):
            token = match.group()
            digits = re.sub("[^0-9]", "", token)
            marks = "".join(sorted(set(token) - set("0123456789 ")))
            card = 16 <= len(digits) <= 19 and passes_luhn(digits)
            nodes.append((*match.span(), f"{min(len(digits), 20)}{marks}{'*' * card}", digits[-SIMILAR_DIGITS:]))
    nodes.sort()
    return nodes


def _labels(nodes: list[tuple], spans: list[Span]) -> list[int]:
    """The kind of the pattern match that overlaps each node, the first kind if several do."""
    labels = [OTHER] * len(nodes)
    for kind in reversed(range(OTHER)):
        own = [s for s in spans if s[0] == kind]
        starts = [s[1] for s in own]
        for i, node in enumerate(nodes if own else ()):
            before = bisect_left(starts, node[1])
            if before and own[before - 1][2] > node[0]:
                labels[i] = kind
    return labels


def _links(nodes: list[tuple]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours in sequence, and each node with the next one like it."""
    last: dict[str, int] = {}
    alike = []
    for i, node in enumerate(nodes):
        if node[3] in last:
            alike.append((last[node[3]], i))
        last[node[3]] = i
    return [(i, i + 1) for i in range(len(nodes) - 1)], alike


def learn_potentials(docs: DataFrame) -> dict:
    """Shape, sequence and likeness potentials from all ``text`` rows; each task counts its own, and only sums are collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                nodes = _nodes(text)
                spans = pattern_spans(text) if nodes else []
                labels = _labels(nodes, spans)
                # A token like one that a pattern matches counts as of its kind, however it is written.
                kinds = {n[3]: label for n, label in zip(nodes, labels) if label != OTHER}
                labels = [kinds.get(n[3], OTHER) if label == OTHER else label for n, label in zip(nodes, labels)]
                seen.update(("shape " + n[2], label) for n, label in zip(nodes, labels))
                for name, links in zip(("sequence", "likeness"), _links(nodes)):
                    seen.update((name, int(labels[i] == labels[j])) for i, j in links)
        keys = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()),
             pa.array([seen[k] for k in keys], pa.int64())], ["name", "value", "n"])

    counts = docs.select("text").mapInArrow(count, "name string, value long, n long") \
        .groupBy("name", "value").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    agree = {"sequence": [1.0, 1.0], "likeness": [1.0, 20.0]}
    for name, value, n in counts:
        if name in agree:
            agree[name][value] += n
        else:
            shapes.setdefault(name.removeprefix("shape "), _unseen()).__setitem__(value, n + _unseen()[value])
    pair = {}
    for name, (differ, same) in agree.items():
        matrix = np.full((OTHER + 1, OTHER + 1), differ / (differ + same) / OTHER)
        np.fill_diagonal(matrix, same / (differ + same))
        pair[name] = np.log(matrix)
    pair["sequence"] = pair["sequence"] * 0.25  # neighbours say little once the shapes are known
    return {"shapes": {k: np.log(v / v.sum()) for k, v in shapes.items()}, **pair}


def _unseen() -> np.ndarray:
    """Counts before any is seen: a token is not personal data unless something says so."""
    return np.array([0.1] * OTHER + [1.0])


def _groups(nodes: list[tuple], labels: list[int]) -> list[tuple[list[int], int]]:
    """Places of the nodes that are alike, and the kind that patterns give most of them, ``OTHER`` if none."""
    groups: dict[str, list[int]] = {}
    for i, node in enumerate(nodes):
        groups.setdefault(node[3], []).append(i)
    out = []
    for places in groups.values():
        if len(places) > 1:
            kinds = Counter(labels[i] for i in places if labels[i] != OTHER)
            out.append((places, min(kinds, key=lambda k: (-kinds[k], k)) if kinds else OTHER))
    return out


def field_labels(graphs: list[list[tuple]], labels: list[list[int]], potentials: dict) -> np.ndarray:
    """Beliefs of all nodes of several documents after loopy message passing, one row per node.

    ``labels`` has the kind that a pattern gives each node, or ``OTHER``.
    """
    unseen = np.log(_unseen() / _unseen().sum())
    known = np.where(np.eye(OTHER + 1, dtype=bool), 0.0, NEVER)
    own = [potentials["shapes"].get(n[2], unseen) if label == OTHER else known[label]
           for nodes, kinds in zip(graphs, labels) for n, label in zip(nodes, kinds)]
    size = len(own)
    sources, targets, tables, base = [], [], [], 0
    for nodes, kinds in zip(graphs, labels):
        links = [(base + i, base + i + 1, False) for i in range(len(nodes) - 1)]
        for places, kind in _groups(nodes, kinds):
            links += [(base + i, len(own), True) for i in places]
            own.append(np.zeros(OTHER + 1) if kind == OTHER else known[kind])
        for i, j, alike in links:
            sources += [i, j]
            targets += [j, i]
            tables += [alike] * 2
        base += len(nodes)
    own = np.array(own).reshape(-1, OTHER + 1)
    if sources:
        source, target = np.array(sources), np.array(targets)
        back = np.arange(len(source)) ^ 1  # the same link in the other direction
        table = np.stack([potentials["sequence"], potentials["likeness"]])[np.array(tables, int)]
        sent = np.zeros((len(source), OTHER + 1))
        for _ in range(STEPS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + table, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            sent = DAMPING * sent + (1 - DAMPING) * new
        np.add.at(own, target, sent)
    own = own[:size]
    return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True)) if len(own) else own


def find_spans(texts: list[str], potentials: dict) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and all spans with those that the random field adds."""
    base = [pattern_spans(t) for t in texts]
    graphs = [_nodes(t) for t in texts]
    labels = [_labels(nodes, spans) for nodes, spans in zip(graphs, base)]
    beliefs, at, out = field_labels(graphs, labels, potentials), 0, []
    for spans, nodes, matched in zip(base, graphs, labels):
        more = []
        for node, label, belief in zip(nodes, matched, beliefs[at:at + len(nodes)]):
            kind = int(belief.argmax())
            if kind != OTHER and belief[kind] > 0.5 and label == OTHER:
                more.append((kind, node[0], node[1]))
        at += len(nodes)
        out.append((spans, sorted(spans + more)))
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_spans(docs: DataFrame, potentials: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: counts by kind (``n_email`` and so on), all ``spans`` and a checksum of the pattern spans.

    A span reads ``kind:start:end`` in code points.  Null texts count as empty; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(potentials)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(x.as_py() for x in batch.column(1)):
                found = find_spans(texts, model.value)
                counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(OTHER)]
                sums = [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *counts, pa.array(sums),
                     pa.array([_joined(spans) for _, spans in found])],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        find, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by the name of its kind; overlapping spans become one."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join(out) + text[last:]


def masked_documents(docs: DataFrame, potentials: dict, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; null stays null and other columns are unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(potentials)

    @F.pandas_udf("string")
    def masked(column):
        import pandas as pd

        out = []
        for _, texts in slices(column):
            out += [mask(t, spans) for t, (_, spans) in zip(texts, find_spans(texts, model.value))]
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_column, F.when(F.col(text_column).isNotNull(), masked(F.col(text_column))))


def documents_with_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_spans(docs, learn_potentials(docs))
