"""License notices in texts, found by MinHash bands over overlapping text windows.

Notices are short templates.  A text is cut into windows that overlap by half, so that any notice lies whole in one
window of its size class.  Windows and templates are hashed to MinHash bands, and a window that shares a band with a
template is a candidate.  The number of bands follows from the similarity that a window with a matching notice has at
least, so that such a window is retrieved with the probability ``FOUND``.  A candidate counts when the window's
shingles contain the set share of the template's shingles.

Licenses of one family share nearly all their words.  A notice is only reported under a template's license if it also names the
same license and version; otherwise it counts as another one of the family, such as ``GPL-other``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.words import Words, mix, slices, span_hashes
from brickyard.sources.tables import load_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
FOUND = 0.9999
BAND_ROWS = 1

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_GPL_OLD_HEADER = (
    "This {2} is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.")
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:")
_BSD_TWO = (
    _BSD_TERMS + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: Notices by license: short ones in common use, the headers that stewards recommend for source files, and longer passages.
TEMPLATES = (
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GPL_HEADER.format("Affero ", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                   "specific language governing permissions and limitations under the License."),
    ("BSD", _BSD_TERMS),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", _BSD_TWO),
    ("BSD-3-Clause", _BSD_TWO + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                                "or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GPL_OLD_HEADER.format("", 2, "program")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GPL_HEADER.format("", 3)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _GPL_OLD_HEADER.format("Lesser ", 2.1, "library")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GPL_HEADER.format("Lesser ", 3)),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


NUMBER = re.compile(r"(?<![\w.])v?(\d+(?:\.\d+)?)(?!\w)")
NAMED = re.compile(r"gnu (?:\w+ )?general public license")


def license_named(license: str, template: str, notice: str) -> str:
    """The license of a template if the notice names the same license and version, else the family's ``other``."""
    family, _, version = license.rpartition("-")
    if not NUMBER.fullmatch(version):
        return license
    wanted = {float(n) for n in NUMBER.findall(template)} & {float(version)}
    same_version = wanted <= {float(n) for n in NUMBER.findall(notice)}
    names = [set(NAMED.findall(" ".join(re.findall(r"\w+", text.lower())))) for text in (template, notice)]
    return license if same_version and names[0] == names[1] else f"{family}-other"


def bands_needed(similarity: float, rows: int = BAND_ROWS, found: float = FOUND) -> int:
    """Bands of ``rows`` hashes with which a pair of the given similarity collides with probability ``found``."""
    return math.ceil(math.log(1 - found) / math.log(1 - similarity**rows))


def _signs() -> np.ndarray:
    """Whether a code point is punctuation or space; the last entry stands for all higher ones."""
    out = np.zeros(0x2071, bool)
    out[:128] = [not chr(c).isalnum() for c in range(128)]
    out[0xA0:0xC0] = [not chr(c).isalnum() for c in range(0xA0, 0xC0)]
    out[0x2000:0x2070] = True
    return out


SIGNS = _signs()


class Shingles:
    """The runs of ``SHINGLE_WORDS`` words of some texts, without regard to case and to punctuation around words.

    Words of punctuation alone, such as comment marks, do not count.  ``hashes[i]`` is the run from word ``begins[i]`` to
    word ``ends[i]``; the runs of text ``j`` are those from ``first[j]`` to ``first[j + 1]``, and none crosses texts.
    """

    def __init__(self, words: Words, size: int = SHINGLE_WORDS):
        inner = ~SIGNS[np.minimum(words.codes, len(SIGNS) - 1)]
        places = np.flatnonzero(inner)
        sums = np.concatenate(([0], np.cumsum(inner)))
        before, after = sums[words.starts], sums[words.ends]
        kept = np.flatnonzero(after > before)
        hashes = span_hashes(words.lowered(), places[before[kept]], places[after[kept] - 1] + 1)
        n = max(0, len(kept) - size + 1)
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out += hashes[i:i + n] * np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 2**64) | 1)
        begins, ends = kept[:n], kept[size - 1:]
        text = np.searchsorted(words.first, begins, "right")
        whole = ends < words.first[np.minimum(text, len(words.first) - 1)]
        self.hashes, self.begins, self.ends = mix(out[whole]), begins[whole], ends[whole]
        self.first = np.searchsorted(self.begins, words.first)


class TemplateIndex:
    """Templates by size class, with the bands that lead to them."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT):
        self.names = [name for name, _ in templates]
        self.sets = [np.unique(Shingles(Words([text])).hashes) for _, text in templates]
        if any(len(s) == 0 for s in self.sets):
            raise ValueError(f"a template needs {SHINGLE_WORDS} words")
        self.containment = containment
        self.known = np.unique(np.concatenate(self.sets))
        # Size classes double; a window of twice the class overlaps the next by half, so a notice lies whole in one.
        classes = {1 << (len(s) - 1).bit_length() for s in self.sets}
        self.classes = []
        for size in sorted(classes):
            members = [i for i, s in enumerate(self.sets) if 1 << (len(s) - 1).bit_length() == size]
            smallest = min(len(self.sets[i]) for i in members)
            shared = math.ceil(containment * smallest)
            least = shared / (2 * size + smallest - shared)
            seeds = mix(np.arange(1, BAND_ROWS * bands_needed(least) + 1, dtype=np.uint64) + np.uint64(size << 32))
            index: dict[tuple[int, int], list[int]] = {}
            for i in members:
                for band, key in enumerate(self._keys(np.array([mix(self.sets[i] ^ s).min() for s in seeds])[:, None])):
                    index.setdefault((band, int(key[0])), []).append(i)
            self.classes.append((size, seeds, index))

    @staticmethod
    def _keys(lows: np.ndarray) -> np.ndarray:
        """Band keys from the lowest hashes: one row per hash function in, one per band out."""
        keys = lows.reshape(-1, BAND_ROWS, lows.shape[1])
        out = keys[:, 0].copy()
        for row in range(1, BAND_ROWS):
            out = mix(out + keys[:, row])
        return out

    def find(self, shingles: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Template, first shingle, last shingle and containment of each notice.

        The shingles of text ``j`` are those from ``first[j]`` to ``first[j + 1]``.  Windows start anew at each text,
        so what is found in a text does not depend on its neighbours.
        """
        # Only a text that shares a shingle with a template can share a band with it.
        places = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        seen = np.concatenate(([0], np.cumsum(self.known[places] == shingles)))
        texts = np.flatnonzero(seen[first[1:]] > seen[first[:-1]])
        if not len(texts):
            return []
        lengths = first[texts + 1] - first[texts]
        borders = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(borders[-1]) + np.repeat(first[texts] - borders[:-1], lengths)
        shingles = shingles[at]
        hits: set[tuple[int, int, int]] = set()
        for size, seeds, index in self.classes:
            halves = -(-lengths // size)
            text = np.repeat(np.arange(len(texts)), halves)
            starts = borders[text] + size * (np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves))
            stops = np.minimum(starts + 2 * size, borders[text + 1])
            alone = np.append(text[1:] != text[:-1], True)
            wanted = {band: np.array(sorted(k for b, k in index if b == band), np.uint64) for band in range(len(seeds) // BAND_ROWS)}
            lows = []
            for seed in seeds:
                half = np.minimum.reduceat(mix(shingles ^ seed), starts)
                lows.append(np.where(alone, half, np.minimum(half, np.append(half[1:], half[-1]))))
                if len(lows) % BAND_ROWS == 0:
                    band = len(lows) // BAND_ROWS - 1
                    keys = self._keys(np.array(lows[-BAND_ROWS:]))[0]
                    for window in np.flatnonzero(np.isin(keys, wanted[band])):
                        hits.update((int(starts[window]), int(stops[window]), t) for t in index[band, int(keys[window])])
        matched = []
        for begin, end, template in hits:
            places = begin + np.flatnonzero(np.isin(shingles[begin:end], self.sets[template]))
            share = len(np.unique(shingles[places])) / len(self.sets[template])
            if share >= self.containment:
                matched.append((-share * len(self.sets[template]), -share, begin, template, places))
        # Neighbouring windows see the same notice, and licenses share wording: each shingle counts for the notice that
        # explains most of them.
        taken = np.zeros(len(shingles), bool)
        found = []
        for _, _, _, template, places in sorted(matched, key=lambda m: m[:4]):
            places = places[~taken[places]]
            share = len(np.unique(shingles[places])) / len(self.sets[template])
            if share >= self.containment:
                taken[places] = True
                found.append((template, int(at[places[0]]), int(at[places[-1]]), share))
        return sorted(found, key=lambda f: (f[1], f[0]))


RESULT = "doc_id long, license string, start long, end long, containment double"


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, ``start`` and ``end`` (code points), ``containment``.

    The same notice twice within one window counts as
    one.  Null, empty and short texts have none.  Repeated rows are searched each on its own; other columns are not read.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, containment))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = index.value.names
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in slices(x.as_py() for x in batch.column(1)):
                words = Words(texts)
                shingles = Shingles(words)
                rows = []
                for template, begin, end, share in index.value.find(shingles.hashes, shingles.first):
                    doc = int(np.searchsorted(shingles.first, begin, "right")) - 1
                    offset = int(words.offsets[doc])
                    start, stop = int(words.starts[shingles.begins[begin]]) - offset, int(words.ends[shingles.ends[end]]) - offset
                    license = license_named(names[template], templates[template][1], texts[doc][start:stop])
                    rows.append((ids[first + doc], license, start, stop, share))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "license", "start", "end", "containment"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(search, RESULT)


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_notices(load_table(spark, tables_dir, "documents"))
