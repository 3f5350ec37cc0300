"""Operators on documents against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from brickyard.llm import (
    language_spans,
    license_windows,
    line_rules,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    secrets,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, value string, size int"
SYLLABLES = ["ka", "lo", "mi", "ter", "san", "po", "ri", "un"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def table(spark, texts, sources=None):
    """Documents with extra columns whose names clash with names that operators use inside."""
    rows = [(i, t, None, sources[i] if sources else None, None, "w", "v", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 3000)
    changed = long.split()
    changed[1500] = "other"
    base = prose(2, 80).split()
    return [None, "", " \n\t", "one two", "One TWO", long, long, " ".join(changed), " ".join(base),
            " ".join(base[:40] + ["x"] + base[41:]), " ".join(base[:70]), "a b c a b c\na b c a b c\né\U0001f600 # |", prose(3, 60)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_brute_force(spark, odd_texts):
    sets = []
    for text in odd_texts:
        w = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.near_duplicate_components(table(spark, odd_texts)).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_components(table(spark, [])).count() == 0


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    got = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_line_rules_match_brute_force(spark, odd_texts):
    got = {r.doc_id: r for r in line_rules.judge_documents(table(spark, odd_texts)).collect()}
    for i, text in enumerate(odd_texts):
        w = words_of(text)
        windows = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        covered = {j + k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
    menu = "\n".join(["home | about | news | contact"] * 3 + [prose(5, 30)] + ["x | y | z | " + w for w in prose(6, 20).split()])
    assert [r.kept for r in line_rules.judge_documents(table(spark, [menu, prose(7, 90)])).orderBy("doc_id").collect()] == [False, True]


def test_lines_with_vowel_signs_or_indents_are_text(spark):
    lines = ["यह किताब मेरी है और मैं इसे हर दिन पढ़ती हूँ।", "हम लोग कल सुबह जल्दी उठे और नदी के किनारे गए।", " " * 60 + "A line that stands far to the right."]
    rows = spark.createDataFrame([(x,) for x in [*lines, "12 34 56 78 ab"]], "line string")
    assert [r.fails for r in rows.select(line_rules.line_fails(F.col("line")).alias("fails")).collect()] == [False, False, False, True]


def test_sentences_that_use_a_phrase_are_text(spark):
    text = ["We design in pencil first.", "My blog in brief.", "They spread more jam.", "I read more books about the sea in summer than in any winter."]
    furniture = ["Read more", "Sign in | Register", "© 2024 Example. All rights reserved.", "Log in to continue"]
    rows = spark.createDataFrame([(x,) for x in text + furniture], "line string")
    assert [r.fails for r in rows.select(line_rules.line_fails(F.col("line")).alias("fails")).collect()] == [False] * 4 + [True] * 4


def test_other_versions_of_a_license_are_told_apart(spark):
    header = license_windows._GPL_OLD_HEADER
    texts = ["This work is licensed under the GNU General Public License, version 1.", header.format("Library ", 2, "library"),
             header.format("", 2, "program"), "This work is licensed under the GNU General Public License, version 3.",
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
             "that the above copyright notice and this permission notice appear in all copies.", "Licensed under the Apache License, Version 2.0."]
    got = {r.doc_id: r.license for r in license_windows.license_notices(table(spark, texts)).collect()}
    assert got[0] == "GPL-other" and got[1].endswith("-other")
    assert [got[i] for i in (2, 3, 4, 5)] == ["GPL-2.0", "GPL-3.0", "ISC", "Apache-2.0"]


def test_personal_data_patterns_and_repeated_tokens(spark):
    # Made-up addresses and numbers.
    texts = ["Call +1 (974) 555-3436 or a.b@x.example.com. Later 974-555-3436 again.", "id 1234567 and 10.1.2.3, not 10.1.2.999",
             "card 4111 1111 1111 1111, no card 4111111111111112", None, ""]
    docs = table(spark, texts)
    potentials = personal_data.learn_potentials(docs.select("text"))
    rows = {r.doc_id: r for r in personal_data.personal_spans(docs, potentials).collect()}
    assert rows[0].spans.split(",") == ["email:26:43", "phone:5:22", "phone:51:63"]
    assert (rows[1].n_ip, rows[2].n_card, rows[3].spans) == (1, 1, "")
    base = "email:26:43,phone:5:22"
    assert rows[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(docs, potentials).collect()}
    assert masked[0] == "Call [phone] or [email]. Later [phone] again." and masked[3] is None


def test_every_repeat_of_a_recognised_number_is_found(spark):
    # Made-up numbers; the repeats have a form that the sample does not hold.
    sample = table(spark, [f"call +1 974 555 {i:04} or 974 555 {i:04}, order {i * 7919 + 10**8}" for i in range(200)])
    potentials = personal_data.learn_potentials(sample.select("text"))
    for repeats in (1, 3, 30, 300):
        text = "+1 974 555 3436" + " or (974)-555.3436" * repeats + " not 123456789"
        (_, spans), = personal_data.find_spans([text], potentials)
        assert len(spans) == repeats + 1 and {s[0] for s in spans} == {3}


def test_secrets_and_entropy(spark):
    # Made-up strings in the form of credentials.
    texts = ["Token: 'abcdefghijkl' and AKIA" + "Q" * 14, "x 0123456789abcdef0 y", "key q8Zr3Kx0PvL7mT2nWb9YcD5e here",
             "id 123e4567-e89b-12d3-a456-426614174000", None, "token = short"]
    got = {r.doc_id: (len(r.known), len(r.random)) for r in secrets.secret_spans(table(spark, texts)).collect()}
    assert got == {0: (2, 0), 1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}
    value = "aaaaaaaaaabbbbbbbbbbcdefghijaaaaaaaaaaaa"
    windows = [Counter(value[i:i + 20]) for i in range(len(value) - 19)]
    best = max(-sum(c / 20 * np.log2(c / 20) for c in w.values()) for w in windows)
    row = spark.createDataFrame([(value,)], "v string").select(
        secrets.window_entropy(F.col("v"), secrets.CLASSES[2][2]).alias("e"))
    assert abs(row.first().e - best) < 1e-9


def test_random_strings_of_every_alphabet_are_secrets(spark):
    # Made-up random strings, not real credentials.
    rng = random.Random(3)
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    for letters in (digits + lower, digits + lower.upper(), digits + lower + lower.upper()):
        values = ["".join(rng.choices(letters, k=18)) + "7" + letters[-1] for _ in range(500)]
        rows = secrets.secret_spans(table(spark, [f"see {v} here" for v in values])).collect()
        assert sum(bool(r.random or r.known) for r in rows) >= 480
    names = ["see my-long-article-title-2021 or release_notes_version_12_final here"]
    assert secrets.secret_spans(table(spark, names)).first().random == []


def test_secrets_after_long_names_and_paths(spark):
    # Made-up random strings, not real credentials.
    value = "k3v9q0x7m2zt8w4hb6r1yc5nd0pj"
    texts = [f"REACT_APP_PRODUCTION_BACKEND_API_ACCESS_CREDENTIAL={value}", f"/srv/data/shared/folder/of/some/service/config/{value}",
             "aZ3k9Qw/Lm8Xc2Vb7Nq/R5tYp1Ds", "/srv/data/shared/folder/of/some/service/config/version2", f"sha256={value}"]
    got = {r.doc_id: [s.value for s in r.random] for r in secrets.secret_spans(table(spark, texts)).collect()}
    assert got == {0: [value], 1: [texts[1]], 2: [texts[2]], 3: [], 4: []}


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts + ["It's ÉTÉ é x\x1cy ΣΣ <|endoftext|> 12²"]
    pieces = packing.pack_documents(table(spark, texts), path).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = b"".join(p.ids for p in pieces if p.doc_id == i)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(ids, "<u4").tolist() == want
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    stored = [p.length for p in packing.pack_documents(table(spark, texts).coalesce(1), path).collect()]
    assert stored == sorted(p.length for p in pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 4096 and p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)


def test_mixing_reaches_its_targets(spark):
    sources = [["a", "b", None, "hot"][min(3, i % 7)] for i in range(700)]
    texts = [prose(i, 5 + i % 60) for i in range(698)] + [None, ""]
    docs = table(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r.mix_size
        taken[r.source] += r.mix_size * r.mix_copies
        target[r.source] = r.mix_target
        assert 0 <= r.mix_copies <= 2
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    # Shares by weight 3, 1, 2, 3 for a, b, hot and null, each at most twice its size.
    weights, free, rest = {"a": 3, "b": 1, "hot": 2, None: 3}, set(size), 1.5 * sum(size.values())
    want = {}
    while over := [s for s in free if rest * weights[s] / sum(weights[x] for x in free) > 2 * size[s]]:
        for s in over:
            want[s] = 2 * size[s]
        free -= set(over)
        rest -= sum(want[s] for s in over)
    want |= {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
    for s in size:
        assert abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - target[s]) <= 0.01 * target[s] + 2
    assert mixing.repeated_documents(docs).count() == sum(r.mix_copies for r in rows)


def test_mixing_prefers_some_documents_of_a_source(spark):
    docs = table(spark, [prose(i, 20) for i in range(900)], [["a", "b"][i % 3 == 0] for i in range(900)])
    # Source b has a third of the words and may take a quarter of 1.5 times all words: more than once each.
    rows = mixing.mix_sources(docs, preference=F.when(F.col("doc_id") < 450, 1.0)).collect()
    for source, ratio in (("a", 1.5 * 3 / 4 * 3 / 2), ("b", 1.5 / 4 * 3)):
        liked, others = ([r.mix_copies for r in rows if r.source == source and (r.doc_id < 450) == side] for side in (True, False))
        spread = min(ratio, 2 - ratio)
        # Copies by inclusion odds: half the spread above and below the average.
        assert abs(np.mean(liked) - ratio - spread / 2) < 0.12 and abs(np.mean(others) - ratio + spread / 2) < 0.12
        assert abs(np.mean(liked + others) - ratio) < 0.01
    # By default longer texts come first: here 0.52 copies of each on average, and 0.29 of the short ones.
    lengths = table(spark, [prose(i, 40 if i % 2 else 400) for i in range(400)], ["a"] * 400)
    rows = mixing.mix_sources(lengths, share=0.5).collect()
    assert sum(r.mix_copies for r in rows if r.mix_size > 100) > 1.3 * sum(r.mix_copies for r in rows if r.mix_size < 100)


def test_mixing_passes_over_texts_too_long_for_the_words_still_due(spark):
    docs = table(spark, [prose(i, 3000 if i % 10 == 0 else 30) for i in range(200)], ["a"] * 200)
    for share in (0.11, 0.3, 0.57, 1.2):
        rows = mixing.mix_sources(docs, share=share).collect()
        assert abs(sum(r.mix_size * r.mix_copies for r in rows) - rows[0].mix_target) <= 30


def test_quality_model_learns_held_out_texts(spark):
    good = [prose(i, 40) for i in range(150)]
    bad = [" ".join(w + "***" for w in prose(1000 + i, 40).split()) for i in range(150)]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(1, None)], "doc_id long, quality int")
    weights = quality_model.train(quality_model.training_sample(docs, labels))
    scores = {r.doc_id: r.score for r in quality_model.score_texts(docs, weights).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in range(0, 300, 3)]) > 0.95
    assert scores[300] == scores[301] and 0 <= scores[300] <= 1
    only = quality_model.train(quality_model.training_sample(docs, labels.where("quality = 1")))
    assert min(r.score for r in quality_model.score_texts(docs, only).collect()) > 0.99


def test_language_spans(spark):
    north = [" ".join(random.Random(i).choices(["ska", "oft", "ende", "wurt", "ginn"], k=30)) for i in range(60)]
    south = [" ".join(random.Random(i).choices(["lava", "oro", "pica", "suma", "dia"], k=30)) for i in range(60)]
    known = spark.createDataFrame([(t, "no") for t in north] + [(t, "so") for t in south] + [("x", None), (None, "no")], "text string, lang string")
    model = language_spans.train(known)
    rows = language_spans.label_languages(table(spark, [north[0] + " " + south[1], south[2], "12 !", None]), model).orderBy("doc_id").collect()
    middle = len(north[0])
    assert rows[0].spans == f"no:0:{middle},so:{middle + 1}:{middle + 1 + len(south[1])}"
    assert [r.lang_pred for r in rows[1:]] == ["so", "und", "und"]
    rare = spark.createDataFrame([(i, north[i % 60], "no") for i in range(3000)] + [(i, south[i], "so") for i in range(3)], "id long, text string, lang string")
    assert language_spans.train(rare, max_rows=60).languages == ["no", "so"]
    rng = np.random.default_rng(0)
    for _ in range(100):  # the best sum by dynamic programming without back pointers
        scores = rng.normal(0, 3, (rng.integers(1, 30), 3))
        path = language_spans.best_path(scores, 8.0)
        best = scores[0].copy()
        for row in scores[1:]:
            best = np.maximum(best, best.max() - 8) + row
        assert abs(scores[np.arange(len(path)), path].sum() - 8 * np.count_nonzero(np.diff(path)) - best.max()) < 1e-9


def test_license_notices_are_found_wherever_they_stand(spark):
    texts, want = [None, "", prose(1, 200)], set()
    for i, (name, notice) in enumerate(license_windows.TEMPLATES * 4):
        before = prose(i, i * 3)
        texts.append(before + "\n" + notice + "\n" + prose(i + 99, 37))
        want.add((len(texts) - 1, name, len(before) + 1, len(before) + 1 + len(notice)))
    got = {(r.doc_id, r.license, r.start, r.end) for r in license_windows.license_notices(table(spark, texts)).collect() if r.containment == 1}
    assert want <= got
    assert 1 - (1 - 0.3) ** license_windows.bands_needed(0.3, 1) >= license_windows.FOUND


def test_license_headers_are_found_with_comment_marks(spark):
    apache = ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance\n'
              "# with the License.")
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:")
    texts = [apache, gpl.format(2), gpl.format(3), bsd, "Licensed under the Apache License, Version 2.0, and more"]
    got = [(r.doc_id, r.license) for r in license_windows.license_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(0, "Apache-2.0"), (1, "GPL-2.0"), (2, "GPL-3.0"), (3, "BSD"), (4, "Apache-2.0")]


def test_license_notices_do_not_depend_on_neighbouring_texts(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [notice] * 100 + [prose(5, 9) + " " + notice] * 20
    rows = license_windows.license_notices(table(spark, texts).coalesce(1)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(120)) and {r.license for r in rows} == {"GPL-3.0"}


def test_personal_data_potentials_count_every_document(spark):
    # Made-up numbers: each document repeats one, so each adds one link between like tokens.
    docs = spark.range(30_000).select(F.lit("call 5550001234 or 5550001234").alias("text"))
    agree = math.exp(personal_data.learn_potentials(docs)["likeness"][0, 0])
    assert round(1 / (1 - agree)) == 30_000 + 21


def test_the_words_of_packing_do_not_stay_in_memory_while_a_worker_does_other_work(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    packing.pack_documents(table(spark, odd_texts).repartition(8), path).collect()

    def encoders(batches):
        import gc

        import pyarrow as pa
        for _ in batches:
            gc.collect()
            held = sum(type(x).__name__ == "WordEncoder" for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([held])], ["held"])

    assert {r.held for r in spark.range(0, 32, 1, 16).mapInArrow(encoders, "held long").collect()} == {0}
