"""Operators on documents, against brute force on small made-up texts."""

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from skyloom.llm import language, near_duplicates as near, packing, quality, toxicity
from skyloom.llm.components import components
from skyloom.llm.decontamination import contained_items
from skyloom.llm.grams import grams
from skyloom.llm.licenses import NAMES, find_licences, licences
from skyloom.llm.packing import END_ID, pack
from skyloom.llm.storage import Scratch

SCHEMA = "doc_id long, text string, lang string, score double, _row string"


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with extra columns whose names clash with those of the operators."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, 9.0, "x") for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def prose(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def shingles(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark):
    rng, texts = random.Random(1), [None, "", "  \n", "One two", "one TWO", "one two three"]
    base = prose(0, 150)
    for copy in range(60):  # copies of a copy, each a little different
        base = [w if rng.random() > 0.004 * (copy % 7) else f"x{rng.random()}" for w in base] if copy % 3 else base
        texts.append(" ".join(base))
    texts += [" ".join(prose(s, 40 + s)) for s in range(20)] + [" ".join(prose(99, 30000))] * 2
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = near.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found] == [
        (i, len(sets[i]), root[i], root[i] == i) for i in range(len(texts))]


def test_near_duplicates_through_rows_without_an_id(spark):
    """Document 8 is like both a row without id and document 7, which has the same text as that row."""
    words = prose(5, 200)
    like = " ".join(words[:-3] + ["x", "y", "z"])
    for texts in ([" ".join(words)] * 2 + [like], [like] + [" ".join(words)] * 2):
        ids = [None, 7, 8] if texts[0] != like else [8, 7, None]
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").coalesce(1)
        assert {(r.doc_id, r.component_id) for r in near.near_duplicates(docs).collect()} == {(None, 7), (7, 7), (8, 7)}


def test_large_group_of_near_copies_gives_few_links(spark, monkeypatch):
    """Each text shares most with its neighbours only; links between components stay fewer than members."""
    monkeypatch.setattr(near, "CELL", 16)
    words = prose(8, 500, 10**6)
    texts = [" ".join(words[i * 2 : i * 2 + 150]) for i in range(150)]
    found = near.near_duplicates(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(10, 40)] + [(2, 39)]
    links = spark.createDataFrame(chain + star + [(160, 100), (70, 70), (81, 80), (80, 81), (80, 81), (None, 3)], "a long, b long")
    found = components(links, Scratch(spark, "test-components"))
    expected = {k: 100 for k in range(100, 161)} | {k: 2 for k in [2, 5, *range(10, 40)]} | {80: 80, 81: 80}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected.items())
    assert components(links.where("false"), Scratch(spark, "test-components")).count() == 0


def test_sketches_of_similar_sets_stay_within_the_bound():
    """Sets as those of two texts that differ in one middle word, a little above the threshold."""
    rng = np.random.default_rng(0)
    for size in (62, 150, 300):
        shared = -(-85 * 2 * size // 185)
        most = near._most_odd_bits(size, size, 0.85, np.exp)
        for _ in range(2000):
            members = rng.integers(0, 2**64, 2 * size - shared, dtype=np.uint64)
            a, b = near.odd_sketch(np.sort(members[:size])), near.odd_sketch(np.sort(members[size - shared :]))
            assert np.bitwise_count(a ^ b).sum() <= most


def test_near_duplicates_of_nothing(spark):
    assert near.near_duplicates(documents(spark, [])).count() == 0
    assert [r.kept for r in near.near_duplicates(documents(spark, [None, None])).collect()] == [True, True]


def test_cells_compare_members_of_other_components_only_once_each(spark):
    """More members than one cell holds: every pair of different components meets in some cell."""
    rows = [(bytes([i // 256, i % 256]), b"main" if i < 300 else bytes([i // 256, i % 256]), 7, 10) for i in range(600)]
    cells = near._cells(spark.createDataFrame(rows, "digest binary, root binary, band long, n_shingles long")).collect()
    groups = {}
    for c in cells:
        groups.setdefault((c.i, c.j), []).append((bytes(c.digest), bytes(c.root)))
    met = {frozenset((a, b)) for g in groups.values() for a, ra in g for b, rb in g if ra != rb}
    assert len(met) == 300 * 300 + 300 * 299 // 2 and max(map(len, groups.values())) < 4 * near.CELL


def test_contained_items(spark):
    item = prose(5, 60)
    texts = [" ".join(prose(1, 9000) + item + prose(2, 9000)), " ".join(item[:40]), " ".join(item[:56]), None, "", "a b"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "a b"), (3, None), (4, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(documents(spark, texts), items).collect()}
    assert found == {(0, 1): 1.0, (2, 1): 52 / 56, (5, 2): 1.0}
    assert contained_items(documents(spark, texts), items.limit(0)).count() == 0


def test_contained_items_are_those_of_all_pairs(spark):
    rng = random.Random(8)
    items = [prose(100 + k, n, 60) for k, n in enumerate([1, 2, 3, 4, 5, 6, 9, 10, 14, 16, 17, 33, 40, 64, 65, 130, 300] * 3)]
    texts = []
    for k in range(120):
        parts = prose(k, rng.randrange(1, 40), 60)
        for item in rng.sample(items, 3):  # whole, cut at the ends or with words replaced
            part = list(item[rng.randrange(1 + len(item) // 5) :])
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = "other"
            parts += part + prose(k + 1000, rng.randrange(6), 60)
        texts.append(" ".join(parts))
    expected = {}
    for d, text in enumerate(texts):
        words = text.split()
        for i, item in enumerate(items):
            width = min(5, len(item))
            own = {tuple(item[a : a + width]) for a in range(len(item) - width + 1)}
            share = len(own & {tuple(words[a : a + width]) for a in range(len(words) - width + 1)}) / len(own)
            if share >= 0.8:
                expected[d, i] = share
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    assert {(r.doc_id, r.item_id): r.containment for r in contained_items(documents(spark, texts), table).collect()} == expected
    assert sum(0.8 <= share < 1 for share in expected.values()) > 20
    found = {(r.doc_id, r.item_id) for r in contained_items(documents(spark, texts), table, shortest=5).collect()}
    assert found == {(d, i) for d, i in expected if len(items[i]) >= 5}


def test_packing_keeps_every_id_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [None, "", "Hello, WORLD!! it's 2 été", "a\x1cb\x85c d", "x <|endoftext|> y"] + [" ".join(prose(s, 40 * s)) for s in range(1, 60)]
    rows = pack(documents(spark, texts).repartition(2), path, size=256).collect()
    tokenizer, pieces, filled = tokenizers.Tokenizer.from_file(path), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in own)
        assert [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) > 0.97 * 256 * len(filled)


def test_language_of_unseen_texts(spark):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "straße über größe häuser", "cc": "naïve garçon élève à côté"}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang].split(), k=12))
    known = [(make(lang, s), lang) for s in range(30) for lang in words]
    trees = language.learn(documents(spark, [t for t, _ in known] + [None, "x"], [lang for _, lang in known] + ["aa", None]))
    texts = [make(lang, 1000 + s) for s in range(5) for lang in words] + [None, "", "12 !?", make("bb", 3) * 20000]
    found = language.identify(documents(spark, texts), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == [*words] * 5 + ["und"] * 3 + ["bb"]
    assert all(0 <= r.score <= 1 and r._row == "x" for r in found)
    empty = language.learn(documents(spark, ["x"], [None]))
    assert language.identify(documents(spark, ["text"]), empty).first().lang_pred == "und"


def test_rare_languages_keep_their_runs(spark):
    """The common language has far more runs than the others."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeilmnorstu", k=6)) for _ in range(80)]
    common = [" ".join(rng.choices(words, k=2000)) for _ in range(20)]
    rare = ["lorem ipsum dolor sit amet", "straight houses and wide roads"]
    trees = language.learn(documents(spark, [*common, *rare], ["common"] * 20 + ["rare a", "rare b"]))
    found = language.identify(documents(spark, ["amet dolor ipsum", "wide houses and roads", common[0]]), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["rare a", "rare b", "common"]


def test_code_lengths_are_those_of_normalised_distributions():
    runs = np.array([int.from_bytes(b"abc" + bytes([c])) for c in b"abcd"])
    trees = language.fit(["l"], np.array(["l"] * 4), runs, np.array([5, 3, 1, 1]))
    chance = np.exp(-trees.cost[:, :-1, 0]).sum(axis=1) + (256 - 4) * np.exp(-trees.cost[:, -1, 0])
    assert np.allclose(chance, 1, atol=1e-5)


def test_language_trees_keep_every_context():
    """A script with many letters has more contexts than fit 16 bits."""
    runs = np.array([int.from_bytes(bytes(c)) for c in np.random.default_rng(3).integers(128, 176, (250_000, 4), dtype=np.uint8)])
    runs, n = np.unique(runs, return_counts=True)
    trees = language.fit(["l"], np.array(["l"] * len(runs)), runs, n)
    assert len(trees.contexts[2]) == len(np.unique(runs >> 8)) > 65_536
    assert trees.states().max() == len(trees.cost) - 1


def test_packing_hands_windows_on_in_small_batches(spark, monkeypatch):
    """A full window has 8 KB of ids, so thousands of them are not held until they fill one batch."""
    docs = documents(spark, [None])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = " ".join(random.Random(8).choices(["lorem", "ipsum", "dolor"], k=2_000_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    sizes = [found.nbytes for found in pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")(iter([batch]))]
    assert sum(sizes) > 8_000_000 and max(sizes) < 5_000_000


def test_toxicity_of_unseen_texts(spark):
    """The insults are invented words."""
    text = lambda s, bad: " ".join(prose(s, 60, 300) + (["grobnak", "zulfidiot"] if bad else []))
    texts = [text(s, s % 4 == 0) for s in range(400)] + [None, "", text(7777, True) + " w1" * 5000]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)] + [(0, None, 1), (None, 1, 1)], "doc_id long, toxic int, quality int")
    docs = documents(spark, texts)
    found = toxicity.score(docs, toxicity.learn(docs, labels)).orderBy("doc_id").collect()
    assert [r.predicted for r in found[300:400]] == [int(i % 4 == 0) for i in range(300, 400)]
    assert [r.predicted for r in found[400:]] == [0, 0, 1] and all(0 <= r.score <= 1 for r in found)
    assert {r.predicted for r in toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).collect()} == {0}


def test_rare_toxic_expressions_stay_in_the_model(spark):
    """Far more ordinary runs, each more frequent than the invented insult."""
    text = lambda s, bad: " ".join(prose(s, 60, 300) + (["grobnak" if s % 40 else "zulfidiot"] if bad else []))
    docs = documents(spark, [text(s, s % 4 == 0) for s in range(400)] + [" ".join(prose(9999, 60, 300)) + " zulfidiot"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.learn(docs, labels)).orderBy("doc_id").collect()
    assert found[400].predicted == 1 and sum(r.predicted for r in found[:400]) == 100


def test_every_toxic_passage_counts():
    """The runs are invented; the same passages tell more the more of them a text has."""
    runs = np.sort(grams(np.frombuffer(b"grobnak zulfidiot blorfen", np.uint8), toxicity.ORDER))
    model = toxicity.ToxicityModel(runs, np.full(len(runs), 0.5), np.zeros(3))
    plain = " " * 120
    texts = ["grobnak" + plain * 3, "grobnak" + plain + "zulfidiot" + plain, "grobnak" + plain + "zulfidiot" + plain + "blorfen", plain]
    odds = model.differences(pa.array(texts))[:, 1]
    assert 0 == odds[3] < odds[0] < odds[1] < odds[2]


def test_quality_of_unseen_texts(spark):
    good = lambda s: " ".join(prose(s, 30 + s)) + "."
    texts = [good(s) if s % 2 else "BUY!! NOW!! " * (5 + s) for s in range(120)] + [None, "", "ONE!! TWO!! " * 50000]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(5, None)], "doc_id long, quality int")
    rows = quality.described(documents(spark, texts).select("doc_id", "text"), Scratch(spark, "test"))
    found = quality.score(rows, quality.learn(rows, labels)).orderBy("doc_id").collect()
    assert [r.predicted for r in found[:120]] == [i % 2 for i in range(120)] and found[122].predicted == 0
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in quality.score(rows, quality.learn(rows, labels.limit(0))).collect()} == {0.5}


def test_licences(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    text = f"Title\n{bsd}\nSome words\nReleased under the MIT License. All rights reserved"
    assert [(name, text[a:b].split()[0], text[a:b].split()[-1]) for name, a, b in licences(text)] == [
        ("BSD-2-Clause", "Redistribution", "distribution."), ("MIT", "Released", "License."), ("all-rights-reserved", "All", "reserved")]
    for licence, names in NAMES.items():
        assert [name for name, _, _ in licences(f"Licensed under {names[0]}.")] == [licence]
    found = find_licences(documents(spark, [None, "", "We play under the tree.", (text + "\n") * 2])).collect()
    assert {r.doc_id for r in found} == {3} and len(found) == 6


GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by
# the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("text, stated", [
    ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.', ["Apache-2.0"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("The code is released under the\n * BSD 3-Clause License, the text is not.", ["BSD-3-Clause"]),
    ("It is available under the Simplified BSD License, see below.", ["BSD-2-Clause"]),
    (GNU.format("General Public License", 3), ["GPL-3.0-or-later"]), (GNU.format("General Public License", 2), ["GPL-2.0-or-later"]),
    (GNU.format("Lesser General Public License", 3), ["LGPL-3.0-or-later"]), (GNU.format("Affero General Public License", 3), ["AGPL-3.0-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
     "above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
    *((f"The book by A. Writer is licensed under a Creative Commons {name} 4.0 International License, as are its pictures.", [licence]) for name, licence in [
        ("Attribution", "CC-BY-4.0"), ("Attribution-ShareAlike", "CC-BY-SA-4.0"), ("Attribution-NonCommercial", "CC-BY-NC-4.0"),
        ("Attribution-NoDerivatives", "CC-BY-ND-4.0"), ("Attribution-NonCommercial-ShareAlike", "CC-BY-NC-SA-4.0")]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]), ("licensed under the GNU GPL version 3.0 only", ["GPL-3.0"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]), ("published under the MIT Press imprint", []),
    ("We published under the MIT licensed name; unlicensed under GPL version 2.1", [])])
def test_standard_headers_state_their_licence(text, stated):
    assert [name for name, _, _ in licences(text)] == stated


BSD = """Copyright (c) 2020 {0}. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
   * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
GNU_TEXT = "GNU {}\n  Version {}\n\n Copyright (C) Free Software Foundation. Everyone is permitted to copy\n END OF TERMS AND CONDITIONS\n\n How to Apply These Terms to Your New Programs\n\n"


@pytest.mark.parametrize("text, stated", [
    (BSD + "   * Neither the name of {0} nor the names of its\ncontributors may be used to endorse or promote products derived from this software "
           "without specific prior written permission.", ["BSD-3-Clause"]),
    (BSD + "3. The name of {0} may not be used to endorse or promote products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    (BSD, ["BSD-2-Clause"]), ("All rights reserved. " + "Other words. " * 30 + BSD, ["all-rights-reserved", "BSD-2-Clause"]),
    ("                   Apache License\n             Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS\n\n"
     "APPENDIX: How to apply the Apache License to your work.\n\n Licensed under the Apache License, Version 2.0 (the \"License\");\n"
     "you may not use this file except in compliance with the License.", ["Apache-2.0"]),
    (GNU_TEXT.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007") + GNU.format("General Public License", 3), ["GPL-3.0"]),
    (GNU_TEXT.format("GENERAL PUBLIC LICENSE", "2, June 1991") + GNU.format("General Public License", 2), ["GPL-2.0"]),
    (GNU_TEXT.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007") + GNU.format("Affero General Public License", 3), ["AGPL-3.0"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["LGPL-3.0"]),
    ("Mozilla Public License Version 2.0\n====\n\n1. Definitions\n--\nExhibit A - Source Code Form License Notice\n--\n"
     "  This Source Code Form is subject to the terms of the Mozilla Public\n  License, v. 2.0.", ["MPL-2.0"]),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", ["CC0-1.0"]),
    ("You accept the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License.", ["CC-BY-SA-4.0"]),
    ("This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License version 2 as\n"
     " * published by the Free Software Foundation.", ["GPL-2.0"]),
    ("free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
     "Foundation; version 2 of the License.", ["GPL-2.0"]),
    ("License: MIT", ["MIT"]), ('{{"license": "Apache-2.0"}}', ["Apache-2.0"]), ("License :: OSI Approved :: MIT License", ["MIT"]),
    ("License: GPL-3.0-or-later\nlicence = isc", ["GPL-3.0-or-later", "ISC"]), ("A licence. MIT is a university; its license: mitigated", [])])
@pytest.mark.parametrize("holder", ["Google Inc", "the University of Somewhere, its regents and other contributors"])
def test_licence_texts_state_their_licence_once(text, stated, holder):
    assert [name for name, _, _ in licences(text.format(holder))] == stated
