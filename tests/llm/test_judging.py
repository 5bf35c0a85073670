"""Language, quality, rules, licences and chat formatting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.llm import chat_format, language_id, licences, quality_model, quality_rules

SYLLABLES = {"aa": ["the", "ing", "wh", "ed"], "bb": ["ción", "ñ", "que", "os"], "cc": ["sch", "ung", "ü", "ver"]}


def text(language, seed, words=40):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark, odd_docs):
    rows = [(i, text(lang, i), lang) for i in range(240) for lang in [("aa", "bb", "cc")[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 180"))
    found = language_id.predict(docs.where("doc_id >= 180"), model)
    assert found.where("lang = lang_pred and score between 0.4 and 1").count() >= 58
    odd = {r.doc_id: r.lang_pred for r in language_id.predict(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] != "und"
    unknown = language_id.predict(docs, language_id.train(docs.limit(0)))
    assert unknown.where("lang_pred = 'und' and score = 0").count() == 240


def test_rare_languages_are_learnt_among_many_copies(spark):
    rows = [(text("aa", i), "aa") for i in range(2000)] + [(text("bb", 0), "bb")] * 1000
    rows += [(text("cc", i), "cc") for i in range(4)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs, texts_per_language=40)
    unseen = spark.createDataFrame([(text(lang, 5000 + i), lang) for i in range(20) for lang in SYLLABLES], docs.schema)
    assert language_id.predict(unseen, model).where("lang = lang_pred").count() >= 57


def test_unlabelled_documents_keep_their_texts(spark):
    rows = [(1, "some words", None), (2, "日本語", None), (3, "12 %", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(1, None), (2, None)]


def test_quality_of_unseen_texts(spark, odd_docs):
    junk = lambda i: " | ".join(text("aa", i).split())  # made-up table remains
    rows = [(i, junk(i) if i % 4 == 0 else text("aa", i, 20 + i % 50), int(i % 4 > 0)) for i in range(400)]
    measured = quality_model.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    model = quality_model.train(measured.where("doc_id < 300"))
    found = quality_model.predict(measured.where("doc_id >= 300"), model)
    assert found.where("quality = predicted").count() >= 97
    odd = quality_model.predict(quality_model.with_statistics(odd_docs), model)
    assert odd.where("score between 0 and 1").count() == odd_docs.count()
    assert quality_model.train(measured.limit(0)) is None


def test_rules_count_repeats_and_adapt_to_the_source(spark, odd_docs):
    rows = [(1000 + i, text("aa", i, 60) + " #" * (i % 3), "aa", "plain") for i in range(60)]
    rows += [(2000 + i, text("aa", i, 60) + " #" * 40, "aa", "marked") for i in range(60)]
    rows += [(3000, text("aa", 7, 60) + " #" * 40, "aa", "plain"), (3001, "a b c d e\na b c d e\n\nf", "aa", "plain")]
    found = quality_rules.judge(odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema)), least_documents=20)
    kept = {r.doc_id: r for r in found.collect()}
    assert all(kept[i].kept for i in range(1000, 1060)) and all(kept[i].base_failed for i in (0, 1, 2))
    # The marks are usual in one source and not in the other; there they repeat too much in themselves.
    assert not kept[3000].kept
    assert (kept[3001].n_words, kept[3001].n_dup_lines, kept[3001].n_repeat_words) == (11, 1, 10)
    assert quality_rules.judge(odd_docs.limit(0)).count() == 0


def test_rules_reject_repetition_that_the_source_does_not_have(spark):
    def with_passage_twice(seed):
        words = text("aa", seed, 91).split()
        return " ".join([*words, *words[:9]])

    def with_lines_twice(seed):
        lines = [text("aa", 50 * seed + i, 4) for i in range(10)]
        return "\n".join([*lines, *lines[:6]])

    rows = [(i, text("aa", i, 100), "aa", "plain") for i in range(300)]
    rows += [(1000 + i, with_passage_twice(i), "aa", "refrains") for i in range(300)]
    rows += [(2000, with_passage_twice(7), "aa", "plain"), (2001, with_lines_twice(8), "aa", "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert not any(found[i].base_failed for i in range(1000, 1300)) and found[2000].n_repeat_words == 18
    assert all(found[i].kept for i in range(300)) and all(found[i].kept for i in range(1000, 1300))
    assert not found[2000].kept and not found[2001].kept


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_count_by_hand(spark, odd_docs):
    pick = random.Random(5)
    made = ["".join(pick.choices(["a ", "b ", "é\t", "#x ", "\n", "\r\n", "🎉", " "], k=pick.randint(0, 80))) for _ in range(200)]
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = docs.unionByName(spark.createDataFrame([(100 + i, t, "en", "s") for i, t in enumerate(made)], docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_by_hand(texts[r.doc_id])


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/code.py", "x = 1"),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\ny = 2"),
        ("a/b/d/LICENSE", "Licensed under CC BY-NC 4.0"),
        ("a/b/d/e/f.txt", None),
        ("z/f.txt", ""),
        (None, "text"),
        ("z/f.txt", ""),
    ]
    found = licences.scan(spark.createDataFrame(files, "path string, text string"))
    got = sorted([(r.path, r.licence, r.origin) for r in found.collect()], key=str)
    assert got == sorted(
        [
            ("a/LICENSE", "MIT", "own"), ("a/b/c/code.py", "MIT", "inherited"), ("a/b/own.py", "Apache-2.0", "own"),
            ("a/b/d/LICENSE", "CC-BY-NC-4.0", "own"), ("a/b/d/e/f.txt", "CC-BY-NC-4.0", "inherited"),
            ("z/f.txt", None, None), ("z/f.txt", None, None), (None, None, None),
        ],
        key=str,
    )


GNU_HEADER = """\
# Copyright (C) 2019  The Authors
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {name} as published by
# the Free Software Foundation; either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {name} for more details.
import os
"""
MPL_HEADER = """\
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
int x;
"""


def test_licences_of_real_headers_and_whole_texts(spark):
    general, lesser = "General Public License", "Lesser General Public License"
    want = {
        "GPL-2.0": GNU_HEADER.format(name=general, version=2),
        "GPL-3.0": GNU_HEADER.format(name=general, version=3),
        "LGPL-2.1": GNU_HEADER.format(name=lesser, version=2.1),
        "LGPL-3.0": GNU_HEADER.format(name=lesser, version=3),
        "MPL-2.0": MPL_HEADER,
        "MIT": "// SPDX-License-Identifier: MIT\nint x;",
        "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0\nx = 1",
        "GPL-1.0": "/* SPDX-License-Identifier: GPL-1.0-or-later */",
        "Apache-2.0 OR MIT": "<!-- SPDX-License-Identifier: Apache-2.0 OR MIT-->",
        None: "You need a driving license to take part in the race.",
    }
    files = [(f"{i}/x.c", text, licence) for i, (licence, text) in enumerate(want.items())]
    # Whole texts with an owner of their own above them.
    texts = [(f.stem, f.read_text()) for f in licences.TEXTS.glob("*.txt")]
    files += [(f"{name}/COPYING", f"Copyright 2020 The Authors of Something\n\n{text}", name) for name, text in texts]
    found = licences.scan(spark.createDataFrame(files, "path string, text string, want string")).collect()
    assert [(r.path, r.licence) for r in found if r.licence != r.want] == []


def test_licence_files_by_other_names_and_short_wordings(spark):
    mit, apache = ((licences.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "Apache-2.0"))
    files = {
        "dual/LICENSE-MIT": (mit, "MIT"),
        "dual/LICENSE-APACHE": (apache, "Apache-2.0"),
        "dual/src/lib.rs": ("fn main() {}", "Apache-2.0 AND MIT"),
        "both/LICENSE": (mit, "MIT"),
        "both/COPYING": (apache, "Apache-2.0"),
        "both/x.c": (None, "Apache-2.0 AND MIT"),
        "old/MIT-LICENSE.txt": (mit, "MIT"),
        "old/a.rb": ("", "MIT"),
        "tool/license.py": ("# Licensed under the GPL v2\n", "GPL-2.0"),
        "tool/other.py": ("x = 1", None),
        "pack/setup.py": ('setup(\n    name="x",\n    license="MIT",\n)', "MIT"),
        "pack/a.py": ("# This file is licensed under the terms of the MIT license\nx = 1", "MIT"),
        "pack/b.py": ("# Licensed under the GPLv3\nx = 1", "GPL-3.0"),
        "pack/c.py": ("# license: BSD-3-Clause\nx = 1", "BSD-3-Clause"),
        "pack/d.py": ("# Licensed under the terms of your contract\n# license: none\nx = 1", None),
    }
    # Columns with names that the scan uses itself stay as they are.
    rows = [(path, text, want, 1, "f", None, {"a": 1}) for path, (text, want) in files.items()]
    names = "path string, text string, want string, folder int, own string, granted string, `a.b` map<string, int>"
    found = licences.scan(spark.createDataFrame(rows, names))
    assert found.columns == ["path", "want", "folder", "own", "granted", "a.b", "licence", "cosine", "origin"]
    found = found.collect()
    assert [(r.path, r.licence) for r in found if r.licence != r.want] == []
    assert len(found) == len(files) and all((r.folder, r.own) == (1, "f") for r in found)
    assert licences.scan(spark.createDataFrame([], names)).count() == 0


def test_formatted_conversations_read_back(spark, tokenizer_json):
    # Made-up turns with the markers of the format and broken escapes in them.
    turns = [
        (1, 0, "user", r"<|end|> <\|text|> 'll"), (1, 1, "assistant", "<|role|>é日<"), (1, 2, "assistant", "!|x|>"),
        (2, 0, None, None), (2, 1, "assistant", None), (3, None, "assistant", "only"), (3, None, "assistant", "only"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(table, tokenizer_json)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    for key in (1, 2, 3):
        want = [(r or "", t or "") for c, _, r, t in turns if c == key]
        assert [tuple(t) for t in found[key].turns] == want
        assert found[key].loss_text == "".join(t for r, t in want if r == "assistant")
    assert formatted.where(F.size("token_ids") != F.size("loss_mask")).count() == 0
