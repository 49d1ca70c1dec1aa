"""License scans on a small tree of files, and the whole pipeline on stored documents."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from conftest import bag

import corpus_pipeline
from wirefeed.llm.licenses import NOTICES, SIMILAR, file_licenses
from wirefeed.session import shared_dir


def test_licenses_of_a_tree(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [
        ("LICENSE", f"Title\n\n{mit}\n"), ("a.py", "print(1)"), ("x/b.py", "code\n# Licensed under the Apache License, Version 2.0\nmore code"),
        ("x/y/c.py", None), ("z/COPYING.txt", gpl), ("z/q/d.py", ""), ("z/q/e/f.py", "word " * 20000), ("z/notes", "the license of the software is free to use"),
        ("z/q/LICENSE-old", "nothing said here"), (None, mit), (None, "x"), ("a.py", "print(1)"), ("/abs/g.py", "y"),
    ]
    got = file_licenses(spark.createDataFrame([(*f, "clash") for f in files], "path string, text string, license string"))
    assert bag(got.select("path", "license", "found_in").collect()) == bag([
        ("LICENSE", "MIT", "LICENSE"), ("a.py", "MIT", ""), ("a.py", "MIT", ""), ("x/b.py", "Apache-2.0", "x/b.py"), ("x/y/c.py", "MIT", ""),
        ("z/COPYING.txt", "GPL-3.0", "z/COPYING.txt"), ("z/q/d.py", "GPL-3.0", "z"), ("z/q/e/f.py", "GPL-3.0", "z"), ("z/notes", "GPL-3.0", "z"),
        ("z/q/LICENSE-old", "GPL-3.0", "z"), (None, "MIT", None), (None, None, None), ("/abs/g.py", "MIT", ""),
    ])
    assert file_licenses(got.selectExpr("path", "license AS text").limit(0)).count() == 0


def test_a_line_gets_one_result_at_any_corpus_size(spark):
    lines = ["# Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."]
    found = []
    for others in (0, 100, 100_000):
        files = spark.range(others).selectExpr("concat('other/', id) AS path", "'some words of code' AS text")
        files = files.unionByName(spark.createDataFrame([(f"own/{i}", line) for i, line in enumerate(lines)], "path string, text string"))
        found.append([(r.license, r.score) for r in file_licenses(files).where("path LIKE 'own/%'").orderBy("path").collect()])
    assert [name for name, _ in found[0]] == ["MIT", "GPL-3.0"]
    assert found[0] == found[1] == found[2]


GPL_HEADER = """/*
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_wrapped_notices_and_openings_of_license_texts(spark):
    expected = {
        GPL_HEADER.format(":", "", ",", "3"): "GPL-3.0", GPL_HEADER.format(";", "", ";", "2"): "GPL-2.0",
        GPL_HEADER.format(";", "Lesser ", ";", "2.1"): "LGPL-2.1", GPL_HEADER.format(":", "Affero ", ",", "3"): "AGPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989": "GPL-2.0",
        "                                 Apache License\n                           Version 2.0, January 2004\n": "Apache-2.0",
        "# Use of this source code is\n# governed by a BSD-style\n# license that can be found": "BSD-3-Clause",
        "Licensed under the Educational Community License, Version 2.0": None, "with permission of the general\nof division 3": None,
    }
    files = spark.createDataFrame([(f"{i}/a", text) for i, text in enumerate(expected)], "path string, text string")
    got = {r.path: r.license for r in file_licenses(files).collect()}
    assert got == {f"{i}/a": name for i, name in enumerate(expected.values())}


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""
ZERO = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""


def test_licenses_that_share_their_words(spark):
    expected = {
        BSD: "BSD-2-Clause", BSD + BSD_THIRD: "BSD-3-Clause", ZERO + ".": "0BSD",
        ZERO + ", provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "MIT License\n\nCopyright (c) 2020 A. Person": "MIT", "Many like the MIT License a lot": None,
        "This file is not licensed under the Apache License, Version 2.0": None,
        "Do not remove this. Licensed under the Apache License, Version 2.0": "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache-2.0",
    }
    files = spark.createDataFrame([(f"{i:02}/a", text) for i, text in enumerate(expected)], "path string, text string")
    got = [r.license for r in file_licenses(files).orderBy("path").collect()]
    assert dict(zip(expected, got)) == expected


def test_scores_equal_plain_cosines(spark):
    """The score is the greatest cosine of any notice with as many words of the text."""

    def terms(text):
        return [t for t in (w.strip("\"',.;:()#/*") for w in text.lower().split()) if t]

    notices = [(needed.split(), terms(notice)) for _, needed, notice in NOTICES]
    held = Counter(t for _, notice in notices for t in set(notice))

    def cosine(a, b):
        a, b = ({t: n * (math.log((1 + len(NOTICES)) / (1 + held[t])) + 1) for t, n in Counter(x).items()} for x in (a, b))
        return sum(a[t] * b.get(t, 0) for t in a) / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))

    draw = random.Random(5)
    texts = []
    for _ in range(60):
        words = draw.choice(notices)[1].copy()
        for i in range(draw.randrange(4)):
            words.insert(draw.randrange(len(words)), draw.choice([f"code{i}", "license", "version", "the"]))
        texts.append(" ".join(["some", "words", *words, "and", "more"]))
    files = spark.createDataFrame([(f"{i:02}/a", text) for i, text in enumerate(texts)], "path string, text string")
    for row, text in zip(file_licenses(files).orderBy("path").collect(), texts):
        words = terms(text)
        windows = ((needed, notice, words[i : i + len(notice)]) for needed, notice in notices for i in range(max(len(words) - len(notice), 0) + 1))
        best = max((cosine(notice, window) for needed, notice, window in windows if set(needed) <= set(window)), default=0)
        assert row.score == (pytest.approx(best, abs=1e-6) if best >= SIMILAR else 0)


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    total = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema == docs.schema
        assert kept.count() > 0.7 * docs.count()
        docs = kept
    assert docs.count() < total
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_leave_only_their_result(spark, tables, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("near copies", corpus_pipeline.drop_near_copies)])
    before = set(os.listdir(shared_dir(spark)))
    assert corpus_pipeline.run(spark, tables).count() > 0
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark))) - before if name.count("-") < 4}
    assert made == {"corpus-pipeline"}
