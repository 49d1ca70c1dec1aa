"""Which license each file of a code or text collection is under.

Short license notices, the usual headers of source files and the openings of full
license texts are compared with every stretch of as many words of a file, by the
cosine of their TF-IDF vectors.  Line ends and comment marks don't count, so a
notice may be wrapped.  Words weigh by how few of the notices have them, so a
text gets the same result whatever files are scanned with it.  A notice that is
denied ("not licensed under ...") doesn't count.  A file without a
notice of its own takes the license of the nearest directory above it that holds
a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefeed.llm.payload import Workspace, whole_texts

#: License that a text is under if it holds this license's notice and that of the longer license too.
PARTS = {"BSD-2-Clause": "BSD-3-Clause", "0BSD": "ISC"}

_GNU = "under the terms of the GNU {}General Public License as published by the Free Software Foundation"

_NOTICES = (
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "permission", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "general 3", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "general 3", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "general 3", _GNU.format("") + ", either version 3 of the License"),
    ("GPL-2.0", "general 2", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "general 2", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "general 2", _GNU.format("") + "; either version 2 of the License"),
    ("LGPL-3.0", "lesser 3", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "lesser 3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "lesser 3", _GNU.format("Lesser ") + ", either version 3 of the License"),
    ("LGPL-2.1", "lesser 2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "lesser 2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "lesser 2.1", _GNU.format("Lesser ") + "; either version 2.1 of the License"),
    ("LGPL-2.0", "library 2", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", "library 2", _GNU.format("Library ") + "; either version 2 of the License"),
    ("AGPL-3.0", "affero 3", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "affero 3", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "affero 3", _GNU.format("Affero ") + ", either version 3 of the License"),
    ("MPL-2.0", "mozilla 2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "mozilla 2.0", "Mozilla Public License Version 2.0"),
    ("BSD-2-Clause", "bsd 2-clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3-clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "bsd-style", "Use of this source code is governed by a BSD-style license"),
    ("BSD-2-Clause", "redistribution", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("0BSD", "permission", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("ISC", "provided appear", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "cc0 1.0", "dedicated to the public domain under CC0 1.0"),
    ("CC0-1.0", "cc0 1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "by 4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "attribution 4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "by-sa 4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "attribution-sharealike 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "by-nc 4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "attribution-noncommercial 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
)

_TAG = "SPDX-License-Identifier"
_NAMES = sorted({name for name, *_ in _NOTICES})
_TAGGED = [(n, n) for n in _NAMES] + [(n, n + ending) for n in _NAMES if "GPL" in n for ending in ("-only", "-or-later")]

#: SPDX identifier, the words that a match must hold, and the notice.
NOTICES = _NOTICES + tuple((name, f"{_TAG} {tag}".lower(), f"{_TAG}: {tag}") for name, tag in _TAGGED)

#: Names that count as a notice where they fill a line; within a sentence they may only mention a license.
HEADINGS = {
    "mit license": "MIT", "the mit license": "MIT", "the mit license mit": "MIT", "apache license 2.0": "Apache-2.0",
    "isc license": "ISC", "the unlicense": "Unlicense", "bsd zero clause license": "0BSD", "zero-clause bsd": "0BSD",
    "simplified bsd license": "BSD-2-Clause", "new bsd license": "BSD-3-Clause",
}

#: Words that deny the notice that holds them or follows within a few words of the same sentence.
DENIALS = {"not", "no", "never", "isn't", "aren't"}

#: Least cosine of a stretch of words with a notice.
SIMILAR = 0.7

#: Files that speak for their whole directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)([-._].*)?$"

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _terms(line: str) -> list[str]:
    """Words in lower case; comment marks and other words without letters or digits are left out."""
    return [t for t in (_EDGES.sub("", w) for w in line.lower().split()) if t]


def _denied(words: list[str], start: int, end: int) -> bool:
    """Whether the notice at these words, or the sentence just before it, says no."""
    if not DENIALS.isdisjoint(words[start:end]):
        return True
    for word in reversed(words[max(start - 4, 0) : start]):
        if word[-1] in ".;:!?":
            break
        if word in DENIALS:
            return True
    return False


_VOCABULARY = {t: i + 1 for i, t in enumerate(sorted({t for *_, notice in NOTICES for t in _terms(notice)}))}
_HEADING_TERMS = {_VOCABULARY[t] for heading in HEADINGS for t in heading.split() if t in _VOCABULARY}


class _Terms(dict):
    """Word to its number in the notices' vocabulary; other words are 0, and those without letters or digits -1."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 400_000:
            self.clear()
        term = _EDGES.sub("", word)
        self[word] = number = _VOCABULARY.get(term, 0) if term else -1
        return number


def _rarity() -> np.ndarray:
    """Weight of each term: high if few notices have it, and highest for words outside the notices."""
    counts = np.zeros(len(_VOCABULARY) + 1)
    for *_, notice in NOTICES:
        counts[[_VOCABULARY[t] for t in set(_terms(notice))]] += 1
    return np.log((1 + len(NOTICES)) / (1 + counts)) + 1


def _match(rarity: np.ndarray):
    """Best notice of each text, of equal ones the first in the text; headings count where nothing else is found."""
    notices = []
    for name, needed, notice in NOTICES:
        vector = np.zeros(len(rarity))
        np.add.at(vector, [_VOCABULARY[t] for t in _terms(notice)], 1)
        vector *= rarity
        notices.append((name, [_VOCABULARY[t] for t in needed.split()], len(_terms(notice)), vector / np.linalg.norm(vector) * rarity))
    telling = {needed[0] for _, needed, _, _ in notices}

    def best(text: str, terms: _Terms) -> tuple[str | None, float]:
        split = text.lower().split()
        own = list(map(terms.__getitem__, split))
        present = set(own)
        if telling.isdisjoint(present):
            return heading(text, present)
        places = np.flatnonzero(np.array(own) >= 0)
        words = np.array(own)[places]
        squares = np.r_[0, np.cumsum(rarity[words] ** 2)]
        tops = {}
        for name, needed, length, weights in notices:
            if not present.issuperset(needed):
                continue
            length = min(length, len(words))
            dots = np.r_[0, np.cumsum(weights[words])]
            dots = dots[length:] - dots[:-length]
            # Repeated words only lengthen a vector, so this is at least the cosine.
            bounds = dots / np.sqrt(squares[length:] - squares[:-length])
            for t in needed:
                held = np.r_[0, np.cumsum(words == t)]
                bounds[held[length:] == held[:-length]] = 0
            top = tops.get(name, (0.0, 0, name))
            for i in np.flatnonzero(bounds >= max(SIMILAR, top[0]) - 1e-9).tolist():
                found, counts = np.unique(words[i : i + length], return_counts=True)
                # Different words outside the notices share number 0, but not a place in the vector.
                counts = np.where(found == 0, np.sqrt(counts), counts)
                score = round(float(dots[i] / np.linalg.norm(counts * rarity[found])), 9)
                if score >= SIMILAR and (score, -i) > top[:2] and not _denied(split, places[i], places[i + length - 1] + 1):
                    tops[name] = top = (score, -i, name)
        found = [top for name, top in tops.items() if PARTS.get(name) not in tops]
        if not found:
            return heading(text, present)
        score, _, name = max(found, key=lambda x: x[:2])
        return name, score

    def heading(text: str, present: set[int]) -> tuple[str | None, float]:
        if not _HEADING_TERMS.isdisjoint(present):
            for line in text.splitlines():
                if len(line) < 200 and (name := HEADINGS.get(" ".join(_terms(line)))):
                    return name, 1.0
        return None, 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            names, scores = zip(*(best(t.as_py(), terms) for t in batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["path", "license", "score"]
            )

    return run


def file_licenses(files: DataFrame) -> DataFrame:
    """``(path, license, score, found_in)`` for every row of ``files`` (``path``, ``text``).

    ``found_in`` is the path itself for a notice of its own, the directory for
    an inherited license, and null, like ``license``, where none applies.  Of
    several licence files in a directory the closest match speaks for it, of
    equal ones the greater name.  A null text is empty; a null path inherits
    nothing; repeated rows stay.
    """
    spark = files.sparkSession
    tables = Workspace(spark, "licenses")
    texts = whole_texts(files, key="path")
    own = tables.store(texts.mapInArrow(_match(_rarity()), "path string, license string, score double"), "own")

    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_extract("path", r"(?s)^(.*)/", 1)
    own = own.withColumn("folder", folder)
    speaking = own.where(F.col("license").isNotNull() & name.rlike(LICENCE_FILE))
    speaking = speaking.groupBy("folder").agg(F.max(F.struct("score", "license")).alias("best"))
    speaking = speaking.select(F.col("folder").alias("above"), F.col("best.license").alias("inherited"))
    parts = F.split("folder", "/")
    folders = own.where(F.col("license").isNull() & F.col("path").isNotNull()).select("folder").distinct()
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).withColumn(
        "above", F.when(F.col("depth") > 0, F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")).otherwise("")
    )
    nearest = above.join(speaking, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "inherited")).alias("near"))
    nearest = tables.store(nearest.select("folder", "near.above", "near.inherited"), "nearest")
    has_own = F.col("license").isNotNull()
    return own.join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "inherited").alias("license"), "score",
        F.when(has_own, F.col("path")).when(F.col("path").isNotNull(), F.col("above")).alias("found_in"),
    )
