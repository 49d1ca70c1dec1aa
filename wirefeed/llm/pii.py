"""Find and mask personal data: exact patterns, and a tagger for what they miss.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and phone
numbers.  A linear-chain conditional random field over the shapes of words adds
other spellings, and keys and passwords.  Lines in which every word is plainly
ordinary are known to get no tag and are not decoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.crf import ChainModel, train
from wirefeed.llm.payload import free_name, whole_texts
from wirefeed.llm.pii_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone", "secret")

Span = tuple[int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits whose start failed, so starts there are skipped.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from the ``@`` in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return sum(own[::2] + [d * 2 - 9 * (d > 4) for d in own[1::2]]) % 10 == 0


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Well-formed personal data by kind, from left to right."""
    found: dict[str, list[Span]] = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found["phone"].append(m.span())
    return found


_DIGIT, _LETTERS, _HEX = re.compile(r"[0-9]"), re.compile(r"[^\W\d_]+"), re.compile(r"[0-9A-Za-z+/_-]{16,}")
_RUNS = re.compile(r"(.)\1+", re.DOTALL)

#: Punctuation between words, as in JSON and query strings; not apostrophes inside a word, nor commas in a number.
_BETWEEN = re.compile(r"""["`=&;<>{}|?]|'(?![^\W\d_])|(?<![^\W\d_])'|(?<![0-9]),|,(?![0-9]{3}(?![0-9A-Za-z]))""")


def _spaced(text: str) -> str:
    """``text`` with punctuation between words as spaces, so that all positions stay."""
    return _BETWEEN.sub(" ", text)


def word_features(word: str) -> tuple[str, ...]:
    """The shape of a word: letters as ``a``, digits as ``0``, runs shortened, with its number of digits."""
    if word.isalpha():
        return ("letters",)
    digits = len(_DIGIT.findall(word))
    shape = _RUNS.sub(r"\1", _DIGIT.sub("0", _LETTERS.sub("a", word)))
    out = ["digits " + str(digits if digits < 5 else 5 + (digits > 6) + (digits > 8) + (digits > 12) + (digits > 19))]
    if not digits:
        out.append("no digits")
    out.append("shape " + shape if len(shape) <= 9 else "long shape")
    if "@" in word[1:-1] or "(at)" in word or "[at]" in word:
        out.append("at")
    if word.count(".") == 3 and digits > 3:
        out.append("four parts")
    if digits >= 3 and any(_DIGIT.search(run) and _LETTERS.search(run) for run in _HEX.findall(word)):
        out.append("key")
    return tuple(out)


def labelled_words(lines: str = EXAMPLES) -> list[tuple[list[tuple[str, ...]], list[int]]]:
    """Features and tags of each word of the marked lines."""
    out = []
    for line in filter(None, map(str.strip, lines.splitlines())):
        words, tags = [], []
        for kind, marked, plain in re.findall(r"<(\w+) ([^>]*)>|([^<]+)", line):
            for word in _spaced(marked or plain).split():
                words.append(word_features(word))
                tags.append(KINDS.index(kind) + 1 if kind else 0)
        out.append((words, tags))
    return out


class _Words(dict):
    """Word to whether any part of it can give a line tags at all; :meth:`row` gives the number of its scores in ``rows``."""

    def __init__(self, model: ChainModel):
        super().__init__()
        self._model, self._known, self.rows = model, {}, []

    def row(self, word: str) -> int:
        features = word_features(word)
        if features not in self._known:
            self._known[features] = len(self.rows)
            self.rows.append(self._model.scores(features))
        return self._known[features]

    def __missing__(self, word: str) -> bool:
        if len(self) >= 400_000:
            self.clear()
        scores = [self.rows[self.row(part)] for part in _spaced(word).split()]
        self[word] = found = any(s[0] - s[1:].max() <= self._model.safe_lead for s in scores)
        return found


def _tagged(texts: Sequence[str], model: ChainModel, words: _Words) -> list[list[tuple[int, int, int]]]:
    """``(start, end, tag)`` of the tagged words of each text, neighbours of one tag joined."""
    lines, numbers = [], []
    for i, text in enumerate(texts):
        if not any(map(words.__getitem__, text.split())):
            continue
        at = 0
        for line in text.split("\n"):
            if any(map(words.__getitem__, line.split())):
                spaced = _spaced(line)
                lines.append((i, at, spaced))
                numbers.append(list(map(words.row, spaced.split())))
            at += len(line) + 1
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    rows = np.array(words.rows)
    order = sorted(range(len(lines)), key=lambda j: len(numbers[j]))
    low = 0
    while low < len(order):
        high = low + 1
        while high < len(order) and high - low < 512 and (high - low) * len(numbers[order[high]]) < 100_000:
            high += 1
        own = [numbers[j] for j in order[low:high]]
        lengths = np.array(list(map(len, own)))
        padded = np.zeros((len(own), lengths.max()), np.int64)
        padded[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(own)
        tags = model.decode(rows[padded], lengths)
        for k in np.flatnonzero(tags.any(axis=1)):
            text, at, line = lines[order[low + k]]
            last = None
            for t, word in enumerate(re.finditer(r"\S+", line)):
                tag = int(tags[k, t])
                if tag and last == tag:
                    out[text][-1] = (out[text][-1][0], at + word.end(), tag)
                elif tag:
                    out[text].append((at + word.start(), at + word.end(), tag))
                last = tag
        low = high
    return out


def _trimmed(text: str, start: int, end: int) -> Span:
    """Without quotes, commas and the like at either end."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return start, end


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))


def _finder() -> Callable[..., Column]:
    """A function of a text column: its spans of personal data."""
    model = train(labelled_words(), len(KINDS) + 1)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(model)
        for batch in batches:
            found = []
            for at in range(0, len(batch), 500):
                texts = [t or "" for t in batch.slice(at, 500).to_pylist()]
                for text, tagged in zip(texts, _tagged(texts, model, words)):
                    spans = [(KINDS.index(k), *s, True) for k, own in pattern_spans(text).items() for s in own]
                    taken = [s[1:3] for s in spans]
                    for start, end, tag in tagged:
                        start, end = _trimmed(text, start, end)
                        if start < end and not any(a < end and start < b for a, b in taken):
                            spans.append((tag - 1, start, end, False))
                    found.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in sorted(spans)])
            yield pa.array(found, _SPANS)

    return find.asNondeterministic()  # so that Spark runs it once for all uses


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: an array of ``(kind, start, end, by_pattern)`` by kind, then start.

    Positions count code points and ``end`` is exclusive.  Spans of the tagger
    never overlap one found by a pattern.  A null text is empty; every row is
    judged on its own.  An existing column ``spans`` is replaced.
    """
    kept = docs.drop("spans")
    return kept.select("*", _finder()("text").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    ``n_chars``, where it exists, is counted anew in changed texts; other columns
    stay as they are.  Of overlapping spans the first decides the name and all
    their text goes.  Null texts stay null.
    """
    name = free_name(docs, "spans")
    spans = F.array_sort(F.transform(F.col(name), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, s):
        between = F.substring(F.col("text"), state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        label = F.when(s["start"] >= state["at"], F.concat(between, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["done"], label).alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    masked = F.aggregate(
        spans, start, step, lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    )
    changed = F.size(name) > 0
    found = docs.select("*", _finder()("text").alias(name)).withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number of findings of every stored document, with all positions."""
    found = find_personal_data(whole_texts(catalog.read_table(spark, root, "documents")))
    exact = F.filter("spans", lambda s: s["by_pattern"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, KINDS[:4])
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"), joined("spans").alias("spans"))
