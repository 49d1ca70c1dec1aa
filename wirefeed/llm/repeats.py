"""Remove every long passage that occurs more than once in a corpus.

Long means a number of bytes, ``PASSAGE_BYTES`` unless told otherwise, and where
asked also a number of words.  For the latter each word is replaced by a hash of
``WORD_BYTES`` bytes, so that passages of so many words are passages of a fixed
number of bytes again.

Sorting all suffixes of a corpus would move each byte hundreds of times.  Most
suffixes can be settled before any sort:

1. Every window as long as a passage picks the least hash among its grams, a
   quarter as long.  Equal windows pick the same gram, and neighbouring
   windows mostly share their pick, so a text becomes a few runs of windows.
2. Runs whose gram occurs nowhere else hold no repeated window.  Runs with an
   equal run elsewhere hold only repeated windows.
3. What is left, the edges of repeated passages, meets by gram with its text.
   There the suffixes are sorted (see :mod:`wirefeed.llm.suffixes`), and equal
   neighbours show the repeated windows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace, shuffle_width, whole_texts
from wirefeed.llm.suffixes import PrefixHashes, repeated_starts
from wirefeed.operators.sparse import join_few, select_few

PASSAGE_BYTES = 400

#: Bytes that stand for a word where passages are measured in words.
WORD_BYTES = 6

#: Window starts of a text that are hashed at a time; with a passage they must fit in ``_PLACE_BITS``.
SLICE_BYTES = 1 << 17
_PLACE_BITS, _PLACE_MASK = np.uint64(18), np.uint64((1 << 18) - 1)

#: Runs of one gram that are sorted together, some 2 MB of text; the windows of larger groups are compared by hash.
GROUP_RUNS = 4096

#: Neighbouring windows of a larger group that are compared as one, if possible.
BLOCK_WINDOWS = 16

#: Bytes of text sorted at a time, which takes about a hundred times as much memory; a group is never divided.
SORT_BYTES = 250_000

#: A document is known by its id and its text's hash, so repeated ids do no harm.
_DOC = ["doc", "text_hash"]
_RUN = "doc long, text_hash long, start int, windows int, anchor int, gram long, content long"


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs_of(text: bytes, passage: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, windows, anchor, gram, content)`` of the runs of a text, slice by slice."""
    gram = passage // 4
    for low in range(0, len(text) - passage + 1, SLICE_BYTES):
        part = text[low : low + SLICE_BYTES + passage - 1]
        grams = PrefixHashes(np.frombuffer(part, np.uint8)).every(gram)
        # The high bits of a gram's hash, then its place: of equal grams a window picks the first.
        ranked = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
        place = (_least(ranked, passage - gram + 1) & _PLACE_MASK).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)]
        content = np.fromiter(
            (xxhash.xxh3_64_intdigest(part[a : b + passage - 1]) for a, b in zip(first.tolist(), last.tolist())),
            np.uint64, len(first),
        )
        yield first + low, last - first, place[first] - first, grams[place[first]].view(np.int64), content.view(np.int64)


class _WordHashes(dict):
    """Word to the first bytes of its hash."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= 100_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_digest(word.encode())[:WORD_BYTES]
        return found


def _reader(in_words: bool) -> Callable[[pa.Array], Iterator[bytes]]:
    """Gives the bytes of texts, or with ``in_words`` the hashes of their words."""
    hashes = _WordHashes()

    def read(texts: pa.Array) -> Iterator[bytes]:
        if in_words:
            return (b"".join(map(hashes.__getitem__, t.as_py().split())) for t in texts)
        return (t.as_py() for t in texts.cast(pa.binary()))

    return read


def _runs(passage: int, in_words: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = _reader(in_words)
    for batch in batches:
        docs, found = [], []
        for doc, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), read(batch.column(2))):
            for run in _runs_of(text, passage):
                docs.append((doc, text_hash, len(run[0])))
                found.append(run)
        if found:
            ids, hashes, counts = (np.array(x, np.int64) for x in zip(*docs))
            start, windows, anchor, gram, content = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, counts)), pa.array(np.repeat(hashes, counts)), pa.array(start.astype(np.int32)),
                    pa.array(windows.astype(np.int32)), pa.array(anchor.astype(np.int32)), pa.array(gram), pa.array(content),
                ],
                names=["doc", "text_hash", "start", "windows", "anchor", "gram", "content"],
            )


def _cut_runs(passage: int, in_words: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run that a document was asked for."""
    read = _reader(in_words)
    for batch in batches:
        rows = []
        for doc, text_hash, wanted, text in zip(*(c.to_pylist() for c in batch.columns[:3]), read(batch.column(3))):
            for w in wanted:
                part = text[w["start"] : w["start"] + w["windows"] + passage - 1]
                rows.append((doc, text_hash, w["start"], w["windows"], w["anchor"], w["gram"], w["crowd"], part))
        if rows:
            types = [pa.int64()] * 2 + [pa.int32()] * 3 + [pa.int64()] * 2 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=["doc", "text_hash", "start", "windows", "anchor", "gram", "crowd", "part"],
            )


def _sort_groups(passage: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows; the rows come sorted by gram."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        parts = rows["part"].to_pylist()
        text = np.frombuffer(b"".join(parts), np.uint8)
        at = np.cumsum([0, *map(len, parts)])[:-1]
        windows = rows["windows"].to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(parts)), windows)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        gram = np.unique(rows["gram"].to_numpy(), return_inverse=True)[1]
        distance = rows["anchor"].to_numpy()[row] - shift
        starts = at[row] + shift
        found = repeated_starts(text, starts, gram[row] * 2 * passage + distance, passage)
        owner = np.searchsorted(at, found, side="right") - 1
        first = np.flatnonzero(np.r_[[True] * min(1, len(found)), (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])])
        last = np.r_[first[1:], len(found)][: len(first)] - 1
        owner, low, high = owner[first], found[first], found[last]
        begin = rows["start"].to_numpy()[owner] + low - at[owner]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(rows["doc"].to_numpy()[owner]), pa.array(rows["text_hash"].to_numpy()[owner]),
                pa.array(begin.astype(np.int32)), pa.array((begin + high - low + passage).astype(np.int32)),
            ],
            names=["doc", "text_hash", "start", "end"],
        )

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < SORT_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        gram = rows["gram"].to_numpy()
        cut = int(np.searchsorted(gram, gram[-1]))  # the last group may go on in the next batch
        if cut:
            yield from (settle(rows.slice(i, n)) for i, n in _portions(gram[:cut], rows["part"]))
        held = rows.slice(cut).combine_chunks().to_batches()
        size = sum(b.nbytes for b in held)
    if held:
        rows = pa.Table.from_batches(held)
        yield from (settle(rows.slice(i, n)) for i, n in _portions(rows["gram"].to_numpy(), rows["part"]))


def _portions(gram: np.ndarray, parts: pa.ChunkedArray) -> Iterator[tuple[int, int]]:
    """Whole groups of up to about ``SORT_BYTES`` together: first row and number of rows."""
    ends = np.r_[np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram)]
    sizes = np.cumsum(pc.binary_length(parts.slice(0, len(gram))).to_numpy())
    low = 0
    while low < len(gram):
        limit = (sizes[low - 1] if low else 0) + SORT_BYTES
        fits = ends[(ends > low) & (sizes[ends - 1] <= limit)]
        high = int(fits[-1]) if len(fits) else int(ends[ends > low][0])
        yield low, high - low
        low = high


def _blocks(passage: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs cut at every ``BLOCK_WINDOWS``-th distance from their gram, with the hash of each window."""
    types = [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.int64()] * 2 + [pa.list_(pa.int64())]
    for batch in batches:
        rows = []
        for doc, text_hash, start, windows, anchor, gram, _, part in zip(*(c.to_pylist() for c in batch.columns)):
            low = 0
            while low < windows:
                high = min(windows, low + (anchor - low) % BLOCK_WINDOWS + 1)
                content, *single = np.array(
                    [xxhash.xxh3_64_intdigest(part[low : high + passage - 1])]
                    + [xxhash.xxh3_64_intdigest(part[i : i + passage]) for i in range(low, high)], np.uint64,
                ).view(np.int64).tolist()
                rows.append((doc, text_hash, start + low, high - low, gram, content, single))
                low = high
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=["doc", "text_hash", "start", "windows", "gram", "content", "single"],
            )


def repeated_spans(docs: DataFrame, passage: int = PASSAGE_BYTES, in_words: bool = False) -> DataFrame:
    """``(doc, text_hash, start, end)``: byte ranges, perhaps overlapping, that cover exactly the repeated windows.

    ``docs`` has ``doc``, ``text_hash`` and ``text``, none of them null; a window has ``passage`` bytes.  With
    ``in_words`` the bytes are those of the words' hashes, ``WORD_BYTES`` for each.
    """
    spark = docs.sparkSession
    tables = Workspace(spark, "repeated-passages")
    store = tables.store

    def elsewhere(runs: DataFrame, alone: DataFrame) -> DataFrame:
        """Spans of all ``runs`` but those ``alone``, told apart by place: by content, a common passage would meet in one task."""
        marked = runs.select(*_DOC, "start", "windows").unionByName(alone.select(*_DOC, "start"), allowMissingColumns=True)
        found = marked.groupBy(*_DOC, "start").agg(F.max("windows").alias("windows"), F.max(F.col("windows").isNull()).alias("alone"))
        return found.where("NOT alone").select(*_DOC, "start", (F.col("start") + F.col("windows") + (passage - 1)).alias("end"))

    runs = store(docs.select(*_DOC, "text").mapInArrow(partial(_runs, passage, in_words), _RUN), "runs")
    grams = store(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "grams")
    # A few runs of other grams stay; they are alone, so that nothing below takes them for repeated.
    runs = store(select_few(runs, grams, "gram"), "runs-of-repeated-grams")
    tables.drop("runs", "grams")
    contents = store(
        runs.groupBy("gram", "content").agg(
            F.count(F.lit(1)).alias("places"), F.min(F.struct(*_DOC, "start", "windows", "anchor")).alias("run")
        ),
        "contents",
    )
    crowds = store(
        contents.groupBy("gram").agg(F.count(F.lit(1)).alias("crowd"), F.min("places").alias("least"))
        .where("crowd > 1 AND least = 1").select("gram", "crowd"),
        "crowds",
    )
    wanted = contents.join(crowds, "gram").select("run.*", "gram", "crowd")
    wanted = wanted.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "windows", "anchor", "gram", "crowd")).alias("wanted"))
    parts = store(
        join_few(docs.select(*_DOC, "text"), store(wanted, "wanted"), _DOC).select(*_DOC, "wanted", "text").mapInArrow(
            partial(_cut_runs, passage, in_words), "doc long, text_hash long, start int, windows int, anchor int, gram long, crowd long, part binary"
        ),
        "parts",
    )
    sorted_spans = (
        parts.where(F.col("crowd") <= GROUP_RUNS).repartition(shuffle_width(spark), "gram").sortWithinPartitions("gram")
        .mapInArrow(partial(_sort_groups, passage), "doc long, text_hash long, start int, end int")
    )
    # Larger groups: equal blocks first, then single windows, of which each distinct block gives its own once.
    blocks = store(
        parts.where(F.col("crowd") > GROUP_RUNS).mapInArrow(
            partial(_blocks, passage), "doc long, text_hash long, start int, windows int, gram long, content long, single array<long>"
        ),
        "blocks",
    )
    distinct = store(
        blocks.groupBy("gram", "content").agg(
            F.count(F.lit(1)).alias("places"), F.first(F.struct(*_DOC, "start", "single")).alias("block")
        ),
        "distinct-blocks",
    )
    windows = distinct.select("gram", "places", "block.*").select("gram", "places", *_DOC, "start", F.posexplode("single").alias("i", "window"))
    counts = store(windows.groupBy("gram", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-windows")
    single = windows.where("places = 1").join(counts, ["gram", "window"], "left_semi").select(
        *_DOC, (F.col("start") + F.col("i")).alias("start"), (F.col("start") + F.col("i") + passage).alias("end")
    )
    found = elsewhere(runs, contents.where("places = 1").select("run.*")).unionByName(sorted_spans)
    found = found.unionByName(elsewhere(blocks, distinct.where("places = 1").select("block.*"))).unionByName(single)
    found = store(found, "spans")
    tables.drop("runs-of-repeated-grams", "contents", "crowds", "wanted", "parts", "blocks", "distinct-blocks", "repeated-windows")
    return found


def repeated_word_spans(docs: DataFrame, words: int) -> DataFrame:
    """Like :func:`repeated_spans` for passages of ``words`` words; ``start`` and ``end`` count words."""
    return repeated_spans(docs, words * WORD_BYTES, in_words=True).select(
        *_DOC, F.ceil(F.col("start") / WORD_BYTES).cast("int").alias("start"), F.floor(F.col("end") / WORD_BYTES).cast("int").alias("end")
    )


def _bytes_of_words(text: bytes, spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Byte ranges from the first to the last word of each span."""
    words = [m.span() for m in re.finditer(r"\S+", text.decode())]
    at = np.flatnonzero(np.r_[np.frombuffer(text, np.uint8) & 0xC0, 0] != 0x80).tolist()  # where each character begins
    for s in spans:
        yield at[words[s["start"]][0]], at[words[s["end"] - 1][1]]


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The range with all bytes of the characters at its edges."""
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


_CUT = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])


def _remove(whole_characters: bool) -> Callable[..., Column]:
    """A function of a text, byte ranges and word ranges: the merged ranges, and the bytes outside them."""

    @F.arrow_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, by_byte, by_word in batches:
            out = []
            for text, found, in_words in zip(texts, by_byte.to_pylist(), by_word.to_pylist()):
                text, merged = text.as_py(), []
                spans = [(s["start"], s["end"]) for s in found or ()]
                if in_words:
                    spans += _bytes_of_words(text, in_words)
                if whole_characters:
                    spans = [_whole_characters(text, *s) for s in spans]
                for start, end in sorted(spans):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for m in merged for x in (m["start"], m["end"])), len(text)]
                out.append({"removed": merged, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.array(out, _CUT)

    return cut.asNondeterministic()  # so that Spark runs it once for both results


def _cut_repeats(docs: DataFrame, passage: int, words: int | None, whole_characters: bool) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``cut``: what to remove and what to keep of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("doc"), F.xxhash64(text).alias("text_hash"),
        text.alias("text"), F.struct(*docs.columns).alias("row"),
    )
    spans = repeated_spans(keyed, passage).withColumn("by_word", F.lit(False))
    if words:
        spans = spans.unionByName(repeated_word_spans(keyed, words).withColumn("by_word", F.lit(True)))
    span = F.struct("start", "end")
    by_doc = spans.groupBy(*_DOC).agg(
        F.collect_list(F.when(~F.col("by_word"), span)).alias("found"), F.collect_list(F.when(F.col("by_word"), span)).alias("in_words")
    )
    by_doc = Workspace(docs.sparkSession, "spans-of-documents").store(by_doc, "spans")
    rows = join_few(keyed.drop("text"), by_doc, _DOC, "left")
    bytes_of = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return rows.select("row", _remove(whole_characters)(bytes_of, "found", "in_words").alias("cut"))


def remove_repeats(
    docs: DataFrame, passage: int = PASSAGE_BYTES, words: int | None = None, whole_characters: bool = False
) -> DataFrame:
    """Every row of ``docs`` with ``removed`` (byte ranges of its UTF-8 text) and ``kept`` (the other bytes).

    All copies of a repeated passage of at least ``passage`` bytes go, the first
    one too, and with ``words`` also those of at least so many words, whatever
    white space is between them.  Passages never cross rows.  A null text is
    empty; repeated rows are copies of each other; texts shorter than a passage
    stay as they are.  With ``whole_characters``, characters that a passage cuts
    go as a whole.  Existing columns called ``removed`` or ``kept`` are replaced.
    """
    return _cut_repeats(docs.drop("removed", "kept"), passage, words, whole_characters).select("row.*", "cut.*")


def drop_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_chars`` counted anew where it exists.

    See :func:`remove_repeats` for ``passage`` and ``words``.  A passage may
    begin or end inside a character; what is left of that character goes too.
    Null texts stay null, no row is dropped and other columns stay as they are.
    """
    changed, left = F.size("cut.removed") > 0, F.col("cut.kept").cast("string")
    new = {"text": left, "n_chars": F.length(left)}
    return _cut_repeats(docs, passage, words, whole_characters=True).select(*[
        F.when(changed, new[c].cast(docs.schema[c].dataType)).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
        for c in docs.columns
    ])


def repeat_removal_digests(spark: SparkSession, root: str) -> DataFrame:
    """What leaves every stored document when repeated passages go, with a digest of the rest."""
    docs = catalog.read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
