"""Score texts with a bigram language model that backs off as Katz described.

A word's probability after the word before it is its Good-Turing discounted
count there.  What the discounts leave over goes to the words never seen in that
place, in proportion to their probability on their own; backoff weights are
normalised exactly, so the probabilities after every word add up to one.  Single
words are discounted the same way, for the sake of words never seen at all,
which count as one unknown word.

Texts are read once and kept as blocks of numbered words.  A block sends each of
its distinct words, and later each distinct pair of neighbours, once to the part
of the model that counts it, and gets the count over the whole corpus back.
Frequent words and pairs thus cost one entry per block.  The pairs after one word
are counted in one part, which also adds up what its backoff weight needs; the few
very frequent words are spread over all parts and added up afterwards.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefeed import catalog
from wirefeed.llm.payload import Workspace, pack, shuffle_width, unpack
from wirefeed.llm.tokens import WHITE_SPACE, mixed, token_hashes

#: Tokens of a block.
BLOCK_TOKENS = 1_500_000

#: Counts up to this one are discounted.
LOW = 5

#: A word with more than this share of all tokens has its pairs spread over all parts; so at most 100,000 words.
FREQUENT = 1e-5

_END = np.uint64(0x1B873593CC9E2D51)
_SEQUENCE = -1
_ROWS = "block long, part int, payload binary"
_COUNTED = f"{_ROWS}, stats array<long>, context long, low array<long>, seen double"


def _with_ends(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of texts with an end after each text, and their new lengths."""
    lengths = lengths + 1
    found = np.full(lengths.sum(), _END)
    inside = np.ones(len(found), bool)
    inside[np.cumsum(lengths) - 1] = False
    found[inside] = tokens
    return found, lengths


def _planes(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers byte by byte, which compress better than as a whole."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).ravel()


def _numbers(planes: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(planes.to_numpy().reshape(8, -1).T).view(np.int64).ravel()


def _batch(rows: list[tuple], names: tuple[str, ...] = ("block", "part", "payload")) -> pa.RecordBatch:
    types = {"block": pa.int64(), "part": pa.int32(), "payload": pa.binary()}
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[n]) for c, n in zip(columns, names)], names=list(names))


def _slices(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Part, start and end of each run of equal parts."""
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    yield from ((int(part[a]), a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def _read(parts: int):
    """Blocks of numbered tokens, and the distinct words of each block with their training counts by part."""

    def rows(number: int, keys: list, trains: list, tokens: list, lengths: list) -> pa.RecordBatch:
        train, length = np.concatenate(trains), np.concatenate(lengths)
        words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        counts = np.bincount(codes, weights=np.repeat(train, length), minlength=len(words))
        sequence = pack(keys=pa.array(keys, pa.int64()), train=train, lengths=length, codes=_planes(codes))
        out = [(number, _SEQUENCE, sequence)]
        part = ((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        for p, a, b in _slices(part):
            out.append((number, p, pack(words=_planes(np.diff(words[a:b], prepend=np.uint64(0))), counts=_planes(counts[a:b]))))
        return _batch(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        held = ([], [], [], [])
        for batch in batches:
            ids, train = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for a, b, tokens, lengths in token_hashes(batch.column(2), WHITE_SPACE):
                tokens, lengths = _with_ends(tokens, lengths)
                for values, new in zip(held, (ids[a:b], train[a:b], tokens, lengths)):
                    values.extend(new) if values is held[0] else values.append(new)
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield rows(number, *held)
                    number, size, held = number + 1, 0, ([], [], [], [])
        if held[0]:
            yield rows(number, *held)

    return run


def _count_words(parts: int):
    """Number the words of a part, frequent ones first, and tell every block their corpus counts."""

    def run(part: pa.Table) -> pa.Table:
        found = [unpack(p) for p in part["payload"].to_pylist()]
        words = [np.cumsum(_numbers(f["words"]).view(np.uint64)) for f in found]
        distinct, codes = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(codes, weights=np.concatenate([_numbers(f["counts"]) for f in found])).astype(np.int64)
        ids = np.empty_like(totals)
        ids[np.argsort(-totals, kind="stable")] = np.arange(len(totals)) * parts + part["part"][0].as_py()
        ends = np.cumsum([len(w) for w in words])[:-1]
        rows = [pack(ids=_planes(ids[own]), counts=_planes(totals[own])) for own in np.split(codes, ends)]
        stats = [int(totals.sum()), int((totals > 0).sum()), *np.bincount(totals[totals <= LOW + 1], minlength=LOW + 2)[1:].tolist()]
        return _counted(part, rows, stats)

    return run


def _counted(part: pa.Table, payloads: list[bytes], stats: list[int], frequent: list[tuple] = ()) -> pa.Table:
    """Answers to the blocks, a row with the part's totals, and rows for its share of frequent contexts."""
    n, others = len(payloads), 1 + len(frequent)
    context, low, seen = zip(*frequent) if frequent else ((), (), ())
    return pa.table({
        "block": pa.array([*part["block"].to_pylist(), *[None] * others], pa.int64()),
        "part": pa.array([*part["part"].to_pylist(), *[None] * others], pa.int32()),
        "payload": pa.array([*payloads, *[None] * others], pa.binary()),
        "stats": pa.array([*[None] * n, stats, *[None] * len(frequent)], pa.list_(pa.int64())),
        "context": pa.array([*[None] * (n + 1), *context], pa.int64()),
        "low": pa.array([*[None] * (n + 1), *low], pa.list_(pa.int64())),
        "seen": pa.array([*[None] * (n + 1), *seen], pa.float64()),
    })


def discounts(counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts of 0 to ``LOW`` + 1, from how many n-grams have counts 1 to ``LOW`` + 1.

    The last factor, 1, holds for all larger counts.  Where the estimate leaves
    the range between 0 and 1, as with few or much repeated texts, absolute
    discounting takes its place.
    """
    r, n = np.arange(1, LOW + 1), np.asarray(counts, float)
    with np.errstate(all="ignore"):
        common = (LOW + 1) * n[LOW] / n[0]
        found = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common)
    if not ((found > 0) & (found < 1)).all():
        found = 1 - (n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5) / r
    return np.r_[0, found, 1]


def _left(low: np.ndarray, factors: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What discounts leave of a total count, and the count to divide by.

    Where no count is low nothing would be left; one more count is added then.
    """
    left = (low * np.arange(1, LOW + 1) * (1 - factors[1:-1])).sum(axis=-1)
    return np.where(left > 0, left, 1.0), np.where(left > 0, total, total + 1)


@dataclass
class Single:
    """Probabilities of words on their own, by their counts."""

    tokens: int
    distinct: int
    factors: np.ndarray
    unknown: float
    total: float
    often: float  # words with more tokens are frequent

    @classmethod
    def of(cls, stats: list[int]) -> Single:
        factors = discounts(stats[2:])
        left, total = _left(np.array(stats[2 : 2 + LOW]), factors, np.array(stats[0]))
        return cls(stats[0], stats[1], factors, float(left / total), float(total), FREQUENT * stats[0])

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        found = self.factors[np.minimum(counts, LOW + 1)] * counts / self.total
        return np.where(counts > 0, found, self.unknown)


class _Block:
    """A block of texts with the ids and corpus counts of its words, and its distinct pairs in sending order."""

    def __init__(self, rows: pa.Table, single: Single, parts: int):
        rows = sorted(zip(rows["kind"].to_pylist(), rows["part"].to_pylist(), rows["payload"].to_pylist()))
        sequence = unpack(rows[0][2])
        words = [unpack(p) for kind, _, p in rows if kind == 1]
        self.answers = [(part, unpack(p)) for kind, part, p in rows if kind == 2]
        self.keys = sequence["keys"]
        self.train, self.lengths = sequence["train"].to_numpy(zero_copy_only=False), sequence["lengths"].to_numpy()
        self.codes = _numbers(sequence["codes"])
        self.ids = np.concatenate([_numbers(w["ids"]) for w in words])
        self.counts = np.concatenate([_numbers(w["counts"]) for w in words])
        # Every text ends with the same token, so that is what comes before the next one's first.
        pairs, self.pair_of = np.unique(np.roll(self.codes, 1) * len(self.ids) + self.codes, return_inverse=True)
        before, word = np.divmod(pairs, len(self.ids))
        frequent = self.counts > single.often
        spread = np.where(frequent[before], self.ids[word] + 1, 0)
        part = mixed((self.ids[before] * 0x9E3779B1 + spread * 0x85EBCA77).astype(np.uint64)) % np.uint64(parts)
        self.order = np.lexsort((self.ids[word], self.ids[before], part))
        self.before, self.word, self.part = before[self.order], word[self.order], part[self.order].astype(np.int64)
        self.frequent = frequent[self.before]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values."""
    starts = np.r_[0, np.flatnonzero(np.diff(values)) + 1]
    return starts, np.diff(np.r_[starts, len(values)])


def _send_pairs(single: Single, parts: int):
    def run(rows: pa.Table) -> pa.Table:
        block, number = _Block(rows, single, parts), rows["block"][0].as_py()
        train = np.bincount(block.pair_of, weights=np.repeat(block.train, block.lengths))[block.order]
        out = []
        for part, a, b in _slices(block.part):
            starts, lengths = _runs(block.before[a:b])
            out.append((number, part, pack(
                contexts=_planes(np.diff(block.ids[block.before[a:b][starts]], prepend=0)), lengths=_planes(lengths),
                frequent=block.frequent[a:b][starts], words=_planes(block.ids[block.word[a:b]]),
                word_counts=_planes(block.counts[block.word[a:b]]), counts=_planes(train[a:b]),
            )))
        return pa.Table.from_batches([_batch(out)])

    return run


def _count_pairs(single: Single):
    """Count the pairs of a part, and for each context what its backoff weight needs."""

    def run(part: pa.Table) -> pa.Table:
        found = [unpack(p) for p in part["payload"].to_pylist()]

        def column(name: str) -> np.ndarray:
            return np.concatenate([_numbers(f[name]) for f in found])

        own = [np.cumsum(_numbers(f["contexts"])) for f in found]
        contexts, context = np.unique(np.concatenate(own), return_inverse=True)
        frequent = np.zeros(len(contexts), bool)
        frequent[context] = np.concatenate([f["frequent"].to_numpy(zero_copy_only=False) for f in found])
        # Contexts of a part and word numbers share 64 bits.
        pairs, codes = np.unique((np.repeat(context, column("lengths")) << 40) | column("words"), return_inverse=True)
        totals = np.bincount(codes, weights=column("counts")).astype(np.int64)
        alone = np.empty(len(pairs))
        alone[codes] = single(column("word_counts"))
        after = pairs >> 40
        seen = np.bincount(after, weights=alone * (totals > 0), minlength=len(contexts))
        capped = np.minimum(totals, LOW + 1)
        low = np.bincount(after * (LOW + 2) + capped, minlength=len(contexts) * (LOW + 2)).reshape(-1, LOW + 2)[:, 1:-1]
        rows, pair, at = [], 0, 0
        for f, ids in zip(found, own):
            mine = context[at : at + len(ids)]
            n = len(f["words"]) // 8
            rows.append(pack(counts=_planes(totals[codes[pair : pair + n]]), low=_planes(low[mine].T.ravel()), seen=seen[mine]))
            pair, at = pair + n, at + len(ids)
        stats = np.bincount(capped, minlength=LOW + 2)[1:]
        stats[LOW] = (totals == LOW + 1).sum()
        spread = [(int(contexts[i]), low[i].tolist(), float(seen[i])) for i in np.flatnonzero(frequent)]
        return _counted(part, rows, stats.tolist(), spread)

    return run


def _score(single: Single, factors: np.ndarray, frequent: tuple[np.ndarray, np.ndarray, np.ndarray], parts: int):
    def run(rows: pa.Table) -> pa.Table:
        block = _Block(rows, single, parts)
        counts, low, seen = [], [], []
        ends = {part: (a, b) for part, a, b in _slices(block.part)}
        for part, answer in block.answers:
            a, b = ends[part]
            lengths = _runs(block.before[a:b])[1]
            counts.append(_numbers(answer["counts"]))
            low.append(np.repeat(_numbers(answer["low"]).reshape(LOW, -1).T, lengths, axis=0))
            seen.append(np.repeat(answer["seen"].to_numpy(), lengths))
        counts, low, seen = np.concatenate(counts), np.concatenate(low), np.concatenate(seen)
        if block.frequent.any():
            at = np.searchsorted(frequent[0], block.ids[block.before[block.frequent]])
            low[block.frequent], seen[block.frequent] = frequent[1][at], frequent[2][at]
        left, total = _left(low, factors, block.counts[block.before])
        alone = single(block.counts[block.word])
        # Seen words never hold all of the probability, since unknown ones have a share.
        weight = left / total / np.maximum(1 - seen, single.unknown)
        there = factors[np.minimum(counts, LOW + 1)] * counts / total
        chance = np.where(counts > 0, there, np.where(block.counts[block.before] > 0, weight, 1) * alone)
        by_pair = np.empty(len(chance))
        by_pair[block.order] = np.log10(chance)
        starts = np.cumsum(block.lengths) - block.lengths
        known = block.counts[block.codes]
        base = np.log10((known + 1) / (single.tokens + single.distinct + 1))
        return pa.table({
            "doc_id": block.keys,
            "trained": pa.array(block.train),
            "n_tokens": pa.array(block.lengths, pa.int64()),
            "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), single.tokens, np.int64),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(by_pair[block.pair_of], starts),
        })

    return run


def _totals(counted: DataFrame) -> list[int]:
    """The totals of all parts, added up."""
    rows = counted.where("stats IS NOT NULL").select(F.posexplode("stats").alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n"))
    return [r.n for r in sorted(rows.collect())] or [0] * (LOW + 3)


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``trained`` is true.

    Returns for every row of ``docs``: ``doc_id``, ``trained``, ``n_tokens`` (its
    words and one end), ``n_known`` (those that occur in training texts),
    ``train_tokens`` (all tokens of training texts), ``base_score`` (by counts of
    single words, each raised by one) and ``score`` (by the model).  Words are
    parted by ASCII white space; A to Z are lower-cased.  Null and empty texts
    have only their end; a null ``trained`` is false; repeated rows are texts of
    their own.  Without training texts every token has probability one.
    """
    spark = docs.sparkSession
    parts, tables = 2 * shuffle_width(spark), Workspace(spark, "language-model")
    texts = docs.select("doc_id", F.coalesce(trained, F.lit(False)).alias("trained"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    blocks = tables.store(texts.mapInArrow(_read(parts), _ROWS), "blocks")

    def by_part(rows: DataFrame, count) -> DataFrame:
        return rows.repartition(shuffle_width(spark), "part").groupBy("part").applyInArrow(count, _COUNTED)

    def by_block(*answers: DataFrame) -> DataFrame:
        rows = [blocks.where(F.col("part") == _SEQUENCE), *(a.where("block IS NOT NULL").select("block", "part", "payload") for a in answers)]
        kinds = [r.withColumn("kind", F.lit(kind)) for kind, r in enumerate(rows)]
        together = kinds[0]
        for other in kinds[1:]:
            together = together.unionByName(other)
        return together.repartition(shuffle_width(spark), "block").groupBy("block")

    words = tables.store(by_part(blocks.where(F.col("part") != _SEQUENCE), _count_words(parts)), "words")
    single = Single.of(_totals(words))
    pairs = tables.store(by_part(by_block(words).applyInArrow(_send_pairs(single, parts), _ROWS), _count_pairs(single)), "pairs")
    factors = discounts(_totals(pairs)[: LOW + 1])
    # At most 1 / FREQUENT contexts.
    spread = pairs.where("context IS NOT NULL").groupBy("context").agg(
        *[F.sum(F.col("low")[i]).alias(f"low{i}") for i in range(LOW)], F.sum("seen").alias("seen")
    ).orderBy("context").toPandas()
    frequent = (spread["context"].to_numpy(), spread[[f"low{i}" for i in range(LOW)]].to_numpy(), spread["seen"].to_numpy())
    return by_block(words, pairs).applyInArrow(
        _score(single, factors, frequent, parts),
        "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all stored documents; a seventh of them, drawn by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(catalog.read_table(spark, root, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
