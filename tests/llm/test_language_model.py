"""The backoff language model against a plain computation over dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from wirefeed.llm import language_model
from wirefeed.llm.language_model import LOW, discounts, language_model_scores, score_texts

END = None


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


class Katz:
    """Backoff probabilities, word by word."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            own = tokens(text)
            self.words.update(own)
            self.pairs.update(zip([END, *own[:-1]], own))
        self.total = sum(self.words.values())
        self.factors = [discounts(np.array([sum(c == r for c in n.values()) for r in range(1, LOW + 2)])) for n in (self.words, self.pairs)]

    def share(self, counts, total, factors):
        """Discounted shares of counts, and what is left of them."""
        kept = {k: c * factors[min(c, LOW + 1)] for k, c in counts.items()}
        left = total - sum(kept.values())
        if left < 1e-9:
            left, total = 1, total + 1
        return {k: v / total for k, v in kept.items()}, left / total

    def alone(self, word):
        shares, left = self.share(self.words, self.total, self.factors[0])
        return shares.get(word, left)

    def after(self, context):
        """A function of words: their probabilities after ``context``."""
        alone, unknown = self.share(self.words, self.total, self.factors[0])
        if context not in self.words:
            return lambda w: alone.get(w, unknown)
        seen, left = self.share({w: c for (h, w), c in self.pairs.items() if h == context}, self.words[context], self.factors[1])
        weight = left / (1 - sum(alone[w] for w in seen))
        return lambda w: seen.get(w, weight * alone.get(w, unknown))

    def score(self, text):
        own = tokens(text)
        return sum(math.log10(self.after(h)(w)) for h, w in zip([END, *own[:-1]], own))


def made_up_texts():
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["Ähm", "ähm", "x y", "\u0000"]
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(draw.choice(words, draw.integers(1, 30), p=odds / odds.sum())) for _ in range(150)]
    texts += ["W1\tw2\x0bW3\x0c\r\n", " w1 ", "", None, "  \n", "w1 " * 400, "never seen words", texts[0], texts[0], "ünseen", "w1w2", "w1"]
    return texts


@pytest.mark.parametrize("share", [1e-5, 0.02, 1])
def test_scores_equal_a_plain_model_and_add_up_to_one(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 700)
    monkeypatch.setattr(language_model, "FREQUENT", share)
    texts = made_up_texts()
    rows = [(i if i else None, t, bool(i % 4), "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean, score string").repartition(3)
    model = Katz([t for _, t, train, _ in rows if train])
    for context in [*model.words, "never"]:
        chance = model.after(context)
        assert sum(map(chance, model.words)) + chance("never") == pytest.approx(1)
    got = {r.doc_id: r for r in score_texts(docs, docs["train"]).collect()}
    assert len(got) == len(rows)
    for i, text, train, _ in rows:
        own, row = tokens(text), got[i]
        assert (row.trained, row.n_tokens, row.train_tokens) == (train, len(own), model.total)
        assert row.n_known == sum(w in model.words for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((model.words[w] + 1) / (model.total + len(model.words) + 1)) for w in own))
        assert row.score == pytest.approx(model.score(text))


def test_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), docs["doc_id"] > 0).collect() == []
    rows = score_texts(docs, docs["doc_id"] > 5).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in rows) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_texts_are_likelier_than_by_single_words(spark, data_dir, folder):
    rows = [r for r in language_model_scores(spark, f"{data_dir}/{folder}").collect() if r.held_out]
    assert len(rows) > 80
    assert sum(r.score for r in rows) > 0.75 * sum(r.base_score for r in rows)
