"""Toxicity from a factorization machine over hashed terms.

Besides a weight, each term has a short vector; the product of two terms'
vectors is the weight of their meeting in one text.  So an insult together with
the mention of a group can count for more than both alone, which no sum of
single weights expresses.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame

from tripwire.llm import quality
from tripwire.llm.texts import Memo
from tripwire.llm.training import labelled_sample, train_once

BUCKETS, DIM = 1 << 18, 8
TRAIN_ROWS, EPOCHS, RATE, SPARE = 6000, 8, 0.5, 4.0
STEM = 5
WORDS = re.compile(r"\w+")


def term(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS


def terms(text: str, memo: dict) -> np.ndarray:
    """Table rows of the different words of a text, each once, and of the
    beginnings of long ones, which a word's forms have in common."""
    words = set(WORDS.findall(text.lower()))
    words |= {w[:STEM] + "-" for w in words if len(w) > STEM}
    return np.unique(np.fromiter(map(memo.__getitem__, words), np.int64, len(words)))


def train(texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Learn ``bias``, ``weights`` and ``vectors`` by gradient descent with a
    rate per term.  A term whose gradients stay within SPARE has weight zero and
    takes part in no pair, so the many words of a long text add no noise."""
    rng = np.random.default_rng(5)
    memo = Memo(term)
    docs = [terms(t, memo) for t in texts]
    weights, bias = np.zeros(BUCKETS, np.float32), 0.0
    pull, past = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    vectors = rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32)
    past_v = np.full((BUCKETS, DIM), 1.0, np.float32)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(docs)):
            ids = docs[i]
            w = weights[ids]
            live = ids[w != 0]
            v = vectors[live]
            total = v.sum(0)
            z = bias + w.sum() + 0.5 * float(total @ total - (v * v).sum())
            off = 1 / (1 + np.exp(-np.clip(z, -40, 40))) - labels[i]
            bias -= 0.02 * off
            grown = past[ids] + off * off
            pull[ids] += off - (np.sqrt(grown) - np.sqrt(past[ids])) / RATE * w
            past[ids] = grown
            g = pull[ids]
            weights[ids] = np.where(np.abs(g) <= SPARE, 0, -(g - np.sign(g) * SPARE) / ((1 + np.sqrt(grown)) / RATE))
            back = off * (total - v) + 1e-3 * v
            past_v[live] += back * back
            vectors[live] -= 0.1 * back / np.sqrt(past_v[live])
    return {"bias": np.array(bias), "weights": weights, "vectors": vectors * (weights != 0)[:, None]}


def scorer(model: dict[str, np.ndarray]):
    """A function from a text to the odds of being toxic, from 0 to 1."""
    bias, weights, vectors = float(model["bias"]), model["weights"], model["vectors"]
    known = weights != 0
    memo = Memo(lambda w: t if known[t := term(w)] else -1)

    def score(text: str) -> float:
        ids = terms(text, memo)
        ids = ids[ids >= 0]
        v = vectors[ids]
        total = v.sum(0)
        z = bias + weights[ids].sum() + 0.5 * float(total @ total - (v * v).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))

    return score


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAIN_ROWS):
    """Train on at most ``rows`` labelled documents."""
    return train_once(labelled_sample(docs, labels, label, rows), train)


def score(text: Column, model: dict[str, np.ndarray]) -> Column:
    """The score of every whole text, and of nothing else.  One without known
    terms, or null, gets the score of the bias."""
    return quality.score(text, model, scorer)
