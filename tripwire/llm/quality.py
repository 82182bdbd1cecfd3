"""Document quality from supervised subword embeddings.

The words of a text and its character n-grams are hashed into one table of
learned vectors.  Their mean is the document's vector, and a softmax layer
turns it into the odds of good quality.  Vectors and layer are trained together
by stochastic gradient descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.texts import Memo, small_batches
from tripwire.llm.training import labelled_sample, train_once

BUCKETS, DIM, GRAMS = 1 << 16, 8, (1, 2, 3, 4)
TRAIN_ROWS, EPOCHS, RATE = 4000, 5, 0.5

#: Stands for any word that follows itself, so that stuttering is seen in words
#: that training never met.
AGAIN = 1


def word_row(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS


def features(text: str, memo: dict) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of a text's character n-grams, and those of its words."""
    chars = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, code = [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        code = code[:len(chars) - n + 1] * np.uint32(0x9E3779B1) + chars[n - 1:]
        if n in GRAMS:
            grams.append((code * np.uint32(0x85EBCA6B) + np.uint32(n)) >> np.uint32(16))
    words = text.split()
    rows = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
    rows[1:][rows[1:] == rows[:-1]] = AGAIN
    return np.concatenate(grams), rows


def train(texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Learn the table ``vectors`` and the layer ``out`` and ``bias``."""
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (BUCKETS, DIM)).astype(np.float32)
    out, bias = np.zeros((DIM, 2), np.float32), np.zeros(2, np.float32)
    memo, docs = Memo(word_row), []
    for text in texts:
        grams, words = features(text, memo)
        share = np.bincount(grams, minlength=BUCKETS) / len(grams) + np.bincount(words, minlength=BUCKETS) / max(1, len(words))
        ids = np.flatnonzero(share)
        docs.append((ids.astype(np.int32), share[ids].astype(np.float32)))
    steps, done = EPOCHS * len(docs), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(docs)):
            ids, share = docs[i]
            rate = RATE * (1 - done / steps)
            hidden = share @ vectors[ids]
            z = hidden @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = out @ p
            out -= rate * np.outer(hidden, p)
            bias -= 0.1 * rate * p
            # Shares are small in long texts; by their length as a vector,
            # short and long texts move the table alike.
            vectors[ids] -= np.outer(rate * share / (share @ share) ** 0.5, back)
            done += 1
    return {"vectors": vectors, "out": out, "bias": bias}


def scorer(model: dict[str, np.ndarray]):
    """A function from a text to the odds of label 1, from 0 to 1.  The layer is
    linear, so each table row's part in it is worked out once."""
    lean = model["vectors"] @ (model["out"][:, 1] - model["out"][:, 0])
    base = float(model["bias"][1] - model["bias"][0])
    memo = Memo(word_row)

    def score(text: str) -> float:
        grams, words = features(text, memo)
        z = base + lean[grams].mean() + (lean[words].mean() if len(words) else 0)
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))

    return score


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS):
    """Train on at most ``rows`` labelled documents."""
    return train_once(labelled_sample(docs, labels, label, rows), train)


def score(text: Column, model: dict[str, np.ndarray], make_scorer=scorer) -> Column:
    """The score of every whole text, and of nothing else.  A null text counts
    as empty."""
    spark = SparkSession.active()
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = make_scorer(shared.value)
        for texts in parts:
            yield pd.Series([of(t or "") for t in texts], dtype="float64")

    return scores(F.coalesce(text, F.lit("")))
