"""Picking labelled rows for a classifier and handing its weights to tasks."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, half of them of
    each label as far as there are any, picked by a hash of their ids.

    ``labels`` has doc_id and ``label``; null labels do not count.  The picked
    ids are at most ``rows``, so they go to where the texts are.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    draw = F.xxhash64("doc_id", F.lit(11))
    halves = [known.where(F.col("label") == y).orderBy(draw, "doc_id").limit(rows // 2) for y in (0, 1)]
    picked = halves[0].unionByName(halves[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked), "doc_id").select("doc_id", "text", "label")


def train_once(sample: DataFrame, train) -> dict[str, np.ndarray]:
    """Run ``train(texts, labels)`` over a bounded sample in one task and
    return the arrays that it gives, a few MB."""

    def run(frames):
        rows = sorted((int(i), t, int(y)) for f in frames
                      for i, t, y in zip(f["doc_id"], f["text"], f["label"], strict=True))
        import pandas as pd

        out = io.BytesIO()
        np.savez(out, **train([t for _, t, _ in rows], np.array([y for _, _, y in rows], dtype=np.int64)))
        yield pd.DataFrame({"weights": [out.getvalue()]})

    blob = sample.repartition(1).mapInPandas(run, "weights binary").first()
    # A table without labelled rows has no partition with rows; train on none.
    if blob is None:
        return train([], np.zeros(0, dtype=np.int64))
    with np.load(io.BytesIO(bytes(blob[0]))) as arrays:
        return {k: arrays[k] for k in arrays.files}
