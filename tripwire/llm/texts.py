"""Helpers shared by the operators: input columns, staged tables, word memos."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from tripwire.session import working_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back, so that a
    lost executor never repeats the work above it."""
    path = working_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new in ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few MB, however long the texts are,
    so that a worker's memory does not depend on them."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


class Memo(dict):
    """Values of a function by argument, computed once; emptied when it holds
    ``limit`` entries, so its memory is bounded and its answers never change."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text at
    most, or a single row where that is longer."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]
