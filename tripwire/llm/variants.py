"""Groups words with the misspellings and variants one edit away from them.

Two words one edit apart differ by at most one in length, their letter counts
have a squared distance of at most two, and they share either the first half of
the shorter word or the rest of it.  Words are dealt to blocks by such halves.
In a block, one matrix product of the letter counts gives all squared distances,
and only pairs within two are compared letter by letter.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.texts import staged

# Letters are A to Z with or without Latin-1 accents.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words whose distances one matrix product gives.
BLOCK_ROWS = 1024


def words(docs: DataFrame, least: int = 1) -> DataFrame:
    """(doc_id, word) for every run of at least ``least`` letters in ``text``, A
    to Z in lower case.  A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def letter_counts(block: list[str]) -> np.ndarray:
    """A row for each word with its letters counted.  Letters may share a column,
    which never takes two words further apart."""
    codes = np.frombuffer("".join(block).encode("utf-32-le"), np.uint32) % 128
    lengths = [len(w) for w in block]
    cells = np.repeat(np.arange(len(block)), lengths) * 128 + codes
    counts = np.bincount(cells, minlength=len(block) * 128).reshape(-1, 128)
    # Single precision holds squares of whole numbers below 4096 exactly.
    return counts.astype(np.float32 if max(lengths) < 4096 else np.float64)


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Both directions of every pair one edit apart that this block has to find."""
    texts, n = block["word"].tolist(), block["n"].to_numpy()
    group, least, part = (block[c].to_numpy() for c in ("group", "least", "part"))
    first, across = block["first"].to_numpy(), block["across"].to_numpy()
    counts = letter_counts(texts)
    norms = (counts ** 2).sum(1)
    i, j = np.nonzero(norms[:, None] + norms - 2 * (counts @ counts.T) <= 2)
    keep = (i < j) & (group[i] == group[j]) & (~across[i] | (part[i] != part[j]))
    found = []
    for a, b in zip(i[keep], j[keep], strict=True):
        x, y, m = texts[a], texts[b], least[a]
        # Pairs that share both halves are found by the first one only.
        if min(len(x), len(y)) == m and (x[:m // 2] == y[:m // 2]) == first[a] and one_edit(x, y):
            found += [(x, y, n[b]), (y, x, n[a])]
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(counts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(word, near, near_n) for all pairs of words one edit apart, in both
    directions.  ``counts`` has distinct words and their n."""
    half = lambda m: F.floor(m / 2).cast("int")
    keys = []
    for shorter in (0, 1):
        m = F.length("word") - shorter
        keys += [F.struct(m.alias("least"), F.lit(True).alias("first"), F.substring("word", F.lit(1), half(m)).alias("part_of")),
                 F.struct(m.alias("least"), F.lit(False).alias("first"), F.right("word", m - half(m)).alias("part_of"))]
    rows = counts.select("word", "n", F.explode(F.array(*keys)).alias("k")).select(
        "word", "n", "k.least", "k.first", F.xxhash64("k.least", "k.first", "k.part_of").alias("key"))
    # A half that only one word has leads nowhere; one that very many have is cut
    # into parts, and each two parts meet in a block of their own.
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"),
                                    F.count("*").alias("size")).where("size > 1")
    rows = rows.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, "part").alias("a"), F.greatest(p, "part").alias("b"))))
    blocks = max(1, math.ceil(4 * counts.count() / block_rows))
    rows = rows.withColumn("meets", meets).select(
        "word", "n", "least", "first", "part", F.expr("meets.a < meets.b").alias("across"),
        F.xxhash64("key", "meets").alias("group"))
    return rows.groupBy(F.pmod("group", F.lit(blocks))).applyInPandas(
        _near_in_block, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, length: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with the form that it is probably a variant of.

    ``words`` has one row for each occurrence of a ``word``.  Null words, words
    shorter than ``length`` and those with fewer than ``occurrences`` take no part.

    Returns word, root, n (occurrences), n_near (words one edit away), form and
    form_n.  The form is the most frequent of the words one edit away (of equals,
    the first in code-point order) if it occurs at least ``ratio`` (2 or more)
    times as often, else null.  The root is reached by following forms to the last.
    """
    counts = staged(words.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= occurrences), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    found = staged(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")), "variants")
    # Each form is more frequent by the ratio, which bounds the steps to the last;
    # every pass doubles the steps taken.
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, ratio)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", F.coalesce("root", "word").alias("root"), "n", "n_near", "form", "form_n")
