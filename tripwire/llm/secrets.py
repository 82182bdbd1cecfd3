"""Scanning texts for secrets through a ledger of blobs already scanned.

A text is a blob, addressed by its SHA-256.  The ledger holds the findings of
every pair of blob and rule version, so a run scans only texts that are new, or
old ones whose rules have changed, and each text once however many documents or
historical versions share it.  Findings are joined back to all of them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.texts import slices, small_batches, strings

#: Version of the rules below; raise it with every change to them.
RULES = 1

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PRIVATE = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "private")

FOUND = "address string, rules int, found array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Findings as (start, place in KINDS, end) in code points, end exclusive,
    sorted: assignments of 6 characters or more to a telling name, access key
    ids of 20 or more, runs of 24 or more hex digits, private key headers."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        found += [(m.start(), 3, m.end()) for m in PRIVATE.finditer(text)]
    return sorted(found)


def _scan(batches):
    schema = pa.schema([("address", pa.string()), ("rules", pa.int32()), ("found", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])
    for batch in slices(batches):
        found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t)]
                 for t in strings(batch)]
        rules = pa.array([RULES] * len(found), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("address"), rules, pa.array(found, schema.field("found").type)], schema=schema)


def scan_unseen(texts: DataFrame, ledger: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """Findings (address, rules, found) of the texts that the ledger lacks
    under the present rules, to be appended to it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Grouped by address, texts are where the ledger's entries go, and move once.
    blobs = texts.select(F.sha2(text, 256).alias("address"), text.alias("text")).groupBy("address").agg(
        F.first("text").alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULES).select("address").distinct()
        blobs = blobs.join(seen, "address", "left_anti")
    return blobs.mapInArrow(_scan, FOUND)


def scan(docs: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date with ``docs`` and return
    (doc_id, found) for every row; ``found`` is empty where there is nothing.

    Null texts count as empty.  A run that is repeated scans nothing anew.
    """
    spark = docs.sparkSession
    small_batches(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    known = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    read = lambda: spark.read.schema(FOUND).parquet(ledger_path)
    scan_unseen(docs, read() if known else None, text_col).write.mode("append").parquet(ledger_path)
    hits = read().where((F.col("rules") == RULES) & (F.size("found") > 0)).select("address", "found")
    # A lost job may have appended a blob twice.
    hits = hits.groupBy("address").agg(F.first("found").alias("found"))
    paths = docs.select(F.col(id_col).alias("doc_id"),
                        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("address"))
    return paths.join(hits, "address", "left").select(
        "doc_id", F.coalesce("found", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("found"))
