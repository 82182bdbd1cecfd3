"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.texts import staged


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b); root is the smallest id that
    it is linked to, directly or through others.

    Each pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest; stars remain after a number of passes that grows with the
    logarithm of the longest chain.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        # Larger neighbours of u hang on the smallest node around u.
        large = links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(small, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = staged(small.select("u", F.col("m").alias("v")).unionByName(hung).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("root"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("root")).unionByName(roots)
