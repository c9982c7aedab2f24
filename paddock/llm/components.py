"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stage


def _pointed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another; root is the smallest node of its component.

    ``edges`` has two long columns, a and b. Alternates two steps until nothing changes (Kiveris et al.,
    2014): every node's larger neighbours, then its smaller ones, are linked to the smallest node around
    it. The number of edges never grows, and the number of passes grows with the logarithm of the longest
    chain. Each pass is written to the shared scratch folder.
    """
    now, before = stage(_pointed(edges)), None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _pointed(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.toDF("a", "b"))
        now = stage(_pointed(small))
        # Equal sums over all edges of two passes mean equal edges, but for a chance of about 1 in 2^64.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.toDF("node", "root")
        before = state
