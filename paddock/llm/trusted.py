"""The labelled documents that the corpus owner trusts or calls toxic, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many labelled ids are sent to every task; beyond, both sides are shuffled by id.
BROADCAST_IDS = 1_000_000


def mark_trusted(docs: DataFrame, labels: DataFrame, *more: str) -> DataFrame:
    """(text, role, and ``more`` columns) of every document: role 1 and 2 are two halves of the trusted ones, -1 toxic ones, 0 all others.

    Trusted are all documents labelled as good and not toxic. Repeated labels count as one, and of contradictory
    ones the trusted label counts.
    """
    trusted, toxic = F.max(F.expr("coalesce(quality = 1 AND toxic = 0, false)")), F.max(F.expr("coalesce(toxic = 1, false)"))
    half = F.when(F.pmod(F.xxhash64("labelled"), F.lit(2)) == 0, 1).otherwise(2)
    told = (labels.dropna(subset=["doc_id"]).groupBy(F.col("doc_id").alias("labelled")).agg(trusted.alias("trusted"), toxic.alias("toxic"))
            .filter("trusted OR toxic").select("labelled", F.when(F.col("trusted"), half).otherwise(-1).alias("role")))
    if told.count() <= BROADCAST_IDS:
        told = F.broadcast(told)
    joined = docs.select("doc_id", "text", *(c for c in more if c != "doc_id")).join(told, F.col("doc_id") == F.col("labelled"), "left")
    return joined.select("text", F.coalesce("role", F.lit(0)).alias("role"), *more)
