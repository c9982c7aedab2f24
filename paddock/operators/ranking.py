"""Ranks over a whole table without funnelling every row through one task.

``F.rank().over(Window.orderBy(...))`` with no partition moves all rows into a
single partition. ``global_rank`` gives the same numbers (ties share a rank
and leave a gap) from distributed steps:

1. count rows per distinct value (a hash aggregation);
2. cut the distinct values into ranges at approximate quantiles, so each
   range holds about the same number of distinct values; a value's range is
   a pure function of the value, so every step sees the same ranges;
3. a range's offset is the number of rows in all ranges of greater values,
   computed on one small row per range; within a range, a running total
   over its distinct values gives the rest;
4. join the rank of each value back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", ranges: int | None = None) -> DataFrame:
    """Rank of each row by ``value`` descending, NULLs last, as SQL RANK()."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / n for i in range(1, n)]
    # At most n - 1 boundary values reach the driver.
    bounds = sorted(set(counts.where(F.col(value).isNotNull()).approxQuantile(value, probs, 0.001))) if probs else []
    greater = F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b > F.col(value))) \
        if bounds else F.lit(0)
    ranged = counts.withColumn(
        "_range", F.when(F.col(value).isNull(), F.lit(len(bounds) + 1)).otherwise(greater))
    totals = ranged.groupBy("_range").agg(F.sum("_cnt").alias("_range_rows"))
    # At most n + 1 rows: a single-partition window here is bounded by ``n``.
    offsets = totals.select(
        "_range",
        (F.sum("_range_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy("_range").orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = (ranged.withColumn("_before", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
             .join(F.broadcast(offsets), "_range")
             .select(value, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_before") + 1)
                     .cast("int").alias(rank_col)))
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "inner").drop(ranks[value])
