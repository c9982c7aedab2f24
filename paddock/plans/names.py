"""The names that ids had over time, kept as periods, and the names valid at a given drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import replace_table, table_exists
from paddock.sources.schemas import FILE_DATE


def record_names(snapshots: DataFrame, table: str) -> DataFrame:
    """Add drops' names to the history in ``table`` and return it: (id, name, since, until), one row per id and period.

    ``snapshots`` holds (id, name, file_date) of one or more whole drops. A period is an unbroken run of drops that gave
    an id the same name; null is a name like any other, and of several names for one id in one drop the greatest counts.
    Drops may come in any order or again, with the same result. Only periods that a drop falls into are taken apart.
    ``<table>_drops`` lists the drops recorded so far.
    """
    spark, log = snapshots.sparkSession, f"{table}_drops"
    new = {r[0] for r in snapshots.select(FILE_DATE).distinct().collect()}  # one value a drop
    known = {r[0] for r in spark.table(log).collect()} if table_exists(spark, log) else set()
    drops = F.array(*map(F.lit, sorted(known | new))).cast("array<string>")
    periods = (snapshots.repartition("id").groupBy("id", FILE_DATE).agg(F.max("name").alias("name"))
               .select("id", "name", F.col(FILE_DATE).alias("since"), F.col(FILE_DATE).alias("until")))
    if known:
        arrived = F.array(*map(F.lit, sorted(new))).cast("array<string>")
        within = lambda d: (d >= F.col("since")) & (d <= F.col("until"))
        stored, met = spark.table(table), F.exists(arrived, within)
        apart = stored.where(met).select("id", "name", F.explode(F.filter(F.array_except(drops, arrived), within)).alias("since"))
        periods = periods.unionByName(stored.where(~met)).unionByName(apart.withColumn("until", F.col("since")))
    by_date = Window.partitionBy("id").orderBy("since")
    place = lambda date: F.array_position(drops, F.col(date))
    goes_on = F.lag("name").over(by_date).eqNullSafe(F.col("name")) & (F.lag(place("until")).over(by_date) + 1 == place("since"))
    numbered = (periods.withColumn("begins", F.when(goes_on, 0).otherwise(1))
                .withColumn("period", F.sum("begins").over(by_date)))
    merged = numbered.groupBy("id", "period").agg(F.max("name").alias("name"), F.min("since").alias("since"), F.max("until").alias("until"))
    # The history cannot be replaced while it is read, so the new one is written beside it first.
    replace_table(merged.drop("period"), f"{table}_next")
    replace_table(spark.table(f"{table}_next"), table)
    replace_table(spark.createDataFrame([(d,) for d in sorted(known | new)], f"{FILE_DATE} string"), log)
    return spark.table(table)


def with_names(rows: DataFrame, history: DataFrame, key: str, name: str) -> DataFrame:
    """Adds the name that ``key`` had in each row's drop, as ``name``, and the drop it dates from, as ``<name>_since``.

    Each id is looked up once per drop, so the rows of one busy id are spread over its drops.
    """
    asked = rows.select(F.col(key).alias("id"), FILE_DATE).distinct()
    valid = F.col(FILE_DATE).between(F.col("since"), F.col("until"))
    found = asked.join(history, "id").where(valid).select(
        F.col("id").alias(key), FILE_DATE, F.col("name").alias(name), F.col("since").alias(f"{name}_since"))
    return rows.join(found, [key, FILE_DATE], "left")
