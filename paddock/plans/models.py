"""Predictive jobs: finish probability, finishing order and an Elo-style driver rating.

Features use only what is known before a race: grid slot, qualifying, the
car's technical check, the season, and the driver's and team's record in earlier seasons. Career
records are aggregated per season first and accumulated over those few rows
per entity, so even a driver who started a third of all races never gathers
his raw rows in one task. Models are Spark ML estimators, trained with
distributed aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms
from paddock.operators import tables

TRAIN_LAST_SEASON = 2020
SMOOTHING = 5.0
# Earlier seasons in which a driver raced that count as recent form.
FORM_SEASONS = 1
# Taken for a car without a technical check: races run by its engine and gearbox, and open faults.
USUAL_CHECK = {"engine_races": 2, "gearbox_races": 2, "open_faults": 1}


def _prior_record(rows: DataFrame, entity: str, value: str, prefix: str, seasons: int | None = None) -> DataFrame:
    """Per (entity, season): rows with a ``value`` and their sum over the earlier seasons, or the last few of them."""
    per_season = (rows.where(F.col(entity).isNotNull()).groupBy(entity, "race_year")
                  .agg(F.count(value).alias("n"), F.sum(value).alias("v")))
    w = Window.partitionBy(entity).orderBy("race_year").rowsBetween(Window.unboundedPreceding if seasons is None else -seasons, -1)
    return per_season.select(
        entity, "race_year",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("double").alias(f"{prefix}_starts"),
        F.coalesce(F.sum("v").over(w), F.lit(0)).cast("double").alias(f"{prefix}_sum"))


def latest_checks(checks: DataFrame) -> DataFrame:
    """The last technical check of each car before its race; of checks resent, the one of the newest drop."""
    found = F.struct(F.col("engineRaces").alias("engine_races"), F.col("gearboxRaces").alias("gearbox_races"),
                     F.col("openFaults").alias("open_faults"))
    order = F.struct("file_date", "checkId", "openFaults", "engineRaces", "gearboxRaces")
    return (checks.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.max_by(found, order).alias("check")).select("race_id", "driver_id", "check.*"))


def starter_features(results: DataFrame, calendar: DataFrame, qualifying: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per current result with pre-race features and the outcome columns.

    Rows without a driver have the features of a newcomer.
    """
    rows = (results.join(calendar.select("race_id", "race_year"), "race_id")
            .withColumn("classified", F.col("position").isNotNull().cast("double")))
    base_rate = F.lit(0.8)
    drv = _prior_record(rows, "driver_id", "classified", "drv")
    team = _prior_record(rows, "constructor_id", "classified", "team")
    form = _prior_record(rows, "driver_id", "position_order", "form", FORM_SEASONS)
    quali = (qualifying.where(F.col("driver_id").isNotNull())
             .select("race_id", "driver_id", F.col("position").alias("q_position"),
                     F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")).alias("q_best"))
             .groupBy("race_id", "driver_id").agg(F.min("q_position").alias("q_position"),
                                                  F.min("q_best").alias("q_best")))
    q_gap = quali.withColumn(
        "q_gap", F.try_divide(F.col("q_best"), F.min("q_best").over(Window.partitionBy("race_id"))) - 1)
    out = (rows.join(drv, ["driver_id", "race_year"], "left")
           .join(team, ["constructor_id", "race_year"], "left")
           .join(form, ["driver_id", "race_year"], "left")
           .join(q_gap.select("race_id", "driver_id", "q_position", "q_gap"), ["race_id", "driver_id"], "left")
           .join(latest_checks(checks), ["race_id", "driver_id"], "left"))
    s = F.lit(SMOOTHING)
    return out.select(
        "result_id", "race_id", "driver_id", "constructor_id", "race_year", "position", "position_order",
        "classified",
        F.coalesce(F.col("grid"), F.lit(0)).cast("double").alias("grid"),
        (F.coalesce(F.col("grid"), F.lit(0)) == 0).cast("double").alias("pit_lane"),
        ((F.col("race_year") - 2000) / 10.0).alias("era"),
        ((F.coalesce(F.col("drv_sum"), F.lit(0.0)) + s * base_rate) / (F.coalesce(F.col("drv_starts"), F.lit(0.0)) + s))
        .alias("driver_rate"),
        ((F.coalesce(F.col("team_sum"), F.lit(0.0)) + s * base_rate) / (F.coalesce(F.col("team_starts"), F.lit(0.0)) + s))
        .alias("team_rate"),
        F.log1p(F.coalesce(F.col("drv_starts"), F.lit(0.0))).alias("experience"),
        F.coalesce(F.try_divide(F.col("form_sum"), F.col("form_starts")), F.lit(12.0)).alias("recent_form"),
        F.coalesce(F.col("q_position"), F.lit(0)).cast("double").alias("q_position"),
        F.col("q_position").isNull().cast("double").alias("no_quali"),
        F.coalesce(F.col("q_gap"), F.lit(0.05)).alias("q_gap"),
        *(F.coalesce(F.col(c), F.lit(usual)).cast("double").alias(c) for c, usual in USUAL_CHECK.items()),
    )


FINISH_FEATURES = ["grid", "pit_lane", "era", "driver_rate", "team_rate", "experience", "q_position", "no_quali", *USUAL_CHECK]
ORDER_FEATURES = ["grid", "pit_lane", "q_position", "no_quali", "q_gap", "recent_form", "driver_rate", "team_rate", *USUAL_CHECK]


def finish_probability(features: DataFrame, train_last: int = TRAIN_LAST_SEASON) -> DataFrame:
    """P(classified) for starters after ``train_last``, learned on the seasons up to it."""
    train = features.where((F.col("race_year") <= train_last) & F.col("driver_id").isNotNull())
    scored = features.where(F.col("race_year") > train_last)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FINISH_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="classified", featuresCol="features", maxIter=50, regParam=0.001),
    ]).fit(train)
    return (model.transform(scored)
            .select("result_id", "race_id", vector_to_array("probability")[1].alias("p_finish"), "classified"))


def finish_probability_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_finish`` against the observed outcome."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_finish", labelCol="classified", metricName="areaUnderROC")
    return ev.evaluate(scored)


def finish_order(features: DataFrame, train_last: int = TRAIN_LAST_SEASON) -> DataFrame:
    """Predicted finishing order of each starter after ``train_last``.

    A linear model scores each starter's expected finishing place; the
    predicted order is the rank of that score within the race.
    """
    train = features.where((F.col("race_year") <= train_last) & F.col("driver_id").isNotNull()
                           & F.col("position_order").isNotNull())
    scored = features.where(F.col("race_year") > train_last)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=ORDER_FEATURES, outputCol="features"),
        LinearRegression(labelCol="position_order", featuresCol="features", regParam=0.01),
    ]).fit(train.withColumn("position_order", F.col("position_order").cast("double")))
    pred = model.transform(scored)
    w = Window.partitionBy("race_id").orderBy("prediction", "grid", "driver_id", "result_id")
    return pred.select("result_id", "race_id", "driver_id", F.col("prediction").alias("expected_place"),
                       F.row_number().over(w).alias("predicted_position"), "position_order")


def rank_correlation(order: DataFrame) -> float:
    """Mean per-race Spearman correlation between predicted and actual order."""
    w = Window.partitionBy("race_id")
    ranked = (order.where(F.col("position_order").isNotNull())
              .withColumn("actual_rank", F.row_number().over(w.orderBy("position_order", "driver_id")))
              .withColumn("n", F.count(F.lit(1)).over(w)))
    per_race = ranked.groupBy("race_id").agg(
        F.first("n").alias("n"),
        F.sum((F.col("predicted_position") - F.col("actual_rank")) ** 2).alias("d2"))
    rho = per_race.where(F.col("n") > 2).select(
        (1 - 6 * F.col("d2") / (F.col("n") * (F.col("n") ** 2 - 1))).alias("rho"))
    return rho.agg(F.avg("rho")).first()[0]


# ---------------------------------------------------------------------------
# Elo-style rating

START_RATING = 1500.0
# A season moves a rating by at most this much, however many races it has; small enough for replays to settle.
SEASON_FACTOR = 400.0
# Races after which a season counts half.
HALF_WEIGHT_RACES = 10.0
BIN_WIDTH = 10.0


def _season_scores(entrants: DataFrame) -> DataFrame:
    """Each entrant's actual and expected score in each race of a season.

    Actual: the fraction of the race's other entrants finished ahead of
    (ties count half; unclassified cars share the last places). Expected: the
    mean Elo expectation against every other entrant, with opponents'
    ratings grouped into bins of ``BIN_WIDTH`` points, so the work per
    entrant is bounded by the number of bins, not the size of the field.
    Every window runs on one hash partitioning by race.
    """
    race = Window.partitionBy("race_id")
    rows = (entrants.repartition("race_id")
            .withColumn("_place", F.coalesce(F.col("position"), F.lit(10_000)))
            .withColumn("_bin", F.floor(F.col("rating") / BIN_WIDTH)))
    by_bin = Window.partitionBy("race_id", "_bin")
    rows = (rows.withColumn("_bin_cnt", F.count(F.lit(1)).over(by_bin))
            .withColumn("_bin_rating", F.avg("rating").over(by_bin))
            .withColumn("_n", F.count(F.lit(1)).over(race)))
    bins = F.collect_set(F.struct("_bin", "_bin_cnt", "_bin_rating")).over(race)
    expected_sum = F.aggregate(
        bins, F.lit(0.0),
        lambda acc, b: acc + b["_bin_cnt"] / (1.0 + F.pow(F.lit(10.0), (b["_bin_rating"] - F.col("rating")) / 400.0)))
    others = F.greatest(F.col("_n") - 1, F.lit(1))
    behind = F.count(F.lit(1)).over(race.orderBy(F.col("_place").desc()).rangeBetween(Window.unboundedPreceding, -1))
    ties = F.count(F.lit(1)).over(race.orderBy("_place").rangeBetween(0, 0)) - 1
    return rows.select(
        "race_id", "driver_id",
        ((F.coalesce(behind, F.lit(0)) + 0.5 * ties) / others).alias("actual"),
        ((expected_sum - 0.5) / others).alias("expected"))


def elo_ratings(spark: SparkSession, results: DataFrame, calendar: DataFrame, work_table: str,
                factor: float = SEASON_FACTOR) -> DataFrame:
    """Replay the seasons in order, moving each driver's rating after every season.

    Within a season every race is scored against the ratings held at the
    season's start, and a driver moves by the mean difference between actual and
    expected score, times ``factor`` and a weight that grows towards 1 with the races driven
    (one pass per season, so the number of passes is bounded by the calendar,
    not by the number of races). Entries are written once, partitioned by
    season, so each pass reads one season's folder; the rating table is
    written once per season, which cuts the lineage.
    """
    entries_table = work_table + "_entries"
    entries = (results.where(F.col("driver_id").isNotNull())
               .join(calendar.select("race_id", "race_year"), "race_id")
               .groupBy("race_id", "race_year", "driver_id").agg(F.min("position").alias("position")))
    tables.replace_table(entries, entries_table, "race_year")
    seasons = [r[0] for r in spark.table(entries_table).select("race_year").distinct().orderBy("race_year").collect()]
    schema = "driver_id bigint, rating double, races bigint, last_year int"
    current = f"{work_table}_start"
    tables.replace_table(spark.createDataFrame([], schema), current)
    for year in seasons:
        ratings = spark.table(current)
        season = spark.table(entries_table).where(F.col("race_year") == year)
        entrants = (season.join(ratings.select("driver_id", "rating"), "driver_id", "left")
                    .withColumn("rating", F.coalesce(F.col("rating"), F.lit(START_RATING))))
        delta = (_season_scores(entrants)
                 .groupBy("driver_id").agg(F.avg(F.col("actual") - F.col("expected")).alias("d"),
                                          F.count(F.lit(1)).alias("n_races"))
                 .withColumn("d", F.col("d") * factor * F.col("n_races") / (F.col("n_races") + HALF_WEIGHT_RACES)))
        updated = (ratings.join(delta, "driver_id", "full_outer")
                   .select("driver_id",
                           (F.coalesce(F.col("rating"), F.lit(START_RATING)) + F.coalesce(F.col("d"), F.lit(0.0)))
                           .alias("rating"),
                           (F.coalesce(F.col("races"), F.lit(0)) + F.coalesce(F.col("n_races"), F.lit(0)))
                           .cast("long").alias("races"),
                           F.when(F.col("d").isNotNull(), F.lit(year)).otherwise(F.col("last_year"))
                           .cast("int").alias("last_year")))
        nxt = f"{work_table}_{year}"
        tables.replace_table(updated, nxt)
        # Both tables were written by this replay; the older one is no longer read.
        spark.sql(f"DROP TABLE IF EXISTS {current}")
        current = nxt
    tables.replace_table(spark.table(current), work_table)
    spark.sql(f"DROP TABLE IF EXISTS {current}")
    spark.sql(f"DROP TABLE IF EXISTS {entries_table}")
    return spark.table(work_table)


def rating_table(ratings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Ratings with driver names and the rank among all rated drivers."""
    from paddock.operators.ranking import global_rank

    named = ratings.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
    return global_rank(named, "rating", "rating_rank").select(
        "driver_id", "driver_name", "rating", "races", "last_year", "rating_rank")

