"""What a car, its parts and its driver contribute: undercuts, survival of parts, strength among team-mates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.tables import replace_table


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, within: int = 5) -> DataFrame:
    """Places gained on a rival by stopping up to ``within`` laps before them.

    The rival was ahead on the lap before the driver's stop, and the driver is ahead on the lap after the rival's.
    Stops of one race are matched by equal buckets of ``within`` laps, so that only stops close to each other meet.
    A car's running order in one race travels with its stops, bounded by the laps of a race.
    """
    stops = pit_stops.where("lap IS NOT NULL").select("race_id", "driver_id", "lap").distinct()
    cars = stops.select("race_id", "driver_id").distinct()
    placed = lap_times.where("position IS NOT NULL").join(cars, ["race_id", "driver_id"], "left_semi")
    order = placed.groupBy("race_id", "driver_id").agg(F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("places"))
    known = stops.join(order, ["race_id", "driver_id"])
    bucket = F.floor(F.col("lap") / within)
    first = known.withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))
    rival = known.select("race_id", F.col("driver_id").alias("rival_id"), F.col("lap").alias("rival_lap"),
                         F.col("places").alias("rival_places"), bucket.alias("bucket"))
    at = lambda places, lap: F.try_element_at(places, lap.cast("int"))
    before, after = F.col("lap") - 1, F.col("rival_lap") + 1
    pairs = (first.join(rival, ["race_id", "bucket"])
             .where((F.col("rival_id") != F.col("driver_id")) & (F.col("rival_lap") > F.col("lap")) & (F.col("rival_lap") <= F.col("lap") + within))
             .withColumn("position_before", at("places", before)).withColumn("position_after", at("places", after)))
    won = pairs.where((at("rival_places", before) < F.col("position_before")) & (F.col("position_after") < at("rival_places", after)))
    return won.select("race_id", "driver_id", "lap", "rival_id", "rival_lap", "position_before", "position_after")


def part_survival(results: DataFrame, car_checks: DataFrame) -> DataFrame:
    """How likely each team's engines and gearboxes are to last, by the races they have already run.

    Every start shows a part for one race, at the greatest age that the technical checks gave it: it fails if the car
    is not classified and is lost from view otherwise. The survival at an age is the product of the shares that lasted
    at each age up to it (Kaplan and Meier, 1958).
    """
    ages = car_checks.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max("engineRaces").alias("engine"), F.max("gearboxRaces").alias("gearbox"))
    seen = results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL").join(ages, ["race_id", "driver_id"])
    parts = seen.select("constructor_id", "position", F.explode(F.create_map(F.lit("engine"), "engine", F.lit("gearbox"), "gearbox")).alias("part", "races_run"))
    by_age = (parts.where("races_run IS NOT NULL").groupBy("part", "constructor_id", "races_run")
              .agg(F.count("*").alias("at_risk"), F.count_if(F.col("position").isNull()).alias("failed")))
    younger = Window.partitionBy("part", "constructor_id").orderBy("races_run")
    return by_age.withColumn("survival", F.product(1 - F.col("failed") / F.col("at_risk")).over(younger))


FADE = 0.85  # share of a driver's strength that passes to those who beat them
STEPS = 6    # between two stored tables


def driver_strength(results: DataFrame, table: str, error: float = 2e-4) -> DataFrame:
    """Drivers by whom they beat in equal cars: duels, wins and a strength; all strengths sum to 1.

    Two drivers of one team in one race are a duel. A driver passes most of their strength to those who beat them, in
    proportion to the duels lost. The strengths are repeated from equal ones until none changes by more than the
    relative ``error`` allows; the number of passes depends on that error and not on the number of races or drivers.
    Passes are stored in ``table`` and a second one of the same name with ``_next``.
    """
    spark = results.sparkSession
    cars = results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL AND position IS NOT NULL")
    own = cars.select("race_id", "constructor_id", F.col("driver_id").alias("winner"), "position")
    other = cars.select("race_id", "constructor_id", F.col("driver_id").alias("loser"), F.col("position").alias("place"))
    replace_table(own.join(other, ["race_id", "constructor_id"]).where("winner != loser AND position < place")
                  .groupBy("winner", "loser").agg(F.count("*").alias("won")), f"{table}_duels")
    duels = spark.table(f"{table}_duels")
    totals = (duels.select(F.col("winner").alias("driver_id"), "won", F.lit(0).alias("lost"))
              .union(duels.select("loser", F.lit(0), "won")).groupBy("driver_id").agg(F.sum("won").alias("wins"), F.sum("lost").alias("lost")))
    shares = duels.join(totals.select(F.col("driver_id").alias("loser"), "lost"), "loser").select("loser", "winner", (F.col("won") / F.col("lost")).alias("share"))
    # Without the strength of those who never lost, which all share alike, the solution differs only in scale.
    now, following = table, f"{table}_next"
    replace_table(totals.withColumn("strength", F.lit(1.0)), now)
    while True:
        stored = spark.table(now)
        last = strengths = stored.select("driver_id", "strength")
        for _ in range(STEPS):
            last = strengths
            gained = (shares.join(last.withColumnRenamed("driver_id", "loser"), "loser").groupBy(F.col("winner").alias("driver_id"))
                      .agg(F.sum(F.col("share") * F.col("strength")).alias("gained")))
            strengths = (stored.select("driver_id").join(gained, "driver_id", "left")
                         .select("driver_id", (1 + FADE * F.coalesce("gained", F.lit(0.0))).alias("strength")))
        change = last.withColumnRenamed("strength", "before")
        replace_table(stored.drop("strength", "before").join(strengths, "driver_id").join(change, "driver_id"), following)
        now, following = following, now
        moved, total = spark.table(now).agg(F.max(F.abs(F.col("strength") / F.col("before") - 1)), F.sum("strength")).first()
        if (moved or 0.0) * FADE / (1 - FADE) <= error:
            return spark.table(now).select("driver_id", (F.col("wins") + F.col("lost")).alias("duels"), "wins",
                                           (F.col("strength") / F.lit(total or 1.0)).alias("strength"))


def driver_and_car_effects(results: DataFrame, races: DataFrame, table: str, error: float = 5e-4) -> DataFrame:
    """How much of each result is owed to the driver and how much to the car, a team in one season.

    A start scores 10 points for a win down to 1 for tenth place. Scores are split into their mean, a driver's effect and
    a car's effect so that the squared errors and squared effects sum to the least, which also rates drivers without
    team-mates. Drivers' effects follow from cars' effects; those are found by conjugate gradients over one row per driver
    and car, until no effect is off by more than ``error``. Steps are stored in tables whose names begin with ``table``.
    """
    spark, car = results.sparkSession, ["constructor_id", "race_year"]
    score = F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0)
    starts = results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL").join(races.select("race_id", "race_year"), "race_id")
    together = starts.groupBy("driver_id", *car).agg(F.count("*").alias("starts"), F.sum(score).alias("scored"))
    weights = together.groupBy("driver_id").agg((F.sum("starts") + 1).alias("driver_weight"))
    replace_table(together.join(weights, "driver_id"), f"{table}_pairs")
    pairs = spark.table(f"{table}_pairs")
    mean = pairs.agg(F.sum("scored") / F.sum("starts")).first()[0] or 0.0
    pairs = pairs.withColumn("excess", F.col("scored") - mean * F.col("starts"))

    def per_driver(rows: DataFrame, amount: Column) -> DataFrame:
        """An amount summed over each driver's cars, relative to the driver's weight."""
        return rows.groupBy("driver_id").agg((F.sum(amount) / F.first("driver_weight")).alias("part"))

    # Drivers are joined by a shuffle: broadcasting them in every step would send them through one machine again and again.
    def per_car(parts: DataFrame, *more: Column) -> DataFrame:
        return pairs.join(parts.hint("merge"), "driver_id").groupBy(*car).agg(F.sum(F.col("starts") * F.col("part")).alias("shared"), *more)

    # What is left to explain, and how strongly a car's effect alone changes it.
    own = F.sum("starts") + 1
    begin = per_car(per_driver(pairs, F.col("excess")), own.alias("weight"), F.sum("excess").alias("excess"),
                    (own - F.sum(F.col("starts") * F.col("starts") / F.col("driver_weight"))).alias("scale"))
    left = F.col("excess") - F.col("shared")
    state = begin.select(*car, "weight", "scale", F.lit(0.0).alias("effect"), left.alias("left"), (left / F.col("scale")).alias("step"))
    turn = 0
    while True:
        change = per_car(per_driver(pairs.join(state, car), F.col("starts") * F.col("step")))
        # Two tables take turns, as none can be replaced while it is read.
        replace_table(state.join(change, car).withColumn("pull", F.col("weight") * F.col("step") - F.col("shared")).drop("shared"), f"{table}_step{turn}")
        pulled, turn = spark.table(f"{table}_step{turn}"), 1 - turn
        total = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
        scaled = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("scale")), F.lit(0.0))
        off, along, ll, lp, pp = pulled.agg(total("left", "left"), total("step", "pull"), scaled("left", "left"), scaled("left", "pull"), scaled("pull", "pull")).first()
        # No effect is off by more than the root of the squares left, since squared effects count with weight 1.
        if off <= error**2:
            break
        length = ll / along
        following = F.col("left") - length * F.col("pull")
        turned = max(ll - 2 * length * lp + length**2 * pp, 0.0) / ll
        state = pulled.select(*car, "weight", "scale", (F.col("effect") + length * F.col("step")).alias("effect"), following.alias("left"),
                              (following / F.col("scale") + turned * F.col("step")).alias("step"))
    rated = pairs.join(pulled.select(*car, "effect"), car)
    drivers = per_driver(rated, F.col("excess") - F.col("starts") * F.col("effect"))
    return rated.join(drivers.hint("merge"), "driver_id").select(
        "driver_id", *car, "starts", (F.col("scored") / F.col("starts")).alias("mean_score"),
        (mean + F.col("part")).alias("driver_score"), (mean + F.col("effect")).alias("car_score"))


def slowed_phases(lap_times: DataFrame, run_cost: float = 0.1, least_pace: float = 1.2) -> DataFrame:
    """Phases of each race in which the whole field was slowed, as behind a safety car: (race_id, first_lap, last_lap, pace).

    A lap's pace is the median time of its cars, relative to the median of these over the race. The laps are divided into
    runs so that the squared differences from each run's mean pace, plus ``run_cost`` for every run, sum to the least;
    runs with a mean pace of at least ``least_pace`` are phases. Only one row per lap reaches the search, so a task holds
    no more than the laps of one race at a time.
    """
    laps = (lap_times.where("race_id IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL")
            .groupBy("race_id", "lap").agg(F.median("milliseconds").alias("time")))

    def search(race: pd.DataFrame) -> pd.DataFrame:
        race = race.sort_values("lap")
        usual = race["time"].median()
        pace = race["time"].to_numpy() / usual if usual > 0 else np.zeros(len(race))
        sums, squares = (np.append(0, np.cumsum(x)) for x in (pace, pace**2))
        cost, begins = np.zeros(len(pace) + 1), np.zeros(len(pace) + 1, int)
        for end in range(1, len(pace) + 1):
            first = np.arange(end)
            total = cost[:end] + squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first) + run_cost
            begins[end] = total.argmin()
            cost[end] = total[begins[end]]
        runs, end = [], len(pace)
        while end:
            runs.append((begins[end], end))
            end = begins[end]
        lap = race["lap"].to_numpy()
        found = [(race["race_id"].iloc[0], lap[a], lap[b - 1], pace[a:b].mean()) for a, b in reversed(runs) if pace[a:b].mean() >= least_pace]
        return pd.DataFrame(found, columns=["race_id", "first_lap", "last_lap", "pace"])

    return laps.groupBy("race_id").applyInPandas(search, "race_id long, first_lap int, last_lap int, pace double")
