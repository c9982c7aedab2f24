"""Presentation tables: race results, season standings and scored finishes.

Each table has two forms that must agree:

* an incremental step, which takes the rows one batch of drops stored in the
  processed results and upserts them, drop by drop in effect; and
* a full recomputation over all current processed rows.

Both are plain DataFrame plans: equi-joins to the dimensions (small tables
that Spark broadcasts when their measured size allows, and shuffles
otherwise), hash aggregations and rank windows over aggregated rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import load_time, top_ten_score, truncate_points
from paddock.operators.quality import FIRST, LATEST, REASON, together
from paddock.plans.current_sql import (CURRENT_RESULTS_SQL, DIMENSIONS_SQL, LATEST_DROP_SQL,
                                       RACE_RESULTS_AFTER_SQL, RESULTS_BY_DROP_SQL, sql_with)
from paddock.sources.schemas import DELIVERED_IN, FILE_DATE

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "file_date", "created_date",
]
RACE_RESULTS_KEY = ["driver_name", "race_id"]

DRIVER_STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
CONSTRUCTOR_STANDINGS_COLUMNS = ["race_year", "team", "total_points", "wins", "rank"]

CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
]
CALCULATED_DDL = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)
CALCULATED_KEY = ["driver_id", "race_id"]
CALCULATED_UPDATES = ["position", "points", "calculated_points"]


def _pick(dimension: DataFrame, *columns: Column | str) -> DataFrame:
    """Columns of a dimension, with the drop that delivered each row if it holds snapshots of several drops."""
    dated = [F.col(DELIVERED_IN).alias(FILE_DATE)] if DELIVERED_IN in dimension.columns else []
    return dimension.select(*columns, *dated)


def _look_up(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join by key, within the same drop where both sides name one."""
    return rows.join(dimension, [key] + [FILE_DATE] * (FILE_DATE in rows.columns and FILE_DATE in dimension.columns))


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame,
                      clock: _dt.datetime | None = None) -> DataFrame:
    """Processed results joined to race, circuit, driver and team.

    Inner joins: a result whose race, circuit, driver or team is unknown
    vanishes. Keeps each result's own ``file_date``. Dimensions that hold the
    snapshots of several drops are joined within each drop.
    """
    race_info = _look_up(_pick(races, "race_id", "race_year", F.col("name").alias("race_name"),
                               F.col("race_timestamp").alias("race_date"), "circuit_id"),
                         _pick(circuits, "circuit_id", F.col("location").alias("circuit_location")),
                         "circuit_id").drop("circuit_id")
    drv = _pick(drivers, "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                F.col("nationality").alias("driver_nationality"))
    team = _pick(constructors, "constructor_id", F.col("name").alias("team"))
    res = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                         F.col("time").alias("race_time"), "points", "position", FILE_DATE)
    joined = _look_up(_look_up(_look_up(res, race_info, "race_id"), drv, "driver_id"), team, "constructor_id")
    return joined.withColumn("created_date", load_time(clock)).select(*RACE_RESULTS_COLUMNS)


def race_results_flag(rows: DataFrame, ranges: bool = False) -> DataFrame:
    """Step rows with ``reason`` (NULL when kept), ``_latest`` (the version that ends stored) and ``_first`` (the oldest one).

    A NULL driver name, or a (driver_name, race_id) pair produced twice in one
    drop (namesakes in one race), is set aside as a whole. NULL names are set
    aside before the windows, so they never gather on one task. With ``ranges``, neighbouring races stay together.
    """
    named = together(rows.where(F.col("driver_name").isNotNull()), ["race_id"] if ranges else RACE_RESULTS_KEY, ranges)
    copies = F.count(F.lit(1)).over(Window.partitionBy(*RACE_RESULTS_KEY, FILE_DATE))
    flagged = named.withColumn(REASON, F.when(copies > 1, F.lit("collision")).cast("string"))
    kept, versions = F.col(REASON).isNull(), Window.partitionBy(*RACE_RESULTS_KEY)
    newest, oldest = (end(F.when(kept, F.col(FILE_DATE))).over(versions) for end in (F.max, F.min))
    flagged = flagged.withColumns({LATEST: kept & (F.col(FILE_DATE) == newest), FIRST: kept & (F.col(FILE_DATE) == oldest)})
    nulls = (rows.where(F.col("driver_name").isNull())
             .withColumn(REASON, F.lit("null_key")).withColumns({LATEST: F.lit(False), FIRST: F.lit(False)}))
    return flagged.unionByName(nulls)


def race_results_accept(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split step rows into kept and quarantined, drop by drop."""
    flagged = race_results_flag(rows)
    kept = flagged.where(F.col(REASON).isNull()).drop(REASON, LATEST, FIRST)
    return kept, flagged.where(F.col(REASON).isNotNull()).drop(LATEST, FIRST)


def race_results_after(rows: DataFrame) -> DataFrame:
    """race_results after upserting the step rows of several drops, oldest first."""
    return race_results_flag(rows).where(F.col(LATEST)).drop(REASON, LATEST, FIRST)


def race_results_rebuild(current_results: DataFrame, races: DataFrame, circuits: DataFrame,
                         drivers: DataFrame, constructors: DataFrame,
                         clock: _dt.datetime | None = None) -> DataFrame:
    """race_results recomputed from all current results in one pass.

    Pairs with a NULL name or produced twice are left out.
    """
    rows = race_results_rows(current_results, races, circuits, drivers, constructors, clock)
    w = Window.partitionBy(*RACE_RESULTS_KEY)
    return (rows.where(F.col("driver_name").isNotNull())
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") == 1).drop("_n"))


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct non-null seasons of race_results rows stamped with one drop."""
    return (race_results.where((F.col(FILE_DATE) == file_date) & F.col("race_year").isNotNull())
            .select("race_year").distinct())


def season_standings(race_results: DataFrame, entity: list[str]) -> DataFrame:
    """Points, wins and rank per season and entity.

    total_points is a DOUBLE sum (NULL when every value is NULL); wins counts
    first places (0 if none); rank is by points then wins, both descending,
    NULL totals last, ties sharing a rank and leaving a gap. The rank window
    runs on aggregated rows, one partition per season.
    """
    agg = (race_results.groupBy("race_year", *entity)
           .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                F.count(F.when(F.col("position") == 1, True)).alias("wins")))
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return agg.withColumn("rank", F.rank().over(w))


def driver_standings(race_results: DataFrame) -> DataFrame:
    return season_standings(race_results, ["driver_name", "driver_nationality"]).select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return season_standings(race_results, ["team"]).select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                cast_points: bool = True) -> DataFrame:
    """Top-ten finishes scored on one scale for all eras: 11 - position.

    Inner joins to drivers, teams and races (a race with an unknown circuit
    still counts). NULL positions drop out. Keeps ``file_date``.
    """
    res = results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", FILE_DATE)
    joined = _look_up(res, _pick(drivers, "driver_id", F.col("name").alias("driver_name")), "driver_id")
    joined = _look_up(joined, _pick(constructors, "constructor_id", F.col("name").alias("team_name")), "constructor_id")
    joined = _look_up(joined, _pick(races, "race_id", "race_year"), "race_id")
    points = truncate_points("points") if cast_points else F.col("points")
    return joined.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                         points.alias("points"), top_ten_score("position").alias("calculated_points"),
                         FILE_DATE)


def calculated_after(staged: DataFrame, clock: _dt.datetime | None = None) -> DataFrame:
    """calculated_race_results after selectively upserting several drops' staged rows.

    A key's first drop fixes the inserted names and season; its latest drop
    supplies position, points and score; updated_date is set once the key has
    been matched, that is, seen in two or more drops. Rows never leave.
    """
    value = F.struct("race_year", "team_name", "driver_name", "position", "points", "calculated_points")
    per_key = staged.groupBy(*CALCULATED_KEY).agg(
        F.min_by(value, F.col(FILE_DATE)).alias("f"),
        F.max_by(value, F.col(FILE_DATE)).alias("l"),
        F.count(F.lit(1)).alias("drops"),
    )
    stamp = load_time(clock)
    return per_key.select(
        F.col("f.race_year").alias("race_year"), F.col("f.team_name").alias("team_name"), "driver_id",
        F.col("f.driver_name").alias("driver_name"), "race_id",
        F.col("l.position").alias("position"), F.col("l.points").alias("points"),
        F.col("l.calculated_points").alias("calculated_points"),
        stamp.alias("created_date"),
        F.when(F.col("drops") > 1, stamp).cast("timestamp").alias("updated_date"),
    )


def calculated_rebuild(current_results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """All current top-ten finishes scored, FLOAT points, no ids or audit columns."""
    return scored_rows(current_results, races, drivers, constructors, cast_points=False).select(
        "race_year", "team_name", "driver_name", "position", "points", "calculated_points")


# ---------------------------------------------------------------------------
# The same tables stated in SQL over the raw tables, for checking the plans.

_RACE_RESULTS = (RESULTS_BY_DROP_SQL, DIMENSIONS_SQL, RACE_RESULTS_AFTER_SQL)


def _standings_sql(entity: list[str]) -> str:
    cols = ", ".join(entity)
    return sql_with(*_RACE_RESULTS, body=f"""
SELECT race_year, {cols}, sum(CAST(points AS DOUBLE)) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(CAST(points AS DOUBLE)) DESC NULLS LAST,
                         count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM race_results GROUP BY race_year, {cols}""")


DRIVER_STANDINGS_SQL = _standings_sql(["driver_name", "driver_nationality"])
CONSTRUCTOR_STANDINGS_SQL = _standings_sql(["team"])

SEASON_CHAMPIONS_SQL = f"""
SELECT race_year, driver_name, driver_nationality, total_points, wins
FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1"""

CONSTRUCTOR_CHAMPIONS_SQL = f"""
SELECT race_year, team, total_points, wins FROM ({CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1"""

AFFECTED_SEASONS_SQL = sql_with(*_RACE_RESULTS, LATEST_DROP_SQL, body="""
SELECT DISTINCT race_year FROM race_results
WHERE file_date = (SELECT file_date FROM latest_drop) AND race_year IS NOT NULL""")

CALCULATED_REBUILD_SQL = sql_with(RESULTS_BY_DROP_SQL, CURRENT_RESULTS_SQL, DIMENSIONS_SQL, body="""
SELECT c.race_year, t.team_name, d.driver_name, r.position, r.points,
       CAST(11 - r.position AS INTEGER) AS calculated_points
FROM current_results r JOIN driver_names d ON r.driver_id = d.driver_id
JOIN team_names t ON r.constructor_id = t.constructor_id JOIN calendar c ON r.race_id = c.race_id
WHERE r.position <= 10""")
