"""Season, career, circuit and race analytics over the current processed tables.

Inputs are the processed tables (``Snapshot`` or the stored store) plus the
race calendar, which keeps each race's date. Every plan aggregates before it
joins to a dimension where it can, so the shuffle carries partial aggregates
rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, lap_time_ms
from paddock.plans.current_sql import (CURRENT_LAP_TIMES_SQL, CURRENT_QUALIFYING_SQL, CURRENT_RESULTS_SQL,
                                       DIMENSIONS_SQL, RACE_RESULTS_AFTER_SQL, RESULTS_BY_DROP_SQL, sql_with)


def race_calendar(raw_races: DataFrame) -> DataFrame:
    """Races with their date, from the raw races snapshot (race_id not NULL)."""
    return raw_races.where(F.col("raceId").isNotNull()).select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), F.col("name").alias("race_name"),
        F.col("date").alias("race_date"))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def race_winners(results: DataFrame, calendar: DataFrame, drivers: DataFrame,
                 constructors: DataFrame) -> DataFrame:
    """Each result at position 1 of a known race, with driver and team names when known."""
    wins = results.where(F.col("position") == 1).select("race_id", "driver_id", "constructor_id")
    return (wins.join(calendar.select("race_id", "race_year", "round", "race_name"), "race_id")
            .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
            .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                  "constructor_id", "left")
            .select("race_id", "race_year", "round", "race_name", "driver_id", "driver_name",
                    "constructor_id", "team_name"))


def champions(standings: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ranked first in their season; equal points and wins give co-champions."""
    return standings.where(F.col("rank") == 1).select(*columns)


def driver_career_summary(results: DataFrame, calendar: DataFrame, drivers: DataFrame) -> DataFrame:
    """Starts, wins, podiums, poles, retirements, points and first/last season per driver."""
    rows = results.where(F.col("driver_id").isNotNull()).join(
        calendar.select("race_id", "race_year"), "race_id")
    agg = rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position").between(1, 3)).alias("podiums"),
        _count_if(F.col("grid") == 1).alias("poles"),
        _count_if(F.col("position").isNull()).alias("dnfs"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    return (agg.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
            .select("driver_id", "driver_name", "starts", "wins", "podiums", "poles", "dnfs",
                    "total_points", "first_year", "last_year"))


def team_season_summary(results: DataFrame, calendar: DataFrame, constructors: DataFrame) -> DataFrame:
    """Entries, wins, podiums, retirements and points per season and constructor id."""
    rows = results.where(F.col("constructor_id").isNotNull()).join(
        calendar.select("race_id", "race_year"), "race_id")
    agg = rows.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position").between(1, 3)).alias("podiums"),
        _count_if(F.col("position").isNull()).alias("dnfs"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
    )
    return (agg.join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                     "constructor_id", "left")
            .select("race_year", "constructor_id", "team_name", "entries", "wins", "podiums", "dnfs",
                    "total_points"))


def standings_progression(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each result with the driver's running season points and wins, race by race.

    Races are ordered by date, then race id; every result of a race counts
    together (a RANGE frame), and NULL points count as 0.
    """
    rows = results.where(F.col("driver_id").isNotNull()).join(
        calendar.select("race_id", "race_year", "race_date"), "race_id")
    w = (Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "race_year", "race_id", "race_date", "driver_id", "points",
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).over(w).alias("points_to_date"),
        F.count(F.when(F.col("position") == 1, True)).over(w).alias("wins_to_date"),
    )


def positions_gained(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season (classified, grid > 0)."""
    rows = (results.where(F.col("driver_id").isNotNull() & (F.col("grid") > 0) & F.col("position").isNotNull())
            .join(calendar.select("race_id", "race_year"), "race_id")
            .withColumn("gained", F.col("grid") - F.col("position")))
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("gained").cast("long").alias("total_gained"),
        F.max("gained").alias("best_gain"),
        F.avg("gained").alias("avg_gained"),
    )


def pole_positions(qualifying: DataFrame, calendar: DataFrame) -> DataFrame:
    """Qualifying sessions, poles and front-row starts per driver and season."""
    rows = qualifying.where(F.col("driver_id").isNotNull()).join(
        calendar.select("race_id", "race_year"), "race_id")
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("position") == 1).alias("poles"),
        _count_if(F.col("position").isin(1, 2)).alias("front_rows"),
    )


def hat_tricks(results: DataFrame, qualifying: DataFrame, calendar: DataFrame) -> DataFrame:
    """Races where one driver won, set the fastest lap and took pole."""
    won = (results.where((F.col("position") == 1) & (F.col("rank") == 1))
           .select("race_id", "driver_id").distinct())
    pole = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    return (won.join(pole, ["race_id", "driver_id"])
            .join(calendar.select("race_id", "race_year"), "race_id")
            .select("race_id", "race_year", "driver_id"))


def circuit_lap_records(lap_times: DataFrame, calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """The fastest lap ever timed at each circuit; ties go to the earliest race.

    ``min`` over a struct keeps one candidate per circuit in each map task, so
    a busy circuit never gathers its laps in one task.
    """
    laps = (lap_times.where(F.col("milliseconds").isNotNull())
            .join(calendar.select("race_id", "circuit_id", "race_date"), "race_id"))
    best = laps.groupBy("circuit_id").agg(
        F.min(F.struct("milliseconds", "race_date", "race_id", "driver_id", "lap")).alias("b"))
    return (best.join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id", "left")
            .select("circuit_id", "circuit_name", F.col("b.milliseconds").alias("best_ms"),
                    F.col("b.race_id").alias("race_id"), F.col("b.driver_id").alias("driver_id"),
                    F.col("b.lap").alias("lap")))


def constructor_reliability_trend(results: DataFrame, calendar: DataFrame, constructors: DataFrame) -> DataFrame:
    """Share of each team's cars that were not classified per season, and its change since the team's last season."""
    seasons = (results.where(F.col("constructor_id").isNotNull()).join(calendar.select("race_id", "race_year"), "race_id")
               .groupBy("race_year", "constructor_id")
               .agg(F.count(F.lit(1)).alias("entries"), _count_if(F.col("position").isNull()).alias("not_classified"))
               .withColumn("share", F.col("not_classified") / F.col("entries")))
    previous = F.lag("share").over(Window.partitionBy("constructor_id").orderBy("race_year"))
    names = constructors.select("constructor_id", F.col("name").alias("team_name"))
    return (seasons.withColumn("previous_share", previous).join(names, "constructor_id", "left")
            .select("race_year", "constructor_id", "team_name", "entries", "not_classified", "share", "previous_share",
                    (F.col("share") - F.col("previous_share")).alias("change")))


def nationality_points(race_results: DataFrame) -> DataFrame:
    """Distinct drivers, points and wins per season and driver nationality."""
    return race_results.groupBy("race_year", "driver_nationality").agg(
        F.countDistinct("driver_name").alias("drivers"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        _count_if(F.col("position") == 1).alias("wins"),
    )


def driver_season_teams(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Teams per driver and season with first and last race dates."""
    rows = (results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
            .join(calendar.select("race_id", "race_year", "race_date"), "race_id"))
    return rows.groupBy("race_year", "driver_id", "constructor_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("race_date").alias("first_race_date"),
        F.max("race_date").alias("last_race_date"),
    )


def season_calendar(raw_races: DataFrame, circuits: DataFrame, raw_results: DataFrame,
                    raw_laps: DataFrame, raw_pits: DataFrame) -> DataFrame:
    """Every race with its circuit and how many raw fact rows arrived for it."""
    def per_race(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("raceId").isNotNull()).groupBy(F.col("raceId").alias("race_id"))
                .agg(F.count(F.lit(1)).alias(name)))

    races = raw_races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
                             F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"))
    out = (races.join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id", "left")
           .join(per_race(raw_results, "result_rows"), "race_id", "left")
           .join(per_race(raw_laps, "lap_rows"), "race_id", "left")
           .join(per_race(raw_pits, "pit_rows"), "race_id", "left"))
    return out.select("race_id", "race_year", "round", "race_date", "circuit_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("result_rows", "lap_rows", "pit_rows")])


def teammate_head_to_head(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Season head-to-head of finishing positions between teammates, both orders.

    Teammates are matched by an equi-join on (race, team); the pairs per race
    are bounded by the cars one team enters in one race, and every pair is
    needed for the output. Adaptive execution splits an oversized join key.
    """
    rows = (results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
            .join(calendar.select("race_id", "race_year"), "race_id")
            .select("race_id", "race_year", "constructor_id", "driver_id", "position"))
    mate = rows.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                       F.col("position").alias("mate_position"))
    pairs = rows.join(mate, ["race_id", "constructor_id"]).where(F.col("driver_id") != F.col("teammate_id"))
    # One race counts once per pair even if a driver has two results in it.
    per_race = pairs.groupBy("race_year", "race_id", "driver_id", "teammate_id").agg(
        F.max(F.col("position").isNotNull() & F.col("mate_position").isNotNull()).alias("both"),
        F.max(F.col("position") < F.col("mate_position")).alias("ahead"))
    return per_race.groupBy("race_year", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("shared"),
        _count_if(F.col("both")).alias("both_classified"),
        _count_if(F.col("ahead")).alias("ahead"),
    )


def circuit_winners(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Wins per driver at each circuit and the latest winning season."""
    rows = (results.where((F.col("position") == 1) & F.col("driver_id").isNotNull())
            .join(calendar.select("race_id", "race_year", "circuit_id"), "race_id"))
    return rows.groupBy("circuit_id", "driver_id").agg(
        F.count(F.lit(1)).alias("wins"), F.max("race_year").alias("last_win_year"))


def winning_margins(results: DataFrame) -> DataFrame:
    """Gap from winner to runner-up where each place has exactly one timed result."""
    top = results.where(F.col("position").isin(1, 2))
    per_race = top.groupBy("race_id").agg(
        _count_if(F.col("position") == 1).alias("n1"),
        _count_if(F.col("position") == 2).alias("n2"),
        F.max(F.when(F.col("position") == 1, F.col("driver_id"))).alias("winner_id"),
        F.max(F.when(F.col("position") == 2, F.col("driver_id"))).alias("second_id"),
        F.max(F.when(F.col("position") == 1, F.col("milliseconds"))).alias("w_ms"),
        F.max(F.when(F.col("position") == 2, F.col("milliseconds"))).alias("s_ms"),
    )
    return (per_race.where((F.col("n1") == 1) & (F.col("n2") == 1) & F.col("w_ms").isNotNull()
                           & F.col("s_ms").isNotNull())
            .select("race_id", "winner_id", "second_id", (F.col("s_ms") - F.col("w_ms")).alias("margin_ms")))


def namesakes(raw_drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Driver and team names shared by two or more ids."""
    drv = raw_drivers.select(F.lit("driver").alias("kind"),
                             full_name("name.forename", "name.surname").alias("name"),
                             F.col("driverId").alias("id"))
    team = constructors.select(F.lit("team").alias("kind"), F.col("name"), F.col("constructor_id").alias("id"))
    both = drv.unionByName(team).where(F.col("name").isNotNull() & F.col("id").isNotNull())
    return (both.groupBy("kind", "name").agg(F.countDistinct("id").alias("ids"), F.min("id").alias("min_id"),
                                             F.max("id").alias("max_id"))
            .where(F.col("ids") >= 2))


def qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Best parsed qualifying time per entry and its gap to the race's pole time."""
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    rows = qualifying.select("qualify_id", "race_id", "driver_id", best.alias("best_ms"))
    w = Window.partitionBy("race_id")
    return rows.withColumn("gap_ms", (F.col("best_ms") - F.min("best_ms").over(w)).cast("int"))


def approx_distinct_drivers_per_season(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct drivers and starts per season, counted from one row per season and driver.

    The count is exact: collapsing a driver's starts first is cheaper than a sketch of the accuracy
    asked for, and spreads a season over many tasks.
    """
    pairs = (results.where(F.col("driver_id").isNotNull())
             .join(calendar.select("race_id", "race_year"), "race_id")
             .groupBy("race_year", "driver_id").agg(F.count(F.lit(1)).alias("starts")))
    return pairs.groupBy("race_year").agg(F.count(F.lit(1)).alias("drivers"), F.sum("starts").alias("starts"))


def circuit_retirement_rates(results: DataFrame, calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """Starters and non-classified starters per circuit and decade."""
    rows = results.join(calendar.select("race_id", "race_year", "circuit_id"), "race_id")
    agg = rows.groupBy("circuit_id", (F.floor(F.col("race_year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("starters"), _count_if(F.col("position").isNull()).alias("retirements"))
    return (agg.join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id", "left")
            .select("circuit_id", "circuit_name", "decade", "starters", "retirements",
                    (F.col("retirements") / F.col("starters")).alias("retirement_share")))


def teammate_qualifying_head_to_head(qualifying: DataFrame, calendar: DataFrame) -> DataFrame:
    """Season qualifying head-to-head between drivers of one team in one race, both orders.

    Pairs per race are bounded by the cars one team enters.
    """
    rows = (qualifying.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
            .join(calendar.select("race_id", "race_year"), "race_id")
            .groupBy("race_id", "race_year", "constructor_id", "driver_id").agg(F.min("position").alias("position")))
    mate = rows.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                       F.col("position").alias("mate_position"))
    pairs = rows.join(mate, ["race_id", "constructor_id"]).where(F.col("driver_id") != F.col("teammate_id"))
    per_race = pairs.groupBy("race_year", "race_id", "driver_id", "teammate_id").agg(
        F.max(F.col("position") < F.col("mate_position")).alias("ahead"))
    return per_race.groupBy("race_year", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("sessions"), _count_if(F.col("ahead")).alias("ahead"))


def normalised_standings(scored: DataFrame) -> DataFrame:
    """Season driver standings on one scale for all eras: the top-ten scores summed.

    Ranked by the summed score, then by wins (scored finishes in first place),
    ties sharing a rank.
    """
    agg = scored.groupBy("race_year", "driver_name").agg(
        F.sum("calculated_points").cast("long").alias("scored_points"),
        _count_if(F.col("position") == 1).alias("wins"),
        F.count(F.lit(1)).alias("scored_finishes"))
    w = Window.partitionBy("race_year").orderBy(F.col("scored_points").desc(), F.col("wins").desc())
    return agg.withColumn("rank", F.rank().over(w))


# ---------------------------------------------------------------------------
# The same reports stated in SQL over the raw tables, for checking the plans.

_RESULTS = (RESULTS_BY_DROP_SQL, CURRENT_RESULTS_SQL, DIMENSIONS_SQL)

RACE_WINNERS_SQL = sql_with(*_RESULTS, body="""
SELECT r.race_id, c.race_year, c.round, c.race_name, r.driver_id, d.driver_name, r.constructor_id, t.team_name
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
LEFT JOIN driver_names d ON r.driver_id = d.driver_id
LEFT JOIN team_names t ON r.constructor_id = t.constructor_id
WHERE r.position = 1""")

DRIVER_CAREER_SUMMARY_SQL = sql_with(*_RESULTS, body="""
SELECT r.driver_id, any_value(d.driver_name) AS driver_name, count(*) AS starts,
       count(*) FILTER (WHERE r.position = 1) AS wins,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE r.grid = 1) AS poles,
       count(*) FILTER (WHERE r.position IS NULL) AS dnfs,
       sum(CAST(r.points AS DOUBLE)) AS total_points, min(c.race_year) AS first_year, max(c.race_year) AS last_year
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
LEFT JOIN driver_names d ON r.driver_id = d.driver_id
WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id""")

TEAM_SEASON_SUMMARY_SQL = sql_with(*_RESULTS, body="""
SELECT c.race_year, r.constructor_id, any_value(t.team_name) AS team_name, count(*) AS entries,
       count(*) FILTER (WHERE r.position = 1) AS wins,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE r.position IS NULL) AS dnfs,
       sum(CAST(r.points AS DOUBLE)) AS total_points
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
LEFT JOIN team_names t ON r.constructor_id = t.constructor_id
WHERE r.constructor_id IS NOT NULL GROUP BY c.race_year, r.constructor_id""")

STANDINGS_PROGRESSION_SQL = sql_with(*_RESULTS, body="""
SELECT c.race_year, r.race_id, c.race_date, r.driver_id, r.points,
       sum(coalesce(CAST(r.points AS DOUBLE), 0)) OVER w AS points_to_date,
       CAST(sum(CASE WHEN r.position = 1 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS wins_to_date
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
WHERE r.driver_id IS NOT NULL
WINDOW w AS (PARTITION BY c.race_year, r.driver_id ORDER BY c.race_date, r.race_id
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

POSITIONS_GAINED_SQL = sql_with(*_RESULTS, body="""
SELECT c.race_year, r.driver_id, count(*) AS races, CAST(sum(r.grid - r.position) AS BIGINT) AS total_gained,
       max(r.grid - r.position) AS best_gain, avg(r.grid - r.position) AS avg_gained
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
WHERE r.driver_id IS NOT NULL AND r.grid > 0 AND r.position IS NOT NULL
GROUP BY c.race_year, r.driver_id""")

POLE_POSITIONS_SQL = sql_with(CURRENT_QUALIFYING_SQL, DIMENSIONS_SQL, body="""
SELECT c.race_year, q.driver_id, count(*) AS sessions, count(*) FILTER (WHERE q.position = 1) AS poles,
       count(*) FILTER (WHERE q.position IN (1, 2)) AS front_rows
FROM current_qualifying q JOIN calendar c ON q.race_id = c.race_id
WHERE q.driver_id IS NOT NULL GROUP BY c.race_year, q.driver_id""")

HAT_TRICKS_SQL = sql_with(*_RESULTS, CURRENT_QUALIFYING_SQL, body="""
SELECT DISTINCT r.race_id, c.race_year, r.driver_id
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
WHERE r.position = 1 AND r.rank = 1 AND EXISTS (
  SELECT 1 FROM current_qualifying q WHERE q.race_id = r.race_id AND q.driver_id = r.driver_id AND q.position = 1)""")

CIRCUIT_LAP_RECORDS_SQL = sql_with(CURRENT_LAP_TIMES_SQL, DIMENSIONS_SQL, body="""
SELECT x.circuit_id, ci.name AS circuit_name, x.best_ms, x.race_id, x.driver_id, x.lap FROM (
  SELECT c.circuit_id, l.milliseconds AS best_ms, l.race_id, l.driver_id, l.lap,
         row_number() OVER (PARTITION BY c.circuit_id
                            ORDER BY l.milliseconds, c.race_date, l.race_id, l.driver_id, l.lap) AS rn
  FROM current_lap_times l JOIN calendar c ON l.race_id = c.race_id
  WHERE l.milliseconds IS NOT NULL) x
LEFT JOIN circuits ci ON x.circuit_id = ci.circuitId
WHERE x.rn = 1""")

NATIONALITY_POINTS_SQL = sql_with(RESULTS_BY_DROP_SQL, DIMENSIONS_SQL, RACE_RESULTS_AFTER_SQL, body="""
SELECT race_year, driver_nationality, count(DISTINCT driver_name) AS drivers,
       sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
FROM race_results GROUP BY race_year, driver_nationality""")

DRIVER_SEASON_TEAMS_SQL = sql_with(*_RESULTS, body="""
SELECT c.race_year, r.driver_id, r.constructor_id, count(*) AS races,
       min(c.race_date) AS first_race_date, max(c.race_date) AS last_race_date
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
GROUP BY c.race_year, r.driver_id, r.constructor_id""")

SEASON_CALENDAR_SQL = """
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.round, ra.date AS race_date, ci.name AS circuit_name,
       coalesce(rr.n, 0) AS result_rows, coalesce(lr.n, 0) AS lap_rows, coalesce(pr.n, 0) AS pit_rows
FROM races ra LEFT JOIN circuits ci ON ra.circuitId = ci.circuitId
LEFT JOIN (SELECT raceId, count(*) AS n FROM results GROUP BY raceId) rr ON rr.raceId = ra.raceId
LEFT JOIN (SELECT raceId, count(*) AS n FROM lap_times GROUP BY raceId) lr ON lr.raceId = ra.raceId
LEFT JOIN (SELECT raceId, count(*) AS n FROM pit_stops GROUP BY raceId) pr ON pr.raceId = ra.raceId"""

TEAMMATE_HEAD_TO_HEAD_SQL = sql_with(*_RESULTS, body="""
, entries AS (
  SELECT r.race_id, c.race_year, r.constructor_id, r.driver_id, r.position
  FROM current_results r JOIN calendar c ON r.race_id = c.race_id
  WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL),
per_race AS (
  SELECT a.race_year, a.race_id, a.driver_id, b.driver_id AS teammate_id,
         bool_or(a.position IS NOT NULL AND b.position IS NOT NULL) AS both_c, bool_or(a.position < b.position) AS ahead
  FROM entries a JOIN entries b
    ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id <> b.driver_id
  GROUP BY a.race_year, a.race_id, a.driver_id, b.driver_id)
SELECT race_year, driver_id, teammate_id, count(*) AS shared, count(*) FILTER (WHERE both_c) AS both_classified,
       count(*) FILTER (WHERE ahead) AS ahead
FROM per_race GROUP BY race_year, driver_id, teammate_id""").replace("\n\n, entries", ",\nentries")

CIRCUIT_WINNERS_SQL = sql_with(*_RESULTS, body="""
SELECT c.circuit_id, r.driver_id, count(*) AS wins, max(c.race_year) AS last_win_year
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
WHERE r.position = 1 AND r.driver_id IS NOT NULL GROUP BY c.circuit_id, r.driver_id""")

WINNING_MARGINS_SQL = sql_with(RESULTS_BY_DROP_SQL, CURRENT_RESULTS_SQL, body="""
SELECT race_id, max(driver_id) FILTER (WHERE position = 1) AS winner_id,
       max(driver_id) FILTER (WHERE position = 2) AS second_id,
       max(milliseconds) FILTER (WHERE position = 2) - max(milliseconds) FILTER (WHERE position = 1) AS margin_ms
FROM current_results WHERE position IN (1, 2) GROUP BY race_id
HAVING count(*) FILTER (WHERE position = 1) = 1 AND count(*) FILTER (WHERE position = 2) = 1
   AND max(milliseconds) FILTER (WHERE position = 1) IS NOT NULL
   AND max(milliseconds) FILTER (WHERE position = 2) IS NOT NULL""")

NAMESAKES_SQL = """
SELECT kind, name, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id FROM (
  SELECT 'driver' AS kind, name.forename || ' ' || name.surname AS name, driverId AS id FROM drivers
  UNION ALL SELECT 'team', name, constructorId FROM constructors)
WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY kind, name HAVING count(DISTINCT id) >= 2"""


def _lap_ms_sql(c: str) -> str:
    pattern = r"'^(\d+):([0-5]\d)\.(\d{3})$'"
    return (f"CASE WHEN regexp_matches({c}, {pattern}) THEN "
            f"CAST(regexp_extract({c}, {pattern}, 1) AS INTEGER) * 60000 + "
            f"CAST(regexp_extract({c}, {pattern}, 2) AS INTEGER) * 1000 + "
            f"CAST(regexp_extract({c}, {pattern}, 3) AS INTEGER) END")


QUALIFYING_GAPS_SQL = sql_with(CURRENT_QUALIFYING_SQL, body=f"""
SELECT qualify_id, race_id, driver_id, best_ms, CAST(best_ms - min(best_ms) OVER (PARTITION BY race_id) AS INTEGER) AS gap_ms
FROM (SELECT qualify_id, race_id, driver_id,
             CAST(least({_lap_ms_sql('q1')}, {_lap_ms_sql('q2')}, {_lap_ms_sql('q3')}) AS INTEGER) AS best_ms
      FROM current_qualifying)""")


CIRCUIT_RETIREMENT_RATES_SQL = sql_with(*_RESULTS, body="""
SELECT c.circuit_id, any_value(ci.name) AS circuit_name, CAST(floor(c.race_year / 10) * 10 AS INTEGER) AS decade,
       count(*) AS starters, count(*) FILTER (WHERE r.position IS NULL) AS retirements,
       count(*) FILTER (WHERE r.position IS NULL) / count(*) AS retirement_share
FROM current_results r JOIN calendar c ON r.race_id = c.race_id
LEFT JOIN circuits ci ON c.circuit_id = ci.circuitId
GROUP BY c.circuit_id, CAST(floor(c.race_year / 10) * 10 AS INTEGER)""")

TEAMMATE_QUALIFYING_HEAD_TO_HEAD_SQL = sql_with(CURRENT_QUALIFYING_SQL, DIMENSIONS_SQL, body="""
, entries AS (
  SELECT q.race_id, c.race_year, q.constructor_id, q.driver_id, min(q.position) AS position
  FROM current_qualifying q JOIN calendar c ON q.race_id = c.race_id
  WHERE q.driver_id IS NOT NULL AND q.constructor_id IS NOT NULL
  GROUP BY q.race_id, c.race_year, q.constructor_id, q.driver_id),
per_race AS (
  SELECT a.race_year, a.race_id, a.driver_id, b.driver_id AS teammate_id, bool_or(a.position < b.position) AS ahead
  FROM entries a JOIN entries b
    ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id <> b.driver_id
  GROUP BY a.race_year, a.race_id, a.driver_id, b.driver_id)
SELECT race_year, driver_id, teammate_id, count(*) AS sessions, count(*) FILTER (WHERE ahead) AS ahead
FROM per_race GROUP BY race_year, driver_id, teammate_id""").replace("\n\n, entries", ",\nentries")

CONSTRUCTOR_RELIABILITY_TREND_SQL = sql_with(RESULTS_BY_DROP_SQL, CURRENT_RESULTS_SQL, DIMENSIONS_SQL, body="""
, seasons AS (SELECT c.race_year, r.constructor_id, count(*) AS entries, count(*) - count(r.position) AS not_classified,
                     (count(*) - count(r.position)) / count(*) AS share
              FROM current_results r JOIN calendar c ON r.race_id = c.race_id
              WHERE r.constructor_id IS NOT NULL GROUP BY c.race_year, r.constructor_id)
SELECT s.race_year, s.constructor_id, t.team_name, s.entries, s.not_classified, s.share, p.share AS previous_share,
       s.share - p.share AS change
FROM seasons s LEFT JOIN team_names t ON s.constructor_id = t.constructor_id
LEFT JOIN seasons p ON p.constructor_id = s.constructor_id
  AND p.race_year = (SELECT max(e.race_year) FROM seasons e
                     WHERE e.constructor_id = s.constructor_id AND e.race_year < s.race_year)""")
