"""Dominance reports over the scored top-ten finishes.

Three parameterised plans cover every report: who dominated (a minimum number
of scored finishes, optional season range), the same with a global rank, and
the season-by-season figures of the top k, ties included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank
from paddock.plans.current_sql import CALCULATED_AFTER_SQL, DIMENSIONS_SQL, RESULTS_BY_DROP_SQL, sql_with

DRIVER_MIN_RACES = 50
TEAM_MIN_RACES = 100
DRIVER_TOP_K = 10
TEAM_TOP_K = 5


def dominance(scored: DataFrame, name_col: str, min_races: int,
              years: tuple[int, int] | None = None) -> DataFrame:
    """Scored finishes, total and mean score per name, for names with enough finishes.

    A NULL name is a group of its own. Sorted by mean score, descending.
    """
    df = scored
    if years is not None:
        df = df.where(F.col("race_year").between(years[0], years[1]))
    agg = df.groupBy(name_col).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    return agg.where(F.col("total_races") >= min_races).orderBy(F.col("avg_points").desc())


def ranked_dominance(scored: DataFrame, name_col: str, min_races: int, rank_col: str) -> DataFrame:
    """``dominance`` over all seasons with a rank by mean score among the kept names."""
    base = dominance(scored, name_col, min_races)
    return global_rank(base, "avg_points", rank_col).select(
        name_col, "total_races", "total_points", "avg_points", rank_col).orderBy(F.col("avg_points").desc())


def top_names(scored: DataFrame, name_col: str, min_races: int, k: int) -> DataFrame:
    """Non-null names ranked k or better by mean score; ties at rank k all kept.

    The rank filter lets Spark keep only the leading rows of each partition
    before gathering them, so at most about k rows per partition move.
    """
    base = dominance(scored, name_col, min_races)
    w = Window.orderBy(F.col("avg_points").desc())
    return (base.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
            .where(F.col(name_col).isNotNull()).select(name_col))


def yearly_trend(scored: DataFrame, name_col: str, min_races: int, k: int) -> DataFrame:
    """Season figures of the top-k names, sorted by season, then mean score descending."""
    chosen = top_names(scored, name_col, min_races, k)
    # Ties at rank k have no fixed bound, so the join strategy is left to Spark.
    df = scored.join(chosen, name_col, "left_semi")
    agg = df.groupBy("race_year", name_col).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    return agg.orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


# Every report with its usual limits, as a function of the scored finishes.
REPORTS = {
    "dominant_drivers_all_time": lambda s: dominance(s, "driver_name", DRIVER_MIN_RACES),
    "dominant_drivers_2011_2020": lambda s: dominance(s, "driver_name", DRIVER_MIN_RACES, (2011, 2020)),
    "dominant_drivers_2001_2010": lambda s: dominance(s, "driver_name", DRIVER_MIN_RACES, (2001, 2010)),
    "dominant_teams_all_time": lambda s: dominance(s, "team_name", TEAM_MIN_RACES),
    "dominant_teams_2011_2020": lambda s: dominance(s, "team_name", TEAM_MIN_RACES, (2011, 2020)),
    "dominant_teams_2001_2011": lambda s: dominance(s, "team_name", TEAM_MIN_RACES, (2001, 2011)),
    "ranked_dominant_drivers": lambda s: ranked_dominance(s, "driver_name", DRIVER_MIN_RACES, "driver_rank"),
    "ranked_dominant_teams": lambda s: ranked_dominance(s, "team_name", TEAM_MIN_RACES, "team_rank"),
    "dominant_driver_yearly_trend": lambda s: yearly_trend(s, "driver_name", DRIVER_MIN_RACES, DRIVER_TOP_K),
    "dominant_team_yearly_trend": lambda s: yearly_trend(s, "team_name", TEAM_MIN_RACES, TEAM_TOP_K),
}


# ---------------------------------------------------------------------------
# The same reports stated in SQL over the raw tables, for checking the plans.

_SCORED = (RESULTS_BY_DROP_SQL, DIMENSIONS_SQL, CALCULATED_AFTER_SQL)


def dominance_sql(name_col: str, min_races: int, years: tuple[int, int] | None = None) -> str:
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else ""
    return sql_with(*_SCORED, body=f"""
SELECT {name_col}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated {where} GROUP BY {name_col} HAVING count(*) >= {min_races} ORDER BY avg_points DESC""")


def ranked_dominance_sql(name_col: str, min_races: int, rank_col: str) -> str:
    return sql_with(*_SCORED, body=f"""
SELECT {name_col}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_col}
FROM calculated GROUP BY {name_col} HAVING count(*) >= {min_races} ORDER BY avg_points DESC""")


def yearly_trend_sql(name_col: str, min_races: int, k: int) -> str:
    return sql_with(*_SCORED, body=f"""
, ranked AS (
  SELECT {name_col}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS r
  FROM calculated GROUP BY {name_col} HAVING count(*) >= {min_races})
SELECT race_year, {name_col}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated WHERE {name_col} IN (SELECT {name_col} FROM ranked WHERE r <= {k} AND {name_col} IS NOT NULL)
GROUP BY race_year, {name_col} ORDER BY race_year, avg_points DESC""").replace("\n\n, ranked", ",\nranked")


DOMINANT_DRIVERS_ALL_TIME_SQL = dominance_sql("driver_name", DRIVER_MIN_RACES)
DOMINANT_DRIVERS_2011_2020_SQL = dominance_sql("driver_name", DRIVER_MIN_RACES, (2011, 2020))
DOMINANT_DRIVERS_2001_2010_SQL = dominance_sql("driver_name", DRIVER_MIN_RACES, (2001, 2010))
DOMINANT_TEAMS_ALL_TIME_SQL = dominance_sql("team_name", TEAM_MIN_RACES)
DOMINANT_TEAMS_2011_2020_SQL = dominance_sql("team_name", TEAM_MIN_RACES, (2011, 2020))
DOMINANT_TEAMS_2001_2011_SQL = dominance_sql("team_name", TEAM_MIN_RACES, (2001, 2011))
RANKED_DOMINANT_DRIVERS_SQL = ranked_dominance_sql("driver_name", DRIVER_MIN_RACES, "driver_rank")
RANKED_DOMINANT_TEAMS_SQL = ranked_dominance_sql("team_name", TEAM_MIN_RACES, "team_rank")
DOMINANT_DRIVER_YEARLY_TREND_SQL = yearly_trend_sql("driver_name", DRIVER_MIN_RACES, DRIVER_TOP_K)
DOMINANT_TEAM_YEARLY_TREND_SQL = yearly_trend_sql("team_name", TEAM_MIN_RACES, TEAM_TOP_K)


NORMALISED_STANDINGS_SQL = sql_with(*_SCORED, body="""
SELECT race_year, driver_name, CAST(sum(calculated_points) AS BIGINT) AS scored_points,
       count(*) FILTER (WHERE position = 1) AS wins, count(*) AS scored_finishes,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(calculated_points) DESC,
                         count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM calculated GROUP BY race_year, driver_name""")

# Rows and total points of every report.
PUBLISHED_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count, CAST(coalesce(sum(total_points), 0) AS BIGINT) AS total_points FROM ({sql})"
    for name, sql in {
        "dominant_drivers_all_time": DOMINANT_DRIVERS_ALL_TIME_SQL,
        "dominant_drivers_2011_2020": DOMINANT_DRIVERS_2011_2020_SQL,
        "dominant_drivers_2001_2010": DOMINANT_DRIVERS_2001_2010_SQL,
        "dominant_teams_all_time": DOMINANT_TEAMS_ALL_TIME_SQL,
        "dominant_teams_2011_2020": DOMINANT_TEAMS_2011_2020_SQL,
        "dominant_teams_2001_2011": DOMINANT_TEAMS_2001_2011_SQL,
        "ranked_dominant_drivers": RANKED_DOMINANT_DRIVERS_SQL,
        "ranked_dominant_teams": RANKED_DOMINANT_TEAMS_SQL,
        "dominant_driver_yearly_trend": DOMINANT_DRIVER_YEARLY_TREND_SQL,
        "dominant_team_yearly_trend": DOMINANT_TEAM_YEARLY_TREND_SQL,
    }.items())
