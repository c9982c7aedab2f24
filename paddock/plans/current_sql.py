"""The current tables stated in SQL over the raw tables (DuckDB dialect).

Each constant is one named common table expression; ``sql_with`` joins some
of them in front of a query. They restate what ``current.Snapshot`` computes,
independently, so the plans can be checked against them.
"""


RESULTS_BY_DROP_SQL = """results_by_drop AS (
  SELECT * EXCLUDE (lo, rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, resultId, raceId
      ORDER BY driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
               position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
               laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST,
               rank NULLS FIRST, fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST,
               statusId NULLS FIRST) AS rn
    FROM (SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS lo
          FROM (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL))
    WHERE resultId = lo)
  WHERE rn = 1)"""

CURRENT_RESULTS_SQL = """current_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
        FROM results_by_drop)
  WHERE rn = 1)"""


def _current_keyed_sql(table: str, key: list[str], select: str) -> str:
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    keys = ", ".join(key)
    return f"""current_{table} AS (
  SELECT {select}, file_date FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY file_date DESC) AS rn FROM (
      SELECT * EXCLUDE n FROM (
        SELECT *, count(*) OVER (PARTITION BY {keys}, file_date) AS n
        FROM (SELECT DISTINCT * FROM {table} WHERE {not_null}))
      WHERE n = 1))
  WHERE rn = 1)"""


CURRENT_LAP_TIMES_SQL = _current_keyed_sql(
    "lap_times", ["raceId", "driverId", "lap"],
    "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds")
CURRENT_PIT_STOPS_SQL = _current_keyed_sql(
    "pit_stops", ["raceId", "driverId", "stop"],
    "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds")
CURRENT_QUALIFYING_SQL = _current_keyed_sql(
    "qualifying", ["qualifyId", "raceId"],
    "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, "
    "number, position, q1, q2, q3")

DIMENSIONS_SQL = """calendar AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name AS race_name,
         date AS race_date FROM races WHERE raceId IS NOT NULL),
driver_names AS (
  SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name, number AS driver_number,
         nationality AS driver_nationality FROM drivers WHERE driverId IS NOT NULL),
team_names AS (
  SELECT constructorId AS constructor_id, name AS team_name FROM constructors WHERE constructorId IS NOT NULL)"""

RACE_RESULTS_AFTER_SQL = """race_result_rows AS (
  SELECT r.raceId AS race_id, c.race_year, c.race_name, ci.location AS circuit_location, d.driver_name,
         d.driver_number, d.driver_nationality, t.team_name AS team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM results_by_drop r JOIN calendar c ON r.raceId = c.race_id
  JOIN circuits ci ON c.circuit_id = ci.circuitId
  JOIN driver_names d ON r.driverId = d.driver_id JOIN team_names t ON r.constructorId = t.constructor_id),
race_results AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_name, race_id ORDER BY file_date DESC) AS rn FROM (
      SELECT * EXCLUDE n FROM (
        SELECT *, count(*) OVER (PARTITION BY driver_name, race_id, file_date) AS n
        FROM race_result_rows WHERE driver_name IS NOT NULL)
      WHERE n = 1))
  WHERE rn = 1)"""

CALCULATED_AFTER_SQL = """scored_by_drop AS (
  SELECT c.race_year, t.team_name, r.driverId AS driver_id, d.driver_name, r.raceId AS race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, CAST(11 - r.position AS INTEGER) AS calculated_points,
         r.file_date
  FROM results_by_drop r JOIN driver_names d ON r.driverId = d.driver_id
  JOIN team_names t ON r.constructorId = t.constructor_id JOIN calendar c ON r.raceId = c.race_id
  WHERE r.position <= 10),
calculated AS (
  SELECT f.race_year, f.team_name, driver_id, f.driver_name, race_id, l.position, l.points, l.calculated_points
  FROM (SELECT driver_id, race_id,
               arg_min({'race_year': race_year, 'team_name': team_name, 'driver_name': driver_name}, file_date) AS f,
               arg_max({'position': position, 'points': points, 'calculated_points': calculated_points},
                       file_date) AS l
        FROM scored_by_drop GROUP BY driver_id, race_id))"""

LATEST_DROP_SQL = """latest_drop AS (
  SELECT max(file_date) AS file_date FROM (
    SELECT file_date FROM results UNION ALL SELECT file_date FROM lap_times
    UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM qualifying))"""


def sql_with(*ctes: str, body: str) -> str:
    """A query over the raw tables using some of the named expressions above."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
