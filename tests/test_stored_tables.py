"""Stored tables, audit columns aside, equal their SQL statements on clean and odd tables."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans.current_sql import (CALCULATED_AFTER_SQL, CURRENT_LAP_TIMES_SQL, CURRENT_PIT_STOPS_SQL,
                                       CURRENT_QUALIFYING_SQL, CURRENT_RESULTS_SQL, DIMENSIONS_SQL,
                                       RACE_RESULTS_AFTER_SQL, RESULTS_BY_DROP_SQL, sql_with)
from tests.compare import assert_same, duck

_RES = (RESULTS_BY_DROP_SQL, CURRENT_RESULTS_SQL)
CASES = {
    "ingest_results": (jobs.ingest_results, sql_with(*_RES, body="SELECT * FROM current_results"),
                       ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
                        "position_text", "position_order", "points", "laps", "time", "milliseconds", "fastest_lap",
                        "rank", "fastest_lap_time", "fastest_lap_speed", "file_date"]),
    "ingest_lap_times": (jobs.ingest_lap_times, sql_with(CURRENT_LAP_TIMES_SQL, body="SELECT * FROM current_lap_times"),
                         ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]),
    "ingest_pit_stops": (jobs.ingest_pit_stops, sql_with(CURRENT_PIT_STOPS_SQL, body="SELECT * FROM current_pit_stops"),
                         ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", "file_date"]),
    "ingest_qualifying": (jobs.ingest_qualifying,
                          sql_with(CURRENT_QUALIFYING_SQL, body="SELECT * FROM current_qualifying"),
                          ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2",
                           "q3", "file_date"]),
    "race_results": (jobs.race_results,
                     sql_with(RESULTS_BY_DROP_SQL, DIMENSIONS_SQL, RACE_RESULTS_AFTER_SQL,
                              body="SELECT * FROM race_results"),
                     ["race_id", "race_year", "race_name", "circuit_location", "driver_name", "driver_number",
                      "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
                      "file_date"]),
    "calculated_race_results": (jobs.calculated_race_results,
                                sql_with(RESULTS_BY_DROP_SQL, DIMENSIONS_SQL, CALCULATED_AFTER_SQL,
                                         body="SELECT * FROM calculated"),
                                ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                                 "points", "calculated_points"]),
    "ingest_circuits": (jobs.ingest_circuits,
                        "SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, "
                        "lat AS latitude, lng AS longitude, alt AS altitude FROM circuits WHERE circuitId IS NOT NULL",
                        ["circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
                         "altitude"]),
    "ingest_drivers": (jobs.ingest_drivers,
                       "SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, "
                       "name.forename || ' ' || name.surname AS name, dob, nationality FROM drivers "
                       "WHERE driverId IS NOT NULL",
                       ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_table_matches_sql(name, tables, spark, data_dir):
    folder = f"{data_dir}/{tables}"
    job, sql, cols = CASES[name]
    assert_same(job(spark, folder).select(*cols), duck(folder), f"SELECT {', '.join(cols)} FROM ({sql})")
