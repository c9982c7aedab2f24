"""Small raw drops built in the tests: a two-drop season and helpers to write them.

The names and results are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from paddock.sources.schemas import raw_table_schema

DROP_A = "2021-03-21"
DROP_B = "2021-03-28"

CIRCUITS = [(1, "ring", "Ring Park", "Ringtown", "Nowhere", 1.0, 2.0, 10, None)]
RACES = [
    (1, 2020, 1, 1, "Opening Race", dt.date(2020, 7, 5), "13:10:00", None),
    (2, 2021, 1, 1, "Spring Race", dt.date(2021, 3, 14), r"\N", None),
    (3, 2021, 2, 1, "Second Race", dt.date(2021, 3, 28), "14:00:00", None),
]
CONSTRUCTORS = [(1, "apex", "Apex", "Nowhere", None), (2, "bolt", "Bolt", "Nowhere", None)]
DRIVERS = [
    (1, "stone", None, "STO", ("Ada", "Stone"), dt.date(1990, 1, 1), "Nowhere", None),
    (2, "reed", None, "REE", ("Ben", "Reed"), dt.date(1991, 1, 1), "Nowhere", None),
    (3, "vale", None, "VAL", ("Cy", "Vale"), dt.date(1992, 1, 1), "Nowhere", None),
]


def result(rid, race, driver, team, position, points, drop):
    order = position if position is not None else 20
    return (rid, race, driver, team, None, 1, position, str(position) if position else "R", order, float(points),
            50, None, None, None, None, None, None, "1", drop)


RESULTS = [
    result(1, 1, 1, 1, 1, 25, DROP_A),
    result(2, 1, 2, 2, 2, 18, DROP_A),
    result(3, 1, 3, 2, None, 0, DROP_A),
    result(4, 2, 1, 1, 2, 9, DROP_A),
    result(5, 2, 2, 2, 1, 12.5, DROP_A),
    result(6, 2, 3, 2, 11, 0, DROP_A),
    result(7, 1, 1, 1, 5, 10, DROP_A),
    result(6, 2, 3, 2, 10, 0.5, DROP_B),
    result(8, 3, 1, 1, 1, 12.5, DROP_B),
    result(9, 3, 2, 2, 2, 9, DROP_B),
    result(10, 3, 3, 2, 3, 7.5, DROP_B),
    result(11, 3, 99, 1, 4, 6, DROP_B),
]
PIT_STOPS = [(1, 1, "1", 10, "13:30:00", "22.5", 22500, DROP_A), (3, 1, "1", 12, "14:20:00", "21.0", 21000, DROP_B)]
LAP_TIMES = [(1, 1, 1, 1, "1:30.000", 90000, DROP_A), (3, 1, 1, 1, "1:29.000", 89000, DROP_B)]
QUALIFYING = [(1, 1, 1, 1, None, 1, "1:20.000", None, None, DROP_A),
              (2, 3, 1, 1, None, 1, "1:19.000", "", None, DROP_B)]

TABLES = {"circuits": CIRCUITS, "races": RACES, "constructors": CONSTRUCTORS, "drivers": DRIVERS,
          "results": RESULTS, "pit_stops": PIT_STOPS, "lap_times": LAP_TIMES, "qualifying": QUALIFYING}


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write raw tables as ``<folder>/<name>.parquet`` and return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, raw_table_schema(name)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def season_tables(spark: SparkSession, upto: str | None = None) -> str:
    """The two-drop fixture, optionally cut after one drop."""
    tables = dict(TABLES)
    if upto is not None:
        for fact in ("results", "pit_stops", "lap_times", "qualifying"):
            tables[fact] = [r for r in tables[fact] if r[-1] <= upto]
    return write_tables(spark, tables)
