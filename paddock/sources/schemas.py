"""Declared schemas of the raw drops and of the stored tables.

Raw schemas keep the camelCase names of the upstream files. Every reader uses
these schemas; nothing is ever inferred, so a malformed field becomes NULL
instead of changing a column's type from one drop to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()

# Raw layer: one entry per dataset in a dated drop.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "circuits": T.StructType([
        T.StructField("circuitId", ID),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("alt", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]),
    "races": T.StructType([
        T.StructField("raceId", ID),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuitId", ID),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("url", T.StringType()),
    ]),
    "constructors": T.StructType([
        T.StructField("constructorId", ID),
        T.StructField("constructorRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]),
    "drivers": T.StructType([
        T.StructField("driverId", ID),
        T.StructField("driverRef", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StructType([
            T.StructField("forename", T.StringType()),
            T.StructField("surname", T.StringType()),
        ])),
        T.StructField("dob", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]),
    "results": T.StructType([
        T.StructField("resultId", ID),
        T.StructField("raceId", ID),
        T.StructField("driverId", ID),
        T.StructField("constructorId", ID),
        T.StructField("number", T.IntegerType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("positionText", T.StringType()),
        T.StructField("positionOrder", T.IntegerType()),
        T.StructField("points", T.FloatType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("fastestLap", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("fastestLapTime", T.StringType()),
        T.StructField("fastestLapSpeed", T.FloatType()),
        T.StructField("statusId", T.StringType()),
    ]),
    "pit_stops": T.StructType([
        T.StructField("raceId", ID),
        T.StructField("driverId", ID),
        T.StructField("stop", T.StringType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]),
    "lap_times": T.StructType([
        T.StructField("raceId", ID),
        T.StructField("driverId", ID),
        T.StructField("lap", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]),
    "qualifying": T.StructType([
        T.StructField("qualifyId", ID),
        T.StructField("raceId", ID),
        T.StructField("driverId", ID),
        T.StructField("constructorId", ID),
        T.StructField("number", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("q1", T.StringType()),
        T.StructField("q2", T.StringType()),
        T.StructField("q3", T.StringType()),
    ]),
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
DATASETS = DIMENSIONS + FACTS

# The drop a fact row arrived in, as the text yyyy-MM-dd.
FILE_DATE = "file_date"
# Names the drop of a dimension row where the snapshots of several drops stand together.
DELIVERED_IN = "delivered_in"


def with_file_date(schema: T.StructType) -> T.StructType:
    """The raw schema of a fact table that carries its drop date as a column."""
    return T.StructType(list(schema.fields) + [T.StructField(FILE_DATE, T.StringType())])


def raw_table_schema(dataset: str) -> T.StructType:
    """Schema of a raw dataset as stored in a table: facts carry file_date."""
    schema = RAW_SCHEMAS[dataset]
    return with_file_date(schema) if dataset in FACTS else schema


# Raw schema of the external tables. They differ from the ingest schemas in one
# column: a pit stop's ordinal is declared as an integer there.
EXTERNAL_SCHEMAS: dict[str, T.StructType] = {
    name: (
        T.StructType([
            T.StructField(f.name, T.IntegerType()) if f.name == "stop" else f
            for f in schema.fields
        ])
        if name == "pit_stops" else schema
    )
    for name, schema in RAW_SCHEMAS.items()
}
