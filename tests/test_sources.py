"""Raw drops in the dated-folder layout: CSV, JSON Lines, multi-line JSON, headers, wildcards."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest

from paddock.plans import ingest
from paddock.sources import catalog
from paddock.sources.raw import FolderDrops

A, B = "2021-03-21", "2021-03-28"


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture(scope="module")
def root():
    r = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for d in (A, B):
        _write(f"{r}/{d}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                                        "1,ring,Ring Park,Ringtown,Nowhere,1.5,2.5,10,http://x\n"
                                        "2,oval,\"Oval, The\",Ovalton,Nowhere,3.0,4.0,,http://y\n")
        _write(f"{r}/{d}/races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
                                     "1,2020,1,1,Opening,2020-07-05,13:10:00,u\n"
                                     "2,2021,1,2,Spring,2021-03-14,\\N,u\n")
        _write(f"{r}/{d}/constructors.json", '{"constructorId":1,"constructorRef":"apex","name":"Apex",'
                                             '"nationality":"Nowhere","url":"u"}\n')
        # Driver 2 has no surname; made up for the test.
        _write(f"{r}/{d}/drivers.json",
               '{"driverId":1,"driverRef":"stone","number":7,"code":"STO","name":{"forename":"Ada",'
               '"surname":"Stone"},"dob":"1990-01-01","nationality":"Nowhere","url":"u"}\n'
               '{"driverId":2,"driverRef":"reed","number":null,"code":null,"name":{"forename":"Ben"},'
               '"dob":null,"nationality":"Nowhere","url":"u"}\n')
    # Drop A: one good row and one broken line, which reads as an all-NULL row.
    _write(f"{r}/{A}/results.json",
           '{"resultId":1,"raceId":1,"driverId":1,"constructorId":1,"position":1,"positionText":"1",'
           '"positionOrder":1,"points":25.0,"statusId":"1"}\n{"resultId": 2, "raceId": \n')
    _write(f"{r}/{B}/results.json",
           '{"resultId":1,"raceId":1,"driverId":1,"constructorId":1,"position":2,"positionText":"2",'
           '"positionOrder":2,"points":18.0,"statusId":"1"}\n')
    stops = [{"raceId": 1, "driverId": 1, "stop": "1", "lap": 10, "time": "13:30:00", "duration": "22.5",
              "milliseconds": 22500}, {"raceId": 1, "driverId": 1, "stop": "2", "lap": 30, "time": "14:00:00",
                                       "duration": "1:02.5", "milliseconds": 62500}]
    _write(f"{r}/{A}/pit_stops.json", json.dumps(stops, indent=2))
    _write(f"{r}/{A}/lap_times/part-1.csv", "1,1,1,1,1:30.000,90000\n1,1,2,1,1:29.000,89000\n")
    _write(f"{r}/{A}/lap_times/part-2.csv", "1,2,1,2,\\N,\n")
    _write(f"{r}/{A}/qualifying/q1.json", json.dumps([{"qualifyId": 1, "raceId": 1, "driverId": 1,
                                                       "constructorId": 1, "number": 7, "position": 1,
                                                       "q1": "1:20.000", "q2": "", "q3": None}], indent=2))
    return r


def test_csv_with_header_and_declared_types(spark, root):
    rows = FolderDrops(spark, root).read("circuits", [A]).orderBy("circuitId").collect()
    assert rows[0]["lat"] == 1.5 and rows[0]["alt"] == 10
    assert rows[1]["name"] == "Oval, The" and rows[1]["alt"] is None


def test_nested_json_and_full_name(spark, root):
    df = ingest.dimension("drivers", FolderDrops(spark, root).read("drivers", [A]), A)
    names = {r["driver_id"]: r["name"] for r in df.collect()}
    assert names == {1: "Ada Stone", 2: None}


def test_facts_carry_their_drop_date(spark, root):
    df = FolderDrops(spark, root).read("results", [A, B])
    dates = sorted((r["resultId"] or 0, r["file_date"]) for r in df.collect())
    assert dates == [(0, A), (1, A), (1, B)]


def test_broken_line_is_set_aside_and_latest_version_wins(spark, root):
    raw = FolderDrops(spark, root).read("results", [A, B])
    kept, rejected = ingest.survivors("results", raw)
    assert [r["reason"] for r in rejected.collect()] == ["null_key"]
    cur = ingest.current_fact("results", raw).collect()
    assert [(r["position"], r["file_date"]) for r in cur] == [(2, B)]


def test_multiline_json_and_text_stop(spark, root):
    rows = FolderDrops(spark, root).read("pit_stops", [A]).orderBy("stop").collect()
    assert [r["stop"] for r in rows] == ["1", "2"] and rows[1]["duration"] == "1:02.5"
    q = FolderDrops(spark, root).read("qualifying", [A]).collect()
    assert q[0]["q2"] == "" and q[0]["q3"] is None


def test_headerless_lap_parts(spark, root):
    rows = FolderDrops(spark, root, lap_times_header=False).read("lap_times", [A]).collect()
    assert len(rows) == 3
    assert sorted(r["time"] for r in rows) == ["1:29.000", "1:30.000", "\\N"]
    with_header = FolderDrops(spark, root, lap_times_header=True).read("lap_times", [A]).collect()
    assert len(with_header) == 1  # the first line of each part is taken as a header


def test_wildcard_reads_only_matching_drops(spark, root):
    df = FolderDrops(spark, root).read_pattern("results", "2021-03-2?")
    assert df.count() == 3
    assert FolderDrops(spark, root).read_pattern("results", "2021-03-28").count() == 1


def test_reading_only_matching_parts(spark, root):
    from paddock.sources.raw import read_matching
    from paddock.sources.schemas import RAW_SCHEMAS

    df = read_matching(spark, f"{root}/{A}/lap_times", "part-1*", "csv", RAW_SCHEMAS["lap_times"], header=False)
    assert sorted(r["lap"] for r in df.collect()) == [1, 2]


def test_drop_dates_are_listed_in_order(spark, root):
    assert FolderDrops(spark, root).drop_dates() == [A, B]


def test_register_raw_tables(spark, root):
    db = f"raw_{uuid.uuid4().hex[:8]}"
    counts = {r[0]: r[1] for r in catalog.register_raw_tables(spark, FolderDrops(spark, root), db, A).collect()}
    assert counts["circuits"] == 2 and counts["results"] == 2 and counts["lap_times"] == 3
    stops = spark.table(f"{db}.pit_stops").schema["stop"].dataType.simpleString()
    assert stops == "int"
    # Registering again replaces the registrations.
    again = {r[0]: r[1] for r in catalog.register_raw_tables(spark, FolderDrops(spark, root), db, B).collect()}
    assert again["results"] == 1


def test_refresh_from_dated_folders(spark, root):
    from paddock.plans import pipeline
    from paddock.plans.ingest import Layers
    from paddock.plans.stored import Store

    layers = Layers(root=spark.conf.get("spark.checkpoint.dir") + f"/folders-{uuid.uuid4().hex[:8]}",
                    prefix=f"f_{uuid.uuid4().hex[:8]}")
    source = FolderDrops(spark, root)
    sizes = {r[0]: r[1] for r in pipeline.refresh_all_drops(spark, layers, source).collect()}
    assert sizes["results"] == 1 and sizes["pit_stops"] == 2 and sizes["lap_times"] == 3
    assert sizes["race_results"] == 1 and sizes["calculated_race_results"] == 1
    store = Store(spark, layers, source)
    row = store.results.first()
    assert (row["position"], row["file_date"]) == (2, B)
    assert store.calculated_race_results.first()["calculated_points"] == 9
