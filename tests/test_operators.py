"""Sinks, acceptance rules, ranking and column helpers on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.functions.columns import glob_to_like, lap_time_ms, matches_glob, race_start
from paddock.operators import tables
from paddock.operators.quality import keyed_survivors, latest_per_key, result_survivors
from paddock.operators.ranking import global_rank
from paddock.sources.schemas import raw_table_schema


@pytest.fixture()
def db(spark):
    name = f"ops_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, name, spark.conf.get("spark.checkpoint.dir") + f"/{name}.db")
    return name


def _files(spark, table, part):
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = loc.replace("file:", "") + f"/{part}"
    return sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))


def test_upsert_inserts_updates_and_leaves_other_partitions(spark, db):
    t = f"{db}.facts"
    schema = "k long, g long, v string"
    tables.upsert(spark, spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (300, 1, "c")], schema), t, ["k"], "g")
    untouched = _files(spark, t, "g=1")
    tables.upsert(spark, spark.createDataFrame([(2, 0, "B"), (3, 0, "new")], schema), t, ["k"], "g")
    got = sorted(tuple(r) for r in spark.table(t).select("k", "g", "v").collect())
    assert got == [(1, 0, "a"), (2, 0, "B"), (3, 0, "new"), (300, 1, "c")]
    assert _files(spark, t, "g=1") == untouched


def test_upsert_rejects_bad_keys(spark, db):
    t = f"{db}.checked"
    with pytest.raises(tables.KeyRuleError):
        tables.upsert(spark, spark.createDataFrame([(1, 0), (1, 0)], "k long, g long"), t, ["k"], "g")
    with pytest.raises(tables.KeyRuleError):
        tables.upsert(spark, spark.createDataFrame([(None, 0)], "k long, g long"), t, ["k"], "g")


def test_selective_upsert(spark, db):
    t = f"{db}.scored"
    tables.create_table_if_absent(spark, t, "k long, name string, pos int, created timestamp, updated timestamp, "
                                            "g long", ["g"])
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    schema = "k long, name string, pos int, created timestamp, updated timestamp, g long"
    tables.selective_upsert(spark, spark.createDataFrame([(1, "Ann", 3, t0, None, 0)], schema), t, ["k"],
                            ["pos"], "updated", "created", "g", F.lit(t0))
    tables.selective_upsert(spark, spark.createDataFrame([(1, "Renamed", None, t1, None, 0), (2, "Bo", 5, t1, None, 0)],
                                                         schema), t, ["k"], ["pos"], "updated", "created", "g",
                            F.lit(t1))
    got = {r["k"]: (r["name"], r["pos"], r["created"], r["updated"]) for r in spark.table(t).collect()}
    # The name is never updated, a NULL position overwrites, created stays, updated is stamped.
    assert got[1] == ("Ann", None, t0, t1)
    assert got[2] == ("Bo", 5, t1, None)


def test_partition_overwrite_and_drop_then_append_agree(spark, db):
    schema = "v string, p int"
    base = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    new = spark.createDataFrame([("c", 2), ("d", 3)], schema)
    a, b = f"{db}.ow", f"{db}.da"
    for t in (a, b):
        tables.replace_table(base, t, "p")
    tables.overwrite_partitions(spark, new, a, "p")
    tables.drop_partitions_then_append(spark, new, b, "p")
    rows = [sorted(tuple(r) for r in spark.table(t).collect()) for t in (a, b)]
    assert rows[0] == rows[1] == [("a", 1), ("c", 2), ("d", 3)]
    tables.replace_table(new, a, "p")
    assert sorted(tuple(r) for r in spark.table(a).collect()) == [("c", 2), ("d", 3)]


# Acceptance rules against a plain Python statement of them -------------------

def _brute_keyed(rows, key_idx):
    """Survivors and reasons of the keyed rules, drop by drop (last field is the drop)."""
    kept, rejected = [], []
    by_drop = {}
    for r in rows:
        if any(r[i] is None for i in key_idx):
            rejected.append((r, "null_key"))
        else:
            by_drop.setdefault(r[-1], []).append(r)
    for drop, rs in by_drop.items():
        distinct = {}
        for r in rs:
            distinct[r] = distinct.get(r, 0) + 1
        versions = {}
        for r in distinct:
            versions.setdefault(tuple(r[i] for i in key_idx), []).append(r)
        for r, n in distinct.items():
            rejected += [(r, "repeat")] * (n - 1)
            if len(versions[tuple(r[i] for i in key_idx)]) > 1:
                rejected.append((r, "conflict"))
            else:
                kept.append(r)
    return sorted(kept, key=repr), sorted(rejected, key=repr)


def test_keyed_rules_match_brute_force(spark):
    rnd = random.Random(7)
    schema = raw_table_schema("lap_times")
    for _ in range(3):
        rows = []
        for _ in range(60):
            race = rnd.choice([1, 2, None])
            rows.append((race, rnd.choice([1, 2]), rnd.choice([1, 2, 3]), rnd.choice([1, 2]), None,
                         rnd.choice([90000, 91000, None]), rnd.choice(["2021-03-21", "2021-03-28"])))
        df = spark.createDataFrame(rows, schema)
        kept, rejected = keyed_survivors(df, ["raceId", "driverId", "lap"], ["raceId", "driverId"])
        exp_kept, exp_rej = _brute_keyed(rows, [0, 1, 2])
        assert sorted((tuple(r) for r in kept.collect()), key=repr) == exp_kept
        got_rej = sorted(((tuple(r)[:-1], r["reason"]) for r in rejected.collect()), key=repr)
        assert got_rej == exp_rej


def _result(rid, race, driver, pos, drop):
    return (rid, race, driver, 1, None, 1, pos, None, pos, 1.0, 1, None, None, None, None, None, None, "1", drop)


def test_result_rules(spark):
    d = "2021-03-21"
    rows = [_result(1, 1, 1, 1, d), _result(1, 1, 1, 1, d), _result(2, 1, 1, 2, d),  # repeat, higher id
            _result(3, 1, 2, 3, d), _result(3, 1, 2, 4, d),                         # tie at the lowest id
            _result(None, 1, 3, 1, d)]
    kept, rejected = result_survivors(spark.createDataFrame(rows, raw_table_schema("results")))
    assert sorted((r["resultId"], r["position"]) for r in kept.collect()) == [(1, 1), (3, 3)]
    reasons = sorted((r["resultId"] or 0, r["reason"]) for r in rejected.collect())
    assert reasons == [(0, "null_key"), (1, "repeat"), (2, "duplicate_driver"), (3, "duplicate_key")]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, "a", "2021-01-01"), (1, "b", "2021-02-01"), (2, "c", "2021-01-01")],
                               "k long, v string, file_date string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"]).collect()) == [
        (1, "b", "2021-02-01"), (2, "c", "2021-01-01")]


@pytest.mark.parametrize("ranges", [1, 5, 17])
def test_global_rank_equals_sql_rank(spark, ranges):
    rnd = random.Random(ranges)
    # A third of the rows share one value; the rest are spread out, some NULL.
    rows = [(i, 7.0 if i % 3 == 0 else rnd.choice([None, rnd.uniform(0, 100), float(rnd.randint(0, 20))]))
            for i in range(900)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r["id"]: r["rk"] for r in global_rank(df, "v", "rk", ranges=ranges).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    exp = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(w)).collect()}
    assert got == exp


def test_column_helpers(spark):
    df = spark.createDataFrame([("1:23.456",), ("", ), ("  ",), (None,), ("12:05.001",), ("1:60.000",), ("bad",)],
                               "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [83456, None, None, None, 725001, None, None]
    assert glob_to_like("2021-0*") == "2021-0%" and glob_to_like("a_b?%") == "a\\_b_\\%"
    dates = spark.createDataFrame([("2021-03-21",), ("2021_03_21",), ("2022-01-02",)], "d string")
    assert [r[0] for r in dates.where(matches_glob("d", "2021-0*")).collect()] == ["2021-03-21"]
    assert [r[0] for r in dates.where(matches_glob("d", "202?-??-0?")).collect()] == ["2022-01-02"]
    races = spark.createDataFrame([(dt.date(2020, 7, 5), "13:10:00"), (dt.date(2020, 7, 5), "TBC"),
                                   (dt.date(2020, 7, 5), None)], "d date, t string")
    assert [r[0] for r in races.select(race_start("d", "t")).collect()] == [dt.datetime(2020, 7, 5, 13, 10), None, None]


def test_database_description(spark, db):
    info = tables.describe_database(spark, db)
    assert info["name"] == db and info["location"].endswith(f"{db}.db")
