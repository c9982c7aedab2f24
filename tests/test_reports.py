"""Report edge cases on scored rows the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans import presentation, reports

SCHEMA = "race_year int, team_name string, driver_id long, driver_name string, race_id long, position int, " \
         "points int, calculated_points int, file_date string"


def _scored(spark, groups):
    """``groups``: (name, year, finishes, position) tuples expanded into scored rows."""
    rows, rid = [], 0
    for name, year, n, pos in groups:
        for _ in range(n):
            rid += 1
            rows.append((year, "T", 1, name, rid, pos, 0, 11 - pos, "2021-03-21"))
    return spark.createDataFrame(rows, SCHEMA)


def test_minimum_finishes_is_inclusive(spark):
    df = _scored(spark, [("A", 2000, 49, 1), ("B", 2000, 50, 2)])
    assert [r["driver_name"] for r in reports.dominance(df, "driver_name", 50).collect()] == ["B"]


def test_season_bounds_are_inclusive(spark):
    df = _scored(spark, [("A", y, 1, 1) for y in (2000, 2001, 2010, 2011, 2020, 2021)])
    got = reports.dominance(df, "driver_name", 1, (2001, 2010)).first()
    assert got["total_races"] == 2
    assert reports.dominance(df, "driver_name", 1, (2011, 2020)).first()["total_races"] == 2


def test_ties_at_rank_k_are_all_kept_and_null_names_ranked_but_not_trended(spark):
    df = _scored(spark, [("A", 2000, 2, 1), ("B", 2000, 2, 2), ("C", 2000, 2, 2), (None, 2000, 2, 1),
                         ("D", 2001, 2, 9)])
    ranked = {r["driver_name"]: r["driver_rank"]
              for r in reports.ranked_dominance(df, "driver_name", 1, "driver_rank").collect()}
    assert ranked == {"A": 1, None: 1, "B": 3, "C": 3, "D": 5}
    trend = reports.yearly_trend(df, "driver_name", 1, 3)
    assert sorted(r["driver_name"] for r in trend.collect()) == ["A", "B", "C"]
    assert trend.columns == ["race_year", "driver_name", "total_races", "total_points", "avg_points"]


def test_means_and_totals(spark):
    df = _scored(spark, [("A", 2000, 3, 1), ("A", 2001, 1, 10)])
    r = reports.dominance(df, "driver_name", 1).first()
    assert (r["total_races"], r["total_points"], r["avg_points"]) == (4, 31, 7.75)


def test_correction_out_of_the_top_ten_keeps_the_earlier_row(spark):
    a, b = "2021-03-21", "2021-03-28"
    staged = spark.createDataFrame([
        (2021, "T", 1, "Ann", 7, 10, 1, 1, a),   # tenth in drop a; corrected to eleventh in b, so not staged in b
        (2021, "T", 2, "Bo", 7, 3, 15, 8, a),
        (2021, "T", 2, "Bo", 7, 2, 18, 9, b),
    ], SCHEMA)
    clock = dt.datetime(2021, 3, 29)
    rows = {r["driver_id"]: r for r in presentation.calculated_after(staged, clock).collect()}
    assert (rows[1]["position"], rows[1]["updated_date"]) == (10, None)
    assert (rows[2]["position"], rows[2]["calculated_points"], rows[2]["updated_date"]) == (2, 9, clock)


def test_standings_rank_nulls_last_and_share_ties(spark):
    rr = spark.createDataFrame([
        (2021, "A", "X", 10.0, 1), (2021, "B", "X", 10.0, 1), (2021, "C", "X", None, None),
        (2021, "D", "X", 10.0, 2),
    ], "race_year int, driver_name string, driver_nationality string, points float, position int")
    got = {r["driver_name"]: (r["total_points"], r["wins"], r["rank"])
           for r in presentation.driver_standings(rr).collect()}
    assert got == {"A": (10.0, 1, 1), "B": (10.0, 1, 1), "D": (10.0, 0, 3), "C": (None, 0, 4)}


def test_race_result_collisions_are_set_aside(spark):
    rows = spark.createDataFrame([
        (1, "Ann Lee", "2021-03-21"), (1, "Ann Lee", "2021-03-21"),   # namesakes in one race
        (2, "Ann Lee", "2021-03-21"), (2, None, "2021-03-21"),
    ], "race_id long, driver_name string, file_date string")
    kept, rejected = presentation.race_results_accept(rows)
    assert [(r["race_id"], r["driver_name"]) for r in kept.collect()] == [(2, "Ann Lee")]
    assert sorted(r["reason"] for r in rejected.collect()) == ["collision", "collision", "null_key"]
    assert rejected.where(F.col("reason") == "null_key").count() == 1


def test_drop_validation_threshold(spark):
    import uuid

    import pytest

    from paddock.operators import tables
    from paddock.plans import audit

    counts = spark.createDataFrame(
        [("results", "rows", 100), ("results", "null_key", 10), ("results", "repeat", 50),
         ("lap_times", "rows", 0), ("lap_times", "orphan", 0)],
        "table_name string, check string, row_count bigint")
    db = f"val_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, spark.conf.get("spark.checkpoint.dir") + f"/{db}.db")
    warned = audit.enforce(spark, counts, f"{db}.checks", audit.Threshold(max_share=0.05, fail=False))
    assert warned == ["results.null_key=10"]  # repeats are not a rejecting check by default
    assert spark.table(f"{db}.checks").count() == 5
    with pytest.raises(audit.DropRejected):
        audit.enforce(spark, counts, None, audit.Threshold(max_share=0.05))
    assert audit.enforce(spark, counts, None, audit.Threshold(max_share=0.2)) == []
