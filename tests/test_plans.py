"""Physical plans: no Python row functions, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import ingest
from paddock.sources.raw import TableDrops

READ_ONLY = [
    "race_winners", "season_champions", "driver_career_summary", "standings_progression", "circuit_lap_records",
    "nationality_points", "teammate_head_to_head", "lap_time_stats", "lap_position_changes", "team_pit_stop_speed",
    "qualifying_gaps", "dominant_drivers_all_time", "ranked_dominant_teams", "dominant_driver_yearly_trend",
    "drop_change_summary", "stale_presentation_rows", "approx_distinct_drivers_per_season",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_functions_or_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_drop_filter_reaches_the_scan(spark, sf001):
    df = TableDrops.in_folder(spark, sf001).read("results", ["2021-03-21"])
    plan = _plan(df)
    assert "PushedFilters: [In(file_date" in plan or "PushedFilters: [IsNotNull(file_date), EqualTo(file_date" in plan


def test_lap_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.laps_led(spark, sf001))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,position:int,time:string," in plan


def test_lap_rules_shuffle_twice(spark, sf001):
    plan = _plan(jobs.lap_time_stats(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_loading_laps_shuffles_once(spark, sf001):
    """By ranges of races, so that the staged rows are written to their partitions without another shuffle."""
    plan = _plan(ingest.decide("lap_times", TableDrops.in_folder(spark, sf001).read("lap_times"), ranges=True))
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1


def test_loading_results_shuffles_once(spark, sf001):
    plan = _plan(ingest.decide("results", TableDrops.in_folder(spark, sf001).read("results"), ranges=True))
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1


def test_lap_rules_do_not_compare_all_versions_of_a_key(spark, sf001):
    """The newest version has no next one, which takes no greatest date over all rows of the key."""
    plan = _plan(ingest.decide("lap_times", TableDrops.in_folder(spark, sf001).read("lap_times")))
    assert "max(" not in plan and "min(" not in plan


def test_models_read_stored_features(spark, sf001):
    assert "Join" not in _plan(jobs.starter_features(spark, sf001))


def test_upsert_reads_only_touched_partitions(spark):
    import uuid

    from paddock.operators import tables

    db = f"plan_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, spark.conf.get("spark.checkpoint.dir") + f"/{db}.db")
    t = f"{db}.facts"
    tables.replace_table(spark.createDataFrame([(k, k // 10, "v") for k in range(100)], "k long, g long, v string"),
                         t, "g")
    source = spark.createDataFrame([(5, 0, "new")], "k long, g long, v string")
    slice_plan = _plan(tables._touched_filter(spark, spark.table(t), source, "g"))
    assert "PartitionFilters: [isnotnull(g" in slice_plan and " = 0)]" in slice_plan


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = jobs.driver_career_summary(spark, sf001)
            outs.append(sorted(tuple(r) for r in df.collect()))
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
