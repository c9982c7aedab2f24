"""The stored pipeline on a two-drop season: sizes, standings, scores and laws."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.plans import pipeline, reports
from paddock.plans.current import Snapshot
from paddock.plans.ingest import Layers, read_processed
from paddock.sources.raw import TableDrops
from tests.fixtures import DROP_A, DROP_B, season_tables

pytestmark = pytest.mark.usefixtures("tiny_tables")

CLOCK_1 = dt.datetime(2021, 3, 22, 8, 0, 0)
CLOCK_2 = dt.datetime(2021, 3, 29, 8, 0, 0)


def new_layers(spark, clock=CLOCK_1, **kw):
    root = spark.conf.get("spark.checkpoint.dir") + f"/store-{uuid.uuid4().hex[:8]}"
    return Layers(root=root, prefix=f"t_{uuid.uuid4().hex[:8]}", clock=clock, **kw)


def sizes(spark, layers):
    return {r["table_name"]: r["row_count"] for r in pipeline.table_sizes(spark, layers).collect()}


def standings(spark, layers, kind, year):
    name = "driver_name" if kind == "driver_standings" else "team"
    df = pipeline.read_presentation(spark, layers, kind).where(F.col("race_year") == year)
    return {r[name]: (r["total_points"], r["wins"], r["rank"]) for r in df.collect()}


def dominance(spark, layers, name_col):
    scored = pipeline.read_presentation(spark, layers, "calculated_race_results")
    return {r[name_col]: (r["total_races"], r["total_points"])
            for r in reports.dominance(scored, name_col, 1).collect()}


@pytest.fixture(scope="module")
def folder(spark):
    return season_tables(spark)


def test_first_drop(spark, folder):
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, TableDrops.in_folder(spark, folder), upto=DROP_A)
    s = sizes(spark, layers)
    assert (s["results"], s["race_results"], s["calculated_race_results"]) == (6, 6, 4)
    assert standings(spark, layers, "driver_standings", 2020) == {
        "Ada Stone": (25.0, 1, 1), "Ben Reed": (18.0, 0, 2), "Cy Vale": (0.0, 0, 3)}
    assert standings(spark, layers, "driver_standings", 2021) == {
        "Ben Reed": (12.5, 1, 1), "Ada Stone": (9.0, 0, 2), "Cy Vale": (0.0, 0, 3)}
    assert standings(spark, layers, "constructor_standings", 2021) == {"Bolt": (12.5, 1, 1), "Apex": (9.0, 0, 2)}
    assert dominance(spark, layers, "driver_name") == {"Ada Stone": (2, 19), "Ben Reed": (2, 19)}
    assert dominance(spark, layers, "team_name") == {"Apex": (2, 19), "Bolt": (2, 19)}


@pytest.mark.parametrize("batch_size", [1, None])
def test_both_drops(spark, folder, batch_size):
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, TableDrops.in_folder(spark, folder), batch_size=batch_size)
    s = sizes(spark, layers)
    assert (s["results"], s["race_results"], s["calculated_race_results"]) == (10, 9, 8)
    assert standings(spark, layers, "driver_standings", 2020) == {
        "Ada Stone": (25.0, 1, 1), "Ben Reed": (18.0, 0, 2), "Cy Vale": (0.0, 0, 3)}
    assert standings(spark, layers, "driver_standings", 2021) == {
        "Ada Stone": (21.5, 1, 1), "Ben Reed": (21.5, 1, 1), "Cy Vale": (8.0, 0, 3)}
    assert standings(spark, layers, "constructor_standings", 2021) == {"Bolt": (29.5, 1, 1), "Apex": (21.5, 1, 2)}
    assert dominance(spark, layers, "driver_name") == {"Ada Stone": (3, 29), "Ben Reed": (3, 28), "Cy Vale": (2, 9)}
    assert dominance(spark, layers, "team_name") == {"Apex": (3, 29), "Bolt": (5, 37)}


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


AUDIT = ("ingestion_date", "created_date", "updated_date")


def test_incremental_equals_recomputation(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, src, batch_size=1)
    snap = Snapshot(src, clock=CLOCK_1)
    for name in ("race_results", "driver_standings", "constructor_standings", "calculated_race_results"):
        stored = pipeline.read_presentation(spark, layers, name)
        assert _rows(stored, AUDIT) == _rows(getattr(snap, name), AUDIT), name


def test_replay_changes_only_audit_times(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, src)
    before = {n: pipeline.read_presentation(spark, layers, n) for n in pipeline.PRESENTATION}
    before = {n: _rows(df, AUDIT) for n, df in before.items()}
    layers.clock = CLOCK_2
    pipeline.apply_drops(spark, layers, src, [DROP_B])
    for n in pipeline.PRESENTATION:
        assert _rows(pipeline.read_presentation(spark, layers, n), AUDIT) == before[n], n
    calc = pipeline.read_presentation(spark, layers, "calculated_race_results")
    stamped = calc.where(F.col("updated_date") == F.lit(CLOCK_2)).count()
    assert stamped == 4


def test_resume_after_stop_matches_uninterrupted(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    whole = new_layers(spark)
    pipeline.refresh_all_drops(spark, whole, src, batch_size=1)
    stopped = new_layers(spark)
    pipeline.apply_drops(spark, stopped, src, [DROP_A])
    pipeline.apply_drops(spark, stopped, src, [DROP_B], steps=("ingest", "race_results"))
    assert pipeline.applied_drops(spark, stopped) == {DROP_A}
    pipeline.refresh_all_drops(spark, stopped, src)
    assert pipeline.applied_drops(spark, stopped) == {DROP_A, DROP_B}
    for n in pipeline.PRESENTATION:
        a = _rows(pipeline.read_presentation(spark, whole, n), AUDIT)
        b = _rows(pipeline.read_presentation(spark, stopped, n), AUDIT)
        assert a == b, n
    assert sizes(spark, whole) == sizes(spark, stopped)


def test_refresh_twice_changes_nothing(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, src)
    first = sizes(spark, layers)
    pipeline.refresh_all_drops(spark, layers, src)
    assert sizes(spark, layers) == first


def test_full_reload_equals_refresh(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, src)
    first = {n: _rows(pipeline.read_presentation(spark, layers, n), AUDIT) for n in pipeline.PRESENTATION}
    pipeline.full_reload(spark, layers, src)
    for n in pipeline.PRESENTATION:
        assert _rows(pipeline.read_presentation(spark, layers, n), AUDIT) == first[n]


def test_start_time_of_unparseable_text_is_null(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    layers = new_layers(spark)
    pipeline.apply_drops(spark, layers, src, [DROP_A], steps=("ingest",))
    races = {r["race_id"]: r["race_timestamp"] for r in spark.table(layers.processed("races")).collect()}
    assert races[2] is None
    assert races[1] == dt.datetime(2020, 7, 5, 13, 10, 0)


def test_partition_replace_keeps_only_the_latest_drop_of_each_race(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    layers = new_layers(spark)
    df = pipeline.results_partition_reload(spark, layers, src, [DROP_A, DROP_B])
    by_race = {}
    for r in df.collect():
        by_race.setdefault(r["race_id"], []).append((r["result_id"], r["file_date"]))
    assert sorted(by_race[1]) == [(1, DROP_A), (2, DROP_A), (3, DROP_A), (7, DROP_A)]
    assert by_race[2] == [(6, DROP_B)]
    assert sorted(by_race[3]) == [(8, DROP_B), (9, DROP_B), (10, DROP_B), (11, DROP_B)]


def test_partition_replace_stores_races_in_groups(spark, folder):
    """One drop after the other ends with the same rows, in fewer folders than races."""
    src, at_once, by_drop = TableDrops.in_folder(spark, folder), new_layers(spark), new_layers(spark)
    want = pipeline.results_partition_reload(spark, at_once, src, [DROP_A, DROP_B])
    for d in (DROP_A, DROP_B):
        got = pipeline.results_partition_reload(spark, by_drop, src, [d])
    assert _rows(got.drop(*AUDIT)) == _rows(want.drop(*AUDIT))
    assert spark.sql(f"SHOW PARTITIONS {at_once.processed('results_by_race')}").count() < want.select("race_id").distinct().count()


def test_a_late_drop_never_undoes_newer_rows(spark, folder):
    """Applying the second drop first ends with the same rows as applying both in order."""
    src = TableDrops.in_folder(spark, folder)
    first, second = src.drop_dates()
    in_order, late = new_layers(spark), new_layers(spark)
    for layers, dates in ((in_order, (first, second)), (late, (second, first))):
        for d in dates:
            pipeline.apply_drops(spark, layers, src, [d])
    rows = lambda df: sorted(map(str, df.collect()))
    for name in ("results", "lap_times", "pit_stops", "qualifying", "drivers"):
        assert rows(read_processed(spark, in_order, name)) == rows(read_processed(spark, late, name)), name
    for name in ("race_results", "driver_standings", "constructor_standings"):
        assert rows(pipeline.read_presentation(spark, in_order, name)) == rows(pipeline.read_presentation(spark, late, name)), name


class RenamingDrops(TableDrops):
    """The season's drops, but the second one calls the driver Ada Stone and the team Bolt by new names."""

    def _drivers(self, later):
        name = F.when(later & (F.col("driverId") == 1), F.lit("Marsh")).otherwise(F.col("name.surname"))
        return self.table("drivers").withColumn("name", F.col("name").withField("surname", name))

    def _teams(self, later):
        name = F.when(later & (F.col("constructorId") == 2), F.lit("Volt")).otherwise(F.col("name"))
        return self.table("constructors").withColumn("name", name)

    def read(self, dataset, dates=None):
        build = {"drivers": self._drivers, "constructors": self._teams}.get(dataset)
        return build(F.lit(max(dates or [DROP_B]) >= DROP_B)) if build else super().read(dataset, dates)

    def snapshots(self, dataset, dates=None):
        if dataset not in ("drivers", "constructors"):
            return self.read(dataset, dates)
        parts = [self.read(dataset, [d]).withColumn("file_date", F.lit(d)) for d in dates or [DROP_A, DROP_B]]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def test_every_drop_keeps_the_names_it_delivered(spark, folder):
    src = RenamingDrops.in_folder(spark, folder)
    stores = {}
    for size in (1, None):
        layers = new_layers(spark)
        pipeline.refresh_all_drops(spark, layers, src, size)
        stores[size] = {n: _rows(pipeline.read_presentation(spark, layers, n), AUDIT) for n in pipeline.PRESENTATION}
        names = {(r["race_id"], r["driver_name"], r["team"])
                 for r in pipeline.read_presentation(spark, layers, "race_results").collect()}
        assert {(1, "Ada Stone", "Apex"), (3, "Ada Marsh", "Apex"), (2, "Ben Reed", "Bolt"), (3, "Ben Reed", "Volt"),
                (2, "Cy Vale", "Volt")} <= names
        assert not {(1, "Ada Marsh", "Apex"), (3, "Ada Stone", "Apex")} & names
    assert stores[1] == stores[None]
    snap = Snapshot(src)
    assert _rows(snap.race_results, AUDIT) == stores[None]["race_results"]


def test_refreshing_one_table_leaves_the_others_for_later(spark, folder):
    src = TableDrops.in_folder(spark, folder)
    whole, layers = new_layers(spark), new_layers(spark)
    pipeline.refresh_all_drops(spark, whole, src)
    for name in ("calculated_race_results", "driver_standings"):
        got = {r["table_name"]: r["row_count"] for r in pipeline.refresh_table(spark, layers, src, name).collect()}
        assert got == {t: sizes(spark, whole)[t] for t in (*pipeline.BUILT_FROM[name], name)}
    assert not {"lap_times", "pit_stops", "qualifying", "constructor_standings"} & {
        t for t, n in sizes(spark, layers).items() if n}
    assert pipeline.applied_drops(spark, layers) == set()
    pipeline.refresh_all_drops(spark, layers, src)
    assert sizes(spark, layers) == sizes(spark, whole)
    for n in pipeline.PRESENTATION:
        assert _rows(pipeline.read_presentation(spark, layers, n), AUDIT) == _rows(pipeline.read_presentation(spark, whole, n), AUDIT), n


def test_published_reports_are_stored_even_if_empty(spark, folder):
    layers, src = new_layers(spark), TableDrops.in_folder(spark, folder)
    first = _rows(pipeline.publish_reports(spark, layers, src))
    # No driver of the two drops has fifty scored finishes.
    assert first == sorted((name, 0, 0) for name in reports.REPORTS)
    assert all(spark.table(layers.presentation(name)).count() == 0 for name in reports.REPORTS)
    assert _rows(pipeline.publish_reports(spark, layers, src)) == first
