"""Streaming jobs end where batch loading ends, however the stream is cut or restarted."""

from __future__ import annotations

import os
import uuid

import pytest

from paddock.plans import ingest, pipeline
from paddock.plans.current import Snapshot
from paddock.plans.ingest import Layers
from paddock.sources.raw import TableDrops
from paddock.sources.schemas import raw_table_schema
from paddock.streaming import drops
from tests.fixtures import DROP_A, DROP_B, TABLES, season_tables

pytestmark = pytest.mark.usefixtures("tiny_tables")


def _layers(spark):
    root = spark.conf.get("spark.checkpoint.dir") + f"/stream-{uuid.uuid4().hex[:8]}"
    return Layers(root=root, prefix=f"s_{uuid.uuid4().hex[:8]}")


def _land(spark, folder, dataset, drop):
    """Write one drop's rows of a fact dataset as a new file in a landing folder."""
    rows = [r for r in TABLES[dataset] if r[-1] == drop]
    spark.createDataFrame(rows, raw_table_schema(dataset)).coalesce(1).write.mode("append").parquet(folder)


def _rows(df, skip=("ingestion_date", "created_date", "updated_date")):
    return sorted(tuple(r) for r in df.select(*[c for c in df.columns if c not in skip]).collect())


def test_results_stream_with_restart_equals_batch(spark):
    layers = _layers(spark)
    landing = os.path.join(layers.root, "landing", "results")
    ckpt = os.path.join(layers.root, "ckpt")
    _land(spark, landing, "results", DROP_A)
    drops.stream_results_upsert(spark, layers, landing, ckpt)
    _land(spark, landing, "results", DROP_B)
    drops.stream_results_upsert(spark, layers, landing, ckpt)
    # A third run with nothing new changes nothing.
    drops.stream_results_upsert(spark, layers, landing, ckpt)
    stored = ingest.read_processed(spark, layers, "results")
    expected = Snapshot(TableDrops.in_folder(spark, season_tables(spark))).results
    assert _rows(stored) == _rows(expected)


def test_standings_stream_equals_batch(spark):
    folder = season_tables(spark)
    src = TableDrops.in_folder(spark, folder)
    layers = _layers(spark)
    landing = os.path.join(layers.root, "landing", "results")
    for d in (DROP_A, DROP_B):
        _land(spark, landing, "results", d)
    drops.stream_driver_standings(spark, layers, src, landing, os.path.join(layers.root, "ckpt"),
                                  max_files_per_trigger=1)
    stored = pipeline.read_presentation(spark, layers, "driver_standings")
    assert _rows(stored) == _rows(Snapshot(src).driver_standings)


def test_running_order(spark):
    layers = _layers(spark)
    landing = os.path.join(layers.root, "landing", "lap_times")
    ckpt = os.path.join(layers.root, "ckpt")
    _land(spark, landing, "lap_times", DROP_A)
    drops.stream_running_order(spark, layers, landing, ckpt)
    _land(spark, landing, "lap_times", DROP_B)
    drops.stream_running_order(spark, layers, landing, ckpt)
    got = sorted(tuple(r) for r in spark.table(layers.presentation("running_order"))
                 .select(*drops.RUNNING_ORDER_COLUMNS).collect())
    assert got == [(1, 1, 1, 1, 90000), (3, 1, 1, 1, 89000)]


def test_drop_arrivals_apply_every_drop_once(spark):
    layers = _layers(spark)
    landing = os.path.join(layers.root, "landing")
    folder = season_tables(spark)
    paths = dict(TableDrops.in_folder(spark, folder).paths)
    for fact in ("results", "pit_stops", "lap_times", "qualifying"):
        paths[fact] = os.path.join(landing, fact)
    src = TableDrops(spark, paths)
    ckpt = os.path.join(layers.root, "ckpt")
    # The newer drop lands first; the older one arrives later and is still applied.
    for fact in ("results", "pit_stops", "lap_times", "qualifying"):
        _land(spark, paths[fact], fact, DROP_B)
    drops.stream_drop_arrivals(spark, layers, src, ckpt, max_files_per_trigger=1)
    assert pipeline.applied_drops(spark, layers) == {DROP_B}
    for fact in ("results", "pit_stops", "lap_times", "qualifying"):
        _land(spark, paths[fact], fact, DROP_A)
    drops.stream_drop_arrivals(spark, layers, src, ckpt, max_files_per_trigger=1)
    assert pipeline.applied_drops(spark, layers) == {DROP_A, DROP_B}
    log = spark.table(layers.processed("load_log")).where("step = 'ingest'")
    assert log.groupBy("file_date").count().where("count > 1").count() == 0
