"""Merges of row versions: few changes leave the rows of other keys alone; all rows are made up for the tests."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from paddock.operators import tables


@pytest.mark.parametrize("few", [True, False])
def test_a_small_merge_handles_changed_keys_only(spark, monkeypatch, few):
    db = f"merge_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, spark.conf.get("spark.checkpoint.dir") + f"/{db}.db")
    table, handled, store = f"{db}.facts", [], tables._store_versions

    def merge(rows, *deliveries):
        rows = spark.createDataFrame([(k, k // 10, v, d) for k, v, d in rows], "k long, g long, v string, d string")
        return tables.merge_versions(spark, rows, table, ["k"], "d", deliveries, "g")

    def content(name):
        return sorted((r.k, r.v, r.d) for r in spark.table(name).collect())

    first = [(k, "old", "a") for k in range(20)]
    assert merge(first, "a") == {"a": 20}
    monkeypatch.setattr(tables, "_store_versions", lambda s, judged, *a, **kw: handled.append(judged.count()) or store(s, judged, *a, **kw))
    monkeypatch.setattr(tables, "FEW_CHANGES", 1_000_000 if few else 0)
    assert merge([(3, "new", "b"), (4, "new", "b"), (31, "new", "b")], "b") == {"b": 1}
    newer = [(3, "new", "b"), (4, "new", "b"), (31, "new", "b")]
    assert content(table) == sorted([r for r in first if r[0] not in (3, 4)] + newer)
    assert content(tables.earlier(table)) == [(3, "old", "a"), (4, "old", "a")]
    merge([], "b")
    assert content(table) == first and content(tables.earlier(table)) == []
    assert handled == ([5, 2] if few else [13, 10])


def test_many_new_rows_leave_the_files_of_other_rows_alone(spark, monkeypatch):
    """Partitions that only gain rows keep their files; in others, only rows that share a race with a change are judged anew."""
    db = f"merge_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, spark.conf.get("spark.checkpoint.dir") + f"/{db}.db")
    table, handled, store = f"{db}.laps", [], tables._store_versions

    def merge(rows, *deliveries):
        rows = spark.createDataFrame([(r, lap, r // 10, v, d) for r, lap, v, d in rows], "race long, lap long, g long, v string, d string")
        return tables.merge_versions(spark, rows, table, ["race", "lap"], "d", deliveries, "g", "race")

    def content(name):
        return sorted((r.race, r.lap, r.v, r.d) for r in spark.table(name).collect())

    def files(group):
        return {r[0] for r in spark.table(table).where(f"g = {group}").select("_metadata.file_path").distinct().collect()}

    first = [(race, lap, "old", "a") for race in (1, 2, 11, 12) for lap in range(5)]
    merge(first, "a")
    monkeypatch.setattr(tables, "_store_versions", lambda s, judged, *a, **kw: handled.append(judged.count()) or store(s, judged, *a, **kw))
    monkeypatch.setattr(tables, "FEW_CHANGES", 4)
    newer, before = [(2, 3, "new", "b"), *((13, lap, "new", "b") for lap in range(5))], {g: files(g) for g in (0, 1)}
    for _ in range(2):  # sending a delivery again changes nothing
        assert merge(newer, "b") == {"b": 5}
        if len(handled) == 1:
            assert before[1] < files(1) and not before[0] & files(0)
        assert content(table) == sorted([r for r in first if r[:2] != (2, 3)] + newer)
        assert content(tables.earlier(table)) == [(2, 3, "old", "a")]
    assert handled == [11, 11]
    merge([], "b")
    assert content(table) == first and content(tables.earlier(table)) == []


def test_a_write_does_not_end_the_settings_of_others(spark):
    """Tables are loaded side by side; one that goes back to replacing whole tables would empty those of the others."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    with tables.partition_overwrites(spark):
        with tables.partition_overwrites(spark):
            pass
        assert spark.conf.get(mode).lower() == "dynamic"
    assert spark.conf.get(mode) == before


def test_sorts_of_many_rows_are_split_however_few_partitions_shuffles_have(spark, monkeypatch):
    monkeypatch.setitem(tables.SMALL_TASKS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    with tables.session_conf(spark, "spark.sql.shuffle.partitions", "1"), \
            tables.session_conf(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"), tables.small_tasks(spark):
        rows = spark.range(3_000_000).repartitionByRange("id").sortWithinPartitions("id")
        assert rows.select(F.spark_partition_id()).distinct().count() > 4
