"""Shards of near-equal bytes: balance, gapless slots, groups kept together."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm.sharding import shard_by_bytes
from tests.llm.rows import COLUMNS, odd_rows

SIZE = "coalesce(octet_length(text), 0) + 1L"


def check(spark, rows, n_shards, task_rows=250_000):
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("key", F.lit("mine")).withColumn("interval", F.lit(1)).withColumn("slot", F.lit("x"))
    got = shard_by_bytes(docs, n_shards, F.expr(SIZE), ["text"], ["doc_id"], task_rows=task_rows).collect()
    assert sorted((str(r.doc_id), str(r.text), r.key, r.interval) for r in got) == sorted((str(r[0]), str(r[1]), "mine", 1) for r in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert set(shards) <= set(range(n_shards))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    return shards


@pytest.mark.parametrize("task_rows", [250_000, 20])
def test_near_equal_bytes_with_a_hot_text(spark, task_rows):
    rows = [(i, f"text {i} " * (i % 40), "en", "s") for i in range(3000)] + [(10_000 + i, "hot " * 60, "en", "s") for i in range(1500)]
    shards = check(spark, rows, 8, task_rows)
    sizes = [sum(len((r.text or "").encode()) + 1 for r in own) for own in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.04 * sum(sizes) / 8
    split = {r.text for own in shards.values() for r in own if any(r.text in {x.text for x in other} for other in shards.values() if other is not own)}
    assert len(split) <= 7


def test_odd_rows_and_empty_table(spark):
    check(spark, odd_rows(), 8)
    check(spark, odd_rows(), 1)
    assert check(spark, [], 8) == {}
