"""Sharding by histogram sort: shards of near-equal bytes, each row moved once.

Rows are ordered by a 60-bit key: 24 bits hash the group (equal texts), 36 bits
the single row. Exact bytes and rows are counted below evenly spaced keys;
intervals that hold a shard boundary, or too many rows for one task, are probed
again on finer keys until every boundary is within tolerance. The counts
then say where each interval begins in its shard, so a row's place needs only
its rank within its own small interval, and no task ever holds a whole shard.

Groups stay together: a boundary falls inside a group only if the group is
larger than the tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import free_name, stage

KEY_BITS, GROUP_BITS, FIRST_BITS, MORE_BITS = 60, 24, 12, 6
# No interval keeps more than this part of all rows, so one hot group never makes one long task.
LEAST_TASKS = 256


@dataclass
class Interval:
    """Keys from ``low``, ``1 << free`` of them, and what stands there."""

    low: int
    free: int
    rows: int
    size: int


def _key(group: list[Column], row: list[Column]) -> Column:
    low = KEY_BITS - GROUP_BITS
    own = F.xxhash64(*row, *group).bitwiseAND((1 << low) - 1)
    return F.shiftleft(F.xxhash64(*group).bitwiseAND((1 << GROUP_BITS) - 1), low).bitwiseOR(own)


def _count(keyed: DataFrame, free: int, within: list[Interval] | None = None) -> list[Interval]:
    """Exact rows and bytes of every interval of ``1 << free`` keys, in all keys or within the given intervals."""
    if within:
        above = within[0].free
        keyed = keyed.filter(F.shiftright("key", above).isin([i.low >> above for i in within]))
    found = keyed.groupBy(F.shiftright("key", free).alias("at")).agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    return [Interval(r["at"] << free, free, r["n"], r["size"]) for r in found]


def intervals(keyed: DataFrame, n_shards: int, tolerance: float, task_rows: int) -> tuple[list[Interval], list[int]]:
    """The final intervals in key order, and the key at which each shard but the first begins."""
    todo, free, done = None, KEY_BITS - FIRST_BITS, []
    while True:
        done = sorted([*done, *_count(keyed, free, todo)], key=lambda i: i.low)
        total, below, split, fine = sum(i.size for i in done), 0, [], []
        near, most = tolerance * total / n_shards, min(task_rows, 1 + sum(i.rows for i in done) // LEAST_TASKS)
        starts, goal = [], 1
        for i in done:
            open_ = i.rows > most
            while goal < n_shards and below + i.size >= (aim := total * goal / n_shards):
                before, after = aim - below, below + i.size - aim
                open_ |= min(before, after) > near
                starts.append(i.low if before <= after else i.low + (1 << i.free))
                goal += 1
            below += i.size
            (fine if open_ and i.free == free and free else split).append(i)
        if not fine:
            return done, starts + [1 << KEY_BITS] * (n_shards - 1 - len(starts))
        todo, done, free = fine, split, max(0, free - MORE_BITS)


def shard_by_bytes(docs: DataFrame, n_shards: int, size: Column, group: list[str], row: list[str],
                   tolerance: float = 0.01, task_rows: int = 250_000) -> DataFrame:
    """Every row with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    Each shard's bytes, as ``size`` measures a row, differ from an equal share by at most about
    ``tolerance`` of it at either end, or by one row if that is more. ``group`` names the columns whose
    equal values stay together, ``row`` those that tell rows of a group apart; rows equal in all of them
    cannot be parted. An empty table gives an empty one; nulls hash like any value. Input columns
    named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    key, at, n = free_name(docs, "key"), free_name(docs, "interval"), free_name(docs, "rows_before")
    placed = docs.withColumn(key, _key([F.col(c) for c in group], [F.col(c) for c in row]))
    found, starts = intervals(stage(placed.select(F.col(key).alias("key"), size.alias("size"))), n_shards, tolerance, task_rows)
    shard_of = lambda low: sum(low >= s for s in starts)
    before, rows, last = [], 0, 0
    for i in found:
        if shard_of(i.low) != last:
            rows, last = 0, shard_of(i.low)
        before.append((i.low, last, rows))
        rows += i.rows
    # One row an interval: bounded by the first count, LEAST_TASKS and all rows over task_rows.
    table = docs.sparkSession.createDataFrame(before, f"`{at}` long, shard int, `{n}` long")
    low = F.shiftleft(F.shiftright(key, KEY_BITS - FIRST_BITS), KEY_BITS - FIRST_BITS)
    for free in sorted({i.free for i in found} - {KEY_BITS - FIRST_BITS}, reverse=True):
        parents = sorted({i.low >> (free + MORE_BITS) for i in found if i.free <= free})
        low = F.when(F.shiftright(key, free + MORE_BITS).isin(parents), F.shiftleft(F.shiftright(key, free), free)).otherwise(low)
    order = Window.partitionBy(at).orderBy(key, *row)
    return (placed.withColumn(at, low).join(F.broadcast(table), at)
            .withColumn("slot", F.col(n) + F.row_number().over(order) - 1)
            .drop(key, at, n))
