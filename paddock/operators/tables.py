"""Writing catalog tables stored as Parquet: replace, partition overwrite, upsert.

Parquet tables have no MERGE, so a keyed upsert is built from Spark's own
pieces:

1. Find the partitions the source touches. The partition column must be a
   function of the merge key, so a key never moves between partitions.
2. Read only those partitions of the target (static partition pruning), and
   compute their new contents: target rows whose key is absent from the
   source, plus all source rows (anti-join and union), or, for a selective
   upsert, a full outer join that updates only some columns.
3. Stage the new slice as its own table, which cuts the lineage back to the
   target, then publish it with a dynamic partition overwrite, which replaces
   exactly the touched partitions and leaves every other file in place.

A step that stops before publishing can simply be run again: the staged slice
is rebuilt from the same inputs and the publish replaces the same partitions.
Publishing is not atomic across partitions and one table allows one writer at
a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.quality import FIRST, LATEST, any_null


class KeyRuleError(ValueError):
    """The source of a write breaks a key rule (NULL or repeated keys)."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database unless it exists, optionally at a location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def describe_database(spark: SparkSession, name: str) -> dict[str, str]:
    """Name, description and location of a database."""
    db = spark.catalog.getDatabase(name)
    return {"name": db.name, "description": db.description or "", "location": db.locationUri}


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database with all its tables."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    if old == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


# What a task reads, sorts and writes at a time. Sorted rows take many times their size in a shuffle or a file, and few
# but large tasks would put them on disk. Shuffles begin with many partitions, which adaptive execution joins up to this size.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
               "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}


@contextmanager
def small_tasks(spark: SparkSession):
    """Let tasks handle little at a time, however many rows there are. Around several threads' work, so that none ends it for another."""
    with ExitStack() as stack:
        for key, value in SMALL_TASKS.items():
            stack.enter_context(session_conf(spark, key, value))
        yield


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by their output partition before a partitioned write.

    Each partition folder then gets a few files of a sensible size instead of
    one small file per task; adaptive execution splits an oversized partition
    and merges small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, table: str, partition_by: str | Sequence[str] | None = None) -> None:
    """Replace a table in full; partitions missing from ``df`` disappear."""
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    w = rebalanced(df, parts).write.mode("overwrite").format("parquet")
    if parts:
        w = w.partitionBy(*parts)
    w.saveAsTable(table)


def create_table_if_absent(spark: SparkSession, table: str, schema_ddl: str,
                           partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed Parquet table unless it exists."""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet{part}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet folder with no catalog entry, replacing earlier contents."""
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)


def check_keys(df: DataFrame, keys: Sequence[str], allow_repeats: bool = False) -> None:
    """Fail when a key column is NULL or, unless allowed, a key occurs twice."""
    bad = df.where(any_null(keys)).limit(1).count()
    if bad:
        raise KeyRuleError(f"NULL in key columns {list(keys)}")
    if not allow_repeats:
        dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise KeyRuleError(f"repeated key in {list(keys)}")


def _stage_name(table: str) -> str:
    db, _, name = table.rpartition(".")
    stage = f"_stage_{name}_{uuid.uuid4().hex[:12]}"
    return f"{db}.{stage}" if db else stage


def _touched_filter(spark: SparkSession, target: DataFrame, source: DataFrame, part: str) -> DataFrame:
    """Rows of ``target`` in the partitions that ``source`` touches.

    The touched values are listed, so other partitions are never scanned. There
    are at most as many as the table has partitions.
    """
    values = [r[0] for r in source.select(part).distinct().collect()]
    return target.where(F.col(part).isin(values) | (F.col(part).isNull() if None in values else F.lit(False)))


# Files of different partitions that a task writes side by side. It sorts its rows by partition only if it meets more.
OPEN_FILES = "100"


@contextmanager
def partition_overwrites(spark: SparkSession):
    """Let overwrites replace only the partitions they hold. Around several threads' writes, so that none ends it for another."""
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), \
            session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        yield


def _overwrite(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace exactly the partitions that ``rows`` hold; ``rows`` must not read the table itself."""
    with partition_overwrites(spark):
        rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def publish_partitions(spark: SparkSession, slice_df: DataFrame, table: str) -> None:
    """Stage ``slice_df`` as a table, then replace exactly its partitions in ``table``."""
    columns = spark.table(table).columns
    parts = _partition_columns(spark, table)
    stage = _stage_name(table)
    rebalanced(slice_df.select(*columns), parts).write.mode("overwrite").format("parquet").saveAsTable(stage)
    try:
        _overwrite(spark, spark.table(stage), table)
    finally:
        # The staged table was created above in this call; dropping it removes its files.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by: str) -> None:
    """Replace only the partitions present in ``df``; create the table if absent."""
    if not table_exists(spark, table):
        replace_table(df, table, partition_by)
        return
    publish_partitions(spark, df, table)


def upsert(spark: SparkSession, source: DataFrame, table: str, keys: Sequence[str],
           partition_by: str, allow_repeated_keys: bool = False, check: bool = True) -> None:
    """Matched keys take all source columns, new keys are inserted, the rest stay.

    ``partition_by`` must be a function of ``keys``. With
    ``allow_repeated_keys`` every source row of a repeated key is inserted, and
    all target rows of that key are replaced. ``check=False`` skips the key
    validation when the caller builds the source with unique, non-null keys.
    """
    if check:
        check_keys(source, keys, allow_repeats=allow_repeated_keys)
    if not table_exists(spark, table):
        replace_table(source, table, partition_by)
        return
    target = spark.table(table)
    current = _touched_filter(spark, target, source, partition_by)
    src = source.select(*target.columns)
    kept = current.join(src.select(*keys).distinct(), list(keys), "left_anti")
    publish_partitions(spark, kept.unionByName(src), table)


def drop_partitions(spark: SparkSession, table: str, part: str, values: Sequence) -> None:
    """Drop the partitions of these values, those that exist, in one statement."""
    if values:
        literal = {v: "NULL" if v is None else repr(v) for v in values}
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({part} = {v})" for v in literal.values()))


def replace_slice(spark: SparkSession, rows: DataFrame, table: str, part: str, values: Sequence) -> None:
    """Replace the partitions of these values by ``rows``, which another table holds; those without rows disappear."""
    _overwrite(spark, rebalanced(rows, [part]), table)
    filled = {r[0] for r in rows.select(part).distinct().collect()}
    drop_partitions(spark, table, part, [v for v in values if v not in filled])


def earlier(table: str) -> str:
    """The table of row versions that newer ones have replaced in ``table``."""
    return f"{table}_earlier"


# Up to so many changed keys, a merge gives every task the whole list of them.
FEW_CHANGES = 1_000_000


def merge_versions(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str], version: str,
                   delivered: Sequence[str], partition_by: str, within: str | None = None) -> dict[str, int]:
    """Give a table all that some deliveries hold, in whatever order deliveries arrive.

    ``rows`` holds the rows of the deliveries ``delivered`` (values of the column ``version``), each key at most once
    in each. They replace whatever the same deliveries brought before, so a delivery can be repeated, completed or, with
    no rows, taken back. The table keeps the newest version of every key; older ones wait in ``earlier(table)``,
    which holds nothing but replaced rows. Only partitions that gain or lose a version are read in full and rewritten.
    Among these, few changes leave all rows of other keys where they are. Many changes leave the rows where they are whose
    value of ``within``, a column of the key, has no change; all other versions are sorted anew.
    Returns how many keys each delivery brought that the table did not have.

    ``rows`` may come from a table that holds neighbouring partitions together and say which version of each key is the
    newest (``_latest``) and the first (``_first``) in it. They are then stored as they are if their partitions are new.
    """
    older, judged = earlier(table), {LATEST, FIRST} <= set(rows.columns)
    if not table_exists(spark, table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop(LATEST, FIRST).schema)
        for name in (table, older):
            create_table_if_absent(spark, name, ddl, [partition_by])
    columns = spark.table(table).columns
    stored = spark.table(table).unionByName(spark.table(older))
    own = F.col(version).isin(list(delivered))
    changed = (rows.select(partition_by, *keys, F.lit(False).alias("_gone"))
               .union(stored.where(own).select(partition_by, *keys, F.lit(True))))
    distinct = F.count_distinct(within) if within else F.count(F.lit(1))
    found = changed.groupBy(partition_by, "_gone").agg(F.count(F.lit(1)), distinct).collect()  # at most two rows a partition
    touched, loses = sorted({r[0] for r in found}), any(r[1] for r in found)
    if not touched:
        return {}
    here = F.col(partition_by).isin(touched)
    if judged and stored.where(here).isEmpty():
        return _store_versions(spark, rows, table, columns, version, partition_by)
    few = sum(r[2] for r in found) <= FEW_CHANGES
    # What a row must share with a change to be handled with it, if that is a short list.
    shared = list(keys) if few else [within] if within and sum(r[3] for r in found) <= FEW_CHANGES else None
    kept = stored.where(here & ~own)
    if shared:
        listed = changed.select(*shared)
        kept = kept.join(F.broadcast(listed if few else listed.distinct()), shared, "left_semi")
    versions = rows.select(*columns, F.lit(True).alias("_new")).unionByName(kept.select(*columns, F.lit(False).alias("_new")))
    # Ranges keep the rows of a partition together from here to its files.
    together = versions if few else versions.repartitionByRange(partition_by, *keys)
    same = Window.partitionBy(partition_by, *keys)
    # A merge that stopped between its two tables left some versions in both.
    copy = F.lag(version).over(same.orderBy(version)) == F.col(version)
    judged_now = (together.withColumn("_copy", F.coalesce(copy, F.lit(False))).where("NOT _copy").drop("_copy")
                  .withColumn(LATEST, F.col(version) == F.max(version).over(same))
                  .withColumn(FIRST, F.min("_new").over(same) & (F.col(version) == F.min(version).over(same))))
    stage = _stage_name(table)
    judged_now.write.format("parquet").saveAsTable(stage)
    try:
        staged, unchanged, grown = spark.table(stage), {}, []
        if shared and not few:
            # Partitions without another version of a changed row only gain rows, and keep their files.
            rewritten = {r[0] for r in staged.where("NOT _new").select(partition_by).distinct().collect()} | {r[0] for r in found if r[1]}
            grown, here = [v for v in touched if v not in rewritten], F.col(partition_by).isin(rewritten)
        if shared:
            met = staged.select(*shared)
            met = F.broadcast(met if few else met.distinct())
            unchanged = {t: spark.table(t).where(here & ~own).join(met, shared, "left_anti").select(*columns) for t in (table, older)}
        return _store_versions(spark, staged, table, columns, version, partition_by, unchanged,
                               touched if loses else (), any(not r[1] for r in found), grown)
    finally:
        # The staged table was created above in this call.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")


def _store_versions(spark: SparkSession, judged: DataFrame, table: str, columns: Sequence[str], version: str, partition_by: str,
                    unchanged: Mapping[str, DataFrame] | None = None, emptied: Sequence = (), adds: bool = False, grown: Sequence = ()) -> dict[str, int]:
    """Store the newest versions in ``table`` and the others beside it; new keys by delivery.

    ``unchanged`` rows of both tables join them in their partitions. ``emptied`` partitions may lose all rows, ``grown`` ones
    get new files beside those they have. A table may be read here while its partitions are replaced, since Spark moves the
    new files in when all are written.
    """
    counts = judged.groupBy(version).agg(F.count_if(FIRST), F.count_if(~F.col(LATEST))).collect()  # one row a delivery
    for name, chosen in ((earlier(table), ~F.col(LATEST)), (table, F.col(LATEST))):
        if name != table and not emptied and not any(r[2] for r in counts):
            continue
        rows, bare = judged.where(chosen).select(*columns), set(emptied) - set(grown)
        if grown:
            with partition_overwrites(spark):
                rows.where(F.col(partition_by).isin(grown)).write.insertInto(name)
            rows = rows.where(~F.col(partition_by).isin(grown))
        if bare:
            bare -= {r[0] for r in rows.select(partition_by).distinct().collect()}
        if unchanged:
            if bare:
                bare -= {r[0] for r in unchanged[name].where(F.col(partition_by).isin(bare)).select(partition_by).distinct().collect()}
            rows = rows.unionByName(unchanged[name])
            # New rows join the others in their files, so that files do not become more with every delivery.
            rows = rebalanced(rows, [partition_by]) if adds else rows
        _overwrite(spark, rows, name)
        drop_partitions(spark, name, partition_by, sorted(bare))
    return {r[0]: r[1] for r in counts if r[1]}


def selective_upsert(spark: SparkSession, source: DataFrame, table: str, keys: Sequence[str],
                     update_cols: Sequence[str], updated_col: str, created_col: str,
                     partition_by: str, stamp, check: bool = True) -> None:
    """Matched keys update only ``update_cols`` and stamp ``updated_col``;
    new keys are inserted with ``created_col`` stamped and ``updated_col`` as given.

    ``source`` carries every target column; for new rows its ``updated_col``
    is used as is (NULL for a first sighting). ``stamp`` is the load time.
    A source NULL overwrites a stored value: presence is tested on the key,
    never by coalescing values.
    """
    if check:
        check_keys(source, keys)
    if not table_exists(spark, table):
        raise ValueError(f"{table} must be created before a selective upsert")
    target = spark.table(table)
    cols = target.columns
    current = _touched_filter(spark, target, source, partition_by)
    s = source.select(*cols).withColumn("_in_src", F.lit(True))
    t = current.withColumn("_in_tgt", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), list(keys), "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("s._in_src"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == updated_col:
            out.append(F.when(F.col("s._in_src") & F.col("t._in_tgt"), stamp)
                       .when(F.col("s._in_src"), F.col(f"s.{c}"))
                       .otherwise(F.col(f"t.{c}")).cast("timestamp").alias(c))
        elif c == created_col:
            out.append(F.when(F.col("t._in_tgt"), F.col(f"t.{c}")).otherwise(stamp).cast("timestamp").alias(c))
        else:
            out.append(F.when(F.col("t._in_tgt"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    publish_partitions(spark, joined.select(*out), table)


def drop_partitions_then_append(spark: SparkSession, df: DataFrame, table: str, partition_by: str) -> None:
    """Drop every partition present in ``df``, then append ``df``.

    Ends in the same state as ``overwrite_partitions``; kept for tables whose
    readers expect partition-level DDL.
    """
    if not table_exists(spark, table):
        replace_table(df, table, partition_by)
        return
    values = [r[0] for r in df.select(partition_by).distinct().collect()]
    for v in values:
        lit = "NULL" if v is None else repr(v)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_by} = {lit})")
    df.select(*spark.table(table).columns).write.insertInto(table)
