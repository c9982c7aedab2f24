"""Ingest jobs: raw drops into the typed, renamed and audited processed tables.

One declarative spec per dataset replaces eight near-identical jobs. A spec
says how raw columns map to processed ones, where the three lineage columns
go, which key identifies a row and how the table is written:

* Dimensions (circuits, races, constructors, drivers) are snapshots: each
  drop replaces the table in full (races partitioned by season).
* Facts (results, pit_stops, lap_times, qualifying) are upserted by key into
  tables partitioned by race group (``race_id div race_group_size``), after
  the per-drop rules of ``operators.quality``. Set-aside rows go to a
  quarantine table partitioned by drop, so a rerun replaces, not repeats, them.

Several drops can be loaded in one call. Their rows are checked drop by drop
and the latest version of each key wins, which gives exactly the table that
loading them one after another, oldest first, would give, in one pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, load_time, race_start
from paddock.operators import tables
from paddock.operators.quality import FIRST, KEPT, LATEST, STATUS, decide_keyed, decide_results, kept_rows, latest_rows, rejected_rows
from paddock.sources.raw import DropSource
from paddock.sources.schemas import DELIVERED_IN, DIMENSIONS, FACTS, FILE_DATE

AUDIT_A = ("data_source", "file_date", "ingestion_date")
AUDIT_B = ("ingestion_date", "data_source", "file_date")

# Hidden partition column of race-keyed tables.
RACE_GROUP = "race_group"


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    columns: tuple[tuple[str, str], ...]   # (processed name, raw expression name)
    audit: tuple[str, ...]
    raw_key: tuple[str, ...]
    key: tuple[str, ...]
    partition: str | None = None
    cluster: tuple[str, ...] | None = None


SPECS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec(
        "circuits",
        (("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
         ("location", "location"), ("country", "country"), ("latitude", "lat"),
         ("longitude", "lng"), ("altitude", "alt")),
        AUDIT_A, ("circuitId",), ("circuit_id",)),
    "races": DatasetSpec(
        "races",
        (("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
         ("circuit_id", "circuitId"), ("name", "name"), ("race_timestamp", "*race_timestamp")),
        AUDIT_B, ("raceId",), ("race_id",), partition="race_year"),
    "constructors": DatasetSpec(
        "constructors",
        (("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
         ("name", "name"), ("nationality", "nationality")),
        AUDIT_A, ("constructorId",), ("constructor_id",)),
    "drivers": DatasetSpec(
        "drivers",
        (("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
         ("code", "code"), ("name", "*full_name"), ("dob", "dob"), ("nationality", "nationality")),
        AUDIT_A, ("driverId",), ("driver_id",)),
    "results": DatasetSpec(
        "results",
        (("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
         ("position", "position"), ("position_text", "positionText"),
         ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
         ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
         ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
         ("fastest_lap_speed", "fastestLapSpeed")),
        AUDIT_A, ("resultId", "raceId"), ("result_id", "race_id"), partition=RACE_GROUP),
    "pit_stops": DatasetSpec(
        "pit_stops",
        (("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
         ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
        AUDIT_B, ("raceId", "driverId", "stop"), ("race_id", "driver_id", "stop"), partition=RACE_GROUP,
        cluster=("raceId",)),
    "lap_times": DatasetSpec(
        "lap_times",
        (("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"), ("position", "position"),
         ("time", "time"), ("milliseconds", "milliseconds")),
        AUDIT_B, ("raceId", "driverId", "lap"), ("race_id", "driver_id", "lap"), partition=RACE_GROUP,
        cluster=("raceId",)),
    "qualifying": DatasetSpec(
        "qualifying",
        (("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
         ("constructor_id", "constructorId"), ("number", "number"), ("position", "position"),
         ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
        AUDIT_B, ("qualifyId", "raceId"), ("qualify_id", "race_id"), partition=RACE_GROUP, cluster=("raceId",)),
}


def _raw_expr(name: str) -> Column:
    if name == "*race_timestamp":
        return race_start("date", "time")
    if name == "*full_name":
        return full_name("name.forename", "name.surname")
    return F.col(name)


def columns_of(dataset: str) -> list[str]:
    """Processed column names of a dataset, in stored order."""
    spec = SPECS[dataset]
    return [p for p, _ in spec.columns] + list(spec.audit)


def to_processed(dataset: str, raw: DataFrame, data_source: str, file_date: str | None = None,
                 clock: _dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and stamp raw rows. Facts keep their own ``file_date``;
    dimensions are stamped with the given drop date. Columns to ``keep`` stay as they are."""
    spec = SPECS[dataset]
    audit = {
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.col(FILE_DATE) if dataset in FACTS else F.lit(file_date).cast("string"),
        "ingestion_date": load_time(clock),
    }
    cols = [_raw_expr(r).alias(p) for p, r in spec.columns]
    cols += [audit[a].alias(a) for a in spec.audit]
    return raw.select(*cols, *keep)


def decide(dataset: str, raw: DataFrame, ranges: bool = False) -> DataFrame:
    """Distinct raw fact rows with their copy count and acceptance status; with ``ranges``, neighbouring races together."""
    if dataset == "results":
        return decide_results(raw, ranges)
    return decide_keyed(raw, SPECS[dataset].raw_key, SPECS[dataset].cluster, ranges)


def survivors(dataset: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw fact rows kept and set aside, drop by drop."""
    decided = decide(dataset, raw)
    return kept_rows(decided), rejected_rows(raw, decided, SPECS[dataset].raw_key)


def current_fact(dataset: str, raw: DataFrame, data_source: str = "",
                 clock: _dt.datetime | None = None) -> DataFrame:
    """The processed fact table after loading every drop in ``raw``, oldest first."""
    return to_processed(dataset, latest_rows(decide(dataset, raw)), data_source, clock=clock)


def dimension(dataset: str, raw: DataFrame, file_date: str, data_source: str = "",
              clock: _dt.datetime | None = None) -> DataFrame:
    """The processed dimension table for one drop's snapshot."""
    key = SPECS[dataset].raw_key[0]
    return to_processed(dataset, raw.where(F.col(key).isNotNull()), data_source, file_date, clock)


def delivered(dataset: str, source: DropSource, dates: Sequence[str] | None = None) -> DataFrame:
    """A dimension as each drop delivered it; ``delivered_in`` names the drop where snapshots may differ."""
    raw, spec = source.snapshots(dataset, dates), SPECS[dataset]
    columns = [_raw_expr(r).alias(p) for p, r in spec.columns]
    if FILE_DATE in raw.columns:
        columns.append(F.col(FILE_DATE).alias(DELIVERED_IN))
    return raw.where(F.col(spec.raw_key[0]).isNotNull()).select(*columns)


def with_race_group(df: DataFrame, group_size: int) -> DataFrame:
    return df.withColumn(RACE_GROUP, F.floor(F.col("race_id") / F.lit(group_size)).cast("long"))


# --------------------------------------------------------------------------
# Stored layers


@dataclass
class Layers:
    """The three databases of the store, all under one root folder."""

    root: str
    prefix: str = "racing"
    # Races a partition; their laps make a file of some megabytes.
    race_group_size: int = 2048
    data_source: str = ""
    clock: _dt.datetime | None = None
    _ready: bool = field(default=False, repr=False)

    @property
    def raw_db(self) -> str:
        return f"{self.prefix}_raw"

    @property
    def processed_db(self) -> str:
        return f"{self.prefix}_processed"

    @property
    def presentation_db(self) -> str:
        return f"{self.prefix}_presentation"

    def processed(self, name: str) -> str:
        return f"{self.processed_db}.{name}"

    def presentation(self, name: str) -> str:
        return f"{self.presentation_db}.{name}"

    def location(self, db: str) -> str:
        return f"{self.root.rstrip('/')}/{db}.db"

    def ensure(self, spark: SparkSession) -> None:
        """Create the processed and presentation databases if absent."""
        for db in (self.processed_db, self.presentation_db):
            tables.create_database(spark, db, self.location(db))

    def drop_all(self, spark: SparkSession) -> None:
        """Drop the processed and presentation databases with all their tables."""
        for db in (self.processed_db, self.presentation_db):
            tables.drop_database(spark, db)


def read_processed(spark: SparkSession, layers: Layers, dataset: str) -> DataFrame:
    """A stored processed table with its declared columns (hidden partitions dropped)."""
    return spark.table(layers.processed(dataset)).select(*columns_of(dataset))


@dataclass
class LoadOutcome:
    """What a load left in a table; ``by_drop`` has rows read, rows applied and new keys of each drop."""

    table_name: str
    row_count: int
    quarantined: int = 0
    error: str | None = None
    by_drop: dict[str, tuple[int, int, int]] = field(default_factory=dict)


def load_dimension(spark: SparkSession, layers: Layers, source: DropSource, dataset: str,
                   file_date: str) -> LoadOutcome:
    """Replace one processed dimension table with a drop's snapshot; a newer stored one stays."""
    layers.ensure(spark)
    table = layers.processed(dataset)
    if tables.table_exists(spark, table) and FILE_DATE in spark.table(table).columns:
        stored = spark.table(table).agg(F.max(FILE_DATE)).first()[0]
        if stored is not None and str(stored) > file_date:
            return LoadOutcome(dataset, spark.table(table).count())
    raw = source.read(dataset, [file_date])
    df = dimension(dataset, raw, file_date, layers.data_source, layers.clock)
    tables.replace_table(df, layers.processed(dataset), SPECS[dataset].partition)
    return LoadOutcome(dataset, spark.table(layers.processed(dataset)).count())


def load_fact(spark: SparkSession, layers: Layers, source: DropSource, dataset: str,
              dates: Sequence[str]) -> LoadOutcome:
    """Load the drops ``dates`` of one fact dataset; the table then holds the newest version of every key."""
    return load_fact_rows(spark, layers, dataset, source.read(dataset, dates), dates)


def load_fact_rows(spark: SparkSession, layers: Layers, dataset: str, raw: DataFrame,
                   dates: Sequence[str] | None = None) -> LoadOutcome:
    """Load all raw rows of one or more drops (``file_date`` on each row) in place of what these drops held before.

    The per-drop decisions are staged once; the quarantine, the batch's survivors and the versions to merge are all
    read from them.
    """
    layers.ensure(spark)
    spec, quarantine = SPECS[dataset], layers.processed(f"quarantine_{dataset}")
    staged = layers.processed(f"_decided_{dataset}")
    with tables.small_tasks(spark):
        tables.replace_table(decide(dataset, raw, ranges=True), staged)
    try:
        decided = spark.table(staged)
        rejected = rejected_rows(raw, decided, spec.raw_key).withColumn("quarantined_at", load_time(layers.clock))
        if dates is None:
            dates = [r[0] for r in decided.select(FILE_DATE).distinct().collect()]  # one row a drop
        if tables.table_exists(spark, quarantine):
            tables.drop_partitions(spark, quarantine, FILE_DATE, sorted(dates))
            tables.rebalanced(rejected, [FILE_DATE]).select(*spark.table(quarantine).columns).write.insertInto(quarantine)
        else:
            tables.replace_table(rejected, quarantine, FILE_DATE)
        kept = with_race_group(to_processed(dataset, decided.where(F.col(STATUS) == KEPT), layers.data_source, clock=layers.clock,
                                            keep=(LATEST, FIRST)), layers.race_group_size)
        if dataset == "results":
            # Each drop's own survivors, for the presentation steps of this batch.
            tables.replace_table(kept.drop(LATEST, FIRST), layers.processed("results_batch"))
        new = tables.merge_versions(spark, kept, layers.processed(dataset), spec.key, FILE_DATE, dates, RACE_GROUP, "race_id")
        judged = (kept_rows(decided).select(FILE_DATE, F.lit(1).alias("applied"))
                  .union(spark.table(quarantine).where(F.col(FILE_DATE).isin(list(dates))).select(FILE_DATE, F.lit(0))))
        counts = {r[0]: (r[1], r[2]) for r in judged.groupBy(FILE_DATE).agg(F.count("*"), F.sum("applied")).collect()}  # one row a drop
    finally:
        # The staged decisions were written above in this call.
        spark.sql(f"DROP TABLE IF EXISTS {staged}")
    by_drop = {d: (*counts.get(d, (0, 0)), new.get(d, 0)) for d in dates}
    return LoadOutcome(dataset, spark.table(layers.processed(dataset)).count(), sum(read - kept for read, kept, _ in by_drop.values()), by_drop=by_drop)


def withdraw_fact(spark: SparkSession, layers: Layers, dataset: str, drop: str) -> None:
    """Take a drop's rows back out of one fact table; versions that they had replaced return."""
    table = layers.processed(dataset)
    if tables.table_exists(spark, table):
        tables.merge_versions(spark, spark.table(table).limit(0), table, SPECS[dataset].key, FILE_DATE, [drop], RACE_GROUP, "race_id")
        tables.drop_partitions(spark, layers.processed(f"quarantine_{dataset}"), FILE_DATE, [drop])


def _load(spark: SparkSession, layers: Layers, source: DropSource, dataset: str, dates: Sequence[str]) -> LoadOutcome:
    if dataset in FACTS:
        return load_fact(spark, layers, source, dataset, dates)
    outcome = load_dimension(spark, layers, source, dataset, dates[-1])
    # Every drop delivers its dimensions whole and leaves them as they are stored.
    read = source.read(dataset, [dates[-1]]).count()
    outcome.by_drop = {d: (read, outcome.row_count, outcome.row_count if d == dates[0] else 0) for d in dates}
    return outcome


def load_drops(spark: SparkSession, layers: Layers, source: DropSource, dates: Sequence[str],
               datasets: Sequence[str] = DIMENSIONS + FACTS) -> list[LoadOutcome]:
    """Load drops into every processed table and log how each drop's load into each table went.

    One table's failure does not skip the rest. If several drops together fail to load into a table, they are loaded one
    by one, so that only those at fault stay out. Tables are loaded side by side, since the many small steps of one leave
    most of a cluster idle.
    """
    dates = sorted(dates)

    def load(ds: str) -> tuple[LoadOutcome, list[tuple]]:
        exists = tables.table_exists(spark, layers.processed(ds))
        before = spark.table(layers.processed(ds)).count() if exists and ds in FACTS else 0
        try:
            done, errors = [_load(spark, layers, source, ds, dates)], {}
        except Exception:
            done, errors = [], {}
            for d in dates:
                try:
                    done.append(_load(spark, layers, source, ds, [d]))
                except Exception as exc:  # logged and reported per drop and table, never silently skipped
                    errors[d] = f"{type(exc).__name__}: {exc}"
        by_drop = {d: n for o in done for d, n in o.by_drop.items()}
        told = "; ".join(f"{d}: {e}" for d, e in errors.items()) or None
        return (LoadOutcome(ds, done[-1].row_count if done and not told else -1, sum(o.quarantined for o in done), told, by_drop),
                _outcome_rows(ds, dates, by_drop, errors, before))

    layers.ensure(spark)
    with tables.partition_overwrites(spark), tables.small_tasks(spark), ThreadPoolExecutor(len(FACTS)) as pool:
        # The largest tables begin first.
        loads = {ds: pool.submit(load, ds) for ds in sorted(datasets, key=lambda ds: (ds != "lap_times", ds in DIMENSIONS))}
    out, log = [loads[ds].result()[0] for ds in datasets], [row for ds in datasets for row in loads[ds].result()[1]]
    (spark.createDataFrame(log, OUTCOMES).coalesce(1).withColumn("loaded_at", F.current_timestamp())
     .write.mode("append").format("parquet").saveAsTable(layers.processed("load_outcomes")))
    return out


OUTCOMES = ("file_date string, table_name string, rows_read long, rows_applied long, rows_set_aside long, rows_stored long, "
            "outcome string, error string")


def _outcome_rows(dataset: str, dates: Sequence[str], by_drop: dict[str, tuple[int, int, int]], errors: dict[str, str],
                  stored: int) -> list[tuple]:
    rows = []
    for d in dates:  # one row a drop
        read, applied, new = by_drop.get(d, (0, 0, 0))
        stored = applied if dataset in DIMENSIONS and d not in errors else stored + new
        rows.append((d, dataset, read, applied, read - applied, stored, "Failed" if d in errors else "Success", errors.get(d)))
    return rows


def load_outcomes(spark: SparkSession, layers: Layers) -> DataFrame:
    """How the last load of each drop into each processed table went.

    Rows read, applied, set aside, and stored in the table afterwards; ``outcome`` is Success or Failed, with the error.
    """
    log = spark.table(layers.processed("load_outcomes"))
    names = [c for c in log.columns if c not in (FILE_DATE, "table_name", "loaded_at")]
    last = log.groupBy(FILE_DATE, "table_name").agg(F.max_by(F.struct(*names), "loaded_at").alias("last"))
    return last.select(FILE_DATE, "table_name", "last.*")
