"""Keeping the stored layers current: apply drops oldest first, resume after a stop.

A refresh finds the drops not yet applied and applies them as one ordered
batch: the ingest jobs, then race results, both standings and the scored
finishes. Every step applies its drops in date order in effect (see
``plans.ingest``), so one batch of many drops ends exactly where applying
them one by one would, with one pass over the data instead of one per drop.
``batch_size=1`` applies strictly one drop at a time.

Drops may also arrive late, in pieces or twice, and can be withdrawn. Every table keeps the newest
version of each row and, beside it, the versions that newer drops replaced (see
``operators.tables.merge_versions``), so each order of arrival ends with the same rows.

Each completed step is recorded in a load log. A refresh that stopped
part-way resumes at the first drop whose steps are not all recorded; every
step is safe to repeat, so rerunning a half-applied drop changes nothing but
audit times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import load_time
from paddock.operators import tables
from paddock.operators.quality import FIRST, LATEST, REASON
from paddock.plans import presentation as pres
from paddock.plans import reports
from paddock.plans.ingest import (RACE_GROUP, Layers, LoadOutcome, columns_of, delivered, load_drops,
                                  read_processed, withdraw_fact, with_race_group)
from paddock.plans.current_sql import (CALCULATED_AFTER_SQL, CURRENT_LAP_TIMES_SQL, CURRENT_PIT_STOPS_SQL,
                                       CURRENT_QUALIFYING_SQL, CURRENT_RESULTS_SQL, DIMENSIONS_SQL, LATEST_DROP_SQL,
                                       RACE_RESULTS_AFTER_SQL, RESULTS_BY_DROP_SQL, sql_with)
from paddock.sources.raw import DropSource
from paddock.sources.schemas import DATASETS, FACTS, FILE_DATE

STEPS = ("ingest", "race_results", "driver_standings", "constructor_standings", "calculated_race_results")
PRESENTATION = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
TABLES = DATASETS + PRESENTATION
# The tables that each presentation table is built from.
RESULT_DATASETS = ("circuits", "races", "constructors", "drivers", "results")
BUILT_FROM = {
    "race_results": RESULT_DATASETS,
    "driver_standings": (*RESULT_DATASETS, "race_results"),
    "constructor_standings": (*RESULT_DATASETS, "race_results"),
    "calculated_race_results": ("races", "constructors", "drivers", "results"),
}

PRESENTATION_COLUMNS = {
    "race_results": pres.RACE_RESULTS_COLUMNS,
    "driver_standings": pres.DRIVER_STANDINGS_COLUMNS,
    "constructor_standings": pres.CONSTRUCTOR_STANDINGS_COLUMNS,
    "calculated_race_results": pres.CALCULATED_COLUMNS,
}


def read_presentation(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    return spark.table(layers.presentation(name)).select(*PRESENTATION_COLUMNS[name])


def _batch_results(spark: SparkSession, layers: Layers, dates: Sequence[str]) -> DataFrame:
    """The stored results rows of each drop in the batch, before any other drop replaced them."""
    return spark.table(layers.processed("results_batch")).where(F.col(FILE_DATE).isin(list(dates))).select(*columns_of("results"))


def _dims(spark: SparkSession, layers: Layers, dates: Sequence[str], source: DropSource | None,
          *datasets: str) -> list[DataFrame]:
    """Dimensions as each drop of the batch delivered them or, without a source, as stored."""
    if source is None:
        return [read_processed(spark, layers, d) for d in datasets]
    return [delivered(d, source, dates) for d in datasets]


def race_results_step(spark: SparkSession, layers: Layers, dates: Sequence[str],
                      source: DropSource | None = None) -> LoadOutcome:
    """Upsert the batch's results, joined to the dimensions of their own drop, into race_results.

    The joined and flagged rows are staged once; the quarantine and the
    upsert source both read the staged table.
    """
    layers.ensure(spark)
    dims = _dims(spark, layers, dates, source, "races", "circuits", "drivers", "constructors")
    rows = pres.race_results_rows(_batch_results(spark, layers, dates), *dims, layers.clock)
    stage = layers.presentation("_race_results_batch")
    tables.replace_table(with_race_group(pres.race_results_flag(rows, ranges=True), layers.race_group_size), stage)
    try:
        flagged = spark.table(stage)
        quarantine = layers.presentation("quarantine_race_results")
        tables.overwrite_partitions(spark, flagged.where(F.col(REASON).isNotNull()).drop(LATEST, FIRST), quarantine,
                                    FILE_DATE)
        n_rejected = spark.table(quarantine).where(F.col(FILE_DATE).isin(list(dates))).count()
        accepted = flagged.where(F.col(REASON).isNull()).drop(REASON)
        tables.merge_versions(spark, accepted, layers.presentation("race_results"), pres.RACE_RESULTS_KEY, FILE_DATE, dates, RACE_GROUP,
                              "race_id")
    finally:
        # The staged rows were written by this step.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
    return LoadOutcome("race_results", spark.table(layers.presentation("race_results")).count(), n_rejected)


def touched_seasons(spark: SparkSession, layers: Layers, dates: Sequence[str], source: DropSource | None = None) -> list[int]:
    """Seasons of the races that the drops name, as the races or stored race results give them."""
    named = (source.read("results", dates).select(F.col("raceId").alias("race_id")) if source
             else _batch_results(spark, layers, dates).select("race_id")).distinct()
    known = [spark.table(t).select("race_id", "race_year") for t in (layers.processed("races"), layers.presentation("race_results"))]
    seasons = known[0].union(known[1]).join(named, "race_id").where("race_year IS NOT NULL").select("race_year").distinct()
    return [r[0] for r in seasons.collect()]  # one value a season


def standings_step(spark: SparkSession, layers: Layers, dates: Sequence[str], kind: str,
                   source: DropSource | None = None) -> LoadOutcome:
    """Recompute every season the batch touched and replace it in a standings table."""
    table = layers.presentation(kind)
    seasons = touched_seasons(spark, layers, dates, source)
    rr = read_presentation(spark, layers, "race_results").where(F.col("race_year").isin(seasons))
    df = pres.driver_standings(rr) if kind == "driver_standings" else pres.constructor_standings(rr)
    if tables.table_exists(spark, table):
        tables.replace_slice(spark, df, table, "race_year", seasons)
    else:
        tables.replace_table(df, table, "race_year")
    return LoadOutcome(kind, spark.table(table).count())


def _merge_scores(spark: SparkSession, layers: Layers, staged: DataFrame, dates: Sequence[str]) -> None:
    """Bring the scored finishes up to date with the scored rows of some drops, in place of what these held before.

    Every drop's scored rows are kept, since a finish takes its names from the first drop that scored it and its
    place and points from the last.
    """
    table, by_drop = layers.presentation("calculated_race_results"), layers.presentation("scored_by_drop")
    tables.create_table_if_absent(spark, table, pres.CALCULATED_DDL + f", {RACE_GROUP} BIGINT", [RACE_GROUP])
    if not tables.table_exists(spark, by_drop):
        tables.replace_table(staged.limit(0), by_drop, RACE_GROUP)
    stored, own = spark.table(by_drop), F.col(FILE_DATE).isin(list(dates))
    touched = [r[0] for r in staged.select(RACE_GROUP).union(stored.where(own).select(RACE_GROUP)).distinct().collect()]
    if not touched:
        return
    here = F.col(RACE_GROUP).isin(touched)  # at most one a partition
    scored, batch = layers.presentation("_scored_batch"), layers.presentation("_calculated_batch")
    tables.replace_table(stored.where(here & ~own).unionByName(staged), scored)
    try:
        versions, stamp = spark.table(scored), load_time(layers.clock)
        before = spark.table(table).where(here).select(*pres.CALCULATED_KEY, F.col("created_date").alias("_created"), F.col("updated_date").alias("_updated"))
        came = versions.where(own).select(*pres.CALCULATED_KEY).distinct().withColumn("_came", F.lit(True))
        now = (with_race_group(pres.calculated_after(versions, layers.clock), layers.race_group_size)
               .join(before, pres.CALCULATED_KEY, "left").join(came, pres.CALCULATED_KEY, "left"))
        # Rows of keys that this batch does not hold keep their audit times.
        matched = F.col("_created").isNotNull() | F.col("updated_date").isNotNull()
        updated = F.when(F.col("_came"), F.when(matched, stamp)).otherwise(F.col("_updated"))
        tables.replace_table(now.withColumn("created_date", F.coalesce("_created", "created_date")).withColumn("updated_date", updated)
                             .drop("_created", "_updated", "_came"), batch)
        tables.replace_slice(spark, versions, by_drop, RACE_GROUP, touched)
        tables.replace_slice(spark, spark.table(batch), table, RACE_GROUP, touched)
    finally:
        # Both tables were written above in this call.
        for name in (scored, batch):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def calculated_step(spark: SparkSession, layers: Layers, dates: Sequence[str],
                    source: DropSource | None = None) -> tuple[LoadOutcome, int]:
    """Merge the batch's scored top-ten finishes; returns the staged row count too."""
    staged = with_race_group(pres.scored_rows(_batch_results(spark, layers, dates), *_dims(
        spark, layers, dates, source, "races", "drivers", "constructors")), layers.race_group_size)
    _merge_scores(spark, layers, staged, dates)
    table = layers.presentation("calculated_race_results")
    return LoadOutcome("calculated_race_results", spark.table(table).count()), staged.count()


# --------------------------------------------------------------------------
# Load log


def _log_table(layers: Layers) -> str:
    return layers.processed("load_log")


def record(spark: SparkSession, layers: Layers, dates: Sequence[str], step: str, outcomes: list[LoadOutcome]) -> None:
    """Append one log row per drop for a completed step, with the tables it brought up to date."""
    detail = "; ".join(f"{o.table_name}={o.row_count}" + (f" quarantined={o.quarantined}" if o.quarantined else "")
                       + (f" error={o.error}" if o.error else "") for o in outcomes)
    done = [o.table_name for o in outcomes if o.table_name in TABLES and not o.error]
    rows = [(d, step, done, detail) for d in dates]
    df = spark.createDataFrame(rows, "file_date string, step string, tables array<string>, detail string") \
        .withColumn("completed_at", F.current_timestamp())
    df.write.mode("append").format("parquet").saveAsTable(_log_table(layers))


WITHDRAWN = "withdrawn"


def _withdrawals(log: DataFrame) -> DataFrame:
    """When each drop was last withdrawn."""
    return log.where(F.col("step") == WITHDRAWN).groupBy(FILE_DATE).agg(F.max("completed_at").alias("withdrawn_at"))


def applied_drops(spark: SparkSession, layers: Layers, names: Sequence[str] = TABLES) -> set[str]:
    """Drops that are recorded as applied to every one of the tables, since they were last withdrawn."""
    if not tables.table_exists(spark, _log_table(layers)):
        return set()
    log = spark.table(_log_table(layers))
    valid = log.join(_withdrawals(log), FILE_DATE, "left").where("withdrawn_at IS NULL OR completed_at > withdrawn_at")
    done = (valid.select(FILE_DATE, F.explode("tables").alias("name"))
            .where(F.col("name").isin(list(names))).groupBy(FILE_DATE).agg(F.countDistinct("name").alias("n"))
            .where(F.col("n") == len(names)))
    return {r[0] for r in done.collect()}


def withdrawn_drops(spark: SparkSession, layers: Layers) -> set[str]:
    """Drops that were withdrawn and not sent again since."""
    if not tables.table_exists(spark, _log_table(layers)):
        return set()
    log = spark.table(_log_table(layers))
    last = log.groupBy(FILE_DATE).agg(F.max("completed_at").alias("last")).join(_withdrawals(log), FILE_DATE)
    return {r[0] for r in last.where("last = withdrawn_at").collect()}


def withdraw_drop(spark: SparkSession, layers: Layers, source: DropSource, drop: str) -> None:
    """Take one drop back out of every table, as though its fact rows had never arrived.

    Values that it had corrected return to their earlier version, values that a later drop corrected stay, and rows
    that only this drop sent disappear. Later refreshes skip the drop; ``apply_drops`` brings it back. Every step can
    be repeated, so a withdrawal that stopped is simply run again.
    """
    for dataset in FACTS:
        withdraw_fact(spark, layers, dataset, drop)
    table = layers.presentation("race_results")
    tables.merge_versions(spark, spark.table(table).limit(0), table, pres.RACE_RESULTS_KEY, FILE_DATE, [drop], RACE_GROUP,
                          "race_id")
    tables.drop_partitions(spark, layers.presentation("quarantine_race_results"), FILE_DATE, [drop])
    for kind in ("driver_standings", "constructor_standings"):
        standings_step(spark, layers, [drop], kind, source)
    _merge_scores(spark, layers, spark.table(layers.presentation("scored_by_drop")).limit(0), [drop])
    record(spark, layers, [drop], WITHDRAWN, [])


def apply_drops(spark: SparkSession, layers: Layers, source: DropSource, dates: Sequence[str],
                steps: Sequence[str] = STEPS, datasets: Sequence[str] = DATASETS) -> list[LoadOutcome]:
    """Apply a batch of drops through the chosen steps, recording each completed step.

    ``datasets`` limits the ingest to what the steps need; presentation tables need ``RESULT_DATASETS``.
    """
    dates = sorted(dates)
    layers.ensure(spark)
    outcomes: list[LoadOutcome] = []
    with tables.small_tasks(spark):
        if "ingest" in steps:
            loaded = load_drops(spark, layers, source, dates, datasets)
            failed = [o for o in loaded if o.error]
            outcomes += loaded
            if failed:
                raise RuntimeError("ingest failed: " + "; ".join(f"{o.table_name}: {o.error}" for o in failed))
            record(spark, layers, dates, "ingest", loaded)
        if "race_results" in steps:
            o = race_results_step(spark, layers, dates, source)
            outcomes.append(o)
            record(spark, layers, dates, "race_results", [o])
        for kind in ("driver_standings", "constructor_standings"):
            if kind in steps:
                o = standings_step(spark, layers, dates, kind, source)
                outcomes.append(o)
                record(spark, layers, dates, kind, [o])
        if "calculated_race_results" in steps:
            o, staged = calculated_step(spark, layers, dates, source)
            outcomes.append(o)
            record(spark, layers, dates, "calculated_race_results",
                   [LoadOutcome("staged", staged), o])
    return outcomes


def table_sizes(spark: SparkSession, layers: Layers, names: Sequence[str] = TABLES) -> DataFrame:
    """Rows stored in each of the tables."""
    rows = []
    for t in names:
        name = layers.processed(t) if t in DATASETS else layers.presentation(t)
        rows.append((t, spark.table(name).count() if tables.table_exists(spark, name) else 0))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_all_drops(spark: SparkSession, layers: Layers, source: DropSource,
                      batch_size: int | None = None, upto: str | None = None,
                      names: Sequence[str] = TABLES) -> DataFrame:
    """Apply every drop not yet applied to the named tables, oldest first, and report their sizes.

    Resumes a refresh that stopped part-way: a drop counts as applied to a table
    only when its step is logged, and every step is safe to repeat. Tables left
    out are neither read nor changed; a later refresh brings them up to date.
    """
    all_dates = [d for d in source.drop_dates() if upto is None or d <= upto]
    done = applied_drops(spark, layers, names) | withdrawn_drops(spark, layers)
    steps = ["ingest", *(t for t in PRESENTATION if t in names)]
    pending = [d for d in all_dates if d not in done]
    size = batch_size or max(len(pending), 1)
    for i in range(0, len(pending), size):
        apply_drops(spark, layers, source, pending[i:i + size], steps, [t for t in DATASETS if t in names])
    return table_sizes(spark, layers, names)


def refresh_table(spark: SparkSession, layers: Layers, source: DropSource, name: str, upto: str | None = None) -> DataFrame:
    """Bring one presentation table and the tables it is built from up to date; rows stored in each."""
    return refresh_all_drops(spark, layers, source, upto=upto, names=(*BUILT_FROM[name], name))


def publish_reports(spark: SparkSession, layers: Layers, source: DropSource) -> DataFrame:
    """Store every dominance report as a table of its own name; rows and total points of each.

    The reports read the stored scored finishes, which are brought up to date first.
    """
    refresh_table(spark, layers, source, "calculated_race_results")
    scored = read_presentation(spark, layers, "calculated_race_results")
    rows = []
    for name, report in reports.REPORTS.items():
        table = layers.presentation(name)
        tables.replace_table(report(scored), table)
        rows.append((name, *spark.table(table).agg(F.count("*"), F.coalesce(F.sum("total_points"), F.lit(0))).first()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint, total_points bigint")


def full_reload(spark: SparkSession, layers: Layers, source: DropSource,
                batch_size: int | None = None) -> DataFrame:
    """Drop the processed and presentation layers, then replay every drop."""
    layers.drop_all(spark)
    layers.ensure(spark)
    return refresh_all_drops(spark, layers, source, batch_size)


def results_partition_reload(spark: SparkSession, layers: Layers, source: DropSource,
                             dates: Sequence[str]) -> DataFrame:
    """Load result drops by replacing whole race partitions instead of upserting.

    Each drop replaces every stored row of the races it names with its own
    rows for them; no de-duplication. Over several drops, a race therefore
    holds the rows of the latest drop that named it, which one aggregation
    and one join find in a single pass. Races are stored in groups, as a folder
    for each would take longer to write than its rows; groups without a race of
    these drops keep their files. Rows without a race id (broken lines)
    are set aside in a quarantine table.
    """
    from paddock.plans.ingest import to_processed

    layers.ensure(spark)
    table = layers.processed("results_by_race")
    batch = source.read("results", sorted(dates))
    set_aside = batch.where(F.col("raceId").isNull()).withColumn(REASON, F.lit("null_key"))
    tables.overwrite_partitions(spark, set_aside.withColumn("quarantined_at", load_time(layers.clock)),
                                layers.processed("quarantine_results_by_race"), FILE_DATE)
    raw = batch.where(F.col("raceId").isNotNull())
    newest = raw.groupBy("raceId").agg(F.max(FILE_DATE).alias("_newest"))
    rows = (raw.join(newest, "raceId").where(F.col(FILE_DATE) == F.col("_newest")).drop("_newest"))
    df = with_race_group(to_processed("results", rows, layers.data_source, clock=layers.clock), layers.race_group_size)
    tables.upsert(spark, df, table, ["race_id"], RACE_GROUP, allow_repeated_keys=True, check=False)
    return spark.table(table).select(*columns_of("results"))


# ---------------------------------------------------------------------------
# Table sizes after every drop, stated in SQL over the raw tables.

TABLE_SIZES_SQL = sql_with(
    RESULTS_BY_DROP_SQL, CURRENT_RESULTS_SQL, CURRENT_LAP_TIMES_SQL, CURRENT_PIT_STOPS_SQL, CURRENT_QUALIFYING_SQL,
    DIMENSIONS_SQL, RACE_RESULTS_AFTER_SQL, CALCULATED_AFTER_SQL, body="""
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits WHERE circuitId IS NOT NULL
UNION ALL SELECT 'races', count(*) FROM races WHERE raceId IS NOT NULL
UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE constructorId IS NOT NULL
UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE driverId IS NOT NULL
UNION ALL SELECT 'results', count(*) FROM current_results
UNION ALL SELECT 'pit_stops', count(*) FROM current_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM current_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM current_qualifying
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'driver_standings', count(*) FROM (
  SELECT DISTINCT race_year, driver_name, driver_nationality FROM race_results)
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT race_year, team FROM race_results)
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated""")

PROCESSED_SIZES_SQL = f"""
SELECT * FROM ({TABLE_SIZES_SQL})
WHERE table_name IN ('circuits', 'races', 'constructors', 'drivers', 'results', 'pit_stops', 'lap_times',
                     'qualifying')"""

DIMENSION_SIZES_SQL = f"""
SELECT * FROM ({TABLE_SIZES_SQL}) WHERE table_name IN ('circuits', 'races', 'constructors', 'drivers')"""

RAW_DROP_SIZES_SQL = sql_with(LATEST_DROP_SQL, body="""
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(*) FROM results WHERE file_date = (SELECT file_date FROM latest_drop)
UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops WHERE file_date = (SELECT file_date FROM latest_drop)
UNION ALL SELECT 'lap_times', count(*) FROM lap_times WHERE file_date = (SELECT file_date FROM latest_drop)
UNION ALL SELECT 'qualifying', count(*) FROM qualifying WHERE file_date = (SELECT file_date FROM latest_drop)""")

DRIVER_STANDINGS_SIZES_SQL = f"""
SELECT * FROM ({TABLE_SIZES_SQL})
WHERE table_name IN ('circuits', 'races', 'constructors', 'drivers', 'results', 'race_results', 'driver_standings')"""
