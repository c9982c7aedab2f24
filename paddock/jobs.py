"""Runnable jobs: one function per report or maintenance task.

Each job takes a Spark session and the folder holding the raw tables
(``<folder>/<dataset>.parquet``, facts carrying ``file_date``), plus optional
parameters, and returns a DataFrame. Read-only reports run on the full
recomputation (``Snapshot``); jobs that maintain tables build a store and
return what it holds.

Stores live under the shared folder the session names in
``spark.checkpoint.dir`` or, when that is unset, under the session's
warehouse folder; each job run gets its own databases there.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import analytics, audit, ingest, laps, pipeline, presentation, racecraft, reports
from paddock.plans.current import Snapshot
from paddock.plans.ingest import Layers
from paddock.session import checkpoint_root
from paddock.sources import catalog
from paddock.sources.raw import TableDrops
from paddock.sources.schemas import FACTS

log = logging.getLogger(__name__)


def store_root(spark: SparkSession) -> str:
    """A fresh folder for one run's store, under the session's shared storage."""
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/paddock-store-{uuid.uuid4().hex[:12]}"


def new_layers(spark: SparkSession, data_source: str = "", **kw) -> Layers:
    tag = uuid.uuid4().hex[:10]
    return Layers(root=store_root(spark), prefix=f"racing_{tag}", data_source=data_source, **kw)


def _source(spark: SparkSession, tables_dir: str) -> TableDrops:
    return TableDrops.in_folder(spark, tables_dir)


def _upto(source: TableDrops, d: str | None) -> str:
    return d or source.drop_dates()[-1]


def snapshot(spark: SparkSession, tables_dir: str, upto: str | None = None, data_source: str = "") -> Snapshot:
    return Snapshot(_source(spark, tables_dir), upto, data_source)


def _calendar(s: Snapshot) -> DataFrame:
    return analytics.race_calendar(s.raw("races"))


# Ingest -------------------------------------------------------------------

def _ingest_dimension(spark, tables_dir, dataset, d=None, data_source=""):
    src = _source(spark, tables_dir)
    layers = new_layers(spark, data_source)
    ingest.load_dimension(spark, layers, src, dataset, _upto(src, d))
    return ingest.read_processed(spark, layers, dataset)


def _ingest_fact(spark, tables_dir, dataset, d=None, data_source=""):
    src = _source(spark, tables_dir)
    upto = _upto(src, d)
    layers = new_layers(spark, data_source)
    ingest.load_fact(spark, layers, src, dataset, [x for x in src.drop_dates() if x <= upto])
    return ingest.read_processed(spark, layers, dataset)


def ingest_circuits(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Processed circuits after loading drop ``d`` (default: the latest)."""
    return _ingest_dimension(spark, tables_dir, "circuits", d, data_source)


def ingest_races(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Processed races (with start timestamps, partitioned by season) after drop ``d``."""
    return _ingest_dimension(spark, tables_dir, "races", d, data_source)


def ingest_constructors(spark: SparkSession, tables_dir: str, d: str | None = None,
                        data_source: str = "") -> DataFrame:
    """Processed constructors after drop ``d``."""
    return _ingest_dimension(spark, tables_dir, "constructors", d, data_source)


def ingest_drivers(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Processed drivers, names flattened, after drop ``d``."""
    return _ingest_dimension(spark, tables_dir, "drivers", d, data_source)


def ingest_results(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Processed results after upserting every drop up to ``d``, oldest first."""
    return _ingest_fact(spark, tables_dir, "results", d, data_source)


def ingest_pit_stops(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Processed pit stops after upserting every drop up to ``d``."""
    return _ingest_fact(spark, tables_dir, "pit_stops", d, data_source)


def ingest_lap_times(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Processed lap times after upserting every drop up to ``d``."""
    return _ingest_fact(spark, tables_dir, "lap_times", d, data_source)


def ingest_qualifying(spark: SparkSession, tables_dir: str, d: str | None = None,
                      data_source: str = "") -> DataFrame:
    """Processed qualifying after upserting every drop up to ``d``."""
    return _ingest_fact(spark, tables_dir, "qualifying", d, data_source)


def ingest_drop(spark: SparkSession, tables_dir: str, d: str | None = None, data_source: str = "") -> DataFrame:
    """Load drop ``d`` after all earlier ones into the eight processed tables; rows per table.

    A table of which any drop failed to load has -1 rows; errors and quarantined rows are in the load log.
    """
    src = _source(spark, tables_dir)
    upto = _upto(src, d)
    layers = new_layers(spark, data_source)
    earlier = [x for x in src.drop_dates() if x < upto]
    failed = set()
    if earlier:
        # Dimension snapshots are replaced in full by drop d, so only the facts
        # of earlier drops need loading first.
        before = ingest.load_drops(spark, layers, src, earlier, datasets=FACTS)
        pipeline.record(spark, layers, [earlier[-1]], "earlier facts", before)
        failed = {o.table_name for o in before if o.error}
    outcomes = ingest.load_drops(spark, layers, src, [upto])
    pipeline.record(spark, layers, [upto], "ingest", outcomes)
    failed |= {o.table_name for o in outcomes if o.error}
    for name in sorted(failed):
        log.warning("%s was not loaded in full; see the load log", name)
    return spark.createDataFrame([(o.table_name, -1 if o.table_name in failed else o.row_count) for o in outcomes],
                                 "table_name string, row_count bigint")


def register_raw_tables(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Register drop ``d`` of the raw datasets in a raw database; rows readable per table."""
    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    return catalog.register_raw_tables(spark, src, layers.raw_db, _upto(src, d), layers.location(layers.raw_db))


# Presentation (stored) -----------------------------------------------------

def _refreshed(spark, tables_dir, name, d=None):
    layers = new_layers(spark)
    pipeline.refresh_table(spark, layers, _source(spark, tables_dir), name, d)
    return pipeline.read_presentation(spark, layers, name)


def race_results(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """race_results after applying every drop up to ``d``."""
    return _refreshed(spark, tables_dir, "race_results", d)


def driver_standings(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Stored driver standings after every drop up to ``d``."""
    return _refreshed(spark, tables_dir, "driver_standings", d)


def constructor_standings(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Stored constructor standings after every drop up to ``d``."""
    return _refreshed(spark, tables_dir, "constructor_standings", d)


def calculated_race_results(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Stored scored top-ten finishes after every drop up to ``d``."""
    return _refreshed(spark, tables_dir, "calculated_race_results", d)


def refresh_all_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every drop not yet applied, oldest first; rows stored per table."""
    src = _source(spark, tables_dir)
    return pipeline.refresh_all_drops(spark, new_layers(spark), src)


def refresh_presentation_table(spark: SparkSession, tables_dir: str, t: str = "driver_standings") -> DataFrame:
    """Apply every drop to presentation table ``t`` and the tables it is built from only; rows stored in each."""
    return pipeline.refresh_table(spark, new_layers(spark), _source(spark, tables_dir), t)


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ten dominance reports as tables for dashboards; rows and total points of each."""
    return pipeline.publish_reports(spark, new_layers(spark), _source(spark, tables_dir))


def full_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty both layers, replay every drop; rows stored per table."""
    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, src)
    return pipeline.full_reload(spark, layers, src)


def resume_after_stop(spark: SparkSession, tables_dir: str, k: str | None = None,
                      completed_steps: tuple[str, ...] = ("ingest", "race_results")) -> DataFrame:
    """Resume a refresh that stopped inside drop ``k`` after ``completed_steps``.

    The stopped run is reproduced first: all drops before ``k`` applied, then
    only the given steps of ``k``. The refresh then resumes at ``k``.
    """
    src = _source(spark, tables_dir)
    dates = src.drop_dates()
    k = k or dates[len(dates) // 2]
    layers = new_layers(spark)
    earlier = [x for x in dates if x < k]
    if earlier:
        pipeline.apply_drops(spark, layers, src, earlier)
    pipeline.apply_drops(spark, layers, src, [k], steps=completed_steps)
    return pipeline.refresh_all_drops(spark, layers, src)


def withdraw_drop(spark: SparkSession, tables_dir: str, k: str | None = None) -> DataFrame:
    """race_results after every drop was applied and drop ``k`` (default: the second with results) taken back out of all tables."""
    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    first_two = src.read("results").select("file_date").distinct().orderBy("file_date").limit(2).collect()
    pipeline.refresh_all_drops(spark, layers, src)
    pipeline.withdraw_drop(spark, layers, src, k or first_two[-1][0])
    return pipeline.read_presentation(spark, layers, "race_results").select(
        "driver_name", "race_id", "race_year", "team", "position", "points", "file_date")


def load_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each drop's load into each processed table went: rows read, applied, set aside and stored, and the outcome."""
    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    failed = [o for o in ingest.load_drops(spark, layers, src, src.drop_dates()) if o.error]
    for o in failed:
        log.warning("%s was not loaded in full: %s", o.table_name, o.error)
    return ingest.load_outcomes(spark, layers).drop("error")


def results_partition_reload(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Results loaded drop by drop by replacing whole race partitions."""
    src = _source(spark, tables_dir)
    upto = _upto(src, d)
    layers = new_layers(spark)
    return pipeline.results_partition_reload(spark, layers, src, [x for x in src.drop_dates() if x <= upto])


def calculated_race_results_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild scored finishes from all current results as a new Parquet table."""
    from paddock.operators import tables

    s = snapshot(spark, tables_dir)
    layers = new_layers(spark)
    layers.ensure(spark)
    name = layers.presentation("calculated_race_results_rebuilt")
    tables.replace_table(presentation.calculated_rebuild(s.results, s.races, s.drivers, s.constructors), name)
    return spark.table(name)


def race_results_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace race_results in full with a recomputation from current processed tables."""
    from paddock.operators import tables

    s = snapshot(spark, tables_dir)
    layers = new_layers(spark)
    layers.ensure(spark)
    name = layers.presentation("race_results")
    df = presentation.race_results_rebuild(s.results, s.races, s.circuits, s.drivers, s.constructors)
    tables.replace_table(ingest.with_race_group(df, layers.race_group_size), name, ingest.RACE_GROUP)
    return pipeline.read_presentation(spark, layers, "race_results")


def affected_seasons(spark: SparkSession, tables_dir: str, d: str | None = None) -> DataFrame:
    """Seasons that drop ``d`` touched in race_results."""
    s = snapshot(spark, tables_dir, d)
    return presentation.affected_seasons(s.race_results, s.drop_date)


# Reports -------------------------------------------------------------------

def dominant_drivers_all_time(spark, tables_dir, m: int = reports.DRIVER_MIN_RACES):
    """Drivers of all time by mean top-ten score, at least ``m`` scored finishes."""
    return reports.dominance(snapshot(spark, tables_dir).calculated_race_results, "driver_name", m)


def dominant_drivers_2011_2020(spark, tables_dir, m: int = reports.DRIVER_MIN_RACES):
    """Dominant drivers over the 2011-2020 seasons."""
    return reports.dominance(snapshot(spark, tables_dir).calculated_race_results, "driver_name", m, (2011, 2020))


def dominant_drivers_2001_2010(spark, tables_dir, m: int = reports.DRIVER_MIN_RACES):
    """Dominant drivers over the 2001-2010 seasons."""
    return reports.dominance(snapshot(spark, tables_dir).calculated_race_results, "driver_name", m, (2001, 2010))


def dominant_teams_all_time(spark, tables_dir, m: int = reports.TEAM_MIN_RACES):
    """Teams of all time by mean top-ten score per car, at least ``m`` scored finishes."""
    return reports.dominance(snapshot(spark, tables_dir).calculated_race_results, "team_name", m)


def dominant_teams_2011_2020(spark, tables_dir, m: int = reports.TEAM_MIN_RACES):
    """Dominant teams over the 2011-2020 seasons."""
    return reports.dominance(snapshot(spark, tables_dir).calculated_race_results, "team_name", m, (2011, 2020))


def dominant_teams_2001_2011(spark, tables_dir, m: int = reports.TEAM_MIN_RACES):
    """Dominant teams over the 2001-2011 seasons."""
    return reports.dominance(snapshot(spark, tables_dir).calculated_race_results, "team_name", m, (2001, 2011))


def ranked_dominant_drivers(spark, tables_dir, m: int = reports.DRIVER_MIN_RACES,
                            view: str | None = "dominant_drivers_ranked"):
    """All-time dominant drivers with their rank by mean score, also named as a session view for charts."""
    df = reports.ranked_dominance(snapshot(spark, tables_dir).calculated_race_results, "driver_name", m,
                                  "driver_rank")
    if view:
        df.createOrReplaceTempView(view)
    return df


def ranked_dominant_teams(spark, tables_dir, m: int = reports.TEAM_MIN_RACES,
                          view: str | None = "dominant_teams_ranked"):
    """All-time dominant teams with their rank by mean score per car, also named as a session view."""
    df = reports.ranked_dominance(snapshot(spark, tables_dir).calculated_race_results, "team_name", m,
                                  "team_rank")
    if view:
        df.createOrReplaceTempView(view)
    return df


def dominant_driver_yearly_trend(spark, tables_dir, m: int = reports.DRIVER_MIN_RACES,
                                 k: int = reports.DRIVER_TOP_K):
    """Season figures of the all-time top-k dominant drivers."""
    return reports.yearly_trend(snapshot(spark, tables_dir).calculated_race_results, "driver_name", m, k)


def dominant_team_yearly_trend(spark, tables_dir, m: int = reports.TEAM_MIN_RACES, k: int = reports.TEAM_TOP_K):
    """Season figures of the all-time top-k dominant teams."""
    return reports.yearly_trend(snapshot(spark, tables_dir).calculated_race_results, "team_name", m, k)


# Analytics -----------------------------------------------------------------

def race_winners(spark, tables_dir):
    """Each race's winner with season, round, driver and team."""
    s = snapshot(spark, tables_dir)
    return analytics.race_winners(s.results, _calendar(s), s.drivers, s.constructors)


def season_champions(spark, tables_dir):
    """Each season's drivers' champion, ties all listed."""
    return analytics.champions(snapshot(spark, tables_dir).driver_standings,
                               ["race_year", "driver_name", "driver_nationality", "total_points", "wins"])


def constructor_champions(spark, tables_dir):
    """Each season's constructors' champion, ties all listed."""
    return analytics.champions(snapshot(spark, tables_dir).constructor_standings,
                               ["race_year", "team", "total_points", "wins"])


def driver_career_summary(spark, tables_dir):
    """Career totals per driver."""
    s = snapshot(spark, tables_dir)
    return analytics.driver_career_summary(s.results, _calendar(s), s.drivers)


def team_season_summary(spark, tables_dir):
    """Per season and constructor id: entries, wins, podiums, retirements and points."""
    s = snapshot(spark, tables_dir)
    return analytics.team_season_summary(s.results, _calendar(s), s.constructors)


def standings_progression(spark, tables_dir):
    """Running season points and wins per driver, race by race."""
    s = snapshot(spark, tables_dir)
    return analytics.standings_progression(s.results, _calendar(s))


def positions_gained(spark, tables_dir):
    """Places gained from grid to finish per driver and season."""
    s = snapshot(spark, tables_dir)
    return analytics.positions_gained(s.results, _calendar(s))


def pole_positions(spark, tables_dir):
    """Poles and front-row starts per driver and season."""
    s = snapshot(spark, tables_dir)
    return analytics.pole_positions(s.qualifying, _calendar(s))


def hat_tricks(spark, tables_dir):
    """Races won from pole with the fastest lap."""
    s = snapshot(spark, tables_dir)
    return analytics.hat_tricks(s.results, s.qualifying, _calendar(s))


def circuit_lap_records(spark, tables_dir):
    """Fastest recorded lap at each circuit."""
    s = snapshot(spark, tables_dir)
    return analytics.circuit_lap_records(s.lap_times, _calendar(s), s.circuits)


def nationality_points(spark, tables_dir):
    """Points and wins per driver nationality and season."""
    return analytics.nationality_points(snapshot(spark, tables_dir).race_results)


def driver_season_teams(spark, tables_dir):
    """Teams per driver and season with first and last race."""
    s = snapshot(spark, tables_dir)
    return analytics.driver_season_teams(s.results, _calendar(s))


def season_calendar(spark, tables_dir):
    """Every race with its circuit and the raw fact rows that arrived for it."""
    s = snapshot(spark, tables_dir)
    return analytics.season_calendar(s.raw("races"), s.circuits, s.raw("results"), s.raw("lap_times"),
                                     s.raw("pit_stops"))


def teammate_head_to_head(spark, tables_dir):
    """Season head-to-head between teammates."""
    s = snapshot(spark, tables_dir)
    return analytics.teammate_head_to_head(s.results, _calendar(s))


def circuit_winners(spark, tables_dir):
    """Wins per driver at each circuit."""
    s = snapshot(spark, tables_dir)
    return analytics.circuit_winners(s.results, _calendar(s))


def winning_margins(spark, tables_dir):
    """Gap between winner and runner-up."""
    return analytics.winning_margins(snapshot(spark, tables_dir).results)


def namesakes(spark, tables_dir):
    """Driver and team names shared by several ids."""
    s = snapshot(spark, tables_dir)
    return analytics.namesakes(s.raw("drivers"), s.constructors)


def qualifying_gaps(spark, tables_dir):
    """Best qualifying time per entry and gap to pole."""
    return analytics.qualifying_gaps(snapshot(spark, tables_dir).qualifying)


def approx_distinct_drivers_per_season(spark, tables_dir):
    """Estimated distinct starters per season."""
    s = snapshot(spark, tables_dir)
    return analytics.approx_distinct_drivers_per_season(s.results, _calendar(s))


def lap_time_stats(spark, tables_dir):
    """Lap counts and times per race and driver."""
    return laps.lap_time_stats(snapshot(spark, tables_dir).lap_times)


def race_fastest_laps(spark, tables_dir):
    """The fastest lap of every race."""
    return laps.race_fastest_laps(snapshot(spark, tables_dir).lap_times)


def laps_led(spark, tables_dir):
    """Laps led per race and driver."""
    return laps.laps_led(snapshot(spark, tables_dir).lap_times)


def lap_position_changes(spark, tables_dir):
    """Places won and lost lap to lap."""
    return laps.lap_position_changes(snapshot(spark, tables_dir).lap_times)


def pit_stop_summary(spark, tables_dir):
    """Pit stops per race and driver."""
    return laps.pit_stop_summary(snapshot(spark, tables_dir).pit_stops)


def team_pit_stop_speed(spark, tables_dir):
    """Fastest and mean stop per team and season."""
    s = snapshot(spark, tables_dir)
    return laps.team_pit_stop_speed(s.pit_stops, s.results, _calendar(s))


def approx_lap_time_quantiles(spark, tables_dir):
    """Approximate median and 90th-percentile lap time per race."""
    return laps.approx_lap_time_quantiles(snapshot(spark, tables_dir).lap_times)


# Audit ---------------------------------------------------------------------

def validate_drop(spark, tables_dir, d: str | None = None, threshold: audit.Threshold | None = None):
    """Checks of drop ``d`` per fact table, written to an audit table."""
    src = _source(spark, tables_dir)
    counts = audit.validate_drop(src, _upto(src, d))
    layers = new_layers(spark)
    layers.ensure(spark)
    table = layers.processed("drop_checks")
    for problem in audit.enforce(spark, counts, table, threshold or audit.Threshold(fail=False)):
        log.warning("drop %s exceeds the threshold: %s", _upto(src, d), problem)
    return spark.table(table).select("table_name", "check", "row_count")


def quarantine_results(spark, tables_dir):
    """Raw results rows set aside by the loads, with the reason; also stored as a table."""
    from paddock.operators import tables

    s = snapshot(spark, tables_dir)
    layers = new_layers(spark)
    layers.ensure(spark)
    name = layers.processed("quarantine_results")
    tables.replace_table(s.rejected("results"), name, "file_date")
    return spark.table(name).select("file_date", "resultId", "raceId", "driverId", "reason")


def orphan_facts(spark, tables_dir):
    """Fact rows referencing unknown dimensions."""
    return audit.orphan_facts(_source(spark, tables_dir))


def late_corrections(spark, tables_dir):
    """Results resent in later drops, first and latest versions."""
    return audit.late_corrections(snapshot(spark, tables_dir))


def drop_change_summary(spark, tables_dir):
    """Per drop: keys inserted, updated, unchanged and rows set aside."""
    return audit.drop_change_summary(snapshot(spark, tables_dir))


def load_audit_counts(spark, tables_dir):
    """Per drop: staged and stored scored rows."""
    return audit.load_audit_counts(snapshot(spark, tables_dir))


def stale_presentation_rows(spark, tables_dir):
    """Presentation keys left behind by merges."""
    return audit.stale_presentation_rows(snapshot(spark, tables_dir))


def lap_times_by_drop_pattern(spark, tables_dir, p: str = "2021-0*"):
    """Raw lap-time rows of the drops whose date matches wildcard ``p``."""
    return audit.lap_times_by_drop_pattern(_source(spark, tables_dir), p)


def export_processed_parquet(spark, tables_dir, d: str | None = None, data_source: str = "",
                             root: str | None = None):
    """Write the processed dimensions as plain Parquet folders; rows read back."""
    s = snapshot(spark, tables_dir, d, data_source)
    return audit.export_processed_parquet(spark, s, root or store_root(spark) + "/export")




# Streaming -----------------------------------------------------------------

def _checkpoint(layers: Layers, name: str) -> str:
    return f"{layers.root.rstrip('/')}/_checkpoints/{name}"


def stream_results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results kept current from the results rows read as a stream."""
    from paddock.streaming import drops

    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    drops.stream_results_upsert(spark, layers, src.paths["results"], _checkpoint(layers, "results"))
    return ingest.read_processed(spark, layers, "results")


def stream_driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings maintained from streamed results."""
    from paddock.streaming import drops

    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    drops.stream_driver_standings(spark, layers, src, src.paths["results"], _checkpoint(layers, "standings"))
    return pipeline.read_presentation(spark, layers, "driver_standings")


def stream_running_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest completed lap and running position per race and driver, from streamed lap times."""
    from paddock.streaming import drops

    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    drops.stream_running_order(spark, layers, src.paths["lap_times"], _checkpoint(layers, "running_order"))
    return spark.table(layers.presentation("running_order")).select(*drops.RUNNING_ORDER_COLUMNS)


def stream_drop_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every drop as it arrives on the fact streams; rows stored per table."""
    from paddock.streaming import drops

    src = _source(spark, tables_dir)
    layers = new_layers(spark)
    drops.stream_drop_arrivals(spark, layers, src, _checkpoint(layers, "arrivals"))
    return pipeline.table_sizes(spark, layers)


# Models --------------------------------------------------------------------

def starter_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is known of every starter before the race, and how the race ended."""
    from paddock.operators import tables
    from paddock.plans import models

    s = snapshot(spark, tables_dir)
    checks = spark.read.parquet(f"{tables_dir}/car_checks.parquet")
    # Stored, as a model reads them several times.
    layers = new_layers(spark)
    layers.ensure(spark)
    table = layers.presentation("starter_features")
    tables.replace_table(models.starter_features(s.results, _calendar(s), s.qualifying, checks), table)
    return spark.table(table)


def finish_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each starter of the seasons after 2020 is classified."""
    from paddock.plans import models

    return models.finish_probability(starter_features(spark, tables_dir)).select("result_id", "race_id", "p_finish")


def finish_position_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted finishing order of each starter of the seasons after 2020."""
    from paddock.plans import models

    return models.finish_order(starter_features(spark, tables_dir))


def driver_elo_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ratings after replaying every season's races in date order."""
    from paddock.plans import models

    s = snapshot(spark, tables_dir)
    layers = new_layers(spark)
    layers.ensure(spark)
    ratings = models.elo_ratings(spark, s.results, _calendar(s), layers.presentation("driver_ratings"))
    return models.rating_table(ratings, s.drivers)


# Further reports ------------------------------------------------------------

def circuit_retirement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of starters not classified per circuit and decade."""
    s = snapshot(spark, tables_dir)
    return analytics.circuit_retirement_rates(s.results, _calendar(s), s.circuits)


def teammate_qualifying_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season qualifying head-to-head between teammates."""
    s = snapshot(spark, tables_dir)
    return analytics.teammate_qualifying_head_to_head(s.qualifying, _calendar(s))


def normalised_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings re-scored on the all-era top-ten scale."""
    return analytics.normalised_standings(snapshot(spark, tables_dir).calculated_race_results)


def fastest_lap_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each circuit's lap record fell over the seasons."""
    s = snapshot(spark, tables_dir)
    return laps.fastest_lap_progression(s.lap_times, _calendar(s))


def race_gap_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap to the leader and to the car ahead after every lap."""
    return laps.race_gap_trace(snapshot(spark, tables_dir).lap_times)


def stint_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pace and tyre wear between pit stops."""
    s = snapshot(spark, tables_dir)
    return laps.stint_pace(s.lap_times, s.pit_stops)


def constructor_reliability_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each team's cars that were not classified, season by season."""
    s = snapshot(spark, tables_dir)
    return analytics.constructor_reliability_trend(s.results, _calendar(s), s.constructors)


def undercuts(spark: SparkSession, tables_dir: str, w: int = 5) -> DataFrame:
    """Places gained on a rival by stopping up to ``w`` laps earlier."""
    s = snapshot(spark, tables_dir)
    return racecraft.undercuts(s.lap_times, s.pit_stops, w)


def part_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each team's engines and gearboxes are to last, by the races they have run."""
    return racecraft.part_survival(snapshot(spark, tables_dir).results, spark.read.parquet(f"{tables_dir}/car_checks.parquet"))


def driver_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers by whom they beat in equal cars."""
    layers = new_layers(spark)
    layers.ensure(spark)
    return racecraft.driver_strength(snapshot(spark, tables_dir).results, layers.presentation("driver_strength"))


def driver_and_car_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each result is owed to the driver and how much to the car."""
    s = snapshot(spark, tables_dir)
    layers = new_layers(spark)
    layers.ensure(spark)
    return racecraft.driver_and_car_effects(s.results, s.races, layers.presentation("effects"))
