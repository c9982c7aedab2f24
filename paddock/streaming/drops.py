"""Streaming jobs: keep the store current as drops land, with Structured Streaming.

Every job reads raw rows as a file stream with the declared schema and
applies each micro-batch with ``foreachBatch`` through the same steps as the
batch jobs. A micro-batch may hold several drops; the steps apply them in
date order in effect, so the end state does not depend on how the stream was
cut into batches. Progress lives in two places that survive restarts: the
stream's checkpoint (which files were read) and the store's stream log
(which micro-batches were applied), so a batch replayed after a failure is
recognised and not applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import tables
from paddock.plans import ingest, pipeline
from paddock.plans.ingest import RACE_GROUP, Layers, with_race_group
from paddock.sources.raw import DropSource, TableDrops
from paddock.sources.schemas import DIMENSIONS, FACTS, FILE_DATE, raw_table_schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def fact_stream(spark: SparkSession, path: str, dataset: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of one fact dataset as a stream of the files landing at ``path``.

    ``path`` is a folder that new files arrive in, or one file (then its
    folder is watched for files of that name).
    """
    reader = spark.readStream.schema(raw_table_schema(dataset)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))


def _stream_log(layers: Layers) -> str:
    return layers.processed("stream_log")


def _applied(spark: SparkSession, layers: Layers, stream: str, batch_id: int) -> bool:
    log = _stream_log(layers)
    if not tables.table_exists(spark, log):
        return False
    return spark.table(log).where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).limit(1).count() > 0


def _mark(spark: SparkSession, layers: Layers, stream: str, batch_id: int, detail: str) -> None:
    spark.createDataFrame([(stream, batch_id, detail)], "stream string, batch_id long, detail string") \
        .withColumn("applied_at", F.current_timestamp()) \
        .write.mode("append").format("parquet").saveAsTable(_stream_log(layers))


def _run(stream_df: DataFrame, apply, checkpoint: str, available_now: bool = True):
    writer = stream_df.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _land(spark: SparkSession, layers: Layers, name: str, batch: DataFrame, batch_id: int) -> str:
    """Write a micro-batch as its own table and return the table's name.

    The micro-batch belongs to the stream's own session; once landed, every
    later step reads and writes through the job's session only, so no
    session holds a stale view of a table another one rewrote.
    """
    table = layers.processed(f"_landed_{name}_{batch_id}")
    batch.write.mode("overwrite").format("parquet").saveAsTable(table)
    return table


def _once(spark: SparkSession, layers: Layers, name: str, step):
    """A foreachBatch function that lands each micro-batch and applies ``step`` to it once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, layers, name, batch_id):
            return
        landed = _land(spark, layers, name, batch, batch_id)
        try:
            detail = step(spark.table(landed))
            _mark(spark, layers, name, batch_id, detail or "")
        finally:
            # The landed table was written above for this micro-batch only.
            spark.sql(f"DROP TABLE IF EXISTS {landed}")
    return apply


def _load_arrived(spark: SparkSession, layers: Layers, results_path: str, batch: DataFrame) -> tuple[ingest.LoadOutcome, list[str]]:
    """Load the results drops that a micro-batch names, with all their rows that have arrived, and list them.

    The rows of a drop may be cut into several micro-batches, but its rules look at the whole drop.
    """
    dates = sorted(r[0] for r in batch.select(FILE_DATE).distinct().collect())  # one row per drop
    arrived = spark.read.schema(raw_table_schema("results")).parquet(results_path).where(F.col(FILE_DATE).isin(dates))
    return ingest.load_fact_rows(spark, layers, "results", arrived, dates), dates


def stream_results_upsert(spark: SparkSession, layers: Layers, results_path: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep processed results current from a stream of raw results rows."""
    layers.ensure(spark)

    def step(batch: DataFrame) -> str:
        o, dates = _load_arrived(spark, layers, results_path, batch)
        return f"drops={','.join(dates)} rows={o.row_count} quarantined={o.quarantined}"

    stream = fact_stream(spark, results_path, "results", max_files_per_trigger=max_files_per_trigger)
    return _run(stream, _once(spark, layers, "results_upsert", step), checkpoint, available_now)


def stream_driver_standings(spark: SparkSession, layers: Layers, source: DropSource, results_path: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Maintain season driver standings from streamed results; dimensions are static."""
    layers.ensure(spark)
    latest = source.drop_dates()[-1]
    for ds in DIMENSIONS:
        ingest.load_dimension(spark, layers, source, ds, latest)

    def step(batch: DataFrame) -> str:
        dates = _load_arrived(spark, layers, results_path, batch)[1]
        if not dates:
            return "empty"
        pipeline.race_results_step(spark, layers, dates)
        o = pipeline.standings_step(spark, layers, dates, "driver_standings")
        return f"drops={','.join(dates)} standings={o.row_count}"

    stream = fact_stream(spark, results_path, "results", max_files_per_trigger=max_files_per_trigger)
    return _run(stream, _once(spark, layers, "driver_standings", step), checkpoint, available_now)


RUNNING_ORDER_COLUMNS = ["race_id", "driver_id", "last_lap", "position", "milliseconds"]


def stream_running_order(spark: SparkSession, layers: Layers, laps_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Each car's latest completed lap and running position, from streamed lap times.

    A streaming aggregation keeps one state row per race and driver: the
    greatest (lap, drop) seen with that version's position and time. Each
    micro-batch's changed rows are upserted into the running_order table.
    """
    layers.ensure(spark)
    laps = fact_stream(spark, laps_path, "lap_times", max_files_per_trigger=max_files_per_trigger)
    laps = laps.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull())
    state = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", FILE_DATE, "position", "milliseconds")).alias("m"))
    table = layers.presentation("running_order")

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = _land(spark, layers, "running_order", batch, batch_id)
        try:
            rows = spark.table(landed).select(
                "race_id", "driver_id", F.col("m.lap").alias("last_lap"), F.col("m.position").alias("position"),
                F.col("m.milliseconds").alias("milliseconds"))
            tables.upsert(spark, with_race_group(rows, layers.race_group_size), table, ["race_id", "driver_id"],
                          RACE_GROUP, check=False)
        finally:
            # The landed table was written above for this micro-batch only.
            spark.sql(f"DROP TABLE IF EXISTS {landed}")

    writer = (state.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_drop_arrivals(spark: SparkSession, layers: Layers, source: TableDrops, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Apply each newly arrived drop through all layers as its fact files land.

    The four fact streams only signal which drop dates arrived; each new date
    not yet recorded as applied is then applied from the source in date
    order. A date seen twice is applied once; an older date arriving late is
    still applied.
    """
    layers.ensure(spark)
    arrivals = None
    for fact in FACTS:
        s = fact_stream(spark, source.paths[fact], fact, source.fmt, max_files_per_trigger).select(FILE_DATE)
        arrivals = s if arrivals is None else arrivals.union(s)

    def step(batch: DataFrame) -> str:
        dates = sorted(r[0] for r in batch.where(F.col(FILE_DATE).isNotNull()).distinct().collect())
        if dates:
            # New files of a drop that was applied before bring it up again; applying it twice is safe.
            pipeline.apply_drops(spark, layers, source, dates)
        return f"applied={','.join(dates)}"

    return _run(arrivals, _once(spark, layers, "drop_arrivals", step), checkpoint, available_now)


# The running order stated in SQL over the raw lap times, for checking the stream.
RUNNING_ORDER_SQL = """
SELECT race_id, driver_id, m.lap AS last_lap, m.position AS position, m.milliseconds AS milliseconds FROM (
  SELECT raceId AS race_id, driverId AS driver_id,
         max({'lap': lap, 'file_date': file_date, 'position': position, 'milliseconds': milliseconds}) AS m
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  GROUP BY raceId, driverId)"""
