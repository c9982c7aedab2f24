"""The maintained store, read through the same interface as ``current.Snapshot``.

Once ``pipeline.refresh_all_drops`` keeps the layers current, every report
can read the stored tables instead of recomputing them from the raw drops:
the de-duplication work is done once per drop, and filters on a race group
or a season prune partitions. ``Store`` offers exactly the attributes the
reports use, so any report accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import ingest, pipeline
from paddock.plans.ingest import Layers
from paddock.sources.raw import DropSource


class Store:
    """Current tables as stored in the processed and presentation layers."""

    def __init__(self, spark: SparkSession, layers: Layers, source: DropSource | None = None):
        self.spark = spark
        self.layers = layers
        self.source = source

    def raw(self, dataset: str) -> DataFrame:
        """Raw rows, for the reports that count what arrived (needs the drop source)."""
        if self.source is None:
            raise ValueError("this report reads raw drops; give the Store its DropSource")
        return self.source.read(dataset)

    def dimension(self, dataset: str) -> DataFrame:
        return ingest.read_processed(self.spark, self.layers, dataset)

    def fact(self, dataset: str) -> DataFrame:
        return ingest.read_processed(self.spark, self.layers, dataset)

    circuits = property(lambda self: self.dimension("circuits"))
    races = property(lambda self: self.dimension("races"))
    constructors = property(lambda self: self.dimension("constructors"))
    drivers = property(lambda self: self.dimension("drivers"))
    results = property(lambda self: self.fact("results"))
    lap_times = property(lambda self: self.fact("lap_times"))
    pit_stops = property(lambda self: self.fact("pit_stops"))
    qualifying = property(lambda self: self.fact("qualifying"))
    race_results = property(lambda self: pipeline.read_presentation(self.spark, self.layers, "race_results"))
    driver_standings = property(lambda self: pipeline.read_presentation(self.spark, self.layers, "driver_standings"))
    constructor_standings = property(
        lambda self: pipeline.read_presentation(self.spark, self.layers, "constructor_standings"))
    calculated_race_results = property(
        lambda self: pipeline.read_presentation(self.spark, self.layers, "calculated_race_results"))
