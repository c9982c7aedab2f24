"""Every stored table recomputed in full from the raw drops, as plain plans.

``Snapshot`` answers "what would each table hold after loading every drop up
to a date, oldest first?" without writing anything: facts keep the latest
version of each key after the per-drop rules; presentation tables replay the
drop-by-drop upserts in closed form. These plans are what the incremental
pipeline must equal, and what analytics read when no store exists yet.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans import ingest, presentation
from paddock.sources.raw import DropSource
from paddock.sources.schemas import FACTS, FILE_DATE


class Snapshot:
    """The state of every table after the drops up to ``upto`` (all if None)."""

    def __init__(self, source: DropSource, upto: str | None = None, data_source: str = "",
                 clock: _dt.datetime | None = None):
        self.source = source
        self.upto = upto
        self.data_source = data_source
        self.clock = clock

    @cached_property
    def drop_date(self) -> str:
        """The drop whose dimension snapshot is current: ``upto`` or the latest."""
        if self.upto is not None:
            return self.upto
        dates = self.source.drop_dates()
        if not dates:
            raise ValueError("no drops found")
        return dates[-1]

    def raw(self, dataset: str) -> DataFrame:
        df = self.source.read(dataset)
        if dataset in FACTS and self.upto is not None:
            df = df.where(F.col(FILE_DATE) <= self.upto)
        return df

    # Processed layer --------------------------------------------------------
    def dimension(self, dataset: str) -> DataFrame:
        return ingest.dimension(dataset, self.raw(dataset), self.drop_date, self.data_source, self.clock)

    def delivered(self, dataset: str) -> DataFrame:
        """A dimension as each drop delivered it."""
        return ingest.delivered(dataset, self.source)

    @property
    def circuits(self) -> DataFrame:
        return self.dimension("circuits")

    @property
    def races(self) -> DataFrame:
        return self.dimension("races")

    @property
    def constructors(self) -> DataFrame:
        return self.dimension("constructors")

    @property
    def drivers(self) -> DataFrame:
        return self.dimension("drivers")

    def fact(self, dataset: str) -> DataFrame:
        return ingest.current_fact(dataset, self.raw(dataset), self.data_source, self.clock)

    @property
    def results(self) -> DataFrame:
        return self.fact("results")

    @property
    def lap_times(self) -> DataFrame:
        return self.fact("lap_times")

    @property
    def pit_stops(self) -> DataFrame:
        return self.fact("pit_stops")

    @property
    def qualifying(self) -> DataFrame:
        return self.fact("qualifying")

    def rejected(self, dataset: str) -> DataFrame:
        """Raw rows the loads set aside, with the reason."""
        return ingest.survivors(dataset, self.raw(dataset))[1]

    @property
    def results_by_drop(self) -> DataFrame:
        """Each drop's stored results rows, before later drops replaced any."""
        kept, _ = ingest.survivors("results", self.raw("results"))
        return ingest.to_processed("results", kept, self.data_source, clock=self.clock)

    # Presentation layer ----------------------------------------------------
    @property
    def race_results(self) -> DataFrame:
        rows = presentation.race_results_rows(self.results_by_drop, *map(self.delivered, (
            "races", "circuits", "drivers", "constructors")), self.clock)
        return presentation.race_results_after(rows)

    @property
    def driver_standings(self) -> DataFrame:
        return presentation.driver_standings(self.race_results)

    @property
    def constructor_standings(self) -> DataFrame:
        return presentation.constructor_standings(self.race_results)

    @property
    def scored_by_drop(self) -> DataFrame:
        return presentation.scored_rows(self.results_by_drop, *map(self.delivered, ("races", "drivers", "constructors")))

    @property
    def calculated_race_results(self) -> DataFrame:
        return presentation.calculated_after(self.scored_by_drop, self.clock)
