"""Drops in any order, in pieces, twice or withdrawn; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import ingest, pipeline
from paddock.plans.current import Snapshot
from paddock.plans.ingest import read_processed
from paddock.sources.raw import TableDrops
from paddock.sources.schemas import DATASETS, FACTS
from tests.fixtures import DROP_A, DROP_B, LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS, TABLES, result, write_tables
from tests.test_pipeline import AUDIT, RenamingDrops, _rows, new_layers

pytestmark = pytest.mark.usefixtures("tiny_tables")

DROP_C = "2021-04-04"
MORE = [
    result(6, 2, 3, 2, 11, 0, DROP_C),      # out of the top ten again
    result(9, 3, 2, 2, 4, 6, DROP_C),       # corrected once more
    result(12, 1, 3, 1, 9, 2, DROP_C),      # another row for the same car
    result(8, 3, 1, 1, None, 0, DROP_C),    # disqualified
]


def season() -> dict[str, list[tuple]]:
    return ({**TABLES, "results": RESULTS + MORE, "lap_times": LAP_TIMES + [(1, 1, 1, 2, "1:31.000", 91000, DROP_C)],
                                "pit_stops": PIT_STOPS + [(3, 1, "1", 13, "14:21:00", "21.5", 21500, DROP_C)],
                                "qualifying": QUALIFYING + [(2, 3, 1, 1, None, 2, "1:19.500", "", None, DROP_C)]})


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, season())


def stored(spark, layers):
    """Rows of all twelve tables, without audit times."""
    found = {n: read_processed(spark, layers, n) for n in DATASETS} | {n: pipeline.read_presentation(spark, layers, n) for n in pipeline.PRESENTATION}
    return {n: sorted(map(str, df.drop(*AUDIT).collect())) for n, df in found.items()}


class ThreeDrops(RenamingDrops):
    """The season's drops with other names for a driver and a team from the second drop on."""

    def snapshots(self, dataset, dates=None):
        return super().snapshots(dataset, dates or [DROP_A, DROP_B, DROP_C]) if dataset not in ("drivers", "constructors") else \
            self._all(dataset, dates or [DROP_A, DROP_B, DROP_C])

    def _all(self, dataset, dates):
        parts = [self.read(dataset, [d]).withColumn("file_date", F.lit(d)) for d in dates]
        for p in parts[1:]:
            parts[0] = parts[0].unionByName(p)
        return parts[0]


@pytest.mark.parametrize("batches", [[[DROP_B], [DROP_A, DROP_C]], [[DROP_C], [DROP_B], [DROP_A]]], ids=str)
def test_every_order_and_batching_ends_with_the_same_rows(spark, folder, batches):
    """The recomputation replays the drops in the order of their dates."""
    src, layers = ThreeDrops.in_folder(spark, folder), new_layers(spark)
    for batch in batches:
        pipeline.apply_drops(spark, layers, src, batch)
    got, want = stored(spark, layers), Snapshot(src)
    for name, rows in got.items():
        assert rows == sorted(map(str, getattr(want, name).drop(*AUDIT).collect())), name


def test_a_withdrawn_drop_leaves_no_trace(spark, folder):
    """Equal to drops without its facts; a second withdrawal changes nothing; sending it again restores everything."""
    src, layers = TableDrops.in_folder(spark, folder), new_layers(spark)
    pipeline.refresh_all_drops(spark, layers, src)
    whole = stored(spark, layers)
    for drop in (DROP_B, DROP_A):
        rest = Snapshot(TableDrops.in_folder(spark, write_tables(spark, {
            n: [r for r in rows if n not in FACTS or r[-1] != drop] for n, rows in season().items()})), data_source="")
        facts = (*FACTS, *pipeline.PRESENTATION)
        want = {n: sorted(map(str, getattr(rest, n).drop(*AUDIT).collect())) for n in facts}
        for _ in range(2 if drop == DROP_B else 1):
            pipeline.withdraw_drop(spark, layers, src, drop)
            got = stored(spark, layers)
            assert {n: got[n] for n in facts} == want
            assert pipeline.withdrawn_drops(spark, layers) == {drop}
        pipeline.refresh_all_drops(spark, layers, src)  # skips the drop
        assert stored(spark, layers) == got
        pipeline.apply_drops(spark, layers, src, [drop])
        assert stored(spark, layers) == whole and not pipeline.withdrawn_drops(spark, layers)
        assert pipeline.applied_drops(spark, layers) == set(src.drop_dates())


def outcomes(spark, layers):
    return {(r.file_date, r.table_name): tuple(r)[2:7] for r in ingest.load_outcomes(spark, layers).collect()}


def test_outcomes_in_one_pass_equal_loads_drop_by_drop(spark, folder):
    src, one_pass, by_drop = TableDrops.in_folder(spark, folder), new_layers(spark), new_layers(spark)
    ingest.load_drops(spark, one_pass, src, src.drop_dates())
    sizes = {}
    for d in src.drop_dates():
        ingest.load_drops(spark, by_drop, src, [d])
        sizes |= {(d, t): read_processed(spark, by_drop, t).count() for t in DATASETS}
    got = outcomes(spark, one_pass)
    assert got == outcomes(spark, by_drop) and {k: v[3] for k, v in got.items()} == sizes
    assert got[DROP_A, "results"] == (7, 6, 1, 6, "Success") and got[DROP_B, "circuits"] == (1, 1, 0, 1, "Success")


def test_a_drop_that_fails_is_reported_and_spares_the_rest(spark, folder):
    class Broken(TableDrops):
        def read(self, dataset, dates=None):
            if dataset == "lap_times" and DROP_B in (dates or []):
                raise OSError("no such file")
            return super().read(dataset, dates)

    src, layers = Broken.in_folder(spark, folder), new_layers(spark)
    with pytest.raises(RuntimeError, match="lap_times: .*no such file"):
        pipeline.apply_drops(spark, layers, src, src.drop_dates())
    got = outcomes(spark, layers)
    assert got[DROP_A, "lap_times"] == (1, 1, 0, 1, "Success") and got[DROP_B, "lap_times"] == (0, 0, 0, 1, "Failed")
    assert got[DROP_C, "lap_times"][3:] == (1, "Success") and all(v[4] == "Success" for k, v in got.items() if k != (DROP_B, "lap_times"))
    errors = spark.table(layers.processed("load_outcomes")).where("outcome = 'Failed'").select("error").collect()
    assert [r.error for r in errors] == ["OSError: no such file"]
