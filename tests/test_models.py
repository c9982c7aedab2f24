"""Models: the rating replay against a plain Python replay, and held-out quality of the predictions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import models
from paddock.plans.ingest import Layers

# Three invented drivers over two seasons; positions per race (None: not classified).
RACES = {
    (1, 2000): {1: 1, 2: 2, 3: None},
    (2, 2000): {1: 2, 2: 1, 3: 3},
    (3, 2001): {1: 1, 2: 3, 3: 2},
    (4, 2001): {1: 1, 2: None, 3: None},
}


def _python_replay():
    ratings = {}
    for year in sorted({y for _, y in RACES}):
        start = dict(ratings)
        delta = {}
        for (race, y), places in RACES.items():
            if y != year:
                continue
            ids = list(places)
            n = len(ids)
            for i in ids:
                ri = start.get(i, models.START_RATING)
                expected = sum(1 / (1 + 10 ** ((start.get(j, models.START_RATING) - ri) / 400))
                               for j in ids if j != i) / (n - 1)
                pi = places[i] if places[i] is not None else 10_000
                behind = sum(1 for j in ids if j != i and (places[j] if places[j] is not None else 10_000) > pi)
                ties = sum(1 for j in ids if j != i and (places[j] if places[j] is not None else 10_000) == pi)
                delta.setdefault(i, []).append((behind + 0.5 * ties) / (n - 1) - expected)
        for i, d in delta.items():
            weight = len(d) / (len(d) + models.HALF_WEIGHT_RACES)
            ratings[i] = ratings.get(i, models.START_RATING) + models.SEASON_FACTOR * weight * sum(d) / len(d)
    return ratings


def test_rating_replay_matches_python(spark):
    results = spark.createDataFrame([(race, d, pos) for (race, _), places in RACES.items() for d, pos in places.items()],
                                    "race_id long, driver_id long, position int")
    calendar = spark.createDataFrame([(race, y) for race, y in RACES], "race_id long, race_year int")
    layers = Layers(root=spark.conf.get("spark.checkpoint.dir") + f"/elo-{uuid.uuid4().hex[:8]}",
                    prefix=f"e_{uuid.uuid4().hex[:8]}")
    layers.ensure(spark)
    got = {r["driver_id"]: r["rating"] for r in
           models.elo_ratings(spark, results, calendar, layers.presentation("ratings")).collect()}
    want = _python_replay()
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=0.5)


def test_rating_stays_bounded_when_every_race_is_repeated(spark):
    results = spark.createDataFrame([(race * 100 + k, d, pos) for (race, _), places in RACES.items() for d, pos in places.items()
                                     for k in range(10)], "race_id long, driver_id long, position int")
    calendar = spark.createDataFrame([(race * 100 + k, y) for race, y in RACES for k in range(10)], "race_id long, race_year int")
    layers = Layers(root=spark.conf.get("spark.checkpoint.dir") + f"/elo-{uuid.uuid4().hex[:8]}", prefix=f"e_{uuid.uuid4().hex[:8]}")
    layers.ensure(spark)
    got = models.elo_ratings(spark, results, calendar, layers.presentation("ratings")).collect()
    seasons = len({y for _, y in RACES})
    assert all(abs(r["rating"] - models.START_RATING) <= models.SEASON_FACTOR / 2 * seasons for r in got)


@pytest.fixture(scope="module")
def features(spark, sf01):
    return jobs.starter_features(spark, sf01).cache()


def test_finish_probability_is_calibrated_on_later_seasons(features):
    scored = models.finish_probability(features)
    assert models.finish_probability_auc(scored) >= 0.6
    row = scored.agg(F.min("p_finish"), F.max("p_finish"), F.avg("p_finish"), F.avg("classified")).first()
    assert 0.0 <= row[0] and row[1] <= 1.0
    assert abs(row[2] - row[3]) <= 0.05


def test_finish_order_beats_chance_on_later_seasons(features):
    rho = models.rank_correlation(models.finish_order(features))
    assert rho > 0.3


def test_every_later_result_is_scored_once(spark, data_dir):
    """Cars without a driver, without a check or with several checks included."""
    s = jobs.snapshot(spark, f"{data_dir}/odd")
    later = s.results.join(s.races.where("race_year > 2020").select("race_id"), "race_id")
    got = [tuple(r) for r in jobs.finish_probability_model(spark, f"{data_dir}/odd").select("result_id", "race_id").collect()]
    assert sorted(got) == sorted(tuple(r) for r in later.select("result_id", "race_id").collect())
    assert later.where("driver_id IS NULL").count() > 0


def test_form_covers_the_last_season_only(spark):
    rows = spark.createDataFrame([(1, 2000, 10), (1, 2000, 20), (1, 2002, 2), (1, 2003, 5), (None, 2002, 9)],
                                 "driver_id long, race_year int, position_order int")
    form = models._prior_record(rows, "driver_id", "position_order", "form", 1)
    assert {tuple(r) for r in form.collect()} == {(1, 2000, 0.0, 0.0), (1, 2002, 2.0, 30.0), (1, 2003, 1.0, 2.0)}
