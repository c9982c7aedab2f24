"""Undercuts, survival of parts and strength among team-mates against plain versions; all rows are made up."""

from __future__ import annotations

import random
import uuid
from collections import Counter, defaultdict
from itertools import combinations
from math import prod
from statistics import mean, median

import numpy as np
import pytest

from paddock.plans import racecraft


def test_undercuts_equal_a_nested_loop(spark):
    r = random.Random(4)
    places = {(race, lap): r.sample(range(1, 9), 8) for race in (1, 2) for lap in range(1, 31)}
    laps = [(race, car, lap, p[car]) for (race, lap), p in places.items() for car in range(8) if r.random() > 0.03]
    laps = [(*x[:3], None) if r.random() < 0.03 else x for x in laps]
    stops = [(race, car, r.choice([None, *range(1, 31)])) for race in (1, 2) for car in range(8) for _ in range(4)]
    stops += stops[:3]
    at = {x[:3]: x[3] for x in laps}
    lap_times, pit_stops = (spark.createDataFrame(rows, f"race_id long, driver_id long, lap int{more}") for rows, more in ((laps, ", position int"), (stops, "")))
    found = {}
    for w in (1, 3, 5):
        want = set()
        for race, car, a in set(stops):
            for race2, rival, b in set(stops):
                if race == race2 and car != rival and None not in (a, b) and a < b <= a + w:
                    before, ahead, after, behind = (at.get(k) for k in ((race, car, a - 1), (race, rival, a - 1), (race, car, b + 1), (race, rival, b + 1)))
                    if None not in (before, ahead, after, behind) and ahead < before and after < behind:
                        want.add((race, car, a, rival, b, before, after))
        df = racecraft.undercuts(lap_times, pit_stops, w)
        rows = [tuple(x) for x in df.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want
        found[w] = want
        assert "Cartesian" not in df._jdf.queryExecution().toString() and "NestedLoop" not in df._jdf.queryExecution().toString()
    assert found[1] < found[3] < found[5]


def test_part_survival_with_ties_and_parts_lost_from_view(spark):
    """Team 1's engines: 3 seen at age 0 of which 1 fails, 2 at age 2 of which both last, 1 at age 3 that fails."""
    cars = [(1, 1, 0, None), (1, 2, 0, 5), (1, 3, 0, 6), (2, 1, 2, 1), (2, 2, 2, 2), (3, 1, 3, None), (3, 2, None, 1)]
    results = [(race, driver, 1, place) for race, driver, _, place in cars] + [(9, 9, 1, None), (1, None, 1, 3), (1, 1, None, 3)]
    checks = [(race, driver, age, None) for race, driver, age, _ in cars] + [(2, 1, 1, None), (2, 1, 2, None), (1, 2, None, 4)]
    got = racecraft.part_survival(spark.createDataFrame(results, "race_id long, driver_id long, constructor_id long, position int"),
                                  spark.createDataFrame(checks, "raceId long, driverId long, engineRaces int, gearboxRaces int"))
    rows = sorted(tuple(r) for r in got.select("part", "constructor_id", "races_run", "at_risk", "failed", "survival").collect())
    assert rows == [("engine", 1, 0, 3, 1, pytest.approx(prod([2 / 3]))), ("engine", 1, 2, 2, 0, pytest.approx(2 / 3)),
                    ("engine", 1, 3, 1, 1, 0.0), ("gearbox", 1, 4, 1, 0, 1.0)]


def test_driver_strength_equals_a_linear_solution(spark):
    r = random.Random(6)
    rows = [(race, driver, driver % 5 if r.random() > 0.2 else r.randrange(5), r.choice([None, *range(1, 12)])) for race in range(30) for driver in range(14)]
    rows += [(99, 50, 7, 1), (99, 51, 7, 2), (99, 52, 8, 3), (99, None, 7, 1), (99, 53, 7, 2)]
    wins, losses, beaten = Counter(), Counter(), defaultdict(Counter)
    for race, a, team, p in rows:
        for race2, b, team2, q in rows:
            if race == race2 and team == team2 and a != b and None not in (a, b, p, q) and p < q:
                wins[a] += 1
                losses[b] += 1
                beaten[b][a] += 1
    drivers = sorted(wins.keys() | losses.keys())
    n = len(drivers)
    pull = np.array([[beaten[e][d] / losses[e] if losses[e] else 1 / n for e in drivers] for d in drivers])
    want = np.linalg.solve(np.eye(n) - 0.85 * pull, np.full(n, 0.15 / n))
    results = spark.createDataFrame(rows, "race_id long, driver_id long, constructor_id long, position int")
    got = {x.driver_id: x for x in racecraft.driver_strength(results, f"strength_{uuid.uuid4().hex[:8]}").collect()}
    assert sorted(got) == drivers
    for d, s in zip(drivers, want):
        assert (got[d].duels, got[d].wins, got[d].strength) == (wins[d] + losses[d], wins[d], pytest.approx(s, rel=1e-3))


def test_driver_and_car_effects_equal_a_direct_solution(spark):
    """Drivers who change cars, some without a team-mate; starts without driver, team or known race are left out."""
    r = random.Random(8)
    rows = [(race, d, (d + race // 9) % 6 if d < 14 else d, r.choice([None, *range(1, 16)])) for race in range(36) for d in range(16)]
    races = [(race, 2000 + race // 12) for race in range(36)]
    starts = [(d, (team, 2000 + race // 12), 0 if p is None or p > 10 else 11 - p) for race, d, team, p in rows]
    rows += [(1, None, 2, 1), (1, 3, None, 1), (99, 3, 2, 1)]
    drivers, cars = sorted({s[0] for s in starts}), sorted({s[1] for s in starts})
    design, score = np.zeros((len(starts), len(drivers) + len(cars))), np.array([s[2] for s in starts], float)
    for i, (d, car, _) in enumerate(starts):
        design[i, drivers.index(d)] = design[i, len(drivers) + cars.index(car)] = 1
    want = score.mean() + np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (score - score.mean()))
    results = spark.createDataFrame(rows, "race_id long, driver_id long, constructor_id long, position int")
    args = spark.createDataFrame(races, "race_id long, race_year int"), f"effects_{uuid.uuid4().hex[:8]}"
    got = racecraft.driver_and_car_effects(results, *args).collect()
    assert {(x.driver_id, (x.constructor_id, x.race_year)): x.starts for x in got} == Counter(s[:2] for s in starts)
    for x in got:
        own = [s[2] for s in starts if s[:2] == (x.driver_id, (x.constructor_id, x.race_year))]
        assert x.mean_score == pytest.approx(sum(own) / len(own))
        assert x.driver_score == pytest.approx(want[drivers.index(x.driver_id)], abs=1e-3)
        assert x.car_score == pytest.approx(want[len(drivers) + cars.index((x.constructor_id, x.race_year))], abs=1e-3)
    assert racecraft.driver_and_car_effects(results.limit(0), args[0], f"{args[1]}_none").count() == 0


def test_slowed_phases_equal_the_best_of_all_divisions(spark):
    r = random.Random(2)
    slow = {1: range(4, 7), 2: range(0), 3: (1, 2, 9, 10)}
    rows = [(race, car, lap, int(r.gauss(90_000, 2000) * (1.5 if lap in slow[race] else 1))) for race in slow for car in range(4) for lap in range(1, 11)]
    rows += [(1, 9, 3, None), (1, 9, None, 90_000), (None, 1, 1, 90_000), (4, 1, 1, 0)]
    want = []
    for race in slow:
        times = [median(x[3] for x in rows if x[0] == race and x[2] == lap and x[3]) for lap in range(1, 11)]
        pace = [t / median(times) for t in times]
        ways = [[0, *cuts, 10] for n in range(10) for cuts in combinations(range(1, 10), n)]
        cost = lambda way: sum(0.1 + sum((p - mean(pace[a:b])) ** 2 for p in pace[a:b]) for a, b in zip(way, way[1:]))
        best = min(ways, key=cost)
        want += [(race, a + 1, b, pytest.approx(mean(pace[a:b]))) for a, b in zip(best, best[1:]) if mean(pace[a:b]) >= 1.2]
    found = racecraft.slowed_phases(spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int"))
    assert sorted(tuple(x) for x in found.collect()) == want
    assert [x[:3] for x in want] == [(1, 4, 6), (3, 1, 2), (3, 9, 10)]
