"""Nearest neighbours against a comparison with every vector."""

import numpy as np
import pytest

from paddock.llm import neighbours

COLUMNS = "id long, vector array<float>, near int"


def plain(rows: list[tuple], query: int, k: int) -> list[tuple[int, float]]:
    usable = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    q = usable.get(query)
    cosine = lambda v: float(v @ q / np.linalg.norm(v) / np.linalg.norm(q))
    return sorted(((i, cosine(v)) for i, v in usable.items() if i != query and len(v) == len(q)), key=lambda x: (-round(x[1], 12), x[0]))[:k] if q is not None else []


def test_small_and_odd_tables_are_searched_whole(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.normal(size=4).tolist(), 0) for i in range(40)]
    rows += [(100 + i, rows[3][1], 1) for i in range(9)] + [rows[5], (50, None, 2), (51, [0.0] * 4, 2), (52, [1.0, None, 0.0, 2.0], 2)]
    rows += [(53, [float("nan"), 1.0, 1.0, 1.0], 2), (54, [float("inf"), 1.0, 1.0, 1.0], 2), (55, [], 2), (60, [1.0, 2.0], 3), (61, [1.0, 2.5], 3), (62, [1.0], 3)]
    rows += [(63, [1e30, 2e30, -1e30, 5e29], 4), (64, [1e-30, 2e-30, -1e-30, 5e-31], 4)]
    table = spark.createDataFrame(rows, COLUMNS)
    got: dict = {}
    for x in neighbours.nearest_neighbours(table, table, 5).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x["rank"], x.found_id, x.score))
    for query in {i for i, _, _ in rows}:
        want = plain(list({x[0]: x for x in rows}.values()), query, 5)
        found = got.get(query, [])
        assert [f[:2] for f in found] == [(n, i) for n, (i, _) in enumerate(want, 1)], query
        assert [f[2] for f in found] == pytest.approx([s for _, s in want], abs=1e-12)


def test_recall_in_several_shards_with_far_clusters(spark, monkeypatch):
    """Far clusters have no links between them; a third of the rows are near copies of one vector."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    r = np.random.default_rng(2)
    centres = r.normal(size=(40, 24)) * 10
    x = np.concatenate([centres[i % 40] + r.normal(size=24) for i in range(4000)] + [centres[0] + r.normal(size=24) * 0.01 for _ in range(2000)]).reshape(-1, 24)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x.astype(np.float32))], COLUMNS)
    got = neighbours.nearest_neighbours(table, table.filter("id % 50 = 0"), 5).toPandas()
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, len(x), 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & set(got[got.query_id == q].found_id))
    assert len(got) == 600 and hits >= 0.95 * 600


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], COLUMNS), spark.createDataFrame([(1, [1.0, 2.0], 0)], COLUMNS)
    assert neighbours.nearest_neighbours(none, none, 5).count() == 0
    assert neighbours.nearest_neighbours(none, one, 5).count() == neighbours.nearest_neighbours(one, one, 5).count() == 0
