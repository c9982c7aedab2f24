"""SimHash groups against all pairs compared one by one."""

import random

import numpy as np
import pytest
import xxhash

from paddock.llm import simhash
from paddock.llm.components import connected_components
from tests.llm.rows import COLUMNS, odd_rows


def plain_fingerprint(text, width=3):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = [w for w in lower.translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    values = sorted(values)
    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                a_, b_ = sorted((find(a), find(b)))
                root[b_] = a_
    return {v: find(v) for v in values}


def test_fingerprints_and_groups_on_odd_rows(spark):
    rows = odd_rows()
    got = simhash.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len(rows)
    prints = {(i, t): plain_fingerprint(t) for i, t, *_ in rows}
    group = plain_groups(set(prints.values()), 2)
    least = {}
    for (i, _), f in prints.items():
        if i is not None:
            least[group[f]] = min(i, least.get(group[f], i))
    expected = sorted(((i, f, least.get(group[f])) for (i, t), f in ((k, prints[k]) for k in [(r[0], r[1]) for r in rows])), key=str)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=str) == expected


@pytest.mark.parametrize("distance,crowded", [(1, 3), (2, 3), (2, 10_000), (3, 3), (4, 10_000)])
def test_links_connect_what_all_pairs_connect(spark, distance, crowded):
    r = random.Random(distance)
    values = {r.getrandbits(64) for _ in range(150)}
    for v in list(values)[:6]:  # chains and dense clusters
        for _ in range(25):
            v ^= sum(1 << r.randrange(64) for _ in range(r.randint(1, 3))) & (2**64 - 1)
            values.add(v)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    edges = simhash.links(spark.createDataFrame(signed, "fingerprint long"), distance, crowded)
    roots = {a.node % 2**64: a.root % 2**64 for a in connected_components(edges).collect()}
    expected = plain_groups(values, distance)
    same = lambda m: {frozenset(v for v in values if m.get(v, v) == x) for x in {m.get(v, v) for v in values}}
    assert same(roots) == same(expected)


def test_parts_cover_every_close_pair():
    r = np.random.default_rng(1)
    sets = (r.random((500, 64)) < np.linspace(0.1, 0.9, 64)).astype(float)
    for n in (500, 10**7, 10**11):
        for distance in (1, 2, 4):
            parts = simhash.plan_parts(n, sets.T @ sets * (n / 500), distance)
            for _ in range(200):
                flipped = set(r.choice(64, distance, replace=False))
                assert any(len(flipped & set(p.bits)) <= p.threshold for p in parts)


def test_components_of_a_long_chain_and_empty_edges(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1000), (7, 900)], "a long, b long")
    got = connected_components(chain).collect()
    assert {r.root for r in got} == {0} and len(got) == 301
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], COLUMNS)).collect() == []
