"""Packing as an exact round trip: every token once, sequences gapless and nearly full."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import packing
from tests.llm.rows import COLUMNS, odd_rows


@pytest.mark.parametrize("capacity", [4096, 100])
def test_round_trip(spark, capacity):
    rows = odd_rows()
    got = packing.pack(spark.createDataFrame(rows, COLUMNS), capacity=capacity).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    expected = Counter()
    for i, t, *_ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected.update((i, k // capacity, k, tuple(ids[k : k + capacity])) for k in range(0, len(ids), capacity))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got) == expected
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(r.length for r in got)
    assert len(sequences) <= 1.05 * -(-total // capacity) + 1


def test_patterns_use_up_the_histogram_with_little_waste():
    lengths = np.minimum(np.maximum(np.random.default_rng(0).lognormal(6.6, 1.1, 5000).astype(int), 1), 4096)
    histogram = Counter(lengths.tolist())
    patterns = packing.plan_patterns(histogram)
    used = Counter()
    for times, own in patterns:
        assert sum(own) <= 4096
        used.update({x: n * times for x, n in Counter(own).items()})
    assert used == histogram
    assert sum(times for times, _ in patterns) <= 1.01 * lengths.sum() / 4096 + 1


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], COLUMNS)).collect() == []
