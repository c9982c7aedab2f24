"""Packs token sequences of one length from documents, with little left empty.

Only documents longer than a sequence are cut. Which lengths share a sequence
is planned on the histogram of piece lengths, whose size does not grow with the
corpus: a linear program over configurations (sets of length classes that fit
together) is solved by multiplicative weights, where each step prices a new
configuration by knapsack dynamic programming. Rounding turns the solution into
patterns of exact lengths and fills their gaps by best fit. Spark then looks up
each piece's sequence from its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import stage
from paddock.llm.tokens import word_ids

CAPACITY, END_ID = 4096, 1
# Length classes of the linear program, and its steps of multiplicative weights.
CLASSES, STEPS, RATE = 128, 3000, 0.1
_DOCS = 500


def tokenizer_file() -> str:
    """The default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length, ids, ids_crc32, and block and rank.

    ``rank`` counts the earlier pieces of the same length in the same block; a block is what one task read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ranks, end, vocabulary = TaskContext.get().partitionId(), Counter(), np.array([END_ID], "<u4").tobytes(), word_ids(tokenizer)
        width = 4 * capacity
        for batch in (b.slice(i, _DOCS) for b in batches for i in range(0, len(b), _DOCS)):
            rows, parts = [], []
            for i, t in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                ids = vocabulary.of(t) + end
                for k in range(0, len(ids), width):
                    parts.append(part := ids[k : k + width])
                    length = len(part) // 4
                    rows.append((i, k // width, k // 4, length, zlib.crc32(part), block, ranks[length]))
                    ranks[length] += 1
            of, *numbers = zip(*rows, strict=True)
            ends = np.append(0, np.cumsum([len(p) // 4 for p in parts])).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), *(pa.array(n, t) for n, t in zip(numbers, types, strict=True)), ids],
                ["doc_id", "piece", "start", "length", "ids_crc32", "block", "rank", "ids"])

    return docs.select(doc_id, text).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, block int, rank long, ids array<int>")


def price(values: np.ndarray) -> tuple[float, Counter]:
    """The most valuable configuration: classes (1 to len(values) - 1 units wide) that fill at most all units."""
    room = len(values) - 1
    best, chosen = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        worth = best[c - 1 :: -1][:c] + values[1 : c + 1]
        k = int(worth.argmax())
        best[c], chosen[c] = worth[k], k + 1
    config, c = Counter(), room
    while c > 0:
        config[int(chosen[c])] += 1
        c -= chosen[c]
    return float(best[room]), config


def solve_configurations(counts: np.ndarray, steps: int = STEPS, rate: float = RATE) -> list[tuple[tuple[tuple[int, int], ...], float]]:
    """Configurations of classes and how often to use each, covering about all of ``counts`` with few.

    ``counts[u]`` pieces are u units wide. Classes that lag behind gain weight, so that later steps favour them.
    """
    need = counts.astype(float)
    wanted = need > 0
    if not wanted.any():
        return []
    covered, used = np.zeros(len(need)), Counter()
    for _ in range(steps):
        share = covered / np.maximum(need, 1)
        weight = np.where(wanted, np.exp(-(share - share[wanted].min()) / rate) / np.maximum(need, 1), 0)
        config = {u: n for u, n in price(weight)[1].items() if wanted[u]}
        step = rate * min(need[u] / n for u, n in config.items())
        for u, n in config.items():
            covered[u] += n * step
        used[tuple(sorted(config.items()))] += step
        if (covered[wanted] / need[wanted]).min() >= 1 / rate:
            break
    most = (covered[wanted] / need[wanted]).max()
    return [(config, x / most) for config, x in used.items()]


def plan_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Patterns (times, lengths) that use up the histogram; the lengths of one add up to at most ``capacity``.

    There are at most as many patterns as lengths and configurations together, however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    unit = -(-capacity // CLASSES)
    classes = np.bincount(-(-np.arange(capacity + 1) // unit), left, CLASSES + 1)[: capacity // unit + 1]
    patterns: list[tuple[int, list[int]]] = []

    def largest(low: int, high: int, own: Counter) -> int:
        """The largest length from low to high of which a piece is left besides those taken already; 0 if none."""
        for x in np.flatnonzero(left[low : high + 1])[::-1]:
            if left[low + x] > own[low + int(x)]:
                return low + int(x)
        return 0

    def take(times: int, units: list[int]) -> int:
        """Adds a pattern of the largest lengths left in the given classes, filled up by best fit; returns its uses."""
        own, room = Counter(), capacity
        for u in units:
            if x := largest((u - 1) * unit + 1, min(u * unit, room), own):
                own[x] += 1
                room -= x
        while x := largest(1, room, own):
            own[x] += 1
            room -= x
        times = min(times, *(int(left[x]) // n for x, n in own.items()))
        for x, n in own.items():
            left[x] -= n * times
        patterns.append((times, sorted(own.elements(), reverse=True)))
        return times

    for config, x in sorted(solve_configurations(classes), key=lambda c: (-max(u for u, _ in c[0]), c[0])):
        todo, units = int(x), sorted((u for u, n in config for _ in range(n)), reverse=True)
        while todo > 0 and left.any():
            todo -= take(todo, units)
    while left.any():
        take(int(left.max()), [])
    return patterns


def pack(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, ids_crc32, sequence_id and offset.

    A document's ids end with the end id; null and empty texts consist of it alone. Documents longer than
    ``capacity`` are cut into pieces of that length, the last one shorter. ``offset`` is the piece's place
    in its sequence, which is filled from 0 without gaps. Repeated rows are packed like any others.
    """
    pieces = stage(cut_pieces(docs, tokenizer or tokenizer_file(), doc_id, text, capacity))
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stage(blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    histogram = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # One row for each pattern and length in it: bounded, like the patterns.
    spans, used, sequence = [], Counter(), 0
    for times, lengths in plan_patterns(histogram, capacity):
        at = 0
        for length, n in Counter(lengths).items():
            spans.append((length, used[length], used[length] + n * times, sequence, n, at))
            used[length] += n * times
            at += n * length
        sequence += times
    plan = docs.sparkSession.createDataFrame(spans, "length long, first long, end long, sequence long, copies long, at long")
    placed = pieces.join(blocks.drop("n"), ["length", "block"]).withColumn("rank", F.col("before") + F.col("rank")).alias("p")
    within = (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    own = F.col("rank") - F.col("first")
    return placed.join(F.broadcast(plan).alias("s"), within).select(
        "doc_id", "piece", "start", "p.length", "ids", "ids_crc32",
        (F.col("sequence") + F.floor(own / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("at") + own % F.col("copies") * F.col("p.length")).cast("long").alias("offset"))
