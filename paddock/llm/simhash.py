"""Near duplicates by SimHash fingerprints, searched with a generalised pigeonhole.

Each text has a 64-bit fingerprint: the bitwise majority over the hashes of its
word shingles. Two fingerprints within ``distance`` bits are linked. To find
all links without comparing all pairs, the bits are split into parts with one
threshold each. If the thresholds add up to distance - parts + 1, any linked
pair is within the threshold in at least one part (Qin et al., 2018). Bits that
go together in the corpus share a part, and dynamic programming gives out the
thresholds by the candidates each is estimated to bring; both use counts over
all fingerprints.

Copies share a fingerprint and are searched once. Crowded buckets are not
paired up: there, fingerprints meet at the values within half the distance of
both, which links the same groups with a bounded number of rows each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import small_batches, stage
from paddock.llm.components import connected_components

BITS, SEED = 64, 42
# Buckets of more rows are linked through shared neighbours instead of pair by pair.
CROWDED = 48
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, width: int) -> int:
    """Majority of the XXH64 bits of all word shingles; words are split at ASCII white space, A-Z lower-cased.

    Fewer words than ``width`` form one shingle; no word gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, join, n = xxhash.xxh64_digest, b" ".join, max(1, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _CHUNK):
        shifted = (words[i + k : min(i + _CHUNK, n) + k] for k in range(width))
        shingles = zip(*shifted, strict=True) if len(words) >= width else [words]
        hashed = b"".join([digest(join(s), SEED) for s in shingles])
        ones += np.unpackbits(np.frombuffer(hashed, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """(id, fingerprint) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [fingerprint(t, width) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int64())], ["id", "fingerprint"])

    return docs.select(doc_id, text).mapInArrow(hashed, f"id {docs.schema[doc_id].dataType.simpleString()}, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Some of the bits, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def _bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and in how many of them each pair of bits is set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in small_batches(batches):
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), _CHUNK):
                own = values[i : i + _CHUNK].astype(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
                total += own.T.astype(np.float32) @ own.astype(np.float32)
            n += len(values)
        cells = np.append(total.ravel().astype(np.int64), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    rows = distinct.select("fingerprint").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for r in rows:
        cells[r.cell] = r.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _grouped(together: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in groups of even size, each bit beside those it correlates with most."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        room = -(-len(left) // (parts - k))
        pairs = together[np.ix_(sorted(left), sorted(left))]
        group = [sorted(left)[int(pairs.sum(axis=1).argmax())]]
        left -= set(group)
        while len(group) < room:
            group.append(max(sorted(left), key=lambda b: together[b, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[Part]:
    """The parts and thresholds with the least estimated work for ``n`` fingerprints.

    The work of a part is its probes plus its expected candidate pairs, taking bits as independent.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    together = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(together, 0)
    differ = 2 * share * (1 - share)

    def work(group: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        within = np.zeros(threshold + 1)
        within[0] = 1
        for p in differ[group]:
            within = within * (1 - p) + np.append(0, within[:-1]) * p
        return n * sum(math.comb(len(group), t) for t in range(threshold + 1)) + n * n / 2 * within.sum()

    best: tuple[float, list[Part]] = (math.inf, [])
    for parts in range(1, distance + 3):
        # table[s]: least work so far with thresholds that add up to s - parts.
        groups, table = _grouped(together, parts), {0: (0.0, [])}
        for group in groups:
            step: dict[int, tuple[float, list[Part]]] = {}
            for s, (cost, chosen) in table.items():
                for t in range(-1, distance + 1):
                    new = cost + work(group, t)
                    if new < step.get(s + t + 1, (math.inf,))[0]:
                        step[s + t + 1] = new, [*chosen, Part(tuple(group), t)]
            table = step
        best = min(best, table.get(distance + 1, best), key=lambda x: x[0])
    return [p for p in best[1] if p.threshold >= 0]


def _mask(bits: tuple[int, ...]) -> int:
    """A signed 64-bit number with these bits set."""
    return int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))


def _flips(bits: tuple[int, ...], most: int) -> list[int]:
    """Every mask that changes up to ``most`` of the bits."""
    return [_mask(c) for k in range(most + 1) for c in combinations(bits, k)]


def _spread(value: Column, masks: list[int]) -> Column:
    return F.explode(F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda m: value.bitwiseXOR(m)))


def links(distinct: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints connected by steps of at most ``distance`` bits.

    ``distinct`` holds each fingerprint once.
    """
    n, both = _bit_counts(distinct)
    value = F.col("fingerprint")
    keyed = None
    for i, part in enumerate(plan_parts(n, both, distance)):
        mask = _mask(part.bits)
        probes = distinct.select(value, _spread(value.bitwiseAND(mask), _flips(part.bits, part.threshold)).alias("key"))
        own = probes.select("fingerprint", F.lit(i).alias("part"), "key", (F.col("key") == value.bitwiseAND(mask)).alias("own"))
        keyed = own if keyed is None else keyed.unionAll(own)
    sizes = keyed.groupBy("part", "key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stage(keyed.join(sizes, ["part", "key"]))
    small = buckets.filter(F.col("n") <= crowded)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (small.filter("own").select("part", "key", value.alias("a"))
             .join(small.select("part", "key", value.alias("b")), ["part", "key"])
             .filter((F.col("a") != F.col("b")) & near).select("a", "b"))
    return pairs.unionAll(_meetings(buckets.filter(F.col("n") > crowded).select("fingerprint").distinct(), distance))


def _meetings(dense: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, found at values that lie between two of them.

    Fingerprints within 2r bits have a value within r bits of both, and all that meet at one value are within
    2r of each other, so each is linked to the smallest there: as many rows as fingerprints times values, in
    groups no larger than the number of values. For an odd distance, meetings one bit further are verified.
    """
    radius = -(-distance // 2)
    met = dense.select("fingerprint", _spread(F.col("fingerprint"), _flips(tuple(range(BITS)), radius)).alias("at"))
    groups = met.groupBy("at").agg(F.sort_array(F.collect_list("fingerprint")).alias("all")).filter(F.size("all") > 1)
    if distance % 2 == 0:
        return groups.select(F.col("all")[0].alias("a"), F.explode("all").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return groups.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")).filter(near & (F.col("a") < F.col("b")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    ``component_id`` is the smallest id among the documents reachable over links of at most ``distance``
    bits, the row's own included. Texts without words have fingerprint 0 and are linked like any other. Null ids
    take part in links but never name a component unless all its ids are null.
    """
    own = stage(fingerprints(docs, doc_id, text, width))
    distinct = stage(own.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stage(rooted.join(names, "root").select("fingerprint", "component_id"))
    return own.join(named, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")
