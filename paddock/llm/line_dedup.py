"""Removes lines that many documents share.

Two Bloom filters over all lines come first: one of lines seen once, one of
lines seen at least twice. Only lines that the second filter suspects are
shuffled, by digest, for an exact count of their documents and the choice of
their first occurrence. The filters never miss a repeated line, and what they
suspect wrongly the count clears, so the result is exact whatever their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.llm.common import free_name, row_key, small_batches, stage

# Bits of each filter. The pair goes to every task: 16 MB, at any size of corpus. Above some 10 million
# lines more unique lines pass as suspects; the exact count then does more of the work.
FILTER_BITS = 1 << 26
_BLOCK = 512  # bytes in which filters travel


def line_keys(text: str | bytes | None) -> list[bytes]:
    """Every line's key: ASCII white space stripped at both ends, A-Z lower-cased."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return [line.strip() for line in raw.lower().split(b"\n")]


def _own_keys(text: bytes | None, least_chars: int) -> set[bytes]:
    """The keys that count for a document: each once, long enough in code points."""
    return {k for k in line_keys(text) if len(k) >= least_chars and (least_chars <= 1 or len(k.decode("utf-8", "replace")) >= least_chars)}


class SeenTwice:
    """Bits of lines seen once and lines seen twice; pairs of filters add up in any order."""

    def __init__(self, bits: int):
        self.bits, self.once, self.twice = bits, np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def _spots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & np.uint64(self.bits - 1), hashes >> np.uint64(32) & np.uint64(self.bits - 1)

    @staticmethod
    def _held(bits: np.ndarray, spots: np.ndarray) -> np.ndarray:
        return (bits[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @staticmethod
    def _put(bits: np.ndarray, spots: np.ndarray) -> None:
        np.bitwise_or.at(bits, spots >> np.uint64(3), np.left_shift(np.uint8(1), (spots & np.uint64(7)).astype(np.uint8)))

    def add(self, hashes: np.ndarray) -> None:
        own, times = np.unique(hashes, return_counts=True)
        a, b = self._spots(own)
        again = (times > 1) | (self._held(self.once, a) & self._held(self.once, b))
        for spots in (a, b):
            self._put(self.once, spots)
            self._put(self.twice, spots[again])

    def merge(self, at: int, once: bytes, twice: bytes) -> None:
        """Adds block ``at`` of another pair."""
        own = slice(at * _BLOCK, (at + 1) * _BLOCK)
        o, t = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
        self.twice[own] |= t | self.once[own] & o
        self.once[own] |= o

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        a, b = self._spots(hashes)
        return self._held(self.twice, a) & self._held(self.twice, b)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        once, twice = self.once.reshape(-1, _BLOCK), self.twice.reshape(-1, _BLOCK)
        used = np.flatnonzero(once.any(axis=1))
        for i in range(0, len(used), 4096):
            at = used[i : i + 4096]
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array([x.tobytes() for x in once[at]], pa.binary()),
                                              pa.array([x.tobytes() for x in twice[at]], pa.binary())], ["at", "once", "twice"])


_BLOCKS = "at int, once binary, twice binary"


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _hashes(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64)


def seen_twice(docs: DataFrame, text: str, least_chars: int, bits: int) -> SeenTwice:
    """The filters over the lines of all documents: each task fills a pair, Spark merges them block by block."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SeenTwice(bits)
        for batch in small_batches(batches):
            own.add(_hashes(k for t in _texts(batch.column(0)) for k in _own_keys(t, least_chars)))
        yield from own.blocks()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SeenTwice(bits)
        for batch in small_batches(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own.merge(*row)
        yield from own.blocks()

    parts = docs.select(text).mapInArrow(fill, _BLOCKS).repartition("at").mapInArrow(merge, _BLOCKS)
    total = SeenTwice(bits)
    for row in parts.collect():
        total.merge(row.at, row.once, row.twice)
    return total


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_docs: int = 10, least_chars: int = 1,
                      keep_first: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every row, its text without lines found in at least ``least_docs`` documents, plus ``n_lines`` and ``n_dropped``.

    Lines are compared by key (see ``line_keys``); keys shorter than ``least_chars`` code points are left alone.
    Every row counts as a document, and a line repeated within one counts once. With ``keep_first``, the
    document of the smallest id (and row hash) keeps such a line where it first stands, and repeats within that
    document go too. Null and empty texts are one empty line and become an empty text if a line is dropped, else
    stay as they are. Input columns named n_lines or n_dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    filters = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, text, least_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys = [(i, k) for i, t in enumerate(_texts(batch.column(3))) for k in _own_keys(t, least_chars)]
            hit = np.flatnonzero(filters.value.suspects(_hashes(k for _, k in keys)))
            rows = pa.array([keys[j][0] for j in hit], pa.int32())
            digests = pa.array([xxhash.xxh3_128_digest(keys[j][1]) for j in hit], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in range(3)), digests], ["key_a", "key_b", "id", "line"])

    rows = docs.select(*row_key(doc_id, text), F.col(doc_id).alias("id"), text)
    kind = docs.schema[doc_id].dataType.simpleString()
    found = stage(rows.mapInArrow(suspects, f"key_a long, key_b long, id {kind}, line binary"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key_a", "key_b")).alias("first")
    # Staged, so that the join deals both sides out anew and Spark can split the rows of a very common line.
    shared = stage(found.groupBy("line").agg(F.count("*").alias("n"), *[first] * keep_first).filter(F.col("n") >= least_docs))
    kept = ((F.col("first.key_a") == F.col("key_a")) & (F.col("first.key_b") == F.col("key_b"))) if keep_first else F.lit(False)
    drops = (found.join(shared, "line").select("key_a", "key_b", F.struct("line", kept.alias("kept")).alias("line"))
             .groupBy("key_a", "key_b").agg(F.collect_set("line").alias("lines")))
    a, b, lines = (free_name(docs, n) for n in ("key_a", "key_b", "lines"))
    keyed = docs.select("*", *(k.alias(n) for k, n in zip(row_key(doc_id, text), (a, b), strict=True)))
    joined = keyed.join(drops.toDF(a, b, lines), [a, b], "left").select(*docs.columns, lines)
    return _rewrite(joined, docs.schema, docs.columns.index(text))


def _without(text: str | None, lines: list[dict]) -> tuple[str | None, int, int]:
    """The text without the listed lines, how many lines it had and how many went."""
    parts = (text or "").split("\n")
    if not lines:
        return text, len(parts), 0
    left = {x["line"]: int(x["kept"]) for x in lines}
    out = []
    for part, key in zip(parts, line_keys(text), strict=True):
        may = left.get(xxhash.xxh3_128_digest(key))
        if may is None or may > 0:
            out.append(part)
        if may:
            left[xxhash.xxh3_128_digest(key)] = 0
    return "\n".join(out), len(parts), len(parts) - len(out)


def _rewrite(joined: DataFrame, schema: StructType, at: int) -> DataFrame:
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            done = [_without(t, x) for t, x in zip(batch.column(at).to_pylist(), batch.column(len(schema)).to_pylist(), strict=True)]
            columns = list(batch.columns)[:-1]
            columns[at] = pa.array([x[0] for x in done], columns[at].type)
            counts = [pa.array([x[i] for x in done], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [*schema.names, "n_lines", "n_dropped"])

    return joined.mapInArrow(rewrite, StructType([*schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())]))
