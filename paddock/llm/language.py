"""Language identification by rank-order profiles.

Each language is described by its most frequent letter n-grams (one to three
letters, word edges included) in rank order. A document's own most frequent
n-grams are ranked the same way, and the language whose ranks are least out of
place wins (Cavnar and Trenkle, 1994).

Profiles are counted over every labelled document given: tasks count n-grams
per language, Spark adds the counts up, and only the top ranks of each
language reach the driver (``PROFILE_SIZE`` rows a language).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paddock.llm.common import small_batches

PROFILE_SIZE = 300
UNKNOWN = "und"
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _letter_runs(text: str) -> np.ndarray:
    """Code points of the lower-cased text's letters, with one space before, between and after words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    runs = np.where(letter, points, 32)[keep].astype(np.int64)
    ends = [32] if len(runs) and runs[-1] != 32 else []
    return np.concatenate([[32], runs, ends]).astype(np.int64) if len(runs) else runs


def _count(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Adds up counts given per code in several arrays."""
    both, where = np.unique(np.concatenate(codes), return_inverse=True)
    return both, np.bincount(where, np.concatenate(counts), len(both)).astype(np.int64)


def ngrams(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the one- to three-letter n-grams, ascending, and their counts.

    An n-gram's code packs its code points into 21 bits each. Long texts are
    counted in pieces, so memory does not grow with all their n-grams.
    """
    found = []
    for at in range(0, max(len(runs), 1), _CHUNK):
        a = runs[at : at + _CHUNK + 2]
        own = min(_CHUNK, len(a))
        two = a[:-1] | a[1:] << 21
        three = two[:-1] | a[2:] << 42
        one = a[:own]
        found.append(np.unique(np.concatenate([one[one != 32], two[:own], three[:own]]), return_counts=True))
    return found[0] if len(found) == 1 else _count(*map(list, zip(*found, strict=True)))


@dataclass(frozen=True)
class Profiles:
    """Ranks of the profile n-grams (columns) in each language (rows); absent ones have rank ``size``."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 (nothing in common) to 1 (the same ranks)."""
        runs = _letter_runs(text or "")
        if not len(runs) or not self.languages:
            return UNKNOWN, 0.0
        codes, counts = ngrams(runs)
        top = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        ranks = np.where(self.codes[at] == top, self.ranks[:, at], self.size)
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top))))
        distance = apart.sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (len(top) * self.size))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def add_up() -> None:
        for lang, runs in waiting.items():
            new = ngrams(np.concatenate([runs[0], *(r[1:] for r in runs[1:])]))
            totals[lang] = _count(*map(list, zip(totals[lang], new, strict=True))) if lang in totals else new
        waiting.clear()

    letters = 0
    for batch in small_batches(batches):
        for text, lang in zip(batch.column(0), batch.column(1), strict=True):
            runs = _letter_runs(text.as_py())
            if len(runs):
                waiting.setdefault(lang.as_py(), []).append(runs)
                letters += len(runs)
            if letters > _CHUNK:
                add_up()
                letters = 0
    add_up()
    for lang, (codes, counts) in totals.items():
        for i in range(0, len(codes), 10_000):
            c = codes[i : i + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(c)), pa.array(c), pa.array(counts[i : i + 10_000])],
                                             ["lang", "code", "n"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language that labels a document with letters; rows without text or label are left out.

    N-grams that are equally frequent rank by code, so the result does not depend on the order of rows.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(_count_by_language, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).collect()
    languages = sorted({r.lang for r in top})
    codes = np.array(sorted({r.code for r in top}), np.int64)
    ranks = np.full((len(languages), len(codes)), size, np.int64)
    for r in top:
        ranks[languages.index(r.lang), np.searchsorted(codes, r.code)] = r.rank - 1
    return Profiles(languages, codes, ranks, size)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Every row with two more columns: ``lang_pred`` and ``lang_score``.

    Texts that are null or have no letter get ``und`` and 0. Where two languages
    are equally close, the one first in the alphabet wins. An input column of
    either name is replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    at = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [profiles.closest(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, *added]))


# Text in none of the learned languages scores well below this share of what nearly all labelled documents reach.
FLOOR_SHARE, NEARLY_ALL = 0.75, 0.999


def least_likeness(scored: DataFrame) -> float:
    """The ``lang_score`` below which a text resembles no learned language.

    ``scored`` are labelled documents that the profiles were not learned from; without any, the result is 0.
    """
    reached = scored.filter("lang_score > 0").agg(F.percentile_approx("lang_score", 1 - NEARLY_ALL, 10_000)).first()[0]
    return FLOOR_SHARE * (reached or 0.0)
