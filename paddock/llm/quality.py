"""Quality rules: plain text statistics, likeness to trusted text by hashed n-grams, and words that tell toxic text.

Words and word pairs are hashed into ``BUCKETS`` buckets. Two multinomials over
the buckets, one of trusted documents and one of the whole corpus, give every
document a log-likelihood ratio per n-gram (Xie et al., 2023). A document is
kept if it reaches the ratio that nearly all trusted documents reach which the
model has not seen: a fixed threshold, with no sampling.

A few insults hardly move the mean over a long document. So words found in a far
larger share of toxic than of trusted documents are learned by themselves, and
their log odds are summed over a document, which its length does not dilute.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import WHITE, small_batches, word_numbers
from paddock.llm.trusted import mark_trusted

BUCKETS = 1 << 16
# Share of unseen trusted documents that may fail each threshold.
LOST_SHARE = 0.002
# Fewest words of a document, and most percent of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
# A telling word's share of toxic documents against that of trusted ones, and its G statistic; chance gives 20 to one word in 100,000.
TELLING_RATIO, TELLING_G = 3, 20
SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?()[]{}'\""
_MIX = np.uint64(0x9E3779B97F4A7C15)


def buckets(words: list[bytes], distinct: list[bytes] | None = None, ids: np.ndarray | None = None) -> np.ndarray:
    """Bucket of each word, then of each pair of neighbours."""
    if distinct is None:
        distinct, ids = word_numbers(words)
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))[ids]
    pairs = (own[:-1] * _MIX + own[1:]) * _MIX >> np.uint64(32)
    return (np.concatenate([own, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class Likeness:
    """Log-likelihood ratio of each bucket, and the mean ratio that a document must reach.

    ``telling`` has the log odds of words that tell toxic documents, and ``most_toxic`` the largest sum that is let pass.
    """

    ratios: np.ndarray
    threshold: float
    telling: dict[bytes, float] = field(default_factory=dict)
    most_toxic: float = 0.0

    def of(self, found: np.ndarray) -> float:
        """Mean ratio over a document's n-grams; 0 without any."""
        return float(self.ratios[found].mean()) if len(found) else 0.0


def plain_words(distinct: list[bytes]) -> set[bytes]:
    """The words in lower case and without punctuation around them."""
    return {w.lower().strip(_PUNCTUATION) for w in distinct} - {b""}


def learn_telling_words(marked: DataFrame) -> dict[bytes, float]:
    """Log odds of the words that stand in a far larger share of toxic documents than of a trusted half."""
    labelled = marked.filter("role IN (-1, 1)")
    n = {r["role"]: r["count"] for r in labelled.groupBy("role").count().collect()}
    if len(n) < 2:
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for text, role in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[role == 1].update(plain_words((text or b"").split()))
            words = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *(pa.array([f[w] for w in words], pa.int64()) for f in found)],
                                             ["word", "toxic", "trusted"])

    counted = labelled.mapInArrow(count, "word binary, toxic long, trusted long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("trusted").alias("trusted"))
    both = F.col("toxic") + F.col("trusted")
    part = lambda found, role: F.when(F.col(found) > 0, F.col(found) * F.log(F.col(found) * (n[-1] + n[1]) / (both * n[role]))).otherwise(0.0)
    telling = counted.filter((F.col("toxic") / n[-1] > TELLING_RATIO * F.col("trusted") / n[1])
                             & (2 * (part("toxic", -1) + part("trusted", 1)) > TELLING_G))
    odds = F.log((F.col("toxic") + 0.5) / (n[-1] + 1)) - F.log((F.col("trusted") + 0.5) / (n[1] + 1))
    return {bytes(word): value for word, value in telling.select("word", odds).collect()}


def fit_likeness(docs: DataFrame, labels: DataFrame, lost: float = LOST_SHARE) -> Likeness:
    """The multinomials over all documents and a trusted half, telling words, and both thresholds from the other half.

    Only documents that pass the base rules set the thresholds, since the others are never kept.

    Without trusted documents every ratio is 0 and every document reaches the threshold.
    """
    marked = mark_trusted(docs, labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in small_batches(batches):
            for text, role in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.bincount(buckets((text or b"").split()), minlength=BUCKETS)
                totals[0] += own
                if role == 1:
                    totals[1] += own
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[0, used]), pa.array(totals[1, used])],
                                         ["bucket", "n", "trusted"])

    counted = marked.mapInArrow(count, "bucket int, n long, trusted long").groupBy("bucket").agg(F.sum("n"), F.sum("trusted"))
    totals = np.ones((2, BUCKETS))
    for bucket, n, trusted in counted.collect():
        totals[:, bucket] += n, trusted
    if totals[1].sum() == BUCKETS:
        return Likeness(np.zeros(BUCKETS), 0.0)
    ratios = np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())
    model = Likeness(ratios, 0.0, learn_telling_words(marked))
    unseen = _measured(marked.filter("role = 2").select(F.lit(0).alias("doc_id"), "text"), model)
    low, high = unseen.filter(~_base_failed(LEAST_WORDS, MOST_REPEATED)).agg(
        F.percentile_approx("likeness", lost, 1_000_000), F.percentile_approx("toxicity", 1 - lost, 1_000_000)).first()
    return Likeness(ratios, float("-inf") if low is None else low, model.telling, high or 0.0)


def _repeated(ids: np.ndarray, distinct: int, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    if len(ids) < width:
        return 0
    codes = ids[: len(ids) - width + 1]
    for k in range(1, width):
        if k > 1 and distinct > 1 << 20:  # keeps codes within 64 bits
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * distinct + ids[k : len(ids) - width + 1 + k]
    _, where, times = np.unique(codes, return_inverse=True, return_counts=True)
    again, held = times[where] > 1, np.zeros(len(ids), bool)
    for k in range(width):
        held[k : len(ids) - width + 1 + k] |= again
    return int(held.sum())


def measure(text: str | None, model: Likeness) -> tuple[int, int, int, int, int, float, float]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, likeness and toxicity of a text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    distinct, ids = word_numbers(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(raw.count(bytes([c])) for c in SYMBOLS),
            len(lines) - len(set(lines)), _repeated(ids, len(distinct)), model.of(buckets(words, distinct, ids)),
            math.fsum(model.telling.get(w, 0.0) for w in plain_words(distinct)) if model.telling else 0.0)


def _measured(docs: DataFrame, model: Likeness) -> DataFrame:
    """What ``measure`` finds in each row of (doc_id, text)."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness", "toxicity"]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [measure(t, sent.value) for t in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], pa.float64() if i >= 5 else pa.int64()) for i in range(7)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measured, ", ".join([f"doc_id {kind}", *(f"{n} long" for n in names[:5]), "likeness double", "toxicity double"]))


def _base_failed(least_words: int, most_repeated: int) -> Column:
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judge(docs: DataFrame, model: Likeness, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
          most_repeated: int = MOST_REPEATED) -> DataFrame:
    """Each document's statistics and verdict.

    Returns doc_id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words`` (words in three-word windows that occur again), ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` percent repeated), ``likeness``, ``toxicity`` (log odds of its
    words that tell toxic documents) and ``kept``. Words are parted by ASCII white space; null and empty texts have none and fail.
    """
    measured = _measured(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model)
    fits = (F.col("likeness") >= model.threshold) & (F.col("toxicity") <= model.most_toxic)
    return measured.withColumn("base_failed", _base_failed(least_words, most_repeated)).withColumn("kept", ~F.col("base_failed") & fits)
