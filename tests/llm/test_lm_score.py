"""Cross-entropy difference: target-like documents score lower."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from paddock.llm import lm_score
from tests.llm.rows import COLUMNS, odd_rows, prose


def test_target_like_documents_score_lower(spark):
    other = lambda i: " ".join(prose(i).split()[::-1]).replace("a", "o")
    rows = odd_rows() + [(1000 + i, prose(1000 + i), "en", "s") for i in range(100)] + [(2000 + i, other(i), "en", "s") for i in range(100)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(1000 + i, 1, 0) for i in range(50)] + [(2000, 0, 0)], "doc_id long, quality int, toxic int")
    got = lm_score.score(docs, labels).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert max(by[1000 + i].score for i in range(50, 100)) < min(by[2000 + i].score for i in range(100))
    assert (by[41].n_tokens, by[41].score) == (0, 0.0) and by[44].n_tokens == 30_000


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], COLUMNS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert lm_score.score(docs, labels).count() == 0


@pytest.mark.parametrize("share, docs_a_block", [(1, 1), (500, 7), (10**9, 512)])
def test_losses_equal_a_plain_count_however_the_counting_is_shared(spark, monkeypatch, share, docs_a_block):
    monkeypatch.setattr(lm_score, "BLOCK_DOCS", docs_a_block)
    texts = {i: prose(i) + f" rare{i} rare{i % 7} rare{i}" for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    got = lm_score.score(docs, labels, share).collect()
    tokens = {i: t.lower().split() for i, t in texts.items()}
    distinct = len({w for t in tokens.values() for w in t})

    def losses(ids):
        words = Counter(w for i in ids for w in tokens[i])
        pairs = Counter(p for i in ids for p in zip(tokens[i], tokens[i][1:]))
        single = lambda w: (words[w] + 1) / (words.total() + distinct + 1)
        seen = lambda b, w: single(w) if b is None else pairs[b, w] / max(words[b], 1)
        return {i: -sum(math.log(0.6 * seen(b, w) + 0.4 * single(w)) for b, w in zip([None, *t], t)) / len(t) for i, t in tokens.items()}

    background, target = losses(range(40)), losses(range(20))
    assert len(got) == 40
    for r in got:
        assert (r.background_loss, r.target_loss) == pytest.approx((background[r.doc_id], target[r.doc_id])), r.doc_id


def test_documents_travel_compressed_by_block():
    rows = {"block": [i // 50 for i in range(100)], "role": [1] * 100, "text": [prose(i) if i % 9 else None for i in range(100)], "doc_id": list(range(100))}
    bundles = pa.Table.from_batches(lm_score._bundle(iter([pa.RecordBatch.from_pydict(rows)])))
    assert bundles["block"].to_pylist() == [0, 1]
    assert lm_score._unbundle(bundles["docs"]).to_pydict() == rows
    assert sum(map(len, bundles["docs"].to_pylist())) < sum(len(t or "") for t in rows["text"]) / 2
