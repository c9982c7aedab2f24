"""Text statistics against a plain count, and the verdict on junk."""

from collections import Counter

import numpy as np

from paddock.llm import quality
from tests.llm.rows import COLUMNS, odd_rows, prose

SPACE = " \t\n\x0b\x0c\r"


def plain(text):
    text = text or ""
    words = [w for w in "".join(" " if c in SPACE else c for c in text).split(" ") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(again)


def test_statistics_equal_a_plain_count():
    model = quality.Likeness(np.zeros(quality.BUCKETS), 0.0)
    for text in [t for _, t, *_ in odd_rows()] + ["a b c a b c", "a b", "# <b> | x\nx\n x\nx", "a a a a"]:
        assert quality.measure(text, model)[:5] == plain(text), text


def test_judges_junk_and_keeps_prose(spark):
    junk = lambda i: " ".join(w + "$$$" for w in prose(i).split())
    rows = odd_rows() + [(1000 + i, prose(1000 + i), "en", "s") for i in range(300)] + [(2000 + i, junk(i), "en", "s") for i in range(30)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(1000 + i, 1, 0) for i in range(200)] + [(2000, 0, 0), (1000, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge(docs, quality.fit_likeness(docs, labels)).collect()}
    assert not any(got[2000 + i].kept for i in range(30))
    assert sum(got[1000 + i].kept for i in range(300)) >= 295
    assert got[41].base_failed and got[44].base_failed and not got[40].kept


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = quality.judge(docs, quality.fit_likeness(docs, none)).collect()
    assert all(r.kept != r.base_failed for r in got)
    assert quality.judge(docs.limit(0), quality.fit_likeness(docs.limit(0), none)).count() == 0


def test_tells_unseen_toxic_documents_from_clean_ones(spark):
    # Made-up toxic documents: two insults among 150 harmless words. Some trusted documents are very short.
    insults = ["idiot", "Moron!", "scum", "loser,"]
    toxic = lambda i: f"{prose(i, 70)} {insults[i % 4]} {prose(i + 5000, 80)} {insults[(i + 1) % 4]}"
    rows = [(i, prose(i, 150), "en", "s") for i in range(300)] + [(1000 + i, toxic(i), "en", "s") for i in range(60)]
    rows += [(2000 + i, f"odd{i} few{i}", "en", "s") for i in range(20)]
    docs = spark.createDataFrame(rows, COLUMNS)
    known = [(i, 1, 0) for i in [*range(200), *range(2000, 2020)]] + [(1000 + i, 1, 1) for i in range(30)]
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.judge(docs, quality.fit_likeness(docs, labels)).collect()}
    assert not any(got[1000 + i] for i in range(30, 60))
    assert sum(got[i] for i in range(200, 300)) >= 97
