"""The licence scan against a plain search for every phrase."""

import re

from pyspark.sql import functions as F

from paddock.llm.licenses import NOTICES, scan_licenses
from tests.llm.rows import COLUMNS, odd_rows

TEXTS = ["Released under the MIT License.", "mit  LICENSE, mit-license; mit\nlicense permit license", "the GNU General Public License, version 3",
         "General general public license apache license apache", "Licensed under CC BY-NC 4.0.", "license", "ümit license mit license", None]


def plain(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = set()
    for n in NOTICES:
        for i in range(len(words) - len(n.key) + 1):
            if tuple(words[i : i + len(n.key)]) == n.key:
                found.add((n.label, n.base, i))
    return len(words), found


def test_finds_every_place_of_every_key_phrase(spark):
    rows = odd_rows() + [(200 + i, t, "en", "s") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("words", F.lit(1)).withColumn("hits", F.lit(2)).withColumn("n_words", F.lit(3))
    got = scan_licenses(docs).collect()
    assert len(got) == len(rows) and (got[0].words, got[0].hits) == (1, 2)
    for r in got:
        n, found = plain(r.text)
        assert r.n_words == n, r.text
        assert {(p.label, p.base, p.start) for p in r.licenses} == found
        assert all(0 < p.score <= 1 for p in r.licenses)


def test_score_counts_the_notice_around_the_key_phrase(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License."), (2, "mit license")], "doc_id long, text string")
    got = {r.doc_id: max(p.score for p in r.licenses) for r in scan_licenses(docs).collect()}
    assert got == {1: 1.0, 2: 0.4}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], COLUMNS)).collect() == []
