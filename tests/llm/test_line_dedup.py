"""Shared lines against a plain count, with filters too small to tell lines apart and with large ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.llm.line_dedup import drop_shared_lines
from tests.llm.rows import COLUMNS, odd_rows

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(SPACE))


def rows():
    shared = [(300 + i, f"own line {i}\n  A Shared\tline \r\n\nÜber\na shared\tLINE\n{'x' if i < 9 else 'y'}", "en", "s") for i in range(15)]
    return odd_rows() + shared


@pytest.mark.parametrize("bits,least_chars", [(1 << 12, 1), (1 << 20, 1), (1 << 20, 5)])
def test_drops_lines_of_many_documents(spark, bits, least_chars):
    data = rows()
    docs = Counter(k for _, t, *_ in data for k in {key(x) for x in (t or "").split("\n")} if len(k) >= least_chars)
    frame = spark.createDataFrame(data, COLUMNS).withColumn("lines", F.lit(1)).withColumn("key_a", F.lit(2))
    got = drop_shared_lines(frame, least_docs=10, least_chars=least_chars, filter_bits=bits).collect()
    expected = []
    for i, t, *_ in data:
        lines = (t or "").split("\n")
        left = [x for x in lines if docs[key(x)] < 10]
        expected.append((i, "\n".join(left), len(lines), len(lines) - len(left), 1, 2))
    assert sorted(((r.doc_id, r.text or "", r.n_lines, r.n_dropped, r.lines, r.key_a) for r in got), key=str) == sorted(expected, key=str)


def test_first_occurrence_stays(spark):
    data = [(i, f"shared\nown {i}\nSHARED", "en", "s") for i in range(12)] + [(None, "shared", "en", "s")]
    got = {r.doc_id: r.text for r in drop_shared_lines(spark.createDataFrame(data, COLUMNS), least_docs=10, keep_first=True, filter_bits=1 << 14).collect()}
    assert got[0] == "shared\nown 0" and got[5] == "own 5" and got[None] == ""


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], COLUMNS), filter_bits=1 << 12).collect() == []
