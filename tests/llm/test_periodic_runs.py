"""Runs of repeated words against a plain search over all periods; all texts are made up for the test."""

import random

import pytest

from paddock.llm import periodic_runs
from tests.llm.rows import COLUMNS, odd_rows


def plain(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            stop = start + q
            while stop < len(words) and words[stop] == words[stop - q]:
                stop += 1
            if stop - start >= max(least, 2 * q) and not any(
                    all(words[i] == words[i - p] for i in range(start + p, stop)) for p in range(1, q)):
                found.append((start, stop - start, q))
            start = stop - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts() -> list[str]:
    r = random.Random(3)
    out = ["", "a", "a " * 11, "a " * 12, "a b " * 6, "ab c " * 5 + "ab", "x y z " * 40 + "x"]
    for _ in range(400):
        letters, words = "abcdef"[: r.randint(1, 6)], []
        while len(words) < r.randint(1, 90):
            piece = [r.choice(letters) for _ in range(r.randint(1, 9))]
            words += piece * r.choice([1, 1, 2, 3, 5])
        out.append(" ".join(words))
    fib = ["a", "ab"]
    while len(fib[-1]) < 300:
        fib.append(fib[-1] + fib[-2])
    return out + [" ".join(fib[-1])]


@pytest.mark.parametrize("least", [1, 2, 7, 12])
def test_runs_equal_a_search_over_all_periods(least):
    for text in texts():
        n, runs, left = periodic_runs.collapse(text.encode(), least)
        words = text.split()
        assert (n, runs) == (len(words), plain(words, least)), text
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert left.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_every_row_keeps_its_columns(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], COLUMNS + ", Runs int")
    got = {r.Runs: r for r in periodic_runs.drop_repeats(docs).collect()}
    assert len(got) == len(rows)
    for i, row in enumerate(rows):
        words = (row[1] or "").encode().split()
        runs = [tuple(r) for r in got[i]["runs_"]]
        assert tuple(got[i])[:4] == row and got[i].n_words == len(words)
        if len(words) < 1000:
            assert runs == plain(words, 12)
    longest = next(r for r in got.values() if r.doc_id == 44)
    assert [tuple(r) for r in longest["runs_"]] == [(0, 30_000, 1)] and longest.collapsed == "word"


def test_an_empty_table(spark):
    assert periodic_runs.drop_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
