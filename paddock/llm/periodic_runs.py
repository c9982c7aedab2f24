"""Finds stretches of a text that repeat themselves, and drops the repeats.

A run is a longest stretch of words that equals itself shifted by its smallest period q,
at least twice q long. As words are appended, the path from the new prefix to the root of
the suffix automaton's link tree is recoloured with the new end. The path was coloured in
segments, each with the last place where its words ended before. If that place is no
further back than the segment's longest word sequence, the sequence follows itself: a
square, which is extended to its run. Link-cut access keeps the segments few.

Words are what ASCII white space separates. Null and empty texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paddock.llm.common import free_name, small_batches, word_numbers

LEAST_WORDS = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's states: link and longest length of each, and the state of each prefix.

    State 1 is the root; its link is 0, which is no state.
    """
    link, length, to, prefixes, last = [0, 0], [0, 0], [{}, {}], [], 1
    for w in words:
        new, p = len(link), last
        link.append(1)
        length.append(length[last] + 1)
        to.append({})
        while p and w not in to[p]:
            to[p][w] = new
            p = link[p]
        if p:
            q = to[p][w]
            if length[q] != length[p] + 1:
                copy = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                to.append(dict(to[q]))
                while p and to[p].get(w) == q:
                    to[p][w] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        prefixes.append(new)
        last = new
    return link, length, prefixes


class ColouredPaths:
    """The link tree in paths of one colour each, every path held as a splay tree ordered by depth."""

    def __init__(self, link: list[int]):
        n = len(link)
        self.up, self.left, self.right, self.colour = [p if p > 1 else 0 for p in link], [0] * n, [0] * n, [0] * n

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        above = up[p]
        if left[above] == p:
            left[above] = x
        elif right[above] == p:
            right[above] = x
        if left[p] == x:
            left[p] = child = right[x]
            right[x] = p
        else:
            right[p] = child = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, above
        left[0] = right[0] = 0

    def _splay(self, x: int) -> None:
        """Makes ``x`` the top of its path's tree, which carries the colour."""
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            above = up[p]
            if above and (left[above] == p or right[above] == p):
                self.colour[x] = self.colour[above]
                self._rotate(p if (left[above] == p) == (left[p] == x) else x)
            else:
                self.colour[x] = self.colour[p]
            self._rotate(x)

    def recolour(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Gives the path from ``x`` to the root one colour; the deepest node and the colour of each segment it had."""
        below, segments = 0, []
        while x:
            self._splay(x)
            segments.append((x, self.colour[x]))
            if cut := self.right[x]:
                self.colour[cut] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour
        return segments


def runs_in(words: list[int], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words."""
    link, length, prefixes = suffix_links(words)
    paths, found, known, n = ColouredPaths(link), [], {}, len(words)
    for end, state in enumerate(prefixes, 1):
        for deepest, before in paths.recolour(state, end):
            period = end - before
            # Within the last run found with this period, the square belongs to that run.
            if before and period <= length[deepest] and known.get(period, 0) < end:
                start, stop = before - length[deepest], end
                while stop < n and words[stop] == words[stop - period]:
                    stop += 1
                known[period] = stop
                if stop - start >= least:
                    found.append((start, stop - start, period))
    return found


def _suspects(ids: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches that hold all runs of at least ``least`` words.

    Shifted by its period, half of a run or more lies on itself. So each of its words lies in some sequence of
    ``least // 2`` words that the text holds twice.
    """
    width = max(least // 2, 1)
    if len(ids) < max(least, 2):
        return
    mixed, keys = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), np.zeros(len(ids) - width + 1, np.uint64)
    mixed ^= mixed >> np.uint64(29)
    for i in range(width):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + mixed[i : i + len(keys)]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    breaks = np.flatnonzero(np.diff(at) > width)
    for first, last in zip(np.append(0, breaks + 1), np.append(breaks, len(at) - 1)):
        if at[last] + width - at[first] >= least:
            yield int(at[first]), int(at[last]) + width


def collapse(text: bytes | None, least: int = LEAST_WORDS) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs by start and period, and the words outside repeats, joined by spaces."""
    words = (text or b"").split()
    _, ids = word_numbers(words)
    runs = sorted(((a + start, length, period) for a, b in _suspects(ids, least) for start, length, period in runs_in(ids[a:b].tolist(), least)),
                  key=lambda r: (r[0], r[2]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        return len(words), runs, b" ".join(words[i] for i in np.flatnonzero(kept))
    return len(words), runs, b" ".join(words)


def drop_repeats(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """All rows with n_words, runs (start, length and period in words) and collapsed, the text without repeats.

    Of a word in several runs, one repeat is enough to drop it. Columns of these names are kept as they are; the new
    ones then get an underscore.
    """
    names = [free_name(docs, n) for n in ("n_words", "runs", "collapsed")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [collapse(t, least) for t in batch[text].cast(pa.binary()).to_pylist()]
            n, runs, left = zip(*found)
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64()), pa.array(runs, _RUNS), pa.array(left, pa.binary()).cast(pa.string())],
                                             [*batch.schema.names, *names])

    added = f"{names[0]} long, {names[1]} array<struct<start long, length long, period long>>, {names[2]} string"
    new = docs.sparkSession.createDataFrame([], added).schema
    return docs.mapInArrow(read, StructType([*docs.schema, *new]))
