"""Conversation repair against a search over all edits; all turns are made up for the test."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from paddock.llm import turns

COLUMNS = "conv_id long, turn long, role string, text string, extra int"
SPACE = re.compile(r"[^ \t\n\x0b\x0c\r]")


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """Cost, audit and text of the best repair of (role, text, fault) rows, by best-first search over whole repairs."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        roles = "".join((r or " ")[0] for r, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        if not re.fullmatch("(s?(ua)*u?)?", roles) or (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, (*out, (new, text))))


def plain(rows: list[tuple]) -> dict:
    """The report and digest of one conversation."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or ""))
    seen, judged = set(), []
    for _, _, role, text, _ in rows:
        role, text = role or "", text or ""
        letters = SPACE.findall(text)
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = [r[1] for r in rows if r[1] is not None]
    cost, audit, text = cheapest(judged)
    initials = [(r or " ")[0] for r, _, _ in judged]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: sum(x[2] == f for x in judged) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "sha256": sha256(text.encode()).hexdigest()}


def made_up() -> list[tuple]:
    r = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(r.randint(1, 9)):
            text = r.choice(["Yes.", "No!", "Why?", "cut off", " \t", "", f"Line {turn}.\nMore.", "Ünï 漢字?", None, "Done. \n"])
            rows.append((conv, turn * r.choice([1, 1, 2]), r.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]), text, 1))
    # Each turn number once in a conversation, so that the order is given; then repeated rows, turns without a number and without an id.
    rows = list({r[:2]: r for r in rows}.values())
    return rows + rows[:5] + rows[:3] + [(70, None, "user", "Hello.", 1), (70, 3, "assistant", "Hi.", 1), (None, 1, "user", "Hm?", 1), (71, None, None, None, None)]


@pytest.mark.parametrize("least_block", [2, 64])
def test_repairs_are_the_cheapest_and_first_in_ascii(spark, monkeypatch, least_block):
    """With blocks of two turns every conversation passes several checkpoints; the result is the same."""
    monkeypatch.setattr(turns, "LEAST_BLOCK", least_block)
    rows = made_up()
    report, repaired = turns.repair(spark.createDataFrame(rows, COLUMNS))
    hashes = {r.conv_id: r.sha256 for r in turns.digests(repaired).collect()}
    by = defaultdict(list)
    for row in rows:
        by[row[0]].append(row)
    got = {r.conv_id: r.asDict() for r in report.collect()}
    assert got.keys() == by.keys()
    for conv, own in by.items():
        want = plain(own)
        found = {**got[conv], "sha256": hashes.get(conv, sha256(b"").hexdigest())}
        assert {k: found[k] for k in want} == want, conv


def test_a_long_conversation_spreads_over_blocks(spark):
    """A conversation that only lacks its last answer gets one, however long it is."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.", 0) for i in range(20_001)]
    report, repaired = turns.repair(spark.createDataFrame(rows, COLUMNS).repartition(7))
    (r,) = report.collect()
    assert (r.cost, r.audit, r.illegal, r.gaps) == (3, "K" * 20_001 + "I", 0, 0)
    assert repaired.count() == 20_002 and repaired.select("block").distinct().count() > 50


def test_an_empty_table(spark):
    report, repaired = turns.repair(spark.createDataFrame([], COLUMNS))
    assert report.count() == repaired.count() == turns.digests(repaired).count() == 0
