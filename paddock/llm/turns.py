"""Repairs conversations so that turns alternate, by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn; roles count by their first letter. Each turn is kept (free), given
the role user or assistant (3) or deleted (4), and empty turns can be inserted (3). Blank
and repeated turns must go. A turn that stops in mid-sentence costs 3 more if it stays.
Among equally cheap repairs the one whose initials (D, I, K, R) come first in ASCII wins.

The costs of finishing from each of four states are computed from the end. They are held
only at checkpoints, about the square root of a conversation's length apart; each block
between two of them is recomputed from its end while edits are chosen from its start. So
blocks are the unit of work: a conversation of any length spreads over many tasks, and one
step for each conversation sees only a few numbers of each block.

Turns are taken by number, those without one first; turns of one number by role, then by
a hash of their content. Null roles and texts count as empty. Rows without a conversation
id form one conversation. Repeated rows are repeated turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import WHITE, row_key, stage

# States by what stands before: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEPS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
NEEDS = (USER, USER, ASSISTANT, USER)  # the state after a turn that an edit gives its role
NEVER = 1 << 50
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
# Blocks are no shorter than this, so that most conversations are one block.
LEAST_BLOCK = 64


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):  # after two inserted turns a third returns to a state already reached
        costs = [min(c, INSERT + costs[NEEDS[s]]) for s, c in enumerate(costs)]
    return costs


def _edits(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """The edits a turn allows: initial, cost and the state after it."""
    if fault == "d":
        return [("D", DELETE, state)]
    more = CUT_OFF if fault == "t" else 0
    kept = KEEPS.get((role, state))
    return [("D", DELETE, state), *([("K", more, kept)] if kept else []), ("R", REROLE + more, NEEDS[state])]


EDITS = {(s, r, f): _edits(s, r, f) for s in range(4) for r in "suax" for f in ".td"}
END = _with_inserts([0, NEVER, NEVER, 0])


def _before(costs: list[int], role: str, fault: str) -> list[int]:
    """Costs of finishing from before a turn, given those from after it."""
    return _with_inserts([min(c + costs[to] for _, c, to in EDITS[s, role, fault]) for s in range(4)])


def block_costs(roles: str, faults: str) -> list[int]:
    """The least cost of getting from each state before a block to each state after it, row by row."""
    columns = [[0 if s == to else NEVER for s in range(4)] for to in range(4)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        columns = [_before(c, role, fault) for c in columns]
    return [min(columns[to][s], NEVER) for s in range(4) for to in range(4)]


def checkpoints(blocks: list) -> list[list[int]]:
    """Costs of finishing from the end of each block of a conversation, then those from its start."""
    held = [END]
    for b in reversed(blocks):
        held.append([min(min(c + later for c, later in zip(b["costs"][4 * s : 4 * s + 4], held[-1])), NEVER) for s in range(4)])
    return held[-2::-1] + held[-1:]


def walk(roles: str, faults: str, after: list[int], last: bool) -> list[tuple[str, int]]:
    """Edits of a block and the state after it, for each state before it."""
    costs = [after]
    for role, fault in zip(reversed(roles), reversed(faults)):
        costs.append(_before(costs[-1], role, fault))
    costs.reverse()
    out = []
    for state in range(4):
        edits, i = [], 0
        while costs[i][state] < NEVER and (i < len(roles) or last and state not in (START, ASSISTANT)):
            choices = [(*e, i + 1) for e in EDITS[state, roles[i], faults[i]]] if i < len(roles) else []
            choices.append(("I", INSERT, NEEDS[state], i))
            edit, state, i = min((e, to, j) for e, c, to, j in choices if c + costs[j][to] == costs[i][state])
            edits.append(edit)
        out.append(("".join(edits), state))
    return out


def starts(blocks: list) -> list[int]:
    """The state before each block of a conversation."""
    state, out = START, []
    for b in blocks:
        out.append(state)
        state = b["walks"][state]["state"]
    return out


def remaining(edits: str, state: int, roles: str) -> list[tuple[int, int | None, str | None]]:
    """The turns that a block leaves: number, place in the block (none if inserted) and the role given to it."""
    out, i = [], 0
    for n, edit in enumerate(edits):
        if edit != "D":
            state = KEEPS[roles[i], state] if edit == "K" else NEEDS[state]
            out.append((n, None if edit == "I" else i, None if edit == "K" else "user" if state == USER else "assistant"))
        i += edit != "I"
    return out


def _illegal(pairs: str, n: str) -> str:
    return f"size(filter(sequence(1, {n}), i -> {pairs} NOT IN ('su', 'ua', 'au')))"


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the edits that mend it, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. The first table has one row a conversation: conv_id, gaps (turn
    numbers missing between the first and the last), blank, duplicate, truncated (turns by their first fault), illegal
    (neighbours whose roles do not alternate), cost and audit (the edits' initials). The second has conv_id, role and
    text, in the order of block and place.
    """
    white = F.lit(WHITE)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    given = given.select("*", *row_key("conv_id", "role", "text"))
    initial, end = F.left("role", F.lit(1)), F.right(F.rtrim("text", white), F.lit(1))
    fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise(".")
    slim = given.select("conv_id", "turn", "role", "key_a", "key_b", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                        fault.alias("fault"), F.monotonically_increasing_id().alias("copy"))
    order = ["conv_id", "turn", "role", "key_a", "key_b", "copy"]
    placed = stage(slim.repartitionByRange(*order).sortWithinPartitions(*order).drop("role", "copy")
                   .withColumn("place", F.monotonically_increasing_id()))
    repeated = stage(placed.groupBy("key_a", "key_b").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    fault = F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "r").otherwise(F.col("fault"))
    judged = placed.join(repeated, ["key_a", "key_b"], "left").withColumn("fault", fault).drop("first")

    longest = placed.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    bits = (max(LEAST_BLOCK, isqrt(longest)) - 1).bit_length()
    rows = F.array_sort(F.collect_list(F.struct("place", "initial", "fault", "key_a", "key_b")))
    blocks = judged.groupBy("conv_id", F.shiftright("place", bits).alias("block")).agg(rows.alias("rows"))
    joined = lambda column: F.array_join(F.transform("rows", lambda r: r[column]), "")
    blocks = stage(blocks.select("conv_id", F.col("rows")[0]["place"].alias("block"), joined("initial").alias("roles"),
                                 joined("fault").alias("found"), F.transform("rows", lambda r: F.struct(r["key_a"], r["key_b"])).alias("keys"))
                   .withColumn("faults", F.translate("found", "br", "dd"))
                   .withColumn("costs", F.udf(block_costs, "array<long>", useArrow=True)("roles", "faults")))

    parts = F.array_sort(F.collect_list(F.struct("block", "costs", F.left("roles", F.lit(1)).alias("first"), F.right("roles", F.lit(1)).alias("last"),
                                                 F.expr(f"CASE WHEN length(roles) > 1 THEN {_illegal('substr(roles, i, 2)', 'length(roles) - 1')} ELSE 0 END").alias("illegal"))))
    held = stage(blocks.groupBy("conv_id").agg(parts.alias("parts"))
                 .withColumn("held", F.udf(checkpoints, "array<array<long>>", useArrow=True)("parts")))
    between = F.expr(f"CASE WHEN size(parts) > 1 THEN {_illegal('concat(parts[i - 1].last, parts[i].first)', 'size(parts) - 1')} ELSE 0 END")
    totals = held.select("conv_id", F.element_at("held", -1)[START].alias("cost"),
                         (F.aggregate("parts", F.lit(0), lambda n, p: n + p["illegal"]) + between).cast("long").alias("illegal"))
    after = held.select(F.explode(F.expr("transform(parts, (p, i) -> struct(p.block, held[i] AS after, i = size(parts) - 1 AS last))")).alias("p")).select("p.*")

    walks = F.udf(walk, "array<struct<edits string, state int>>", useArrow=True)
    walked = stage(blocks.select("conv_id", "block", "roles", "faults", "keys").join(after, "block")
                   .withColumn("walks", walks("roles", "faults", "after", "last")).drop("after", "last", "faults"))
    ways = F.array_sort(F.collect_list(F.struct("block", F.transform("walks", lambda w: F.struct(w["state"].alias("state"))).alias("walks"))))
    begun = (walked.groupBy("conv_id").agg(ways.alias("ways")).withColumn("starts", F.udf(starts, "array<int>", useArrow=True)("ways"))
             .select(F.explode(F.expr("transform(ways, (w, i) -> struct(w.block, starts[i] AS start))")).alias("w")).select("w.*"))
    chosen = stage(walked.join(begun, "block").withColumn("edits", F.expr("walks[start].edits")).drop("walks"))

    audits = chosen.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "edits"))).alias("parts"))
    audits = audits.select("conv_id", F.array_join(F.transform("parts", lambda p: p["edits"]), "").alias("audit"))
    number = lambda kind: F.count_if(F.col("fault") == kind)
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        number("b").alias("blank"), number("r").alias("duplicate"), number("t").alias("truncated"))
    same = lambda other: F.col("conv_id").eqNullSafe(F.col(other))
    report = (counts.join(totals.withColumnRenamed("conv_id", "c1"), same("c1")).join(audits.withColumnRenamed("conv_id", "c2"), same("c2"))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    left = F.udf(remaining, "array<struct<place int, row int, role string>>", useArrow=True)
    left = (chosen.select("conv_id", "block", "keys", F.explode(left("edits", "start", "roles")).alias("t"))
            .select("conv_id", "block", "t.place", F.col("t.role").alias("new_role"), F.expr("keys[t.row]").alias("key")))
    texts = given.select("key_a", "key_b", "role", "text").dropDuplicates(["key_a", "key_b"])
    kept = (left.filter("key IS NOT NULL").select("*", "key.*").join(texts, ["key_a", "key_b"])
            .select("conv_id", "block", "place", F.coalesce("new_role", "role").alias("role"), "text"))
    new = left.filter("key IS NULL").select("conv_id", "block", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(new)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's repaired turns, written as ``role:text`` and joined by newlines.

    Turns are read in order, one at a time, so a conversation is never held whole.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended = lambda ids, hashes: pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
        now, digest = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if digest is None or conv != now:
                    if digest is not None:
                        ids.append(now)
                        hashes.append(digest.hexdigest())
                    now, digest = conv, sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield ended(ids, hashes)
        if digest is not None:
            yield ended([now], [digest.hexdigest()])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return lines.select(F.col("conv_id").cast("long"), F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(read, "conv_id long, sha256 string")
