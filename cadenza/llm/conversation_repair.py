"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn. Each turn can be kept (K), given another role (R) or deleted (D), and an empty turn can be inserted
(I) anywhere. The least cost of repairing what follows a turn depends only on what came
before it (``_STATES``), so it is worked out from the last turn to the first. Only the costs at every
square root of the length are kept. Walking forward, the costs of one block at a time are worked
out again, and of the cheapest edits the one with the smallest letter is taken. A conversation of n turns
thus takes memory for n codes of one byte and about two square roots of n cost vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.text import ordered_digests, runs

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for each truncated turn that stays.
TRUNCATED_COST = 1

#: What a repaired conversation may look like so far, by the initial of its last role.
_STATES = "-sua"
#: The role to insert or assign after each state, and the states after which each initial may be kept.
_EXPECTED = {"-": "user", "s": "user", "u": "assistant", "a": "user"}
_MAY_FOLLOW = {"s": "-", "u": "-sa", "a": "u"}
#: Cost of completing the last pair when no turn is left.
_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

#: Faults of a turn; a code is four times the number of the role's initial in _STATES (0: another) plus the fault.
SOUND, BLANK, TRUNCATED, DUPLICATE = range(4)
_SPACES = " \t\n\x0b\x0c\r"
_NO_ID = -(1 << 63)
#: Digest of a conversation without turns.
NOTHING_SHA256 = sha256().hexdigest()


def _edits(after: tuple[float, ...], code: int, state: str) -> Iterator[tuple[float, str, str]]:
    """The edits that use up a turn: least cost to the end, letter and next state."""
    initial, fault = _STATES[code >> 2], code & 3
    cost = {s: c for s, c in zip(_STATES, after)}
    yield COSTS[DELETE] + cost[state], DELETE, state
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        if state in _MAY_FOLLOW.get(initial, ""):
            yield COSTS[KEEP] + extra + cost[initial], KEEP, initial
        new = _EXPECTED[state][0]
        yield COSTS[REROLE] + extra + cost[new], REROLE, new


@lru_cache(maxsize=100_000)
def _before(after: tuple[float, ...], code: int) -> tuple[float, ...]:
    """Least costs before a turn, by state, from those after it."""
    costs = {s: min(_edits(after, code, s))[0] for s in _STATES}
    for _ in _STATES:  # insertions before the turn
        costs = {s: min(c, COSTS[INSERT] + costs[_EXPECTED[s][0]]) for s, c in costs.items()}
    return tuple(costs.values())


@lru_cache(maxsize=100_000)
def _choice(after: tuple[float, ...], code: int, state: str) -> tuple[str, str]:
    """Of the cheapest edits at a turn, the smallest letter; and the state that follows."""
    before = dict(zip(_STATES, _before(after, code)))
    new = _EXPECTED[state][0]
    options = [*_edits(after, code, state), (COSTS[INSERT] + before[new], INSERT, new)]
    return min((letter, following) for cost, letter, following in options if cost == before[state])


def _relative(costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs above the least one: few different vectors exist, so that steps are looked up instead of computed."""
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(codes: bytes | bytearray) -> str:
    """The letters of the cheapest edits, in order; of equally cheap ones, the least string."""
    n = len(codes)
    step = isqrt(n) + 1
    checkpoints = {n: _END}
    costs = _END
    for i in range(n - 1, -1, -1):
        costs = _relative(_before(costs, codes[i]))
        if i % step == 0:
            checkpoints[i] = costs
    letters, state = [], "-"
    for first in range(0, n, step):
        last = min(first + step, n)
        block = [checkpoints.pop(last)]
        for i in range(last - 1, first, -1):
            block.append(_relative(_before(block[-1], codes[i])))
        for i in range(first, last):
            letter = INSERT
            while letter == INSERT:
                letter, state = _choice(block[last - 1 - i], codes[i], state)
                letters.append(letter)
    return "".join(letters) + INSERT * {"s": 2, "u": 1}.get(state, 0)


_PLAN = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the ordered turns of whole conversations: faults and edits of each."""
    done: list[tuple] = []

    def out() -> pa.RecordBatch:
        *numbers, audits = zip(*done)
        done.clear()
        return pa.RecordBatch.from_arrays([*map(pa.array, numbers), pa.array(audits)], [*_PLAN, "audit"])

    def finish(conv_id: int, codes: bytearray, turns: list[int]) -> None:
        audit = cheapest_edits(codes)
        kinds = np.frombuffer(codes, np.uint8)
        faults = np.bincount(kinds & 3, minlength=4)
        initials = "".join(_STATES[k] for k in kinds >> 2)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        kept = faults[TRUNCATED] - sum(codes[i] & 3 == TRUNCATED for i in _deleted(audit))
        cost = sum(COSTS[e] * audit.count(e) for e in COSTS) + TRUNCATED_COST * int(kept)
        counts = (int(faults[k]) for k in (BLANK, DUPLICATE, TRUNCATED))
        done.append((conv_id, gaps, *counts, illegal, cost, audit))

    current = None
    for (conv_id,), part in runs(batches, 1):
        if conv_id != current:
            if current is not None:
                finish(current, codes, turns)
            if len(done) >= 5000:
                yield out()
            current, codes, seen, turns = conv_id, bytearray(), set(), []
        for turn, code, *name in zip(*(part.column(k).to_pylist() for k in range(1, 5))):
            name = tuple(name)
            codes.append(code | DUPLICATE if name in seen and code & 3 != BLANK else code)
            seen.add(name)
            if turn is not None:  # first, last and number of different turns
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
    if current is not None:
        finish(current, codes, turns)
    if done:
        yield out()


def _deleted(audit: str) -> Iterator[int]:
    """Places of the deleted turns."""
    return (i for i, letter in enumerate(audit.replace(INSERT, "")) if letter == DELETE)


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row for each conversation in columns conv_id, turn, role and text: what is wrong and how to mend it.

    gaps counts the missing numbers between the first and last turn. A turn counts for the first fault that
    it has: blank (only white space), duplicate (role and text of an earlier turn) or truncated (not
    ending with a full stop, exclamation or question mark). illegal counts neighbours whose roles
    may not follow each other. audit holds the letters of the cheapest edits, and cost what they cost.

    Turns are ordered by number, nulls first, and equal numbers by role and text. Null roles and texts are
    read as empty, null ids form one conversation, and further columns are not read.
    """
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ended = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(ended == "", BLANK).when(F.right(ended, F.lit(1)).isin(*".!?"), SOUND).otherwise(TRUNCATED)
    initial = F.instr(F.lit(_STATES[1:]), F.left("role", F.lit(1)))
    code = F.when(F.col("role") == "", 0).otherwise(initial) * 4 + fault
    ordered = _turns(conversations).repartition(parts, "conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )
    names = F.xxhash64("role", "text").alias("h"), F.xxhash64("text", "role").alias("g")
    plans = ordered.select("conv_id", "turn", code.alias("code"), *names).mapInArrow(
        _plan, ", ".join([*(f"{c} long" for c in _PLAN), "audit string"])
    )
    return plans.withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID)))


class _Editor:
    """Applies the letters of one conversation at a time."""

    def __init__(self):
        self.rows: list[tuple[int, str, str]] = []
        self.start(_NO_ID, "")

    def start(self, conv_id: int, audit: str) -> None:
        self.conv_id, self.letters, self.state = conv_id, iter(audit), "-"

    def put(self, text: str, role: str | None = None) -> None:
        role = role or _EXPECTED[self.state]
        self.rows.append((self.conv_id, role, text))
        self.state = role[0]

    def edit(self, role: str, text: str) -> None:
        """The next turn, after what is inserted before it."""
        while (letter := next(self.letters)) == INSERT:
            self.put("")
        if letter != DELETE:
            self.put(text, role if letter == KEEP else None)

    def finish(self) -> None:
        """What is inserted after the last turn."""
        for _ in self.letters:
            self.put("")

    def out(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else ((), (), ())
        self.rows = []
        types = {"conv_id": pa.int64(), "role": pa.string(), "text": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; the edits of a conversation come before its turns."""
    editor = _Editor()
    for batch in batches:
        for conv_id, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is None:
                editor.edit(role, text)
            else:
                editor.finish()
                editor.start(conv_id, audit)
        yield editor.out()
    editor.finish()
    yield editor.out()


def _repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Repaired turns with ids as whole numbers; those of a conversation come together, in order."""
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = plans.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv_id"), "audit")
    rows = _turns(conversations).unionByName(edits, allowMissingColumns=True).repartition(parts, "conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(_repair, "conv_id long, role string, text string")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Columns conv_id, turn (from 0), role and text after the edits in ``plans``, from :func:`repair_plans`.

    A conversation of which nothing is left has no rows.
    """
    turn = F.row_number().over(Window.partitionBy("conv_id").orderBy("at")) - 1
    placed = _repaired(conversations, plans).withColumn("at", F.monotonically_increasing_id())
    return placed.select(F.nullif("conv_id", F.lit(_NO_ID)).alias("conv_id"), turn.alias("turn"), "role", "text")


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with repaired_sha256, the digest of the repaired conversation written as lines of role:text."""
    lines = _repaired(conversations, plans).select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    digests = ordered_digests(lines, ["conv_id"], "\n").withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID)))
    joined = plans.join(digests.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return joined.select(*plans.columns, F.coalesce("sha256", F.lit(NOTHING_SHA256)).alias("repaired_sha256"))
