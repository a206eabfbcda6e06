"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in turn.
Turns that are blank or repeat an earlier one must go; others may be kept, given
another role or deleted, and empty turns may be inserted. The cheapest edits are a
shortest path through four states (what the last turn was), and each turn is a
4 x 4 matrix of costs between them.

Equal consecutive turns form runs. A run's matrix is a min-plus product of cached
binary powers, so costs move over a run of n turns in log n steps; its edits are
then unrolled block by block, and blocks met before come from a cache.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import materialise, ship_package

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1

# States: nothing said yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the user or assistant turn that may come next.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
# Costs of inserting what is missing at the end.
_TO_END = (0, 2 * INSERT, INSERT, 0)

# One letter for each turn: its role's initial (x: any other), in upper case if the text
# is truncated, or a digit if the turn must go.
_INITIALS, _GONE = "suax", "1234"
_PLAIN = str.maketrans(_INITIALS.upper() + _GONE, _INITIALS * 2)


def _steps(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that deal with one turn: letter, cost and next state, in the order of letters."""
    yield "D", DELETE, state
    if symbol not in _GONE:
        extra = TRUNCATED * symbol.isupper()
        if (after := _KEPT[symbol.lower()].get(state)) is not None:
            yield "K", KEEP + extra, after
        yield "R", REROLE + extra, _NEXT[state]


Matrix = tuple[tuple[float, ...], ...]


@functools.cache
def _power(symbol: str, doublings: int) -> Matrix:
    """Least costs from state to state over ``2 ** doublings`` turns of one kind."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*half)) for row in half)
    costs = [[math.inf] * 4 for _ in range(4)]
    for begin in range(4):
        # More than two insertions only go round in a circle.
        state = begin
        for inserted in range(3):
            for _, cost, after in _steps(symbol, state):
                costs[begin][after] = min(costs[begin][after], inserted * INSERT + cost)
            state = _NEXT[state]
    return tuple(map(tuple, costs))


Costs = tuple[float, ...]


def _before(symbol: str, doublings: int, costs: Costs) -> Costs:
    """Costs to the end before a block of turns, from those after it."""
    return tuple(min(a + b for a, b in zip(row, costs)) for row in _power(symbol, doublings))


@functools.lru_cache(maxsize=1 << 14)
def _unrolled(symbol: str, doublings: int, state: int, costs: Costs) -> tuple[str, int]:
    """The least letters among the cheapest edits of a block, and the state after it."""
    if doublings:
        middle = _levelled(_before(symbol, doublings - 1, costs))
        left, state = _unrolled(symbol, doublings - 1, state, middle)
        right, state = _unrolled(symbol, doublings - 1, state, costs)
        return left + right, state
    before, letters = _before(symbol, 0, costs), ""
    while True:
        options = [*_steps(symbol, state), ("I", INSERT, _NEXT[state])]
        for letter, cost, after in sorted(options):
            left = before if letter == "I" else costs
            if cost + left[after] == before[state]:
                letters, state = letters + letter, after
                break
        if letter != "I":
            return letters, state


def _levelled(costs: Costs) -> Costs:
    """Only differences matter to a choice; without a common part more blocks are alike."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair.

    Of several, the one whose letters come first in ASCII order.
    """
    blocks = []
    for symbol, run in itertools.groupby(symbols):
        length = sum(1 for _ in run)
        blocks += [(symbol, k) for k in reversed(range(length.bit_length())) if length >> k & 1]
    costs: Costs = _TO_END
    after = []
    for symbol, doublings in reversed(blocks):
        after.append(_levelled(costs))
        costs = _before(symbol, doublings, costs)
    state, letters = START, []
    for (symbol, doublings), left in zip(blocks, reversed(after)):
        part, state = _unrolled(symbol, doublings, state, left)
        letters.append(part)
    return int(costs[START]), "".join(letters) + "I" * (_TO_END[state] // INSERT)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = batch.column(1).to_pylist()
        cost, audit = zip(*map(cheapest_edits, symbols)) if symbols else ((), ())
        plain = [s.translate(_PLAIN) for s in symbols]
        illegal = [sum(p[i : i + 2] not in ("su", "ua", "au") for i in range(len(p) - 1)) for p in plain]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
            names=["conv_id", "illegal", "cost", "audit"],
        )


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) in order, each with its first ``fault``.

    ``blank`` texts hold nothing but white space; ``duplicate`` turns have the role and
    text of an earlier one; ``truncated`` texts end in no full stop, question or
    exclamation mark. ``at`` numbers all rows in order of conversation and turn;
    turns without a number come first. Null roles and texts count as one space.

    Rows are stored in ranges of that order, so a long conversation is spread over tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    placed = materialise(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
            F.monotonically_increasing_id().alias("at"), "*", F.sha2("text", 256).alias("same")
        )
    )
    first = placed.groupBy("conv_id", "role", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, "blank").when(F.col("new").isNull(), "duplicate").when(~ended, "truncated")
    return placed.join(first, "at", "left").select("at", "conv_id", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation: what is wrong with it, and the cheapest edits that mend it.

    ``faults`` comes from ``find_faults``. ``gaps`` counts missing turn numbers;
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault; ``illegal``
    neighbours that cannot follow one another; ``cost`` and ``audit`` are those of
    ``cheapest_edits``. An audit is one value: a letter for each turn must fit into a task.
    """
    ship_package(faults.sparkSession)
    kind = F.instr(F.lit(_INITIALS[:3]), F.substring("role", 1, 1))
    kind = F.when((kind == 0) | (F.length("role") == 0), len(_INITIALS)).otherwise(kind)
    letters = F.when(F.col("fault").isin("blank", "duplicate"), _GONE)
    letters = letters.when(F.col("fault") == "truncated", _INITIALS.upper()).otherwise(_INITIALS)
    joined = lambda part: F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda x: x["symbols"]), "")
    # The high bits of ``at`` number the stored range; each range is joined by itself first.
    ranges = faults.select(
        "conv_id", "at", F.shiftright("at", 33).alias("range"), F.substring(letters, kind, F.lit(1)).alias("symbols")
    ).groupBy("conv_id", "range").agg(joined(F.struct("at", "symbols")).alias("symbols"))
    symbols = ranges.groupBy("conv_id").agg(joined(F.struct("range", "symbols")).alias("symbols"))
    edits = symbols.mapInArrow(_repairs, "conv_id long, illegal long, cost long, audit string")
    counted = lambda name: F.count_if(F.col("fault") == name).alias(name)
    numbers = faults.groupBy("conv_id", "turn").agg(*map(counted, ("blank", "duplicate", "truncated")))
    counts = numbers.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
    )
    return edits.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies edits to sorted turns; each conversation begins with a row that has its audit."""
    conv, audit, at, state, number = None, "", 0, START, 0
    rows: list[tuple] = []

    def said(edit: str, role: str | None, text: str) -> None:
        nonlocal state, number
        if role is None:
            state = _NEXT[state]
            role = _ROLES[state]
        else:
            state = _KEPT[role[:1]][state]
        rows.append((conv, number, role, text, edit))
        number += 1

    def batch_of() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        names = ["conv_id", "turn", "role", "text", "edit"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def inserted() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            said("I", None, "")
            at += 1

    for batch in batches:
        rows = []
        for owner, edits, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if edits is not None:
                inserted()
                conv, audit, at, state, number = owner, edits, 0, START, 0
                continue
            inserted()
            if audit[at] != "D":
                said(audit[at], role if audit[at] == "K" else None, text)
            at += 1
        yield batch_of()
    rows = []
    inserted()
    yield batch_of()


def repaired_turns(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after their edits: ``conv_id, turn, role, text, edit``.

    Turns are numbered from 0; ``edit`` is K, R or I. Rows of a conversation lie in one
    partition, in order. They pass through it one by one, however long it is.
    """
    turns = faults.select("conv_id", "at", F.lit(None).cast("string").alias("audit"), "role", "text")
    nothing = F.lit(None).cast("string")
    heads = repairs.select("conv_id", F.lit(-1).cast("long").alias("at"), "audit", nothing.alias("role"), nothing.alias("text"))
    return (
        heads.union(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "at")
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_repaired, "conv_id long, turn long, role string, text string, edit string")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for owner, turn, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if turn == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = owner, hashlib.sha256()
            digest.update(f"{'' if turn == 0 else chr(10)}{role}:{text}".encode())
        yield _named(done)
    yield _named([(conv, digest.hexdigest())] if digest else [])


def _named(rows: list[tuple]) -> pa.RecordBatch:
    conv, digest = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(digest, pa.string())], names=["conv_id", "sha256"])


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over the lines ``role:text`` of each conversation from ``repaired_turns``."""
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults, edits and the digest of its repaired ``turns``.

    A conversation of which no turn is left has zeros, an empty audit and the digest of an empty text.
    """
    faults = materialise(find_faults(turns))
    repairs = materialise(plan_repairs(faults))
    digests = turn_digests(repaired_turns(faults, repairs))
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    same = lambda name: F.col("conv_id").eqNullSafe(F.col(name))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (
        every.join(repairs.withColumnRenamed("conv_id", "_repair"), same("_repair"), "left")
        .join(digests.withColumnRenamed("conv_id", "_digest"), same("_digest"), "left")
        .select(
            "conv_id",
            *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
