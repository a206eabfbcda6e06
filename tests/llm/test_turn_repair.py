"""Turn repair against the cheapest of all edit sequences. All conversations are made up for the test."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from tradeledger.llm.turn_repair import cheapest_edits, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(symbols):
    """Cheapest edits by keeping the best ones for every role sequence's last turn."""
    best = {"": (0, "")}

    def offer(found, last, cost, letters):
        if last not in found or (cost, letters) < found[last]:
            found[last] = cost, letters

    def follows(last, role):
        return (last, role) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def with_insertions(found):
        for _ in range(3):
            for last, (cost, letters) in list(found.items()):
                for role in "ua":
                    if follows(last, role):
                        offer(found, role, cost + 2, letters + "I")
        return found

    for symbol in symbols:
        found = {}
        for last, (cost, letters) in with_insertions(best).items():
            offer(found, last, cost + 3, letters + "D")
            if symbol.isdigit():
                continue
            cost += symbol.isupper()
            if follows(last, symbol.lower()):
                offer(found, symbol.lower(), cost, letters + "K")
            for role in "ua":
                if follows(last, role):
                    offer(found, role, cost + 2, letters + "R")
        best = found
    return min(v for last, v in with_insertions(best).items() if last in ("", "a"))


def test_every_short_conversation():
    for length in range(5):
        for symbols in itertools.product("suaxUA1", repeat=length):
            assert cheapest_edits("".join(symbols)) == plain_repair(symbols), symbols


def test_long_runs():
    draw = random.Random(2)
    for _ in range(60):
        symbols = "".join(draw.choice("suaxSUAX12") * draw.choice([1, 2, 7, 64, 101]) for _ in range(8))
        assert cheapest_edits(symbols) == plain_repair(symbols)
    cost, audit = cheapest_edits("u" * 10**6)
    assert (cost, len(audit)) == (10**6, 10**6)


def repaired(rows, audit):
    said, last, rows = [], "", iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        said.append((role, text))
    assert SOUND.fullmatch("".join(role[0] for role, _ in said))
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_turns():
    draw = random.Random(8)
    texts = ["Yes.", "no", "", " \n", None, "Why?", "Why?\t", "...", "a\n.", " ", "Long! " * 5000]
    roles = ["user", "assistant", "system", "tool", None, "", "user"]
    rows = [
        (draw.choice([1, 2, 3, 4, 5, None]), draw.choice([None, *range(90)]), draw.choice(roles), draw.choice(texts))
        for _ in range(300)
    ]
    return [*rows, *rows[:5], *[(9, t, "user", f"{t}.") for t in range(500)], (10, 1, "system", "")]


def test_report_of_odd_rows(spark, odd_turns):
    table = spark.createDataFrame([(*r, "x", 1) for r in odd_turns], "conv_id long, turn long, role string, text string, audit string, at int")
    found = {r.conv_id: r for r in repair_report(table.repartition(5), table.select("conv_id")).collect()}
    shown = defaultdict(list)
    for conv, turn, role, text in odd_turns:
        shown[conv].append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(shown)
    for conv, turns in shown.items():
        turns.sort()
        seen, symbols, counts = set(), "", [0, 0, 0]
        for _, role, text in turns:
            bare = text.strip(" \t\n\v\f\r")
            fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
            seen.add((role, text))
            initial = role[:1] if role[:1] in ("s", "u", "a") and role else "x"
            symbols += "1" if fault in (0, 1) else initial.upper() if fault == 2 else initial
            if fault is not None:
                counts[fault] += 1
        cost, audit = plain_repair(symbols)
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, _, _ in turns if t >= 0}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = repaired([t[1:] for t in turns], audit)
        assert tuple(found[conv]) == (conv, gaps, *counts, illegal, cost, audit, digest)


def test_nothing_left(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none, none).isEmpty()
    (row,) = repair_report(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
