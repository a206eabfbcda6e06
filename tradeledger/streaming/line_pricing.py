"""Pricing lines as they arrive, with each firm's spend in Spark's state store.

A line's loyalty price depends on what its firm has spent before it, so the state of
a firm is its spend, carried from one micro-batch to the next. Lines may arrive out
of order. Those priced already are therefore kept too: a line that belongs
before them changes the spend they were priced on, and they are handed out again
with their corrected prices.

Every key in the state store costs calls between Spark and Python, however little it
holds. So firms share keys: one for each of :data:`ACCOUNT_GROUPS` groups of firms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tradeledger.functions.money import DISCOUNT_CAP_RATE, SPEND_RATE
from tradeledger.operators.pricing import check_lines
from tradeledger.session import ship_package
from tradeledger.sources.schemas import MONEY

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# The store that keyed state with lists needs; it holds on disk what exceeds memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A line in state and on its way out; money in cents.
LINE = ["line_seq", "note_id", "product_id", "count", "given", "listed", "price"]
_LINE = "line_seq long, note_id long, product_id long, count int, given long, listed long, price long"
_ACCOUNT = "firm long, history long, spend long, last_seq long"
# Fixed, so that a stream that is started again finds its state.
ACCOUNT_GROUPS = 1024
# Stands for the firm of a note without one, far below any id.
_NO_FIRM = -(1 << 62)
# Rejected lines need no state; they are dealt out, so that they do not pile up.
_REJECTED_GROUPS = 256


def _rounded(amount: int, per: int) -> int:
    """``amount / per`` to the nearest whole number, halves away from zero."""
    whole = (2 * abs(amount) + per) // (2 * per)
    return whole if amount >= 0 else -whole


_SPEND_PER_CENT = int(1 / SPEND_RATE)
_CAP_PERCENT = int(DISCOUNT_CAP_RATE * 100)


def loyalty_cents(listed: int, spend: int) -> int:
    """The loyalty price (see :func:`tradeledger.functions.money.loyalty_price`) in cents."""
    return listed - min(_rounded(spend, _SPEND_PER_CENT), _rounded(listed * _CAP_PERCENT, 100))


def priced(lines: list[tuple], spend: int) -> tuple[list[tuple], int]:
    """``lines`` in order with their prices from a firm's ``spend`` on, and the spend after them."""
    done = []
    for *line, given, listed, _ in lines:
        price = loyalty_cents(listed, spend) if given is None else given
        spend += line[3] * price
        done.append((*line, given, listed, price))
    return done, spend


class FirmPricing(StatefulProcessor):
    """Prices the new lines of a group of firms, and again those that come after a new one of their firm."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # For each firm its spend before the stream, spend so far, and the last line that includes.
        self.accounts = handle.getListState("accounts", _ACCOUNT)
        self.lines = handle.getListState("lines", f"firm long, {_LINE}")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        spent = zip(initialState["firm"].tolist(), initialState["spend"].tolist())
        self.accounts.appendList([(firm, spend, spend, None) for firm, spend in spent])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows)
        if arrived["reason"].notna().any():
            yield arrived[[*LINE, "reason"]]
            return
        columns = [[None if x != x or x is None else int(x) for x in arrived[c].tolist()] for c in LINE]
        new = defaultdict(list)
        for firm, *line in zip(arrived["firm"].tolist(), *columns):
            new[firm].append(tuple(line))
        accounts = {firm: account for firm, *account in self.accounts.get()}
        older = {f for f, lines in new.items() if f in accounts and min(lines)[0] < (accounts[f][2] or min(lines)[0])}
        kept, known = [], defaultdict(list)
        if older:
            for firm, *line in self.lines.get():
                (known[firm] if firm in older else kept).append(tuple(line) if firm in older else (firm, *line))
        out, added = [], []
        for firm, lines in new.items():
            history, spend, _ = accounts.get(firm, (0, 0, None))
            if firm in older:
                before = {line[0]: line[-1] for line in known[firm]}
                every, spend = priced(sorted([*known[firm], *lines]), history)
                out += [line for line in every if before.get(line[0]) != line[-1]]
            else:
                every, spend = priced(sorted(lines), spend)
                out += every
            added += [(firm, *line) for line in every]
            accounts[firm] = (history, spend, every[-1][0])
        if older:
            self.lines.put(kept + added)
        else:
            self.lines.appendList(added)
        self.accounts.put([(firm, *account) for firm, account in accounts.items()])
        yield pd.DataFrame(out, columns=LINE).assign(reason=None)

    def close(self) -> None:
        pass


def price_line_stream(feed: DataFrame, notes: DataFrame, product: DataFrame, history: DataFrame) -> DataFrame:
    """Lines of a stream with their prices, or the reason why they are rejected.

    ``feed`` holds each ``line_seq`` once. ``history``: ``firm_id, spend`` before the
    first line; it is read when the stream first starts. A line comes out again
    whenever a later micro-batch corrects its price, so its last row counts.
    The lines of one firm are priced one after another by one task. When a line arrives
    that belongs before earlier ones, those of its group of firms are read again.
    """
    ship_package(feed.sparkSession)
    cents = lambda c: (F.col(c) * 100).cast("long")
    rejected = F.lit(_NO_FIRM - 1) - F.pmod("line_seq", F.lit(_REJECTED_GROUPS))
    firm = F.coalesce("firm_id", F.lit(_NO_FIRM))
    group = F.pmod(F.xxhash64(firm), F.lit(ACCOUNT_GROUPS))
    lines = check_lines(feed, notes, product).select(
        F.when(F.col("reason").isNull(), group).otherwise(rejected).alias("account"), firm.alias("firm"),
        "line_seq", "note_id", "product_id", "count",
        cents("given_price").alias("given"), cents("list_price").alias("listed"),
        F.lit(None).cast("long").alias("price"),
        "reason",
    )
    spent = history.select(group.alias("account"), firm.alias("firm"), cents("spend").alias("spend"))
    out = lines.groupBy("account").transformWithStateInPandas(
        FirmPricing(), f"{_LINE}, reason string", "Append", "None", spent.groupBy("account")
    )
    return out.select(
        "line_seq", "note_id", "product_id", "count",
        (F.col("price") * F.lit(Decimal("0.01"))).cast(MONEY).alias("price"),
        F.col("reason").isNull().alias("accepted"), "reason",
    )
