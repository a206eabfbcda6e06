"""Stream jobs equal their batch forms; a rerun on the same checkpoint adds nothing."""

import datetime as dt
import os
import shutil
from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import norm
from pyspark.sql import functions as F

from tradeledger.functions.money import loyalty_price
from tradeledger.operators import classify
from tradeledger.operators.base import firm_spend_frame
from tradeledger.operators.feed import late_feed_lines
from tradeledger.session import scratch_path
from tradeledger.sources.tables import ShopTables
from tradeledger.streaming import feed_streams, line_pricing, product_streams


def rows(df, cols):
    return Counter(norm(tuple(r)) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.001"


class Landing:
    """A copy of a data set whose ``table`` arrives in files, one ``deliver`` at a time."""

    def __init__(self, source: str, folder: Path, table: str, pieces: int):
        for path in Path(source).glob("*.parquet"):
            if path.stem != table:
                shutil.copy(path, folder / path.name)
        rows = pq.read_table(f"{source}/{table}.parquet")
        step = -(-rows.num_rows // pieces)
        self.pieces = [rows.slice(i * step, step) for i in range(pieces)]
        self.folder, self.root = folder / f"{table}.parquet", str(folder)
        self.folder.mkdir()

    def deliver(self, piece: int, arrival: int) -> None:
        path = self.folder / f"part-{piece}.parquet"
        pq.write_table(self.pieces[piece], path)
        os.utime(path, (1_700_000_000 + arrival, 1_700_000_000 + arrival))


def test_an_older_line_corrects_the_prices_of_later_ones():
    """A firm without history buys for 10,000.00, which earns a discount of 10.00 per unit."""
    first, spend = line_pricing.priced([(5, 1, 1, 1, None, 50_000, None)], 0)
    assert (first[0][-1], spend) == (50_000, 50_000)
    both, spend = line_pricing.priced([(2, 1, 1, 20, 50_000, 50_000, None), (5, 1, 1, 1, None, 50_000, None)], 0)
    assert [x[-1] for x in both] == [50_000, 49_000] and spend == 20 * 50_000 + 49_000


class HeldState(list):
    """State of one key, in memory."""

    get = list.copy
    appendList = list.extend

    def put(self, rows):
        self[:] = rows


def test_firms_that_share_state_are_priced_apart():
    pricing_state, states = line_pricing.FirmPricing(), {}
    pricing_state.init(SimpleNamespace(getListState=lambda name, _: states.setdefault(name, HeldState())))
    pricing_state.handleInitialState((0,), pd.DataFrame({"firm": [7], "spend": [50_000]}), None)

    def price(*lines):
        rows = [(firm, seq, 1, 1, count, None, 50_000, None, None) for firm, seq, count in lines]
        arrived = pd.DataFrame(rows, columns=["firm", *line_pricing.LINE, "reason"])
        out = pd.concat(pricing_state.handleInputRows((0,), iter([arrived]), None))
        return dict(zip(out["line_seq"], out["price"]))

    assert price((7, 5, 1), (8, 6, 1)) == {5: 49_950, 6: 50_000}
    # Only the firm whose older line comes late is priced again.
    assert price((8, 2, 20), (7, 9, 1)) == {2: 50_000, 6: 49_000, 9: 49_900}
    assert len(states["accounts"]) == 2 and len(states["lines"]) == 4


@pytest.mark.parametrize("listed, spend", [(1_00, 0), (1_00, 10**9), (999_99, 4_99), (999_99, 5_00), (12_31, -5_00), (0, 77), (-50, 3)])
def test_prices_in_cents_equal_those_in_decimals(spark, listed, spend):
    row = spark.range(1).select(loyalty_price(F.lit(Decimal(listed) / 100), F.lit(Decimal(spend) / 100)).alias("price"))
    assert row.first().price * 100 == line_pricing.loyalty_cents(listed, spend)


def test_stream_firm_spend(spark, root):
    t = ShopTables(spark, root)
    streamed = feed_streams.stream_firm_spend(spark, root, scratch_path(spark, "test-stream-spend"))
    feed = (
        t.note_line_feed.dropDuplicates(["line_seq"])
        .filter(F.col("count").isNotNull() & (F.col("price") >= 0))
        .select("count", "price", "product_id", "note_id")
    )
    want = firm_spend_frame(t.delivery_note, t.product_in_note.unionByName(feed))
    assert rows(streamed, ["firm_id", "spend"]) == rows(want, ["firm_id", "spend"])


def test_stream_classify_equals_batch(spark, root):
    t = ShopTables(spark, root)
    work = scratch_path(spark, "test-classify")
    streamed = product_streams.stream_classify_products(spark, root, work)
    batch = classify.classify_products(t.product, t.product_group)
    assert rows(streamed, ["product_id", "group_id"]) == rows(batch, ["product_id", "group_id"])
    again = product_streams.stream_classify_products(spark, root, work)
    assert again.count() == streamed.count()


LATE_COLS = ["line_seq", "entered_at", "lateness"]


def test_stream_late_lines_equals_batch_and_reruns_cleanly(spark, root):
    work = scratch_path(spark, "test-stream-late")
    want = rows(late_feed_lines(ShopTables(spark, root).note_line_feed), LATE_COLS)
    assert rows(feed_streams.stream_late_lines(spark, root, work), LATE_COLS) == want
    assert rows(feed_streams.stream_late_lines(spark, root, work), LATE_COLS) == want


def test_stream_late_lines_with_redelivered_copies(spark):
    odd = f"{data_dir()}/odd"
    work = scratch_path(spark, "test-stream-late-odd")
    want = rows(late_feed_lines(ShopTables(spark, odd).note_line_feed), LATE_COLS)
    assert rows(feed_streams.stream_late_lines(spark, odd, work), LATE_COLS) == want


def test_late_lines_batch_handles_an_older_line_arriving_later(spark):
    """Lines 3 and 4 arrive after 5; line 5 turns late only then, so the report is recomputed."""
    out = scratch_path(spark, "test-late-batches")
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    feed = [
        (1, t0), (2, t0 + dt.timedelta(hours=5)), (5, t0 + dt.timedelta(hours=6)),
        (3, t0 + dt.timedelta(hours=1)), (4, t0 + dt.timedelta(hours=9)),
        (6, t0 + dt.timedelta(hours=2)),
    ]
    schema = "line_seq long, entered_at timestamp"
    for batch_id, part in enumerate([feed[:3], feed[3:5], feed[5:]]):
        feed_streams.late_lines_batch(spark, out, spark.createDataFrame(part, schema), batch_id)
    want = late_feed_lines(spark.createDataFrame(feed, schema))
    assert rows(feed_streams.read_late_lines(spark, out), LATE_COLS) == rows(want, LATE_COLS)
    assert {r.line_seq for r in want.collect()} == {3, 5, 6}
