"""Order allocation and sequential pricing against plain-Python models."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import base
from tradeledger.sources.schemas import SCHEMAS

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(params=[1, 16])
def buckets(request, spark):
    """Run ordered computations in one range, or split into many small ones."""
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], str(request.param))
    spark.conf.set(names[1], "false")
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


# ---------------------------------------------------------------------------
# Hand-derived scenario: four firms, six products of stock 100 at 100.00.


def _scenario(spark):
    firm = spark.createDataFrame(
        [(1, "super_firm", 1), (2, "firm_with_no_notes", 1), (3, "firm_with_one_note", 1),
         (4, "firm_without_debts", 1)],
        "id long, name string, category_id long",
    )
    product = spark.createDataFrame(
        [(i, n, 100, Decimal("100.00")) for i, n in
         [(1, "p1"), (2, "p2"), (3, "p3"), (4, "p6"), (5, "p4"), (6, "p5")]],
        "id long, name string, count int, price decimal(10,2)",
    )
    worker = spark.createDataFrame([(1,)], "id long")
    baskets = [
        (1, 1, ["(1,20)", "(2, 10)", "(3,10)"]),
        (2, 1, ["(4,10)", "(5, 10)", "(6,10)"]),
        (3, 1, ["(1,20)", "(2, 12)", "(3,1)"]),
        (4, 1, ["(4,20)", "(2, 67)", "(6,1)"]),
        (5, 1, ["(4,2)", "(4, 6)"]),
        (6, 3, ["(4,50)"]),
        (7, 4, ["(4,10)"]),
        (8, 4, ["(4,10)"]),
    ]
    requests = spark.createDataFrame(
        [(s, f, 1, b) for s, f, b in baskets],
        "request_seq long, firm_id long, manager_id long, basket array<string>",
    )
    notes = spark.createDataFrame([], SCHEMAS["delivery_note"])
    lines = spark.createDataFrame([], SCHEMAS["product_in_note"])
    return requests, product, firm, worker, notes, lines


def test_sequence_rank_and_running_sums_split_exactly(spark, buckets):
    rows = [(i * 3 + (i % 5), i % 4 or None, (i * 37) % 11 - 5) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    ranged = base.in_order_buckets(df, "seq")
    assert ranged.select(base.BUCKET).distinct().count() == buckets
    ranked = {r.seq: r.rank for r in base.sequence_rank(df, "seq").collect()}
    assert ranked == {s: i + 1 for i, s in enumerate(sorted(r[0] for r in rows))}
    sums = base.running(ranged, ["k"], "seq", {"before": F.col("v")}).collect()
    want = {}
    for k in (None, 1, 2, 3):
        acc = 0
        for seq, kk, v in sorted(r for r in rows if r[1] == k):
            want[seq] = acc
            acc += v
    assert {r.seq: r.before for r in sums} == want
