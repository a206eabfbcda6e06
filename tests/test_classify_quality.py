"""Classification patterns, approximate aggregates, loading and note updates."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tradeledger.operators import approx, classify, sales
from tradeledger.operators.key_bitmaps import missing_keys, with_missing_flag
from tradeledger.plans import groups, loading
from tradeledger.session import scratch_path
from tradeledger.sources.tables import ShopTables


def _classify(spark, products, named):
    p = spark.createDataFrame(products, "id long, name string")
    g = spark.createDataFrame(named, "id long, name string")
    return {(r.product_id, r.group_id) for r in classify.classify_products(p, g).collect()}


def test_like_wildcards_and_case(spark):
    got = _classify(
        spark,
        [(1, "abc"), (2, "a_c"), (3, "ABC bolt"), (4, "bolt_M8"), (5, "x"), (6, None)],
        [(10, "a_c"), (11, "ABC"), (12, "bolt\\_M"), (13, "%"), (14, ""), (15, "__"), (16, "b%t")],
    )
    want = {
        (1, 10), (2, 10),            # '_' is any one character
        (3, 11),                     # case-sensitive
        (4, 12),                     # escaped '_' matches only '_'
        (3, 16), (4, 16),            # '%' is any run
    }
    every = {(p, g) for p in (1, 2, 3, 4, 5) for g in (13, 14)}
    at_least_two = {(p, 15) for p in (1, 2, 3, 4)}
    assert got == want | every | at_least_two


def test_backslash_before_ordinary_character_and_at_end(spark):
    got = _classify(spark, [(1, "a\\b"), (2, "ab"), (3, "zq")], [(1, "\\a"), (2, "q\\")])
    # A backslash escapes the next character: '\a' is 'a'; a trailing one is literal.
    assert got == {(1, 1), (2, 1)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_classification_equals_all_pairs_check(spark, dataset):
    root = f"{data_dir()}/{dataset}"
    t = ShopTables(spark, root)
    got = {(r.product_id, r.group_id) for r in classify.classify_products(t.product, t.product_group).collect()}
    con = duckdb.connect()
    want = set(
        con.execute(
            f"SELECT p.id, g.id FROM '{root}/product.parquet' p, '{root}/product_group.parquet' g "
            "WHERE p.name LIKE '%' || g.name || '%'"
        ).fetchall()
    )
    assert got == want


def test_merged_memberships_keep_existing_rows(spark, tmp_path):
    """Rows that repeat stay as they are, and each new pair is added once."""
    root = f"{data_dir()}/odd"
    t = ShopTables(spark, root)
    existing = Counter(tuple(r) for r in t.product_product_group.collect())
    matches = {(r.product_id, r.group_id) for r in classify.classify_products(t.product, t.product_group).collect()}
    want = existing + Counter(matches - set(existing))
    assert max(existing.values()) > 1 and len(want) > len(existing)
    for _ in range(2):
        merged = groups.merge_memberships_job(spark, root, str(tmp_path / "out"))
        assert Counter((r.product_id, r.group_id) for r in merged.collect()) == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_aggregates_within_bounds(spark, dataset):
    root = f"{data_dir()}/{dataset}"
    t = ShopTables(spark, root)
    reach = approx.approx_firm_product_reach(t.delivery_note, t.product_in_note)
    exact = (
        t.product_in_note.join(t.delivery_note.select(F.col("id").alias("note_id"), "firm_id"), "note_id")
        .groupBy("firm_id").agg(F.count_distinct("product_id").alias("exact"))
    )
    rows = reach.join(exact, "firm_id", "full").collect()
    errors = [abs(r.products - r.exact) / r.exact for r in rows]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)

    amounts = sorted(
        float(r.amount)
        for r in t.product_in_note.join(t.delivery_note.select(F.col("id").alias("note_id")), "note_id")
        .groupBy("note_id").agg(F.sum(F.col("count") * F.col("price")).alias("amount")).collect()
    )
    q = approx.approx_note_amount_quantiles(t.delivery_note, t.product_in_note).first()
    n = len(amounts)
    assert q.n == n
    for p, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        lo = sum(a < value for a in amounts)
        hi = sum(a <= value for a in amounts)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n

    top = {r.product_id: r.lines for r in approx.approx_top_products(t.product_in_note).collect()}
    counts = {r.product_id: r["count"] for r in t.product_in_note.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert abs(top[pid] - c) <= 0.01 * c
        if c < 0.005 * total:
            assert pid not in top


def test_loader_quarantines_and_strict_mode_writes_nothing(spark):
    root = f"{data_dir()}/odd"
    out = scratch_path(spark, "test-load")
    version, summary = loading.load_shop_tables(spark, root, out)
    rows = {r.table_name: r for r in summary.collect()}
    assert set(rows) == {
        "product_group", "firm_category", "bank", "product", "product_product_group", "firm",
        "worker", "product_order", "delivery_note", "product_in_note",
    }
    for r in rows.values():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined
    assert sum(r.rows_quarantined for r in rows.values()) > 0
    clean = spark.read.parquet(f"{version}/product.parquet")
    assert clean.filter((F.col("price") <= 0) | F.col("name").isNull()).count() == 0
    strict_out = scratch_path(spark, "test-load-strict")
    with pytest.raises(loading.ConstraintViolation):
        loading.load_shop_tables(spark, root, strict_out, strict=True)
    from tradeledger.sources.sinks import path_exists
    assert not path_exists(spark, strict_out)


def test_top_firms_ties_go_to_lower_id(spark):
    firm = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    dn = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "id long, firm_id long")
    lines = spark.createDataFrame(
        [(1, Decimal("5.00"), 1, 10), (1, Decimal("5.00"), 1, 20), (1, Decimal("9.00"), 1, 30)],
        "count int, price decimal(10,2), product_id long, note_id long",
    )
    got = [(r["rank"], r.firm_id) for r in sales.top_firms_by_spend(firm, dn, lines, k=2).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 1)]


def test_missing_keys_are_found_bit_by_bit(spark):
    """Negative ids, the ends of a range of 64, ids used by many rows and nulls."""
    parent = spark.createDataFrame([(i,) for i in (-65, -1, 0, 63, 64, 2**40)], "id long")
    named = [-65, -64, -1, 0, 1, 62, 63, 63, 64, 65, 2**40, 2**40 + 1, None] + [127] * 50
    child = spark.createDataFrame([(i,) for i in named], "ref long")
    missing = missing_keys({"p": parent, "c": child}, (("c", "ref", "p", "id"),))
    flagged = with_missing_flag(child, missing, "c", "ref", "broken").filter("broken").collect()
    assert sorted(r.ref for r in flagged) == sorted([-64, 1, 62, 65, 2**40 + 1] + [127] * 50)


def test_anchor_is_the_rarest_piece_of_a_group_name(spark):
    named = spark.createDataFrame([(i, f"garden hose {i}") for i in range(30)] + [(99, "garden fork")], "id long, name string")
    groups = spark.createDataFrame([(1, "garden fork"), (2, "garden%99"), (3, "no"), (4, "%_")], "id long, name string")
    anchors = {r.group_id: (r.gram, r.names) for r in classify.rarest_anchors(named, classify._group_patterns(groups)).collect()}
    assert anchors[1][1] == 1 and anchors[3] == ("no", 0) and 4 not in anchors
    assert _classify(spark, [tuple(r) for r in named.collect()], [tuple(r) for r in groups.collect()]) == {
        (99, 1), *[(i, 4) for i in [*range(30), 99]]
    }
