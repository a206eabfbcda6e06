"""Group-tree jobs on small hand-built trees, including cycles and bad parents."""

import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tradeledger.operators import hierarchy
from tradeledger.operators.tree_labels import over_ranges, subtree_top, subtree_totals, totals, tree_labels
from tradeledger.plans.sqlfunctions import _SCALAR_FUNCTIONS, register_scalar_functions, sql_scalar_functions_job

GROUPS = "id long, name string, description string, parent_group_id long"


def groups(spark, rows):
    return spark.createDataFrame([(i, n, None, p) for i, n, p in rows], GROUPS)


# g1, g2, g3 under g4; g4, g5 under g6 (ids 1..6).
TREE = [(1, "g1", 4), (2, "g2", 4), (3, "g3", 4), (4, "g4", 6), (5, "g5", 6), (6, "g6", None)]
MEMBERS = [(1, 1), (2, 1), (1, 2), (3, 2), (1, 3), (1, 4), (2, 4), (3, 4), (6, 5), (4, 6), (5, 6)]


def membership(spark, rows=MEMBERS):
    return spark.createDataFrame(rows, "product_id long, group_id long")


def test_group_summary_of_three_level_tree(spark):
    got = {
        r.group_name: (r.parent_group_name, r.root_id, r.product_count, r.depth)
        for r in hierarchy.group_summary(groups(spark, TREE), membership(spark)).collect()
    }
    assert got == {
        "g1": ("g4", 6, 2, 2), "g2": ("g4", 6, 2, 2), "g3": ("g4", 6, 1, 2),
        "g4": ("g6", 6, 3, 1), "g5": ("g6", 6, 1, 1), "g6": (None, 6, 6, 0),
    }
    null_root = hierarchy.group_summary(groups(spark, TREE), membership(spark), null_root=True)
    assert {r.root_id for r in null_root.collect()} == {None}


def test_unknown_parent_makes_a_root_and_depth_start(spark):
    g = groups(spark, [(1, "a", 99), (2, "b", 1), (3, "c", 2)])
    rd = {r.id: (r.root_id, r.depth) for r in hierarchy.tree_labels(g).collect()}
    assert rd == {1: (1, 0), 2: (1, 1), 3: (1, 2)}
    assert {r.id: r.depth for r in hierarchy.group_depth(g, start=5).collect()} == {1: 5, 2: 6, 3: 7}


def test_closure_of_a_long_chain(spark):
    n = 41
    g = groups(spark, [(i, f"n{i}", i - 1 if i > 1 else None) for i in range(1, n + 1)])
    pairs = {(r.ancestor_id, r.descendant_id): r.distance for r in hierarchy.group_closure(g).collect()}
    assert len(pairs) == n * (n + 1) // 2
    assert pairs[(1, n)] == n - 1 and pairs[(7, 7)] == 0


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(1, "a", 1)], {1: True}),
        ([(1, "a", 2), (2, "b", 1), (3, "c", 1), (4, "d", None)], {1: True, 2: True, 3: False}),
        ([(1, "a", None), (2, "b", 1)], {}),
    ],
)
def test_cycle_check(spark, rows, expected):
    got = {r.id: r.on_cycle for r in hierarchy.group_cycle_check(groups(spark, rows)).collect()}
    assert got == expected


def test_cycles_make_tree_jobs_fail(spark):
    g = groups(spark, [(1, "a", 2), (2, "b", 1)])
    with pytest.raises(hierarchy.CycleError):
        hierarchy.group_closure(g)
    with pytest.raises(hierarchy.CycleError):
        hierarchy.group_root(g)


def test_reparent_skips_moves_that_would_make_a_cycle(spark):
    g = groups(spark, [(i, f"group{i}", None) for i in range(1, 6)])
    first = hierarchy.reparent_groups(g, 5, [1, 2, 3, 4]).drop("moved", "skipped")
    assert {r.id: r.parent_group_id for r in first.collect()} == {1: 5, 2: 5, 3: 5, 4: 5, 5: None}
    second = hierarchy.reparent_groups(first, 1, [2, 3, 4, 5])
    got = {r.id: (r.parent_group_id, r.moved, r.skipped) for r in second.collect()}
    assert got == {
        1: (5, False, False), 2: (1, True, False), 3: (1, True, False),
        4: (1, True, False), 5: (None, False, True),
    }
    self_move = hierarchy.reparent_groups(g, 1, [1, 99])
    assert {r.id: r.skipped for r in self_move.collect()}[1] is True
    assert self_move.count() == 5
    hierarchy.require_forest(second.drop("moved", "skipped"))


def test_redundant_memberships_and_subtree_counts(spark):
    g = groups(spark, TREE)
    m = membership(spark, MEMBERS + [(1, 1), (9, 77)])
    red = {(r.product_id, r.group_id): r.implied_by for r in hierarchy.redundant_memberships(g, m).collect()}
    assert red == {(1, 4): 3, (2, 4): 1, (3, 4): 1}
    counts = {r.group_id: r.product_count for r in hierarchy.subtree_product_count(g, m).collect()}
    assert counts == {1: 2, 2: 2, 3: 1, 4: 3, 5: 1, 6: 6}


def test_worker_reporting_lines(spark):
    w = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 42)], "id long, boss_id long"
    )
    got = {(r.worker_id, r.boss_id): r.distance for r in hierarchy.worker_reporting_lines(w).collect()}
    assert got == {(2, 1): 1, (3, 2): 1, (3, 1): 2}


def test_is_ancestor_is_strict(spark):
    pairs = spark.createDataFrame([(1, 4), (1, 6), (4, 4), (6, 1), (99, 6)], "child_id long, ancestor_id long")
    got = {(r.child_id, r.ancestor_id): r.is_ancestor for r in hierarchy.is_ancestor(pairs, groups(spark, TREE)).collect()}
    assert got == {(1, 4): True, (1, 6): True, (4, 4): False, (6, 1): False, (99, 6): False}


def test_labels_and_subtree_totals_of_a_random_forest(spark):
    """Against walks from every node; an item in several nodes of a subtree counts once."""
    draw = random.Random(11)
    parent = {i: draw.choice([None, 999, *range(max(0, i - 3), i)]) if i % 20 else None for i in range(150)}
    members = {(draw.randrange(152), draw.randrange(60)) for _ in range(260)}
    above = {i: [i] for i in parent}
    for i, chain in above.items():
        while parent.get(chain[-1]) in parent:
            chain.append(parent[chain[-1]])
    nodes = spark.createDataFrame(list(parent.items()), "id long, parent_group_id long")
    labels = tree_labels(nodes)
    found = {r.id: r for r in labels.collect()}
    assert {i: (r.root_id, r.depth) for i, r in found.items()} == {i: (c[-1], len(c) - 1) for i, c in above.items()}
    for i, a in found.items():
        inside = {j for j, b in found.items() if b.root_id == a.root_id and a.place <= b.place < a.place + a.size}
        assert inside == {j for j, chain in above.items() if i in chain}
    items = spark.createDataFrame([(n, i, 2**i) for n, i in members], "id long, item long, worth long")
    totals = {r.id: r.worth for r in subtree_totals(labels, items, ["worth"]).collect()}
    held = {i: {item for node, item in members if i in above.get(node, [])} for i in parent}
    assert totals == {i: sum(2**item for item in items) for i, items in held.items() if items}
    scored = items.withColumn("score", F.col("item") % 7)
    best = {(r.id, r["rank"]): r.item for r in subtree_top(labels, scored, 3, "score").collect()}
    ranked = {i: sorted(items, key=lambda item: (-(item % 7), item)) for i, items in held.items()}
    assert best == {(i, n): item for i, items in ranked.items() for n, item in enumerate(items[:3], 1)}


def test_totals_over_every_range(spark):
    points = spark.createDataFrame([(1, p, 3**p) for p in range(17)], "root_id long, place long, worth long")
    spans = [(a, b) for a in range(18) for b in range(a + 1, 18)]
    ranges = spark.createDataFrame([(1, *s) for s in spans], "root_id long, begin long, end long")
    found = {(r.begin, r.end): r.worth for r in over_ranges(points, ranges, ["begin", "end"], totals(F.sum, ["worth"])).collect()}
    assert found == {(a, b): sum(3**p for p in range(a, b)) for a, b in spans}


def test_sql_lookups_join_by_key(spark):
    """A lookup of a product or firm must not compare each row with the whole table, however large it is."""
    register_scalar_functions(spark, f"{data_dir()}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        priced = spark.sql("SELECT loyalty_price(id, id) AS price FROM shop_product")
        assert "NestedLoopJoin" not in priced._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sql_list_price_refuses_repeated_products(spark):
    register_scalar_functions(spark, f"{data_dir()}/sf0.001")
    twice = spark.table("shop_product").filter("id <= 2")
    twice.unionByName(twice.filter("id = 1")).createOrReplaceTempView("shop_product")
    register = [s for s in _SCALAR_FUNCTIONS if "list_price" in s or "only_price" in s]
    for statement in register[:2]:
        spark.sql(statement)
    assert spark.sql("SELECT list_price(id) AS price FROM VALUES (2L), (NULL) AS t(id)").count() == 2
    with pytest.raises(Exception, match="same id"):
        spark.sql("SELECT list_price(id) AS price FROM VALUES (1L) AS t(id)").collect()
