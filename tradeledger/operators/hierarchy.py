"""Parent-pointer forests: product groups and the staff's boss links.

A node's parent is the node whose id equals its parent column; a NULL or
unknown parent makes it a root. Walks are done for all nodes at once:

* cycles are found by pointer jumping (``jump_k(x)`` is the ``2**k``-th
  ancestor), one row per node and round, ``log2(depth)`` rounds;
* roots, depths, ancestor tests and totals over subtrees come from numbers given to
  every node once (see :mod:`tradeledger.operators.tree_labels`);
* the ancestor closure by path doubling: pairs at distance ``(2**k, 2**(k+1)]``
  are the ``2**k``-th ancestor joined with pairs at distance ``<= 2**k``, so
  each round doubles the reach and no pair is produced twice.

Every round is checkpointed into the shared checkpoint folder, so lineage
stays short however deep the forest is. Jobs that need a sound forest raise
:class:`CycleError` when parent links contain a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.money import zero_amount, sum_amount
from tradeledger.functions.calendar import month_start
from tradeledger.operators.base import lines_with_notes
from tradeledger.operators.tree_labels import CycleError, parent_links, subtree_top, subtree_totals, tree_labels
from tradeledger.session import materialise
from tradeledger.sources.schemas import AMOUNT
from tradeledger.sources.tables import ShopTables


def _jump_rounds(links: DataFrame, n_nodes: int):
    """Yield ``(k, jump_k)``: the ``2**k``-th ancestor of every node that has one.

    Stops after the first empty round, or once ``2**k >= n_nodes`` (then the
    remaining rows are nodes on or below a cycle).
    """
    jump = materialise(links.select(F.col("child").alias("node"), F.col("parent").alias("anc")))
    k = 0
    while True:
        yield k, jump
        if jump.isEmpty() or (1 << k) >= max(n_nodes, 1):
            return
        j2 = jump.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"))
        jump = materialise(jump.join(j2, "anc").select("node", F.col("anc2").alias("anc")))
        k += 1


def cycle_members(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_group_id") -> DataFrame:
    """``id, on_cycle`` for every node whose chain of parents never ends.

    After ``2**K >= n`` jumps a node still having an ancestor is on or below a
    cycle, and the ancestors reached are exactly the nodes on cycles.
    """
    n = nodes.count()
    links = parent_links(nodes, id_col, parent_col)
    last = None
    for _, jump in _jump_rounds(links, n):
        last = jump
    if last is None or last.isEmpty():
        return nodes.sparkSession.createDataFrame([], "id bigint, on_cycle boolean")
    on_cycle = last.select(F.col("anc").alias("id")).distinct().withColumn("hit", F.lit(True))
    return (
        last.select(F.col("node").alias("id"))
        .join(on_cycle, "id", "left")
        .select("id", F.coalesce("hit", F.lit(False)).alias("on_cycle"))
    )


def require_forest(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_group_id") -> None:
    """Raise :class:`CycleError` if parent links contain a cycle."""
    if not cycle_members(nodes, id_col, parent_col).isEmpty():
        raise CycleError("parent links contain a cycle")


def ancestor_closure(
    nodes: DataFrame,
    id_col: str = "id",
    parent_col: str = "parent_group_id",
    include_self: bool = True,
    checked: bool = False,
) -> DataFrame:
    """``ancestor_id, descendant_id, distance`` for all ancestor pairs.

    With ``include_self`` every node is also paired with itself at distance 0.
    Raises :class:`CycleError` on a cycle; ``checked`` skips that check when
    the caller has just made it.
    """
    if not checked:
        require_forest(nodes, id_col, parent_col)
    links = parent_links(nodes, id_col, parent_col)
    reach = materialise(
        links.select(
            F.col("child").alias("descendant_id"),
            F.col("parent").alias("ancestor_id"),
            F.lit(1).alias("distance"),
        )
    )
    span = 1
    # The pairs at distance exactly ``span`` are each node's span-th ancestor.
    while not reach.filter(F.col("distance") == span).isEmpty():
        jump = reach.filter(F.col("distance") == span).select(
            "descendant_id", F.col("ancestor_id").alias("mid"), F.col("distance").alias("d1")
        )
        r = reach.select(
            F.col("descendant_id").alias("mid"),
            F.col("ancestor_id").alias("ancestor_id"),
            F.col("distance").alias("d2"),
        )
        step = jump.join(r, "mid").select(
            "descendant_id", "ancestor_id", (F.col("d1") + F.col("d2")).alias("distance")
        )
        reach = materialise(reach.unionByName(step))
        span *= 2
    pairs = reach.select("ancestor_id", "descendant_id", F.col("distance").cast("int"))
    if include_self:
        selves = nodes.select(
            F.col(id_col).alias("ancestor_id"),
            F.col(id_col).alias("descendant_id"),
            F.lit(0).cast("int").alias("distance"),
        )
        pairs = selves.unionByName(pairs)
    return pairs


# ---------------------------------------------------------------------------
# Group jobs


def group_closure(groups: DataFrame) -> DataFrame:
    return ancestor_closure(groups)


def group_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return group_closure(ShopTables(spark, root).product_group)


def is_ancestor(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``child_id, ancestor_id, is_ancestor`` for each pair.

    True when ``ancestor_id`` is reached from ``child_id`` by one or more
    parent links; false for a group itself, for a root's parent and for an
    unknown child.
    """
    labels = tree_labels(groups)
    child = labels.select(F.col("id").alias("child_id"), "root_id", "place")
    upper = labels.select(
        F.col("id").alias("ancestor_id"), F.col("root_id").alias("_root"), F.col("place").alias("_top"), "size"
    )
    below = (F.col("place") > F.col("_top")) & (F.col("place") < F.col("_top") + F.col("size"))
    return pairs.join(child, "child_id", "left").join(upper, "ancestor_id", "left").select(
        "child_id", "ancestor_id",
        F.coalesce((F.col("root_id") == F.col("_root")) & below, F.lit(False)).alias("is_ancestor"),
    )


def is_ancestor_job(spark: SparkSession, root: str) -> DataFrame:
    """For every two groups that share a product: does one lie above the other?"""
    t = ShopTables(spark, root)
    members = t.product_product_group.select("product_id", "group_id").distinct()
    pairs = (
        members.withColumnRenamed("group_id", "child_id")
        .join(members.withColumnRenamed("group_id", "ancestor_id"), "product_id")
        .filter("child_id <> ancestor_id")
        .select("child_id", "ancestor_id")
        .distinct()
    )
    return is_ancestor(pairs, t.product_group).withColumnRenamed("ancestor_id", "parent_id")


def group_root(groups: DataFrame) -> DataFrame:
    return tree_labels(groups).select("id", "root_id")


def group_root_job(spark: SparkSession, root: str) -> DataFrame:
    return group_root(ShopTables(spark, root).product_group)


def group_depth(groups: DataFrame, start: int = 0) -> DataFrame:
    return tree_labels(groups).select(
        "id", (F.col("depth") + F.lit(start)).cast("int").alias("depth")
    )


def group_depth_job(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    return group_depth(ShopTables(spark, root).product_group, start)


def group_cycle_check(groups: DataFrame) -> DataFrame:
    return cycle_members(groups)


def group_cycle_check_job(spark: SparkSession, root: str) -> DataFrame:
    return group_cycle_check(ShopTables(spark, root).product_group)


def subtree_products(groups: DataFrame, membership: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """``group_id, product_id``: distinct products in each group's subtree."""
    closure = ancestor_closure(groups) if closure is None else closure
    m = membership.select(F.col("group_id").alias("descendant_id"), "product_id")
    return (
        closure.select("ancestor_id", "descendant_id")
        .join(m, "descendant_id")
        .select(F.col("ancestor_id").alias("group_id"), "product_id")
        .distinct()
    )


def subtree_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return subtree_products(t.product_group, t.product_product_group)


def _members(membership: DataFrame) -> DataFrame:
    """Each product of each group once, as items of :func:`subtree_totals`."""
    return membership.select(
        F.col("group_id").alias("id"), F.col("product_id").alias("item"), F.lit(1).cast("long").alias("product_count")
    ).distinct()


def subtree_product_count(groups: DataFrame, membership: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Number of distinct products in each group's subtree, 0 if none."""
    labels = tree_labels(groups) if labels is None else labels
    counts = subtree_totals(labels, _members(membership), ["product_count"]).withColumnRenamed("id", "group_id")
    return (
        groups.select(F.col("id").alias("group_id"))
        .join(counts, "group_id", "left")
        .select("group_id", F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"))
    )


def subtree_product_count_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return subtree_product_count(t.product_group, t.product_product_group)


def redundant_memberships(groups: DataFrame, membership: DataFrame) -> DataFrame:
    """Memberships implied by a membership of the same product in a descendant group."""
    closure = ancestor_closure(groups, include_self=False)
    existing = groups.select(F.col("id").alias("group_id"))
    m = membership.select("product_id", "group_id").dropDuplicates().join(existing, "group_id")
    implied = (
        m.select("product_id", F.col("group_id").alias("descendant_id"))
        .join(closure.select("ancestor_id", "descendant_id"), "descendant_id")
        .groupBy("product_id", F.col("ancestor_id").alias("group_id"))
        .agg(F.count(F.lit(1)).alias("implied_by"))
    )
    return implied.join(m, ["product_id", "group_id"]).select("product_id", "group_id", "implied_by")


def redundant_memberships_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return redundant_memberships(t.product_group, t.product_product_group)


def _product_sales_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.sum("count").alias("units"), sum_amount().alias("revenue")
    )


def group_revenue(groups: DataFrame, membership: DataFrame, lines: DataFrame) -> DataFrame:
    """Products, units and revenue of each group's subtree.

    Lines are reduced to one row per product before they meet its groups.
    """
    sold = _product_sales_totals(lines).withColumnRenamed("product_id", "item")
    per_group = subtree_totals(
        tree_labels(groups), _members(membership).join(sold, "item", "left"), ["product_count", "units", "revenue"]
    ).withColumnRenamed("id", "group_id")
    return (
        groups.select(F.col("id").alias("group_id"))
        .join(per_group, "group_id", "left")
        .select(
            "group_id",
            F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            F.coalesce("revenue", zero_amount()).cast(AMOUNT).alias("revenue"),
        )
    )


def group_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return group_revenue(t.product_group, t.product_product_group, t.product_in_note)


def top_products_per_group(
    groups: DataFrame, membership: DataFrame, lines: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` highest-revenue products of each group's subtree, ranked.

    Groups pass their ``k`` best products up the tree (see :func:`subtree_top`), so no
    product meets all the groups above it.
    """
    revenue = lines.groupBy(F.col("product_id").alias("item")).agg(sum_amount().alias("revenue"))
    members = membership.select(F.col("group_id").alias("id"), F.col("product_id").alias("item")).distinct()
    scored = members.join(revenue, "item", "left").withColumn(
        "revenue", F.coalesce("revenue", zero_amount()).cast(AMOUNT)
    )
    return subtree_top(tree_labels(groups), scored, k, "revenue").select(
        F.col("id").alias("group_id"), F.col("rank").cast("int").alias("rank"),
        F.col("item").alias("product_id"), "revenue",
    )


def top_products_per_group_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return top_products_per_group(t.product_group, t.product_product_group, t.product_in_note)


def root_group_monthly_revenue(
    groups: DataFrame, membership: DataFrame, notes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Monthly units and revenue of each root group's whole tree.

    Lines are reduced per (product, month) before joining the root's
    products, so a product in many trees is joined once per month.
    """
    roots = tree_labels(groups).select(F.col("id").alias("group_id"), "root_id")
    root_products = membership.join(roots, "group_id").select("root_id", "product_id").distinct()
    dated = notes.filter(F.col("order_date").isNotNull())
    per_product_month = (
        lines_with_notes(lines, dated, month_start("order_date").alias("month"))
        .groupBy("product_id", "month")
        .agg(F.sum("count").alias("units"), sum_amount().alias("revenue"))
    )
    return (
        root_products.join(per_product_month, "product_id")
        .groupBy("root_id", "month")
        .agg(
            F.sum("units").cast("long").alias("units"),
            F.sum("revenue").cast(AMOUNT).alias("revenue"),
        )
    )


def root_group_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return root_group_monthly_revenue(
        t.product_group, t.product_product_group, t.delivery_note, t.product_in_note
    )


def group_summary(groups: DataFrame, membership: DataFrame, null_root: bool = False) -> DataFrame:
    """Per group: parent name, root, distinct products in its subtree, depth.

    ``null_root=True`` reports ``root_id`` as NULL throughout, the literal
    behaviour of the original root lookup.
    """
    labels = tree_labels(groups)
    counts = subtree_product_count(groups, membership, labels)
    parents = groups.select(
        F.col("id").alias("parent_group_id"), F.col("name").alias("parent_group_name")
    )
    root_col = F.lit(None).cast("long") if null_root else F.col("root_id")
    return (
        groups.select("id", F.col("name").alias("group_name"), "parent_group_id")
        .join(parents, "parent_group_id", "left")
        .join(labels.select("id", "root_id", "depth"), "id")
        .join(counts.withColumnRenamed("group_id", "id"), "id")
        .select(
            "id", "group_name", "parent_group_name", root_col.alias("root_id"),
            "product_count", "depth",
        )
    )


def group_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return group_summary(t.product_group, t.product_product_group)


def _at_or_above(groups: DataFrame, group_id: int) -> DataFrame:
    """``id`` of a group and of everything above it; a cycle is walked once.

    The parent table is doubled each round, so a chain takes log2 of its depth.
    """
    up = groups.filter("parent_group_id IS NOT NULL").select("id", F.col("parent_group_id").alias("above"))
    reached, known = groups.sparkSession.createDataFrame([(int(group_id),)], "id bigint"), 1
    while True:
        reached = materialise(reached.union(reached.join(up, "id").select("above")).distinct())
        count = reached.count()
        if count == known:
            return reached
        known = count
        higher = up.select(F.col("id").alias("above"), F.col("above").alias("higher"))
        up = materialise(up.join(higher, "above").select("id", F.col("higher").alias("above")))


def reparent_groups(groups: DataFrame, new_parent_id: int | None, child_ids: list[int]) -> DataFrame:
    """Move listed groups under ``new_parent_id``, skipping moves that make a cycle.

    A listed child is skipped when it is the new parent itself or one of its
    strict ancestors in the tree before the move; skipped children never
    move, so the list order does not matter. A cycle elsewhere in the tree stays as
    it is, and moving one of its groups out repairs it. Unknown children change nothing;
    a NULL parent makes the children roots.
    """
    spark = groups.sparkSession
    listed = spark.createDataFrame([(int(c),) for c in set(child_ids)], "id bigint").withColumn(
        "listed", F.lit(True)
    )
    if new_parent_id is None:
        blocked = spark.createDataFrame([], "id bigint, blocked boolean")
    else:
        blocked = _at_or_above(groups, new_parent_id).withColumn("blocked", F.lit(True))
    g = groups.join(listed, "id", "left").join(blocked, "id", "left")
    is_listed = F.coalesce("listed", F.lit(False))
    skipped = is_listed & F.coalesce("blocked", F.lit(False))
    moved = is_listed & ~skipped
    return g.select(
        "id", "name",
        F.when(moved, F.lit(new_parent_id).cast("long")).otherwise(F.col("parent_group_id")).alias(
            "parent_group_id"
        ),
        moved.alias("moved"),
        skipped.alias("skipped"),
        "description",
    )


# ---------------------------------------------------------------------------
# Staff


def worker_reporting_lines(workers: DataFrame) -> DataFrame:
    """Every worker paired with each boss above them, with the number of links."""
    return ancestor_closure(workers, "id", "boss_id", include_self=False).select(
        F.col("descendant_id").alias("worker_id"),
        F.col("ancestor_id").alias("boss_id"),
        "distance",
    )


def worker_reporting_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return worker_reporting_lines(ShopTables(spark, root).worker)
