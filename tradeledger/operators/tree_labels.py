"""Numbers that answer questions about a forest without walking it.

Every node gets its place in a walk through its tree (parents before children) and the
size of its subtree. The subtree is then a range of places, so "lies above" is a
comparison of numbers, and a total over a subtree is a total over a range.

The walk is a linked list: it enters a node, goes through its children and leaves it.
List ranking finds all places at once: each round, every step takes over what the
step it points to has counted and points as far again, so ``log2(n)`` rounds do. A walk
that never ends means that parent links contain a cycle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradeledger.session import materialise


class CycleError(RuntimeError):
    """Parent links contain a cycle, so some chains never reach a root."""


def parent_links(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_group_id") -> DataFrame:
    """``child, parent`` for every node whose parent exists."""
    ids = nodes.select(F.col(id_col).alias("parent")).distinct()
    return (
        nodes.select(F.col(id_col).alias("child"), F.col(parent_col).alias("parent"))
        .filter(F.col("parent").isNotNull())
        .join(ids, "parent", "left_semi")
        .select("child", "parent")
    )


def _walk(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Two steps for each node, entering (``leaves`` false) and leaving it, with the step that follows.

    ``entered`` and ``depth`` count from a step up to the next: nodes entered, and levels
    gone down. Leaving a root ends the walk: that step points to itself, counts nothing and is ``ended``.
    """
    links = parent_links(nodes, id_col, parent_col)
    following = F.lead("child").over(Window.partitionBy("parent").orderBy("child"))
    siblings = links.select(F.col("child").alias("node"), "parent", following.alias("sibling"))
    first = links.groupBy(F.col("parent").alias("node")).agg(F.min("child").alias("child"))
    known = nodes.select(F.col(id_col).alias("node")).join(siblings, "node", "left").join(first, "node", "left")
    step = lambda leaves, node, after, entered, depth, ended: F.struct(
        F.lit(leaves).alias("leaves"), node.alias("next"), after.alias("next_leaves"),
        entered.cast("long").alias("entered"), depth.cast("long").alias("depth"), ended.alias("ended"),
    )
    node, parent = F.col("node"), F.col("parent")
    enter = step(False, F.coalesce("child", "node"), F.col("child").isNull(), F.lit(1), F.lit(1), F.lit(False))
    leave = step(
        True, F.coalesce("sibling", "parent", "node"), F.col("sibling").isNull(),
        F.lit(0), F.when(parent.isNull(), 0).otherwise(-1), parent.isNull(),
    )
    return known.select(node, F.explode(F.array(enter, leave)).alias("s")).select("node", "s.*")


def tree_labels(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_group_id") -> DataFrame:
    """``id, parent_id, root_id, place, size, depth`` of every node; ids must be unique.

    ``place`` counts from 0 within a tree, and a subtree holds the places from its top's
    ``place`` up to ``place + size``. ``depth`` is the number of links to the root. A node
    with a null or unknown parent is a root and has no ``parent_id``. Raises :class:`CycleError` on a cycle.
    """
    steps = materialise(_walk(nodes, id_col, parent_col))
    limit = max(1, steps.count()).bit_length() + 1
    for _ in range(limit):
        onwards = steps.select(
            F.col("node").alias("next"), F.col("leaves").alias("next_leaves"),
            *[F.col(c).alias(f"_{c}") for c in ("next", "next_leaves", "entered", "depth", "ended")],
        )
        walking = Observation()
        joined = steps.join(onwards, ["next", "next_leaves"]).select(
            "node", "leaves", *[F.col(f"_{c}").alias(c) for c in ("next", "next_leaves", "ended")],
            *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in ("entered", "depth")],
        )
        steps = materialise(joined.observe(walking, F.count_if(~F.col("ended")).alias("n")))
        if not walking.get["n"]:
            break
    else:
        raise CycleError("parent links contain a cycle")
    # Both steps of a node count up to the end of the walk, so they differ by its subtree.
    entering = lambda c: F.max(F.when(~F.col("leaves"), F.col(c)))
    counted = steps.groupBy("node", F.col("next").alias("root_id")).agg(
        entering("entered").alias("left"), F.min("entered").alias("after"), entering("depth").alias("level")
    )
    sizes = counted.filter("node = root_id").select("root_id", F.col("left").alias("whole"))
    parents = parent_links(nodes, id_col, parent_col).select(F.col("child").alias("node"), "parent")
    return materialise(
        counted.join(sizes, "root_id").join(parents, "node", "left").select(
            F.col("node").alias("id"), F.col("parent").alias("parent_id"), "root_id",
            (F.col("whole") - F.col("left")).alias("place"),
            (F.col("left") - F.col("after")).alias("size"),
            (1 - F.col("level")).cast("int").alias("depth"),
        )
    )


def totals(aggregate: Callable[[str], Column], values: list[str]) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Combines rows by an aggregate of each value: sum, min or max."""
    return lambda rows, keys: rows.groupBy(*keys).agg(*[aggregate(v).alias(v) for v in values])


def subtrees(labels: DataFrame) -> DataFrame:
    """``id, root_id, begin, end``: the places of each node's subtree."""
    return labels.select("id", "root_id", F.col("place").alias("begin"), (F.col("place") + F.col("size")).alias("end"))


def over_ranges(
    points: DataFrame, ranges: DataFrame, keys: list[str], combine: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """``keys`` and what ``combine`` makes of the points whose place lies in each range.

    ``points``: ``root_id, place`` and values. ``ranges``: ``keys``, ``root_id``, ``begin`` and
    ``end`` (exclusive). ``combine(rows, keys)`` reduces the values of each key and must give
    the same from parts as from the whole (see :func:`totals`). Ranges without points are left out.

    Places are joined in blocks of 1, 2, 4 and so on, of which a range needs two of each
    size at most, so no range is ever spread out into its places.
    """
    longest = ranges.agg(F.max(F.col("end") - F.col("begin"))).first()[0] or 1
    levels = F.sequence(F.lit(0), F.lit(longest.bit_length()))
    leveled = points.withColumn("level", F.explode(levels))
    blocks = combine(
        leveled.withColumn("block", F.expr("shiftright(place, level)")).drop("place"), ["root_id", "level", "block"]
    )

    def ends(level: Column) -> Column:
        """The blocks of one size at either end of a range that no larger block covers."""
        wide = F.pow(F.lit(2), level)
        low, high = F.ceil(F.col("begin") / wide), F.floor(F.col("end") / wide)
        block = lambda wanted, number: F.when(
            (low < high) & wanted, F.struct(level.alias("level"), number.cast("long").alias("block"))
        )
        return F.array(block(low % 2 == 1, low), block(high % 2 == 1, high - 1))

    covering = F.array_distinct(F.array_compact(F.flatten(F.transform(levels, ends))))
    wanted = ranges.select(*keys, "root_id", F.explode(covering).alias("b")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], "root_id", "b.*"
    )
    found = wanted.join(blocks, ["root_id", "level", "block"]).drop("root_id", "level", "block")
    return combine(found.withColumnsRenamed({f"_{k}": k for k in keys}), keys)


def subtree_totals(labels: DataFrame, members: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sums of ``values`` over the distinct items in each node's subtree.

    ``labels`` comes from :func:`tree_labels`. ``members``: ``id, item`` (each pair once) and
    the item's ``values``. An item may be in many nodes but counts once in each subtree.
    Nodes without items are left out, and so are members of unknown nodes.

    An item is taken off again where the ways up from two of its nodes meet. It is
    enough to do that for neighbours in the order of places, so the work grows with
    the members, not with how deep they lie.
    """
    held = members.join(labels.select("id", "root_id", "place"), "id")
    previous = F.lag("place").over(Window.partitionBy("item", "root_id").orderBy("place"))
    held = materialise(held.withColumn("begin", previous + 1).withColumn("end", F.col("place") + 1))
    total = totals(F.sum, values)
    twice = materialise(total(held.filter("begin IS NOT NULL"), ["root_id", "begin", "end"]))
    # Of the nodes from one neighbour to the next, the highest hangs right below the meeting point.
    span = ["root_id", "begin", "end"]
    highest = labels.select("root_id", "place", F.struct("depth", "parent_id").alias("highest"))
    meeting = over_ranges(highest, twice, span, totals(F.min, ["highest"]))
    off = twice.join(meeting, span).select(
        F.col("highest.parent_id").alias("id"), *[(-F.col(v)).alias(v) for v in values]
    )
    own = total(total(held, ["id"]).unionByName(off), ["id"]).join(labels.select("id", "root_id", "place"), "id")
    return over_ranges(own, subtrees(labels), ["id"], total)


def subtree_top(labels: DataFrame, members: DataFrame, k: int, score: str) -> DataFrame:
    """``id, item, score, rank``: the ``k`` distinct items with the highest score in each node's subtree.

    ``members``: ``id, item, score``; an item's score is the same in every node. Ties go to
    the lowest item. A subtree's best are among the best of its parts, so each node hands on
    ``k`` items at most, however many lie below it.
    """
    def best(rows: DataFrame, keys: list[str]) -> DataFrame:
        # Copies of an item share a rank, so they never push another one out.
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), "item")
        ranked = rows.select(*keys, "item", score).withColumn("rank", F.dense_rank().over(order))
        return ranked.filter(F.col("rank") <= k).distinct()

    own = best(members, ["id"]).join(labels.select("id", "root_id", "place"), "id")
    return over_ranges(own.drop("id", "rank"), subtrees(labels), ["id"], best)
