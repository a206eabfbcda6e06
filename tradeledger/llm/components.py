"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import materialise


def _shortcut(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` links until every node points at its root."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = materialise(
            parents.join(up, "parent").select(
                "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")
            )
        )
        if parents.filter("moved").isEmpty():
            return parents.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Links that are
    null on one side or join a node to itself are ignored.

    Each round points every node at its smallest neighbour, follows these
    pointers to their ends and contracts what they join, so at least half of
    the nodes of each unfinished component disappear. Neighbours are reduced by
    an aggregate, never gathered; each round's tables are written to the shared
    checkpoint folder, so a lost executor costs one round.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return materialise(
            pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )

    links = tidy(links)
    found = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("peer")).union(links.select("b", "a"))
        smallest = both.groupBy("node").agg(F.min("peer").alias("peer"))
        roots = _shortcut(materialise(smallest.select("node", F.least("node", "peer").alias("parent"))))
        links = tidy(
            links.join(roots.select(F.col("node").alias("a"), F.col("parent").alias("ra")), "a")
            .join(roots.select(F.col("node").alias("b"), F.col("parent").alias("rb")), "b")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        )
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
            found = found.join(later, "parent", "left").select(
                "node", F.coalesce("root", "parent").alias("parent")
            )
    if found is None:
        found = links.select(F.col("a").alias("node"), F.col("b").alias("parent"))
    return found.select("node", F.col("parent").alias("component"))


def class_groups(links: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, group, heads`` for every node that ``links(a, b)`` join to another.

    A node of ``classes(node, first)`` stands for rows whose smallest id is
    ``first``; classes may share it. ``group`` is the smallest id that can be
    reached, and ``heads`` is true for one class of each group, which has that id.
    """
    found = materialise(connected_components(links).join(classes.select("node", "first"), "node"))
    heads = found.groupBy("component").agg(F.min(F.struct("first", "node")).alias("head"))
    return found.join(heads, "component").select(
        "node", F.col("head.first").alias("group"), (F.col("head.node") == F.col("node")).alias("heads")
    )
