"""Name-based classification: link products to groups whose name occurs in theirs.

A group matches a product when the product's name contains the group's name
read as a LIKE pattern (see :mod:`tradeledger.functions.patterns`).

Matching every product against every group would be a nested-loop join over
all pairs. Instead each group picks an *anchor*: ``ANCHOR_LEN`` characters (or
all there are) of a literal stretch of its pattern, which every matching product
name contains verbatim. Of all such pieces it takes the one that the fewest product
names contain, so a word shared by half the catalogue yields no candidates.
Products emit each distinct substring of their whole name of the anchor lengths in
use; an equi-join on the anchor yields candidate pairs, and the real LIKE decides.
Groups made only of wildcards match by name length alone and are joined on a capped
length bucket. Both joins are ordinary shuffle (or adaptive broadcast) equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.patterns import (
    contains_pattern,
    literal_runs,
    substrings,
    underscore_count,
)
from tradeledger.session import materialise
from tradeledger.sources.tables import ShopTables

ANCHOR_LEN = 3
# Name lengths from this value up share one bucket in the wildcard-only join.
LENGTH_BUCKET_CAP = 256


def _name_grams(products: DataFrame, lengths: list[int]) -> DataFrame:
    """``product_id, name, gram``: distinct substrings of the given lengths."""
    grams = F.concat(*[substrings(F.col("name"), F.lit(k)) for k in lengths])
    return products.select(F.col("id").alias("product_id"), "name", F.explode(F.array_distinct(grams)).alias("gram"))


def _group_patterns(groups: DataFrame) -> DataFrame:
    """``group_id, pattern, runs, anchor_len, min_len``; ``anchor_len`` is 0 for names of wildcards only."""
    runs = literal_runs(F.col("name"))
    longest = F.array_max(F.transform(runs, F.length))
    return groups.filter(F.col("name").isNotNull()).select(
        F.col("id").alias("group_id"),
        contains_pattern(F.col("name")).alias("pattern"),
        runs.alias("runs"),
        F.least(longest, F.lit(ANCHOR_LEN)).alias("anchor_len"),
        underscore_count(F.col("name")).alias("min_len"),
    )


def rarest_anchors(named: DataFrame, patterns: DataFrame) -> DataFrame:
    """``group_id, pattern, gram, names``: each group's piece that the fewest product names contain.

    Ties go to the first in text order. The result is stored, so that joins know its size.
    """
    pieces = F.flatten(F.transform("runs", lambda run: substrings(run, F.col("anchor_len"))))
    grams = materialise(
        patterns.filter("anchor_len > 0").select("group_id", "pattern", F.explode(F.array_distinct(pieces)).alias("gram"))
    )
    counts = (
        _name_grams(named, _lengths(grams))
        .join(grams.select("gram").distinct(), "gram", "left_semi")
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("names"))
    )
    rarity = F.struct(F.coalesce("names", F.lit(0)).alias("names"), "gram")
    rarest = grams.join(counts, "gram", "left").groupBy("group_id", "pattern").agg(F.min(rarity).alias("r"))
    return materialise(rarest.select("group_id", "pattern", "r.gram", "r.names"))


def _lengths(grams: DataFrame) -> list[int]:
    """The lengths in use, at most ``ANCHOR_LEN`` of them: products emit only grams of these."""
    return sorted(r.n for r in grams.select(F.length("gram").alias("n")).distinct().collect()) or [ANCHOR_LEN]


def classify_products(products: DataFrame, groups: DataFrame) -> DataFrame:
    """``product_id, group_id`` for every product and every group it matches."""
    pats = _group_patterns(groups)
    named = products.filter(F.col("name").isNotNull()).select("id", "name")

    anchors = rarest_anchors(named, pats).filter("names > 0")
    by_anchor = (
        _name_grams(named, _lengths(anchors))
        .join(anchors, "gram")
        .filter(F.like(F.col("name"), F.col("pattern")))
        .select("product_id", "group_id")
    )

    wild = pats.filter("anchor_len = 0")
    cap = F.lit(LENGTH_BUCKET_CAP)
    wild_buckets = wild.select(
        "group_id", "pattern", "min_len",
        F.explode(F.sequence(F.least("min_len", cap), cap)).alias("len_bucket"),
    )
    by_length = (
        named.select(
            F.col("id").alias("product_id"), "name",
            F.least(F.length("name"), cap).alias("len_bucket"),
        )
        .join(wild_buckets, "len_bucket")
        .filter(F.length("name") >= F.col("min_len"))
        .select("product_id", "group_id")
    )
    return by_anchor.unionByName(by_length).distinct()


def classify_new_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return classify_products(t.product, t.product_group)


def new_memberships(membership: DataFrame, matches: DataFrame) -> DataFrame:
    """Matched pairs that the membership table does not hold yet, each once."""
    pairs = matches.select("product_id", "group_id").distinct()
    return pairs.join(membership, ["product_id", "group_id"], "left_anti")


def unclassified_products(products: DataFrame, membership: DataFrame, groups: DataFrame) -> DataFrame:
    """Products with no membership naming an existing group."""
    linked = membership.join(
        groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"
    ).select(F.col("product_id").alias("id"))
    return products.join(linked, "id", "left_anti").select("id", "name")


def unclassified_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return unclassified_products(t.product, t.product_product_group, t.product_group)
