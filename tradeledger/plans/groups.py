"""Jobs that change the group tree and its memberships, each publishing the new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators.classify import classify_products, new_memberships
from tradeledger.operators.hierarchy import reparent_groups
from tradeledger.session import materialise, scratch_path
from tradeledger.sources.sinks import CurrentTables, publish_version
from tradeledger.sources.tables import ShopTables

# Groups moved by the example run: four early groups go under the first.
EXAMPLE_PARENT = 1
EXAMPLE_CHILDREN = (2, 3, 4, 5)


def merge_memberships_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Add name-based memberships not present yet; return the membership table.

    Existing rows stay as they are, repeats included; merging again adds nothing.
    """
    out_root = out_root or scratch_path(spark, "merge_memberships")
    t = CurrentTables(spark, root, out_root)
    new = new_memberships(t.product_product_group, classify_products(t.product, t.product_group))
    publish_version(spark, {}, out_root, added={"product_product_group": new})
    return t.product_product_group


def reparent_groups_job(
    spark: SparkSession, root: str, new_parent_id: int | None = EXAMPLE_PARENT,
    child_ids=EXAMPLE_CHILDREN, out_root: str | None = None,
) -> DataFrame:
    """Move groups under a new parent, publish the tree and report moved and skipped groups."""
    groups = ShopTables(spark, root).product_group
    result = materialise(reparent_groups(groups, new_parent_id, list(child_ids)))
    out_root = out_root or scratch_path(spark, "reparent_groups")
    publish_version(spark, {"product_group": result.select(groups.columns)}, out_root)
    return result.drop("description")
