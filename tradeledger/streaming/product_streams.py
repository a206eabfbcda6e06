"""Stream job linking arriving products to matching product groups.

Each micro-batch classifies its products against the groups as they stand and
publishes the matched pairs, the memberships that are new, and the products it
handled together. A product handled before is not classified again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators.classify import classify_products, new_memberships
from tradeledger.session import materialise, scratch_path
from tradeledger.sources.sinks import CurrentTables, publish_version, read_added
from tradeledger.sources.tables import stream_table
from tradeledger.streaming.common import run_available

PAIR = "product_id long, group_id long"


def stream_classify_products(
    spark: SparkSession, root: str, work: str, files_per_trigger: int | None = None
) -> DataFrame:
    out = f"{work}/tables"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        t = CurrentTables(spark, root, out)
        handled = read_added(spark, out, "classified_product", "id long")
        fresh = materialise(batch.join(handled, "id", "left_anti"))
        pairs = materialise(classify_products(fresh, t.product_group).select("product_id", "group_id"))
        publish_version(
            spark, {}, out,
            added={
                "matched_pair": pairs,
                "product_product_group": new_memberships(t.product_product_group, pairs),
                "classified_product": fresh.select("id").distinct(),
            },
        )

    run_available(
        stream_table(spark, root, "product", files_per_trigger).writeStream.foreachBatch(handle),
        f"{work}/checkpoint",
    )
    return read_added(spark, out, "matched_pair", PAIR)


def stream_classify_products_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_classify_products(spark, root, scratch_path(spark, "stream_classify_products"))
