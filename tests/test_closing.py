"""Runs that build on one another, and repairs that are published with the tables they touch."""

import datetime as dt
from tradeledger.plans import catalogue
from tradeledger.sources.sinks import CurrentTables, published_versions, read_added
from tradeledger.sources.tables import ShopTables


def test_merged_products_are_published_and_stay(spark, data_root, tmp_path):
    root, out = f"{data_root}/odd", str(tmp_path / "out")
    first = catalogue.merge_duplicate_products_job(spark, root, out)
    merged = first.filter("merged > 0").count()
    t, old = CurrentTables(spark, root, out), ShopTables(spark, root)
    assert merged > 0
    assert t.product.count() == t.product.select("name").distinct().count()
    assert t.product_in_note.count() == old.product_in_note.count()
    assert read_added(spark, out, "product_merge", "merged_id long, kept_id long").count() >= merged
    again = catalogue.merge_duplicate_products_job(spark, root, out)
    assert again.filter("merged > 0").count() == 0
    assert sorted(map(tuple, again.drop("merged").fillna(-1).collect())) == sorted(
        map(tuple, first.drop("merged").fillna(-1).collect())
    )
    assert len(published_versions(spark, out)) == 1
