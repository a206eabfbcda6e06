"""Jobs that change tables: what they publish can be read back, and a rerun adds nothing."""
from tradeledger.plans import groups
from tradeledger.sources.sinks import CurrentTables
from tradeledger.sources.tables import ShopTables


def test_merged_memberships_are_published_once(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    merged = groups.merge_memberships_job(spark, root, out).count()
    assert merged > ShopTables(spark, root).product_product_group.count()
    assert groups.merge_memberships_job(spark, root, out).count() == merged


def test_moved_groups_are_published(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    moved = {r.id for r in groups.reparent_groups_job(spark, root, 1, [2, 3], out).filter("moved").collect()}
    tree = {r.id: r.parent_group_id for r in CurrentTables(spark, root, out).product_group.collect()}
    assert moved and all(tree[i] == 1 for i in moved)
