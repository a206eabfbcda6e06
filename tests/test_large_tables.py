"""Memory of one task must not grow with the tables."""

import pytest

from tradeledger.operators.approx import approx_firm_product_reach
from tradeledger.sources.tables import ShopTables

SCAN = "spark.sql.files.maxPartitionBytes"
SHUFFLED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def own_settings(spark):
    before = {key: spark.conf.get(key, None) for key in (SCAN, SHUFFLED, PARTS)}
    for key in before:
        spark.conf.unset(key)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_shuffles_are_cut_by_the_size_of_the_tables(own_settings, tmp_path):
    spark = own_settings
    ShopTables(spark, str(tmp_path))
    assert spark.conf.get(PARTS, None) is None
    with open(tmp_path / "product_in_note.parquet", "wb") as f:
        f.truncate(400 << 20)  # made up for the test: a hole, not rows
    ShopTables(spark, str(tmp_path))
    assert [spark.conf.get(key) for key in (PARTS, SCAN, SHUFFLED)] == ["100", "8m", "16m"]


def test_a_scan_size_of_the_session_stays(own_settings, tmp_path):
    own_settings.conf.set(SCAN, "1m")
    ShopTables(own_settings, str(tmp_path))
    assert own_settings.conf.get(SCAN) == "1m"


def test_firms_with_few_products_have_small_exact_sketches(spark):
    notes = spark.range(3000).selectExpr("id", "id AS firm_id")
    lines = spark.range(60_000).selectExpr("id % 3000 AS note_id", "id AS product_id")
    assert approx_firm_product_reach(notes, lines).filter("products <> 20").isEmpty()
