"""The demand forecast: its error on later months, and what it may learn from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeledger.operators.base import lines_with_notes
from tradeledger.operators.demand import FORECAST_FROM, forecast_product_demand
from tradeledger.sources.tables import ShopTables


def _units(t, months_back=0):
    """Units ordered per product and month, dated ``months_back`` months later."""
    month = F.add_months(F.trunc("order_date", "month"), months_back).alias("month")
    return lines_with_notes(t.product_in_note, t.delivery_note, month).groupBy("product_id", "month").agg(
        F.sum("count").alias("real" if not months_back else "last_year")
    )


@pytest.mark.parametrize("as_of", [FORECAST_FROM, dt.date(2023, 7, 1)])
def test_forecast_beats_zero_and_last_year(spark, data_root, as_of):
    t = ShopTables(spark, f"{data_root}/sf0.01")
    forecast = forecast_product_demand(t.product, t.delivery_note, t.product_in_note, as_of)
    rows = forecast.join(_units(t), ["product_id", "month"], "left").join(
        _units(t, 12), ["product_id", "month"], "left"
    ).fillna(0)
    off = [F.sum(F.abs(F.col("real") - F.col(c))) for c in ("units", "last_year")]
    n, lowest, error, last_year, zero = rows.agg(
        F.count("*"), F.min("units"), *off, F.sum(F.abs("real"))
    ).first()
    assert n == 3 * t.product.count() and lowest >= 0
    assert error <= 0.97 * zero and error < last_year


def test_later_and_undated_notes_are_not_learned_from(spark, data_root):
    t = ShopTables(spark, f"{data_root}/sf0.001")
    earlier = t.delivery_note.filter(F.col("order_date") < F.lit(FORECAST_FROM))
    whole, cut = (
        sorted(map(tuple, forecast_product_demand(t.product, n, t.product_in_note).collect()))
        for n in (t.delivery_note, earlier)
    )
    assert whole == cut
