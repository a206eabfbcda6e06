"""Nightly recomputation of the six reports for one date.

Each report is written to its own folder ``<out>/as_of=<date>/<report>``,
replacing that date's previous run; other dates are untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.calendar import as_date
from tradeledger.operators import hierarchy, reports
from tradeledger.session import materialise, scratch_path
from tradeledger.sources.tables import ShopTables


def six_reports(spark: SparkSession, root: str, as_of=None) -> dict[str, DataFrame]:
    """The six reports for ``as_of``; the monthly report covers its year."""
    as_of = as_date(as_of)
    t = ShopTables(spark, root)
    # Both rankings are made from the same totals per firm.
    purchases = materialise(reports.firm_purchases(t.delivery_note, t.product_in_note, t.product))
    return {
        "product_sales": reports.product_sales(
            t.product, t.product_product_group, t.product_group, t.product_in_note
        ),
        "firm_monthly_activity": reports.firm_monthly_activity(
            t.firm, t.delivery_note, t.product_in_note, as_of.year, as_of
        ),
        "group_summary": hierarchy.group_summary(t.product_group, t.product_product_group),
        "firm_debts": reports.firm_debts(t.firm, t.delivery_note, t.product_in_note, as_of),
        "firm_ranking_by_lines": reports.firm_ranking_by_lines(
            t.firm, t.delivery_note, t.product_in_note, t.product, purchases
        ),
        "firm_ranking_by_units": reports.firm_ranking_by_units(
            t.firm, t.delivery_note, t.product_in_note, t.product, purchases
        ),
    }


def nightly_reports(spark: SparkSession, root: str, out_root: str, as_of=None) -> DataFrame:
    """Write the six reports for ``as_of``; return ``report, rows, path``."""
    as_of = as_date(as_of)
    day_dir = f"{out_root.rstrip('/')}/as_of={as_of.isoformat()}"
    written = []
    for name, df in six_reports(spark, root, as_of).items():
        path = f"{day_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), written)


def nightly_reports_job(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    return nightly_reports(spark, root, out_root or scratch_path(spark, "nightly_reports"), as_of)
