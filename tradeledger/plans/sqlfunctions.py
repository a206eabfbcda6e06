"""The shop's reports and lookups, callable from Spark SQL.

``register_shop_views`` exposes the tables as temporary views ``shop_<table>``.
``register_report_functions`` makes the six reports callable by name: the
four without parameters as views, ``firm_monthly_activity(year, as_of)`` and
``firm_debts(as_of)`` as SQL table functions. ``register_scalar_functions``
adds ``list_price``, ``firm_spend``, ``loyalty_price``, ``is_ancestor``, ``group_root``, ``group_depth`` and
``subtree_product_count`` as SQL scalar functions; they look up views
computed once by the DataFrame jobs (firm spend, group closure), so a query
calling them for many rows is planned as joins, not per-row walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import hierarchy, reports
from tradeledger.operators.base import firm_spend_frame, note_totals_frame
from tradeledger.sources.schemas import SCHEMAS
from tradeledger.sources.tables import ShopTables


def register_shop_views(spark: SparkSession, root: str) -> None:
    t = ShopTables(spark, root)
    for name in SCHEMAS:
        t.read(name).createOrReplaceTempView(f"shop_{name}")


_FIRM_MONTHLY_ACTIVITY = """
CREATE OR REPLACE TEMPORARY FUNCTION firm_monthly_activity(report_year INT, as_of DATE)
RETURNS TABLE (
  id BIGINT, name STRING, address STRING, phone STRING, total_notes BIGINT,
  total_bought DECIMAL(31,2), total_products BIGINT, year INT, month INT,
  notes_in_month BIGINT, bought_in_month DECIMAL(31,2))
RETURN
WITH mon AS (
  SELECT firm_id, month(order_date) AS m, count(*) AS notes, sum(amount) AS bought, sum(units) AS units
  FROM shop_note_totals
  WHERE order_date >= make_date(report_year, 1, 1) AND order_date < make_date(report_year + 1, 1, 1)
  GROUP BY firm_id, month(order_date)
), tot AS (
  SELECT firm_id, sum(notes) AS notes, sum(bought) AS bought, sum(units) AS units FROM mon GROUP BY firm_id
), spine AS (
  SELECT firm_id, explode(sequence(1, CASE WHEN report_year = year(as_of) THEN month(as_of) ELSE 12 END)) AS m
  FROM tot
)
SELECT f.id, f.name, f.address, f.phone, CAST(t.notes AS BIGINT),
       CAST(coalesce(t.bought, 0) AS DECIMAL(31,2)), CAST(coalesce(t.units, 0) AS BIGINT),
       report_year, CAST(s.m AS INT), CAST(coalesce(mon.notes, 0) AS BIGINT),
       CAST(coalesce(mon.bought, 0) AS DECIMAL(31,2))
FROM spine s
JOIN tot t ON t.firm_id = s.firm_id
JOIN shop_firm f ON f.id = s.firm_id
LEFT JOIN mon ON mon.firm_id = s.firm_id AND mon.m = s.m
"""

_CALENDAR_AGE = """
CREATE OR REPLACE TEMPORARY FUNCTION calendar_age(later DATE, earlier DATE)
RETURNS STRUCT<years: INT, months: INT, days: INT>
RETURN CASE WHEN earlier IS NULL THEN NULL ELSE (
  SELECT named_struct(
    'years', CAST(sgn * (tm DIV 12) AS INT),
    'months', CAST(sgn * (tm % 12) AS INT),
    'days', CAST(sgn * dd AS INT))
  FROM (
    SELECT sgn, (year(a) - year(b)) * 12 + month(a) - month(b) - brw AS tm,
           day(a) - day(b) + brw * day(last_day(b)) AS dd
    FROM (
      SELECT sgn, a, b, CASE WHEN day(a) < day(b) THEN 1 ELSE 0 END AS brw
      FROM (SELECT CASE WHEN earlier > later THEN -1 ELSE 1 END AS sgn,
                   greatest(later, earlier) AS a, least(later, earlier) AS b)))) END
"""

_FIRM_DEBTS = """
CREATE OR REPLACE TEMPORARY FUNCTION firm_debts(as_of DATE)
RETURNS TABLE (
  id BIGINT, name STRING, debt DECIMAL(31,2), notes STRING,
  max_period_debt STRUCT<age: STRUCT<years: INT, months: INT, days: INT>, note_id: BIGINT, payment: DECIMAL(31,2)>,
  max_payment_debt STRUCT<age: STRUCT<years: INT, months: INT, days: INT>, note_id: BIGINT, payment: DECIMAL(31,2)>)
RETURN
WITH r AS (
  SELECT firm_id, note_id, order_date, payment_date, amount,
         named_struct('age', calendar_age(as_of, order_date), 'note_id', note_id,
                      'payment', CAST(amount AS DECIMAL(31,2))) AS debt_row
  FROM shop_note_totals
), per_firm AS (
  SELECT firm_id,
    min_by(debt_row, named_struct('a', order_date IS NOT NULL, 'b', order_date, 'c', note_id)) AS max_period_debt,
    min_by(debt_row, named_struct('a', amount IS NOT NULL, 'b', -amount, 'c', note_id)) AS max_payment_debt,
    max(payment_date IS NULL) AS has_unpaid,
    CAST(sum(CASE WHEN payment_date IS NULL THEN amount END) AS DECIMAL(31,2)) AS debt,
    array_join(array_sort(collect_list(CASE WHEN payment_date IS NULL THEN CAST(note_id AS STRING) END)), ', ') AS notes
  FROM r GROUP BY firm_id
)
SELECT f.id, f.name, p.debt, nullif(p.notes, ''), p.max_period_debt, p.max_payment_debt
FROM shop_firm f LEFT JOIN per_firm p ON p.firm_id = f.id
WHERE p.firm_id IS NULL OR p.has_unpaid
"""


def register_report_functions(spark: SparkSession, root: str) -> None:
    """Views and SQL table functions for the six reports."""
    register_shop_views(spark, root)
    t = ShopTables(spark, root)
    note_totals_frame(t.delivery_note, t.product_in_note).createOrReplaceTempView("shop_note_totals")
    reports.product_sales(
        t.product, t.product_product_group, t.product_group, t.product_in_note
    ).createOrReplaceTempView("product_sales")
    hierarchy.group_summary(t.product_group, t.product_product_group).createOrReplaceTempView(
        "group_summary"
    )
    reports.firm_ranking_by_lines(t.firm, t.delivery_note, t.product_in_note, t.product).createOrReplaceTempView(
        "firm_ranking_by_lines"
    )
    reports.firm_ranking_by_units(t.firm, t.delivery_note, t.product_in_note, t.product).createOrReplaceTempView(
        "firm_ranking_by_units"
    )
    spark.sql(_FIRM_MONTHLY_ACTIVITY)
    spark.sql(_CALENDAR_AGE)
    spark.sql(_FIRM_DEBTS)


def sql_report_functions_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the report functions and call each of them from SQL."""
    register_report_functions(spark, root)
    return spark.sql(
        """
        SELECT 'product_sales' AS report, count(*) AS rows FROM product_sales
        UNION ALL SELECT 'firm_monthly_activity', count(*)
          FROM firm_monthly_activity(2022, DATE'2024-07-01')
        UNION ALL SELECT 'group_summary', count(*) FROM group_summary
        UNION ALL SELECT 'firm_debts', count(*) FROM firm_debts(DATE'2024-07-01')
        UNION ALL SELECT 'firm_ranking_by_lines', count(*) FROM firm_ranking_by_lines
        UNION ALL SELECT 'firm_ranking_by_units', count(*) FROM firm_ranking_by_units
        """
    )


# Lookups are aggregates, which Spark joins by key; a bare column would be compared with every row of the table.
_SCALAR_FUNCTIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION only_price(found STRUCT<products: BIGINT, price: DECIMAL(10,2)>)
    RETURNS DECIMAL(10,2)
    RETURN CASE WHEN found.products > 1 THEN raise_error('several products have the same id') ELSE found.price END
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION list_price(for_product BIGINT)
    RETURNS DECIMAL(10,2)
    RETURN only_price((SELECT struct(count(*) AS products, max(p.price) AS price)
                       FROM shop_product p WHERE p.id = for_product))
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION firm_spend(for_firm BIGINT)
    RETURNS DECIMAL(31,2)
    RETURN (SELECT max(s.spend) FROM shop_firm_spend s WHERE s.firm_id = for_firm)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION loyalty_price(for_product BIGINT, for_firm BIGINT)
    RETURNS DECIMAL(10,2)
    RETURN CAST(list_price(for_product) - least(
             round(coalesce(firm_spend(for_firm), 0) * 0.001, 2),
             round(list_price(for_product) * 0.08, 2)) AS DECIMAL(10,2))
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION is_ancestor(child_group BIGINT, upper_group BIGINT)
    RETURNS BOOLEAN
    RETURN EXISTS (
      SELECT 1 FROM shop_group_closure c
      WHERE c.descendant_id = child_group AND c.ancestor_id = upper_group
        AND c.distance > 0)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION group_root(of_group BIGINT)
    RETURNS BIGINT
    RETURN (SELECT max_by(c.ancestor_id, c.distance) FROM shop_group_closure c
            WHERE c.descendant_id = of_group)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION group_depth(of_group BIGINT, start INT)
    RETURNS INT
    RETURN (SELECT max(c.distance) FROM shop_group_closure c
            WHERE c.descendant_id = of_group) + start
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION subtree_product_count(of_group BIGINT)
    RETURNS BIGINT
    RETURN (SELECT count(DISTINCT m.product_id) FROM shop_group_closure c
            JOIN shop_product_product_group m ON m.group_id = c.descendant_id
            WHERE c.ancestor_id = of_group)
    """,
)


def register_scalar_functions(spark: SparkSession, root: str) -> None:
    """SQL scalar functions for loyalty price and group-tree lookups."""
    register_shop_views(spark, root)
    t = ShopTables(spark, root)
    firm_spend_frame(t.delivery_note, t.product_in_note).createOrReplaceTempView("shop_firm_spend")
    hierarchy.ancestor_closure(t.product_group).createOrReplaceTempView("shop_group_closure")
    for statement in _SCALAR_FUNCTIONS:
        spark.sql(statement)


def sql_scalar_functions_job(spark: SparkSession, root: str, for_firm: int = 1) -> DataFrame:
    """Register the scalar functions and use them over every product group.

    ``first_price`` is what ``for_firm`` pays for the group's product with the lowest id.
    """
    register_scalar_functions(spark, root)
    return spark.sql(
        f"""
        WITH first_product AS (
          SELECT group_id, min(product_id) AS product_id FROM shop_product_product_group GROUP BY group_id)
        SELECT g.id, group_root(g.id) AS root_id, group_depth(g.id, 0) AS depth,
               subtree_product_count(g.id) AS product_count,
               is_ancestor(g.id, g.parent_group_id) AS parent_is_ancestor,
               f.product_id AS first_product_id,
               loyalty_price(f.product_id, {int(for_firm)}) AS first_price
        FROM shop_product_group g LEFT JOIN first_product f ON f.group_id = g.id
        """
    )
