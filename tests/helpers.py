"""Comparison helpers: run plain SQL in DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

SHOP_TABLES = (
    "product_group", "firm_category", "bank", "product", "product_product_group", "firm",
    "worker", "product_order", "delivery_note", "product_in_note", "note_line_feed",
    "note_request",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


class _Approx(float):
    """A float that equals floats within a relative 1e-9 and hashes coarsely."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __lt__(self, other):
        return float(self) < float(other)


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(str(v)).normalize()
    if isinstance(v, float):
        return _Approx(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df: DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same_rows(spark_df: DataFrame, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    got = Counter(norm(r) for r in spark_rows(spark_df, cols))
    want = Counter(norm(r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
