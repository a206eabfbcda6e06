"""Explicit schemas of the shop's tables and of the two incoming feeds.

Keys are ``bigint``; money is ``decimal(10,2)``; dates are ``date`` and
instants are UTC ``timestamp``. Parquet cannot enforce keys, NOT NULL or CHECK
rules, so every column reads back nullable; the rules live in
``REQUIRED``, ``UNIQUE_KEYS``, ``REFERENCES`` and ``MAX_STRING_LENGTH`` and are
checked by :mod:`tradeledger.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# A line amount count * price and its sums.
AMOUNT = T.DecimalType(31, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, I, D, TS = T.LongType(), T.StringType(), T.IntegerType(), T.DateType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "product_group": _schema(
        ("id", L), ("name", S), ("description", S), ("parent_group_id", L)
    ),
    "firm_category": _schema(("id", L), ("name", S)),
    "bank": _schema(("id", L), ("name", S), ("site", S), ("bic", S)),
    "product": _schema(
        ("id", L), ("name", S), ("articul", S), ("cert", I), ("packaging", D),
        ("creator", S), ("charachteristic", S), ("count", I), ("price", MONEY),
    ),
    "product_product_group": _schema(("product_id", L), ("group_id", L)),
    "firm": _schema(
        ("id", L), ("name", S), ("address", S), ("phone", S), ("license", S),
        ("requisites", S), ("category_id", L),
    ),
    "worker": _schema(
        ("id", L), ("initials", S), ("tin", S), ("passport", S), ("birthday", D),
        ("gender", I), ("phone", S), ("login", S), ("password", S), ("boss_id", L),
        ("role_id", L),
    ),
    "product_order": _schema(
        ("id", L), ("ipo_sd", S), ("ipo_bank", S), ("order_date", D),
        ("payment_amount", MONEY), ("bank_id", L), ("accounter_id", L), ("firm_id", L),
    ),
    "delivery_note": _schema(
        ("id", L), ("order_date", D), ("payment_date", D), ("delivery_date", D),
        ("discount", T.DoubleType()), ("manager_id", L), ("firm_id", L),
    ),
    "product_in_note": _schema(
        ("count", I), ("price", MONEY), ("product_id", L), ("note_id", L)
    ),
    "note_line_feed": _schema(
        ("line_seq", L), ("note_id", L), ("product_id", L), ("count", I),
        ("price", MONEY), ("entered_at", TS),
    ),
    "note_request": _schema(
        ("request_seq", L), ("firm_id", L), ("manager_id", L),
        ("basket", T.ArrayType(S, True)), ("requested_at", TS),
    ),
}

# The ten stored tables of the shop, parents before children.
STORED_TABLES = (
    "product_group", "firm_category", "bank", "product", "product_product_group",
    "firm", "worker", "product_order", "delivery_note", "product_in_note",
)

# Columns the schema declares NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "product_group": ("id", "name"),
    "firm_category": ("id", "name"),
    "bank": ("id", "name"),
    "product": ("id", "name", "count", "price"),
    "product_product_group": ("product_id", "group_id"),
    "firm": ("id", "name", "category_id"),
    "worker": ("id", "initials", "login", "password", "role_id"),
    "product_order": (
        "id", "ipo_sd", "ipo_bank", "order_date", "payment_amount", "bank_id",
        "accounter_id", "firm_id",
    ),
    "delivery_note": ("id", "manager_id", "firm_id"),
    "product_in_note": ("count", "price", "product_id", "note_id"),
}

# Primary keys and unique names: (table, column).
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("product_group", "id"), ("firm_category", "id"), ("bank", "id"), ("product", "id"),
    ("firm", "id"), ("worker", "id"), ("product_order", "id"), ("delivery_note", "id"),
    ("product_group", "name"), ("firm_category", "name"), ("bank", "name"),
    ("product", "name"), ("firm", "name"),
)

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("product_group", "parent_group_id", "product_group", "id"),
    ("product_product_group", "group_id", "product_group", "id"),
    ("product_product_group", "product_id", "product", "id"),
    ("product_in_note", "product_id", "product", "id"),
    ("firm", "category_id", "firm_category", "id"),
    ("worker", "boss_id", "worker", "id"),
    ("product_order", "accounter_id", "worker", "id"),
    ("delivery_note", "manager_id", "worker", "id"),
    ("product_order", "bank_id", "bank", "id"),
    ("product_order", "firm_id", "firm", "id"),
    ("delivery_note", "firm_id", "firm", "id"),
    ("product_in_note", "note_id", "delivery_note", "id"),
)

# The schema's varchar(255) limit, in characters.
MAX_STRING_LENGTH = 255

# Tables whose string columns carry the varchar(255) limit and have an id.
LENGTH_CHECKED_TABLES = (
    "product_group", "firm_category", "bank", "product", "firm", "worker", "product_order",
)
