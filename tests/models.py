"""Plain-Python sequential models of the order and pricing rules, for tests.

They read whole tables with pandas and decide one request (or line) at a
time, exactly as the rules are stated.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

ITEM = re.compile(r" *\( *([0-9]+) *, *(-?[0-9]+) *\) *\Z")
CENT = Decimal("0.01")


def read(root: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{table}.parquet")


def parse_item(raw):
    if raw is None:
        return None
    m = ITEM.match(raw)
    if not m:
        return None
    p, q = int(m.group(1)), int(m.group(2))
    if p >= 2**63 or not (-(2**31) <= q < 2**31):
        return None
    return p, q


def loyalty(list_price: Decimal | None, spend: Decimal) -> Decimal | None:
    if list_price is None:
        return None
    discount = min(
        (spend * Decimal("0.001")).quantize(CENT, ROUND_HALF_UP),
        (list_price * Decimal("0.08")).quantize(CENT, ROUND_HALF_UP),
    )
    return list_price - discount


def firm_history_spend(root: str) -> dict[int, Decimal]:
    notes = read(root, "delivery_note")[["id", "firm_id"]]
    lines = read(root, "product_in_note")
    merged = lines.merge(notes, left_on="note_id", right_on="id")
    spend: dict[int, Decimal] = {}
    for firm, count, price in zip(merged["firm_id"], merged["count"], merged["price"]):
        spend[int(firm)] = spend.get(int(firm), Decimal(0)) + int(count) * Decimal(price)
    return spend


def allocate_model(root: str):
    """``{request_seq: (accepted, reason)}`` and the priced items of accepted requests."""
    req = read(root, "note_request").sort_values("request_seq")
    prod = read(root, "product")
    stock = {int(i): (None if pd.isna(c) else int(c)) for i, c in zip(prod["id"], prod["count"])}
    price = {int(i): (None if p is None or pd.isna(p) else Decimal(p)) for i, p in zip(prod["id"], prod["price"])}
    firms = set(int(x) for x in read(root, "firm")["id"].dropna())
    workers = set(int(x) for x in read(root, "worker")["id"].dropna())
    spend = firm_history_spend(root)
    out, priced = {}, []
    for seq, firm, manager, basket in zip(req["request_seq"], req["firm_id"], req["manager_id"], req["basket"]):
        seq = int(seq)
        if basket is None:
            out[seq] = (False, "null_basket")
            continue
        items = [parse_item(x) for x in basket]
        if any(i is None for i in items):
            out[seq] = (False, "bad_item")
        elif int(firm) not in firms:
            out[seq] = (False, "unknown_firm")
        elif int(manager) not in workers:
            out[seq] = (False, "unknown_manager")
        elif any(p not in stock for p, _ in items):
            out[seq] = (False, "unknown_product")
        elif any(q < 0 for _, q in items):
            out[seq] = (False, "negative_quantity")
        else:
            need: dict[int, int] = {}
            for p, q in items:
                need[p] = need.get(p, 0) + q
            if any(stock[p] is None or need[p] > stock[p] for p in need):
                out[seq] = (False, "out_of_stock")
            else:
                for p, q in need.items():
                    stock[p] -= q
                s = spend.get(int(firm), Decimal(0))
                total = Decimal(0)
                for pos, (p, q) in enumerate(items, start=1):
                    unit = loyalty(price[p], s)
                    priced.append((seq, pos, p, q, unit))
                    if unit is not None:
                        total += q * unit
                spend[int(firm)] = s + total
                out[seq] = (True, None)
    return out, priced, stock


def price_lines_model(root: str) -> dict[int, tuple]:
    """``{line_seq: (price, accepted, reason)}`` for the line feed."""
    feed = read(root, "note_line_feed").drop_duplicates("line_seq").sort_values("line_seq")
    notes = read(root, "delivery_note")
    note_firm = {int(i): int(f) for i, f in zip(notes["id"], notes["firm_id"])}
    prod = read(root, "product")
    price = {int(i): (None if p is None or pd.isna(p) else Decimal(p)) for i, p in zip(prod["id"], prod["price"])}
    spend = firm_history_spend(root)
    out = {}
    for seq, note, pid, count, given in zip(
        feed["line_seq"], feed["note_id"], feed["product_id"], feed["count"], feed["price"]
    ):
        given = None if given is None or pd.isna(given) else Decimal(given)
        if int(note) not in note_firm:
            out[int(seq)] = (None, False, "unknown_note")
        elif int(pid) not in price:
            out[int(seq)] = (None, False, "unknown_product")
        elif pd.isna(count):
            out[int(seq)] = (None, False, "null_count")
        elif given is not None and given < 0:
            out[int(seq)] = (None, False, "negative_price")
        elif given is None and price[int(pid)] is None:
            out[int(seq)] = (None, False, "no_price")
        else:
            firm = note_firm[int(note)]
            s = spend.get(firm, Decimal(0))
            unit = given if given is not None else loyalty(price[int(pid)], s)
            spend[firm] = s + int(count) * unit
            out[int(seq)] = (unit, True, None)
    return out
