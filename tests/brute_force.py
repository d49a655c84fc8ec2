"""Plain-Python restatements of the ordered shop rules, one change or request at a
time, used to check the parallel operators on small tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NA or v is pd.NaT else v


def apply_changes(items: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The stock manager's feed applied row by row to a list of items."""
    stock = [dict(item_id=_none(r.item_id), item_name=_none(r.item_name),
                  total_quantity=_none(r.total_quantity), per_item_cost=_none(r.per_item_cost))
             for r in items.itertuples(index=False)]
    rows = changes.drop_duplicates()
    rows = rows.assign(_op=rows["op"].map(lambda v: _none(v) or ""),
                       _id=rows["item_id"].map(lambda v: -(1 << 62) if _none(v) is None else v),
                       _name=rows["item_name"].map(lambda v: _none(v) or ""))
    rows = rows.sort_values(["seq", "_op", "_id", "_name"], kind="stable")
    for r in rows.itertuples(index=False):
        op, item_id, name, qty, cost = r.op, _none(r.item_id), _none(r.item_name), _none(r.quantity), _none(r.per_item_cost)
        if op == "set" and item_id is not None and qty is not None:
            for it in stock:
                if it["item_id"] == item_id:
                    it["total_quantity"] = qty
        elif op == "add" and item_id is not None and name is not None and qty is not None:
            if not any(it["item_name"] == name for it in stock):
                stock.append(dict(item_id=item_id, item_name=name, total_quantity=qty, per_item_cost=cost))
        elif op == "insert" and name is not None and qty is not None:
            top = max((it["item_id"] for it in stock), default=0)
            stock.append(dict(item_id=top + 1, item_name=name, total_quantity=qty, per_item_cost=cost))
        elif op == "restock" and name is not None and qty is not None:
            for it in stock:
                if it["item_name"] == name:
                    it["total_quantity"] += qty
        elif op == "deplete" and name is not None and qty is not None:
            for it in stock:
                if it["item_name"] == name:
                    it["total_quantity"] = max(it["total_quantity"] - qty, 0)
        elif op == "remove" and item_id is not None:
            stock = [it for it in stock if it["item_id"] != item_id]
    return pd.DataFrame(stock, columns=["item_id", "item_name", "total_quantity", "per_item_cost"])


def serve_requests(items: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """Checkout served one request at a time in seq order."""
    stock = {int(r.item_id): int(r.total_quantity) for r in items.itertuples(index=False)}
    out = []
    for r in requests.sort_values("seq").itertuples(index=False):
        item_id, qty = _none(r.item_id), _none(r.quantity)
        if item_id is None or int(item_id) not in stock:
            out.append((r.seq, r.cart_id, item_id, qty, "item_not_found", None))
        elif qty is None or qty <= 0:
            out.append((r.seq, r.cart_id, item_id, qty, "invalid_quantity", None))
        elif qty <= stock[int(item_id)]:
            stock[int(item_id)] -= int(qty)
            out.append((r.seq, r.cart_id, item_id, qty, "accepted", stock[int(item_id)]))
        else:
            out.append((r.seq, r.cart_id, item_id, qty, "insufficient_stock", stock[int(item_id)]))
    return pd.DataFrame(out, columns=["seq", "cart_id", "item_id", "quantity", "status", "stock_after"])


def points(purchases: list[dict], menu: list[dict], members: list[dict]) -> dict[str, dict]:
    """Loyalty points row by row: before joining, over everything, and in the promotion.

    A unit of currency earns ten points, sushi twice that. The promotion runs to the
    end of January 2021 and doubles everything from the join date to seven days later.
    A customer whose every amount is unknown has unknown points.
    """
    dishes = {m["product_id"]: m for m in menu}
    joined: dict = {}
    for m in members:
        if m["customer_id"] is not None and m["join_date"] is not None:
            joined[m["customer_id"]] = min(m["join_date"], joined.get(m["customer_id"], m["join_date"]))
    totals: dict[str, dict] = {"joined": {}, "all": {}, "promo": {}}
    for p in purchases:
        customer, day, dish = p["customer_id"], p["order_date"], dishes.get(p["product_id"])
        if dish is None or customer is None:
            continue
        sushi, join = dish["product_name"] == "sushi", joined.get(customer)
        earned = {"all": 20 if sushi else 10}
        if join is not None and day is not None:
            if day < join:
                earned["joined"] = earned["all"]
            if day <= dt.date(2021, 1, 31):
                earned["promo"] = 20 if sushi or 0 <= (day - join).days <= 7 else 10
        for kind, rate in earned.items():
            before = totals[kind].setdefault(customer, None)
            if dish["price"] is not None:
                totals[kind][customer] = (before or 0) + rate * dish["price"]
    return totals
