"""Plain-Python replays of the arrival-order rules, used as brute-force references in tests.

Each function reads whole tables through DuckDB and walks the requests one by
one in seq order, exactly as the rules are stated, with no Spark involved.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

import duckdb

MANAGER_OPS = {"refund", "item_upsert", "item_patch"}
STAFF_OPS = {"stock_set", "stock_adjust"}


def table(base, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(base, name + '.parquet')}')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def body(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v


def whole(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float) and (v != v or not v.is_integer()):
        return None
    return int(v)


def roles(base):
    return {u["id"]: u["role"] for u in table(base, "staff_users")}


def auth_reason(op, actor, role_of):
    role = role_of.get(actor) if actor is not None else None
    if op in MANAGER_OPS:
        ok = role == "manager"
    elif op in STAFF_OPS:
        ok = role in ("staff", "manager")
    else:
        return None
    if ok:
        return None
    return "unauthenticated" if role is None else "forbidden"


def commands(base, ops):
    return sorted((c for c in table(base, "command_log") if c["op"] in ops), key=lambda c: c["seq"])


def store_stock(base):
    role_of = roles(base)
    qty = {(r["store_id"], r["sku"]): r["qty"] for r in table(base, "live_stock")}
    acc, ref = defaultdict(int), defaultdict(int)
    for c in commands(base, STAFF_OPS):
        key = (c["store_id"], c["target"])
        if not c["store_id"] or not c["target"]:
            continue
        b = body(c["body"])
        val = whole(b.get("qty" if c["op"] == "stock_set" else "delta")) if isinstance(b, dict) else None
        ok = auth_reason(c["op"], c["actor_id"], role_of) is None and val is not None
        if ok:
            nxt = val if c["op"] == "stock_set" else qty.get(key, 0) + val
            ok = 0 <= nxt <= 1000
            if ok:
                qty[key] = nxt
        acc[key] += ok
        ref[key] += not ok
    return {k: (q, acc[k], ref[k]) for k, q in qty.items()}


def hq_stock(base):
    state = {r["sku"]: [r["qty"], r["is_active"]] for r in table(base, "hq_stock")}
    acc, ref = defaultdict(int), defaultdict(int)
    issues = []
    for c in commands(base, {"hq_create", "hq_set", "hq_adjust", "hq_active", "hq_issue"}):
        sku, op = c["target"], c["op"]
        if not sku:
            continue
        b = body(c["body"])
        b = b if isinstance(b, dict) else {}
        ok = False
        cur = state.get(sku)
        if op == "hq_create":
            q = whole(b.get("qty"))
            if q is not None and q >= 0 and cur is None:
                flag = b.get("is_active", True)
                state[sku] = [q, not (flag is False or flag is None or (whole(flag) == 0 and not isinstance(flag, bool)))]
                ok = True
        elif op == "hq_set":
            q = whole(b.get("qty"))
            if q is not None and q >= 0:
                state[sku] = [q, cur[1] if cur else True]
                ok = True
        elif op == "hq_adjust":
            d = whole(b.get("delta"))
            if d is not None and abs(d) <= 10000 and (cur[0] if cur else 0) + d >= 0:
                state[sku] = [(cur[0] if cur else 0) + d, cur[1] if cur else True]
                ok = True
        elif op == "hq_active":
            f = b.get("is_active")
            if isinstance(f, bool) and cur is not None:
                cur[1] = f
                ok = True
        elif op == "hq_issue":
            q = whole(b.get("qty"))
            dest = b.get("store_id")
            if q is not None and q > 0 and isinstance(dest, str) and dest and cur is not None and cur[0] >= q:
                cur[0] -= q
                ok = True
                note = b.get("note")
                issues.append((c["seq"], sku, q, dest, note if isinstance(note, str) and note else None))
        acc[sku] += ok
        ref[sku] += not ok
    return {k: (v[0], v[1], acc[k], ref[k]) for k, v in state.items()}, issues


def settlement(base):
    role_of = roles(base)
    status = {(o["store_id"], o["id"]): o["status"] for o in table(base, "shop_orders")}
    lines = defaultdict(list)
    for ln in table(base, "shop_order_lines"):
        lines[(ln["store_id"], ln["order_id"])].append((ln["line_no"], ln["sku"], ln["qty"], ln["price_cents"]))
    stock = {(r["store_id"], r["sku"]): r["qty"] for r in table(base, "live_stock")}
    out, events = {}, []
    for c in commands(base, {"pay", "fail", "refund"} | STAFF_OPS):
        op, store = c["op"], c["store_id"]
        key = (store, c["target"])
        bad = not store or auth_reason(op, c["actor_id"], role_of) is not None
        if op in STAFF_OPS:
            ok = False
            b = body(c["body"])
            val = whole(b.get("qty" if op == "stock_set" else "delta")) if isinstance(b, dict) else None
            if not bad and c["target"] and val is not None:
                nxt = val if op == "stock_set" else stock.get(key, 0) + val
                if 0 <= nxt <= 1000:
                    stock[key] = nxt
                    ok = True
            out[c["seq"]] = (op, ok, None)
            continue
        st = status.get(key)
        if bad:
            out[c["seq"]] = (op, False, st)
            continue
        if op == "pay":
            if st is None:
                out[c["seq"]] = (op, False, None)
            elif st == "PAID":
                out[c["seq"]] = (op, True, "PAID")
            else:
                need = defaultdict(int)
                for _n, sku, q, _p in lines[key]:
                    need[sku] += q
                if all((store, s) in stock and stock[(store, s)] >= q for s, q in need.items()):
                    for s, q in need.items():
                        stock[(store, s)] -= q
                    status[key] = "PAID"
                    out[c["seq"]] = (op, True, "PAID")
                    items = sorted(lines[key])
                    events.append((c["seq"], store, c["target"], "order.created", "PAID",
                                   sum(q * p for _n, _s, q, p in items), [(s, q, p) for _n, s, q, p in items]))
                else:
                    out[c["seq"]] = (op, False, st)
        elif op == "fail":
            if st is not None:
                status[key] = "CANCELLED"
            out[c["seq"]] = (op, True, status.get(key))
        else:
            if st != "PAID":
                out[c["seq"]] = (op, False, st)
            else:
                for _n, sku, q, _p in lines[key]:
                    if (store, sku) in stock:
                        stock[(store, sku)] += q
                status[key] = "CANCELLED"
                out[c["seq"]] = (op, True, "CANCELLED")
                events.append((c["seq"], store, c["target"], "order.cancelled", None, None, []))
    return out, events, stock


def assign_shifts(base):
    shifts = {s["id"]: s for s in table(base, "shifts")}
    users = {u["id"] for u in table(base, "staff_users")}
    held = defaultdict(list)
    for a in table(base, "shift_assignments"):
        s = shifts.get(a["shift_id"])
        if s and a["user_id"] is not None:
            held[(a["user_id"], s["date"])].append((s["start_sec"], s["end_sec"]))
    out = {}
    for c in commands(base, {"shift_assign"}):
        b = body(c["body"])
        user = b.get("user_id") if isinstance(b, dict) and isinstance(b.get("user_id"), str) else None
        s = shifts.get(c["target"])
        if s is None:
            out[c["seq"]] = (False, "shift_not_found")
        elif user not in users:
            out[c["seq"]] = (False, "user_not_found")
        else:
            k = (user, s["date"])
            if any(e > s["start_sec"] and st < s["end_sec"] for st, e in held[k]):
                out[c["seq"]] = (False, "overlap")
            else:
                held[k].append((s["start_sec"], s["end_sec"]))
                out[c["seq"]] = (True, None)
    return out


def carts(base):
    cat = {(r["store_id"], r["sku"]): r for r in table(base, "catalog_items")}
    live = {(r["store_id"], r["sku"]): r["qty"] for r in table(base, "live_stock")}
    evs = [c for c in commands(base, {"cart_add", "cart_inc", "cart_dec", "cart_remove", "cart_clear"})
           if c["target"] is not None]
    store_of = {}
    for c in evs:
        store_of[c["target"]] = c["store_id"]
    state = defaultdict(dict)
    for c in evs:
        cart, op = c["target"], c["op"]
        b = body(c["body"])
        sku = b.get("sku") if isinstance(b, dict) and isinstance(b.get("sku"), str) else None
        lines = state[cart]
        store = store_of[cart]
        avail = (store, sku) in cat and cat[(store, sku)]["is_active"] is True and live.get((store, sku), 0) > 0
        if op in ("cart_add", "cart_inc"):
            if avail:
                lines[sku] = lines.get(sku, 0) + 1
        elif op == "cart_dec":
            if lines.get(sku, 0) > 0:
                lines[sku] -= 1
                if lines[sku] == 0:
                    del lines[sku]
        elif op == "cart_remove":
            lines.pop(sku, None)
        else:
            lines.clear()
    out = {}
    for cart, lines in state.items():
        items = sorted((s, q, cat[(store_of[cart], s)]["price_cents"]) for s, q in lines.items())
        out[cart] = (store_of[cart], len(items), sum(q for _s, q, _p in items),
                     sum(q * p for _s, q, p in items), items)
    return out


_WS = "[\\s   -     　﻿]"


def js_trim(s):
    import re

    return re.sub(f"^{_WS}+|{_WS}+$", "", s)


def valid_name(n):
    import re

    return isinstance(n, str) and re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9 _.-]{0,59}", js_trim(n)) is not None


def price_of(v):
    if v is None:
        return 0
    p = whole(v)
    return p if p is not None and 0 <= p <= 500000 else None


def truthy(v):
    return not (v is False or v is None or v == "" or (not isinstance(v, bool) and isinstance(v, (int, float)) and v == 0))


def catalog_maintenance(base):
    role_of = roles(base)
    items = {(r["store_id"], r["sku"]): dict(name=r["name"], price=r["price_cents"], active=r["is_active"], changed=False)
             for r in table(base, "catalog_items")}
    for c in commands(base, {"item_upsert", "item_patch"}):
        if c["store_id"] is None or auth_reason(c["op"], c["actor_id"], role_of) is not None:
            continue
        b = body(c["body"])
        b = b if isinstance(b, dict) else {}
        if c["op"] == "item_upsert":
            sku = js_trim(c["target"]) if c["target"] is not None else ""
            p = price_of(b.get("price_cents")) if "price_cents" in b else None
            if not sku or not valid_name(b.get("name")) or p is None:
                continue
            items[(c["store_id"], sku)] = dict(name=js_trim(b["name"]), price=p,
                                               active=truthy(b["is_active"]) if "is_active" in b else True, changed=True)
            continue
        sku = c["target"]
        if sku is None or sku == "":
            continue
        if not any(k in b for k in ("name", "price_cents", "is_active")):
            continue
        if "name" in b and not valid_name(b["name"]):
            continue
        if "price_cents" in b and price_of(b["price_cents"]) is None:
            continue
        key = (c["store_id"], sku)
        row = items.get(key)
        if row is None:
            if "name" in b and "price_cents" in b:
                items[key] = dict(name=js_trim(b["name"]), price=price_of(b["price_cents"]),
                                  active=truthy(b["is_active"]) if "is_active" in b else True, changed=True)
            continue
        if "name" in b:
            row["name"] = js_trim(b["name"])
        if "price_cents" in b:
            row["price"] = price_of(b["price_cents"])
        if "is_active" in b:
            row["active"] = truthy(b["is_active"])
        row["changed"] = True
    return {k: (v["name"], v["price"], v["active"], v["changed"]) for k, v in items.items()}
