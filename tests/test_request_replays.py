"""Account, roster and error replays against plain walks over the same tables, request by request."""

import glob
import os

import pandas as pd
import pytest

from chainops.operators.accounts import next_users, replay_accounts
from chainops.plans import analysis, orders, workforce
from chainops.session import work_root
from chainops.sources.tables import read_table, schema_of

FOLDERS = ["odd", "sf0.01"]


def _rows(spark, base, name, order=None):
    table = read_table(spark, base, name)
    return (table.orderBy(order) if order else table).collect()


def _written(spark, purpose, table):
    """The table that the latest run of a plan left in the work folder."""
    found = glob.glob(f"{work_root(spark).removeprefix('file:')}/{purpose}-*/{table}")
    return spark.read.parquet(max(found, key=os.path.getmtime))


def _accounts(requests, users):
    out = {}
    for r in requests:
        email, role = r.email or None, r.role or None
        bad = role is not None and role not in ("manager", "staff", "customer")
        taken = {u[0] for i, u in users.items() if i != r.user_id or r.op != "user_edit"} if email else ()
        if r.op in ("user_create", "user_seed"):
            if email is None or role is None or bad:
                out[r.seq] = ("invalid", False)
            elif email in taken:
                out[r.seq] = ("email_taken" if r.op == "user_create" else None, False)
            else:
                users[r.seq] = (email, role)
                out[r.seq] = (None, True)
        elif r.op == "user_edit":
            if bad:
                out[r.seq] = ("invalid", False)
            elif email is None and role is None:
                out[r.seq] = (None, False)
            elif r.user_id not in users:
                out[r.seq] = ("not_found", False)
            elif email in taken:
                out[r.seq] = ("email_taken", False)
            else:
                old = users[r.user_id]
                users[r.user_id] = (email or old[0], role or old[1])
                out[r.seq] = (None, True)
        elif r.op == "user_delete":
            out[r.seq] = (None, users.pop(r.user_id, None) is not None)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_accounts(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    users = {u.id: (u.email, u.role) for u in _rows(spark, base, "staff_users")}
    want = _accounts(_rows(spark, base, "admin_requests", "seq"), users)
    got = workforce.accounts_replay(spark, base).collect()
    assert {r.seq: (r.reason, r.changed) for r in got} == want and len(got) == len(want)
    assert sorted((r.email, r.role) for r in _written(spark, "accounts", "staff_users").collect()) == sorted(users.values())


def _rule(start, end, times, edit):
    rules = [("start_after_22", start > 79200), ("end_after_22", end > 79200)]
    rules.insert(0 if edit else 2, ("end_not_after_start", end <= start))
    return next((name for name, broken in [("not_quarter_hour", any(t // 60 % 15 for t in times)), *rules] if broken), None)


def _roster(requests, shifts, held, users):
    """``shifts``: id to [store, date, start, end]; ``held``: list of (shift, user)."""
    out = {}
    for r in requests:
        given, reason, removed, row = [r.store_id, r.date, r.start_sec, r.end_sec], None, None, None
        if r.op == "shift_create":
            if None in given[1:]:
                reason = "missing_field"
            else:
                row = [r.store_id or "store-001", *given[1:]]
                reason = _rule(*row[2:], row[2:], False)
                if reason is None:
                    shifts[r.seq] = row
        elif r.op == "shift_edit":
            if r.shift_id not in shifts:
                reason = "not_found"
            else:
                row = [old if new is None else new for new, old in zip(given, shifts[r.shift_id])]
                reason = _rule(*row[2:], [t for t in given[2:] if t is not None], True)
                if reason is None:
                    shifts[r.shift_id] = row
        elif r.op == "assign":
            if r.shift_id not in shifts:
                reason = "shift_not_found"
            elif r.user_id not in users:
                reason = "user_not_found"
            else:
                _, day, start, end = shifts[r.shift_id]
                mine = [shifts[s] for s, u in held if u == r.user_id and s in shifts]
                if any(m[1] == day and m[3] > start and m[2] < end for m in mine):
                    reason = "overlap"
                else:
                    held.append((r.shift_id, r.user_id))
        elif r.op == "unassign":
            removed = held.count((r.shift_id, r.user_id)) if r.shift_id and r.user_id else 0
            held[:] = [h for h in held if h != (r.shift_id, r.user_id)] if removed else held
        elif r.op == "shift_delete":
            removed = int(shifts.pop(r.shift_id, None) is not None)
            held[:] = [h for h in held if r.shift_id is None or h[0] != r.shift_id]
        elif r.op == "user_delete":
            removed = int(r.user_id in users)
            users.discard(r.user_id)
            held[:] = [h for h in held if r.user_id is None or h[1] != r.user_id]
        else:
            continue
        out[r.seq] = (reason, removed, *(row if row and reason is None else [None] * 4))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_roster(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    shifts = {s.id: [s.store_id, s.date, s.start_sec, s.end_sec] for s in _rows(spark, base, "shifts")}
    held = [(a.shift_id, a.user_id) for a in _rows(spark, base, "shift_assignments")]
    users = {u.id for u in _rows(spark, base, "staff_users")}
    want = _roster(_rows(spark, base, "admin_requests", "seq"), shifts, held, users)
    got = workforce.roster_replay(spark, base).collect()
    assert {r.seq: (r.reason, r.removed, r.store_id, r.date, r.start_sec, r.end_sec) for r in got} == want
    assert len(got) == len(want)
    left = _written(spark, "roster", "shifts").collect()
    assert sorted([s.store_id, s.date, s.start_sec, s.end_sec] for s in left) == sorted(shifts.values())
    assert sorted(map(str, held)) == sorted(str((a.shift_id, a.user_id)) for a in _written(spark, "roster", "shift_assignments").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_carts_left(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    log = read_table(spark, base, "command_log").toPandas().sort_values("seq")
    asked = log[(log.op == "order_create") & log.actor_id.notna()].groupby("actor_id").ts.apply(list).to_dict()
    carts = {c.cart_id: c for c in orders.cart_totals(spark, base).collect() if c.line_count}
    want = {}
    for cart, events in log[log.op.str.startswith("cart_") & log.target.isin(list(carts))].groupby("target"):
        at, actors = events.ts.iloc[-1], events.actor_id.dropna()
        row = want.setdefault((carts[cart].store_id, at.date()), [0, 0, 0, 0])
        row[0] += 1
        if not len(actors):
            row[1] += 1
        elif not any(at <= t <= at + pd.Timedelta(hours=24) for t in asked.get(actors.iloc[-1], [])):
            row[2] += 1
            row[3] += carts[cart].total_cents
    got = analysis.cart_abandonment_daily(spark, base).collect()
    assert {(r.store_id, r.day): [r.carts, r.untraced, r.abandoned, r.abandoned_cents] for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_holds_up_and_ignores_later_sales(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = analysis.demand_forecast(spark, base).toPandas().set_index("sku")
    paid = read_table(spark, base, "shop_orders").where("status = 'PAID' and created_at < '2025-05-25'")
    lines = read_table(spark, base, "shop_order_lines").withColumnRenamed("order_id", "id").join(paid, ["store_id", "id"])
    mean = lines.groupBy("sku").agg({"qty": "sum"}).toPandas().set_index("sku").iloc[:, 0] * 7 / 510
    assert set(got.index) == set(mean.index) and (got.forecast_units >= 0).all()
    assert ((got.forecast_units - got.actual_units) ** 2).sum() <= 1.2 * ((mean - got.actual_units) ** 2).sum()


def test_accounts_are_not_broadcast(spark):
    # Made-up accounts and requests.
    users = spark.createDataFrame([("u1", "a@example.com", "staff", None), ("u2", "b@example.com", "manager", None)], schema_of("staff_users"))
    asked = [(1, "user_edit", "u1", "c@example.com"), (2, "user_edit", "u2", "a@example.com"), (3, "user_delete", "u1", None)]
    requests = spark.createDataFrame(asked, "seq bigint, op string, user_id string, email string").selectExpr(
        "seq", "timestamp'2025-06-01' ts", "op", "user_id", "email", "cast(null as string) role")
    folded = replay_accounts(users, requests)
    left = next_users(users, requests, folded)
    assert [tuple(r)[:2] for r in left.collect()] == [("u2", "a@example.com")]
    for table in (folded, left):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
