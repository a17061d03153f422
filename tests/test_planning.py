"""Deliveries, open shifts, erased accounts and restated sales against plain Python."""

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainops.functions.time import utc
from chainops.operators import deliveries, privacy, restatement, staffing
from chainops.operators.requests import as_requests
from chainops.operators.staffing import fill_open_shifts
from chainops.operators.workforce import assign_shifts, assignment_requests
from chainops.plans import workforce
from chainops.sources.tables import read_table, schema_of
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def fifo(events):
    """issued, booked, open units, open issues and the first open issue's time, by walking a queue of issues."""
    queue, issued = [], 0
    for kind, n, at in events:
        if kind == "issue":
            issued += n
            queue.append([n, at])
            continue
        while n > 0 and queue:
            used = min(n, queue[0][0])
            queue[0][0] -= used
            n -= used
            if not queue[0][0]:
                queue.pop(0)
    left = sum(q[0] for q in queue)
    return issued, issued - left, left, len(queue), queue[0][1] if queue else None


def test_bookings_cover_the_oldest_issues(spark):
    rng, want, issues, decisions, stock = random.Random(3), {}, [], [], []
    cases = {"given": [("rise", 6), ("issue", 5), ("issue", 4), ("rise", 7), ("issue", 3), ("rise", 1)]}
    for i in range(40):  # made-up movements; a negative rise is stock that was sold
        cases[f"item {i}"] = [(rng.choice(["issue", "rise"]), rng.randint(1, 9) * rng.choice([1, 1, -1])) for _ in range(rng.randint(1, 60))]
    seq = 0
    for sku, moves in cases.items():
        qty, events = rng.choice([None, 7]), []
        if qty is not None:
            stock.append(("store-001", sku, qty))
        for kind, n in moves:
            seq, at = seq + 1, utc(2025, 6, 1) + dt.timedelta(seconds=seq)
            if kind == "issue":
                issues.append(("store-001", sku, seq, abs(n), at))
                events.append(("issue", abs(n), at))
            else:
                qty = (qty or 0) + n
                decisions.append(("decision", True, "store-001", sku, seq, qty))
                events.append(("rise", max(n, 0), at))
        if any(e[0] == "issue" for e in events):
            want[sku] = fifo(events)
    assert want["given"][:4] == (12, 8, 4, 2)
    decisions.append(("decision", False, "store-001", "given", seq + 1, 900))  # a refused request books nothing
    got = deliveries.in_transit(
        spark.createDataFrame(issues, "store_id string, sku string, seq bigint, qty bigint, created_at timestamp"),
        spark.createDataFrame(decisions, "kind string, accepted boolean, store_id string, sku string, seq bigint, qty bigint"),
        spark.createDataFrame(stock, "store_id string, sku string, qty bigint")).withColumn("at", F.unix_micros("open_since")).collect()
    micros = {sku: (*w[:4], w[4] and int(w[4].timestamp() * 1_000_000)) for sku, w in want.items()}
    assert {r.sku: (r.issued, r.booked, r.open_units, r.open_issues, r.at) for r in got} == micros


def overlap(a, b):
    return a["date"] == b["date"] and a["end_sec"] > b["start_sec"] and a["start_sec"] < b["end_sec"]


def check_proposals(shifts, assignments, users, filled, since):
    """Every open shift has its number of candidates and a free one, unless all are busy with an overlapping proposal."""
    by_id, held, knows = {s["id"]: s for s in shifts}, defaultdict(list), defaultdict(set)
    for a in assignments:
        if a["shift_id"] in by_id:
            held[a["user_id"]].append(by_id[a["shift_id"]])
            knows[by_id[a["shift_id"]]["store_id"]].add(a["user_id"])
    role, taken = {u["id"]: u["role"] for u in users}, {a["shift_id"] for a in assignments}

    def valid(s):
        return all(t // 60 % 15 == 0 and t <= 22 * 3600 for t in (s["start_sec"], s["end_sec"])) and s["end_sec"] > s["start_sec"]

    assert {r.shift_id for r in filled} == {s["id"] for s in shifts if s["date"] >= since and s["id"] not in taken and valid(s)}
    proposed = defaultdict(list)
    for r in filled:
        proposed[r.user_id].append(by_id[r.shift_id])
    for r in filled:
        shift = by_id[r.shift_id]
        roles = ("staff", "manager") if shift["role_required"] == "staff" else ("manager",)
        free = {u for u in knows[shift["store_id"]] if role.get(u) in roles and not any(overlap(shift, h) for h in held[u])}
        assert r.candidates == len(free)
        if r.user_id is None:
            assert all(any(overlap(shift, p) for p in proposed[u]) for u in free)
        else:
            assert r.user_id in free and sum(overlap(shift, p) for p in proposed[r.user_id]) == 1


def test_open_shifts_are_filled(spark, base):
    filled = workforce.fill_open_shifts(spark, base).collect()
    check_proposals(*(brute.table(base, t) for t in ("shifts", "shift_assignments", "staff_users")), filled, dt.date(2025, 6, 1))


def test_few_people_for_many_overlapping_shifts(spark):
    rng, day = random.Random(5), dt.date(2025, 6, 2)
    users = [(f"u{i}", f"u{i}@example.com", r, None) for i, r in enumerate(["staff", "manager", "staff", "customer"])]
    shifts = [(f"old{i}", f"store-00{i % 2}", dt.date(2025, 5, 1), 36000, 39600, "staff", None, None) for i in range(4)]
    shifts += [("held", "store-000", day, 36000, 46800, "staff", None, None)]
    for i in range(40):
        start = rng.randrange(24, 80) * 900
        shifts.append((f"new{i}", f"store-00{i % 3}", day + dt.timedelta(days=i % 2), start, min(start + 900 * rng.randint(0, 12), 79200), rng.choice(["staff", "manager"]), None, None))
    assigned = [(f"a{i}", f"old{i}", f"u{i}", None) for i in range(4)] + [("b", "old0", "u1", None), ("c", "held", "u0", None), ("d", "old1", "u0", None)]
    frames = [spark.createDataFrame(rows, schema_of(t)) for rows, t in ((shifts, "shifts"), (assigned, "shift_assignments"), (users, "staff_users"))]
    filled = fill_open_shifts(*frames, dt.date(2025, 6, 1))
    rows = [[r.asDict() for r in f.collect()] for f in frames]
    check_proposals(*rows, filled.collect(), dt.date(2025, 6, 1))
    requests = assignment_requests(as_requests(filled.where("user_id is not null"), "shift_assign", "shift_id", F.struct("user_id")))
    decisions = assign_shifts(requests, frames[1], frames[0], frames[2]).collect()
    assert decisions and all(r.accepted for r in decisions)


def test_shifts_ask_few_people_before_all(spark, monkeypatch):
    # Made-up roster: 150 people know the store; on the second day all but two of them are at work.
    days, asked, fold = [dt.date(2025, 6, 2), dt.date(2025, 6, 3)], [], staffing.ordered_fold
    users = [(f"u{i}", f"u{i}@example.com", "staff", None) for i in range(150)]
    shifts = [("old", "store-001", dt.date(2025, 5, 1), 36000, 39600, "staff", None, None)]
    shifts += [(f"held{k}", "store-001", days[1], 28800 + 7200 * k, 32400 + 7200 * k, "staff", None, None) for k in range(3)]
    shifts += [(f"new{i}", "store-001", days[i % 2], 28800, 43200 + 900 * i, "staff", None, None) for i in range(8)]
    assigned = [(f"a{i}", "old", f"u{i}", None) for i in range(150)] + [(f"b{i}-{k}", f"held{k}", f"u{i}", None) for i in range(148) for k in range(3) if k <= i % 3]
    frames = [spark.createDataFrame(rows, schema_of(t)) for rows, t in ((shifts, "shifts"), (assigned, "shift_assignments"), (users, "staff_users"))]

    def counted(rows, *rest):
        asked.append(rows.groupBy("shift_id").count().agg(F.max("count")).first()[0] or 0)
        return fold(rows, *rest)

    monkeypatch.setattr(staffing, "ordered_fold", counted)
    filled = fill_open_shifts(*frames, dt.date(2025, 6, 1)).collect()
    check_proposals(*[[r.asDict() for r in f.collect()] for f in frames], filled, dt.date(2025, 6, 1))
    assert sorted((r.candidates, r.user_id is None) for r in filled) == [(2, False)] * 2 + [(2, True)] * 2 + [(150, False)] * 4
    assert max(asked) <= staffing.ASKED


def texts(value):
    """All text values of a parsed JSON document."""
    if isinstance(value, str):
        return {value}
    parts = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*(texts(p) for p in parts))


def named_in(row):
    found = {v for c, v in row.items() if c != "body" and isinstance(v, str)}
    return found | texts(json.loads(row["body"])) if row.get("body") else found


def test_erase_deleted_accounts(spark, base):
    tables = {t: brute.table(base, t) for t in ("staff_users", "admin_requests", "command_log", "shop_orders", "shift_assignments")}
    gone = {r["user_id"] for r in tables["admin_requests"] if r["op"] == "user_delete"}
    accounts = {u["id"]: {u["id"], u["email"]} for u in tables["staff_users"] if u["id"] in gone}
    logs = {t: [named_in(r) for r in tables[t]] for t in ("command_log", "admin_requests")}
    orders, assigned = Counter(o["customer_id"] for o in tables["shop_orders"]), Counter(a["user_id"] for a in tables["shift_assignments"])
    want = {u: (orders[u], assigned[u], *(sum(bool(names & found) for found in logs[t]) for t in logs)) for u, names in accounts.items()}
    got = {r.user_id: (r.orders, r.assignments, r.requests, r.admin_requests) for r in workforce.erase_deleted_accounts(spark, base).collect()}
    assert got == want and want
    found = privacy.deleted_accounts(read_table(spark, base, "staff_users"), read_table(spark, base, "admin_requests"))
    for name in logs:
        log = read_table(spark, base, name)
        clean = [r.asDict() for r in privacy.erase_mentions(log, privacy.mentions(log, found)).collect()]
        assert not set().union(*accounts.values()) & set().union(*(named_in(r) for r in clean))
        assert Counter((r["seq"], r["op"]) for r in clean) == Counter((r["seq"], r["op"]) for r in tables[name])


def test_names_are_erased_at_any_depth(spark):
    # Made-up requests: a name as key, inside a longer text, escaped, nested and repeated.
    email = 'zoë"q"@example.com'
    bodies = [{"u1": "u1", "a": ["x", {"b": "u1"}]}, {"note": "ask u1", "who": email}, {"who": 'say "u1"', "n": 1}, {}, {"e": email, "u": "u1"}]
    rows = [(i, None, "store-001", "u1" if i == 3 else None, "pay", None, json.dumps(b)) for i, b in enumerate(bodies)] + [(9, None, None, None, "u1", None, None)]
    log = spark.createDataFrame(rows, schema_of("command_log"))
    accounts = spark.createDataFrame([("u1", "u1"), ("u1", email)], "user_id string, name string")
    found = privacy.mentions(log, accounts)
    assert sorted(r.seq for r in found.select("row", "seq").distinct().collect()) == [0, 1, 3, 4, 9]
    clean = {r.seq: r for r in privacy.erase_mentions(log, found).collect()}
    assert [json.loads(clean[i].body) for i in range(5)] == [
        {"u1": None, "a": ["x", {"b": None}]}, {"note": "ask u1", "who": None}, {"who": 'say "u1"', "n": 1}, {}, {"e": None, "u": None}]
    assert clean[3].actor_id is None and clean[9].op == "u1" and clean[9].body is None


def test_stored_daily_sales_follow_restated_days(spark, tmp_path):
    def order(oid, day, cents, status, event=None):
        return (oid, "store-001", f"s-{oid}", None, cents, status, day and utc(2025, 5, day, 12), event)

    before = spark.createDataFrame([order("a", 1, 10, "PAID"), order("b", 1, 20, "PAID"), order("c", 2, 30, "PAID"), order("d", 3, 40, "CANCELLED"),
                                    order("e", None, 50, "PAID"), order("f", 9, 60, "PAID")], schema_of("central_orders"))
    after = spark.createDataFrame([order("a", None, 10, "PAID"), order("b", None, 20, "CANCELLED"), order("c", None, 30, "PAID"), order("d", None, 40, "CANCELLED"),
                                   order("e", None, 50, "CANCELLED"), order("f", None, 60, "CANCELLED"), order("g", None, 70, "PAID", 5),
                                   order("h", None, 80, "CANCELLED", 6), order("i", None, 90, "PAID", 7)], schema_of("central_orders"))
    times = spark.createDataFrame([("g", 5, utc(2025, 5, 4)), ("h", 6, utc(2025, 5, 5))], "id string, source_event_id bigint, imported_at timestamp")
    days = restatement.restated_days(before, after, times, dt.date(2025, 5, 8))
    assert sorted(tuple(r)[1:] for r in days.collect()) == [
        (dt.date(2025, 5, 1), 2, 30, 1, 20, 0, 0, 1, 10), (dt.date(2025, 5, 4), 0, 0, 0, 0, 1, 70, 1, 70)]
    path = str(tmp_path / "daily")
    restatement.store_daily_sales(restatement.daily_sales(before), path, 0)
    changed = days.select("store_id", "day", F.col("orders_after").alias("orders"), F.col("cents_after").alias("revenue_cents"))
    for _ in range(2):  # a repeated write changes nothing
        restatement.store_daily_sales(changed, path, 1)
    stored = restatement.stored_daily_sales(spark, path).where(F.col("month") == F.lit(dt.date(2025, 5, 1)))
    assert sorted((r.day.day, r.orders, r.revenue_cents) for r in stored.collect()) == [(1, 1, 10), (2, 1, 30), (4, 1, 70), (9, 1, 60)]
