"""Operators on small rows built here, with nulls, repeats and boundary values."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from chainops.functions.time import utc
from chainops.operators import catalog, orders, sales, stock
from chainops.plans.sales import export_sales_csv
from chainops.sources.csv import read_csv_text
from chainops.sources.tables import schema_of


def _central(spark, rows):
    return spark.createDataFrame(rows, schema_of("central_orders"))


def test_sales_report_edges(spark):
    rows = [
        ("a", "store-002", "x1", None, 100, "PAID", utc(2025, 5, 1), 1),
        ("b", "store-002", "x2", None, 50, "PAID", utc(2025, 5, 31, 23, 59, 59, 999999), 2),
        ("c", "store-002", "x3", None, 70, "PAID", utc(2025, 6, 1), 3),        # just outside
        ("d", "store-003", "x4", None, 999, "CANCELLED", utc(2025, 5, 2), 4),  # store shows, no sales
        ("e", "store-002", "x5", None, 5, "paid", utc(2025, 5, 2), 5),         # status is exact
        ("f", "store-002", "x6", None, 5, "PAID", None, 6),                    # no time never counts
    ]
    df = _central(spark, rows)
    daily = sales.sales_report(df, "day", utc(2025, 5, 1), utc(2025, 5, 31, 23, 59, 59, 999999)).collect()
    assert len(daily) == 31
    by = {r.bucket.day: (r.orders, r.revenue_cents) for r in daily}
    assert by[1] == (1, 100) and by[31] == (1, 50) and by[2] == (0, 0)
    grid = sales.sales_by_store(df, "month", utc(2025, 5, 1), utc(2025, 5, 31, 23, 59, 59, 999999)).collect()
    assert {r.store_id for r in grid} == {"store-001", "store-002", "store-003"}
    assert sum(r.orders for r in grid) == 2


def test_sales_totals_of_empty_report_has_zero_total(spark):
    empty = spark.createDataFrame([], "store_id string, bucket date, orders bigint, revenue_cents bigint")
    rows = sales.sales_totals(empty).collect()
    assert [(r.store_id, r.is_total, r.orders, r.revenue_cents) for r in rows] == [(None, True, 0, 0)]


def test_sales_csv_quotes_and_writes_nothing_when_empty(spark, tmp_path):
    # Made-up store ids holding a comma and a quote, to exercise CSV quoting.
    rep = spark.createDataFrame(
        [('st,1', utc(2025, 5, 1).date(), 2, -1234), ('st"2', utc(2025, 5, 2).date(), 0, 5)],
        "store_id string, bucket date, orders bigint, revenue_cents bigint",
    )
    path = str(tmp_path / "out")
    assert export_sales_csv(rep, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "store_id,bucket_iso,orders,revenue_cents,revenue_dollars"
    assert '"st,1",2025-05-01T00:00:00.000Z,2,-1234,-12.34' in text
    assert '"st""2",2025-05-02T00:00:00.000Z,0,5,0.05' in text
    back = read_csv_text(spark, path, ["store_id", "bucket_iso", "orders", "revenue_cents", "revenue_dollars"])
    assert {r.store_id for r in back.collect()} == {"st,1", 'st"2'}
    assert not export_sales_csv(rep.limit(0), str(tmp_path / "none"))
    assert not os.path.exists(str(tmp_path / "none"))


def test_mirror_keeps_newest_and_larger_qty_on_ties(spark):
    snaps = spark.createDataFrame(
        [("s1", "A", 5, utc(2025, 5, 1)), ("s1", "A", 7, utc(2025, 5, 2)), ("s1", "A", 3, utc(2025, 5, 2)),
         ("s1", "A", 9, utc(2025, 4, 1)), ("s1", "A", 7, utc(2025, 5, 2)), ("s2", "A", 0, utc(2025, 5, 1))],
        schema_of("stock_snapshots"),
    )
    m = {(r.store_id, r.sku): (r.qty, r.snapshot_ts) for r in stock.latest_per_key(snaps).collect()}
    assert m[("s1", "A")][0] == 7 and m[("s2", "A")][0] == 0


def test_drift_keeps_one_sided_keys(spark):
    mirror = spark.createDataFrame([("s1", "A", 5), ("s1", "B", 2)], "store_id string, sku string, qty bigint")
    live = spark.createDataFrame([("s1", "B", 2, None), ("s1", "C", 4, None)], schema_of("live_stock"))
    got = {(r.sku, r.mirror_qty, r.store_qty, r.drift) for r in stock.stock_drift(mirror, live).collect()}
    assert got == {("A", 5, 0, 5), ("B", 2, 2, 0), ("C", 0, 4, -4)}


def test_known_stores_falls_back_to_default(spark):
    empty = spark.createDataFrame([], schema_of("stock_snapshots"))
    assert [(r.position, r.store_id) for r in stock.known_stores(empty).collect()] == [(1, "central"), (2, "store-001")]


def test_order_pricing_refuses_whole_order(spark):
    cat = spark.createDataFrame(
        [("s1", "A", "A", 100, True, None), ("s1", "B", "B", 250, False, None), ("s1", "C", "C", 10, None, None)],
        schema_of("catalog_items"),
    )
    bodies = {
        1: '{"items": [{"sku": " A ", "qty": 2}, {"sku": "A", "qty": 1}]}',
        2: '{"items": [{"sku": "A", "qty": 1}, {"sku": "B", "qty": 1}]}',
        3: '{"items": [{"sku": "A", "qty": 1.5}, {"sku": "Z", "qty": 1}]}',
        4: '{"items": []}',
        5: "not json",
        6: '{"items": [{"sku": "C", "qty": 1}]}',
        7: '{"items": [{"sku": "", "qty": 1}]}',
        8: '{"items": [{"sku": "A", "qty": "2"}]}',
        9: '{"items": [{"sku": "A", "qty": 1, "price_cents": 1}]}',
    }
    req = spark.createDataFrame([(k, None, "s1", None, "order_create", None, b) for k, b in bodies.items()],
                                schema_of("command_log"))
    got = {r.seq: (r.accepted, r.reason, r.line_count, r.units, r.total_cents)
           for r in orders.price_order_requests(req, cat).collect()}
    assert got[1] == (True, None, 2, 3, 300)
    assert got[2] == (False, "unknown sku", None, None, None)
    assert got[3] == (False, "invalid item", None, None, None)
    assert got[4][1] == "items required" and got[5][1] == "items required"
    assert got[6][1] == "unknown sku" and got[7][1] == "invalid item" and got[8][1] == "invalid item"
    assert got[9] == (True, None, 1, 1, 100)


def test_catalog_conform_reasons(spark):
    rows = [("s1", " ", "Name", 1, True, None), ("s1", "A ", "Name", 1, True, None),
            ("s1", "B", "Name", 1, True, None), ("s1", "B ", "Other", 1, True, None),
            ("s1", "C", "Café", 1, True, None), ("s1", "D", "Fine ", 600000, True, None),
            ("s1", "E", "Fine", 1, None, None), ("s1", "F", "Fine ", 1, False, None)]
    items = spark.createDataFrame(rows, schema_of("catalog_items"))
    clean, rejects = catalog.conform_catalog(items)
    got = {(r.sku, r.reason) for r in rejects.collect()}
    assert got == {(" ", "blank_sku"), ("A ", "untrimmed_sku"), ("B", "duplicate_sku"), ("B ", "untrimmed_sku"),
                   ("C", "bad_name"), ("D", "bad_price"), ("E", "null_active")}
    assert [r.sku for r in clean.collect()] == ["F"]


def test_store_exports_are_tagged_with_their_store(spark, tmp_path):
    from chainops.sources.tables import read_store_exports

    for store, qty in (("store-a", 1), ("store-b", 2)):
        folder = tmp_path / store
        folder.mkdir()
        # One store's own export; its rows carry a stale store id.
        spark.createDataFrame([("stale", "A", qty, None)], schema_of("live_stock")).write.parquet(
            str(folder / "live_stock.parquet"))
    df = read_store_exports(spark, {"store-a": str(tmp_path / "store-a"), "store-b": str(tmp_path / "store-b")},
                            "live_stock")
    assert sorted((r.store_id, r.qty) for r in df.collect()) == [("store-a", 1), ("store-b", 2)]


def test_inventory_views_for_export(spark, tmp_path):
    from chainops.plans.stock import inventory_view_rows
    from chainops.sources.csv import write_csv

    central = spark.createDataFrame([("A", 5, True, None), ("B", 0, False, None)], schema_of("hq_stock"))
    live = spark.createDataFrame([("s1", "A", 3, None), ("s2", "A", 9, None)], schema_of("live_stock"))
    cat = spark.createDataFrame([("s1", "A", " Roll, spicy ", 1, True, None)], schema_of("catalog_items"))
    c = {(r.sku, r.name, r.qty_central) for r in inventory_view_rows("central", central=central, catalog=cat).collect()}
    assert c == {("A", " Roll, spicy ", "5"), ("B", "", "0")}
    s = inventory_view_rows("store", live=live, catalog=cat, store_id="s1")
    assert [(r.sku, r.name, r.qty_store) for r in s.collect()] == [("A", " Roll, spicy ", "3")]
    path = str(tmp_path / "store")
    assert write_csv(s, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert 'A," Roll, spicy ",3' in text


def test_conform_table_rules_on_odd_rows(spark, data_root):
    from chainops.operators.conform import conform_table
    from chainops.sources.tables import read_table

    base = os.path.join(data_root, "odd")
    lines = read_table(spark, base, "shop_order_lines")
    orders = read_table(spark, base, "shop_orders")
    clean, rejects = conform_table(lines, "shop_order_lines", {"shop_orders": orders})
    assert clean.count() + rejects.count() == lines.count()
    assert rejects.where("reason is null").count() == 0
    # Rows missing a column get its default; a null guest flag defaults to true.
    partial = spark.createDataFrame([("s1", "o1", 5, "PAID", None)],
                                    "store_id string, id string, total_cents bigint, status string, created_at timestamp")
    c, r = conform_table(partial, "shop_orders")
    assert r.collect()[0].reason == "null_created_at"
    ok = spark.createDataFrame([("s1", "o2", 5, "PAID", utc(2025, 1, 1))],
                               "store_id string, id string, total_cents bigint, status string, created_at timestamp")
    row = conform_table(ok, "shop_orders")[0].collect()[0]
    assert row.is_guest is True and row.customer_id is None


def test_sales_nested_by_store(spark):
    day = lambda n: utc(2025, 5, n).date()
    report = spark.createDataFrame([("a", day(2), 1, 10), ("b", day(1), 0, 0), ("a", day(1), 2, 30)], "store_id string, bucket date, orders bigint, revenue_cents bigint")
    found = {r.store_id: [tuple(b) for b in r.buckets] for r in sales.nest_sales_by_store(report).collect()}
    assert found == {"a": [(day(1), 2, 30), (day(2), 1, 10)], "b": [(day(1), 0, 0)]}
