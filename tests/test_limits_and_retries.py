"""Limits are honoured as given, oversized requests hurt only themselves, failed stream batches can be retried."""

import datetime as dt

import pytest

from chainops.operators import orders, stock, workforce
from chainops.sources.tables import read_table, schema_of
from chainops.streaming import jobs
from chainops.streaming.versioned import AppendLog


def test_more_rows_than_a_page(spark, sf_dir):
    central, lines = read_table(spark, sf_dir, "central_orders"), read_table(spark, sf_dir, "shop_order_lines")
    assert orders.recent_orders(central, lines, 201).count() == 201
    rows = spark.range(600).selectExpr("concat('sku', id) sku", "id qty", "true is_active", "cast(null as timestamp) updated_at")
    assert stock.search_central_stock(rows, "sku", 501).count() == 501
    assert workforce.latest_users(read_table(spark, sf_dir, "staff_users"), 201).count() == 201
    for wrong in (0, -1, 2.5, None):
        with pytest.raises(ValueError):
            orders.recent_orders(central, lines, wrong)


def test_oversized_order_is_refused_alone(spark):
    # Requests made up for this test.
    requests = spark.createDataFrame([(1, "s", '{"items": [{"sku": "A", "qty": 100000000000000000}]}'), (2, "s", '{"items": [{"sku": "A", "qty": 2}]}')],
                                     "seq bigint, store_id string, body string")
    catalog = spark.createDataFrame([("s", "A", "A", 900, True, None)], schema_of("catalog_items"))
    got = {r.seq: (r.accepted, r.reason, r.total_cents) for r in orders.price_order_requests(requests, catalog).collect()}
    assert got == {1: (False, "order too large", None), 2: (True, None, 1800)}


@pytest.mark.parametrize("failing", ["delivery", "order_states", "imported_orders", "imported_lines"])
def test_order_sync_retries_a_failed_batch(spark, sf_dir, tmp_path, monkeypatch, failing):
    central = read_table(spark, sf_dir, "central_orders").limit(0)
    events = read_table(spark, sf_dir, "outbox_events").where("store_id = 'store-007'")
    events.coalesce(1).write.parquet(str(tmp_path / "outbox_events.parquet"))
    stream = lambda: spark.readStream.schema(events.schema).parquet(str(tmp_path / "outbox_events.parquet"))
    clean = jobs.OrderSync(spark, str(tmp_path / "clean"))
    jobs.order_sync_stream(stream(), central, clean.root)

    append = AppendLog.append

    def fail_once(log, rows, batch_id):
        written = append(log, rows, batch_id)
        if log.root.endswith(failing):
            monkeypatch.setattr(AppendLog, "append", append)
            raise OSError("made to fail")
        return written

    monkeypatch.setattr(AppendLog, "append", fail_once)
    retried = jobs.OrderSync(spark, str(tmp_path / "retried"))
    with pytest.raises(Exception, match="made to fail"):
        jobs.order_sync_stream(stream(), central, retried.root)
    jobs.order_sync_stream(stream(), central, retried.root)
    assert clean.imported.read().count() > 0
    for log in ("imported", "lines", "status"):
        a, b = getattr(clean, log).read(), getattr(retried, log).read()
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_shift_moves_to_another_store_and_one_person_leaves(spark):
    day = dt.date(2025, 6, 1)
    shifts = spark.createDataFrame([("a", "s1", day, 32400, 61200, "staff", None, None)], schema_of("shifts"))
    edits = spark.createDataFrame([(1, "a", ["store_id"], "s2", None, None, None, None, None)],
                                  "seq bigint, shift_id string, fields array<string>, store_id string, date date, start_time string, end_time string, role_required string, note string")
    moved, decisions = workforce.patch_shifts(shifts, edits)
    assert moved.first().store_id == "s2" and decisions.first().accepted
    held = spark.createDataFrame([("x", "a", "u1", None), ("y", "a", "u2", None)], schema_of("shift_assignments"))
    users = spark.createDataFrame([], schema_of("staff_users"))
    deletes = spark.createDataFrame([("person", "a/u1"), ("person", "a/u9")], "kind string, key string")
    *_, left, counts = workforce.remove_from_roster(users, shifts, held, deletes)
    assert [r.id for r in left.collect()] == ["y"]
    assert {(r.key, r.deleted) for r in counts.collect()} == {("a/u1", 1), ("a/u9", 0)}


def test_order_sync_corrects_orders_when_earlier_events_come_late(spark, tmp_path):
    # Events made up for this test; each file is a batch of its own.
    def event(number, store, body, topic="order.created"):
        return (store, number, topic, '{"store_id": "s1", "store_order_id": "o1"' + body + "}", None, None)

    late, early = event(7, "s2", ', "total_cents": 700, "items": [{"sku": "A", "qty": 1, "price_cents": 700}]'), event(5, "s1", ', "total_cents": 500, "items": []')
    schema, folder = schema_of("outbox_events"), str(tmp_path / "events")
    central, sync = spark.createDataFrame([], schema_of("central_orders")), jobs.OrderSync(spark, str(tmp_path / "sync"))
    seen = []
    for batch in ([late], [early, late], [event(6, "s1", "", "order.cancelled")]):
        rows = [dict(zip(("store_id", "id", "topic", "payload", "created_at", "ingested_at"), e, strict=True)) for e in batch]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)
        jobs.order_sync_stream(spark.readStream.schema(schema).parquet(folder), central, sync.root)
        order, view = sync.orders().collect(), jobs.central_orders_view(spark, sync.root, central).collect()
        assert len(order) == len(view) == 1 and (order[0].id, order[0].status, order[0].total_cents) == (view[0].id, view[0].status, view[0].total_cents)
        seen.append((order[0].source_event_id, order[0].total_cents, order[0].status, sync.order_lines().count()))
    assert seen == [(7, 700, "PAID", 1), (5, 500, "PAID", 0), (5, 500, "CANCELLED", 0)]
    assert sorted(r.id for r in sync.status.read().collect()) == [5, 6, 7]
