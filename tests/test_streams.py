"""Streams split into micro-batches and restarted end where the batch plans end."""

import os

import pyarrow.parquet as pq
import pytest

from chainops.operators import stock as stock_ops
from chainops.session import new_work_dir
from chainops.sources.tables import read_table, stream_table
from chainops.streaming import jobs
from chainops.streaming.versioned import VersionedTable
from tests.oracle import rows_of_spark


def split_table(src_dir, dst_dir, name, parts, order_by=None, shuffle=False):
    """Copy table ``name`` into ``dst_dir/name.parquet/`` as ``parts`` files (made-up arrival split)."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order_by:
        t = t.sort_by(order_by)
    if shuffle:
        import numpy as np

        t = t.take(np.random.default_rng(7).permutation(t.num_rows))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append((os.path.join(folder, f"part-{i:03d}.parquet"), t.slice(i * step, step)))
    return paths


def write_parts(paths):
    for path, piece in paths:
        pq.write_table(piece, path)


@pytest.fixture()
def scratch(spark):
    return new_work_dir(spark, "stream-test")


def test_mirror_stream_with_late_rows_equals_batch(spark, sf_dir, tmp_path):
    parts = split_table(sf_dir, str(tmp_path), "stock_snapshots", 3, shuffle=True)
    write_parts(parts[:1])
    root = str(tmp_path / "m")
    live = read_table(spark, sf_dir, "live_stock")
    run = lambda: jobs.mirror_stream(stream_table(spark, str(tmp_path), "stock_snapshots", 1), f"{root}/mirror",
                                     f"{root}/_checkpoint", live=live, drift_root=f"{root}/drift")
    run()
    write_parts(parts[1:])
    run()
    mirror = VersionedTable(spark, f"{root}/mirror", jobs.MIRROR_SCHEMA).read()
    batch_mirror = stock_ops.latest_per_key(read_table(spark, sf_dir, "stock_snapshots"))
    assert rows_of_spark(mirror) == rows_of_spark(batch_mirror)
    drift = VersionedTable(spark, f"{root}/drift", jobs.DRIFT_SCHEMA).read()
    assert rows_of_spark(drift) == rows_of_spark(stock_ops.stock_drift(batch_mirror, live))


def test_order_sync_stream_split_restart_and_rerun(spark, sf_dir, tmp_path):
    central = read_table(spark, sf_dir, "central_orders")
    whole_root = str(tmp_path / "whole")
    jobs.order_sync_stream(read_stream_whole(spark, sf_dir), central, whole_root)
    want = rows_of_spark(jobs.central_orders_view(spark, whole_root, central))

    parts = split_table(sf_dir, str(tmp_path), "outbox_events", 4, shuffle=True)
    root = str(tmp_path / "split")
    write_parts(parts[:2])
    jobs.order_sync_stream(stream_table(spark, str(tmp_path), "outbox_events", 1), central, root)
    write_parts(parts[2:])
    jobs.order_sync_stream(stream_table(spark, str(tmp_path), "outbox_events", 1), central, root)
    assert rows_of_spark(jobs.central_orders_view(spark, root, central)) == want
    # Running again with nothing new imports nothing twice.
    before = jobs.OrderSync(spark, root).imported.read().count()
    jobs.order_sync_stream(stream_table(spark, str(tmp_path), "outbox_events", 1), central, root)
    assert jobs.OrderSync(spark, root).imported.read().count() == before
    status = jobs.OrderSync(spark, root).status.read()
    assert status.select("store_id", "id").distinct().count() == read_table(spark, sf_dir, "outbox_events").select(
        "store_id", "id").distinct().count()


def read_stream_whole(spark, sf_dir):
    return stream_table(spark, sf_dir, "outbox_events")


def test_mirror_stream_runs_continuously_until_stopped(spark, sf_dir, tmp_path):
    parts = split_table(sf_dir, str(tmp_path), "stock_snapshots", 2)
    write_parts(parts)
    root = str(tmp_path / "cont")
    query = jobs.mirror_stream(stream_table(spark, str(tmp_path), "stock_snapshots", 1), f"{root}/mirror",
                               f"{root}/_checkpoint", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    mirror = VersionedTable(spark, f"{root}/mirror", jobs.MIRROR_SCHEMA).read()
    batch_mirror = stock_ops.latest_per_key(read_table(spark, sf_dir, "stock_snapshots"))
    assert rows_of_spark(mirror) == rows_of_spark(batch_mirror)
