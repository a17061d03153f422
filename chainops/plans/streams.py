"""Streaming jobs run as bounded catch-up runs over the tables in one folder.

Each plan starts its stream with an ``availableNow`` trigger, checkpoints
under a fresh folder in the shared work root, and returns the job's final
published table.  Running the same job again on the same folders resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainops.operators import stock as stock_ops
from chainops.session import new_work_dir
from chainops.sources.tables import read_table, stream_table
from chainops.streaming import jobs
from chainops.streaming.versioned import VersionedTable


def stock_mirror_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mirror maintained from the snapshot stream: newest value per store and sku."""
    root = new_work_dir(spark, "mirror-stream")
    jobs.mirror_stream(stream_table(spark, base_dir, "stock_snapshots"), f"{root}/mirror", f"{root}/_checkpoint")
    return VersionedTable(spark, f"{root}/mirror", jobs.MIRROR_SCHEMA).read_or_empty()


def stock_drift_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mirror versus live stock, kept current as snapshots stream in."""
    root = new_work_dir(spark, "drift-stream")
    live = read_table(spark, base_dir, "live_stock")
    jobs.mirror_stream(
        stream_table(spark, base_dir, "stock_snapshots"), f"{root}/mirror", f"{root}/_checkpoint",
        live=live, drift_root=f"{root}/drift",
    )
    drift = VersionedTable(spark, f"{root}/drift", jobs.DRIFT_SCHEMA).read()
    if drift is None:
        empty = spark.createDataFrame([], jobs.MIRROR_SCHEMA)
        drift = stock_ops.stock_drift(empty, live)
    return drift


def store_stock_replay_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store stock after applying the request stream with keyed state."""
    root = new_work_dir(spark, "stock-stream")
    live = read_table(spark, base_dir, "live_stock")
    jobs.store_stock_stream(
        stream_table(spark, base_dir, "command_log"), live, read_table(spark, base_dir, "staff_users"),
        f"{root}/stock", f"{root}/_checkpoint",
    )
    return jobs.store_stock_view(spark, f"{root}/stock", live)


def order_sync_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head-office orders after streaming the outbox: imports appended, cancellations applied."""
    root = new_work_dir(spark, "order-sync")
    central = read_table(spark, base_dir, "central_orders")
    jobs.order_sync_stream(stream_table(spark, base_dir, "outbox_events"), central, root)
    return jobs.central_orders_view(spark, root, central)


def streaming_sales_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live per-store daily sales from the outbox stream, net of cancellations."""
    root = new_work_dir(spark, "sales-board")
    jobs.sales_board_stream(stream_table(spark, base_dir, "outbox_events"), root)
    return VersionedTable(spark, f"{root}/board", jobs.BOARD_SCHEMA).read_or_empty()
