"""Published daily sales that later refunds and imports change, and the stored table that follows them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.functions.time import utc_date
from chainops.operators.orders import PAID
from chainops.operators.sync import order_id_for, valid_creates

DAY = ["store_id", "day"]
_STORED = "store_id string, day date, orders bigint, revenue_cents bigint, version int, month date"


def import_times(events: DataFrame) -> DataFrame:
    """``id, source_event_id, imported_at``: when head office got the event that created an order."""
    oid = order_id_for(F.col("store_id"), F.col("store_order_id"), F.col("event_store_id"), F.col("event_id"))
    return valid_creates(events).groupBy(oid.alias("id"), F.col("event_id").alias("source_event_id")).agg(F.min("ingested_at").alias("imported_at"))


def restated_days(before: DataFrame, after: DataFrame, imported: DataFrame, until: dt.date) -> DataFrame:
    """Days up to ``until`` whose paid sales differ between two states of the head-office orders.

    An order counts on the day of its ``created_at`` in ``before``, a new one on that of its
    ``imported_at``; new orders without one are later than ``until``.  A refund so lowers
    the day of its sale.  Columns: store_id, day, then orders and cents before, cancelled,
    added and after.
    """
    known = before.select("id", "created_at", F.coalesce(F.col("status") == PAID, F.lit(False)).alias("was"), F.lit(True).alias("known"))
    both = after.select("id", "store_id", "source_event_id", "status", "total_cents").join(known, "id", "left").join(
        imported, ["id", "source_event_id"], "left").withColumn("at", F.when(F.col("known"), F.col("created_at")).otherwise(F.col("imported_at")))
    was, now = F.coalesce("was", F.lit(False)), F.coalesce(F.col("status") == PAID, F.lit(False))
    groups = {"before": was, "cancelled": was & ~now, "added": F.col("known").isNull() & now, "after": now}
    sums = [F.count_if(counts).alias(f"orders_{name}") for name, counts in groups.items()]
    sums += [F.coalesce(F.sum(F.when(counts, F.col("total_cents"))), F.lit(0)).alias(f"cents_{name}") for name, counts in groups.items()]
    days = both.withColumn("day", utc_date("at")).where(F.col("day") <= F.lit(until)).groupBy(*DAY).agg(*sums)
    return days.where("orders_cancelled + orders_added > 0").select(
        *DAY, "orders_before", "cents_before", F.col("orders_cancelled").alias("cancelled_orders"), F.col("cents_cancelled").alias("cancelled_cents"),
        F.col("orders_added").alias("added_orders"), F.col("cents_added").alias("added_cents"), "orders_after", "cents_after")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Paid orders and revenue per store and UTC day with sales."""
    return orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull()).groupBy("store_id", utc_date("created_at").alias("day")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("total_cents"), F.lit(0)).alias("revenue_cents"))


def store_daily_sales(days: DataFrame, path: str, version: int) -> None:
    """Add figures to the stored daily sales at ``path``; for the same store and day a higher version replaces lower ones.

    Only the given days are written, and nothing is removed, so a reader is never disturbed
    and a repeated write changes nothing.
    """
    days.select(*DAY, "orders", "revenue_cents", F.lit(version).alias("version"), F.trunc("day", "month").alias("month")).write.partitionBy(
        "month").mode("append").parquet(path)


def stored_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored figures of each store and day; a filter on ``month`` reads only those months."""
    stored = spark.read.schema(_STORED).parquet(path)
    newest = stored.groupBy("month", *DAY).agg(F.max(F.struct("version", "orders", "revenue_cents")).alias("n"))
    return newest.select("month", *DAY, "n.orders", "n.revenue_cents")
