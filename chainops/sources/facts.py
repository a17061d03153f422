"""Store orders and their lines laid out for reports: by month, and both in buckets of the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.functions.time import utc_date

BUCKETS = 64


def write_sales_facts(orders: DataFrame, lines: DataFrame, orders_table: str, lines_table: str, buckets: int = BUCKETS) -> None:
    """Write orders and lines as new catalog tables, partitioned by ``month`` and bucketed by order.

    A report over some months filters both tables on ``month`` and reads nothing else.  An
    order and its lines lie in buckets of the same number, so joining them needs no shuffle.
    Lines take the month of their order; those without an order or time have none.
    Each task writes one bucket, so a month has one file per bucket: choose ``buckets`` so
    that a month's bucket fills some hundred megabytes.
    """
    dated = orders.withColumn("month", F.trunc(utc_date("created_at"), "month"))
    months = dated.groupBy("store_id", F.col("id").alias("order_id")).agg(F.min("month").alias("month"))
    placed = lines.join(months, ["store_id", "order_id"], "left").select(*lines.columns, "month")
    for table, rows, key in ((orders_table, dated, "id"), (lines_table, placed, "order_id")):
        rows.repartition(buckets, "store_id", key).write.partitionBy("month").bucketBy(
            buckets, "store_id", key).sortBy("store_id", key).format("parquet").saveAsTable(table)
