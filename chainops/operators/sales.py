"""Sales reports over an orders table: dense calendar buckets, per store or overall.

The fact table is filtered on the time range (pushed to the scan) and
aggregated per (store, bucket) before anything else, so the only shuffle
carries partial aggregates; the calendar and the store grid are bounded by
the range and the number of stores, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.functions.limits import row_limit
from chainops.functions.time import (
    PERIODS,
    bucket_of,
    bucket_sequence,
    calendar,
    truncate_date,
    ts_lit,
)

PAID = "PAID"
DEFAULT_STORE = "store-001"

# Trailing reports: default and largest number of buckets per period.
TRAILING_DEFAULT = {"day": 21, "week": 3, "month": 3}


def _check_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def _in_range(orders: DataFrame, time_col: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return orders.where((F.col(time_col) >= ts_lit(start)) & (F.col(time_col) <= ts_lit(end)))


def sales_report(
    orders: DataFrame,
    period: str,
    start: dt.datetime,
    end: dt.datetime,
    time_col: str = "created_at",
) -> DataFrame:
    """Paid orders and revenue per bucket, every bucket of the range present.

    The range is inclusive at both ends and not widened to whole buckets, so
    edge buckets may be partial.  Columns: bucket (date), orders, revenue_cents.
    """
    _check_period(period)
    paid = _in_range(orders, time_col, start, end).where(F.col("status") == PAID)
    agg = paid.groupBy(bucket_of(time_col, period).alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_cents").alias("revenue_cents")
    )
    cal = calendar(orders.sparkSession, start.date(), end.date(), period)
    return (
        cal.join(agg, "bucket", "left")
        .select(
            "bucket",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("revenue_cents", F.lit(0)).cast("bigint").alias("revenue_cents"),
        )
    )


def sales_by_store(
    orders: DataFrame,
    period: str,
    start: dt.datetime,
    end: dt.datetime,
    always: Sequence[str] = (DEFAULT_STORE,),
    time_col: str = "created_at",
) -> DataFrame:
    """Paid sales on a dense store × bucket grid.

    Stores are those with an order of any status in the range, plus
    ``always``.  The plan is one linear pass: rows in range are reduced to
    (store, bucket, paid count, paid revenue) with a map-side partial
    aggregate, each store's buckets are gathered into one small array (at most
    one entry per bucket of the range), the ``always`` stores are added, and
    the dense grid is generated per store with ``explode(sequence(...))`` and
    filled by looking buckets up in that array.  No join, and the fact table
    is read once.  Columns: store_id, bucket, orders, revenue_cents.
    """
    _check_period(period)
    is_paid = F.col("status") == PAID
    agg = (
        _in_range(orders, time_col, start, end)
        .groupBy("store_id", bucket_of(time_col, period).alias("bucket"))
        .agg(
            F.count_if(is_paid).alias("orders"),
            F.sum(F.when(is_paid, F.col("total_cents"))).alias("revenue_cents"),
        )
    )
    spark = orders.sparkSession
    entry = "struct<bucket:date,orders:bigint,revenue_cents:bigint>"
    per_store = agg.groupBy("store_id").agg(
        F.collect_list(F.struct("bucket", F.col("orders").cast("bigint").alias("orders"),
                                F.col("revenue_cents").cast("bigint").alias("revenue_cents"))).alias("got")
    )
    extra = spark.createDataFrame([(s,) for s in always], "store_id string").select(
        "store_id", F.array().cast(f"array<{entry}>").alias("got")
    )
    stores = per_store.unionByName(extra).groupBy("store_id").agg(F.flatten(F.collect_list("got")).alias("got"))
    found = F.map_from_entries(
        F.transform("got", lambda e: F.struct(e["bucket"], F.struct(e["orders"], e["revenue_cents"])))
    )
    grid = stores.select(
        "store_id", found.alias("found"),
        F.explode(bucket_sequence(start.date(), end.date(), period)).alias("bucket"),
    )
    hit = F.element_at(F.col("found"), F.col("bucket"))
    return grid.select(
        "store_id",
        "bucket",
        F.coalesce(hit["orders"], F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(hit["revenue_cents"], F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def trailing_range(
    period: str, n: int | None, as_of: dt.datetime, include_current: bool = False
) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of the last ``n`` buckets ending at ``as_of``'s bucket.

    Without ``n`` the period's default holds.  Without ``include_current`` the range ends at
    the *start* of the current bucket, so that bucket only counts orders
    stamped exactly on its boundary; with it the range runs on to ``as_of``.
    """
    _check_period(period)
    n = TRAILING_DEFAULT[period] if n is None else row_limit(n, "n")
    as_of_utc = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    current = truncate_date(as_of_utc.date(), period)
    if period == "month":
        months = current.year * 12 + current.month - 1 - (n - 1)
        first = dt.date(months // 12, months % 12 + 1, 1)
    else:
        first = current - dt.timedelta(days=(n - 1) * (7 if period == "week" else 1))
    start = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    end = as_of_utc if include_current else dt.datetime.combine(current, dt.time(), dt.timezone.utc)
    return start, end


def trailing_sales(
    orders: DataFrame,
    period: str,
    n: int | None,
    as_of: dt.datetime,
    by_store: bool = False,
    include_current: bool = False,
    time_col: str = "created_at",
) -> DataFrame:
    """The last ``n`` buckets of paid sales as of an instant, overall or per store."""
    start, end = trailing_range(period, n, as_of, include_current)
    if by_store:
        return sales_by_store(orders, period, start, end, time_col=time_col)
    return sales_report(orders, period, start, end, time_col=time_col)


def sales_totals(report: DataFrame) -> DataFrame:
    """Per-store totals of a by-store report plus exactly one grand-total row.

    One ``rollup`` reads the report once and yields the store rows and the
    total; a rollup of no rows yields no total, so a zero total row is added
    and merged in a second aggregate over at most (stores + 2) rows.
    Columns: store_id (null on the total), is_total, orders, revenue_cents.
    """
    rolled = report.rollup("store_id").agg(
        (F.grouping("store_id") == 1).alias("is_total"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_cents").cast("bigint").alias("revenue_cents"),
    )
    zero = report.sparkSession.createDataFrame(
        [(None, True, 0, 0)], "store_id string, is_total boolean, orders bigint, revenue_cents bigint"
    )
    return rolled.unionByName(zero).groupBy("store_id", "is_total").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def nest_sales_by_store(report: DataFrame) -> DataFrame:
    """One row per store with its buckets as a time-ordered array of structs.

    Each array holds one entry per bucket of the report's range, so its size
    is bounded by the range, not by the data.
    """
    return report.groupBy("store_id").agg(
        F.array_sort(
            F.collect_list(F.struct("bucket", "orders", "revenue_cents"))
        ).alias("buckets")
    )


def sales_by_sale_time(orders: DataFrame) -> DataFrame:
    """Paid orders, revenue and guest orders per store and UTC day of the sale.

    Reads the store's own order time rather than the head-office import time.
    """
    return (
        orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull())
        .groupBy("store_id", bucket_of("created_at", "day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_cents").cast("bigint").alias("revenue_cents"),
            F.count_if(F.col("is_guest") == F.lit(True)).alias("guest_orders"),
        )
    )
