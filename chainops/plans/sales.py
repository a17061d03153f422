"""Sales reports over head-office and store orders."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.functions.time import utc
from chainops.operators import sales as ops
from chainops.session import new_work_dir
from chainops.sources.csv import cents_to_dollars, empty_text_frame, read_csv_text, write_csv
from chainops.sources.tables import read_table

# Whole history of the export (the reports' default range) and May 2025.
HISTORY_START = utc(2024, 1, 1)
HISTORY_END = utc(2025, 6, 30, 23, 59, 59, 999999)
MAY_START = utc(2025, 5, 1)
MAY_END = utc(2025, 5, 31, 23, 59, 59, 999999)


def _central(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "central_orders")


def sales_report_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily paid sales of central orders for May 2025, empty days as zeros."""
    return ops.sales_report(_central(spark, base_dir), "day", MAY_START, MAY_END)


def sales_report_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly (Monday-start) paid sales over the whole history, empty weeks as zeros."""
    return ops.sales_report(_central(spark, base_dir), "week", HISTORY_START, HISTORY_END)


def sales_report_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly paid sales over the whole history, empty months as zeros."""
    return ops.sales_report(_central(spark, base_dir), "month", HISTORY_START, HISTORY_END)


def sales_by_store_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The head-office dashboard's main report: monthly paid sales per store, dense grid."""
    return ops.sales_by_store(_central(spark, base_dir), "month", HISTORY_START, HISTORY_END)


def trailing_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard default: the last 21 days as of 2025-05-31 18:30, current day excluded."""
    return ops.trailing_sales(_central(spark, base_dir), "day", 21, utc(2025, 5, 31, 18, 30))


def trailing_sales_by_store_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last three weeks per store as of 2025-05-28 12:00, current week included."""
    return ops.trailing_sales(
        _central(spark, base_dir), "week", 3, utc(2025, 5, 28, 12), by_store=True, include_current=True
    )


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-store and grand totals of the monthly by-store report."""
    return ops.sales_totals(sales_by_store_monthly(spark, base_dir))


def nested_sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly by-store report as one row per store with its ordered buckets."""
    return ops.nest_sales_by_store(sales_by_store_monthly(spark, base_dir))


def sales_by_sale_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily paid sales per store by the store's own sale time."""
    return ops.sales_by_sale_time(read_table(spark, base_dir, "shop_orders"))


SALES_CSV_COLUMNS = ["store_id", "bucket_iso", "orders", "revenue_cents", "revenue_dollars"]


def export_sales_csv(report: DataFrame, path: str) -> bool:
    """Write a by-store report as CSV: store_id, bucket_iso, orders, revenue_cents, revenue_dollars."""
    out = report.select(
        "store_id",
        F.date_format("bucket", "yyyy-MM-dd'T'00:00:00.000'Z'").alias("bucket_iso"),
        F.col("orders").cast("string").alias("orders"),
        F.col("revenue_cents").cast("string").alias("revenue_cents"),
        cents_to_dollars("revenue_cents").alias("revenue_dollars"),
    )
    return write_csv(out, path)


def sales_report_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export May 2025's daily by-store report as CSV and return the file's rows as text."""
    report = ops.sales_by_store(_central(spark, base_dir), "day", MAY_START, MAY_END)
    path = new_work_dir(spark, "sales-csv")
    if not export_sales_csv(report, path):
        return empty_text_frame(spark, SALES_CSV_COLUMNS)
    return read_csv_text(spark, path, SALES_CSV_COLUMNS)


def _report_sql(period: str, start: str, end: str, first: str, last: str) -> str:
    step = {"day": "1 DAY", "week": "7 DAY", "month": "1 MONTH"}[period]
    return f"""
WITH cal AS (
  SELECT CAST(d AS DATE) AS bucket
  FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL {step}) t(d)
), paid AS (
  SELECT CAST(date_trunc('{period}', created_at AT TIME ZONE 'UTC') AS DATE) AS bucket, total_cents
  FROM central_orders
  WHERE status = 'PAID'
    AND created_at AT TIME ZONE 'UTC' >= TIMESTAMP '{start}'
    AND created_at AT TIME ZONE 'UTC' <= TIMESTAMP '{end}'
)
SELECT c.bucket, CAST(COUNT(p.bucket) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(p.total_cents), 0) AS BIGINT) AS revenue_cents
FROM cal c LEFT JOIN paid p ON p.bucket = c.bucket
GROUP BY c.bucket
"""


def _by_store_sql(period: str, start: str, end: str, first: str, last: str) -> str:
    step = {"day": "1 DAY", "week": "7 DAY", "month": "1 MONTH"}[period]
    return f"""
WITH r AS (
  SELECT store_id, status, total_cents,
         CAST(date_trunc('{period}', created_at AT TIME ZONE 'UTC') AS DATE) AS bucket
  FROM central_orders
  WHERE created_at AT TIME ZONE 'UTC' >= TIMESTAMP '{start}'
    AND created_at AT TIME ZONE 'UTC' <= TIMESTAMP '{end}'
), stores AS (
  SELECT store_id FROM r UNION SELECT 'store-001'
), cal AS (
  SELECT CAST(d AS DATE) AS bucket
  FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL {step}) t(d)
), agg AS (
  SELECT store_id, bucket, COUNT(*) AS orders, SUM(total_cents) AS revenue_cents
  FROM r WHERE status = 'PAID' GROUP BY store_id, bucket
)
SELECT s.store_id, c.bucket, CAST(COALESCE(a.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(a.revenue_cents, 0) AS BIGINT) AS revenue_cents
FROM stores s CROSS JOIN cal c
LEFT JOIN agg a ON a.store_id = s.store_id AND a.bucket = c.bucket
"""


# Reference SQL: daily paid sales for May 2025 on a dense calendar.
SALES_REPORT_DAILY_SQL = _report_sql(
    "day", "2025-05-01 00:00:00", "2025-05-31 23:59:59.999999", "2025-05-01", "2025-05-31"
)
# Reference SQL: weekly paid sales over the whole history.
SALES_REPORT_WEEKLY_SQL = _report_sql(
    "week", "2024-01-01 00:00:00", "2025-06-30 23:59:59.999999", "2024-01-01", "2025-06-30"
)
# Reference SQL: monthly paid sales over the whole history.
SALES_REPORT_MONTHLY_SQL = _report_sql(
    "month", "2024-01-01 00:00:00", "2025-06-30 23:59:59.999999", "2024-01-01", "2025-06-01"
)
# Reference SQL: the last 21 days as of 2025-05-31 18:30, current day excluded.
TRAILING_SALES_DAYS_SQL = _report_sql(
    "day", "2025-05-11 00:00:00", "2025-05-31 00:00:00", "2025-05-11", "2025-05-31"
)
# Reference SQL: monthly paid sales per store on the dense store × month grid.
SALES_BY_STORE_MONTHLY_SQL = _by_store_sql(
    "month", "2024-01-01 00:00:00", "2025-06-30 23:59:59.999999", "2024-01-01", "2025-06-01"
)
# Reference SQL: three trailing weeks per store as of 2025-05-28 12:00, current week included.
TRAILING_SALES_BY_STORE_WEEKS_SQL = _by_store_sql(
    "week", "2025-05-12 00:00:00", "2025-05-28 12:00:00", "2025-05-12", "2025-05-26"
)
# Reference SQL: per-store and grand totals of the monthly by-store report.
SALES_TOTALS_SQL = f"""
WITH rep AS ({SALES_BY_STORE_MONTHLY_SQL})
SELECT store_id, FALSE AS is_total, CAST(SUM(orders) AS BIGINT) AS orders,
       CAST(SUM(revenue_cents) AS BIGINT) AS revenue_cents
FROM rep GROUP BY store_id
UNION ALL
SELECT NULL, TRUE, CAST(COALESCE(SUM(orders), 0) AS BIGINT),
       CAST(COALESCE(SUM(revenue_cents), 0) AS BIGINT) FROM rep
"""
# Reference SQL: daily paid sales per store by sale time.
SALES_BY_SALE_TIME_SQL = """
SELECT store_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_cents) AS BIGINT) AS revenue_cents,
       CAST(COUNT(*) FILTER (WHERE is_guest) AS BIGINT) AS guest_orders
FROM shop_orders
WHERE status = 'PAID' AND created_at IS NOT NULL
GROUP BY 1, 2
"""
_MAY_BY_STORE_SQL = _by_store_sql(
    "day", "2025-05-01 00:00:00", "2025-05-31 23:59:59.999999", "2025-05-01", "2025-05-31"
)
# Reference SQL: the May 2025 daily by-store report as the CSV's text fields.
SALES_REPORT_CSV_EXPORT_SQL = f"""
WITH rep AS ({_MAY_BY_STORE_SQL})
SELECT store_id, strftime(bucket, '%Y-%m-%dT00:00:00.000Z') AS bucket_iso,
       CAST(orders AS VARCHAR) AS orders, CAST(revenue_cents AS VARCHAR) AS revenue_cents,
       CAST(CAST(revenue_cents AS DECIMAL(22, 0)) / 100 AS DECIMAL(22, 2))::VARCHAR AS revenue_dollars
FROM rep
"""
