"""Reports for purchasing, rosters, promotions and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainops.functions.time import utc
from chainops.operators import analysis as ops
from chainops.operators.replay import hq_requests, replay_hq_stock
from chainops.operators.stock import latest_per_key
from chainops.plans.stock import MIRROR_SQL
from chainops.sources.tables import publish, read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def sales_per_staff_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid sales per scheduled staff hour, to see where rosters are too full or too thin."""
    return ops.sales_per_staff_hour(*_tables(spark, base_dir, "shop_orders", "shifts", "shift_assignments"))


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu items that customers buy together more often than chance, for set menus."""
    return ops.items_bought_together(*_tables(spark, base_dir, "shop_orders", "shop_order_lines"))


def stockout_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time out of stock per store item, to find items that are restocked too late."""
    return ops.stockout_hours(*_tables(spark, base_dir, "stock_snapshots"))


def cart_abandonment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carts left without an order request within a day, and what they were worth."""
    return ops.cart_abandonment(*_tables(spark, base_dir, "command_log", "catalog_items", "live_stock"))


def stock_movements_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """June's head-office stock movements against the stock stored at its end."""
    opening, log, closing = _tables(spark, base_dir, "hq_stock", "command_log", "hq_stock_closing")
    requests = hq_requests(log)
    folded = publish(spark, "hq-balance", {"fold": replay_hq_stock(opening, requests)})["fold"]
    return ops.stock_movements_balance(opening, requests, folded, closing)


def legacy_cutover_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What would be lost by dropping the legacy stock table and menu."""
    legacy, central, snapshots, catalog = _tables(spark, base_dir, "legacy_items", "hq_stock", "stock_snapshots", "catalog_items")
    return ops.legacy_audit(legacy, central, latest_per_key(snapshots), catalog)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per item expected in the week from 2025-05-25, learnt from the sales before it."""
    return ops.demand_forecast(*_tables(spark, base_dir, "shop_orders", "shop_order_lines"), utc(2024, 1, 1), utc(2025, 5, 25))


def customer_retention_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers won in a month buy again in later months, for marketing."""
    return ops.customer_retention(*_tables(spark, base_dir, "shop_orders"))


# Reference SQL: customers by first month, each later month filled.
CUSTOMER_RETENTION_MONTHLY_SQL = """
WITH o AS (
  SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month, total_cents FROM shop_orders
  WHERE status = 'PAID' AND customer_id IS NOT NULL AND created_at IS NOT NULL
), f AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
c AS (SELECT cohort, COUNT(*) AS customers FROM f GROUP BY 1),
g AS (
  SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM c
)
SELECT g.cohort, g.month, g.customers, COUNT(DISTINCT a.customer_id) AS active, COUNT(a.customer_id) AS orders,
  CAST(coalesce(SUM(a.total_cents), 0) AS BIGINT) AS revenue_cents, COUNT(DISTINCT a.customer_id) / g.customers AS retention
FROM g LEFT JOIN (SELECT * FROM o JOIN f USING (customer_id)) a ON a.cohort = g.cohort AND a.month = g.month
GROUP BY 1, 2, 3
"""
# Reference SQL: paid sales per scheduled staff hour.
SALES_PER_STAFF_HOUR_SQL = """
WITH s AS (
  SELECT store_id, CAST(created_at AS DATE) AS day, COUNT(*) AS orders, SUM(total_cents) AS cents
  FROM shop_orders WHERE status = 'PAID' AND created_at IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT s.store_id, s.date AS day, SUM((s.end_sec - s.start_sec) / 3600.0) AS hours
  FROM shift_assignments a JOIN shifts s ON s.id = a.shift_id GROUP BY 1, 2
)
SELECT store_id, day, coalesce(orders, 0) AS orders, CAST(coalesce(cents, 0) AS BIGINT) AS revenue_cents,
  CAST(coalesce(hours, 0) AS DOUBLE) AS staff_hours, CASE WHEN hours > 0 THEN CAST(coalesce(cents, 0) AS DOUBLE) / hours END AS cents_per_hour
FROM s FULL JOIN h USING (store_id, day)
"""
# Reference SQL: pairs of items in the same paid orders.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT l.store_id, l.order_id, l.sku FROM shop_order_lines l
  JOIN shop_orders o ON o.store_id = l.store_id AND o.id = l.order_id WHERE o.status = 'PAID'
), n AS (SELECT sku, COUNT(*) AS n FROM i GROUP BY 1),
t AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT store_id, order_id FROM i)),
p AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS baskets FROM i a
  JOIN i b ON a.store_id = b.store_id AND a.order_id = b.order_id AND a.sku < b.sku GROUP BY 1, 2
)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
  CAST(baskets AS DOUBLE) * (SELECT n FROM t) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.sku = sku_a JOIN n b ON b.sku = sku_b
"""
# Reference SQL: time out of stock, by gaps and islands over the snapshots.
STOCKOUT_HOURS_SQL = """
WITH q AS (SELECT store_id, sku, snapshot_ts AS ts, max(qty) <= 0 AS gone FROM stock_snapshots GROUP BY 1, 2, 3),
h AS (
  SELECT *, epoch_us(lead(ts, 1, (SELECT max(snapshot_ts) FROM stock_snapshots)) OVER w) - epoch_us(ts) AS us,
    row_number() OVER w - row_number() OVER (PARTITION BY store_id, sku, gone ORDER BY ts) AS island
  FROM q WINDOW w AS (PARTITION BY store_id, sku ORDER BY ts)
), s AS (
  SELECT store_id, sku, gone, SUM(us) AS us, max(ts) AS ts FROM h GROUP BY store_id, sku, gone, island
)
SELECT store_id, sku, CAST(SUM(us) AS DOUBLE) / 3.6e9 AS observed_hours,
  CAST(coalesce(SUM(us) FILTER (WHERE gone), 0) AS DOUBLE) / 3.6e9 AS out_hours, COUNT(*) FILTER (WHERE gone) AS outages,
  CAST(coalesce(max(us) FILTER (WHERE gone), 0) AS DOUBLE) / 3.6e9 AS longest_hours, arg_max(gone, ts) AS out_now
FROM s GROUP BY 1, 2
"""
# Reference SQL: legacy rows that today's tables lack or contradict.
LEGACY_CUTOVER_AUDIT_SQL = f"""
WITH m AS ({MIRROR_SQL}), r AS (
  SELECT l.source, l.id AS ref, l.sku, l.location, CASE
    WHEN coalesce(location, 'central') = 'central' THEN
      CASE WHEN h.sku IS NULL THEN 'missing' WHEN l.qty IS DISTINCT FROM h.qty THEN 'differs' END
    WHEN location NOT LIKE 'store-%' THEN 'no_target'
    WHEN m.sku IS NULL THEN 'missing' WHEN l.qty IS DISTINCT FROM m.qty THEN 'differs' END AS issue
  FROM legacy_items l LEFT JOIN hq_stock h ON h.sku = l.sku LEFT JOIN m ON m.store_id = l.location AND m.sku = l.sku
  WHERE l.source = 'stock'
  UNION ALL
  SELECT l.source, l.id, l.sku, NULL, CASE
    WHEN l.sku NOT IN (SELECT sku FROM catalog_items) THEN 'missing'
    WHEN NOT EXISTS (SELECT 1 FROM catalog_items c WHERE c.sku = l.sku AND c.name = l.name AND c.price_cents = l.price_cents
                     AND coalesce(c.is_active, FALSE) = coalesce(l.is_active, FALSE)) THEN 'differs' END
  FROM legacy_items l WHERE l.source = 'menu'
)
SELECT * FROM r WHERE issue IS NOT NULL
"""
