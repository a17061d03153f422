"""Store order reports: lookups, recent lists, checks, item sales, pricing and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.operators import orders as ops
from chainops.sources.tables import publish, read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full store orders (header and ordered lines) for every order a payment request names."""
    cmds = _t(spark, base_dir, "command_log")
    ids = cmds.where(F.col("op") == "pay").select(F.col("target").alias("id"))
    return ops.order_details(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shop_order_lines"), ids)


def recent_central_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 200 newest head-office orders with their store lines."""
    return ops.recent_orders(_t(spark, base_dir, "central_orders"), _t(spark, base_dir, "shop_order_lines"), 200)


def recent_store_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's 50 newest orders with line counts."""
    return ops.recent_store_orders(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shop_order_lines"), 50)


def order_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store orders whose total disagrees with their lines."""
    return ops.order_total_check(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shop_order_lines"))


def quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines that break the line rules, with the first rule they break."""
    clean, rejects = ops.quarantine_lines(_t(spark, base_dir, "shop_order_lines"), _t(spark, base_dir, "shop_orders"))
    return publish(spark, "conform-lines", {"shop_order_lines": clean, "rejects": rejects})["rejects"]


def conform_shop_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store orders that break the order rules, with the first rule they break."""
    clean, rejects = ops.conform_orders(_t(spark, base_dir, "shop_orders"))
    return publish(spark, "conform-orders", {"shop_orders": clean, "rejects": rejects})["rejects"]


def sku_sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per store and item over paid orders."""
    return ops.sku_sales(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shop_order_lines"))


def top_skus_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's ten best sellers by units."""
    return ops.top_skus(sku_sales_by_store(spark, base_dir), 10)


def frozen_price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen prices on paid lines against today's catalog price, per item."""
    return ops.frozen_price_gaps(
        _t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shop_order_lines"), _t(spark, base_dir, "catalog_items")
    )


def order_status_by_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order outcomes per store and month with the cancellation rate."""
    return ops.order_status_by_month(_t(spark, base_dir, "shop_orders"))


def approx_distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct paying customers per store and month."""
    return ops.approx_distinct_customers(_t(spark, base_dir, "shop_orders"))


def approx_basket_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile paid basket per store."""
    return ops.approx_basket_quantiles(_t(spark, base_dir, "shop_orders"))


def checkout_order_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order request priced from its store's active catalog, or refused with a reason."""
    requests = _t(spark, base_dir, "command_log").where(F.col("op") == "order_create")
    priced = ops.price_order_requests(requests, _t(spark, base_dir, "catalog_items"))
    priced = publish(spark, "priced-requests", {"priced": priced})["priced"]
    orders, lines, refused = ops.orders_from_pricing(priced)
    publish(spark, "checkout", {"shop_orders": orders, "shop_order_lines": lines, "refused": refused})
    return priced.select("seq", "store_id", "accepted", "reason", "line_count", "units", "total_cents")


def cart_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shopping cart rebuilt from its events and priced."""
    return ops.cart_totals(
        _t(spark, base_dir, "command_log"), _t(spark, base_dir, "catalog_items"), _t(spark, base_dir, "live_stock")
    )


def category_sales_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid units and revenue per store, menu tab and month, from store order lines."""
    return ops.category_sales_by_month(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "shop_order_lines"))


# Reference SQL: looked-up orders of payment requests with their lines.
ORDER_DETAILS_SQL = """
WITH ids AS (SELECT DISTINCT target AS id FROM command_log WHERE op = 'pay' AND target IS NOT NULL),
h AS (SELECT o.* FROM shop_orders o WHERE o.id IN (SELECT id FROM ids))
SELECT h.id, h.store_id, h.status, h.total_cents, h.created_at,
  coalesce((SELECT list({'line_no': l.line_no, 'sku': l.sku, 'qty': l.qty, 'price_cents': l.price_cents}
                        ORDER BY l.line_no, l.sku, l.qty, l.price_cents)
            FROM shop_order_lines l WHERE l.store_id = h.store_id AND l.order_id = h.id), []) AS items
FROM h
"""
# Reference SQL: the 200 newest head-office orders with their lines.
RECENT_CENTRAL_ORDERS_SQL = """
WITH top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank
  FROM central_orders QUALIFY rank <= 200
)
SELECT t.id, t.store_id, t.store_order_id, t.total_cents, t.status, t.created_at, t.rank,
  coalesce((SELECT list({'sku': l.sku, 'qty': l.qty, 'price_cents': l.price_cents}
                        ORDER BY l.line_no, l.sku, l.qty, l.price_cents)
            FROM shop_order_lines l WHERE l.store_id = t.store_id AND l.order_id = t.store_order_id), []) AS items
FROM top t
"""
# Reference SQL: each store's 50 newest orders with line counts.
RECENT_STORE_ORDERS_SQL = """
WITH top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY created_at DESC NULLS LAST, id DESC)
         AS INTEGER) AS rank
  FROM shop_orders QUALIFY rank <= 50
)
SELECT t.store_id, t.id, t.status, t.total_cents, t.created_at, t.rank,
  (SELECT COUNT(*) FROM shop_order_lines l WHERE l.store_id = t.store_id AND l.order_id = t.id) AS item_count
FROM top t
"""
_LINE_TOTALS = """
SELECT store_id, order_id, SUM(qty * price_cents) AS lines_total, COUNT(*) AS line_count
FROM shop_order_lines GROUP BY 1, 2
"""
# Reference SQL: orders whose total disagrees with their lines.
ORDER_TOTAL_CHECK_SQL = f"""
SELECT o.store_id, o.id, o.status, o.total_cents, CAST(coalesce(t.lines_total, 0) AS BIGINT) AS lines_total,
       CAST(coalesce(t.line_count, 0) AS BIGINT) AS line_count
FROM shop_orders o LEFT JOIN ({_LINE_TOTALS}) t ON t.store_id = o.store_id AND t.order_id = o.id
WHERE o.total_cents IS DISTINCT FROM coalesce(t.lines_total, 0)
"""
# Reference SQL: order lines with the first rule they break.
QUARANTINE_ORDER_LINES_SQL = """
WITH t AS (
  SELECT l.*, EXISTS (SELECT 1 FROM shop_orders o WHERE o.store_id = l.store_id AND o.id = l.order_id) AS known,
         COUNT(*) OVER (PARTITION BY l.store_id, l.order_id, l.line_no) AS n
  FROM shop_order_lines l
), r AS (
  SELECT store_id, order_id, line_no, sku, CASE
    WHEN order_id IS NULL THEN 'no_order' WHEN NOT known THEN 'orphan'
    WHEN sku IS NULL OR qty IS NULL OR price_cents IS NULL THEN 'missing_field'
    WHEN qty <= 0 THEN 'bad_qty' WHEN price_cents < 0 THEN 'bad_price' WHEN n > 1 THEN 'duplicate'
  END AS reason FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
# Reference SQL: store orders with the first rule they break.
CONFORM_SHOP_ORDERS_SQL = """
WITH r AS (
  SELECT store_id, id, CASE
    WHEN status IS NULL OR status NOT IN ('PENDING', 'PAID', 'CANCELLED') THEN 'bad_status'
    WHEN total_cents < 0 THEN 'negative_total' WHEN created_at IS NULL THEN 'missing_created_at'
    WHEN is_guest IS NULL THEN 'null_guest' WHEN is_guest = FALSE AND customer_id IS NULL THEN 'guest_mismatch'
  END AS reason FROM shop_orders
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
_PAID_LINES = """
SELECT l.* FROM shop_order_lines l
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.store_id = l.store_id AND o.id = l.order_id AND o.status = 'PAID')
"""
# Reference SQL: orders, units and revenue per store and item over paid orders.
SKU_SALES_BY_STORE_SQL = f"""
SELECT store_id, sku, COUNT(DISTINCT order_id) AS orders, CAST(SUM(qty) AS BIGINT) AS units,
       CAST(SUM(qty * price_cents) AS BIGINT) AS revenue_cents
FROM ({_PAID_LINES}) GROUP BY 1, 2
"""
# Reference SQL: each store's ten best sellers.
TOP_SKUS_PER_STORE_SQL = f"""
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, sku) AS INTEGER) AS rank,
       sku, units, revenue_cents
FROM ({SKU_SALES_BY_STORE_SQL}) QUALIFY rank <= 10
"""
# Reference SQL: frozen line prices against the catalog.
FROZEN_PRICE_GAPS_SQL = f"""
SELECT l.store_id, l.sku, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE c.price_cents IS NOT NULL AND l.price_cents <> c.price_cents) AS lines_off,
       max(c.price_cents) AS catalog_price, min(l.price_cents) AS min_line_price, max(l.price_cents) AS max_line_price
FROM ({_PAID_LINES}) l LEFT JOIN catalog_items c ON c.store_id = l.store_id AND c.sku = l.sku
GROUP BY 1, 2
"""
# Reference SQL: order outcomes per store and month.
ORDER_STATUS_BY_STORE_MONTH_SQL = """
SELECT store_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
  COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'PAID') AS paid,
  COUNT(*) FILTER (WHERE status = 'PENDING') AS pending, COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
  COUNT(*) FILTER (WHERE status = 'CANCELLED') / COUNT(*) AS cancel_rate
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
_NUM = "json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
# Reference SQL: order requests priced from the active catalog.
CHECKOUT_ORDER_PRICING_SQL = f"""
WITH r AS (
  SELECT seq, store_id,
         CASE WHEN json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
              THEN json_array_length(body, '$.items') ELSE 0 END AS n_items, body
  FROM command_log WHERE op = 'order_create'
), it AS (
  SELECT seq, store_id, pos, json_extract(body, '$.items[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(n_items AS BIGINT))) AS pos FROM r WHERE n_items > 0)
), f AS (
  SELECT seq, store_id, pos,
    coalesce(regexp_replace(CASE WHEN json_type(item, '$.sku') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                                 THEN json_extract_string(item, '$.sku') END, '^\\s+|\\s+$', '', 'g'), '') AS sku,
    CASE WHEN {_NUM.format(j='item', p='$.qty')}
          AND CAST(json_extract(item, '$.qty') AS DOUBLE) = floor(CAST(json_extract(item, '$.qty') AS DOUBLE))
         THEN CAST(CAST(json_extract(item, '$.qty') AS DOUBLE) AS BIGINT) END AS qty
  FROM it
), p AS (
  SELECT f.*, c.price_cents,
    CASE WHEN f.sku = '' OR f.qty IS NULL OR f.qty <= 0 THEN 'invalid item'
         WHEN c.price_cents IS NULL THEN 'unknown sku' END AS item_reason
  FROM f LEFT JOIN catalog_items c ON c.store_id = f.store_id AND c.sku = f.sku AND c.is_active
), o AS (
  SELECT seq, arg_min(item_reason, pos) FILTER (WHERE item_reason IS NOT NULL) AS reason,
         COUNT(*) AS n, SUM(qty) AS units, SUM(qty * price_cents) AS total
  FROM p GROUP BY seq
)
SELECT seq, store_id, final_reason IS NULL AS accepted, final_reason AS reason,
  CAST(CASE WHEN final_reason IS NULL THEN n END AS INTEGER) AS line_count,
  CAST(CASE WHEN final_reason IS NULL THEN units END AS BIGINT) AS units,
  CAST(CASE WHEN final_reason IS NULL THEN total END AS BIGINT) AS total_cents
FROM (
  SELECT r.seq, r.store_id, o.n, o.units, o.total,
         CASE WHEN r.n_items = 0 THEN 'items required' ELSE o.reason END AS final_reason
  FROM r LEFT JOIN o ON o.seq = r.seq
)
"""
# Reference SQL: paid units and revenue per store, menu tab and month.
CATEGORY_SALES_MONTHLY_SQL = """
SELECT l.store_id, CASE
  WHEN starts_with(l.sku, 'SUSHI-') THEN 'Sushi' WHEN starts_with(l.sku, 'ROLL-') THEN 'Rolls'
  WHEN starts_with(l.sku, 'SOUP-') THEN 'Soup' WHEN starts_with(l.sku, 'DRINK-') THEN 'Drinks'
  ELSE 'All' END AS category,
  CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
  COUNT(DISTINCT l.order_id) AS orders, CAST(SUM(l.qty) AS BIGINT) AS units,
  CAST(SUM(l.qty * l.price_cents) AS BIGINT) AS revenue_cents
FROM shop_order_lines l JOIN shop_orders o ON o.store_id = l.store_id AND o.id = l.order_id
WHERE o.status = 'PAID' AND o.created_at IS NOT NULL
GROUP BY 1, 2, 3
"""
