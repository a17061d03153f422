"""Stock reports: the mirror of store stock, drift, search and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.functions.time import utc
from chainops.operators import stock as ops
from chainops.operators.deliveries import replenishment
from chainops.operators.requests import as_requests
from chainops.session import new_work_dir
from chainops.sources.csv import empty_text_frame, read_csv_text, write_csv
from chainops.sources.tables import publish, read_table

RESET_STORES = [f"store-{i:03d}" for i in range(1, 11)]


def _mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_per_key(read_table(spark, base_dir, "stock_snapshots"))


def stock_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mirror of every store's stock rebuilt from all snapshots (batch form of the stream)."""
    return _mirror(spark, base_dir)


def stock_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mirror versus live stock for every store and item."""
    return ops.stock_drift(_mirror(spark, base_dir), read_table(spark, base_dir, "live_stock"))


def stock_drift_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose sku contains 'roll' and whose mirrored and live stock disagree."""
    return ops.stock_drift(_mirror(spark, base_dir), read_table(spark, base_dir, "live_stock"), contains=" Roll ", hide_zero=True)


def replenishment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next deliveries: stock for two weeks at the paid sales rate of 2025-05-04 .. 2025-05-31.

    What head office sends is also written as issue requests.
    """
    live, central, orders, lines = (read_table(spark, base_dir, t) for t in ("live_stock", "hq_stock", "shop_orders", "shop_order_lines"))
    units = ops.units_sold(orders, lines, utc(2025, 5, 4), utc(2025, 5, 31, 23, 59, 59, 999999))
    plan = publish(spark, "replenishment", {"plan": replenishment(live, central, units)})["plan"]
    body = F.struct(F.col("send").alias("qty"), "store_id", F.lit("replenishment").alias("note"))
    publish(spark, "replenishment-requests", {"requests": as_requests(plan.where("send > 0"), "hq_issue", "sku", body)})
    return plan


INVENTORY_CSV_COLUMNS = ["store_id", "sku", "name", "mirror_qty", "store_qty", "drift_mirror_minus_store"]


def export_inventory_csv(drift_named: DataFrame, path: str) -> bool:
    """Write drifting items as CSV with names; nothing is written when no row drifts."""
    out = drift_named.where(F.col("drift") != 0).select(
        "store_id", "sku", "name",
        F.col("mirror_qty").cast("string").alias("mirror_qty"),
        F.col("store_qty").cast("string").alias("store_qty"),
        F.col("drift").cast("string").alias("drift_mirror_minus_store"),
    )
    return write_csv(out, path)


def inventory_view_rows(view: str, central: DataFrame | None = None, live: DataFrame | None = None,
                        catalog: DataFrame | None = None, store_id: str | None = None) -> DataFrame:
    """Rows of the head-office or store stock export, all text: sku, name, then the quantity.

    ``view`` 'central' lists head-office stock (``qty_central``); 'store'
    lists one store's live stock (``qty_store``).  Names come from the
    store's active catalog items ('' when unknown or inactive).  The drift
    view is :func:`export_inventory_csv`.
    """
    if view == "central":
        names = (catalog.where(F.col("is_active") == F.lit(True)).groupBy("sku").agg(F.min("name").alias("_n"))
                 if catalog is not None else None)
        rows = central.select("sku", F.col("qty").cast("string").alias("qty_central"))
    elif view == "store":
        names = (catalog.where((F.col("is_active") == F.lit(True)) & (F.col("store_id") == store_id))
                 .select("sku", F.col("name").alias("_n")) if catalog is not None else None)
        rows = live.where(F.col("store_id") == store_id).select("sku", F.col("qty").cast("string").alias("qty_store"))
    else:
        raise ValueError("view must be 'central' or 'store'")
    if names is not None:
        rows = rows.join(names, "sku", "left")
    else:
        rows = rows.withColumn("_n", F.lit(None).cast("string"))
    qty = rows.columns[1]
    return rows.select("sku", F.coalesce("_n", F.lit("")).alias("name"), qty)


def inventory_compare_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export items whose mirrored and live stock disagree, with names; return the file's rows."""
    drift = ops.stock_drift(_mirror(spark, base_dir), read_table(spark, base_dir, "live_stock"))
    named = ops.name_active_items(drift, read_table(spark, base_dir, "catalog_items"))
    path = new_work_dir(spark, "inventory-csv")
    if not export_inventory_csv(named, path):
        return empty_text_frame(spark, INVENTORY_CSV_COLUMNS)
    return read_csv_text(spark, path, INVENTORY_CSV_COLUMNS)


def stock_at_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock at head office, in the mirror and live in stores, for skus containing 'roll'."""
    return ops.stock_at_location(
        read_table(spark, base_dir, "hq_stock"), _mirror(spark, base_dir),
        read_table(spark, base_dir, "live_stock"), contains="roll",
    )


def search_hq_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head-office stock matching the search '  tea_ ' (trimmed, wildcards), first 100 by sku."""
    return ops.search_central_stock(read_table(spark, base_dir, "hq_stock"), "  tea_ ", limit=100)


def known_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores known to the mirror, head office first."""
    return ops.known_stores(read_table(spark, base_dir, "stock_snapshots"))


def sku_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sku known in the catalog, head-office, snapshot and live stock tables."""
    return ops.sku_universe(*(read_table(spark, base_dir, t) for t in
                              ("catalog_items", "hq_stock", "stock_snapshots", "live_stock")))


def mirror_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store, how current the mirror is and how many keys are over a day behind."""
    return ops.mirror_freshness(_mirror(spark, base_dir))


def mirror_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live stock upserted into the mirror; mirror rows are never deleted."""
    mirror = ops.mirror_upsert(_mirror(spark, base_dir), read_table(spark, base_dir, "live_stock"))
    return publish(spark, "mirror-upsert", {"mirror": mirror})["mirror"].select("store_id", "sku", "qty", "from_live")


def mirror_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores 001-010 mirrored exactly from live stock; other stores unchanged."""
    return ops.mirror_reset(_mirror(spark, base_dir), read_table(spark, base_dir, "live_stock"), RESET_STORES)


def seed_hq_from_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head-office quantities overwritten by store-001's mirror, flags kept."""
    return ops.seed_central(read_table(spark, base_dir, "hq_stock"), _mirror(spark, base_dir), "store-001")


def stock_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of cover of live stock at the paid sales rate of 2025-05-04 .. 2025-05-31."""
    return ops.stock_cover_days(
        read_table(spark, base_dir, "live_stock"),
        read_table(spark, base_dir, "shop_orders"),
        read_table(spark, base_dir, "shop_order_lines"),
        utc(2025, 5, 4), utc(2025, 5, 31, 23, 59, 59, 999999),
    )


MIRROR_SQL = """
SELECT store_id, sku, arg_max(qty, (snapshot_ts, qty)) AS qty, max(snapshot_ts) AS snapshot_ts
FROM stock_snapshots GROUP BY store_id, sku
"""
# Reference SQL: the mirror (latest snapshot per key, ties to the larger qty).
STOCK_MIRROR_SQL = MIRROR_SQL
# Reference SQL: mirror versus live stock.
STOCK_DRIFT_SQL = f"""
WITH m AS ({MIRROR_SQL})
SELECT coalesce(m.store_id, s.store_id) AS store_id, coalesce(m.sku, s.sku) AS sku,
       coalesce(m.qty, 0) AS mirror_qty, coalesce(s.qty, 0) AS store_qty,
       coalesce(m.qty, 0) - coalesce(s.qty, 0) AS drift
FROM m FULL OUTER JOIN live_stock s ON m.store_id = s.store_id AND m.sku = s.sku
"""
# Reference SQL: drifting items with a text in their sku.
STOCK_DRIFT_SEARCH_SQL = f"SELECT * FROM ({STOCK_DRIFT_SQL}) WHERE contains(lower(sku), 'roll') AND drift <> 0"
# Reference SQL: two weeks' need per store item, and head-office stock shared by largest remainder.
REPLENISHMENT_PLAN_SQL = """
WITH u AS (
  SELECT l.store_id, l.sku, SUM(l.qty) AS units FROM shop_order_lines l
  JOIN shop_orders o ON o.store_id = l.store_id AND o.id = l.order_id
  WHERE o.status = 'PAID' AND o.created_at >= TIMESTAMP '2025-05-04' AND o.created_at < TIMESTAMP '2025-06-01' GROUP BY 1, 2
), n AS (
  SELECT store_id, sku, CAST(least(ceil(coalesce(units, 0) / 2), 1000) - coalesce(s.qty, 0) AS BIGINT) AS need
  FROM live_stock s FULL JOIN u USING (store_id, sku)
), t AS (
  SELECT n.*, greatest(coalesce(h.qty, 0), 0) AS hq_qty, CAST(SUM(need) OVER (PARTITION BY n.sku) AS BIGINT) AS total
  FROM n LEFT JOIN hq_stock h ON h.sku = n.sku WHERE need > 0
), w AS (SELECT *, least(need, need * hq_qty // total) AS base, CASE WHEN hq_qty >= total THEN 0 ELSE need * hq_qty % total END AS rest FROM t),
r AS (
  SELECT *, least(hq_qty, total) - SUM(base) OVER (PARTITION BY sku) AS spare,
    row_number() OVER (PARTITION BY sku ORDER BY rest DESC, store_id) AS place FROM w
)
SELECT store_id, sku, need, hq_qty, CAST(base + CASE WHEN place <= spare THEN 1 ELSE 0 END AS BIGINT) AS send FROM r
"""
# Reference SQL: drifting items with names, as CSV text fields.
INVENTORY_COMPARE_CSV_EXPORT_SQL = f"""
WITH d AS ({STOCK_DRIFT_SQL})
SELECT d.store_id, d.sku, coalesce(c.name, '') AS name, CAST(mirror_qty AS VARCHAR), CAST(store_qty AS VARCHAR),
       CAST(drift AS VARCHAR)
FROM d LEFT JOIN catalog_items c ON c.store_id = d.store_id AND c.sku = d.sku AND c.is_active
WHERE drift <> 0
"""
# Reference SQL: stock at every location for skus containing 'roll'.
STOCK_AT_LOCATION_SQL = f"""
WITH m AS ({MIRROR_SQL}), u AS (
  SELECT 'central' AS location, NULL::VARCHAR AS store_id, sku, qty, is_active FROM hq_stock
  UNION ALL SELECT 'mirror', store_id, sku, qty, NULL::BOOLEAN FROM m
  UNION ALL SELECT 'live', store_id, sku, qty, NULL::BOOLEAN FROM live_stock
)
SELECT * FROM u WHERE strpos(lower(sku), 'roll') > 0
"""
# Reference SQL: head-office stock search, first 100 by sku.
SEARCH_HQ_STOCK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sku) AS INTEGER) AS rank, sku, qty, is_active, updated_at
FROM (SELECT * FROM hq_stock WHERE sku ILIKE '%tea_%' ORDER BY sku LIMIT 100)
"""
# Reference SQL: stores known to the mirror with head office first.
KNOWN_STORES_SQL = """
WITH s AS (SELECT DISTINCT store_id FROM stock_snapshots WHERE store_id IS NOT NULL),
f AS (SELECT * FROM s UNION ALL SELECT 'store-001' WHERE NOT EXISTS (SELECT 1 FROM s))
SELECT 1 AS position, 'central' AS store_id
UNION ALL SELECT CAST(1 + row_number() OVER (ORDER BY store_id) AS INTEGER), store_id FROM f
"""
# Reference SQL: every sku known anywhere.
SKU_UNIVERSE_SQL = """
WITH u AS (
  SELECT sku FROM catalog_items UNION SELECT sku FROM hq_stock
  UNION SELECT sku FROM stock_snapshots UNION SELECT sku FROM live_stock
)
SELECT CAST(row_number() OVER (ORDER BY sku) AS INTEGER) AS position, sku FROM u
WHERE sku IS NOT NULL AND sku <> ''
"""
# Reference SQL: mirror freshness per store.
MIRROR_FRESHNESS_SQL = f"""
WITH m AS ({MIRROR_SQL}), n AS (SELECT store_id, max(snapshot_ts) AS newest FROM m GROUP BY store_id)
SELECT m.store_id, COUNT(*) AS keys, n.newest, min(m.snapshot_ts) AS oldest,
       COUNT(*) FILTER (WHERE epoch_us(m.snapshot_ts) < epoch_us(n.newest) - 86400000000) AS stale_keys
FROM m JOIN n USING (store_id) GROUP BY m.store_id, n.newest
"""
# Reference SQL: live stock upserted into the mirror.
MIRROR_UPSERT_SQL = f"""
WITH m AS ({MIRROR_SQL})
SELECT coalesce(s.store_id, m.store_id) AS store_id, coalesce(s.sku, m.sku) AS sku,
       coalesce(s.qty, m.qty) AS qty, s.sku IS NOT NULL AS from_live
FROM m FULL OUTER JOIN live_stock s ON m.store_id = s.store_id AND m.sku = s.sku
"""
# Reference SQL: stores 001-010 reset to live stock.
MIRROR_RESET_SQL = f"""
WITH m AS ({MIRROR_SQL})
SELECT store_id, sku, qty FROM m
WHERE store_id NOT IN ({", ".join(f"'{s}'" for s in RESET_STORES)})
UNION ALL
SELECT store_id, sku, qty FROM live_stock
WHERE store_id IN ({", ".join(f"'{s}'" for s in RESET_STORES)})
"""
# Reference SQL: head office seeded from store-001's mirror.
SEED_HQ_FROM_STORE_SQL = f"""
WITH src AS (SELECT sku, qty FROM ({MIRROR_SQL}) WHERE store_id = 'store-001')
SELECT coalesce(h.sku, src.sku) AS sku, coalesce(src.qty, h.qty) AS qty,
       CASE WHEN h.sku IS NULL THEN TRUE ELSE h.is_active END AS is_active
FROM hq_stock h FULL OUTER JOIN src ON h.sku = src.sku
"""
# Reference SQL: days of stock cover at the 28-day paid sales rate.
STOCK_COVER_DAYS_SQL = """
WITH u AS (
  SELECT l.store_id, l.sku, SUM(l.qty) AS units
  FROM shop_order_lines l JOIN (
    SELECT DISTINCT store_id, id FROM shop_orders
    WHERE status = 'PAID'
      AND created_at AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2025-05-04 00:00:00'
                                            AND TIMESTAMP '2025-05-31 23:59:59.999999'
  ) o ON o.store_id = l.store_id AND o.id = l.order_id
  GROUP BY 1, 2
)
SELECT s.store_id, s.sku, s.qty, CAST(coalesce(u.units, 0) AS BIGINT) AS units_28d,
       CASE WHEN coalesce(u.units, 0) <> 0 THEN s.qty * 28.0 / u.units END AS cover_days
FROM live_stock s LEFT JOIN u ON u.store_id = s.store_id AND u.sku = s.sku
"""
