"""Catalog and menu reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainops.operators import catalog as ops
from chainops.sources.tables import publish, read_table


def list_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's whole catalog in sku order, inactive items included."""
    return ops.list_catalog(read_table(spark, base_dir, "catalog_items"))


def conform_catalog_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows that break the entry rules, with the first rule they break."""
    clean, rejects = ops.conform_catalog(read_table(spark, base_dir, "catalog_items"))
    return publish(spark, "conform-catalog", {"catalog_items": clean, "rejects": rejects})["rejects"]


def menu_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every store's customer menu: active items, price, and whether in stock."""
    return ops.menu_availability(read_table(spark, base_dir, "catalog_items"), read_table(spark, base_dir, "live_stock"))


def menu_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active menu items with their customer menu tab."""
    return ops.menu_by_category(read_table(spark, base_dir, "catalog_items"))


def label_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live stock with item names and head office's deactivation flag."""
    return ops.label_stock(
        read_table(spark, base_dir, "live_stock"),
        read_table(spark, base_dir, "catalog_items"),
        read_table(spark, base_dir, "hq_stock"),
    )


_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

# Reference SQL: catalog listing with each sku's position in its store.
LIST_CATALOG_SQL = """
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY sku) AS INTEGER) AS position,
       sku, name, price_cents, is_active, updated_at
FROM catalog_items
"""
# Reference SQL: quarantined catalog rows with the first rule they break.
CONFORM_CATALOG_ITEMS_SQL = f"""
WITH t AS (
  SELECT *, {_TRIM.format(c='sku')} AS tsku,
         COUNT(*) OVER (PARTITION BY store_id, {_TRIM.format(c='sku')}) AS n
  FROM catalog_items
), r AS (
  SELECT store_id, sku, name, CASE
    WHEN coalesce(tsku, '') = '' THEN 'blank_sku'
    WHEN sku <> tsku THEN 'untrimmed_sku'
    WHEN n > 1 THEN 'duplicate_sku'
    WHEN NOT coalesce(regexp_full_match({_TRIM.format(c='name')}, '[A-Za-z0-9][A-Za-z0-9 _.-]{{0,59}}'), FALSE)
      THEN 'bad_name'
    WHEN NOT coalesce(price_cents BETWEEN 0 AND 500000, FALSE) THEN 'bad_price'
    WHEN is_active IS NULL THEN 'null_active'
  END AS reason FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
# Reference SQL: active items with availability.
MENU_AVAILABILITY_SQL = """
SELECT i.store_id, i.sku, i.name, i.price_cents, coalesce(s.qty, 0) > 0 AS available
FROM catalog_items i LEFT JOIN live_stock s ON s.store_id = i.store_id AND s.sku = i.sku
WHERE i.is_active
"""
# Reference SQL: menu tab by sku prefix.
MENU_BY_CATEGORY_SQL = """
SELECT store_id, sku, CASE
  WHEN starts_with(sku, 'SUSHI-') THEN 'Sushi' WHEN starts_with(sku, 'ROLL-') THEN 'Rolls'
  WHEN starts_with(sku, 'SOUP-') THEN 'Soup' WHEN starts_with(sku, 'DRINK-') THEN 'Drinks'
  ELSE 'All' END AS category
FROM catalog_items WHERE is_active
"""
# Reference SQL: labelled live stock.
LABEL_STOCK_SQL = """
SELECT s.store_id, s.sku, s.qty, coalesce(c.name, '') AS name, coalesce(h.is_active = FALSE, FALSE) AS inactive
FROM live_stock s
LEFT JOIN catalog_items c ON c.store_id = s.store_id AND c.sku = s.sku
LEFT JOIN hq_stock h ON h.sku = s.sku
"""
