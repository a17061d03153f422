"""Stock operators: the head-office mirror of store stock, drift, search and upkeep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.functions.limits import row_limit
from chainops.functions.text import contains_ci, ilike_contains
from chainops.functions.time import ts_lit

DEFAULT_STORE = "store-001"
CENTRAL = "central"
STALE_AFTER_MICROS = 86_400_000_000


def latest_per_key(snapshots: DataFrame) -> DataFrame:
    """The mirror: per (store_id, sku) the row with the latest ``snapshot_ts``, ties to the larger qty.

    ``max(struct(snapshot_ts, qty))`` is an ordinary partial aggregate, so
    each task reduces its snapshots before the shuffle; repeats and late,
    older rows cannot win.  Columns: store_id, sku, qty, snapshot_ts.
    """
    best = snapshots.groupBy("store_id", "sku").agg(F.max(F.struct("snapshot_ts", "qty")).alias("m"))
    return best.select("store_id", "sku", F.col("m.qty").alias("qty"), F.col("m.snapshot_ts").alias("snapshot_ts"))


def stock_drift(mirror: DataFrame, live: DataFrame, contains: str | None = None, hide_zero: bool = False) -> DataFrame:
    """Every key on either side with ``drift = mirror_qty − store_qty``; a missing side is 0.

    ``contains`` keeps skus with that text, whatever its case; white space around it
    doesn't count.  ``hide_zero`` leaves out keys without drift.
    """
    m = mirror.select("store_id", "sku", F.col("qty").alias("mirror_qty"))
    s = live.select("store_id", "sku", F.col("qty").alias("store_qty"))
    if contains and contains.strip():
        m, s = (side.where(contains_ci("sku", contains.strip())) for side in (m, s))
    drift = m.join(s, ["store_id", "sku"], "full_outer").select(
        "store_id",
        "sku",
        F.coalesce("mirror_qty", F.lit(0)).cast("bigint").alias("mirror_qty"),
        F.coalesce("store_qty", F.lit(0)).cast("bigint").alias("store_qty"),
        (F.coalesce("mirror_qty", F.lit(0)) - F.coalesce("store_qty", F.lit(0))).cast("bigint").alias("drift"),
    )
    return drift.where("drift <> 0") if hide_zero else drift


def name_active_items(drift: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds the catalog name of active items ('' for inactive or unknown items)."""
    names = catalog.where(F.col("is_active") == F.lit(True)).select("store_id", "sku", F.col("name").alias("_n"))
    return drift.join(names, ["store_id", "sku"], "left").withColumn("name", F.coalesce("_n", F.lit(""))).drop("_n")


def stock_at_location(
    central: DataFrame, mirror: DataFrame, live: DataFrame, contains: str | None = None
) -> DataFrame:
    """Stock of every location by sku: head office ('central'), the mirror and live store stock.

    ``contains`` is a literal, case-blind substring of the sku.
    Columns: location, store_id, sku, qty, is_active (head office only).
    """
    parts = [
        central.select(F.lit(CENTRAL).alias("location"), F.lit(None).cast("string").alias("store_id"),
                       "sku", "qty", "is_active"),
        mirror.select(F.lit("mirror").alias("location"), "store_id", "sku", "qty",
                      F.lit(None).cast("boolean").alias("is_active")),
        live.select(F.lit("live").alias("location"), "store_id", "sku", "qty",
                    F.lit(None).cast("boolean").alias("is_active")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if contains:
        out = out.where(contains_ci("sku", contains))
    return out


def search_central_stock(central: DataFrame, search: str | None, limit: int = 100) -> DataFrame:
    """Head-office stock whose sku matches ``%term%`` case-blind (``%``, ``_`` wildcards).

    The term is trimmed; a blank term matches everything.  Ordered by sku,
    first ``limit`` rows, with their rank.
    """
    limit = row_limit(limit)
    term = (search or "").strip()
    rows = central.where(ilike_contains("sku", term)) if term else central
    top = rows.orderBy("sku").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy("sku")).alias("rank"), "sku", "qty", "is_active", "updated_at"
    )


def known_stores(snapshots: DataFrame, with_central: bool = True) -> DataFrame:
    """Distinct stores in binary order ('store-001' when there are none), head office first.

    The fallback store rides along with a flag and is kept only when no real
    store exists, so there is no driver round trip.  The windows run over the
    distinct store list, which is bounded by the number of stores.
    Columns: position, store_id.
    """
    spark = snapshots.sparkSession
    real = snapshots.select("store_id").where(F.col("store_id").isNotNull()).distinct().withColumn("_fb", F.lit(0))
    both = real.unionByName(spark.createDataFrame([(DEFAULT_STORE, 1)], "store_id string, _fb int"))
    kept = both.withColumn("_only_fb", F.min("_fb").over(Window.partitionBy()) == 1).where(
        (F.col("_fb") == 0) | F.col("_only_fb")
    )
    offset = 1 if with_central else 0
    ranked = kept.select(
        (F.row_number().over(Window.orderBy("store_id")) + F.lit(offset)).cast("int").alias("position"), "store_id"
    )
    if with_central:
        ranked = spark.createDataFrame([(1, CENTRAL)], "position int, store_id string").unionByName(ranked)
    return ranked


def sku_universe(*tables: DataFrame) -> DataFrame:
    """Distinct non-empty skus across tables, in binary order, with their position.

    Each table contributes its distinct skus (a partial aggregate) before the
    union is deduplicated; the ranking window runs over the sku list, which is
    bounded by the catalog size.
    """
    skus = None
    for t in tables:
        part = t.select("sku").where(F.col("sku").isNotNull() & (F.col("sku") != "")).distinct()
        skus = part if skus is None else skus.unionByName(part)
    skus = skus.distinct()
    return skus.select(F.row_number().over(Window.orderBy("sku")).cast("int").alias("position"), "sku")


def mirror_freshness(mirror: DataFrame, stale_after_micros: int = STALE_AFTER_MICROS) -> DataFrame:
    """Per store: mirrored keys, newest and oldest key time, and keys older than newest − 1 day."""
    newest = mirror.groupBy("store_id").agg(F.max("snapshot_ts").alias("newest"))
    return (
        mirror.join(newest, "store_id")
        .groupBy("store_id", "newest")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.min("snapshot_ts").alias("oldest"),
            F.count_if(F.unix_micros("snapshot_ts") < F.unix_micros("newest") - F.lit(stale_after_micros))
            .alias("stale_keys"),
        )
        .select("store_id", "keys", "newest", "oldest", "stale_keys")
    )


def mirror_upsert(mirror: DataFrame, live: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Upsert live stock into the mirror: live keys take the live qty, others stay; nothing is deleted.

    Idempotent.  Columns: store_id, sku, qty, from_live, updated_at (refreshed
    on upserted rows).
    """
    stamp = ts_lit(now) if now else F.current_timestamp()
    m = mirror.select("store_id", "sku", F.col("qty").alias("_mq"),
                      F.col("snapshot_ts").alias("_mts") if "snapshot_ts" in mirror.columns
                      else F.col("updated_at").alias("_mts"))
    s = live.select("store_id", "sku", F.col("qty").alias("_lq"), F.lit(True).alias("from_live"))
    return m.join(s, ["store_id", "sku"], "full_outer").select(
        "store_id",
        "sku",
        F.coalesce("_lq", "_mq").alias("qty"),
        F.coalesce("from_live", F.lit(False)).alias("from_live"),
        F.when(F.col("from_live"), stamp).otherwise(F.col("_mts")).alias("updated_at"),
    )


def mirror_reset(mirror: DataFrame, live: DataFrame, stores: Sequence[str]) -> DataFrame:
    """Replace the listed stores' mirror rows exactly with their live rows; other stores unchanged.

    A listed store without live rows ends with none.  Columns: store_id, sku, qty.
    """
    listed = F.col("store_id").isin(list(stores))
    keep = mirror.where(~listed | F.col("store_id").isNull()).select("store_id", "sku", "qty")
    fresh = live.where(listed).select("store_id", "sku", "qty")
    return keep.unionByName(fresh)


def seed_central(central: DataFrame, mirror: DataFrame, store_id: str) -> DataFrame:
    """One store's mirrored quantities overwrite head-office stock; flags kept, new skus active."""
    src = mirror.where(F.col("store_id") == store_id).select("sku", F.col("qty").alias("_sq"), F.lit(True).alias("_src"))
    c = central.select("sku", F.col("qty").alias("_cq"), F.col("is_active").alias("_ca"))
    return c.join(src, "sku", "full_outer").select(
        "sku",
        F.when(F.col("_src"), F.col("_sq")).otherwise(F.col("_cq")).alias("qty"),
        F.when(F.col("_ca").isNotNull() | F.col("_cq").isNotNull(), F.col("_ca")).otherwise(F.lit(True)).alias("is_active"),
    )


def units_sold(orders: DataFrame, lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``store_id, sku, units`` of paid orders over [start, end]."""
    paid = orders.where(
        (F.col("status") == "PAID") & (F.col("created_at") >= ts_lit(start)) & (F.col("created_at") <= ts_lit(end))
    ).select("store_id", F.col("id").alias("order_id"))
    return lines.join(paid, ["store_id", "order_id"], "left_semi").groupBy("store_id", "sku").agg(F.sum("qty").alias("units"))


def stock_cover_days(
    live: DataFrame, orders: DataFrame, lines: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Days of cover of each live stock row at its paid sales rate over [start, end].

    Units sold are reduced to (store, sku) before meeting the stock table.
    cover_days = qty × days / units, null when nothing sold.
    """
    days = (end - start).total_seconds() / 86400.0
    days = round(days)
    units = units_sold(orders, lines, start, end).withColumnRenamed("units", "_u")
    return live.join(units, ["store_id", "sku"], "left").select(
        "store_id",
        "sku",
        "qty",
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("units_28d"),
        F.when(F.coalesce("_u", F.lit(0)) != 0, F.col("qty") * F.lit(days) / F.col("_u")).cast("double").alias("cover_days"),
    )


def split_legacy_stock(legacy: DataFrame, central: DataFrame, mirror: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Migrate a legacy single stock table into head-office stock and the store mirror.

    ``legacy`` holds (id, location, sku, qty).  Location 'central' or null
    goes to head office, 'store-…' to the mirror (store = location), anything
    else is dropped.  A duplicate key keeps the row with the lowest id and is
    not summed.  Each target is filled only when it is empty; emptiness is
    checked with ``isEmpty()``, which reads at most one row of the target.
    Returns (next_central, next_mirror).
    """
    loc = F.col("location")
    to_central = legacy.where(loc.isNull() | (loc == CENTRAL))
    to_mirror = legacy.where(loc.like("store-%"))
    c_rows = to_central.groupBy("sku").agg(F.min(F.struct("id", "qty")).alias("w")).select(
        "sku", F.col("w.qty").alias("qty"), F.lit(True).alias("is_active"), F.current_timestamp().alias("updated_at")
    )
    m_rows = to_mirror.groupBy(loc.alias("store_id"), "sku").agg(F.min(F.struct("id", "qty")).alias("w")).select(
        "store_id", "sku", F.col("w.qty").alias("qty"), F.current_timestamp().alias("snapshot_ts")
    )
    next_central = central.select("sku", "qty", "is_active", "updated_at")
    if central.isEmpty():
        next_central = next_central.unionByName(c_rows)
    next_mirror = mirror.select("store_id", "sku", "qty", "snapshot_ts")
    if mirror.isEmpty():
        next_mirror = next_mirror.unionByName(m_rows)
    return next_central, next_mirror
