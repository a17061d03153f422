"""Store catalog and customer menu operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.functions import json as J
from chainops.functions.text import has_outer_ws, trim_ws, valid_item_name, valid_price

# Customer menu tabs by case-sensitive sku prefix, in the order they are tested.
CATEGORY_PREFIXES = [("SUSHI-", "Sushi"), ("ROLL-", "Rolls"), ("SOUP-", "Soup"), ("DRINK-", "Drinks")]
ALL_CATEGORY = "All"


def is_active(c: str = "is_active"):
    """A catalog flag that is null counts as inactive."""
    return F.coalesce(F.col(c), F.lit(False))


def list_catalog(items: DataFrame) -> DataFrame:
    """Each store's whole catalog, inactive items included, with the sku's position in the store.

    The window is partitioned by store and sorted by sku in binary order;
    catalogs are bounded by a store's menu size.
    """
    w = Window.partitionBy("store_id").orderBy("sku")
    return items.select(
        "store_id",
        F.row_number().over(w).alias("position"),
        "sku", "name", "price_cents", "is_active", "updated_at",
    )


def conform_catalog(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalog rows into clean rows and quarantined rows with the first broken rule.

    Rules in order: blank_sku, untrimmed_sku, duplicate_sku (same trimmed sku
    twice in a store; every such row), bad_name, bad_price, null_active.
    Clean rows get a null ``is_active`` defaulted to false (a no-op on clean
    rows, kept so the rule holds if ``null_active`` is ever relaxed).
    Returns (clean, rejects[store_id, sku, name, reason]).
    """
    tsku = trim_ws("sku")
    items = items.withColumn("_tsku", tsku)
    copies = items.groupBy("store_id", "_tsku").agg(F.count(F.lit(1)).alias("_copies"))
    items = items.join(copies, ["store_id", "_tsku"], "left")
    dup = F.coalesce(F.col("_copies"), F.lit(1)) > 1
    reason = (
        F.when(F.coalesce(tsku, F.lit("")) == "", "blank_sku")
        .when(has_outer_ws("sku"), "untrimmed_sku")
        .when(dup, "duplicate_sku")
        .when(~valid_item_name("name"), "bad_name")
        .when(~valid_price("price_cents"), "bad_price")
        .when(F.col("is_active").isNull(), "null_active")
    )
    tagged = items.withColumn("reason", reason).drop("_tsku", "_copies")
    clean = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("is_active", is_active())
    rejects = tagged.where(F.col("reason").isNotNull()).select("store_id", "sku", "name", "reason")
    return clean, rejects


def menu_availability(items: DataFrame, stock: DataFrame) -> DataFrame:
    """Active items with price and whether the store holds any (a missing stock row is 0)."""
    active = items.where(F.col("is_active") == F.lit(True))
    qty = stock.select("store_id", "sku", "qty")
    return active.join(qty, ["store_id", "sku"], "left").select(
        "store_id", "sku", "name", "price_cents",
        (F.coalesce("qty", F.lit(0)) > 0).alias("available"),
    )


def category_of(sku: str = "sku"):
    """Menu tab of a sku by case-sensitive prefix; anything else is 'All'."""
    expr = None
    for prefix, name in CATEGORY_PREFIXES:
        cond = F.col(sku).startswith(prefix)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(ALL_CATEGORY)


def menu_by_category(items: DataFrame, category: str | None = None) -> DataFrame:
    """Active items with their menu tab; asking for a tab other than 'All' keeps only that tab."""
    out = items.where(F.col("is_active") == F.lit(True)).select(
        "store_id", "sku", category_of().alias("category")
    )
    if category is not None and category != ALL_CATEGORY:
        out = out.where(F.col("category") == category)
    return out


def label_stock(stock: DataFrame, catalog: DataFrame, central: DataFrame) -> DataFrame:
    """Live stock with the catalog name ('' if none) and head office's deactivation flag.

    ``inactive`` is true only when head office lists the sku as inactive.
    """
    names = catalog.select("store_id", "sku", F.col("name").alias("_name"))
    flags = central.select("sku", (F.col("is_active") == F.lit(False)).alias("_inactive"))
    return (
        stock.join(names, ["store_id", "sku"], "left")
        .join(flags, "sku", "left")
        .select(
            "store_id", "sku", "qty",
            F.coalesce("_name", F.lit("")).alias("name"),
            F.coalesce("_inactive", F.lit(False)).alias("inactive"),
        )
    )


def backfill_catalog(items: DataFrame, legacy: DataFrame, stores: Sequence[str]) -> DataFrame:
    """Overwrite the named stores' catalogs with a legacy menu, without validation.

    ``legacy`` holds (sku, name, price_cents, is_active), inactive items
    included; each store in ``stores`` receives every legacy row, replacing its
    own row for that sku, and keeps its rows for skus the legacy menu lacks.
    The store list is a parameter, so spreading the menu is an ``explode``
    of a literal array, not a join.  Columns of ``items`` plus ``from_legacy``.
    """
    incoming = legacy.select(
        F.explode(F.array(*[F.lit(s) for s in stores])).alias("store_id"),
        "sku", "name", "price_cents", "is_active",
        F.current_timestamp().alias("updated_at"), F.lit(True).alias("from_legacy"),
    )
    kept = items.join(incoming.select("store_id", "sku"), ["store_id", "sku"], "left_anti").withColumn(
        "from_legacy", F.lit(False)
    )
    return kept.unionByName(incoming)


CATALOG_OPS = ("item_upsert", "item_patch")


def _truthy(v, key: str):
    """JavaScript truthiness of ``$.key``: false, null, 0 and '' are false; anything else true."""
    t = J.json_type(v, key)
    num = F.try_variant_get(v, f"$.{key}", "double")
    s = F.try_variant_get(v, f"$.{key}", "string")
    return ~(
        ((t == "BOOLEAN") & ~F.try_variant_get(v, f"$.{key}", "boolean"))
        | (t == "VOID")
        | (J.is_number(v, key) & ((num == 0) | F.isnan(num)))
        | ((t == "STRING") & (s == ""))
    )


def maintain_catalog(
    items: DataFrame, stock: DataFrame, commands: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply catalog create-or-replace (``item_upsert``) and partial edits (``item_patch``) in seq order.

    ``commands`` must carry ``reason`` from request screening (null when the
    actor may edit the catalog).  Rules: an upsert needs a non-empty trimmed
    sku, a valid name and price and sets all three fields (flag defaults to
    true); a patch's present keys must each be valid; an empty patch is
    accepted and changes nothing; a patch of a missing row creates it only
    with both name and price, else it is refused.

    No per-key state machine is needed: whether a row exists before command
    ``s`` depends only on the opening table and the first accepted creating
    command, so acceptance is a join against ``min(seq)`` per key, and each
    field's final value is ``max_by(value, seq)`` over the accepted commands
    that set it.  Returns (next_items with ``changed``, next_stock with qty-0
    rows added for accepted keys, decisions[seq, store_id, sku, accepted, reason]).
    """
    src, v = J.with_parsed(commands.where(F.col("op").isin(*CATALOG_OPS)))
    is_up = F.col("op") == "item_upsert"
    c = src.select(
        "seq", "store_id", "op", F.col("reason").alias("auth_reason"),
        F.when(F.col("op") == "item_upsert", trim_ws("target")).otherwise(F.col("target")).alias("sku"),
        J.present(v, "name").alias("has_name"),
        J.present(v, "price_cents").alias("has_price"),
        J.present(v, "is_active").alias("has_flag"),
        trim_ws(J.string_value(v, "name")).alias("name_v"),
        F.when(J.is_null_value(v, "price_cents"), F.lit(0)).otherwise(J.whole_number(v, "price_cents"))
        .alias("price_v"),
        _truthy(v, "is_active").alias("flag_v"),
    )
    name_ok = valid_item_name("name_v")
    price_ok = valid_price("price_v")
    pre = (
        F.when(F.col("store_id").isNull(), "no store")
        .when(F.col("auth_reason").isNotNull(), F.col("auth_reason"))
        .when(F.coalesce(F.col("sku"), F.lit("")) == "", "invalid sku")
        .when(is_up & ~name_ok, "invalid name")
        .when(is_up & ~price_ok, "invalid price")
        .when(~is_up & F.col("has_name") & ~name_ok, "invalid name")
        .when(~is_up & F.col("has_price") & ~price_ok, "invalid price")
    )
    c = c.withColumn("pre", pre).withColumn(
        "creating", is_up | (F.col("has_name") & F.col("has_price"))
    ).withColumn("empty", ~is_up & ~F.col("has_name") & ~F.col("has_price") & ~F.col("has_flag"))

    opening = items.select("store_id", "sku", F.lit(True).alias("_open"))
    first = (
        c.where(F.col("pre").isNull() & F.col("creating"))
        .groupBy("store_id", "sku")
        .agg(F.min("seq").alias("_first"))
    )
    c = c.join(opening, ["store_id", "sku"], "left").join(first, ["store_id", "sku"], "left")
    exists_before = F.col("_open").isNotNull() | (F.col("_first") < F.col("seq"))
    reason = F.when(F.col("pre").isNotNull(), F.col("pre")).when(
        ~F.col("creating") & ~F.col("empty") & ~F.coalesce(exists_before, F.lit(False)), "not found"
    )
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    creator = F.col("_open").isNull() & (F.col("seq") == F.col("_first"))

    sets = c.where(F.col("accepted") & ~F.col("empty"))
    sets = sets.select(
        "store_id", "sku", "seq",
        F.when(is_up | F.col("has_name"), F.col("name_v")).alias("n"),
        F.when(is_up | F.col("has_name"), F.col("seq")).alias("n_at"),
        F.when(is_up | F.col("has_price"), F.col("price_v")).alias("p"),
        F.when(is_up | F.col("has_price"), F.col("seq")).alias("p_at"),
        F.when(F.col("has_flag"), F.col("flag_v")).when(is_up | creator, F.lit(True)).alias("f"),
        F.when(F.col("has_flag") | is_up | creator, F.col("seq")).alias("f_at"),
    )
    latest = sets.groupBy("store_id", "sku").agg(
        F.max_by("n", "n_at").alias("_n"), F.max_by("p", "p_at").alias("_p"), F.max_by("f", "f_at").alias("_f"),
    )
    cur = items.select("store_id", "sku", "name", "price_cents", "is_active", "updated_at")
    nxt = cur.join(latest, ["store_id", "sku"], "full_outer").select(
        "store_id", "sku",
        F.coalesce("_n", "name").alias("name"),
        F.coalesce("_p", "price_cents").cast("bigint").alias("price_cents"),
        F.coalesce("_f", "is_active").alias("is_active"),
        F.when(F.col("_n").isNotNull() | F.col("_p").isNotNull() | F.col("_f").isNotNull(), F.current_timestamp())
        .otherwise(F.col("updated_at")).alias("updated_at"),
        (F.col("_n").isNotNull() | F.col("_p").isNotNull() | F.col("_f").isNotNull()).alias("changed"),
    )
    accepted_keys = c.where("accepted").select("store_id", "sku").distinct()
    new_stock = (
        accepted_keys.join(nxt.select("store_id", "sku"), ["store_id", "sku"], "left_semi")
        .join(stock.select("store_id", "sku"), ["store_id", "sku"], "left_anti")
        .select("store_id", "sku", F.lit(0).cast("bigint").alias("qty"), F.current_timestamp().alias("updated_at"))
    )
    next_stock = stock.select("store_id", "sku", "qty", "updated_at").unionByName(new_stock)
    decisions = c.select("seq", "store_id", "sku", "op", "accepted", "reason")
    return nxt, next_stock, decisions


def menu_with_fallback(menu: DataFrame, legacy: DataFrame, offline_stores: Sequence[str]) -> DataFrame:
    """Serve unreachable stores the active legacy menu, every item available.

    ``menu`` is the live menu (:func:`menu_availability`); ``legacy`` holds
    (sku, name, price_cents, is_active).  Reachable stores keep their live
    menu, even when it is empty; each listed store gets every active legacy
    item instead.  Columns: store_id, sku, name, price_cents, available, source.
    """
    offline = list(offline_stores)
    live = menu.where(~F.col("store_id").isin(offline) | F.col("store_id").isNull()).withColumn(
        "source", F.lit("live")
    )
    if not offline:
        return live
    fallback = legacy.where(F.col("is_active") == F.lit(True)).select(
        F.explode(F.array(*[F.lit(s) for s in offline])).alias("store_id"),
        "sku", "name", "price_cents", F.lit(True).alias("available"), F.lit("legacy").alias("source"),
    )
    return live.unionByName(fallback)
