"""Store order operators: lookups, recent lists, checks, sales by item and order pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.functions.limits import row_limit
from chainops.functions import json as J
from chainops.functions.text import trim_ws
from chainops.functions.time import bucket_of
from chainops.operators.catalog import category_of

PAID, PENDING, CANCELLED = "PAID", "PENDING", "CANCELLED"
STATUSES = (PENDING, PAID, CANCELLED)


def _order_key(lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed("order_id", "id")


def order_details(orders: DataFrame, lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Header plus ordered ``items`` for every order whose id is in ``ids`` (column ``id``).

    Orders and lines are semi-joined to the requested ids first, so only the
    looked-up orders' lines are gathered (bounded by an order's line count).
    """
    wanted = ids.select("id").where(F.col("id").isNotNull()).distinct()
    heads = orders.join(wanted, "id", "left_semi")
    keys = heads.select("store_id", "id")
    items = (
        _order_key(lines)
        .join(keys, ["store_id", "id"], "left_semi")
        .groupBy("store_id", "id")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "sku", "qty", "price_cents"))).alias("items"))
    )
    empty = F.array().cast("array<struct<line_no:int,sku:string,qty:bigint,price_cents:bigint>>")
    return heads.join(items, ["store_id", "id"], "left").select(
        "id", "store_id", "status", "total_cents", "created_at", F.coalesce("items", empty).alias("items")
    )


def _newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def recent_orders(orders: DataFrame, lines: DataFrame, limit: int = 50) -> DataFrame:
    """Newest head-office orders across stores with their store lines.

    ``orderBy().limit()`` plans as a top-k per task merged on one task, so no
    full sort; the chosen keys then pick their lines with a semi join.
    """
    limit = row_limit(limit)
    top = orders.orderBy(*_newest_first()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first())))
    keys = ranked.where(F.col("store_order_id").isNotNull()).select(
        "store_id", F.col("store_order_id").alias("order_id")
    )
    items = (
        lines.join(keys, ["store_id", "order_id"], "left_semi")
        .groupBy("store_id", "order_id")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "sku", "qty", "price_cents"))).alias("_l"))
        .select("store_id", F.col("order_id").alias("store_order_id"),
                F.transform("_l", lambda x: F.struct(x["sku"].alias("sku"), x["qty"].alias("qty"),
                                                      x["price_cents"].alias("price_cents"))).alias("items"))
    )
    empty = F.array().cast("array<struct<sku:string,qty:bigint,price_cents:bigint>>")
    return ranked.join(items, ["store_id", "store_order_id"], "left").select(
        "id", "store_id", "store_order_id", "total_cents", "status", "created_at",
        F.col("rank").cast("int").alias("rank"), F.coalesce("items", empty).alias("items"),
    )


def recent_store_orders(orders: DataFrame, lines: DataFrame, limit: int = 50) -> DataFrame:
    """Each store's newest orders with their line counts (lines, not units).

    The rank filter sits directly on a per-store ``row_number``, which Spark
    plans as a group limit applied before the shuffle, so a busy store sends
    only its top rows.  Lines are semi-joined to the chosen orders before counting.
    """
    limit = row_limit(limit)
    w = Window.partitionBy("store_id").orderBy(*_newest_first())
    top = orders.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    counts = (
        _order_key(lines)
        .join(top.select("store_id", "id"), ["store_id", "id"], "left_semi")
        .groupBy("store_id", "id")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )
    return top.join(counts, ["store_id", "id"], "left").select(
        "store_id", "id", "status", "total_cents", "created_at", F.col("rank").cast("int").alias("rank"),
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Σ qty × price and line count per (store_id, order_id), reduced before any join."""
    return lines.groupBy("store_id", "order_id").agg(
        F.sum(F.col("qty") * F.col("price_cents")).alias("lines_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def order_total_check(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines (0 without lines)."""
    totals = line_totals(lines).withColumnRenamed("order_id", "id")
    return (
        orders.join(totals, ["store_id", "id"], "left")
        .select(
            "store_id", "id", "status", "total_cents",
            F.coalesce("lines_total", F.lit(0)).cast("bigint").alias("lines_total"),
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        )
        .where(~F.col("total_cents").eqNullSafe(F.col("lines_total")))
    )


def quarantine_lines(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into clean lines and rejects with the first broken rule.

    Rules in order: no_order, orphan, missing_field, bad_qty, bad_price,
    duplicate (same store, order and line number).  Returns (clean, rejects).
    """
    keys = orders.select("store_id", F.col("id").alias("order_id"), F.lit(True).alias("_known")).distinct()
    # Copies of a line key are counted with a partial aggregate and joined back, so a key
    # with very many rows is reduced in every task instead of buffered in one window.
    copies = lines.groupBy("store_id", "order_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    dup = F.col("_copies") > 1
    reason = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(F.col("_known").isNull(), "orphan")
        .when(F.col("sku").isNull() | F.col("qty").isNull() | F.col("price_cents").isNull(), "missing_field")
        .when(F.col("qty") <= 0, "bad_qty")
        .when(F.col("price_cents") < 0, "bad_price")
        .when(dup, "duplicate")
    )
    tagged = (
        lines.join(keys, ["store_id", "order_id"], "left")
        .join(copies, ["store_id", "order_id", "line_no"], "left")
        .withColumn("reason", reason)
        .drop("_known", "_copies")
    )
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull()).select("store_id", "order_id", "line_no", "sku", "reason")
    return clean, rejects


def conform_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split store orders into clean rows (null is_guest defaulted to true) and rejects.

    Rules in order: bad_status, negative_total, missing_created_at, null_guest,
    guest_mismatch (not a guest but no customer).
    """
    reason = (
        F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "bad_status")
        .when(F.col("total_cents") < 0, "negative_total")
        .when(F.col("created_at").isNull(), "missing_created_at")
        .when(F.col("is_guest").isNull(), "null_guest")
        .when((F.col("is_guest") == F.lit(False)) & F.col("customer_id").isNull(), "guest_mismatch")
    )
    tagged = orders.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(
        "is_guest", F.coalesce("is_guest", F.lit(True))
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select("store_id", "id", "reason")
    return clean, rejects


def paid_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order (same store, id = order_id) is PAID."""
    paid = orders.where(F.col("status") == PAID).select("store_id", F.col("id").alias("order_id"))
    return lines.join(paid, ["store_id", "order_id"], "left_semi")


def sku_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders (distinct), units and revenue at the frozen price per (store_id, sku) over paid orders."""
    return paid_lines(orders, lines).groupBy("store_id", "sku").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * F.col("price_cents")).cast("bigint").alias("revenue_cents"),
    )


def top_skus(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each store's top ``k`` skus by units, ties by sku (binary order)."""
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("sku"))
    return (
        sales.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", F.col("rank").cast("int").alias("rank"), "sku", "units", "revenue_cents")
    )


def frozen_price_gaps(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Frozen line prices of paid orders against today's catalog price, per (store, sku)."""
    per_price = paid_lines(orders, lines).groupBy("store_id", "sku", "price_cents").agg(
        F.count(F.lit(1)).alias("n")
    )
    cat = catalog.select("store_id", "sku", F.col("price_cents").alias("catalog_price"))
    return (
        per_price.join(cat, ["store_id", "sku"], "left")
        .groupBy("store_id", "sku")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.sum(F.when(F.col("catalog_price").isNotNull() & (F.col("price_cents") != F.col("catalog_price")),
                         F.col("n")).otherwise(0)).cast("bigint").alias("lines_off"),
            F.max("catalog_price").alias("catalog_price"),
            F.min("price_cents").alias("min_line_price"),
            F.max("price_cents").alias("max_line_price"),
        )
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders, paid, pending and cancelled counts and cancel rate per store and UTC month."""
    return (
        orders.where(F.col("created_at").isNotNull())
        .groupBy("store_id", bucket_of("created_at", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == PAID).alias("paid"),
            F.count_if(F.col("status") == PENDING).alias("pending"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        )
        .withColumn("cancel_rate", (F.col("cancelled") / F.col("orders")).cast("double"))
    )


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Paid orders and a HyperLogLog++ estimate of distinct customers per store and month.

    The sketch is a fixed-size partial aggregate, so a busy store costs one
    small register array per task instead of a set of its customers.
    """
    return (
        orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id", bucket_of("created_at", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        )
    )


def approx_basket_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Paid orders and approximate median and 90th percentile of total_cents per store.

    ``percentile_approx`` keeps a bounded quantile summary per task and
    returns values that occur in the data; ``accuracy`` 1000 bounds the rank
    error to n / 1000.
    """
    return (
        orders.where(F.col("status") == PAID)
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.percentile_approx("total_cents", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("store_id", "paid_orders", F.col("_q")[0].alias("p50_cents"), F.col("_q")[1].alias("p90_cents"))
    )


def price_order_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price order requests from the store's active catalog; any bad line refuses the whole order.

    ``requests`` holds seq, store_id and the JSON ``body`` with ``items``.
    Reasons: 'items required' (absent, not an array, empty or unparseable),
    'invalid item' (blank sku, or qty not a whole number > 0), 'unknown sku'
    (no active catalog row in that store).  The first failing item gives the
    reason.  A total beyond 64 bits refuses its order ('order too large').  Items are exploded per request (bounded by its item count) and
    priced with one equi-join against the catalog.
    Columns: seq, store_id, accepted, reason, line_count, units, total_cents,
    lines (array of {line_no, sku, qty, price_cents}, null when refused).
    """
    parsed, v = J.with_parsed(requests)
    req = parsed.select(*requests.columns, F.try_variant_get(v, "$.items", "array<variant>").alias("_items"))
    with_items = req.where(F.size("_items") > 0)
    items = with_items.select("seq", "store_id", F.posexplode("_items").alias("pos", "it"))
    items = items.select(
        "seq", "store_id", "pos",
        F.coalesce(trim_ws(F.try_variant_get("it", "$.sku", "string")), F.lit("")).alias("sku"),
        J.whole_number(F.col("it"), "qty").alias("qty"),
    )
    active = catalog.where(F.col("is_active") == F.lit(True)).select("store_id", "sku", "price_cents")
    priced = items.join(active, ["store_id", "sku"], "left").withColumn(
        "item_reason",
        F.when((F.col("sku") == "") | F.col("qty").isNull() | (F.col("qty") <= 0), "invalid item")
        .when(F.col("price_cents").isNull(), "unknown sku"),
    )
    per_order = priced.groupBy("seq").agg(
        F.min_by("item_reason", F.when(F.col("item_reason").isNotNull(), F.col("pos"))).alias("_r"),
        F.count(F.lit(1)).cast("int").alias("_n"),
        F.try_sum("qty").alias("_u"),
        F.try_sum(F.try_multiply("qty", "price_cents")).alias("_t"),
        F.bool_or(F.try_multiply("qty", "price_cents").isNull()).alias("_big"),
        F.array_sort(F.collect_list(F.struct((F.col("pos") + 1).cast("int").alias("line_no"), "sku", "qty",
                                             "price_cents"))).alias("_lines"),
    )
    out = req.join(per_order, "seq", "left")
    too_large = F.col("_big") | F.col("_u").isNull() | F.col("_t").isNull()
    reason = F.when(F.coalesce(F.size("_items"), F.lit(0)) <= 0, "items required").otherwise(
        F.coalesce("_r", F.when(too_large, "order too large")))
    out = out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return out.select(
        *requests.columns, "accepted", "reason",
        F.when(F.col("accepted"), F.col("_n")).alias("line_count"),
        F.when(F.col("accepted"), F.col("_u")).alias("units"),
        F.when(F.col("accepted"), F.col("_t")).alias("total_cents"),
        F.when(F.col("accepted"), F.col("_lines")).alias("lines"),
    )


def orders_from_pricing(priced: DataFrame, created_at_col: str = "ts") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted priced requests as new PENDING orders and their numbered lines, plus rejects.

    Order ids are derived from (store_id, seq), so a rerun gives the same ids.
    An order is a guest order unless a customer id is given and the body's
    ``is_guest`` is false.
    """
    ok, v = J.with_parsed(priced.where("accepted"))
    cust = F.col("actor_id")
    guest = ~(cust.isNotNull() & F.coalesce(J.bool_value(v, "is_guest") == F.lit(False), F.lit(False)))
    oid = F.sha2(F.concat_ws("|", F.lit("order"), F.col("store_id"), F.col("seq").cast("string")), 256)
    orders = ok.select(
        "store_id", oid.alias("id"), cust.alias("customer_id"), guest.alias("is_guest"),
        "total_cents", F.lit(PENDING).alias("status"), F.col(created_at_col).alias("created_at"),
    )
    lines = ok.select("store_id", oid.alias("order_id"), F.inline("lines"))
    rejects = priced.where(~F.col("accepted")).select("seq", "store_id", "reason")
    return orders, lines, rejects


CART_OPS = ("cart_add", "cart_inc", "cart_dec", "cart_remove", "cart_clear")


def cart_totals(commands: DataFrame, catalog: DataFrame, stock: DataFrame) -> DataFrame:
    """Rebuild every cart from its events and price what it finally holds.

    Per (cart, sku) only events after the cart's last clear and the sku's last
    remove matter.  Add and inc count +1 when the sku is available in the
    cart's store (active, live qty > 0), dec counts −1 and a line cannot go
    below zero, so with running sum ``s`` the final quantity is
    ``s_last − min(0, min s)``: a window over one cart-sku's events, no
    per-cart state machine.  The cart's store is its last event's store.
    Columns: cart_id, store_id, line_count, units, total_cents, lines.
    """
    # An event without a cart id belongs to no cart.
    src, v = J.with_parsed(commands.where(F.col("op").isin(*CART_OPS) & F.col("target").isNotNull()))
    ev = src.select(
        "seq", "store_id", F.col("target").alias("cart_id"), "op", J.string_value(v, "sku").alias("sku"),
    )
    carts = ev.groupBy("cart_id").agg(F.max_by("store_id", "seq").alias("store_id"))
    last_clear = ev.where(F.col("op") == "cart_clear").groupBy("cart_id").agg(F.max("seq").alias("_clear"))
    last_remove = ev.where(F.col("op") == "cart_remove").groupBy("cart_id", "sku").agg(F.max("seq").alias("_rm"))
    avail = (
        catalog.where(F.col("is_active") == F.lit(True)).select("store_id", "sku", "price_cents")
        .join(stock.select("store_id", "sku", "qty"), ["store_id", "sku"], "left")
        .select("store_id", "sku", "price_cents", (F.coalesce("qty", F.lit(0)) > 0).alias("_avail"))
    )
    steps = (
        ev.where(F.col("op").isin("cart_add", "cart_inc", "cart_dec"))
        .drop("store_id")
        .join(carts, "cart_id")
        .join(last_clear, "cart_id", "left")
        .join(last_remove, ["cart_id", "sku"], "left")
        .where(F.col("seq") > F.greatest(F.coalesce("_clear", F.lit(-1)), F.coalesce("_rm", F.lit(-1))))
        .join(avail, ["store_id", "sku"], "left")
        .withColumn(
            "step",
            F.when(F.col("op") == "cart_dec", F.lit(-1))
            .when(F.coalesce("_avail", F.lit(False)), F.lit(1))
            .otherwise(F.lit(0)),
        )
    )
    w = Window.partitionBy("cart_id", "sku").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    walked = steps.withColumn("s", F.sum("step").over(w))
    final = (
        walked.groupBy("cart_id", "sku")
        .agg(
            (F.max_by("s", "seq") - F.least(F.lit(0), F.min("s"))).cast("bigint").alias("qty"),
            F.first("price_cents", ignorenulls=True).alias("price_cents"),
        )
        .where(F.col("qty") > 0)
    )
    per_cart = final.groupBy("cart_id").agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * F.col("price_cents")).cast("bigint").alias("total_cents"),
        F.array_sort(F.collect_list(F.struct("sku", "qty", "price_cents"))).alias("lines"),
    )
    empty = F.array().cast("array<struct<sku:string,qty:bigint,price_cents:bigint>>")
    return carts.join(per_cart, "cart_id", "left").select(
        "cart_id", "store_id",
        F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("total_cents", F.lit(0)).cast("bigint").alias("total_cents"),
        F.coalesce("lines", empty).alias("lines"),
    )


def category_sales_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Paid units and revenue per store, menu tab and UTC month of the order.

    Lines of paid orders are joined to their order's month (the join is on
    the order key, each line matching at most one order), then reduced with a
    partial aggregate per (store, tab, month).
    """
    paid = orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull()).select(
        "store_id", F.col("id").alias("order_id"), bucket_of("created_at", "month").alias("month")
    )
    return (
        lines.join(paid, ["store_id", "order_id"])
        .groupBy("store_id", category_of().alias("category"), "month")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum("qty").cast("bigint").alias("units"),
            F.sum(F.col("qty") * F.col("price_cents")).cast("bigint").alias("revenue_cents"),
        )
    )
