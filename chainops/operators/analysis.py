"""Reports that bring several tables together: staffing, baskets, stock-outs, carts, forecasts and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.functions.time import MICROS_PER_DAY, ts_lit, utc_date
from chainops.operators.orders import CART_OPS, PAID, cart_totals
from chainops.operators.replay import hq_stock_result

MICROS_PER_HOUR = 3_600_000_000
#: Days after which a sale counts half as much in the forecast.
HALF_LIFE_DAYS = 120


def sales_per_staff_hour(orders: DataFrame, shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Paid sales per scheduled staff hour for every store and UTC day with a sale or an assignment.

    Sales and hours are stacked and summed in one aggregation, which keeps days that only one of them has.
    """
    sales = orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull()).select(
        "store_id", utc_date("created_at").alias("day"), F.lit(1).alias("n"), "total_cents", F.lit(0).alias("sec"))
    hours = assignments.select("shift_id").join(shifts, F.col("shift_id") == F.col("id")).select(
        "store_id", F.col("date").alias("day"), F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("total_cents"),
        (F.col("end_sec") - F.col("start_sec")).alias("sec"))
    return sales.unionByName(hours).groupBy("store_id", "day").agg(
        F.sum("n").alias("orders"), F.sum("total_cents").alias("revenue_cents"), (F.sum("sec") / 3600.0).alias("staff_hours"),
    ).withColumn("cents_per_hour", F.when(F.col("staff_hours") > 0, F.col("revenue_cents") / F.col("staff_hours")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first month bought again in every later month, and for how much.

    Orders are reduced to one row per customer and month before anything else, so the window
    that finds a customer's first month holds a few rows each.  Each cohort's months
    are filled up to the latest month of any order.
    """
    bought = orders.where((F.col("status") == PAID) & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    months = bought.groupBy("customer_id", F.trunc(utc_date("created_at"), "month").alias("month")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("total_cents"), F.lit(0)).alias("revenue_cents"))
    cells = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))).groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("revenue_cents").alias("revenue_cents"))
    cohorts = cells.groupBy("cohort").agg(
        F.max("month").alias("last"), F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).alias("customers"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "orders", "revenue_cents")))).alias("found"))
    last = F.max("last").over(Window.partitionBy())  # one row per month of first orders
    grid = cohorts.withColumn("last", last).select(
        "cohort", "customers", "found", F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month"))
    cell = F.try_element_at("found", F.col("month"))
    return grid.select("cohort", "month", "customers", *[F.coalesce(cell[c], F.lit(0)).alias(c) for c in ("active", "orders", "revenue_cents")]).withColumn(
        "retention", F.col("active") / F.col("customers"))


def items_bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of skus that share a paid order, and how much more often than chance (lift).

    Pairs arise within one order only; both sides of the join use the same shuffle by order.
    """
    paid = orders.where(F.col("status") == PAID).select("store_id", F.col("id").alias("order_id"))
    items = lines.select("store_id", "order_id", "sku").join(paid, ["store_id", "order_id"], "left_semi").distinct()
    sold = items.groupBy("sku").agg(F.count("*").alias("n"))
    other = items.withColumnRenamed("sku", "sku_b")
    pairs = (items.withColumnRenamed("sku", "sku_a").join(other, ["store_id", "order_id"]).where("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets")))
    total = items.select("store_id", "order_id").distinct().agg(F.count("*")).scalar()
    return (pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a")
            .join(sold.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b")
            .select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def stockout_hours(snapshots: DataFrame) -> DataFrame:
    """How long and how often each store item was out of stock.

    A quantity holds from its snapshot to the key's next one, the last until the newest
    snapshot of all.  Of several quantities at one instant the largest counts.  One
    shuffle by (store, sku) serves the windows and both aggregations.
    """
    end = F.unix_micros(snapshots.agg(F.max("snapshot_ts")).scalar())
    key = ["store_id", "sku"]
    at = snapshots.groupBy(*key, F.unix_micros("snapshot_ts").alias("at")).agg((F.max("qty") <= 0).alias("out"))
    w = Window.partitionBy(*key).orderBy("at")
    spans = at.select(*key, "at", "out", (F.coalesce(F.lead("at").over(w), end) - F.col("at")).alias("held"),
                      (F.col("out") & ~F.coalesce(F.lag("out").over(w), F.lit(False))).cast("int").alias("begins"))
    stretches = spans.withColumn("stretch", F.sum("begins").over(w)).groupBy(*key, "stretch").agg(
        F.sum("held").alias("held"), F.sum(F.when(F.col("out"), F.col("held")).otherwise(0)).alias("out"),
        F.max("begins").alias("begins"), F.max(F.struct("at", "out")).alias("last"))
    return stretches.groupBy(*key).agg(
        (F.sum("held") / MICROS_PER_HOUR).alias("observed_hours"), (F.sum("out") / MICROS_PER_HOUR).alias("out_hours"),
        F.sum("begins").cast("bigint").alias("outages"), (F.max("out") / MICROS_PER_HOUR).alias("longest_hours"),
        F.max("last")["out"].alias("out_now"))


def cart_abandonment(commands: DataFrame, catalog: DataFrame, stock: DataFrame) -> DataFrame:
    """Per store and day of leaving: filled carts, and those that no order request of the same person followed.

    A day after leaving ends on the next UTC day.  So a cart was followed if the person's
    last request of the same day came at or after it, or the first of the next day came
    within 24 hours: two joins on one row per person and day, however many requests there were.
    """
    events = commands.where(F.col("op").isin(*CART_OPS) & F.col("target").isNotNull())
    left = events.groupBy(F.col("target").alias("cart_id")).agg(
        F.unix_micros(F.max_by("ts", "seq")).alias("at"),
        F.max_by("actor_id", F.when(F.col("actor_id").isNotNull(), F.col("seq"))).alias("actor"))
    carts = cart_totals(commands, catalog, stock).where("line_count > 0").select("cart_id", "store_id", "total_cents")
    carts = carts.join(left, "cart_id").withColumn("day", utc_date(F.timestamp_micros("at")))
    requests = commands.where((F.col("op") == "order_create") & F.col("actor_id").isNotNull()).groupBy(
        F.col("actor_id").alias("actor"), utc_date("ts").alias("day")).agg(
        F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("ts")).alias("last"))
    same_day = requests.select("actor", "day", "last")
    next_day = requests.select("actor", F.date_sub("day", 1).alias("day"), "first")
    followed = F.coalesce(F.col("last") >= F.col("at"), F.lit(False)) | F.coalesce(
        F.col("first") <= F.col("at") + MICROS_PER_DAY, F.lit(False))
    lost = F.col("actor").isNotNull() & ~followed
    return carts.join(same_day, ["actor", "day"], "left").join(next_day, ["actor", "day"], "left").groupBy("store_id", "day").agg(
        F.count("*").alias("carts"), F.count_if(F.col("actor").isNull()).alias("untraced"), F.count_if(lost).alias("abandoned"),
        F.sum(F.when(lost, F.col("total_cents")).otherwise(0)).alias("abandoned_cents"))


def stock_movements_balance(opening: DataFrame, requests: DataFrame, folded: DataFrame, closing: DataFrame) -> DataFrame:
    """Opening head-office stock plus accepted movements against the stock stored later, per sku.

    ``folded`` is the head-office replay of ``requests``; it is read twice, so pass a written
    table.  What the replayed quantity holds beyond adjustments and issues came from sets.
    """
    moved = folded.where("kind = 'decision' and accepted").select("seq", "sku", "op").join(requests.select("seq", "value"), "seq")
    sums = moved.groupBy("sku").agg(F.sum(F.when(F.col("op") == "hq_adjust", F.col("value"))).alias("adjusted"),
                                    F.sum(F.when(F.col("op") == "hq_issue", F.col("value"))).alias("issued"))
    skus = (hq_stock_result(folded).select("sku", F.col("qty").alias("implied_qty"))
            .join(opening.select("sku", F.col("qty").alias("opening_qty")), "sku", "left").join(sums, "sku", "left")
            .join(closing.select("sku", F.col("qty").alias("stored_qty")), "sku", "full_outer")).na.fill(0)
    return skus.select(
        "sku", "opening_qty", F.expr("implied_qty - opening_qty - adjusted + issued").alias("set_change"), "adjusted", "issued",
        "implied_qty", "stored_qty", F.expr("stored_qty - implied_qty").alias("drift"))


def legacy_audit(legacy: DataFrame, central: DataFrame, mirror: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of the legacy stock table and menu that today's tables lack ('missing') or contradict ('differs').

    Stock of a location that is neither head office nor a store has 'no_target'.
    """
    today = central.select(F.lit("central").alias("place"), "sku", F.col("qty").alias("now")).unionByName(
        mirror.where(F.col("store_id").startswith("store-")).select(F.col("store_id").alias("place"), "sku", F.col("qty").alias("now")))
    stock = legacy.where("source = 'stock'").withColumn("place", F.coalesce("location", F.lit("central")))
    stock = stock.join(today.withColumn("known", F.lit(True)), ["place", "sku"], "left").withColumn(
        "issue", F.when((F.col("place") != "central") & ~F.col("place").startswith("store-"), "no_target")
        .when(F.col("known").isNull(), "missing").when(~F.coalesce(F.col("qty") == F.col("now"), F.lit(False)), "differs"))
    entry = ["sku", "name", "price_cents", "is_active"]
    items = catalog.select(*entry).na.fill(False, ["is_active"])
    menu = legacy.where("source = 'menu'").na.fill(False, ["is_active"]).join(
        items.select("sku").distinct().withColumn("known", F.lit(True)), "sku", "left").join(
        items.distinct().withColumn("same", F.lit(True)), entry, "left").withColumn(
        "issue", F.when(F.col("known").isNull(), "missing").when(F.col("same").isNull(), "differs")).withColumn(
        "location", F.lit(None).cast("string"))
    shown = ["source", F.col("id").alias("ref"), "sku", "location", "issue"]
    return stock.select(*shown).unionByName(menu.select(*shown)).where("issue is not null")


def demand_forecast(orders: DataFrame, lines: DataFrame, start: dt.datetime, cut: dt.datetime, days: int = 7) -> DataFrame:
    """Units of each sku expected over all stores in the ``days`` after ``cut``, beside those sold.

    The forecast is the weighted daily mean of the sales from ``start`` to ``cut``, where a
    sale counts half as much every ``HALF_LIFE_DAYS``: it follows trends and new items, yet
    rests on enough weeks to be steady.  Whole weeks need no weekday pattern.
    """
    end = cut + dt.timedelta(days=days)
    paid = orders.where((F.col("status") == PAID) & (F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
    cut_us = int(cut.timestamp()) * 1_000_000
    age = F.floor((F.lit(cut_us - 1) - F.unix_micros("created_at")) / MICROS_PER_DAY)  # whole days before the cut; negative after it
    sold = lines.select("store_id", "order_id", "sku", "qty").join(
        paid.select("store_id", F.col("id").alias("order_id"), age.alias("age")), ["store_id", "order_id"])
    known, weight = F.col("age") >= 0, F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    total = sum(0.5 ** (day / HALF_LIFE_DAYS) for day in range((cut - start).days))
    return sold.groupBy("sku").agg(
        F.greatest(F.lit(0.0), F.sum(F.when(known, F.col("qty") * weight)) * days / total).alias("forecast_units"),
        F.coalesce(F.sum(F.when(~known, F.col("qty"))), F.lit(0)).alias("actual_units"),
        F.count_if(known).alias("n")).where("n > 0").drop("n")
