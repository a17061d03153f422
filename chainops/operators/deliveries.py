"""Deliveries from head office to the stores: what to send, and what is still on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.operators.fold import with_slices
from chainops.operators.replay import STORE_MAX_QTY

KEY = ["store_id", "sku"]


def replenishment(live: DataFrame, central: DataFrame, units: DataFrame, share_of_sales: float = 0.5) -> DataFrame:
    """What each store item needs, and what head office can send of it.

    ``units`` (store_id, sku, units) are those sold in a past period; a store should hold
    ``share_of_sales`` of them, rounded up, but no more than it may.  Where head office has
    less than all stores need, they share it in proportion: whole units first, then one
    more each for the largest fractions cut off, ties to the lowest store.  The window
    holds one sku's stores.  Columns: store_id, sku, need, hq_qty, send.
    """
    wanted = F.least(F.ceil(F.sum("units") * F.lit(share_of_sales)), F.lit(STORE_MAX_QTY))
    needs = live.select(*KEY, "qty", F.lit(0).cast("bigint").alias("units")).unionByName(
        units.select(*KEY, F.lit(0).cast("bigint").alias("qty"), "units")).groupBy(*KEY).agg(
        (wanted - F.sum("qty")).cast("bigint").alias("need")).where("need > 0")
    stock = central.select("sku", F.greatest("qty", F.lit(0)).alias("hq_qty"))
    needs = needs.join(stock, "sku", "left").na.fill(0, ["hq_qty"])
    of_sku = Window.partitionBy("sku")
    shared = needs.withColumn("total", F.sum("need").over(of_sku)).withColumns({
        "whole": F.when(F.col("hq_qty") >= F.col("total"), F.col("need")).otherwise(F.expr("need * hq_qty div total")),
        "cut": F.when(F.col("hq_qty") >= F.col("total"), 0).otherwise(F.expr("need * hq_qty % total"))})
    left = F.least("hq_qty", "total") - F.sum("whole").over(of_sku)
    place = F.row_number().over(of_sku.orderBy(F.desc("cut"), "store_id"))
    return shared.withColumn("send", F.col("whole") + (place <= left).cast("bigint")).select(*KEY, "need", "hq_qty", "send")


def in_transit(issues: DataFrame, decisions: DataFrame, opening: DataFrame) -> DataFrame:
    """Stock that head office issued and the store has not booked in yet, per (store_id, sku) with an issue.

    ``issues`` (store_id, sku, seq, qty, created_at) are movements; ``decisions`` come from the
    replay of store stock over ``opening``.  Each accepted request that raises a quantity
    books that rise against the oldest open issues; what exceeds them is dropped.

    So open stock rises with issues and falls with bookings, but never below zero: it is
    the sum of all changes less the lowest point (or zero) that this sum had before.  Sums
    and lowest points of slices of ``seq`` combine, so no window holds all rows of a
    busy item.  What is open belongs to the newest issues.
    """
    bookings = decisions.where("kind = 'decision' and accepted").select(*KEY, "seq", F.col("qty").alias("after"))
    events = issues.select(*KEY, "seq", "qty", "created_at").unionByName(
        bookings.join(issues.select(*KEY).distinct(), KEY, "left_semi"), allowMissingColumns=True)
    events = with_slices(events, "seq")
    earlier = Window.partitionBy(*KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*KEY, "_slice").orderBy("seq")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)

    starts = events.groupBy(*KEY, "_slice").agg(F.max_by("after", F.when(F.col("after").isNotNull(), F.col("seq"))).alias("closing"))
    starts = starts.withColumn("found", F.last("closing", ignorenulls=True).over(earlier)).join(
        opening.select(*KEY, F.col("qty").alias("stored")), KEY, "left").select(
        *KEY, "_slice", F.coalesce("found", "stored", F.lit(0)).alias("start"))
    before = F.coalesce(F.last("after", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)), "start")
    moves = events.join(starts, [*KEY, "_slice"]).withColumn("before", before).withColumn(
        "change", F.coalesce("qty", -F.greatest(F.col("after") - F.col("before"), F.lit(0)))).withColumns({
            "level": F.sum("change").over(so_far), "issued_so_far": F.coalesce(F.sum("qty").over(so_far), F.lit(0))})

    slices = moves.groupBy(*KEY, "_slice").agg(F.sum("change").alias("change"), F.min("level").alias("lowest"), F.coalesce(F.sum("qty"), F.lit(0)).alias("own"))
    slices = slices.withColumns({"base": F.coalesce(F.sum("change").over(earlier), F.lit(0)),
                                 "issued_before": F.coalesce(F.sum("own").over(earlier), F.lit(0))})
    sums = slices.groupBy(*KEY).agg(
        F.sum("own").alias("issued"), (F.sum("change") - F.least(F.lit(0), F.min(F.col("base") + F.col("lowest")))).alias("open_units"))
    is_open = F.col("issued_before") + F.col("issued_so_far") > F.col("issued") - F.col("open_units")
    return (moves.where("qty is not null").select(*KEY, "_slice", "seq", "created_at", "issued_so_far")
            .join(slices.select(*KEY, "_slice", "issued_before"), [*KEY, "_slice"]).join(sums, KEY)
            .groupBy(*KEY, "issued", "open_units").agg(
                F.count_if(is_open).alias("open_issues"), F.min_by("created_at", F.when(is_open, F.col("seq"))).alias("open_since"))
            .select(*KEY, "issued", (F.col("issued") - F.col("open_units")).alias("booked"), "open_units", "open_issues", "open_since"))
