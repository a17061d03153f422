"""Properties that must hold between operators, on real tables and on generated request sequences."""
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainops.functions.time import utc
from chainops.operators import sales, stock, workforce
from chainops.plans import stock as stock_plans
from chainops.plans import workforce as workforce_plans
from chainops.sources.tables import read_table


def test_store_grid_sums_to_overall_report(spark, sf_dir):
    central = read_table(spark, sf_dir, "central_orders")
    start, end = utc(2024, 1, 1), utc(2025, 6, 30, 23, 59, 59, 999999)
    grid = sales.sales_by_store(central, "week", start, end).groupBy("bucket").agg(
        F.sum("orders").alias("o"), F.sum("revenue_cents").alias("r"))
    overall = sales.sales_report(central, "week", start, end)
    got = {r.bucket: (r.o, r.r) for r in grid.collect()}
    assert got == {r.bucket: (r.orders, r.revenue_cents) for r in overall.collect()}


def test_drift_is_zero_after_reset(spark, sf_dir):
    live = read_table(spark, sf_dir, "live_stock")
    reset = stock.mirror_reset(stock_plans.stock_mirror(spark, sf_dir), live, stock_plans.RESET_STORES)
    drift = stock.stock_drift(reset, live).where(F.col("store_id").isin(stock_plans.RESET_STORES))
    assert drift.where(F.col("drift") != 0).count() == 0


def test_accepted_assignments_never_overlap(spark, sf_dir):
    decisions = workforce_plans.assign_shifts_replay(spark, sf_dir)
    shifts = read_table(spark, sf_dir, "shifts")
    accepted = workforce.accepted_assignments(decisions).select("shift_id", "user_id")
    held = read_table(spark, sf_dir, "shift_assignments").select("shift_id", "user_id")
    new = accepted.join(shifts.select(F.col("id").alias("shift_id"), "date", "start_sec", "end_sec"), "shift_id")
    old = held.join(shifts.select(F.col("id").alias("shift_id"), F.col("date"), F.col("start_sec").alias("s2"),
                                  F.col("end_sec").alias("e2")), "shift_id").withColumnRenamed("shift_id", "held")
    clash = new.join(old, ["user_id", "date"]).where((F.col("e2") > F.col("start_sec")) & (F.col("s2") < F.col("end_sec")))
    assert clash.count() == 0
    a = new.alias("a")
    b = new.alias("b")
    pair = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.date") == F.col("b.date"))
                  & (F.col("a.shift_id") < F.col("b.shift_id")))
    assert pair.where((F.col("a.end_sec") > F.col("b.start_sec")) & (F.col("a.start_sec") < F.col("b.end_sec"))).count() == 0


step = st.tuples(st.sampled_from(["stock_set", "stock_adjust"]), st.integers(-1200, 1200),
                 st.sampled_from(["A", "B"]))


hq_step = st.one_of(
    st.tuples(st.just("hq_set"), st.integers(-5, 50), st.none()),
    st.tuples(st.just("hq_adjust"), st.integers(-60, 60), st.none()),
    st.tuples(st.just("hq_issue"), st.integers(-1, 40), st.none()),
    st.tuples(st.just("hq_active"), st.none(), st.booleans()),
    st.tuples(st.just("hq_create"), st.integers(0, 30), st.booleans()),
)
