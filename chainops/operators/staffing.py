"""Proposals for shifts that nobody is assigned to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.operators.fold import ordered_fold
from chainops.operators.workforce import broken_rule, held_shifts
from chainops.sources.tables import publish

#: People that a shift asks first; each further round asks so many times more.
ASKED = 32


def _choose(rows: Iterator[tuple]) -> Iterator[dict]:
    """Give each shift the first of its free people who isn't proposed for an overlapping one."""
    date, filled, taken = None, None, {}
    for r in rows:
        if r.date != date:
            date, taken = r.date, {}
        if r.shift_id != filled and all(end <= r.start_sec or start >= r.end_sec for start, end in taken.get(r.user_id, ())):
            filled = r.shift_id
            taken.setdefault(r.user_id, []).append((r.start_sec, r.end_sec))
            yield {"shift_id": r.shift_id, "user_id": r.user_id, "date": r.date, "from": r.start_sec, "to": r.end_sec}


def _busy(to_fill: DataFrame, crews: DataFrame, held: DataFrame) -> DataFrame:
    """``shift_id, busy``: how many of the crew hold a shift that overlaps the open one.

    People are counted, not listed.  Of a person's shifts of a day only those matter that no other
    covers; in order of their start they also end in order, so those that overlap an open shift
    follow each other.  Their number less that of neighbours among them is 1.
    """
    earlier = Window.partitionBy("user_id", "date").orderBy("from", F.desc("to")).rowsBetween(Window.unboundedPreceding, -1)
    outer = held.withColumn("before", F.max("to").over(earlier)).where("before is null or to > before")
    counted = outer.select("user_id", "date", "from", F.explode(F.array(
        F.struct("to", F.lit(1).alias("n")), F.struct(F.col("before").alias("to"), F.lit(-1).alias("n")))).alias("s")).where("s.to is not null")
    times = counted.join(crews.hint("merge"), "user_id").groupBy("store_id", "fills", "date", "from", "s.to").agg(F.sum("s.n").alias("n"))
    return to_fill.join(times.hint("merge"), ["store_id", "fills", "date"]).where("to > start_sec and from < end_sec").groupBy("shift_id").agg(F.sum("n").alias("busy"))


def fill_open_shifts(shifts: DataFrame, assignments: DataFrame, users: DataFrame, since: dt.date) -> DataFrame:
    """A person for every valid shift from ``since`` on that has no assignment, nobody twice at a time.

    Candidates have worked in the store, may fill the role, and hold no overlapping
    shift.  A shift stays without a person only if each candidate is proposed for one
    that overlaps it.  A store's people stand in a circle; each shift starts at a place of
    its own and asks a few of them, and only shifts that found nobody ask further, up to
    everybody.  Only shifts of one day can overlap, so days are decided in parallel.
    Shifts that end first choose first, which leaves people free for later ones; places and whom
    they take follow hashes, so work is spread and reruns agree.  Work tables go to the shared work folder.
    Columns: shift_id, store_id, date, candidates, user_id.
    """
    spark = shifts.sparkSession
    role = F.when(F.col("role_required") == "staff", "staff").otherwise("other")
    to_fill = shifts.where((F.col("date") >= F.lit(since)) & broken_rule().isNull()).join(
        assignments.select(F.col("shift_id").alias("id")).hint("merge"), "id", "left_anti").select(
        F.col("id").alias("shift_id"), "store_id", "date", "start_sec", "end_sec", role.alias("fills")).dropDuplicates(["shift_id"])
    fills = F.when(F.col("role") == "manager", F.array(F.lit("staff"), F.lit("other"))).when(F.col("role") == "staff", F.array(F.lit("staff")))
    people = users.select(F.col("id").alias("user_id"), F.explode(fills).alias("fills")).distinct()
    known = assignments.join(shifts.select(F.col("id").alias("shift_id"), "store_id").hint("merge"), "shift_id").select("user_id", "store_id").distinct()
    circle = Window.partitionBy("store_id", "fills").orderBy(F.xxhash64("user_id"), "user_id")
    held = held_shifts(assignments, shifts.hint("merge")).where(F.col("date") >= F.lit(since)).select("user_id", "date", F.col("start_sec").alias("from"), F.col("end_sec").alias("to"))
    made = publish(spark, "staffing", {
        "crews": known.join(people.hint("merge"), "user_id").withColumn("place", F.row_number().over(circle) - 1),
        "held": held.where("from is not null and to is not null"), "to_fill": to_fill})
    crews, held = made["crews"], made["held"]
    size = crews.groupBy("store_id", "fills").agg(F.count("*").alias("people"))
    to_fill = publish(spark, "staffing", {"to_fill": made["to_fill"].join(size, ["store_id", "fills"], "left").join(
        _busy(made["to_fill"], crews, held).hint("merge"), "shift_id", "left").withColumn(
        "candidates", F.coalesce("people", F.lit(0)) - F.coalesce("busy", F.lit(0)))})["to_fill"]

    left, asked, upto, proposed = to_fill.where("candidates > 0"), 0, ASKED, None
    while proposed is None or not left.isEmpty():
        turns = left.withColumn("turn", F.explode(F.sequence(F.lit(asked), F.least("people", F.lit(upto)).cast("int") - 1)))
        asks = turns.withColumn("place", F.pmod(F.xxhash64("shift_id") % F.col("people") + F.col("turn"), "people").cast("int")).join(
            crews.hint("merge"), ["store_id", "fills", "place"])
        clash = (asks["user_id"] == held["user_id"]) & (asks["date"] == held["date"]) & (held["to"] > asks["start_sec"]) & (held["from"] < asks["end_sec"])
        free = asks.join(held.hint("merge"), clash, "left_anti").select(
            "date", "shift_id", "start_sec", "end_sec", F.xxhash64("user_id", "shift_id").alias("turn"), "user_id")
        found = publish(spark, "staffing", {"found": ordered_fold(
            free, ["date"], ["end_sec", "shift_id", "turn", "user_id"], _choose, "shift_id string, user_id string, date date, from int, to int")})["found"]
        proposed, held = found if proposed is None else proposed.union(found), held.union(found.select(held.columns))
        left = left.join(found.select("shift_id").hint("merge"), "shift_id", "left_anti").where(F.col("people") > upto)
        asked, upto = upto, upto * ASKED
    return to_fill.join(proposed.select("shift_id", "user_id").hint("merge"), "shift_id", "left").select("shift_id", "store_id", "date", "candidates", "user_id")
