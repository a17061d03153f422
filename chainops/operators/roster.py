"""Roster requests in arrival order: shifts made, edited and removed, people assigned and taken off."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.operators.fold import ordered_fold
from chainops.operators.workforce import DEFAULT_ROLE, DEFAULT_STORE, LATEST_SEC, QUARTER_MINUTES, broken_rule

_FIELDS = ("store_id", "date", "start_sec", "end_sec", "role_required", "note")
_SHIFT = "store_id string, date date, start_sec int, end_sec int, role_required string, note string"
_DECISION = "seq bigint, op string, accepted boolean, reason string, removed bigint"


def created_shifts(requests: DataFrame) -> DataFrame:
    """Decisions on requests for new shifts, which depend on no other request."""
    asked = requests.where("op = 'shift_create'").withColumns(
        {"store_id": F.coalesce("store_id", F.lit(DEFAULT_STORE)), "role_required": F.coalesce("role", F.lit(DEFAULT_ROLE))})
    asked = asked.withColumn("reason", F.when(F.expr("date is null or start_sec is null or end_sec is null"), "missing_field").otherwise(broken_rule()))
    ok = F.col("reason").isNull()
    return asked.select("seq", "op", ok.alias("accepted"), "reason", F.lit(None).cast("bigint").alias("removed"),
                        F.when(ok, F.sha2(F.concat(F.lit("shift|"), F.col("seq").cast("string")), 256)).alias("shift_id"),
                        *[F.when(ok, F.col(c)).alias(c) for c in _FIELDS])


def _edit_error(r, start: int, end: int) -> str | None:
    if any(t is not None and t // 60 % QUARTER_MINUTES for t in (r.start_sec, r.end_sec)):
        return "not_quarter_hour"
    if end <= start:
        return "end_not_after_start"
    return "start_after_22" if start > LATEST_SEC else "end_after_22" if end > LATEST_SEC else None


def _shift_step(rows_: Iterator[tuple]) -> Iterator[dict]:
    shift_id = now = None
    for r in rows_:
        if r.shift_id != shift_id:
            shift_id, now = r.shift_id, None
        if r.kind == 0:
            now = {c: getattr(r, c) for c in _FIELDS}
            continue
        out = {"seq": r.seq, "op": r.op, "shift_id": shift_id}
        if r.op == "shift_delete":
            yield out | {"accepted": True, "removed": int(now is not None)}
            now = None
            continue
        reason = "not_found"
        if now is not None:
            merged = {c: v if (v := getattr(r, c)) is not None else now[c] for c in _FIELDS}
            reason = _edit_error(r, merged["start_sec"], merged["end_sec"])
            now = now if reason else merged
        yield out | {"accepted": reason is None, "reason": reason} | ({} if reason else now)


def changed_shifts(shifts: DataFrame, requests: DataFrame) -> DataFrame:
    """Decisions on edits and removals of shifts: one fold per shift, with the shift as each accepted edit left it."""
    key = F.coalesce("shift_id", F.concat(F.lit("\0"), F.col("seq").cast("string")))  # no shift named: a key of its own
    asked = requests.where("op in ('shift_edit', 'shift_delete')").withColumn("shift_id", key).withColumnRenamed("role", "role_required")
    opening = shifts.withColumnRenamed("id", "shift_id").join(asked.select("shift_id").distinct(), "shift_id", "left_semi")
    rows = opening.select("shift_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("op"), *_FIELDS)
    return ordered_fold(rows.unionByName(asked.select("shift_id", F.lit(1).alias("kind"), "seq", "op", *_FIELDS)),
                        ["shift_id"], ["kind", "seq"], _shift_step, f"{_DECISION}, shift_id string, {_SHIFT}")


def _person_step(rows_: Iterator[tuple]) -> Iterator[dict]:
    def closing():
        for shift_id, made in added.items():
            yield from ({"kind": "added", "seq": seq, "user_id": user, "shift_id": shift_id} for seq in made)

    user, known, times, held, added = None, False, {}, {}, {}
    for r in rows_:
        if r.user_id != user:
            yield from closing()
            user, known, times, held, added = r.user_id, False, {}, {}, {}
        if r.op == "user":
            known = True
        elif r.op == "held":
            held[r.shift_id] = r.seq  # how many assignments the person has to that shift
        elif r.op == "shift_edit":
            times[r.shift_id] = r.date, r.start_sec, r.end_sec
        elif r.op == "shift_delete":
            for state in (times, held, added):
                state.pop(r.shift_id, None)
        else:
            reason = removed = None
            if r.op == "user_delete":
                removed, known, held, added = int(known), False, {}, {}
            elif r.op == "unassign":
                if r.shift_id in held:
                    yield {"kind": "dropped", "user_id": user, "shift_id": r.shift_id}
                removed = held.pop(r.shift_id, 0) + len(added.pop(r.shift_id, ()))
            elif r.shift_id not in times:
                reason = "shift_not_found"
            elif not known:
                reason = "user_not_found"
            else:
                date, start, end = times[r.shift_id]
                mine = (times[s] for s in (*held, *added) if s in times)
                if any(d == date and e > start and s < end for d, s, e in mine):
                    reason = "overlap"
                else:
                    added.setdefault(r.shift_id, []).append(r.seq)
            yield {"kind": "decision", "seq": r.seq, "op": r.op, "accepted": reason is None, "reason": reason, "removed": removed}
    yield from closing()


def changed_people(shifts: DataFrame, assignments: DataFrame, users: DataFrame, requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Decisions on assignments and on removals of people: one fold per person.

    ``changes`` is the written result of :func:`changed_shifts`.  A person's fold also sees,
    in order, the changes of each shift that the person holds or is asked for, so overlaps
    are judged by the times of that moment.  Rows by ``kind``: 'decision', 'added' (an
    assignment that is left at the end, by its request's seq) and 'dropped' (opening
    assignments of that person to that shift were taken off).
    """
    key = F.coalesce("user_id", F.concat(F.lit("\0"), F.col("seq").cast("string")))
    asked = requests.where("op in ('assign', 'unassign', 'user_delete')").select(key.alias("user_id"), "shift_id", "seq", "op")
    people = asked.select("user_id").distinct()
    held = assignments.where("shift_id is not null").join(people, "user_id", "left_semi").groupBy("user_id", "shift_id").agg(F.count("*").alias("seq"))
    related = held.select("user_id", "shift_id").union(asked.where("op = 'assign' and shift_id is not null").select("user_id", "shift_id")).distinct()
    when = ["date", "start_sec", "end_sec"]
    first = related.join(shifts.select(F.col("id").alias("shift_id"), *when), "shift_id").select(
        "user_id", "shift_id", F.lit(0).alias("kind"), F.lit(-1).cast("bigint").alias("seq"), F.lit("shift_edit").alias("op"), *when)
    later = related.join(changes.where("accepted").select("shift_id", "seq", "op", *when), "shift_id").withColumn("kind", F.lit(1))
    known = users.select(F.col("id").alias("user_id")).join(people, "user_id", "left_semi").withColumns({"kind": F.lit(0), "op": F.lit("user")})
    rows = first.unionByName(later).unionByName(held.withColumns({"kind": F.lit(0), "op": F.lit("held")}), True).unionByName(
        known, True).unionByName(asked.withColumn("kind", F.lit(1)), True)
    return ordered_fold(rows, ["user_id"], ["kind", "seq"], _person_step, f"kind string, {_DECISION}, user_id string, shift_id string")


def next_shifts(shifts: DataFrame, requests: DataFrame, created: DataFrame, changes: DataFrame) -> DataFrame:
    """The shifts table after all requests."""
    last = changes.where("accepted").groupBy(F.col("shift_id").alias("id")).agg(F.max_by(F.struct("op", *_FIELDS), "seq").alias("n"))
    kept = shifts.join(last, "id", "left").where("n is null or n.op = 'shift_edit'").select(
        "id", *[F.when(F.col("n").isNull(), F.col(c)).otherwise(F.col(f"n.{c}")).alias(c) for c in _FIELDS], "created_at")
    new = created.where("accepted").join(requests.select("seq", "ts"), "seq")
    return kept.unionByName(new.select(F.col("shift_id").alias("id"), *_FIELDS, F.col("ts").alias("created_at")))


def next_assignments(assignments: DataFrame, requests: DataFrame, people: DataFrame) -> DataFrame:
    """The assignments table after all requests; ids of new rows are derived from the request."""
    kept = assignments.join(people.where("kind = 'dropped'").select("user_id", "shift_id"), ["user_id", "shift_id"], "left_anti")
    kept = kept.join(requests.where("op = 'shift_delete'").select("shift_id"), "shift_id", "left_anti").join(
        requests.where("op = 'user_delete'").select("user_id"), "user_id", "left_anti")
    new = people.where("kind = 'added'").join(requests.select("seq", "ts"), "seq").select(
        F.sha2(F.concat(F.lit("assign|"), F.col("seq").cast("string")), 256).alias("id"), "shift_id", "user_id", F.col("ts").alias("created_at"))
    return kept.select("id", "shift_id", "user_id", "created_at").unionByName(new)
