"""People and rosters: users, roles, request screening and shifts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.functions.limits import row_limit, row_offset
from chainops.functions import json as J
from chainops.functions.text import contains_ci
from chainops.operators.fold import ordered_fold

ROLES = ("manager", "staff", "customer")
# Operations that need a signed-in manager, and those that need staff or a manager.
MANAGER_OPS = ("refund", "item_upsert", "item_patch")
STAFF_OPS = ("stock_set", "stock_adjust")
# Scheduling rules: shift times are on quarter hours and end by 22:00.
QUARTER_MINUTES = 15
LATEST_SEC = 22 * 3600


# ---------------------------------------------------------------- users and roles

def authorize_commands(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Screen requests against the role their operation needs.

    Refunds and catalog edits need a manager; store stock set and adjust need
    staff or a manager; everything else is open, even without a signed-in
    actor.  The actor's role comes from one equi-join on the user id; the
    rule itself is a column expression, not a lookup join.
    Columns: the command's columns, actor_role, allowed, reason
    ('unauthenticated' or 'forbidden', null when allowed).
    """
    roles = users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"))
    op, role = F.col("op"), F.col("actor_role")
    needs = op.isin(*MANAGER_OPS) | op.isin(*STAFF_OPS)
    ok_role = F.when(op.isin(*MANAGER_OPS), role == "manager").when(
        op.isin(*STAFF_OPS), role.isin("staff", "manager")
    )
    reason = F.when(needs & role.isNull(), "unauthenticated").when(needs & ~F.coalesce(ok_role, F.lit(False)),
                                                                     "forbidden")
    return (
        commands.join(roles, "actor_id", "left")
        .withColumn("reason", reason)
        .withColumn("allowed", F.col("reason").isNull())
    )


def user_summary(users: DataFrame) -> DataFrame:
    """Total users and the count of each role, in one pass; zeros kept, one row even when empty."""
    return users.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("role") == "manager").alias("managers"),
        F.count_if(F.col("role") == "staff").alias("staff"),
        F.count_if(F.col("role") == "customer").alias("customers"),
    ).select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total", "managers", "staff", "customers")])


def latest_users(users: DataFrame, limit: int = 50, contains: str | None = None) -> DataFrame:
    """Newest users whose email contains a literal, case-blind text.

    The whole table is filtered before the top-k, which runs per task and
    merges on one task.
    """
    limit = row_limit(limit)
    rows_ = users.where(contains_ci("email", contains)) if contains else users
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = rows_.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "email", "role", "created_at"
    )


def apply_user_changes(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply registrations and role patches in arrival order, keeping emails unique.

    A registration needs a non-empty email string that no existing user and
    no earlier accepted registration has (exact text); it always creates a
    customer.  A patch's role that is null, '' or absent is ignored; any other
    role outside the three refuses; an unknown user refuses; otherwise the
    latest accepted role wins.  Returns (next_users, decisions, rejects).
    New user ids are derived from the email, so a rerun gives the same ids.
    """
    cmds, v = J.with_parsed(commands.where(F.col("op").isin("user_register", "user_patch")))
    reg = cmds.where(F.col("op") == "user_register").select("seq", J.string_value(v, "email").alias("email"))
    taken = users.select("email").distinct()
    valid = reg.where(F.col("email").isNotNull() & (F.col("email") != ""))
    fresh = valid.join(taken, "email", "left_anti")
    first = fresh.groupBy("email").agg(F.min("seq").alias("seq")).withColumn("_first", F.lit(True))
    reg_dec = (
        reg.join(first, ["email", "seq"], "left")
        .join(taken.withColumn("_taken", F.lit(True)), "email", "left")
        .select(
            "seq",
            F.lit("user_register").alias("op"),
            F.when(F.col("email").isNull() | (F.col("email") == ""), "invalid email")
            .when(F.col("_taken") | F.col("_first").isNull(), "email taken")
            .alias("reason"),
        )
    )
    new_users = first.select(
        F.sha2(F.concat(F.lit("user|"), F.col("email")), 256).alias("id"),
        "email", F.lit("customer").alias("role"), F.lit(None).cast("timestamp").alias("created_at"),
    )

    patch = cmds.where(F.col("op") == "user_patch").select(
        "seq", F.col("target").alias("id"),
        J.json_type(v, "role").alias("_t"), J.string_value(v, "role").alias("role"),
    )
    ignored = F.col("_t").isNull() | (F.col("_t") == "VOID") | ((F.col("_t") == "STRING") & (F.col("role") == ""))
    known = users.select("id", F.lit(True).alias("_known"))
    patch = patch.join(known, "id", "left").withColumn(
        "reason",
        F.when(ignored, F.lit(None))
        .when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "invalid role")
        .when(F.col("_known").isNull(), "user not found"),
    )
    setting = patch.where(F.col("reason").isNull() & ~ignored)
    last_role = setting.groupBy("id").agg(F.max_by("role", "seq").alias("_new_role"))
    patched = (
        users.join(last_role, "id", "left")
        .withColumn("role", F.coalesce("_new_role", "role"))
        .drop("_new_role")
        .select("id", "email", "role", "created_at")
    )
    next_users = patched.withColumn("is_new", F.lit(False)).unionByName(new_users.withColumn("is_new", F.lit(True)))
    decisions = reg_dec.unionByName(patch.select("seq", F.lit("user_patch").alias("op"), "reason")).withColumn(
        "accepted", F.col("reason").isNull()
    )
    rejects = decisions.where(~F.col("accepted"))
    return next_users, decisions, rejects


# ---------------------------------------------------------------- shifts

def _quarter_ok(sec: str):
    return (F.floor(F.col(sec) / 60) % QUARTER_MINUTES) == 0


def broken_rule():
    """The first scheduling rule that a row's times break, or null.

    Rules in order: not_quarter_hour (whole minutes of start or end not a
    multiple of 15; seconds ignored), start_after_22, end_after_22,
    end_not_after_start.
    """
    return (
        F.when(~(_quarter_ok("start_sec") & _quarter_ok("end_sec")), "not_quarter_hour")
        .when(F.col("start_sec") > LATEST_SEC, "start_after_22")
        .when(F.col("end_sec") > LATEST_SEC, "end_after_22")
        .when(F.col("end_sec") <= F.col("start_sec"), "end_not_after_start")
    )


def validate_shifts(shifts: DataFrame) -> DataFrame:
    """Shifts that break a scheduling rule, with the first rule broken."""
    return (
        shifts.withColumn("reason", broken_rule())
        .where(F.col("reason").isNotNull())
        .select("id", "store_id", "date", "start_sec", "end_sec", "reason")
    )


def _assignees(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Per shift, its assigned known users as a user_id-ordered array (bounded by a shift's staff)."""
    people = users.select(F.col("id").alias("user_id"), "email", "role")
    return (
        assignments.join(people, "user_id")
        .groupBy("shift_id")
        .agg(F.array_sort(F.collect_list(F.struct("user_id", "email", "role"))).alias("assignees"))
    )


def shift_roster(
    shifts: DataFrame, assignments: DataFrame, users: DataFrame, store_id: str,
    start: dt.date, end: dt.date, limit: int = 100, offset: int = 0,
) -> DataFrame:
    """One store's shifts in an inclusive date range, paged, each with its assignees.

    The page is cut first; only its assignments are
    gathered, through a semi join on the page's ids.
    """
    limit = row_limit(limit)
    offset = row_offset(offset)
    order = [F.col("date"), F.col("start_sec"), F.col("id")]
    page = (
        shifts.where((F.col("store_id") == store_id) & F.col("date").between(F.lit(start), F.lit(end)))
        .orderBy(*order)
        .offset(offset)
        .limit(limit)
    )
    ranked = page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))
    mine = assignments.join(ranked.select(F.col("id").alias("shift_id")), "shift_id", "left_semi")
    empty = F.array().cast("array<struct<user_id:string,email:string,role:string>>")
    return ranked.join(_assignees(mine, users), F.col("id") == F.col("shift_id"), "left").select(
        "rank", "id", "date", "start_sec", "end_sec", "role_required", "note",
        F.coalesce("assignees", empty).alias("assignees"),
    )


def user_shifts(
    shifts: DataFrame, assignments: DataFrame, users: DataFrame, as_of: dt.date, days: int = 14
) -> DataFrame:
    """Shifts held by staff and managers from ``as_of`` to ``as_of + days`` inclusive, any store."""
    workers = users.where(F.col("role").isin("staff", "manager")).select(F.col("id").alias("user_id"))
    window = shifts.where(F.col("date").between(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days)))).select(
        F.col("id").alias("shift_id"), "store_id", "date", "start_sec", "end_sec", "role_required"
    )
    return (
        assignments.select("user_id", "shift_id")
        .join(workers, "user_id", "left_semi")
        .join(window, "shift_id")
        .select("user_id", "shift_id", "store_id", "date", "start_sec", "end_sec", "role_required")
    )


def held_shifts(assignments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Assignments with their shift's date and times: (user_id, held_shift_id, date, start_sec, end_sec)."""
    return assignments.where(F.col("user_id").isNotNull()).join(
        shifts.select(F.col("id").alias("shift_id"), "date", "start_sec", "end_sec"), "shift_id"
    ).select("user_id", F.col("shift_id").alias("held_shift_id"), "date", "start_sec", "end_sec")


def assignment_requests(commands: DataFrame) -> DataFrame:
    """Shift assignment requests: seq, shift_id (target), user_id (from the body)."""
    src, v = J.with_parsed(commands.where(F.col("op") == "shift_assign"))
    return src.select("seq", F.col("target").alias("shift_id"), J.string_value(v, "user_id").alias("user_id"))


def shift_conflicts(requests: DataFrame, assignments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Requests that overlap a shift the same person already holds that day, in any store.

    An interval join made an equi-join on (user_id, date) plus the overlap
    condition ``held.end > new.start and held.start < new.end``; touching
    shifts do not clash and holding the same shift does.
    """
    req = requests.join(
        shifts.select(F.col("id").alias("shift_id"), "date", F.col("start_sec").alias("ns"),
                      F.col("end_sec").alias("ne")),
        "shift_id",
    )
    held = held_shifts(assignments, shifts)
    return (
        req.join(held, ["user_id", "date"])
        .where((F.col("end_sec") > F.col("ns")) & (F.col("start_sec") < F.col("ne")))
        .select("seq", "user_id", "shift_id", "held_shift_id")
    )


def eligible_assignees(
    shifts: DataFrame, users: DataFrame, store_id: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Who may fill each of one store's shifts in a date range.

    A staff shift takes staff or managers; any other required role takes
    managers only.  The role rule becomes an equi-join: each shift gets a
    class ('staff' or 'other') and each user is exploded to the classes they
    can fill, so the join emits only eligible pairs.
    """
    cls = F.when(F.col("role_required") == "staff", "staff").otherwise("other")
    s = shifts.where((F.col("store_id") == store_id) & F.col("date").between(F.lit(start), F.lit(end))).select(
        F.col("id").alias("shift_id"), cls.alias("cls")
    )
    fills = F.when(F.col("role") == "staff", F.array(F.lit("staff"))).when(
        F.col("role") == "manager", F.array(F.lit("staff"), F.lit("other"))
    )
    u = users.where(F.col("role").isin("staff", "manager")).select(
        F.col("id").alias("user_id"), F.col("role").alias("user_role"), F.explode(fills).alias("cls")
    )
    return s.join(u, "cls").select("shift_id", "user_id", "user_role")


def staff_hours_weekly(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Scheduled shifts and hours per person per Monday-start week."""
    return (
        assignments.where(F.col("user_id").isNotNull())
        .join(shifts.select(F.col("id").alias("shift_id"), "date", "start_sec", "end_sec"), "shift_id")
        .groupBy("user_id", F.trunc("date", "week").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            (F.sum(F.col("end_sec") - F.col("start_sec")) / F.lit(3600.0)).cast("double").alias("hours"),
        )
    )


def unstaffed_shifts(shifts: DataFrame, assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Per store and day: shifts, shifts with nobody assigned, and manager shifts without a manager."""
    managers = users.where(F.col("role") == "manager").select(F.col("id").alias("user_id"), F.lit(1).alias("_m"))
    per_shift = (
        assignments.join(managers, "user_id", "left")
        .groupBy("shift_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_m").alias("_has_mgr"))
    )
    return (
        shifts.join(per_shift, F.col("id") == F.col("shift_id"), "left")
        .groupBy("store_id", "date")
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count_if(F.col("_n").isNull()).alias("unstaffed"),
            F.count_if((F.col("role_required") == "manager") & F.col("_has_mgr").isNull()).alias("manager_gaps"),
        )
    )


def _assign_step(rows_: Iterator[tuple]) -> Iterator[dict]:
    def decide():
        key, taken = None, []
        for r in rows_:
            k = (r.user_id, r.date)
            if k != key:
                key, taken = k, []
            if r.kind == 0:
                taken.append((r.start_sec, r.end_sec))
                continue
            clash = any(e > r.start_sec and s < r.end_sec for s, e in taken)
            if not clash:
                taken.append((r.start_sec, r.end_sec))
            yield {"seq": int(r.seq), "accepted": not clash, "reason": "overlap" if clash else None}

    yield from decide()


def assign_shifts(requests: DataFrame, assignments: DataFrame, shifts: DataFrame, users: DataFrame) -> DataFrame:
    """Decide assignment requests in arrival order.

    Refused 'shift_not_found', then 'user_not_found', then 'overlap' when the
    person holds (already, or through an earlier accepted request) a shift on
    that date, in any store, that overlaps.  Whether a request is accepted
    depends on the requests accepted before it, so the overlap check is an
    ordered fold per (user_id, date) with the held intervals first.
    Columns: seq, shift_id, user_id, accepted, reason.
    """
    sh = shifts.select(F.col("id").alias("shift_id"), "date", "start_sec", "end_sec", F.lit(True).alias("_s"))
    us = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    req = requests.join(sh, "shift_id", "left").join(us, "user_id", "left")
    pre = F.when(F.col("_s").isNull(), "shift_not_found").when(F.col("_u").isNull(), "user_not_found")
    req = req.withColumn("reason", pre)
    held = held_shifts(assignments, shifts).select(
        "user_id", "date", F.lit(0).alias("kind"), F.lit(-1).cast("bigint").alias("seq"), "start_sec", "end_sec"
    )
    live = req.where(F.col("reason").isNull()).select(
        "user_id", "date", F.lit(1).alias("kind"), "seq", "start_sec", "end_sec"
    )
    decided = ordered_fold(
        held.unionByName(live), ["user_id", "date"], ["kind", "seq"], _assign_step,
        "seq bigint, accepted boolean, reason string",
    )
    ids = requests.select("seq", "shift_id", "user_id")
    early = req.where(F.col("reason").isNotNull()).select("seq", F.lit(False).alias("accepted"), "reason")
    return ids.join(early.unionByName(decided), "seq")


def accepted_assignments(decisions: DataFrame) -> DataFrame:
    """Assignment rows to append for accepted requests; ids derived from the request's seq."""
    return decisions.where("accepted").select(
        F.sha2(F.concat(F.lit("assign|"), F.col("seq").cast("string")), 256).alias("id"),
        "shift_id", "user_id", F.lit(None).cast("timestamp").alias("created_at"),
    )



# ---------------------------------------------------------------- shift upkeep

DEFAULT_STORE = "store-001"
DEFAULT_ROLE = "staff"


def time_to_sec(c):
    """'HH:MM' or 'HH:MM:SS' as seconds since midnight; null when missing or malformed.

    Times are compared as seconds, so '9:00' and '10:00:00' mean what they say.
    """
    parts = F.split(F.col(c), ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    s = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    ok = F.col(c).rlike(r"^\d{1,2}:\d{2}(:\d{2})?\z") & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def _time_rules(start: str, end: str, check_quarter_start, check_quarter_end, order_first: bool = False):
    """The first broken rule; edits test the times' order before the 22:00 limits, new shifts after them."""
    rules = [(F.col(start) > LATEST_SEC, "start after 22:00"), (F.col(end) > LATEST_SEC, "end after 22:00")]
    rules.insert(0 if order_first else 2, (F.col(end) <= F.col(start), "end must be after start"))
    reason = F.when(check_quarter_start & ~_quarter_ok(start), "times must be on quarter hours").when(
        check_quarter_end & ~_quarter_ok(end), "times must be on quarter hours")
    for broken, text in rules:
        reason = reason.when(broken, text)
    return reason


def create_shifts(shifts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate shift requests and add the accepted ones.

    ``requests`` holds (request_id, store_id, date, start_time, end_time,
    role_required, note), times as 'HH:MM[:SS]' text.  Checks in order: date
    and times present; whole minutes on quarter hours (seconds ignored);
    start by 22:00; end by 22:00; end after start.  Store defaults to
    'store-001' and role to 'staff'.  Shift ids are derived from the request
    id.  Returns (next shifts, accepted rows, decisions).  ``decisions`` has
    one row per request (request_id, accepted, reason and the new shift's
    columns, null when refused) and is built in one projection, without a
    filter for Catalyst to push into the time parsing.
    """
    r = requests.withColumn("_s", time_to_sec("start_time")).withColumn("_e", time_to_sec("end_time"))
    reason = F.when(F.col("date").isNull() | F.col("_s").isNull() | F.col("_e").isNull(),
                    "date, start and end are required").otherwise(
        _time_rules("_s", "_e", F.lit(True), F.lit(True)))
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    decisions = r.select(
        "request_id", ok.alias("accepted"), "reason",
        F.when(ok, F.sha2(F.concat(F.lit("shift|"), F.col("request_id").cast("string")), 256)).alias("id"),
        F.when(ok, F.coalesce("store_id", F.lit(DEFAULT_STORE))).alias("store_id"),
        F.when(ok, F.col("date")).alias("date"),
        F.when(ok, F.col("_s")).cast("int").alias("start_sec"), F.when(ok, F.col("_e")).cast("int").alias("end_sec"),
        F.when(ok, F.coalesce("role_required", F.lit(DEFAULT_ROLE))).alias("role_required"),
        F.when(ok, F.col("note")).alias("note"),
    )
    new = decisions.where("accepted").select(
        "id", "store_id", "date", "start_sec", "end_sec", "role_required", "note",
        F.current_timestamp().alias("created_at"),
    )
    return shifts.unionByName(new), new, decisions


PATCH_FIELDS = ("store_id", "date", "start_time", "end_time", "role_required", "note")


def patch_shifts(shifts: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge partial shift edits and re-check the time rules on the merged row.

    ``patches`` holds (seq, shift_id, fields array<string>, date, start_time,
    end_time, role_required, note, and store_id where shifts may move to another
    store); ``fields`` names the supplied keys, so a
    supplied null is told apart from an absent key: null clears ``note`` and
    is refused for the other fields.  Only the first patch of a shift is
    applied in one batch; later ones are refused.  Checks: the shift exists;
    supplied times are on quarter hours; end after start; 22:00 limits.
    Overlaps with assignments are not rechecked.  Returns (next shifts,
    decisions[seq, shift_id, accepted, reason]).
    """
    if "store_id" not in patches.columns:
        patches = patches.withColumn("store_id", F.lit(None).cast("string"))
    has = {f: F.array_contains(F.col("fields"), f) for f in PATCH_FIELDS}
    first = patches.groupBy("shift_id").agg(F.min("seq").alias("_first"))
    cur = shifts.select(F.col("id").alias("shift_id"), F.col("store_id").alias("c_store"), F.col("date").alias("c_date"),
                        F.col("start_sec").alias("c_s"), F.col("end_sec").alias("c_e"),
                        F.col("role_required").alias("c_role"), F.col("note").alias("c_note"), F.lit(True).alias("_known"))
    p = patches.join(first, "shift_id", "left").join(cur, "shift_id", "left")
    p = p.withColumn("_ps", time_to_sec("start_time")).withColumn("_pe", time_to_sec("end_time"))
    p = p.withColumn("m_s", F.when(has["start_time"], F.col("_ps")).otherwise(F.col("c_s"))).withColumn(
        "m_e", F.when(has["end_time"], F.col("_pe")).otherwise(F.col("c_e"))
    )
    null_field = (
        (has["store_id"] & F.col("store_id").isNull())
        | (has["date"] & F.col("date").isNull())
        | (has["start_time"] & F.col("_ps").isNull())
        | (has["end_time"] & F.col("_pe").isNull())
        | (has["role_required"] & F.col("role_required").isNull())
    )
    reason = (
        F.when(F.col("_known").isNull(), "shift not found")
        .when(F.col("seq") != F.col("_first"), "one edit per shift per batch")
        .when(null_field, "invalid value")
        .otherwise(_time_rules("m_s", "m_e", has["start_time"], has["end_time"], order_first=True))
    )
    p = p.withColumn("reason", reason)
    ok = p.where(F.col("reason").isNull()).select(
        "shift_id", F.when(has["store_id"], F.col("store_id")).otherwise(F.col("c_store")).alias("_store"),
        F.when(has["date"], F.col("date")).otherwise(F.col("c_date")).alias("_date"),
        F.col("m_s").cast("int").alias("_s"), F.col("m_e").cast("int").alias("_e"),
        F.when(has["role_required"], F.col("role_required")).otherwise(F.col("c_role")).alias("_role"),
        F.when(has["note"], F.col("note")).otherwise(F.col("c_note")).alias("_note"),
        F.lit(True).alias("_patched"),
    )
    nxt = shifts.join(ok, F.col("id") == F.col("shift_id"), "left").select(
        "id", F.when(F.col("_patched"), F.col("_store")).otherwise(F.col("store_id")).alias("store_id"),
        F.when(F.col("_patched"), F.col("_date")).otherwise(F.col("date")).alias("date"),
        F.when(F.col("_patched"), F.col("_s")).otherwise(F.col("start_sec")).alias("start_sec"),
        F.when(F.col("_patched"), F.col("_e")).otherwise(F.col("end_sec")).alias("end_sec"),
        F.when(F.col("_patched"), F.col("_role")).otherwise(F.col("role_required")).alias("role_required"),
        F.when(F.col("_patched"), F.col("_note")).otherwise(F.col("note")).alias("note"),
        "created_at",
    )
    decisions = p.select("seq", "shift_id", F.col("reason").isNull().alias("accepted"), "reason")
    return nxt, decisions


def remove_from_roster(
    users: DataFrame, shifts: DataFrame, assignments: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete users, shifts or single assignments; users and shifts cascade to their assignments.

    ``deletes`` holds (kind, key) with kind 'user', 'shift', 'assignment' (by its
    id) or 'person', which takes one user off one shift: key '<shift id>/<user id>'.
    Each step is an anti join, so deletes of any size stream through.  Returns
    (users, shifts, assignments, counts[kind, key, deleted]) where
    ``deleted`` counts direct deletes (0 for unknown keys).
    """
    d = deletes.select("kind", "key").distinct()
    du = d.where(F.col("kind") == "user").select(F.col("key").alias("id"))
    ds = d.where(F.col("kind") == "shift").select(F.col("key").alias("id"))
    da = d.where(F.col("kind") == "assignment").select(F.col("key").alias("id"))
    dp = d.where(F.col("kind") == "person").select(F.col("key").alias("_pair"))
    assignments = assignments.withColumn("_pair", F.concat_ws("/", "shift_id", "user_id"))
    next_users = users.join(du, "id", "left_anti")
    next_shifts = shifts.join(ds, "id", "left_anti")
    next_assign = (
        assignments.join(da, "id", "left_anti").join(dp, "_pair", "left_anti").drop("_pair")
        .join(du.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
        .join(ds.withColumnRenamed("id", "shift_id"), "shift_id", "left_anti")
    )
    hit = (
        users.join(du, "id", "left_semi").select("id", F.lit("user").alias("kind"))
        .unionByName(shifts.join(ds, "id", "left_semi").select("id", F.lit("shift").alias("kind")))
        .unionByName(assignments.join(da, "id", "left_semi").select("id", F.lit("assignment").alias("kind")))
        .unionByName(assignments.join(dp, "_pair", "left_semi").select(F.col("_pair").alias("id"), F.lit("person").alias("kind")))
        .withColumnRenamed("id", "key")
        .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = d.join(hit, ["kind", "key"], "left").select(
        "kind", "key", F.coalesce("_n", F.lit(0)).cast("bigint").alias("deleted")
    )
    return next_users, next_shifts, next_assign, counts
