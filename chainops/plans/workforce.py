"""Users, request screening and shift rosters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.operators import accounts, privacy, roster, staffing
from chainops.operators import workforce as ops
from chainops.operators.requests import as_requests
from chainops.sources.tables import publish, read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def authorize_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request screened against the role its operation needs."""
    out = ops.authorize_commands(_t(spark, base_dir, "command_log"), _t(spark, base_dir, "staff_users"))
    out = publish(spark, "screened", {"commands": out.select("seq", "op", "actor_role", "allowed", "reason")})["commands"]
    publish(spark, "unauthorized", {"rejects": out.where("not allowed")})
    return out


def user_role_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All users and the users of each role."""
    return ops.user_summary(_t(spark, base_dir, "staff_users"))


def latest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 200 newest users whose email contains 'rook'."""
    return ops.latest_users(_t(spark, base_dir, "staff_users"), 200, contains="rook")


def apply_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table after registrations and role patches, by email."""
    users, _decisions, rejects = ops.apply_user_changes(
        _t(spark, base_dir, "staff_users"), _t(spark, base_dir, "command_log")
    )
    return publish(spark, "user-changes", {"staff_users": users, "refused": rejects})["staff_users"].select("email", "role", "is_new")


def validate_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored shifts that break the scheduling rules."""
    return ops.validate_shifts(_t(spark, base_dir, "shifts"))


def shift_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """store-001's roster for June 2025 with assignees."""
    return ops.shift_roster(
        _t(spark, base_dir, "shifts"), _t(spark, base_dir, "shift_assignments"), _t(spark, base_dir, "staff_users"),
        "store-001", dt.date(2025, 6, 1), dt.date(2025, 6, 30), limit=200, offset=0,
    )


def user_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee's shifts from 2025-06-10 for two weeks."""
    return ops.user_shifts(
        _t(spark, base_dir, "shifts"), _t(spark, base_dir, "shift_assignments"), _t(spark, base_dir, "staff_users"),
        dt.date(2025, 6, 10), 14,
    )


def shift_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment requests that clash with a shift the person already holds that day."""
    return ops.shift_conflicts(
        ops.assignment_requests(_t(spark, base_dir, "command_log")),
        _t(spark, base_dir, "shift_assignments"), _t(spark, base_dir, "shifts"),
    )


def eligible_assignees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who may fill each of store-001's shifts in the week of 2025-06-16."""
    return ops.eligible_assignees(
        _t(spark, base_dir, "shifts"), _t(spark, base_dir, "staff_users"),
        "store-001", dt.date(2025, 6, 16), dt.date(2025, 6, 22),
    )


def assign_shifts_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment requests decided in arrival order."""
    decisions = ops.assign_shifts(
        ops.assignment_requests(_t(spark, base_dir, "command_log")),
        _t(spark, base_dir, "shift_assignments"), _t(spark, base_dir, "shifts"), _t(spark, base_dir, "staff_users"),
    )
    decisions = publish(spark, "assignment-decisions", {"decisions": decisions})["decisions"]
    publish(spark, "new-assignments", {"shift_assignments": ops.accepted_assignments(decisions)})
    return decisions


def fill_open_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A free person who knows the store for every shift from 2025-06-01 on that nobody is assigned to.

    The proposals are also written as assignment requests.
    """
    shifts, assignments, users = (_t(spark, base_dir, t) for t in ("shifts", "shift_assignments", "staff_users"))
    filled = publish(spark, "open-shifts", {"shifts": staffing.fill_open_shifts(shifts, assignments, users, dt.date(2025, 6, 1))})["shifts"]
    publish(spark, "shift-proposals", {"requests": as_requests(filled.where("user_id is not null"), "shift_assign", "shift_id", F.struct("user_id"))})
    return filled


def erase_deleted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What deleted accounts left in orders, rosters and request logs, which are written without it."""
    users, orders, assignments = (_t(spark, base_dir, t) for t in ("staff_users", "shop_orders", "shift_assignments"))
    logs = {name: _t(spark, base_dir, name) for name in ("command_log", "admin_requests")}
    accounts_ = publish(spark, "deleted-accounts", {"accounts": privacy.deleted_accounts(users, logs["admin_requests"])})["accounts"]
    found = publish(spark, "account-mentions", {name: privacy.mentions(log, accounts_) for name, log in logs.items()})
    gone = accounts_.select("user_id").distinct()
    publish(spark, "without-deleted-accounts", {
        "staff_users": users.join(gone, users["id"] == gone["user_id"], "left_anti"),
        "shift_assignments": assignments.join(gone, "user_id", "left_anti").select(assignments.columns),
        "shop_orders": privacy.without_customers(orders, gone),
        **{name: privacy.erase_mentions(log, found[name]) for name, log in logs.items()}})
    return privacy.trace_report(accounts_, orders, assignments, found["command_log"], found["admin_requests"])


def accounts_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Managers' account requests decided in arrival order, emails kept unique."""
    users, requests = _t(spark, base_dir, "staff_users"), _t(spark, base_dir, "admin_requests")
    folded = publish(spark, "accounts-fold", {"fold": accounts.replay_accounts(users, requests)})["fold"]
    decisions = folded.where("kind = 'decision'").select("seq", "op", "accepted", "reason", "changed")
    publish(spark, "accounts", {"staff_users": accounts.next_users(users, requests, folded), "refused": decisions.where("not accepted")})
    return decisions


def roster_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Managers' roster requests decided in arrival order, scheduling rules checked each time."""
    users, requests, shifts, assignments = (
        _t(spark, base_dir, t) for t in ("staff_users", "admin_requests", "shifts", "shift_assignments"))
    created = roster.created_shifts(requests)
    changes = publish(spark, "roster-shifts", {"changes": roster.changed_shifts(shifts, requests)})["changes"]
    people = publish(spark, "roster-people", {"people": roster.changed_people(shifts, assignments, users, requests, changes)})["people"]
    shown = ["seq", "op", "accepted", "reason", "removed", "store_id", "date", "start_sec", "end_sec"]
    decisions = created.select(shown).unionByName(changes.select(shown)).unionByName(
        people.where("kind = 'decision'").select(*shown[:5]), True)
    publish(spark, "roster", {
        "shifts": roster.next_shifts(shifts, requests, created, changes),
        "shift_assignments": roster.next_assignments(assignments, requests, people), "refused": decisions.where("not accepted")})
    return decisions


def staff_hours_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled shifts and hours per person per week."""
    return ops.staff_hours_weekly(_t(spark, base_dir, "shifts"), _t(spark, base_dir, "shift_assignments"))


def unstaffed_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and day, unassigned shifts and manager shifts without a manager."""
    return ops.unstaffed_shifts(
        _t(spark, base_dir, "shifts"), _t(spark, base_dir, "shift_assignments"), _t(spark, base_dir, "staff_users")
    )


# Reference SQL: request screening by role.
AUTHORIZE_COMMANDS_SQL = """
WITH c AS (
  SELECT c.seq, c.op, u.role AS actor_role,
    CASE WHEN c.op IN ('refund', 'item_upsert', 'item_patch') THEN coalesce(u.role = 'manager', FALSE)
         WHEN c.op IN ('stock_set', 'stock_adjust') THEN coalesce(u.role IN ('staff', 'manager'), FALSE)
         ELSE TRUE END AS ok,
    c.op IN ('refund', 'item_upsert', 'item_patch', 'stock_set', 'stock_adjust') AS needs
  FROM command_log c LEFT JOIN staff_users u ON u.id = c.actor_id
)
SELECT seq, op, actor_role, ok AS allowed,
  CASE WHEN ok THEN NULL WHEN actor_role IS NULL THEN 'unauthenticated' ELSE 'forbidden' END AS reason
FROM c
"""
# Reference SQL: user counts by role.
USER_ROLE_SUMMARY_SQL = """
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE role = 'manager') AS managers,
       COUNT(*) FILTER (WHERE role = 'staff') AS staff, COUNT(*) FILTER (WHERE role = 'customer') AS customers
FROM staff_users
"""
# Reference SQL: the 200 newest users whose email contains 'rook'.
LATEST_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, email, role, created_at
FROM staff_users WHERE strpos(lower(email), 'rook') > 0
QUALIFY rank <= 200
"""
# Reference SQL: shifts that break the scheduling rules.
VALIDATE_SHIFTS_SQL = """
WITH r AS (
  SELECT id, store_id, date, start_sec, end_sec, CASE
    WHEN (start_sec // 60) % 15 <> 0 OR (end_sec // 60) % 15 <> 0 THEN 'not_quarter_hour'
    WHEN start_sec > 79200 THEN 'start_after_22' WHEN end_sec > 79200 THEN 'end_after_22'
    WHEN end_sec <= start_sec THEN 'end_not_after_start' END AS reason
  FROM shifts
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
# Reference SQL: store-001's June 2025 roster.
SHIFT_ROSTER_SQL = """
WITH page AS (
  SELECT *, CAST(row_number() OVER (ORDER BY date, start_sec, id) AS INTEGER) AS rank
  FROM shifts WHERE store_id = 'store-001' AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  QUALIFY rank <= 200
)
SELECT p.rank, p.id, p.date, p.start_sec, p.end_sec, p.role_required, p.note,
  coalesce((SELECT list({'user_id': a.user_id, 'email': u.email, 'role': u.role}
                        ORDER BY a.user_id, u.email, u.role)
            FROM shift_assignments a JOIN staff_users u ON u.id = a.user_id WHERE a.shift_id = p.id), []) AS assignees
FROM page p
"""
# Reference SQL: two weeks of shifts per employee from 2025-06-10.
USER_SHIFTS_SQL = """
SELECT a.user_id, a.shift_id, s.store_id, s.date, s.start_sec, s.end_sec, s.role_required
FROM shift_assignments a JOIN shifts s ON s.id = a.shift_id
WHERE a.user_id IN (SELECT id FROM staff_users WHERE role IN ('staff', 'manager'))
  AND s.date BETWEEN DATE '2025-06-10' AND DATE '2025-06-24'
"""
_REQUESTS = """
SELECT seq, target AS shift_id,
  CASE WHEN json_valid(body) AND json_type(body, '$.user_id') = 'VARCHAR'
       THEN json_extract_string(body, '$.user_id') END AS user_id
FROM command_log WHERE op = 'shift_assign'
"""
# Reference SQL: requests clashing with held shifts.
SHIFT_CONFLICTS_SQL = f"""
SELECT r.seq, r.user_id, r.shift_id, a.shift_id AS held_shift_id
FROM ({_REQUESTS}) r JOIN shifts n ON n.id = r.shift_id
JOIN shift_assignments a ON a.user_id = r.user_id
JOIN shifts h ON h.id = a.shift_id
WHERE h.date = n.date AND h.end_sec > n.start_sec AND h.start_sec < n.end_sec
"""
# Reference SQL: eligible (shift, user) pairs for store-001's week of 2025-06-16.
ELIGIBLE_ASSIGNEES_SQL = """
SELECT s.id AS shift_id, u.id AS user_id, u.role AS user_role
FROM shifts s JOIN staff_users u
  ON (s.role_required = 'staff' AND u.role IN ('staff', 'manager'))
  OR (s.role_required IS DISTINCT FROM 'staff' AND u.role = 'manager')
WHERE s.store_id = 'store-001' AND s.date BETWEEN DATE '2025-06-16' AND DATE '2025-06-22'
"""
# Reference SQL: shifts and hours per person per week.
STAFF_HOURS_WEEKLY_SQL = """
SELECT a.user_id, CAST(date_trunc('week', s.date) AS DATE) AS week, COUNT(*) AS shifts,
       SUM(s.end_sec - s.start_sec) / 3600.0 AS hours
FROM shift_assignments a JOIN shifts s ON s.id = a.shift_id
WHERE a.user_id IS NOT NULL GROUP BY 1, 2
"""
# Reference SQL: unstaffed shifts and manager gaps per store and day.
UNSTAFFED_SHIFTS_SQL = """
SELECT s.store_id, s.date, COUNT(*) AS shifts,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shift_assignments a WHERE a.shift_id = s.id)) AS unstaffed,
  COUNT(*) FILTER (WHERE s.role_required = 'manager' AND NOT EXISTS (
    SELECT 1 FROM shift_assignments a JOIN staff_users u ON u.id = a.user_id
    WHERE a.shift_id = s.id AND u.role = 'manager')) AS manager_gaps
FROM shifts s GROUP BY 1, 2
"""
# Reference SQL: users after registrations and role patches (arrival order).
APPLY_USER_CHANGES_SQL = """
WITH cmd AS (
  SELECT seq, op, target, CASE WHEN json_valid(body) THEN body END AS b FROM command_log
  WHERE op IN ('user_register', 'user_patch')
), reg AS (
  SELECT seq, CASE WHEN json_type(b, '$.email') = 'VARCHAR' THEN json_extract_string(b, '$.email') END AS email
  FROM cmd WHERE op = 'user_register'
), new_users AS (
  SELECT email, min(seq) AS seq FROM reg
  WHERE email IS NOT NULL AND email <> '' AND email NOT IN (SELECT email FROM staff_users)
  GROUP BY email
), pat AS (
  SELECT seq, target AS id, json_type(b, '$.role') AS t,
         CASE WHEN json_type(b, '$.role') = 'VARCHAR' THEN json_extract_string(b, '$.role') END AS role
  FROM cmd WHERE op = 'user_patch'
), setting AS (
  SELECT id, arg_max(role, seq) AS role FROM pat
  WHERE t IS NOT NULL AND t <> 'NULL' AND NOT (t = 'VARCHAR' AND role = '')
    AND role IN ('manager', 'staff', 'customer') AND id IN (SELECT id FROM staff_users)
  GROUP BY id
)
SELECT u.email, coalesce(s.role, u.role) AS role, FALSE AS is_new
FROM staff_users u LEFT JOIN setting s ON s.id = u.id
UNION ALL
SELECT email, 'customer', TRUE FROM new_users
"""
