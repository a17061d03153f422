"""Conform a table to its schema rules: defaults, not-null, checks, uniqueness and parent keys.

Each table's rules are data (:data:`TABLE_RULES`); :func:`conform_table`
adds missing columns with their defaults and gives every row the first rule
it breaks.  Uniqueness is a count per key (a partial aggregate joined back),
parent keys are an anti join against the distinct parent keys, so nothing
gathers a group in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainops.sources.tables import schema_of


@dataclass(frozen=True)
class Rules:
    """Schema rules of one table; ``checks`` are (name, expression that must hold)."""

    not_null: tuple[str, ...] = ()
    checks: tuple[tuple[str, Column], ...] = ()
    unique: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    parent: tuple[str, tuple[str, ...], tuple[str, ...]] | None = None  # (table, child cols, parent cols)


def _rules() -> dict[str, Rules]:
    status_ok = F.col("status").isin("PENDING", "PAID", "CANCELLED")
    return {
        # Store orders: status from the fixed list, non-negative total, guest defaults to true.
        "shop_orders": Rules(
            not_null=("store_id", "id", "total_cents", "status", "created_at"),
            checks=(("bad_status", status_ok), ("negative_total", F.col("total_cents") >= 0)),
            unique=("store_id", "id"),
            defaults={"is_guest": F.lit(True)},
        ),
        # Order lines: positive quantity, non-negative price, one row per line number, known order.
        "shop_order_lines": Rules(
            not_null=("store_id", "order_id", "line_no", "sku", "qty", "price_cents"),
            checks=(("bad_qty", F.col("qty") > 0), ("bad_price", F.col("price_cents") >= 0)),
            unique=("store_id", "order_id", "line_no"),
            parent=("shop_orders", ("store_id", "order_id"), ("store_id", "id")),
        ),
        # Head-office orders: PAID or CANCELLED only.
        "central_orders": Rules(
            not_null=("id", "store_id", "total_cents", "status"),
            checks=(("bad_status", F.col("status").isin("PAID", "CANCELLED")),),
            unique=("id",),
        ),
        # Users: one of the three roles, email unique (exact text).
        "staff_users": Rules(
            not_null=("id", "email", "role"),
            checks=(("bad_role", F.col("role").isin("staff", "manager", "customer")),),
            unique=("email",),
        ),
        # Shifts: quarter hours, within 22:00, end after start.
        "shifts": Rules(
            not_null=("id", "store_id", "date", "start_sec", "end_sec", "role_required"),
            checks=(
                ("not_quarter_hour", ((F.floor(F.col("start_sec") / 60) % 15) == 0)
                 & ((F.floor(F.col("end_sec") / 60) % 15) == 0)),
                ("after_22", (F.col("start_sec") <= 79200) & (F.col("end_sec") <= 79200)),
                ("end_not_after_start", F.col("end_sec") > F.col("start_sec")),
            ),
            unique=("id",),
        ),
        # Assignments: one per (shift, user), known shift.
        "shift_assignments": Rules(
            not_null=("id", "shift_id", "user_id"),
            unique=("shift_id", "user_id"),
            parent=("shifts", ("shift_id",), ("id",)),
        ),
    }


def table_rules(name: str) -> Rules:
    return _rules()[name]


def conform_table(df: DataFrame, name: str, parents: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` (table ``name``) into conforming rows and rejects with the first rule broken.

    Order of rules: missing columns are added with their defaults (or null),
    then null_<column>, the table's checks, duplicate (every row of a key seen
    more than once), orphan (no parent row).  Returns (clean rows in the
    declared column order, rejects = the row plus ``reason``).
    """
    rules = table_rules(name)
    schema = schema_of(name)
    for f in schema.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, rules.defaults.get(f.name, F.lit(None)).cast(f.dataType))
        elif f.name in rules.defaults:
            df = df.withColumn(f.name, F.coalesce(F.col(f.name), rules.defaults[f.name].cast(f.dataType)))
    df = df.select(*schema.names)
    if rules.unique:
        counts = df.groupBy(*rules.unique).agg(F.count(F.lit(1)).alias("_dup"))
        df = df.join(counts, list(rules.unique), "left")
    if rules.parent and parents and rules.parent[0] in parents:
        _ptable, child, pcols = rules.parent
        keys = parents[rules.parent[0]].select(*[F.col(p).alias(c) for p, c in zip(pcols, child)]).distinct()
        df = df.join(keys.withColumn("_parent", F.lit(True)), list(child), "left")
    reason = None
    steps = [(f"null_{c}", F.col(c).isNull()) for c in rules.not_null]
    steps += [(n, ~F.coalesce(cond, F.lit(False))) for n, cond in rules.checks]
    if rules.unique:
        steps.append(("duplicate", F.col("_dup") > 1))
    if "_parent" in df.columns:
        steps.append(("orphan", F.col("_parent").isNull()))
    for n, cond in steps:
        reason = F.when(cond, n) if reason is None else reason.when(cond, n)
    tagged = df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    clean = tagged.where(F.col("reason").isNull()).select(*schema.names)
    rejects = tagged.where(F.col("reason").isNotNull()).select(*schema.names, "reason")
    return clean, rejects
