"""Account requests in arrival order: made, seeded, edited and deleted accounts with unique emails."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.operators.components import connected_components
from chainops.operators.fold import ordered_fold
from chainops.operators.workforce import ROLES

ACCOUNT_OPS = ("user_create", "user_seed", "user_edit", "user_delete")
_OUT = ("kind string, seq bigint, op string, accepted boolean, reason string, changed boolean, "
        "id string, email string, role string")


def _decide(r, accounts: dict, owners: dict) -> tuple[str | None, bool]:
    """Apply one request to the accounts (id to email, role and creating request) and the owners of each email."""
    if r.op == "user_delete":
        gone = accounts.pop(r.user_id, None)
        if gone:
            owners[gone[0]].discard(r.user_id)
        return None, gone is not None
    if r.role not in ROLES and (r.role or r.op != "user_edit") or not r.email and r.op != "user_edit":
        return "invalid", False
    if r.op == "user_edit":
        if not r.email and not r.role:
            return None, False
        if r.user_id not in accounts:
            return "not_found", False
        if r.email and owners.get(r.email, set()) - {r.user_id}:
            return "email_taken", False
        email, role, made = accounts[r.user_id]
        owners[email].discard(r.user_id)
        accounts[r.user_id] = r.email or email, r.role or role, made
        owners.setdefault(r.email or email, set()).add(r.user_id)
        return None, True
    if owners.get(r.email):
        return ("email_taken" if r.op == "user_create" else None), False
    new = f"new {r.seq}"
    accounts[new], owners[r.email] = (r.email, r.role, r.seq), {new}
    return None, True


def _account_step(rows_: Iterator[tuple]) -> Iterator[dict]:
    def closing(accounts):
        for id_, (email, role, made) in accounts.items():
            yield {"kind": "account", "id": id_, "email": email, "role": role, "seq": made}

    component, accounts, owners = None, {}, {}
    for r in rows_:
        if r.component != component:
            yield from closing(accounts)
            component, accounts, owners = r.component, {}, {}
        if r.kind == 0:
            accounts[r.user_id] = r.email, r.role, None
            owners.setdefault(r.email, set()).add(r.user_id)
            continue
        reason, changed = _decide(r, accounts, owners)
        yield {"kind": "decision", "seq": r.seq, "op": r.op, "accepted": reason is None, "reason": reason, "changed": changed}
    yield from closing(accounts)


def replay_accounts(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide account requests in ``seq`` order; null and '' mean that a field was not supplied.

    A request depends on others only through the account or the email that both name.  So
    requests and the accounts they name are split into connected groups, each an ordered
    fold of its own, and groups run in parallel.  Nothing that grows is broadcast.  Rows by ``kind``: 'decision' (seq, op,
    accepted, reason, changed), 'account' (id, email, role of every named account that is
    left; ``seq`` is the request that made it, null for opening ones).
    """
    given = {c: F.nullif(F.col(c), F.lit("")) for c in ("user_id", "email", "role")}
    asked = requests.where(F.col("op").isin(*ACCOUNT_OPS)).select("seq", "op", *[v.alias(c) for c, v in given.items()])
    of_account = F.col("op").isin("user_edit", "user_delete")
    ids = asked.where(of_account & F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    emails = asked.where("email is not null").select("email").distinct()
    by_id = users.select("id", "email", "role").join(ids.hint("merge"), "id", "left_semi")
    named = by_id.unionByName(users.select("id", "email", "role").join(emails.hint("merge"), "email", "left_semi").join(ids.hint("merge"), "id", "left_anti").select("id", "email", "role"))
    account, email = F.concat(F.lit("account "), "user_id"), F.concat(F.lit("email "), "email")
    named = named.withColumnRenamed("id", "user_id")
    edges = named.select(account.alias("a"), email.alias("b")).union(asked.where("op = 'user_edit' and user_id is not null and email is not null").select(account, email))
    groups = connected_components(edges)
    node = F.coalesce(F.when(of_account, account).otherwise(email), F.concat(F.lit("request "), F.col("seq").cast("string")))
    opening = named.select(account.alias("node"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("op"), "user_id", "email", "role")
    rows = opening.unionByName(asked.select(node.alias("node"), F.lit(1).alias("kind"), "seq", "op", "user_id", "email", "role"))
    return ordered_fold(rows.join(groups.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node"),
                        ["component"], ["kind", "seq"], _account_step, _OUT)


def next_users(users: DataFrame, requests: DataFrame, folded: DataFrame) -> DataFrame:
    """The user table after :func:`replay_accounts`; new ids are derived from the request, so a rerun gives the same."""
    left = folded.where("kind = 'account'").select("id", "email", "role", "seq")
    kept = users.join(left.where("seq is null").select("id", F.col("email").alias("e"), F.col("role").alias("r"), F.lit(True).alias("named")).hint("merge"), "id", "left")
    deleted = requests.where("op = 'user_delete'").select(F.col("user_id").alias("id"))
    kept = kept.join(deleted.hint("merge"), "id", "left_anti").select("id", F.coalesce("e", "email").alias("email"), F.when(F.col("named"), F.col("r")).otherwise(F.col("role")).alias("role"), "created_at")
    made = left.join(requests.select("seq", "ts").hint("merge"), "seq").select(
        F.sha2(F.concat(F.lit("account|"), F.col("seq").cast("string")), 256).alias("id"), "email", "role", F.col("ts").alias("created_at"))
    return kept.unionByName(made)
