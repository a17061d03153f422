"""Find and erase what deleted accounts leave behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every text in a JSON document, with the colon after it if it is a key.
_JSON_TEXT = r'"(?:[^"\\]++|\\.)*+"(?:\s*:)?'


def _json_texts(body: str) -> Column:
    """The text values of a JSON document at any depth, as written there, quotes and escapes included."""
    return F.filter(F.regexp_extract_all(body, F.lit(_JSON_TEXT), F.lit(0)), lambda t: t.endswith('"'))


def _read_texts(texts: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")), "array<string>")


def _text_columns(log: DataFrame) -> list[str]:
    return [f.name for f in log.schema if f.dataType.simpleString() == "string" and f.name != "body"]


def deleted_accounts(users: DataFrame, requests: DataFrame) -> DataFrame:
    """``user_id, name`` of accounts that a request deletes; each is named by its id and by its email."""
    gone = requests.where("op = 'user_delete'").select(F.col("user_id").alias("id")).distinct()
    names = F.explode(F.array_compact(F.array("id", "email")))
    return users.join(gone, "id", "left_semi").select(F.col("id").alias("user_id"), names.alias("name")).distinct()


def mentions(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """``row, seq, user_id, name``: where a request names an account in a column or as a whole text in its body."""
    texts = F.array(*_text_columns(log))
    if "body" in log.columns:
        texts = F.concat(texts, F.coalesce(_read_texts(_json_texts("body")), F.array().cast("array<string>")))
    named = log.select(F.monotonically_increasing_id().alias("row"), "seq", texts.alias("texts"))
    return named.select("row", "seq", F.explode(F.array_distinct("texts")).alias("name")).join(accounts, "name")


def erase_mentions(log: DataFrame, found: DataFrame) -> DataFrame:
    """The log with null for every name in ``found``; the operation, seq and time of a request stay."""
    names = found.groupBy(F.col("seq").alias("_seq")).agg(F.collect_set("name").alias("_names"))
    marked = log.join(names, F.col("seq").eqNullSafe(F.col("_seq")), "left")
    kept = {c: F.when(~F.coalesce(F.array_contains("_names", F.col(c)), F.lit(False)), F.col(c)) for c in _text_columns(log) if c != "op"}
    if "body" in log.columns:
        hit = F.filter(F.array_distinct(_json_texts("body")), lambda t: F.array_contains("_names", _read_texts(F.array(t))[0]))
        erased = F.aggregate(hit, F.col("body"), lambda body, t: F.regexp_replace(
            body, F.concat(F.lit(r"\Q"), t, F.lit(r"\E(?!\s*:)")), F.lit("null")))
        kept["body"] = F.when(F.col("_names").isNull(), F.col("body")).otherwise(erased)
    return marked.withColumns(kept).select(log.columns)


def without_customers(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """The orders, with those of the given accounts (``user_id``) as orders of guests."""
    marked = orders.join(accounts.select(F.col("user_id").alias("customer_id"), F.lit(True).alias("_gone")), "customer_id", "left")
    return marked.withColumns({
        "customer_id": F.when(F.col("_gone").isNull(), F.col("customer_id")),
        "is_guest": F.coalesce("_gone", "is_guest")}).select(orders.columns)


def trace_report(accounts: DataFrame, orders: DataFrame, assignments: DataFrame, requests: DataFrame, admin_requests: DataFrame) -> DataFrame:
    """Per deleted account, how many orders, assignments and requests of both logs name it.

    The last two arguments are results of :func:`mentions`; a request counts once per account.
    """
    ids = accounts.select("user_id").distinct()
    parts = {
        "orders": orders.select(F.col("customer_id").alias("user_id")), "assignments": assignments.select("user_id"),
        "requests": requests.select("row", "user_id").distinct(), "admin_requests": admin_requests.select("row", "user_id").distinct()}
    report = ids
    for name, rows in parts.items():
        report = report.join(rows.join(ids, "user_id", "left_semi").groupBy("user_id").agg(F.count("*").alias(name)), "user_id", "left")
    return report.na.fill(0)
