"""Requests that jobs make themselves, in the form of the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_requests(rows: DataFrame, op: str, target: str, body: Column) -> DataFrame:
    """One request ``op`` per row, with the columns of the request log.

    ``seq`` is unique but follows no order; the log that takes the requests in gives them
    their time and actor.
    """
    return rows.select(
        F.monotonically_increasing_id().alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("string").alias("store_id"), F.lit(None).cast("string").alias("actor_id"),
        F.lit(op).alias("op"), F.col(target).alias("target"), F.to_json(body).alias("body"))
