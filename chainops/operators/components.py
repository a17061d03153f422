"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Alternating star steps hang each node's larger, then its smaller neighbours
    below the smallest one, until every component is a star.  Each round is written
    to the shared work folder, which cuts the lineage and outlives executors.  Joins are merge joins, as broadcasts of
    every round would add up on the driver.
    """
    spark = edges.sparkSession
    folder, seen = new_work_dir(spark, "components"), None
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now.write.parquet(f"{folder}/edges")
    now = spark.read.parquet(f"{folder}/edges")
    for turn in range(100):
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        joined.union(lowest.select("a", F.col("low").alias("b"))).distinct().write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError("the components didn't settle in 100 rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
