"""Merkle manifest of a table: one root digest for all rows, and a proof for each row.

Rows are leaves of one tree per group, in a given order; the groups' roots are the
leaves of a tree above them.  A tree is built level by level.  Every node asks for the
nodes at its computed sibling places (its run's first place plus the offsets 0 to 15) by
an equijoin, which also gives its part of the proofs, and the node in slot zero of each
run emits the parent.  Digests are SHA-256 of their children's hexadecimal text.

Only counts of nodes reach Spark's driver.  Every level is written to the session's
shared work folder, so a lost executor costs one level at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainops.session import new_work_dir

#: Nodes under one parent.
FANOUT = 16
_PATH = "array<struct<before: binary, after: binary>>"


def record_hash(*values: Column) -> Column:
    """SHA-256 of a record's values in hexadecimal; a null differs from every value, and no two records read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(_text(level["before"]), below, _text(level["after"])), 256))


def path_hash(path: Column) -> Column:
    """A digest of all siblings on a path, from left to right and from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda level: _text(F.concat(level["before"], level["after"]))), ""), 256)


def merkle_manifest(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """All columns of ``rows``, with ``subroot``, ``root`` and ``path``.

    ``leaf`` is a row's digest in hexadecimal, ``subroot`` its group's and ``root`` the
    whole table's.  ``path`` has the siblings ``before`` and ``after`` each node from the
    leaf up to the root: ``fold(leaf, path)`` equals ``root`` for an unchanged row.
    Within a group rows stand in the given order, groups in that of their names'
    UTF-8 bytes; nulls come first, as a group of their own.  Rows that are equal in the
    order's columns stand in the order of their leaves, so that repeated rows always give
    the same root.  A group of one row has its leaf as subroot.  An empty table has no
    rows and no root.  Columns of ``rows`` named like a result are replaced.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "merkle")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate(order)]
    # The tree's name: empty for null, else marked, which keeps the order of bytes.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows.select(F.struct(*kept).alias("row"), tree, *keys, F.unhex(leaf).alias("digest")).write.parquet(f"{folder}/leaves")
    leaves, most = _placed(spark.read.parquet(f"{folder}/leaves"), [f"key{i}" for i in range(len(order))], f"{folder}/places")
    levels, subroots = _climb(leaves.select("tree", "place", "digest", "count"), most, f"{folder}/groups")

    above = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "height", "digest")
    above, most = _placed(above, ["of"], f"{folder}/roots")
    top, root = _climb(above.select("tree", "place", "digest", "count"), most, f"{folder}/top")
    ends = root.select("tree", "height", F.array().cast(_PATH).alias("path"), F.struct(F.col("digest").alias("root")).alias("known"))
    above = above.withColumnRenamed("height", "own_height")
    ends = _descend(above, top, ends).select(
        F.col("of").alias("tree"), F.col("own_height").alias("height"), "path", F.struct("known.root", F.col("digest").alias("subroot")).alias("known"))
    ends.write.parquet(f"{folder}/ends")
    found = _descend(leaves, levels, spark.read.parquet(f"{folder}/ends"))
    return found.select("row.*", _text(F.col("known.subroot")).alias("subroot"), _text(F.col("known.root")).alias("root"), "path")


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _placed(rows: DataFrame, order: list[str], path: str) -> tuple[DataFrame, int]:
    """Adds each row's ``place`` in its tree and the tree's ``count``; also gives the largest count.

    Rows are sorted over all tasks, and each task's rows of a tree are counted on from
    those of the tasks before it, so a tree may be of any size.
    """
    order = ["tree", *order, "digest"]
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_.select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    runs = rows.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("own"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("slice")) - F.col("own") - F.col("first")
    runs = runs.select("tree", "slice", before.alias("shift"), F.sum("own").over(tree).alias("count"))
    most = runs.agg(F.max("count")).first()[0]
    return rows.join(runs, ["tree", "slice"]).withColumn("place", F.col("at") + F.col("shift")).drop("slice", "at", "shift"), most or 0


def _climb(nodes: DataFrame, most: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Builds all trees (``tree, place, digest, count``), the largest with ``most`` leaves.

    Gives each level's siblings (``tree, place, before, after``) and the roots (``tree, height, digest``).
    """
    spark, levels, roots = nodes.sparkSession, [], []
    while most > 1:
        level = len(levels)
        roots.append(nodes.where("count = 1").select("tree", F.lit(level).alias("height"), "digest"))
        nodes = nodes.where("count > 1")
        first = F.col("place") - F.col("place") % FANOUT
        asked = nodes.select("tree", "place", "count", F.explode(F.sequence(first, F.least(first + FANOUT, "count") - 1)).alias("sibling"))
        met = asked.join(nodes.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])
        runs = met.groupBy("tree", "place", "count").agg(F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"))
        digests = lambda run: F.aggregate(run, F.lit(b""), lambda all_, node: F.concat(all_, node["digest"]))
        side = lambda keep: digests(F.filter("run", lambda node: keep(node["sibling"], F.col("place"))))
        parent = F.when(F.col("place") % FANOUT == 0, F.unhex(F.sha2(_text(digests(F.col("run"))), 256)))
        runs.select("tree", "place", "count", side(lambda a, b: a < b).alias("before"), side(lambda a, b: a > b).alias("after"), parent.alias("parent")).write.parquet(f"{folder}/{level}")
        done = spark.read.parquet(f"{folder}/{level}")
        levels.append(done.select("tree", "place", "before", "after"))
        up = lambda c: F.floor((F.col(c) + FANOUT - 1) / FANOUT).cast("long")
        nodes = done.where("parent is not null").select("tree", up("place").alias("place"), F.col("parent").alias("digest"), up("count").alias("count"))
        most = -(-most // FANOUT)
    roots.append(nodes.select("tree", F.lit(len(levels)).alias("height"), "digest"))
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return levels, found


def _descend(leaves: DataFrame, levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Adds to each leaf its path and what is ``known`` of its tree; ``ends`` has both for the roots."""
    at = lambda height: ends.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), F.col("path").alias("rest"), "known")
    above = at(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        nodes = levels[height].withColumn("parent", F.floor(F.col("place") / FANOUT))
        if not height:
            nodes = leaves.join(nodes, ["tree", "place"])
        path = F.concat(F.array(F.struct("before", "after")), F.col("rest")).alias("path")
        kept = leaves.columns if not height else ["tree", "place"]
        found = nodes.join(above, ["tree", "parent"]).select(*kept, path, "known")
        above = found.select("tree", F.col("place").alias("parent"), F.col("path").alias("rest"), "known").union(at(height)) if height else found
    single = leaves.where("count = 1").join(at(0), "tree").select(*leaves.columns, F.col("rest").alias("path"), "known")
    return above.union(single) if levels else single
