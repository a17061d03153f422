"""Exact top-k inner-product search by pivot elimination.

Distances to a few dozen pivots bound every distance from below (triangle
inequality), and so every inner product from above.  Each query evaluates
candidates in the order of their bounds and stops when its k-th best score
beats all bounds that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.session import ship_code

#: Vectors that meet in one task: about so many candidates with so many queries.
CANDIDATES, QUERIES = 8192, 2048
_STEP = 512


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's k best candidates but itself, ties to smaller ids."""
    squares, own = (rows ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    of_pivots = (pivots ** 2).sum(axis=1)
    to_pivots = np.sqrt(np.maximum(squares + of_pivots[:, None] - 2 * pivots @ rows.T, 0))
    from_queries = np.sqrt(np.maximum(own[:, None] + of_pivots - 2 * queries @ pivots.T, 0))
    out = []
    for query, query_id, square, distances in zip(queries, query_ids.tolist(), own, from_queries, strict=True):
        apart = np.abs(to_pivots - distances[:, None]).max(axis=0)
        bound = (square + squares - apart ** 2) / 2 + 1e-6 * (square + squares + 1)  # with room for rounding
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound)
        best: list[tuple[int, int]] = []
        for begin in range(0, len(order), _STEP):
            part = order[begin:begin + _STEP]
            if len(best) == k and -best[-1][0] > bound[part[0]]:
                break
            part = part[bound[part] > -np.inf]
            scores = rows[part] @ query
            first = np.lexsort((ids[part], -scores))[:k]
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores[first], ids[part][first], strict=True)])[:k]
        out += [(query_id, i, -s) for s, i in best]
    return out


def top_k(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = 32) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best partners of every query by integer inner product.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of integers; ``is_query``
    is a condition on ``vec_id``.  Every other row is a candidate, also other
    queries; equal scores rank by smaller ``vec_id``.  Null vectors and vectors
    with null components take no part, and only vectors of one length are
    compared, empty ones with each other at a score of 0.  Rows that repeat an id
    are no partners of each other.  An empty table has no result.  Queries and candidates meet in blocks of bounded size, and the
    ``pivots`` rows sent to all tasks are the only fixed set.
    """
    ship_code(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    counts = rows.agg(F.count("*").alias("all"), F.count_if(F.expr(is_query)).alias("queries")).first()
    across, down = max(1, -(-counts["all"] // CANDIDATES)), max(1, -(-counts["queries"] // QUERIES))
    chosen = [np.array(r["vector"]) for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]

    def search(table):
        side = table["is_query"].to_numpy()
        ids = table["vec_id"].to_numpy()
        size = table["size"][0].as_py()
        matrix = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), size)
        near = np.array([p for p in chosen if len(p) == size] or [np.zeros(size)])
        found = best_of_block(matrix[side], ids[side], matrix[~side], ids[~side], near, k) if side.any() and not side.all() else []
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    block = lambda n, other: F.pmod(F.xxhash64("vec_id", F.lit(other)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = rows.where(is_query).select("*", F.lit(True).alias("is_query"), block(down, "query").alias("q")).select("*", each(across).alias("c"))
    offered = rows.select("*", F.lit(False).alias("is_query"), each(down).alias("q"), block(across, "candidate").alias("c"))
    found = asked.unionByName(offered).withColumn("size", F.size("vector")).groupBy("c", "q", "size").applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
