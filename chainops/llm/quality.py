"""Document quality by Bradley-Terry ranking.

Every pair of a good and a bad document is a game that the good one should
win.  Logistic loss on the difference of the two documents' features gives the
weights of a linear strength; the quantile of all labelled documents' strengths
at the share of bad documents gives the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainops.llm.labelled import known_labels
from chainops.llm.ragged import raw_bytes, starts_of, text_blocks
from chainops.llm.words import NOT_BLANK, Words
from chainops.session import new_work_dir, ship_code

#: A document counts as good from this score on.
GOOD_FROM = 0.3
FEATURES = ("capitals", "symbols", "repeated words", "words of symbols", "word length", "length")
#: Features are whole numbers of such parts, so sums over documents are the same in any order.
PARTS = 1 << 16
#: Ranges of strength within 1 whose documents meet others together.
RANGES = 16
_SYMBOLS = np.array([chr(b) in "!#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)])
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text, all zero for an empty one; length is all that long texts add."""
    raw, edges = raw_bytes(texts)
    words = Words.of(raw, edges, NOT_BLANK)
    distinct, code = words.coded()
    last = starts_of(words.per_text)
    again = np.zeros(len(code), np.int64)
    again[1:] = code[1:] == code[:-1]
    again[last[:-1][words.per_text > 0]] = 0
    symbolic = _SYMBOLS[distinct.raw[distinct.starts]] & (distinct.lengths == 1) if len(code) else np.empty(0, bool)
    total = lambda values, at: np.diff(starts_of(values)[at])
    of_bytes, of_words = np.maximum(np.diff(edges), 1), np.maximum(words.per_text, 1)
    shares = np.column_stack([
        total(_CAPITALS[raw], edges) / of_bytes, total(_SYMBOLS[raw], edges) / of_bytes,
        total(again, last) / of_words, total(symbolic[code], last) / of_words,
        np.minimum(total(words.lengths, last) / of_words, 40) / 40, np.log1p(words.per_text) / 20,
    ])
    return np.rint(shares * PARTS).astype(np.int64)


@dataclass(frozen=True)
class Ranking:
    weights: np.ndarray
    threshold: float  #: the strength that scores ``GOOD_FROM``

    def scores(self, rows: np.ndarray) -> np.ndarray:
        odds = rows @ self.weights - self.threshold + np.log(GOOD_FROM / (1 - GOOD_FROM))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _strength(weights: np.ndarray) -> Column:
    return reduce(add, (F.col(f"x{k}") * F.lit(float(w)) for k, w in enumerate(weights)))


def _by_strength(rows: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For good, then bad rows: count, sum and sum of outer products in each narrow range of strengths."""
    width = len(weights)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = [F.sum(f"x{i}") for i in range(width)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]
    found = rows.groupBy("label", F.floor(_strength(weights) * RANGES).alias("range")).agg(F.count("*"), *sums).toArrow()
    table = np.array([c.to_numpy() for c in found.columns], float).T
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    outer = np.zeros((len(table), width, width))
    for k, (i, j) in enumerate(pairs):
        outer[:, i, j] = outer[:, j, i] = table[:, 3 + width + k]
    return [(table[own, 2], table[own, 3:3 + width], outer[own]) for own in (table[:, 0] == 1, table[:, 0] == 0)]


def _strength_at(rows: DataFrame, weights: np.ndarray, rank: int) -> float:
    """The middle between the strengths of the rows at ``rank`` (from 1, ascending) and after it, within 1/1024."""
    strength = _strength(weights)
    found = rows.groupBy(F.floor(strength * 1024).alias("range")).agg(F.count("*").alias("n"), F.min(strength).alias("low"), F.max(strength).alias("high")).toArrow().sort_by("range")
    upto, low, high = np.cumsum(found["n"].to_numpy()), found["low"].to_numpy(), found["high"].to_numpy()
    at, after = np.searchsorted(upto, [rank, rank + 1])
    return float(high[at] + (low[after] if after > at else high[at])) / 2


def fit_ranking(rows: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit strengths on all pairs of a good and a bad row by Newton's method.

    ``rows`` has ``label`` and the features ``x0, x1, ...``.  Rows of nearly equal
    strength meet the others together, so each step costs one pass over the rows,
    not over their pairs.  Without rows of both kinds nothing can be ranked: every
    document then scores ``GOOD_FROM``, so that none is rejected.
    """
    weights = np.zeros(len(FEATURES))
    scale = None
    for _ in range(25):
        (won, won_sum, won_outer), (lost, lost_sum, lost_outer) = _by_strength(rows, weights)
        if not len(won) or not len(lost):
            return Ranking(weights, 0.0)
        pairs = won.sum() * lost.sum()
        if scale is None:
            total = won.sum() + lost.sum()
            mean = (won_sum.sum(axis=0) + lost_sum.sum(axis=0)) / total
            spread = np.diagonal(won_outer.sum(axis=0) + lost_outer.sum(axis=0)) / total - mean ** 2
            scale = np.sqrt(np.maximum(spread, 1))
        ahead = (won_sum @ weights / won)[:, None] - lost_sum @ weights / lost
        upset = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
        open_ = upset * (1 - upset)
        slope = (won_sum.T @ (upset @ lost) - lost_sum.T @ (won @ upset)) / pairs / scale - penalty * weights * scale
        cross = won_sum.T @ open_ @ lost_sum
        bend = np.tensordot(open_ @ lost, won_outer, 1) + np.tensordot(won @ open_, lost_outer, 1) - cross - cross.T
        step = np.linalg.solve(bend / pairs / np.outer(scale, scale) + penalty * np.eye(len(weights)), slope)
        weights = weights + step / scale
        if np.abs(step).max() < 1e-3:
            break
    return Ranking(weights, _strength_at(rows, weights, int(lost.sum())))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on every document whose ``quality`` is labelled 0 or 1.

    Features are measured once and kept in the session's shared work folder; only
    sums over ranges of strength reach the driver.
    """
    spark = docs.sparkSession
    ship_code(spark)
    names = [f"x{k}" for k in range(len(FEATURES))]

    def measure(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                yield pa.record_batch([batch.column("doc_id")[begin:begin + len(texts)], *map(pa.array, features(texts).T.copy())], ["doc_id", *names])

    schema = docs.select("doc_id").schema
    for name in names:
        schema = schema.add(name, "long")
    folder = new_work_dir(spark, "quality")
    measured = docs.select("doc_id", "text").mapInArrow(measure, schema)
    measured.join(known_labels(labels, "quality"), "doc_id").select("label", *names).write.parquet(folder)
    return fit_ranking(spark.read.schema("label int, " + ", ".join(f"{n} long" for n in names)).parquet(folder))


def score_quality(docs: DataFrame, ranking: Ranking, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``score`` and ``predicted`` of every document, from its whole text only.

    ``score`` lies between 0 and 1; ``predicted`` is 1 from ``GOOD_FROM`` on.
    Null texts count as empty; repeated rows give repeated results.
    """
    ship_code(docs.sparkSession)

    def score(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                kept = (batch.column(k)[begin:begin + len(texts)] for k in keep)
                yield pa.record_batch([*kept, pa.array(ranking.scores(features(texts)))], [*keep, "score"])

    scored = docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, docs.select(*keep).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
