"""Toxicity by a chain of linear classifiers.

Words and word beginnings that mark toxic documents are found in the labelled
ones.  Linear models predict in turn whether a document is badly toxic, by the
number and by the share of such words, and at last whether it is toxic at all.
Each also sees the probabilities of the models before it.  They are fitted on
out-of-fold probabilities, so that no model learns to trust predictions made for
its own training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainops.llm.labelled import training_sample
from chainops.llm.ragged import raw_bytes, starts_of, text_blocks
from chainops.llm.words import LOWER, WORD_BYTES, Words
from chainops.session import ship_code

#: In the chain's order: toxic with several marked words; toxic with many for its length; labelled toxic.
CATEGORIES = ("repeated", "concentrated", "toxic")
REPEATED_FROM, CONCENTRATED_FROM = 5, 0.02
#: Whole words, and their first 4, 5 and 6 bytes.
_BEGINNINGS = (4, 5, 6)


def _marks(distinct: Words) -> np.ndarray:
    """Keys of what each distinct word may be marked by, a row for each kind; 0 where there is none."""
    return np.vstack([distinct.hashes(), distinct.prefixes(max(_BEGINNINGS))[[k - 1 for k in _BEGINNINGS]]])


def _words(texts: pa.Array) -> Words:
    raw, edges = raw_bytes(texts)
    return Words.of(LOWER[raw], edges, WORD_BYTES)


def marked(texts: pa.Array, markers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, marker) pairs as two arrays; of each text, its marked words and all its words."""
    words = _words(texts)
    distinct, code = words.coded()
    if not len(code) or not len(markers):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts), np.int64), words.per_text
    keys = _marks(distinct)
    at = np.minimum(np.searchsorted(markers, keys), len(markers) - 1)
    hit = (markers[at] == keys) & (keys > 0)
    use = np.flatnonzero(hit.any(axis=0)[code])
    text = np.searchsorted(starts_of(words.per_text), use, "right") - 1
    pairs = np.unique(np.concatenate([text[h[code[use]]] * len(markers) + a[code[use]][h[code[use]]] for h, a in zip(hit, at, strict=True)]))
    return pairs // len(markers), pairs % len(markers), np.bincount(text, minlength=len(texts)), words.per_text


@dataclass(frozen=True)
class Chain:
    """``models[i]`` has a weight for each marker, one for each earlier category, and the intercept."""

    markers: np.ndarray  #: sorted keys
    models: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text, marker, *_ = marked(texts, self.markers)
        out, m = np.zeros((len(texts), len(CATEGORIES))), len(self.markers)
        for k, model in enumerate(self.models):
            odds = np.bincount(text, model[marker], len(texts)) + out[:, :k] @ model[m:m + k] + model[-1]
            out[:, k] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return out


def _fit_linear(rows: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the intercept comes last and isn't penalised."""
    rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
    step = 4 / (float((rows.astype(np.float64) ** 2).sum(axis=1).mean()) + 1)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for k in range(rounds):
        slope = rows.T @ (1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - y) / len(y)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - step * slope
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights


def fit_chain(rows: np.ndarray, categories: np.ndarray, folds: int = 3) -> np.ndarray:
    """One model for each column of ``categories``; rows of one fold get their probabilities from the others."""
    models, earlier = [], np.zeros((len(rows), 0), rows.dtype)
    for y in categories.T:
        seen, out = np.column_stack([rows, earlier]), np.zeros(len(rows), rows.dtype)
        for fold in range(folds):
            held = np.arange(len(rows)) % folds == fold
            model = _fit_linear(seen[~held], y[~held])
            out[held] = 1 / (1 + np.exp(-np.clip(seen[held] @ model[:-1] + model[-1], -30, 30)))
        model = _fit_linear(seen, y)
        models.append(np.concatenate([model[:-1], np.zeros(categories.shape[1] - earlier.shape[1] - 1), model[-1:]]))
        earlier = np.column_stack([earlier, out])
    return np.array(models)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 12_000, most_markers: int = 300) -> Chain:
    """Fit on the documents whose ``toxic`` is labelled 0 or 1, at most ``most`` of them.

    The models see the ``most_markers`` words and beginnings that tell most.
    Without labels of both kinds there are no markers, and nothing is called toxic.
    """
    ship_code(docs.sparkSession)
    sample = training_sample(docs, labels, "toxic", most).select("text", "label")

    def count(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                label = batch.column("label").to_numpy()[begin:begin + len(texts)]
                words = _words(texts)
                distinct, code = words.coded()
                if not len(code):
                    continue
                text, word = np.divmod(np.unique(np.repeat(np.arange(len(texts)), words.per_text) * len(distinct.starts) + code), len(distinct.starts))
                sums = [np.bincount(word[label[text] == y], minlength=len(distinct.starts)) for y in (1, 0)]
                keys = _marks(distinct)
                own, slot = np.unique(keys, return_inverse=True)
                toxic, clean = (np.bincount(slot.ravel(), np.tile(s, len(keys))).astype(np.int64) for s in sums)
                use = (own > 0) & (toxic > 0) | (clean > 0) & (own > 0)
                yield pa.record_batch([pa.array(own[use].view(np.int64)), pa.array(toxic[use]), pa.array(clean[use])], ["mark", "toxic", "clean"])

    of = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(of) < 2:
        return Chain(np.empty(0, np.uint64), np.tile(np.array([0.0] * len(CATEGORIES) + [-30.0]), (len(CATEGORIES), 1)))
    counts = sample.mapInArrow(count, "mark long, toxic long, clean long").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    told = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (of[0] / of[1]))
    best = counts.where("toxic > 1").withColumn("told", F.col("toxic") * told).where("told > 0").orderBy(F.desc("told"), "mark").limit(most_markers)
    markers = np.sort(np.array([r["mark"] for r in best.collect()], np.int64).view(np.uint64))

    def mark(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                text, marker, hits, words = marked(texts, markers)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(marker.astype(np.int32)))
                yield pa.record_batch([batch.column("label")[begin:begin + len(texts)], lists, pa.array(hits), pa.array(words)], ["label", "markers", "hits", "words"])

    found = sample.mapInArrow(mark, "label int, markers array<int>, hits long, words long").toArrow().to_pylist()
    found.sort(key=lambda r: (r["label"], r["markers"], r["hits"], r["words"]))  # the same folds whatever order the rows came in
    rows = np.zeros((len(found), len(markers)), np.float32)
    for row, r in zip(rows, found, strict=True):
        row[r["markers"]] = 1
    label, hits, words = (np.array([r[k] for r in found]) for k in ("label", "hits", "words"))
    toxic = label == 1
    return Chain(markers, fit_chain(rows, np.column_stack([toxic & (hits >= REPEATED_FROM), toxic & (hits >= CONCENTRATED_FROM * np.maximum(words, 1)), toxic]).astype(np.float32)))


def score_toxicity(docs: DataFrame, chain: Chain, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, a probability for each of ``CATEGORIES``, and ``is_toxic`` (the last is at least 0.5).

    Whole texts are read; null texts count as empty, and an empty text isn't
    toxic.  Repeated rows give repeated results.
    """
    ship_code(docs.sparkSession)
    names = [f"p_{c}" for c in CATEGORIES]

    def score(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                kept = (batch.column(k)[begin:begin + len(texts)] for k in keep)
                yield pa.record_batch([*kept, *map(pa.array, chain.probabilities(texts).T.copy())], [*keep, *names])

    schema = docs.select(*keep).schema
    for name in names:
        schema = schema.add(name, "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema).withColumn("is_toxic", F.col(names[-1]) >= 0.5)
