"""Document fingerprints that add up: a sum of wide vectors, one for each paragraph.

A paragraph's vector has the four 64-bit numbers of its 256-bit hash and a sketch
of 256 32-bit counters, to which each pair of neighbouring words adds or takes 1.
All are summed modulo powers of two, so the order of paragraphs doesn't matter,
and a paragraph is inserted or deleted by adding or taking its own fingerprint.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainops.llm.ragged import raw_bytes, starts_of, text_blocks
from chainops.llm.words import NOT_BLANK, Words, mix
from chainops.session import ship_code

_NOT_BREAK = np.arange(256) != 10
COUNTERS = 256
LAYOUT = np.dtype([("exact", "<u8", 4), ("sketch", "<i4", COUNTERS)])


def _wide(paragraphs: list[bytes]) -> np.ndarray:
    """The 256-bit hash of each paragraph, as a row of four numbers."""
    return np.frombuffer(b"".join(blake2b(p, digest_size=32).digest() for p in paragraphs), "<u8").reshape(-1, 4)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A record of ``LAYOUT`` for each text.  Paragraphs are lines; empty ones count too."""
    raw, edges = raw_bytes(texts)
    out = np.zeros(len(texts), LAYOUT)
    lines = Words.of(raw, edges, _NOT_BREAK)
    distinct, line = lines.coded()
    whole, at = distinct.raw.tobytes(), starts_of(lines.per_text)
    keys = _wide([whole[s:s + n] for s, n in zip(distinct.starts.tolist(), distinct.lengths.tolist(), strict=True)])
    blank = (np.diff(starts_of(raw == 10)[edges]) + 1 - lines.per_text).astype(np.uint64)
    sums = np.concatenate([np.zeros((1, 4), np.uint64), np.cumsum(keys[line], axis=0, dtype=np.uint64)])
    out["exact"] = sums[at[1:]] - sums[at[:-1]] + blank[:, None] * _wide([b""])
    words = Words.of(raw, edges, NOT_BLANK)
    distinct, word = words.coded()
    if len(word):
        keys = distinct.hashes()[word]
        before = np.concatenate([[np.uint64(0)], keys[:-1]])
        # A paragraph's first word has no neighbour before it.
        first = np.searchsorted(words.starts, lines.starts)
        before[first[first < len(before)]] = 0
        pair = mix(before * np.uint64(3) + keys)
        slot = np.repeat(np.arange(len(texts)), words.per_text) * COUNTERS + (pair % np.uint64(COUNTERS)).astype(np.int64)
        sign = (pair >> np.uint64(63)).astype(np.int64) * 2 - 1
        out["sketch"] = np.bincount(slot, sign, len(texts) * COUNTERS).astype(np.int64).astype(np.int32).reshape(-1, COUNTERS)
    return out


def add(a: np.ndarray, b: np.ndarray, times: int = 1) -> np.ndarray:
    """Fingerprints of all paragraphs of both; with ``times=-1``, of a's without b's."""
    out = a.copy()
    out["exact"] = a["exact"] + b["exact"] * np.array(times).astype(np.uint64)
    out["sketch"] = a["sketch"] + b["sketch"] * np.int32(times)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """About the share of word pairs that two texts have in common, 0 to 1; 1 for equal fingerprints."""
    x, y = a["sketch"].astype(np.float64), b["sketch"].astype(np.float64)
    both = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    common = np.clip(2 * (x * y).sum(axis=1) / np.maximum(both, 1), 0, 1)
    return np.where((a["exact"] == b["exact"]).all(axis=1), 1.0, common)


def fingerprint_texts(rows: DataFrame, text: str, others: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep``, each text column's fingerprint, and the others' likeness to ``text``.

    They are named ``<column>_fingerprint`` (binary) and ``<column>_likeness``.
    Whole texts are read; null texts count as empty, which is one empty paragraph.
    """
    ship_code(rows.sparkSession)
    columns = [text, *others]
    names = [*keep, *(f"{c}_fingerprint" for c in columns), *(f"{c}_likeness" for c in others)]

    def run(batches):
        for batch in batches:
            for begin, first in text_blocks(batch.column(text), 4 << 20):
                part = batch[begin:begin + len(first)]
                found = [np.concatenate([fingerprints(t) for _, t in text_blocks(part.column(c))]) for c in columns]
                binary = [pa.array([f.tobytes() for f in own], pa.binary()) for own in found]
                yield pa.record_batch([*(part.column(k) for k in keep), *binary, *(pa.array(likeness(found[0], f)) for f in found[1:])], names)

    schema = rows.select(*keep).schema
    for c in columns:
        schema = schema.add(f"{c}_fingerprint", "binary")
    for c in others:
        schema = schema.add(f"{c}_likeness", "double")
    return rows.select(*keep, *columns).mapInArrow(run, schema)
