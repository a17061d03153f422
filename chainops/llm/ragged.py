"""Numpy helpers for ragged data: many variable-length rows kept in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offset of each row, and the total at the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows ``flat[start : start + length]``, one after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or binary array without nulls, and each row's edges in them."""
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[edges[0]:edges[-1]], edges - edges[0]


def text_blocks(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a string array of about ``most_bytes`` each, with their first row.

    A longer text forms a slice of its own.  Nulls read as empty texts.
    """
    return _blocks(pc.fill_null(texts.cast(pa.large_string()), ""), most_bytes)


def binary_blocks(rows: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The same for a binary array."""
    return _blocks(pc.fill_null(rows.cast(pa.large_binary()), b""), most_bytes)


def _blocks(rows: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    sizes = np.cumsum(pc.binary_length(rows).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(rows):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield begin, rows[begin:end]
        begin = end
