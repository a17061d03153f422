"""Words of many texts at once: where they start, and 64-bit hashes of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chainops.llm.ragged import raw_bytes

#: Every byte but ASCII white space.
NOT_BLANK = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
#: ASCII letters and digits, and all bytes of other characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: A-Z to a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (SplitMix64's finalizer)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def byte_keys(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A number for each byte at its place; a word's hash is made of their sum."""
    return mix((places.astype(np.uint64) << np.uint64(8) | values) + np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class Words:
    raw: np.ndarray  #: bytes of all texts
    starts: np.ndarray  #: of words, in bytes
    lengths: np.ndarray  #: in bytes
    per_text: np.ndarray  #: words of each text

    @classmethod
    def of(cls, raw: np.ndarray, edges: np.ndarray, inside: np.ndarray) -> Words:
        """Maximal runs of bytes for which ``inside`` holds, within each text."""
        member = np.concatenate([inside[raw], [False]])
        begins, ends = member[:-1].copy(), member[:-1] & ~member[1:]
        begins[1:] &= ~member[:-2]
        edge = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(raw))]
        begins[edge] = member[edge]
        ends[edge - 1] = member[edge - 1]
        starts = np.flatnonzero(begins)
        return cls(raw, starts, np.flatnonzero(ends) + 1 - starts, np.diff(np.searchsorted(starts, edges)))

    def coded(self) -> tuple[Words, np.ndarray]:
        """The distinct words, each as a text of its own, and the place of each word among them."""
        if not len(self.starts):
            return self, np.empty(0, np.int64)
        edges = np.append(self.starts, len(self.raw)).astype(np.int64)
        rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(edges), pa.py_buffer(self.raw)])
        coded = rows.dictionary_encode()
        codes = coded.indices.to_numpy()
        raw, edges = raw_bytes(coded.dictionary)
        lengths = np.empty(len(edges) - 1, np.int64)
        lengths[codes] = self.lengths
        return Words(raw, edges[:-1], lengths, np.ones(len(lengths), np.int64)), codes

    def hashes(self) -> np.ndarray:
        """A hash of each word's bytes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        spans = np.diff(np.append(self.starts, len(self.raw)))
        first = int(self.starts[0])
        place = np.arange(first, len(self.raw)) - np.repeat(self.starts, spans)
        values = byte_keys(place, self.raw[first:])
        values[place >= np.repeat(self.lengths, spans)] = 0  # what stands between words
        return mix(np.add.reduceat(values, self.starts - first))

    def prefixes(self, longest: int) -> np.ndarray:
        """Hashes of each word's first 1, 2, ... ``longest`` bytes, a row for each length; 0 where the word is shorter."""
        out = np.zeros((longest, len(self.starts)), np.uint64)
        total = np.zeros(len(self.starts), np.uint64)
        for k in range(longest):
            total += byte_keys(np.array(k), self.raw[np.minimum(self.starts + k, len(self.raw) - 1)])
            out[k] = np.where(self.lengths > k, mix(total + np.uint64(k)), 0)
        return out
