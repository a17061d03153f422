"""Byte-level BPE: encode and decode whole texts in numpy batches.

A batch of texts is split into words with array operations, equal words are
encoded once, and new words are merged together: their symbols lie in one flat
array, and each round merges every word's lowest-ranked pair, found by binary
search over the sorted pair keys.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chainops.llm.ragged import binary_blocks, gather, raw_bytes, starts_of, text_blocks
from chainops.session import ship_code

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Endings that the pretokenizer keeps apart from the word before them.
_ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NO_RANK = np.int64(1 << 40)
#: Words of more bytes are merged with a queue, as rounds would each scan all of them.
_LONG_WORD = 2000


@dataclass(frozen=True)
class Vocabulary:
    """Merge rules and token bytes as arrays (a few MB, whatever the corpus)."""

    pair_keys: np.ndarray  #: left id << 20 | right id, sorted
    pair_ranks: np.ndarray
    merged_ids: np.ndarray  #: by rank
    byte_ids: np.ndarray  #: id of each single byte
    token_bytes: np.ndarray  #: the bytes of all tokens, in id order
    token_starts: np.ndarray
    specials: dict[str, int]
    kinds: np.ndarray  #: of every code point: space, letter, number or other


def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[[ord(c) for c in run[0]]] = kind
    return kinds


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"]
    # Vocabularies write each byte as one visible character: itself if it is visible in Latin-1, else the next from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    token = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in specials}
    token |= {i: t.encode() for t, i in specials.items()}
    tokens = [token.get(i, b"") for i in range(max(token) + 1)]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        keys[order], order.astype(np.int64), np.array([ids[a + b] for a, b in pairs], np.int64),
        np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], np.int64),
        np.frombuffer(b"".join(tokens), np.uint8), starts_of(np.array([len(t) for t in tokens])), specials, _kinds(),
    )


class Codec:
    """Encodes and decodes batches; remembers the ids of up to ``cached`` words."""

    def __init__(self, vocabulary: Vocabulary, cached: int = 400_000):
        self.vocabulary, self.cached = vocabulary, cached
        self._byte_pairs = self._ranks(*(a.ravel() for a in np.meshgrid(vocabulary.byte_ids, vocabulary.byte_ids, indexing="ij")))
        self._words = pa.array([], pa.large_binary())
        self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        texts = texts.cast(pa.large_string())
        marked = np.zeros(len(texts), bool)
        for special in self.vocabulary.specials:
            marked |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_plain(texts)
        # Texts with special tokens are encoded in parts: what stands between them, and the tokens' own ids.
        split = regex.compile("(" + "|".join(map(regex.escape, self.vocabulary.specials)) + ")")
        parts, owner = [], []
        for i, text in enumerate(texts.to_pylist()):
            own = split.split(text) if marked[i] else [text]
            parts += own
            owner += [i] * len(own)
        special = np.array([self.vocabulary.specials.get(p, -1) for p in parts])
        ids, lengths = self._encode_plain(pa.array(["" if s >= 0 else p for p, s in zip(parts, special, strict=True)], pa.large_string()))
        at = starts_of(lengths)[:-1][special >= 0]
        return np.insert(ids, at, special[special >= 0]), np.bincount(owner, lengths + (special >= 0), len(texts)).astype(np.int64)

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, per_text = self._split(texts)
        if not len(words):
            return np.empty(0, np.int32), per_text
        coded = words.dictionary_encode()
        names, codes = coded.dictionary, coded.indices.to_numpy()
        at = pc.fill_null(pc.index_in(names, value_set=self._words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        fresh = names.take(pa.array(new))
        ids, lengths = self._merge(fresh)
        at[new] = len(self._words) + np.arange(len(new))
        ids, lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        if (room := self.cached - len(self._words)) > 0:
            self._words = pa.concat_arrays([self._words, fresh[:room]])
            self._lengths = lengths[:len(self._words)].copy()
            self._ids = ids[:int(self._lengths.sum())].copy()
        starts, word = starts_of(lengths), at[codes]
        counts = lengths[word]
        return gather(ids, starts[:-1][word], counts), np.diff(starts_of(counts)[starts_of(per_text)])

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the number of words of each text."""
        raw, edges = raw_bytes(texts)
        if not len(raw):
            return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
        char_at = np.flatnonzero((raw & 0xC0) != 0x80)
        chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        text_at = np.searchsorted(char_at, edges)  # in characters
        kind = self.vocabulary.kinds[chars]
        begins = np.empty(len(chars), bool)
        begins[1:] = kind[1:] != kind[:-1]
        first = text_at[:-1][text_at[:-1] < text_at[1:]]
        begins[first] = True
        # White space before a visible character gives up its last one, and a plain space joins that character.
        seen_next = np.append(kind[1:] != _SPACE, False)
        seen_next[first[1:] - 1] = False
        last_space = np.flatnonzero((kind == _SPACE) & seen_next)
        begins[last_space] = True
        begins[last_space[chars[last_space] == 32] + 1] = False
        quotes = np.flatnonzero((chars == 39) & begins)
        if len(quotes):
            text_end = text_at[np.searchsorted(text_at, quotes, "right")]
            for ending in _ENDINGS:
                fits = quotes + len(ending) <= text_end
                for k, letter in enumerate(ending):
                    fits &= chars[np.minimum(quotes + k, len(chars) - 1)] == ord(letter)
                begins[quotes[fits] + 1] = False
                after = quotes[fits] + len(ending)
                begins[after[after < text_end[fits]]] = True
        word_at = np.flatnonzero(begins)
        ends = np.append(char_at[word_at], len(raw)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(word_at), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
        return words, np.diff(np.searchsorted(word_at, text_at))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self.vocabulary.pair_keys, keys), len(self.vocabulary.pair_keys) - 1)
        return np.where(self.vocabulary.pair_keys[at] == keys, self.vocabulary.pair_ranks[at], _NO_RANK)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over all words at once: the ids of all words in one array, and the count of each."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        done_words, done_symbols = [], []
        for i in np.flatnonzero(sizes > _LONG_WORD).tolist():
            done_symbols.append(self._merge_long(words[i].as_py()))
            done_words.append(np.full(len(done_symbols[-1]), i))
        short = words if not done_words else words.filter(pa.array(sizes <= _LONG_WORD))
        raw = raw_bytes(short)[0]
        symbol = self.vocabulary.byte_ids[raw]
        word = np.repeat(np.arange(len(words)), np.where(sizes > _LONG_WORD, 0, sizes))
        rank = np.full(len(symbol), _NO_RANK)  # of the pair that starts here
        rank[:-1] = np.where(word[1:] == word[:-1], self._byte_pairs[raw[:-1].astype(np.int64) << 8 | raw[1:]], _NO_RANK)
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = lowest == _NO_RANK
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbol[over])
                symbol, word, rank, lowest = symbol[~over], word[~over], rank[~over], lowest[~over]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" pairs overlap: every other one merges, from the left.
            run = np.concatenate([[True], at[1:] != at[:-1] + 1])
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
            symbol[at] = self.vocabulary.merged_ids[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                follows = changed + 1 < len(word)
                follows[follows] = word[changed[follows] + 1] == word[changed[follows]]
                rank[changed] = _NO_RANK
                changed = changed[follows]
                rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        if not done_words:
            return np.empty(0, np.int32), sizes
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.bincount(word, minlength=len(words)).astype(np.int64)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """One long word: pairs wait in a queue by rank, then place."""
        symbol = self.vocabulary.byte_ids[np.frombuffer(word, np.uint8)]
        waiting = [(r, i, i + 1) for i, r in enumerate(self._ranks(symbol[:-1], symbol[1:]).tolist()) if r < _NO_RANK]
        heapq.heapify(waiting)
        symbols, after, before = symbol.tolist(), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        pairs = dict(zip(self.vocabulary.pair_keys.tolist(), self.vocabulary.pair_ranks.tolist(), strict=True))
        while waiting:
            rank, i, j = heapq.heappop(waiting)
            if symbols[i] < 0 or after[i] != j or pairs.get(symbols[i] << 20 | symbols[j]) != rank:
                continue  # one of the two has merged meanwhile
            symbols[i], symbols[j], after[i] = int(self.vocabulary.merged_ids[rank]), -1, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(word) and (found := pairs.get(symbols[a] << 20 | symbols[b])) is not None:
                    heapq.heappush(waiting, (found, a, b))
        return np.array([s for s in symbols if s >= 0], np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each row of ids; bytes that aren't UTF-8 become U+FFFD."""
        starts = self.vocabulary.token_starts
        sizes = np.diff(starts)[ids]
        data = gather(self.vocabulary.token_bytes, starts[:-1][ids], sizes).tobytes()
        ends = starts_of(sizes)[starts_of(lengths)].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def codec_of(shared, _made: dict = {}) -> Codec:
    """One codec per worker process and broadcast vocabulary, so that its cache outlives a task."""
    if shared.value is not (_made.get("of")):
        _made.update(of=shared.value, codec=Codec(shared.value))
    return _made["codec"]


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The token ids of every whole ``text``: ``doc_id, ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers, so that ids stay
    compact and can be hashed, cut and counted (4 bytes each) with SQL functions.
    Special tokens written out in a text get their own ids.  A null or empty text
    has no ids; repeated rows give repeated results; other columns are ignored.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def encode(batches):
        codec = codec_of(shared)
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                ids, lengths = codec.encode(texts)
                edges = pa.py_buffer(starts_of(lengths) * 4)
                rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, edges, pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([batch.column("doc_id")[begin:begin + len(texts)], rows.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, docs.select("doc_id").schema.add("ids", "binary"))


def decode_texts(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The text of every row of ``ids`` as ``text`` in their place, special tokens written out.

    Bytes that form no valid UTF-8 read as U+FFFD; null ids give an empty text.
    """
    ship_code(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    others = encoded.drop("ids", "text")

    def decode(batches):
        codec = codec_of(shared)
        for batch in batches:
            kept = batch.drop_columns(["ids"])
            for begin, rows in binary_blocks(batch.column("ids")):
                raw, edges = raw_bytes(rows)
                texts = codec.decode(np.frombuffer(raw.tobytes(), "<u4").astype(np.int64), np.diff(edges) // 4)
                yield pa.record_batch([*kept[begin:begin + len(rows)].columns, pa.array(texts, pa.string())], [*kept.schema.names, "text"])

    return encoded.drop("text").mapInArrow(decode, others.schema.add("text", "string"))
