"""Token ids, length limits and packing against the tokenizers library and plain counting."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chainops.llm import bpe, lengths, packing
from chainops.llm.queries import byte_bpe
from chainops.llm.ragged import starts_of


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(byte_bpe())


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.load_vocabulary(byte_bpe()), cached=500)


def _same(codec, tokenizer, texts):
    ids, counts = codec.encode(pa.array(texts, pa.string()))
    edges = starts_of(counts)
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)] == want
    assert codec.decode(ids, counts) == [tokenizer.decode(w, skip_special_tokens=False) for w in want]


def test_codec_equals_library(codec, tokenizer):
    draw = random.Random(3)
    pieces = [" ", " ", "a", "b", "'s", "'re", "é", "1", "\n", "\t", ".", "!!", "日", "x", "\x1c", "<|endoftext|>", "🎉", "​", " "]
    _same(codec, tokenizer, ["", " ", "it's we'll", "a   b \n c\n\n d", "a" * 5000, "<|endoftext|>"])
    _same(codec, tokenizer, ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(5000)])
    _same(codec, tokenizer, ["".join(draw.choices("etaoinshr", k=k)) for k in (1999, 2001, 9000)])


def test_round_trip_and_limits(spark, tiny_dir, tokenizer):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    decoded = bpe.decode_texts(bpe.encode_texts(docs, byte_bpe()), byte_bpe())
    assert {r.doc_id: r.text for r in decoded.collect()} == texts
    sizes = np.array([len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts.values()])
    rows = lengths.context_limits(lengths.count_tokens(docs, byte_bpe())).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(sizes.tolist())
    for r in rows:
        assert r.docs_longer == (sizes > r.n_tokens).sum()
        assert r.tokens_kept == np.minimum(sizes, r.n_tokens).sum() and r.tokens_cut == sizes.sum() - r.tokens_kept
        assert r.share_whole == pytest.approx((sizes <= r.n_tokens).mean())


def test_packing_covers_every_token_and_keeps_shares(spark, tokenizer):
    draw = random.Random(5)
    words = ["the", "and", "store", "menu", "order", "rice"]
    rows = [(i, "big" if i % 4 else "small", " ".join(draw.choices(words, k=draw.randint(0, 900)))) for i in range(400)] + [(900, None, None), (901, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, _, t in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack(docs, byte_bpe()).collect():
        assert p.doc_tokens == len(want[p.doc_id])
        assert zlib.crc32(np.array(want[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()) == zlib.crc32(p.ids)
        pieces[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length, p.doc_id))
    for found, sizes in ((pieces, {i: {len(w)} for i, w in want.items()}), (sequences, defaultdict(lambda: {2**k for k in range(11)}))):
        for key, parts in found.items():
            end = 0
            for part in sorted(parts):
                assert part[0] == end
                end += part[1]
            assert end in sizes[key]
    assert set(pieces) == set(want)
    small = {i for i, s, _ in rows if s == "small"}
    share = sum(len(want[i]) for i in small) / sum(map(len, want.values()))
    full = [sum(n for _, n, i in s if i in small) / 1024 for s in sequences.values() if sum(n for _, n, _ in s) == 1024]
    assert np.mean(full) == pytest.approx(share, abs=0.05) and np.std(full) < 0.3
