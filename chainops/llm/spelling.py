"""Groups of spelling variants: words one edit apart, the rarer below the commoner.

Words are runs of Latin letters up to U+00FF, so each letter is one byte in Latin-1 and
words of one length form a matrix.

1. The vocabulary is counted over all texts and sets bits in blocked Bloom filters, one
   for each word length.  Their total size has a fixed bound, whatever the vocabulary's
   size, and they are broadcast.
2. Each word's edits are generated and probed against the filter of their length.  Only
   those that may be words leave the task.  Of each pair one side generates the other:
   the longer word by deletions, or the smaller one by replacements.
3. An exact join with the vocabulary removes the filters' false positives, so the result
   doesn't depend on the filters' size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.llm.words import mix
from chainops.session import new_work_dir, ship_code

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_GAP = re.compile("[^A-Za-zÀ-ÿ]")
#: The letters of words in order, as A-Z are in lower case.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
#: Blocks of 64 bits, each word sets 4 in one of them; over all lengths there are at most so many (32 MB).
BLOCKS_PER_WORD, MOST_BLOCKS = 0.25, 1 << 22
#: Edits probed at once.
_AT_ONCE = 1 << 20


def runs(text: str, step: int = 1 << 20) -> Iterator[list[str]]:
    """The words of a text, some at a time, so that a very long text needs little memory."""
    begin = 0
    while begin < len(text):
        gap = _GAP.search(text, begin + step)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, begin, end)
        begin = end


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of all texts, with A-Z in lower case; null texts have no words.

    Each batch of texts is counted before the shuffle.
    """
    ship_code(docs.sparkSession)

    def count(batches):
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                for words in runs(text.as_py() or ""):
                    found.update(words)
            lower = [w.encode().lower() for w in found]  # of bytes, only A-Z have lower case
            yield pa.record_batch([pa.array(lower, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _matrices(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the array, and their letters, a row for each."""
    texts = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(t) for t in texts], np.int64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join(texts[i] for i in at), np.uint8).reshape(-1, length)


def _keys(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A number for each letter at its place; a word's hash is the exclusive or of its letters' numbers."""
    return mix((places.astype(np.uint64) << np.uint64(8) | letters) + np.uint64(0x9E3779B97F4A7C15))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its bits there."""
    hashes, bits = mix(hashes), np.zeros(hashes.shape, np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (hashes >> np.uint64(40 + 6 * k) & np.uint64(63))
    return (hashes & np.uint64((1 << 40) - 1)) % np.uint64(blocks), bits


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of the words, as 64-bit blocks.

    Blocks are put together by Spark; what reaches the driver is at most ``MOST_BLOCKS``
    blocks, and one for each length.
    """
    sizes = {r.length: r.n for r in words.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    share = min(BLOCKS_PER_WORD, MOST_BLOCKS / max(1, sum(sizes.values())))
    blocks = {length: 1 + int(n * share) for length, n in sizes.items()}

    def fill(batches):
        for batch in batches:
            for _, letters in _matrices(batch.column(0)):
                length = letters.shape[1]
                hashes = np.bitwise_xor.reduce(_keys(np.arange(length), letters), axis=1)
                block, bits = _bits(hashes, blocks[length])
                yield pa.record_batch([pa.array(np.full(len(block), length)), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    filled = words.select("word").mapInArrow(fill, "length bigint, block bigint, bits bigint").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (filled[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {size: np.zeros(count, np.uint64) for size, count in blocks.items()}
    for size in filters:
        own = length == size
        filters[size][block[own]] = bits[own].view(np.uint64)
    return filters


def likely_edits(letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """For words of one length, the edits that may be words: places of the words, and the edits.

    These are all deletions, and replacements of a letter by a later one.  Each edit
    comes once: of equal neighbouring letters only the first is deleted.
    """
    count, length = letters.shape
    shorter, same = filters.get(length - 1), filters.get(length)
    rows = max(1, _AT_ONCE // (length * len(LETTERS)))
    wide = max(1, _AT_ONCE // len(LETTERS))  # letters replaced at once, for very long words
    for begin in range(0, count, rows):
        part = letters[begin:begin + rows]
        keys = _keys(np.arange(length), part)
        whole = np.bitwise_xor.reduce(keys, axis=1)
        if shorter is not None and length > 1:
            # Without letter i: those before it, and those after it one place to the left.
            left = np.bitwise_xor.accumulate(keys, axis=1) ^ keys
            moved = _keys(np.arange(length - 1), part[:, 1:])
            right = np.zeros_like(left)
            right[:, :-1] = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1]
            block, bits = _bits(left ^ right, len(shorter))
            hit = shorter[block] & bits == bits
            hit[:, 1:] &= part[:, 1:] != part[:, :-1]
            word, place = np.nonzero(hit)
            yield begin + word, [(w[:i] + w[i + 1:]).decode("latin-1") for w, i in zip(map(bytes, part[word]), place.tolist(), strict=True)]
        for low in range(0, length, wide):
            places = np.arange(low, min(low + wide, length))
            changed = (whole[:, None] ^ keys[:, places])[:, :, None] ^ _keys(places[:, None], LETTERS)
            block, bits = _bits(changed, len(same))
            hit = (same[block] & bits == bits) & (LETTERS > part[:, places, None])
            word, place, letter = np.nonzero(hit)
            yield begin + word, [(w[:i] + new + w[i + 1:]).decode("latin-1") for w, i, new in zip(map(bytes, part[word]), places[place].tolist(), map(bytes, LETTERS[letter, None]), strict=True)]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of different words that one inserted, deleted or replaced letter turns into each other, both ways round."""
    spark = words.sparkSession
    ship_code(spark)
    filters = spark.sparkContext.broadcast(bloom_filters(words))

    def probe(batches):
        for batch in batches:
            for at, letters in _matrices(batch.column(0)):
                for word, edits in likely_edits(letters, filters.value):
                    yield pa.record_batch([batch.column(0).take(pa.array(at[word])), pa.array(edits, pa.string())], ["word", "near"])

    found = words.select("word").mapInArrow(probe, "word string, near string").join(words.select(F.col("word").alias("near")), "near", "left_semi")
    return found.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair")).select("pair.*")


def _roots(spark: SparkSession, forms: DataFrame, longest: int, folder: str) -> DataFrame:
    """``word, root`` for words that have a form; each step doubles how far a word has followed its forms."""
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    steps, now = 0, spark.read.parquet(f"{folder}/0")
    while 1 << steps < longest:
        steps += 1
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/{steps}")
        now = spark.read.parquet(f"{folder}/{steps}")
    return now


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word with at least ``shortest`` letters and ``least`` occurrences.

    Words are counted over all texts (column ``text``; nulls have none; other columns
    aren't read).  ``n_near`` counts the words one edit away.  The commonest of them, of
    equally common ones the first in code-point order, is a word's ``form`` if it occurs
    at least ``times`` as often as the word; ``root`` is the last form that forms lead to,
    or the word itself.  Without texts there are no words.
    """
    if times < 2:
        raise ValueError("forms must be commoner than their variants")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "spelling")
    count_words(docs).where((F.char_length("word") >= shortest) & (F.col("n") >= least)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    nearby = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = nearby.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    fits = -F.col("best.col1") >= times * F.col("n")
    words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.col1")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # Each form is at least so many times as common as the word below it, which bounds the way to a root.
    most, longest = words.agg(F.max("n")).first()[0] or 0, 1
    while least * times ** longest <= most:
        longest += 1
    roots = _roots(spark, forms.where("form is not null"), longest, f"{folder}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
