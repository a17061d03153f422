"""N-gram Jaccard join: which documents have nearly the same set of word n-grams.

1. Columns (n-grams) are dealt into blocks by hash.  Two sets of such a size can
   differ in so few n-grams that, with more blocks than that, a number of blocks must
   be the same in both: pairs that share fewer can't link and are dropped.
2. Documents connected by what is left form candidate groups.  For each group the
   product of its sparse document-by-n-gram matrix with itself is summed up block by
   block; pairs that can no longer reach the overlap their sizes ask for are dropped.
3. Links are reduced to one per document and task before they are connected.

The result is exact (up to collisions of 64-bit hashes), and equal sets are joined
only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.operators.components import connected_components
from chainops.llm.ragged import raw_bytes, starts_of, text_blocks
from chainops.llm.words import LOWER, NOT_BLANK, Words, mix
from chainops.session import new_work_dir, ship_code

#: N-grams in at least so many documents of one batch are counted over all documents; the commonest choose no candidates.
COMMON_FROM, MOST_COMMON = 4, 100_000
#: Documents and n-grams of one side of a matrix product.
BLOCK_DOCS, BLOCK_GRAMS = 1024, 4_000_000
_COLUMNS = 2048
#: Shared blocks are counted for each pair of documents up to so many that share one; more are taken as a group.
PAIRED = 12


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text in one array, and their number for each text.

    Words are runs between ASCII white space with A-Z in lower case; fewer than n form one n-gram.
    """
    raw, edges = raw_bytes(texts)
    words = Words.of(LOWER[raw], edges, NOT_BLANK)
    distinct, code = words.coded()
    if not len(code):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    keys, ends = distinct.hashes()[code], starts_of(words.per_text)[1:]
    text = np.repeat(np.arange(len(texts)), words.per_text)
    left = ends[text] - np.arange(len(code))
    begin = np.flatnonzero((left >= n) | (words.per_text[text] < n) & (left == words.per_text[text]))
    gram = np.zeros(len(begin), np.uint64)
    for k in range(n):
        inside = left[begin] > k
        gram[inside] = mix(gram[inside] * np.uint64(3) + keys[begin[inside] + k] + np.uint64(k + 1))
    order = np.lexsort((gram, text[begin]))
    gram, text = gram[order], text[begin][order]
    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])])
    return gram[new], np.bincount(text[new], minlength=len(texts)).astype(np.int64)


class Blocks:
    """How sets are dealt into column blocks, so that sets with a Jaccard similarity of ``percent`` share one."""

    def __init__(self, percent: int):
        self.percent, tops = percent, [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 3 // 2))
        self.tops = np.array(tops)  # largest set size of each band; linked sets are in one band or in neighbouring ones
        differ = 2 * self.tops * (100 - percent) // (100 + percent)
        self.same = 1 + -(-differ // 4)  # blocks that linked sets share at least
        self.count = differ + self.same

    def keys(self, grams: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The blocks of each set as three arrays: the set's place, the block's key, and how many keys linked sets share."""
        low = np.searchsorted(self.tops, sizes)
        high = np.searchsorted(self.tops, sizes * 100 // self.percent)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        rare = np.ones(len(grams), bool) if not len(common) else common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams
        out = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        for ahead in range(int((high - low).max(initial=0)) + 1):
            use = (sizes > 0) & (low + ahead <= high)
            # Without common n-grams sets differ no more than with them, and empty blocks tell nothing.  Sets
            # with too few filled blocks also use all n-grams, and if need be all blocks.
            use = self._band(grams[rare], owner[rare], use, low + ahead, 0, out)
            use = self._band(grams, owner, use, low + ahead, 1, out)
            self._band(grams, owner, use, low + ahead, 2, out)
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def _band(self, grams: np.ndarray, owner: np.ndarray, use: np.ndarray, band: np.ndarray, level: int, out: list) -> np.ndarray:
        """Adds the keys of one band for the sets in ``use``; tells which of them have too many empty blocks."""
        if not use.any():
            return use
        band = np.minimum(band, len(self.tops) - 1)
        count = np.where(use, self.count[band], 0)
        first = starts_of(count)
        grams, owner = grams[use[owner]], owner[use[owner]]
        slot = first[owner] + (mix(grams) % count[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        held, at = np.unique(slot[order], return_index=True)
        sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        if len(held):
            sums[held], filled[held] = np.add.reduceat(mix(grams[order] + np.uint64(7)), at), True
        of = np.repeat(np.arange(len(use)), count)
        need = self.same[band] - (np.bincount(of[~filled], minlength=len(use)) if level < 2 else 0)
        emit = np.flatnonzero(filled) if level < 2 else np.arange(len(of))
        place = (emit - first[of[emit]]).astype(np.uint64)
        out.append((of[emit], mix(sums[emit] + mix(place * np.uint64(4) + np.uint64(level) + (band[of[emit]].astype(np.uint64) << np.uint64(48)))), need[of[emit]]))
        return use & (need < 1)


def overlaps(sets: list[np.ndarray], split: int | None, percent: int) -> np.ndarray:
    """Which of the sets are linked, as a matrix; with ``split``, only sets before that place with those after it.

    The matrix product runs over blocks of columns, rarest first.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    column, alone = rank[column], int((often == 1).sum())
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    a, b = (slice(None), slice(None)) if split is None else (slice(0, split), slice(split, None))
    need = -(-percent * (sizes[a][:, None] + sizes[b]) // (100 + percent))  # of common n-grams
    left, common = sizes.copy(), np.zeros(need.shape, np.float32)
    begin = int(np.searchsorted(column, alone))  # columns of one set add nothing
    left -= np.bincount(row[:begin], minlength=len(sets))
    for low in range(alone, len(often), _COLUMNS):
        open_ = common + np.minimum(left[a][:, None], left[b]) >= need
        if not open_.any():
            break
        end = int(np.searchsorted(column, low + _COLUMNS))
        part = np.zeros((len(sets), min(_COLUMNS, len(often) - low)), np.float32)
        part[row[begin:end], column[begin:end] - low] = 1
        x, y = open_.any(axis=1), open_.any(axis=0)
        common[np.ix_(x, y)] += part[a][x] @ part[b][y].T
        left -= np.bincount(row[begin:end], minlength=len(sets))
        begin = end
    return common >= need


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every document.

    Two documents link when their sets of distinct word n-grams have at least
    ``percent`` % of their union in common.  ``component_id`` is the smallest doc_id
    that links lead to, the document's own included; ``n_links`` counts linked
    rows, repeated ones too.  Different texts under one id count as one document
    that has all their links.  A document without words has no n-grams and links with nothing.
    Whole texts are read, null ones as empty.  Rows without a doc_id keep a null
    component.  Work tables go to the session's shared work folder.
    """
    spark = docs.sparkSession
    ship_code(spark)
    folder = new_work_dir(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                grams, sizes = gram_sets(texts, n)
                at = starts_of(sizes)
                digest = np.column_stack([np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(k)), dtype=np.uint64)])[at]) for k in (11, 13)]).astype("<u8")
                often, times = np.unique(grams, return_counts=True)
                often, times = often[times >= COMMON_FROM], times[times >= COMMON_FROM]
                lists = [list(zip(often.view(np.int64).tolist(), times.tolist(), strict=True))] + [None] * (len(texts) - 1)
                yield pa.record_batch([batch.column("doc_id")[begin:begin + len(texts)], pa.array(sizes), pa.array([d.tobytes() for d in digest], pa.binary()),
                                       pa.array([x and [{"gram": g, "docs": t} for g, t in x] for x in lists], pa.list_(pa.struct([("gram", pa.int64()), ("docs", pa.int64())])))], ["doc_id", "n_shingles", "digest", "often"])

    docs.mapInArrow(describe, f"doc_id {id_type}, n_shingles bigint, digest binary, often array<struct<gram: bigint, docs: bigint>>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    often = sets.where("often is not null").select(F.inline("often")).groupBy("gram").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "gram").limit(MOST_COMMON)
    common = np.sort(often.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast(common)
    texts_of = sets.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))
    texts_of.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    def place(batches):
        blocks = Blocks(percent)
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                owner, keys, need = blocks.keys(*gram_sets(texts, n), shared.value)
                order = np.argsort(owner, kind="stable")
                edges = np.searchsorted(owner[order], np.arange(len(texts) + 1))
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x[order])) for x in (keys.view(np.int64), need.astype(np.int32))]
                yield pa.record_batch([batch.column("doc_id")[begin:begin + len(texts)], *lists], ["doc_id", "keys", "need"])

    # From here on a text meets others once for each id, however often its row repeats.
    sets.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("times")).where("times > 1").select("doc_id").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").distinct())

    placed = docs.where("doc_id is not null").mapInArrow(place, f"doc_id {id_type}, keys array<bigint>, need array<int>")
    keyed = placed.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("need").alias("need"))))
    block = Window.partitionBy("key")
    keyed.select("*", F.count("*").over(block).alias("sharing"), F.min("doc_id").over(block).alias("hub")).where("sharing > 1").write.parquet(f"{folder}/shared")
    together = spark.read.parquet(f"{folder}/shared")
    pairs = together.where(F.col("sharing") <= PAIRED).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("doc_id", "need"))).alias("d")).select(F.expr(
        "inline(flatten(transform(d, (x, i) -> transform(slice(d, i + 2, size(d)), y -> struct(x.doc_id a, y.doc_id b, greatest(x.need, y.need) need)))))"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("need").alias("need")).where("n >= need").select("a", "b")
    groups = connected_components(pairs.union(together.where((F.col("sharing") > PAIRED) & (F.col("doc_id") != F.col("hub"))).select("hub", "doc_id")))

    members = groups.join(distinct, F.col("node") == F.col("first_id")).select("first_id", "component", "copies", "size")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))

    def collect(batches):
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                grams, own = gram_sets(texts, n)
                edges = pa.py_buffer((starts_of(own) * 8).astype(np.int32))
                rows = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, edges, pa.py_buffer(grams.astype("<u8"))])
                part = batch[begin:begin + len(texts)]
                yield pa.record_batch([*(part.column(c) for c in kept), rows], [*kept, "grams"])

    kept = ["doc_id", "component", "copies", "blocks", "block"]
    found = docs.join(members.withColumnRenamed("first_id", "doc_id"), "doc_id").select(*kept, "text")
    schema = found.select(*kept).schema.add("grams", "binary")
    # Every two blocks of a group meet in one task, each block also with itself.
    met = found.mapInArrow(collect, schema).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "copies", "block", "grams")

    def link(table):
        table = table.take(pa.array(np.lexsort((table["doc_id"].to_numpy(), table["block"].to_numpy()))))
        ids, copies, side = (table[c].to_numpy() for c in ("doc_id", "copies", "block"))
        same = table["i"][0] == table["j"][0]
        split = None if same else int(np.searchsorted(side, table["j"][0].as_py()))
        linked = overlaps([np.frombuffer(g.as_buffer(), "<u8") for g in table["grams"]], split, percent)
        if same:
            np.fill_diagonal(linked, False)
            links, whole = linked @ copies, linked
        else:
            links = np.concatenate([linked @ copies[split:], copies[:split] @ linked])
            whole = np.zeros((len(ids), len(ids)), bool)
            whole[:split, split:], whole[split:, :split] = linked, linked.T
        lowest = np.arange(len(ids))
        while True:  # each row takes the lowest place among its links, until none changes
            lower = np.minimum(lowest, np.where(whole, lowest, len(ids)).min(axis=1))
            if (lower == lowest).all():
                break
            lowest = lower
        use = links > 0
        return pa.table({"doc_id": table["doc_id"].filter(pa.array(use)), "root": table["doc_id"].take(pa.array(lowest[use])), "links": pa.array(links[use].astype(np.int64))})

    met.groupBy("component", "i", "j").applyInArrow(link, f"doc_id {id_type}, root {id_type}, links bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    joined = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    result = distinct.join(joined, F.col("first_id") == F.col("node"), "left").join(linked, F.col("first_id") == linked["doc_id"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    filled = sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return filled.join(result, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
