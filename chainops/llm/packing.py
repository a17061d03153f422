"""Pack documents into training sequences whose sources keep their target shares.

Documents wait in one queue per source.  Sources take turns of a few hundred
tokens, the one furthest behind its share first, until a sequence is full; what
a source is ahead or behind is carried to the next sequence.  Documents are
spread over buckets by a hash of their ids, so every bucket holds all sources,
and each bucket starts with what the buckets before it leave owing.  Within a
bucket they come in an order that fills all queues at the pace of their shares,
however ids were given out.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.llm.bpe import codec_of, load_vocabulary
from chainops.llm.ragged import starts_of, text_blocks
from chainops.session import ship_code

#: Tokens of one turn, and how few more a turn takes to finish its document.
TURN, TAIL = 256, 64
#: Tokens that wait in the queues before sequences are filled, so that no source runs dry by chance.
_WAITING = 1 << 20


class Packer:
    """Fills the sequences of one bucket."""

    def __init__(self, bucket: int, plan: list[dict], size: int):
        self.next_id, self.size, self.waiting, self.order = bucket << 32, size, 0, 0
        self.shares = {p["source"]: max(p["share"], 1e-12) for p in plan}
        self.owed = {p["source"]: p["owed"] for p in plan}  # in bytes, until tokens per byte are known
        self.served: dict[str | None, float] = {}
        self.queues: dict[str | None, deque] = {}
        self.turns: list[tuple[float, int, str | None]] = []  # by tokens served for each unit of share

    def add(self, doc_id, source: str | None, ids: np.ndarray, per_byte: float) -> None:
        if source not in self.queues:
            self.queues[source] = deque()
            self.served[source] = -self.owed.get(source, 0.0) * per_byte
        if not self.queues[source]:
            self._wait(source)
        self.queues[source].append([doc_id, ids, 0])
        self.waiting += len(ids)

    def _wait(self, source: str | None) -> None:
        self.order += 1
        heapq.heappush(self.turns, (self.served[source] / self.shares[source], self.order, source))

    def fill(self, keep: int) -> Iterator[tuple]:
        """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) of full sequences while over ``keep`` tokens wait.

        With nothing to keep, the rest goes to sequences of 512, 256, ... tokens, so that none is padded.
        """
        while self.waiting > keep:
            size = self.size if self.waiting >= self.size else 1 << self.waiting.bit_length() - 1
            offset = 0
            while offset < size:
                _, _, source = heapq.heappop(self.turns)
                queue = self.queues[source]
                doc_id, ids, start = queue[0]
                left = len(ids) - start
                length = min(left if left <= TURN + TAIL else TURN, size - offset)
                yield doc_id, start, ids[start:start + length], len(ids), self.next_id, offset
                offset += length
                self.served[source] += length
                if length == left:
                    queue.popleft()
                else:
                    queue[0][2] += length
                if queue:
                    self._wait(source)
            self.waiting -= size
            self.next_id += 1


def pack(docs: DataFrame, vocabulary_path: str, size: int = 1024, shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents by sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its whole text's token ids and an end token 0; ``start`` counts
    its ids before the piece, ``ids`` is binary (little-endian, 32 bits each).
    Every id lies in exactly one piece.  Sequences hold exactly ``size`` tokens,
    or a smaller power of two at the end of a bucket.  ``shares`` are the target
    proportions of sources; by default those of the corpus in bytes, at which all
    queues end together.  Other targets hold until a source runs out: nothing is
    dropped.  A null or empty text is the end token alone; a null source is a
    source of its own; repeated rows are packed each.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"))

    # What each bucket's sources are owed: their share of all bytes in earlier buckets, less their own there.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.groupBy("bucket", "source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    own_before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    of_source = sizes.withColumns({"own": F.coalesce(F.sum("bytes").over(own_before), F.lit(0)), "all_own": F.sum("bytes").over(Window.partitionBy("source"))})
    of_bucket = sizes.groupBy("bucket").agg(F.sum("bytes").alias("b")).select("bucket", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("earlier"), F.sum("b").over(Window.partitionBy()).alias("everything"))
    share = F.col("all_own") / F.col("everything")
    owed = share * F.col("earlier") - F.col("own")
    place = (F.xxhash64(F.lit("place"), "doc_id", "text") / 2.0**64) + 0.5
    if shares is not None:
        of = lambda by_source: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for p in by_source.items() for x in p]), F.col("source")), F.lit(0.0))
        # Each bucket keeps the targets until a source runs out there, which leaves nothing owing.
        share, owed = of(shares), F.lit(0.0)
        held = {r.source: float(r.bytes) for r in sizes.where(F.col("source").isin(*shares)).groupBy("source").agg(F.sum("bytes").alias("bytes")).collect()}
        pace = of({s: x / held[s] for s, x in shares.items() if s in held} or {"": 0.0})
        place = F.when(pace > 0, place / pace).otherwise(F.lit(float("inf")))
    plans = of_source.join(of_bucket, "bucket").groupBy("bucket").agg(F.collect_list(F.struct("source", share.alias("share"), owed.alias("owed"))).alias("plan"))

    rows = plans.select("bucket", F.lit(0).alias("kind"), "plan").unionByName(docs.withColumns({"kind": F.lit(1), "place": place}), allowMissingColumns=True)
    rows = rows.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "kind", "place", "doc_id", "source")

    def run(batches):
        codec, packer, out, held = codec_of(shared), None, [], 0
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                part = batch[begin:begin + len(texts)]
                ids, lengths = codec.encode(texts)
                starts, kinds = starts_of(lengths), part.column("kind").to_numpy()
                per_byte = (len(ids) + 1) / (texts.nbytes + 1)
                names, doc_ids, of = part.column("source").to_pylist(), part.column("doc_id").to_pylist(), part.column("bucket").to_pylist()
                for i in range(len(texts)):
                    if kinds[i] == 0:
                        if packer:
                            out += packer.fill(0)
                        packer = Packer(of[i], part.column("plan")[i].as_py(), size)
                        continue
                    packer.add(doc_ids[i], names[i], np.append(ids[starts[i]:starts[i + 1]], np.int32(0)), per_byte)
                out += packer.fill(_WAITING) if packer else []
                if out:
                    yield _pieces(out, batch.schema.field("doc_id").type)
                    out = []
        if packer:
            out += packer.fill(0)
        if out:
            yield _pieces(out, batch.schema.field("doc_id").type)

    schema = docs.select("doc_id").schema.add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
    return rows.select("bucket", "kind", "plan", "doc_id", "source", "text").mapInArrow(run, schema)


def _pieces(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    doc_id, start, ids, doc_tokens, sequence_id, offset = zip(*pieces, strict=True)
    length = np.array([len(i) for i in ids], np.int64)
    data = pa.py_buffer(np.concatenate(ids).astype("<i4", copy=False))
    binary = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((starts_of(length) * 4).astype(np.int32)), data])
    long = lambda x: pa.array(np.array(x, np.int64))
    return pa.record_batch([pa.array(doc_id, id_type), long(start), pa.array(length), binary, long(doc_tokens), long(sequence_id), long(offset)],
                           ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
