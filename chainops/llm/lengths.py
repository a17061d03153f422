"""Exact histogram of encoded lengths, and what every context limit means for the corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainops.llm.bpe import codec_of, load_vocabulary
from chainops.llm.ragged import text_blocks
from chainops.session import ship_code

#: Lengths summed together first, so that no task sorts the whole histogram.
_SPAN = 4096


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text; null and empty texts have 0 tokens."""
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def count(batches):
        codec = codec_of(shared)
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                yield pa.record_batch([batch.column("doc_id")[begin:begin + len(texts)], pa.array(codec.encode(texts)[1])], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, docs.select("doc_id").schema.add("n_tokens", "long"))


def context_limits(counts: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit: what fits and what is cut.

    ``n_docs`` have exactly ``n_tokens``; ``docs_longer`` have more.  ``share_whole``
    is the share of documents that fit whole, so the smallest length at which it
    reaches q is the exact q-quantile.  ``tokens_kept`` is the corpus size with every
    document cut to the limit, ``tokens_cut`` what that loses.  No documents: no rows.
    """
    histogram = counts.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("span", F.floor(F.col("n_tokens") / _SPAN))
    sums = [F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")]
    # Suffix sums in two steps: over spans of lengths, then within each span.
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = histogram.groupBy("span").agg(*sums).select(
        "span", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"), F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(Window.partitionBy()).alias("all_docs"), F.sum("tokens").over(Window.partitionBy()).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")
    tokens_longer = F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0)) + F.col("tokens_above")
    cut = F.col("tokens_longer") - F.col("docs_longer") * F.col("n_tokens")
    return histogram.join(spans, "span").withColumns({"docs_longer": docs_longer, "tokens_longer": tokens_longer}).select(
        "n_tokens", "n_docs", "docs_longer", (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_whole"),
        (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"))
