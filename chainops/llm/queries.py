"""The operators of this package applied to whole tables, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.llm import bpe, extraction, jaccard, lengths, packing, quality, search, secrets, toxicity


def byte_bpe() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of ids and decoded text."""
    encoded = bpe.encode_texts(_table(spark, base_dir, "documents"), byte_bpe()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_texts(encoded, byte_bpe()).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out from learning."""
    docs, held_out = _table(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranking = quality.learn_quality(docs, _table(spark, base_dir, "labels").where(~held_out))
    return quality.score_quality(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of the toxicity categories for every document."""
    docs = _table(spark, base_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, _table(spark, base_dir, "labels")))


def token_length_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every context limit keeps and cuts of all documents."""
    return lengths.context_limits(lengths.count_tokens(_table(spark, base_dir, "documents"), byte_bpe()))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; pieces carry a checksum of their ids."""
    return packing.pack(_table(spark, base_dir, "documents"), byte_bpe()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best partners of every 50th embedding among all others, with components in 256ths."""
    rows = _table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = "not exists(x, c -> c is null or isnan(c) or abs(c) = double('infinity'))"
    whole = rows.where(finite).select("vec_id", F.transform("x", lambda c: F.floor(c * 256)).alias("vector"))
    return search.top_k(whole, "vec_id % 50 = 0")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 % alike."""
    return jaccard.jaccard_groups(_table(spark, base_dir, "documents"), n=3, percent=90)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, and spans as ``kind:start:end``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] < len(secrets.BASE_RULES))
    return secrets.find_secrets(_table(spark, base_dir, "documents")).select(
        "doc_id", *(count(rule.kind) for rule in secrets.BASE_RULES), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
