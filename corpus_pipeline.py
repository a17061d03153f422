"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept.  Between stages
they are written to the session's shared work folder and read again, so a lost
executor costs no earlier stage.

Null texts count as empty.  Empty documents are kept or dropped by their score like
others, and never count as copies.  Repeated rows stay together: all or none of them are
kept.  Rows without an id are kept unless their text is poor or toxic.  Further columns
pass through, whatever their names, up to packing.  Empty tables give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainops.llm.jaccard import jaccard_groups
from chainops.llm.packing import pack
from chainops.llm.quality import learn_quality, score_quality
from chainops.llm.queries import byte_bpe
from chainops.llm.toxicity import learn_toxicity, score_toxicity
from chainops.session import new_work_dir


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its text, so that no column clashes with a score."""
    return docs.select(F.struct("*").alias("row"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    ranking = learn_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(_whole(docs), ranking, ("row",)).where("predicted = 1").select("row.*")


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop toxic documents."""
    chain = learn_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(_whole(docs), chain, ("row",)).where("not is_toxic").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents linked by nearly equal sets of 5-word shingles (80 %), keep the one with the smallest id."""
    copies = jaccard_groups(docs, n=5, percent=80).where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack(docs, byte_bpe())


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("near copies", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
