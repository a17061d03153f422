"""The labelled documents that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of every document labelled 0 or 1."""
    return labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents, chosen by a hash of their ids.

    The bound keeps what reaches the driver small; all other statistics and all
    scores cover every document.  Rows without a label are left out.
    """
    chosen = known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
