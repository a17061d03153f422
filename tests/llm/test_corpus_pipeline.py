"""The stages of the corpus pipeline on odd rows, and with columns named like what they compute."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("score", "predicted", "is_toxic", "p_toxic", "row", "label", "component_id", "kept")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_further_columns(spark, sf_dir, name, stage):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    # Rows made up for this test.
    odd = spark.createDataFrame([(None, None), (-1, None), (-2, ""), (-3, "Rice. " * 50_000), (-4, "Fish is good."), (-4, "Fish is good.")], "doc_id bigint, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumns({c: F.lit("other") for c in CLASHING})
    found = stage(spark, docs, sf_dir)
    if name != "packing":
        assert found.columns == docs.columns and {r.score for r in found.select("score").distinct().collect()} == {"other"}
        assert found.where("doc_id = -4").count() in (0, 2)
        assert found.where("doc_id >= 0").count() > docs.count() / 4
    else:
        assert found.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert stage(spark, docs.limit(0), sf_dir).collect() == []
