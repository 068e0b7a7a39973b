"""The whole pipeline over repeated rows and columns with clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macroseries.llm.near_duplicates import drop_near_duplicates
from macroseries.llm.toxicity import fit_toxicity

CLASHING = ["toxicity", "toxicity_raw", "toxicity_features", "toxicity_margin"]


@pytest.fixture(scope="module")
def tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_documents_keep_columns_that_the_scorer_uses_itself(tables):
    _, documents, labels = tables
    model = fit_toxicity(documents, labels)
    odd = documents.limit(20).select("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("text")).alias("text"), *[F.lit(name).alias(name) for name in CLASHING])
    assert model.keep_below(odd, 1.1).exceptAll(odd).isEmpty() and model.keep_below(odd, 1.1).count() == 20
    scored = model.score(odd)
    assert sorted(scored.columns) == sorted(odd.columns) and scored.where("toxicity between 0 and 1").count() == 20
    assert all(scored.where(F.col(name) == name).count() == 20 for name in CLASHING[1:])
    assert model.score(odd.limit(0)).count() == 0


def test_one_row_of_each_repeated_document_stays(tables):
    _, documents, _ = tables
    once = drop_near_duplicates(documents)
    assert sorted(drop_near_duplicates(documents.union(documents)).collect()) == sorted(once.collect())


def test_all_stages_run_over_repeated_documents_with_more_columns(spark, tables, tmp_path):
    folder, documents, labels = tables
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents.union(documents.limit(40)).withColumns({name: F.lit(name) for name in CLASHING}).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0
    assert packed.join(documents, "doc_id", "left_anti").isEmpty()
