"""Preparing a training corpus: five stages from raw documents to packed sequences.

Each stage is a function (spark, docs, data_dir) -> DataFrame. Its result is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroseries.llm.line_templates import drop_recurring_lines
from macroseries.llm.mixing import mix_sources
from macroseries.llm.near_duplicates import drop_near_duplicates
from macroseries.llm.packing import pack_documents
from macroseries.llm.tables import read_table, stored
from macroseries.llm.toxicity import standard_model


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the stored labels, does not reject."""
    return standard_model(spark, data_dir).keep_below(docs)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(docs).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_recurring_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
