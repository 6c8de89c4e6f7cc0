"""From raw documents to packed training sequences, one stored stage after another.

Documents that the toxicity model rejects go first, then all but one of each group
of near duplicates, then those that hold benchmark items. What is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tensortables.llm import contamination, near_duplicates, packing, toxicity
from tensortables.session import materialize, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones predicts to be clean."""
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).where("predicted = 0").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest ``doc_id``."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item, not even an edited one."""
    leaks = contamination.find_items(docs, read_table(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.pack(packing.cut(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name)
    return docs
