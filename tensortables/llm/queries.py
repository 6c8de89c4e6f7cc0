"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensortables.llm import contamination, knn_join, main_text, mixing, near_duplicates, packing, sharding, token_counts, token_files, toxicity
from tensortables.session import read_table, work_dir


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels.

    ``held_out`` marks that fifth, where the predictions can be compared with the labels.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_by_product(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners, by integer inner product, of every 20th embedding among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", knn_join.quantized(F.col("embedding")).alias("vector"))
    return knn_join.top_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of all documents, and where each document goes once a ninth joins."""
    return sharding.place(read_table(spark, base, "documents"), sharding.tree(8), sharding.tree(9))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or edited."""
    return contamination.find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, and say what they hold when read back."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), _tokenizer(), folder)
    stored = token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(stored, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack(packing.cut(read_table(spark, base, "documents"), _tokenizer()))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(read_table(spark, base, "pages"))


def token_counts_by_document(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, through a new cache; equal texts are encoded once."""
    return token_counts.count_tokens(read_table(spark, base, "documents"), _tokenizer(), work_dir(spark, "token-counts"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """A mix half as large again as all documents, with sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, base, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), place % 3 + 1)
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    return mixing.mix(docs, weights, share=1.5, most=2)
