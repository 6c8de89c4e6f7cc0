"""Token counts that are computed once per distinct text and tokenizer, then looked up."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.llm import tokenizer
from tensortables.sources.tables import exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = 512) -> DataFrame:
    """Tokens of every document's whole text, through the cache table at ``cache``.

    Each text is known by the SHA-256 of its UTF-8 bytes and each tokenizer by the
    digest of its file. Texts whose pair of digests has no stored count are
    encoded, once per distinct text, and appended to the cache; the counts of all
    documents are then read from it. A null text counts as empty (0 tokens).
    Repeated rows and rows without ``doc_id`` each keep their row; columns other than ``doc_id`` and ``text``
    are ignored.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    spark = docs.sparkSession
    version = tokenizer.version(tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keyed = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    # Each text is fetched from one of its documents, if possible from one that is not repeated.
    holders = keyed.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    wanted = holders.groupBy("digest").agg(F.min(F.struct("n", "doc_id")).alias("holder")).select("digest", "holder.*")
    if exists(spark, cache):
        wanted = wanted.join(stored(), "digest", "left_anti")

    def fetched(of: DataFrame) -> DataFrame:
        of = of.select(F.col("digest").alias("wanted"), F.col("doc_id").alias("holder"))
        return texts.join(of, (F.col("digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi").select("digest", "text")

    misses = fetched(wanted.where("n = 1")).unionByName(fetched(wanted.where("n > 1")).dropDuplicates(["digest"]))

    def encode(batches):
        encoder = tokenizer.load(tokenizer_path)
        for batch in batches:
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array([len(b) // 4 for b in ids], pa.int64())], ["digest", "n_tokens"])

    counted = misses.mapInArrow(encode, "digest binary, n_tokens long")
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    # Two runs may have stored the same text at the same time.
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
