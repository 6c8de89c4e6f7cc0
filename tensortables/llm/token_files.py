"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A table of token files is a folder with two Parquet tables:

* ``ranks``: ``rank, token``; rank 0 is the token that occurs most often.
* ``documents``: one row per document with ``doc_id``, ``n_tokens`` and two byte
  streams. ``data`` holds each token's rank in 1 to 4 little-endian bytes, so
  common tokens take one byte. ``control`` holds those lengths, less one, as 2-bit
  codes, four to a byte, lowest bits first. File ``part`` p holds smaller
  ``doc_id`` than part p + 1, and each file is sorted by ``doc_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensortables.llm import tokenizer
from tensortables.session import materialize

#: Of each control byte, the byte lengths of its four values.
_LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)
#: Of each byte length, the bits that belong to a value.
_MASK = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, dtype="<u4")
    length = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[: len(values)] = length - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind the bytes that ``pack`` made."""
    length = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    start = np.cumsum(length) - length
    padded = np.frombuffer(data + bytes(3), dtype=np.uint8).astype(np.uint32)
    words = padded[start] | padded[start + 1] << 8 | padded[start + 2] << 16 | padded[start + 3] << 24
    return words & _MASK[length]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> None:
    """Encode every whole text, end it with ``end_id``, and write the files to ``folder``.

    A null text counts as empty, so its document holds the end id alone. Repeated
    rows are all written. The tokenizer runs once: its ids and how often each occurs are
    kept in a table under the checkpoint folder until all documents are counted.
    """
    spark = docs.sparkSession
    end = tokenizer.id_bytes([end_id])

    def encode(batches):
        """A row for every document, and at the end a row for every token that the task has met."""
        encoder, total = tokenizer.load(tokenizer_path), np.zeros(0, dtype=np.int64)
        names = ["doc_id", "ids", "token", "n"]
        for batch in batches:
            ids = [b + end for b in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
            found = np.bincount(np.frombuffer(b"".join(ids), dtype="<u4"))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
            blank = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), blank, blank], names)
        tokens = np.flatnonzero(total)
        blank = [pa.nulls(len(tokens), kind) for kind in (pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*blank, pa.array(tokens, pa.int64()), pa.array(total[tokens])], names)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    stored = materialize(texts.mapInArrow(encode, "doc_id long, ids binary, token long, n long"), "token-ids", compression="zstd")
    encoded = stored.where("ids is not null").select("doc_id", "ids")

    # One row per token of the vocabulary, so the order fits the driver and every task.
    counts = stored.where("token is not null").groupBy("token").agg(F.sum("n").alias("n"))
    tokens = [r.token for r in counts.orderBy(F.desc("n"), "token").collect()]
    spark.createDataFrame(list(enumerate(tokens)), "rank long, token long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(max(tokens, default=0) + 1, dtype=np.uint32)
    rank[tokens] = np.arange(len(tokens))

    def compress(batches):
        for batch in batches:
            ids = [np.frombuffer(i.as_buffer(), dtype="<u4") for i in batch.column("ids")]
            packed = [pack(rank[i]) for i in ids]
            columns = [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "control", "data"])

    # Even ranges of doc_id from its quantiles: one file each, without encoding twice to sample them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    bounds = encoded.agg(F.percentile_approx("doc_id", cuts, 10_000)).first()[0] or []
    part = F.size(F.filter(F.lit(sorted(set(bounds))), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    packed = encoded.mapInArrow(compress, "doc_id long, n_tokens long, control binary, data binary")
    placed = packed.withColumn("part", part).repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id")
    placed.write.parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, read back: ``part, doc_id, n_tokens, ids`` (little-endian unsigned 32-bit)."""
    token = np.array([r.token for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], dtype="<u4")

    def decode(batches):
        for batch in batches:
            rows = zip(batch.column("control").to_pylist(), batch.column("data").to_pylist(), batch.column("n_tokens").to_pylist())
            ids = pa.array([token[unpack(*row)].tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), batch.column("n_tokens"), ids], ["part", "doc_id", "n_tokens", "ids"])

    return spark.read.parquet(f"{folder}/documents").mapInArrow(decode, "part int, doc_id long, n_tokens long, ids binary")


def with_starts(docs: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, the ids of all documents before each one in ``doc_id`` order.

    Takes rows of ``read_token_files``. The files hold rising ranges, so a start is
    the total of the earlier files plus the running total within its own.
    """
    stored = docs.sparkSession.read.parquet(f"{folder}/documents")
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = docs.withColumn("within", within - F.col("n_tokens")).join(F.broadcast(offsets), "part")
    return placed.withColumn("start", F.col("offset") + F.col("within")).drop("offset", "within")
