"""Pack documents into training sequences: concatenate all tokens and cut at fixed lengths.

The first pass encodes every document, appends an end mark, and stores its ids with the number
of tokens before it in its partition. Prefix sums over the partition totals then give each
partition its place in the one long token stream, and with it each document. The second pass
cuts the stream into windows. A document that crosses a boundary gets one record for each
window it touches. Only the very last sequence is short.

Defined results: a null or empty text is packed as its end mark alone. Repeated and null ids are
packed like any other row. No documents give no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.bpe import codec, ranks_path
from churnwise.llm.tables import read, table_of
from churnwise.llm.texts import slices

SEQUENCE_TOKENS = 1024
END_ID = 0


def encode_with_positions(docs: DataFrame, id_col: str, text_col: str, path: str, end_id: int) -> DataFrame:
    """One row per document: ``id``, ``ids`` (unsigned 32-bit little-endian), ``part`` and ``before``, the tokens before it there."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, total = codec(path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [own.encode(text or "").tobytes() + end for text in batch.column(1).to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts),
                 pa.array(np.full(len(ids), part, np.int64)), pa.array(before)],
                ["id", "ids", "tokens", "part", "before"])

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"id {kind}, ids binary, tokens long, part long, before long")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, path: str | None = None) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its place in a sequence.

    Columns: the id, ``start``, ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    encoded = table_of(spark, encode_with_positions(docs, id_col, text_col, path or ranks_path(), end_id), "tokens")
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per partition: the running sum and the broadcast are bounded by their number.
    places = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("place"))
    first, size = F.col("place") + F.col("before"), F.lit(sequence_tokens)
    windows = F.expr(f"sequence(first div {sequence_tokens}, (first + tokens - 1) div {sequence_tokens})")
    pieces = (encoded.join(F.broadcast(places), "part")
              .withColumn("first", first)
              .select("id", "ids", "tokens", "first", F.explode(windows).alias("sequence_id"))
              .withColumn("start", F.greatest(F.lit(0), F.col("sequence_id") * size - F.col("first")))
              .withColumn("end", F.least(F.col("tokens"), (F.col("sequence_id") + 1) * size - F.col("first"))))
    return pieces.select(
        F.col("id").alias(id_col), "start", (F.col("end") - F.col("start")).alias("length"),
        F.expr("substring(ids, int(4 * start + 1), int(4 * (end - start)))").alias("ids"),
        F.col("tokens").alias("doc_tokens"), "sequence_id",
        (F.col("first") + F.col("start") - F.col("sequence_id") * size).alias("offset"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each piece of each document lie in the packed training sequences?"""
    return pack(read(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
