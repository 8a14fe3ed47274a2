"""Near-copies by MinHash signatures and a multi-index search for small distances between them.

A document is the set of its word shingles, and its signature holds 16 bits of the least value of
that set under each of 64 hash functions. Two signatures agree in each place with a chance equal to
the similarity of the sets, so near-copies differ in few places.

All pairs that differ in at most 23 places are found, without comparing all signatures: they are
split into 12 chunks, and by the pigeonhole principle one of the chunks differs in at most one place
(12 chunks with two errors each would make 24). So each chunk is listed once for every place that
may be wrong, with that place left out, and near-copies meet in one of these lists.

Pairs that meet are confirmed on the full sets, unless the sets' profiles rule them out before: these count the
shingles in each part of the hash range, and so bound what two sets can share. A pair that is just similar enough (85 in a hundred)
differs in more than 23 places with a chance of 1 in 110,000, and closer pairs practically never.

Defined results: texts without words have no shingles and stay alone. A shorter text is one shingle.
Rows with a null id have no component. Rows that repeat an id are copies of one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.similar import SHORT_PROFILE, SetComparison, by_cell, links_within, meeting_pairs, profile, shared_lists, shingle_sets, with_components
from churnwise.llm.tables import read, table_of
from churnwise.llm.texts import flat, mixed, slices

PLACES, CHUNKS = 64, 12
# Members of a list that are compared with each other in one go, and pairs looked at at once.
BLOCK, PAIRS = 2_000, 200_000
MOST_ERRORS = 2 * CHUNKS - 1
_FACTORS = np.random.default_rng(20240611).integers(0, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit values for each set of 64-bit hashes; empty sets get zeros."""
    sizes = np.array([len(own) for own in sets])
    out, filled = np.zeros((len(sets), PLACES), np.uint16), np.flatnonzero(sizes)
    if len(filled):
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[filled]) - sizes[filled]
        for place, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(values * factor, starts)
            out[filled, place] = least * np.uint32(0x9E3779B1) >> np.uint32(16)
    return out


def chunk_marks(found: np.ndarray) -> np.ndarray:
    """For each signature, its chunks with each of their places left out in turn, as 64-bit hashes."""
    places = np.arange(PLACES, dtype=np.uint64)
    each = mixed((places << np.uint64(16)) + found + np.uint64(1))
    out = np.empty(found.shape, np.uint64)
    for chunk in np.array_split(np.arange(PLACES), CHUNKS):
        whole = each[:, chunk].sum(1, dtype=np.uint64, keepdims=True)
        out[:, chunk] = mixed(whole - each[:, chunk] + mixed(places[chunk] + np.uint64(1)))
    return out


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: id, set size, a 128-bit fingerprint of the set, its signature, profile and marks."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(*flat(part.column(1)), words)
            found, sizes = signatures(sets), np.array([len(own) for own in sets])
            # Smaller sets can only resemble their equals.
            marked = 100 * sizes >= percent * (sizes + 1)
            one = np.array([own.sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
            two = np.array([mixed(own).sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(marked * PLACES)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(one), pa.array(two), pa.array([own.tobytes() for own in found], pa.binary()),
                 pa.array([profile(own) for own in sets], pa.binary()), pa.ListArray.from_arrays(ends, pa.array(chunk_marks(found[marked]).ravel().view(np.int64)))],
                ["id", "size", "one", "two", "signature", "profile", "marks"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, size long, one long, two long, signature binary, profile binary, marks array<long>")


def near_pairs(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs (a, b) that may be similar, from postings (cell, block, id, size, component, signature, profile).

    Their signatures are near, and their profiles, where both have one, do not rule them out.
    """
    rows = by_cell(rows)
    signed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)
    if "reach" not in rows.column_names:
        rows = rows.append_column("reach", rows["size"])
    return meeting_pairs(rows, percent, PAIRS, lambda a, b: (signed[a] != signed[b]).sum(1) <= MOST_ERRORS)


class SignatureComparison(SetComparison):
    """Exact comparison of the sets whose signatures (id, signature) are near each other."""

    find_pairs = staticmethod(near_pairs)

    def __init__(self, docs: DataFrame, classes: DataFrame, words: int, percent: int):
        super().__init__(docs, classes, words, percent)
        self.signatures = classes.select("id", "signature")
        short = F.when(F.length("profile") <= SHORT_PROFILE, F.col("profile")).alias("profile")
        self.carried = classes.select("id", "signature", short)

    def block(self) -> int:
        return BLOCK

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose signatures differ in few enough places, and whose profiles do not rule them out."""

        def near(of_a: pa.Array, of_b: pa.Array) -> pa.Array:
            one, other = (np.frombuffer(b"".join(own.to_pylist()), np.uint16).reshape(-1, PLACES) for own in (of_a, of_b))
            return pa.array((one != other).sum(1) <= MOST_ERRORS)

        a, b = (self.signatures.select(F.col("id").alias(own), F.col("signature").alias(f"of_{own}")) for own in "ab")
        return super().possible(pairs.join(a, "a").join(b, "b").where(F.arrow_udf(near, "boolean")("of_a", "of_b")).select("a", "b"))


def signature_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` in a hundred. Signatures find these links for 80 in a hundred and more; below 85, they miss 1 in 1,000
    of those that are just similar enough.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = table_of(spark, _sketches(named, words, percent), "sketches")
    # Equal sets become one, named by its smallest id. The hot ones shrink before the shuffle.
    classes = table_of(spark, sketches.where((F.col("size") > 0) & F.col("id").isNotNull()).groupBy("one", "two", "size").agg(
        F.min("id").alias("id"), F.min_by("signature", "id").alias("signature"), F.min_by("profile", "id").alias("profile"), F.min_by("marks", "id").alias("marks"),
        F.count(F.lit(1)).alias("copies")), "classes")
    postings = classes.select(F.explode("marks").alias("mark"), F.col("size").alias("reach"), "id", "size")
    links = links_within(shared_lists(spark, postings), SignatureComparison(named, classes, words, percent))
    found = with_components(sketches, classes, links, id_col)
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def document_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-copies, and which one of each group stays? Three-word shingles, 85 in a hundred."""
    return signature_groups(read(spark, data_dir, "documents"), words=3, percent=85)
