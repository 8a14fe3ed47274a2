"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. It drops or rewrites documents, and all
but the last return the columns of the given table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked
from churnwise.llm import language, packing, quality, secrets, similar
from churnwise.llm.tables import pinned, read, small_batches, table_of

# Texts below this quality go. It is under the even odds of 0.5, so that doubtful ones stay.
LEAST_QUALITY = 0.25


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_on_labels(docs, read(spark, sf_dir, "labels"))
    scored = quality.with_quality(docs, model, name="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages, and name the language of those that lack it.

    Without any label there is nothing to learn from, and all documents stay.
    """
    trees = language.train(docs, with_limits=True)
    if not trees.languages:
        return docs
    found = language.with_language(docs, trees, lang_name="_lang", score_name="_belief")
    named = F.coalesce("lang", "_lang").alias("lang")
    return found.where(F.col("_lang") != language.UNKNOWN).select(*[named if c == "lang" else F.col(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but the first document of each group of near-copies, by id.

    Rows are told apart by a stored number, so those that repeat an id or have none are copies like any other.
    """
    numbered = table_of(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = similar.near_copies(numbered.select("_row", "text"), "_row")
    members = pinned(groups.select("_row", "component_id").join(numbered.select("_row", "doc_id"), "_row"))
    in_order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (members.groupBy("component_id").agg(F.min(in_order).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("component_id", F.col("first._row").alias("_first")))
    copies = join_checked(members, first, "component_id", max_rows=200_000).where("_row <> _first").select(F.col("_row").alias("_copy"))
    return join_checked(numbered, copies, F.col("_row") == F.col("_copy"), "left_anti", 200_000).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = table_of(spark, stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
