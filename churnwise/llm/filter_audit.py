"""Audit of document filters: what each one removes, alone and together with the others.

A set of filters (a coalition) removes every document that fails at least one of them. The table of
these removals, one number per coalition, holds all there is to know:

* A filter that runs after some others removes the difference between two coalitions. That gives
  the step counts of every order without running any.
* The share of the whole removal that is fairly due to one filter is its Shapley value. It is the
  solution of a weighted least-squares problem: additive shares that come as close as possible to
  the removals of all coalitions, and add up to the removal of all filters together. Its normal
  equations are solved once, in fractions, so the shares are exact.

Defined results: a null text counts as empty. Rows that repeat an id are documents of their own, and
do not make each other copies. A document without an id is no copy, and makes none. No documents
give no rows. Other columns of the input are ignored.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import pinned, read

WHITE_SPACE, UPPER_CASE = " \t\n\x0b\f\r", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["documents", "good", "toxic"]


def shapley_weights(filters: int) -> list[list[Fraction]]:
    """For each filter, what the removal of each coalition (a bit mask) adds to its Shapley value.

    Shares x minimise sum_S w(S) (v(S) - sum of x over S) ** 2 with the Shapley kernel w, under the
    condition that all shares add up to v of all filters.
    """
    if filters == 1:
        return [[Fraction(0), Fraction(1)]]
    every = (1 << filters) - 1
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count()))
              for s in range(1, every)}
    # Rows: one equation for each filter, then the condition. Columns: shares, its multiplier, then v of each coalition.
    rows = []
    for i in range(filters):
        own = {s: w for s, w in kernel.items() if s >> i & 1}
        left = [sum((w for s, w in own.items() if s >> j & 1), Fraction(0)) for j in range(filters)]
        rows.append([*left, Fraction(1), *(own.get(s, Fraction(0)) for s in range(every + 1))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(int(s == every)) for s in range(every + 1))])
    for k in range(filters + 1):
        pivot = next(r for r in range(k, filters + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(filters + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[filters + 1:] for row in rows[:filters]]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, by letter: too short, repetitive, shouting, or with code marks."""
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, UPPER_CASE, ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per document: ``id``, ``part`` and ``failed``, a bit mask of the five filters that it fails.

    Filter E fails copies: documents whose text a smaller id holds, too. The first holder of each text
    is found by its digest, where many copies shrink before they meet, and looked up by id, so no
    task gets all copies of a text.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    failed = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(F.col("text")).values())]
    described = pinned(given.select("id", "part", sum(failed[1:], failed[0]).alias("alone"),
                                    F.unhex(F.sha2("text", 256)).alias("digest")))
    first = described.groupBy("digest").agg(F.min("id").alias("id")).where("id IS NOT NULL")
    firsts = first.groupBy("id").agg(F.collect_set("digest").alias("holds"))
    copy = F.col("id").isNotNull() & ~F.coalesce(F.array_contains("holds", F.col("digest")), F.lit(False))
    return described.join(firsts, "id", "left").select(
        "id", "part", (F.col("alone") + F.when(copy, 16).otherwise(0)).alias("failed"))


def removals(failures: DataFrame, filters: int) -> DataFrame:
    """Per part, the removals of all coalitions, from rows (part, failed) with a column for each of COUNTS.

    ``removed`` holds one entry for each bit mask, with the counts of documents that it removes, and
    ``all`` the counts of all documents. ``only`` holds those that fail exactly the mask.
    """
    tallies = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # At most one row for each part and mask is left here.
    coalition = F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))).alias("coalition")
    met, exact = F.col("failed").bitwiseAND(F.col("coalition")) != 0, F.col("failed") == F.col("coalition")
    by_coalition = tallies.select("*", coalition).groupBy("part", "coalition").agg(
        F.struct(*[F.sum(F.when(met, F.col(c)).otherwise(0)).alias(c) for c in COUNTS]).alias("removed"),
        F.sum(F.when(exact, F.col("documents")).otherwise(0)).alias("only"), F.sum("documents").alias("all"))
    in_order = F.sort_array(F.collect_list(F.struct("coalition", "removed", "only")))
    return by_coalition.groupBy("part").agg(in_order.alias("table"), F.max("all").alias("all")).select(
        "part", "all", F.col("table.removed").alias("removed"), F.col("table.only").alias("only"))


def step_counts(table: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from the removals of all coalitions."""
    orders = factorial(len(letters))
    # Shares are summed over all orders, which makes them whole numbers.
    due = [F.array(*[F.lit(int(orders * w)).cast("long") for w in row]) for row in shapley_weights(len(letters))]
    documents = F.transform("removed", lambda r: r["documents"])
    shares = F.array(*[F.aggregate(F.zip_with(w, documents, lambda x, n: x * n), F.lit(0).cast("long"), lambda a, x: a + x)
                       for w in due])
    steps = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(letters)])).alias("filter_order")
    masks = F.array(*[F.lit(1 << k) for k in range(len(letters))])
    bits = F.transform(F.split("filter_order", ""), lambda c: F.get(masks, F.instr(F.lit(letters), c) - 1))
    before = F.aggregate(F.slice("bits", 1, F.col("step") - 1), F.lit(0), lambda a, b: a + b)
    own = F.get("bits", F.col("step") - 1)
    rows = (table.withColumn("shares", shares).select("*", steps).withColumn("bits", bits)
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
            .withColumns({"before": before, "own": own}))
    earlier, later = F.get("removed", F.col("before")), F.get("removed", F.col("before") + F.col("own"))
    gone = {c: later[c] - earlier[c] for c in COUNTS}
    return rows.select(
        "part", "filter_order", "step", (F.col("all") - later["documents"]).alias("kept"), gone["documents"].alias("removed"),
        (F.get("removed", F.col("own"))["documents"] - gone["documents"]).alias("redundant"),
        F.get("only", F.col("own")).alias("unique_fails"), gone["good"].alias("good_lost"), gone["toxic"].alias("toxic_lost"),
        F.get("shares", F.instr(F.lit(letters), F.substring("filter_order", F.col("step"), 1)) - 1).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """What each of the five filters removes in every order, per part of the documents.

    ``labels`` says which documents are good (``quality`` 1) or toxic (``toxic`` 1), by ``doc_id``.
    """
    failures = with_failures(docs, id_col, text_col, part_col)
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counted = failures.join(known, "id", "left").select(
        "part", "failed", F.lit(1).alias("documents"), F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic"))
    return step_counts(removals(counted, 5), "ABCDE")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which filters are worth having, source by source, and what do they cost in good documents?"""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
