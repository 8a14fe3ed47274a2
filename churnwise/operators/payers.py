"""Approximate distinct payers of any period, from one small summary per month.

Distinct counts of months cannot be added up, because most customers pay every month. The summaries
(HyperLogLog sketches) can be merged, and the merged one counts each customer once. Each takes at most
16 KB however many payments it covers, and its error is below 1% in most cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import month_start

# A sketch has 2^14 counters.
SKETCH_BITS = 14


def payer_summaries(payments: DataFrame) -> DataFrame:
    """One summary (``month``, ``payers``) of the customers with a successful payment in each month."""
    paid = payments.where((F.col("payment_status") == "Success") & F.col("customer_id").isNotNull() & F.col("payment_date").isNotNull())
    return paid.groupBy(month_start(F.col("payment_date")).alias("month")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("payers"))


def payers_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct payers for each pair of summarised months, from the first to the last day.

    Every month is sent to all periods that may hold it; a running union per first month then serves all last months.
    """
    # One row per month, so the unpartitioned window stays small.
    first_months = F.collect_list("month").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dealt = summaries.select("month", "payers", first_months.alias("first_months")).select(
        F.explode("first_months").alias("from_month"), F.col("month").alias("to_month"), "payers")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("payers").over(so_far)).cast("double").alias("payers"))
