"""Analytics jobs over the raw tables: lifetime value, churn reports and accrual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import accrual, lifetime
from churnwise.settings import as_of_date, output_root
from churnwise.sources.sinks import publish_view, write_table
from churnwise.sources.tables import read_tables


def customer_ltv(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per customer: contracts, revenue to date, mean charge, churn status and tenure."""
    t = read_tables(spark, data_dir, "customers", "subscriptions")
    return lifetime.customer_ltv(t["customers"], t["subscriptions"], as_of_date(spark, as_of))


def churn_by_segment(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Churn rate, mean lifetime value and mean tenure per customer segment."""
    return lifetime.churn_analysis(customer_ltv(spark, data_dir, as_of), "customer_segment")


def churn_by_state(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The segment churn report grouped by the customer's state."""
    t = read_tables(spark, data_dir, "customers", "subscriptions")
    ltv = lifetime.customer_ltv(t["customers"], t["subscriptions"], as_of_date(spark, as_of),
                                keep=["customer_name", "state", "signup_date"])
    return lifetime.churn_analysis(ltv, "state")


def accrue_total_charges(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each contract's accrued charges under the month-field billing rule."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return accrual.accrual_report(subs, as_of_date(spark, as_of), months="component")


def accrue_total_charges_all_months(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each contract's accrued charges counting every elapsed month."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return accrual.accrual_report(subs, as_of_date(spark, as_of), months="total")


def segment_churn_report(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """What is the churn rate in each segment?

    Accrues every subscription's charges as of ``as_of`` and writes the result (replacing an
    earlier run), builds lifetime value over the written table, aggregates it per segment, and
    publishes the views ``customer_ltv`` and ``churn_analysis``.
    """
    as_of = as_of_date(spark, as_of)
    out = output_root(spark, data_dir, output_dir) + "/segment_churn_report"
    t = read_tables(spark, data_dir, "customers", "subscriptions")
    write_table(accrual.accrue_total_charges(t["subscriptions"], as_of), f"{out}/subscriptions")
    accrued = spark.read.parquet(f"{out}/subscriptions")
    ltv = publish_view(spark, lifetime.customer_ltv(t["customers"], accrued, as_of), "customer_ltv")
    return publish_view(spark, lifetime.churn_analysis(ltv, "customer_segment"), "churn_analysis")


def churn_by_segment_all_months(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The segment churn report with revenue accrued over every elapsed month.

    The long-standing accrual bills only the month field of the elapsed time; this report
    recomputes each contract's charges counting all months, so lifetime value is not
    understated for contracts older than a year.
    """
    as_of = as_of_date(spark, as_of)
    t = read_tables(spark, data_dir, "customers", "subscriptions")
    accrued = accrual.accrue_total_charges(t["subscriptions"], as_of, months="total")
    return lifetime.churn_analysis(lifetime.customer_ltv(t["customers"], accrued, as_of), "customer_segment")


def customer_collected_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How much of each customer's accrued revenue has been received?"""
    t = read_tables(spark, data_dir, "customers", "subscriptions", "payments")
    return lifetime.collected_revenue(t["customers"], t["subscriptions"], t["payments"], as_of_date(spark, as_of))


def expected_remaining_value(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What will each customer's live contracts still bring in over the next twelve months?"""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return lifetime.remaining_value(subs, as_of_date(spark, as_of))
