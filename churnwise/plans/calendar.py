"""Calendar jobs: billing schedules, expected usage, reconciliation and monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import calendar
from churnwise.settings import as_of_date
from churnwise.sources.tables import read_tables


def billing_schedule(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly billing dates and amounts per contract, each a month after the previous one."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return calendar.billing_schedule(subs, as_of_date(spark, as_of), "cumulative")


def billing_schedule_anchored(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly billing dates per contract, counted in whole months from the start date."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return calendar.billing_schedule(subs, as_of_date(spark, as_of), "anchored")


def usage_calendar(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The monthly dates each contract is expected to report usage over the last twelve months."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return calendar.usage_calendar(subs, as_of_date(spark, as_of))


def missing_usage_months(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customer months where a live contract expected usage but none arrived."""
    t = read_tables(spark, data_dir, "subscriptions", "usage_metrics")
    return calendar.missing_usage_months(t["subscriptions"], t["usage_metrics"], as_of_date(spark, as_of))


def payment_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Billed against successfully paid amounts per customer and month."""
    t = read_tables(spark, data_dir, "subscriptions", "payments")
    return calendar.payment_reconciliation(t["subscriptions"], t["payments"], as_of_date(spark, as_of))


def monthly_recurring_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Live contracts and monthly recurring revenue for every month up to the snapshot."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return calendar.monthly_recurring_revenue(subs, as_of_date(spark, as_of))


def monthly_revenue_movements(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Why did recurring revenue change each month?"""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return calendar.revenue_movements(subs, as_of_date(spark, as_of))


def monthly_churn_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of contracts open at each month's start that churned during the month."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return calendar.monthly_churn_rate(subs, as_of_date(spark, as_of))


def signup_cohort_retention(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of each signup-month cohort not yet churned, month by month."""
    t = read_tables(spark, data_dir, "customers", "subscriptions")
    return calendar.signup_cohort_retention(t["customers"], t["subscriptions"], as_of_date(spark, as_of))
