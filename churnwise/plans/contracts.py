"""Contract jobs over the raw tables: list prices, money received, arrears and service quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import contracts
from churnwise.settings import as_of_date, output_root
from churnwise.sources.sinks import new_version, publish_version
from churnwise.sources.tables import read_tables


def charges_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contracts pay more or less than the list price of the day they started?"""
    t = read_tables(spark, data_dir, "subscriptions", "service_prices")
    return contracts.price_gaps(t["subscriptions"], t["service_prices"])


def subscription_lifetime_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How much money has each contract brought in?"""
    t = read_tables(spark, data_dir, "subscriptions", "payments", "payment_contracts")
    return contracts.lifetime_revenue(t["subscriptions"], t["payments"], t["payment_contracts"], as_of_date(spark, as_of))


def payment_arrears(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Which contracts owe money, how much, and since when?"""
    t = read_tables(spark, data_dir, "subscriptions", "payments", "payment_contracts")
    return contracts.arrears(t["subscriptions"], t["payments"], t["payment_contracts"], as_of_date(spark, as_of))


def service_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which services leave their customers unhappy?"""
    t = read_tables(spark, data_dir, "services", "subscriptions", "usage_metrics", "usage_contracts")
    return contracts.service_quality(t["services"], t["subscriptions"], t["usage_metrics"], t["usage_contracts"])


def link_unassigned_payments(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Which contract do payments belong to that name none?

    Writes ``payment_contracts`` anew with the contracts found, as a new version in ``linked_payments``, so reports on
    money per contract can read it in place of the old one.
    """
    path = new_version(f"{output_root(spark, data_dir, output_dir)}/linked_payments")
    t = read_tables(spark, data_dir, "subscriptions", "payments", "payment_contracts")
    contracts.contracts_of_unassigned(t["subscriptions"], t["payments"], t["payment_contracts"], as_of_date(spark, as_of)).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    contracts.with_found_contracts(t["payment_contracts"], found).write.parquet(f"{path}/payment_contracts.parquet")
    publish_version(spark, path)
    return found
