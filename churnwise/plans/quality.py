"""Data-quality jobs: constraint reports and listings of offending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import quality
from churnwise.schemas import WAREHOUSE_TABLES
from churnwise.settings import as_of_date
from churnwise.sources.tables import read_tables


def _warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *WAREHOUSE_TABLES)


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per table and rule for every declared constraint."""
    return quality.validate_tables(_warehouse(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that leave a required column empty."""
    return quality.not_null_violations(_warehouse(spark, data_dir))


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row where a key is declared."""
    return quality.duplicate_key_violations(_warehouse(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent row."""
    return quality.orphan_references(_warehouse(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a range or date-order check."""
    return quality.rule_violations(_warehouse(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their declared category lists."""
    return quality.domain_violations(_warehouse(spark, data_dir))


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared width."""
    return quality.width_violations(read_tables(spark, data_dir, *WAREHOUSE_TABLES, "signup_requests"))


def churn_flag_conflicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Contracts whose active flag, churn date and churn reason disagree."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return quality.churn_flag_conflicts(subs, as_of_date(spark, as_of))


def future_dated_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows dated after the snapshot date."""
    return quality.future_dated_rows(_warehouse(spark, data_dir), as_of_date(spark, as_of))


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose emails differ only in case or surrounding spaces."""
    return quality.email_case_collisions(read_tables(spark, data_dir, "customers")["customers"])
