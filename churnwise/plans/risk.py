"""Risk-feature jobs: the feature table in its three forms and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import risk
from churnwise.settings import as_of_date, output_root
from churnwise.sources.sinks import publish_view, write_table
from churnwise.sources.tables import read_tables

CHILD_TABLES = ("customers", "subscriptions", "usage_metrics", "payments")


def _features(spark: SparkSession, data_dir: str, as_of, fanout: str) -> DataFrame:
    t = read_tables(spark, data_dir, *CHILD_TABLES)
    return risk.customer_risk_features(
        t["customers"], t["subscriptions"], t["usage_metrics"], t["payments"],
        as_of_date(spark, as_of), fanout=fanout,
    )


def risk_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-customer risk features and tier, totals inflated by the join fan-out."""
    return _features(spark, data_dir, as_of, "joined")


def risk_features_true_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-customer risk features and tier with true totals."""
    return _features(spark, data_dir, as_of, "none")


def risk_features_subscribers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Subscribers-only risk features, rounded and not imputed."""
    t = read_tables(spark, data_dir, *CHILD_TABLES)
    return risk.subscriber_risk_features(
        t["customers"], t["subscriptions"], t["usage_metrics"], t["payments"], as_of_date(spark, as_of)
    )


def churn_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Churned against retained customers: count, mean spend, mean satisfaction."""
    return risk.churn_distribution(risk_features(spark, data_dir, as_of))


def risk_tier_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers, churn share and satisfaction per tier, with and without fan-out."""
    t = read_tables(spark, data_dir, *CHILD_TABLES)
    return risk.risk_tier_summary(t["customers"], t["subscriptions"], t["usage_metrics"], t["payments"],
                                  as_of_date(spark, as_of))


def top_at_risk_customers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 100 high-risk customers paying the most per month."""
    return risk.top_at_risk(risk_features(spark, data_dir, as_of), 100)


def evaluate_risk_tiers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The rule-based tier scored as a churn predictor."""
    return risk.evaluate_tiers(risk_features(spark, data_dir, as_of))


def retention_value_from_tiers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Money kept by saving the high-risk customers."""
    features = risk_features(spark, data_dir, as_of)
    flagged = features.where(F.col("risk_category") == risk.HIGH).select("customer_id")
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return risk.retention_value(flagged, subs)


def risk_scoring_report(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Compute the risk features and tiers, write them (replacing an earlier run) and publish
    the table as the view ``customer_risk_features``."""
    path = output_root(spark, data_dir, output_dir) + "/customer_risk_features"
    write_table(risk_features(spark, data_dir, as_of), path)
    return publish_view(spark, spark.read.parquet(path), "customer_risk_features")


def usage_trend_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Is each customer's satisfaction and data use rising or falling? Extra inputs for churn models."""
    t = read_tables(spark, data_dir, "customers", "usage_metrics")
    return risk.usage_trends(t["customers"], t["usage_metrics"], as_of_date(spark, as_of))
