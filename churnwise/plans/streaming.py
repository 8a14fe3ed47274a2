"""Streaming jobs run over a data folder: each table file is the feed of appended rows.

Every job keeps its checkpoint and its tables together under
``<spark.checkpoint.dir>/churnwise/<job>-<tag>``, the tag naming the data folder and the
library version. Rerunning the job on the same feed resumes from its checkpoint (files already
processed are not read again), and a fresh checkpoint always comes with fresh tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnwise import __version__
from churnwise.settings import as_of_date, state_dir
from churnwise.sources.tables import read_table, table_path
from churnwise.streaming import ingest


def _root(spark: SparkSession, job: str, data_dir: str, root: str | None) -> str:
    if root:
        return root
    # Keyed by the feed and the library version, so a new version never resumes state it
    # cannot read.
    tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
    return state_dir(spark, f"{job}-{tag}")


def stream_payments_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream payments into an exactly-once, de-duplicated table with a quarantine."""
    r = _root(spark, "payments_ingest", data_dir, root)
    return ingest.ingest_payments(spark, table_path(data_dir, "payments"), read_table(spark, data_dir, "customers"),
                                  f"{r}/tables", f"{r}/checkpoint")


def stream_usage_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream usage into a table keeping the smallest metric per customer and date."""
    r = _root(spark, "usage_ingest", data_dir, root)
    return ingest.ingest_usage(spark, table_path(data_dir, "usage_metrics"), read_table(spark, data_dir, "customers"),
                               f"{r}/tables", f"{r}/checkpoint")


def stream_payment_status_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running distinct payments and amounts per status over the payment feed."""
    r = _root(spark, "payment_status_totals", data_dir, root)
    return ingest.payment_status_totals(spark, table_path(data_dir, "payments"), f"{r}/tables", f"{r}/checkpoint")


def stream_daily_usage_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily usage totals over the usage feed; late rows update their own day."""
    r = _root(spark, "daily_usage_totals", data_dir, root)
    return ingest.daily_usage_totals(spark, table_path(data_dir, "usage_metrics"), f"{r}/tables", f"{r}/checkpoint")


def stream_risk_features(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Risk features without fan-out, kept current as the child feeds arrive."""
    as_of = as_of_date(spark, as_of)
    # The state holds sums of a window that ends at the snapshot date, so each date has its own.
    r = f"{root}/{as_of}" if root else _root(spark, f"risk_features-{as_of}", data_dir, root)
    sources = {t: table_path(data_dir, t) for t in ("subscriptions", "usage_metrics", "payments")}
    return ingest.risk_feature_stream(spark, sources, read_table(spark, data_dir, "customers"),
                                      as_of, f"{r}/tables", f"{r}/checkpoint")
