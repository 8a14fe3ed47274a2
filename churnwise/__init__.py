"""churnwise: churn analytics for subscription businesses, as Spark DataFrame jobs.

From tables of customers, services, subscriptions, usage and payments it computes lifetime value,
churn by segment, billing calendars, per-customer risk features and tiers, data-quality reports,
validated loads, streaming ingestion, and MLlib churn models. Every job is a function from
DataFrames to a DataFrame; the `plans` package wires them to Parquet tables on disk.
"""

__version__ = "0.3.0"
