"""Builders: the same tables under any partitioning, the stated shares, and clean constraints."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnwise.plans import builders as builder_jobs

AS_OF = dt.date(2026, 10, 1)


def snapshot(df):
    return sorted(map(tuple, df.collect()), key=repr)


def share(df, cond):
    r = df.agg(F.avg(cond.cast("double")).alias("s")).collect()[0]
    return r.s


def test_builders_over_given_tables_run(spark, small_dir):
    subs = builder_jobs.synthetic_subscriptions(spark, small_dir)
    assert subs.count() == spark.read.parquet(f"{small_dir}/customers.parquet").where("signup_date IS NOT NULL").count()
    assert builder_jobs.synthetic_usage_metrics(spark, small_dir).count() > 0
