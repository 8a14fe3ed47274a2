"""Accounts of the same customer, told by their email, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked
from churnwise.functions.text import normalized_email


def account_map(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id) for every account: the smallest id with the same email, case and outer spaces aside.

    Accounts without an email are their own.
    """
    keyed = customers.select("customer_id", normalized_email(F.col("email")).alias("_email"))
    shared = (keyed.where("_email <> ''").groupBy("_email").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    found = join_checked(keyed, shared, "_email", "left")
    return found.select("customer_id", F.coalesce("kept_id", "customer_id").alias("kept_id"))


def move_rows(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """The same rows under the customer ids kept. ``moved`` holds only accounts that were merged into another.

    Rows of unknown customers, and those without one, stay as they are.
    """
    joined = join_checked(rows, moved.withColumnRenamed("kept_id", "_kept"), "customer_id", "left")
    return joined.select(*[F.coalesce("_kept", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in rows.columns])


def merged_counts(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per account kept: how many it stands for, and its rows in the given (moved) tables."""
    out = accounts.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("merged_accounts"))
    # A payment that was delivered twice counts once.
    once = payments.groupBy("customer_id", "payment_id").agg(F.lit(1).alias("n"))
    for name, rows in (("subscriptions", subscriptions), ("usage_rows", usage), ("payments", once)):
        out = out.join(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left")
    return out.fillna(0)


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH k AS (SELECT customer_id, NULLIF(lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS email FROM customers),
m AS (SELECT customer_id, CASE WHEN email IS NULL THEN customer_id ELSE MIN(customer_id) OVER (PARTITION BY email) END AS kept FROM k)
SELECT kept AS customer_id, COUNT(*) AS merged_accounts,
       COALESCE(SUM((SELECT COUNT(*) FROM subscriptions s WHERE s.customer_id = m.customer_id)), 0)::BIGINT AS subscriptions,
       COALESCE(SUM((SELECT COUNT(*) FROM usage_metrics u WHERE u.customer_id = m.customer_id)), 0)::BIGINT AS usage_rows,
       COALESCE(SUM((SELECT COUNT(DISTINCT payment_id) FROM payments p WHERE p.customer_id = m.customer_id)), 0)::BIGINT AS payments
FROM m GROUP BY kept"""
