"""Emails of a sign-up batch that are already taken, found through a stored lookup instead of the customers table.

The lookup holds each taken email with its smallest customer id, dealt out over folders by a hash of the email. Spark then
reads only the folders that the emails of a small batch can be in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked

BUCKETS = 256


def _bucket() -> Column:
    return F.pmod(F.xxhash64("email"), F.lit(BUCKETS)).cast("int").alias("bucket")


def taken_emails(customers: DataFrame) -> DataFrame:
    """The lookup's rows for these customers: ``email``, ``customer_id`` and ``bucket``."""
    held = customers.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("customer_id").alias("customer_id"))
    return held.select("email", "customer_id", _bucket())


def email_conflicts(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests whose email a customer holds, or an earlier request of the batch asked for.

    ``customer_id`` is the smallest holder, ``first_request_id`` the earliest other request. An email may be in the lookup
    several times. Requests are counted per email first, so one that many requests share never gathers in one task.
    """
    batch = requests.where(F.col("email").isNotNull()).select("request_id", "email", "received_at").dropDuplicates(["request_id"])
    asked = batch.groupBy("email").agg(
        F.min(F.struct("received_at", "request_id")).getField("request_id").alias("first"), F.count(F.lit(1)).alias("requests"))
    wanted = asked.select("email", _bucket())
    holders = join_checked(lookup, wanted, ["bucket", "email"], "inner").groupBy("email").agg(F.min("customer_id").alias("customer_id"))
    open_ = asked.join(holders, "email", "left").where(F.col("customer_id").isNotNull() | (F.col("requests") > 1))
    repeated = F.col("request_id") != F.col("first")
    return join_checked(batch.select("request_id", "email"), open_, "email", "inner").where(F.col("customer_id").isNotNull() | repeated).select(
        "request_id", "email", "customer_id", F.when(repeated, F.col("first")).alias("first_request_id"))


EMAIL_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, email, received_at FROM signup_requests WHERE email IS NOT NULL),
f AS (SELECT request_id, email, FIRST_VALUE(request_id) OVER (PARTITION BY email ORDER BY received_at, request_id) AS first FROM r),
c AS (SELECT email, MIN(customer_id) AS customer_id FROM customers GROUP BY email)
SELECT request_id, f.email, customer_id, NULLIF(first, request_id) AS first_request_id
FROM f LEFT JOIN c ON c.email = f.email WHERE customer_id IS NOT NULL OR first <> request_id"""
