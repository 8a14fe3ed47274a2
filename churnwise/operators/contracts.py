"""Money and service quality per contract, from payments and usage linked to the contract they belong to.

Payments and usage carry only their customer; link tables name the contract. Links are followed on
the unique payment or usage id, and rows are reduced to one per contract before contracts are
joined, so a contract or customer with many rows never gathers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.joins import join_checked, shuffled
from churnwise.functions.numeric import mean_double
from churnwise.operators.calendar import BILLING_SCHEDULE_ANCHORED_SQL, billing_schedule

MONEY_TOTAL = T.DecimalType(20, 2)


def price_gaps(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Each contract's monthly charge against the list price in force when it started.

    Of several prices valid from the same day, the one recorded last (the largest id) holds.
    Contracts that started before their service had a price have none.
    """
    daily = prices.groupBy("service_id", "valid_from").agg(F.max_by("monthly_price", "price_id").alias("list_price"))
    until = F.lead("valid_from").over(Window.partitionBy("service_id").orderBy("valid_from"))
    periods = daily.select(F.col("service_id").alias("_service"), "valid_from", until.alias("until"), "list_price")
    in_force = ((F.col("service_id") == F.col("_service")) & (F.col("start_date") >= F.col("valid_from"))
                & (F.col("until").isNull() | (F.col("start_date") < F.col("until"))))
    priced = join_checked(subscriptions, periods, in_force, "left")
    return priced.select("subscription_id", "list_price",
                         (F.col("monthly_charges") - F.col("list_price")).cast("decimal(11,2)").alias("price_gap"))


def _payments_of_contracts(payments: DataFrame, links: DataFrame, as_of: dt.date, statuses: list[str]) -> DataFrame:
    """Payments up to ``as_of`` with one of the statuses, once each, with the contract they belong to."""
    wanted = payments.where(F.col("payment_status").isin(statuses) & (F.col("payment_date") <= F.lit(as_of)))
    once = wanted.select("payment_id", "payment_date", "amount", "payment_status").dropDuplicates(["payment_id"])
    return once.join(links.where(F.col("subscription_id").isNotNull()), "payment_id")


def lifetime_revenue(subscriptions: DataFrame, payments: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """Money received for each contract, without late fees, next to its stored accrued charges."""
    received = _payments_of_contracts(payments, links, as_of, ["Success"]).groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    return subscriptions.join(received, "subscription_id", "left").select(
        "subscription_id", F.coalesce("payments", F.lit(0)).alias("collected_payments"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("collected_revenue"), "total_charges")


def contracts_of_unassigned(subscriptions: DataFrame, payments: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """For each payment without a known contract: how many contracts it may belong to, and which one if only one.

    A contract fits when it bills that customer that amount on that day. Contracts are expanded into their billing dates,
    so payments meet them on customer, amount and day: no customer's payments gather in one task.
    """
    assigned = links.join(shuffled(subscriptions.select("subscription_id")), "subscription_id", "left_semi").select("payment_id")
    once = payments.select("payment_id", "customer_id", "amount", "payment_date").dropDuplicates(["payment_id"])
    unassigned = once.join(shuffled(assigned), "payment_id", "left_anti")
    billed = billing_schedule(subscriptions.where(F.col("customer_id").isNotNull()), as_of, "anchored").select(
        "subscription_id", "customer_id", "amount", F.col("billing_date").alias("payment_date"))
    fitting = billed.groupBy("customer_id", "amount", "payment_date").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("subscription_id").alias("subscription_id"))
    return unassigned.join(shuffled(fitting), ["customer_id", "amount", "payment_date"], "left").select(
        "payment_id", F.when(F.col("candidates") == 1, F.col("subscription_id")).alias("subscription_id"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"))


def with_found_contracts(links: DataFrame, found: DataFrame) -> DataFrame:
    """The links of payments to contracts, completed by those ``found``. One row per payment, others stay as they are."""
    new = found.where(F.col("subscription_id").isNotNull()).select("payment_id", F.col("subscription_id").alias("found"))
    return links.join(shuffled(new), "payment_id", "full").select("payment_id", F.coalesce("found", "subscription_id").alias("subscription_id"))


def arrears(subscriptions: DataFrame, payments: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts with payments that failed after their last successful one, and the money owed."""
    position = F.struct("payment_date", "payment_id")
    settled = _payments_of_contracts(payments, links, as_of, ["Success"]).groupBy("subscription_id").agg(
        F.max(position).alias("settled"))
    failed = _payments_of_contracts(payments, links, as_of, ["Failed"])
    still_open = join_checked(failed, settled, "subscription_id", "left").where(
        F.col("settled").isNull() | (position > F.col("settled")))
    owed = still_open.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("open_payments"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_owed"),
        F.min("payment_date").alias("owed_since"))
    return subscriptions.select("subscription_id", "customer_id").join(owed, "subscription_id")


def service_quality(services: DataFrame, subscriptions: DataFrame, usage: DataFrame, links: DataFrame) -> DataFrame:
    """Satisfaction, support tickets and data use of each service, beside its contracts and churned contracts."""
    measures = {"satisfaction_score": "avg_satisfaction", "support_tickets": "avg_support_tickets",
                "data_usage_gb": "avg_data_usage"}
    linked = usage.select("metric_id", *measures).join(links.where(F.col("subscription_id").isNotNull()), "metric_id")
    per_contract = linked.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures])
    per_service = subscriptions.join(per_contract, "subscription_id", "left").groupBy("service_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count("churn_date").alias("churned_subscriptions"),
        F.sum("rows").alias("usage_rows"), *[F.sum(c).alias(c) for m in measures for c in (m, f"n_{m}")])
    counts = ["subscriptions", "churned_subscriptions", "usage_rows"]
    return services.select("service_id", "service_name").join(per_service, "service_id", "left").select(
        "service_id", "service_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        *[mean_double(F.col(m), F.col(f"n_{m}"), 2 if m == "data_usage_gb" else 0).alias(name) for m, name in measures.items()])


PRICE_GAPS_SQL = """
SELECT s.subscription_id, p.monthly_price AS list_price,
       CAST(s.monthly_charges - p.monthly_price AS DECIMAL(11,2)) AS price_gap
FROM subscriptions s LEFT JOIN service_prices p ON p.price_id = (
    SELECT q.price_id FROM service_prices q WHERE q.service_id = s.service_id AND q.valid_from <= s.start_date
    ORDER BY q.valid_from DESC, q.price_id DESC LIMIT 1)"""

_LINKED_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, subscription_id, payment_date, amount, payment_status
           FROM payments JOIN payment_contracts USING (payment_id) WHERE payment_date <= DATE '2026-10-01')"""

LIFETIME_REVENUE_SQL = _LINKED_PAYMENTS_SQL + """
SELECT s.subscription_id, COUNT(payment_id) AS collected_payments,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS collected_revenue, ANY_VALUE(total_charges) AS total_charges
FROM subscriptions s LEFT JOIN p ON p.subscription_id = s.subscription_id AND payment_status = 'Success'
GROUP BY s.subscription_id"""

ARREARS_SQL = _LINKED_PAYMENTS_SQL + """
SELECT s.subscription_id, s.customer_id, COUNT(*) AS open_payments,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount_owed, MIN(payment_date) AS owed_since
FROM subscriptions s JOIN p USING (subscription_id)
WHERE payment_status = 'Failed' AND NOT EXISTS (
    SELECT 1 FROM p q WHERE q.subscription_id = s.subscription_id AND q.payment_status = 'Success'
    AND (q.payment_date > p.payment_date OR (q.payment_date = p.payment_date AND q.payment_id > p.payment_id)))
GROUP BY s.subscription_id, s.customer_id"""

SERVICE_QUALITY_SQL = """
WITH u AS (SELECT s.service_id, m.* EXCLUDE (customer_id) FROM usage_metrics m JOIN usage_contracts USING (metric_id)
           JOIN subscriptions s USING (subscription_id)),
q AS (SELECT service_id, COUNT(*) AS n, SUM(satisfaction_score) / COUNT(satisfaction_score)::DOUBLE AS a,
             SUM(support_tickets) / COUNT(support_tickets)::DOUBLE AS b,
             SUM(data_usage_gb)::DOUBLE / COUNT(data_usage_gb) AS c FROM u GROUP BY service_id),
k AS (SELECT service_id, COUNT(*) AS n, COUNT(churn_date) AS churned FROM subscriptions GROUP BY service_id)
SELECT v.service_id, v.service_name, COALESCE(k.n, 0) AS subscriptions, COALESCE(churned, 0) AS churned_subscriptions,
       COALESCE(q.n, 0) AS usage_rows, a AS avg_satisfaction, b AS avg_support_tickets, c AS avg_data_usage
FROM services v LEFT JOIN k USING (service_id) LEFT JOIN q USING (service_id)"""

UNASSIGNED_PAYMENTS_SQL = f"""
WITH b AS ({BILLING_SCHEDULE_ANCHORED_SQL}),
u AS (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payments
      WHERE payment_id NOT IN (SELECT payment_id FROM payment_contracts JOIN subscriptions USING (subscription_id)))
SELECT payment_id, CASE WHEN COUNT(b.subscription_id) = 1 THEN MIN(b.subscription_id) END AS subscription_id,
       COUNT(b.subscription_id) AS candidates
FROM u LEFT JOIN b ON b.customer_id = u.customer_id AND b.amount = u.amount AND b.billing_date = u.payment_date
GROUP BY payment_id"""
