"""Customer lifetime value and the churn report per segment (or any other customer column)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import lit_date, whole_months
from churnwise.functions.numeric import mean_decimal, mean_double, pct, round_ratio
from churnwise.operators.oracle import sql_pct, sql_round_ratio, sql_whole_months

LTV_COLUMNS = ["customer_id", "customer_name", "customer_segment", "signup_date"]


def subscription_totals(subscriptions: DataFrame) -> DataFrame:
    """Per customer: distinct contracts, revenue, charge sums and the latest churn date.

    Two levels: first per (customer_id, subscription_id), shuffled on both so one customer's
    contracts spread over all tasks, then per customer with map-side partial aggregation. A
    customer holding a large share of all contracts never lands whole in one task, which a
    single distinct aggregate (shuffled on customer_id alone) would do.
    """
    per_contract = (
        subscriptions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "subscription_id")
        .agg(
            F.sum("total_charges").alias("rev"),
            F.sum("monthly_charges").alias("sum_m"),
            F.count("monthly_charges").alias("n_m"),
            F.max("churn_date").alias("churn"),
        )
    )
    return per_contract.groupBy("customer_id").agg(
        F.count("subscription_id").alias("total_subscriptions"),
        F.sum("rev").alias("total_revenue"),
        F.sum("sum_m").alias("_sum_monthly"),
        F.sum("n_m").alias("_n_monthly"),
        F.max("churn").alias("last_churn_date"),
    )


def customer_ltv(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: dt.date,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per customer: subscriptions, revenue to date, mean charge, status and tenure.

    ``total_charges`` is used as stored. A customer is Churned when any subscription has a churn
    date; tenure runs from signup to the latest churn date, else to ``as_of``. ``keep`` lists the
    customer columns copied through (name, segment and signup date by default).
    """
    keep = keep or LTV_COLUMNS[1:]
    totals = subscription_totals(subscriptions)
    joined = customers.select("customer_id", *[c for c in keep if c != "customer_id"]).join(
        totals, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        *[c for c in keep if c != "customer_id"],
        F.coalesce("total_subscriptions", F.lit(0)).alias("total_subscriptions"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        mean_double(F.col("_sum_monthly"), F.col("_n_monthly"), 2).alias("avg_monthly_charges"),
        "last_churn_date",
        F.when(F.col("last_churn_date").isNotNull(), "Churned").otherwise("Active").alias("current_status"),
        F.datediff(F.coalesce("last_churn_date", lit_date(as_of)), "signup_date").alias("customer_tenure_days"),
    )


def collected_revenue(customers: DataFrame, subscriptions: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Money received per customer next to the charges accrued on their contracts.

    Each side is summed for itself before they meet, so contracts never multiply payments.
    Repeated deliveries of a payment count once.
    """
    money = "decimal(20,2)"
    accrued = (subscriptions.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.sum("total_charges").cast(money).alias("accrued_revenue")))
    received = payments.where((F.col("payment_status") == "Success") & (F.col("payment_date") <= lit_date(as_of))
                              & F.col("customer_id").isNotNull())
    collected = (received.select("payment_id", "customer_id", "amount").dropDuplicates(["payment_id"])
                 .groupBy("customer_id").agg(F.sum("amount").cast(money).alias("collected")))
    joined = customers.select("customer_id").join(accrued, "customer_id", "left").join(collected, "customer_id", "left")
    out = joined.select("customer_id", "accrued_revenue",
                        F.coalesce("collected", F.lit(0).cast(money)).cast(money).alias("collected_revenue"))
    return out.withColumn("uncollected", (F.col("accrued_revenue") - F.col("collected_revenue")).cast("decimal(21,2)"))


def _months_ahead(contracts: DataFrame, months: int) -> DataFrame:
    """For each ``age`` in months: how many of the next ``months`` a contract of that age will probably still run.

    ``contracts`` holds an ``age`` and whether the contract has ``gone`` at it. Live contracts count as running up to their
    age, and say nothing about later months.
    """
    ages = contracts.groupBy("age").agg(F.count(F.lit(1)).alias("reached"), F.count_if("gone").alias("left"))
    every = contracts.agg(F.max("age").alias("oldest")).select(F.explode(F.sequence(F.lit(0), F.col("oldest") + months - 1)).alias("age"))
    # One row per month of age: the broadcast and the ordered windows stay small.
    older = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.orderBy("age").rowsBetween(Window.currentRow, months - 1)
    leaving = every.join(F.broadcast(ages), "age", "left").select(
        "age", F.coalesce(F.try_divide("left", F.sum("reached").over(older)), F.lit(0.0)).alias("leaving"))
    # Nobody is known to leave after the oldest age. Only the months added behind it have shorter windows.
    risks = leaving.select("age", F.collect_list("leaving").over(ahead).alias("risks"))

    def one_more(so_far, risk):
        chance = so_far["chance"] * (1 - risk)
        return F.struct(chance.alias("chance"), (so_far["months"] + chance).alias("months"))

    start = F.struct(F.lit(1.0).alias("chance"), F.lit(0.0).alias("months"))
    return risks.where(F.size("risks") == months).select("age", F.aggregate("risks", start, one_more, lambda end: end["months"]).alias("months"))


def remaining_value(subscriptions: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """What each customer's live contracts will probably bring in over the next ``months``.

    Judges by how many contracts of each age left at that age. A contract that is still live has not shown how long it
    will last, so it counts only for the ages it has reached.
    """
    today = lit_date(as_of)
    gone = F.coalesce(F.col("churn_date") <= today, F.lit(False))
    known = subscriptions.where((F.col("start_date") <= today) & (F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("start_date"))))
    contracts = known.select("customer_id", "monthly_charges", gone.alias("gone"),
                             whole_months(F.col("start_date"), F.when(gone, F.col("churn_date")).otherwise(today)).alias("age"))
    live = contracts.where(~F.col("gone") & F.col("customer_id").isNotNull())
    return live.join(F.broadcast(_months_ahead(contracts, months)), "age").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("live_subscriptions"),
        F.sum(F.col("monthly_charges").cast("double") * F.col("months")).alias("expected_value"))


def churn_analysis(ltv: DataFrame, by: str = "customer_segment") -> DataFrame:
    """Per value of ``by``: customers, churned, churn rate, mean lifetime value and mean tenure.

    NULL is a group of its own. Rates and means are rounded once, half away from zero, from exact
    sums and counts.
    """
    agg = ltv.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("current_status") == "Churned").alias("churned_customers"),
        F.sum("total_revenue").alias("_rev"),
        F.count("total_revenue").alias("_n_rev"),
        F.sum(F.col("customer_tenure_days").cast("long")).alias("_ten"),
        F.count("customer_tenure_days").alias("_n_ten"),
    )
    return agg.select(
        by,
        "total_customers",
        "churned_customers",
        pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
        mean_decimal(F.col("_rev"), F.col("_n_rev"), 2, 2, 20).alias("avg_ltv"),
        round_ratio(F.col("_ten"), F.col("_n_ten"), 0, 20).cast("long").alias("avg_tenure_days"),
    )


def _ltv_sql(subs: str) -> str:
    return f"""
SELECT c.customer_id, c.customer_name, c.customer_segment, c.signup_date,
       COALESCE(s.n, 0) AS total_subscriptions,
       CAST(s.rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(s.avg_m AS DOUBLE) AS avg_monthly_charges,
       s.last_churn AS last_churn_date,
       CASE WHEN s.last_churn IS NOT NULL THEN 'Churned' ELSE 'Active' END AS current_status,
       CAST(COALESCE(s.last_churn, DATE '2026-10-01') - c.signup_date AS INTEGER) AS customer_tenure_days
FROM customers c
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT subscription_id) AS n, SUM(total_charges) AS rev,
                  CAST(SUM(monthly_charges) * 100 AS DOUBLE) / (COUNT(monthly_charges) * 100) AS avg_m, MAX(churn_date) AS last_churn
           FROM {subs} WHERE customer_id IS NOT NULL GROUP BY customer_id) s
  ON c.customer_id = s.customer_id"""


def _churn_sql(by: str, subs: str = "subscriptions") -> str:
    return f"""
WITH ltv AS (
  SELECT c.{by}, s.rev, s.last_churn,
         COALESCE(s.last_churn, DATE '2026-10-01') - c.signup_date AS tenure
  FROM customers c
  LEFT JOIN (SELECT customer_id, SUM(total_charges) AS rev, MAX(churn_date) AS last_churn
             FROM {subs} WHERE customer_id IS NOT NULL GROUP BY customer_id) s
    ON c.customer_id = s.customer_id)
SELECT {by}, COUNT(*) AS total_customers,
       COUNT(last_churn) AS churned_customers,
       {sql_pct('COUNT(last_churn)', 'COUNT(*)')} AS churn_rate_pct,
       {sql_round_ratio('SUM(rev) * 100', 'COUNT(rev)', 2, 20, 2)} AS avg_ltv,
       CAST({sql_round_ratio('SUM(tenure)', 'COUNT(tenure)', 0, 20)} AS BIGINT) AS avg_tenure_days
FROM ltv GROUP BY {by}"""


CUSTOMER_LTV_SQL = _ltv_sql("subscriptions")
CHURN_BY_SEGMENT_SQL = _churn_sql("customer_segment")
CHURN_BY_STATE_SQL = _churn_sql("state")

def _accrued_sql(component: bool) -> str:
    """Subscriptions with total_charges recomputed as of the snapshot, in DuckDB SQL."""
    months = sql_whole_months("start_date", "COALESCE(churn_date, DATE '2026-10-01')")
    billed = f"({months}) % 12" if component else months
    width = "10,2" if component else "12,2"
    return (f"(SELECT customer_id, subscription_id, monthly_charges, churn_date, "
            f"CAST(monthly_charges * GREATEST(1, {billed}) AS DECIMAL({width})) AS total_charges FROM subscriptions)")


SEGMENT_CHURN_REPORT_SQL = _churn_sql("customer_segment", _accrued_sql(True))
CHURN_BY_SEGMENT_ALL_MONTHS_SQL = _churn_sql("customer_segment", _accrued_sql(False))

COLLECTED_REVENUE_SQL = """
WITH a AS (SELECT customer_id, SUM(total_charges) AS accrued FROM subscriptions GROUP BY customer_id),
p AS (SELECT DISTINCT payment_id, customer_id, amount FROM payments
      WHERE payment_status = 'Success' AND payment_date <= DATE '2026-10-01'),
r AS (SELECT customer_id, SUM(amount) AS received FROM p GROUP BY customer_id)
SELECT c.customer_id, CAST(accrued AS DECIMAL(20,2)) AS accrued_revenue,
       CAST(COALESCE(received, 0) AS DECIMAL(20,2)) AS collected_revenue,
       CAST(accrued - COALESCE(received, 0) AS DECIMAL(21,2)) AS uncollected
FROM customers c LEFT JOIN a USING (customer_id) LEFT JOIN r USING (customer_id)"""

REMAINING_VALUE_SQL = f"""
WITH s AS (SELECT *, COALESCE(churn_date <= DATE '2026-10-01', FALSE) AS gone, LEAST(churn_date, DATE '2026-10-01') AS until
           FROM subscriptions WHERE start_date <= DATE '2026-10-01' AND (churn_date IS NULL OR churn_date >= start_date)),
c AS (SELECT customer_id, monthly_charges, gone, {sql_whole_months('start_date', 'until')} AS age FROM s),
n AS (SELECT age, COUNT(*) AS reached, COUNT(*) FILTER (gone) AS gone FROM c GROUP BY age),
h AS (SELECT n.age, MAX(n.gone) / SUM(o.reached) AS leaving FROM n JOIN n o ON o.age >= n.age GROUP BY n.age),
p AS (SELECT n.age, j, PRODUCT(1 - COALESCE(leaving, 0)) AS chance
      FROM n CROSS JOIN range(1, 13) a(j) CROSS JOIN range(0, 12) b(i) LEFT JOIN h ON h.age = n.age + i WHERE i < j GROUP BY n.age, j),
v AS (SELECT age, SUM(chance) AS months FROM p GROUP BY age)
SELECT customer_id, COUNT(*) AS live_subscriptions, SUM(CAST(monthly_charges AS DOUBLE) * months) AS expected_value
FROM c JOIN v USING (age) WHERE NOT gone AND customer_id IS NOT NULL GROUP BY customer_id"""
