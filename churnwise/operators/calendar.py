"""Monthly calendars of subscriptions: billing dates, expected usage, revenue and churn by month.

Expansions (billing schedule, usage calendar) are narrow ``explode`` steps. Month-by-month
counts (recurring revenue, churn rate, cohort retention) never expand a subscription into its
months: each subscription contributes one or two signed events, the events are summed per month
with map-side partial aggregation, and a running sum over the resulting calendar (one row per
month, so its size is set by the date range, not the data) gives each month's value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.dates import calendar_months, expand_monthly, lit_date, month_start, shift_months
from churnwise.functions.joins import shuffled
from churnwise.functions.numeric import pct
from churnwise.functions.spread import spread
from churnwise.operators.oracle import sql_pct

USAGE_WINDOW_MONTHS = 12


def _stop(subs: DataFrame, as_of: dt.date):
    return F.coalesce(subs["churn_date"], lit_date(as_of))


def billing_schedule(subscriptions: DataFrame, as_of: dt.date, step: str = "cumulative") -> DataFrame:
    """One row per monthly billing date of each subscription, from start to churn or as_of.

    ``cumulative`` adds a month to the previous date (a clamped day never recovers);
    ``anchored`` counts whole months from the start date.
    """
    out = expand_monthly(
        subscriptions, F.col("start_date"), _stop(subscriptions, as_of), "installment", "billing_date", step
    )
    return out.select(
        "subscription_id", "customer_id", F.col("installment").cast("int"), "billing_date",
        F.col("monthly_charges").alias("amount"),
    )


def usage_calendar(subscriptions: DataFrame, as_of: dt.date, months: int = USAGE_WINDOW_MONTHS) -> DataFrame:
    """Monthly dates each subscription is expected to report usage over the last ``months``."""
    window_start = lit_date(shift_months(as_of, -months))
    start = F.when(F.col("start_date").isNotNull(), F.greatest(F.col("start_date"), window_start))
    stop = F.least(F.col("churn_date"), lit_date(as_of))
    out = expand_monthly(subscriptions, start, stop, "_k", "expected_date", "cumulative")
    return out.select("subscription_id", "customer_id", "expected_date")


def missing_usage_months(subscriptions: DataFrame, usage: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer months where a live subscription expected usage but no usage row arrived.

    Both sides are dealt out by customer and month, so each task counts and compares an even share of them.
    """
    keys = ["customer_id", "usage_month"]
    due = usage_calendar(subscriptions, as_of).where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start(F.col("expected_date")).alias("usage_month"))
    expected = spread(due, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("expected_subscriptions"))
    seen = usage.where(F.col("customer_id").isNotNull()).select("customer_id", month_start(F.col("record_date")).alias("usage_month"))
    return expected.join(shuffled(spread(seen, *keys).distinct()), keys, "left_anti")


def payment_reconciliation(subscriptions: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Money billed by the monthly schedule against successful payments, per customer and month.

    Payments are de-duplicated on payment_id before summing (shuffled on the id, so a customer
    with many payments is spread over all tasks), then both sides are reduced to one row per
    customer and month and joined one-to-one.
    """
    billed = (
        billing_schedule(subscriptions.where(F.col("customer_id").isNotNull()), as_of)
        .groupBy("customer_id", month_start(F.col("billing_date")).alias("month"))
        .agg(F.sum("amount").alias("billed_amount"))
    )
    paid = (
        payments.where((F.col("payment_status") == "Success") & F.col("customer_id").isNotNull())
        .select("payment_id", "customer_id", "payment_date", "amount")
        .dropDuplicates(["payment_id"])
        .groupBy("customer_id", month_start(F.col("payment_date")).alias("month"))
        .agg(F.sum("amount").alias("paid_amount"))
    )
    zero = F.lit(0).cast(T.DecimalType(20, 2))
    joined = billed.join(paid, ["customer_id", "month"], "full")
    b = F.coalesce(F.col("billed_amount"), zero).cast(T.DecimalType(20, 2))
    p = F.coalesce(F.col("paid_amount"), zero).cast(T.DecimalType(20, 2))
    return joined.select(
        "customer_id", "month", b.alias("billed_amount"), p.alias("paid_amount"),
        (b - p).cast(T.DecimalType(21, 2)).alias("gap"),
    )


def _month_calendar(first: DataFrame, last_month: dt.date) -> DataFrame:
    """One row per month from the single value in ``first`` (column ``first``) to last_month."""
    months = first.select(
        F.explode(
            F.when(
                F.col("first") <= lit_date(last_month),
                F.sequence(F.col("first"), lit_date(last_month), F.expr("INTERVAL 1 MONTH")),
            )
        ).alias("month")
    )
    return months


def _running(calendar: DataFrame, events: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Running sums of the monthly event totals over a calendar of months."""
    per_month = events.groupBy("month").agg(*[F.sum(src).alias(src) for src in sums])
    # One row per distinct event month: bounded by the calendar (at most 12 per year of dates),
    # not by the data, so both the broadcast and the ordered window stay small.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(F.broadcast(per_month), "month", "left")
    return joined.select("month", *[F.sum(F.coalesce(F.col(src), F.lit(0))).over(w).alias(dst)
                                    for src, dst in sums.items()])


def monthly_recurring_revenue(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Live subscriptions and their monthly charges for every month up to as_of's month.

    A subscription is live from its start month until the month before its churn month.
    """
    s = subscriptions.where(F.col("start_date").isNotNull()).select(
        month_start(F.col("start_date")).alias("m0"),
        month_start(F.col("churn_date")).alias("m1"),
        "monthly_charges",
    )
    calendar = _month_calendar(s.agg(F.min("m0").alias("first")), dt.date(as_of.year, as_of.month, 1))
    # A contract churning in or before its start month is never live, so it has no events.
    s = s.where(F.col("m1").isNull() | (F.col("m1") > F.col("m0")))
    starts = s.select(F.col("m0").alias("month"), F.lit(1).alias("dn"), F.col("monthly_charges").alias("dm"))
    ends = s.where(F.col("m1").isNotNull()).select(
        F.col("m1").alias("month"), F.lit(-1).alias("dn"), (-F.col("monthly_charges")).alias("dm")
    )
    out = _running(calendar, starts.unionByName(ends), {"dn": "live_subscriptions", "dm": "mrr"})
    return out.select(
        "month", F.col("live_subscriptions").cast("long"),
        F.col("mrr").cast(T.DecimalType(20, 2)).alias("mrr"),
    )


def revenue_movements(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """What changed recurring revenue each month: new, returning and lost customers, and those who pay more or less.

    Contracts become signed changes, summed per customer and month first, so replacing a contract within a month moves
    nothing and a customer with many contracts is one short list of months. A contract without a customer counts as a
    customer of its own.
    """
    last_month = dt.date(as_of.year, as_of.month, 1)
    s = subscriptions.where(F.col("start_date").isNotNull()).select(
        "customer_id", F.when(F.col("customer_id").isNull(), F.col("subscription_id")).alias("contract"),
        month_start(F.col("start_date")).alias("m0"), month_start(F.col("churn_date")).alias("m1"), "monthly_charges")
    calendar = _month_calendar(s.agg(F.min("m0").alias("first")), last_month)
    ends = F.struct(F.col("m1").alias("month"), (-F.col("monthly_charges")).alias("change"))
    starts = F.struct(F.col("m0").alias("month"), F.col("monthly_charges").alias("change"))
    events = s.where(F.col("m1").isNull() | (F.col("m1") > F.col("m0"))).select(
        "customer_id", "contract", F.inline(F.array(starts, ends))).where(F.col("month") <= lit_date(last_month))
    changes = events.groupBy("customer_id", "contract", "month").agg(F.sum("change").alias("change")).where("change <> 0")
    history = Window.partitionBy("customer_id", "contract").orderBy("month")
    moved = changes.select("month", "change", F.sum("change").over(history).alias("amount"), F.row_number().over(history).alias("turn"))
    rise, from_zero = F.col("change") > 0, F.col("amount") == F.col("change")
    kinds = {
        "new_mrr": rise & from_zero & (F.col("turn") == 1),
        "returning_mrr": rise & from_zero & (F.col("turn") > 1),
        "expansion_mrr": rise & ~from_zero,
        "contraction_mrr": ~rise & (F.col("amount") != 0),
        "lost_mrr": ~rise & (F.col("amount") == 0),
    }
    per_month = moved.groupBy("month").agg(
        F.sum("change").alias("change"), *[F.sum(F.when(kind, F.abs("change"))).alias(name) for name, kind in kinds.items()])
    # At most one row per calendar month, as in _running.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.coalesce("change", F.lit(0))
    closing = F.sum(change).over(w)
    money = T.DecimalType(20, 2)
    return calendar.join(F.broadcast(per_month), "month", "left").select(
        "month", (closing - change).cast(money).alias("opening_mrr"),
        *[F.coalesce(name, F.lit(0)).cast(money).alias(name) for name in kinds], closing.cast(money).alias("closing_mrr"))


def monthly_churn_rate(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of subscriptions open at each month's first day that churned during the month.

    Open on day M means started before M and not churned before M. A subscription opens from the
    month after its start and closes from the month after the later of its start and churn.
    """
    s = subscriptions.select(
        month_start(F.col("start_date")).alias("m0"), month_start(F.col("churn_date")).alias("m1")
    )
    opens = s.where(F.col("m0").isNotNull()).select(
        F.add_months("m0", 1).alias("month"), F.lit(1).alias("dn"), F.lit(0).alias("dc")
    )
    closes = s.where(F.col("m0").isNotNull() & F.col("m1").isNotNull()).select(
        F.add_months(F.greatest("m0", "m1"), 1).alias("month"), F.lit(-1).alias("dn"), F.lit(0).alias("dc")
    )
    churns = s.where(F.col("m1").isNotNull()).select(
        F.col("m1").alias("month"), F.lit(0).alias("dn"), F.lit(1).alias("dc")
    )
    events = opens.unionByName(closes).unionByName(churns)
    first = s.agg(F.add_months(F.min("m0"), 1).alias("first"))
    calendar = _month_calendar(first, dt.date(as_of.year, as_of.month, 1))
    per_month = events.groupBy("month").agg(F.sum("dn").alias("dn"), F.sum("dc").alias("dc"))
    # At most one row per calendar month, as in _running.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(F.broadcast(per_month), "month", "left")
    out = joined.select(
        "month",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).cast("long").alias("opening"),
        F.coalesce("dc", F.lit(0)).cast("long").alias("churned"),
    )
    return out.withColumn("churn_rate_pct", pct(F.col("churned"), F.col("opening")))


def signup_cohort_retention(customers: DataFrame, subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each signup-month cohort not yet churned, k months after the cohort month.

    A customer's churn date is the latest churn date of its subscriptions. Customers are counted
    per cohort and churn offset, and the curve is a running sum per cohort over k.
    """
    last = (
        subscriptions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("churn_date").alias("churn"))
    )
    people = (
        customers.where(F.col("signup_date").isNotNull())
        .select("customer_id", month_start(F.col("signup_date")).alias("cohort_month"))
        .join(last, "customer_id", "left")
        .select(
            "cohort_month",
            F.when(
                F.col("churn").isNotNull(),
                F.greatest(F.lit(0), calendar_months(F.col("cohort_month"), F.col("churn"))),
            ).alias("offset"),
        )
    )
    sizes = people.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("offset").isNotNull()).alias("_ever"),
    )
    churned_at = (
        people.where(F.col("offset").isNotNull())
        .groupBy("cohort_month", F.col("offset").alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    as_of_month = lit_date(dt.date(as_of.year, as_of.month, 1))
    span = calendar_months(F.col("cohort_month"), as_of_month)
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.when(span >= 0, F.sequence(F.lit(0), span))).alias("months_since_signup"),
    )
    w = (Window.partitionBy("cohort_month").orderBy("months_since_signup")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = grid.join(churned_at, ["cohort_month", "months_since_signup"], "left").select(
        "cohort_month", F.col("months_since_signup").cast("int"), "cohort_size",
        (F.col("cohort_size") - F.sum(F.coalesce("_n", F.lit(0))).over(w)).cast("long").alias("retained_customers"),
    )
    return curve.withColumn("retention_pct", pct(F.col("retained_customers"), F.col("cohort_size")))


# Reference SQL. DuckDB's generate_series adds the step to the previous value, so a clamped day
# never recovers, which is the cumulative schedule.
BILLING_SCHEDULE_SQL = """
WITH d AS (
  SELECT subscription_id, customer_id, monthly_charges, CAST(unnest(generate_series(
           CAST(start_date AS TIMESTAMP), CAST(COALESCE(churn_date, DATE '2026-10-01') AS TIMESTAMP),
           INTERVAL 1 MONTH)) AS DATE) AS billing_date
  FROM subscriptions)
SELECT subscription_id, customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY subscription_id ORDER BY billing_date) - 1 AS INTEGER) AS installment,
       billing_date, monthly_charges AS amount
FROM d"""

BILLING_SCHEDULE_ANCHORED_SQL = """
WITH k AS (
  SELECT subscription_id, customer_id, monthly_charges, start_date, COALESCE(churn_date, DATE '2026-10-01') AS stop,
         unnest(range(0, GREATEST(0, (year(COALESCE(churn_date, DATE '2026-10-01')) - year(start_date)) * 12
                + month(COALESCE(churn_date, DATE '2026-10-01')) - month(start_date) + 1))) AS k
  FROM subscriptions WHERE start_date <= COALESCE(churn_date, DATE '2026-10-01'))
SELECT subscription_id, customer_id, CAST(k AS INTEGER) AS installment,
       CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS billing_date, monthly_charges AS amount
FROM k WHERE CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) <= stop"""

USAGE_CALENDAR_SQL = """
SELECT subscription_id, customer_id, CAST(unnest(generate_series(
         CAST(GREATEST(start_date, DATE '2025-10-01') AS TIMESTAMP),
         CAST(LEAST(COALESCE(churn_date, DATE '2026-10-01'), DATE '2026-10-01') AS TIMESTAMP),
         INTERVAL 1 MONTH)) AS DATE) AS expected_date
FROM subscriptions"""

MISSING_USAGE_MONTHS_SQL = f"""
WITH cal AS ({USAGE_CALENDAR_SQL}),
e AS (SELECT customer_id, date_trunc('month', expected_date) AS usage_month, COUNT(*) AS n
      FROM cal WHERE customer_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT customer_id, date_trunc('month', record_date) AS usage_month FROM usage_metrics)
SELECT e.customer_id, CAST(e.usage_month AS DATE) AS usage_month, CAST(e.n AS BIGINT) AS expected_subscriptions
FROM e LEFT JOIN s ON e.customer_id = s.customer_id AND e.usage_month = s.usage_month
WHERE s.customer_id IS NULL"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH b AS (SELECT customer_id, date_trunc('month', billing_date) AS month, SUM(amount) AS billed
           FROM ({BILLING_SCHEDULE_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT DISTINCT payment_id, customer_id, payment_date, amount FROM payments
      WHERE payment_status = 'Success' AND customer_id IS NOT NULL),
p AS (SELECT customer_id, date_trunc('month', payment_date) AS month, SUM(amount) AS paid FROM u GROUP BY 1, 2)
SELECT COALESCE(b.customer_id, p.customer_id) AS customer_id, CAST(COALESCE(b.month, p.month) AS DATE) AS month,
       CAST(COALESCE(b.billed, 0) AS DECIMAL(20,2)) AS billed_amount,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(COALESCE(b.billed, 0) - COALESCE(p.paid, 0) AS DECIMAL(21,2)) AS gap
FROM b FULL JOIN p ON b.customer_id = p.customer_id AND b.month = p.month"""

MONTHLY_RECURRING_REVENUE_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(
             CAST((SELECT MIN(date_trunc('month', start_date)) FROM subscriptions) AS TIMESTAMP),
             TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month, COUNT(s.subscription_id) AS live_subscriptions,
       CAST(COALESCE(SUM(s.monthly_charges), 0) AS DECIMAL(20,2)) AS mrr
FROM m LEFT JOIN subscriptions s
  ON date_trunc('month', s.start_date) <= m.month
 AND (s.churn_date IS NULL OR date_trunc('month', s.churn_date) > m.month)
GROUP BY m.month"""

MONTHLY_CHURN_RATE_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(
             CAST((SELECT MIN(date_trunc('month', start_date)) FROM subscriptions) + INTERVAL 1 MONTH AS TIMESTAMP),
             TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS month),
o AS (SELECT m.month, COUNT(s.subscription_id) AS opening FROM m LEFT JOIN subscriptions s
        ON s.start_date < m.month AND (s.churn_date IS NULL OR s.churn_date >= m.month) GROUP BY m.month),
c AS (SELECT m.month, COUNT(s.subscription_id) AS churned FROM m LEFT JOIN subscriptions s
        ON date_trunc('month', s.churn_date) = m.month GROUP BY m.month)
SELECT o.month, CAST(o.opening AS BIGINT) AS opening, CAST(c.churned AS BIGINT) AS churned,
       {sql_pct('c.churned', 'o.opening')} AS churn_rate_pct
FROM o JOIN c USING (month)"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT customer_id, MAX(churn_date) AS churn FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month, l.churn
      FROM customers c LEFT JOIN l USING (customer_id) WHERE c.signup_date IS NOT NULL),
k AS (SELECT cohort_month, unnest(range(0, (2026 - year(cohort_month)) * 12 + 10 - month(cohort_month) + 1)) AS k
      FROM (SELECT DISTINCT cohort_month FROM p)),
r AS (SELECT k.cohort_month, k.k, COUNT(*) AS cohort_size,
             COUNT(*) FILTER (WHERE p.churn IS NULL OR date_trunc('month', p.churn) > k.cohort_month + to_months(CAST(k.k AS INTEGER))) AS retained
      FROM k JOIN p ON k.cohort_month = p.cohort_month GROUP BY 1, 2)
SELECT cohort_month, CAST(k AS INTEGER) AS months_since_signup, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(retained AS BIGINT) AS retained_customers, {sql_pct('retained', 'cohort_size')} AS retention_pct
FROM r"""

REVENUE_MOVEMENTS_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(
             CAST((SELECT MIN(date_trunc('month', start_date)) FROM subscriptions) AS TIMESTAMP),
             TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT customer_id, CASE WHEN customer_id IS NULL THEN subscription_id END AS contract, month,
             COALESCE(SUM(monthly_charges) FILTER (date_trunc('month', start_date) <= month
               AND (churn_date IS NULL OR date_trunc('month', churn_date) > month)), 0) AS amount
      FROM m CROSS JOIN subscriptions GROUP BY ALL),
d AS (SELECT month, amount, COALESCE(LAG(amount) OVER w, 0) AS past,
             COALESCE(MAX(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
      FROM a WINDOW w AS (PARTITION BY customer_id, contract ORDER BY month)),
t AS (SELECT month, SUM(past) AS opening_mrr,
             SUM(amount - past) FILTER (amount > past AND most = 0) AS new_mrr,
             SUM(amount - past) FILTER (amount > past AND past = 0 AND most > 0) AS returning_mrr,
             SUM(amount - past) FILTER (amount > past AND past > 0) AS expansion_mrr,
             SUM(past - amount) FILTER (amount < past AND amount > 0) AS contraction_mrr,
             SUM(past - amount) FILTER (amount < past AND amount = 0) AS lost_mrr,
             SUM(amount) AS closing_mrr
      FROM d GROUP BY month)
SELECT month, CAST(COALESCE(COLUMNS(* EXCLUDE (month)), 0) AS DECIMAL(20,2)) FROM t"""
