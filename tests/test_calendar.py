"""Month-by-month series against brute force over every month, on made-up contracts."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from churnwise.operators import calendar
from churnwise.schemas import SCHEMAS
from churnwise.sources.tables import conform

AS_OF = dt.date(2026, 10, 1)
days = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2027, 6, 30))
contracts = st.lists(st.tuples(days, st.one_of(st.none(), days), st.integers(100, 20000)), min_size=1, max_size=60)


def months(first, last):
    out, (y, m) = [], (first.year, first.month)
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_of(d):
    return dt.date(d.year, d.month, 1)


def frame(spark, rows):
    fields = [SCHEMAS["subscriptions"][c] for c in ("subscription_id", "start_date", "churn_date", "monthly_charges")]
    data = [(i, s, c, Decimal(cents) / 100) for i, (s, c, cents) in enumerate(rows)]
    return conform(spark.createDataFrame(data, T.StructType(fields)), "subscriptions")


@settings(max_examples=4, deadline=None)
@given(contracts)
def test_recurring_revenue(spark, rows):
    got = {r.month: (r.live_subscriptions, r.mrr) for r in
           calendar.monthly_recurring_revenue(frame(spark, rows), AS_OF).collect()}
    expect = {}
    for m in months(min(s for s, _, _ in rows), AS_OF):
        live = [c for s, ch, c in rows if month_of(s) <= m and (ch is None or month_of(ch) > m)]
        expect[m] = (len(live), Decimal(sum(live)) / 100)
    assert got == expect


@settings(max_examples=4, deadline=None)
@given(contracts)
def test_churn_rate(spark, rows):
    got = {r.month: (r.opening, r.churned) for r in calendar.monthly_churn_rate(frame(spark, rows), AS_OF).collect()}
    first = month_of(min(s for s, _, _ in rows))
    expect = {}
    for m in months(first, AS_OF)[1:]:
        opening = sum(1 for s, ch, _ in rows if s < m and (ch is None or ch >= m))
        churned = sum(1 for _, ch, _ in rows if ch is not None and month_of(ch) == m)
        expect[m] = (opening, churned)
    assert got == expect


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(days, st.one_of(st.none(), days)), min_size=1, max_size=40))
def test_cohort_retention(spark, people):
    cust = conform(spark.createDataFrame([(i, "x", s) for i, (s, _) in enumerate(people)],
                                         "customer_id long, customer_name string, signup_date date"), "customers")
    subs = conform(spark.createDataFrame([(i, i, s, c) for i, (s, c) in enumerate(people)],
                                         "subscription_id long, customer_id long, start_date date, churn_date date"),
                   "subscriptions")
    got = {(r.cohort_month, r.months_since_signup): (r.cohort_size, r.retained_customers)
           for r in calendar.signup_cohort_retention(cust, subs, AS_OF).collect()}
    expect = {}
    for cohort in {month_of(s) for s, _ in people}:
        members = [c for s, c in people if month_of(s) == cohort]
        for k, m in enumerate(months(cohort, AS_OF)):
            kept = sum(1 for c in members if c is None or month_of(c) > m)
            expect[(cohort, k)] = (len(members), kept)
    assert got == expect


def test_missing_months_are_compared_in_even_shares(spark):
    """However few months are expected, no task compares more than its share of them."""
    subs = conform(spark.createDataFrame([(1, 7, dt.date(2026, 8, 5))], "subscription_id long, customer_id long, start_date date"), "subscriptions")
    usage = conform(spark.createDataFrame([(1, 7, dt.date(2026, 8, 20))], "metric_id long, customer_id long, record_date date"), "usage_metrics")
    missing = calendar.missing_usage_months(subs, usage, AS_OF)
    assert missing.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [tuple(r) for r in missing.collect()] == [(7, dt.date(2026, 9, 1), 1)]
