"""Revenue movements and remaining value on contracts made up for the tests, worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from churnwise.operators import calendar, contracts, lifetime
from churnwise.sources.tables import conform


def d(text):
    return dt.date.fromisoformat(text) if text else None


def subscriptions(spark, *rows):
    data = [(i, customer, d(start), d(churn), Decimal(charge)) for i, (customer, start, churn, charge) in enumerate(rows)]
    return conform(spark.createDataFrame(
        data, "subscription_id long, customer_id long, start_date date, churn_date date, monthly_charges decimal(10,2)"), "subscriptions")


def test_each_kind_of_movement(spark):
    rows = subscriptions(
        spark, (1, "2024-01-10", "2024-03-05", 50), (1, "2024-05-01", None, 60),  # leaves in March, returns in May
        (2, "2024-01-20", "2024-02-11", 30), (2, "2024-02-15", None, 30),  # replaced within a month
        (3, "2024-02-01", None, 20), (3, "2024-03-01", "2024-04-30", 5),  # pays more in March, less again in April
        (None, "2024-02-01", None, 7), (None, "2024-03-01", None, 8), (4, "2024-02-01", "2024-02-28", 99))
    got = [tuple(int(v) for v in r[1:]) for r in calendar.revenue_movements(rows, dt.date(2024, 5, 20)).orderBy("month").collect()]
    assert got == [(0, 80, 0, 0, 0, 0, 80), (80, 27, 0, 0, 0, 0, 107), (107, 8, 0, 5, 0, 50, 70), (70, 0, 0, 0, 5, 0, 65), (65, 0, 60, 0, 0, 0, 125)]


def test_remaining_value(spark):
    """Of four contracts that reached one month, one left at it; of two that reached three, one left."""
    rows = [(1, "2024-01-01", "2024-02-01", 10), (1, "2024-01-01", "2024-04-01", 10), (2, "2024-04-01", None, 10), (3, "2024-01-01", "2024-08-01", 100)]
    for churn in ("2024-08-01", None):  # a churn date in the future is not known yet
        rows[-1] = (3, "2024-01-01", churn, 100)
        got = lifetime.remaining_value(subscriptions(spark, *rows), dt.date(2024, 5, 1)).collect()
        # Customer 2's contract has an age of one month, so its first risk is that of one month.
        assert {r.customer_id: r.live_subscriptions for r in got} == {2: 1, 3: 1}
        values = {r.customer_id: r.expected_value for r in got}
        assert values == {2: pytest.approx(10 * (0.75 + 0.75 + 0.375 * 10)), 3: pytest.approx(100 * 12)}
    assert lifetime.remaining_value(subscriptions(spark, *rows).limit(0), dt.date(2024, 5, 1)).count() == 0


def test_payments_find_their_contract(spark):
    rows = subscriptions(spark, (1, "2024-01-31", None, 10), (1, "2024-02-29", None, 10), (1, "2024-01-31", None, 25), (2, "2024-01-05", "2024-02-04", 10))
    payments = spark.createDataFrame(
        [(1, 1, d("2024-02-29"), Decimal(10)), (2, 1, d("2024-03-31"), Decimal(10)), (2, 1, d("2024-03-31"), Decimal(10)),
         (3, 2, d("2024-02-05"), Decimal(10)), (4, 1, d("2024-02-29"), Decimal(25)), (5, None, d("2024-01-31"), Decimal(10))],
        "payment_id long, customer_id long, payment_date date, amount decimal(10,2)")
    links = spark.createDataFrame([(2, None), (3, 77), (4, 0)], "payment_id long, subscription_id long")
    found = contracts.contracts_of_unassigned(rows, payments, links, dt.date(2024, 5, 1))
    assert {tuple(r) for r in found.collect()} == {(1, None, 2), (2, 0, 1), (3, None, 0), (5, None, 0)}
    # Payment 4 keeps the contract it has, although another one fits better.
    assert {tuple(r) for r in contracts.with_found_contracts(links, found).collect()} == {(2, 0), (3, 77), (4, 0)}


def test_billing_dates_are_never_broadcast(spark):
    """Few contracts have many billing dates, so the size of the contracts says little about them."""
    rows = subscriptions(spark, (1, "2024-01-31", None, 10))
    payments = spark.createDataFrame([(1, 1, d("2024-02-29"), Decimal(10))], "payment_id long, customer_id long, payment_date date, amount decimal(10,2)")
    links = spark.createDataFrame([(2, None)], "payment_id long, subscription_id long")
    # Scans of files have a size, unlike rows made up for the test.
    folder = tempfile.mkdtemp(prefix="churnwise-run-")
    for name, table in (("rows", rows), ("payments", payments), ("links", links)):
        table.write.parquet(f"{folder}/{name}")
    stored = [spark.read.parquet(f"{folder}/{name}") for name in ("rows", "payments", "links")]
    found = contracts.contracts_of_unassigned(*stored, dt.date(2024, 5, 1))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 1)]
    for result in (found, contracts.with_found_contracts(stored[2], found)):
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
