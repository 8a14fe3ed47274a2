"""Hand-worked results on the five-customer warehouse of fixture_tables."""

from decimal import Decimal as D

import pytest

import fixture_tables as fx
from churnwise.functions.dates import expand_monthly
from churnwise.operators import accrual, lifetime


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


def test_accrual_keeps_the_month_field(t):
    got = by_id(accrual.accrual_report(t["subscriptions"], fx.AS_OF), "subscription_id")
    assert {k: r.total_charges for k, r in got.items()} == fx.ACCRUED


def test_accrual_counting_every_month(t):
    got = by_id(accrual.accrual_report(t["subscriptions"], fx.AS_OF, months="total"), "subscription_id")
    assert {k: r.total_charges for k, r in got.items()} == fx.ACCRUED_ALL_MONTHS


def test_customer_ltv(t):
    got = by_id(lifetime.customer_ltv(t["customers"], t["subscriptions"], fx.AS_OF))
    expect = {
        1: (1, D("350.00"), 70.0, None, "Active", 522),
        2: (1, D("50.00"), 50.0, fx.d("2024-01-31"), "Churned", 365),
        3: (0, None, None, None, "Active", 45),
        4: (2, D("721.65"), 90.275, fx.d("2024-07-01"), "Churned", 274),
        5: (1, D("90.00"), 90.0, None, "Active", 14),
    }
    for cid, row in expect.items():
        r = got[cid]
        assert (r.total_subscriptions, r.total_revenue, r.avg_monthly_charges, r.last_churn_date,
                r.current_status, r.customer_tenure_days) == row


def test_churn_analysis_rounds_ties_away_from_zero(t):
    ltv = lifetime.customer_ltv(t["customers"], t["subscriptions"], fx.AS_OF)
    got = by_id(lifetime.churn_analysis(ltv), "customer_segment")
    assert tuple(got["Standard"])[1:] == (2, 2, D("100.00"), D("385.83"), 320)
    assert tuple(got["Premium"])[1:] == (1, 0, D("0.00"), D("350.00"), 522)
    assert tuple(got["Basic"])[1:] == (1, 0, D("0.00"), None, 45)
    assert tuple(got[None])[1:] == (1, 0, D("0.00"), D("90.00"), 14)


JOINED = {
    "account_age_days": [522, 501, 45, 258, 14],
    "num_subscriptions": [1, 1, 0, 2, 1],
    "active_subscriptions": [6, 1, 0, 2, 1],
    "avg_monthly_charges": [70, 50, 0, 90.275, 90],
    "total_spent": [D("2100.00"), D("50.00"), D("0.00"), D("1443.30"), D("90.00")],
    "has_churned": [0, 1, 0, 1, 0],
    "avg_data_usage": [100, 0, 0, 10.5, 5],
    "avg_call_minutes": [150.5, 0, 0, 10, 0],
    "total_support_tickets": [3, 0, 0, 4, 3],
    "avg_satisfaction": [8.5, 7, 7, 3, 5],
    "failed_payments_count": [2, 1, 0, 0, 0],
    "avg_late_fees": [3.5 / 3, 2.5, 0, 3.765, 0],
    "has_paperless_billing": [True, False, False, True, False],
    "risk_category": ["Medium Risk", "Low Risk", "Low Risk", "High Risk", "Medium Risk"],
}

NO_FANOUT = {
    "active_subscriptions": [1, 1, 0, 1, 1],
    "total_spent": [D("350.00"), D("50.00"), D("0.00"), D("721.65"), D("90.00")],
    "total_support_tickets": [1, 0, 0, 1, 3],
    "failed_payments_count": [1, 1, 0, 0, 0],
    "risk_category": ["Low Risk", "Low Risk", "Low Risk", "Medium Risk", "Medium Risk"],
}


def _check(got, expect):
    for col, values in expect.items():
        for cid, value in zip(range(1, 6), values):
            actual = got[cid][col]
            if isinstance(value, float):
                assert actual == pytest.approx(value, rel=1e-12), (col, cid)
            else:
                assert actual == value, (col, cid, actual)


@pytest.mark.parametrize("step,expect", [
    ("cumulative", ["2023-01-31", "2023-02-28", "2023-03-28", "2023-04-28"]),
    ("anchored", ["2023-01-31", "2023-02-28", "2023-03-31"]),
])
def test_monthly_series_from_a_month_end(spark, step, expect):
    df = spark.createDataFrame([(fx.d("2023-01-31"), fx.d("2023-04-29"))], "start date, stop date")
    out = expand_monthly(df, df["start"], df["stop"], "k", "day", step).orderBy("k")
    assert [r.day.isoformat() for r in out.collect()] == expect


def test_monthly_series_is_empty_when_stop_precedes_start(spark):
    df = spark.createDataFrame([(fx.d("2023-05-01"), fx.d("2023-04-29"))], "start date, stop date")
    assert expand_monthly(df, df["start"], df["stop"], "k", "day").count() == 0


def test_snapshot_date_comes_from_the_session(spark, small_dir):
    from churnwise.plans import analytics

    base = {r.customer_id: r.customer_tenure_days for r in analytics.customer_ltv(spark, small_dir).collect()
            if r.last_churn_date is None and r.customer_tenure_days is not None}
    spark.conf.set("churnwise.as_of", "2026-09-01")
    try:
        moved = {r.customer_id: r.customer_tenure_days for r in analytics.customer_ltv(spark, small_dir).collect()}
    finally:
        spark.conf.unset("churnwise.as_of")
    assert base and all(moved[c] == days - 30 for c, days in base.items())
