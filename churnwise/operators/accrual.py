"""Charge accrual: each subscription's total charges as monthly charge times months elapsed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.dates import lit_date, whole_months
from churnwise.operators.oracle import sql_whole_months


def billed_months(start: Column, churn: Column, as_of: dt.date, months: str = "component") -> Column:
    """Months billed: whole months from start to churn (or as_of), at least one.

    ``component`` keeps only the month field of the elapsed time (0 to 11), the long-standing
    billing rule under which 17 months bill as 5 and 12 as 1. ``total`` counts every month.
    """
    m = whole_months(start, F.coalesce(churn, lit_date(as_of)))
    if months == "component":
        m = m % 12
    elif months != "total":
        raise ValueError(f"unknown months mode {months!r}")
    return F.greatest(F.lit(1), m)


def accrued_charges(subs: DataFrame, as_of: dt.date, months: str = "component") -> Column:
    """The accrued total_charges column for a subscriptions frame."""
    precision = 10 if months == "component" else 12
    n = billed_months(subs["start_date"], subs["churn_date"], as_of, months)
    return (subs["monthly_charges"] * n).cast(T.DecimalType(precision, 2))


def accrue_total_charges(subscriptions: DataFrame, as_of: dt.date, months: str = "component") -> DataFrame:
    """The subscriptions with total_charges recomputed as of ``as_of`` (a narrow projection)."""
    total = accrued_charges(subscriptions, as_of, months)
    cols = [total.alias("total_charges") if c == "total_charges" else F.col(c) for c in subscriptions.columns]
    return subscriptions.select(*cols)


def accrual_report(subscriptions: DataFrame, as_of: dt.date, months: str = "component") -> DataFrame:
    """subscription_id and its recomputed total_charges."""
    return subscriptions.select("subscription_id", accrued_charges(subscriptions, as_of, months).alias("total_charges"))


_END = "COALESCE(churn_date, DATE '2026-10-01')"
ACCRUED_CHARGES_SQL = f"""
SELECT subscription_id,
       CAST(monthly_charges * GREATEST(1, {sql_whole_months('start_date', _END)} % 12) AS DECIMAL(10,2)) AS total_charges
FROM subscriptions
"""

ACCRUED_CHARGES_ALL_MONTHS_SQL = f"""
SELECT subscription_id,
       CAST(monthly_charges * GREATEST(1, {sql_whole_months('start_date', _END)}) AS DECIMAL(12,2)) AS total_charges
FROM subscriptions
"""
