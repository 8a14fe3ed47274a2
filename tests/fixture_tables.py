"""A five-customer warehouse, made up for the tests, whose results are worked out by hand.

The snapshot date is 2024-06-15, so recent usage starts on 2024-03-15. It pins the NULL group,
the join fan-out, the month-field accrual (17 months bill as 5) and the open-ended lookback.
"""

import datetime as dt
from decimal import Decimal as D

from churnwise.schemas import SCHEMAS
from churnwise.sources.tables import conform

AS_OF = dt.date(2024, 6, 15)


def d(s):
    return dt.date.fromisoformat(s)


CUSTOMERS = [
    (1, "Customer_1", 30, "Female", d("2023-01-10"), "Premium"),
    (2, "Customer_2", 45, "Male", d("2023-01-31"), "Standard"),
    (3, "Customer_3", 60, "Male", d("2024-05-01"), "Basic"),
    (4, "Customer_4", 25, "Other", d("2023-10-01"), "Standard"),
    (5, "Customer_5", None, None, d("2024-06-01"), None),
]
SUBSCRIPTIONS = [
    (1, 1, 1, d("2023-01-10"), D("70.00"), True, True, None),
    (2, 2, 4, d("2023-01-31"), D("50.00"), False, True, d("2024-01-31")),
    (3, 4, 6, d("2023-10-01"), D("30.00"), False, False, d("2024-07-01")),
    (4, 4, 7, d("2024-02-20"), D("150.55"), True, True, None),
    (5, 5, 2, d("2024-06-01"), D("90.00"), False, True, None),
]
ACCRUED = {1: D("350.00"), 2: D("50.00"), 3: D("270.00"), 4: D("451.65"), 5: D("90.00")}
ACCRUED_ALL_MONTHS = {1: D("1190.00"), 2: D("600.00"), 3: D("270.00"), 4: D("451.65"), 5: D("90.00")}
USAGE = [
    (1, 1, d("2024-03-14"), D("500.00"), 900, 5, 1),
    (2, 1, d("2024-03-15"), D("100.00"), 100, 0, 8),
    (3, 1, d("2024-04-15"), None, 201, 1, 9),
    (4, 2, d("2024-01-15"), D("20.00"), 50, 4, 2),
    (5, 4, d("2024-06-01"), D("10.50"), 10, 1, 3),
    (6, 5, d("2024-06-20"), D("5.00"), 0, 3, 5),
]
PAYMENTS = [
    (1, 1, d("2024-04-10"), D("70.00"), "Success", D("0.00")),
    (2, 1, d("2024-05-10"), D("70.00"), "Failed", D("3.50")),
    (3, 1, d("2024-06-10"), D("70.00"), "Pending", D("0.00")),
    (4, 2, d("2023-12-28"), D("50.00"), "Failed", D("2.50")),
    (5, 4, d("2024-05-01"), D("30.00"), "Success", D("0.00")),
    (6, 4, d("2024-05-20"), D("150.55"), "Refunded", D("7.53")),
]


def _frame(spark, table, cols, rows):
    fields = [SCHEMAS[table][c] for c in cols]
    from pyspark.sql import types as T
    return conform(spark.createDataFrame(rows, T.StructType(fields)), table)


def tables(spark):
    subs = [r[:5] + (ACCRUED[r[0]],) + r[5:] for r in SUBSCRIPTIONS]
    return {
        "customers": _frame(spark, "customers",
                            ["customer_id", "customer_name", "age", "gender", "signup_date", "customer_segment"],
                            CUSTOMERS),
        "subscriptions": _frame(spark, "subscriptions",
                                ["subscription_id", "customer_id", "service_id", "start_date", "monthly_charges",
                                 "total_charges", "paperless_billing", "is_active", "churn_date"], subs),
        "usage_metrics": _frame(spark, "usage_metrics",
                                ["metric_id", "customer_id", "record_date", "data_usage_gb", "call_minutes",
                                 "support_tickets", "satisfaction_score"], USAGE),
        "payments": _frame(spark, "payments",
                           ["payment_id", "customer_id", "payment_date", "amount", "payment_status", "late_fee"],
                           PAYMENTS),
    }
