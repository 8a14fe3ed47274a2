"""Declared schemas and constraints of the five warehouse tables, the sign-up batch, the price list and the contract links.

The constraints are data, not code: the quality checks, the loaders and the streaming ingest all
read them from here, so a rule is declared once.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CUSTOMER_COLUMNS = [
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("customer_segment", T.StringType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "services": T.StructType([
        T.StructField("service_id", T.LongType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("monthly_price", MONEY),
        T.StructField("setup_fee", MONEY),
        T.StructField("contract_length_months", T.IntegerType()),
    ]),
    "customers": T.StructType(
        [T.StructField("customer_id", T.LongType())]
        + CUSTOMER_COLUMNS
        + [T.StructField("created_at", T.TimestampNTZType())]
    ),
    "signup_requests": T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
        + CUSTOMER_COLUMNS
    ),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("service_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("monthly_charges", MONEY),
        T.StructField("total_charges", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("paperless_billing", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("churn_date", T.DateType()),
        T.StructField("churn_reason", T.StringType()),
    ]),
    "usage_metrics": T.StructType([
        T.StructField("metric_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("record_date", T.DateType()),
        T.StructField("data_usage_gb", MONEY),
        T.StructField("call_minutes", T.IntegerType()),
        T.StructField("support_tickets", T.IntegerType()),
        T.StructField("website_visits", T.IntegerType()),
        T.StructField("app_logins", T.IntegerType()),
        T.StructField("satisfaction_score", T.IntegerType()),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("late_fee", MONEY),
    ]),
    "service_prices": T.StructType([
        T.StructField("price_id", T.LongType()),
        T.StructField("service_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("monthly_price", MONEY),
    ]),
    "usage_contracts": T.StructType([
        T.StructField("metric_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
    ]),
    "payment_contracts": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
    ]),
}

# The five tables of the warehouse, in load order (parents before children).
WAREHOUSE_TABLES = ["services", "customers", "subscriptions", "usage_metrics", "payments"]

# Values a column takes when an insert leaves it out; an explicit NULL is kept.
DEFAULTS: dict[str, dict[str, object]] = {
    "services": {"setup_fee": 0, "contract_length_months": 12},
    "customers": {"country": "USA"},
    "subscriptions": {"paperless_billing": False, "is_active": True},
    "usage_metrics": {"support_tickets": 0, "website_visits": 0, "app_logins": 0},
    "payments": {"late_fee": 0},
}

# Category lists of the enumerated columns, exact spelling.
GENDERS = ["Male", "Female", "Other"]
SEGMENTS = ["Premium", "Standard", "Basic"]
SERVICE_TYPES = ["Internet", "Phone", "TV", "Bundle"]
PAYMENT_METHODS = ["Credit Card", "Bank Transfer", "Electronic Check", "Mailed Check"]
PAYMENT_STATUSES = ["Success", "Failed", "Pending", "Refunded"]

DOMAINS: dict[str, dict[str, list[str]]] = {
    "customers": {"gender": GENDERS, "customer_segment": SEGMENTS},
    "services": {"service_type": SERVICE_TYPES},
    "subscriptions": {"payment_method": PAYMENT_METHODS},
    "payments": {"payment_status": PAYMENT_STATUSES},
}

# Declared VARCHAR widths, in characters.
CUSTOMER_WIDTHS = {"customer_name": 100, "email": 100, "phone": 20, "city": 50, "state": 50, "country": 50}
WIDTHS: dict[str, dict[str, int]] = {
    "customers": CUSTOMER_WIDTHS,
    "services": {"service_name": 100},
    "subscriptions": {"churn_reason": 200},
    "signup_requests": CUSTOMER_WIDTHS,
}

# Required columns; the first column of every table is its primary key.
NOT_NULL: dict[str, list[str]] = {
    "services": ["service_id", "service_name", "monthly_price"],
    "customers": ["customer_id", "customer_name", "signup_date"],
    "subscriptions": ["subscription_id", "start_date", "monthly_charges"],
    "usage_metrics": ["metric_id", "record_date"],
    "payments": ["payment_id", "payment_date", "amount"],
}

# Primary and unique keys.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "services": [["service_id"]],
    "customers": [["customer_id"], ["email"]],
    "subscriptions": [["subscription_id"]],
    "usage_metrics": [["metric_id"], ["customer_id", "record_date"]],
    "payments": [["payment_id"]],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("subscriptions", "service_id", "services", "service_id"),
    ("usage_metrics", "customer_id", "customers", "customer_id"),
    ("payments", "customer_id", "customers", "customer_id"),
]

# Inclusive ranges: (table, rule name, column, low, high).
RANGES = [
    ("customers", "age_range", "age", 18, 100),
    ("usage_metrics", "satisfaction_range", "satisfaction_score", 1, 10),
]


def key_column(table: str) -> str:
    """The first column of a table, which identifies its rows in reports."""
    return SCHEMAS[table].fieldNames()[0]
