"""Validated loads: split each raw table into accepted rows and a quarantine with the broken rules.

A relational database refuses a violating INSERT; a Parquet table cannot, so every load screens
its input first. Each rule adds its name to the row's list of failures, the accepted rows keep
their values unchanged, and rejected rows go to a quarantine table with ``reject_rules`` (all
rules broken) and ``reject_rule`` (the first). Key rules are evaluated on aggregated keys that
are joined back, so the sizes of those joins are known to adaptive execution at run time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked
from churnwise.functions.positions import assign_ids
from churnwise.operators.accrual import accrued_charges
from churnwise.operators.oracle import sql_list
from churnwise.operators.quality import orphan_keys, repeated_keys
from churnwise.schemas import DEFAULTS, DOMAINS, NOT_NULL, SCHEMAS, WIDTHS
from churnwise.settings import checkpoint_dir

REJECT_RULES = "reject_rules"


@dataclass
class Screened:
    """The outcome of a load: rows to write and rows to quarantine."""

    accepted: DataFrame
    rejected: DataFrame


def _rules_column(rules: list[tuple[str, Column]]) -> Column:
    hits = [F.when(pred, F.lit(name)) for name, pred in rules]
    return F.filter(F.array(*hits), lambda h: h.isNotNull())


def _flag_keys(df: DataFrame, keys: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """Mark rows whose key appears in ``keys``; a left join that adaptive execution broadcasts
    when the key set turns out small, and splits by skew when it does not."""
    marked = keys.select(*cols).withColumn(flag, F.lit(True))
    return join_checked(df, marked, cols, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def row_rules(table: str) -> list[tuple[str, Column]]:
    """NOT NULL, range, category and width rules that a single row can break."""
    required = ["customer_name", "signup_date"] if table == "signup_requests" else NOT_NULL.get(table, [])
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in required]
    if table == "usage_metrics":
        rules.append(("not_null:customer_id", F.col("customer_id").isNull()))
    if table in ("customers", "signup_requests"):
        rules.append(("range:age", ~F.col("age").between(18, 100)))
    if table == "usage_metrics":
        rules.append(("range:satisfaction_score", ~F.col("satisfaction_score").between(1, 10)))
    if table == "subscriptions":
        rules.append(("range:end_date", F.col("end_date") < F.col("start_date")))
    domains = DOMAINS.get("customers" if table == "signup_requests" else table, {})
    rules += [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(v)) for c, v in domains.items()]
    rules += [(f"width:{c}", F.length(c) > n) for c, n in WIDTHS.get(table, {}).items()]
    return [(name, F.coalesce(pred, F.lit(False))) for name, pred in rules]


def _screen(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn(REJECT_RULES, _rules_column(rules))


def _split(df: DataFrame, columns: list[str]) -> Screened:
    ok = F.size(F.col(REJECT_RULES)) == 0
    accepted = df.where(ok).select(*columns)
    rejected = df.where(~ok).select(*columns, REJECT_RULES, F.col(REJECT_RULES)[0].alias("reject_rule"))
    return Screened(accepted, rejected)


def _with_duplicate_flag(df: DataFrame, key: str) -> DataFrame:
    return _flag_keys(df, repeated_keys(df, [key]), [key], "_dup")


def with_orphan_flag(df: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    missing = orphan_keys(df, fk, parent, pk).select(F.col("_k").alias(fk))
    return _flag_keys(df, missing, [fk], flag)


def _keep_first(df: DataFrame, key: list[str], order: str, rule: str) -> DataFrame:
    """Among rows not yet rejected, reject every row of a repeated key but the smallest ``order``."""
    alive = df.where(F.size(F.col(REJECT_RULES)) == 0)
    for c in key:
        alive = alive.where(F.col(c).isNotNull())
    first = (
        alive.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"))
        .where(F.col("_n") > 1)
        .select(*key, "_first")
    )
    out = join_checked(df, first, key, "left")
    loser = (F.size(F.col(REJECT_RULES)) == 0) & F.col("_first").isNotNull() & (F.col(order) > F.col("_first"))
    return out.withColumn(
        REJECT_RULES, F.when(loser, F.array_append(F.col(REJECT_RULES), F.lit(rule))).otherwise(F.col(REJECT_RULES))
    ).drop("_first")


def _keep_first_sorted(df: DataFrame, key: list[str], order: str, rule: str) -> DataFrame:
    """As ``_keep_first``, for a key with a few rows each: all rows are sorted by key in one shuffle.

    Rejected rows take no part. They are spread by ``order``, as many may lack the key.
    """
    alive = F.size(F.col(REJECT_RULES)) == 0
    rivals = Window.partitionBy(*key, F.when(~alive, F.col(order))).orderBy(order)
    loser = alive & (F.col("_place") > 1)
    return df.withColumn("_place", F.row_number().over(rivals)).withColumn(
        REJECT_RULES, F.when(loser, F.array_append(F.col(REJECT_RULES), F.lit(rule))).otherwise(F.col(REJECT_RULES))
    ).drop("_place")


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row of each key; rows without a key all stay."""
    return df.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(df.where(F.col(key).isNull()))


def screen_services(services: DataFrame) -> Screened:
    """Service rules and the unique id; rejected rows keep their broken rules."""
    cols = SCHEMAS["services"].fieldNames()
    df = _with_duplicate_flag(services, "service_id")
    df = _screen(df, row_rules("services") + [("unique:service_id", F.col("_dup"))])
    return _split(df, cols)


def screen_customers(customers: DataFrame) -> Screened:
    """Customer rules, then unique email: a row whose email a smaller customer_id already holds
    is rejected. Comparison is exact and NULL emails never conflict."""
    cols = SCHEMAS["customers"].fieldNames()
    df = _with_duplicate_flag(customers, "customer_id")
    df = _screen(df, row_rules("customers") + [("unique:customer_id", F.col("_dup"))])
    df = _keep_first(df, ["email"], "customer_id", "unique:email")
    return _split(df, cols)


def screen_subscriptions(subscriptions: DataFrame, customers: DataFrame, services: DataFrame,
                         as_of: dt.date) -> Screened:
    """Contract rules and both foreign keys; accepted rows get total_charges accrued as of as_of."""
    cols = SCHEMAS["subscriptions"].fieldNames()
    df = _with_duplicate_flag(subscriptions, "subscription_id")
    df = with_orphan_flag(df, "customer_id", customers, "customer_id", "_no_customer")
    df = with_orphan_flag(df, "service_id", services, "service_id", "_no_service")
    df = _screen(df, row_rules("subscriptions") + [
        ("unique:subscription_id", F.col("_dup")),
        ("references:customer_id", F.col("_no_customer")),
        ("references:service_id", F.col("_no_service")),
    ])
    out = _split(df, cols)
    accepted = out.accepted.withColumn("total_charges", accrued_charges(out.accepted, as_of, "component"))
    return Screened(accepted.select(*cols), out.rejected)


def screen_usage(usage: DataFrame, customers: DataFrame) -> Screened:
    """Usage rules, then one row per (customer_id, record_date): the smallest metric_id wins.

    The screened rows are stored, so accepted and rejected ones come from one pass over the feed.
    """
    cols = SCHEMAS["usage_metrics"].fieldNames()
    df = _with_duplicate_flag(usage, "metric_id")
    df = with_orphan_flag(df, "customer_id", customers, "customer_id", "_no_customer")
    df = _screen(df, row_rules("usage_metrics") + [
        ("unique:metric_id", F.col("_dup")),
        ("references:customer_id", F.col("_no_customer")),
    ])
    df = _keep_first_sorted(df, ["customer_id", "record_date"], "metric_id", "unique:customer_id+record_date")
    checkpoint_dir(df.sparkSession)
    return _split(df.select(*cols, REJECT_RULES).checkpoint(), cols)


def screen_payments(payments: DataFrame, customers: DataFrame) -> Screened:
    """The payment rules, then repeated deliveries of a payment_id collapse to one row.

    Copies share every value, so they pass or fail together and any one of them can be kept.
    Accepted and rejected rows are told apart first, so no row is shuffled for both. That shuffle
    is on payment_id, which spreads a customer with many payments over all tasks.
    """
    cols = SCHEMAS["payments"].fieldNames()
    df = with_orphan_flag(payments, "customer_id", customers, "customer_id", "_no_customer")
    df = _screen(df, row_rules("payments") + [("references:customer_id", F.col("_no_customer"))])
    out = _split(df, cols)
    return Screened(_one_per_key(out.accepted, "payment_id"), _one_per_key(out.rejected, "payment_id"))


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The rows of ``batch`` an INSERT ... ON CONFLICT (key) DO NOTHING would add to ``target``.

    A row is inserted when its key is NULL (NULL never conflicts), or when neither a target row
    nor an earlier batch row in ``order_by`` order holds the key, so per key the first batch row
    wins. Only the batch's own keys are looked up in the target, as a broadcast set when small.
    """
    asked = batch.where(F.col(key).isNotNull()).select(key).distinct()
    taken = join_checked(target.where(F.col(key).isNotNull()).select(key), asked, key, "left_semi")
    fresh = join_checked(batch, taken.distinct(), key, "left_anti")
    firsts = (
        fresh.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*order_by)).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in order_by])
    )
    return fresh.where(F.col(key).isNull()).unionByName(join_checked(fresh, firsts, [key, *order_by], "left_semi"))


def merge_signup_requests(customers: DataFrame, requests: DataFrame, given: DataFrame | None = None) -> DataFrame:
    """New accounts from a sign-up batch, inserted only if their email is absent (insert if absent).

    Exact repeated requests count once and rule breakers are skipped. In batch order
    (received_at, then request_id) a request is inserted when its email is NULL or held neither
    by a customer nor by an earlier inserted request, so per email the first candidate wins.
    Inserted rows get the ids after the largest customer_id, in batch order, created_at =
    received_at, and the declared default country when it is NULL. ``request_id`` tells where they come from.

    ``given`` holds ids from an earlier run of the batch (request_id, customer_id). They are used again,
    except those that a customer holds by now.
    """
    cols = SCHEMAS["customers"].fieldNames()
    batch = requests.distinct()
    valid = _screen(batch, row_rules("signup_requests")).where(F.size(F.col(REJECT_RULES)) == 0).drop(REJECT_RULES)
    inserted = insert_if_absent(customers, valid, "email", ["received_at", "request_id"])
    largest = customers.agg(F.max("customer_id")).first()[0] or 0
    placed = []
    if given is not None:
        taken = join_checked(customers.select("customer_id"), given.select("customer_id"), "customer_id", "left_semi")
        free = join_checked(given, taken, "customer_id", "left_anti").groupBy("request_id").agg(F.min("customer_id").alias("customer_id"))
        checkpoint_dir(free.sparkSession)
        free = free.checkpoint()
        largest = max(largest, free.agg(F.max("customer_id")).first()[0] or 0)
        placed.append(inserted.join(free, "request_id"))
        inserted = inserted.join(free, "request_id", "left_anti")
    placed.append(assign_ids(inserted, [F.col("received_at"), F.col("request_id")], "customer_id", largest + 1))
    out = (reduce(lambda a, b: a.unionByName(b), placed).withColumn("created_at", F.col("received_at"))
           .withColumn("country", F.coalesce(F.col("country"), F.lit(DEFAULTS["customers"]["country"]))))
    return out.select(*[F.col(c).cast(SCHEMAS["customers"][c].dataType) for c in cols], "request_id").checkpoint()


# Reference SQL for the accepted rows of each load (as_of written as a literal).

def _sql_ok(table: str) -> str:
    """A predicate true when a row passes the single-row rules of ``table``."""
    required = ["customer_name", "signup_date"] if table == "signup_requests" else list(NOT_NULL.get(table, []))
    if table == "usage_metrics":
        required.append("customer_id")
    conds = [f"{c} IS NOT NULL" for c in required]
    if table in ("customers", "signup_requests"):
        conds.append("COALESCE(age BETWEEN 18 AND 100, true)")
    if table == "usage_metrics":
        conds.append("COALESCE(satisfaction_score BETWEEN 1 AND 10, true)")
    if table == "subscriptions":
        conds.append("COALESCE(end_date >= start_date, true)")
    domains = DOMAINS.get("customers" if table == "signup_requests" else table, {})
    conds += [f"({c} IS NULL OR {c} IN ({sql_list(v)}))" for c, v in domains.items()]
    conds += [f"COALESCE(length({c}) <= {n}, true)" for c, n in WIDTHS.get(table, {}).items()]
    return " AND ".join(conds)


def _sql_unique(key: str, table: str) -> str:
    return f"{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"


def _sql_fk(fk: str, parent: str, pk: str) -> str:
    return f"({fk} IS NULL OR {fk} IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL))"


LOAD_SERVICES_SQL = f"SELECT * FROM services WHERE {_sql_ok('services')} AND {_sql_unique('service_id', 'services')}"

LOAD_CUSTOMERS_SQL = f"""
WITH r AS (SELECT * FROM customers WHERE {_sql_ok('customers')} AND {_sql_unique('customer_id', 'customers')}),
m AS (SELECT *, MIN(customer_id) OVER (PARTITION BY email) AS first_id FROM r)
SELECT customer_id, customer_name, email, phone, age, gender, city, state, country, signup_date,
       customer_segment, created_at
FROM m WHERE email IS NULL OR customer_id = first_id"""

LOAD_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, customer_id, service_id, start_date, end_date, monthly_charges,
       CAST(monthly_charges * GREATEST(1, ((year(COALESCE(churn_date, DATE '2026-10-01')) - year(start_date)) * 12
          + month(COALESCE(churn_date, DATE '2026-10-01')) - month(start_date)
          - CASE WHEN day(COALESCE(churn_date, DATE '2026-10-01')) < day(start_date) THEN 1 ELSE 0 END) % 12)
          AS DECIMAL(10,2)) AS total_charges,
       payment_method, paperless_billing, is_active, churn_date, churn_reason
FROM subscriptions
WHERE {_sql_ok('subscriptions')} AND {_sql_unique('subscription_id', 'subscriptions')}
  AND {_sql_fk('customer_id', 'customers', 'customer_id')} AND {_sql_fk('service_id', 'services', 'service_id')}"""

LOAD_USAGE_METRICS_SQL = f"""
WITH r AS (SELECT * FROM usage_metrics WHERE {_sql_ok('usage_metrics')} AND {_sql_unique('metric_id', 'usage_metrics')}
           AND customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)),
m AS (SELECT *, MIN(metric_id) OVER (PARTITION BY customer_id, record_date) AS first_id FROM r)
SELECT metric_id, customer_id, record_date, data_usage_gb, call_minutes, support_tickets, website_visits,
       app_logins, satisfaction_score
FROM m WHERE metric_id = first_id"""

LOAD_PAYMENTS_SQL = f"""
SELECT DISTINCT * FROM payments
WHERE {_sql_ok('payments')} AND {_sql_fk('customer_id', 'customers', 'customer_id')}"""

MERGE_SIGNUP_REQUESTS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM signup_requests),
v AS (SELECT * FROM b WHERE {_sql_ok('signup_requests')}),
f AS (SELECT * FROM v WHERE email IS NULL
         OR email NOT IN (SELECT email FROM customers WHERE email IS NOT NULL)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY received_at, request_id) AS k FROM f),
i AS (SELECT * FROM w WHERE email IS NULL OR k = 1)
SELECT (SELECT MAX(customer_id) FROM customers) + ROW_NUMBER() OVER (ORDER BY received_at, request_id) AS customer_id,
       customer_name, email, phone, age, gender, city, state, COALESCE(country, 'USA') AS country, signup_date,
       customer_segment, received_at AS created_at
FROM i"""

FULL_REFRESH_WAREHOUSE_SQL = f"""
SELECT 'services' AS table_name, (SELECT COUNT(*) FROM services) AS rows_read,
       (SELECT COUNT(*) FROM ({LOAD_SERVICES_SQL})) AS rows_loaded,
       (SELECT COUNT(*) FROM services) - (SELECT COUNT(*) FROM ({LOAD_SERVICES_SQL})) AS rows_quarantined
UNION ALL
SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM ({LOAD_CUSTOMERS_SQL})),
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM ({LOAD_CUSTOMERS_SQL}))
UNION ALL
SELECT 'subscriptions', (SELECT COUNT(*) FROM subscriptions), (SELECT COUNT(*) FROM ({LOAD_SUBSCRIPTIONS_SQL})),
       (SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM ({LOAD_SUBSCRIPTIONS_SQL}))
UNION ALL
SELECT 'usage_metrics', (SELECT COUNT(*) FROM usage_metrics), (SELECT COUNT(*) FROM ({LOAD_USAGE_METRICS_SQL})),
       (SELECT COUNT(*) FROM usage_metrics) - (SELECT COUNT(*) FROM ({LOAD_USAGE_METRICS_SQL}))
UNION ALL
SELECT 'payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(*) FROM ({LOAD_PAYMENTS_SQL})),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) - (SELECT COUNT(*) FROM ({LOAD_PAYMENTS_SQL}))"""
