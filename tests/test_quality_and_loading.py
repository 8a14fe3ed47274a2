"""Planted violations are caught, permitted NULLs pass, and loads are repeatable."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import loading, quality
from churnwise.plans import loading as loading_jobs
from churnwise.schemas import SCHEMAS
from churnwise.sources.tables import conform, read_table


def frame(spark, table, cols, rows):
    return conform(spark.createDataFrame(rows, T.StructType([SCHEMAS[table][c] for c in cols])), table)


@pytest.fixture(scope="module")
def dirty(spark):
    """Made-up rows: each planted violation sits beside a row that must pass."""
    d = dt.date.fromisoformat
    customers = frame(spark, "customers", ["customer_id", "customer_name", "email", "phone", "age", "signup_date",
                                           "customer_segment"], [
        (1, "Ann", "a@x.org", "12345678901234567890", 18, d("2024-01-01"), "Premium"),
        (2, "Bob", "a@x.org", "123456789012345678901", 100, d("2024-01-01"), "Gold"),
        (3, "Cy", None, None, 17, None, "premium"),
        (4, "Di", None, None, 101, d("2024-01-01"), None),
        (5, "Ed", " A@x.org", None, None, d("2024-01-01"), "Basic"),
    ])
    services = frame(spark, "services", ["service_id", "service_name", "monthly_price"], [(1, "Net", D("10.00"))])
    subscriptions = frame(spark, "subscriptions", ["subscription_id", "customer_id", "service_id", "start_date",
                                                   "end_date", "monthly_charges"], [
        (10, 1, 1, d("2024-01-01"), d("2024-01-01"), D("99999999.99")),
        (11, 2, 9, d("2024-01-01"), d("2023-12-31"), D("5.00")),
        (12, None, 1, d("2024-01-01"), None, D("5.00")),
    ])
    usage = frame(spark, "usage_metrics", ["metric_id", "customer_id", "record_date", "satisfaction_score"], [
        (100, 1, d("2024-02-01"), 0), (101, 1, d("2024-02-01"), 11), (102, 1, d("2024-03-01"), 1),
        (103, 2, d("2024-03-01"), 10), (104, 2, d("2024-03-01"), None),
    ])
    payments = frame(spark, "payments", ["payment_id", "customer_id", "payment_date", "amount", "payment_status"], [
        (1000, 999, d("2024-02-01"), D("1.00"), "Success"),
        (1001, None, d("2024-02-01"), D("1.00"), "Failed"),
        (1002, 1, d("2024-02-01"), D("1.00"), "failed"),
        (1002, 1, d("2024-02-01"), D("1.00"), "failed"),
    ])
    return {"customers": customers, "services": services, "subscriptions": subscriptions,
            "usage_metrics": usage, "payments": payments}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_not_null(dirty):
    got = rows(quality.not_null_violations(dirty), "table_name", "column_name", "row_id")
    assert got == [("customers", "signup_date", 3)]


def test_unique_keys_ignore_null_and_compare_exactly(dirty):
    got = rows(quality.duplicate_key_violations(dirty), "table_name", "key_columns", "key_value", "occurrences")
    assert got == sorted([("customers", "email", "a@x.org", 2), ("payments", "payment_id", "1002", 2),
                          ("usage_metrics", "customer_id+record_date", "1|2024-02-01", 2),
                          ("usage_metrics", "customer_id+record_date", "2|2024-03-01", 2)])


def test_orphans_pass_null_keys(dirty):
    got = rows(quality.orphan_references(dirty), "table_name", "column_name", "row_id", "missing_id")
    assert got == [("payments", "customer_id", 1000, 999), ("subscriptions", "service_id", 11, 9)]


def test_range_rules_are_inclusive(dirty):
    got = rows(quality.rule_violations(dirty), "table_name", "rule", "row_id", "bad_value")
    assert got == [("customers", "age_range", 3, "17"), ("customers", "age_range", 4, "101"),
                   ("subscriptions", "end_before_start", 11, "2023-12-31"),
                   ("usage_metrics", "satisfaction_range", 100, "0"),
                   ("usage_metrics", "satisfaction_range", 101, "11")]


def test_domains_are_exact(dirty):
    got = rows(quality.domain_violations(dirty), "table_name", "column_name", "row_id", "bad_value")
    assert got == [("customers", "customer_segment", 2, "Gold"), ("customers", "customer_segment", 3, "premium"),
                   ("payments", "payment_status", 1002, "failed"), ("payments", "payment_status", 1002, "failed")]


def test_width_counts_characters(dirty):
    got = rows(quality.width_violations(dirty), "table_name", "column_name", "row_id", "length")
    assert got == [("customers", "phone", 2, 21)]


def test_validate_reports_every_rule_and_fails_a_load(dirty):
    report = quality.validate_tables(dirty)
    counts = {(r.table_name, r.rule): r.violations for r in report.collect()}
    assert counts[("customers", "not_null:signup_date")] == 1
    assert counts[("customers", "unique:email")] == 2
    assert counts[("payments", "references:customer_id")] == 1
    assert counts[("services", "not_null:service_id")] == 0
    with pytest.raises(ValueError):
        quality.assert_valid(report)


def test_email_case_collisions(dirty):
    got = rows(quality.email_case_collisions(dirty["customers"]), "normalized_email", "customer_id", "accounts")
    assert got == [("a@x.org", 1, 3), ("a@x.org", 2, 3), ("a@x.org", 5, 3)]


def test_load_quarantines_with_rules(dirty):
    out = loading.screen_customers(dirty["customers"])
    assert sorted(r.customer_id for r in out.accepted.collect()) == [1, 5]
    rejected = {r.customer_id: set(r.reject_rules) for r in out.rejected.collect()}
    # Row 2 already breaks other rules, so it is not among the rows left for the email check.
    assert rejected == {2: {"width:phone", "domain:customer_segment"},
                        3: {"not_null:signup_date", "range:age", "domain:customer_segment"},
                        4: {"range:age"}}


def test_usage_load_keeps_smallest_metric_per_day(dirty):
    out = loading.screen_usage(dirty["usage_metrics"], dirty["customers"])
    assert sorted(r.metric_id for r in out.accepted.collect()) == [102, 103]
    rejected = {r.metric_id: r.reject_rule for r in out.rejected.collect()}
    assert rejected == {100: "range:satisfaction_score", 101: "range:satisfaction_score",
                        104: "unique:customer_id+record_date"}


def test_payment_copies_collapse_without_quarantine(dirty):
    out = loading.screen_payments(dirty["payments"], dirty["customers"])
    assert sorted(r.payment_id for r in out.accepted.collect()) == [1001]
    assert sorted(r.payment_id for r in out.rejected.collect()) == [1000, 1002]


def test_full_refresh_is_repeatable(spark, small_dir, scratch_dir):
    first = rows(loading_jobs.full_refresh_warehouse(spark, small_dir, output_dir=scratch_dir),
                 "table_name", "rows_read", "rows_loaded", "rows_quarantined")
    tables = {t: sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/warehouse/{t}").collect()), key=repr)
              for t in ("customers", "payments")}
    again = rows(loading_jobs.full_refresh_warehouse(spark, small_dir, output_dir=scratch_dir),
                 "table_name", "rows_read", "rows_loaded", "rows_quarantined")
    assert first == again
    for t, before in tables.items():
        assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/warehouse/{t}").collect()), key=repr) == before
    for name in ("customer_ltv", "churn_analysis", "customer_risk_features"):
        assert spark.table(name).count() > 0
    for t, read, loaded, quarantined in first:
        if t != "payments":
            assert read == loaded + quarantined


def test_signup_merge_appends_each_request_once(spark, small_dir, scratch_dir):
    first = loading_jobs.merge_signup_requests(spark, small_dir, output_dir=scratch_dir).collect()
    again = loading_jobs.merge_signup_requests(spark, small_dir, output_dir=scratch_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    table = spark.read.parquet(f"{scratch_dir}/customers_with_signups")
    assert table.where(F.col("load_batch") != "base").count() == len(first)
    emails = table.where(F.col("email").isNotNull()).groupBy("email").count().where("count > 1")
    base_dupes = spark.read.parquet(f"{small_dir}/customers.parquet").where(F.col("email").isNotNull()) \
        .groupBy("email").count().where("count > 1").count()
    assert emails.count() == base_dupes
    ids = [r.customer_id for r in first]
    assert len(ids) == len(set(ids))


def test_building_blocks(spark):
    # Made-up rows in a wider decimal, as a raw extract might deliver them.
    df = spark.createDataFrame(
        [(1, "12345678901234567890", "100000000.00", "Basic", 18),
         (2, "123456789012345678901", "99999999.99", "Gold", 101),
         (3, None, None, None, None)],
        "id long, phone string, amount string, segment string, age int",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    assert [r.id for r in quality.check_decimal_fit(df, ["amount"]).collect()] == [1]
    assert [r.id for r in quality.check_width(df, {"phone": 20}).collect()] == [2]
    assert [r.id for r in quality.check_domain(df, "segment", ["Basic"]).collect()] == [2]
    assert [r.id for r in quality.check_rule(df, F.col("age").between(18, 100)).collect()] == [2]
    assert [r.id for r in quality.check_not_null(df, ["phone"]).collect()] == [3]
    assert sorted(r.id for r in quality.check_unique(df.unionByName(df.where("id = 1")), ["id"]).collect()) == [1, 1]


def test_strict_refresh_stops_on_violations(spark, small_dir, scratch_dir):
    import os

    with pytest.raises(ValueError):
        loading_jobs.full_refresh_warehouse(spark, small_dir, output_dir=scratch_dir, require_valid=True)
    assert not os.path.exists(os.path.join(scratch_dir, "warehouse"))


def test_signup_batch_never_takes_an_id_that_is_held(spark, small_dir, mid_dir, scratch_dir):
    """Runs again after customers with the next ids arrived, and beside a run for another data folder."""
    requests = read_table(spark, small_dir, "signup_requests")
    customers = read_table(spark, small_dir, "customers")
    folder = f"{scratch_dir}/extract"
    requests.write.parquet(f"{folder}/signup_requests.parquet")
    customers.write.parquet(f"{folder}/customers.parquet")
    first = {r.customer_id: r.created_at for r in loading_jobs.merge_signup_requests(spark, folder).collect()}
    assert {r.customer_id: r.created_at for r in loading_jobs.merge_signup_requests(spark, folder).collect()} == first
    top = customers.agg(F.max("customer_id")).first()[0]
    assert sorted(first) == list(range(top + 1, top + 1 + len(first)))
    # Made-up customers who hold two of the ids by now.
    late = customers.limit(2).withColumn("email", F.lit(None).cast("string")).withColumn(
        "customer_id", F.lit(top + 3) + F.row_number().over(Window.orderBy("customer_id")))
    late.write.mode("append").parquet(f"{folder}/customers.parquet")
    again = {r.customer_id: r.created_at for r in loading_jobs.merge_signup_requests(spark, folder).collect()}
    assert len(again) == len(first) and not {top + 4, top + 5} & set(again)
    assert {k: v for k, v in again.items() if k in first} == {k: v for k, v in first.items() if k not in (top + 4, top + 5)}
    other = loading_jobs.merge_signup_requests(spark, mid_dir).agg(F.min("customer_id")).first()[0]
    assert other == read_table(spark, mid_dir, "customers").agg(F.max("customer_id")).first()[0] + 1
