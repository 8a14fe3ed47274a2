"""Jobs paired with the reference SQL that states their result, for the comparison tests."""

from churnwise.operators import accrual, calendar, contracts, lifetime, loading, quality, signups
from churnwise.plans import analytics, builders as builder_jobs, loading as loading_jobs, quality as quality_jobs
from churnwise.plans import calendar as calendar_jobs, contracts as contract_jobs, risk as risk_jobs, streaming as stream_jobs
from churnwise.streaming import results

BATCH_PAIRS = {
    "customer_collected_revenue": (analytics.customer_collected_revenue, lifetime.COLLECTED_REVENUE_SQL),
    "segment_churn_report": (analytics.segment_churn_report, lifetime.SEGMENT_CHURN_REPORT_SQL),
    "customer_ltv": (analytics.customer_ltv, lifetime.CUSTOMER_LTV_SQL),
    "churn_by_segment": (analytics.churn_by_segment, lifetime.CHURN_BY_SEGMENT_SQL),
    "churn_by_state": (analytics.churn_by_state, lifetime.CHURN_BY_STATE_SQL),
    "churn_by_segment_all_months": (analytics.churn_by_segment_all_months, lifetime.CHURN_BY_SEGMENT_ALL_MONTHS_SQL),
    "accrue_total_charges": (analytics.accrue_total_charges, accrual.ACCRUED_CHARGES_SQL),
    "accrue_total_charges_all_months": (analytics.accrue_total_charges_all_months,
                                        accrual.ACCRUED_CHARGES_ALL_MONTHS_SQL),
    "billing_schedule": (calendar_jobs.billing_schedule, calendar.BILLING_SCHEDULE_SQL),
    "billing_schedule_anchored": (calendar_jobs.billing_schedule_anchored, calendar.BILLING_SCHEDULE_ANCHORED_SQL),
    "usage_calendar": (calendar_jobs.usage_calendar, calendar.USAGE_CALENDAR_SQL),
    "missing_usage_months": (calendar_jobs.missing_usage_months, calendar.MISSING_USAGE_MONTHS_SQL),
    "payment_reconciliation": (calendar_jobs.payment_reconciliation, calendar.PAYMENT_RECONCILIATION_SQL),
    "monthly_recurring_revenue": (calendar_jobs.monthly_recurring_revenue, calendar.MONTHLY_RECURRING_REVENUE_SQL),
    "monthly_revenue_movements": (calendar_jobs.monthly_revenue_movements, calendar.REVENUE_MOVEMENTS_SQL),
    "expected_remaining_value": (analytics.expected_remaining_value, lifetime.REMAINING_VALUE_SQL),
    "monthly_churn_rate": (calendar_jobs.monthly_churn_rate, calendar.MONTHLY_CHURN_RATE_SQL),
    "signup_cohort_retention": (calendar_jobs.signup_cohort_retention, calendar.SIGNUP_COHORT_RETENTION_SQL),
    "validate_tables": (quality_jobs.validate_tables, quality.VALIDATE_TABLES_SQL),
    "not_null_violations": (quality_jobs.not_null_violations, quality.NOT_NULL_VIOLATIONS_SQL),
    "duplicate_key_violations": (quality_jobs.duplicate_key_violations, quality.DUPLICATE_KEY_VIOLATIONS_SQL),
    "orphan_references": (quality_jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "rule_violations": (quality_jobs.rule_violations, quality.RULE_VIOLATIONS_SQL),
    "domain_violations": (quality_jobs.domain_violations, quality.DOMAIN_VIOLATIONS_SQL),
    "width_violations": (quality_jobs.width_violations, quality.WIDTH_VIOLATIONS_SQL),
    "churn_flag_conflicts": (quality_jobs.churn_flag_conflicts, quality.CHURN_FLAG_CONFLICTS_SQL),
    "future_dated_rows": (quality_jobs.future_dated_rows, quality.FUTURE_DATED_ROWS_SQL),
    "email_case_collisions": (quality_jobs.email_case_collisions, quality.EMAIL_CASE_COLLISIONS_SQL),
    "load_services": (loading_jobs.load_services, loading.LOAD_SERVICES_SQL),
    "load_customers": (loading_jobs.load_customers, loading.LOAD_CUSTOMERS_SQL),
    "load_subscriptions": (loading_jobs.load_subscriptions, loading.LOAD_SUBSCRIPTIONS_SQL),
    "load_usage_metrics": (loading_jobs.load_usage_metrics, loading.LOAD_USAGE_METRICS_SQL),
    "load_payments": (loading_jobs.load_payments, loading.LOAD_PAYMENTS_SQL),
    "merge_signup_requests": (loading_jobs.merge_signup_requests, loading.MERGE_SIGNUP_REQUESTS_SQL),
    "full_refresh_warehouse": (loading_jobs.full_refresh_warehouse, loading.FULL_REFRESH_WAREHOUSE_SQL),
    "charges_against_list_price": (contract_jobs.charges_against_list_price, contracts.PRICE_GAPS_SQL),
    "subscription_lifetime_revenue": (contract_jobs.subscription_lifetime_revenue, contracts.LIFETIME_REVENUE_SQL),
    "link_unassigned_payments": (contract_jobs.link_unassigned_payments, contracts.UNASSIGNED_PAYMENTS_SQL),
    "payment_arrears": (contract_jobs.payment_arrears, contracts.ARREARS_SQL),
    "service_quality_report": (contract_jobs.service_quality_report, contracts.SERVICE_QUALITY_SQL),
}

STREAM_PAIRS = {
    "stream_payments_ingest": (stream_jobs.stream_payments_ingest, results.STREAM_PAYMENTS_INGEST_SQL),
    "stream_usage_ingest": (stream_jobs.stream_usage_ingest, results.STREAM_USAGE_INGEST_SQL),
    "stream_payment_status_totals": (stream_jobs.stream_payment_status_totals,
                                     results.STREAM_PAYMENT_STATUS_TOTALS_SQL),
    "stream_daily_usage_totals": (stream_jobs.stream_daily_usage_totals, results.STREAM_DAILY_USAGE_TOTALS_SQL),
}
