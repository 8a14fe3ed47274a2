"""Reference SQL for the drained results of the streaming jobs (as batch queries)."""

from churnwise.operators.loading import LOAD_PAYMENTS_SQL

STREAM_PAYMENTS_INGEST_SQL = LOAD_PAYMENTS_SQL

STREAM_USAGE_INGEST_SQL = """
WITH r AS (SELECT * FROM usage_metrics
           WHERE metric_id IS NOT NULL AND customer_id IS NOT NULL AND record_date IS NOT NULL
             AND customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
             AND COALESCE(satisfaction_score BETWEEN 1 AND 10, true)),
m AS (SELECT *, MIN(metric_id) OVER (PARTITION BY customer_id, record_date) AS first_id FROM r)
SELECT metric_id, customer_id, record_date, data_usage_gb, call_minutes, support_tickets, website_visits,
       app_logins, satisfaction_score
FROM m WHERE metric_id = first_id"""

STREAM_PAYMENT_STATUS_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT payment_id, payment_status, amount FROM payments)
SELECT payment_status, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM u GROUP BY payment_status"""

STREAM_DAILY_USAGE_TOTALS_SQL = """
SELECT record_date, COUNT(DISTINCT metric_id) AS usage_rows, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(data_usage_gb) AS DECIMAL(20,2)) AS total_data_usage_gb,
       CAST(SUM(satisfaction_score) AS DOUBLE) / COUNT(satisfaction_score) AS avg_satisfaction
FROM usage_metrics GROUP BY record_date"""
