"""Load jobs: validated, repeatable loads of the warehouse tables with quarantine tables.

Every load replaces its output (never appends), so a rerun or a run restarted after a failure
leaves the same tables. Outputs live under ``<warehouse>/warehouse/<table>`` and
``<warehouse>/warehouse/quarantine/<table>``; usage and payments are written sorted by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import lifetime, loading, quality, risk
from churnwise.schemas import SCHEMAS, WAREHOUSE_TABLES
from churnwise.settings import as_of_date, output_root
from churnwise.sources.sinks import path_exists, publish_view, replace_batch, write_table
from churnwise.sources.tables import read_tables


def _root(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    return output_root(spark, data_dir, output_dir) + "/warehouse"


# The monthly tables are written with each task's rows sorted by date, so the Parquet row
# groups cover narrow date ranges and a pushed-down date filter skips most of them. Sorting
# within tasks needs no shuffle and adds no files, unlike a layout partitioned by month.
DATE_ORDER = {"usage_metrics": "record_date", "payments": "payment_date"}


def _write(spark: SparkSession, screened: loading.Screened, root: str, table: str) -> DataFrame:
    """Write the accepted rows and the quarantine; returns the loaded table as stored."""
    accepted = screened.accepted
    if table in DATE_ORDER:
        accepted = accepted.sortWithinPartitions(DATE_ORDER[table])
    write_table(accepted, f"{root}/{table}")
    write_table(screened.rejected, f"{root}/quarantine/{table}")
    return spark.read.parquet(f"{root}/{table}")


def _declared(df: DataFrame, table: str) -> DataFrame:
    return df.select(*SCHEMAS[table].fieldNames())


def _screen_all(raw: dict[str, DataFrame], as_of) -> dict[str, loading.Screened]:
    """Screen every table; key and reference checks look at the input tables as given."""
    return {
        "services": loading.screen_services(raw["services"]),
        "customers": loading.screen_customers(raw["customers"]),
        "subscriptions": loading.screen_subscriptions(raw["subscriptions"], raw["customers"], raw["services"], as_of),
        "usage_metrics": loading.screen_usage(raw["usage_metrics"], raw["customers"]),
        "payments": loading.screen_payments(raw["payments"], raw["customers"]),
    }


def _load_one(spark: SparkSession, data_dir: str, table: str, as_of=None, output_dir=None) -> DataFrame:
    needs = {"services": ["services"], "customers": ["customers"],
             "subscriptions": ["subscriptions", "customers", "services"],
             "usage_metrics": ["usage_metrics", "customers"], "payments": ["payments", "customers"]}[table]
    raw = read_tables(spark, data_dir, *needs)
    as_of = as_of_date(spark, as_of)
    screen = {
        "services": lambda: loading.screen_services(raw["services"]),
        "customers": lambda: loading.screen_customers(raw["customers"]),
        "subscriptions": lambda: loading.screen_subscriptions(raw["subscriptions"], raw["customers"],
                                                              raw["services"], as_of),
        "usage_metrics": lambda: loading.screen_usage(raw["usage_metrics"], raw["customers"]),
        "payments": lambda: loading.screen_payments(raw["payments"], raw["customers"]),
    }[table]()
    return _declared(_write(spark, screen, _root(spark, data_dir, output_dir), table), table)


def load_services(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated load of the service catalog, with a quarantine of rejected rows."""
    return _load_one(spark, data_dir, "services", output_dir=output_dir)


def load_customers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated load of customer accounts (unique email), with a quarantine."""
    return _load_one(spark, data_dir, "customers", output_dir=output_dir)


def load_subscriptions(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Validated load of contracts with charges accrued as of the snapshot date."""
    return _load_one(spark, data_dir, "subscriptions", as_of, output_dir)


def load_usage_metrics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated load of usage keeping one row per customer and date, with a quarantine."""
    return _load_one(spark, data_dir, "usage_metrics", output_dir=output_dir)


def load_payments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated load of payments with repeated deliveries collapsed, with a quarantine."""
    return _load_one(spark, data_dir, "payments", output_dir=output_dir)


def _count(df: DataFrame, table: str, kind: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "n")


def full_refresh_warehouse(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None,
                           require_valid: bool = False) -> DataFrame:
    """Rebuild every loaded table, quarantine and published view from scratch.

    Returns one row per table with the rows read, loaded and quarantined. Repeated deliveries
    of a payment are dropped without quarantine, so for payments rows_read also covers them.
    With ``require_valid`` the input is validated first and any violation stops the load
    before anything is written.
    """
    as_of = as_of_date(spark, as_of)
    root = _root(spark, data_dir, output_dir)
    raw = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    if require_valid:
        quality.assert_valid(quality.validate_tables(raw))
    for name in ("customer_ltv", "churn_analysis", "customer_risk_features"):
        spark.catalog.dropTempView(name)
    loaded = {t: _write(spark, s, root, t) for t, s in _screen_all(raw, as_of).items()}
    ltv = publish_view(spark, lifetime.customer_ltv(loaded["customers"], loaded["subscriptions"], as_of), "customer_ltv")
    publish_view(spark, lifetime.churn_analysis(ltv, "customer_segment"), "churn_analysis")
    publish_view(spark, risk.customer_risk_features(loaded["customers"], loaded["subscriptions"],
                                                    loaded["usage_metrics"], loaded["payments"], as_of),
                 "customer_risk_features")
    parts = []
    for t in WAREHOUSE_TABLES:
        parts += [_count(raw[t], t, "read"), _count(loaded[t], t, "loaded"),
                  _count(spark.read.parquet(f"{root}/quarantine/{t}"), t, "quarantined")]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.groupBy("table_name").agg(*[
        F.sum(F.when(F.col("kind") == k, F.col("n"))).cast("long").alias(f"rows_{k}")
        for k in ("read", "loaded", "quarantined")
    ])


def merge_signup_requests(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          batch_id: str = "signup_requests") -> DataFrame:
    """Append the new accounts of a sign-up batch to a customers table, exactly once.

    The table is partitioned by ``load_batch``: the accounts loaded from ``data_dir`` form
    ``base`` and each sign-up batch its own partition. A batch is merged against every other
    partition and then replaces only its own, so a rerun or a restart after a stop appends no
    request twice. The customer id given to each request is stored first, and a rerun gives it again
    unless another account has taken it by then. Returns the rows inserted by this batch.
    """
    root = output_root(spark, data_dir, output_dir)
    path, ids = f"{root}/customers_with_signups", f"{root}/signup_customer_ids"
    raw = read_tables(spark, data_dir, "customers", "signup_requests")
    replace_batch(raw["customers"], path, "load_batch", "base")
    others = spark.read.parquet(path).where(F.col("load_batch") != batch_id).drop("load_batch")
    own = f"{ids}/load_batch={batch_id}"
    given = spark.read.parquet(own) if path_exists(spark, own) else None
    inserted = loading.merge_signup_requests(others, raw["signup_requests"], given)
    replace_batch(inserted.select("request_id", "customer_id"), ids, "load_batch", batch_id)
    replace_batch(inserted.drop("request_id"), path, "load_batch", batch_id)
    return spark.read.parquet(path).where(F.col("load_batch") == batch_id).drop("load_batch")
