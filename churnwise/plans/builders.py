"""Builder jobs over real tables: synthetic activity for the given customers and contracts.

These replay the generator's activity model (contracts, monthly usage, monthly payments) over
the customers and subscriptions of a data folder, seeded and partition-independent, to produce
test feeds of realistic size for load, streaming and pipeline tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import builders
from churnwise.settings import as_of_date
from churnwise.sources.tables import read_tables

SEED = 42


def synthetic_subscriptions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Seeded synthetic contracts, one per customer of the data folder."""
    customers = read_tables(spark, data_dir, "customers")["customers"]
    return builders.build_subscriptions(customers.where(F.col("signup_date").isNotNull()), SEED,
                                        as_of_date(spark, as_of))


def synthetic_usage_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Seeded synthetic monthly usage for the subscriptions of the data folder."""
    t = read_tables(spark, data_dir, "subscriptions", "services")
    return builders.build_usage(t["subscriptions"], t["services"], SEED, as_of_date(spark, as_of))


def synthetic_payments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Seeded synthetic monthly payments for the subscriptions of the data folder."""
    subs = read_tables(spark, data_dir, "subscriptions")["subscriptions"]
    return builders.build_payments(subs, SEED, as_of_date(spark, as_of))
