"""Plans stay JVM-side and push work to the scans."""

import pytest

from churnwise.plans import risk as risk_jobs
from registry import BATCH_PAIRS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_PAIRS))
def test_no_python_udf_or_cartesian_product(spark, small_dir, scratch_dir, name):
    job, _ = BATCH_PAIRS[name]
    kwargs = {"output_dir": scratch_dir} if "output_dir" in job.__code__.co_varnames else {}
    plan = physical(job(spark, small_dir, **kwargs))
    assert not [k for k in FORBIDDEN if k in plan], plan


def test_recent_usage_filter_reaches_the_scan(spark, small_dir):
    plan = physical(risk_jobs.risk_features(spark, small_dir))
    assert "GreaterThanOrEqual(record_date,2026-07-01)" in plan


def test_child_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    plan = physical(risk_jobs.risk_features(spark, small_dir))
    assert plan.count("partial_count") >= 3


def test_published_features_push_the_lookback_to_loaded_usage(spark, small_dir, scratch_dir):
    from churnwise.plans import loading as loading_jobs

    loading_jobs.full_refresh_warehouse(spark, small_dir, output_dir=scratch_dir).collect()
    plan = physical(spark.table("customer_risk_features"))
    assert "GreaterThanOrEqual(record_date,2026-07-01)" in plan
    from pyspark.sql import functions as F

    stored = spark.read.parquet(f"{scratch_dir}/warehouse/usage_metrics").select(
        F.input_file_name().alias("file"), "record_date").collect()
    per_file = {}
    for r in stored:
        per_file.setdefault(r.file, []).append(r.record_date)
    assert per_file and all(days == sorted(days) for days in per_file.values())
