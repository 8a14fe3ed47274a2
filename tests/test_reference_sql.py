"""Every job with a SQL statement of its result matches it in DuckDB, on clean and dirty tables."""

import os

import pytest

from frames import assert_matches_sql
from registry import BATCH_PAIRS, STREAM_PAIRS


@pytest.mark.parametrize("name", sorted(BATCH_PAIRS))
def test_matches_reference_sql(spark, small_dir, scratch_dir, name):
    job, sql = BATCH_PAIRS[name]
    kwargs = {"output_dir": scratch_dir} if "output_dir" in job.__code__.co_varnames else {}
    assert_matches_sql(job(spark, small_dir, **kwargs), small_dir, sql, rel=1e-7)


@pytest.mark.parametrize("name", sorted(BATCH_PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, scratch_dir, name):
    job, sql = BATCH_PAIRS[name]
    kwargs = {"output_dir": scratch_dir} if "output_dir" in job.__code__.co_varnames else {}
    assert_matches_sql(job(spark, odd_dir, **kwargs), odd_dir, sql, rel=1e-7)


@pytest.mark.parametrize("name", sorted(STREAM_PAIRS))
def test_stream_drains_to_reference_sql(spark, small_dir, scratch_dir, name):
    job, sql = STREAM_PAIRS[name]
    assert_matches_sql(job(spark, small_dir, root=os.path.join(scratch_dir, name)), small_dir, sql, rel=1e-7)
