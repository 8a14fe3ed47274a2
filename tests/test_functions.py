"""Calendar, rounding and position helpers against brute-force Python versions."""

import calendar as pycal
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.functions.dates import expand_monthly, shift_months, whole_months
from churnwise.functions.numeric import round_ratio
from churnwise.functions.positions import with_global_position
from churnwise.functions.spread import LEAST_FIT_TASKS, in_fit_shares
from churnwise.operators import quality


def add_month(d: dt.date) -> dt.date:
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return dt.date(y, m, min(d.day, pycal.monthrange(y, m)[1]))


def cumulative_series(start, stop):
    out, cur = [], start
    while cur <= stop:
        out.append(cur)
        cur = add_month(cur)
    return out


def anchored_series(start, stop):
    out, k = [], 0
    while True:
        cur = shift_months(start, k)
        if cur > stop:
            return out
        out.append(cur)
        k += 1


def python_whole_months(a, b):
    return (b.year - a.year) * 12 + b.month - a.month - (1 if b.day < a.day else 0)


# Month ends (29th to 31st) and leap years are where month arithmetic goes wrong.
dates = st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2031, 12, 31))
month_ends = st.builds(lambda y, m, back: dt.date(y, m, pycal.monthrange(y, m)[1] - back),
                       st.integers(1999, 2031), st.integers(1, 12), st.integers(0, 3))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.one_of(dates, month_ends), st.one_of(dates, month_ends)), min_size=150, max_size=150))
def test_monthly_series_match_step_by_step_addition(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a date, b date")
    for step, ref in (("cumulative", cumulative_series), ("anchored", anchored_series)):
        got = {}
        for r in expand_monthly(df, df["a"], df["b"], "k", "day", step).collect():
            got.setdefault(r.i, []).append((r.k, r.day))
        for i, (a, b) in enumerate(pairs):
            assert [day for _, day in sorted(got.get(i, []))] == ref(a, b), (step, a, b)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.one_of(dates, month_ends), st.one_of(dates, month_ends)), min_size=200, max_size=200))
def test_whole_months(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.m for r in df.select(whole_months(F.col("a"), F.col("b")).alias("m")).collect()]
    assert got == [python_whole_months(a, b) for a, b in pairs]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=300, max_size=300))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    for (n, d), v in zip(pairs, got):
        q = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if abs(n) < 10**15 else None
        exact = Decimal(abs(n) * 100 * 2 + d) // Decimal(2 * d) / 100
        assert v == (exact if n >= 0 else -exact)
        if q is not None and len(str(n)) < 12:
            assert v == q


def test_round_ratio_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (3, 8), (1, 0), (None, 3)], "n long, d long")
    got = [r.v for r in df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.38"), None, None]


def test_global_position_is_dense_and_independent_of_partitioning(spark):
    rows = [(i % 97, i) for i in range(2000)]
    expect = {(a, b): i + 1 for i, (a, b) in enumerate(sorted(rows))}
    for parts in (1, 7, 16):
        df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
        got = {(r.a, r.b): r.pos for r in with_global_position(df, [F.col("a"), F.col("b")], "pos").collect()}
        assert got == expect


def test_checked_join_falls_back_to_a_shuffle_join_beyond_the_limit(spark):
    from churnwise.functions.joins import join_checked

    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "k")
    small = join_checked(big, keys, "k", "left_semi", max_rows=10_000)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = join_checked(big, keys, "k", "left_semi", max_rows=10)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert small.count() == large.count() == 715
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keys_are_counted_in_even_shares(spark):
    """However small the keys are, no task counts more than its share of them."""
    rows = spark.range(4000).select((F.col("id") % 3999).alias("k"))
    counted = quality.repeated_keys(rows, ["k"])
    assert counted.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [tuple(r) for r in counted.collect()] == [(0, 2)]


def test_tasks_of_a_fit_follow_its_rows(spark):
    """More shuffle partitions mean neither more tasks in each pass of a fit nor another order."""
    rows = spark.range(3_000).withColumnRenamed("id", "customer_id")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (40, 300):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(in_fit_shares(rows.repartition(partitions), "customer_id").rdd.glom().map(lambda part: [r[0] for r in part]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == LEAST_FIT_TASKS
    assert sorted(k for part in found[0] for k in part) == list(range(3_000))
