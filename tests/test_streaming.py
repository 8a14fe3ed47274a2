"""Streaming jobs give the batch result for any split into files and across restarts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from churnwise.sources.tables import read_table
from churnwise.schemas import SCHEMAS
from churnwise.streaming import ingest, live, results
from frames import assert_matches_sql

CHUNKS = 6


def land(spark, data_dir, table, landing, chunks):
    """Append the given chunks of a table to a landing folder, rows shuffled across chunks."""
    df = read_table(spark, data_dir, table).withColumn("_chunk", F.floor(F.rand(7) * CHUNKS))
    for c in chunks:
        df.where(F.col("_chunk") == c).drop("_chunk").write.mode("append").parquet(landing)


def run_in_two_parts(spark, data_dir, tables, root, job):
    """Land half the chunks, run, land the rest, run again from the same checkpoint."""
    for part in (range(0, CHUNKS // 2), range(CHUNKS // 2, CHUNKS)):
        for t in tables:
            land(spark, data_dir, t, os.path.join(root, "landing", t), part)
        out = job({t: os.path.join(root, "landing", t) for t in tables})
    return out


@pytest.mark.parametrize("name", ["payments", "usage", "status", "days"])
def test_restart_gives_batch_result(spark, small_dir, scratch_dir, name):
    customers = read_table(spark, small_dir, "customers")
    out, ck = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "checkpoint")
    jobs = {
        "payments": ("payments", lambda s: ingest.ingest_payments(spark, s["payments"], customers, out, ck, 1),
                     results.STREAM_PAYMENTS_INGEST_SQL),
        "usage": ("usage_metrics", lambda s: ingest.ingest_usage(spark, s["usage_metrics"], customers, out, ck, 1),
                  results.STREAM_USAGE_INGEST_SQL),
        "status": ("payments", lambda s: ingest.payment_status_totals(spark, s["payments"], out, ck, 1),
                   results.STREAM_PAYMENT_STATUS_TOTALS_SQL),
        "days": ("usage_metrics", lambda s: ingest.daily_usage_totals(spark, s["usage_metrics"], out, ck, 1),
                 results.STREAM_DAILY_USAGE_TOTALS_SQL),
    }
    table, job, sql = jobs[name]
    result = run_in_two_parts(spark, small_dir, [table], scratch_dir, job)
    assert_matches_sql(result, small_dir, sql, rel=1e-9)


def test_rerun_without_new_files_changes_nothing(spark, small_dir, scratch_dir):
    customers = read_table(spark, small_dir, "customers")
    out, ck = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "checkpoint")
    landing = os.path.join(scratch_dir, "landing")
    land(spark, small_dir, "payments", landing, range(CHUNKS))
    first = ingest.ingest_payments(spark, landing, customers, out, ck, 2).count()
    again = ingest.ingest_payments(spark, landing, customers, out, ck, 2).count()
    assert first == again
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    raw = read_table(spark, small_dir, "payments").count()
    assert 0 < quarantined < raw


def test_compaction_keeps_the_current_rows(spark, small_dir, scratch_dir):
    out, ck = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "checkpoint")
    landing = os.path.join(scratch_dir, "landing")
    land(spark, small_dir, "payments", landing, range(CHUNKS))
    before = sorted(map(tuple, ingest.payment_status_totals(spark, landing, out, ck, 1).collect()), key=repr)
    compacted = os.path.join(scratch_dir, "compacted")
    ingest.compact_updates(spark, os.path.join(out, "status_updates"), ["payment_status"], compacted)
    after = sorted(map(tuple, ingest.latest_per_key(spark, compacted, ["payment_status"]).collect()), key=repr)
    assert before == after
    assert spark.read.parquet(compacted).select("batch_id").distinct().count() == 1


def test_compactions_between_files_change_nothing(spark, small_dir, scratch_dir, monkeypatch):
    """Files arrive between compactions, one of which stops before it is published."""
    customers = read_table(spark, small_dir, "customers")
    out, ck, landing = (os.path.join(scratch_dir, name) for name in ("tables", "checkpoint", "landing"))

    def arrive(chunks):
        for table in ("payments", "usage_metrics"):
            land(spark, small_dir, table, f"{landing}/{table}", chunks)
        return (ingest.ingest_payments(spark, f"{landing}/payments", customers, out, ck, 1),
                ingest.ingest_usage(spark, f"{landing}/usage_metrics", customers, out, ck, 1))

    arrive([0, 1])
    ingest.compact_ingested(spark, out)
    before = [sorted(map(tuple, rows.collect()), key=repr) for rows in arrive([2, 3])]
    with monkeypatch.context() as stopped:
        stopped.setattr(live, "publish_version", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.compact_ingested(spark, out)
    seen = [live.read_live(spark, f"{out}/{table}", SCHEMAS[table], merge)
            for table, merge in (("payments", None), ("usage_metrics", ingest.first_usage))]
    assert [sorted(map(tuple, rows.collect()), key=repr) for rows in seen] == before
    ingest.compact_ingested(spark, out)
    payments, usage = arrive([4, 5])
    assert_matches_sql(payments, small_dir, results.STREAM_PAYMENTS_INGEST_SQL)
    assert_matches_sql(usage, small_dir, results.STREAM_USAGE_INGEST_SQL)
    visible = {"payments": payments.count(), "usage_metrics": usage.count()}
    report = {row.table_name: (row.visible_rows, row.stored_rows) for row in ingest.compact_ingested(spark, out).collect()}
    # The base that was never published takes up space, too.
    assert {table: seen for table, (seen, _) in report.items()} == visible


@pytest.mark.parametrize("name", ["payments", "status"])
def test_payments_are_remembered_as_files_only(spark, scratch_dir, name):
    """Copies arrive batches apart, and no operator keeps the ids in memory."""
    out, ck, landing = (os.path.join(scratch_dir, part) for part in ("tables", "checkpoint", "landing"))
    customers = spark.createDataFrame([(1,)], "customer_id long")
    # Made-up deliveries: payment 1 comes three times, twice in one file.
    for ids in ([1, 1, 2], [3], [1, 4]):
        rows = [(i, 1, dt.date(2026, 1, i), Decimal(i), "Success", None) for i in ids]
        spark.createDataFrame(rows, SCHEMAS["payments"]).coalesce(1).write.mode("append").parquet(landing)
        if name == "payments":
            result = ingest.ingest_payments(spark, landing, customers, out, ck, 1)
        else:
            result = ingest.payment_status_totals(spark, landing, out, ck, 1)
    if name == "payments":
        assert sorted(row.payment_id for row in result.collect()) == [1, 2, 3, 4]
    else:
        assert [tuple(row) for row in result.collect()] == [("Success", 4, Decimal("10.00"))]
    assert not [folder for folder, _, _ in os.walk(ck) if os.path.basename(folder) == "state"]


def test_compacted_rows_are_read_as_they_are(spark, scratch_dir):
    """Only batches that follow a compaction make readers merge again."""
    def add(batch_id, *metrics):
        rows = [(metric, 1, dt.date(2026, 1, day), None, None, None, None, None, None) for metric, day in metrics]
        live.add_batch(spark.createDataFrame(rows, SCHEMAS["usage_metrics"]), scratch_dir, batch_id)

    def seen():
        rows = live.read_live(spark, scratch_dir, SCHEMAS["usage_metrics"], ingest.first_usage)
        return sorted(row.metric_id for row in rows.collect()), "Exchange" in rows._jdf.queryExecution().toString()

    add(0, (5, 1), (6, 2))
    add(1, (3, 1))
    assert seen() == ([3, 6], True)
    live.compact(spark, scratch_dir, SCHEMAS["usage_metrics"], ingest.first_usage)
    assert seen() == ([3, 6], False) and live.stored_rows(spark, scratch_dir) == 2
    add(2, (4, 2), (7, 3))
    assert seen() == ([3, 4, 7], True)


def test_stored_payments_are_looked_up_without_another_shuffle(spark, scratch_dir):
    def batch(*ids):
        return spark.createDataFrame([(i, 1, dt.date(2026, 1, 1), Decimal(1), "Success", None) for i in ids], SCHEMAS["payments"])

    live.add_batch(ingest.new_payments(batch(None, 1, 1), scratch_dir, 0), scratch_dir, 0)
    new = ingest.new_payments(batch(None, None, 0, 1, 2), scratch_dir, 1)
    assert sorted(row.payment_id for row in new.collect()) == [0, 2]
    # One shuffle of the arriving rows and one of the stored ids.
    assert new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2
