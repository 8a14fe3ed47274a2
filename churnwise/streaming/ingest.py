"""Structured Streaming jobs over feeds of appended Parquet files.

Each job reads a landing folder (or one file) as a file stream with the declared schema and
keeps its progress in a checkpoint under ``spark.checkpoint.dir``, so a restarted job resumes
where it stopped: files already committed are never read again, and a micro-batch interrupted
half-way is replayed with the same batch id.

Two kinds of sinks give exactly-once results:

* Ingested payments and usage are live tables: every batch writes its own partition, and
  compactions keep them readable (see ``churnwise.streaming.live``).
* Tables updated per key use a streaming aggregation in update mode. Every batch writes the new
  values of the keys it changed into its own ``batch_id`` partition, replacing that partition
  on a replay, and readers take each key's row from its latest batch (``latest_per_key``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.functions.joins import shuffled
from churnwise.functions.spread import spread
from churnwise.operators.loading import row_rules, with_orphan_flag
from churnwise.operators.risk import features_from_metrics, recent_cutoff
from churnwise.schemas import SCHEMAS
from churnwise.sources.sinks import path_exists, replace_batch, replace_partition
from churnwise.sources.tables import stream_source_path
from churnwise.streaming.live import BATCH, add_batch, compact, live_table_report, read_before, read_live, stored_rows


def read_feed(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's feed of appended files as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(path))


def run_to_end(*queries) -> None:
    """Wait for queries started with an availableNow trigger to drain their sources."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _keyed_updates(df: DataFrame, path: str, checkpoint: str):
    """Write each batch's changed keys into its own batch partition (replaced on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), path, BATCH)

    return (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(availableNow=True).start())


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema=None, before: int | None = None) -> DataFrame:
    """The current table behind a per-key update log: each key's row from its latest batch, or the latest one ``before`` a batch.

    Reading groups the whole log by key; a periodic rewrite of the log into one batch (for
    example with ``compact_updates``) keeps that cost proportional to the number of keys.
    """
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = (spark.read if schema is None else spark.read.schema(StructType([*schema.fields]).add(BATCH, "long"))).parquet(path)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, path: str, keys: list[str], target: str) -> None:
    """Write the current rows of an update log to ``target`` as a single batch 0.

    ``target`` must be a new folder (never the log being read); pointing readers at it, and the
    stream at a fresh log, bounds the log's size.
    """
    replace_partition(latest_per_key(spark, path, keys).withColumn(BATCH, F.lit(0).cast("long")), target, BATCH)


def _rejections(rules: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]), lambda h: h.isNotNull())


def _screened(feed: DataFrame, customers: DataFrame, rules: list[tuple[str, Column]], accept, out: str, table: str, checkpoint: str) -> None:
    """Screen each micro-batch: what ``accept(rows, batch_id)`` makes of the good rows goes to the live table, the rest to the quarantine.

    Only the batch's distinct customers are looked up, so a customer with many rows is no burden. The quarantine keeps equal
    rows of a batch once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        known = with_orphan_flag(batch, "customer_id", customers, "customer_id", "_no_customer")
        checked = known.withColumn("reject_rules", _rejections([*rules, ("references:customer_id", F.col("_no_customer"))]))
        good = F.size("reject_rules") == 0
        add_batch(accept(checked.where(good), batch_id).select(*SCHEMAS[table].fieldNames()), f"{out}/{table}", batch_id)
        bad = checked.where(~good).select(*SCHEMAS[table].fieldNames(), "reject_rules").distinct()
        replace_batch(bad, f"{out}/quarantine", BATCH, str(batch_id))

    run_to_end(feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{table}")
               .trigger(availableNow=True).start())


def new_payments(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """One row for each payment_id of a batch that no earlier batch of the live table at ``path`` holds.

    The stored ids are all that has to be remembered, so nothing but files grows with the feed. Missing ids count as equal. They are
    told apart by a key of their own, so that the rows are shuffled and sorted once, for the first rows and for the look-up.
    """
    values = [c for c in SCHEMAS["payments"].fieldNames() if c != "payment_id"]
    keys = {"_id": F.coalesce("payment_id", F.lit(0)), "_missing": F.col("payment_id").isNull()}
    once = spread(rows.withColumns(keys), *keys).groupBy(*keys).agg(F.min(F.struct(*values)).alias("_first"))
    stored = read_before(rows.sparkSession, path, SCHEMAS["payments"], batch_id)
    if stored is not None:
        once = once.join(shuffled(stored.select(*[key.alias(name) for name, key in keys.items()])), [*keys], "left_anti")
    return once.select(F.when(~F.col("_missing"), F.col("_id")).alias("payment_id"), "_first.*")


def first_usage(rows: DataFrame) -> DataFrame:
    """One usage row per customer and date: that with the smallest metric_id."""
    values = [c for c in SCHEMAS["usage_metrics"].fieldNames() if c not in ("customer_id", "record_date")]
    return (rows.groupBy("customer_id", "record_date").agg(F.min(F.struct(*values)).alias("_first"))
            .select("customer_id", "record_date", "_first.*"))


def ingest_payments(spark: SparkSession, source: str, customers: DataFrame, out: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Accepted payments stored once per payment_id in the live table ``payments``, rejected ones in a quarantine.

    Accepted: id, date and amount present; customer NULL or known; status NULL or in the list.
    Repeated deliveries are dropped, however far apart they arrive: each batch is compared with the ids stored before it.
    """
    _screened(read_feed(spark, "payments", source, files_per_batch), customers, row_rules("payments"),
              lambda rows, batch_id: new_payments(rows, f"{out}/payments", batch_id), out, "payments", checkpoint)
    return read_live(spark, f"{out}/payments", SCHEMAS["payments"])


def ingest_usage(spark: SparkSession, source: str, customers: DataFrame, out: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """One usage row per (customer_id, record_date): the smallest metric_id, even when it arrives
    after another row of that key. Rejected rows go to a quarantine.

    Each batch keeps its own first rows, and readers take the first of those, so the stream needs no state.
    """
    _screened(read_feed(spark, "usage_metrics", source, files_per_batch), customers, row_rules("usage_metrics"),
              lambda rows, batch_id: first_usage(rows), out, "usage_metrics", checkpoint)
    return read_live(spark, f"{out}/usage_metrics", SCHEMAS["usage_metrics"], first_usage)


def compact_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Compact the live payments and usage tables under ``out``. Returns their visible rows, stored rows and totals."""
    report = {}
    for table, merge, column in (("usage_metrics", first_usage, "data_usage_gb"), ("payments", None, "amount")):
        path = f"{out}/{table}"
        compact(spark, path, SCHEMAS[table], merge)
        report[table] = (read_live(spark, path, SCHEMAS[table], merge), stored_rows(spark, path), column)
    return live_table_report(report)


def payment_status_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Running distinct payments and amounts per status; each payment_id counts once.

    Each batch stores the payments that it is the first to bring, and adds them to the totals of the batches before it.
    """
    counted, updates = f"{out}/counted_payments", f"{out}/status_updates"
    schema = StructType.fromDDL("payment_status string, payments long, total_amount decimal(20,2)")

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(new_payments(batch, counted, batch_id), counted, batch_id)
        added = spark.read.schema(SCHEMAS["payments"]).parquet(f"{counted}/log/{BATCH}={batch_id}").groupBy("payment_status").agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
        totals = latest_per_key(spark, updates, ["payment_status"], schema, before=batch_id).unionByName(added)
        totals = totals.groupBy("payment_status").agg(
            F.sum("payments").alias("payments"), F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))
        replace_batch(totals, updates, BATCH, str(batch_id))

    run_to_end(read_feed(spark, "payments", source, files_per_batch).writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{checkpoint}/status").trigger(availableNow=True).start())
    return latest_per_key(spark, updates, ["payment_status"], schema)


def daily_usage_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Usage totals per record_date; late rows update their own day.

    The stream keeps one running aggregate per (record_date, customer_id), so a day's distinct
    customers are the number of its customer groups; each row has its own metric_id, so a
    day's rows are the sum of the group row counts.
    """
    feed = read_feed(spark, "usage_metrics", source, files_per_batch)
    per = feed.groupBy("record_date", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("data_usage_gb").alias("data"),
        F.sum(F.col("satisfaction_score").cast("long")).alias("sat"),
        F.count("satisfaction_score").alias("n_sat"),
    )
    run_to_end(_keyed_updates(per, f"{out}/day_updates", f"{checkpoint}/days"))
    current = latest_per_key(spark, f"{out}/day_updates", ["record_date", "customer_id"], per.schema)
    return current.groupBy("record_date").agg(
        F.sum("rows").alias("usage_rows"),
        F.count("customer_id").alias("customers"),
        F.sum("data").cast("decimal(20,2)").alias("total_data_usage_gb"),
        (F.sum("sat").cast("double") / F.sum("n_sat")).alias("avg_satisfaction"),
    )


# Contribution of one child row to its customer's running aggregates, in one shared layout.
_AGG_FIELDS = {
    "s_rows": "long", "n_subs": "long", "n_active": "long", "sum_monthly": "decimal(20,2)",
    "n_monthly": "long", "sum_total": "decimal(20,2)", "churned": "int", "paperless": "int",
    "u_rows": "long", "sum_data": "decimal(20,2)", "n_data": "long", "sum_calls": "long", "n_calls": "long",
    "sum_tickets": "long", "sum_sat": "long", "n_sat": "long",
    "p_rows": "long", "n_failed": "long", "sum_late": "decimal(20,2)", "n_late": "long",
}


def _contribution(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    cols = [F.col("customer_id")]
    for name, kind in _AGG_FIELDS.items():
        cols.append((values[name] if name in values else F.lit(None)).cast(kind).alias(name))
    return df.where(F.col("customer_id").isNotNull()).select(*cols)


def _ones(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), 1).otherwise(0)


def risk_feature_stream(spark: SparkSession, sources: dict[str, str], customers: DataFrame, as_of: dt.date,
                        out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Risk features without fan-out, kept current as subscriptions, usage and payments arrive.

    The three feeds are mapped to one layout of per-customer contributions, unioned, and summed
    in one streaming aggregation keyed by customer_id. Reading the features joins the current
    aggregates to the customers table, so customers without any child row appear too.
    """
    cutoff = recent_cutoff(as_of)
    subs = _contribution(read_feed(spark, "subscriptions", sources["subscriptions"], files_per_batch), {
        "s_rows": F.lit(1), "n_subs": _ones("subscription_id"),
        "n_active": F.when(F.col("is_active"), 1).otherwise(0),
        "sum_monthly": F.col("monthly_charges"), "n_monthly": _ones("monthly_charges"),
        "sum_total": F.col("total_charges"),
        "churned": F.col("churn_date").isNotNull().cast("int"), "paperless": F.col("paperless_billing").cast("int"),
    })
    usage = read_feed(spark, "usage_metrics", sources["usage_metrics"], files_per_batch)
    usage = _contribution(usage.where(F.col("record_date") >= F.lit(cutoff)), {
        "u_rows": F.lit(1), "sum_data": F.col("data_usage_gb"), "n_data": _ones("data_usage_gb"),
        "sum_calls": F.col("call_minutes"), "n_calls": _ones("call_minutes"),
        "sum_tickets": F.col("support_tickets"), "sum_sat": F.col("satisfaction_score"),
        "n_sat": _ones("satisfaction_score"),
    })
    pays = _contribution(read_feed(spark, "payments", sources["payments"], files_per_batch), {
        "p_rows": F.lit(1), "n_failed": F.when(F.col("payment_status") == "Failed", 1).otherwise(0),
        "sum_late": F.col("late_fee"), "n_late": _ones("late_fee"),
    })
    merged = subs.unionByName(usage).unionByName(pays)
    aggs = []
    for name in _AGG_FIELDS:
        fn = F.max if name in ("churned", "paperless") else F.sum
        aggs.append(fn(name).alias(name))
    running = merged.groupBy("customer_id").agg(*aggs)
    run_to_end(_keyed_updates(running, f"{out}/customer_updates", f"{checkpoint}/customers"))
    return current_risk_features(spark, f"{out}/customer_updates", customers, as_of, running.schema)


def current_risk_features(spark: SparkSession, updates: str, customers: DataFrame, as_of: dt.date,
                          schema=None) -> DataFrame:
    """Features from the latest per-customer aggregates of the risk-feature stream."""
    current = latest_per_key(spark, updates, ["customer_id"], schema).withColumn(
        "paperless", F.when(F.col("paperless").isNotNull(), F.col("paperless") == 1)
    )
    base = customers.select(
        "customer_id", "age", "customer_segment", "gender",
        F.datediff(F.lit(as_of), "signup_date").alias("account_age_days"),
    )
    return features_from_metrics(base.join(current, "customer_id", "left"), fanout="none")
