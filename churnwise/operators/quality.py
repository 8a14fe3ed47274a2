"""Data-quality checks of the declared constraints, as Spark jobs that return offending rows.

Parquet tables cannot enforce NOT NULL, keys, foreign keys or CHECK rules, so each rule is a
query. Row-level rules (NULLs, ranges, categories, widths, dates) are narrow filters evaluated in
one scan per table. Key rules aggregate first: duplicate keys are counted after rows are dealt out
by key, and foreign keys are checked on the distinct child keys, so only the few orphan
keys travel back to the child rows (broadcast when a count shows they are few).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import lit_date
from churnwise.functions.joins import join_checked
from churnwise.functions.spread import spread
from churnwise.functions.text import normalized_email
from churnwise.operators.oracle import sql_list
from churnwise.schemas import DOMAINS, FOREIGN_KEYS, NOT_NULL, RANGES, UNIQUE_KEYS, WIDTHS, WAREHOUSE_TABLES, key_column


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _explode_hits(df: DataFrame, hits: list[Column], fields: list[str]) -> DataFrame:
    """One row per non-NULL entry of ``hits`` (structs with ``fields``), all from one scan."""
    arr = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return df.select(F.explode(arr).alias("_h")).select(*[F.col(f"_h.{f}").alias(f) for f in fields])


def _row_id(table: str) -> Column:
    return F.col(key_column(table)).cast("long")


# Building blocks: each returns the offending rows of one table --------------------------------

def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows leaving any of ``cols`` NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key (no NULL part) is held by more than one row."""
    return join_checked(df, repeated_keys(df, key).select(*key), key, "left_semi")


def check_references(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row."""
    missing = orphan_keys(child, fk, parent, pk).select(F.col("_k").alias(fk))
    return join_checked(child, missing, fk, "left_semi")


def check_rule(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false; NULL passes, as in a CHECK constraint."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def check_domain(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is not exactly one of ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))


def check_width(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Rows with any text column longer than its width in characters."""
    cond = F.lit(False)
    for c, n in widths.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    return df.where(cond)


def check_decimal_fit(df: DataFrame, cols: list[str], precision: int = 10, scale: int = 2) -> DataFrame:
    """Rows with a non-NULL number that does not fit decimal(precision, scale).

    ``try_cast`` turns such a value NULL instead of failing, so the test needs no exception.
    """
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({precision},{scale})").isNull())
    return df.where(cond)


# Row-level rules ---------------------------------------------------------------------------

def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row and required column left NULL."""
    parts = []
    for table in WAREHOUSE_TABLES:
        df = tables[table]
        hits = [F.when(F.col(c).isNull(), F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                                     _row_id(table).alias("row_id")))
                for c in NOT_NULL[table]]
        parts.append(_explode_hits(df, hits, ["table_name", "column_name", "row_id"]))
    return _union(parts)


def range_rules(table: str) -> list[tuple[str, Column, Column]]:
    """(rule, failing predicate, offending value as text) for a table's CHECK rules."""
    rules = [(name, ~F.col(c).between(lo, hi), F.col(c).cast("string"))
             for t, name, c, lo, hi in RANGES if t == table]
    if table == "subscriptions":
        rules.append(("end_before_start", F.col("end_date") < F.col("start_date"), F.col("end_date").cast("string")))
    return rules


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a range or date-order check; NULL passes."""
    parts = []
    for table in ("customers", "usage_metrics", "subscriptions"):
        hits = [F.when(pred, F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                                      _row_id(table).alias("row_id"), value.alias("bad_value")))
                for name, pred, value in range_rules(table)]
        parts.append(_explode_hits(tables[table], hits, ["table_name", "rule", "row_id", "bad_value"]))
    return _union(parts)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside their category list, compared exactly; NULL passes."""
    parts = []
    for table, cols in DOMAINS.items():
        hits = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(values),
                       F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                _row_id(table).alias("row_id"), F.col(c).alias("bad_value")))
                for c, values in cols.items()]
        parts.append(_explode_hits(tables[table], hits, ["table_name", "column_name", "row_id", "bad_value"]))
    return _union(parts)


def width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared width, in characters (code points)."""
    parts = []
    for table, widths in WIDTHS.items():
        if table not in tables:
            continue
        hits = [F.when(F.length(c) > n, F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                                 _row_id(table).alias("row_id"), F.length(c).alias("length")))
                for c, n in widths.items()]
        parts.append(_explode_hits(tables[table], hits, ["table_name", "column_name", "row_id", "length"]))
    return _union(parts)


# Key rules ---------------------------------------------------------------------------------

def _key_value(cols: list[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def repeated_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values (no NULL part) held by more than one row, with their row counts."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    # Keys hardly repeat, so counting them in the scan would hold nearly all of them and save nothing.
    return spread(df.where(present).select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )


def duplicate_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Each primary or unique key value that occurs more than once; NULL keys never conflict."""
    parts = []
    for table in WAREHOUSE_TABLES:
        for cols in UNIQUE_KEYS[table]:
            parts.append(repeated_keys(tables[table], cols).select(
                F.lit(table).alias("table_name"), F.lit("+".join(cols)).alias("key_columns"),
                _key_value(cols).alias("key_value"), "occurrences",
            ))
    return _union(parts)


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with the child rows holding each."""
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(pk).alias("_k"))
    return keys.join(parents, "_k", "left_anti")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key matches no parent row; NULL keys pass."""
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        rows = check_references(tables[child], fk, tables[parent], pk)
        parts.append(rows.select(
            F.lit(child).alias("table_name"), F.lit(fk).alias("column_name"),
            _row_id(child).alias("row_id"), F.col(fk).cast("long").alias("missing_id"),
        ))
    return _union(parts)


# The whole constraint set ------------------------------------------------------------------

def _row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, failing predicate) for every row-level rule of a table."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL[table]]
    ranges = {"age_range": "age", "satisfaction_range": "satisfaction_score", "end_before_start": "end_date"}
    rules += [(f"range:{ranges[name]}", pred) for name, pred, _ in range_rules(table)]
    rules += [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(v)) for c, v in DOMAINS.get(table, {}).items()]
    rules += [(f"width:{c}", F.length(c) > n) for c, n in WIDTHS.get(table, {}).items()]
    return rules


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per (table, rule) for every declared constraint, zero counts included.

    Row-level rules of a table are counted in one aggregate over one scan.
    """
    parts = []
    for table in WAREHOUSE_TABLES:
        df = tables[table]
        rules = _row_rules(table)
        counts = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)])
        pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"))
                          for i, (name, _) in enumerate(rules)])
        parts.append(counts.select(F.explode(pairs).alias("_p")).select(
            F.lit(table).alias("table_name"), "_p.rule", "_p.violations"))
        for cols in UNIQUE_KEYS[table]:
            dup = repeated_keys(df, cols).agg(F.sum("occurrences").alias("v"))
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("unique:" + "+".join(cols)).alias("rule"),
                                    F.coalesce("v", F.lit(0)).cast("long").alias("violations")))
    for child, fk, parent, pk in FOREIGN_KEYS:
        orphans = orphan_keys(tables[child], fk, tables[parent], pk).agg(F.sum("_rows").alias("v"))
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(f"references:{fk}").alias("rule"),
                                    F.coalesce("v", F.lit(0)).cast("long").alias("violations")))
    return _union(parts)


def failing_rules(report: DataFrame) -> DataFrame:
    """The rules of a validate_tables report with a non-zero count; empty means the load may go on."""
    return report.where(F.col("violations") > 0)


def assert_valid(report: DataFrame) -> None:
    """Raise when any rule of a validate_tables report has violations."""
    bad = failing_rules(report).collect()
    if bad:
        listed = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise ValueError(f"constraint violations: {listed}")


# Consistency checks beyond the declared constraints -----------------------------------------

def churn_flag_conflicts(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Subscriptions whose active flag, churn date and churn reason contradict each other."""
    churn, reason, active = F.col("churn_date"), F.col("churn_reason"), F.col("is_active")
    checks = [
        ("active_after_churn", active & (churn <= lit_date(as_of))),
        ("inactive_without_churn", ~active & churn.isNull()),
        ("reason_without_churn", reason.isNotNull() & churn.isNull()),
        ("churn_without_reason", churn.isNotNull() & reason.isNull()),
    ]
    hits = [F.when(pred, F.struct(F.col("subscription_id").alias("subscription_id"), F.lit(name).alias("conflict")))
            for name, pred in checks]
    return _explode_hits(subscriptions, hits, ["subscription_id", "conflict"])


DATE_COLUMNS = {
    "customers": ["signup_date"],
    "subscriptions": ["start_date", "churn_date"],
    "usage_metrics": ["record_date"],
    "payments": ["payment_date"],
}


def future_dated_rows(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Rows dated after the snapshot date, one per row and date column."""
    parts = []
    for table, cols in DATE_COLUMNS.items():
        hits = [F.when(F.col(c) > lit_date(as_of), F.struct(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), _row_id(table).alias("row_id"),
                    F.col(c).alias("event_date"), F.datediff(F.col(c), lit_date(as_of)).alias("days_ahead")))
                for c in cols]
        parts.append(_explode_hits(tables[table], hits,
                                   ["table_name", "column_name", "row_id", "event_date", "days_ahead"]))
    return _union(parts)


def email_case_collisions(customers: DataFrame) -> DataFrame:
    """Accounts whose emails differ only in case or surrounding spaces.

    Groups of one spelling are left out; the exact unique check reports those.
    """
    emails = customers.where(F.col("email").isNotNull()).select(
        "customer_id", "email", normalized_email(F.col("email")).alias("normalized_email")
    )
    groups = emails.groupBy("normalized_email").agg(
        F.count_distinct("email").alias("_spellings"), F.count(F.lit(1)).alias("accounts")
    ).where(F.col("_spellings") >= 2)
    return join_checked(emails, groups, "normalized_email").select(
        "normalized_email", "customer_id", "email", "accounts")


# Reference SQL -----------------------------------------------------------------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NOT_NULL_VIOLATIONS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({key_column(t)} AS BIGINT) AS row_id FROM {t} WHERE {c} IS NULL"
    for t in WAREHOUSE_TABLES for c in NOT_NULL[t]
])

DUPLICATE_KEY_VIOLATIONS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{'+'.join(k)}' AS key_columns, "
    + ("CAST(" + k[0] + " AS VARCHAR)" if len(k) == 1 else "concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in k) + ")")
    + f" AS key_value, COUNT(*) AS occurrences FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in k) + f" GROUP BY {', '.join(k)} HAVING COUNT(*) > 1"
    for t in WAREHOUSE_TABLES for k in UNIQUE_KEYS[t]
])

ORPHAN_REFERENCES_SQL = _sql_union([
    f"SELECT '{c}' AS table_name, '{fk}' AS column_name, CAST(x.{key_column(c)} AS BIGINT) AS row_id, "
    f"CAST(x.{fk} AS BIGINT) AS missing_id FROM {c} x WHERE x.{fk} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk})"
    for c, fk, p, pk in FOREIGN_KEYS
])

RULE_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, 'age_range' AS rule, customer_id AS row_id, CAST(age AS VARCHAR) AS bad_value
FROM customers WHERE age NOT BETWEEN 18 AND 100
UNION ALL
SELECT 'usage_metrics', 'satisfaction_range', metric_id, CAST(satisfaction_score AS VARCHAR)
FROM usage_metrics WHERE satisfaction_score NOT BETWEEN 1 AND 10
UNION ALL
SELECT 'subscriptions', 'end_before_start', subscription_id, strftime(end_date, '%Y-%m-%d')
FROM subscriptions WHERE end_date < start_date"""


DOMAIN_VIOLATIONS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({key_column(t)} AS BIGINT) AS row_id, {c} AS bad_value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({sql_list(v)})"
    for t, cols in DOMAINS.items() for c, v in cols.items()
])

WIDTH_VIOLATIONS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({key_column(t)} AS BIGINT) AS row_id, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t, widths in WIDTHS.items() for c, n in widths.items()
])


def _validate_sql() -> str:
    parts = []
    for t in WAREHOUSE_TABLES:
        for c in NOT_NULL[t]:
            parts.append(f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
        for k in UNIQUE_KEYS[t]:
            cond = " AND ".join(f"{c} IS NOT NULL" for c in k)
            parts.append(f"SELECT '{t}', 'unique:{'+'.join(k)}', COALESCE(SUM(n), 0) FROM "
                         f"(SELECT COUNT(*) AS n FROM {t} WHERE {cond} GROUP BY {', '.join(k)} HAVING COUNT(*) > 1)")
        for _, name, c, lo, hi in [r for r in RANGES if r[0] == t]:
            parts.append(f"SELECT '{t}', 'range:{c}', COUNT(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) FROM {t}")
        if t == "subscriptions":
            parts.append("SELECT 'subscriptions', 'range:end_date', COUNT(*) FILTER (WHERE end_date < start_date) FROM subscriptions")
        for c, v in DOMAINS.get(t, {}).items():
            parts.append(f"SELECT '{t}', 'domain:{c}', COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({sql_list(v)})) FROM {t}")
        for c, n in WIDTHS.get(t, {}).items():
            parts.append(f"SELECT '{t}', 'width:{c}', COUNT(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    for c, fk, p, pk in FOREIGN_KEYS:
        parts.append(f"SELECT '{c}', 'references:{fk}', COUNT(*) FROM {c} x WHERE x.{fk} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk})")
    return "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (\n" + _sql_union(parts) + "\n)"


VALIDATE_TABLES_SQL = _validate_sql()

CHURN_FLAG_CONFLICTS_SQL = """
SELECT subscription_id, 'active_after_churn' AS conflict FROM subscriptions WHERE is_active AND churn_date <= DATE '2026-10-01'
UNION ALL SELECT subscription_id, 'inactive_without_churn' FROM subscriptions WHERE NOT is_active AND churn_date IS NULL
UNION ALL SELECT subscription_id, 'reason_without_churn' FROM subscriptions WHERE churn_reason IS NOT NULL AND churn_date IS NULL
UNION ALL SELECT subscription_id, 'churn_without_reason' FROM subscriptions WHERE churn_date IS NOT NULL AND churn_reason IS NULL"""

FUTURE_DATED_ROWS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({key_column(t)} AS BIGINT) AS row_id, {c} AS event_date, "
    f"CAST({c} - DATE '2026-10-01' AS INTEGER) AS days_ahead FROM {t} WHERE {c} > DATE '2026-10-01'"
    for t, cols in DATE_COLUMNS.items() for c in cols
])

EMAIL_CASE_COLLISIONS_SQL = """
WITH e AS (SELECT customer_id, email, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email
           FROM customers WHERE email IS NOT NULL),
g AS (SELECT normalized_email, COUNT(*) AS accounts FROM e GROUP BY 1 HAVING COUNT(DISTINCT email) >= 2)
SELECT e.normalized_email, e.customer_id, e.email, g.accounts FROM e JOIN g USING (normalized_email)"""
