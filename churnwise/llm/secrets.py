"""Secret scan: find credentials in text and tell live ones from widely copied examples.

Regular expressions mark the candidates. A candidate's value is then counted over the whole
corpus: the number of distinct owners and of distinct repositories that hold it. A value that
many owners share is a documentation example or a copied snippet. A value that belongs to few
owners looks live. Everything runs as DataFrame expressions inside the JVM.

Defined results: a null or empty text has no spans. Every input row gives one result row, also
when ids are null or repeated. Other columns of the input are ignored by ``scan_secrets`` and kept
by ``redact_secrets``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked
from churnwise.llm.tables import pinned, read, table_of

# Kinds in report order: name, pattern (context, value), shortest value. The letters of an assignment match in either case.
# A text is searched by a pattern only if it holds one of the kind's plain marks (below), which is much faster to tell.
KINDS = [
    ("assign", r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"()(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"()([0-9a-f]{16,})", 16),
    ("provider", r"()((?:gh[opsu]_|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]{16,})", 20),
]
# In lower case. An empty list means that only the pattern can tell.
MARKS = [["passw", "secret", "token", "apikey", "api_key"], ["akia"], [], ["ghp_", "gho_", "ghs_", "ghu_", "xox", "sk_live_", "aiza"]]
BASE_KINDS = 3
# A value held by this many owners counts as a widely copied example.
EXAMPLE_OWNERS = 5
MASK = "[SECRET]"

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans_of(text: Column, lowered: Column, kind: int) -> Column:
    """Spans of one kind in a text, as an array of (start, kind, end, value) in code points.

    Each match is wrapped in control characters that the text cannot hold any more (they are
    replaced by a space-wide neighbour first, which no pattern matches). Splitting at them gives
    outside and inside pieces in turn, and a running sum of their lengths gives the positions.
    """
    _, pattern, shortest = KINDS[kind]
    marked = F.regexp_replace(text, pattern, "\u0001$1\u0003$2\u0002")
    empty = F.array().cast(f"array<{_SPAN}>")

    def step(acc: Column, piece: Column) -> Column:
        context = F.instr(piece, "\u0003")
        inside = context > 0
        width = F.length(piece) - inside.cast("int")
        value = F.substring(piece, context + 1, F.length(piece))
        span = F.struct(acc["at"].alias("start"), F.lit(kind).alias("kind"),
                        (acc["at"] + width).alias("end"), value.alias("value")).cast(_SPAN)
        return F.struct(
            (acc["at"] + width).alias("at"),
            F.when(inside & (F.length(value) >= shortest), F.array_append(acc["spans"], span))
            .otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(F.split(marked, "[\u0001\u0002]"), start, step, lambda acc: acc["spans"])
    marks = [F.contains(lowered, F.lit(mark)) for mark in MARKS[kind]]
    possible = reduce(or_, marks) & text.rlike(pattern) if marks else text.rlike(pattern)
    return F.when(possible, found).otherwise(empty)


def with_secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace a text column by ``spans``, all its candidate spans sorted by start and kind.

    The steps are columns of their own, so each is computed once for a row.
    """
    given = F.coalesce(F.col(text_col), F.lit(""))
    marked = reduce(or_, [F.contains(given, F.lit(c)) for c in "\u0001\u0002\u0003"])
    clean = F.when(marked, F.translate(given, "\u0001\u0002\u0003", "\u0004\u0004\u0004")).otherwise(given)
    others = [F.col(c) for c in docs.columns if c != text_col]
    lowered = docs.select(*others, clean.alias("_clean")).withColumn("_lowered", F.lower("_clean"))
    by_kind = [_spans_of(F.col("_clean"), F.col("_lowered"), kind) for kind in range(len(KINDS))]
    return lowered.select(*others, F.sort_array(F.concat(*by_kind)).alias("spans"))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each value, from rows (value_hash, owner, repository).

    Counted in levels, so the many copies of one value shrink before they are shuffled together.
    """
    per_repository = found.groupBy("value_hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    per_owner = per_repository.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document: its id, the sorted spans, and for each span its owner counts.

    ``spans`` is an array of (start, kind, end, value, owners, repositories, live). Spans of the
    base kinds always stay. Provider keys are only kept when they look live, since their
    patterns also match the samples in public manuals.
    """
    named = docs.select(
        F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"), F.col(text_col).alias("text"))
    scanned = pinned(with_secret_spans(named).withColumn("row", F.monotonically_increasing_id()))
    found = (scanned.where(F.size("spans") > 0)
             .select("row", "owner", "repository", F.explode("spans").alias("span"))
             .withColumn("value_hash", F.sha2(F.col("span.value"), 256)))
    # Written out, so that the join below shuffles both sides itself and can split a hot value.
    owners = pinned(ownership(found))
    live = F.col("owners") < example_owners
    judged = (found.join(owners, "value_hash")
              .where((F.col("span.kind") < BASE_KINDS) | live)
              .groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "span.value", "owners", "repositories",
                  live.alias("live")))).alias("judged")))
    result = scanned.select("row", "id").join(judged, "row", "left")
    none = F.array().cast(judged.schema["judged"].dataType)
    return result.select(F.col("id").alias(id_col), F.coalesce("judged", none).alias("spans"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   owner_col: str = "source") -> DataFrame:
    """The same documents and columns, with every live-looking secret value replaced by a mask.

    Widely copied examples stay. What is found goes back to its row by a stored number, so rows
    whose id is null or repeated are masked like all others.
    """
    numbered = table_of(docs.sparkSession, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = scan_secrets(numbered, "_row", text_col, owner_col, id_col)
    values = F.transform(F.filter("spans", lambda s: s["live"]), lambda s: s["value"])
    live = (found.select(F.col("_row").alias("_secret_of"), F.explode(values).alias("_value"))
            .groupBy("_secret_of").agg(F.collect_set("_value").alias("_live_values")))
    joined = join_checked(numbered.alias("docs"), live, F.col("docs._row") == F.col("_secret_of"), "left", 50_000)
    # Longest first: a value may be part of another.
    longest_first = F.expr("array_sort(_live_values, (a, b) -> length(b) - length(a))")
    masked = F.when(F.col("_live_values").isNull(), F.col(f"docs.{text_col}")).otherwise(
        F.aggregate(longest_first, F.col(f"docs.{text_col}"), lambda text, value: F.replace(text, value, F.lit(MASK))))
    return joined.select(*[masked.alias(c) if c == text_col else F.col(f"docs.{c}") for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(name) for name, _, _ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold credentials, where, and which of these look live?"""
    found = scan_secrets(read(spark, data_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
