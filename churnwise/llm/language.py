"""Language identification by prediction by partial matching (PPM) over bytes.

Each language gets a tree of byte contexts, from the empty one up to three bytes, with the counts
of the bytes that followed. A byte is coded in the longest context. One that never followed there
costs an escape, and is then coded in the next shorter context, without the bytes that the
longer one already rules out. The statistics are frozen after training, so the exact code
length of every byte is a fixed number, and the trees can be laid out as one table: a row for each
context that any language knows, a column for each byte. The language whose model codes the
whole text in the fewest bits wins.

Defined results: a null text, and one without any letter, is ``und`` with score 0. Every input row
gives one result row, also when ids are null or repeated. Without any labelled text to learn from,
every text is ``und``. With limits, so is a text that takes far more bits than usual even in its best language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.tables import read
from churnwise.llm.texts import flat, slices

UNKNOWN = "und"
# Texts that each language learns from, at most; they are drawn by a hash of their id.
SAMPLE_TEXTS = 600
# Distinct byte symbols. Rarer bytes share the last one.
SYMBOLS = 56
ORDER = 3
# A text in none of the languages takes more than this many times the usual bits a byte of the best one, and
# some bits more, as a number or a key weighs much in a short text.
FAR_ABOVE, SHORT_TEXT_BITS = 1.75, 256
# Bytes scored at once.
WINDOW = 500_000


@dataclass
class ContextTrees:
    """Frozen code lengths in bits. ``row_of`` leads from three symbols to the longest known context."""

    languages: list[str]
    symbol_of: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray
    # The most bits a byte that a text of each language may take.
    limits: np.ndarray | None = None

    def lengths(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits that each language takes for each flat text, as rows of texts and columns of languages."""
        symbols = np.concatenate([np.full(ORDER, self.symbol_of[10]), self.symbol_of[data]])
        total = np.zeros((len(ends) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(ends))
        for low in range(0, len(data), WINDOW):
            high = min(low + WINDOW, len(data))
            part = symbols[low:high + ORDER].astype(np.int32)
            context = (part[:-3] * SYMBOLS + part[1:-2]) * SYMBOLS + part[2:-1]
            # Nothing stands before the first bytes of a text but line ends, whatever the text before it holds.
            for k in range(ORDER):
                at = ends[filled] + k
                at = at[(at >= low) & (at < np.minimum(high, ends[filled + 1]))] - low
                own = [part[at + j] if j >= ORDER - k else np.full(len(at), self.symbol_of[10], np.int32) for j in range(ORDER)]
                context[at] = (own[0] * SYMBOLS + own[1]) * SYMBOLS + own[2]
            bits = self.bits[self.row_of[context] * SYMBOLS + part[3:]]
            inside = filled[(ends[filled] < high) & (ends[filled + 1] > low)]
            total[inside] += np.add.reduceat(bits, np.maximum(ends[inside] - low, 0), axis=0)
        return total

    def least(self, data: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Bits of each text in its best language, with those that tell apart the bytes of the shared symbol."""
        shared = np.concatenate([[0], np.cumsum(self.symbol_of[data] == SYMBOLS - 1)])
        return lengths.min(1) + np.log2(257 - SYMBOLS) * (shared[ends[1:]] - shared[ends[:-1]])


def _probabilities(symbols: np.ndarray, rows: np.ndarray, row_of: np.ndarray) -> list[np.ndarray]:
    """Of each symbol after each context of 0 to ORDER symbols, by one language's text; of the longest, only those in ``rows``."""
    n = SYMBOLS
    below, out = np.full((1, n), 1 / n), []
    for order in range(ORDER + 1):
        context = np.zeros(len(symbols) - order, np.int64)
        for k in range(order):
            context = context * n + symbols[k:len(symbols) - order + k]
        longest = order == ORDER
        if longest:
            context = row_of[context].astype(np.int64)
        size = len(rows) if longest else n ** order
        counts = np.bincount(context * n + symbols[order:], minlength=size * n).reshape(-1, n).astype(np.float32)
        # A context's next shorter one drops its first symbol.
        shorter = below[rows % len(below)] if longest else np.tile(below, (n, 1)) if order else below
        seen = counts > 0
        kinds, total = seen.sum(1, keepdims=True), counts.sum(1, keepdims=True)
        rest = np.where(seen, 0, shorter)
        open_mass = rest.sum(1, keepdims=True)
        escape = np.where(kinds < n, kinds / np.maximum(total + kinds, 1), 0)
        coded = counts / np.maximum(total + np.where(kinds < n, kinds, 0), 1) + escape * rest / np.maximum(open_mass, 1e-30)
        below = np.where(total > 0, coded, shorter).astype(np.float32)
        out.append(below)
    return out


def fit(texts: dict[str, list[bytes]]) -> ContextTrees:
    """Context trees from lower-case sample texts by language."""
    languages = sorted(texts)
    if not languages:
        return ContextTrees([], np.zeros(256, np.int16), np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    joined = {name: np.frombuffer(b"\n\n\n" + b"\n\n\n".join(texts[name]) + b"\n", np.uint8) for name in languages}
    counts = sum((np.bincount(data, minlength=256) / len(data) for data in joined.values()), np.zeros(256))
    symbol_of = np.full(256, SYMBOLS - 1, np.int16)
    symbol_of[np.argsort(-counts, kind="stable")[:SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
    known = np.zeros(SYMBOLS ** ORDER, bool)
    for data in joined.values():
        s = symbol_of[data].astype(np.int64)
        known[(s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]] = True
    rows = np.flatnonzero(known)
    # Contexts of three symbols that no language has seen are coded in their last two.
    row_of = (len(rows) + np.arange(SYMBOLS ** ORDER) % SYMBOLS ** (ORDER - 1)).astype(np.int32)
    row_of[rows] = np.arange(len(rows))
    bits = np.empty(((len(rows) + SYMBOLS ** (ORDER - 1)) * SYMBOLS, len(languages)), np.float32)
    for k, name in enumerate(languages):
        by_order = _probabilities(symbol_of[joined[name]].astype(np.int64), rows, row_of)
        bits[:, k] = -np.log2(np.maximum(np.concatenate([by_order[3], by_order[2]]), 1e-9)).ravel()
    return ContextTrees(languages, symbol_of, row_of, bits)


def usual_limits(texts: dict[str, list[bytes]]) -> np.ndarray:
    """The limit of each language, from how half of its texts are coded by models of the other half.

    A language with fewer than two texts has nothing to compare with, and no limit.
    """
    halves = fit({name: own[::2] for name, own in texts.items()})
    limits = np.full(len(halves.languages), np.inf)
    for k, name in enumerate(halves.languages):
        own = [text for text in texts[name][1::2] if text]
        if own:
            data, ends = np.frombuffer(b"".join(own), np.uint8), np.cumsum([0] + [len(text) for text in own])
            lengths = halves.lengths(data, ends)[:, k:k + 1]
            limits[k] = FAR_ABOVE * np.median(halves.least(data, ends, lengths) / np.diff(ends))
    return limits


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_texts: int = SAMPLE_TEXTS, with_limits: bool = False) -> ContextTrees:
    """Learn from labelled documents: at most ``sample_texts`` of each language, drawn by a hash of their id.

    ``with_limits`` also learns to tell texts in other languages.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    by_hash = Window.partitionBy("lang").orderBy("draw", "id")
    drawn = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"))
             .withColumn("place", F.row_number().over(by_hash))
             .where(F.col("place") <= sample_texts).select("id").distinct())
    # At most sample_texts ids for each language: small enough to broadcast.
    named = labelled.select(F.col(id_col).alias("id"), F.col(lang_col), F.lower(text_col))
    texts: dict[str, list[bytes]] = {}
    for row in named.join(F.broadcast(drawn), "id", "left_semi").drop("id").toLocalIterator():
        texts.setdefault(row[0], []).append(row[1].encode())
    texts = {name: sorted(found) for name, found in texts.items()}
    limits = usual_limits(texts) if with_limits else None
    trees = fit(texts)
    trees.limits = limits
    return trees


def identify(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the winner's share of belief."""
    return with_language(docs.select(F.col(id_col), F.col(text_col)), trees, text_col).drop(text_col)


def with_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text",
                  lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """The same documents with their predicted language and its score in two new columns."""
    if not trees.languages:
        return docs.withColumns({lang_name: F.lit(UNKNOWN), score_name: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            found, scores = [], []
            for part in slices(iter([pa.record_batch([batch], ["text"])]), 0):
                data, ends = flat(part.column(0))
                bits = own.lengths(data, ends)
                best = bits.argmin(1)
                belief = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names = np.array(own.languages, object)[best]
                if own.limits is not None:
                    usual = own.limits[best] * np.maximum(np.diff(ends), 1) + SHORT_TEXT_BITS
                    other = own.least(data, ends, bits) > usual
                    names[other], belief[other] = UNKNOWN, 0
                found.append(names)
                scores.append(belief)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(found) if found else [], pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    predicted = F.arrow_udf(predict, "lang string, score double")
    has_letter: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_found", predicted(F.lower(text_col)))
            .withColumns({lang_name: F.when(has_letter, F.col("_found.lang")).otherwise(UNKNOWN),
                          score_name: F.when(has_letter, F.col("_found.score")).otherwise(0.0)})
            .drop("_found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document written in? A fifth of the documents is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = train(docs.where(~held_out))
    return identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
