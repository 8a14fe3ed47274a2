"""Collocations: word sequences that occur together far more often than their parts suggest.

Every occurrence of a phrase starts a suffix of its piece of text, so the counts of all phrases are
found in a suffix tree, cut off at the longest phrase. The tree never exists as a whole. It is
partitioned by prefixes, each small enough for the memory of one task:

* Words are counted first. A word that starts more suffixes than its share of the memory budget is
  extended by the next one, and a pair that is still too frequent is extended to a whole phrase.
* Prefixes are grouped up to the budget, and every suffix goes to the group of its prefix. Suffixes that are
  equal within a slice of text go there once, so repeated text shrinks whatever its share of the corpus.
* Each group's subtree is built on its own: equal leaves are added up, and an inner node counts the
  total of its leaves. Nodes above a prefix are known from the first step.

Which prefixes are extended is kept in a bit field of fixed size, under the hash of the prefix. A light
prefix may share the bit of a heavy one. It is then extended, too, which changes no count.

Defined results: null texts count as empty, and null languages as ``und``. Upper-case letters A to Z count as
lower-case ones. Rows are documents of their own even if they repeat an id. No words give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.tables import pinned, read, table_of
from churnwise.llm.texts import flat, mixed, slices

# Text handled at once, suffixes that one task may hold, and bits to mark extended prefixes with.
SLICE_BYTES, LEAF_BUDGET, BITS = 6_000_000, 1_000_000, 1 << 22

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _offsets(lengths: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=out[1:])
    return out


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(_offsets(lengths)), pa.py_buffer(np.ascontiguousarray(data)))


def _cut(phrases: pa.Array) -> tuple[pa.Array, pa.Array]:
    """What stands before and after the tab in each string."""
    _, ends, data = phrases.buffers()
    ends = np.frombuffer(ends, np.int32)[phrases.offset:phrases.offset + len(phrases) + 1]
    data, ends = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]
    lengths, first = np.diff(ends), pc.find_substring(phrases, "\t").to_numpy()
    first = np.where(first < 0, lengths, first)
    place, end = np.arange(len(data)) - np.repeat(ends[:-1], lengths), np.repeat(first, lengths)
    return _strings(data[place < end], first), _strings(data[place > end], np.maximum(lengths - first - 1, 0))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of flat texts, the text of each, and the number of breaks before each."""
    data, ends = flat(texts)
    gap = _GAP[data]
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    # The last word of a text and the first one of the next may touch.
    edges = np.unique(ends[(ends > 0) & (ends < len(data))])
    first[edges], last[edges - 1] = ~gap[edges], ~gap[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = _strings(_LOWER[data[~gap]], stops - starts).dictionary_encode()
    return words, np.searchsorted(ends, starts, "right") - 1, np.cumsum(_BREAK[data], dtype=np.int32)[starts]


class Suffixes:
    """The truncated suffixes of all words in a slice of text: equal ones are one leaf with a count.

    ``first``, ``second`` and ``third`` are numbers of words; 0 stands for none, where the piece of text ends.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array, size: int = 3):
        words, text, breaks = _words(texts)
        spoken, ids = langs.dictionary_encode(), words.indices.to_numpy().astype(np.int64) + 1
        self.langs, self.words = spoken.dictionary, pa.concat_arrays([pa.array([""]), words.dictionary])
        joined = (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])
        second, third = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        if size > 1:
            second[:-1] = np.where(joined, ids[1:], 0)
        if size > 2:
            third[:-2] = np.where(joined[:-1] & joined[1:], ids[2:], 0)
        n = len(self.words)
        heads, head = np.unique(spoken.indices.to_numpy()[text].astype(np.int64) * n + ids, return_inverse=True)
        tails, tail = np.unique(second * n + third, return_inverse=True)
        leaves, self.counts = np.unique(head * len(tails) + tail, return_counts=True)
        head, tail = np.divmod(leaves, max(len(tails), 1))
        self.lang, self.first = np.divmod(heads[head], n)
        self.second, self.third = np.divmod(tails[tail], n)
        # Hashes of the first word, of the first two, and of all three, the language included.
        of_word = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)
        code, self.codes = pd.util.hash_array(self.langs.to_numpy(zero_copy_only=False), categorize=False)[self.lang], []
        for word in (self.first, self.second, self.third):
            code = mixed(code * np.uint64(0x9E3779B97F4A7C15) + of_word[word])
            self.codes.append(code)

    def keep(self, rows: np.ndarray) -> None:
        """Drop all leaves but those in ``rows``, which may also put them in order."""
        self.lang, self.first, self.second, self.third = (own[rows] for own in (self.lang, self.first, self.second, self.third))
        self.counts, self.codes = self.counts[rows], [code[rows] for code in self.codes]

    def phrases(self) -> pa.Array:
        """The words of each leaf: a space after the first one, a tab after the second one, if another follows."""
        one, two, three = (self.words.take(pa.array(own, mask=own == 0)) for own in (self.first, self.second, self.third))
        return pc.binary_join_element_wise(pc.binary_join_element_wise(one, two, " ", null_handling="skip"), three, "\t", null_handling="skip")


def _marked(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = (codes % np.uint64(BITS)).astype(np.int64)
    return bits[place >> 3] >> (place & 7) & 1 == 1


def _prefix_counts(docs: DataFrame, words: int, extended: np.ndarray | None = None) -> DataFrame:
    """How often each word occurs, or each pair whose first word is extended: (lang, phrase, code, f)."""
    shared = docs.sparkSession.sparkContext.broadcast(extended)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, SLICE_BYTES):
            found = Suffixes(part.column(1), part.column(0), words)
            if words == 2:
                found.keep(np.flatnonzero((found.second > 0) & _marked(shared.value, found.codes[0])))
            yield pa.RecordBatch.from_arrays(
                [found.langs.take(pa.array(found.lang)), found.phrases(), pa.array(found.codes[words - 1].view(np.int64)),
                 pa.array(found.counts)], ["lang", "phrase", "code", "f"])

    counted = docs.mapInArrow(count, "lang string, phrase string, code long, f long")
    return counted.groupBy("lang", "phrase", "code").agg(F.sum("f").alias("f"))


def _bits(counts: DataFrame, limit: int) -> np.ndarray:
    """The bit field of all prefixes that occur more than ``limit`` times. It has the same size for any corpus."""
    place = F.when(F.col("code") >= 0, F.col("code") % BITS).otherwise((F.col("code") % BITS + BITS) % BITS)
    bytes_ = (counts.where(F.col("f") > limit).select(place.alias("place")).groupBy((F.col("place") / 8).cast("int").alias("at"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("place") % 8).cast("int"))).alias("value")))
    out = np.zeros(BITS // 8, np.uint8)
    for row in bytes_.toLocalIterator():
        out[row.at] = row.value
    return out


def _routed(docs: DataFrame, extended: list[np.ndarray], groups: int) -> DataFrame:
    """All suffixes of two words or more, as (group, depth, phrases, counts); ``depth`` is the length of their prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(extended)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, SLICE_BYTES):
            found = Suffixes(part.column(1), part.column(0))
            word, pair = (_marked(bits, code) for bits, code in zip(shared.value, found.codes))
            depth = 1 + word + (word & pair)
            code = np.choose(depth - 1, found.codes)
            # Leaves that end at an extended prefix are counted with it.
            place = np.where((found.second > 0) & ((found.third > 0) | (depth < 3)), (code % np.uint64(groups)).astype(np.int64) * 4 + depth, -1)
            # Leaves of a language lie together, so each row has one.
            place = np.where(place < 0, -1, place * len(found.langs) + found.lang)
            order = np.argsort(place, kind="stable")[np.count_nonzero(place < 0):]
            found.keep(order)
            rows, starts = np.unique(place[order], return_index=True)
            bounds = np.append(starts, len(order)).astype(np.int32)
            _, ends, data = pc.binary_join_element_wise(found.phrases(), "", "\n").buffers()
            ends = np.frombuffer(ends, np.int32) if len(order) else np.zeros(1, np.int32)
            bytes_of = lambda offsets, buffer: pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), buffer])
            place, lang = np.divmod(rows, len(found.langs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(place // 4), pa.array((place % 4).astype(np.int32)), found.langs.take(pa.array(lang)), bytes_of(ends[bounds], data),
                 bytes_of(bounds * np.int32(4), pa.py_buffer(found.counts.astype(np.int32)))], ["group", "depth", "lang", "phrases", "counts"])

    return docs.mapInArrow(route, "group long, depth int, lang string, phrases binary, counts binary")


def subtree(rows: pa.Table, least: int) -> pa.Table:
    """The phrases at or below the prefixes of one group that occur ``least`` times or more, with their counts."""
    found = []
    for lang in pc.unique(rows["lang"]).to_pylist():
        for depth in (1, 2, 3):
            own = rows.filter((pc.field("lang") == lang) & (pc.field("depth") == depth))
            data = np.frombuffer(b"".join(own["phrases"].to_pylist()), np.uint8)
            feeds = data == 10
            leaves = _strings(data[~feeds], np.diff(np.append(-1, np.flatnonzero(feeds))) - 1).dictionary_encode()
            counts = np.zeros(len(leaves.dictionary), np.int64)
            np.add.at(counts, leaves.indices.to_numpy(), np.frombuffer(b"".join(own["counts"].to_pylist()), np.int32))
            if not len(counts):
                continue
            pair, third = _cut(leaves.dictionary)
            whole = (pc.binary_length(third).to_numpy() > 0) & (counts >= least)
            longest = pc.binary_join_element_wise(pair.filter(pa.array(whole)), third.filter(pa.array(whole)), " ")
            found.append((lang, longest, counts[whole]))
            if depth < 3:
                pair = pair.dictionary_encode()
                totals = np.zeros(len(pair.dictionary), np.int64)
                np.add.at(totals, pair.indices.to_numpy(), counts)
                found.append((lang, pair.dictionary.filter(pa.array(totals >= least)), totals[totals >= least]))
    return pa.table([pa.array([x for lang, own, _ in found for x in [lang] * len(own)], pa.string()),
                     pa.chunked_array([own for _, own, _ in found], pa.string()),
                     pa.array(np.concatenate([f for *_, f in found]) if found else [], pa.int64())], ["lang", "phrase", "f"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                  leaf_budget: int = LEAF_BUDGET) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words that occur ``least`` times or more, as (lang, phrase, f), and all words of each language (lang, n)."""
    spark = docs.sparkSession
    spoken = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = pinned(_prefix_counts(spoken, 1))
    totals = pinned(words.groupBy("lang").agg(F.sum("f").alias("n")))
    extended = [_bits(words, leaf_budget // 4)]
    pairs = pinned(_prefix_counts(spoken, 2, extended[0]))
    extended.append(_bits(pairs, leaf_budget // 4))
    shared = spark.sparkContext.broadcast(extended[1])
    marked = F.arrow_udf(lambda code: pa.array(_marked(shared.value, code.to_numpy().view(np.uint64))), "boolean")
    groups = 1 + 2 * (totals.agg(F.sum("n")).first()[0] or 0) // leaf_budget
    below = _routed(spoken, extended, groups).groupBy("group").applyInArrow(
        lambda rows: subtree(rows, least), "lang string, phrase string, f long")
    known = [own.where(F.col("f") >= least).select("lang", "phrase", "f") for own in (words, pairs.where(marked("code")))]
    return table_of(spark, reduce(DataFrame.unionByName, known, below), "phrase-counts"), totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 top: int = 2_000, leaf_budget: int = LEAF_BUDGET) -> DataFrame:
    """The phrases of two or three words that hold together best, for each language.

    A phrase with count a is cut in two parts with counts l and r where a * a / (l * r) is least; ``score``
    is a million times that, rounded down. Phrases that occur inside a longer one at least every other time
    are left to it.
    """
    counts, words = phrase_counts(docs, text_col, lang_col, least, leaf_budget)
    length = F.size(F.split("phrase", " "))
    sized = counts.withColumn("words", length)
    long, phrases = sized.where("words = 3"), sized.where("words > 1")
    head, tail = (F.call_function("substring_index", "phrase", F.lit(" "), at) for at in (F.col("k"), F.col("k") - F.col("words")))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", F.col("f").alias("a"), "k", head.alias("head"), tail.alias("tail"))
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    scored = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase")
    covered = long.select("lang", inner, "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True)))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share"))
    # First within shares of each language, so that no task ranks more than their best ones.
    for within in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*within).orderBy(*best))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(words), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phrases are fixed expressions, in each language?"""
    return collocations(read(spark, data_dir, "documents"))
