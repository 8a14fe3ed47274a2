"""Groups of near-copies: an exact Jaccard join of word shingles with a light and a heavy side.

A document is the set of its distinct word shingles. Two sets that overlap enough also overlap in
their rarest shingles, so only those are compared (the longer the set, the more of them):

* Small sets list all pairs of their few rarest shingles, and meet where a pair is equal.
* Large sets, for which there would be too many pairs, meet in the inverted list of each of
  their rarest shingles.
* The boundary between both is the one with the least estimated work over the sizes at hand.

Sets that meet are compared exactly. Equal sets are merged before, and only links between
different groups matter for the result, so a list of many copies is compared with its most
central members first, and sets that have come together by then are not compared again. All other
pairs of a list are first judged by the sets' profiles, which count the shingles in each part of the
hash range and so bound what two sets can share.

Defined results: texts without words have no shingles and stay alone. A shorter text is one shingle.
Rows with a null id have no component. Rows that repeat an id are copies of one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked
from churnwise.llm.graph import components
from churnwise.llm.tables import pinned, read, table_of
from churnwise.llm.texts import Words, flat, mixed, slices

# Shared counters of how many documents hold a shingle, to order shingles from rare to common.
COUNTERS = 1 << 20
# Counters that are added up together.
COUNTER_BLOCK = 1 << 12
# The largest set that may be on the light side, and the work of scanning one entry of an
# inverted list, counted in listed pairs.
LARGEST_LIGHT = 200
SCAN_WORK = 3
# Rounds of comparisons with a central member that every list gets. After them, the other pairs of a list are compared: so many
# in one cell, postings in one task, and pairs looked at at once.
STAR_ROUNDS, FEW_PAIRS, TASK_ROWS, PAIRS = 2, 1_000_000, 50_000, 200_000
# Profiles of up to so many bytes go along with a set into every list that it is in. Longer ones are compared once pairs are known.
SHORT_PROFILE = 1_024


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct shingles of each flat text, as sorted 64-bit hashes."""
    found, out = Words(data, ends), []
    h = found.hashes
    joined = np.zeros(max(len(h) - words + 1, 0), np.uint64)
    for k in range(words):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - words + 1 + k])
    for low, high in zip(found.bounds[:-1], found.bounds[1:]):
        if high - low >= words:
            own = np.sort(joined[low:high - words + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            # A whole short text is one shingle, which differs from that of any longer text.
            value = np.array([high - low], np.uint64)
            for word in h[low:high]:
                value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + word)
            out.append(value if high > low else value[:0])
    return out


def _count(docs: DataFrame, words: int) -> np.ndarray:
    """Documents per counter over the whole corpus, followed by the numbers of sets of each small size.

    Each partition counts in a fixed few megabytes. These are added up block by block, so no task holds more than one block of them all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS + LARGEST_LIGHT + 1, np.int32)
        for part in slices(batches, 0):
            sets = shingle_sets(*flat(part.column(0)), words)
            total[:COUNTERS] += np.bincount(
                (np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
            sizes = np.array([len(own) for own in sets])
            total[COUNTERS:] += np.bincount(sizes[sizes <= LARGEST_LIGHT], minlength=LARGEST_LIGHT + 1).astype(np.int32)
        starts = range(0, len(total), COUNTER_BLOCK)
        yield pa.record_batch([pa.array(starts, pa.int64()), pa.array([total[k:k + COUNTER_BLOCK].tobytes() for k in starts], pa.binary())], ["start", "counts"])

    def add(tables: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(own.as_py(), np.int32).astype(np.int64) for own in tables["counts"])
        return pa.table([tables["start"][:1], pa.array([added.tobytes()], pa.binary())], ["start", "counts"])

    total = np.zeros(COUNTERS + LARGEST_LIGHT + 1, np.int64)
    schema = "start long, counts binary"
    for start, own in docs.mapInArrow(count, schema).groupBy("start").applyInArrow(add, schema).collect():
        total[start:start + COUNTER_BLOCK] = np.frombuffer(own, np.int64)
    return total


def _rarest(size: int, percent: int, extra: int) -> int:
    """How many of a set's rarest shingles two similar sets must share ``extra`` of."""
    return size - -(-percent * size // 100) + extra


def light_boundary(sizes: np.ndarray, percent: int) -> int:
    """The largest size of light sets, by the least estimated work; ``sizes[n]`` sets have n shingles."""
    n = np.arange(len(sizes))
    rare = n - -(-percent * n // 100)
    listed, scanned = sizes * (rare + 2) * (rare + 1) / 2, SCAN_WORK * sizes * (rare + 1)
    # Light sets that a heavy one may resemble are scanned too.
    work = [listed[:b + 1].sum() + scanned[percent * (b + 1) // 100:].sum() for b in n]
    return int(np.argmin(work))


def signatures(own: np.ndarray, common: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set looks for partners by, each with the most shingles it can share if they first meet there.

    Two similar, unequal sets have one in common. Where they first meet, all that they share comes
    later in the order from rare to common, so few shingles left there rule the pair out.
    """
    size = len(own)
    if 100 * size < percent * (size + 1):
        return own[:0], np.zeros(0, np.int64)  # too small to resemble anything but its equals
    rare_first = own[np.lexsort((own, common[(own % np.uint64(COUNTERS)).astype(np.int64)]))]
    marks, reach = [], []
    if size <= boundary:
        few = rare_first[:_rarest(size, percent, 2)]
        one, other = np.triu_indices(len(few), 1)
        low, high = np.minimum(few[one], few[other]), np.maximum(few[one], few[other])
        marks.append(mixed(low * np.uint64(0x9E3779B97F4A7C15) + high))
        reach.append(size - other + 1)
    if 100 * size >= percent * (boundary + 1):
        marks.append(rare_first[:_rarest(size, percent, 1)])
        reach.append(size - np.arange(len(marks[-1])))
    return np.concatenate(marks), np.concatenate(reach)


def profile(own: np.ndarray) -> bytes:
    """How many shingles fall into each of about half as many equal parts of the hash range."""
    parts = 1 << max(5, (len(own) // 2).bit_length())
    return np.bincount((own % np.uint64(parts)).astype(np.int64), minlength=parts).astype(np.uint8).tobytes()


def most_shared(one: bytes, other: bytes) -> int:
    """The most shingles that two sets with these profiles can have in common."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    b = b.reshape(-1, len(a)).sum(0, dtype=np.int64) if len(b) > len(a) else b
    return int(np.minimum(a, b).sum(dtype=np.int64))


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: id, set size, a 128-bit fingerprint of the set, its profile and its signatures."""
    counts = _count(docs.select("text"), words)
    boundary = light_boundary(counts[COUNTERS:], percent)
    # Powers of two are enough to order by, and fit in a byte each.
    common = docs.sparkSession.sparkContext.broadcast(np.log2(counts[:COUNTERS] + 1).round(1).astype(np.float16))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(*flat(part.column(1)), words)
            found = [signatures(own, common.value, percent, boundary) for own in sets]
            marks, reach = zip(*found)
            with np.errstate(over="ignore"):
                one = np.array([own.sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
                two = np.array([mixed(own).sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(m) for m in marks])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(own) for own in sets], pa.int64()), pa.array(one), pa.array(two),
                 pa.array([profile(own) for own in sets], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(marks).view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(reach).astype(np.int32)))],
                ["id", "size", "one", "two", "profile", "marks", "reach"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, size long, one long, two long, profile binary, marks array<long>, reach array<int>")


def most_shared_each(profiles: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most shingles that the two sets of each pair can share, from pairs of positions in ``profiles``."""
    lengths = np.array([len(own or b"") for own in profiles])
    parts, most = np.minimum(lengths[a], lengths[b]), np.empty(len(a), np.int64)
    for width in np.unique(parts):
        pairs = np.flatnonzero(parts == width)
        members, places = np.unique(np.stack([a[pairs], b[pairs]]), return_inverse=True)
        table = np.stack([np.frombuffer(profiles[k], np.uint8).reshape(-1, width).sum(0, dtype=np.uint16) for k in members])
        one, other = places.reshape(2, -1)
        for low in range(0, len(pairs), step := max(1, (1 << 23) // int(width))):
            own = slice(low, low + step)
            most[pairs[own]] = np.minimum(table[one[own]], table[other[own]]).sum(1, dtype=np.int64)
    return most


def meeting_pairs(rows: pa.Table, percent: int, at_once: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> pa.Table:
    """Pairs (a, b) that may be similar, from postings (cell, block, id, size, reach, component, profile) in the order of cell and id.

    Pairs lie in the same cell, in different components, and in different blocks if the cell has two. What is left of both sets,
    ``near(a, b)`` for their positions, and their profiles, where both have one, do not rule them out.
    """
    cell, block, size, reach = (rows[name].to_numpy() for name in ("cell", "block", "size", "reach"))
    component = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    profiles = rows["profile"].to_pylist()
    profiled = np.array([own is not None for own in profiles])
    ends = np.searchsorted(cell, cell, "right")
    first_block, last_block = np.minimum.reduceat(block, starts := np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))), np.maximum.reduceat(block, starts)
    two = np.repeat(first_block != last_block, np.diff(np.append(starts, len(cell))))
    partners = ends - np.arange(len(cell)) - 1
    bounds, low, found = np.append(0, np.cumsum(partners)), 0, []
    while low < len(cell):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + at_once, "right")) - 1)
        a = np.repeat(np.arange(low, high), partners[low:high])
        b = a + 1 + np.arange(len(a)) - np.repeat(bounds[low:high] - bounds[low], partners[low:high])
        most = np.minimum(reach[a], reach[b]).astype(np.int64)
        open_ = (component[a] != component[b]) & (100 * most >= percent * (size[a] + size[b] - most)) & (~two[a] | (block[a] != block[b]))
        a, b = a[open_], b[open_]
        if near:
            kept = near(a, b)
            a, b = a[kept], b[kept]
        known = np.flatnonzero(profiled[a] & profiled[b])
        most, alike = most_shared_each(profiles, a[known], b[known]), np.ones(len(a), bool)
        alike[known] = 100 * most >= percent * (size[a[known]] + size[b[known]] - most)
        found.append(np.stack([a[alike], b[alike]]))
        low = high
    a, b = np.concatenate(found, axis=1)
    # Sets that share many lists are named once.
    names = rows["id"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    once = np.unique(names[a] * len(names) + names[b], return_index=True)[1]
    a, b = a[once], b[once]
    return pa.table([rows["id"].take(pa.array(a)), rows["id"].take(pa.array(b))], ["a", "b"])


def by_cell(rows: pa.Table) -> pa.Table:
    """Postings in the order of cell and id."""
    return rows.take(pc.sort_indices(rows, [("cell", "ascending"), ("id", "ascending")])).combine_chunks()


def profiled_pairs(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs (a, b) of postings that meet and may be similar by their profiles."""
    return meeting_pairs(by_cell(rows), percent, PAIRS)


def _alike(percent: int) -> Column:
    """Whether two postings can belong to similar sets, by what is left of them."""
    most = F.least("reach", "other_reach")
    return 100 * most >= percent * (F.col("size") + F.col("other_size") - most)


class SetComparison:
    """Exact comparison of sets, given the texts and one row (id, size, profile) for each set."""

    few_pairs = FEW_PAIRS
    find_pairs = staticmethod(profiled_pairs)

    def __init__(self, docs: DataFrame, classes: DataFrame, words: int, percent: int):
        self.docs, self.profiles, self.words, self.percent = docs, classes.select("id", "size", "profile"), words, percent
        self.carried = classes.select("id", F.when(F.length("profile") <= SHORT_PROFILE, F.col("profile")).alias("profile"))

    def block(self) -> int:
        """Members of a list that are compared with each other in one cell."""
        return max(1, isqrt(self.few_pairs))

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that the profiles do not rule out. Profiles are a small part of the sets."""
        percent = self.percent

        def possible(of_a: pa.Array, of_b: pa.Array, sizes: pa.Array) -> pa.Array:
            shared = [most_shared(x, y) for x, y in zip(of_a.to_pylist(), of_b.to_pylist())]
            return pa.array([100 * s >= percent * (n - s) for s, n in zip(shared, sizes.to_pylist())], pa.bool_())

        a = self.profiles.select(F.col("id").alias("a"), F.col("profile").alias("of_a"), F.col("size").alias("size_a"))
        b = self.profiles.select(F.col("id").alias("b"), F.col("profile").alias("of_b"), F.col("size").alias("size_b"))
        return (pairs.join(a, "a").join(b, "b")
                .where(F.arrow_udf(possible, "boolean")("of_a", "of_b", F.col("size_a") + F.col("size_b"))).select("a", "b"))

    def left_over(self, lists: DataFrame) -> DataFrame:
        """The pairs (a, b) of lists (mark, reach, id, size, component) whose components differ and that may be similar.

        Long lists are dealt out in blocks: each pair of blocks is a cell, and many cells make a task.
        """
        percent, find_pairs = self.percent, self.find_pairs
        blocks = lists.groupBy("mark").agg(F.ceil(F.count(F.lit(1)) / self.block()).alias("blocks"))
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
        dealt = pinned(lists.join(blocks, "mark").select("mark", "reach", "id", "size", "component", own, "blocks").select("*", other).select(
            F.xxhash64("mark", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "block", "reach", "id", "size", "component"))
        tasks = 1 + dealt.count() // TASK_ROWS
        kind = dealt.schema["id"].dataType.simpleString()
        return (dealt.join(self.carried, "id").groupBy(F.pmod("cell", F.lit(tasks)))
                .applyInArrow(lambda rows: find_pairs(rows, percent), f"a {kind}, b {kind}"))

    def linked(self, pairs: DataFrame, most_rows: int | None = None) -> DataFrame:
        """Those of the pairs (a, b), which are at most ``most_rows``, whose sets are similar."""
        words = self.words
        pairs = pinned(self.possible(pairs.distinct()), most_rows)
        left = pairs.count()
        members = pinned(pairs.select(F.explode(F.array("a", "b")).alias("_member")).distinct(), 2 * left)

        def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                sets = shingle_sets(*flat(part.column(1)), words)
                offsets = np.concatenate([[0], np.cumsum([len(own) for own in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, values)], ["id", "shingles"])

        texts = join_checked(self.docs, members, F.col("id") == F.col("_member"), "left_semi", 200_000, materialize=False)
        kind = self.docs.schema["id"].dataType.simpleString()
        sets = table_of(self.docs.sparkSession, texts.mapInArrow(sets_of, f"id {kind}, shingles array<long>"), "sets")
        rows = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        similar = rows.where(100 * shared >= self.percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")
        return pinned(similar, left)


def links_within(listed: DataFrame, compare: SetComparison) -> DataFrame | None:
    """Links that hold all similar sets together, from the lists (mark, reach, id, size) that hold two sets or more.

    Every round compares all members of a list with its centre. Members that have come together by then need no
    comparison. All other pairs of the lists are compared after the last round.
    """
    alike = _alike(compare.percent)
    # A set without shingles of its own is found in more lists: it is the centre of its copies.
    ranked = listed.join(listed.groupBy("id").agg((F.count(F.lit(1)) / F.max("size")).alias("rank")), "id")
    links, group = None, pinned(ranked.withColumn("component", F.col("id")))
    centre = F.min(F.struct((-F.col("rank")).alias("rank"), "id", "component", "size", "reach")).alias("centre")
    for turn in range(STAR_ROUNDS + 1):
        # Members that are already connected are counted together first: only lists of several components are left.
        lists = pinned(group.groupBy("mark", "component").agg(centre, F.count(F.lit(1)).alias("members"))
                       .groupBy("mark").agg(F.min("centre").alias("centre"), F.count(F.lit(1)).alias("components"), F.sum("members").alias("members"))
                       .where("components > 1").select("mark", "members", F.col("centre.id").alias("a"), F.col("centre.component").alias("of_a"),
                                                       F.col("centre.size").alias("other_size"), F.col("centre.reach").alias("other_reach")))
        rows = lists.agg(F.sum("members")).first()[0]
        if rows is None:
            return links
        group = group.join(lists.drop("members"), "mark")
        if turn == STAR_ROUNDS:
            break
        found = compare.linked(group.where((F.col("component") != F.col("of_a")) & alike).select("a", F.col("id").alias("b")), rows)
        links = found if links is None else links.unionByName(found)
        # A centre has met its whole list and leaves it. The next round takes another one.
        group = pinned(group.where("id <> a").drop("component").join(components(links), "id", "left")
                       .select("mark", "reach", "id", "size", "rank", F.coalesce("component", "id").alias("component")), rows)
    return links.unionByName(compare.linked(compare.left_over(group.select("mark", "reach", "id", "size", "component"))))


def shared_lists(spark: SparkSession, postings: DataFrame) -> DataFrame:
    """The postings (mark, reach, id, size) whose mark two sets or more have. Marks are counted before they meet."""
    shared = postings.groupBy("mark").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("mark")
    return table_of(spark, postings.join(shared, "mark").select(*postings.columns), "lists")


def with_components(sketches: DataFrame, classes: DataFrame, links: DataFrame | None, id_col: str) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, from the links between classes of equal sets."""
    empty = classes.select("id", F.col("id").alias("component")).limit(0)
    joined = pinned(components(links)) if links is not None else empty
    # Only sets with copies or links need a look-up; all other documents are their own group.
    groups = pinned(classes.where("copies > 1").select("one", "two", "size", "id").unionByName(
        classes.where("copies = 1").join(joined.select("id"), "id", "left_semi").select("one", "two", "size", "id"))
        .join(joined, "id", "left").select("one", "two", "size", F.coalesce("component", "id").alias("component")))
    result = sketches.select("id", "one", "two", "size").join(groups, ["one", "two", "size"], "left")
    return result.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                         F.coalesce("component", "id").alias("component_id"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles
    is at least ``percent`` in a hundred; a group holds all that links reach.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = table_of(spark, _sketches(named, words, percent), "sketches")
    known = sketches.where((F.col("size") > 0) & F.col("id").isNotNull())
    # Equal sets become one, named by its smallest id. The hot ones shrink before the shuffle.
    classes = table_of(spark, known.groupBy("one", "two", "size").agg(
        F.min("id").alias("id"), F.min_by(F.struct("marks", "reach"), "id").alias("signatures"),
        F.min_by("profile", "id").alias("profile"), F.count(F.lit(1)).alias("copies")), "classes")
    postings = (classes.select(F.explode(F.arrays_zip("signatures.marks", "signatures.reach")).alias("signature"), "id", "size")
                .select(F.col("signature.marks").alias("mark"), F.col("signature.reach").alias("reach"), "id", "size"))
    links = links_within(shared_lists(spark, postings), SetComparison(named, classes, words, percent))
    return with_components(sketches, classes, links, id_col)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-copies of each other? Four-word shingles, 85 in a hundred."""
    return near_copies(read(spark, data_dir, "documents"), words=4, percent=85)
