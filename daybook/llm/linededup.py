"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles; a shorter line counts as one shingle, so
it matches equal lines only. Two lines match if the Jaccard
similarity of their sets reaches the threshold. Shingles are put in one order,
rare ones first. Matching lines must share one of their first few (the prefix),
must be of similar size, and must have enough shingles left after the shared
place. Only pairs that pass are compared in full.

A passage copied all over the corpus would still give pairs in the square of
its copies. So equal sets count as one line, and each line is first compared
with the earliest line of each prefix shingle only. That settles nearly all
copies; just the lines still open are then compared with every earlier one.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.llm.arrowtext import string_values
from daybook.operators.graph import landed

SHINGLE_WORDS = 5
RARITY_BITS = 16
GROUP_CHARS = 100_000
BUNDLE = 1_000_000
_RANDOM = np.random.default_rng(11)
BYTE_VALUES = _RANDOM.integers(1, 2 ** 63, 256).astype(np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
FACTORS = _RANDOM.integers(1, 2 ** 63, SHINGLE_WORDS).astype(np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
BASE, INVERSE_BASE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 2 ** 64)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * MIX


def _text_groups(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Whole texts joined by line breaks, about ``GROUP_CHARS`` at a time, so that
    short ones share the cost of a numpy call.

    The array has the number of each text's first line, and the count of all lines.
    """
    held, firsts, length = [], [0], 0
    for text in string_values(texts):
        held.append(text)
        firsts.append(firsts[-1] + text.count("\n") + 1)
        length += len(text)
        if length >= GROUP_CHARS:
            yield "\n".join(held), np.array(firsts)
            held, firsts, length = [], [0], 0
    if held:
        yield "\n".join(held), np.array(firsts)


def shingles_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of every five-word shingle within a line, A-Z in lower case.
    A line with fewer words is one shingle.

    Words are hashed as polynomials of their bytes, read off one running sum.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    count = max(len(starts) - SHINGLE_WORDS + 1, 0)
    room = 1 << max(len(data).bit_length(), 12)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, room)[:len(data)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _powers(INVERSE_BASE, room)[starts])
    lines = np.searchsorted(np.flatnonzero(data == 10), starts)
    shingles = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        shingles += words[place:place + count] * FACTORS[place]
    whole = lines[:count] == lines[len(lines) - count:]
    firsts = np.flatnonzero(np.diff(lines, prepend=-1))
    sizes = np.diff(np.append(firsts, len(lines)))
    firsts, sizes = firsts[sizes < SHINGLE_WORDS], sizes[sizes < SHINGLE_WORDS]
    short = sizes.astype(np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        longer = sizes > place
        short[longer] += words[firsts[longer] + place] * FACTORS[place]
    found = np.concatenate([lines[:count][whole], lines[firsts]])
    order = np.argsort(found, kind="stable")
    return found[order], _mixed(np.concatenate([shingles[whole], short])[order])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - RARITY_BITS)


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        for text, _ in _text_groups(batch.column(0)):
            np.add.at(counts, _bucket(shingles_of(text)[1]), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def rarity_ranks(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Place of each hash bucket among all, those with the rarest shingles first, and the number of shingles.

    The table has a fixed size, whatever the corpus.
    """
    counts = docs.select("text").mapInArrow(_shingle_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, rarity = counts.toPandas(), np.zeros(1 << RARITY_BITS, np.int64)
    rarity[table["bucket"]] = table["n"]
    ranks = np.empty(len(rarity), np.uint64)
    ranks[np.argsort(rarity, kind="stable")] = np.arange(len(rarity))
    return ranks, int(rarity.sum())


def _line_sets(text: str, ranks: np.ndarray, chosen: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct shingles by line, rare ones first; line number, start and size of each line's part.

    The rank of a shingle's bucket replaces the bucket in its top bits, so
    sorting by value sorts by rarity. ``chosen`` marks the lines to look at.
    """
    lines, shingles = shingles_of(text)
    if chosen is not None:
        lines, shingles = lines[chosen[lines]], shingles[chosen[lines]]
    low = np.uint64(64 - RARITY_BITS)
    shingles = ranks[_bucket(shingles)] << low | shingles & (np.uint64(1) << low) - np.uint64(1)
    order = np.argsort(shingles)
    small = lines[order].astype(np.uint16 if len(lines) and lines[-1] < 1 << 16 else np.int64)
    order = order[np.argsort(small, kind="stable")]
    lines, shingles = lines[order], shingles[order]
    new = np.ones(len(lines), bool)
    new[1:] = (lines[1:] != lines[:-1]) | (shingles[1:] != shingles[:-1])
    lines, shingles = lines[new], shingles[new]
    starts = np.flatnonzero(np.append(True, lines[1:] != lines[:-1])) if len(lines) else np.zeros(0, np.int64)
    return shingles, lines[starts], starts, np.diff(np.append(starts, len(lines)))


def _lists(lengths: list[np.ndarray], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *lengths])), pa.int32()), values)


def _joined(arrays: list[np.ndarray], kind: type) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, kind), *arrays]).astype(kind))


def _by_text(lines: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the sorted ``lines`` each text of a group has, and their numbers within it."""
    counts = np.diff(np.searchsorted(lines, firsts))
    return counts, lines - np.repeat(firsts[:-1], counts)


def _set_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(_mixed(shingles), starts) if len(starts) else np.zeros(0, np.uint64)


def _line_marks(text: Column | str, ranks: np.ndarray) -> Column:
    """Number of each line, with the hash and size of its set."""
    @F.arrow_udf("array<struct<line: int, hash: bigint, size: int>>")
    def marks(texts: pa.Array) -> pa.Array:
        counts, numbers, hashes, sizes = [], [], [], []
        for group, firsts in _text_groups(texts):
            shingles, lines, starts, size = _line_sets(group, ranks)
            count, number = _by_text(lines, firsts)
            counts.append(count)
            numbers.append(number)
            hashes.append(_set_hashes(shingles, starts).view(np.int64))
            sizes.append(size)
        rows = pa.StructArray.from_arrays([_joined(numbers, np.int32), _joined(hashes, np.int64), _joined(sizes, np.int32)],
                                          ["line", "hash", "size"])
        return _lists(counts, rows)

    return marks(text)


def _distinct(shingles: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair of shingle and set once."""
    _, kept = np.unique(_mixed(shingles) + hashes, return_index=True)
    return shingles[kept], hashes[kept], places[kept]


def shared_shingles(docs: DataFrame, ranks: np.ndarray, total: int, threshold: float) -> DataFrame:
    """(shingle, hash, place): prefix shingles that two or more different sets have, with each set's hash.

    The prefix of a set is the part that a matching set must share a shingle
    with. Most prefix shingles occur once in the corpus, so they cross the
    network in dense arrays, one for each of many buckets, and go there.
    """
    buckets = np.uint64(total // BUNDLE + 1)

    def prefixes(text: str) -> tuple[np.ndarray, ...]:
        shingles, _, starts, size = _line_sets(text, ranks)
        place = np.arange(len(shingles)) - np.repeat(starts, size)
        kept = place < np.repeat(size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1, size)
        return shingles[kept], np.repeat(_set_hashes(shingles, starts), size)[kept], place[kept]

    def bundle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = _distinct(*map(np.concatenate, zip(*parts)))
        bucket = columns[0] % buckets
        order = np.argsort(bucket, kind="stable")
        present, counts = np.unique(bucket, return_counts=True)
        lists = [_lists([counts], pa.array(column[order].astype(kind))) for column, kind in zip(columns, (np.int64, np.int64, np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int64)), *lists], ["bucket", "shingles", "hashes", "places"])

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for text, _ in _text_groups(batch.column(0)):
                held.append(prefixes(text))
                count += len(held[-1][0])
                if count >= BUNDLE:
                    yield bundle(held)
                    held, count = [], 0
        if count:
            yield bundle(held)

    def shared(rows: pa.Table) -> pa.Table:
        columns = [rows[name].combine_chunks().flatten().to_numpy() for name in ("shingles", "hashes", "places")]
        shingles, hashes, places = _distinct(columns[0].view(np.uint64), columns[1].view(np.uint64), columns[2])
        order = np.argsort(shingles)
        same = np.diff(shingles[order]) == 0
        kept = order[np.append(same, False) | np.append(False, same)]
        return pa.table({"shingle": shingles[kept].view(np.int64), "hash": hashes[kept].view(np.int64), "place": places[kept]})

    return (docs.select("text").mapInArrow(bundles, "bucket bigint, shingles array<bigint>, hashes array<bigint>, places array<int>")
            .groupBy("bucket").applyInArrow(shared, "shingle bigint, hash bigint, place int"))


def _chosen_sets(text: Column | str, lines: Column | str, ranks: np.ndarray) -> Column:
    """The full sets of the chosen lines."""
    @F.arrow_udf("array<struct<line: int, shingles: array<bigint>>>")
    def sets(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        counts, numbers, sizes, found, row = [], [], [], [], 0
        for group, firsts in _text_groups(texts):
            chosen = np.zeros(firsts[-1], bool)
            for first in firsts[:-1]:
                chosen[first + wanted[row].values.to_numpy()] = True
                row += 1
            shingles, found_lines, _, size = _line_sets(group, ranks, chosen)
            count, number = _by_text(found_lines, firsts)
            counts.append(count)
            numbers.append(number)
            sizes.append(size)
            found.append(shingles.view(np.int64))
        rows = pa.StructArray.from_arrays([_joined(numbers, np.int32), _lists(sizes, _joined(found, np.int64))], ["line", "shingles"])
        return _lists(counts, rows)

    return sets(text, lines)


def _matching(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(at): lines whose Jaccard similarity with their earlier partner reaches the threshold."""
    other = sets.select(F.col("at").alias("earlier"), F.col("shingles").alias("earlier_shingles"))
    both = pairs.join(sets, "at").join(other, "earlier")
    common = F.size(F.array_intersect("shingles", "earlier_shingles"))
    every = F.size("shingles") + F.size("earlier_shingles") - common
    return both.where(common >= threshold * every - 1e-9).select("at").distinct()


def _candidates(threshold: float):
    """Length and position filter for lines that share a prefix shingle."""
    size, other = F.col("size"), F.col("earlier_size")
    needed = F.ceil((size + other) * (threshold / (1 + threshold)) - 1e-9)
    left = F.least(size - F.col("place"), other - F.col("earlier_place"))
    return (F.least(size, other) >= threshold * F.greatest(size, other) - 1e-9) & (left >= needed)


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, line): lines that match an earlier line, numbered from 0.

    Earlier means a smaller doc_id, or the same and a smaller line number.
    Lines without a word always stay. Rows without a doc_id or text have no such
    lines; rows with one doc_id count as copies.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    ranks, total = rarity_ranks(docs)
    lines = landed(docs.select("doc_id", F.explode(_line_marks("text", ranks)).alias("found"))
                   .select(F.struct("doc_id", "found.line").alias("at"), "found.hash", "found.size"), "lines")
    firsts = lines.groupBy("hash").agg(F.min("at").alias("at"), F.min("size").alias("size"))
    places = shared_shingles(docs, ranks, total, threshold).join(firsts, "hash").drop("hash")
    group = W.partitionBy("shingle").orderBy("at")
    shared = (places.withColumn("first", F.first(F.struct("at", "size", "place")).over(group))
              .withColumn("last", F.lead("size").over(group).isNull())
              .where(~F.col("last") | (F.col("first.at") != F.col("at"))).drop("last"))
    shared = landed(shared, "shared-shingles")
    wanted = shared.select("at").distinct().groupBy("at.doc_id").agg(F.collect_list("at.line").alias("lines"))
    sets = landed(docs.join(wanted, "doc_id")
                  .select("doc_id", F.explode(_chosen_sets("text", "lines", ranks)).alias("found"))
                  .groupBy(F.struct("doc_id", "found.line").alias("at")).agg(F.max("found.shingles").alias("shingles")), "line-sets")
    later = shared.where(F.col("first.at") != F.col("at"))
    near = (later.withColumn("earlier_size", F.col("first.size")).withColumn("earlier_place", F.col("first.place"))
            .where(_candidates(threshold)).select("at", F.col("first.at").alias("earlier")).distinct())
    settled = landed(_matching(near, sets, threshold), "settled-lines")
    earlier = shared.select("shingle", F.col("at").alias("earlier"), F.col("size").alias("earlier_size"),
                            F.col("place").alias("earlier_place"))
    rest = (later.join(settled, "at", "left_anti").join(earlier, "shingle")
            .where((F.col("earlier") < F.col("at")) & (F.col("earlier") != F.col("first.at")) & _candidates(threshold))
            .select("at", "earlier").distinct())
    matched = settled.unionByName(_matching(rest, sets, threshold)).select("at")
    originals = lines.groupBy("hash").agg(F.min("at").alias("at")).join(matched, "at", "left_anti").select("at")
    return lines.select("at").distinct().join(originals, "at", "left_anti").select("at.*")


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the given lines cut from their texts; all rows and other columns stay."""
    gone = repeated.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("of_doc"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    return rows.select(*[text.alias("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
