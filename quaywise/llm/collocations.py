"""Phrase collocations by sorting suffixes.

Every word starts a suffix: itself and what follows it in its piece of text, up to the
longest phrase. Suffixes are routed by their leading words, in ranges, and each task
sorts pointers to its own by multikey quicksort: words of one place split them into
less, equal and greater, and only the equal ones go on to the next place. The size of
an equal part is the number of times a phrase occurs; parts that are too small for a
phrase to be frequent are abandoned.

Phrases are then scored by how much more often they occur than their two halves
would side by side, at the cut that explains them best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywise.llm import frames

UNKNOWN = "und"
#: Bytes of text that are cut into words together, and suffixes that one task sorts.
AT_ONCE, SORTED = 4 << 20, 1_000_000
#: Counters of word pairs, by hash, and how many of them are added up together.
COUNTERS, SLICE = 1 << 22, 1 << 12
#: Characters as they are compared: A-Z in lower case, blanks as spaces, ends of pieces as line feeds.
ALIKE = np.arange(256, dtype=np.uint8)
ALIKE[65:91] += 32
ALIKE[9] = 32
ALIKE[list(b".,;:!?\n\v\f\r")] = 10


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts, each followed by one space: their bytes, where each starts, and whether it continues a piece."""
    raw = ALIKE[np.frombuffer("\n".join([*(t or "" for t in texts), ""]).encode("utf-8"), dtype=np.uint8)]
    inside = (raw != 32) & (raw != 10)
    before = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(before & ~inside)
    piece = np.cumsum(raw == 10)[starts]
    raw[ends] = 32
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    return raw[inside | (before & ~inside)], at, np.concatenate([[False], piece[1:] == piece[:-1]])[: len(starts)]


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])


def _pairs(data: np.ndarray, at: np.ndarray, group: str) -> np.ndarray:
    """The counter of each word with the one before it."""
    coded = _strings(data, at).dictionary_encode()
    seed = xxhash.xxh3_64_intdigest(group)
    known = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    own = known[coded.indices.to_numpy()]
    both = (np.roll(own, 1) * np.uint64(0x9E3779B97F4A7C15)) ^ own
    return ((both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    """Texts of one group, some megabytes at a time; a longer text comes alone and whole."""
    for batch in batches:
        table = batch.to_pydict()
        of: dict[str, list] = {}
        for group, text in zip(table["grp"], table["text"], strict=True):
            if text:
                of.setdefault(group, []).append(text)
        for group, texts in of.items():
            for a, b in frames.packs(map(len, texts), AT_ONCE):
                yield group, texts[a:b]


def _frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """For each counter, whether its pairs together are frequent: surely so if one of them is.

    The counters take the same room for a corpus of any size, on the driver too (half a megabyte of bits).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for group, texts in _chunks(batches):
            data, at, goes_on = words(texts)
            if len(at) > 1:
                total += np.bincount(_pairs(data, at, group)[goes_on], minlength=COUNTERS)
        if total.any():
            parts = np.minimum(total, least).astype(np.min_scalar_type(least)).reshape(-1, SLICE)
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(parts)), pa.int32()), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.to_pydict().values(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, dtype=np.min_scalar_type(least)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(totals, pa.int32()), "bits": pa.array([np.packbits(t >= least).tobytes() for t in totals.values()], pa.binary())})

    counted = docs.mapInArrow(count, "slice int, counts binary").repartition("slice").mapInArrow(add, "slice int, bits binary")
    frequent = np.zeros((COUNTERS // SLICE, SLICE // 8), dtype=np.uint8)
    for row in counted.collect():  # at most COUNTERS / SLICE rows
        frequent[row.slice] = np.frombuffer(row.bits, dtype=np.uint8)
    return frequent.ravel()


def _suffixes(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """(grp, suffix, n), stored: equal ones of a few megabytes of text counted together, each cut where a pair is too rare."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(docs, least))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(shared.value).astype(bool)
        for group, texts in _chunks(batches):
            data, at, goes_on = words(texts)
            n = len(goes_on)
            if not n:
                continue
            on = np.zeros(n + longest, dtype=bool)  # whether a word may go on to the next one
            on[: n - 1] = (goes_on & frequent[_pairs(data, at, group)])[1:]
            reach, still = np.ones(n, dtype=np.int64), np.ones(n, dtype=bool)
            for k in range(longest - 1):
                still &= on[k : n + k]
                reach += still
            starts = at[:-1]
            sizes = at[np.arange(n) + reach] - starts
            ends = np.cumsum(sizes)
            taken = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
            counts = _strings(data[taken], np.concatenate([[0], ends])).value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(counts)), counts.field("values"), counts.field("counts")], ["grp", "suffix", "n"])

    return frames.saved(docs.mapInArrow(spread, "grp string, suffix string, n bigint"), "suffixes")


def equal_parts(places: list[np.ndarray], n: np.ndarray, least: int, open_ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers: yield (pointer, depth, count) for each part whose first ``depth`` places are equal.

    ``places`` holds the number of each suffix's word at each place, -1 past its end, and ``n`` how often it occurs. Parts
    that count less than ``least`` are abandoned, unless they hold one of the ``open_ends``, whose phrases other tasks have too.
    """
    parts = [(np.arange(len(n)), 0)] if len(n) else []
    small = lambda part: n[part].sum() < least and not open_ends[part].any()
    while parts:
        part, depth = parts.pop()
        word = places[depth][part]
        pivot = word[len(word) // 2]
        for rest in (part[word < pivot], part[word > pivot]):
            if len(rest) and not small(rest):
                parts.append((rest, depth))
        equal = part[word == pivot]
        if pivot >= 0 and not small(equal):
            yield int(equal[0]), depth + 1, int(n[equal].sum())
            if depth + 1 < len(places):
                parts.append((equal, depth + 1))


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """(grp, phrase, a) of all phrases, single words included, that occur ``least`` times or more; and (grp, n) of all words.

    ``docs`` has grp and text.
    """
    suffixes = _suffixes(docs, least, longest)
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-suffixes.count() // SORTED))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        group, suffix = (table[c].combine_chunks() for c in ("grp", "suffix"))
        ends = np.zeros(len(table), dtype=bool)  # the first and last suffix in the order of the ranges
        for side in ("min", "max"):
            last = pc.equal(group, pc.min_max(group)[side])
            ends[pc.index(pc.if_else(last, suffix, None), pc.min_max(suffix.filter(last))[side]).as_py()] = True
        split = pc.split_pattern(suffix, " ")  # ends with an empty word
        first, each = split.offsets.to_numpy()[:-1], split.flatten().dictionary_encode()
        sizes, number = np.diff(split.offsets.to_numpy()) - 1, each.indices.to_numpy()
        places = [np.where(k < sizes, number[np.minimum(first + k, len(number) - 1)], -1) for k in range(longest)]
        found = list(equal_parts([group.dictionary_encode().indices.to_numpy(), *places], table["n"].to_numpy(), least, ends))
        found = [(group[i].as_py(), " ".join(suffix[i].as_py().split(" ")[: depth - 1]), n) for i, depth, n in found if depth > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["grp", "phrase", "a"])

    found = suffixes.repartitionByRange(tasks, "grp", "suffix").mapInArrow(sort, "grp string, phrase string, a bigint")
    found = found.groupBy("grp", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return frames.saved(found, "frequent-phrases"), suffixes.groupBy("grp").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 100, longest: int = 5, most: int = 2000, covered: int = 100) -> DataFrame:
    """The best phrases of two to ``longest`` words per group: (group, rank, phrase, a, l, r, n, score).

    ``a`` counts a phrase's occurrences, ``l`` and ``r`` those of its parts at the lowest-scoring cut, ``n`` the group's
    words; the score is 1000 a n / (l r), rounded down, in exact arithmetic. Phrases that occur less than ``least`` times are
    no candidates; those that lie in a longer candidate at least ``covered`` percent of the time are left out. Phrases do
    not cross punctuation or line ends, and A-Z count as a-z. Null groups are ``und``; null and empty texts have no words;
    very long texts count whole, repeated rows each time; other columns play no part; an empty table has no phrases.
    """
    docs = docs.select(F.coalesce(F.col(frames.quoted(group)).cast("string"), F.lit(UNKNOWN)).alias("grp"), F.col(frames.quoted(text)).alias("text"))
    phrases, sizes = frequent_phrases(docs, least, longest)
    of = F.split("phrase", " ")
    candidates = phrases.select("grp", "phrase", "a", of.alias("w")).where(F.size("w") > 1)
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    inner = F.explode(F.array(part(1, F.size("w") - 1), part(2, F.size("w") - 1))).alias("phrase")
    longer = candidates.where(F.size("w") > 2).select("grp", inner, "a").groupBy("grp", "phrase").agg(F.max("a").alias("within"))
    kept = candidates.join(longer, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))

    cuts = kept.select("grp", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("grp", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w")).alias("right"))
    counts = lambda side, name: phrases.select("grp", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(counts("left", "l"), ["grp", "left"]).join(counts("right", "r"), ["grp", "right"]).join(sizes, "grp")
    # Each product has at most 38 digits: a and n are below 10^17, and l and r too.
    score = F.expr("(cast(a as decimal(19,0)) * cast(1000 * n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score.cast("bigint")).groupBy("grp", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("b")).select("grp", "phrase", "b.*")

    # Each part of a group gives its best first, so that no task sorts a whole group.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("grp", "share").orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("bigint")).where(F.col("rank") <= most)
    return best.select(F.col("grp").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")
