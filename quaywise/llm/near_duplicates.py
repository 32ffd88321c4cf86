"""Near duplicates by ProbMinHash over weighted word shingles.

A text is its five-word shingles, each weighted by how often it stands there. Two
texts are near duplicates if the probability Jaccard similarity of their weights
is 0.8 or more (for texts that repeat no shingle: shared shingles by all shingles).

Signatures. Every shingle sends out points in time, as a Poisson process of its
weight's rate, each to a random register; a register keeps the shingle whose point
comes first. Two texts agree in a register with the probability of their
similarity. A text's processes end early, once all registers hold earlier points.

Candidates. Texts that agree in all registers of a band share a bucket. A bucket is
not expanded into pairs: its members are compared with the one that has most
companions, the pivot, which mostly shows that all belong together. Where a bucket
still holds several classes after that, an exact search by rare shingles finds what
links them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywise.llm import frames
from quaywise.operators.graph import components

WORDS, SIMILAR = 5, 0.8
BANDS, ROWS = 32, 8
REGISTERS = BANDS * ROWS
#: Shingles that a task hashes together, and word hashes that it remembers.
AT_ONCE, REMEMBERED = 100_000, 200_000
#: Distance up to which texts are near duplicates.
REACH = 1 - SIMILAR + 1e-9
#: Share of a text's weight before the first shared shingle that two near duplicates cannot both exceed.
SOONER = (1 - SIMILAR) / (1 + SIMILAR)
#: Bits of a text's sketch; more of them rule out more pairs of long texts.
SKETCH_BITS = 1024
#: Bits of the filter that tells tasks which texts to read again; false hits only cost time.
FILTER_BITS = 1 << 26
#: Spark's bitmap functions count from 1 and cut bitmaps into pages of this size, numbered from 1.
PAGE_BITS = 8 * 4096


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a whole text's shingles, ascending, and their weights; a shorter text is one shingle, no words are none."""
    words = (text or "").encode("utf-8").split()
    own = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(WORDS, len(own))
    total = np.zeros(len(own) - size + 1 if size else 0, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + own[i : len(own) - size + i + 1]
    found, counts = np.unique(mixed(total), return_counts=True)
    return found, counts


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The registers of each text."""
    sizes = [len(s) for s, _ in texts]
    text = np.repeat(np.arange(len(texts)), sizes)
    element = np.concatenate([s for s, _ in texts]) if texts else np.zeros(0, dtype=np.uint64)
    weight = np.concatenate([w for _, w in texts]).astype(float) if texts else np.zeros(0)
    earliest = np.full(len(texts) * REGISTERS, np.inf)
    holder = np.zeros(len(texts) * REGISTERS, dtype=np.uint64)
    time, draw = np.zeros(len(element)), 0
    while len(element):
        draw = draw + 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
        chance = mixed(element + np.uint64(draw))
        time = time - np.log(((chance >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        latest = earliest.reshape(-1, REGISTERS).max(axis=1)
        on = time < latest[text]
        text, element, weight, time, chance = text[on], element[on], weight[on], time[on], chance[on]
        register = text * REGISTERS + (mixed(chance) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        first = earliest[register] == time
        holder[register[first]] = element[first]
    return holder.reshape(-1, REGISTERS)


def similarity(a: np.ndarray, m: np.ndarray, b: np.ndarray, n: np.ndarray) -> float:
    """Probability Jaccard similarity of two weightings: shingles ``a`` with weights ``m``, and ``b`` with ``n``."""
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    x, y = m / m.sum(), n / n.sum()
    if m.max() == n.max() == 1:
        return len(both) / (len(a) + len(b) - len(both))
    # For a shared shingle d: 1 / sum over all shingles e of max(x_e / x_d, y_e / y_d), by the order of y / x.
    ratio = y[j] / x[i]
    order = np.argsort(ratio, kind="stable")
    ratio, px, py = ratio[order], x[i][order], y[j][order]
    upto = np.searchsorted(ratio, ratio, side="right")
    below, above = np.cumsum(px)[upto - 1], py.sum() - np.cumsum(py)[upto - 1]
    return float((1 / ((below + 1 - px.sum()) / px + (above + 1 - py.sum()) / py)).sum())


def _bands(texts: DataFrame) -> DataFrame:
    """(node, bands) of the different texts with words, stored."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(ROWS, dtype=np.uint64)
        for rows in frames.slices(batches):
            found = [shingles(t, hashes) for t in rows["text"]]
            for a, b in frames.packs([len(s) for s, _ in found], AT_ONCE):
                own = signatures(found[a:b]).reshape(-1, BANDS, ROWS)
                own = mixed((own * powers).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
                yield pd.DataFrame({"node": rows["node"].iloc[a:b], "bands": [o if len(s) else None for o, (s, _) in zip(own, found[a:b], strict=True)]})

    signed = texts.mapInPandas(sign, "node binary, bands array<bigint>").where("bands is not null")
    return frames.saved(signed.groupBy("node").agg(F.first("bands").alias("bands")), "signatures")


def _shingled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles, weights) of the wanted texts, stored. A bit filter of fixed size tells which texts to hash."""
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    bits = wanted.select((place + 1).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    pages = {r.k: bytes(r.bits) for r in bits.toLocalIterator()}
    shared = texts.sparkSession.sparkContext.broadcast(pages)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages, hashes = shared.value, WordHashes()
        for rows in frames.slices(batches):
            at = rows["place"].to_numpy()
            hit = [bool((page := pages.get(p // PAGE_BITS + 1)) and page[p % PAGE_BITS // 8] >> p % 8 & 1) for p in at.tolist()]
            rows = rows[hit]
            found = [shingles(t, hashes) for t in rows["text"]]
            yield pd.DataFrame({"node": rows["node"], "shingles": [s.astype(np.uint32).tobytes() for s, _ in found],
                                "weights": [w.astype(np.uint32).tobytes() if len(w) and w.max() > 1 else b"" for _, w in found]})

    rows = texts.withColumn("place", place).mapInPandas(hashed, "node binary, shingles binary, weights binary")
    return frames.saved(rows.dropDuplicates(["node"]).join(wanted, "node", "left_semi"), "shingles")


def weighted(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Stored shingles and weights; no weights means 1 each."""
    found, at = np.unique(np.frombuffer(shingles, dtype=np.uint32), return_index=True)
    return found, np.frombuffer(weights, dtype=np.uint32)[at] if weights else np.ones(len(found), dtype=np.uint32)


def odd_bits(found: np.ndarray) -> np.ndarray:
    """A sketch of distinct shingles: each bit tells whether an odd number of them fall on it."""
    counts = np.bincount((mixed(found.astype(np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _compared(pairs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Add the distance (1 - similarity) to pairs of node and pivot, stored."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            far = [1 - similarity(*weighted(r.s, r.w), *weighted(r.s2, r.w2)) for r in rows.itertuples()]
            yield pd.DataFrame({"node": rows["node"], "pivot": rows["pivot"], "far": far})

    one = hashed.select("node", F.col("shingles").alias("s"), F.col("weights").alias("w"))
    other = hashed.select(F.col("node").alias("pivot"), F.col("shingles").alias("s2"), F.col("weights").alias("w2"))
    return frames.saved(pairs.join(one, "node").join(other, "pivot").mapInPandas(measure, "node binary, pivot binary, far double"), "distances")


def classes(texts: DataFrame) -> DataFrame:
    """(node, label) of all texts that have a near duplicate; ``texts`` has text and node, its digest.

    Texts are in one class if a chain of near duplicates links them.
    """
    members = _bands(texts).select("node", F.explode("bands").alias("bucket"))
    members = frames.saved(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "buckets")
    hashed = _shingled(texts, members.select("node").distinct())
    # The more companions a text has in its buckets, the more texts are near it: an original, rather than an altered copy.
    members = members.drop("n").join(members.groupBy("node").agg(F.sum("n").alias("company")), "node")
    pivots = members.groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("pivot"))
    members = frames.saved(members.join(pivots, "bucket"), "buckets")
    distances = _compared(members.where("node != pivot").select("node", "pivot").distinct(), hashed)
    links = _near(distances)
    members = _unsettled(members.select("bucket", "node"), links)
    rest = _sharing_rare_shingles(members.select("node", "label").distinct(), hashed)
    return frames.saved(components(links.union(_near(_compared(rest, hashed)))), "classes")


def _sharing_rare_shingles(texts: DataFrame, hashed: DataFrame) -> DataFrame:
    """Pairs among these texts that can be similar without being in one class yet: none that is similar is left out.

    Take each text's shingles from the rarest to the commonest. What lies before the first shared one, shares p and q of
    the two weights, is missing in the other text. That bounds the similarity by 1 / (1 / (1 - p) + q / (1 - q)), and
    likewise with p and q exchanged. At 0.8 neither share can exceed 0.2, nor can both exceed 1/9, so a shingle's texts
    are only matched with those that have it among their first ninth. Bit sketches of the texts raise p and q further:
    two sketches differ in at most as many bits as the texts in shingles. Only pairs that pass are compared in full.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                found, n = weighted(r.shingles, r.weights)
                yield pd.DataFrame({"node": [r.node] * len(found), "label": [r.label] * len(found), "shingle": found.astype(np.int64), "share": n / n.sum()})

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            read = [weighted(r.shingles, r.weights) for r in rows.itertuples()]
            yield pd.DataFrame({"node": rows["node"], "bits": [odd_bits(found) for found, _ in read],
                                "kinds": [len(n) for _, n in read], "total": [int(n.sum()) for _, n in read]})

    own = frames.saved(texts.join(hashed, "node").mapInPandas(spread, "node binary, label binary, shingle bigint, share double"), "rare-shingles")
    often = own.groupBy("shingle").agg(F.count("*").alias("n"))
    before = F.sum("share").over(Window.partitionBy("node").orderBy("n", "shingle")) - F.col("share")
    rare = own.join(often.where("n > 1"), "shingle", "left").withColumn("n", F.coalesce("n", F.lit(1))).withColumn("before", before)
    rare = rare.where((F.col("before") <= REACH) & (F.col("n") > 1)).select("node", "label", "shingle", "before")
    sketches = texts.join(hashed, "node").mapInPandas(sketch, "node binary, bits array<bigint>, kinds bigint, total bigint")
    rare = frames.saved(rare.join(sketches, "node"), "rare-shingles")
    early = SOONER * (1 + 1e-6)
    a, b = rare.where(F.col("before") <= early).alias("a"), rare.alias("b")
    differ = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(SKETCH_BITS // 64))
    more = F.col("a.kinds") - F.col("b.kinds")
    p = F.greatest("a.before", (differ + more) / 2 / F.col("a.total"))
    q = F.greatest("b.before", (differ - more) / 2 / F.col("b.total"))
    most = (1 + 1e-6) / SIMILAR
    close = (1 / (1 - p) + q / (1 - q) <= most) & (1 / (1 - q) + p / (1 - p) <= most)
    once = (F.col("a.label") < F.col("b.label")) | ((F.col("b.before") > early) & (F.col("a.label") != F.col("b.label")))
    return _pairs(a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & once & close), F.col("a.node"), F.col("b.node"))


def _pairs(df: DataFrame, a: F.Column, b: F.Column) -> DataFrame:
    return df.select(F.least(a, b).alias("node"), F.greatest(a, b).alias("pivot")).distinct()


def _near(distances: DataFrame) -> DataFrame:
    return distances.where(F.col("far") <= REACH).select(F.col("node").alias("a"), F.col("pivot").alias("b"))


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that still hold several classes, with their labels."""
    labels = frames.saved(components(links), "classes")
    labelled = frames.saved(members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "buckets")
    several = labelled.groupBy("bucket").agg(F.min("label").alias("l1"), F.max("label").alias("l2")).where("l1 != l2").select("bucket")
    return frames.saved(labelled.join(several, "bucket"), "buckets")


def with_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id) for each row of ``docs``: the smallest key among the rows that are its copies or near copies.

    Equal texts are copies, null and empty ones included; rows without any near duplicate are their own class. A null
    key takes part, but names a class only if all its keys are null.
    """
    texts = docs.select(F.col(frames.quoted(key)).alias("key"), F.col(frames.quoted(text)).alias("text"), frames.text_digest(F.col(frames.quoted(text))).alias("node"))
    found = classes(texts.select("text", "node"))
    rows = frames.saved(texts.select("key", "node").join(found, "node", "left").select("key", F.coalesce("label", "node").alias("label")), "document-classes")
    first = rows.groupBy("label").agg(F.min("key").alias("class_id"))
    return rows.join(first, "label").select(F.col("key").alias(key), "class_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of copies and near copies, with its own columns.

    Null and empty texts are copies of each other; of rows that are wholly alike one stays, too; an empty table stays
    empty. ``docs`` has a column text.
    """
    docs, address = frames.addressed(docs)
    rows = with_class(docs.select(address.alias("_row"), "text"), "_row")
    gone = frames.saved(rows.where("_row != class_id").select("_row"), "copies")
    whole = docs.select(frames.packed(docs).alias("_doc"), address.alias("_row"))
    return frames.restored(whole.join(gone, "_row", "left_anti"), docs)
