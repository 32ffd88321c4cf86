"""Benchmark decontamination with a positional inverted index.

The index is a table of segments. A segment covers some documents whole and holds,
for each of their words, the ascending positions at which it stands. A phrase is
looked up from its rarest word on: its positions, less the word's offset in the
phrase, are where the phrase may begin, and each further word keeps those that its
own positions confirm. With some slack, words may stand a little off their places.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.llm import frames

WINDOW = 10
#: Words of a segment, about; and of the phrases that are looked up together.
SEGMENT_WORDS, QUERY_WORDS = 500_000, 200_000
#: Texts that are taken out of a batch at once.
TEXTS_AT_ONCE = 256
#: Words are runs of ASCII letters, in lower case, digits and all characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(WORD_BYTES).split() if text else []


def _segment(keys: list, kind: pa.DataType, lengths: list[int], numbers: array, vocabulary: dict[bytes, int], slack: int) -> pa.RecordBatch:
    """Postings of some documents, given the numbers of all their words; gaps of more than a window keep phrases inside one."""
    sizes, ids = np.array(lengths, dtype=np.int64), np.frombuffer(numbers, dtype=np.int32)
    starts = np.cumsum(sizes + slack) - sizes - slack
    at = np.arange(len(ids), dtype=np.int32) + np.repeat(np.arange(len(sizes), dtype=np.int32) * np.int32(slack), sizes)
    counts = np.bincount(ids, minlength=len(vocabulary)).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "keys": pa.array([keys], pa.list_(kind)), "lengths": pa.array([lengths], pa.list_(pa.int64())), "starts": pa.array([starts], pa.list_(pa.int64())),
        "terms": [b" ".join(vocabulary)], "counts": [counts.tobytes()], "positions": [at[np.argsort(ids, kind="stable")].tobytes()],
    })


def segments(batches: Iterable[pa.RecordBatch], slack: int = 2 * WINDOW) -> Iterator[pa.RecordBatch]:
    """The segments of batches of (key, text). Beside a batch, only the word numbers of one segment and a few texts are held."""
    keys, lengths, numbers, vocabulary, kind = [], [], array("i"), {}, None
    for batch in batches:
        kind = batch.schema.field("key").type
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            for key, text in zip(rows.column("key").to_pylist(), rows.column("text").to_pylist(), strict=True):
                before = len(numbers)
                numbers.extend([vocabulary.setdefault(w, len(vocabulary)) for w in words(text)])
                keys.append(key)
                lengths.append(len(numbers) - before)
                if len(numbers) >= SEGMENT_WORDS:
                    yield _segment(keys, kind, lengths, numbers, vocabulary, slack)
                    keys, lengths, numbers, vocabulary = [], [], array("i"), {}
    if keys:
        yield _segment(keys, kind, lengths, numbers, vocabulary, slack)


def index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Build and store the index of all documents; null texts have no words, and repeated keys stay apart."""
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("terms", T.BinaryType()),
        T.StructField("counts", T.BinaryType()), T.StructField("positions", T.BinaryType()),
    ])

    rows = docs.select(F.col(frames.quoted(key)).alias("key"), F.col(frames.quoted(text)).alias("text"))
    return frames.saved(rows.mapInArrow(segments, schema).withColumn("segment", F.expr("uuid()")), "phrase-index")


class Queries:
    """Windows of some items: ten consecutive words each, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.items = [name for name, _ in items]
        self.terms: dict[bytes, int] = {b"": 0}  # number 0 fills up short windows
        found = []
        for i, (_, own) in enumerate(items):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in own]
            ids += [0] * (WINDOW - len(ids))
            found += [(i, min(len(own), WINDOW), *ids[s : s + WINDOW]) for s in range(len(ids) - WINDOW + 1)]
        found = np.array(found, dtype=np.int64).reshape(-1, WINDOW + 2)
        self.item, self.size, self.windows = found[:, 0], found[:, 1], found[:, 2:]

    def matches(self, terms: bytes, counts: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers and the positions at which they occur in a segment."""
        ends = np.cumsum(counts)
        own = [(q, i) for i, term in enumerate(terms.split(b" ")) if (q := self.terms.get(term))] if terms else []
        own.sort()
        often = np.zeros(len(self.terms), dtype=np.int64)
        for q, i in own:
            often[q] = counts[i]
        lists = [positions[ends[i] - counts[i] : ends[i]] + (np.int64(q) << 32) for q, i in own]
        posted = np.concatenate([*lists, [np.iinfo(np.int64).max]])
        often[0] = np.iinfo(np.int64).max
        here = np.flatnonzero((often[self.windows] > 0).all(axis=1))
        rare_first = np.argsort(often[self.windows[here]], axis=1, kind="stable")
        first = self.windows[here, rare_first[:, 0]]
        begin, n = np.searchsorted(posted, first << 32), often[first]
        window = np.repeat(np.arange(len(here)), n)
        within = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        start = (posted[np.repeat(begin, n) + within] & 0xFFFFFFFF) - rare_first[window, 0]
        for k in range(1, WINDOW):
            offset = rare_first[window, k]
            term = self.windows[here[window], offset]
            low = (term << 32) + np.maximum(start + offset - slack, 0)
            keep = (term == 0) | (posted[np.searchsorted(posted, low)] <= (term << 32) + start + offset + slack)
            window, start = window[keep], start[keep]
        keep = start >= 0
        return here[window[keep]], start[keep]


def _query_blocks(items: Iterable, most: int = QUERY_WORDS) -> Iterator[Queries]:
    block, size = [], 0
    for item, text in items:
        if own := words(text):
            block.append((item or "", own))
            size += len(own)
        if size >= most:
            yield Queries(block)
            block, size = [], 0
    yield Queries(block)


def occurrences(segments: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", slack: int = 0) -> DataFrame:
    """Per indexed document: key, n_words, spans (start and stop of words inside matches) and items with matches.

    Items are read in blocks of bounded size, each of which goes to all segments. With ``slack`` above 0 (at most a
    window), words may stand that many places before or after where the phrase has them: proximity matches. Items
    without words match nothing; a null item id counts as an empty one; equal ids count once.
    """
    spark = segments.sparkSession
    slack = min(slack, WINDOW)
    kind = segments.schema["keys"].dataType.elementType
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    schema = T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("at", T.LongType()), T.StructField("key", kind),
        T.StructField("n_words", T.LongType()), T.StructField("spans", span), T.StructField("items", T.ArrayType(T.StringType())),
    ])

    def look_up(shared) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            queries = shared.value
            for rows in batches:
                for r in rows.itertuples():
                    found, start = queries.matches(r.terms, np.frombuffer(r.counts, dtype=np.int32), np.frombuffer(r.positions, dtype=np.int32), slack)
                    starts, n = np.asarray(r.starts), len(r.starts)
                    doc = np.searchsorted(starts, start, side="right") - 1
                    spans, items = [[] for _ in range(n)], [set() for _ in range(n)]
                    for i in np.lexsort((start, doc)):
                        d, own = doc[i], spans[doc[i]]
                        a = int(start[i] - starts[d])
                        b = min(a + int(queries.size[found[i]]), int(r.lengths[d]))
                        if own and a <= own[-1][1]:
                            own[-1] = own[-1][0], max(b, own[-1][1])
                        else:
                            own.append((a, b))
                        items[d].add(queries.items[queries.item[found[i]]])
                    yield pd.DataFrame({"segment": r.segment, "at": range(n), "key": list(r.keys), "n_words": list(r.lengths), "spans": spans, "items": [sorted(x) for x in items]})

        return segments.mapInPandas(search, schema)

    rows = items.select(F.col(frames.quoted(item)).cast("string"), F.col(frames.quoted(text))).toLocalIterator()
    found = [look_up(spark.sparkContext.broadcast(block)) for block in _query_blocks(rows)]
    merged = reduce(DataFrame.unionByName, found).groupBy("segment", "at").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select("key", "n_words", "spans", "items")


def covered(spans) -> F.Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n"))
    step = lambda a, s: F.struct(F.greatest(a["upto"], s["stop"]).alias("upto"), (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["upto"], s["start"]))).alias("n"))
    return F.aggregate(spans, start, step, lambda a: a["n"])


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with their own columns.

    Null and empty texts are clean; copies of a text share its verdict; an empty table stays empty.
    """
    digest = frames.text_digest(F.col("text"))
    texts = docs.select("text", digest.alias("key"))
    found = occurrences(index(texts, "key"), items).where(F.size("items") > 0).select(F.col("key").alias("_digest")).distinct()
    return docs.join(frames.saved(found, "contaminated"), digest == F.col("_digest"), "left_anti")
