"""Ranked lexical search for a set of queries over all documents.

Documents lie in segments of some thousands. The postings of the queries' terms belong
to owners, from the rarest terms to the commonest. Bundles of queries pass from owner to
owner: for each segment a bundle carries the scores its queries have gathered there, and
every owner adds what its terms contribute, in whole numbers. A document that cannot
reach a query's best ones of its segment any more, whatever the later owners add, is put
down on the way; that loses none of the final results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.llm import frames

OWNERS = 4
#: Documents of a segment, postings from which one is closed early, and queries of a bundle: they bound a task's memory.
SEGMENT, POSTINGS, BUNDLE = 1 << 14, 6_000_000, 256
AT_ONCE = 4 << 20
#: Bits of the filter that keeps other words than the queries' out of the postings; false hits are dropped later.
FILTER_BITS = 1 << 23
#: Spark's bitmap functions count from 1 and cut bitmaps into pages of this size, numbered from 1.
PAGE_BITS = 8 * 4096
#: No term contributes more than this times its weight.
HIGHEST = 1_000_000
#: Characters that separate terms, and the others as they are compared: A-Z in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ALIKE = np.full(256, 32, dtype=np.uint8)
ALIKE[48:58], ALIKE[97:123], ALIKE[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
ALIKE[65:91] = ALIKE[97:123]


def terms(text: Column) -> Column:
    """The different terms of a text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.filter(F.array_distinct(F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), SEPARATORS)), lambda t: t != "")


def cut(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and the text of each."""
    coded = [(t or "").encode("utf-8") for t in texts]
    raw = ALIKE[np.frombuffer(b" ".join([*coded, b""]), dtype=np.uint8)]
    inside = raw != 32
    before = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(before & ~inside)
    at = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(raw[inside])])
    first = np.cumsum([0] + [len(c) + 1 for c in coded[:-1]])
    return found.dictionary_encode(), np.searchsorted(first, starts, side="right") - 1


class Segment:
    """Documents whose terms are being counted."""

    def __init__(self) -> None:
        self.keys: list = []
        self.lengths: list[np.ndarray] = []
        self.numbers: dict[str, int] = {}
        self.counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: list, texts: list[str | None], wanted: np.ndarray) -> None:
        found, text = cut(texts)
        self.lengths.append(np.bincount(text, minlength=len(texts)))
        different = found.dictionary.to_pylist()
        hit = wanted[np.fromiter((crc32(w.encode("utf-8")) % FILTER_BITS for w in different), dtype=np.int64, count=len(different))]
        number = np.fromiter((self.numbers.setdefault(w, len(self.numbers)) if h else -1 for w, h in zip(different, hit, strict=True)), dtype=np.int64, count=len(different))
        own = number[found.indices.to_numpy()]
        both, n = np.unique(own[own >= 0] * len(texts) + text[own >= 0], return_counts=True)
        self.counts.append((both // len(texts), both % len(texts) + len(self.keys), n))
        self.keys += keys
        self.size += len(n)

    def rows(self) -> pd.DataFrame:
        """One row of keys and lengths, with documents in the order of their keys, and one for each term."""
        order = sorted(range(len(self.keys)), key=lambda i: (self.keys[i] is not None, self.keys[i]))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        name = uuid.uuid4().hex
        out = [(name, None, [self.keys[i] for i in order], None, np.concatenate(self.lengths)[order].astype(np.uint32).tobytes())]
        term, doc, n = (np.concatenate(c) for c in zip(*self.counts, strict=True))
        by_term = np.argsort(term, kind="stable")
        edges = np.searchsorted(term[by_term], np.arange(len(self.numbers) + 1))
        doc, n = place[doc[by_term]].astype(np.uint32), n[by_term].astype(np.uint32)
        out += [(name, word, None, doc[a:b].tobytes(), n[a:b].tobytes()) for word, a, b in zip(self.numbers, edges, edges[1:], strict=False)]
        return pd.DataFrame(out, columns=["segment", "term", "keys", "docs", "counts"])


def postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Segments of ``docs`` (key, text) as stored rows (segment, term, keys, docs, counts), for at least the terms of ``wanted``.

    The row of a segment without a term has its documents' keys and lengths.
    """
    place = F.pmod(F.crc32(F.encode("term", "UTF-8")), F.lit(FILTER_BITS)) + 1
    pages = wanted.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bits = np.zeros((FILTER_BITS // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
    for page in pages.collect():  # 1 MB at most
        bits[page.k - 1] = np.frombuffer(page.bits, dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, segment = np.unpackbits(shared.value, bitorder="little").astype(bool), Segment()
        for rows in batches:
            keys, texts = rows["key"].astype(object).where(rows["key"].notna(), None).tolist(), rows["text"].tolist()
            for a, b in frames.packs((len(t or "") for t in texts), AT_ONCE):
                segment.add(keys[a:b], texts[a:b], wanted)
                if len(segment.keys) >= SEGMENT or segment.size >= POSTINGS:
                    yield segment.rows()
                    segment = Segment()
        if segment.keys:
            yield segment.rows()

    schema = T.StructType([T.StructField("segment", T.StringType()), T.StructField("term", T.StringType()), T.StructField("keys", T.ArrayType(docs.schema["key"].dataType)),
                           T.StructField("docs", T.BinaryType()), T.StructField("counts", T.BinaryType())])
    return frames.saved(docs.mapInPandas(count, schema), "postings")


def _bundled(queries: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Queries with their bundle and place in it; terms with weight, owner and places; and per bundle what later owners can add."""
    names = queries.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    bundles = -(-names.count() // BUNDLE) or 1
    names = names.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int"))
    names = frames.saved(names.withColumn("place", F.row_number().over(Window.partitionBy("bundle").orderBy("item")) - 1), "queries")
    each = names.select("bundle", "place", F.explode("terms").alias("term")).join(weights, "term")
    rest = each.groupBy("bundle", "place").agg(*[F.coalesce(F.sum(F.when(F.col("owner") > o, F.col("w") * HIGHEST)), F.lit(0)).alias(f"after{o}") for o in range(OWNERS)])
    rest = rest.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("place", F.array(*[f"after{o}" for o in range(OWNERS)]).alias("after")))).alias("rest"))
    return names, each.groupBy("bundle", "term", "w", "owner").agg(F.sort_array(F.collect_list("place")).alias("places")), rest


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text", best: int = 50) -> DataFrame:
    """The ``best`` documents of each query with a score above 0, as (item, rank, key, score).

    A term counts for more the fewer documents hold it, the more often it occurs in a document and the shorter that is.
    Equal scores go by ascending key. Null and empty texts have no terms, and are neither found nor counted; very long texts
    count whole; repeated rows are documents of their own; queries with the same ``item`` are one query; other columns play
    no part; without documents or queries there are no results.
    """
    docs = docs.select(F.col(frames.quoted(key)).alias("key"), F.col(frames.quoted(text)).alias("text"))
    queries = frames.saved(queries.select(F.col(frames.quoted(item)).alias("item"), terms(F.col(frames.quoted(query))).alias("terms")), "query-terms")
    wanted = queries.select(F.explode("terms").alias("term")).distinct()
    stored = postings(docs, wanted)

    lengths = stored.where("term is null").select("segment", "keys", "counts")
    sizes = lengths.mapInPandas(lambda batches: (_sizes(rows["counts"]) for rows in batches), "n bigint, total bigint").agg(F.sum("n"), F.sum("total")).first()
    n, total = int(sizes[0] or 0), int(sizes[1] or 0)
    often = stored.where("term is not null").groupBy("term").agg(F.sum(F.length("docs") / 4).cast("bigint").alias("df")).join(wanted, "term", "left_semi")
    rareness = F.log2((n + 1) / F.col("df"))
    owner = sum(((rareness < limit).cast("int") for limit in (9, 5, 2)), F.lit(0))
    weights = frames.saved(often.select("term", F.floor(1000 * F.log((2 * n + 2) / (2 * F.col("df") + 1))).alias("w"), owner.alias("owner")), "term-weights")
    names, owned, rest = _bundled(queries, weights)
    owned = frames.saved(stored.join(owned, "term").select("owner", "segment", "bundle", "w", "places", "docs", "counts"), "owned-postings")

    held = "segment string, bundle int, place binary, doc binary, score binary"
    bundles = F.explode(F.sequence(F.lit(0), F.lit(names.agg(F.max("bundle")).first()[0] or 0)))
    fixed = frames.saved(lengths.select("segment", F.col("counts").alias("lengths"), bundles.alias("bundle")).join(rest, "bundle"), "bundles")
    state = fixed.select("segment", "bundle", *[F.lit(b"").alias(c) for c in ("place", "doc", "score")])
    for owner in range(OWNERS):
        carried = fixed.join(state, ["segment", "bundle"]).groupBy("segment", "bundle")
        theirs = owned.where(F.col("owner") == owner).groupBy("segment", "bundle")
        state = frames.saved(carried.cogroup(theirs).applyInPandas(_adding(owner, n, total, best), held), "bundles")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                doc = np.frombuffer(r.doc, dtype=np.uint32)
                yield pd.DataFrame({"bundle": r.bundle, "place": np.frombuffer(r.place, dtype=np.int32), "key": [r.keys[i] for i in doc], "score": np.frombuffer(r.score, dtype=np.int64)})

    schema = T.StructType([T.StructField("bundle", T.IntegerType()), T.StructField("place", T.IntegerType()), T.StructField("key", docs.schema["key"].dataType), T.StructField("score", T.LongType())])
    found = state.join(lengths.select("segment", "keys"), "segment").mapInPandas(spread, schema)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("bundle", "place").orderBy(F.desc("score"), "key"))).where(F.col("rank") <= best)
    return ranked.join(names.select("bundle", "place", "item"), ["bundle", "place"]).select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _sizes(lengths: pd.Series) -> pd.DataFrame:
    """Documents with terms, and all their terms, of some segments."""
    each = [np.frombuffer(c, dtype=np.uint32) for c in lengths]
    return pd.DataFrame({"n": [int(np.count_nonzero(e)) for e in each], "total": [int(e.sum(dtype=np.int64)) for e in each]})


def _adding(owner: int, n: int, total: int, best: int):
    """The function by which an owner adds its terms' contributions to the scores that a bundle has gathered in a segment."""

    def add(key: tuple, carried: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if not len(carried):
            return pd.DataFrame(columns=["segment", "bundle", "place", "doc", "score"])
        own = carried.iloc[0]
        after = {r["place"]: r["after"][owner] for r in own["rest"]}
        length = np.frombuffer(own["lengths"], dtype=np.uint32).astype(np.int64)
        scores = np.zeros((max(after) + 1, len(length)), dtype=np.int64)
        scores[np.frombuffer(own["place"], dtype=np.int32), np.frombuffer(own["doc"], dtype=np.uint32)] = np.frombuffer(own["score"], dtype=np.int64)
        m = 50 + 50 * length * n // max(total, 1)
        for r in theirs.itertuples():
            doc, tf = np.frombuffer(r.docs, dtype=np.uint32), np.frombuffer(r.counts, dtype=np.uint32).astype(np.int64)
            gain = r.w * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
            for place in r.places:
                scores[place, doc] += gain
        kept = []
        for place, more in after.items():
            row = scores[place]
            doc = np.flatnonzero(row)
            if len(doc) > best:
                doc = doc[row[doc] + more >= np.partition(row[doc], -best)[-best]]
            if owner == OWNERS - 1:
                doc = doc[np.lexsort((doc, -row[doc]))[:best]]
            kept.append((np.full(len(doc), place, dtype=np.int32), doc.astype(np.uint32), row[doc]))
        place, doc, score = (np.concatenate(c).tobytes() for c in zip(*kept, strict=True))
        return pd.DataFrame([(*key, place, doc, score)], columns=["segment", "bundle", "place", "doc", "score"])

    return add
