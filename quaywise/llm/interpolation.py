"""Language-model scores by deleted interpolation of n-gram estimates.

The probability of a word is a mix of its relative frequency after the word
before it, of its relative frequency anywhere, and of a uniform share. The weights
depend on how often the word before was seen, and are learned by expectation
maximisation on held-out texts: each different one is predicted once, from the counts
of the other texts only. Copies of a held-out text are held out with it, so that they
do not make its words look known. Scores then use the counts of all texts.

Texts are worked on in blocks of some hundred thousand words. A block asks for the corpus
counts of the n-grams it has, each once, in packed sorted arrays; buckets of hashes
add up what all blocks bring and answer each with totals in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.llm import frames

BLOCK_WORDS = 700_000
#: A bucket is added up in memory; it gets at most about so many n-grams of all blocks, however large the corpus.
BUCKET_GRAMS = 4_000_000
#: Of the learning texts, one in so many is held out for the weights.
HELD_OUT = 16
#: Contexts are classed by the doubling of their frequency; probabilities, for the weights, by half doublings.
CONTEXTS, LEVELS = 48, 90


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, first all lowest bytes and so on, which compresses well."""
    kind = np.min_scalar_type(int(numbers.max())) if len(numbers) else np.dtype(np.uint8)
    return bytes([kind.itemsize]) + numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    size = raw[0]
    planes = np.frombuffer(raw, dtype=np.uint8, offset=1).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"u{size}").ravel().astype(np.uint64)


def _grams(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of a block's words (odd) and word pairs (even), where each word is among them, and each token's pair.

    Number 0 is the end of a text, which is also what stands before the next one's first word.
    """
    n = len(words)
    pairs, pair = np.unique(np.concatenate([[0], tokens[:-1]]).astype(np.int64) * n + tokens, return_inverse=True)
    mixed = (words[pairs // n] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[pairs % n] + np.uint64(0x7F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = np.concatenate([words | np.uint64(1), (mixed ^ (mixed >> np.uint64(29))) & ~np.uint64(1)])
    order = np.argsort(keys)
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[:n], place[n:][pair]


def _blocks(docs: DataFrame) -> DataFrame:
    """Store all texts as blocks of word numbers; ``docs`` has key, text and learn (whether to learn from it)."""
    kind = docs.schema["key"].dataType
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(kind)), T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("learn", T.ArrayType(T.BooleanType())),
        T.StructField("held_out", T.BooleanType()), T.StructField("texts", T.ArrayType(T.LongType())), T.StructField("tokens", T.BinaryType()),
        T.StructField("words", T.BinaryType()), T.StructField("most_grams", T.LongType()),
    ])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        new = lambda held_out: {"keys": [], "lengths": [], "learn": [], "held_out": held_out, "texts": [], "tokens": [], "words": {b"": 0}}
        whole, open_blocks = lambda b: sum(b["lengths"]), {h: new(h) for h in (False, True)}

        def closed(b: dict) -> pd.DataFrame:
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in b["words"]], dtype=np.uint64)
            most = len(hashes) + whole(b)
            return pd.DataFrame([b | {"tokens": packed(np.concatenate(b["tokens"])), "words": hashes.tobytes(), "most_grams": most}])

        for rows in batches:
            keys = rows["key"].astype(object).where(rows["key"].notna(), None)
            for key, text, learn in zip(keys, rows["text"], rows["learn"], strict=True):
                found = (text or "").encode("utf-8").lower().split()
                digest = xxhash.xxh3_64_intdigest(b" ".join(found))
                held_out = bool(learn) and digest % HELD_OUT == 0
                b = open_blocks[held_out]
                number = b["words"]
                if held_out:
                    b["texts"].append(digest >> 1)
                b["tokens"].append(np.array([*(number.setdefault(w, len(number)) for w in found), 0], dtype=np.uint32))
                b["keys"].append(key)
                b["lengths"].append(len(found) + 1)
                b["learn"].append(bool(learn))
                if len(b["keys"]) % 64 == 0 and whole(b) >= BLOCK_WORDS:
                    yield closed(b)
                    open_blocks[held_out] = new(held_out)
        for b in open_blocks.values():
            if b["keys"]:
                yield closed(b)

    blocks = docs.select("key", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    return frames.saved(blocks.mapInPandas(gather, schema).withColumn("block", F.expr("uuid()")), "text-blocks")


def _totals(blocks: DataFrame, buckets: int) -> DataFrame:
    """Per block and bucket of keys: corpus counts of the block's n-grams; and the bucket's words and tokens.

    Held-out blocks also get the counts without held-out texts, as ``others``.
    """
    edges = np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                tokens, words = unpacked(r.tokens).astype(np.int64), np.frombuffer(r.words, dtype=np.uint64)
                keys, word, pair = _grams(tokens, words)
                learn = np.repeat(np.asarray(r.learn, dtype=float), r.lengths)
                counts = np.bincount(word[tokens], learn, len(keys)) + np.bincount(pair, learn, len(keys))
                cuts = [*np.searchsorted(keys, edges), len(keys)]
                steps = [np.diff(keys[a:b], prepend=edges[i]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                yield pd.DataFrame({"bucket": range(buckets), "block": r.block, "held_out": r.held_out, "keys": [packed(s) for s in steps],
                                    "counts": [packed(counts[a:b].astype(np.uint64)) for a, b in zip(cuts, cuts[1:], strict=False)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        start = edges[int(rows["bucket"].iloc[0])]
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) + start for k in rows["keys"]]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpacked(c) for c in rows["counts"]]).astype(float)
        sizes, held_out = [len(k) for k in keys], rows["held_out"].to_numpy(dtype=bool)
        total = np.bincount(place, counts, len(found)).astype(np.uint64)
        others = np.bincount(place, counts * np.repeat(~held_out, sizes), len(found)).astype(np.uint64)
        words = (found & np.uint64(1)).astype(bool)
        parts = np.split(place, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"bucket": rows["bucket"], "block": rows["block"], "totals": [packed(total[p]) for p in parts],
                             "others": [packed(others[p]) if h else None for p, h in zip(parts, held_out, strict=True)],
                             "n_distinct": int((total[words] > 0).sum()), "n_tokens": int(total[words].sum()),
                             "other_distinct": int((others[words] > 0).sum()), "other_tokens": int(others[words].sum())})

    asked = blocks.select("block", "held_out", "learn", "lengths", "tokens", "words")
    asked = asked.mapInPandas(ask, "bucket int, block string, held_out boolean, keys binary, counts binary")
    answer = "bucket int, block string, totals binary, others binary, n_distinct bigint, n_tokens bigint, other_distinct bigint, other_tokens bigint"
    return frames.saved(asked.groupBy("bucket").applyInPandas(add, answer), "ngram-totals")


def _different(blocks: DataFrame) -> DataFrame:
    """Per held-out block, the places of those texts that stand for all their copies."""
    texts = blocks.where("held_out").select("block", F.posexplode("texts").alias("place", "text"))
    first = texts.groupBy("text").agg(F.min(F.struct("block", "place")).alias("first"))
    return first.groupBy(F.col("first.block").alias("block")).agg(F.collect_list("first.place").alias("places"))


@dataclass
class Weights:
    """Tokens and distinct words learned from, and per context class the parts of the three estimates."""

    tokens: int
    distinct: int
    parts: np.ndarray

    def estimates(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context class, and the relative frequencies after the context and anywhere."""
        kind = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)
        return np.minimum(kind, CONTEXTS - 1), pair / np.maximum(before, 1), word / max(1, self.tokens)


def learned(cells: pd.DataFrame, distinct: int, rounds: int = 200) -> np.ndarray:
    """The parts of the estimates by expectation maximisation over held-out tokens, counted by context class and levels of the two frequencies."""
    value = lambda level: np.where(level > 0, 2.0 ** (-(level - 0.5) / 2), 0.0)
    parts = np.tile([0.6, 0.39, 0.01], (CONTEXTS, 1))
    parts[0] = [0, 0.9, 0.1]
    kind, n = cells["kind"].to_numpy(dtype=np.int64), cells["n"].to_numpy(dtype=float)
    each = np.column_stack([value(cells["after"].to_numpy()), value(cells["anywhere"].to_numpy()), np.full(len(cells), 1 / (distinct + 1))])
    for _ in range(rounds if len(cells) else 0):
        share = parts[kind] * each
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(kind, share[:, i], CONTEXTS) for i in range(3)])
        sums += 1e-3 * parts  # classes without held-out tokens stay as they are
        sums[:, 2] = np.maximum(sums[:, 2], 1e-6 * sums.sum(axis=1))
        new = sums / sums.sum(axis=1, keepdims=True)
        moved, parts = np.abs(new - parts).max(), new
        if moved < 1e-5:
            break
    return parts


def scored(docs: DataFrame, learn: F.Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text after learning from those rows for which ``learn`` holds.

    Returns key, n_tokens, n_known, train_tokens, base_score and score, one row per row of ``docs``. Tokens are runs
    of characters other than ASCII white space, with A-Z in lower case, and one end. ``base_score`` is the log10
    probability under add-one unigrams, ``score`` under the mix. Null and empty texts are one end token; repeated rows
    are learned from and scored each; with nothing to learn from, all words are equally likely.
    """
    blocks = _blocks(docs.select(F.col(frames.quoted(key)).alias("key"), F.col(frames.quoted(text)).alias("text"), learn.alias("learn")))
    grams = blocks.agg(F.sum("most_grams")).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-grams // BUCKET_GRAMS))
    totals = _totals(blocks, buckets)
    sizes = ["n_distinct", "n_tokens", "other_distinct", "other_tokens"]
    size = totals.groupBy("bucket").agg(*[F.first(n).alias(n) for n in sizes]).agg(*[F.sum(n) for n in sizes]).first()
    distinct, tokens, other_distinct, other_tokens = (int(n or 0) for n in size)
    one = lambda column: F.struct("bucket", F.col(column).alias("totals"))
    answers = lambda column: totals.where(F.col(column).isNotNull()).groupBy("block").agg(F.sort_array(F.collect_list(one(column))).alias("answers"))

    def counts(r) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own, words = unpacked(r.tokens).astype(np.int64), np.frombuffer(r.words, dtype=np.uint64)
        _, word, pair = _grams(own, words)
        total = np.concatenate([unpacked(a["totals"]) for a in r.answers]).astype(float)
        seen = total[word[own]]
        return total[pair], np.concatenate([total[word[:1]], seen[:-1]]), seen

    def held_out_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level = lambda p: np.where(p > 0, np.minimum(np.floor(-2 * np.log2(np.maximum(p, 1e-300))) + 1, LEVELS - 1), 0).astype(np.int64)
        for rows in batches:
            for r in rows.itertuples():
                once = np.zeros(len(r.lengths), dtype=bool)
                once[r.places] = True
                once = np.repeat(once, r.lengths)
                kind, after, anywhere = Weights(other_tokens, other_distinct, np.empty(0)).estimates(*(c[once] for c in counts(r)))
                cells, n = np.unique((kind * LEVELS + level(after)) * LEVELS + level(anywhere), return_counts=True)
                yield pd.DataFrame({"kind": cells // LEVELS**2, "after": cells // LEVELS % LEVELS, "anywhere": cells % LEVELS, "n": n})

    held_out = blocks.where("held_out").join(_different(blocks), "block").join(answers("others"), "block")
    cells = held_out.mapInPandas(held_out_cells, "kind bigint, after bigint, anywhere bigint, n bigint")
    parts = learned(cells.groupBy("kind", "after", "anywhere").agg(F.sum("n").alias("n")).toPandas(), other_distinct)
    weights = Weights(tokens, distinct, parts)

    def score_block(r) -> pd.DataFrame:
        pair, before, seen = counts(r)
        kind, after, anywhere = weights.estimates(pair, before, seen)
        part = weights.parts[kind]
        mix = part[:, 0] * after + part[:, 1] * anywhere + part[:, 2] / (distinct + 1)
        lengths = np.asarray(r.lengths)
        by_text = lambda x, at=np.cumsum(lengths) - lengths: np.add.reduceat(x, at)
        return pd.DataFrame({"key": list(r.keys), "n_tokens": lengths, "n_known": by_text((seen > 0).astype(np.int64)), "train_tokens": tokens,
                             "base_score": by_text(np.log10((seen + 1) / (tokens + distinct + 1))), "score": by_text(np.log10(mix))})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield from map(score_block, rows.itertuples())  # a block's arrays are gone before the next one's are made

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)] + [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
                          + [T.StructField(n, T.DoubleType()) for n in ("base_score", "score")])
    asked = blocks.select("block", "keys", "lengths", "tokens", "words")
    return asked.join(answers("totals"), "block").mapInPandas(score, schema).withColumnRenamed("key", key)
