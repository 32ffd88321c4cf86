"""Shuffle rows uniformly into shards of exact sizes.

How many rows of each block of the input go to each shard is drawn first: a
random matrix whose row sums are the blocks' sizes and whose column sums are the
shards' sizes, distributed as under a uniform shuffle (multivariate
hypergeometric). Each block then permutes its rows and deals them out by its line
of the matrix, and each shard permutes what it gets. So every row's place is known
before any row moves, and the rows move once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import lgamma, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames

#: Rows of a file that are permuted together; a task holds one such permutation.
BLOCK_ROWS = 1 << 20
#: Blocks are drawn for in so many groups: the driver draws for groups, tasks for the blocks in them.
GROUPS = 256


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` from an urn, also for urns beyond numpy's limit of 10^9."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    if not good or not bad or not draws:
        return min(good, draws)
    # Ratio of uniforms under the density's log, as for smaller urns.
    n, low, high = good + bad, max(0, draws - bad), min(good, draws)
    mean, log = draws * good / n, lambda k: -lgamma(k + 1) - lgamma(good - k + 1) - lgamma(draws - k + 1) - lgamma(bad - draws + k + 1)
    width = 2 * sqrt(2 / np.e) * sqrt(mean * bad / n * (n - draws) / (n - 1) + 0.5) + 3 - 2 * sqrt(3 / np.e)
    top = log((draws + 1) * (good + 1) // (n + 2))
    while True:
        u, v = 1 - rng.random(), rng.random()
        k = int(np.floor(mean + 0.5 + width * (v - 0.5) / u))
        if low <= k <= high and 2 * np.log(u) <= log(k) - top:
            return k


def matrix(rng: np.random.Generator, rows: list[int], columns: list[int]) -> np.ndarray:
    """Counts with these row and column sums (both of one total), as a uniform shuffle would give them."""
    left, out = list(columns), np.zeros((len(rows), len(columns)), dtype=np.int64)
    for i, draws in enumerate(rows):
        rest = sum(left)
        for j, free in enumerate(left):
            rest -= free
            out[i, j] = taken = hypergeometric(rng, free, rest, draws)
            left[j] -= taken
            draws -= taken
    return out


def permuted(at: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size), computed for single places: a Feistel network, repeated while it leaves the range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, 6, dtype=np.uint64) | np.uint64(1)
    out, todo = at.astype(np.uint64), np.arange(len(at))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right + k) * k
            mixed ^= mixed >> np.uint64(29)
            left, right = right, left ^ ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - half))
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


@lru_cache(maxsize=4)
def _order(key: int, size: int) -> np.ndarray:
    return np.random.default_rng(key).permutation(size)


def shuffled(df: DataFrame, shards: int, seed: int = 0, stored: bool = False) -> DataFrame:
    """All rows of ``df`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Shard sizes differ by one row at most. Rows are dealt to Spark's partitions in the order of shard and slot, and
    sorted there, so that writing the result gives shuffled files. ``stored`` says that ``df`` is a plain reading of
    whole Parquet files, whose row numbers then serve as they are; any other frame is stored first. The same files and
    ``seed`` give the same shuffle. Nulls and repeated rows are rows like others; an empty table gives an empty one;
    columns already named shard or slot are replaced.
    """
    df = df if stored else frames.saved(df, "shuffle-input")
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    block = [F.xxhash64(path).alias("_file"), F.floor(row / BLOCK_ROWS).alias("_chunk")]
    blocks = df.select(*block).groupBy("_file", "_chunk").agg(F.count("*").alias("_rows"))
    blocks = frames.saved(blocks.withColumn("_group", F.pmod(F.xxhash64("_file", "_chunk"), F.lit(GROUPS))), "shuffle-blocks")
    groups = sorted((r[0], r[1]) for r in blocks.groupBy("_group").agg(F.sum("_rows")).collect())
    total = sum(n for _, n in groups)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    drawn = matrix(np.random.default_rng([seed, 1]), [n for _, n in groups], sizes)
    before = np.cumsum(drawn, axis=0) - drawn
    lines = {g: (drawn[i].tolist(), before[i].tolist()) for i, (g, _) in enumerate(groups)}

    def deal(own: pd.DataFrame) -> pd.DataFrame:
        """Each block's line of the matrix, summed up, and where its rows begin among those that each shard gets."""
        own = own.sort_values(["_file", "_chunk"])
        group = int(own["_group"].iloc[0])
        columns, start = lines[group]
        counts = matrix(np.random.default_rng([seed, 2, group]), own["_rows"].tolist(), columns)
        first = np.cumsum(counts, axis=0) - counts + np.array(start)
        return own[["_file", "_chunk", "_rows"]].assign(_upto=list(np.cumsum(counts, axis=1)), _first=list(first))

    dealt = blocks.groupBy("_group").applyInPandas(deal, "_file bigint, _chunk bigint, _rows bigint, _upto array<bigint>, _first array<bigint>")
    dealt = frames.saved(dealt, "shuffle-matrix")  # a line per block: Spark broadcasts it while it is small

    @F.pandas_udf("shard int, slot bigint")
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            shard, slot = np.zeros(len(rows), dtype=np.int32), np.zeros(len(rows), dtype=np.int64)
            for (file, chunk), at in rows.groupby(["_file", "_chunk"]).indices.items():
                one = rows.iloc[at[0]]
                upto = np.asarray(one["_upto"])
                local = _order(hash((seed, int(file), int(chunk))) & (1 << 62) - 1, int(one["_rows"]))[rows["_row"].to_numpy()[at]]
                shard[at] = to = np.searchsorted(upto, local, side="right")
                slot[at] = np.asarray(one["_first"])[to] + local - np.concatenate([[0], upto])[to]
            for s in np.unique(shard) if len(rows) else []:
                own = shard == s
                slot[own] = permuted(slot[own], sizes[s], seed * shards + int(s))
            yield pd.DataFrame({"shard": shard, "slot": slot})

    whole = F.struct(*[F.col(frames.quoted(c)) for c in df.columns]).alias("_doc")
    rows = df.select(whole, *block, F.pmod(row, F.lit(BLOCK_ROWS)).alias("_row")).join(dealt, ["_file", "_chunk"])
    rows = rows.select("_doc", place(F.struct("_file", "_chunk", "_rows", "_row", "_upto", "_first")).alias("_to"))
    starts = F.array([F.lit(int(x)) for x in np.cumsum([0, *sizes])])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor((starts[F.col("_to.shard")] + F.col("_to.slot")).cast("double") * parts / max(1, total)).cast("int")
    moved = rows.repartitionById(parts, F.least(part, F.lit(parts - 1))).sortWithinPartitions("_to.shard", "_to.slot")
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    return moved.select(*[F.col("_doc")[c].alias(c) for c in names], "_to.shard", "_to.slot")
