"""Count the tokens of texts without encoding most of them.

Most pieces of a text are vocabulary strings. A string of the vocabulary is not
always encoded as itself, because merges may cut it elsewhere first; so each one
is merged once, beforehand, and those that end as a single token form a table of
proven ones. A piece found there counts 1; only the other pieces are merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames
from quaywise.llm.merges import merge, pieces

#: Counts of merged pieces that a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes as U+0100 onwards."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PieceCounts(dict):
    """Tokens per piece: 1 for the proven strings, and the merged length of others, found when asked for."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        model, cut = tokenizer["model"], tokenizer["pre_tokenizer"]
        if model["type"] != "BPE" or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or tokenizer["normalizer"]:
            raise ValueError("only plain byte-level BPE tokenizer files can be counted")
        if any(t[k] for t in tokenizer["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take neighbouring characters are not supported")
        byte = byte_of_symbol()
        as_bytes = lambda symbols: bytes(byte[c] for c in symbols)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.added = [t["content"] for t in tokenizer["added_tokens"]]
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split = re.compile("|".join(map(re.escape, longest_first))) if self.added else None
        self.proven = {}
        for symbols in model["vocab"]:
            if symbols not in self.added and len(merge(raw := as_bytes(symbols), self.rank)) == 1:
                try:
                    self.proven[raw.decode("utf-8")] = 1
                except UnicodeDecodeError:
                    continue  # part of a character: never a whole piece
        self.update(self.proven)

    def rank(self, left: bytes, right: bytes) -> int | None:
        return self.ranks.get((left, right))

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED + len(self.proven):
            self.clear()
            self.update(self.proven)
        n = len(merge(piece.encode("utf-8"), self.rank))
        if len(piece) < 100:
            self[piece] = n
        return n

    def of(self, text: str) -> int:
        """Tokens of a whole text; a special string inside it is one token, as the library has it by default."""
        parts = self.split.split(text) if self.split else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, pieces(part))) for part in parts)


@lru_cache(maxsize=2)
def piece_counts(tokenizer_json: str) -> PieceCounts:
    """One table per worker process and tokenizer, kept between tasks."""
    return PieceCounts(json.loads(tokenizer_json))


def with_token_counts(df: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, read where the job is started
    and sent to the tasks (a few MB, whatever the corpus). A null or empty text has 0 tokens; very long texts are
    counted whole; repeated rows each get their count; a column already named ``out`` is replaced.
    """
    content = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = piece_counts(content.value)
        for texts in batches:
            yield pd.Series([counts.of(t) if t else 0 for t in texts], dtype="int64")

    source = F.col(frames.quoted(text))
    return frames.replaced(df.withColumn(tmp := frames.spare(df, "_tokens"), count(source)), out).withColumnRenamed(tmp, out)
