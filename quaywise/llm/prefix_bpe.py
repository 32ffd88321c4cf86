"""Byte-level BPE by prefix dynamic programming.

For each prefix of a piece exactly one vocabulary token can end its encoding.
Storing that last token per prefix gives the encoding of every prefix at once:
following the last tokens backwards spells the ids. Appended bytes only add
entries, and an edit leaves all entries before it as they are. A token may
follow another if merging the two side by side leaves both whole.
"""

from __future__ import annotations

import base64
import struct
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames
from quaywise.llm.merges import PIECES, merge, pieces

#: Bytes of encoded pieces that a task remembers before it starts to forget, and verdicts on token pairs.
REMEMBERED, VERDICTS = 24 << 20, 100_000
#: About what a remembered piece takes besides its own characters.
ENTRY = 200
#: Texts that are handed back at once, however many arrive together.
AT_ONCE = 256


@dataclass(frozen=True)
class Vocabulary:
    """A rank file, and how its tokens came about: the ids of each one's two parts in its last merge.

    Single bytes have no parts (-1); tokens that their own bytes do not merge into never stand in a text (-2).
    """

    rank_file: bytes
    parts: np.ndarray

    @property
    def tokens(self) -> dict[int, bytes]:
        return token_bytes(self.rank_file)


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """Take every token apart once, where the job is started, so that tasks need not."""
    tokens = token_bytes(rank_file)
    ids = {token: i for i, token in tokens.items()}
    found = np.full((max(ids.values()) + 1, 2), -2, dtype=np.int32)
    for token, i in ids.items():
        parts = merge(token, lambda a, b, token=token: None if a + b == token else ids.get(a + b))
        if len(parts) <= 2:
            found[i] = [ids[p] for p in parts] if len(parts) == 2 else -1
    return Vocabulary(rank_file, found)


class PrefixEncoder(dict):
    """Maps a piece of text to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, known: Vocabulary):
        super().__init__()
        self.tokens = known.tokens
        self.ids = {token: i for i, token in self.tokens.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        #: Finds all tokens inside a piece, by their ends and then from the longest to the shortest.
        self.inside = ahocorasick.Automaton()
        for i, (left, right) in enumerate(known.parts.tolist()):
            if left >= 0:
                self.parts[i] = (left, right)
            if left != -2:
                self.inside.add_word(self.tokens[i].decode("latin-1"), (i, len(self.tokens[i])))
        self.inside.make_automaton()
        #: What was remembered before the last clearing, and the bytes left until the next one.
        self.older: dict[str, bytes] = {}
        self.room = REMEMBERED
        #: Whether the token in the upper bits can directly be followed by the one in the lower bits.
        self.beside: dict[int, bool] = {}

    def fits(self, both: int) -> bool:
        """Whether two tokens can stand side by side in an encoding: merged together, they stay as they are.

        The merges that made them are undone, latest first. At each step the two symbols at the border must not have had
        an earlier merge with each other than the one that took either of them away.
        """
        if len(self.beside) > VERDICTS:
            self.beside.clear()
        a, b = both >> 32, both & 0xFFFFFFFF
        tokens, ids, parts = self.tokens, self.ids, self.parts
        until, fit = len(ids), True
        while fit:
            joined = ids.get(tokens[a] + tokens[b])
            if joined is not None and joined < until:
                fit = False
            elif a in parts and (a > b or b not in parts):
                until, a = a, parts[a][1]
            elif b in parts:  # among equal merges the left one comes first, so here the border's would
                until, b = b + 1, parts[b][0]
            else:
                break
        self.beside[both] = fit
        return fit

    def last_tokens(self, piece: bytes) -> list[int]:
        """The last token of every prefix of ``piece``: the one that may follow the encoding of what lies before it."""
        last, done, beside = [], 0, self.beside.get
        for end, (token, size) in self.inside.iter(piece.decode("latin-1")):
            if end < done:
                continue
            if size <= end:
                both = last[end - size] << 32 | token
                fits = beside(both)
                if not (self.fits(both) if fits is None else fits):
                    continue
            last.append(token)
            done += 1
        if done < len(piece):
            raise ValueError("the vocabulary lacks single bytes")
        return last

    def spell(self, last: list[int]) -> list[int]:
        """The ids of a piece, read off its last tokens from the end."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return ids[::-1]

    def piece_ids(self, piece: bytes) -> list[int]:
        known = self.ids.get(piece)  # a piece that is a token is taken as it is
        return [known] if known is not None else self.spell(self.last_tokens(piece))

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = struct.pack(f"<{len(ids := self.piece_ids(piece.encode('utf-8')))}I", *ids)
        if len(piece) < 100:
            self.room -= ENTRY + len(packed)
            if self.room < 0:
                self.older, self.room = dict(self), REMEMBERED
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, pieces(text)))


class EditableText:
    """An encoded text that can grow or change; only pieces that the change can reach are encoded again."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.pieces: list[bytes] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return memoryview(b"".join(self.pieces)).cast("I").tolist()

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``.

        A piece depends on its own characters and the two after it, so pieces that end two before ``start`` stay, and
        once a new piece begins where an old one did behind the edit, all later pieces stay too.
        """
        first = max(0, bisect_right(self.starts, start - 2) - 1)
        shift = len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        begin = self.starts[first] if self.starts else 0
        old = {s + shift: i for i, s in enumerate(self.starts) if s >= stop and i > first}
        starts, pieces, rest = [], [], len(self.starts)
        for found in PIECES.finditer(self.text, begin):
            if found.start() >= start + len(new) and found.start() in old:
                rest = old[found.start()]
                break
            starts.append(found.start())
            pieces.append(self.encoder[found[0]])
        self.starts[first:] = starts + [s + shift for s in self.starts[rest:]]
        self.pieces[first:] = pieces + self.pieces[rest:]


def token_bytes(rank_file: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}


def decoded(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def with_token_ids(df: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids", back: str = "decoded") -> DataFrame:
    """Add each whole text's token ids, and the bytes that these ids decode to.

    ``out`` holds the ids as little-endian unsigned 32-bit integers, ``back`` what is decoded from them. ``rank_file``
    is a byte-level BPE rank file, read where the job is started and sent to the tasks (about 1 MB, whatever the
    corpus); a task forgets the vocabulary when it ends. A null or empty text has no ids; very long texts are encoded
    whole; repeated rows each get their ids; columns already named ``out`` or ``back`` are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary(Path(rank_file).read_bytes()))

    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PrefixEncoder(shared.value)
        for texts in batches:
            for start in range(0, len(texts), AT_ONCE):
                ids = [encoder.encode(t) if t else b"" for t in texts.iloc[start : start + AT_ONCE]]
                yield pd.DataFrame({"ids": ids, "decoded": [decoded(i, encoder.tokens) for i in ids]}, dtype="object")

    added = df.withColumn(tmp := frames.spare(df, "_coded"), code(F.col(frames.quoted(text))))
    rest = frames.replaced(added, out, back)
    return rest.select("*", F.col(tmp)["ids"].alias(out), F.col(tmp)["decoded"].alias(back)).drop(tmp)
