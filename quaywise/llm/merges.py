"""Byte-pair merging, and the way byte-level vocabularies cut a text before it."""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable

import regex

#: The split pattern of the byte-level vocabularies; White_Space is what their libraries take for \s.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
)
#: The same pattern for ASCII texts, which the plainer library splits in half the time.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
SHORT = 48


def pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded each by itself."""
    return (ASCII_PIECES if text.isascii() else PIECES).findall(text)


def merge(piece: bytes, rank: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """Join neighbouring symbols of ``piece``, lowest rank first and leftmost among equals, until none can be joined."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    if len(parts) > SHORT:
        return _merge_long(parts, rank)
    ranks = [rank(a, b) for a, b in zip(parts, parts[1:], strict=False)]
    while True:
        best, at = None, -1
        for i, r in enumerate(ranks):
            if r is not None and (best is None or r < best):
                best, at = r, i
        if best is None:
            return parts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del ranks[at]
        if at:
            ranks[at - 1] = rank(parts[at - 1], parts[at])
        if at < len(ranks):
            ranks[at] = rank(parts[at], parts[at + 1])


def _merge_long(parts: list[bytes], rank: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """The same with a heap and a linked list, so that a piece of n bytes takes n log n steps."""
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank(parts[i], parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j >= n or parts[i] is not left or parts[j] is not right:
            continue
        parts[i], parts[j] = left + right, b""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < n and (r := rank(parts[a], parts[b])) is not None:
                heapq.heappush(heap, (r, a, parts[a], parts[b]))
    return [p for p in parts if p]
