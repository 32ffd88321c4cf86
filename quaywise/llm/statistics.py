"""Statistics of whole texts for quality rules and classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

WINDOW = 8
SPACES = [0x20, *range(0x09, 0x0E)]
BLANK = " \t\n\v\f\r"
SYMBOLS = list(b"#*$%&|<>")
LETTERS, CAPITALS, DIGITS = list(range(65, 91)) + list(range(97, 123)), list(range(65, 91)), list(range(48, 58))
SENTENCE = list(b".,;:?!")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["word_length", "symbols", "dup_lines", "repeats", "new_words", "capitals", "digits", "bare_marks", "marks",
          "exclamations", "line_words", "length"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words which the text has at least twice.

    Windows are compared exactly: neighbouring ids are numbered as pairs, pairs as fours and fours as eights.
    """
    if len(words) <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    if len(seen) == len(words):
        return 0
    for step in (1, 2, 4):
        n = len(ids)
        found, ids = np.unique(ids[:-step] * n + ids[step:], return_inverse=True)
        if len(found) == len(ids):
            return 0
    often = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """Counts, and shares derived from them, of a whole text; a null text is an empty one."""
    text = text or ""
    raw = text.encode("utf-8")
    words = raw.split()
    n = len(words)
    of = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    total = lambda codes: int(of[codes].sum())
    word_chars, symbols = len(text) - total(SPACES), total(SYMBOLS)
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    letters, chars = max(1, total(LETTERS)), max(1, word_chars)
    counts = [n, word_chars, symbols, dup_lines, repeats]
    shares = [word_chars / max(1, n), symbols / chars, dup_lines / max(1, len(lines)), repeats / max(1, n),
              len(set(words)) / max(1, n) ** 0.85, total(CAPITALS) / letters, total(DIGITS) / chars,
              sum(len(w) == 1 and not w.isalnum() for w in words) / max(1, n), total(SENTENCE) / max(1, n), int(of[33]) / max(1, n),
              np.log1p(n / max(1, len(lines))), np.log1p(n)]
    return counts, shares


def measured(text: str) -> F.Column:
    """The counts and shares of each whole text of a column, as arrays in the order of COUNTS and SHARES."""

    @F.pandas_udf("counts array<bigint>, shares array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=["counts", "shares"])

    # Spark would copy the function into filters on its result, and measure each text twice.
    return of.asNondeterministic()(text)
