"""Document fingerprints by one-permutation MinHash.

A text is its set of five-word shingles. Each shingle is hashed once: the upper bits
of the hash name a bin, and every bin keeps its smallest hash. A bin that stays empty
takes over what another one holds: each has an order of its own in which it asks the
others, so that texts with alike shingles fill their gaps alike (optimal
densification). Of each bin only the lowest bits are stored, packed into long numbers.
The share of bins in which two fingerprints agree, less what unlike texts agree in by
chance, estimates the Jaccard similarity of the texts.

All of it is column expressions; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames

WORDS = 5
#: Bins per text, and bits stored of each.
BIN_BITS, BITS = 7, 8
BINS, PER_LONG = 1 << BIN_BITS, 64 // BITS
#: How far each empty bin goes on from one bin it asks to the next: odd, so that it comes round to all of them.
STEPS = [(i * 0x9E3779B1 >> 16) % BINS | 1 for i in range(BINS)]
#: Bins that are asked one after the other before all full ones are looked through.
ASKED = 4
LOWEST_OF_EACH = int("1".rjust(BITS, "0") * PER_LONG, 2)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of a whole text's shingles; a shorter text is one shingle, a text without words has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WORDS)
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) >= WORDS, F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)]))).otherwise(whole)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def _bin(value: Column) -> Column:
    """The bin of a hash, in the order of signed numbers."""
    return (F.shiftright(value, 64 - BIN_BITS) + BINS // 2).cast("int")


def _held(smallest: Column) -> Column:
    """All bins in order with the low bits they hold, null in empty ones."""
    nothing = lambda n: F.array_repeat(F.lit(None).cast("bigint"), n)
    before = lambda i: F.when(i > 0, _bin(F.get(smallest, i - 1))).otherwise(-1)
    full = F.transform(smallest, lambda x, i: F.concat(nothing(_bin(x) - before(i) - 1), F.array(x.bitwiseAND((1 << BITS) - 1))))
    return F.concat(F.flatten(full), nothing(BINS - 1 - _bin(F.element_at(smallest, -1))))


def _filled(smallest: Column, held: Column) -> Column:
    """Give each empty bin what the first full one holds that it comes to."""
    numbers = F.array(*[F.array(F.lit(s), F.lit(pow(s, -1, BINS))) for s in STEPS])

    def borrowed(i: Column, step: Column) -> Column:
        soon = F.transform(F.sequence(F.lit(1), F.lit(ASKED)), lambda k: F.get(held, (i + k * F.get(step, F.lit(0))).bitwiseAND(BINS - 1)))
        turn = lambda x: ((_bin(x) - i) * F.get(step, F.lit(1))).bitwiseAND(BINS - 1)
        first = F.array_min(F.transform(smallest, lambda x: F.struct(turn(x).alias("turn"), x.bitwiseAND((1 << BITS) - 1).alias("low"))))
        return F.coalesce(F.get(F.filter(soon, lambda v: v.isNotNull()), F.lit(0)), first["low"])

    return _let(numbers, lambda steps: F.transform(held, lambda v, i: F.coalesce(v, _let(F.get(steps, i), lambda step: borrowed(i, step)))))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a whole text, as an array of long numbers; empty if it has no words."""

    def packed(bins: Column) -> Column:
        one = lambda k: F.aggregate(F.slice(bins, k * PER_LONG + 1, PER_LONG), F.lit(0).cast("bigint"), lambda sum_, v: F.shiftleft(sum_, BITS).bitwiseOR(v))
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), one)

    first_of_bin = lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1))))
    of_smallest = lambda m: _let(_let(_held(m), lambda held: _filled(m, held)), packed)
    of_hashes = lambda s: F.when(F.size(s) > 0, _let(first_of_bin(s), of_smallest)).otherwise(F.array().cast("array<bigint>"))
    return _let(F.sort_array(shingles(text)), of_hashes)


def as_text(packed: Column) -> Column:
    """A packed fingerprint in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda n: F.lpad(F.hex(n), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two texts from their packed fingerprints, 0 to 1; two texts without words are alike."""

    def differing(x: Column) -> Column:
        any_bit = x
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(any_bit.bitwiseAND(F.lit(LOWEST_OF_EACH)))

    differ = sum((differing(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(BINS // PER_LONG)), F.lit(0))
    chance = 2.0**-BITS
    found = F.greatest(F.lit(0.0), (1 - differ / BINS - chance) / (1 - chance))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), found).otherwise((F.size(a) == F.size(b)).cast("double"))


def with_fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the packed fingerprint of each whole text.

    A null text counts as empty and has an empty fingerprint; very long texts are hashed whole; equal texts, repeated rows
    too, have equal fingerprints; a column already named ``out`` is replaced.
    """
    added = df.withColumn(tmp := frames.spare(df, "_fingerprint"), fingerprint(F.col(frames.quoted(text))))
    return frames.replaced(added, out).withColumnRenamed(tmp, out)
