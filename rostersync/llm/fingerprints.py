"""Document fingerprints that add up: a homomorphic hash of a text's lines.

Every line hashes to a wide vector of counters, and a text's fingerprint is the
sum of its lines' vectors modulo powers of two.  So the order of lines doesn't
matter, a line is inserted by adding its vector and deleted by subtracting it,
and the fingerprint of joined texts is the sum of theirs.  The first part of a
vector is a hash of the whole line and tells texts apart; the rest counts the
hash bits of the line's short runs of words, so that texts with common runs have
similar fingerprints.  Everything is a built-in column expression over one row:
no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = 8  # numbers that hash whole lines, each modulo 2**32
SEEDS = 2  # hashes of each run of words; each fills 32 numbers, which count two of its bits modulo 2**32
_LOW = 0xFFFFFFFF
_TWO_BITS = 0x0000000100000001
# Up to six words of a line; words are cut at 24 characters, so that text without blanks is cut too.
_RUN = r"(?:\S{1,24}[^\S\n]*){1,6}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column, term: Callable[[Column], Column], kind: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, x: total + term(x))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of 73 numbers.

    Texts of the same lines, each as many times, have equal fingerprints;
    others differ but for chance.  A null text counts as an empty one, which
    is a text of one empty line.  The hash withstands chance, not forgery.
    """
    def whole(lines: Column) -> Column:
        return F.array(*[_sum(lines, lambda line: F.xxhash64(F.lit(~seed), line).bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW))
                         for seed in range(WHOLE)])

    def counts(runs: Column) -> Column:
        hashed = [_with(F.transform(runs, lambda run: F.xxhash64(F.lit(seed), F.rtrim(run))), lambda hashes: F.array(
            *[_sum(hashes, lambda h: F.shiftright(h, bit).bitwiseAND(F.lit(_TWO_BITS))) for bit in range(32)])) for seed in range(SEEDS)]
        return F.concat(F.array(F.size(runs).cast("bigint")), *hashed)
    text = F.coalesce(text, F.lit(""))
    return F.concat(_with(F.split(text, "\n", -1), whole), _with(F.regexp_extract_all(text, F.lit(_RUN), F.lit(0)), counts))


def _halves(a: Column, b: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of the low and of the high 32 bits of each pair of numbers, modulo 2**32."""
    def joined(x: Column, y: Column) -> Column:
        low = join(x.bitwiseAND(F.lit(_LOW)), y.bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW))
        high = join(F.shiftrightunsigned(x, 32), F.shiftrightunsigned(y, 32)).bitwiseAND(F.lit(_LOW))
        return F.shiftleft(high, 32).bitwiseOR(low)
    return F.zip_with(a, b, joined)


def insert_lines(fingerprints: Column, lines: Column) -> Column:
    """The fingerprint after adding lines, given by their own fingerprint, to a text."""
    return _halves(fingerprints, lines, lambda x, y: x + y)


def delete_lines(fingerprints: Column, lines: Column) -> Column:
    """The fingerprint after taking lines, given by their own fingerprint, out of a text that has them."""
    return _halves(fingerprints, lines, lambda x, y: x - y)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1: the estimated cosine of their counts of runs.

    1 for equal fingerprints.  The estimate is off by 0.09 on average where
    nothing is shared, less the more is.  Null if a fingerprint is.
    """
    lanes = 64 * SEEDS

    def total(x: Column) -> Column:
        return x[WHOLE].cast("double")

    def product(x: Column, y: Column) -> Column:
        """The scalar product of the counters, each read as ones less zeros."""
        pairs = F.slice(F.arrays_zip(x.alias("x"), y.alias("y")), WHOLE + 2, 32 * SEEDS)

        def both(of: Callable[[Column], Column]) -> Column:
            def signed(pair: Column, name: str, n: Column) -> Column:
                return 2 * of(pair[name]).cast("double") - n
            return _sum(pairs, lambda p: signed(p, "x", total(x)) * signed(p, "y", total(y)), "double")
        return both(lambda v: v.bitwiseAND(F.lit(_LOW))) + both(lambda v: F.shiftrightunsigned(v, 32))
    size = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.when(size > 0, F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), product(a, b) / size))).otherwise(0.0))


def as_text(fingerprints: Column) -> Column:
    """A fingerprint as text: its numbers in hexadecimal digits, with blanks between."""
    return F.array_join(F.transform(fingerprints, lambda x: F.lower(F.hex(x))), " ")
