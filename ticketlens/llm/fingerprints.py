"""Document fingerprints: one-permutation MinHash with optimal densification, packed to low-order bits.

Every run of five words (a shingle) is hashed once.  The high bits of the hash
choose one of ``BINS`` bins and the smallest hash of each bin is kept.  An empty
bin borrows from another bin that a fixed random probe order, the same for all
documents, reaches first.  Only the low ``BITS`` bits of each kept value are
stored; the likeness of two fingerprints is their share of equal bins, corrected
for the chance that unequal values agree in those bits.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
BITS = 8
SHINGLE_WORDS = 5
#: Random probes for a donor before an empty bin takes the closest full bin in its own random order.
PROBES = 10

_BIN_SHIFT = 64 - (BINS.bit_length() - 1)
_HEX = [f"{value:0{BITS // 4}x}" for value in range(1 << BITS)]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """One hash for each run of ``words`` words; a shorter text has one shingle, an empty or null text the empty one."""
    spaced = F.coalesce(text, F.lit(""))
    for space in "\n\r\t":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    split = F.split(spaced, " ")
    return _with(split, lambda parts: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(parts) - words, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(parts, i + j) for j in range(words)])))


def _bin(value: Column) -> Column:
    return F.shiftright(value, _BIN_SHIFT)


def _last_of_bin(number: int) -> int:
    """The largest hash of a bin, which marks the bin as empty."""
    return ((number + 1) << _BIN_SHIFT) - 1


def lowest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin in bin order, null where the bin is empty.

    A marker with the largest value of each bin is sorted in with the hashes,
    so the first element of every bin exists and stands in its place.
    """
    half = BINS // 2
    marks = F.array(*[F.lit(_last_of_bin(b)).cast("long") for b in range(-half, half)])
    ordered = F.sort_array(F.concat(hashes, marks))
    return _with(ordered, lambda values: F.transform(
        F.filter(values, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(values, i - 1)))),
        lambda v: F.when(v.bitwiseOR(F.lit((1 << _BIN_SHIFT) - 1)) != v, v)))


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, though the body uses it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def densified(lowest: Column) -> Column:
    """Fill each empty bin from the first full bin in its own fixed random order."""

    def probe(filled: Column, attempt: Column, source: Column) -> Column:
        return F.transform(filled, lambda v, i: F.coalesce(v, F.get(source, F.pmod(F.xxhash64(i, attempt), F.lit(BINS)).cast("int"))))

    def closest(full: Column, i: Column) -> Column:
        return F.array_min(F.transform(full, lambda f: F.struct(F.xxhash64(i, f["bin"]).alias("r"), f["v"].alias("v"))))["v"]

    def fill(source: Column) -> Column:
        probed = F.aggregate(F.sequence(F.lit(1), F.lit(PROBES)), source, lambda acc, t: probe(acc, t, source))
        full = F.filter(F.transform(source, lambda v, j: F.struct(j.alias("bin"), v.alias("v"))), lambda f: f["v"].isNotNull())
        rest = _with(full, lambda known: F.transform(probed, lambda v, i: F.coalesce(v, closest(known, i))))
        return F.when(F.exists(source, lambda v: v.isNull()), rest).otherwise(source)

    return _with(lowest, fill)


def packed_bins(text: Column) -> Column:
    """The fingerprint as an array of the low-order bits of each bin."""
    return F.transform(densified(lowest_per_bin(shingle_hashes(text))), lambda v: v.bitwiseAND(F.lit((1 << BITS) - 1)).cast("short"))


def as_hex(bins: Column) -> Column:
    """The fingerprint as a lower-case hexadecimal string."""
    digits = F.array(*[F.lit(h) for h in _HEX])
    return F.array_join(F.transform(bins, lambda v: F.get(digits, v.cast("int"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles (Jaccard) from two fingerprints, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.lit(float(BINS))
    chance = 1.0 / (1 << BITS)
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
