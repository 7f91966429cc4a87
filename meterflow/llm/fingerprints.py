"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of the
fingerprint's ``SAMPLES`` coordinates, every word draws two gamma variables and
a uniform one from its hash. They round the word's weight down to a random grid
and give it an arrival time that is the earlier the heavier the word is. The
coordinate keeps the earliest word. Because all texts share the draws, two
texts keep the same word at the same grid point with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.

Everything is a SQL function, and the arrival times of a text's words are
reduced by ordinary aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import word_list

SAMPLES = 32
# Hexadecimal digits per coordinate; different words agree by chance once in 16 ** DIGITS.
DIGITS = 4


def _uniform(bits: Column, low: int, width: int) -> Column:
    """``width`` bits of a hash from bit ``low`` on, as a number between 0 and 1."""
    part = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _arrival(word: Column, log_weight: Column, sample: int) -> Column:
    """When a word of this weight arrives at one coordinate.

    The time depends on the word, the coordinate and the grid point below the
    weight alone, so it also tells which word and grid point was kept.
    """
    first = F.xxhash64(word, F.lit(sample))
    second = F.xxhash64(first)
    grid = -F.ln(_uniform(first, 0, 32) * _uniform(first, 32, 32))  # gamma of shape 2: two exponentials
    pace = -F.ln(_uniform(second, 0, 21) * _uniform(second, 21, 21))
    shift = _uniform(second, 42, 21)
    step = F.floor(log_weight / grid + shift)
    return pace * F.exp(grid * (shift - step - 1))


def fingerprints(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The fingerprint of every text: ``keys`` and fingerprint.

    ``docs`` has text and the ``keys`` columns, which tell its rows apart; of
    rows that agree in all keys only one fingerprint comes back, that of their
    words together. Equal texts have equal fingerprints. Null, empty and blank
    texts have no words and share one fingerprint that agrees with no other.
    If ``docs`` is already partitioned by some of the keys, nothing is shuffled.
    """
    words = F.sort_array(F.transform(word_list(F.col("text")), lambda w: F.xxhash64(w)))
    rows = docs.select(*keys, words.alias("words"))
    # equal words are neighbours: the place of each last one gives the word and, with the one before, its weight
    last = F.transform("words", lambda w, i: F.when(F.get("words", i + 1).eqNullSafe(w), None).otherwise(i))
    rows = rows.select(*keys, "words", F.filter(last, lambda i: i.isNotNull()).alias("last"))
    rows = rows.select(*keys, "words", "last", F.posexplode_outer("last").alias("nth", "place"))
    before = F.when(F.col("nth") > 0, F.get("last", F.col("nth") - 1)).otherwise(-1)
    rows = rows.select(*keys, F.get("words", "place").alias("word"), F.ln(F.col("place") - before).alias("log_weight"))
    earliest = [F.min(_arrival(F.col("word"), F.col("log_weight"), k)).alias(f"t{k}") for k in range(SAMPLES)]
    kept = rows.groupBy(*keys).agg(*earliest)

    def digits(time: Column) -> Column:
        return F.right(F.lpad(F.lower(F.hex(F.xxhash64(time))), 16, "0"), F.lit(DIGITS))

    print_ = F.concat(*[digits(F.col(f"t{k}")) for k in range(SAMPLES)])
    return kept.select(*keys, F.when(F.col("t0").isNull(), "-" * (SAMPLES * DIGITS)).otherwise(print_).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The estimated similarity of two texts, 0 to 1: the share of coordinates in which their fingerprints agree."""

    def part(fingerprint: Column, k: Column) -> Column:
        return F.substr(fingerprint, k * DIGITS + 1, F.lit(DIGITS))

    places = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    return F.size(F.filter(places, lambda k: part(a, k) == part(b, k))) / float(SAMPLES)
