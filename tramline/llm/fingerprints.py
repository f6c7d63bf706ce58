"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs; any other weighted terms will do as well.  For each of 64 samples a
term draws two gamma values and a shift by hash.  From these and its weight follow a level, at most the weight, and a score that is
exponential with the weight as its rate.  The term of the lowest score is the sample, so terms are drawn as often as
their weights say.  Two bags draw the same sample with a probability equal to their generalised Jaccard similarity,
sum(min(weights)) / sum(max(weights)).

The lowest score of a bag lies near 1 / total weight.  Scores that must exceed 30 times that are dropped before any logarithm is
taken; that a sample has no lower one has a chance of exp(-30), less than that two words have equal hashes.

Equal bags have equal fingerprints.  A null text is an empty text; its fingerprint is empty, equal to that of another empty
text and unlike all others.  Terms whose weight is null, not positive or not finite take no part.  Everything here is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
REACH = 30.0


def add_words(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add a text's words as weighted terms: an array of structs (term: hash of the word, weight: how often it occurs)."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+"), "")
    # The columns are added one by one, so that each array is made once and not again for each of its elements.
    rows = texts.withColumn("_hashes", F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
    last = F.filter(F.sequence(F.lit(0), F.size("_hashes")), lambda i: F.get("_hashes", i) != F.coalesce(F.get("_hashes", i + 1), F.bitwise_not(F.get("_hashes", i))))
    rows = rows.withColumn("_last", last)

    def weighted(at: Column, number: Column) -> Column:
        before = F.when(number == 0, -1).otherwise(F.get("_last", number - 1))
        return F.struct(F.get("_hashes", at).alias("term"), (at - before).cast("double").alias("weight"))

    return rows.withColumn(name, F.transform("_last", weighted)).drop("_hashes", "_last")


def uniform(hashed: Column, shift: int, bits: int) -> Column:
    """A number between 0 and 1, both excluded, from some bits of a hash."""
    return (F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit((1 << bits) - 1)) + 0.5) * 2.0**-bits


def sign(bags: DataFrame, by: list[str], terms: str, name: str) -> DataFrame:
    """Columns ``by`` and the signature of each bag of weighted ``terms``: an array of one integer for each sample, or an empty one.

    ``by`` tells bags apart; rows equal in these columns must have equal bags and give one row.  Nothing is shuffled if the rows are
    already partitioned by some of these columns; else 64 numbers a bag are.  Every draw carries these columns, so they should be few and short.
    """
    valid = F.filter(terms, lambda t: (t["weight"] > 0) & (t["weight"] < float("inf")))
    rows = bags.select(*by, valid.alias("_terms"))
    rows = rows.withColumn("_total", F.aggregate("_terms", F.lit(0.0), lambda total, t: total + t["weight"]))
    rows = rows.select(*by, "_total", F.explode_outer("_terms").alias("_term"))
    weight = F.col("_term.weight")
    rows = rows.select(*by, F.col("_term.term").alias("_term"), F.log(weight).alias("_log"), (REACH * weight / F.nullif("_total", F.lit(0.0))).alias("_reach"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1))).alias("_sample"))

    one, other = F.xxhash64("_term", "_sample"), F.xxhash64("_sample", "_term")
    # A gamma value of shape 2 is minus the logarithm of a product of two uniform numbers.
    first, second, shift = uniform(one, 32, 32) * uniform(one, 0, 32), uniform(other, 44, 20) * uniform(other, 24, 20), uniform(other, 0, 24)
    # The score is second gamma * first product ** power / weight.  The power is 1 - shift for a weight of 1, and at most 1 for others.
    # Without logarithms, -log(x) is at least 2 * (1 - x) / (1 + x), and x ** power at least x / (x + power * (1 - x)).
    power = F.when(F.col("_log") == 0, 1 - shift).otherwise(1.0)
    near = 2 * (1 - second) * first <= F.col("_reach") * (1 + second) * (first + power * (1 - first))
    rows = rows.where(F.col("_term").isNull() | near)
    level = F.floor(shift - F.col("_log") / F.log(first)) - shift
    score = F.log(-F.log(second)) + F.log(first) * (level + 1)
    lowest = rows.groupBy(*by, "_sample").agg(F.min(score).alias("_lowest"))
    # Term and level alone decide the score, so its hash stands for them.
    drawn = F.col("_sample") * 0x10000 + F.xxhash64("_lowest").bitwiseAND(F.lit(0xFFFF)).cast("int")
    return lowest.groupBy(*by).agg(F.sort_array(F.collect_list(F.when(F.col("_lowest").isNotNull(), drawn))).alias(name))


def written(signature: Column) -> Column:
    """A signature as text: six hexadecimal digits for each sample; empty for null."""
    return F.array_join(F.transform(F.coalesce(signature, F.array().cast("array<int>")), lambda s: F.lpad(F.hex(s), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity: the share of equal samples; 1 for two texts without words."""
    a, b = (F.coalesce(s, F.array().cast("array<int>")) for s in (a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / SAMPLES)
