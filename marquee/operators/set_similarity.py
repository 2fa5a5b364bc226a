"""Similarity self-join of word sets by Jaccard similarity, with partition signatures.

Finds every pair of distinct sets with |A∩B| / |A∪B| >= threshold, exactly. If the smaller
set has n words, the two differ in at most n * (1 - threshold) / threshold words. The words
are dealt by their hash into parts, more than half as many as that, so in at least one part
the sets differ in one word or none. There the whole part of one set is a part of the
other, whole or less one word, and this is what the join matches before the exact
similarity is computed. Titles of a few words form a single part: only sets that differ in
one word meet, however common their words are and however many titles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_count(smaller: Column, threshold: float) -> Column:
    """Into how many parts two sets are dealt when the smaller one has ``smaller`` words.

    Counts above 8 are rounded up to three binary digits, so a long set takes part in few of them.
    """
    least = F.floor(smaller * F.lit((1 - threshold) / threshold / 2) + F.lit(1e-9)) + 1
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(least)) - 2, F.lit(0)))
    return (F.ceil(least / unit) * unit).cast("int")


def _parts(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set's parts for every size that its partner may have: id, n, count, part, the
    hashes of the part's words, and ``whole``, which combines them in any order."""
    n = F.size("words")
    smaller = F.sequence(F.ceil(n * F.lit(threshold) - F.lit(1e-9)).cast("int"), n)
    counts = F.array_distinct(F.transform(smaller, lambda size: part_count(size, threshold)))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    dealt = (
        sets.select("id", n.alias("n"), hashes.alias("hashes"), F.explode(counts).alias("count"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("part"))
        .withColumn("hashes", F.filter("hashes", lambda h: F.pmod(h, F.col("count")) == F.col("part")))
    )
    return dealt.withColumn("whole", F.aggregate("hashes", F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h)))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ids of distinct ``words`` arrays with similarity >= ``threshold``.

    ``sets`` holds one row per distinct set: ``id`` and ``words`` (distinct items).
    Returns (a, b, similarity) with a < b.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    parts = _parts(sets, threshold)
    # A set so short that one word less is too many only matches with all its words.
    lessened = F.when(F.col("n") - 1 >= F.col("n") * F.lit(threshold) - F.lit(1e-9), F.col("hashes"))
    less_one = F.transform(F.coalesce(lessened, F.array().cast("array<bigint>")), lambda h: F.col("whole").bitwiseXOR(h))
    left = parts.select(F.col("id").alias("x"), F.col("n").alias("n_x"), F.xxhash64("count", "part", "whole").alias("key"))
    right = parts.select(
        F.col("id").alias("y"), F.col("n").alias("n_y"), "count", "part", F.explode(F.array_append(less_one, F.col("whole"))).alias("held")
    ).select("y", "n_y", F.xxhash64("count", "part", "held").alias("key"))
    near = (F.least("n_x", "n_y") >= F.greatest("n_x", "n_y") * F.lit(threshold) - F.lit(1e-9)) & (F.col("x") != F.col("y"))
    candidates = left.join(right, "key").where(near).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    words_a, words_b = (sets.select(F.col("id").alias(side), F.col("words").alias(f"words_{side}")) for side in "ab")
    inter = F.size(F.array_intersect("words_a", "words_b"))
    union = F.size(F.array_union("words_a", "words_b"))
    return (
        candidates.join(words_a, "a")
        .join(words_b, "b")
        .select("a", "b", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold - 1e-12))
    )
