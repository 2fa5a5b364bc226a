"""Titles whose display titles share most of their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import word_set
from marquee.operators.pairs import member_pairs
from marquee.operators.set_similarity import similar_sets
from marquee.sources.catalog import read_table


def similar_titles(titles: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs of titles (tconst_a < tconst_b) whose word sets — distinct lower-cased
    words split at white space, at least ``min_words`` of them — have a Jaccard
    similarity of at least ``threshold``, with that similarity.

    Titles with identical word sets are collapsed before the similarity join, so
    candidates are formed between distinct sets only; their titles are joined back
    afterwards, and titles sharing one set pair up with similarity 1.
    """
    t = titles.select("tconst", F.array_sort(word_set("primaryTitle")).alias("words")).where(
        F.size("words") >= min_words
    )
    # Words hold no white space, so equal digests mean equal sets.
    t = t.withColumn("id", F.unhex(F.md5(F.concat_ws(" ", "words"))))
    pairs = similar_sets(t.select("id", "words").dropDuplicates(["id"]), threshold)
    ta = t.select(F.col("tconst").alias("x"), F.col("id").alias("a"))
    tb = t.select(F.col("tconst").alias("y"), F.col("id").alias("b"))
    across = pairs.join(ta, "a").join(tb, "b").select(
        F.least("x", "y").alias("tconst_a"), F.greatest("x", "y").alias("tconst_b"), "similarity"
    )
    within = member_pairs(t, "id", "tconst").select(
        F.col("a").alias("tconst_a"), F.col("b").alias("tconst_b"), F.lit(1.0).alias("similarity")
    )
    return across.unionByName(within)


def similar_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_titles(read_table(spark, folder, "title_basics"))
