"""Searching titles by their localised names, for a batch of search texts at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import word_set
from marquee.operators.ranking import top_k_per_group


def title_search(names: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles whose names match each search text best.

    ``names`` has (titleId, title), ``searches`` (search_id, text). Texts are compared
    by their distinct words, rare ones weighing more: ln(1 + names / names with the
    word). A name's similarity is the cosine of both texts' weights, and a title counts
    with its most similar name. Words that no name has are ignored. Returns search_id,
    rank, tconst and score, ties by tconst.

    Names are indexed by word, and a search only meets names that share one with it. How
    often words occur is checkpointed before it is joined, so that Spark can split the
    join at words that most names have.
    """
    distinct = names.select("titleId", "title").distinct()
    words = distinct.select("titleId", "title", F.explode(word_set("title")).alias("word"))
    count = distinct.count()
    weights = words.groupBy("word").agg(F.log1p(F.lit(float(count)) / F.count(F.lit(1))).alias("weight")).checkpoint()
    index = words.join(weights, "word")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    lengths = index.groupBy("titleId", "title").agg(length.alias("name_length"))

    asked = searches.select("search_id", F.explode(word_set("text")).alias("word")).join(weights, "word").checkpoint()
    asked_lengths = asked.groupBy("search_id").agg(length.alias("search_length"))
    common = words.join(asked, "word").groupBy("search_id", "titleId", "title").agg(F.sum(F.col("weight") * F.col("weight")).alias("common"))
    similar = common.join(lengths, ["titleId", "title"]).join(asked_lengths, "search_id")
    score = F.round(F.max(F.col("common") / F.col("name_length") / F.col("search_length")), 6)
    scored = similar.groupBy("search_id", F.col("titleId").alias("tconst")).agg(score.alias("score"))
    best = top_k_per_group(scored, ["search_id"], [F.desc("score"), F.asc("tconst")], k, "rank")
    return best.select("search_id", "rank", "tconst", "score")
