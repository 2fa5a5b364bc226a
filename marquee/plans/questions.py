"""The eight catalogue questions and their variants.

All accept raw (all-text) tables or typed ones, and read numbers leniently, so
results do not depend on the session's ANSI setting. Every cut-off has a total tie-break, so
each answer is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.values import (
    MISSING,
    decade_label,
    int_of,
    known,
    list_of,
    rating_of,
    rating_text_of,
)
from marquee.operators.ranking import top_k_per_group, top_n
from marquee.sources.catalog import read_table


def titles_in_region(akas: DataFrame, region: str = "UA") -> DataFrame:
    """Distinct localised titles whose region equals ``region`` exactly (case and spaces count).

    No join: names of titles absent from the title table count too.
    """
    return akas.where(F.col("region") == F.lit(region)).select("title").distinct()


def people_born_between(people: DataFrame, first: int = 1801, last: int = 1900) -> DataFrame:
    """Names of everyone born in [first, last]; two people with one name give two rows."""
    year = int_of(people, "birthYear")
    return people.where(known(people, "birthYear") & year.between(first, last)).select("primaryName")


def long_titles(titles: DataFrame, over_minutes: int = 120, title_type: str = "movie") -> DataFrame:
    """Display titles of ``title_type`` titles running strictly longer than ``over_minutes``."""
    runtime = int_of(titles, "runtimeMinutes")
    return titles.where(
        (F.col("titleType") == F.lit(title_type))
        & known(titles, "runtimeMinutes")
        & (runtime > over_minutes)
    ).select("primaryTitle")


def cast_roles(
    titles: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    categories: Sequence[str] = ("actor", "actress"),
) -> DataFrame:
    """One row per acting credit with known title, person and characters.

    Credits are filtered before either join, so only acting credits are shuffled.
    Copies of a credit row give copies of the answer row.
    """
    acting = credits.where(F.col("category").isin(*categories) & known(credits, "characters")).select(
        "tconst", "nconst", "characters"
    )
    return (
        acting.join(titles.select("tconst", "primaryTitle"), "tconst")
        .join(people.select("nconst", "primaryName"), "nconst")
        .select("primaryName", "primaryTitle", "characters")
    )


def adult_titles_by_region(
    akas: DataFrame, titles: DataFrame, n: int = 100, distinct_titles: bool = False
) -> DataFrame:
    """The ``n`` regions with the most localised-title rows of adult titles.

    With ``distinct_titles`` a title counts once per region however many names it
    has there. Region text is exact, so 'ua' and 'UA' are different regions.
    """
    adult = titles.where(known(titles, "isAdult") & (int_of(titles, "isAdult") == 1)).select("tconst")
    names = akas.where(known(akas, "region")).select("titleId", "region")
    joined = names.join(adult, names.titleId == adult.tconst)
    total = F.countDistinct("titleId") if distinct_titles else F.count(F.lit(1))
    counts = joined.groupBy("region").agg(total.alias("total"))
    return top_n(counts, n, [F.col("total").desc(), F.col("region").asc()])


def series_by_episodes(
    titles: DataFrame, episodes: DataFrame, n: int = 50, by: str = "title"
) -> DataFrame:
    """The ``n`` parents with the most episodes.

    ``by="title"`` merges parents sharing a display title (``primaryTitle, episodes``);
    ``by="id"`` counts each parent on its own (``tconst, primaryTitle, episodes``).
    Episodes are counted per parent before the join, so a parent with a huge
    number of episodes is one row by the time it is joined.
    """
    per_parent = (
        episodes.where(known(episodes, "parentTconst"))
        .groupBy("parentTconst")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )
    joined = per_parent.join(
        titles.select("tconst", "primaryTitle"), per_parent.parentTconst == titles.tconst
    )
    if by == "title":
        counts = joined.groupBy("primaryTitle").agg(F.sum("episodes").cast("long").alias("episodes"))
        return top_n(counts, n, [F.col("episodes").desc(), F.col("primaryTitle").asc()])
    if by == "id":
        counts = joined.select("tconst", "primaryTitle", "episodes")
        return top_n(
            counts, n, [F.col("episodes").desc(), F.col("primaryTitle").asc(), F.col("tconst").asc()]
        )
    raise ValueError(f"by must be 'title' or 'id', not {by!r}")


def _rating_order(rating_order: str) -> Column:
    if rating_order == "numeric":
        return F.col("rating").desc_nulls_last()
    if rating_order == "text":
        # Character-by-character, as a text column sorts: '9.9' > '2.0' > '10.0'.
        return F.col("rating_text").desc_nulls_last()
    raise ValueError(f"rating_order must be 'numeric' or 'text', not {rating_order!r}")


def _rated_titles(titles: DataFrame, ratings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Titles joined to their ratings, with the rating as a number and as stored text."""
    rated = ratings.select(
        "tconst",
        rating_text_of(ratings, "averageRating").alias("rating_text"),
        rating_of(ratings, "averageRating").alias("rating"),
        *extra,
    )
    return titles.join(rated, "tconst")


def _tie_break() -> list[Column]:
    return [F.col("primaryTitle").asc(), F.col("tconst").asc()]


def top_rated_by_decade(
    titles: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    keep_unknown: bool = True,
    rating_order: str = "numeric",
) -> DataFrame:
    """The ``k`` best-rated titles per decade of start year.

    Unknown years form a null decade when ``keep_unknown``, else they are left out.
    ``rating_order="text"`` ranks ratings as text, the way an untyped export sorts.
    Rows come ordered by decade descending (null last), then rank.
    """
    base = titles.select("tconst", "primaryTitle", int_of(titles, "startYear").alias("year"))
    if not keep_unknown:
        base = base.where(F.col("year").isNotNull())
    rated = _rated_titles(base, ratings).withColumn("decade", decade_label("year"))
    ranked = top_k_per_group(rated, ["decade"], [_rating_order(rating_order), *_tie_break()], k)
    return ranked.select(
        "decade",
        "primaryTitle",
        F.col("rating").alias("averageRating"),
        F.col("row_num").cast("long").alias("row_num"),
    ).orderBy(F.col("decade").desc_nulls_last(), F.col("row_num").asc())


def title_genre_items(titles: DataFrame) -> DataFrame:
    """Titles with one row per genre item occurrence; missing lists and '\\N' items give none."""
    return titles.select("*", F.explode(list_of(titles, "genres")).alias("genre")).where(
        F.col("genre") != F.lit(MISSING)
    )


def top_rated_by_genre(
    titles: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    rating_order: str = "numeric",
    min_votes: int | None = None,
) -> DataFrame:
    """The ``k`` best-rated titles per genre; a title competes in every genre it lists.

    With ``min_votes`` only ratings with at least that many votes take part, and
    the vote count is part of the output. Rows come ordered by genre descending,
    then rank.
    """
    extra = [] if min_votes is None else [int_of(ratings, "numVotes").cast("long").alias("numVotes")]
    rated = _rated_titles(titles.select("tconst", "primaryTitle", "genres"), ratings, extra)
    if min_votes is not None:
        rated = rated.where(F.col("numVotes") >= F.lit(min_votes))
    items = title_genre_items(rated)
    ranked = top_k_per_group(items, ["genre"], [_rating_order(rating_order), *_tie_break()], k)
    cols = ["genre", "primaryTitle", F.col("rating").alias("averageRating")]
    if min_votes is not None:
        cols.append("numVotes")
    cols.append(F.col("row_num").cast("long").alias("row_num"))
    return ranked.select(*cols).orderBy(F.col("genre").desc(), F.col("row_num").asc())


def top_rated_by_genre_decade(titles: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated titles for each (genre, decade); unknown years are left out."""
    base = titles.select(
        "tconst", "primaryTitle", "genres", int_of(titles, "startYear").alias("year")
    ).where(F.col("year").isNotNull())
    items = title_genre_items(_rated_titles(base, ratings)).withColumn("decade", decade_label("year"))
    ranked = top_k_per_group(
        items, ["genre", "decade"], [F.col("rating").desc_nulls_last(), *_tie_break()], k
    )
    return ranked.select(
        "genre",
        "decade",
        "primaryTitle",
        F.col("rating").alias("averageRating"),
        F.col("row_num").cast("long").alias("row_num"),
    ).orderBy(F.col("genre").desc(), F.col("decade").desc(), F.col("row_num").asc())


# --- jobs over a folder of raw Parquet tables -----------------------------------------


def titles_in_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return titles_in_region(read_table(spark, folder, "title_akas"))


def people_born_between_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_born_between(read_table(spark, folder, "name_basics"))


def long_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return long_titles(read_table(spark, folder, "title_basics"))


def cast_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return cast_roles(
        read_table(spark, folder, "title_basics"),
        read_table(spark, folder, "title_principals"),
        read_table(spark, folder, "name_basics"),
    )


def adult_titles_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return adult_titles_by_region(
        read_table(spark, folder, "title_akas"), read_table(spark, folder, "title_basics")
    )


def adult_titles_by_region_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return adult_titles_by_region(
        read_table(spark, folder, "title_akas"),
        read_table(spark, folder, "title_basics"),
        distinct_titles=True,
    )


def series_by_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_by_episodes(
        read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_episode")
    )


def series_by_episodes_by_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_by_episodes(
        read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_episode"), by="id"
    )


def _titles_ratings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings")


def top_rated_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_decade(*_titles_ratings(spark, folder))


def top_rated_by_known_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_decade(*_titles_ratings(spark, folder), keep_unknown=False)


def top_rated_by_decade_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_decade(*_titles_ratings(spark, folder), rating_order="text")


def top_rated_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_genre(*_titles_ratings(spark, folder))


def top_rated_by_genre_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_genre(*_titles_ratings(spark, folder), rating_order="text")


def top_rated_min_votes_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_genre(*_titles_ratings(spark, folder), min_votes=1000)


def top_rated_by_genre_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_genre_decade(*_titles_ratings(spark, folder))
