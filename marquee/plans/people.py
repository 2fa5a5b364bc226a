"""People and their credits: lifespans, professions, crews, known-for lists,
filmographies, multi-role credits and characters played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_form
from marquee.functions.values import decade_start, int_of, known, rating_of, split_list
from marquee.operators.ranking import top_n
from marquee.sources.catalog import read_table


def people_lifespans(people: DataFrame) -> DataFrame:
    """Per birth decade: people with a known birth year, how many died (death year at or
    after birth), their mean age at death, and impossible death years (before birth)."""
    p = people.select(
        int_of(people, "birthYear").alias("b"), int_of(people, "deathYear").alias("d")
    ).where(F.col("b").isNotNull())
    dead = F.col("d").isNotNull() & (F.col("d") >= F.col("b"))
    return p.groupBy(decade_start("b").alias("birth_decade")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(dead).alias("dead"),
        F.avg(F.when(dead, F.col("d") - F.col("b"))).alias("mean_age"),
        F.count_if(F.col("d") < F.col("b")).alias("bad_years"),
    )


def profession_counts(people: DataFrame) -> DataFrame:
    """Per profession text: distinct people listing it, and how many list it first."""
    items = people.select(
        "nconst", F.posexplode(split_list("primaryProfession")).alias("pos", "profession")
    ).where(F.col("profession") != F.lit(""))
    return items.groupBy("profession").agg(
        F.countDistinct("nconst").alias("people"),
        F.countDistinct(F.when(F.col("pos") == 0, F.col("nconst"))).alias("listed_first"),
    )


def crew_members(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Directors and writers of every title, one row per listed person with its role,
    position in the list and name (null when no person has that nconst)."""
    listed = crew.select(
        "tconst",
        F.explode(
            F.array(
                F.struct(F.lit("director").alias("role"), split_list("directors").alias("ids")),
                F.struct(F.lit("writer").alias("role"), split_list("writers").alias("ids")),
            )
        ).alias("r"),
    ).select("tconst", F.col("r.role").alias("role"), F.posexplode("r.ids").alias("pos", "nconst"))
    names = people.select("nconst", "primaryName")
    return listed.join(names, "nconst", "left").select("tconst", "role", "pos", "nconst", "primaryName")


def known_for_titles(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Each person's known-for list resolved to titles, one row per listed title."""
    listed = people.select("nconst", F.posexplode(split_list("knownForTitles")).alias("pos", "tconst"))
    t = titles.select("tconst", "primaryTitle", "titleType")
    return listed.join(t, "tconst", "left").select("nconst", "pos", "tconst", "primaryTitle", "titleType")


def person_filmography_counts(credits: DataFrame) -> DataFrame:
    """Per (person, category): distinct titles and distinct credits (tconst, ordering).

    Distinct counts aggregate first on (person, category, title) across the map
    side, so one person holding a tenth of all credits is spread over many tasks.
    """
    return credits.groupBy("nconst", "category").agg(
        F.countDistinct("tconst").alias("titles"),
        F.countDistinct("tconst", "ordering").alias("credits"),
    )


def most_credited_people(credits: DataFrame, people: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` people credited on the most distinct titles, with their names.

    The people table is first reduced to those ``n``, which are few enough to send to
    it, so it is never shuffled.
    """
    per_person = (
        credits.select("nconst", "tconst")
        .distinct()
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    top = top_n(per_person, n, [F.col("titles").desc(), F.col("nconst").asc()])
    names = people.select("nconst", "primaryName").join(top.select("nconst"), "nconst", "left_semi")
    named = top.join(names, "nconst", "left")
    return named.select("nconst", "primaryName", "titles").orderBy(
        F.col("titles").desc(), F.col("nconst").asc()
    )


def multi_role_credits(credits: DataFrame) -> DataFrame:
    """People credited under two or more distinct categories on one title, with the
    sorted, comma-joined list of those categories."""
    per_pair = credits.groupBy("tconst", "nconst").agg(
        F.array_sort(F.collect_set("category")).alias("cats")
    )
    return per_pair.where(F.size("cats") >= 2).select(
        "tconst",
        "nconst",
        F.size("cats").cast("long").alias("categories"),
        F.array_join("cats", ",").alias("category_list"),
    )


def character_names(credits: DataFrame) -> DataFrame:
    """The characters array of each distinct credit (tconst, ordering), one row per name
    with its 0-based position; text that is no JSON array of strings gives no rows."""
    distinct = credits.where(known(credits, "characters")).select(
        "tconst", "ordering", "characters"
    ).dropDuplicates(["tconst", "ordering"])
    parsed = distinct.select(
        "tconst",
        "ordering",
        F.when(
            F.schema_of_variant(F.try_parse_json("characters")).isin("ARRAY<STRING>", "ARRAY<VOID>"),
            F.from_json("characters", "array<string>"),
        ).alias("names"),
    )
    # A null element means the array is not an array of strings.
    strings_only = parsed.where(F.forall("names", lambda x: x.isNotNull()))
    return strings_only.select("tconst", "ordering", F.posexplode("names").alias("pos", "character"))


def most_played_characters(
    credits: DataFrame, n: int = 100, categories: tuple[str, ...] = ("actor", "actress")
) -> DataFrame:
    """The ``n`` character names played in the most acting credits, compared by their
    trimmed, NFKC-normalised, lower-cased form."""
    acting = credits.where(F.col("category").isin(*categories))
    forms = character_names(acting).select(
        "tconst", "ordering", name_form("character").alias("character")
    ).where(F.col("character") != F.lit(""))
    counts = forms.distinct().groupBy("character").agg(F.count(F.lit(1)).alias("credits"))
    return top_n(counts, n, [F.col("credits").desc(), F.col("character").asc()])


def _credits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_principals")


def person_career_profiles(credits: DataFrame, titles: DataFrame, ratings: DataFrame, people: DataFrame) -> DataFrame:
    """Every credited person's distinct titles, active years, mean rating and best-rated title.

    Years and ratings are brought together per title first, so the credits are joined
    once. Ratings are added up in tenths, which keeps the mean the same in any order.
    The best title has the highest rating, then more votes (unknown last), then the
    smaller key.
    """
    years = titles.select("tconst", int_of(titles, "startYear").alias("year"))
    rated = ratings.select(
        "tconst", rating_of(ratings, "averageRating").alias("rating"), int_of(ratings, "numVotes").alias("votes")
    )
    facts = years.join(rated, "tconst", "full_outer")
    work = credits.select("nconst", "tconst").distinct().join(facts, "tconst", "left")
    place = F.struct(-F.col("rating"), F.col("votes").isNull(), -F.col("votes"), F.col("tconst").alias("tconst"))
    profiles = work.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("rating").alias("rated"),
        F.sum(F.round(F.col("rating") * 10).cast("long")).alias("tenths"),
        F.min(F.when(F.col("rating").isNotNull(), place)).alias("best"),
    )
    mean = F.when(F.col("rated") > 0, F.col("tenths") / (F.col("rated") * 10))
    return profiles.join(people.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", "titles", "first_year", "last_year", "rated",
        mean.alias("mean_rating"), F.col("best.tconst").alias("best_tconst"),
    )


def people_lifespans_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_lifespans(read_table(spark, folder, "name_basics"))


def profession_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return profession_counts(read_table(spark, folder, "name_basics"))


def crew_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return crew_members(read_table(spark, folder, "title_crew"), read_table(spark, folder, "name_basics"))


def known_for_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return known_for_titles(
        read_table(spark, folder, "name_basics"), read_table(spark, folder, "title_basics")
    )


def person_filmography_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_filmography_counts(_credits(spark, folder))


def most_credited_people_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_credited_people(_credits(spark, folder), read_table(spark, folder, "name_basics"))


def multi_role_credits_job(spark: SparkSession, folder: str) -> DataFrame:
    return multi_role_credits(_credits(spark, folder))


def character_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return character_names(_credits(spark, folder))


def most_played_characters_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_played_characters(_credits(spark, folder))


def person_career_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("title_principals", "title_basics", "title_ratings", "name_basics")
    return person_career_profiles(*(read_table(spark, folder, name) for name in tables))
