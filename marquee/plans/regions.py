"""Where titles are listed: localised names per title and per region and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.values import int_of, known, nullify
from marquee.sources.catalog import read_table


def title_region_counts(akas: DataFrame) -> DataFrame:
    """Per title: distinct orderings (names), distinct known regions and languages."""
    return akas.groupBy("titleId").agg(
        F.countDistinct("ordering").alias("names"),
        F.countDistinct(F.when(known(akas, "region"), F.col("region"))).alias("regions"),
        F.countDistinct(F.when(known(akas, "language"), F.col("language"))).alias("languages"),
    )


def region_language_matrix(akas: DataFrame) -> DataFrame:
    """Distinct (titleId, ordering) names per (region, language), missing as null, plus
    one row per region with language '*' holding its total.

    Copies are removed first; one rollup then yields both the pairs and the
    per-region totals, told apart by their grouping level rather than by a null.
    """
    names = akas.select(
        "titleId", "ordering", nullify("region").alias("region"), nullify("language").alias("language")
    ).dropDuplicates(["titleId", "ordering"])
    rolled = names.rollup("region", "language").agg(
        F.count(F.lit(1)).alias("names"), F.grouping_id().alias("_level")
    )
    return rolled.where(F.col("_level") < 3).select(
        "region",
        F.when(F.col("_level") == 1, F.lit("*")).otherwise(F.col("language")).alias("language"),
        "names",
    )


def adult_share_by_region(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Per known region: distinct listed titles, how many are adult, and the share."""
    t = titles.select("tconst", (int_of(titles, "isAdult") == 1).alias("adult"))
    a = akas.where(known(akas, "region")).select("titleId", "region")
    per_title = a.dropDuplicates(["region", "titleId"]).join(t, a.titleId == t.tconst)
    return per_title.groupBy("region").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(F.col("adult")).alias("adult")
    ).withColumn("share", F.col("adult") / F.col("titles"))


def title_region_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_region_counts(read_table(spark, folder, "title_akas"))


def region_language_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_language_matrix(read_table(spark, folder, "title_akas"))


def adult_share_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return adult_share_by_region(
        read_table(spark, folder, "title_akas"), read_table(spark, folder, "title_basics")
    )
