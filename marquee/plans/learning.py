"""Models learned from the catalogue: a rating regression and an adult-title classifier.

Both are Spark ML pipelines trained and scored on the cluster. Examples are
split by key: a title is held out when the digits of its tconst, read as an
integer, are divisible by 10, so the split is the same on every run and never
depends on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    Imputer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import word_set
from marquee.functions.values import int_of, list_of, rating_of
from marquee.sources.catalog import read_table


def held_out(tconst: str = "tconst") -> F.Column:
    """True for titles whose tconst digits, as an integer, are divisible by 10."""
    return F.regexp_extract(F.col(tconst), r"([0-9]+)", 1).cast("decimal(38,0)") % 10 == 0


def title_features(titles: DataFrame) -> DataFrame:
    """Model inputs of each title: type, start year, runtime (with a missing flag) and
    the genre list; the original columns are kept."""
    runtime = int_of(titles, "runtimeMinutes")
    year = int_of(titles, "startYear")
    genres = F.filter(list_of(titles, "genres"), lambda g: g != F.lit(""))
    return titles.select(
        "*",
        F.coalesce("titleType", F.lit("")).alias("f_type"),
        year.cast("double").alias("f_year"),
        runtime.cast("double").alias("f_runtime"),
        runtime.isNull().cast("double").alias("f_runtime_missing"),
        F.coalesce(genres, F.array().cast("array<string>")).alias("f_genres"),
    )


def _shared_stages() -> list:
    return [
        StringIndexer(inputCol="f_type", outputCol="f_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_type_ix"], outputCols=["f_type_vec"], handleInvalid="keep"),
        Imputer(inputCols=["f_year", "f_runtime"], outputCols=["f_year_i", "f_runtime_i"], strategy="median"),
        CountVectorizer(inputCol="f_genres", outputCol="f_genre_vec", binary=True, minDF=1.0, vocabSize=2**31 - 1),
    ]


def rating_regression(titles: DataFrame, ratings: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Predicted average rating of every held-out rated title, with its actual rating.

    A lasso (L1) linear model over title type, adult flag, start year, runtime,
    genres and log votes. The L1 penalty sets the weight of a feature with no
    real relation to the rating to zero, so without signal the model predicts the
    training mean instead of fitting noise.
    """
    rated = ratings.select(
        "tconst",
        rating_of(ratings, "averageRating").alias("label"),
        F.log1p(F.greatest(int_of(ratings, "numVotes").cast("double"), F.lit(0.0))).alias("f_votes"),
    ).where(F.col("label").isNotNull())
    examples = title_features(titles).join(rated, "tconst").select(
        "*",
        F.coalesce(int_of(titles, "isAdult").cast("double"), F.lit(0.0)).alias("f_adult"),
        F.coalesce("f_votes", F.lit(0.0)).alias("f_votes_i"),
    )
    assemble = VectorAssembler(
        inputCols=["f_type_vec", "f_adult", "f_year_i", "f_runtime_i", "f_runtime_missing", "f_genre_vec", "f_votes_i"],
        outputCol="features",
    )
    model = LinearRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=1.0, maxIter=50
    )
    fitted = Pipeline(stages=[*_shared_stages(), assemble, model]).fit(examples.where(~held_out()))
    scored = fitted.transform(examples.where(held_out()))
    return scored.select("tconst", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def adult_title_classifier(titles: DataFrame) -> DataFrame:
    """Probability that each held-out title is adult, with its label.

    Logistic regression over title type, start year, runtime, genres and the
    words of the display title (hashed). isAdult is only the label.
    """
    labelled = title_features(titles).select(
        "*",
        int_of(titles, "isAdult").alias("label_int"),
        F.coalesce(word_set("primaryTitle"), F.array().cast("array<string>")).alias("f_words"),
    ).where(F.col("label_int").isin(0, 1))
    examples = labelled.withColumn("label", F.col("label_int").cast("double"))
    assemble = VectorAssembler(
        inputCols=["f_type_vec", "f_year_i", "f_runtime_i", "f_runtime_missing", "f_genre_vec", "f_word_vec"],
        outputCol="features",
    )
    stages = [
        *_shared_stages(),
        HashingTF(inputCol="f_words", outputCol="f_word_vec", numFeatures=1 << 14, binary=True),
        assemble,
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=30),
    ]
    fitted = Pipeline(stages=stages).fit(examples.where(~held_out()))
    scored = fitted.transform(examples.where(held_out()))
    return scored.select(
        "tconst",
        F.col("label_int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def rating_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_regression(read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings"))


def adult_title_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return adult_title_classifier(read_table(spark, folder, "title_basics"))
