"""The catalogue: which tables exist, how their columns are typed, how to load them.

Tables are bound by column *name*, never by position: exports may carry extra
columns or list them in another order, and extra columns pass through as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.values import nullify, rating_decimal, split_list, text_int

# The seven catalogue tables and the file name of each in a tab-separated export.
CATALOG_TABLES: dict[str, str] = {
    "name_basics": "name.basics.tsv.gz",
    "title_akas": "title.akas.tsv.gz",
    "title_basics": "title.basics.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "title_episode": "title.episode.tsv.gz",
    "title_principals": "title.principals.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
}

# Columns that carry numbers or lists, and how each is read. All other columns
# stay text, with the missing marker turned into null.
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "title_basics": {
        "isAdult": "int",
        "startYear": "int",
        "endYear": "int",
        "runtimeMinutes": "int",
        "genres": "array<string>",
    },
    "name_basics": {"birthYear": "int", "deathYear": "int"},
    "title_akas": {"ordering": "int"},
    "title_principals": {"ordering": "int"},
    "title_episode": {"seasonNumber": "int", "episodeNumber": "int"},
    "title_ratings": {"averageRating": "decimal(3,1)", "numVotes": "int"},
    "title_crew": {},
}

_READERS = {
    "int": text_int,
    "decimal(3,1)": rating_decimal,
    "array<string>": split_list,
}


def typed_column(kind: str, c: Column) -> Column:
    """Read the text column ``c`` as ``kind`` ('int', 'decimal(3,1)' or 'array<string>')."""
    return _READERS[kind](c)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw catalogue (or feed) table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_catalog(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Raw tables by name from a folder of Parquet files; only ``names`` are opened."""
    names = list(CATALOG_TABLES) if names is None else list(names)
    return {name: read_table(spark, folder, name) for name in names}


def type_table(name: str, df: DataFrame) -> DataFrame:
    """Type one raw table: numbers and lists parsed, missing markers to null.

    Row count and column order never change; unreadable values become null.
    """
    kinds = TYPED_COLUMNS.get(name, {})
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in kinds:
            cols.append(typed_column(kinds[field.name], c).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(nullify(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def type_catalog(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Type every table of a catalogue."""
    return {name: type_table(name, df) for name, df in tables.items()}


def register_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Make each table queryable by SQL under its own name, replacing older views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
