"""Text normalisation that Spark has no built-in for.

Unicode compatibility normalisation (NFKC) is done in Python, as a vectorised
pandas UDF: rows travel to the Python worker in Arrow batches, and only the one
column being normalised makes the trip.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _name_form(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s.strip()).lower()


def _title_form(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@F.pandas_udf(StringType())
def name_form(names: pd.Series) -> pd.Series:
    """A name trimmed of surrounding white space, NFKC-normalised and lower-cased."""
    return names.map(_name_form, na_action="ignore")


@F.pandas_udf(StringType())
def title_form(titles: pd.Series) -> pd.Series:
    """A title NFKC-normalised, lower-cased, with white space runs collapsed and trimmed."""
    return titles.map(_title_form, na_action="ignore")


def word_set(c: Column | str) -> Column:
    """The distinct words of a text lower-cased and split at white space."""
    c = F.col(c) if isinstance(c, str) else c
    words = F.split(F.lower(c), r"(?U)\s+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
