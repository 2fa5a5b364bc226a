"""Reading the catalogue's text values.

Every catalogue column is stored as text. A value is *missing* when it is the
two-character marker ``\\N`` or a true null. Numbers are read leniently: text that
does not look like a number becomes null instead of failing the job, so the
result is the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The marker the catalogue exports use for a missing value: backslash, capital N.
MISSING = "\\N"

# A text integer: optional sign and digits, surrounding spaces ignored.
INT_PATTERN = r"^ *[+-]?[0-9]+ *$"
# A rating: digits with at most one decimal.
RATING_PATTERN = r"^[0-9]+(\.[0-9])?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the value is neither null nor the missing marker."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(MISSING))


def nullify(c: Column | str) -> Column:
    """The value, or null when it is missing."""
    c = _col(c)
    return F.when(c != F.lit(MISSING), c)


def text_int(c: Column | str) -> Column:
    """Read a text integer as ``int``; anything else (including overflow) is null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def rating_decimal(c: Column | str) -> Column:
    """Read a rating as ``decimal(3,1)``; text that is no rating is null."""
    c = _col(c)
    return F.when(c.rlike(RATING_PATTERN), c.try_cast("decimal(3,1)"))


def rating_number(c: Column | str) -> Column:
    """Read a rating as ``double``; text that is no rating is null."""
    return rating_decimal(c).cast("double")


def decade_start(year: Column | str) -> Column:
    """First year of the decade holding ``year``: floor(year / 10) * 10."""
    year = _col(year)
    return (F.floor(year / F.lit(10)) * F.lit(10)).cast("int")


def decade_label(year: Column | str) -> Column:
    """Decade of a year as text, e.g. 1994 -> '1990 - 1999'; null year gives null."""
    start = decade_start(year)
    return F.concat(start.cast("string"), F.lit(" - "), (start + F.lit(9)).cast("string"))


def split_list(c: Column | str) -> Column:
    """Split a comma-separated list at every comma, untrimmed, keeping empty items.

    A missing value gives null (so exploding it yields no rows).
    """
    c = _col(c)
    return F.when(present(c), F.split(c, ",", -1))


# --- the same readers, for tables that may already be typed ---------------------------
#
# Analyses accept either raw (all-text) tables or tables typed by
# ``marquee.sources.catalog.type_table``. These pick the right reading from the
# DataFrame's schema, so a typed column is used as it is.


def _field_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def int_of(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as an integer."""
    if _field_type(df, name) == "string":
        return text_int(name)
    return F.col(name).cast("int")


def rating_of(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a rating number (double)."""
    if _field_type(df, name) == "string":
        return rating_number(name)
    return F.col(name).cast("double")


def rating_text_of(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as rating text, missing as null."""
    if _field_type(df, name) == "string":
        return nullify(name)
    return F.col(name).cast("string")


def list_of(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a list of text items (null when missing)."""
    if _field_type(df, name) == "string":
        return split_list(name)
    return F.col(name)


def known(df: DataFrame, name: str) -> Column:
    """True where column ``name`` of ``df`` holds a value (not null, not the missing marker)."""
    if _field_type(df, name) == "string":
        return present(name)
    return F.col(name).isNotNull()


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
