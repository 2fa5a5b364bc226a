"""Delimited text in and out.

Catalogue exports are tab-separated with a header line; quote characters are
ordinary text and ``\\N`` marks a missing value. Gzip is detected from the file
extension. A ``.gz`` file cannot be split, so each one is read by one task: give a
large export as a folder of shards to read it in parallel.

Results are written as comma-separated text with options chosen so that a read
with the same options gives back the rows written: quotes are doubled, white
space and backslashes are kept, values may span lines, the text ``\\N`` and empty
strings stay text, and null is the control character U+0001.
"""

from __future__ import annotations

from functools import partial
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.functions.values import MISSING

# Options for reading a catalogue export: header names bind the columns, no
# quoting, the missing marker and empty fields both read as null.
TSV_READ_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "quote": "",
    "nullValue": MISSING,
    "mode": "PERMISSIVE",
}

# Options that make comma-separated output read back unchanged.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


# Header lines read at the same time.
HEADER_JOBS = 16


def _first_lines(spark: SparkSession, files: list[str]) -> list[str]:
    """The first line of every file, by small jobs that run side by side.

    A query for one row stops after the first line. A Python function over the lines
    would be sent the whole file, even if it takes one line only.
    """

    def first_line(file: str) -> str:
        row = spark.read.text(file).select("value").first()
        return row["value"] if row else ""

    # Wrapped once per file, as jobs that run at the same time must not share their properties.
    jobs = [inheritable_thread_target(spark)(partial(first_line, file)) for file in files]
    with ThreadPool(HEADER_JOBS) as pool:
        return pool.map(lambda job: job(), jobs, chunksize=1)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read a tab-separated export (a file, a folder of shards or a glob), all columns text
    unless ``schema`` is given.

    Columns are bound by header name. Shards may order them differently; the header lines
    of all shards are read first, and shards with other names raise an error. With a
    ``schema`` every header must name its columns in its order, or reading fails.
    """
    settings = {**TSV_READ_OPTIONS, **options}
    if schema is not None:
        return spark.read.options(**{"enforceSchema": "false", **settings}).schema(schema).csv(path)
    reader = spark.read.options(**settings)
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    if len(files) < 2 or settings["header"] != "true":
        return reader.csv(path)
    shards: dict[str, list[str]] = {}
    for file, header in zip(files, _first_lines(spark, files), strict=True):
        shards.setdefault(header, []).append(file)
    if len(shards) == 1:
        return reader.csv(path)
    first, *others = [reader.csv(same_header) for same_header in shards.values()]
    for other in others:
        first = first.unionByName(other)
    return first


def write_tsv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as gzipped tab-separated text with a header, null as the missing marker."""
    opts = {
        "header": "true",
        "sep": "\t",
        "quote": "",
        "nullValue": MISSING,
        "emptyValue": "",
        "compression": "gzip",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **options,
    }
    df.write.mode("overwrite").options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Replace the folder ``path`` with ``df`` as comma-separated part files."""
    df.write.mode("overwrite").options(**{**CSV_OPTIONS, **options}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Read back what :func:`write_csv` wrote, with the same options and a declared schema."""
    return spark.read.options(**{**CSV_OPTIONS, **options}).schema(schema).csv(path)
