"""Streaming ingestion of gzipped tab-separated rating files as they land in a folder.

Files land in a partitioned folder (``day=YYYY-MM-DD/...tsv.gz``, one day of
ingest time each). The stream reads each file once — the checkpoint records
which files were taken, so restarts never read a file twice — parses it against
a declared schema, keeps lines that do not fit the schema (marked bad, with the
raw line) and appends the typed rows to a table exactly once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.feed import FEED_COLUMNS, FEED_SCHEMA
from marquee.functions.values import MISSING
from marquee.streaming.batch_table import read_all
from marquee.streaming.feed import StreamPaths, _to_table

CORRUPT = "_corrupt_record"
# Timestamps in the files: ISO date and time with up to microseconds, UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
LANDED_SCHEMA = f"{FEED_SCHEMA}, day date, bad boolean, raw string"


def read_tsv_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed files as a stream with the declared feed schema and the day partition.

    A file whose header does not name the schema's columns in order fails the stream,
    so values are never bound to the wrong column.
    """
    reader = (
        spark.readStream.schema(f"{FEED_SCHEMA}, {CORRUPT} string, day date")
        .option("header", "true")
        .option("sep", "\t")
        .option("quote", "")
        .option("nullValue", MISSING)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def ingest_tsv_folder(
    spark: SparkSession,
    landing: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Append every landed line, typed, to the table at ``paths.output``."""
    rows = read_tsv_stream(spark, landing, max_files_per_trigger).select(
        *FEED_COLUMNS,
        "day",
        F.col(CORRUPT).isNotNull().alias("bad"),
        F.col(CORRUPT).alias("raw"),
    )
    return _to_table(rows, paths, "append", until_caught_up)


def read_ingest_summary(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per landed day: lines read and lines that did not fit the declared types."""
    landed = read_all(spark, paths.output, LANDED_SCHEMA)
    return landed.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("bad"))
