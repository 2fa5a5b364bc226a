"""Intermediate tables in the shared folder, to cut lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return it reread.

    A lost executor then costs a rerun of the step at hand, and values that Spark
    would compute anew each time, such as row numbers, stay fixed.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
