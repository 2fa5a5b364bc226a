"""Bringing a stored table up to date with a new full delivery, with a log of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def delivery_changes(stored: DataFrame, delivery: DataFrame, key: str = "tconst") -> DataFrame:
    """One row per key that differs between two versions of a table.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the columns
    that differ, in table order, and is null for added and removed keys. Values are
    compared as stored; null equals null only.
    """
    columns = [name for name in delivery.columns if name != key]
    old = stored.select(key, F.struct(*columns).alias("old"))
    new = delivery.select(key, F.struct(*columns).alias("new"))
    differing = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name) for name in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, key, "full_outer")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            key,
            change.alias("change"),
            F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.concat_ws(",", *differing)).alias("changed_columns"),
        )
    )


def apply_delivery(spark: SparkSession, stored: DataFrame, delivery: DataFrame, out_dir: str, key: str = "tconst") -> DataFrame:
    """Write the log to ``<out_dir>/changes`` and the refreshed table to ``<out_dir>/table``,
    replacing both, and return the log as written.

    ``out_dir`` must not hold ``stored`` itself: the earlier version stays, so a run that
    fails half-way can be repeated.
    """
    changes = delivery_changes(stored, delivery, key)
    changes.write.mode("overwrite").parquet(f"{out_dir}/changes")
    delivery.write.mode("overwrite").parquet(f"{out_dir}/table")
    return spark.read.schema(changes.schema).parquet(f"{out_dir}/changes")
