"""Top-n and top-k-per-group.

Both keep the limit next to the ordering so Catalyst can plan them without a full
sort: ``orderBy().limit()`` becomes ``TakeOrderedAndProject`` (each task keeps its
own n best rows, and only those are merged), and a ``row_number() <= k`` filter
becomes a partial ``WindowGroupLimit`` before the exchange, so each map task sends
at most k rows per group however large or skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``; ``order`` must be total for a repeatable result."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_col: str = "row_num",
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``rank_col`` by ``order``.

    Null group keys form a group of their own. Ties must be broken inside
    ``order`` for the numbering to be repeatable.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))
