"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Document rates between 0 and 2 then meet
that target while staying as near to 1 as they can, measured by entropy. The convex
dual of that problem has one multiplier per source, and its solution is an
exponential tilt: a document of size s has rate / (2 - rate) = exp(multiplier * s).
Newton steps find all multipliers at once, each step one grouped sum over the
distinct document sizes of every source. Rates are then rounded to whole copies so
that the words taken from a source stay near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_RATE = 2.0

# Rounding works on blocks of about this many words or documents of one source.
BLOCK_WORDS = 1_000_000
BLOCK_DOCS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by weight. A target stops at twice its source's size;
    what is over is divided again by weight among the others, until none is above.
    """
    # Ids that grow with the order are fixed by storing them; positions then follow
    # from the number of rows in each partition, so no task has to hold all sources.
    ordered = stored(
        sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()), "sources"
    )
    part = F.shiftright("at", 33)
    before, start = F.when(F.lit(False), F.lit(0).cast("long")), 0
    for row in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        before = before.when(part == row["part"], F.lit(start).cast("long"))
        start += row["n"]
    place = before + F.col("at").bitwiseAND((1 << 33) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighted = ordered.select("source", "source_size", weight.alias("weight"))
    cap = MAX_RATE * F.col("source_size")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = cap <= level * F.col("weight")
        now = weighted.agg(
            F.sum(F.when(capped, 1).otherwise(0)).alias("full"),
            F.sum(F.when(capped, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        full, level = now["full"], (share * total - now["taken"]) / now["weight"]
    return weighted.select("source", "source_size", F.least(cap, level * F.col("weight")).alias("target"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null being a source of its own."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def tilts(histogram: DataFrame, targets: DataFrame, tolerance: float = 1e-4, most_steps: int = 200) -> DataFrame:
    """The multiplier of every source: ``targets`` with a column ``tilt``.

    ``histogram`` holds (source, size, n). Sizes are measured in mean sizes of their
    source. Newton steps are kept inside a bracket that shrinks with each step, so
    they converge from anywhere; a source is done when its expected words are within
    ``tolerance`` of its target. Targets of nothing or of the doubled source have
    the multipliers minus and plus infinity.
    """
    docs = histogram.groupBy("source").agg(F.sum("n").alias("docs"))
    whole = F.col("target") >= MAX_RATE * F.col("source_size") * (1 - 1e-9)
    state = _by_source(targets, docs).select(
        "source",
        "source_size",
        "target",
        "docs",
        F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)).alias("mean"),
        F.when(whole, float("inf")).when(F.col("target") <= 0, float("-inf")).otherwise(0.0).alias("tilt"),
        F.lit(float("-inf")).alias("low"),
        F.lit(float("inf")).alias("high"),
        (whole | (F.col("target") <= 0)).alias("done"),
    )
    state = stored(state, "tilts")
    for _ in range(most_steps):
        open_ones = state.where("not done")
        if open_ones.isEmpty():
            return state.select("source", "source_size", "target", "docs", "mean", "tilt")
        relative = F.col("size") / F.col("mean")
        rate = MAX_RATE / (1 + F.exp(-F.col("tilt") * relative))
        sums = (
            _by_source(histogram, open_ones.select("source", "mean", "tilt"))
            .groupBy("source")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                F.sum(F.col("n") * F.col("size") * relative * rate * (1 - rate / MAX_RATE)).alias("slope"),
            )
        )
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - (F.col("words") - F.col("target")) / F.col("slope")
        outward = F.when(over, F.least(F.col("tilt") * 2, F.lit(-1.0))).otherwise(F.greatest(F.col("tilt") * 2, F.lit(1.0)))
        middle = (F.col("new_low") + F.col("new_high")) / 2
        bounded = (F.col("new_low") > float("-inf")) & (F.col("new_high") < float("inf"))
        inside = (F.col("step") > F.col("new_low")) & (F.col("step") < F.col("new_high")) & (F.abs("step") <= F.abs("outward") * 4)
        near = F.abs(F.col("words") - F.col("target")) <= tolerance * F.col("target")
        moved = (
            _by_source(state, sums, "left")
            .withColumns({"new_low": low, "new_high": high, "step": step, "outward": outward})
            .withColumns({"near": F.coalesce(near, F.lit(True)) | F.col("done")})
            .select(
                "source",
                "source_size",
                "target",
                "docs",
                "mean",
                F.when(F.col("near"), F.col("tilt"))
                .when(F.coalesce(inside, F.lit(False)), F.col("step"))
                .when(bounded, middle)
                .otherwise(F.col("outward"))
                .alias("tilt"),
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                F.col("near").alias("done"),
            )
        )
        state = stored(moved, "tilts")
    raise RuntimeError(f"entropy balancing did not converge in {most_steps} steps")


def rounded(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Whole copies next to each rate, chosen so that the words taken follow the words due.

    Long documents come first and what is due but not taken is carried on to shorter
    ones, so the end of the block is off by no more than about half of a short document.
    """
    copies = np.zeros(len(sizes), np.int32)
    due = 0.0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = float(sizes[i])
        due += rates[i] * size
        copies[i] = min(int(MAX_RATE), max(0, round(due / size))) if size else round(rates[i])
        due -= copies[i] * size
    return copies


def mix(
    docs: DataFrame,
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
) -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    Returns one row per input row: ``row`` (a struct of all input columns except the
    text, see ``mixed`` for whole documents), ``size`` in words, ``source_size``,
    ``target``, ``rate`` and ``copies`` (0, 1 or 2). Null texts have size 0; null is
    a source of its own. Reruns over the same rows give the same copies.
    """
    keep = [name for name in docs.columns if name != text_column]
    return _mix(docs, keep, text_column, source_column, weights, share)


def mixed(
    docs: DataFrame,
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with its own columns."""
    planned = _mix(docs, docs.columns, text_column, source_column, weights, share)
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return planned.select("row", times.alias("_time")).select("row.*")


def _mix(
    docs: DataFrame, keep: list[str], text_column: str, source_column: str, weights: Sequence[float], share: float
) -> DataFrame:
    row = F.struct(*[docs[f"`{name}`"] for name in keep]) if keep else F.struct(F.lit(None).alias("none"))
    sized = docs.select(
        row.alias("row"), docs[f"`{source_column}`"].alias("source"), word_count(docs[f"`{text_column}`"]).alias("size")
    )
    # Without the text, so that plans with and without it round alike.
    marks = [F.col("row").getField(name) for name in keep if name != text_column]
    histogram = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = tilts(histogram, source_targets(sizes, weights, share))
    blocks = (F.ceil(F.col("source_size") / BLOCK_WORDS) + F.ceil(F.col("docs") / BLOCK_DOCS)).cast("long")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        MAX_RATE / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    )
    due = (
        sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("order", F.xxhash64(*marks, "size"))
        .select(
            "row", "source", "size", "source_size", "target", rate.alias("rate"), "order",
            F.pmod(F.col("order"), blocks).alias("block"),
        )
    )
    schema = T.StructType([*due.schema.fields[:6], T.StructField("copies", T.IntegerType())])

    def whole_copies(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        copies = rounded(table["size"].to_numpy(), table["rate"].to_numpy())
        return table.select(schema.names[:6]).append_column("copies", pa.array(copies))

    return due.groupBy("source", "block").applyInArrow(whole_copies, schema).drop("source")


def mix_report(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and the words taken, for every document."""
    planned = mix(docs.select("doc_id", "source", "text"))
    return planned.select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies",
        "rate",
    )
