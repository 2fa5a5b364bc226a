"""Exact copies of texts, found by distributed radix partitioning.

Texts are split into groups by their length and leading bytes, then each group by
the bytes that follow, in growing strides, until a group holds one document or its
texts have ended. Only documents whose group is still open go on to the next
stride, so most texts leave after the first 64 bytes, and two texts share a group
at the end only if all of their bytes are equal; no digest is involved.

Each split is a grouped count that Spark combines before its shuffle, so a text
with a million copies reaches it as one row per task. The counts are stored before
they are handed back to the copies: only then can Spark split that join, which is a
merge at every size.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

# Bytes compared in the first split, and by how much each later stride is longer.
FIRST_STRIDE = 64
STRIDE_GROWTH = 64


def folded(text: Column) -> Column:
    """Text with A-Z lower-cased and null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``row`` (a struct of all input columns),
    ``keep_id`` (the largest id of the group), ``group_size`` and ``kept``, true for
    exactly one row of each group, one that has the largest id. Null texts count as
    empty, null ids as smaller than all others, and repeated rows as copies.
    """
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    text, doc_id = F.col("row").getField(text_column), F.col("row").getField(id_column)
    # The first 64 characters hold the first 64 bytes; a fold keeps every byte's place.
    head = F.substring(folded(F.substring(text, 1, FIRST_STRIDE)).cast("binary"), 1, FIRST_STRIDE)
    rows = docs.select(row.alias("row")).select(
        "row", F.coalesce(F.octet_length(text), F.lit(0)).alias("length"), head.alias("group")
    )
    shared = rows.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    first = stored(
        rows.join(stored(shared, "shared").hint("merge"), ["length", "group"], "left").select(
            F.monotonically_increasing_id().alias("at"), "row", "length", "group", F.col("n").isNotNull().alias("open")
        ),
        "copies",
    )
    alone = first.where("not open").select(
        "row", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    done, rest = [alone], first.where("open").drop("open")
    start, stride = FIRST_STRIDE, FIRST_STRIDE * STRIDE_GROWTH
    while not rest.isEmpty():
        end = start + stride
        part = F.substring(folded(text).cast("binary"), start + 1, stride)
        keyed = rest.withColumn("part", part)
        groups = keyed.groupBy("length", "group", "part").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct(doc_id.alias("id"), "at")).alias("best"), F.min("at").alias("next")
        )
        split = stored(
            keyed.join(stored(groups, "groups").hint("merge"), ["length", "group", "part"]).select(
                "at",
                "row",
                "length",
                F.col("next").cast("string").cast("binary").alias("group"),
                "n",
                "best",
                ((F.col("n") == 1) | (F.col("length") <= end)).alias("ended"),
            ),
            "copies",
        )
        done.append(
            split.where("ended").select(
                "row",
                F.col("best.id").alias("keep_id"),
                F.col("n").alias("group_size"),
                (F.col("at") == F.col("best.at")).alias("kept"),
            )
        )
        rest = split.where("not ended").select("at", "row", "length", "group")
        # A column of a binary holds less than 2 GB, so no text is longer than that.
        start, stride = end, min(stride * STRIDE_GROWTH, 1 << 30)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one row is kept of each group of equal texts."""
    return group_copies(docs, id_column, text_column).where("kept").select("row.*")
