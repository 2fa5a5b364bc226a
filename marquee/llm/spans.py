"""Character spans in texts, and bounded samples of labelled text around them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches

Span = tuple[str, int, int]  # kind, start, end; code points, end exclusive
Finder = Callable[[str], list[Span]]


def joined(spans: list[Span]) -> str:
    """kind:start:end of every span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def added(base: list[Span], more: list[Span]) -> list[Span]:
    """The spans of ``more`` that touch none of ``base`` and none accepted before them."""
    taken = sorted((start, end) for _, start, end in base)
    result: list[Span] = []
    i, reached = 0, 0
    for kind, start, end in sorted(more, key=lambda span: span[1]):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start >= reached and not (i < len(taken) and taken[i][0] < end):
            result.append((kind, start, end))
            reached = end
    return result


def excerpts(docs: DataFrame, pattern: str, find: Finder, most: int, width: int) -> list[str]:
    """Excerpts of about 2 * ``width`` characters, at most two from each of ``most`` documents.

    Documents that match ``pattern`` come first, then others, in hash order. One
    excerpt surrounds the first span that ``find`` sees, the other is the text's middle.
    """
    rows = docs.select(F.xxhash64("text").alias("mark"), F.coalesce(F.col("text").rlike(pattern), F.lit(False)).alias("hit"))
    half = most // 2
    hits = rows.where("hit").select("mark").distinct().orderBy("mark").limit(half)
    chosen = hits.union(rows.where("not hit").select("mark").distinct().orderBy("mark").limit(most - half))
    texts = docs.select("text", F.xxhash64("text").alias("mark")).join(F.broadcast(chosen), "mark")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = []
            for text in filter(None, batch["text"].to_pylist()):
                places = [len(text) // 2, *(span[1] for span in find(text)[:1])]
                found += [text[max(0, place - width) : place + width] for place in places]
            yield pa.RecordBatch.from_pydict({"excerpt": pa.array(found, pa.string())})

    table = texts.select("text").mapInArrow(run, "excerpt string").distinct().limit(2 * most).toArrow()
    return sorted(table["excerpt"].to_pylist())
