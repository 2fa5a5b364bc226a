"""Word sequences that belong together: frequent phrases of a corpus, ranked per language.

Phrases are mined shard by shard (SON; Savasere, Omiecinski and Navathe, 1995). Each
shard, a few megabytes of text, counts everything that occurs in it; what the shards
report is united, and the phrases that may be frequent are then counted exactly:

1. Shards count words and word pairs by hash. The sums say which may be frequent.
2. Shards count phrases of three and more words all of whose pairs may be frequent.
3. Everything that is left is counted exactly, by its spelling.

A shard's share of the asked support is under one occurrence as soon as there are more
shards than that support, so shards report all they see, cut to four bytes and a small
count each. Hashes travel in ranges that grow in number, not in size, with the corpus.
Between the steps each task gets a filter of fixed size. A filter never loses a
frequent phrase; if a corpus fills it, the next step only moves more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches
from marquee.llm.storage import stored
from marquee.llm.words import Words, mixed, sequence_hashes, split_words, text_bytes, text_index

LONGEST = 4
# A filter has this many bits, as a power of two: 16 MB.
FILTER_BITS = 27
# Hashes that a range holds on average.
RANGE_HASHES = 4_000_000

# Characters that end a piece of text, besides line ends; no phrase crosses them.
BREAKS = b".,;:!?"
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[list(BREAKS)] = ord("\n")


class Shard:
    """Words of some texts, the piece each stands in, and its language."""

    def __init__(self, texts: pa.RecordBatch):
        offsets, data = text_bytes(texts["text"])
        plain = PLAIN[data]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(plain)]
        self.words: Words = split_words(pa.Array.from_buffers(pa.string(), texts.num_rows, buffers), fold=True)
        owner = text_index(self.words)
        breaks = np.flatnonzero((plain >= 0x0A) & (plain <= 0x0D))
        self.pieces = np.searchsorted(breaks, self.words.starts) + owner
        self.langs, number = np.unique(np.array(texts["lang"].to_pylist(), str), return_inverse=True)
        self.lang = number[owner]
        self.mark = mixed(np.array([zlib.crc32(lang.encode()) for lang in self.langs], np.uint64))[self.lang]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``length`` words, and hashes of phrase and language."""
        hashes = sequence_hashes(self.words.hashes, length)
        at = np.flatnonzero(self.pieces[: len(hashes)] == self.pieces[length - 1 :])
        return at, mixed(hashes[at] ^ self.mark[at] * np.uint64(length))

    def likely(self, length: int, filters: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those phrases that pass the filter for their length, and for the pairs in them."""
        at, hashes = self.phrases(length)
        if length > 2 and 2 in filters:
            first, pairs = self.phrases(2)
            passed = np.zeros(len(self.pieces) + 1, bool)
            passed[first[_passes(filters[2], pairs)]] = True
            keep = reduce(np.logical_and, (passed[at + i] for i in range(length - 1)))
            at, hashes = at[keep], hashes[keep]
        if length in filters:
            keep = _passes(filters[length], hashes)
            at, hashes = at[keep], hashes[keep]
        return at, hashes

    def spelled(self, at: int, length: int) -> str:
        """The phrase that starts at a word, its words joined by one space."""
        words = self.words
        return b" ".join(words.data[words.starts[at] : words.ends[at + length - 1]].tobytes().split()).decode()


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _range_bits(words: int) -> int:
    """Ranges of hashes, as a power of two, that keep each to about RANGE_HASHES."""
    return min(FILTER_BITS - 3, max(3, (2 * words // RANGE_HASHES).bit_length()))


def frequent_filter(texts: DataFrame, lengths: tuple[int, ...], filters: dict[int, np.ndarray], support: int, words: int) -> np.ndarray:
    """Bits of all phrases of these lengths that occur ``support`` times or more in one language.

    ``texts`` has lang and text. Other phrases pass only if their hash shares a bit.
    """
    bits, most = _range_bits(words), min(support, 65_535)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in map(Shard, small_batches(batches, "text")):
            hashes = np.concatenate([shard.likely(length, filters)[1] for length in lengths])
            keys, times = np.unique(hashes >> np.uint64(32 - bits), return_counts=True)
            edges = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
            keys, times = keys.astype(np.uint32), np.minimum(times, most).astype(np.uint16)
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_pydict(
                {
                    "range": pa.array(filled, pa.int32()),
                    "hashes": pa.array([keys[edges[i] : edges[i + 1]].tobytes() for i in filled], pa.binary()),
                    "times": pa.array([times[edges[i] : edges[i + 1]].tobytes() for i in filled], pa.binary()),
                }
            )

    def unite(key: tuple[pa.Scalar, ...], counted: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(part.as_buffer(), np.uint32) for part in counted["hashes"]])
        times = np.concatenate([np.frombuffer(part.as_buffer(), np.uint16) for part in counted["times"]])
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = keys[starts][np.add.reduceat(times, starts, dtype=np.int64) >= most]
        part = np.zeros(1 << (FILTER_BITS - bits), bool)
        part[often >> np.uint32(32 - FILTER_BITS + bits)] = True
        return pa.table({"range": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(part, bitorder="little").tobytes()]})

    counted = texts.mapInArrow(count, "range int, hashes binary, times binary")
    result = np.zeros((1 << bits, 1 << (FILTER_BITS - bits - 3)), np.uint8)
    for row in counted.groupBy("range").applyInArrow(unite, "range int, bits binary").collect():
        result[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return result.ravel()


def count_phrases(texts: DataFrame, support: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all words and phrases of up to ``longest`` words that occur ``support`` times or more.

    ``texts`` has lang and text. Returns (lang, phrase, length, times) and (lang, words).
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    filters: dict[int, np.ndarray] = {}
    short = frequent_filter(texts, (1, 2), filters, support, size // 6)
    filters = {1: short, 2: short}
    if longest > 2:
        longer = range(3, longest + 1)
        filters |= dict.fromkeys(longer, frequent_filter(texts, tuple(longer), filters, support, size // 6))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in map(Shard, small_batches(batches, "text")):
            totals = np.bincount(shard.lang, minlength=len(shard.langs))
            langs, phrases, lengths, times = [*shard.langs], [None] * len(totals), [0] * len(totals), [*totals]
            for length in range(1, longest + 1):
                at, hashes = shard.likely(length, filters)
                _, first, count = np.unique(hashes, return_index=True, return_counts=True)
                langs += shard.langs[shard.lang[at[first]]].tolist()
                phrases += [shard.spelled(i, length) for i in at[first].tolist()]
                lengths += [length] * len(first)
                times += count.tolist()
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array(langs, pa.string()),
                    "phrase": pa.array(phrases, pa.string()),
                    "length": pa.array(lengths, pa.int32()),
                    "times": pa.array(times, pa.int64()),
                }
            )

    counts = texts.mapInArrow(spell, "lang string, phrase string, length int, times long")
    counts = counts.groupBy("lang", "phrase", "length").agg(F.sum("times").alias("times"))
    counts = stored(counts.where((F.col("times") >= support) | F.col("phrase").isNull()), "phrases")
    return counts.where("phrase is not null"), counts.where("phrase is null").select("lang", F.col("times").alias("words"))


def _joined(first: str, last: str) -> F.Column:
    """Words ``first`` to ``last`` of the column ``words``, both counted from 1."""
    return F.expr(f"array_join(slice(words, {first}, {last} - {first} + 1), ' ')")


def collocations(docs: DataFrame, support: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    A phrase is scored at the cut where its two parts are least bound to each other:
    2,000,000 times its count, divided by the sum of both parts' counts and rounded
    down. Phrases that mostly occur inside one longer frequent phrase
    (``covered_percent`` of the time or more) are left to that one.

    ``docs`` has lang and text; other columns are ignored. A-Z count as lower case.
    Null texts count as empty, a null language as ``und``, repeated rows each for
    themselves, and texts of any length are read whole. Returns lang, rank, phrase,
    ``a`` (its count), ``l`` and ``r`` (counts of its parts), ``n`` (words of the
    language) and score; ties go to the more frequent phrase, then to the first in
    byte order.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts, totals = count_phrases(texts, support)
    phrases = counts.where("length > 1").withColumn("words", F.split("phrase", " "))

    cuts = phrases.select("lang", "phrase", "words", "length", F.col("times").alias("a"), F.expr("explode(sequence(1, length - 1))").alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined("1", "k").alias("left"), _joined("k + 1", "length").alias("right"))
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    scored = scored.join(counts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = "explode(filter(flatten(transform(sequence(1, length - 1), i -> transform(sequence(i + 1, length), j -> struct(i, j)))), s -> s.j - s.i < length - 1))"
    inner = phrases.where("length > 2").select("lang", "words", "times", F.expr(spans).alias("span"))
    inner = inner.groupBy("lang", _joined("span.i", "span.j").alias("phrase")).agg(F.max("times").alias("longer"))
    covered = F.coalesce(F.col("longer") * F.lit(100).cast("decimal(3, 0)") >= F.col("a") * F.lit(covered_percent).cast("decimal(3, 0)"), F.lit(False))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        "a",
        F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"),
        F.col("words").alias("n"),
        F.col("cut.score").alias("score"),
    )
