"""Passages that occur more than once in a corpus, found by counting seeds and windows.

A passage counts from ``window`` words on. Every window of that length picks a seed,
the smallest hash among its eight-word sequences, so equal windows have equal seeds
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Neighbouring windows mostly pick
the same seed and form a run, about one per fourteen words.

Runs whose seed occurs nowhere else are dropped. For the others, if all runs
of a seed read the same from end to end, all of their windows repeat. Where they
differ, their windows are compared one by one, each distinct run once however often
it occurs. Joined windows are the maximal repeats. Seeds and windows are counted,
never paired, so a passage that is in a third of all documents costs one row per task.

Equal texts are handled as one text that counts several times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches
from marquee.llm.storage import stored
from marquee.llm.words import Words, mixed, sequence_hashes, split_words, whole_sequences

WINDOW = 35
SEED_WORDS = 8


def text_key(text: Column) -> Column:
    """Digest that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def seed_places(seeds: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words, where the smallest of its seed hashes stands, the first of equal ones."""
    smallest, place = seeds, np.arange(len(seeds))
    reach, wanted = 1, window - SEED_WORDS + 1
    while reach < wanted:  # minima over spans that double until two of them cover the window
        step = min(reach, wanted - reach)
        later = smallest[step:] < smallest[:-step]
        smallest = np.where(later, smallest[step:], smallest[:-step])
        place = np.where(later, place[step:], place[:-step])
        reach += step
    return place


def seed_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows whose seed stands in one place: first word, number of windows, seed, and a hash of all words.

    Equal windows have their seeds at equal distances, so no two of one run are equal.
    """
    at = whole_sequences(words, window)
    if not len(at):
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    seeds, windows = sequence_hashes(words.hashes, SEED_WORDS), sequence_hashes(words.hashes, window)[at]
    places = seed_places(seeds, window)[at]
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    lengths = np.diff(np.append(starts, len(at)))
    # A run has fewer windows than a window has words, so its first and its last window cover it.
    spans = windows[starts] * np.uint64(3) + windows[starts + lengths - 1] * np.uint64(5) + lengths.astype(np.uint64)
    return at[starts], lengths, seeds[places[starts]], mixed(spans)


def _text_rows(texts: DataFrame, window: int) -> DataFrame:
    """Per row of (key, text): key, n_words, digest of the words joined by one space, and the runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"])
            first, lengths, seeds, spans = seed_runs(words, window)
            bounds = np.searchsorted(first, words.bounds)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            runs = pa.StructArray.from_arrays(
                [
                    pa.array((first - words.bounds[owner]).astype(np.int32)),
                    pa.array(lengths.astype(np.int32)),
                    pa.array(seeds.astype(np.int64)),
                    pa.array(spans.astype(np.int64)),
                ],
                ["first", "windows", "seed", "span"],
            )
            digests = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "key": batch["key"],
                    "n_words": np.diff(words.bounds),
                    "words_sha256": digests,
                    "runs": pa.ListArray.from_arrays(bounds.astype(np.int32), runs),
                }
            )

    return texts.mapInArrow(
        run,
        "key binary, n_words long, words_sha256 string, "
        "runs array<struct<first: int, windows: int, seed: bigint, span: bigint>>",
    )


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Every window of the chosen runs of (at, text, runs), with the number of times that its run occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"])
            hashes = sequence_hashes(words.hashes, window)
            runs = batch["runs"].flatten()
            first, length, times = (runs.field(name).to_numpy() for name in ("first", "windows", "times"))
            owner = np.repeat(np.arange(batch.num_rows), [len(r) for r in batch["runs"]])
            inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            place = np.repeat(first, length) + inner
            owner = np.repeat(owner, length)
            yield pa.RecordBatch.from_pydict(
                {
                    "at": pa.array(batch["at"].to_numpy()[owner]),
                    "first": place.astype(np.int32),
                    "window": hashes[words.bounds[owner] + place].astype(np.int64),
                    "times": np.repeat(times, length),
                }
            )

    return texts.mapInArrow(run, "at long, first int, window long, times long")


def find_repeats(docs: DataFrame, window: int = WINDOW, text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """All passages of at least ``window`` words that occur more than once in ``docs``.

    Returns two tables. The first has one row per distinct text: ``key`` (see
    ``text_key``), n_words and words_sha256 (digest of the words joined by one
    space). The second has the texts with repeats: key, text, and ``repeats``, word
    ranges (first, end) whose union is what repeats. A repeat within one text counts.
    """
    text = docs[f"`{text_column}`"]
    rows = docs.select(text_key(text).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    texts = stored(
        _text_rows(rows, window)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("n_words").alias("n_words"),
            F.first("words_sha256").alias("words_sha256"),
            F.first("runs").alias("runs"),
        ),
        "texts",
    )
    runs = texts.select("key", "copies", F.explode("runs").alias("run")).select("key", "copies", "run.*")
    # Counts are stored before they are joined: only then can Spark split a very frequent seed.
    seeds = (
        runs.groupBy("seed")
        .agg(F.sum("copies").alias("times"), F.min("span").alias("low"), F.max("span").alias("high"))
        .where("times > 1")
        .select("seed", (F.col("low") < F.col("high")).alias("differs"))
    )
    runs = stored(runs.join(stored(seeds, "seeds"), "seed"), "runs")
    affected = stored(
        rows.join(runs.select("key").distinct(), "key", "left_semi")
        .dropDuplicates(["key"])
        .withColumn("at", F.monotonically_increasing_id()),
        "affected",
    )

    # Distinct runs of the seeds whose runs differ, each with one place where it stands.
    kinds = stored(
        runs.where("differs")
        .groupBy("seed", "span", "windows")
        .agg(F.sum("copies").alias("times"), F.min(F.struct("key", "first")).alias("place")),
        "kinds",
    )
    chosen = kinds.groupBy("place.key").agg(
        F.collect_list(F.struct(F.col("place.first").alias("first"), "windows", "times")).alias("runs")
    )
    windows = stored(_windows(affected.join(chosen, "key").select("at", "text", "runs"), window), "windows")
    again = windows.groupBy("window").agg(F.sum("times").alias("times")).where("times > 1").select("window")
    single = windows.where("times = 1").join(stored(again, "windows"), "window").select("at", "first", (F.col("first") + window).alias("end"))

    often = kinds.where("times > 1").select("seed", "span", "windows")
    whole = runs.where("not differs").select("key", "first", "windows").unionByName(
        runs.where("differs").join(often, ["seed", "span", "windows"]).select("key", "first", "windows")
    )
    whole = whole.join(affected.select("key", "at"), "key").select(
        "at", "first", (F.col("first") + F.col("windows") + (window - 1)).alias("end")
    )
    ranges = single.unionByName(whole).groupBy("at").agg(F.collect_list(F.struct("first", "end")).alias("repeats"))
    return texts.drop("runs", "copies"), affected.join(ranges, "at").select("key", "text", "repeats")


def cut(texts: DataFrame) -> DataFrame:
    """(key, n_removed, kept_text) for texts with ``repeats``: the words outside of all ranges, joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            kept_texts, removed = [], []
            for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"], strict=True):
                words = text.encode().split()
                ranges = repeats.values
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, ranges.field("first").to_numpy(), 1)
                np.add.at(edges, ranges.field("end").to_numpy(), -1)
                keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                kept_texts.append(b" ".join([words[i] for i in keep]).decode())
                removed.append(len(words) - len(keep))
            yield pa.RecordBatch.from_pydict(
                {"key": batch["key"], "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept_texts, pa.string())}
            )

    return texts.select("key", "text", "repeats").mapInArrow(run, "key binary, n_removed long, kept_text string")


def without_repeats(docs: DataFrame, window: int = WINDOW, text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut from ``text_column``; other texts stay as they are."""
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    text = F.col("row").getField(text_column)
    joined = docs.select(row.alias("row"), text_key(docs[f"`{text_column}`"]).alias("key")).join(
        cut(find_repeats(docs, window, text_column)[1]), "key", "left"
    )
    columns = [
        F.coalesce("kept_text", text).alias(name) if name == text_column else F.col("row").getField(name).alias(name)
        for name in docs.columns
    ]
    return joined.select(*columns)


def repeat_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and a digest of the words that are left, for every document."""
    texts, repeated = find_repeats(docs.select("text"), window)
    shorter = cut(repeated).select("key", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    answers = texts.join(shorter, "key", "left").select(
        "key",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"),
    )
    return docs.select("doc_id", text_key(F.col("text")).alias("key")).join(answers, "key").drop("key")
