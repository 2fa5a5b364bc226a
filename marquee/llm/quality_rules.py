"""Quality rules: text statistics, and a calibrated n-gram model behind a fixed threshold.

The model is a logistic regression on the shares of hashed word and character
n-grams. Its margin is mapped to a probability by a second logistic fit on labelled
rows that the weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import small_batches
from marquee.llm.labelled import labelled_sample, minimise, sigmoid
from marquee.llm.words import (
    SPACE,
    Words,
    mixed,
    sequence_hashes,
    split_words,
    sums_between,
    text_index,
    whole_sequences,
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
KEEP_PROBABILITY = 0.5

WORD_BITS, CHAR_BITS = 12, 11
WORD_LENGTHS, CHAR_LENGTHS = (1, 2), (2, 4)
BUCKETS = len(WORD_LENGTHS) * (1 << WORD_BITS) + len(CHAR_LENGTHS) * (1 << CHAR_BITS)


class RuleModel(NamedTuple):
    """One weight per n-gram bucket, and slope and offset of the calibration."""

    weights: np.ndarray
    slope: float
    offset: float


def statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    characters = (words.data & 0xC0) != 0x80
    n_words = np.diff(words.bounds)
    return {
        "n_words": n_words,
        "word_chars": sums_between(characters & ~SPACE[words.data], words.offsets),
        "n_symbols": sums_between(SYMBOLS[words.data], words.offsets),
        "n_dup_lines": np.array([repeated_lines(text or "") for text in texts.to_pylist()], np.int64),
        "n_repeat_words": sums_between(in_repeats(words), words.bounds),
    }


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeats += line in seen
            seen.add(line)
    return repeats


def in_repeats(words: Words, length: int = REPEAT_WINDOW) -> np.ndarray:
    """For each word, whether a window of ``length`` words around it occurs again in its text."""
    at = whole_sequences(words, length)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(at):
        own = mixed(sequence_hashes(words.hashes, length)[at] + mixed(text_index(words)[at].astype(np.uint64)))
        ordered = np.sort(own)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            found = at[twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own]
            np.add.at(covered, found, 1)
            np.add.at(covered, found + length, -1)
    return np.cumsum(covered[:-1]) > 0


def ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: buckets in text order, and the bounds of each text among them."""
    base = 0
    for length in WORD_LENGTHS:
        at = whole_sequences(words, length)
        hashes = words.hashes if length == 1 else sequence_hashes(words.hashes, length)[at]
        yield base + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), np.searchsorted(at, words.bounds)
        base += 1 << WORD_BITS
    codes = words.data.astype(np.uint32)
    for length in CHAR_LENGTHS:
        joined = np.zeros(max(len(codes) - length + 1, 0), np.uint32)
        for i in range(length):
            joined = (joined << np.uint32(8)) | codes[i : i + len(joined)]
        buckets = base + ((joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHAR_BITS)).astype(np.int64)
        # The last n-grams of a text would reach into the next one.
        ends = np.maximum(words.offsets[1:] - length + 1, words.offsets[:-1])
        inside = np.zeros(len(buckets) + 1, np.int64)
        np.add.at(inside, np.minimum(words.offsets[:-1], len(buckets)), 1)
        np.add.at(inside, np.minimum(ends, len(buckets)), -1)
        keep = np.cumsum(inside[:-1]) > 0
        yield buckets[keep], np.concatenate([[0], np.cumsum(ends - words.offsets[:-1])])
        base += 1 << CHAR_BITS


def margins(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum over the kinds of n-grams of the mean weight of the text's n-grams; 0 for an empty text."""
    total = np.zeros(len(words.bounds) - 1)
    for buckets, bounds in ngram_buckets(words):
        total += sums_between(weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
    return total


def shares(words: Words) -> np.ndarray:
    """The same as a matrix: share of each bucket among the text's n-grams of its kind."""
    texts = len(words.bounds) - 1
    matrix = np.zeros((texts, BUCKETS), np.float32)
    for buckets, bounds in ngram_buckets(words):
        owner = np.repeat(np.arange(texts), np.diff(bounds))
        np.add.at(matrix, (owner, buckets), (1 / np.maximum(np.diff(bounds), 1)).astype(np.float32)[owner])
    return matrix


def fit(docs: DataFrame, labels: DataFrame, most: int = 3000) -> RuleModel:
    """Fit on at most ``most`` labelled documents, a fifth of which only calibrate.

    Without labels of both kinds every text gets probability 1, so that only the
    fixed rules decide.
    """
    rows = labelled_sample(docs, labels, "quality", most).toArrow()
    good = rows["label"].to_numpy() > 0
    if not good.any() or good.all():
        return RuleModel(np.zeros(BUCKETS, np.float32), 0.0, np.inf)
    table = rows["text"].combine_chunks()
    x = np.concatenate([shares(split_words(table.slice(i, 200))) for i in range(0, len(table), 200)])
    learn = np.arange(len(good)) % 5 > 0
    inputs, truth = x[learn], good[learn].astype(np.float32)

    def gradients(p: dict[str, np.ndarray], batch: np.ndarray) -> dict[str, np.ndarray]:
        rows = inputs[batch]
        error = (sigmoid(rows @ p["w"] + p["b"]) - truth[batch]) / len(batch)
        return {"w": error @ rows + 1e-5 * p["w"], "b": error.sum(keepdims=True)}

    start = {"w": np.zeros(BUCKETS, np.float32), "b": np.zeros(1, np.float32)}
    weights = minimise(start, gradients, len(truth), epochs=60, batch=100, rate=0.3)["w"]
    rest = ~learn if 0 < good[~learn].sum() < (~learn).sum() else np.ones(len(good), bool)
    slope, offset = calibration(x[rest] @ weights, good[rest])
    return RuleModel(weights, slope, offset)


def calibration(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit of ``good`` on the margin, with smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    scale = margin.std() or 1.0
    x = np.stack([(margin - margin.mean()) / scale, np.ones(len(margin))], 1)
    fit = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ fit)
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * fit)
        fit += step / max(1.0, np.abs(step).max())
    return float(fit[0] / scale), float(fit[1] - fit[0] * margin.mean() / scale)


def apply_rules(docs: DataFrame, model: RuleModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics, probability and verdict for every row of ``docs``.

    Returns doc_id, the five statistics, ``probability`` that the text is good,
    ``base_failed`` (too few words, or too many in repeated windows) and ``kept``.
    A null text has no words and fails.
    """
    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"])
            found = statistics(batch["text"], words)
            probability = sigmoid(model.slope * margins(words, model.weights) + model.offset)
            failed = (found["n_words"] < LEAST_WORDS) | (
                100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]
            )
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], **found, "probability": probability, "base_failed": failed}
                | {"kept": ~failed & (probability >= KEEP_PROBABILITY)}
            )

    return rows.mapInArrow(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "probability double, base_failed boolean, kept boolean",
    )
