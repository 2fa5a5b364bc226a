"""Secrets in texts: fixed patterns, and a conditional random field over words.

The field tags every word of a text as outside, begin or inside of a secret. It
sees the shape of a word and of its neighbours, the neighbouring words themselves,
and how many digit-bearing words the whole text has. It learns from excerpts whose
secrets the patterns mark, and adds what looks and stands like a secret without
matching a pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm import chains
from marquee.llm.batches import small_batches
from marquee.llm.labelled import minimise
from marquee.llm.spans import Span, added, excerpts, joined
from marquee.llm.words import Words, split_words, sums_between

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
# Java pattern of texts that may hold a secret, to find examples.
HINT = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

BYTES = np.arange(256)
DIGITS = (BYTES >= 48) & (BYTES < 58)
UPPER = (BYTES >= 65) & (BYTES < 91)
LETTERS = UPPER | (BYTES >= 97) & (BYTES < 123)
SHAPES, WORDS, DENSITIES = 512, 4096, 8
TABLES = {
    "shape": SHAPES,
    "shape_before": SHAPES,
    "shape_after": SHAPES,
    "word_before": WORDS,
    "second_before": WORDS,
    "word_after": WORDS,
    "density": DENSITIES * 8,
}
EXCERPT = 200
LEAST_LENGTH = 6
LENGTH = 24

Model = dict[str, np.ndarray]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def word_features(words: Words) -> dict[str, np.ndarray]:
    """For each feature, the number of its value at every word."""
    edges = np.append(words.starts, len(words.data))
    size = words.ends - words.starts
    digits, upper, letters = (sums_between(kind[words.data], edges) for kind in (DIGITS, UPPER, LETTERS))
    other = size - digits - letters
    length = np.minimum(np.log2(np.maximum(size, 1) * 2).astype(np.int64), 7)

    def quarter(part: np.ndarray) -> np.ndarray:
        return np.minimum(4 * part // np.maximum(size, 1), 3) + (part > 0)

    # Length, then the shares of digits and capitals, then whether anything else occurs.
    shape = length * 64 + np.minimum(quarter(digits), 3) * 16 + np.minimum(quarter(upper), 3) * 4 + np.minimum(other, 3)
    word = (words.hashes >> np.uint64(52)).astype(np.int64)
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    with_digits = sums_between(digits > 0, words.bounds)
    density = np.minimum(np.log2(with_digits + 1).astype(np.int64), DENSITIES - 1)[texts] * 8 + length

    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        result = np.zeros_like(values)
        if by > 0:
            result[by:] = values[:-by]
            result[by:][texts[by:] != texts[:-by]] = 0
        else:
            result[:by] = values[-by:]
            result[:by][texts[:by] != texts[-by:]] = 0
        return result

    return {
        "shape": shape,
        "shape_before": shifted(shape, 1),
        "shape_after": shifted(shape, -1),
        "word_before": shifted(word, 1),
        "second_before": shifted(word, 2),
        "word_after": shifted(word, -1),
        "density": density,
    }


def fit(docs: DataFrame, most: int = 1000) -> Model | None:
    """Learn from excerpts of at most ``most`` documents; None if they hold no secret."""
    texts = excerpts(docs, HINT, pattern_spans, most, EXCERPT)
    inputs: dict[str, list[np.ndarray]] = {name: [] for name in TABLES}
    tags: list[np.ndarray] = []
    for text in texts:
        words = split_words(pa.array([text], pa.string()))
        if len(words.starts) < LENGTH:
            continue
        features = word_features(words)
        truth = np.zeros(len(words.starts), np.int64)
        for _, start, end in pattern_spans(text):
            a, b = len(text[:start].encode()), len(text[:end].encode())
            inside = np.flatnonzero((words.starts < b) & (words.ends > a))
            truth[inside] = 2
            truth[inside[:1]] = 1
        for start in {*range(0, len(truth) - LENGTH + 1, LENGTH), len(truth) - LENGTH}:
            tags.append(truth[start : start + LENGTH])
            for name in TABLES:
                inputs[name].append(features[name][start : start + LENGTH])
    if not tags or not np.any(tags):
        return None
    truth, columns = np.array(tags), {name: np.array(rows) for name, rows in inputs.items()}
    random = np.random.default_rng(5)

    def gradients(p: Model, batch: np.ndarray) -> Model:
        # Leaving out features at random keeps any single one from explaining everything.
        used = {name: rows[batch] for name, rows in columns.items() if random.random() > 0.2}
        scores = p["bias"] + sum((p[name][rows] for name, rows in used.items()), np.zeros((1, 1, 3), np.float32))
        scores = np.broadcast_to(scores, (len(batch), LENGTH, 3)).astype(np.float32)
        by_score, moves = chains.gradients(scores, truth[batch], p["moves"])
        result = {name: 1e-4 * p[name] for name in TABLES}
        for name, rows in used.items():
            np.add.at(result[name], rows, by_score)
        return result | {"bias": by_score.sum((0, 1)), "moves": moves + 1e-4 * p["moves"]}

    start = {name: np.zeros((size, 3), np.float32) for name, size in TABLES.items()}
    start |= {"bias": np.zeros(3, np.float32), "moves": np.zeros((3, 3), np.float32)}
    return minimise(start, gradients, len(truth), epochs=8, batch=64, rate=0.05)


def tagged_spans(texts: list[str], words: Words, model: Model) -> list[list[Span]]:
    """Spans that the field finds in each text, without quotes and punctuation around them."""
    scores = np.tile(model["bias"], (len(words.starts), 1))
    for name, rows in word_features(words).items():
        scores += model[name][rows]
    tags = chains.decode(scores, words.bounds, model["moves"])
    result: list[list[Span]] = [[] for _ in texts]
    for first in np.flatnonzero((tags > 0) & ((tags == 1) | (np.append(0, tags[:-1]) == 0))).tolist():
        text = int(np.searchsorted(words.bounds, first, side="right")) - 1
        last = first
        while last + 1 < words.bounds[text + 1] and tags[last + 1] == 2:
            last += 1
        begin = words.offsets[text]
        start = len(words.data[begin : words.starts[first]].tobytes().decode())
        found = words.data[words.starts[first] : words.ends[last]].tobytes().decode()
        core = re.search(r"[^\W_](?:.*[^\W_])?", found, re.DOTALL)
        # The field alone decides on words of letters or digits only: they can be passphrases or numeric keys.
        if core and len(core[0]) >= LEAST_LENGTH:
            result[text].append(("model", start + core.start(), start + core.end()))
    return result


def scan(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every document: doc_id, ``patterns`` and ``found``, spans as kind:start:end.

    ``patterns`` has the spans of the fixed patterns, ``found`` also those that only
    the model sees (kind ``model``). Null texts have none. Positions count code points.
    """
    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = [text or "" for text in batch["text"].to_pylist()]
            base = [pattern_spans(text) for text in texts]
            more: list[list[Span]] = [[] for _ in texts]
            if model is not None:
                more = tagged_spans(texts, split_words(batch["text"]), model)
            every = [sorted(b + added(b, m), key=lambda s: (s[1], (*KINDS, "model").index(s[0]))) for b, m in zip(base, more, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(joined, base), pa.string()), pa.array(map(joined, every), pa.string())],
                ["doc_id", "patterns", "found"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, patterns string, found string")
