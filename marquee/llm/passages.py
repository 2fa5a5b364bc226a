"""Quality classifier over passages: attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded by one dense layer, a gated
attention unit weighs the passages, and the weighted mean is scored. Only documents
carry labels; which passages matter is learned from them (after Ilse et al., 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import small_batches
from marquee.llm.labelled import labelled_sample, minimise, sigmoid
from marquee.llm.words import Words, split_words, sums_between, text_index

PASSAGE_WORDS = 64
WORD_BUCKETS = 32
ENCODED, ATTENTION = 16, 8

# Kinds of bytes whose share in a passage is an input.
BYTE_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!",
    b"#$%&*+@^~",
    b"|<>[]{}()=/\\_",
    b"\"'`-",
    b" \t\r",
    b"\n",
]
KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for _number, _members in enumerate(BYTE_KINDS):
    KIND[list(_members)] = _number
FEATURES = len(BYTE_KINDS) + 1 + WORD_BUCKETS + 3

Model = dict[str, np.ndarray]


def passage_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One row of inputs per passage of ``PASSAGE_WORDS`` words, and each text's bounds among them.

    A text without words has one passage of zeros. Inputs are shares of byte kinds
    and of hashed words, the mean word length, the share of words that repeat within
    the passage, and how full the passage is.
    """
    n_words = np.diff(words.bounds)
    count = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bounds = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(count)), count)
    first = words.bounds[owner] + PASSAGE_WORDS * (np.arange(bounds[-1]) - bounds[owner])
    size = np.minimum(words.bounds[owner + 1] - first, PASSAGE_WORDS)
    passage = np.repeat(np.arange(len(owner)), size)
    features = np.zeros((len(owner), FEATURES), np.float32)

    # A passage reaches from its first word to that of the next one.
    begins = np.append(words.starts, len(words.data))
    edges = np.where(first == words.bounds[owner], words.offsets[owner], begins[np.minimum(first, len(begins) - 1)])
    edges = np.append(edges, len(words.data))
    lengths = np.maximum(np.diff(edges), 1)
    kinds = KIND[words.data]
    for kind in range(len(BYTE_KINDS) + 1):
        features[:, kind] = sums_between(kinds == kind, edges) / lengths
    at = len(BYTE_KINDS) + 1
    bucket = (words.hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    counts = np.bincount(passage * WORD_BUCKETS + bucket, minlength=len(owner) * WORD_BUCKETS)
    full = np.maximum(size, 1)
    features[:, at : at + WORD_BUCKETS] = counts.reshape(len(owner), WORD_BUCKETS) / full[:, None]
    keys = np.sort((passage.astype(np.uint64) << np.uint64(32)) | (words.hashes >> np.uint64(32)))
    repeats = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64)
    features[:, -3] = np.bincount(passage, words.ends - words.starts, len(owner)) / full / 10
    features[:, -2] = np.bincount(repeats, minlength=len(owner)) / full
    features[:, -1] = size / PASSAGE_WORDS
    return features, bounds


def _forward(p: Model, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    starts = bounds[:-1]
    owner = np.repeat(np.arange(len(starts)), np.diff(bounds))
    h = np.tanh((x - p["mean"]) / p["scale"] @ p["encode"] + p["encode_bias"])
    v, u = np.tanh(h @ p["v"]), sigmoid(h @ p["u"])
    logits = (v * u) @ p["attend"]
    e = np.exp(logits - np.maximum.reduceat(logits, starts)[owner])
    a = e / np.add.reduceat(e, starts)[owner]
    z = np.add.reduceat(a[:, None] * h, starts)
    return owner, h, v, u, a, z, sigmoid(z @ p["out"] + p["bias"])


def _gradients(p: Model, x: np.ndarray, bounds: np.ndarray, truth: np.ndarray) -> Model:
    owner, h, v, u, a, z, score = _forward(p, x, bounds)
    d_score = (score - truth) / len(truth)
    d_z = d_score[:, None] * p["out"]
    by_passage = np.sum(d_z[owner] * h, 1)
    d_logit = a * (by_passage - np.add.reduceat(a * by_passage, bounds[:-1])[owner])
    d_gate = d_logit[:, None] * p["attend"]
    d_v, d_u = d_gate * u * (1 - v * v), d_gate * v * u * (1 - u)
    d_h = (a[:, None] * d_z[owner] + d_v @ p["v"].T + d_u @ p["u"].T) * (1 - h * h)
    decay = 1e-4
    return {
        "encode": ((x - p["mean"]) / p["scale"]).T @ d_h + decay * p["encode"],
        "encode_bias": d_h.sum(0),
        "v": h.T @ d_v + decay * p["v"],
        "u": h.T @ d_u + decay * p["u"],
        "attend": (v * u).T @ d_logit,
        "out": z.T @ d_score + decay * p["out"],
        "bias": d_score.sum(keepdims=True),
    }


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4000, epochs: int = 40) -> Model | None:
    """Train on at most ``most`` labelled documents outside the held-out fifth.

    Returns None without labels of both kinds. Only passage inputs reach the driver.
    """

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            features, bounds = passage_features(split_words(batch["text"]))
            rows = [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "passages": pa.array(rows, pa.binary())})

    sample = labelled_sample(docs, labels, label, most).mapInArrow(inputs, "label int, passages binary").toArrow()
    truth = (sample["label"].to_numpy() > 0).astype(np.float32)
    if not 0 < truth.sum() < len(truth):
        return None
    bags = [np.frombuffer(row.as_py(), np.float32).reshape(-1, FEATURES) for row in sample["passages"]]
    everything = np.concatenate(bags)
    random = np.random.default_rng(3)

    def layer(*shape: int) -> np.ndarray:
        return (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    fixed = {"mean": everything.mean(0), "scale": everything.std(0) + np.float32(0.01)}
    model = {
        "encode": layer(FEATURES, ENCODED),
        "encode_bias": np.zeros(ENCODED, np.float32),
        "v": layer(ENCODED, ATTENTION),
        "u": layer(ENCODED, ATTENTION),
        "attend": layer(ATTENTION),
        "out": layer(ENCODED),
        "bias": np.zeros(1, np.float32),
    }

    def gradients(p: Model, batch: np.ndarray) -> Model:
        chosen = [bags[i] for i in batch]
        bounds = np.concatenate([[0], np.cumsum([len(bag) for bag in chosen])])
        return _gradients(p | fixed, np.concatenate(chosen), bounds, truth[batch])

    return minimise(model, gradients, len(bags), epochs, batch=64, rate=0.01) | fixed


def score(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``, the score between 0 and 1 and higher for better texts.

    Without a model every score is 0.5. Null texts count as empty, and an empty text
    is one empty passage.
    """
    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scorer(model, "text", ["doc_id"]), f"doc_id {kind}, score double")


def accepted(docs: DataFrame, model: Model | None, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with their own columns."""
    run = _scorer(model, text_column, docs.columns)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            good = batch.column(batch.num_columns - 1).to_numpy() >= threshold
            rows = pa.RecordBatch.from_arrays(batch.columns[:-1], batch.schema.names[:-1])
            yield rows.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def _scorer(model: Model | None, text_column: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            scores = np.full(batch.num_rows, 0.5)
            if model is not None and batch.num_rows:
                features, bounds = passage_features(split_words(batch[text_column]))
                scores = _forward(model, features, bounds)[-1].astype(np.float64)
            columns = [batch[name] for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*keep, "score"])

    return run
