"""Bounded, repeatable samples of labelled documents, and an optimiser for small numpy models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, training_only: bool = True) -> DataFrame:
    """(label, text) of at most ``most`` labelled documents, the first in hash order of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label``. Rows without an id
    or a label are left out. The ids are chosen before the texts are read, so the side
    that Spark broadcasts never has more than ``most`` rows.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if training_only:
        rows = rows.where(~held_out(F.col("doc_id")))
    chosen = rows.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def minimise(
    parameters: dict[str, np.ndarray],
    gradients: Callable[[dict[str, np.ndarray], np.ndarray], dict[str, np.ndarray]],
    examples: int,
    epochs: int,
    batch: int,
    rate: float,
    seed: int = 0,
) -> dict[str, np.ndarray]:
    """Adam over random batches of example numbers; the rate falls to nothing at the end."""
    random = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in parameters.items()}
    square = {k: np.zeros_like(v) for k, v in parameters.items()}
    step, steps = 0, epochs * -(-examples // batch)
    for _ in range(epochs):
        order = random.permutation(examples)
        for start in range(0, examples, batch):
            step += 1
            for k, g in gradients(parameters, order[start : start + batch]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                scale = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                parameters[k] = (parameters[k] - scale * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(g.dtype)
    return parameters


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
