"""Linear-chain conditional random fields in numpy: training gradients and decoding."""

from __future__ import annotations

import numpy as np


def gradients(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean negative log-likelihood for sequences of one length.

    ``scores`` is (sequences, length, tags), ``moves`` the transition scores. Returns
    expected minus true counts, for the scores and for the transitions.
    """
    n, length, kinds = scores.shape
    local, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (local[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = now / now.sum(1, keepdims=True)
    expected = ahead * behind
    expected /= expected.sum(2, keepdims=True)
    later = local[:, 1:] * behind[:, 1:]
    total = np.einsum("nti,ij,ntj->nt", ahead[:, :-1], step, later)
    pairs = np.einsum("nti,ntj->ij", ahead[:, :-1] / total[..., None], later) * step
    np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
    return (expected - np.eye(kinds, dtype=scores.dtype)[tags]) / n, (pairs / n).astype(scores.dtype)


def decode(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tags (Viterbi) for sequences that lie one after the other in ``scores``.

    All sequences advance together, longest first, so those that have ended drop out.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1 if len(lengths) else 1), side="left")
    tags, back = np.zeros(len(scores), np.int8), np.zeros(scores.shape, np.int8)
    if not len(scores):
        return tags
    best = scores[starts[: active[0]]].copy()
    for t in range(1, lengths[0]):
        n = active[t]
        options = best[:n, :, None] + moves
        back[starts[:n] + t] = options.argmax(1)
        best[:n] = options.max(1) + scores[starts[:n] + t]
    last = best.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        n = active[t]
        tags[starts[:n] + t] = last[:n]
        last[:n] = back[starts[:n] + t, last[:n]]
    return tags
