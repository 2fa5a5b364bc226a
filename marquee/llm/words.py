"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of anything but ASCII white space. Words are identified by 64-bit
polynomial hashes, computed for all words of a batch in a few array operations;
``sequence_hashes`` does the same for runs of consecutive words.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Words are hashed in slices of this many bytes; a longer word gets a digest instead.
SLICE = 1 << 20
POWERS = np.cumprod(np.full(SLICE, BASE)) * INVERSE
INVERSE_POWERS = np.cumprod(np.full(SLICE, INVERSE)) * BASE


class Words(NamedTuple):
    """Words of a batch: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` holds the
    words ``bounds[t]`` to ``bounds[t + 1]`` and the bytes ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a column of strings, null counting as empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint8)
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return ends - ends[0], np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + SLICE, side="right"))
        if j <= i:
            digest = hashlib.blake2b(data[low : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = data[low : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * POWERS[: len(part)], out=sums[1:])
        first = starts[i:j] - low
        hashes[i:j] = (sums[ends[i:j] - low] - sums[first]) * INVERSE_POWERS[first]
        i = j
    return mixed(hashes)


def split_words(texts: pa.Array, fold: bool = False) -> Words:
    """The words of every text; ``fold`` lower-cases A-Z first."""
    offsets, data = text_bytes(texts)
    if fold:
        data = LOWER[data]
    space = SPACE[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    # Texts lie next to each other, so a word also starts and ends where its text does.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = ~space[edges]
    last[edges - 1] = ~space[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, _word_hashes(data, starts, ends))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, for every position that has so many."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    result, covered = np.zeros(count, np.uint64), 0
    block, size, factor = hashes, 1, int(BASE)
    while True:  # blocks double in length; the binary digits of ``length`` say which are used
        if length & size:
            result = result * np.uint64(factor) + block[covered : covered + count]
            covered += size
        if covered == length:
            return mixed(result)
        block = block[:-size] * np.uint64(factor) + block[size:]
        size, factor = size * 2, factor * factor % (1 << 64)


def whole_sequences(words: Words, length: int) -> np.ndarray:
    """Positions whose next ``length`` words belong to one text."""
    per_text = np.maximum(np.diff(words.bounds) - length + 1, 0)
    ends = np.cumsum(per_text)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.bounds[:-1] - (ends - per_text), per_text)


def text_index(words: Words) -> np.ndarray:
    """For each word, the text that it belongs to."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=sums[1:], dtype=kind)
    return sums[bounds[1:]] - sums[bounds[:-1]]
