"""Fingerprints: estimates against true similarity, and comparisons against a plain loop."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import fingerprints

WORDS = [f"word{i}" for i in range(3000)]


def _shingles(text):
    words = text.lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _similarity(a, b):
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def _near(texts, others):
    return fingerprints.likeness(*(fingerprints.fingerprints(pa.array(side, pa.string())) for side in (texts, others)))


@pytest.mark.parametrize("length", [40, 400, 4000])
def test_likeness_estimates_similarity(length):
    pick = random.Random(length)
    texts, others = [], []
    for i in range(120):
        words = pick.choices(WORDS, k=length)
        cut = length * (i % 12) // 12
        texts.append(" ".join(words))
        others.append(" ".join(words[:cut] + pick.choices(WORDS, k=length - cut)))
    error = _near(texts, others) - [_similarity(a, b) for a, b in zip(texts, others, strict=True)]
    # Few shingles fill few bins, so short texts are estimated less closely.
    spread = 1.6 * np.sqrt(0.25 / min(length, fingerprints.BINS) + 0.19 / fingerprints.BINS)
    assert error.std() < spread
    assert abs(error.mean()) < 0.03


def test_every_bin_is_filled_from_one_that_was_reached():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 7, np.uint64))
    filled = fingerprints.bins(hashes, np.array([0, 7, 7]))
    assert set(filled[0].tolist()) == set(hashes.tolist())
    assert not filled[1].any()


def test_odd_texts():
    texts = ["", " \n", "One", "one", "one two", "x" * 9_000_000, "a b c d e f " * 200_000, None]
    prints = fingerprints.fingerprints(pa.array(texts, pa.string()))
    assert [bool(p) for p in prints] == [False, False, True, True, True, True, True, False]
    assert prints[2] == prints[3] != prints[4]
    assert fingerprints.likeness([b"", b"", prints[2]], [b"", prints[2], prints[2]]).tolist() == [1, 0, 1]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with odd ones, in no order, and columns that clash with the answer's."""
    pick = random.Random(8)
    rows = [(i * 3, " ".join(pick.choices(WORDS, k=pick.randrange(60))), "x", True) for i in range(200)]
    rows += [(601, None, None, None), (602, "", "x", True), (603, "äöü€😀 ABC", "x", True), (None, "no number", "x", True), rows[7]]
    pick.shuffle(rows)
    return rows


def _plain(rows):
    docs = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0], r[1]))
    result = []
    for (doc_id, text), (_, following) in zip(docs, docs[1:] + docs[:1], strict=True):
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + following[:quarter]
        own, other, after = fingerprints.fingerprints(pa.array([text, changed, following]))
        near = fingerprints.likeness([own, own], [other, after]).tolist()
        result.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, other, *near))
    return sorted(result, key=str)


@pytest.mark.parametrize("count", [1, 2, None])
def test_comparison_with_edited_and_next_text(spark, rows, count):
    docs = spark.createDataFrame(rows[:count], "doc_id long, text string, fingerprint string, last boolean")
    found = fingerprints.compare_edited(docs.repartition(4)).collect()
    assert sorted(((*r[:3], bytes(r[3]), bytes(r[4]), *r[5:]) for r in found), key=str) == _plain(rows[:count])


def test_fingerprint_column(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, row boolean")
    found = fingerprints.fingerprint(docs)
    assert found.columns == ["doc_id", "text", "row", "fingerprint"]
    assert found.count() == len(rows)
    assert fingerprints.fingerprint(docs.limit(0)).isEmpty()
    assert fingerprints.compare_edited(docs.limit(0)).isEmpty()
