"""Exact copies, near copies and repeated passages against brute force, odd rows included."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from marquee.llm import exact_copies, near_copies, repeats

SCHEMA = "doc_id long, text string, kept string, row int"


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: edited copies, shared passages, loops, and odd rows with clashing column names."""
    pick = random.Random(4)

    def word():
        return "".join(pick.choices("abcdeÉß", k=5))

    base = [word() for _ in range(120)]
    texts = [" ".join(base)] * 3
    for edits in range(12):
        copy = list(base)
        for _ in range(edits):
            copy[pick.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    shared = " ".join(base[20:70])
    texts += [f"{' '.join(word() for _ in range(40))} {shared} {' '.join(word() for _ in range(30))}" for _ in range(6)]
    texts += [" ".join(["loop"] * 90), "\n".join([" ".join(base[:38])] * 3), "x" * 9000, "x" * 8999 + "y", "X" * 9000]
    texts += [None, "", " \n", "One", "one", "one two", "one\x85two"]
    return [(i, t, "other", 1) for i, t in enumerate(texts)] + [(5, texts[5], "other", 1), (None, texts[3], None, None)]


def test_exact_copies(spark, rows):
    found = exact_copies.group_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[_fold(text)].append(-1 if doc_id is None else doc_id)
    assert len(found) == len(rows)
    assert Counter(r["row"]["text"] for r in found) == Counter(r[1] for r in rows)
    for r in found:
        ids = groups[_fold(r["row"]["text"])]
        assert (r["keep_id"], r["group_size"]) == (max(ids), len(ids))
    kept = [_fold(r["row"]["text"]) for r in found if r["kept"]]
    assert sorted(kept) == sorted(groups)


def test_near_copies(spark, rows):
    found = near_copies.group_near_copies(spark.createDataFrame(rows, SCHEMA), length=3, percent=85).collect()
    sets = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in _fold(text).encode().split()]
        shingles = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
        sets.append((doc_id, shingles))
    label = list(range(len(sets)))
    for _ in sets:  # spread the smallest row number over links
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    smallest = {k: min((d for (d, _), n in zip(sets, label, strict=True) if n == k and d is not None), default=None) for k in label}
    want = Counter((d, len(s), smallest[k]) for (d, s), k in zip(sets, label, strict=True))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_repeated_passages(spark, rows):
    found = repeats.repeat_report(spark.createDataFrame(rows, SCHEMA)).collect()
    split = [(d, (t or "").encode().split()) for d, t, *_ in rows]
    starts = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    want = Counter()
    for doc_id, words in split:
        gone = {i + k for i in range(len(words) - 34) if starts[tuple(words[i : i + 35])] > 1 for k in range(35)}
        want[doc_id, len(words), len(gone)] += 1
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in found) == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.without_copies(empty).columns == empty.columns
    assert exact_copies.without_copies(empty).isEmpty()
    assert near_copies.without_near_copies(empty).isEmpty()
    assert repeats.without_repeats(empty).isEmpty()


def test_filters_keep_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for smaller in (exact_copies.without_copies(docs), near_copies.without_near_copies(docs), repeats.without_repeats(docs)):
        assert smaller.columns == docs.columns
        assert 0 < smaller.count() <= docs.count()
    clashing = docs.withColumnsRenamed({"kept": "kept_text", "row": "key"})
    assert [r["kept_text"] for r in repeats.without_repeats(clashing).where("doc_id = 0").collect()] == ["other"]
