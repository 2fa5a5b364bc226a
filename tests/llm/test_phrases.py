"""Collocations against a plain count of all phrases of small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import phrases


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_collocations(rows, support, top, covered_percent=80):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", _fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= support]
        covered = set()
        for p in often:
            inside = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            covered |= {q for q in inside if 100 * f[p] >= covered_percent * f[q]}
        found = []
        for p in set(often) - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Invented texts from few words, so that phrases repeat and tie, in two languages and none."""
    pick = random.Random(3)
    words = ["New", "york", "new", "York", "é", "ß", "a\x85b", "big", "apple", "x", "of", "the"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", " ; ", "!", "\x0b"]
    rows = []
    for i in range(300):
        text = "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(60)))
        rows.append((pick.choice(["en", "de", None]), text, i, 1))
    rows += [("en", None, 1, 1), ("fr", "", 1, 1), ("en", " .,\n", 1, 1), ("en", "big apple pie " * 5000, 1, 1), rows[3], rows[3]]
    return rows


@pytest.mark.parametrize(("support", "top"), [(30, 2000), (5, 12), (1, 2000)])
def test_collocations_match_plain_counts(spark, rows, monkeypatch, support, top):
    monkeypatch.setattr(phrases, "RANGE_HASHES", 1000)
    docs = spark.createDataFrame(rows, "lang string, text string, words int, times int")
    found = phrases.collocations(docs.repartition(5), support, top)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations([r[:2] for r in rows], support, top)


def test_phrases_pass_a_full_filter(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string, words int, times int")
    monkeypatch.setattr(phrases, "frequent_filter", lambda *_: phrases.np.full(1 << (phrases.FILTER_BITS - 3), 255, "uint8"))
    found = phrases.collocations(docs, 10)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations([r[:2] for r in rows], 10, 2000)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
