"""Analyses without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from marquee.plans import people


def _rows(folder: str, table: str, cols: str) -> list[tuple]:
    return duckdb.connect().execute(
        f"SELECT {cols} FROM read_parquet('{os.path.join(folder, table)}.parquet')"
    ).fetchall()


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_most_played_characters(spark, odd):
    seen = set()
    for tconst, ordering, category, chars in _rows(odd, "title_principals", "tconst, ordering, category, characters"):
        if category not in ("actor", "actress") or chars in (None, "\\N"):
            continue
        for name in json.loads(chars):
            form = unicodedata.normalize("NFKC", name.strip()).lower()
            if form:
                seen.add((tconst, ordering, form))
    counts = Counter(form for _, _, form in seen)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.character, r.credits) for r in people.most_played_characters_job(spark, odd).collect()]
    assert got == expected


def test_most_played_characters_folds_case_space_and_form(spark):
    # Invented credits: one name written four ways, plus one other name.
    rows = [
        ("t1", "1", "actor", '["Kit"]'),
        ("t2", "1", "actress", '["  kit "]'),
        ("t3", "1", "actor", '["ＫＩＴ"]'),
        ("t3", "1", "actor", '["ＫＩＴ"]'),
        ("t4", "2", "self", '["Kit"]'),
        ("t5", "1", "actor", '["Lou", "Kit"]'),
        ("t6", "1", "actor", "not json"),
    ]
    df = spark.createDataFrame(rows, "tconst string, ordering string, category string, characters string")
    got = [(r.character, r.credits) for r in people.most_played_characters(df).collect()]
    assert got == [("kit", 4), ("lou", 1)]


def _bipartite(folder):
    by_person, by_title = defaultdict(set), defaultdict(set)
    for tconst, nconst in _rows(folder, "title_principals", "tconst, nconst"):
        by_person[nconst].add(tconst)
        by_title[tconst].add(nconst)
    return by_person, by_title


def test_similar_titles_exact(spark, odd):
    from marquee.plans import similarity
    from marquee.sources.catalog import read_table

    rows = _rows(odd, "title_basics", "tconst, primaryTitle")
    sets = [(t, frozenset(p.lower().split())) for t, p in rows]
    sets = [(t, s) for t, s in sets if len(s) >= 3]
    for threshold in (0.8, 0.5):
        expected = {}
        for i, (ta, sa) in enumerate(sets):
            for tb, sb in sets[i + 1:]:
                sim = len(sa & sb) / len(sa | sb)
                if sim >= threshold:
                    expected[tuple(sorted((ta, tb)))] = sim
        got = similarity.similar_titles(read_table(spark, odd, "title_basics"), threshold=threshold).collect()
        got = {(r.tconst_a, r.tconst_b): r.similarity for r in got}
        assert set(got) == set(expected)
        assert all(abs(got[k] - v) < 1e-12 for k, v in expected.items())


def test_similar_titles_identical_and_near(spark):
    from marquee.plans import similarity

    # Invented titles: three spellings of one title, one near copy and two others.
    rows = [
        ("t1", "The Long Night Road"),
        ("t2", "the long  night road"),
        ("t3", "The Long Night Road Home"),
        ("t4", "Long Night"),
        ("t5", "A Quiet Small Harbour"),
        ("t6", "THE LONG NIGHT ROAD"),
    ]
    df = spark.createDataFrame(rows, "tconst string, primaryTitle string")
    got = {(r.tconst_a, r.tconst_b): r.similarity for r in similarity.similar_titles(df).collect()}
    assert got == {
        ("t1", "t2"): 1.0, ("t1", "t6"): 1.0, ("t2", "t6"): 1.0,
        ("t1", "t3"): 0.8, ("t2", "t3"): 0.8, ("t3", "t6"): 0.8,
    }


def test_common_words_do_not_pair_titles(spark):
    """Invented titles of few and many words, all drawn from 12 or 40 words: parts meet only when nearly equal."""
    import random
    from itertools import combinations

    from marquee.operators.set_similarity import part_count, similar_sets
    from pyspark.sql import functions as F

    pick = random.Random(3)
    sets = {frozenset(pick.sample(range(12), pick.randrange(3, 7))) for _ in range(150)}
    for _ in range(30):
        long = set(pick.sample(range(40), pick.randrange(20, 34)))
        sets |= {frozenset(long), frozenset(long - set(pick.sample(sorted(long), 3))), frozenset(long ^ {1, 2, 3, 4})}
    sets = [[f"w{n:02d}" for n in sorted(s)] for s in sets]
    df = spark.createDataFrame(list(enumerate(sets)), "id int, words array<string>")
    for threshold in (0.8, 0.65, 1.0):
        expected = {
            (i, j) for (i, a), (j, b) in combinations(enumerate(sets), 2)
            if len(set(a) & set(b)) >= threshold * len(set(a) | set(b)) - 1e-9
        }
        assert {(r.a, r.b) for r in similar_sets(df, threshold).collect()} == expected
    # Titles of up to seven words are compared as a whole, not word by word.
    assert spark.range(1, 8).select(F.max(part_count(F.col("id"), 0.8))).first()[0] == 1


def test_character_names_reject_non_string_arrays(spark):
    from marquee.plans import people

    # Invented credits with well-formed and malformed character lists.
    rows = [
        ("t1", "1", '["Kit","Lou \\"Ace\\""]'),
        ("t1", "1", '["Kit","Lou \\"Ace\\""]'),
        ("t2", "1", "[1, 2]"),
        ("t3", "1", '["a", null]'),
        ("t4", "1", "\\N"),
        ("t5", "1", None),
        ("t6", "1", "[]"),
        ("t7", "1", '{"a": "b"}'),
        ("t8", "2", '[" spaced "]'),
    ]
    df = spark.createDataFrame(rows, "tconst string, ordering string, characters string")
    got = sorted(tuple(r) for r in people.character_names(df).collect())
    assert got == [("t1", "1", 0, "Kit"), ("t1", "1", 1, 'Lou "Ace"'), ("t8", "2", 0, " spaced ")]
