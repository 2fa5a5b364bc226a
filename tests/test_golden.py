"""Exact answers on a small hand-made catalogue (all rows invented for the test).

Ranked questions use k=2 so that every cut-off matters.
"""

from __future__ import annotations

import pytest

from marquee.plans import questions as q

N = "\\N"

TITLES = [
    ("t1", "movie", "Amber", "0", "1990", "120", "Drama"),
    ("t2", "movie", "Birch", "0", "1999", "121", "Drama,Comedy"),
    ("t3", "movie", "Cedar", "1", "2000", N, N),
    ("t4", "tvSeries", "Delta", "0", "1995", "300", "Comedy"),
    ("t5", "tvSeries", "Delta", "0", N, "45", "Drama"),
    ("t6", "movie", "Birch", "1", "2009", "180", "Drama"),
    ("t7", "short", "Ember", "0", "2001", "9", "Comedy"),
]
RATINGS = [("t1", "10.0"), ("t2", "9.9"), ("t3", "5.0"), ("t4", "2.0"), ("t5", "7.5"), ("t7", "5.0"), ("t9", "8.0")]
PEOPLE = [("n1", "Ada", "1800"), ("n2", "Bo", "1801"), ("n3", "Cy", "1900"), ("n4", "Di", "1901"), ("n5", "Ed", N), ("n6", "Bo", "1850")]
CREDITS = [
    ("t1", "n1", "actor", '["Kit","Lou"]'),
    ("t1", "n2", "actress", N),
    ("t2", "n3", "actress", '["Max"]'),
    ("t2", "n3", "actress", '["Max"]'),
    ("t2", "n4", "self", '["Self"]'),
    ("t3", "n9", "actor", '["Nat"]'),
    ("t9", "n5", "actor", '["Oz"]'),
    ("t4", "n5", "actor", ""),
]
AKAS = [
    ("t1", "Бурштин", "UA"), ("t2", "Бурштин", "UA"), ("t3", "Кедр", "UA"), ("t9", "Клен", "UA"),
    ("t1", "amber", "ua"), ("t3", "Cedar", "US"), ("t3", "Cedar II", "US"), ("t6", "Birch", "US"), ("t6", "Birch", N),
]
EPISODES = [("e1", "t4"), ("e2", "t4"), ("e3", "t5"), ("e4", "t1"), ("e5", N), ("e6", "t9")]


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, schema):
        # An empty field arrives as a true null, as in the exports.
        rows = [tuple(None if v == "" else v for v in r) for r in rows]
        return spark.createDataFrame(rows, schema)

    return {
        "titles": df(TITLES, "tconst string, titleType string, primaryTitle string, isAdult string, "
                             "startYear string, runtimeMinutes string, genres string"),
        "ratings": df(RATINGS, "tconst string, averageRating string"),
        "people": df(PEOPLE, "nconst string, primaryName string, birthYear string"),
        "credits": df(CREDITS, "tconst string, nconst string, category string, characters string"),
        "akas": df(AKAS, "titleId string, title string, region string"),
        "episodes": df(EPISODES, "tconst string, parentTconst string"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_titles_in_region(t):
    assert sorted(rows(q.titles_in_region(t["akas"]))) == [("Бурштин",), ("Кедр",), ("Клен",)]


def test_people_born_between(t):
    assert sorted(rows(q.people_born_between(t["people"]))) == [("Bo",), ("Bo",), ("Cy",)]


def test_long_titles(t):
    assert rows(q.long_titles(t["titles"])) == [("Birch",), ("Birch",)]


def test_cast_roles(t):
    got = sorted(rows(q.cast_roles(t["titles"], t["credits"], t["people"])))
    assert got == [("Ada", "Amber", '["Kit","Lou"]'), ("Cy", "Birch", '["Max"]'), ("Cy", "Birch", '["Max"]')]


def test_adult_titles_by_region(t):
    assert rows(q.adult_titles_by_region(t["akas"], t["titles"])) == [("US", 3), ("UA", 1)]
    assert rows(q.adult_titles_by_region(t["akas"], t["titles"], distinct_titles=True)) == [("US", 2), ("UA", 1)]


def test_series_by_episodes(t):
    assert rows(q.series_by_episodes(t["titles"], t["episodes"])) == [("Delta", 3), ("Amber", 1)]
    assert rows(q.series_by_episodes(t["titles"], t["episodes"], by="id")) == [
        ("t4", "Delta", 2), ("t1", "Amber", 1), ("t5", "Delta", 1)
    ]


def test_top_rated_by_decade(t):
    assert rows(q.top_rated_by_decade(t["titles"], t["ratings"], k=2)) == [
        ("2000 - 2009", "Cedar", 5.0, 1), ("2000 - 2009", "Ember", 5.0, 2),
        ("1990 - 1999", "Amber", 10.0, 1), ("1990 - 1999", "Birch", 9.9, 2),
        (None, "Delta", 7.5, 1),
    ]


def test_top_rated_by_decade_text_order(t):
    assert rows(q.top_rated_by_decade(t["titles"], t["ratings"], k=2, rating_order="text")) == [
        ("2000 - 2009", "Cedar", 5.0, 1), ("2000 - 2009", "Ember", 5.0, 2),
        ("1990 - 1999", "Birch", 9.9, 1), ("1990 - 1999", "Delta", 2.0, 2),
        (None, "Delta", 7.5, 1),
    ]


def test_top_rated_by_known_decade(t):
    assert rows(q.top_rated_by_decade(t["titles"], t["ratings"], k=2, keep_unknown=False)) == [
        ("2000 - 2009", "Cedar", 5.0, 1), ("2000 - 2009", "Ember", 5.0, 2),
        ("1990 - 1999", "Amber", 10.0, 1), ("1990 - 1999", "Birch", 9.9, 2),
    ]


def test_top_rated_by_genre(t):
    assert rows(q.top_rated_by_genre(t["titles"], t["ratings"], k=2)) == [
        ("Drama", "Amber", 10.0, 1), ("Drama", "Birch", 9.9, 2),
        ("Comedy", "Birch", 9.9, 1), ("Comedy", "Ember", 5.0, 2),
    ]
    assert rows(q.top_rated_by_genre(t["titles"], t["ratings"], k=2, rating_order="text")) == [
        ("Drama", "Birch", 9.9, 1), ("Drama", "Delta", 7.5, 2),
        ("Comedy", "Birch", 9.9, 1), ("Comedy", "Ember", 5.0, 2),
    ]


def test_same_answers_under_ansi_on_and_off(spark, t):
    before = spark.conf.get("spark.sql.ansi.enabled")
    answers = []
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            answers.append(
                (
                    rows(q.top_rated_by_decade(t["titles"], t["ratings"], k=2)),
                    sorted(rows(q.people_born_between(t["people"]))),
                    rows(q.adult_titles_by_region(t["akas"], t["titles"])),
                )
            )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert answers[0] == answers[1]
