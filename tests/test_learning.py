"""Learned models meet their held-out targets."""

from __future__ import annotations

import math
import os

import pytest

from marquee.plans import learning
from marquee.sources.catalog import read_table


def _auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adult_classifier_auc(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = learning.adult_title_classifier_job(spark, folder).collect()
    assert rows
    assert all(r.tconst[2:].isdigit() and int(r.tconst[2:]) % 10 == 0 for r in rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([(r.label, r.score) for r in rows]) >= 0.85


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_regression_beats_mean(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    from marquee.functions.values import rating_of

    ratings = read_table(spark, folder, "title_ratings")
    titles = read_table(spark, folder, "title_basics")
    rated = titles.join(ratings, "tconst").select("tconst", rating_of(ratings, "averageRating").alias("r"))
    train = [r.r for r in rated.where(~learning.held_out()).collect() if r.r is not None]
    mean = sum(train) / len(train)
    rows = learning.rating_regression_job(spark, folder).collect()
    assert rows
    rmse = math.sqrt(sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.actual - mean) ** 2 for r in rows) / len(rows))
    assert rmse <= base + 1e-9
