"""Physical plans have the shape the analyses rely on at scale."""

from __future__ import annotations

import os

import pytest

from marquee.plans import  people, questions, similarity


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        questions.top_rated_by_decade_job,
        questions.top_rated_by_known_decade_job,
        questions.top_rated_by_genre_job,
        questions.top_rated_by_genre_text_job,
        questions.top_rated_min_votes_job,
        questions.top_rated_by_genre_decade_job,
    ],
)
def test_per_group_limit_runs_before_the_shuffle(spark, folder, job):
    assert "WindowGroupLimit" in plan_text(job(spark, folder))


@pytest.mark.parametrize(
    "job",
    [
        questions.adult_titles_by_region_job,
        questions.adult_titles_by_region_distinct_job,
        questions.series_by_episodes_job,
        questions.series_by_episodes_by_id_job,
        people.most_credited_people_job,
        people.most_played_characters_job,
    ],
)
def test_top_n_without_a_full_sort(spark, folder, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, folder))


def test_filters_and_columns_reach_the_scan(spark, folder):
    text = plan_text(questions.titles_in_region_job(spark, folder))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,UA)]" in text
    assert "ReadSchema: struct<title:string,region:string>" in text
    text = plan_text(questions.cast_roles_job(spark, folder))
    assert "In(category, [actor,actress])" in text


def test_episodes_counted_before_the_join(spark, folder):
    text = plan_text(questions.series_by_episodes_job(spark, folder))
    join = min(text.find("SortMergeJoin"), text.find("BroadcastHashJoin"), key=lambda i: i if i >= 0 else 1 << 30)
    assert "HashAggregate" in text[join:]
