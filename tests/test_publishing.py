"""Rejected rows keep their failing references, and CSV options reach the files."""

from __future__ import annotations

from marquee.plans.publishing import answer_from_exports, checked_rows, publish_clean_catalog
from marquee.sources.text_files import write_tsv


def test_quarantine_and_types(spark, tmp_folder):
    titles = spark.createDataFrame([("t1", "1999"), ("t2", "19?9"), ("t1", "1999")], "tconst string, startYear string")
    episodes = spark.createDataFrame(
        [("t1", "t2"), ("t1", "\\N"), ("t2", None), ("t3", "t4"), ("t3", "t4"), ("t1", "")], "tconst string, parentTconst string"
    )
    report = publish_clean_catalog(spark, {"title_basics": titles, "title_episode": episodes}, tmp_folder)
    assert sorted(map(tuple, report.collect())) == [("title_basics", 3, 1, 0, 2), ("title_episode", 6, 1, 2, 3)]
    bad = spark.read.parquet(f"{tmp_folder}/quarantine/title_episode").collect()
    assert sorted(map(tuple, bad)) == [("t1", "", ["parentTconst"]), ("t3", "t4", ["tconst", "parentTconst"])]
    clean = spark.read.parquet(f"{tmp_folder}/clean/title_basics").collect()
    assert sorted(map(tuple, clean)) == [("t1", 1999), ("t2", None)]


def test_answer_takes_options_and_keeps_values(spark, tmp_folder):
    rows = [('a, "b"', " x "), ("", None), ("line", "é")]
    write_tsv(spark.createDataFrame([("1",)], "n string"), f"{tmp_folder}/export")

    def question(export):
        return export.sparkSession.createDataFrame(rows, "a string, b string")

    for options in ({}, {"header": "true", "sep": ";"}):
        back = answer_from_exports(spark, [f"{tmp_folder}/export"], f"{tmp_folder}/answer", question, **options)
        assert sorted(map(tuple, back.collect())) == sorted(rows)
        lines = [r.value for r in spark.read.text(f"{tmp_folder}/answer").collect()]
        assert ("a;b" in lines) == bool(options)


def test_whole_rows_are_not_moved_to_find_unknown_keys(spark, tmp_folder):
    """Made-up rows: the unknown keys are written once each, and joined in place however large the key tables are."""
    titles = spark.range(200_000).selectExpr("concat('t', id) AS tconst")
    ratings = spark.range(1_000).selectExpr("concat('t', id + 199990 - id % 2) AS tconst", "id % 7 AS numVotes")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        rows = checked_rows(spark, "title_ratings", {"title_basics": titles, "title_ratings": ratings}, tmp_folder)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        failed = {r.tconst for r in rows.where("size(_failed) > 0").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    unknown = [r[0] for r in spark.read.parquet(f"{tmp_folder}/title_ratings.tconst").collect()]
    assert sorted(unknown) == sorted(failed) and len(failed) == 495
