"""Catalogue-wide jobs: typing, staging, schema, preview, SQL, text and Parquet round trips."""

from __future__ import annotations

import os

import pytest

from marquee.plans import catalog_jobs as cj
from marquee.plans import questions
from marquee.plans.answer_sql import answer_sql
from marquee.session import checkpoint_root
from marquee.sources.catalog import load_catalog, read_table
from tests.oracle import duckdb_rows

ORACLE_JOBS = {
    "decade_labels": (cj.decade_labels_job, False),
    "title_genres": (cj.title_genres_job, False),
    "table_preview": (cj.table_preview_job, True),
    "catalog_sql": (cj.catalog_sql_job, False),
    "csv_round_trip": (cj.csv_round_trip_job, False),
    "partitioned_title_export": (cj.partitioned_title_export_job, False),
    "stage_typed_catalog": (cj.stage_typed_catalog_job, False),
}


def test_typed_titles_values(spark, data_root):
    folder = os.path.join(data_root, "odd")
    typed = cj.typed_titles_job(spark, folder)
    assert typed.schema.simpleString() == (
        "struct<tconst:string,titleType:string,primaryTitle:string,originalTitle:string,"
        "isAdult:int,startYear:int,endYear:int,runtimeMinutes:int,genres:array<string>>"
    )
    raw = {r.tconst: r for r in read_table(spark, folder, "title_basics").collect()}
    got = typed.collect()
    assert len(got) == len(raw)
    for r in got:
        src = raw[r.tconst]
        if src.genres is None or src.genres == "\\N":
            assert r.genres is None
        else:
            assert r.genres == src.genres.split(",")
        if src.startYear == " 1999":
            assert r.startYear == 1999
        if src.runtimeMinutes in ("95.5", "Drama", "\\N"):
            assert r.runtimeMinutes is None
        assert r.originalTitle == (None if src.originalTitle == "\\N" else src.originalTitle)


def test_typed_titles_ignore_ansi(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = sorted(map(tuple, cj.typed_titles_job(spark, folder).drop("genres").collect()), key=str)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted(map(tuple, cj.typed_titles_job(spark, folder).drop("genres").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def test_catalog_schema(spark, sf001):
    rows = cj.catalog_schema_job(spark, sf001).collect()
    got = {(r.table, r.column): (r.position, r.type) for r in rows}
    assert got[("title_basics", "genres")] == (9, "array<string>")
    assert got[("title_ratings", "averageRating")] == (2, "decimal(3,1)")
    assert got[("title_akas", "ordering")] == (2, "int")
    assert got[("title_crew", "directors")] == (2, "string")
    tables = load_catalog(spark, sf001)
    assert len(rows) == sum(len(df.columns) for df in tables.values())


def test_csv_round_trip_awkward_values(spark, tmp_folder):
    # Invented values with separators, quotes, backslashes, spaces, line breaks and other scripts.
    rows = [
        ("a,b", '"q" x', "back\\slash \\\""),
        (" lead", "trail ", "\\N"),
        (None, "Київ", "日本"),
        ("line\nbreak", 'a"', '"'),
    ]
    df = spark.createDataFrame(rows, "primaryName string, primaryTitle string, characters string")
    back = cj.csv_round_trip(spark, df, os.path.join(tmp_folder, "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    # A second write replaces the folder rather than adding to it.
    back = cj.csv_round_trip(spark, df.limit(1), os.path.join(tmp_folder, "out"))
    assert back.count() == 1


def test_exports_count_what_they_wrote(spark, data_root, tmp_folder):
    folder = os.path.join(data_root, "sf0.01")
    result = {r.output: r.rows for r in cj.export_all_results(spark, folder, tmp_folder).collect()}
    assert sorted(result) == sorted(cj.CATALOG_QUESTIONS)
    for name in cj.CATALOG_QUESTIONS:
        _, expected = duckdb_rows(folder, answer_sql(name))
        assert result[name] == len(expected), name
        assert os.path.isdir(os.path.join(tmp_folder, name))
    again = {r.output: r.rows for r in cj.export_all_results(spark, folder, tmp_folder).collect()}
    assert again == result


def test_top_rated_same_on_typed_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    titles = read_table(spark, folder, "title_basics")
    ratings = read_table(spark, folder, "title_ratings")
    from marquee.sources.catalog import type_table

    raw = questions.top_rated_by_genre(titles, ratings).collect()
    typed = questions.top_rated_by_genre(
        type_table("title_basics", titles), type_table("title_ratings", ratings)
    ).collect()
    assert raw == typed


def test_one_column_null_survives_csv(spark, tmp_folder):
    # Invented one-column answer holding a null.
    df = spark.createDataFrame([("a",), (None,), ("b c",)], "title string")
    back = cj.csv_round_trip(spark, df, os.path.join(tmp_folder, "one"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_partitioned_export_spreads_large_partitions(spark, data_root, tmp_folder):
    folder = os.path.join(data_root, "sf0.01")
    titles = read_table(spark, folder, "title_basics")
    out = os.path.join(tmp_folder, "parts")
    # At this size adaptive execution would merge all shards into one task.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = cj.partitioned_title_export(spark, titles, out, rows_per_file=100).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    counts = {(r.titleType, r.decade): r.rows for r in result}
    assert sum(counts.values()) == titles.count()
    for (ttype, decade), rows in counts.items():
        sub = os.path.join(out, f"titleType={ttype}")
        files = [f for d, _, fs in os.walk(sub) for f in fs if f.endswith(".parquet")]
        assert files
    big = max(counts, key=counts.get)
    from urllib.parse import quote

    part = os.path.join(out, f"titleType={big[0]}", "decade=" + quote(big[1], safe=""))
    if not os.path.isdir(part):
        part = os.path.join(out, f"titleType={big[0]}", f"decade={big[1]}")
    assert len([f for f in os.listdir(part) if f.endswith(".parquet")]) >= 2
    unknown = max((k for k in counts if k[1] is None), key=counts.get)
    assert counts[unknown] > 100
    part = os.path.join(out, f"titleType={unknown[0]}", "decade=__HIVE_DEFAULT_PARTITION__")
    assert len([f for f in os.listdir(part) if f.endswith(".parquet")]) >= 2


@pytest.mark.parametrize("job", [cj.export_all_results_job, cj.export_subset_results_job])
def test_rerun_replaces_earlier_exports(spark, sf001, job):
    def folders():
        return {f for f in os.listdir(root) if f.startswith("catalog-")}

    first = sorted(job(spark, sf001).collect())
    root = checkpoint_root(spark)
    before = folders()
    assert sorted(job(spark, sf001).collect()) == first
    assert folders() == before


def test_export_has_no_header_unless_asked(spark, tmp_folder):
    # Made-up answer rows.
    answers = {"names": spark.createDataFrame([("a", 1), (None, 2)], "name string, n int").coalesce(1)}
    for options, lines in (({}, ["a,1", ",2"]), ({"header": "true", "sep": ";"}, ["name;n", "a;1", ";2"])):
        out = os.path.join(tmp_folder, str(len(options)))
        assert cj.export_answers(spark, answers, out, **options).first().rows == 2
        assert [r.value for r in spark.read.text(os.path.join(out, "names")).collect()] == lines


def test_tsv_exports_as_single_files(spark, tmp_folder):
    import gzip

    from marquee.sources.catalog import CATALOG_TABLES

    # Invented export rows: columns out of order, a quote, a missing marker and an empty field.
    for name, file in CATALOG_TABLES.items():
        with gzip.open(os.path.join(tmp_folder, file), "wt", encoding="utf-8") as out:
            out.write("extra\tkey\n")
            out.write('"x\tk1\n\\N\tk2\n\tk3\n')
    got = {r.table: (r.rows, r.columns) for r in cj.load_catalog_tsv(spark, tmp_folder).collect()}
    assert got == {name: (3, 2) for name in CATALOG_TABLES}
    values = sorted(spark.table("title_basics").collect(), key=lambda r: r.key)
    assert [(r.key, r.extra) for r in values] == [("k1", '"x'), ("k2", None), ("k3", None)]
