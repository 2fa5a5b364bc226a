"""Command line: run a catalogue job over a folder of tables.

    spark-submit --py-files marquee.zip marquee/__main__.py export-all TABLES OUT
    python -m marquee export-subset TABLES OUT
    python -m marquee stage TABLES OUT
    python -m marquee show top_rated_by_decade TABLES [--rows 20] [--tsv]

TABLES holds one ``<table>.parquet`` per catalogue table (``--tsv`` reads a folder
of gzipped tab-separated exports instead, one sub-folder or file per table). The
session comes from the environment (spark-submit or a local default); set
``spark.checkpoint.dir`` to a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marquee.plans import catalog_jobs, questions
from marquee.plans.catalog_jobs import tsv_table_path
from marquee.sources.catalog import CATALOG_TABLES, load_catalog, type_catalog
from marquee.sources.text_files import read_tsv

ANSWERS = {
    "titles_in_region": questions.titles_in_region_job,
    "people_born_between": questions.people_born_between_job,
    "long_titles": questions.long_titles_job,
    "cast_roles": questions.cast_roles_job,
    "adult_titles_by_region": questions.adult_titles_by_region_job,
    "series_by_episodes": questions.series_by_episodes_job,
    "top_rated_by_decade": questions.top_rated_by_decade_job,
    "top_rated_by_known_decade": questions.top_rated_by_known_decade_job,
    "top_rated_by_genre": questions.top_rated_by_genre_job,
}


def _tables(spark: SparkSession, folder: str, tsv: bool, names=None):
    names = list(CATALOG_TABLES) if names is None else list(names)
    if tsv:
        return {n: read_tsv(spark, tsv_table_path(folder, n)) for n in names}
    return load_catalog(spark, folder, names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("export-all", "export-subset", "stage"):
        p = sub.add_parser(name)
        p.add_argument("tables")
        p.add_argument("out")
        p.add_argument("--tsv", action="store_true", help="read gzipped tab-separated exports")
    show = sub.add_parser("show")
    show.add_argument("question", choices=sorted(ANSWERS))
    show.add_argument("tables")
    show.add_argument("--rows", type=int, default=20)
    show.add_argument("--tsv", action="store_true", help="read gzipped tab-separated exports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee {args.command}").getOrCreate()
    if args.command == "show":
        if args.tsv:
            tables = type_catalog(_tables(spark, args.tables, tsv=True))
            answer = {**catalog_jobs.subset_answers(tables), **catalog_jobs.catalog_answers(tables)}[args.question]
        else:
            answer = ANSWERS[args.question](spark, args.tables)
        answer.show(args.rows, truncate=False)
        return 0
    if args.command == "stage":
        names = [n for n in CATALOG_TABLES if n != "title_crew"]
        tables = _tables(spark, args.tables, args.tsv, names)
        spread = spark.sparkContext.defaultParallelism if args.tsv else None
        report = catalog_jobs.stage_typed_catalog(tables, args.out, min_partitions=spread)
    else:
        names = None if args.command == "export-all" else catalog_jobs.SUBSET_TABLES
        tables = type_catalog(_tables(spark, args.tables, args.tsv, names))
        answers = (
            catalog_jobs.catalog_answers(tables) if args.command == "export-all" else catalog_jobs.subset_answers(tables)
        )
        report = catalog_jobs.export_answers(spark, answers, args.out)
    report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
