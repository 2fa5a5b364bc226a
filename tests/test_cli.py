"""The command line runs the batch exports and staging over a folder of tables."""

from __future__ import annotations

import os

from marquee.__main__ import main
from marquee.sources.catalog import CATALOG_TABLES, read_table
from marquee.sources.text_files import write_tsv


def test_export_subset_and_stage(spark, sf001, tmp_folder):
    assert main(["export-subset", sf001, os.path.join(tmp_folder, "out")]) == 0
    assert sorted(os.listdir(os.path.join(tmp_folder, "out"))) == [
        "cast_roles", "people_born_between", "top_rated_by_known_decade"
    ]
    assert main(["stage", sf001, os.path.join(tmp_folder, "typed")]) == 0
    typed = spark.read.parquet(os.path.join(tmp_folder, "typed", "title_basics"))
    assert dict(typed.dtypes)["genres"] == "array<string>"
    assert main(["show", "long_titles", sf001, "--rows", "2"]) == 0


def test_show_reads_gzipped_exports(spark, sf001, tmp_folder, capfd):
    for name in CATALOG_TABLES:
        write_tsv(read_table(spark, sf001, name), os.path.join(tmp_folder, name))
    assert main(["show", "top_rated_by_decade", sf001]) == 0
    from_tables = capfd.readouterr().out
    assert main(["show", "top_rated_by_decade", tmp_folder, "--tsv"]) == 0
    assert capfd.readouterr().out == from_tables
