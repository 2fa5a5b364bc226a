"""Reading catalogue exports: awkward lines, binding by header name, typing."""

from __future__ import annotations

import gzip
import hashlib
import os

from marquee.sources.catalog import type_table
from marquee.sources.text_files import read_csv, read_tsv, write_csv

# Invented export lines: quotes, the missing marker, empty fields, short and long lines.
LINES = [
    '1\t"Quoted" tail\tz',
    '2\t"open only\tz',
    "3\t\\N\tz",
    "4\t\tz",
    '5\t["A","B"]\tz',
    '6\t"whole"\tz',
    "7\tshort",
    "8\ta\tb\textra",
]
EXPECTED = {
    "1": ('"Quoted" tail', "z"),
    "2": ('"open only', "z"),
    "3": (None, "z"),
    "4": (None, "z"),
    "5": ('["A","B"]', "z"),
    "6": ('"whole"', "z"),
    "7": ("short", None),
    "8": ("a", "b"),
}


def test_awkward_lines(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as out:
        out.write("k\tv\tw\n" + "\n".join(LINES) + "\n")
    got = {r.k: (r.v, r.w) for r in read_tsv(spark, path).collect()}
    assert got == EXPECTED


def test_binds_columns_by_name(spark, tmp_folder):
    path = os.path.join(tmp_folder, "basics.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as out:
        # Invented title rows with the columns in an unusual order and an extra column.
        out.write("genres\tnote\tstartYear\ttconst\n")
        out.write("Drama,,Comedy\tx\t 1999\ttt1\n\\N\t\t19?7\ttt2\n")
    typed = type_table("title_basics", read_tsv(spark, path))
    assert typed.columns == ["genres", "note", "startYear", "tconst"]
    rows = {r.tconst: r for r in typed.collect()}
    assert rows["tt1"].genres == ["Drama", "", "Comedy"] and rows["tt1"].startYear == 1999
    assert rows["tt2"].genres is None and rows["tt2"].startYear is None and rows["tt2"].note is None


def test_shards_in_different_column_orders(spark, tmp_folder):
    # Invented rows; the second shard lists its columns the other way round.
    for name, text in {"a b": "tconst\tnumVotes\ntt1\t10\n", "c": "numVotes\ttconst\n20\ttt2\n"}.items():
        with gzip.open(os.path.join(tmp_folder, f"{name}.tsv.gz"), "wt", encoding="utf-8") as out:
            out.write(text)
    got = {r.tconst: r.numVotes for r in read_tsv(spark, tmp_folder).collect()}
    assert got == {"tt1": "10", "tt2": "20"}


def test_header_lines_are_read_without_the_rest(spark, tmp_folder):
    # Made up for the test: the second half of each shard is cut off on purpose, so reading it all would fail.
    rows = "".join(f"{i}\t{hashlib.sha256(b'%d' % i).hexdigest()}\n" for i in range(100_000))
    whole = gzip.compress(f"key\tvalue\n{rows}".encode())
    for name in ("a", "b"):
        with open(os.path.join(tmp_folder, f"{name}.tsv.gz"), "wb") as out:
            out.write(whole[: len(whole) // 2])
    assert read_tsv(spark, tmp_folder).columns == ["key", "value"]


def test_csv_keeps_empty_strings_and_nulls_apart(spark, tmp_folder):
    rows = [("", None), (None, ""), ("\\N", ' "a", b\nc '), (None, None), ("", "")]
    df = spark.createDataFrame(rows, "a string, b string")
    for columns in (["a", "b"], ["a"]):
        path = os.path.join(tmp_folder, "-".join(columns))
        write_csv(df.select(columns), path)
        back = read_csv(spark, path, df.select(columns).schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.select(columns).collect()))
