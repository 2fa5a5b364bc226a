"""Applying a delivery logs every difference, and applying it again logs none."""

from __future__ import annotations

from marquee.plans.deliveries import apply_delivery


def test_changes_and_repeat(spark, tmp_folder):
    schema = "tconst string, title string, year string"
    old = spark.createDataFrame([("a", "A", None), ("b", "B", "\\N"), ("c", "C", "1"), ("d", None, None)], schema)
    new = spark.createDataFrame([("a", "A", "\\N"), ("b", "b ", "2"), ("d", None, None), ("e", None, None)], schema)
    log = apply_delivery(spark, old, new, f"{tmp_folder}/one")
    assert sorted(map(tuple, log.collect())) == [
        ("a", "changed", "year"),
        ("b", "changed", "title,year"),
        ("c", "removed", None),
        ("e", "added", None),
    ]
    refreshed = spark.read.parquet(f"{tmp_folder}/one/table")
    assert sorted(refreshed.collect(), key=str) == sorted(new.collect(), key=str)
    assert apply_delivery(spark, refreshed, new, f"{tmp_folder}/two").isEmpty()
