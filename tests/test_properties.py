"""Properties of the building blocks over generated inputs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.values import decade_label, rating_number, split_list, text_int
from marquee.operators.ranking import top_k_per_group

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

numberish = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,12} ?\Z"),
    st.from_regex(r"\A[0-9]{1,2}\.[0-9]{1,2}\Z"),
    st.text(alphabet=" +-0123456789.aO?\\N", max_size=6),
    st.none(),
)


def py_int(s):
    if s is None or not re.fullmatch(r" *[+-]?[0-9]+ *", s):
        return None
    v = int(s.strip())
    return v if -(2**31) <= v < 2**31 else None


def py_rating(s):
    if s is None or not re.fullmatch(r"[0-9]+(\.[0-9])?", s):
        return None
    v = float(s)
    return v if v < 100 else None


@SETTINGS
@given(values=st.lists(numberish, min_size=50, max_size=200))
def test_lenient_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text_int("v").alias("i"), rating_number("v").alias("r"), decade_label(text_int("v")).alias("d")).collect()
    for v, row in zip(values, got):
        assert row.i == py_int(v)
        assert row.r == py_rating(v)
        if row.i is None:
            assert row.d is None
        else:
            start = (row.i // 10) * 10
            assert row.d == f"{start} - {start + 9}"


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="ab,\\N ", max_size=8)), min_size=20, max_size=80))
def test_split_list(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v string").select(split_list("v").alias("l")).collect()
    for v, row in zip(values, got):
        assert row.l == (None if v is None or v == "\\N" else v.split(","))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["g1", "g2", "g3", None]), st.one_of(st.none(), st.integers(0, 5)), st.text("xyz", max_size=2)),
        min_size=1,
        max_size=120,
    ),
    k=st.integers(1, 4),
    parts=st.integers(1, 6),
)
def test_top_k_per_group(spark, rows, k, parts):
    keyed = [(g, v, name, i) for i, (g, v, name) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "g string, v int, name string, id int").repartition(parts)
    order = [F.col("v").desc_nulls_last(), F.col("name").asc(), F.col("id").asc()]
    got = sorted((r.g or "", r.row_num, r.id) for r in top_k_per_group(df, ["g"], order, k).collect())
    expected = []
    for g in {r[0] for r in keyed}:
        members = sorted(
            (r for r in keyed if r[0] == g),
            key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[3]),
        )
        expected += [(g or "", i + 1, r[3]) for i, r in enumerate(members[:k])]
    assert got == sorted(expected)
