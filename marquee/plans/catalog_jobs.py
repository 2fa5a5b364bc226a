"""Jobs over the catalogue as a whole: typing and staging, schema, preview, SQL,
text round trips and partitioned exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.values import MISSING, decade_label, int_of, list_of, present
from marquee.operators.ranking import top_n
from marquee.plans import questions
from marquee.session import output_folder, work_folder
from marquee.sources.catalog import (
    CATALOG_TABLES,
    TYPED_COLUMNS,
    load_catalog,
    read_table,
    register_catalog,
    type_catalog,
    type_table,
    typed_column,
)
from marquee.sources.text_files import read_csv, read_tsv, write_csv


def typed_titles(titles: DataFrame) -> DataFrame:
    """The title table typed: integers parsed, missing markers null, genres a list."""
    return type_table("title_basics", titles)


def decade_labels(titles: DataFrame) -> DataFrame:
    """Each title with its start year as an integer and its decade as text ('1990 - 1999')."""
    year = int_of(titles, "startYear")
    return titles.select("tconst", year.alias("start_year"), decade_label(year).alias("decade"))


def title_genres(titles: DataFrame) -> DataFrame:
    """One row per genre item of each title with its 0-based position; empty and repeated
    items each get a row, missing lists none."""
    return titles.select("tconst", F.posexplode(list_of(titles, "genres")).alias("pos", "genre"))


def catalog_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table after typing: table, column, position (from 1), type."""
    rows = [
        (name, field.name, i, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(type_table(name, df).schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table string, column string, position int, type string")


def unreadable_counts(name: str, raw: DataFrame) -> DataFrame:
    """Per typed column of one raw table: values present, and present but unreadable.

    One pass over the table computes every column's two counts; the wide row is
    then turned into one row per column.
    """
    kinds = {c: k for c, k in TYPED_COLUMNS.get(name, {}).items() if c in raw.columns}
    if not kinds:
        return None
    aggs = []
    for col, kind in kinds.items():
        c = F.col(col)
        aggs.append(F.count_if(present(c)).alias(f"p_{col}"))
        aggs.append(F.count_if(present(c) & typed_column(kind, c).isNull()).alias(f"u_{col}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{col}', p_{col}, u_{col}" for col in kinds)
    return wide.selectExpr(
        f"'{name}' AS table", f"stack({len(kinds)}, {stack}) AS (column, present, unreadable)"
    )


def stage_typed_catalog(
    tables: Mapping[str, DataFrame], out_dir: str, min_partitions: int | None = None
) -> DataFrame:
    """Write each table typed to ``<out_dir>/<table>`` as Parquet and report, per typed
    column, how many values were present and how many of those could not be read.

    Every row is kept, copies included; only the values change. Pass
    ``min_partitions`` for gzipped exports, each read by one task: rows are then
    spread round-robin first, so typing and writing run in parallel and later
    scans of the Parquet copy are split.
    """
    reports = []
    for name, raw in tables.items():
        typed = type_table(name, raw)
        if min_partitions:
            typed = typed.repartition(min_partitions)
        typed.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        report = unreadable_counts(name, raw)
        if report is not None:
            reports.append(report)
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def table_preview(table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest first-column values, as stored, in that order.

    The remaining columns break ties, so the preview is the same on every run.
    """
    first, *rest = table.columns
    return top_n(table, n, [F.col(first).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]])


# SQL text answered by catalog_sql: the localised titles listed for region 'UA'.
REGION_TITLES_SQL = "SELECT DISTINCT title FROM title_akas WHERE region = 'UA'"


def catalog_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str = REGION_TITLES_SQL) -> DataFrame:
    """Register every table typed under its own name and answer ``sql``."""
    register_catalog(spark, type_catalog(tables))
    return spark.sql(sql)


def csv_round_trip(spark: SparkSession, answer: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``answer`` as comma-separated text and read it back."""
    write_csv(answer, path)
    return read_csv(spark, path, answer.schema)


def partitioned_title_export(
    spark: SparkSession, titles: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write typed titles as Parquet partitioned by title type and decade, replacing
    ``path``, and count the rows of each partition read back.

    Files are sized from the data: rows are first counted per (type, decade), and
    each partition is spread over ceil(rows / rows_per_file) shards by a hash of
    the key, so a very large partition is written by many tasks and a small one
    by one, instead of every task writing a small file into every partition.
    """
    typed = typed_titles(titles).withColumn("decade", decade_label("startYear"))
    keys = ["titleType", "decade"]
    shards = typed.groupBy(F.col("titleType").alias("_type"), F.col("decade").alias("_decade")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_shards")
    )
    # Null-safe, so that titles without a known decade are spread as well.
    same = F.col("titleType").eqNullSafe(F.col("_type")) & F.col("decade").eqNullSafe(F.col("_decade"))
    salted = typed.join(shards, same).withColumn(
        "_shard", F.pmod(F.xxhash64("tconst"), F.col("_shards"))
    )
    (
        salted.repartition(*keys, "_shard")
        .drop("_type", "_decade", "_shards", "_shard")
        .write.mode("overwrite")
        .partitionBy(*keys)
        .parquet(path)
    )
    # Declaring the schema keeps partition values as text instead of inferring types.
    back = spark.read.schema(typed.schema).parquet(path)
    return back.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def tsv_table_path(folder: str, name: str) -> str:
    """Where table ``name`` lies in a folder of exports: a sub-folder named after the
    table (shards) or the export file itself (e.g. ``title.basics.tsv.gz``)."""
    return f"{folder.rstrip('/')}/{{{name},{CATALOG_TABLES[name]}}}"


def load_catalog_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seven tables from gzipped tab-separated exports with a header (see
    :func:`tsv_table_path`), register each under its own name, and count rows and
    header columns."""
    tables = {name: read_tsv(spark, tsv_table_path(folder, name)) for name in CATALOG_TABLES}
    register_catalog(spark, tables)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- batch exports --------------------------------------------------------------------

CATALOG_QUESTIONS = (
    "titles_in_region",
    "people_born_between",
    "long_titles",
    "cast_roles",
    "adult_titles_by_region",
    "series_by_episodes",
    "top_rated_by_decade",
    "top_rated_by_genre",
)

SUBSET_TABLES = ("name_basics", "title_basics", "title_principals", "title_ratings")


def catalog_answers(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight catalogue questions with default parameters, by name."""
    t = tables
    return {
        "titles_in_region": questions.titles_in_region(t["title_akas"]),
        "people_born_between": questions.people_born_between(t["name_basics"]),
        "long_titles": questions.long_titles(t["title_basics"]),
        "cast_roles": questions.cast_roles(t["title_basics"], t["title_principals"], t["name_basics"]),
        "adult_titles_by_region": questions.adult_titles_by_region(t["title_akas"], t["title_basics"]),
        "series_by_episodes": questions.series_by_episodes(t["title_basics"], t["title_episode"]),
        "top_rated_by_decade": questions.top_rated_by_decade(t["title_basics"], t["title_ratings"]),
        "top_rated_by_genre": questions.top_rated_by_genre(t["title_basics"], t["title_ratings"]),
    }


def subset_answers(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Birth-year names, acting credits and top titles per known decade, by name."""
    t = tables
    return {
        "people_born_between": questions.people_born_between(t["name_basics"]),
        "cast_roles": questions.cast_roles(t["title_basics"], t["title_principals"], t["name_basics"]),
        "top_rated_by_known_decade": questions.top_rated_by_decade(
            t["title_basics"], t["title_ratings"], keep_unknown=False
        ),
    }


def _flat(df: DataFrame) -> DataFrame:
    """Lists become comma-joined text so that any answer can be written as CSV."""
    cols = [
        F.concat_ws(",", F.col(f.name)).alias(f.name) if f.dataType.simpleString().startswith("array")
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def export_answers(
    spark: SparkSession, answers: Mapping[str, DataFrame], out_dir: str, **options: str
) -> DataFrame:
    """Write each answer once to ``<out_dir>/<name>`` (replacing it) and count the rows
    read back from what was written: one row per answer (output, rows).

    Files have no header line and leave missing values empty (``\\N`` in one-column
    answers, where an empty line would be skipped). ``options`` are CSV options that
    change this, such as ``header="true"`` or ``sep=";"``.
    """
    counts = []
    for name, answer in answers.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        flat = _flat(answer)
        form = {"header": "false", "nullValue": "" if len(flat.columns) > 1 else MISSING, **options}
        write_csv(flat, path, **form)
        back = read_csv(spark, path, StructType(flat.schema.fields), **form)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def export_all_results(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load all seven tables, type them, answer the eight questions and export each."""
    tables = type_catalog(load_catalog(spark, folder))
    register_catalog(spark, tables)
    return export_answers(spark, catalog_answers(tables), out_dir)


def export_subset_results(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Open only the four tables needed and export the three subset answers."""
    tables = type_catalog(load_catalog(spark, folder, SUBSET_TABLES))
    return export_answers(spark, subset_answers(tables), out_dir)


# --- jobs over a folder of raw Parquet tables -----------------------------------------


def typed_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_titles(read_table(spark, folder, "title_basics"))


def decade_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return decade_labels(read_table(spark, folder, "title_basics"))


def title_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_genres(read_table(spark, folder, "title_basics"))


def catalog_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_schema(spark, load_catalog(spark, folder))


def stage_typed_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    names = [n for n in CATALOG_TABLES if TYPED_COLUMNS[n]]
    return stage_typed_catalog(load_catalog(spark, folder, names), output_folder(spark, "typed-catalog", folder))


def table_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_preview(read_table(spark, folder, "title_basics"))


def catalog_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_sql(spark, load_catalog(spark, folder))


def csv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    answer = questions.cast_roles_job(spark, folder)
    return csv_round_trip(spark, answer, work_folder(spark, "cast-roles-csv"))


def partitioned_title_export_job(spark: SparkSession, folder: str) -> DataFrame:
    titles = read_table(spark, folder, "title_basics")
    return partitioned_title_export(spark, titles, output_folder(spark, "titles-by-type-decade", folder))


def export_all_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_all_results(spark, folder, output_folder(spark, "catalog-answers", folder))


def export_subset_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_subset_results(spark, folder, output_folder(spark, "catalog-subset-answers", folder))
