"""Publishing the catalogue: clean typed tables, and answers straight from text exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.values import present
from marquee.plans import questions
from marquee.plans.quality import REFERENCES
from marquee.session import output_folder
from marquee.sources.catalog import load_catalog, type_table
from marquee.sources.text_files import read_csv, read_tsv, write_csv


def checked_rows(spark: SparkSession, name: str, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """The distinct rows of a table with ``_copies``, how often each arrived, and
    ``_failed``, its columns that refer to a title or person that does not exist.

    Only keys are compared with keys. The unknown ones, usually few, are written below
    ``out_dir`` first, so that their size is known and whole rows need not be moved to find them.
    """
    raw = tables[name]
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    failed = []
    for number, (table, column, target, key) in enumerate(REFERENCES):
        if table == name:
            unknown = f"_unknown_{number}"
            keys = raw.where(present(column)).select(F.col(column).alias(unknown)).distinct()
            keys = keys.join(tables[target].select(F.col(key).alias(unknown)), unknown, "left_anti")
            path = f"{out_dir}/{name}.{column}"
            keys.write.mode("overwrite").parquet(path)
            rows = rows.join(spark.read.schema(keys.schema).parquet(path), F.col(column) == F.col(unknown), "left")
            failed.append(F.when(F.col(unknown).isNotNull(), column))
    columns = F.array_compact(F.array(*failed)) if failed else F.array()
    return rows.select(*raw.columns, "_copies", columns.cast("array<string>").alias("_failed"))


def publish_clean_catalog(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table without copies and dangling references, and count what became of its rows.

    Folders under ``out_dir``, all replaced by a rerun: ``clean/<table>`` typed,
    ``quarantine/<table>`` as delivered with the failing references,
    ``unknown/<table>.<column>`` the keys that refer to nothing, and ``checked/<table>``,
    from which clean and quarantined rows are written so that rows are compared and
    joined once. Returns one row per table: rows, copies, quarantined, published.
    """
    reports = []
    for name, raw in tables.items():
        path = f"{out_dir}/checked/{name}"
        rows = checked_rows(spark, name, tables, f"{out_dir}/unknown")
        rows.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        good = F.size("_failed") == 0
        type_table(name, rows.where(good).select(*raw.columns)).write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        bad = rows.where(~good).select(*raw.columns, F.col("_failed").alias("failed_references"))
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        delivered = F.coalesce(F.sum("_copies"), F.lit(0).cast("long"))
        reports.append(
            rows.agg(
                F.lit(name).alias("table"),
                delivered.alias("rows"),
                (delivered - F.count(F.lit(1))).alias("copies"),
                F.count_if(~good).alias("quarantined"),
                F.count_if(good).alias("published"),
            )
        )
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def publish_clean_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_clean_catalog(spark, load_catalog(spark, folder), output_folder(spark, "clean-catalog", folder))


def answer_from_exports(
    spark: SparkSession,
    exports: Sequence[str],
    out_dir: str,
    question: Callable[..., DataFrame] = questions.top_rated_by_genre,
    **options: str,
) -> DataFrame:
    """Answer a question from gzipped tab-separated exports and write it as comma-separated text.

    ``exports`` are the paths of the tables that ``question`` takes, in its order.
    ``out_dir`` is replaced. There is no header line unless ``options``, which are
    CSV options, ask for one. Returns the answer read back from the files.
    """
    answer = question(*(read_tsv(spark, path) for path in exports))
    form = {"header": "false", **options}
    write_csv(answer, out_dir, **form)
    return read_csv(spark, out_dir, answer.schema, **form)
