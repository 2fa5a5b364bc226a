"""Runners over the corpus tables of a folder, one per operator.

Each takes (spark, folder), reads a whole table and returns its full result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_pairs,
    exact_copies,
    fingerprints,
    main_text,
    manifest,
    mixing,
    near_copies,
    passages,
    personal_data,
    phrases,
    quality_rules,
    repeats,
    secret_scan,
)
from marquee.llm.labelled import held_out

# Documents that score less are rejected by the quality classifier.
ACCEPT_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the number of copies and a digest of the folded text."""
    groups = exact_copies.group_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select(
        F.col("row.doc_id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.sha2(exact_copies.folded(F.col("row.text")).cast("binary"), 256).alias("text_sha256"),
    )


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its article text and the text's length."""
    return main_text.page_texts(_table(spark, folder, "pages"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens and digests of its token ids and decoded bytes."""
    return byte_pairs.token_digests(_table(spark, folder, "documents"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, the verdict, and whether its label was held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scores = passages.score(docs, passages.fit(docs, _table(spark, folder, "labels")))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text statistics and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs, quality_rules.fit(docs, _table(spark, folder, "labels")))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near copies (three-word shingles, 85 % in common) and whether it stays."""
    docs = _table(spark, folder, "documents")
    return near_copies.group_near_copies(docs, length=3, percent=85).drop("mark")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of words, and how many of them stand in passages that occur again."""
    return repeats.repeat_report(_table(spark, folder, "documents"))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Number of pattern spans of each kind, their digest, and all spans."""
    counts = [F.regexp_count("patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2("patterns", 256).alias("base_sha256"), F.col("found").alias("spans"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the secrets in its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(secret_scan.scan(docs, secret_scan.fit(docs)), secret_scan.KINDS)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the personal data in its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(personal_data.scan(docs, personal_data.fit(docs)), personal_data.KINDS)


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words belong together most, with their counts."""
    return phrases.collocations(_table(spark, folder, "documents"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal, and how alike those of an edited version and of the next document are."""
    compared = fingerprints.compare_edited(_table(spark, folder, "documents"))
    return compared.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its digests in the manifest, and whether the manifest still vouches for it.

    To show that changes are noticed, about every fifth document is checked with its
    capital letters A-Z made small.
    """
    docs = _table(spark, folder, "documents")
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
        manifest.leaf(*values, F.translate("text", ascii_uppercase, ascii_lowercase)),
    )
    leaves = docs.select("doc_id", "source", manifest.leaf(*values, F.col("text")).alias("leaf"), changed.alias("changed"))
    proofs = manifest.prove(leaves, F.col("leaf"))
    return proofs.select(
        F.col("row.doc_id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("witness")), 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("row.changed", "leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
