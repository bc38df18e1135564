"""Queries over a data folder: each takes (spark, data_dir) and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqicast.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    secrets,
    substring_dedup,
    token_counts,
)

VOCABULARY = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
# Personal data that is masked before training: e-mail addresses, then phone numbers and long digit groups.
PERSONAL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\+?\(?[0-9][0-9() .-]{7,}[0-9]"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of an earlier 20-word window, hash of what is left."""
    return substring_dedup.removal_digest(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics, the base limits and the verdict of the rules learned from labels."""
    documents = _table(spark, data_dir, "documents")
    return quality_rules.judge(documents, quality_rules.fit(documents, _table(spark, data_dir, "labels")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training sequence of at most 2048 tokens: its document, place, length, checksum and bucket."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file(), with_ids=False).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: predicted language and score, learned from the documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, model, held_out.alias("held_out"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, up to a fifth of its words edited."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts, digest and positions of the secrets in its text."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its article without menus, adverts, notices, comments and markup."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def token_counts_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens before and after personal data and secrets are masked, and how much was encoded again."""
    edited = secrets.masking_edits(_table(spark, data_dir, "documents").select("doc_id", "text"), PERSONAL)
    return token_counts.count_after_edits(edited, tokenizer_file(name=RANKS))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because ten documents or more have them, hash of what is left."""
    return line_dedup.drop_common_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: units, form and cut lengths of its fill-in-the-middle text, hashes of that text and of the original."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    hashes = (F.sha2(text.cast("binary"), 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)
