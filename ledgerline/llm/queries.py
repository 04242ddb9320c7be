"""Named queries over the text tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, jaccard_join, language_id, license_scan, main_text, packing, quality_rules, relative_lz,
                            secret_scan, suffix_dedup)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the quality verdict of every document."""
    return quality_rules.judge_quality(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents quote."""
    return decontamination.find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def word_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold."""
    documents = relative_lz.remove_repeats(_table(spark, root, "documents"))
    return documents.select("doc_id", "n_words", "n_removed", "kept_sha256")


def byte_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 100-byte strings that also start earlier."""
    return suffix_dedup.remove_repeats(_table(spark, root, "documents")).drop("kept_text", "columns")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, root, "documents"), word_tokenizer())


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, those that several sources share told apart as examples."""
    return secret_scan.find_secrets(_table(spark, root, "documents"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents, chosen by their id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language_id.predict(documents, language_id.fit(documents.where(~F.col("held_out"))), ["doc_id", "held_out"])
