"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns documents with the same columns, the last one
the packed pieces. ``run`` applies all of them to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, jaccard_join, language_id, packing, suffix_dedup
from ledgerline.llm.queries import word_tokenizer
from ledgerline.llm.storage import stored
from ledgerline.plans.staging import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
BROADCAST_ROWS = 2_000_000  # of an id, a hash and a flag: about 50 MB


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those whose language stays in doubt."""
    labelled = language_id.predict(docs, language_id.fit(docs), list(COLUMNS))
    return labelled.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group, and rows that occur more than once a single time.

    Only the list of exceptions is joined. While it is short, it is sent to the texts, which are not shuffled
    once more then; a longer one is joined by a shuffle.
    """
    row = ["doc_id", "text_hash"]
    groups = jaccard_join.near_duplicates(docs).where("doc_id IS NOT NULL").groupBy(*row).agg(
        F.max("is_first").alias("first"), F.count(F.lit(1)).alias("copies"))
    exceptions = stage(groups.where("copies > 1 OR NOT first").select(*row, "first"), "near_duplicates")
    if exceptions.count() <= BROADCAST_ROWS:
        exceptions = F.broadcast(exceptions)
    judged = docs.select(*COLUMNS, F.xxhash64("text").alias("text_hash")).join(exceptions, row, "left")
    return judged.where("first IS NULL").select(*COLUMNS).union(judged.where("first").select(*COLUMNS).distinct())


def without_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts out strings of 100 bytes and more that earlier text has; documents of which nothing is left go."""
    cut = suffix_dedup.remove_repeats(docs, keep=("lang", "source"))
    return (cut.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S"))
            .select("doc_id", F.col("kept_text").alias("text"), "columns.lang", "columns.source",
                    F.length("kept_text").cast("long").alias("n_chars")))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that quote an item of the benchmark."""
    quoting = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(quoting.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate groups", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("benchmark decontamination", without_benchmark_items),
    ("sequence packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents of a data folder; what a stage returns is stored before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, step in STAGES[:-1]:
        docs = stored(step(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
