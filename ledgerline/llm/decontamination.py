"""Benchmark items quoted in documents: SimHash of item-sized windows, found by Hamming blocks.

1. Where a document shares a 5-word shingle with an item, a window as long as the item is laid so
   that the shingle stands at the same place in both. All other windows have similarity zero.
2. Windows and items get 64-bit SimHash fingerprints of their words, weighted by length. The
   fingerprints are cut into ``RADIUS + 1`` blocks; two that differ in at most ``RADIUS`` bits agree
   in a block, so joining on size, block and value finds every such pair.
3. The exact similarity decides: the weight of common distinct shingles over that of all, a shingle
   weighing as many as its words have characters.

Case and spacing don't count. Null and empty texts, of either table, match nothing; texts with fewer
than five words are one shingle. Equal items are all reported. Everything runs as DataFrame
expressions. Item shingles are broadcast only up to ``BROADCAST_SHINGLES``; beyond, both sides are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
BROADCAST_SHINGLES = 1_000_000
SPACE = " \t\n\x0b\x0c\r"


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(SPACE)), "[\\x20\\x09-\\x0D]+")


def _starts(words: str) -> Column:
    """Places of the shingles of a word array, from 1."""
    return F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))


def _shingles(words: str) -> Column:
    return F.transform(_starts(words), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))


def _weighted(words: str) -> Column:
    """Distinct shingles as (hash, weight)."""
    def one(i: Column) -> Column:
        part = F.slice(words, i, SHINGLE_WORDS)
        return F.struct(F.xxhash64(part).alias("hash"), F.length(F.array_join(part, "")).alias("weight"))
    return F.array_distinct(F.transform(_starts(words), one))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])


def _fingerprint(features: str) -> Column:
    """64-bit SimHash of (hash, weight) features."""
    def bit(b: Column) -> Column:
        lean = F.aggregate(features, F.lit(0), lambda total, f: total + F.when(
            F.getbit(f["hash"], b) == 1, f["weight"]).otherwise(-f["weight"]))
        return F.when(lean > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(bit(b)))


def _fingerprinted(frame: DataFrame) -> DataFrame:
    """Adds the fingerprint and the weighted shingles of ``words``."""
    features = F.transform("words", lambda w: F.struct(F.xxhash64(w).alias("hash"), F.length(w).alias("weight")))
    return (frame.withColumn("features", features).withColumn("print", _fingerprint("features"))
            .withColumn("shingles", _weighted("words")).drop("features", "words"))


def _blocks(frame: DataFrame) -> DataFrame:
    """One row for each block of the fingerprint."""
    blocks = F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), lambda k: F.struct(k.alias("block"), F.call_function(
        "shiftrightunsigned", "print", k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long")).alias("value")))
    return frame.select("*", F.inline(blocks))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Per document and quoted item: doc_id, item_id, similarity, and the start and length of the best window in words."""
    seen = F.length(F.btrim(F.col("text"), F.lit(SPACE))) > 0
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(seen)
    items = (benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where(seen)
             .select("item_id", _words("text").alias("words")).withColumn("n", F.size("words")))

    seeds = items.select("n", F.posexplode(_shingles("words")).alias("place", "hash")).distinct()
    if seeds.count() <= BROADCAST_SHINGLES:
        seeds = F.broadcast(seeds)
    places = (texts.select("doc_id", _words("text").alias("words"))
              .select("doc_id", F.posexplode(_shingles("words")).alias("at", "hash")).join(seeds, "hash")
              .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("start"), "n")).alias("places")))

    windows = (texts.join(places, "doc_id").select("doc_id", _words("text").alias("words"), "places")
               .select("doc_id", "words", F.inline("places"))
               .select("doc_id", "start", "n", F.slice("words", F.greatest("start", F.lit(0)) + 1,
                                                       F.col("n") + F.least("start", F.lit(0))).alias("words")))
    known = _blocks(_fingerprinted(items)).select(
        "item_id", "n", "block", "value", F.col("print").alias("item_print"), F.col("shingles").alias("item_shingles"))
    near = (_blocks(_fingerprinted(windows)).join(known, ["n", "block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    common = _weight(F.array_intersect("shingles", "item_shingles"))
    scored = near.withColumn("common", common).withColumn("similarity", F.col("common") / (
        _weight(F.col("shingles")) + _weight(F.col("item_shingles")) - F.col("common")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n"))
    return (scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", F.greatest(-F.col("best.back"), F.lit(0)).alias("start"),
                    F.col("best.n").alias("words")))
