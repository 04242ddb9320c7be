"""Keys that tell rows apart which share an id but not a text, in the order of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.ordering import number_within


def distinct_keys(texts: DataFrame) -> tuple[DataFrame, int]:
    """Makes ``doc`` unique per text and returns how many bits that took; ``doc >> bits`` is the id again.

    ``texts`` has columns doc and text. Where ids are unique, as they should be, nothing changes. Otherwise
    rows with one id and several texts become documents of their own, ordered by a hash of their texts. Equal
    rows keep one key: they are the same document. Rows without an id keep none.
    """
    marked = texts.select("doc", F.xxhash64("text").alias("mark"))
    several = marked.where("doc IS NOT NULL").groupBy("doc").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low != high")
    if several.isEmpty():
        return texts, 0
    turns = stored(number_within(marked.join(several.select("doc"), "doc", "left_semi").distinct(), ["doc"], ["mark"], "turn"))
    bits = int(turns.agg(F.max("turn")).first()[0]).bit_length()
    keyed = texts.withColumn("mark", F.xxhash64("text")).join(turns, ["doc", "mark"], "left").drop("mark")
    return keyed.withColumn("doc", F.shiftleft("doc", bits) + F.coalesce("turn", F.lit(0))).drop("turn").select(*texts.columns), bits
