"""Range-sliced row numbering agrees with a plain per-group window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import number_within


def _rows():
    rnd = random.Random(7)
    rows = [(rnd.choice(["2024-01", "2024-02", None]), rnd.choice([None, 1.0, 2.0, 3.5]),
             f"e{rnd.randint(0, 300):04d}", rnd.choice(["a", None])) for _ in range(4000)]
    # One group holding far more rows than any other, all with the same key.
    rows += [("2024-03", 5.0, "hot", "x")] * 1500
    return rows


def test_positions_match_a_single_window(spark):
    df = spark.createDataFrame(_rows(), "m string, v double, id string, n string")
    order = [F.desc_nulls_last("v"), "id", "n"]
    got = number_within(df, ["m"], order, slices=11).select("m", "v", "id", "n", "position")
    want = df.select("m", "v", "id", "n", F.row_number().over(
        Window.partitionBy("m").orderBy(*order)).cast("bigint").alias("position"))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_positions_are_dense_per_group(spark):
    df = spark.createDataFrame(_rows(), "m string, v double, id string, n string")
    got = number_within(df, ["m"], ["id"], slices=5)
    stats = got.groupBy("m").agg(F.min("position").alias("lo"), F.max("position").alias("hi"),
                                 F.count(F.lit(1)).alias("n"), F.countDistinct("position").alias("d")).collect()
    assert len(stats) == 4
    for r in stats:
        assert r.lo == 1 and r.hi == r.n == r.d


def test_two_group_columns_with_nulls(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["2024-01", None]), rnd.choice(["000001", "", None]), rnd.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "m string, cc string, id int")
    got = number_within(df, ["m", "cc"], [F.desc("id")], name="row_no", slices=7).select("m", "cc", "id", "row_no")
    want = df.select("m", "cc", "id", F.row_number().over(
        Window.partitionBy("m", "cc").orderBy(F.desc("id"))).cast("bigint").alias("row_no"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
