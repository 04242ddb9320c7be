"""Row numbering that never gathers a whole group into one task.

``row_number()`` over ``Window.partitionBy(month)`` sorts every row of a month in a single
task. Report positions are numbered here instead from a range-partitioned copy: each
partition holds a contiguous slice of the global order, so a row's position is the number
of rows of its group in earlier slices plus its number inside its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.staging import stage


def number_within(df: DataFrame, group: list[str], order: list[Column | str], name: str = "position",
                  slices: int | None = None) -> DataFrame:
    """Number rows from 1 within each ``group`` in ``order`` (ties keep an arbitrary order).

    Rows are range-partitioned on ``group`` then ``order``; equal keys land in the same slice
    and slices follow the order. The count per (group, slice) is a table of at most
    groups x slices rows, turned into offsets with a running sum; each row is numbered
    inside its (group, slice) and shifted by that offset.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(g) for g in group] + order_cols
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    # Slice bounds come from a sample taken by the shuffle, so the sliced rows are stored once
    # and both the counts and the numbering read that copy.
    sliced = stage(ranged.withColumn("_slice", F.spark_partition_id()), "numbering")
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order_cols))
    numbered = sliced.withColumn("_local", local).alias("_rows")
    o = offsets.select(*[F.col(g).alias("_o_" + g) for g in group], F.col("_slice").alias("_o_slice"), "_off")
    # Null group keys form a group of their own, so the keys are matched null-safely.
    on = [F.col("_rows." + g).eqNullSafe(F.col("_o_" + g)) for g in group] + [F.col("_slice") == F.col("_o_slice")]
    return (numbered.join(o, on)
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_off", "_local", "_o_slice", *["_o_" + g for g in group]))
