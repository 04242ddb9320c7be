"""Merging re-delivered allocation sheets into a stored allocation table.

The store is a Parquet table split by ``month_key`` holding every line of the latest
delivery of each sheet (readable amounts or not, so a later delivery always replaces
an earlier one). Merging a batch touches only the months present in the batch:

1. read the stored rows of those months (partition pruning) and stack the batch;
2. keep, per sheet (month_key, source_file, sheet_name), the rows of the latest loaded_at,
   each line_id once;
3. write the result beside those months of the store and replace them once all of it is
   written (dynamic partition overwrite);
4. record the batch as committed.

Replaying a batch is harmless: a committed batch is skipped, and an uncommitted one
recomputes the same result because "latest delivery wins" is idempotent. Batches are named
after their period and content, so lines that land later in a merged period are merged too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import facts
from ledgerline.plans.staging import stage
from ledgerline.sources.sinks import write_partitioned
from ledgerline.sources.tables import path_exists

STORE_COLUMNS = ["line_id", "month_key", "vendor_name", "expense_type", "cost_center", "allocated_amount",
                 "source_file", "source_sheet", "source_total", "raw_amount", "loaded_at"]
SHEET = ["month_key", "source_file", "source_sheet"]


def _table(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/table"


def _marker(store_dir: str, batch_id: str) -> str:
    return f"{store_dir.rstrip('/')}/_commits/batch={batch_id}"


def is_committed(spark: SparkSession, store_dir: str, batch_id: str) -> bool:
    return path_exists(spark, _marker(store_dir, batch_id))


def latest_per_sheet(rows: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each sheet, each line_id once.

    The deliveries, one row per sheet, are stored first, so that Spark sends them to the rows; only line ids are shuffled.
    """
    latest = stage(rows.groupBy(*SHEET).agg(F.max("loaded_at").alias("loaded_at")), "latest_deliveries")
    return facts.unique_lines(rows.join(latest, [*SHEET, "loaded_at"], "left_semi").select(*rows.columns))


def merge_batch(spark: SparkSession, batch_lines: DataFrame, store_dir: str, batch_id: str) -> bool:
    """Merge one batch of raw overhead lines into the store. Returns False if it was already committed."""
    if is_committed(spark, store_dir, batch_id):
        return False
    incoming = facts.parse_allocation_lines(batch_lines).select(*STORE_COLUMNS)
    months = [r.month_key for r in incoming.select("month_key").distinct().collect()]
    table = _table(store_dir)
    if months and path_exists(spark, table):
        current = spark.read.parquet(table).where(F.col("month_key").isin(months)).select(*STORE_COLUMNS)
        incoming = current.unionByName(incoming)
    write_partitioned(latest_per_sheet(incoming), table, ["month_key"])
    spark.range(1, numPartitions=1).select(F.lit(batch_id).alias("batch_id"), F.lit(len(months)).alias("months")).write.mode(
        "overwrite").parquet(_marker(store_dir, batch_id))
    return True


def read_allocation(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored allocation table: lines of the latest deliveries with readable amounts."""
    stored = spark.read.parquet(_table(store_dir))
    return stored.where(F.col("allocated_amount").isNotNull()).select(*facts.ALLOCATION_COLUMNS)


def upsert_in_batches(spark: SparkSession, lines: DataFrame, store_dir: str, period: str = "yyyy") -> DataFrame:
    """Feed overhead lines to the store in loaded_at order, one batch per ``period`` of loaded_at.

    Each period's time range and content hash are the only values brought to the driver.
    """
    content = F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))
    batches = lines.groupBy(F.date_format("loaded_at", period).alias("period")).agg(
        F.min("loaded_at").alias("low"), F.max("loaded_at").alias("high"), content.alias("content")).orderBy("period")
    for batch in batches.collect():
        merge_batch(spark, lines.where(F.col("loaded_at").between(batch.low, batch.high)), store_dir,
                    f"{batch.period}-{batch.content}")
    return read_allocation(spark, store_dir)
