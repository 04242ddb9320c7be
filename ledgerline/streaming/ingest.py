"""Continuous ingestion of landed payroll and overhead lines with Structured Streaming.

Both streams read Parquet files as they land in a folder and process each
micro-batch with ``foreachBatch``. Progress is tracked in a checkpoint folder. Batches are
named after their content, so one that is replayed after a restart rewrites its own output, and
a lost checkpoint folder loses nothing: lines that are read again are the same lines.

Payroll: the lines of one payroll file may be spread over many landed files. Each micro-batch
stores its lines by month, then works out again the payroll files it touches, from all their lines
so far; only their months are read for that. Readers take each payroll file from the batch that knew
most of its lines.

Overhead: each micro-batch is merged into the allocation store (latest delivery of a
sheet wins, see ``plans.upsert``), then the per-center totals of the months the batch
touched are recomputed and replaced; other months are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.operators import costing, facts
from ledgerline.plans import upsert
from ledgerline.plans.staging import stage
from ledgerline.sources.sinks import write_partitioned
from ledgerline.sources.tables import path_exists

WIDTH = 64  # columns of the widest payroll sheet that is expected; those that a batch leaves empty cost nothing
PAYROLL_FACT_SCHEMA = ("line_id bigint, month_key string, employee_id string, employee_name string, pay_item string, "
                       "amount decimal(20,4), source_file string")
NO_MONTH = "none"  # stands for the month of files that name none
OVERHEAD_LINE_SCHEMA = ("line_id bigint, month_key string, source_file string, sheet_name string, row_ord bigint, "
                        "vendor string, expense string, cost_center string, amount string, stated_total string, "
                        "loaded_at timestamp")


def payroll_line_schema(width: int = WIDTH) -> str:
    """Schema of landed payroll lines with cell columns c01, c02, …"""
    return "line_id bigint, source_file string, loaded_at timestamp, row_idx bigint, " + ", ".join(
        f"c{i:02d} string" for i in range(1, width + 1))


def batch_name(batch: DataFrame) -> str:
    """A name that follows from a batch's rows, whatever their order."""
    count, content = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
    return f"{count}n{content or 0}"


def _filled(lines: DataFrame) -> DataFrame:
    """The lines without the empty columns at their right end."""
    cells = facts.cell_columns(lines)
    used = lines.agg(*(F.count(c) for c in cells)).first()
    width = max((i + 1 for i, n in enumerate(used) if n), default=1)
    return lines.drop(*cells[width:])


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def payroll_stream(spark: SparkSession, landing: str, checkpoint: str, out_dir: str, max_files: int = 2,
                   available_now: bool = True, width: int = WIDTH) -> StreamingQuery:
    """Start ingesting payroll lines landing under ``landing`` into the payroll fact under ``out_dir``."""
    stream = spark.readStream.schema(payroll_line_schema(width)).option("maxFilesPerTrigger", max_files).parquet(landing)
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, _: int) -> None:
        if batch.isEmpty():  # landed files may hold no lines
            return
        batch = _filled(batch).persist()
        name = batch_name(batch)
        month = F.coalesce(T.month_from_filename("source_file"), F.lit(NO_MONTH))
        batch.withColumn("month", month).write.mode("overwrite").partitionBy("month").parquet(f"{base}/lines/batch={name}")
        new = batch.select("source_file", month.alias("month")).distinct().persist()
        months = [r.month for r in new.select("month").distinct().collect()]
        stored = spark.read.option("mergeSchema", "true").option("basePath", f"{base}/lines").parquet(
            *(f"{base}/lines/batch=*/month={m}" for m in months))
        lines = stage(stored.join(new.select("source_file"), "source_file", "left_semi").drop("batch", "month"), "touched_payroll_files")
        layout = stage(facts.payroll_layout(lines), "stream_layout")
        facts.payroll_fact(lines, layout).write.mode("overwrite").partitionBy("month_key").parquet(f"{base}/payroll_fact/batch={name}")
        facts.payroll_rejects(layout).write.mode("overwrite").parquet(f"{base}/payroll_rejects/batch={name}")
        # Written last: without it, readers do not see the batch.
        lines.groupBy("source_file").agg(F.count_distinct("line_id").alias("known_lines")).write.mode("overwrite").parquet(
            f"{base}/payroll_files/batch={name}")
        new.unpersist()
        batch.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def read_payroll_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed payroll fact: every payroll file as of the batch that knew most of its lines."""
    base = out_dir.rstrip("/")
    if not path_exists(spark, f"{base}/payroll_files"):
        return spark.createDataFrame([], PAYROLL_FACT_SCHEMA)
    files = spark.read.schema("source_file string, known_lines long, batch string").parquet(f"{base}/payroll_files")
    latest = files.groupBy("source_file").agg(F.max(F.struct("known_lines", "batch"))["batch"].alias("batch"))
    rows = spark.read.schema(f"{PAYROLL_FACT_SCHEMA}, batch string").parquet(f"{base}/payroll_fact")
    return rows.join(latest, ["source_file", "batch"], "left_semi").select(*facts.PAYROLL_FACT_COLUMNS)


def overhead_stream(spark: SparkSession, landing: str, checkpoint: str, out_dir: str, max_files: int = 2,
                    available_now: bool = True) -> StreamingQuery:
    """Start merging overhead lines landing under ``landing`` and keep per-center monthly totals current."""
    stream = (spark.readStream.schema(OVERHEAD_LINE_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(landing))
    store = f"{out_dir.rstrip('/')}/allocation_store"
    totals_dir = f"{out_dir.rstrip('/')}/allocation_by_cost_center"

    def handle(batch: DataFrame, _: int) -> None:
        lines = batch.persist()
        months = [r.month_key for r in lines.select("month_key").distinct().collect()]
        if months:
            upsert.merge_batch(spark, lines, store, f"stream-{batch_name(lines)}")
            alloc = upsert.read_allocation(spark, store).where(F.col("month_key").isin(months))
            totals = costing.allocation_by_cost_center(alloc).withColumn(
                "total_allocated_amount", F.col("total_allocated_amount").cast(config.MONEY))
            write_partitioned(totals, totals_dir, ["month_key"])
        lines.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def read_overhead_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/allocation_by_cost_center"
    return spark.read.parquet(path).select("month_key", "cost_center", "total_allocated_amount")
