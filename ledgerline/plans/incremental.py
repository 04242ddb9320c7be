"""The monthly close, brought up to date where something changed.

Every month of the employee cost summary depends on the landed rows of that month alone: payroll files that
name it, overhead lines and workbook cells that carry it. The store keeps a fingerprint of each of these
inputs per month. A run compares them with what has landed by now and closes only the months that differ.
Others keep their stored rows, which are neither read nor written.

A fingerprint of landed payroll rows also changes with files that hold no pay, so the payroll facts of the
months in question have one too: only what changes facts, overhead or workbooks closes a month again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.operators.costing import SUMMARY_COLUMNS
from ledgerline.plans import runs
from ledgerline.plans.model import CostModel
from ledgerline.plans.staging import stage

KEY = ["month_key", "employee_id", "employee_name", "department", "cost_center"]
INPUTS = ["payroll_rows", "payroll_facts", "overhead_lines", "workbook_cells"]
MANIFEST = "month_key string, " + ", ".join(f"{c} string" for c in INPUTS) + ", run string"
RESTATEMENT = "month_key string, rows_before long, rows_after long, changed_rows long, cost_before double, cost_after double"


def _fingerprint(rows: DataFrame, name: str, month: Column | str = "month_key") -> DataFrame:
    """A hash of each month's rows that does not depend on their order."""
    row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    named = rows.select(F.col(month).alias("month_key") if isinstance(month, str) else month.alias("month_key"), row.alias("row"))
    return named.where("month_key IS NOT NULL").groupBy("month_key").agg(
        F.concat_ws(":", F.count(F.lit(1)), F.sum("row")).alias(name))


def _months(model: CostModel, months: list[str]) -> CostModel:
    """The model of the given months' landed rows."""
    return CostModel(model.spark, payroll_wide=model.payroll_wide.where(T.month_from_filename("source_file").isin(months)),
                     workbook_cells=model.workbook_cells.where(F.col("month_key").isin(months)),
                     overhead_lines=model.overhead_lines.where(F.col("month_key").isin(months)))


def stored_summary(spark: SparkSession, store_dir: str, months: list[str] | None = None) -> DataFrame:
    """The stored employee cost summary: each month from the run that closed it last."""
    run = runs.current(spark, store_dir)
    held = [] if run is None else runs.manifest(spark, run).where("run IS NOT NULL").select("month_key", "run").collect()
    of_run: dict[str, list[str]] = {}
    for row in held:
        if months is None or row.month_key in months:
            of_run.setdefault(row.run, []).append(row.month_key)
    kinds = ", ".join(f"{c} {'double' if 'cost' in c and c != 'cost_center' or 'overhead' in c else 'string'}" for c in SUMMARY_COLUMNS)
    out = spark.createDataFrame([], kinds)
    for name, chosen in of_run.items():  # one scan per run that still holds a month, pruned to its months
        folder = runs.Run(store_dir.rstrip("/"), name).folder
        out = out.unionByName(spark.read.schema(kinds).parquet(folder).where(F.col("month_key").isin(chosen)))
    return out


def close_changed_months(spark: SparkSession, model: CostModel, store_dir: str) -> DataFrame:
    """Closes again the months whose inputs changed since the last run, and tells what this restates.

    One row per such month: month_key, rows_before, rows_after, changed_rows (employees that are new, gone or
    cost another amount), cost_before and cost_after. Without any change, nothing is written.
    """
    last = runs.current(spark, store_dir)
    known = spark.createDataFrame([], MANIFEST) if last is None else runs.manifest(spark, last)
    landed = _fingerprint(model.payroll_wide, "payroll_rows", T.month_from_filename("source_file"))
    for name in ("overhead_lines", "workbook_cells"):
        landed = landed.join(_fingerprint(getattr(model, name), name), "month_key", "full")
    now, before = landed.alias("now"), known.alias("before")
    differs = [~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in INPUTS if c != "payroll_facts"]
    pairs = now.join(before, "month_key", "full").select(
        "month_key", *(F.col(f"now.{c}") for c in INPUTS if c != "payroll_facts"), F.col("before.payroll_facts").alias("facts_before"),
        "run", (differs[0] | differs[1] | differs[2]).alias("differs"), (differs[1] | differs[2]).alias("sure"))
    pairs = stage(pairs, "close_inputs")
    suspects = [r.month_key for r in pairs.where("differs").select("month_key").collect()]
    if not suspects:
        return spark.createDataFrame([], RESTATEMENT)

    suspected = _months(model, suspects)
    pairs = stage(pairs.join(_fingerprint(suspected.payroll_fact, "payroll_facts"), "month_key", "left").withColumns({
        "payroll_facts": F.when(F.col("differs"), F.col("payroll_facts")).otherwise(F.col("facts_before")),
    }).withColumn("touched", F.col("sure") | ~F.col("payroll_facts").eqNullSafe(F.col("facts_before"))), "close_months")
    touched = [r.month_key for r in pairs.where("touched").select("month_key").collect()]

    run = runs.start(store_dir)
    old = stored_summary(spark, store_dir, touched)
    new = old.limit(0)
    if touched:
        closed = suspected.employee_cost_summary.select(*SUMMARY_COLUMNS).where(F.col("month_key").isin(touched))
        closed.repartition("month_key").write.partitionBy("month_key").parquet(run.folder)
        new = spark.read.schema(old.schema).parquet(run.folder)
    filled = new.select("month_key", F.lit(run.name).alias("new_run")).distinct()
    run.publish(pairs.join(filled, "month_key", "left").select("month_key", *INPUTS, F.when(
        F.col("touched"), F.col("new_run")).otherwise(F.col("run")).alias("run")))
    return restatement(spark.createDataFrame([(m,) for m in touched], "month_key string"), old, new)


def restatement(months: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per month, how the summary changed from ``old`` to ``new``."""
    cost = F.col("fully_allocated_cost")
    sides = old.select(*KEY, cost.alias("was"), F.lit(None).cast("double").alias("is")).unionByName(
        new.select(*KEY, F.lit(None).cast("double").alias("was"), cost.alias("is")))
    keys = sides.groupBy(*KEY).agg(F.sum("was").alias("was"), F.sum("is").alias("is"))
    moved = F.col("was").isNull() | F.col("is").isNull() | (F.abs(F.col("is") - F.col("was")) > float(config.TOLERANCE))
    found = keys.groupBy("month_key").agg(
        F.count("was").alias("rows_before"), F.count("is").alias("rows_after"), F.count_if(moved).alias("changed_rows"),
        F.sum("was").alias("cost_before"), F.sum("is").alias("cost_after"))
    return months.join(found, "month_key", "left").na.fill(0)


def landed_before(model: CostModel, since: str) -> CostModel:
    """The model of what had landed before a time: whole payroll files, by their latest line, and overhead lines."""
    def early(rows: DataFrame, column: str) -> Column:
        return F.col(column) < F.lit(since).cast(rows.schema["loaded_at"].dataType)

    payroll = model.payroll_wide
    files = payroll.groupBy("source_file").agg(F.max("loaded_at").alias("landed_at")).where(early(payroll, "landed_at"))
    return CostModel(model.spark, payroll_wide=payroll.join(files.select("source_file"), "source_file", "left_semi"),
                     workbook_cells=model.workbook_cells, overhead_lines=model.overhead_lines.where(early(model.overhead_lines, "loaded_at")))


def restated_since(spark: SparkSession, model: CostModel, store_dir: str, since: str | None = None, days: int = 180) -> DataFrame:
    """Closes all months as of a time, then what landed later; returns what the later files restate.

    Without ``since``, the time is ``days`` before the latest line.
    """
    if since is None:
        latest = model.payroll_wide.select("loaded_at").unionByName(model.overhead_lines.select("loaded_at"))
        since = latest.select((F.max("loaded_at") - F.expr(f"interval {days} days")).cast("string")).first()[0]
    if since is not None:
        close_changed_months(spark, landed_before(model, since), store_dir)
    return close_changed_months(spark, model, store_dir)
