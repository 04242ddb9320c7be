"""Batch jobs: land the base tables, close the month, reconcile and publish.

Each job covers its whole delivery root and replaces its outputs as a whole, split by month:
months or rejects that no longer have rows go, and no line is ever counted twice. Jobs return
what they wrote, read back from storage.

Output folders: every job takes an explicit ``out_dir``. The ``*_job`` wrappers of
(spark, delivery root) pick ``job_output_dir``: the session setting
``spark.ledgerline.outputDir`` if present, else a folder under ``spark.checkpoint.dir``,
else under the SQL warehouse folder. Reports and CSV exports go to a new folder in every run and are then
published as a whole, so readers of ``plans.runs.current`` never see half a run or a month that is gone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import queries as q
from ledgerline.operators import (attribution, discovery, exports, facts, history, movements, quality, reconciliation, reports,
                                  stored_views, summaries)
from ledgerline.operators.costing import SUMMARY_COLUMNS
from ledgerline.plans import incremental, runs
from ledgerline.plans.model import CostModel
from ledgerline.plans.staging import checkpoint_dir, stage
from ledgerline.sources import csv_payroll, sinks


def job_output_dir(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of a job over one delivery root (roots never share a folder)."""
    base = spark.conf.get("spark.ledgerline.outputDir", None)
    if not base:
        ckpt = checkpoint_dir(spark)
        base = f"{ckpt.rstrip('/')}/ledgerline-output" if ckpt else spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/root={tag}"


def _p(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _write_read(spark: SparkSession, df: DataFrame, path: str, split: str = "month_key") -> DataFrame:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(split).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Ingest --------------------------------------------------------------------------------------
def payroll_ingest(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Land every readable payroll sheet as the payroll fact, split by month.

    Files with no month token, no id column or no pay column are quarantined with a reason.
    """
    rejects = facts.payroll_rejects(model.payroll_layout)
    rejects.write.mode("overwrite").parquet(_p(out_dir, "payroll_rejects"))
    return _write_read(spark, model.payroll_fact, _p(out_dir, "payroll_fact"))


def payroll_csv_ingest(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Land payroll files delivered as CSV, given as (source_file, content); unusable files are listed with the reason."""
    parsed = stage(csv_payroll.csv_rows(files), "csv_rows")
    rows = csv_payroll.landed_rows(parsed)
    layout = stage(facts.payroll_layout(rows), "csv_layout")
    unreadable = parsed.where(F.col("error").isNotNull()).select("source_file", F.col("error").alias("reason"))
    facts.payroll_rejects(layout).unionByName(unreadable).write.mode("overwrite").parquet(_p(out_dir, "payroll_rejects"))
    return _write_read(spark, facts.payroll_fact(rows, layout).drop("line_id"), _p(out_dir, "payroll_fact"))


def payroll_resend_correction(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write the payroll fact without files that were sent again, and list those; returns the pay counted twice."""
    deliveries = stage(movements.payroll_deliveries(model.payroll_wide, model.payroll_fact), "payroll_deliveries")
    replaced = deliveries.where("source_file != replaced_by")
    replaced.write.mode("overwrite").parquet(_p(out_dir, "replaced_files"))
    _write_read(spark, model.payroll_fact.join(replaced, ["month_key", "source_file"], "left_anti"), _p(out_dir, "payroll_fact"))
    return movements.payroll_resend_correction(model.payroll_fact, model.pay_items, deliveries)


def mapping_gap_fill(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write the employee master with gaps filled from each employee's nearest mapped month; returns the gaps."""
    gaps = stage(attribution.mapping_gap_fill(model.cost_rows, model.employee_master), "mapping_gaps")
    _write_read(spark, attribution.filled_master(model.employee_master, gaps), _p(out_dir, "employee_master"))
    return gaps


def mapping_ingest(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Land the monthly employee master; record the chosen sheet of each workbook and unusable workbooks."""
    chosen = model.chosen_sheets
    chosen.write.mode("overwrite").parquet(_p(out_dir, "mapping_sheet_choice"))
    unusable = discovery.mapping_rejects(model.layout_choice, chosen, model.deduped_master)
    unusable.write.mode("overwrite").parquet(_p(out_dir, "mapping_rejects"))
    return _write_read(spark, model.employee_master, _p(out_dir, "employee_master"))


def allocation_ingest(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Land the latest delivery of every overhead sheet; unreadable amounts go to a rejects output."""
    rejects = facts.allocation_rejects(model.overhead_lines)
    _write_read(spark, rejects, _p(out_dir, "allocation_rejects"))
    return _write_read(spark, model.allocation_fact, _p(out_dir, "allocation_fact"))


# Monthly close ---------------------------------------------------------------------------------
def monthly_cost_close(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Build and persist the base tables, spread overhead and write the monthly cost summaries.

    Non-cost items are dropped before overhead is spread; every month uses only its own
    payroll, master and allocation, so a run over many months equals its single-month runs.
    """
    fact = _write_read(spark, model.payroll_fact, _p(out_dir, "payroll_fact"))
    master = _write_read(spark, model.employee_master, _p(out_dir, "employee_master"))
    alloc = _write_read(spark, model.allocation_fact, _p(out_dir, "allocation_fact"))
    base = CostModel.from_base(spark, payroll_fact=fact, employee_master=master, allocation_fact=alloc)
    summary = _write_read(spark, base.employee_cost_summary.select(*SUMMARY_COLUMNS),
                          _p(out_dir, "employee_cost_summary"))
    _write_read(spark, base.cost_center_summary, _p(out_dir, "cost_center_summary"))
    return summary


def month_end_reconciliation(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write the issue table, the checks table and the salary differences of every month."""
    issues = quality.dq_issues(model.payroll_fact, model.employee_master, model.payroll_with_mapping,
                               model.allocation_fact)
    # The issue table is written whole (not split), so an empty table still carries its columns.
    issues.write.mode("overwrite").parquet(_p(out_dir, "dq_issues"))
    diff = reconciliation.salary_diff(model.payroll_fact, model.employee_master, items=model.pay_items)
    _write_read(spark, diff, _p(out_dir, "salary_diff"))
    checks = q.reconciliation_checks(model)
    return _write_read(spark, checks, _p(out_dir, "checks"))


def report_publish(spark: SparkSession, model: CostModel, out_dir: str, company_name: str) -> DataFrame:
    """Publish the marketing and accounting reports and the salary-difference CSVs of every month."""
    cc = model.cost_center_summary
    mkt = reports.marketing_report(model.cost_rows, summaries.first_employee_attributes(model.payroll_with_mapping),
                                   model.pay_items)
    acc = reports.accounting_report(cc, summaries.front_back_by_cost_center(model.payroll_with_mapping), model.pay_items)
    published = sinks.report_sink(spark, mkt, acc, out_dir, company_name).select("month_key", "dataset",
                                                                                 "row_count")
    diff = reconciliation.salary_diff(model.payroll_fact, model.employee_master, items=model.pay_items)
    csvs = sinks.salary_diff_csv_sink(spark, diff, out_dir).select(
        "month_key", F.col("file_name").alias("dataset"), "row_count")
    return published.unionByName(csvs)


def labelled_summary_exports(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write the cost-center summary and employee detail of every month as labelled CSV; returns their columns."""
    cc, summary, costs = model.cost_center_summary, model.employee_cost_summary, model.cost_rows
    tables = stage(exports.labelled_columns(cc, summary, costs, summaries.pay_item_order(model.payroll_fact)), "labelled_columns")
    files = exports.labelled_files(tables, cc, summary, costs)
    files.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month_key", "dataset", "part").text(
        _p(out_dir, "labelled"))
    return exports.column_totals(tables)


def employee_master_history(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write the employee master as periods, and the payroll mapped through them; returns the periods."""
    periods = history.employee_master_history(model.employee_master)
    periods.write.mode("overwrite").parquet(_p(out_dir, "employee_master_history"))
    periods = spark.read.schema(periods.schema).parquet(_p(out_dir, "employee_master_history"))
    _write_read(spark, history.payroll_through_periods(model.payroll_fact, periods), _p(out_dir, "payroll_with_mapping"))
    return periods


def trailing_year_headcount(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write one headcount sketch per month and cost center, and estimate every trailing year from them."""
    sketches = _write_read(spark, stored_views.headcount_sketches(model.payroll_with_mapping), _p(out_dir, "headcount_sketches"))
    return stored_views.trailing_headcount(sketches, model.payroll_fact.select("month_key"))


def cost_cube(spark: SparkSession, model: CostModel, out_dir: str) -> DataFrame:
    """Write the cost subtotals that filtered views read."""
    cube = stored_views.cost_cube(model.employee_cost_summary)
    cube.write.mode("overwrite").parquet(_p(out_dir, "cost_cube"))
    return spark.read.schema(cube.schema).parquet(_p(out_dir, "cost_cube"))


# Wrappers over a delivery root -------------------------------------------------------------------
DEFAULT_COMPANY = "Company"


def payroll_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return payroll_ingest(spark, CostModel(spark, root), job_output_dir(spark, "payroll_ingest", root))


def payroll_resend_correction_job(spark: SparkSession, root: str) -> DataFrame:
    return payroll_resend_correction(spark, CostModel(spark, root), job_output_dir(spark, "payroll_resend_correction", root))


def mapping_gap_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return mapping_gap_fill(spark, CostModel(spark, root), job_output_dir(spark, "mapping_gap_fill", root))


def labelled_summary_exports_job(spark: SparkSession, root: str) -> DataFrame:
    return labelled_summary_exports(spark, CostModel(spark, root), job_output_dir(spark, "labelled_summary_exports", root))


def mapping_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return mapping_ingest(spark, CostModel(spark, root), job_output_dir(spark, "mapping_ingest", root))


def allocation_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return allocation_ingest(spark, CostModel(spark, root), job_output_dir(spark, "allocation_ingest", root))


def monthly_cost_close_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cost_close(spark, CostModel(spark, root), job_output_dir(spark, "monthly_cost_close", root))


def incremental_cost_close_job(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """What the files of the last half year (or since a time) restate; every call replays into a store of its own."""
    store = runs.start(job_output_dir(spark, "incremental_cost_close", root)).folder
    return incremental.restated_since(spark, CostModel(spark, root), store, since)


def employee_master_history_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_master_history(spark, CostModel(spark, root), job_output_dir(spark, "employee_master_history", root))


def trailing_year_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return trailing_year_headcount(spark, CostModel(spark, root), job_output_dir(spark, "trailing_year_headcount", root))


def cost_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_cube(spark, CostModel(spark, root), job_output_dir(spark, "cost_cube", root))


def month_end_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return month_end_reconciliation(spark, CostModel(spark, root), job_output_dir(spark, "month_end_reconciliation", root))


def report_publish_job(spark: SparkSession, root: str, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    run = runs.start(job_output_dir(spark, "report_publish", root))
    return run.publish(report_publish(spark, CostModel(spark, root), run.folder, company_name))


def summary_csv_sink_job(spark: SparkSession, root: str) -> DataFrame:
    m, run = CostModel(spark, root), runs.start(job_output_dir(spark, "summary_csv_sink", root))
    return run.publish(sinks.summary_csv_sink(spark, summaries.payroll_by_employee(m.payroll_fact), m.allocation_by_cost_center, run.folder))


def salary_diff_csv_sink_job(spark: SparkSession, root: str) -> DataFrame:
    m, run = CostModel(spark, root), runs.start(job_output_dir(spark, "salary_diff_csv_sink", root))
    diff = reconciliation.salary_diff(m.payroll_fact, m.employee_master, items=m.pay_items)
    return run.publish(sinks.salary_diff_csv_sink(spark, diff, run.folder))


def report_sink_job(spark: SparkSession, root: str, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    m, run = CostModel(spark, root), runs.start(job_output_dir(spark, "report_sink", root))
    cc = m.cost_center_summary
    mkt = reports.marketing_report(m.cost_rows, summaries.first_employee_attributes(m.payroll_with_mapping),
                                   m.pay_items)
    acc = reports.accounting_report(cc, summaries.front_back_by_cost_center(m.payroll_with_mapping), m.pay_items)
    return run.publish(sinks.report_sink(spark, mkt, acc, run.folder, company_name))


def allocation_redelivery_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all overhead lines into a stored allocation table, one batch per year of loaded_at."""
    from ledgerline.plans.upsert import upsert_in_batches
    m = CostModel(spark, root)
    return upsert_in_batches(spark, m.overhead_lines, job_output_dir(spark, "allocation_redelivery_upsert", root))


def inbox_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate every received file of the delivery root."""
    from ledgerline.plans.manifest import inbox_manifest
    return inbox_manifest(CostModel(spark, root).inbox_files)
