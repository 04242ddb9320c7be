"""Named queries over a delivery root folder.

Each function takes a ``SparkSession`` and the folder holding the landed tables and
returns a lazy DataFrame (some discovery steps are staged on the way, see
``plans.staging``). They are the library's public entry points; the modules under
``operators`` hold the logic and can be used on any DataFrames of the same shape.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.operators import (attribution, costing, deliveries, discovery, facts, history, movements, quality, reconciliation, reports,
                                  summaries)
from ledgerline.operators.costing import PWM_COLUMNS, COST_ROW_COLUMNS, SUMMARY_COLUMNS
from ledgerline.operators.ordering import number_within
from ledgerline.plans import manifest
from ledgerline.plans.model import CostModel


def as_money(query):
    """Give a query's summed amounts the type of money, decimal(20,4)."""
    @functools.wraps(query)
    def cast(spark: SparkSession, root: str) -> DataFrame:
        df = query(spark, root)
        wide = [f.name for f in df.schema if f.dataType.simpleString().startswith("decimal(30")]
        return df.withColumns({c: F.col(c).cast(config.MONEY) for c in wide})
    return cast


def model(spark: SparkSession, root: str) -> CostModel:
    return CostModel(spark, root)


# Text normal forms and layout discovery ------------------------------------------------------
def cell_text_normal_forms(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct workbook cell text with its clean id, canonical id, padded cost center and amounts."""
    from ledgerline.functions import text as T
    values = model(spark, root).workbook_cells.select("value").distinct()
    return values.select("value", T.clean_id("value").alias("clean_id"), T.canonical_id("value").alias("canonical_id"),
                         T.pad_cost_center("value").alias("padded_cost_center"), T.to_amount("value").alias("amount"),
                         T.accounting_amount("value").alias("accounting_amount"))


def compact_sheet(spark: SparkSession, root: str) -> DataFrame:
    from ledgerline.operators import discovery
    return discovery.compact_sheet(model(spark, root).workbook_cells).select(
        "source_file", "sheet_idx", "row_idx", "col_idx", "row_pos", "col_pos", "value")


def mapping_sheet_candidates(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).candidates


def detect_header_row(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).headers


def resolve_column_roles(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).roles


def infer_id_column(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).inferred_ids


def pick_sheet_by_layout(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).layout_choice


def pick_sheet_by_overlap(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).chosen_sheets


def dedup_master_in_sheet(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return m.deduped_master.select("source_file", "month_key", "sheet_idx", "row_idx", "employee_id", "employee_name",
                                   "department", "cost_center", "employee_type", "front_back", "score")


def merge_master_sheets(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).merged_master


def mapping_sheet_total(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).mapping_sheet_total


def detect_pay_columns(spark: SparkSession, root: str) -> DataFrame:
    return facts.detect_pay_columns(model(spark, root).payroll_layout)


# Base facts ----------------------------------------------------------------------------------
def payroll_fact(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).payroll_fact


def employee_master(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).employee_master


def allocation_fact(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).allocation_fact


# Costing -------------------------------------------------------------------------------------
def payroll_with_mapping(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).payroll_with_mapping.select(*PWM_COLUMNS)


def cost_rows(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).cost_rows.select(*COST_ROW_COLUMNS)


@as_money
def salary_rows(spark: SparkSession, root: str) -> DataFrame:
    return costing.salary_rows(model(spark, root).cost_rows)


@as_money
def employee_direct_cost(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).employee_direct_cost.drop("is_mapped")


@as_money
def employee_overhead_pool(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).employee_overhead_pool.drop("is_mapped")


def employee_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).employee_cost_summary.select(*SUMMARY_COLUMNS)


# Summaries -----------------------------------------------------------------------------------
@as_money
def payroll_by_employee(spark: SparkSession, root: str) -> DataFrame:
    return summaries.payroll_by_employee(model(spark, root).payroll_fact)


@as_money
def allocation_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).allocation_by_cost_center


@as_money
def salary_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return summaries.salary_by_cost_center(model(spark, root).cost_rows)


def headcount_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return summaries.headcount_by_cost_center(model(spark, root).employee_cost_summary)


def departments_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return summaries.departments_by_cost_center(model(spark, root).payroll_with_mapping)


def front_back_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return summaries.front_back_by_cost_center(model(spark, root).payroll_with_mapping)


def first_employee_attributes(spark: SparkSession, root: str) -> DataFrame:
    return summaries.first_employee_attributes(model(spark, root).payroll_with_mapping)


def _cc_summary(m: CostModel) -> DataFrame:
    return m.cost_center_summary


@as_money
def cost_center_summary(spark: SparkSession, root: str) -> DataFrame:
    return _cc_summary(model(spark, root))


def pay_item_order(spark: SparkSession, root: str) -> DataFrame:
    return summaries.pay_item_order(model(spark, root).payroll_fact)


@as_money
def employee_pay_pivot(spark: SparkSession, root: str) -> DataFrame:
    return summaries.employee_pay_pivot(model(spark, root).cost_rows)


@as_money
def cost_center_pay_pivot(spark: SparkSession, root: str) -> DataFrame:
    return summaries.cost_center_pay_pivot(model(spark, root).cost_rows)


def department_cost_long(spark: SparkSession, root: str) -> DataFrame:
    return summaries.department_cost_long(model(spark, root).employee_cost_summary)


def _pay_detail(m: CostModel) -> DataFrame:
    return summaries.employee_pay_detail(m.employee_cost_summary, summaries.employee_pay_pivot(m.cost_rows),
                                         summaries.pay_item_order(m.payroll_fact))


@as_money
def employee_pay_detail(spark: SparkSession, root: str) -> DataFrame:
    return _pay_detail(model(spark, root))


def top_departments(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_departments(model(spark, root).employee_cost_summary)


@as_money
def top_cost_centers(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_cost_centers(model(spark, root).payroll_with_mapping)


@as_money
def top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_vendors(model(spark, root).allocation_fact)


def unmapped_sample(spark: SparkSession, root: str) -> DataFrame:
    return summaries.unmapped_sample(model(spark, root).cost_rows)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return summaries.executive_kpis(m.payroll_fact, m.allocation_fact, m.employee_master)


def _view_kpis(m: CostModel) -> DataFrame:
    return summaries.view_kpis(m.payroll_fact, m.allocation_fact, m.cost_rows, m.employee_cost_summary, _cc_summary(m))


@as_money
def view_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _view_kpis(model(spark, root))


@as_money
def monthly_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return summaries.monthly_cost_trend(m.payroll_fact, m.allocation_fact)


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return summaries.mapping_coverage(m.payroll_fact, m.cost_rows)


def view_control_totals(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return summaries.view_control_totals(m.cost_rows, _cc_summary(m))


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return summaries.dimension_values(m.payroll_fact, m.employee_master, m.allocation_fact)


def view_filter(spark: SparkSession, root: str, month: str | None = None, cost_centers=(), departments=()) -> DataFrame:
    m = model(spark, root)
    return summaries.view_filter(m.employee_cost_summary, m.allocation_fact, month, cost_centers, departments)


def approx_headcount_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_headcount_by_cost_center(model(spark, root).payroll_with_mapping)


@as_money
def approx_vendor_reach(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_vendor_reach(model(spark, root).allocation_fact)


# Data quality --------------------------------------------------------------------------------
def _payroll_issues(df: DataFrame) -> DataFrame:
    return df.select(*quality.PAYROLL_ISSUE_COLUMNS)


def dq_employee_id_missing(spark: SparkSession, root: str) -> DataFrame:
    return _payroll_issues(quality.employee_id_missing(model(spark, root).payroll_fact))


def dq_amount_zero(spark: SparkSession, root: str) -> DataFrame:
    return _payroll_issues(quality.amount_zero(model(spark, root).payroll_fact))


def dq_employee_name_duplicate(spark: SparkSession, root: str) -> DataFrame:
    return _payroll_issues(quality.employee_name_duplicate(model(spark, root).payroll_fact))


def dq_duplicate_record(spark: SparkSession, root: str) -> DataFrame:
    return _payroll_issues(quality.duplicate_record(model(spark, root).payroll_fact))


def dq_mapping_not_found(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return _payroll_issues(quality.mapping_not_found(m.payroll_fact, m.employee_master))


def dq_mapping_cost_center_empty(spark: SparkSession, root: str) -> DataFrame:
    return _payroll_issues(quality.mapping_cost_center_empty(model(spark, root).payroll_with_mapping))


def dq_allocation_cost_center_empty(spark: SparkSession, root: str) -> DataFrame:
    return _payroll_issues(quality.allocation_cost_center_empty(model(spark, root).allocation_fact))


def dq_allocation_totals_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.allocation_totals_mismatch(model(spark, root).allocation_fact)


def dq_incomplete_allocation(spark: SparkSession, root: str) -> DataFrame:
    return quality.incomplete_allocation(model(spark, root).allocation_fact)


def _issues(m: CostModel) -> DataFrame:
    return quality.dq_issues(m.payroll_fact, m.employee_master, m.payroll_with_mapping, m.allocation_fact)


def dq_issues(spark: SparkSession, root: str) -> DataFrame:
    return _issues(model(spark, root))


def sender_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Senders' missing and late payroll files and workbooks, per month."""
    m = model(spark, root)
    file = ["source_file", "month_key"]
    return deliveries.sender_delivery_gaps(m.inbox_files, m.payroll_fact.select(*file).distinct(),
                                           m.workbook_cells.select(*file).union(m.overhead_lines.select(*file)).distinct())


def dq_issue_history(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality problems with the months in which they opened and closed."""
    m = model(spark, root)
    issues = quality.dq_issues(m.payroll_fact, m.employee_master, m.payroll_with_mapping, m.allocation_fact)
    return history.dq_issue_history(issues, m.payroll_fact.select("month_key").union(m.allocation_fact.select("month_key")))


def dq_by_department(spark: SparkSession, root: str, departments=(), cost_centers=()) -> DataFrame:
    m = model(spark, root)
    return quality.dq_by_department(_issues(m), m.employee_cost_summary, departments, cost_centers)


# Reconciliation ------------------------------------------------------------------------------
def payroll_total_vs_payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    f = model(spark, root).payroll_fact
    return reconciliation.payroll_total_vs_payroll_summary(f, summaries.payroll_by_employee(f))


def allocation_total_vs_cost_center_total(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return reconciliation.allocation_total_vs_cost_center_total(m.allocation_fact, m.allocation_by_cost_center)


def payroll_mapped_to_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.payroll_mapped_to_cost_center(model(spark, root).payroll_with_mapping)


def duplicate_employee_name(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.duplicate_employee_name(model(spark, root).cost_rows)


def duplicate_employee_code(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.duplicate_employee_code(model(spark, root).cost_rows)


def payroll_employee_total_vs_cost_center_total(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return reconciliation.payroll_employee_total_vs_cost_center_total(m.cost_rows, _view_kpis(m))


def cost_center_set_diff(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return reconciliation.cost_center_set_diff(_cc_summary(m), m.allocation_fact, m.employee_master)


def _set_match(m: CostModel) -> DataFrame:
    return reconciliation.cost_center_set_match(_cc_summary(m), m.allocation_fact, m.employee_master)


def cost_center_set_match(spark: SparkSession, root: str) -> DataFrame:
    return _set_match(model(spark, root))


def set_match_list_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.set_match_list_counts(_set_match(model(spark, root)))


def _parse_errors(m: CostModel) -> DataFrame:
    return reconciliation.previous_month_file_parse_error(m.payroll_fact, m.payroll_layout)


def previous_month_file_parse_error(spark: SparkSession, root: str) -> DataFrame:
    return _parse_errors(model(spark, root))


def current_salary_total_vs_previous_month_salary(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return reconciliation.current_salary_total_vs_previous_month_salary(m.payroll_fact, m.employee_master,
                                                                         _parse_errors(m), m.pay_items)


def _salary_diff(m: CostModel) -> DataFrame:
    return reconciliation.salary_diff(m.payroll_fact, m.employee_master, items=m.pay_items)


def salary_diff(spark: SparkSession, root: str) -> DataFrame:
    return _salary_diff(model(spark, root))


@as_money
def salary_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.salary_diff_summary(_salary_diff(model(spark, root)))


def reconciliation_checks(m: CostModel) -> DataFrame:
    """Every reconciliation check of every month, stacked with descriptions."""
    f = m.payroll_fact
    parse_errors = _parse_errors(m)
    checks = [
        reconciliation.payroll_total_vs_payroll_summary(f, summaries.payroll_by_employee(f)),
        reconciliation.allocation_total_vs_cost_center_total(m.allocation_fact, m.allocation_by_cost_center),
        reconciliation.payroll_mapped_to_cost_center(m.payroll_with_mapping),
        reconciliation.duplicate_employee_name(m.cost_rows),
        reconciliation.duplicate_employee_code(m.cost_rows),
        reconciliation.payroll_employee_total_vs_cost_center_total(m.cost_rows, _view_kpis(m)),
        _set_match(m),
        reconciliation.current_salary_total_vs_previous_month_salary(f, m.employee_master, parse_errors,
                                                                     m.pay_items),
        parse_errors,
    ]
    return reconciliation.reconciliation_report(checks)


def reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation_checks(model(spark, root))


# Reports -------------------------------------------------------------------------------------
def report_item_matching(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return reports.report_item_matching(m.cost_rows, m.pay_items)


def _marketing(m: CostModel) -> DataFrame:
    return reports.marketing_report(m.cost_rows, summaries.first_employee_attributes(m.payroll_with_mapping),
                                   m.pay_items)


def marketing_report(spark: SparkSession, root: str) -> DataFrame:
    return _marketing(model(spark, root))


def _accounting(m: CostModel) -> DataFrame:
    return reports.accounting_report(_cc_summary(m), summaries.front_back_by_cost_center(m.payroll_with_mapping),
                                    m.pay_items)


def accounting_report(spark: SparkSession, root: str) -> DataFrame:
    return _accounting(model(spark, root))


def labelled_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Cost-center summary, employee detail and salary differences under their exported labels.

    The three tables have different columns, so each row is a map from label to text.
    """
    m = model(spark, root)
    tables = {"cost_center_summary": reports.labelled_cost_center_summary(_cc_summary(m)),
              "employee_detail": reports.labelled_employee_detail(_pay_detail(m)),
              "salary_diff": reports.labelled_salary_diff(_salary_diff(m))}
    rows = [df.select(F.lit(name).alias("dataset"), F.create_map(*[
        x for c in df.columns for x in (F.lit(c), F.col(f"`{c}`").cast("string"))]).alias("labelled")) for name, df in tables.items()]
    return functools.reduce(DataFrame.unionByName, rows)


def year_to_date_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each cost center's cost of the year so far beside that of the same months a year earlier."""
    return summaries.year_to_date_cost(employee_direct_cost(spark, root), allocation_by_cost_center(spark, root))


def ranked_summaries(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return summaries_ranked(_cc_summary(m), m.employee_cost_summary, m.cost_rows, summaries.pay_item_order(m.payroll_fact))


def summaries_ranked(cc_summary: DataFrame, summary: DataFrame, costs: DataFrame, order: DataFrame) -> DataFrame:
    """Display order of the cost-center summary (by salary) and the employee detail (by first item)."""
    from pyspark.sql import Window
    centers = cc_summary.select("month_key", "cost_center", "direct_payroll_cost").distinct()
    # Cost centers of a month are a small dimension; one window partition per month holds them.
    pos_c = F.row_number().over(Window.partitionBy("month_key").orderBy(F.desc("direct_payroll_cost"), "cost_center"))
    cc = centers.select(F.lit("cost_center").alias("table"), "month_key", pos_c.cast("bigint").alias("position"),
                        "cost_center", F.lit(None).cast("string").alias("employee_id"),
                        F.lit(None).cast("string").alias("employee_name"),
                        F.lit(None).cast("string").alias("department"))
    first_item = costs.select("month_key", "pay_item").distinct().join(order, "pay_item").groupBy("month_key").agg(
        F.min(F.struct("item_rank", "pay_item")).getField("pay_item").alias("first_item"))
    own = F.when(F.col("pay_item") == F.col("first_item"), F.col("amount")).otherwise(F.lit(0).cast(config.MONEY))
    # One row a calendar month, so the broadcast stays small at any size of the payroll.
    totals = costs.join(F.broadcast(first_item), "month_key").groupBy("month_key", "employee_id").agg(
        F.sum(own).alias("first_total"))
    emp = summary.select("month_key", "employee_id", "employee_name", "department", "cost_center").join(
        totals, ["month_key", "employee_id"], "left")
    # A month's employees are numbered over range slices, not sorted in one task.
    e = number_within(emp, ["month_key"], [F.desc_nulls_last("first_total"), "employee_id", "employee_name",
                                           "department", "cost_center"]).select(
        F.lit("employee").alias("table"), "month_key", "position", "cost_center", "employee_id", "employee_name",
        "department")
    return cc.unionByName(e)


# Explaining month-to-month moves --------------------------------------------------------------
def master_changes(spark: SparkSession, root: str) -> DataFrame:
    """Employees who joined, left or changed cost center, department or type between monthly masters."""
    return reconciliation.master_changes(model(spark, root).employee_master)


def overhead_unabsorbed(spark: SparkSession, root: str) -> DataFrame:
    """Allocated overhead of centers that have no mapped employee in the month, with the reason."""
    m = model(spark, root)
    return costing.overhead_unabsorbed(m.allocation_by_cost_center, m.employee_direct_cost)


def cost_center_cost_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each cost center's change in cost since the previous month, by joiners, leavers, transfers, pay and overhead."""
    m = model(spark, root)
    return movements.cost_center_cost_bridge(m.employee_direct_cost, m.allocation_by_cost_center)


def cost_development(spark: SparkSession, root: str) -> DataFrame:
    """Each month's cost as it was known at the end of every later month."""
    m = model(spark, root)
    return movements.cost_development(m.payroll_wide, m.payroll_fact, m.pay_items, m.overhead_lines, m.allocation_fact)


def vendor_cost_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor's overhead by the departments whose staff bear it."""
    m = model(spark, root)
    return attribution.vendor_cost_by_department(m.allocation_fact, m.employee_cost_summary)


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every received or landed file name with what was landed from it, to find lost and unannounced files."""
    m = model(spark, root)
    return manifest.landing_audit(m.inbox_files, m.payroll_wide, m.workbook_cells, m.overhead_lines)


def inbox_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every received file checked against its upload slot, with its month and report labels."""
    return manifest.inbox_manifest(model(spark, root).inbox_files)


# Rejects ---------------------------------------------------------------------------------------
def payroll_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payroll files that cannot be landed (no month token, no id column or no pay column), with the reason."""
    return facts.payroll_rejects(model(spark, root).payroll_layout)


def mapping_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Allocation workbooks that add nothing to the employee master, with the reason."""
    m = model(spark, root)
    return discovery.mapping_rejects(m.layout_choice, m.chosen_sheets, m.deduped_master)


def allocation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the latest sheet deliveries whose amount is not a plain number, with the raw text."""
    return facts.allocation_rejects(model(spark, root).overhead_lines)
