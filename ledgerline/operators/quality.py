"""Data-quality rules: one issue row per offending payroll or allocation row (or sheet).

Every rule returns the same columns, so the issue table is a plain union. Group
conditions (several ids for one name, repeated records, sheet totals) are computed by
aggregation and joined back to the rows, never by collecting a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.operators.costing import join_key

ISSUE_COLUMNS = ["issue_type", "issue_level", "month_key", "source_file", "employee_id", "employee_name",
                 "cost_center", "amount", "source_sheet", "note"]
PAYROLL_ISSUE_COLUMNS = [c for c in ISSUE_COLUMNS if c != "source_file"]


def _s():
    return F.lit("")


def _payroll_issue(rows: DataFrame, issue_type: str, level: str, note, cost_center=None) -> DataFrame:
    return rows.select(
        F.lit(issue_type).alias("issue_type"), F.lit(level).alias("issue_level"), "month_key",
        F.lit(None).cast("string").alias("source_file"),
        "employee_id", "employee_name",
        (cost_center if cost_center is not None else _s()).alias("cost_center"),
        F.col("amount").cast(config.MONEY).alias("amount"),
        F.col("source_file").alias("source_sheet"),
        (note if not isinstance(note, str) else F.lit(note)).alias("note"),
    )


def employee_id_missing(fact: DataFrame) -> DataFrame:
    """Payroll rows without an employee id (adjustment lines included)."""
    return _payroll_issue(fact.where(F.col("employee_id") == ""), "employee_id_missing", "error",
                          "payroll row has no employee id")


def amount_zero(fact: DataFrame) -> DataFrame:
    """Payroll rows whose amount is zero or missing."""
    return _payroll_issue(fact.where(F.coalesce(F.col("amount"), F.lit(0)) == 0), "amount_zero", "warning",
                          "amount is zero or missing")


def employee_name_duplicate(fact: DataFrame) -> DataFrame:
    """Rows with a valid id whose non-blank name is held by two or more canonical ids in the month."""
    rows = (fact.where(T.is_valid_key("employee_id"))
            .withColumn("_name", T.clean_text("employee_name"))
            .withColumn("_cid", T.canonical_id("employee_id")))
    dup = (rows.where(F.col("_name") != "").groupBy("month_key", "_name")
           .agg(F.min("_cid").alias("lo"), F.max("_cid").alias("hi"))
           .where(F.col("lo") != F.col("hi")).select("month_key", "_name"))
    flagged = rows.join(dup, ["month_key", "_name"], "left_semi")
    return _payroll_issue(flagged, "employee_name_duplicate", "review",
                          F.concat(F.lit("name held by several employee ids: "), F.col("employee_name")))


def duplicate_record(fact: DataFrame) -> DataFrame:
    """Every copy of a payroll row whose month, canonical id and pay item occur more than once."""
    rows = fact.withColumn("_cid", T.canonical_digits("employee_id"))
    keys = ["month_key", "_cid", "pay_item"]
    dup = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1).select(*keys)
    flagged = rows.join(dup, keys, "left_semi")
    return _payroll_issue(flagged, "duplicate_record", "error",
                          F.concat(F.lit("repeated month, employee and pay item: "), F.col("pay_item")))


def mapping_not_found(fact: DataFrame, master: DataFrame) -> DataFrame:
    """Payroll rows with no master row of the same month and canonical id (blank ids included)."""
    rows = fact.withColumn("_cid", join_key("employee_id", "line_id"))
    m = master.select("month_key", F.col("employee_id").alias("_cid"))
    return unmapped_rows(rows.join(m, ["month_key", "_cid"], "left_anti"))


def unmapped_rows(missing: DataFrame) -> DataFrame:
    """The issues of payroll rows that are known to have no master row."""
    return _payroll_issue(missing, "mapping_not_found", "error", "employee not found in the employee master")


def mapping_cost_center_empty(mapped: DataFrame) -> DataFrame:
    """Payroll rows whose matched master row has a blank cost center."""
    rows = mapped.where(F.col("is_mapped") & (F.col("cost_center") == ""))
    issue = _payroll_issue(rows, "mapping_cost_center_empty", "error", "employee master has no cost center")
    return issue.withColumn("source_sheet", _s())


def allocation_cost_center_empty(alloc: DataFrame) -> DataFrame:
    """Allocation rows that name no cost center."""
    rows = alloc.where(F.col("cost_center") == "")
    return rows.select(
        F.lit("allocation_cost_center_empty").alias("issue_type"), F.lit("error").alias("issue_level"),
        "month_key", "source_file", _s().alias("employee_id"), _s().alias("employee_name"), _s().alias("cost_center"),
        F.col("allocated_amount").cast(config.MONEY).alias("amount"), "source_sheet",
        F.lit("allocation line has no cost center").alias("note"))


def _sheet_totals(alloc: DataFrame) -> DataFrame:
    return alloc.groupBy("month_key", "source_file", "source_sheet").agg(
        F.sum("allocated_amount").alias("allocated_total"),
        F.coalesce(F.max("source_total"), F.lit(0).cast(config.MONEY)).alias("stated"))


def _sheet_issue(totals: DataFrame, issue_type: str, note_prefix: str) -> DataFrame:
    note = F.format_string(note_prefix + ": allocated %.2f, stated %.2f",
                           F.col("allocated_total").cast("double"), F.col("stated").cast("double"))
    return totals.select(
        F.lit(issue_type).alias("issue_type"), F.lit("error").alias("issue_level"), "month_key", "source_file",
        _s().alias("employee_id"), _s().alias("employee_name"), _s().alias("cost_center"),
        F.col("allocated_total").cast(config.MONEY).alias("amount"), "source_sheet", note.alias("note"))


def allocation_totals_mismatch(alloc: DataFrame) -> DataFrame:
    """Allocation sheets whose line total differs from the stated total by more than the tolerance."""
    t = _sheet_totals(alloc)
    t = t.where(F.abs(F.col("allocated_total") - F.col("stated")) > config.TOLERANCE)
    return _sheet_issue(t, "allocation_totals_mismatch", "sheet total differs from stated total")


def incomplete_allocation(alloc: DataFrame) -> DataFrame:
    """Allocation sheets whose lines fall short of the stated total."""
    t = _sheet_totals(alloc)
    t = t.where(F.col("allocated_total") + F.lit(config.TOLERANCE) < F.col("stated"))
    return _sheet_issue(t, "incomplete_allocation", "sheet lines fall short of stated total")


def dq_issues(fact: DataFrame, master: DataFrame, mapped: DataFrame, alloc: DataFrame) -> DataFrame:
    """All nine rules stacked; no issues give zero rows with every column.

    ``mapped`` already tells which rows have no master row, so these are not looked up again.
    """
    parts = [employee_id_missing(fact), amount_zero(fact), employee_name_duplicate(fact), duplicate_record(fact),
             unmapped_rows(mapped.where(~F.col("is_mapped"))), mapping_cost_center_empty(mapped),
             allocation_cost_center_empty(alloc), allocation_totals_mismatch(alloc), incomplete_allocation(alloc)]
    out = parts[0].select(*ISSUE_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*ISSUE_COLUMNS))
    return out


def dq_by_department(issues: DataFrame, summary: DataFrame, departments=(), cost_centers=()) -> DataFrame:
    """Issues of the employees in view under department and cost-center lists; all issues when both are empty."""
    cols = ["issue_type", "issue_level", "month_key", "employee_id", "employee_name", "amount", "source_sheet"]
    if not departments and not cost_centers:
        return issues.select(*cols)
    s = summary
    if departments:
        s = s.where(F.col("department").isin(list(departments)))
    if cost_centers:
        s = s.where(F.col("cost_center").isin(list(cost_centers)))
    view = s.select("month_key", "employee_id").distinct()
    return issues.join(view, ["month_key", "employee_id"], "left_semi").select(*cols)
