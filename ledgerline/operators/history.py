"""Tables kept as periods: what held from which month to which, instead of a copy per month.

A period is a longest run of consecutive calendar months with equal values. Rows are first reduced to one
per key and month, so a task never holds more of a key than there are months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators.costing import MASTER_FIELDS, PWM_COLUMNS, join_key

MASTER_VALUES = ["employee_name", *MASTER_FIELDS]


def month_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``run``: equal for the consecutive months of one key. ``rows`` has one row per key and month_key."""
    number = F.year(T.month_start("month_key")) * 12 + F.month(T.month_start("month_key"))
    return rows.withColumn("run", number - F.row_number().over(Window.partitionBy(*keys).orderBy("month_key")))


def employee_master_history(master: DataFrame) -> DataFrame:
    """The employee master as periods of validity; listing every month of every period gives the master back."""
    keys = ["employee_id", *MASTER_VALUES]
    periods = month_runs(master.select("month_key", *keys), keys).groupBy(*keys, "run").agg(
        F.min("month_key").alias("valid_from"), F.max("month_key").alias("valid_to"))
    return periods.select("employee_id", "valid_from", "valid_to", *MASTER_VALUES)


def payroll_through_periods(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Payroll rows with the attributes of the period that covers their month, as ``payroll_with_mapping`` gives them."""
    held = periods.select(F.col("employee_id").alias("_cid"), "valid_from", "valid_to",
                          F.col("employee_name").alias("employee_name_master"), *MASTER_FIELDS)
    rows = fact.withColumn("_cid", join_key("employee_id", "line_id"))
    covers = (rows["_cid"] == held["_cid"]) & F.col("month_key").between(F.col("valid_from"), F.col("valid_to"))
    return rows.join(held, covers, "left").select(*PWM_COLUMNS)


def dq_issue_history(issues: DataFrame, months: DataFrame) -> DataFrame:
    """Every data-quality problem from the month it opened to the month it closed.

    A problem is a rule together with the employee or, where there is none, the file or sheet. It is closed in
    the month after its last issue, and open (closed_month is null) while that is the latest of ``months``.
    """
    employee = T.canonical_id("employee_id")
    keys = ["issue_type", "employee_id", "source_sheet"]
    monthly = issues.select("month_key", "issue_type", employee.alias("employee_id"), F.when(employee == "", F.coalesce(
        "source_sheet", F.lit(""))).otherwise(F.lit("")).alias("source_sheet")).groupBy("month_key", *keys).agg(F.count(F.lit(1)).alias("issues"))
    problems = month_runs(monthly, keys).groupBy(*keys, "run").agg(
        F.min("month_key").alias("opened_month"), F.max("month_key").alias("last_month"), F.sum("issues").alias("issue_count"))
    latest = months.agg(F.max("month_key").alias("latest"))
    closed = F.when(F.col("latest").isNull(), T.next_month("last_month"))
    return problems.join(latest, F.col("last_month") == F.col("latest"), "left").select(
        *keys, "opened_month", "last_month", closed.alias("closed_month"), "issue_count")
