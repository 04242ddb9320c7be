"""Who bears a cost: vendors' overhead by department, and pay of employees whom a month's master misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T

CENTER = ["month_key", "cost_center"]


def vendor_cost_by_department(alloc: DataFrame, summary: DataFrame) -> DataFrame:
    """Overhead per month, vendor and expense type, by department of the employees who bear it.

    A center's overhead is spread as in the employee cost summary: by pay, or in equal parts where
    the center's pay isn't above 0. Overhead of centers without employees has department null.
    Both sides are summed first, so the join sees a center's departments and vendors, not its lines and staff.
    """
    staff = summary.where("is_mapped").groupBy(*CENTER, "department").agg(
        F.sum("direct_payroll_cost").alias("pay"), F.count("*").alias("heads"))
    centers = staff.groupBy(*CENTER).agg(F.sum("pay").alias("center_pay"), F.sum("heads").alias("center_heads"))
    shares = staff.join(centers, CENTER).select(*CENTER, "department", F.when(
        F.col("center_pay") > 0, F.col("pay") / F.col("center_pay")).otherwise(
        F.col("heads") / F.col("center_heads")).alias("share"))
    costs = alloc.groupBy(*CENTER, "vendor_name", "expense_type").agg(F.sum("allocated_amount").cast("double").alias("cost"))
    return costs.join(shares, CENTER, "left").groupBy("month_key", "vendor_name", "expense_type", "department").agg(
        F.sum(F.col("cost") * F.coalesce("share", F.lit(1.0))).alias("amount"))


def mapping_gap_fill(costs: DataFrame, master: DataFrame) -> DataFrame:
    """Employees with cost but no valid cost center in a month, with that of their nearest mapped month.

    The latest earlier month counts, else the earliest later one; fill_month, cost_center and department
    are null if the employee is never mapped. One window partition holds the months of one employee.
    """
    gaps = costs.groupBy("month_key", T.canonical_digits("employee_id").alias("employee_id")).agg(
        F.sum("amount").cast(config.MONEY).alias("cost_amount"),
        F.max(T.is_valid_key("cost_center").cast("int")).alias("valid")).where("valid = 0").drop("valid")
    known = master.where(T.is_valid_key("cost_center")).select(
        "month_key", "employee_id", F.struct(F.col("month_key").alias("fill_month"), "cost_center", "department").alias("known"))
    months = Window.partitionBy("employee_id").orderBy("month_key")
    earlier = F.last("known", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("known", ignorenulls=True).over(months.rowsBetween(1, Window.unboundedFollowing))
    return (gaps.unionByName(known, allowMissingColumns=True).withColumn("fill", F.coalesce(earlier, later))
            .where(F.col("cost_amount").isNotNull())
            .select("month_key", "employee_id", "cost_amount", "fill.fill_month", "fill.cost_center", "fill.department"))


def filled_master(master: DataFrame, gaps: DataFrame) -> DataFrame:
    """The employee master with gaps filled; ``filled_from`` is the month a row's cost center was taken from."""
    fills = gaps.where(F.col("fill_month").isNotNull()).select(
        "month_key", "employee_id", F.col("fill_month").alias("filled_from"), F.col("cost_center").alias("_center"),
        F.col("department").alias("_department"))
    own_department = F.when(F.col("department") != "", F.col("department"))
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("employee_type", "front_back")]
    return master.join(fills, ["month_key", "employee_id"], "full").select(
        "month_key", "employee_id", F.coalesce("employee_name", F.lit("")).alias("employee_name"),
        F.coalesce(own_department, "_department", F.lit("")).alias("department"),
        F.coalesce("_center", "cost_center").alias("cost_center"), *text, "filled_from")
