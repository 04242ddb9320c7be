"""Summaries that are stored once and answer many questions: cost subtotals and headcount sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators.summaries import valid_cc

DIMENSIONS = ["month_key", "cost_center", "department"]
COSTS = ["direct_payroll_cost", "allocated_overhead", "fully_allocated_cost"]
SKETCH_BITS = 14  # 2 ** 14 registers: estimates are mostly within 1 %, small groups are nearly exact


def cost_cube(summary: DataFrame) -> DataFrame:
    """Subtotals of the employee cost summary for every subset of month, cost center and department.

    Columns outside a row's subset are null. People are counted once per row, so their number cannot be
    added up from finer rows; costs can.
    """
    valid = F.when(T.is_valid_key("employee_id"), T.canonical_id("employee_id"))
    rows = summary.select(*DIMENSIONS, valid.alias("_cid"), "direct_payroll_cost",
                          F.col("allocated_overhead_employee").alias("allocated_overhead"), "fully_allocated_cost")
    # One row per person and finest group: the cube copies each of them eight times.
    people = rows.groupBy(*DIMENSIONS, "_cid").agg(*(F.sum(c).alias(c) for c in COSTS))
    return people.cube(*DIMENSIONS).agg(F.count_distinct("_cid").alias("employee_count"), *(F.sum(c).alias(c) for c in COSTS))


def view_costs(cube: DataFrame, month: str | None = None, cost_centers: tuple[str, ...] = (), departments: tuple[str, ...] = ()) -> DataFrame:
    """Costs of a filtered view, added up from the coarsest stored rows that the filter allows; empty lists mean all."""
    wanted = {"month_key": (month,) if month else (), "cost_center": cost_centers, "department": departments}
    rows = cube
    for column, values in wanted.items():
        rows = rows.where(F.col(column).isin(list(values)) if values else F.col(column).isNull())
    return rows.agg(*(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in COSTS))


def headcount_sketches(mapped: DataFrame) -> DataFrame:
    """One sketch of the paid employees per month and cost center; sketches of any span can be merged."""
    counted = mapped.where(F.col("is_mapped") & T.is_valid_key("employee_id") & valid_cc())
    return counted.groupBy("month_key", "cost_center").agg(
        F.hll_sketch_agg(T.canonical_id("employee_id"), SKETCH_BITS).alias("employees"))


def trailing_headcount(sketches: DataFrame, months: DataFrame, span: int = 12) -> DataFrame:
    """Distinct employees over the ``span`` months ending with each of ``months``, per center and (null) over all."""
    later = F.explode(F.sequence(F.lit(0), F.lit(span - 1)))
    within = sketches.withColumn("later", later).select(
        F.date_format(F.add_months(T.month_start("month_key"), F.col("later")), "yyyy-MM").alias("month_key"), "cost_center", "employees")
    centers = within.join(months.select("month_key").distinct(), "month_key", "left_semi").groupBy("month_key", "cost_center").agg(
        F.hll_union_agg("employees").alias("employees"))
    overall = centers.groupBy("month_key").agg(F.hll_union_agg("employees").alias("employees")).withColumn(
        "cost_center", F.lit(None).cast("string"))
    return centers.unionByName(overall).select("month_key", "cost_center", F.hll_sketch_estimate("employees").alias("approx_employees"))
