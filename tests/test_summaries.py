"""Pivots, rankings and lists over small tables, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reconciliation, summaries


@pytest.fixture()
def costs(spark):
    return spark.createDataFrame([
        ("m", "1", "Ann", "Salary", 10, "A"), ("m", "1", "Ann", "Salary", 5, "A"), ("m", "1", "Ann", "OT", 2, "A"),
        ("m", "2", "Ben", "Salary", 7, ""), ("m", "10", "Cam", "Tip", 1, None), ("n", "1", "Ann", "OT", 3, "B")],
        "month_key string, employee_id string, employee_name string, pay_item string, amount int, cost_center string").withColumn(
        "amount", F.col("amount").cast("decimal(20,4)"))


@pytest.fixture()
def summary(spark):
    return spark.createDataFrame([
        ("m", "1", "Ann", "Sales", "A", 17.0, 3.0, 20.0), ("m", "2", "Ben", "", "", 7.0, 0.0, 7.0), ("m", "3", "Eve", "Sales", "A", 1.0, 1.0, 2.0),
        ("m", "4", "Fay", "IT", "B", 22.0, 0.0, 22.0)],
        "month_key string, employee_id string, employee_name string, department string, cost_center string, "
        "direct_payroll_cost double, allocated_overhead_employee double, fully_allocated_cost double")


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_employee_pivot_has_every_item_of_the_month(costs):
    got = {tuple(r[:3]): int(r.item_total) for r in summaries.employee_pay_pivot(costs).collect()}
    assert got == {("m", "1", "Salary"): 15, ("m", "1", "OT"): 2, ("m", "1", "Tip"): 0, ("m", "2", "Salary"): 7, ("m", "2", "OT"): 0,
                   ("m", "2", "Tip"): 0, ("m", "10", "Salary"): 0, ("m", "10", "OT"): 0, ("m", "10", "Tip"): 1, ("n", "1", "OT"): 3}


def test_employee_pivot_moves_pay_once(costs):
    plan = summaries.employee_pay_pivot(costs)._jdf.queryExecution().executedPlan().toString()
    by_employee = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "employee_id" in line]
    assert len(by_employee) == 1


def test_center_pivot_leaves_out_invalid_centers(costs):
    got = {tuple(r[:3]): int(r.item_total) for r in summaries.cost_center_pay_pivot(costs).collect()}
    assert got == {("m", "A", "pay_total_Salary"): 15, ("m", "A", "pay_total_OT"): 2, ("n", "B", "pay_total_OT"): 3}


def test_pay_detail_gives_every_employee_the_ranked_items(costs, summary):
    detail = summaries.employee_pay_detail(summary, summaries.employee_pay_pivot(costs), summaries.pay_item_order(costs))
    got = {(r.employee_id, r.pay_item, r.item_rank): r.item_total and int(r.item_total) for r in detail.where("employee_id in ('1', '3')").collect()}
    assert got == {("1", "Salary", 1): 15, ("1", "OT", 2): 2, ("1", "Tip", 3): 0, ("3", None, None): None}


def test_departments_by_cost(summary):
    assert values(summaries.department_cost_long(summary)) == sorted([
        ("m", "Sales", "direct_payroll_cost", 18.0), ("m", "Sales", "allocated_overhead_employee", 4.0),
        ("m", "Unknown", "direct_payroll_cost", 7.0), ("m", "Unknown", "allocated_overhead_employee", 0.0),
        ("m", "IT", "direct_payroll_cost", 22.0), ("m", "IT", "allocated_overhead_employee", 0.0)], key=str)
    # Sales and IT cost the same, so the name decides.
    assert [(r.rank, r.department) for r in summaries.top_departments(summary, 2).orderBy("rank").collect()] == [(1, "IT"), (2, "Sales")]


def test_rankings_and_unmapped_employees(costs):
    top = summaries.top_cost_centers(costs, 2).orderBy("rank").collect()
    assert [(r.rank, r.cost_center, int(r.total_cost)) for r in top] == [(1, "A", 17), (2, "", 7)]
    vendors = summaries.top_vendors(costs.selectExpr("employee_name as vendor_name", "amount as allocated_amount"), 2).orderBy("rank").collect()
    assert [(r.vendor_name, int(r.allocated_amount)) for r in vendors] == [("Ann", 20), ("Ben", 7)]
    assert values(summaries.unmapped_sample(costs, 1)) == [("m", 1, "10", "Cam")]


def test_filter_values(spark, costs):
    master = spark.createDataFrame([("102", " Sales "), ("", "")], "cost_center string, department string")
    alloc = spark.createDataFrame([("000102",), ("900100",)], "cost_center string")
    assert values(summaries.dimension_values(costs, master, alloc)) == sorted([
        ("month", "m"), ("month", "n"), ("cost_center", "000102"), ("cost_center", "900100"), ("department", "Sales")], key=str)


def test_salary_difference_totals(spark):
    diff = spark.createDataFrame([("m", "1", 5), ("m", "2", -7), ("n", "1", 1)], "month_key string, employee_id string, difference int")
    got = {r.month_key: (r.change_rows, int(r.net_difference), r.employees) for r in reconciliation.salary_diff_summary(diff).collect()}
    assert got == {"m": (2, -2, 2), "n": (1, 1, 1)}


def test_zeros_of_a_pivot_are_made_after_the_only_join(spark):
    costs = spark.createDataFrame([("2026-03", "a", "Salary", Decimal(5)), ("2026-03", "a", "salary", Decimal(1)), ("2026-03", "b", "Salary", Decimal(2)),
                                   ("2026-04", "b", "Bonus", Decimal(3))],
                                  "month_key string, employee_id string, pay_item string, amount decimal(20,4)")
    pivot = summaries.employee_pay_pivot(costs)
    assert sorted((r.month_key, r.employee_id, r.pay_item, int(r.item_total)) for r in pivot.collect()) == [
        ("2026-03", "a", "Salary", 5), ("2026-03", "a", "salary", 1), ("2026-03", "b", "Salary", 2), ("2026-03", "b", "salary", 0), ("2026-04", "b", "Bonus", 3)]
    assert pivot._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_pay_detail_leaves_the_zero_filled_pivot_where_it_is(costs, summary):
    detail = summaries.employee_pay_detail(summary, summaries.employee_pay_pivot(costs), summaries.pay_item_order(costs))
    after_zeros = detail._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert "hashpartitioning(pay_item" not in after_zeros
