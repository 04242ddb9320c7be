"""Periods, stored subtotals and headcount sketches against plain Python over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from landed_rows import data_root, worked_example_tables
from ledgerline.operators import history, quality, stored_views, summaries
from ledgerline.operators.costing import PWM_COLUMNS
from ledgerline.plans import jobs
from ledgerline.plans.model import CostModel

MASTER = "month_key string, employee_id string, employee_name string, department string, cost_center string, employee_type string, front_back string"


def number(month):
    return int(month[:4]) * 12 + int(month[5:])


def month_runs(months):
    """Longest runs of consecutive months, as (first, last)."""
    out = []
    for m in sorted(months):
        if out and number(m) == number(out[-1][1]) + 1:
            out[-1][1] = m
        else:
            out.append([m, m])
    return [tuple(r) for r in out]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(spark, request):
    return CostModel(spark, data_root(request.param))


def test_a_period_ends_with_a_gap_or_another_value(spark):
    a, b = ("Ann", "Sales", "101", "", ""), ("Ann", "sales", "101", "", "")
    rows = [(m, "1", *v) for m, v in (("2024-11", a), ("2024-12", a), ("2025-01", a), ("2025-02", b), ("2025-03", a), ("2025-05", a))]
    got = history.employee_master_history(spark.createDataFrame(rows, MASTER)).collect()
    assert sorted((r.valid_from, r.valid_to, r.department) for r in got) == [
        ("2024-11", "2025-01", "Sales"), ("2025-02", "2025-02", "sales"), ("2025-03", "2025-03", "Sales"), ("2025-05", "2025-05", "Sales")]


def test_periods_hold_the_whole_master_and_map_payroll(model, scratch):
    spark = model.spark
    got = jobs.employee_master_history(spark, model, scratch)
    wanted = defaultdict(list)
    for r in model.employee_master.collect():
        wanted[tuple(r[c] for c in ["employee_id", *history.MASTER_VALUES])].append(r.month_key)
    assert sorted(map(tuple, got.collect())) == sorted(
        (key[0], *run, *key[1:]) for key, months in wanted.items() for run in month_runs(months))
    mapped = spark.read.parquet(f"{scratch}/payroll_with_mapping").select(*PWM_COLUMNS)
    direct = model.payroll_with_mapping.select(*PWM_COLUMNS)
    assert mapped.exceptAll(direct).isEmpty() and direct.exceptAll(mapped).isEmpty()


def test_issues_open_and_close(model):
    issues = quality.dq_issues(model.payroll_fact, model.employee_master, model.payroll_with_mapping, model.allocation_fact)
    months = model.payroll_fact.select("month_key").union(model.allocation_fact.select("month_key"))
    latest = months.agg(F.max("month_key")).first()[0]
    counts = defaultdict(lambda: defaultdict(int))
    for r in issues.select("issue_type", "month_key", "employee_id", "source_sheet").collect():
        employee = r.employee_id.lstrip("0") or "0" if r.employee_id.isdigit() else r.employee_id
        counts[r.issue_type, employee, "" if employee else r.source_sheet][r.month_key] += 1
    wanted = []
    for key, own in counts.items():
        for first, last in month_runs(own):
            after = number(last)
            closed = None if last == latest else f"{after // 12}-{after % 12 + 1:02d}"
            wanted.append((*key, first, last, closed, sum(n for m, n in own.items() if first <= m <= last)))
    assert sorted(map(str, map(tuple, history.dq_issue_history(issues, months).collect()))) == sorted(map(str, wanted))


def test_cube_answers_every_filter(model, scratch):
    summary = model.employee_cost_summary
    cube = jobs.cost_cube(model.spark, model, scratch)
    people, costs = defaultdict(set), defaultdict(float)
    for r in summary.collect():
        for mask in range(8):
            key = tuple(v if mask >> i & 1 else None for i, v in enumerate((r.month_key, r.cost_center, r.department)))
            costs[key] += r.fully_allocated_cost
            if r.employee_id.strip().lower() not in ("", "nan", "<na>", "none", "null"):
                people[key].add(r.employee_id.lstrip("0") or "0" if r.employee_id.isdigit() else r.employee_id)
    got = {tuple(r)[:3]: r for r in cube.collect()}
    assert got.keys() == costs.keys()
    for key, r in got.items():
        assert r.employee_count == len(people[key]) and r.fully_allocated_cost == pytest.approx(costs[key], abs=1e-4), key
    month, centers = summary.first().month_key, tuple(r[0] for r in summary.select("cost_center").distinct().limit(3).collect())
    view = summaries.view_filter(summary, model.allocation_fact, month, centers).where("view = 'employee'").agg(F.sum("amount")).first()[0]
    assert stored_views.view_costs(cube, month, centers).first().fully_allocated_cost == pytest.approx(view or 0.0, abs=1e-4)
    assert stored_views.cost_cube(summary.limit(0)).count() == 0


def test_trailing_headcounts_are_close_and_complete(model, scratch):
    rows = model.payroll_with_mapping.where("is_mapped").select("month_key", "cost_center", "employee_id").distinct().collect()
    invalid = ("", "nan", "<na>", "none", "null")
    held = defaultdict(set)
    months = {r[0] for r in model.payroll_fact.select("month_key").distinct().collect()}
    for r in rows:
        if r.employee_id.strip().lower() in invalid or r.cost_center.strip().lower() in invalid:
            continue
        for m in months:
            if 0 <= number(m) - number(r.month_key) < 12:
                employee = r.employee_id.lstrip("0") or "0" if r.employee_id.isdigit() else r.employee_id
                held[m, r.cost_center].add(employee)
                held[m, None].add(employee)
    got = {(r.month_key, r.cost_center): r.approx_employees for r in jobs.trailing_year_headcount(model.spark, model, scratch).collect()}
    assert got.keys() == held.keys()
    assert all(abs(got[k] - len(v)) <= 0.06 * len(v) for k, v in held.items())


def test_issues_take_unmapped_rows_from_the_mapped_payroll(spark):
    model = CostModel(spark, **worked_example_tables(spark))
    issues = quality.dq_issues(model.payroll_fact, model.employee_master, model.payroll_with_mapping, model.allocation_fact)
    looked_up = quality.mapping_not_found(model.payroll_fact, model.employee_master).select(*issues.columns)
    found = issues.where("issue_type = 'mapping_not_found'")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, looked_up.collect()), key=str) != []
    assert "LeftAnti" not in issues._jdf.queryExecution().optimizedPlan().toString()
