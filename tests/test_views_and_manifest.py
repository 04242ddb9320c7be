"""Filters with parameters, the received-file manifest and the per-month report item choice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landed_rows import INBOX_SCHEMA, worked_example_tables
from ledgerline.operators import quality, summaries
from ledgerline.plans.manifest import inbox_manifest
from ledgerline.plans.model import CostModel

MARCH = "2026-03"


@pytest.fixture(scope="module")
def model(spark):
    return CostModel(spark, **worked_example_tables(spark))


def test_view_filter_after_spread(model):
    out = summaries.view_filter(model.employee_cost_summary, model.allocation_fact, MARCH,
                                departments=["Support"]).collect()
    employees = [r for r in out if r.view == "employee"]
    assert [(r.employee_id, r.amount) for r in employees] == [("2", 1800.0)]  # overhead kept from the spread
    allocation = [r for r in out if r.view == "allocation"]
    assert len(allocation) == 4  # departments never filter allocation
    by_cc = summaries.view_filter(model.employee_cost_summary, model.allocation_fact, MARCH,
                                  cost_centers=["000202"]).collect()
    assert sorted((r.view, r.amount) for r in by_cc) == [("allocation", 300.0), ("employee", 2300.0)]


def test_issue_filter(model):
    issues = quality.dq_issues(model.payroll_fact, model.employee_master, model.payroll_with_mapping,
                               model.allocation_fact)
    everything = quality.dq_by_department(issues, model.employee_cost_summary)
    assert everything.count() == issues.count()
    unmapped = quality.dq_by_department(issues, model.employee_cost_summary, departments=["Unmapped"]).where(
        F.col("month_key") == MARCH).collect()
    # In view: Dee ('9') and Eve (blank id); allocation issues carry a blank id too, so they are kept
    # (the sheet has no stated total, so it is compared with 0 and its mismatch fires).
    assert sorted((r.issue_type, r.employee_name) for r in unmapped) == [
        ("allocation_cost_center_empty", ""), ("allocation_totals_mismatch", ""), ("employee_id_missing", "Eve"),
        ("mapping_not_found", "Dee"), ("mapping_not_found", "Eve")]
    february = quality.dq_by_department(issues, model.employee_cost_summary, departments=["Unmapped"]).where(
        F.col("month_key") == "2026-02").collect()
    assert sorted(r.employee_name for r in february) == ["Ann", "Ben", "Fay"]  # no master that month


def test_inbox_manifest(spark):
    t = dt.datetime(2025, 4, 1)
    # File names and senders are made up for the test.
    rows = [(1, "payroll 0325 unit.xlsx", "payroll", t, 10, "a@example.invalid", "h1"),
            (2, "Payroll_02-25 unit.xls", "previous_payroll", t, 10, "a@example.invalid", "h2"),
            (3, "Allocation 2025 (03) unit.xlsx", "allocation", t, 10, "a@example.invalid", "h3"),
            (4, "allocation march.xlsx", "allocation", t, 10, "a@example.invalid", "h4"),
            (5, "payroll final.xlsx", "payroll", t, 10, "a@example.invalid", "h5"),
            (6, "notes 0325.pdf", "other", t, 10, "a@example.invalid", "h6"),
            (7, "scan.pdf", None, t, 10, "a@example.invalid", "h7")]
    out = {r.file_id: r for r in inbox_manifest(spark.createDataFrame(rows, INBOX_SCHEMA)).collect()}
    assert [out[i].is_valid for i in range(1, 8)] == [True, True, True, False, False, False, False]
    assert all(out[i].error for i in range(4, 8)) and all(out[i].error is None for i in range(1, 4))
    first = out[1]
    assert (first.month_key, first.previous_month_key, first.period_text, first.suffix, first.sheet_hint) == (
        "2025-03", "2025-02", "01/03/2025-31/03/2025", "03 25", "3-68")
    assert out[3].month_key is None and out[3].sheet_hint is None
