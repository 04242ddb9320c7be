"""The hand-worked example, end to end: expected numbers were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landed_rows import worked_example_tables
from ledgerline.operators import quality, reconciliation, reports, summaries
from ledgerline.plans.model import CostModel
from ledgerline import queries as q

MARCH = "2026-03"


@pytest.fixture(scope="module")
def model(spark):
    return CostModel(spark, **worked_example_tables(spark))


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_payroll_fact(model):
    rows = model.payroll_fact.where(F.col("month_key") == MARCH).collect()
    assert len(rows) == 7
    assert sum(r.amount for r in rows) == Decimal("7800")
    assert {r.employee_id for r in rows} == {"001", "2", "3", "9", ""}
    assert by(rows, "employee_name", "pay_item")[("Ann", "Bonus")].amount == Decimal("500")


def test_allocation_fact(model):
    rows = model.allocation_fact.collect()
    assert len(rows) == 4
    assert sum(r.allocated_amount for r in rows) == Decimal("1375")
    assert {r.cost_center for r in rows} == {"000101", "000202", "000303", ""}


def test_sheet_choice_prefers_hint_on_tied_overlap(model):
    chosen = model.chosen_sheets.collect()
    assert len(chosen) == 1
    assert chosen[0].sheet_idx == 2 and chosen[0].overlap == 2 and chosen[0].method == "overlap"


def test_merged_master(model):
    rows = by(model.employee_master.collect(), "employee_id")
    assert {k: v.department for k, v in rows.items()} == {"1": "Sales", "2": "Support", "3": "Finance",
                                                          "4": "Legal"}
    assert rows["1"].cost_center == "000101"
    assert rows["3"].cost_center == "000202"


def test_employee_cost_summary(model):
    rows = by(model.employee_cost_summary.where(F.col("month_key") == MARCH).collect(), "employee_name")
    expected = {"Ann": (3500, 700), "Ben": (1500, 300), "Cam": (2000, 300), "Dee": (700, 0), "Eve": (100, 0)}
    for name, (direct, overhead) in expected.items():
        assert rows[name].direct_payroll_cost == pytest.approx(direct)
        assert rows[name].allocated_overhead_employee == pytest.approx(overhead)
        assert rows[name].fully_allocated_cost == pytest.approx(direct + overhead)
    assert rows["Dee"].cost_center == "Unmapped" and rows["Eve"].department == "Unmapped"


def test_cost_center_summary(model):
    cc = summaries.cost_center_summary(model.cost_rows, model.employee_cost_summary, model.payroll_with_mapping,
                                       model.allocation_by_cost_center).where(F.col("month_key") == MARCH).collect()
    centers = {r.cost_center for r in cc}
    assert centers == {"000101", "000202", "000303"}
    c101 = [r for r in cc if r.cost_center == "000101"]
    assert c101[0].department == "Sales, Support" and c101[0].employee_count == 2
    assert c101[0].direct_payroll_cost == Decimal("4000")
    assert {r.pay_item: r.item_total for r in c101} == {"Bonus": Decimal("500"), "OT": Decimal("500")}
    c202 = [r for r in cc if r.cost_center == "000202"]
    assert len(c202) == 1 and c202[0].pay_item is None and c202[0].direct_payroll_cost == Decimal("2000")
    c303 = [r for r in cc if r.cost_center == "000303"][0]
    assert (c303.department, c303.employee_count, c303.direct_payroll_cost) == ("", 0, Decimal("0"))


def test_view_kpis_and_coverage(model):
    cc = summaries.cost_center_summary(model.cost_rows, model.employee_cost_summary, model.payroll_with_mapping,
                                       model.allocation_by_cost_center)
    k = by(summaries.view_kpis(model.payroll_fact, model.allocation_fact, model.cost_rows,
                               model.employee_cost_summary, cc).collect(), "month_key")[MARCH]
    assert (k.total_cost, k.total_allocated, k.employee_count, k.cost_center_count) == (
        Decimal("7000"), Decimal("1375"), 4, 3)
    cov = by(summaries.mapping_coverage(model.payroll_fact, model.cost_rows).collect(), "month_key")[MARCH]
    assert (cov.in_month, cov.in_view, cov.mapped, cov.unmapped) == (4, 4, 3, 1)


def test_top_vendors(model):
    rows = summaries.top_vendors(model.allocation_fact).collect()
    assert [(r.rank, r.vendor_name, r.allocated_amount) for r in rows] == [
        (1, "V1", Decimal("1025")), (2, "V2", Decimal("350"))]


def test_quality_rules(model):
    fact, master = model.payroll_fact.where(F.col("month_key") == MARCH), model.employee_master
    assert quality.employee_id_missing(fact).count() == 1
    assert quality.allocation_cost_center_empty(model.allocation_fact).count() == 1
    assert quality.employee_name_duplicate(fact).count() == 0
    missing = quality.mapping_not_found(fact, master).collect()
    assert sorted(r.employee_name for r in missing) == ["Dee", "Eve"]
    issues = quality.dq_issues(fact, master, model.payroll_with_mapping, model.allocation_fact)
    assert set(issues.columns) == set(quality.ISSUE_COLUMNS)


def test_checks(model):
    checks = by(q.reconciliation_checks(model).where(F.col("month_key") == MARCH).collect(), "check_name")
    c3 = checks["payroll_mapped_to_cost_center"]
    assert (c3.left_value, c3.right_value, c3.status) == (7800, 7000, "mismatch")
    for name in ("payroll_total_vs_payroll_summary", "allocation_total_vs_cost_center_total",
                 "duplicate_employee_name", "duplicate_employee_code"):
        assert checks[name].status == "ok", name
    c6 = checks["payroll_employee_total_vs_cost_center_total"]
    assert (c6.left_value, c6.right_value, c6.status) == (7700, 7000, "mismatch")
    c7 = checks["cost_center_set_match"]
    assert (c7.left_value, c7.right_value, c7.difference, c7.status) == (3, 4, 1, "mismatch")
    assert c7.extra_in_alloc_map == "000404" and c7.missing_in_alloc_map == ""
    c8 = checks["current_salary_total_vs_previous_month_salary"]
    assert (c8.left_value, c8.right_value, c8.status) == (6700, 4700, "review")
    assert all(r.description for r in checks.values())


def test_salary_diff(model):
    rows = by(reconciliation.salary_diff(model.payroll_fact, model.employee_master).collect(), "employee_name")
    assert {k: (float(v.difference), v.change_type) for k, v in rows.items()} == {
        "Cam": (2000.0, "new_in_current"), "Fay": (-900.0, "missing_in_current"),
        "Dee": (700.0, "new_in_current"), "Ann": (200.0, "changed")}
    assert rows["Fay"].cost_center == "000404"


def test_reports(model):
    first = summaries.first_employee_attributes(model.payroll_with_mapping)
    mkt = reports.marketing_report(model.cost_rows, first).where(F.col("month_key") == MARCH).orderBy("row_no")
    rows = mkt.collect()
    assert [r.employee_name for r in rows] == ["Ann", "Ben"]
    assert rows[0].bonus == Decimal("500") and rows[0].accrued_bonus == Decimal("0")
    assert rows[0].salary == Decimal("3000") and rows[1].ot == Decimal("500")
    cc = summaries.cost_center_summary(model.cost_rows, model.employee_cost_summary, model.payroll_with_mapping,
                                       model.allocation_by_cost_center)
    acc = reports.accounting_report(cc, summaries.front_back_by_cost_center(model.payroll_with_mapping))
    acc_rows = acc.where(F.col("month_key") == MARCH).orderBy("row_no").collect()
    assert [r.center_type for r in acc_rows] == ["Front", "Back", ""]
    assert acc_rows[0].accrued_bonus == Decimal("0") and acc_rows[0].bonus == Decimal("500")
    assert acc_rows[0].salary == Decimal("4000")


def test_executive_kpis(model):
    k = summaries.executive_kpis(model.payroll_fact, model.allocation_fact, model.employee_master).collect()[0]
    assert (k.total_cost, k.total_allocated_cost, k.employee_count, k.cost_center_count) == (
        Decimal("12500"), Decimal("1375"), 4, 3)
