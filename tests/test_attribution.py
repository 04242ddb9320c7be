"""Who bears vendors' overhead, gaps in the monthly master, and the audit of landed files, worked out by hand."""

from __future__ import annotations

from collections import defaultdict

import pytest

from landed_rows import CELLS_SCHEMA, INBOX_SCHEMA, OVERHEAD_SCHEMA, PAYROLL_SCHEMA, data_root, overhead_sheet, payroll_sheet, sheet_cells
from ledgerline import queries as q
from ledgerline.operators.attribution import filled_master, mapping_gap_fill, vendor_cost_by_department
from ledgerline.plans.manifest import landing_audit


def test_vendor_cost_follows_pay_or_heads(spark):
    alloc = spark.createDataFrame([("m", "A", "V", "E", 60.0), ("m", "A", "V", "E", 30.0), ("m", "B", "V", "E", 9.0), ("m", "C", "V", "E", 4.0)],
                                  "month_key string, cost_center string, vendor_name string, expense_type string, allocated_amount double")
    summary = spark.createDataFrame([
        ("m", "A", "Sales", 200.0, True), ("m", "A", "", 100.0, True), ("m", "B", "Sales", -5.0, True), ("m", "B", "IT", 5.0, True),
        ("m", "B", "IT", 0.0, True), ("m", "C", "Unmapped", 9.0, False)],
        "month_key string, cost_center string, department string, direct_payroll_cost double, is_mapped boolean")
    got = {r.department: r.amount for r in vendor_cost_by_department(alloc, summary).collect()}
    assert got == pytest.approx({"Sales": 63.0, "": 30.0, "IT": 6.0, None: 4.0})


def test_vendor_cost_adds_up(spark):
    root = data_root("sf0.001")
    want, got = defaultdict(float), defaultdict(float)
    for r in q.allocation_fact(spark, root).collect():
        want[r.month_key, r.vendor_name, r.expense_type] += float(r.allocated_amount)
    for r in q.vendor_cost_by_department(spark, root).collect():
        got[r.month_key, r.vendor_name, r.expense_type] += r.amount
    assert got == pytest.approx(want, abs=0.01)


def test_gaps_take_the_nearest_mapped_month(spark):
    costs = spark.createDataFrame([
        ("2025-03", "01", 10, None), ("2025-03", "1.5", 1, ""), ("2025-03", "1", 5, None), ("2025-01", "2", 7, "nan"), ("2025-03", "3", 2, "A")],
        "month_key string, employee_id string, amount int, cost_center string")
    master = spark.createDataFrame([
        ("2025-01", "1", "Ann", "Old", "A", "", ""), ("2025-02", "1", "Ann", "", "B", "", ""), ("2025-04", "1", "Ann", "X", "C", "", ""),
        ("2025-01", "2", "Ben", "Own", "", "F", ""), ("2025-05", "2", "Ben", "Y", "D", "", ""), ("2025-06", "2", "Ben", "Z", "E", "", "")],
        "month_key string, employee_id string, employee_name string, department string, cost_center string, employee_type string, front_back string")
    gaps = mapping_gap_fill(costs, master)
    assert {(r.month_key, r.employee_id): (int(r.cost_amount), *r[3:]) for r in gaps.collect()} == {
        ("2025-03", "1"): (15, "2025-02", "B", ""), ("2025-03", "1.5"): (1, None, None, None), ("2025-01", "2"): (7, "2025-05", "D", "Y")}
    filled = [tuple(r) for r in filled_master(master, gaps).where("filled_from is not null").orderBy("employee_id").collect()]
    assert filled == [("2025-03", "1", "", "", "B", "", "", "2025-02"), ("2025-01", "2", "Ben", "Own", "D", "F", "", "2025-05")]


def test_audit_counts_landed_lines_and_shared_content(spark):
    sent = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", None), ("e", "z"), ("A", "x")]
    inbox = spark.createDataFrame([(i, name, None, None, 1, "s", mark) for i, (name, mark) in enumerate(sent)], INBOX_SCHEMA)
    lines = payroll_sheet("a", [["Code"], ["1"]], 1)
    payroll = spark.createDataFrame(lines + lines[:1], PAYROLL_SCHEMA)
    cells = spark.createDataFrame(sheet_cells("c", "2025-01", "s", 0, [["1", "2"]]), CELLS_SCHEMA)
    overhead = spark.createDataFrame(overhead_sheet("2025-01", "late", "s", [("V", "E", "1", "2")], 1), OVERHEAD_SCHEMA)
    assert {r.file_name: tuple(r[1:]) for r in landing_audit(inbox, payroll, cells, overhead).collect()} == {
        "a": (2, 2, 0, 0, 3, "landed"), "b": (2, 0, 0, 0, 3, "not_landed"), "c": (1, 0, 2, 0, 2, "landed"),
        "d": (1, 0, 0, 0, 0, "not_landed"), "e": (1, 0, 0, 0, 0, "not_landed"), "A": (1, 0, 0, 0, 2, "not_landed"),
        "late": (0, 0, 0, 1, 0, "not_received")}
