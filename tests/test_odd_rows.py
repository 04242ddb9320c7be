"""Odd rows built by hand: repeated lines, re-deliveries, messy layouts, and laws of the cost model."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landed_rows import (CELLS_SCHEMA, OVERHEAD_SCHEMA, PAYROLL_SCHEMA, overhead_sheet, payroll_sheet, sheet_cells,
                      worked_example_tables)
from ledgerline.operators import costing, summaries
from ledgerline.plans.model import CostModel
from ledgerline.sources import sinks


def test_repeated_lines_count_once(spark):
    rows = payroll_sheet("Payroll_05-25_unit.xls", [
        ["No.", "รหัสพนักงาน ", "ชื่อพนักงาน", "เงินเดือน", "OT", None, "Remark"],
        ["1", "'0012", " Ann ", "35000", "1,200", "10", "ok"],
        ["2", "nan", "Adjustment", "-500", None, None, None],
        ["3", " 0013 ", "Ben", "0", "n/a", "#REF!", None],
    ], 1)
    doubled = rows + rows[:2]  # the header line and one data line delivered twice
    fact = CostModel(spark, payroll_wide=spark.createDataFrame(doubled, PAYROLL_SCHEMA)).payroll_fact.collect()
    got = sorted((r.line_id, r.employee_id, r.employee_name, r.pay_item, r.amount) for r in fact)
    assert got == sorted([
        (2, "0012", "Ann", "No.", Decimal("1")), (2, "0012", "Ann", "เงินเดือน", Decimal("35000")),
        (2, "0012", "Ann", "Unnamed: 5", Decimal("10")),
        (3, "", "Adjustment", "No.", Decimal("2")), (3, "", "Adjustment", "เงินเดือน", Decimal("-500")),
        (4, "0013", "Ben", "No.", Decimal("3")),
    ])
    assert all(r.month_key == "2025-05" for r in fact)


def test_files_without_month_or_id_are_rejected(spark):
    rows = (payroll_sheet("payroll final v0.xlsx", [["Code", "Salary"], ["1", "100"]], 1)
            + payroll_sheet("payroll 0625 x.xlsx", [["Name", "Salary"], ["Ann", "100"]], 10))
    m = CostModel(spark, payroll_wide=spark.createDataFrame(rows, PAYROLL_SCHEMA))
    assert m.payroll_fact.count() == 0
    from ledgerline.operators import facts
    reasons = {r.source_file: r.reason for r in facts.payroll_rejects(m.payroll_layout).collect()}
    assert reasons == {"payroll final v0.xlsx": "no month token in file name", "payroll 0625 x.xlsx": "no id column"}


def test_redelivered_sheet_replaces_earlier_one(spark):
    book = "Allocation 2025 (04) unit.xlsx"
    first = overhead_sheet("2025-04", book, "Rent", [("V1", "Rent", "101", "100"), ("V1", "Rent", "102", "50")], 1,
                           loaded_at=dt.datetime(2025, 5, 1))
    later = overhead_sheet("2025-04", book, "Rent", [("V1", "Rent", "101.0", "120")], 10, stated_total="1,000.00",
                           loaded_at=dt.datetime(2025, 5, 20))
    other = overhead_sheet("2025-04", book, "IT Recharge", [(None, None, "000103", "(5)"), (None, "IT", " 103", "7")],
                           20)
    lines = first + later + later + other  # the later delivery's line arrives twice
    m = CostModel(spark, overhead_lines=spark.createDataFrame(lines, OVERHEAD_SCHEMA))
    got = sorted((r.line_id, r.vendor_name, r.expense_type, r.cost_center, r.allocated_amount, r.source_total)
                 for r in m.allocation_fact.collect())
    assert got == [(10, "V1", "Rent", "000101", Decimal("120"), Decimal("1000")),
                   (21, "Unknown Vendor", "IT", "000103", Decimal("7"), None)]


def test_title_rows_and_unlabelled_ids(spark):
    book = "Allocation 2025 (03) unit.xlsx"
    cells = (sheet_cells(book, "2025-03", "Summary", 0, [["Notes"], ["Prepared by", "HR"]])
             + sheet_cells(book, "2025-03", " 3 - 68 ", 1, [
                 ["Employee list March"], [],
                 ["Ref", "Full name", "Dept", "CC", "Emp_Type"],
                 ["00007", "Ann Lee", "Sales", "101.0", "F-Fix 1"],
                 ["7", "", "", "", ""],
                 ["8", "Ben Ko", None, "000102", "f-inc "],
                 ["9", "Cam Wu", "Legal", "", "B-Fix"]]))
    payroll = payroll_sheet("payroll 0325 unit.xlsx", [["Code", "Salary"], ["7", "10"], ["8", "20"]], 1)
    m = CostModel(spark, payroll_wide=spark.createDataFrame(payroll, PAYROLL_SCHEMA),
                  workbook_cells=spark.createDataFrame(cells, CELLS_SCHEMA))
    header = {r.sheet_idx: (r.header_row_idx, r.score) for r in m.headers.collect()}
    assert header[1] == (2, 3)
    assert [(r.sheet_idx, r.col_idx) for r in m.inferred_ids.collect() if r.sheet_idx == 1] == [(1, 0)]
    master = {r.employee_id: r for r in m.employee_master.collect()}
    assert master["7"].employee_name == "Ann Lee" and master["7"].cost_center == "000101"
    assert master["8"].employee_type == "f-inc" and master["9"].cost_center == ""
    chosen = m.chosen_sheets.collect()[0]
    assert (chosen.sheet_idx, chosen.method) == (1, "overlap")


def test_multi_month_run_equals_single_months(spark):
    tables = worked_example_tables(spark)
    whole = CostModel(spark, **tables).employee_cost_summary.drop("is_mapped")
    parts = None
    for month, token in (("2026-03", "0326"), ("2026-02", "0226")):
        one = dict(tables)
        one["payroll_wide"] = tables["payroll_wide"].where(F.col("source_file").contains(token))
        one["workbook_cells"] = tables["workbook_cells"].where(F.col("month_key") == month)
        one["overhead_lines"] = tables["overhead_lines"].where(F.col("month_key") == month)
        part = CostModel(spark, **one).employee_cost_summary.drop("is_mapped")
        parts = part if parts is None else parts.unionByName(part)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


_money = st.decimals(min_value=-5000, max_value=50000, places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["000101", "000102", ""]), _money), min_size=1, max_size=12),
       st.lists(st.tuples(st.sampled_from(["000101", "000102", "000103", ""]), _money), min_size=0, max_size=6))
def test_overhead_sums_to_pool(spark, employees, overhead):
    fact = spark.createDataFrame(
        [(i, "2025-01", str(i + 1), f"E{i}", "Salary", amt, "f") for i, (_, amt) in enumerate(employees)],
        "line_id bigint, month_key string, employee_id string, employee_name string, pay_item string, "
        "amount decimal(20,4), source_file string")
    master = spark.createDataFrame(
        [("2025-01", str(i + 1), f"E{i}", "D", cc, "", "") for i, (cc, _) in enumerate(employees)],
        "month_key string, employee_id string, employee_name string, department string, cost_center string, "
        "employee_type string, front_back string")
    alloc = spark.createDataFrame(
        [(100 + i, "2025-01", "V", "E", cc, amt, "b", "s", None) for i, (cc, amt) in enumerate(overhead)],
        "line_id bigint, month_key string, vendor_name string, expense_type string, cost_center string, "
        "allocated_amount decimal(20,4), source_file string, source_sheet string, source_total decimal(20,4)")
    m = CostModel.from_base(spark, payroll_fact=fact, employee_master=master, allocation_fact=alloc)
    summary = m.employee_cost_summary.collect()
    assert len(summary) == len(employees)
    pools = {r.cost_center: float(r.total_allocated_amount) for r in m.allocation_by_cost_center.collect()}
    spread: dict[str, float] = {}
    for r in summary:
        spread[r.cost_center] = spread.get(r.cost_center, 0.0) + r.allocated_overhead_employee
    for cc, total in spread.items():
        assert abs(total - pools.get(cc, 0.0)) < 1e-6 * max(1.0, abs(pools.get(cc, 0.0)))


def test_mapping_keeps_row_count(spark):
    m = CostModel(spark, **worked_example_tables(spark))
    assert m.payroll_with_mapping.count() == m.payroll_fact.count()
    assert costing.payroll_with_mapping(m.payroll_fact, m.employee_master).count() == m.payroll_fact.count()


def test_summary_csv_round_trip(spark, scratch):
    m = CostModel(spark, **worked_example_tables(spark))
    by_emp = summaries.payroll_by_employee(m.payroll_fact)
    written = sinks.summary_csv_sink(spark, by_emp, m.allocation_by_cost_center, scratch).collect()
    counts = {(r.dataset, r.month_key): r.row_count for r in written}
    assert counts[("summary_payroll_by_employee", "2026-03")] == 5
    assert counts[("summary_allocation_by_cost_center", "2026-03")] == 4
    folder = os.path.join(scratch, "summary_payroll_by_employee", "month_key=2026-03")
    part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
    with open(os.path.join(folder, part), "rb") as fh:
        assert fh.read().startswith("\ufeffemployee_id,".encode("utf-8"))
    back = (spark.read.options(**sinks.CSV_READ_OPTIONS).csv(os.path.join(scratch, "summary_payroll_by_employee"))
            .withColumnRenamed("\ufeffemployee_id", "employee_id"))
    got = sorted((r.month_key, r.employee_id, r.employee_name, Decimal(r.direct_payroll_cost)) for r in back.collect())
    want = sorted((r.month_key, r.employee_id, r.employee_name, r.direct_payroll_cost) for r in by_emp.collect())
    assert got == want
    sinks.summary_csv_sink(spark, by_emp.where(F.col("month_key") == "2026-03"), m.allocation_by_cost_center,
                           scratch)  # a rerun of one month leaves the other month in place
    months = {r.month_key for r in spark.read.options(**sinks.CSV_READ_OPTIONS).csv(
        os.path.join(scratch, "summary_payroll_by_employee")).select("month_key").distinct().collect()}
    assert months == {"2026-02", "2026-03"}
