"""The employee master from small hand-built workbooks; the expected rows were worked out by hand."""

from __future__ import annotations

from landed_rows import CELLS_SCHEMA, OVERHEAD_SCHEMA, PAYROLL_SCHEMA, payroll_sheet, sheet_cells
from ledgerline.operators import discovery
from ledgerline.plans.model import CostModel

BOOK = "Allocation 2026 (03) unit.xlsx"


def master(spark, *sheets):
    """{employee: (cost center, department)} of a March workbook with these (name, rows) sheets."""
    cells = [c for i, (name, rows) in enumerate(sheets) for c in sheet_cells(BOOK, "2026-03", name, i, rows)]
    payroll = payroll_sheet("payroll 0326 unit.xlsx", [["Code", "Name", "Salary"], ["1", "Ann", "10"], ["2", "Ben", "20"]], 1)
    m = CostModel(spark, payroll_wide=spark.createDataFrame(payroll, PAYROLL_SCHEMA),
                  workbook_cells=spark.createDataFrame(cells, CELLS_SCHEMA),
                  overhead_lines=spark.createDataFrame([], OVERHEAD_SCHEMA))
    return {r.employee_id: (r.cost_center, r.department) for r in m.employee_master.collect()}


def test_header_below_a_title_and_a_gap(spark):
    got = master(spark, ("3-69", [["Staff list"], [], ["Employee Code", "Name", "Department", "Cost Center"],
                                  ["1", "Ann", "Sales", "103"], ["2", "Ben", "Legal", "000104.0"]]))
    assert got == {"1": ("000103", "Sales"), "2": ("000104", "Legal")}


def test_the_fuller_row_of_an_employee_wins(spark):
    got = master(spark, ("3-69", [["Code", "Name", "Department", "Cost Center"], ["1", "Ann", None, None],
                                  ["1", "Ann", "Sales", "103"]]))
    assert got == {"1": ("000103", "Sales")}


def test_thai_header_and_sheet_of_the_month(spark):
    old = [["รหัสพนักงาน", "ชื่อ", "แผนก", "ศูนย์ต้นทุน"], ["1", "Ann", "Old", "900"]]
    new = [["รหัสพนักงาน", "ชื่อ", "แผนก", "ศูนย์ต้นทุน"], ["1", "Ann", "New", "901"], ["2", "Ben", "New", "901"]]
    assert master(spark, ("2-69", old), ("3-69", new)) == {"1": ("000901", "New"), "2": ("000901", "New")}


def test_first_rows_are_found_without_moving_the_cells(spark):
    sheet = [["Staff list"], [], ["Code", " Name "], *([str(i), "Ann"] for i in range(30))]
    cells = discovery.nonblank_cells(spark.createDataFrame(sheet_cells(BOOK, "2026-03", "3-69", 0, sheet), CELLS_SCHEMA))
    head = discovery.head_cells(cells, discovery.first_rows(cells, 3))
    assert sorted((r.row_pos, r.col_idx, r.value) for r in head.collect()) == [
        (0, 0, "Staff list"), (1, 0, "Code"), (1, 1, "Name"), (2, 0, "0"), (2, 1, "Ann")]
    assert "hashpartitioning" not in head._jdf.queryExecution().executedPlan().toString()
