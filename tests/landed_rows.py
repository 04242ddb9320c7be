"""Small landed tables built by hand, and the folder of the shared test tables."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.sources.tables import PAYROLL_CELL_COLUMNS

PAYROLL_SCHEMA = ("line_id bigint, source_file string, loaded_at timestamp, row_idx bigint, "
                  + ", ".join(f"{c} string" for c in PAYROLL_CELL_COLUMNS))
CELLS_SCHEMA = ("source_file string, month_key string, sheet_name string, sheet_idx int, row_idx bigint, "
                "col_idx int, value string")
OVERHEAD_SCHEMA = ("line_id bigint, month_key string, source_file string, sheet_name string, row_ord bigint, "
                   "vendor string, expense string, cost_center string, amount string, stated_total string, "
                   "loaded_at timestamp")
INBOX_SCHEMA = ("file_id bigint, file_name string, upload_slot string, received_at timestamp, size_bytes bigint, "
                "sender string, checksum string")


def data_root(sf: str) -> str:
    """Folder of the shared test tables at one scale, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def payroll_sheet(source_file, rows, first_line_id, loaded_at=dt.datetime(2026, 4, 2)):
    """Landed rows of one wide payroll sheet; ``rows[0]`` is the header."""
    out = []
    for i, cells in enumerate(rows):
        padded = list(cells) + [None] * (len(PAYROLL_CELL_COLUMNS) - len(cells))
        out.append((first_line_id + i, source_file, loaded_at, i, *padded))
    return out


def sheet_cells(source_file, month_key, sheet_name, sheet_idx, rows):
    """Non-empty cells of one workbook sheet given as a list of rows."""
    out = []
    for r, cells in enumerate(rows):
        for c, value in enumerate(cells):
            if value not in (None, ""):
                out.append((source_file, month_key, sheet_name, sheet_idx, r, c, str(value)))
    return out


def overhead_sheet(month_key, source_file, sheet_name, rows, first_line_id, stated_total=None,
                   loaded_at=dt.datetime(2026, 4, 3)):
    """Landed lines of one allocation sheet: rows of (vendor, expense, cost_center, amount)."""
    return [(first_line_id + i, month_key, source_file, sheet_name, i + 1, v, e, cc, amt, stated_total, loaded_at)
            for i, (v, e, cc, amt) in enumerate(rows)]


def worked_example_tables(spark):
    """The hand-worked example: two payroll months, one allocation workbook for 2026-03."""
    march = payroll_sheet("payroll 0326 unit.xlsx", [
        ["Code", "Name", "Salary", "Bonus", "OT"],
        ["'001", "Ann", "3000", "500", "0"],
        ["2.0", "Ben", "1000", None, "500"],
        ["3", "Cam", "2000", "0", "0"],
        ["9", "Dee", "700", "0", "0"],
        [None, "Eve", "100", "0", "0"],
    ], 1)
    february = payroll_sheet("payroll 0226 unit.xlsx", [
        ["Code", "Name", "Salary"],
        ["'001", "Ann", "2800"],
        ["2", "Ben", "1000"],
        ["4", "Fay", "900"],
    ], 100, loaded_at=dt.datetime(2026, 3, 2))
    book = "Allocation 2026 (03) unit.xlsx"
    header = ["Code", "Name", "Department", "Cost Center", "Type", "Front/Back"]
    cells = (sheet_cells(book, "2026-03", "Summary", 0, [["Cost allocation March 2026"], ["Prepared by", "HR"]])
             + sheet_cells(book, "2026-03", "2-69", 1, [
                 header, ["1", "Ann", "Old Sales", "999", "F-Fix 1", "Front"],
                 ["3", "Cam", "Finance", "202", "B-Fix", "Back"]])
             + sheet_cells(book, "2026-03", "3-69", 2, [
                 header, ["1", "Ann", "Sales", "101", "F-Fix 1", "Front"],
                 ["2", "Ben", None, "101", None, None],
                 ["2", "Ben", "Support", "101", "F-Inc", "Front"],
                 ["4", "Fay", "Legal", "404", "B-Fix", "Back"]]))
    overhead = overhead_sheet("2026-03", book, "Overhead", [
        ("V1", "Rent", "101", "1000"), ("V2", "IT", "202", "300"), ("V2", "IT", "303", "50"),
        ("V1", "Rent", None, "25"), ("V1", "Rent", "101", "tbd")], 1)
    return dict(
        payroll_wide=spark.createDataFrame(march + february, PAYROLL_SCHEMA),
        workbook_cells=spark.createDataFrame(cells, CELLS_SCHEMA),
        overhead_lines=spark.createDataFrame(overhead, OVERHEAD_SCHEMA),
    )
