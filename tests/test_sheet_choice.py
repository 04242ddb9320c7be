"""Positions, sheet choice and printed totals of hand-built workbook sheets."""

from __future__ import annotations

from decimal import Decimal

from landed_rows import CELLS_SCHEMA, sheet_cells
from ledgerline.operators import discovery

MARCH = "2026-03"


def test_positions_skip_blank_rows_and_columns(spark):
    rows = [["  ", None, "a "], [], [None, None, None, " b"], ["c"]]
    cells = spark.createDataFrame(sheet_cells("x.xlsx", MARCH, "s", 0, rows) + sheet_cells("x.xlsx", MARCH, "t", 1, [[], ["", "d"]]),
                                  CELLS_SCHEMA)
    got = {(r.sheet_idx, r.row_pos, r.col_pos, r.value) for r in discovery.compact_sheet(cells).collect()}
    assert got == {(0, 0, 1, "a"), (0, 1, 2, "b"), (0, 2, 0, "c"), (1, 0, 0, "d")}


def test_sheet_by_name_then_by_header(spark):
    staff = [["Code", "Name", "Department", "Type"], ["1", "Ann", "Sales", "Fix"]]
    books = {"exact.xlsx": [("copy of 3-69", staff), (" 3-69 ", [["x"]])],
             "contains.xlsx": [("Staff", staff), ("copy of 3-69", [["x"]])],
             "header.xlsx": [("Notes", [["Name"], ["x"]]), ("Staff", staff)],
             "none.xlsx": [("Notes", [["Code", "Name", "Department"]])]}  # three keywords and no rows below
    cells = spark.createDataFrame([c for book, sheets in books.items() for i, (name, rows) in enumerate(sheets)
                                   for c in sheet_cells(book, MARCH, name, i, rows)], CELLS_SCHEMA)
    chosen = discovery.pick_sheet_by_layout(cells, discovery.compact_sheet(cells)).collect()
    assert {r.source_file: (r.sheet_idx, r.tier, r.score, r.error) for r in chosen} == {
        "exact.xlsx": (1, "exact", None, None), "contains.xlsx": (1, "contains", None, None),
        "header.xlsx": (1, "score", 5, None), "none.xlsx": (None, None, None, "no mapping sheet")}


def test_total_printed_on_a_sheet(spark):
    sheets = {"salary.xlsx": (["Code", "Old salary", "Salary", "Basic"], [["1", "0", "1,000", "7"], ["2", "-", "(200)", "7"]]),
              "items.xlsx": (["Code", "Bonus", "Meal"], [["100", "5", "7.5"], ["200", "n/a", "1"]]),
              "text.xlsx": (["Code", "Remark"], [["1", "late"]])}
    labels = [(f, 0, i, label) for f, (header, _) in sheets.items() for i, label in enumerate(header)]
    data = [c for f, (_, rows) in sheets.items() for c in sheet_cells(f, MARCH, "s", 0, rows)]
    chosen = [(f, MARCH, 0) for f in sheets] + [("unchosen.xlsx", MARCH, None)]
    got = discovery.mapping_sheet_total(
        spark.createDataFrame(chosen, "source_file string, month_key string, sheet_idx int"),
        spark.createDataFrame(labels, "source_file string, sheet_idx int, col_idx int, label string"),
        spark.createDataFrame(data, CELLS_SCHEMA)).collect()
    assert {r.source_file: r.total for r in got} == {
        "salary.xlsx": Decimal(800), "items.xlsx": Decimal("13.5"), "text.xlsx": Decimal(0)}
