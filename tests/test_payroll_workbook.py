"""Payroll workbooks read as cells give back the landed payroll rows and the same payroll fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from landed_rows import data_root
from ledgerline.operators import facts
from ledgerline.sources.tables import PAYROLL_CELL_COLUMNS, read_table
from ledgerline.sources.workbook import CELLS_SCHEMA, payroll_sheet_rows


def as_cells(wide):
    """The first sheet of each payroll file as reader output: one row per non-empty cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("col_idx"), F.col(c).alias("value"))
                                for i, c in enumerate(PAYROLL_CELL_COLUMNS)])).alias("cell")
    return (wide.select("source_file", "row_idx", cells)
            .where(F.col("cell.value").isNotNull())
            .select("source_file", F.lit(None).cast("string").alias("month_key"), F.lit("Sheet1").alias("sheet_name"),
                    F.lit(0).alias("sheet_idx"), "row_idx", F.col("cell.col_idx").alias("col_idx"),
                    F.col("cell.value").alias("value"), F.lit(None).cast("string").alias("error")))


def test_round_trip_of_landed_payroll(spark):
    wide = read_table(spark, data_root("sf0.01"), "payroll_wide")
    extra = spark.createDataFrame([
        ("PAYROLL 01 23 U00x00.xlsx", None, "Notes", 1, 0, 0, "not payroll", None),   # a second sheet
        ("PAYROLL 01 23 U00x00.xlsx", None, "Sheet1", 0, 0, 40, "far right", None),   # beyond the landed columns
        ("broken 01 23.xlsx", None, None, None, None, None, None, "BadZipFile: made up for the test"),
    ], CELLS_SCHEMA)
    got = payroll_sheet_rows(as_cells(wide).unionByName(extra))
    keep = [F.coalesce(*[F.col(c) for c in PAYROLL_CELL_COLUMNS]).isNotNull()]
    # The landed table holds some lines twice (identical copies); a workbook holds each row once.
    want = wide.where(keep[0]).select("source_file", "row_idx", *PAYROLL_CELL_COLUMNS).distinct()
    have = got.select("source_file", "row_idx", *PAYROLL_CELL_COLUMNS)
    assert have.exceptAll(want).count() == 0 and want.exceptAll(have).count() == 0
    assert got.select("line_id").distinct().count() == got.count()


def test_same_payroll_fact(spark):
    wide = read_table(spark, data_root("sf0.01"), "payroll_wide")
    read_back = payroll_sheet_rows(as_cells(wide))
    cols = ["source_file", "month_key", "employee_id", "employee_name", "pay_item", "amount"]
    a = facts.payroll_fact(wide, facts.payroll_layout(wide)).select(*cols)
    b = facts.payroll_fact(read_back, facts.payroll_layout(read_back)).select(*cols)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_workbooks_are_opened_once(spark):
    opened = spark.sparkContext.accumulator(0)
    cells = [("payroll 0326 unit.xlsx", None, "S", 0, r, c, v, None)
             for r, row in enumerate([["Code", "Salary"], ["1", "7"]]) for c, v in enumerate(row)]

    def read(batches):
        for batch in batches:
            opened.add(len(batch))
            yield batch

    rows = payroll_sheet_rows(spark.createDataFrame(cells, CELLS_SCHEMA).mapInPandas(read, CELLS_SCHEMA))
    assert [r.amount for r in facts.payroll_fact(rows, facts.payroll_layout(rows)).collect()] == [7]
    assert opened.value == len(cells)
