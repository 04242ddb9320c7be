"""No row and no money is lost: mixed labels, cleaned centers, reruns, late lines and wide sheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from landed_rows import OVERHEAD_SCHEMA, PAYROLL_SCHEMA, overhead_sheet, payroll_sheet, worked_example_tables
from ledgerline.operators import facts, quality, reports
from ledgerline.plans import jobs, upsert
from ledgerline.plans.model import CostModel
from ledgerline.sources import workbook
from ledgerline.streaming import ingest


def test_report_columns_take_an_item_of_each_employee(spark):
    rows = [("2026-03", "1", "Salary", 1000), ("2026-03", "2", "เงินเดือน", 900), ("2026-03", "2", "OT", 7),
            ("2026-03", "3", "Bonus", 5), ("2026-03", "3", "Bonus Q1", 50)]
    costs = spark.createDataFrame(rows, "month_key string, employee_id string, pay_item string, amount int")
    got = {(r.employee_id, r.report_column): r.amount
           for r in reports.column_amounts(costs, ["month_key", "employee_id"]).collect()}
    assert got == {("1", "salary"): 1000, ("2", "salary"): 900, ("2", "ot"): 7, ("3", "bonus"): 5}


def test_allocation_centers_are_cleaned_before_padding(spark):
    lines = overhead_sheet("2026-03", "book", "Rent", [("V", "E", c, "1") for c in ("'102", "102.0", "000102", " nan ")], 1)
    got = facts.allocation_fact(spark.createDataFrame(lines, OVERHEAD_SCHEMA)).orderBy("line_id").collect()
    assert [r.cost_center for r in got] == ["000102", "000102", "000102", ""]


def test_one_cent_is_within_tolerance_for_both_rules(spark):
    lines = overhead_sheet("2026-03", "book", "Rent", [("V", "E", "1", "0.06")], 1, stated_total="0.07")
    alloc = facts.allocation_fact(spark.createDataFrame(lines, OVERHEAD_SCHEMA))
    assert quality.incomplete_allocation(alloc).count() == quality.allocation_totals_mismatch(alloc).count() == 0


def test_corrected_amounts_leave_no_rejects(spark, scratch):
    tables = worked_example_tables(spark)
    jobs.allocation_ingest(spark, CostModel(spark, **tables), scratch)
    rejects = f"{scratch}/allocation_rejects"
    assert spark.read.parquet(rejects).count() == 1
    tables["overhead_lines"] = tables["overhead_lines"].withColumn("amount", F.regexp_replace("amount", "tbd", "5"))
    assert jobs.allocation_ingest(spark, CostModel(spark, **tables), scratch).count() == 5
    assert spark.read.schema("line_id bigint").parquet(rejects).count() == 0


def test_lines_that_land_later_in_a_merged_year_are_merged(spark, scratch):
    def sheet(name, first, day):
        return overhead_sheet("2026-03", "book", name, [("V", "E", "1", "2")], first, loaded_at=dt.datetime(2026, day, 1))
    early, late = (spark.createDataFrame(x, OVERHEAD_SCHEMA) for x in (sheet("A", 1, 4), sheet("A", 1, 4) + sheet("B", 9, 9)))
    assert upsert.upsert_in_batches(spark, early, scratch).count() == 1
    assert upsert.upsert_in_batches(spark, late, scratch).count() == 2


def test_a_payroll_file_spread_over_landed_files_streams_in_full(spark, scratch):
    rows = payroll_sheet("payroll 0326 unit.xlsx", [["Code", "Name", "Salary"], *([str(i), "N", "10"] for i in range(1, 9))], 1)
    lines = spark.createDataFrame(rows, PAYROLL_SCHEMA)
    lines.repartitionByRange(4, F.desc("row_idx")).write.parquet(f"{scratch}/landing")
    ingest.payroll_stream(spark, f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/out", max_files=1).awaitTermination()
    got = ingest.read_payroll_stream(spark, f"{scratch}/out")
    assert got.count() == 8 and got.agg(F.sum("amount")).first()[0] == Decimal(80)


def test_a_wide_file_streams_in_full_and_a_lost_checkpoint_loses_nothing(spark, scratch):
    cells = [f"c{i:02d}" for i in range(1, 21)]
    rows = [(1, 0, "Code", "Name", *(f"Pay {i}" for i in range(18))), (2, 1, "1", "Ann", *["3"] * 18)]
    wide = spark.createDataFrame(rows, f"line_id long, row_idx long, {', '.join(c + ' string' for c in cells)}").selectExpr(
        "line_id", "'payroll 0326 unit.xlsx' AS source_file", "timestamp'2026-04-01' AS loaded_at", "row_idx", *cells)
    wide.write.parquet(f"{scratch}/first")
    late = payroll_sheet("payroll 0426 unit.xlsx", [["Code", "Salary"], ["1", "7"]], 50)
    spark.createDataFrame(late, PAYROLL_SCHEMA).write.parquet(f"{scratch}/second")
    for folder in ("first", "second"):  # the second run has another landing folder and no checkpoint of the first
        ingest.payroll_stream(spark, f"{scratch}/{folder}", f"{scratch}/ckpt-{folder}", f"{scratch}/out").awaitTermination()
    got = ingest.read_payroll_stream(spark, f"{scratch}/out").groupBy("month_key").agg(F.sum("amount")).collect()
    assert sorted(map(tuple, got)) == [("2026-03", Decimal(54)), ("2026-04", Decimal(7))]


def test_a_landed_file_without_lines_does_not_stop_the_payroll_stream(spark, scratch):
    spark.createDataFrame([], PAYROLL_SCHEMA).write.parquet(f"{scratch}/empty")
    ingest.payroll_stream(spark, f"{scratch}/empty", f"{scratch}/ckpt", f"{scratch}/out").awaitTermination()
    assert ingest.read_payroll_stream(spark, f"{scratch}/out").isEmpty()


def test_overhead_totals_do_not_store_the_lines_first(spark):
    model = CostModel(spark, **worked_example_tables(spark))
    totals = sorted(map(tuple, model.allocation_by_cost_center.collect()))
    assert "allocation_fact" not in vars(model)
    by_center = model.allocation_fact.groupBy("month_key", "cost_center").agg(F.sum("allocated_amount"))
    assert totals and totals == sorted(map(tuple, by_center.collect()))


def test_overhead_is_merged_after_a_lost_checkpoint(spark, scratch):
    for i, sheet in enumerate(("A", "B")):
        lines = overhead_sheet("2026-03", "book", sheet, [("V", "E", "1", "2")], 10 * i)
        spark.createDataFrame(lines, OVERHEAD_SCHEMA).write.parquet(f"{scratch}/{sheet}")
        ingest.overhead_stream(spark, f"{scratch}/{sheet}", f"{scratch}/ckpt-{sheet}", f"{scratch}/out").awaitTermination()
    assert [tuple(r) for r in ingest.read_overhead_totals(spark, f"{scratch}/out").collect()] == [("2026-03", "000001", Decimal(4))]


def test_payroll_columns_beyond_the_seventeenth_keep_their_money(spark):
    labels = ["Code", "Name", *(f"Pay {i}" for i in range(18))]
    cells = [("payroll 0326 unit.xlsx", None, "S", 0, r, c, v, None)
             for r, row in enumerate([labels, ["1", "Ann", *["3"] * 18]]) for c, v in enumerate(row)]
    rows = workbook.payroll_sheet_rows(spark.createDataFrame(cells, workbook.CELLS_SCHEMA))
    fact = facts.payroll_fact(rows, facts.payroll_layout(rows))
    assert fact.agg(F.sum("amount")).first()[0] == Decimal(54)


def test_published_reports_carry_their_labels(spark, scratch):
    jobs.report_publish(spark, CostModel(spark, **worked_example_tables(spark)), scratch, "Example Co.")
    marketing, accounting = (spark.read.parquet(f"{scratch}/{n}") for n in ("marketing", "accounting"))
    assert {"Code", "Cost Center", "Salary", "PF พนง."} <= set(marketing.columns)
    assert {"Center", "Dept.", "Salary"} <= set(accounting.columns)
    assert marketing.where("Name = 'Ann'").first()["Salary"] == Decimal(3000)


def test_a_merge_counts_lines_once_and_sorts_none(spark, scratch):
    first = overhead_sheet("2026-03", "book", "A", [("V", "E", "1", "2"), ("V", "E", "1", "3")], 1)
    again = first[1:] + overhead_sheet("2026-03", "book", "B", [("V", "E", "1", "4")], 9)
    for name, lines in (("one", first), ("two", again)):  # the second batch brings a line of the first once more
        upsert.merge_batch(spark, spark.createDataFrame(lines, OVERHEAD_SCHEMA), scratch, name)
    assert sorted(r.allocated_amount for r in upsert.read_allocation(spark, scratch).collect()) == [2, 3, 4]
    merged = upsert.latest_per_sheet(spark.read.parquet(f"{scratch}/table"))
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()
