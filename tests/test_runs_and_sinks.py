"""Published runs, CSV exports with odd names, and sums compared to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import costing, facts, reconciliation
from ledgerline.plans import runs
from ledgerline.sources import sinks

FACT = "line_id long, month_key string, employee_id string, employee_name string, pay_item string, amount decimal(20,4)"


def test_a_name_with_a_line_break_is_one_row_and_a_rerun_tells_its_own_months(spark, scratch):
    people = spark.createDataFrame([("2025-01", "1", "An\nn", Decimal(1)), ("2025-02", "1", 'B "x", y', Decimal(2))],
                                   "month_key string, employee_id string, employee_name string, direct_payroll_cost decimal(20,4)")
    centers = spark.createDataFrame([("2025-02", "101", Decimal(3))], "month_key string, cost_center string, total_allocated_amount decimal(20,4)")
    first = sinks.summary_csv_sink(spark, people, centers, scratch)
    names = ["summary_payroll_by_employee", "summary_allocation_by_cost_center"]
    assert sorted(map(tuple, first.collect())) == [(names[1], "2025-02", 1), (names[0], "2025-01", 1), (names[0], "2025-02", 1)]
    again = sinks.summary_csv_sink(spark, people.where("month_key = '2025-02'"), centers, scratch)
    assert sorted(map(tuple, again.collect())) == [(names[1], "2025-02", 1), (names[0], "2025-02", 1)]


def test_readers_see_the_last_complete_run(spark, scratch):
    assert runs.current(spark, scratch) is None
    first = runs.start(scratch)
    first.publish(spark.createDataFrame([("2025-01", 3), ("2025-02", 4)], "month_key string, row_count long"))
    broken = runs.start(scratch)  # writes, but never publishes
    spark.range(3).write.parquet(f"{broken.folder}/part")
    assert runs.current(spark, scratch) == first
    last = runs.start(scratch)
    last.publish(spark.createDataFrame([("2025-02", 5)], "month_key string, row_count long"))
    assert [tuple(r) for r in runs.manifest(spark, runs.current(spark, scratch)).collect()] == [("2025-02", 5)]


def test_rows_of_a_manifest_are_worked_out_in_many_tasks_and_land_in_one_file(spark, scratch):
    published = runs.start(scratch).publish(spark.range(0, 4, 1, 4).select(F.spark_partition_id().alias("task")))
    assert sorted(r.task for r in published.collect()) == [0, 1, 2, 3]
    assert len(published.inputFiles()) == 1


def test_one_cent_is_no_difference_in_any_check(spark):
    rows = [(1, "2025-01", "1", "A", "Salary", Decimal("100.01")), (2, "2025-02", "1", "A", "Salary", Decimal("100.00")),
            (3, "2025-03", "1", "A", "Salary", Decimal("99.98"))]
    fact = spark.createDataFrame(rows, FACT)
    got = reconciliation.current_salary_total_vs_previous_month_salary(fact, fact).collect()
    assert {r.month_key: (r.status, r.difference) for r in got} == {"2025-02": ("same", -0.01), "2025-03": ("review", -0.02)}
    mapped = fact.withColumn("is_mapped", F.lit(True)).union(spark.createDataFrame(
        [(4, "2025-01", "9", "Z", "Salary", Decimal("0.01")), (5, "2025-02", "9", "Z", "Salary", Decimal("0.02"))], FACT).withColumn(
        "is_mapped", F.lit(False)))
    assert {r.month_key: r.status for r in reconciliation.payroll_mapped_to_cost_center(mapped).collect()} == {
        "2025-01": "ok", "2025-02": "mismatch", "2025-03": "ok"}
    costs = costing.cost_rows(mapped)
    totals = spark.createDataFrame([("2025-01", Decimal("100.01")), ("2025-02", Decimal("100.00"))], "month_key string, total_cost decimal(20,4)")
    assert {r.month_key: r.status for r in reconciliation.payroll_employee_total_vs_cost_center_total(costs, totals).collect()} == {
        "2025-01": "ok", "2025-02": "mismatch", "2025-03": "mismatch"}


def test_lines_delivered_twice_count_once(spark):
    rows = [(i, "x" * i) for i in range(9)]
    lines = spark.createDataFrame(rows + rows[2:4] + rows[2:3], "line_id long, cell string")
    assert sorted(map(tuple, facts.unique_lines(lines).collect())) == rows
    assert facts.unique_lines(lines.where("line_id > 5")).count() == 3


def test_a_few_repeated_ids_are_found_among_many_blocks(spark):
    ids = [-65, -1, 0, 63, 64, 127, 128, 2**40]
    lines = spark.createDataFrame([(i, "x") for i in [*ids, 63, 64, 2**40, -65]], "line_id long, cell string")
    assert sorted(r.line_id for r in facts.unique_lines(lines).collect()) == ids


def test_ids_are_cleaned_once_per_line_not_once_per_pay_column(spark):
    rows = [(1, "payroll 0125.xlsx", 0, "Code", "Name", "Salary", "Bonus"), (2, "payroll 0125.xlsx", 1, "'0012.0", " Ann ", "5", "7")]
    wide = spark.createDataFrame(rows, "line_id long, source_file string, row_idx long, c01 string, c02 string, c03 string, c04 string")
    fact = facts.payroll_fact(wide, facts.payroll_layout(wide))
    assert sorted((r.employee_id, r.employee_name, int(r.amount)) for r in fact.collect()) == [("0012", "Ann", 5), ("0012", "Ann", 7)]
    per_cell, per_line = fact._jdf.queryExecution().optimizedPlan().toString().split("Generate explode(pay", 1)
    assert "regexp_replace" not in per_cell and "regexp_replace" in per_line


def test_the_latest_deliveries_are_a_stored_table(spark):
    lines = spark.createDataFrame([(1, "2025-01", "a.xlsx", "Rent", 1), (2, "2025-01", "a.xlsx", "Rent", 2), (3, "2025-01", "b.xlsx", "Rent", 1)],
                                  "line_id long, month_key string, source_file string, sheet_name string, loaded_at int")
    latest = facts.latest_delivery(lines)
    assert sorted(r.line_id for r in latest.collect()) == [2, 3]
    assert "Aggregate" not in latest._jdf.queryExecution().optimizedPlan().toString()
