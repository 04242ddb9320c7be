"""Control totals, set differences, display order and the salary-difference export, with results worked out by hand."""

from __future__ import annotations

import csv
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landed_rows import worked_example_tables
from ledgerline import config
from ledgerline.operators import quality, reconciliation, summaries
from ledgerline.plans.model import CostModel
from ledgerline.queries import summaries_ranked
from ledgerline.sources import sinks

MARCH = "2026-03"


@pytest.fixture(scope="module")
def model(spark):
    return CostModel(spark, **worked_example_tables(spark))


def test_control_totals(model):
    """Item columns leave salary out; a center without other items is compared by its whole payroll cost."""
    def march(costs):
        rows = summaries.view_control_totals(costs, model.cost_center_summary).where(F.col("month_key") == MARCH)
        return {r.cost_center: (r.cost_rows_total, r.item_columns_total, r.difference) for r in rows.collect()}

    assert march(model.cost_rows) == {"000101": (5000, 1000, 4000), "000202": (2000, 2000, 0), "000303": (0, 0, 0),
                                      None: (7000, 1000, 6000)}
    lost = march(model.cost_rows.where("NOT (employee_name = 'Ann' AND pay_item = 'Bonus')"))
    assert lost["000101"] == (4500, 1000, 3500) and lost[None] == (6500, 1000, 5500)


def test_centers_on_one_side_only(spark):
    def centers(*rows):
        return spark.createDataFrame(list(rows), "month_key string, cost_center string")

    got = reconciliation.cost_center_set_diff(
        centers((MARCH, "000101"), (MARCH, "000202"), ("2026-04", "000303")),
        centers((MARCH, "101"), (MARCH, "303"), (MARCH, ""), (MARCH, None)), centers((MARCH, "000101"), ("2026-04", "303.0")))
    assert sorted(map(tuple, got.collect())) == [(MARCH, "extra", "000303"), (MARCH, "missing", "000202")]


def test_unreadable_file_of_the_previous_month(spark):
    fact = spark.createDataFrame([(MARCH,), (MARCH,), ("2026-05",), ("2026-01",)], "month_key string")
    layout = spark.createDataFrame([("b.xlsx", "2026-02", "no id column"), ("a.xlsx", "2026-02", "no pay column"),
                                    ("fine.xlsx", "2026-02", None), ("c.xlsx", MARCH, "no id column"), ("d.xlsx", None, "no month")],
                                   "source_file string, month_key string, error string")
    [row] = reconciliation.previous_month_file_parse_error(fact, layout).collect()
    assert row.month_key == MARCH and row.status.endswith(": a.xlsx (no pay column); b.xlsx (no id column)")


def test_mapped_employee_without_a_center(model):
    blank = F.when(F.col("employee_name") != "Ben", F.col("cost_center")).otherwise("")
    issues = quality.mapping_cost_center_empty(model.payroll_with_mapping.withColumn("cost_center", blank)).collect()
    assert sorted((r.month_key, r.employee_name, r.amount) for r in issues if r.amount and r.month_key == MARCH) == [
        (MARCH, "Ben", Decimal(500)), (MARCH, "Ben", Decimal(1000))]
    assert {(r.issue_type, r.employee_name) for r in issues} == {("mapping_cost_center_empty", "Ben")}


def test_display_order(spark):
    centers = spark.createDataFrame([(MARCH, "101", 10), (MARCH, "202", 30), (MARCH, "303", 10), ("2026-04", "303", 1)],
                                    "month_key string, cost_center string, direct_payroll_cost int")
    people = spark.createDataFrame([(MARCH, e, e, "Sales", "101") for e in "abcd"],
                                   "month_key string, employee_id string, employee_name string, department string, cost_center string")
    costs = spark.createDataFrame([(MARCH, "a", "Salary", Decimal(5)), (MARCH, "a", "Bonus", Decimal(100)), (MARCH, "b", "Salary", Decimal(9)),
                                   (MARCH, "c", "Bonus", Decimal(50))],
                                  "month_key string, employee_id string, pay_item string, amount decimal(20,4)")
    order = spark.createDataFrame([("Salary", 1), ("Bonus", 2)], "pay_item string, item_rank int")
    rows = summaries_ranked(centers, people, costs, order).orderBy("table", "month_key", "position").collect()
    assert [(r.month_key, r.position, r.cost_center) for r in rows if r.table == "cost_center"] == [
        (MARCH, 1, "202"), (MARCH, 2, "101"), (MARCH, 3, "303"), ("2026-04", 1, "303")]
    # By the month's first pay item, which is salary; employees without any cost come last.
    assert [(r.position, r.employee_id) for r in rows if r.table == "employee"] == [(1, "b"), (2, "a"), (3, "c"), (4, "d")]


def test_salary_difference_files(spark, scratch):
    rows = [(MARCH, "1", "Ann", "000101", "Sales", 3000, 2800, 200, "up"), (MARCH, "4", "Fay\nLee", "", "", 0, 900, -900, "left"),
            (MARCH, "0", 'B "Bo"', "000101", "", 200, 0, 200, "new"), ("2026-04", "1", "Ann", "000101", "Sales", 1, 2, -1, "down")]
    diff = spark.createDataFrame(rows, "month_key string, employee_id string, employee_name string, cost_center string, "
                                 "department string, current_salary int, previous_salary int, difference int, change_type string")
    counts = sinks.salary_diff_csv_sink(spark, diff, scratch).collect()
    assert {(r.month_key, r.file_name, r.row_count) for r in counts} == {
        (MARCH, "salary_diff_2026-03_vs_2026-02.csv", 3), ("2026-04", "salary_diff_2026-04_vs_2026-03.csv", 1)}
    [part] = glob.glob(f"{scratch}/salary_diff/file_name=salary_diff_2026-03*/*.csv")
    with open(part, encoding="utf-8-sig", newline="") as f:
        header, *lines = csv.reader(f, escapechar="\\", doublequote=False)
    assert header == [config.THAI_LABELS[c] for c in sinks.SALARY_DIFF_EXPORT]
    assert [(x[0], x[1], x[6]) for x in lines] == [("4", "Fay\nLee", "-900"), ("0", 'B "Bo"', "200"), ("1", "Ann", "200")]
