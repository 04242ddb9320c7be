"""Changes of cost between months, late files and files sent again, worked out by hand."""

from __future__ import annotations

import datetime as dt

from landed_rows import OVERHEAD_SCHEMA, PAYROLL_SCHEMA, data_root, overhead_sheet, payroll_sheet, worked_example_tables
from ledgerline import queries as q
from ledgerline.operators import movements
from ledgerline.plans.model import CostModel


def test_bridge_splits_the_change_by_cause(spark):
    direct = spark.createDataFrame([
        ("2025-01", "1", "A", 100), ("2025-01", "2", "A", 50), ("2025-01", "3", "B", 30), ("2025-01", "", "Unmapped", 5),
        ("2025-02", "001", "A", 110), ("2025-02", "3", "A", 35), ("2025-02", "4", "B", 20), ("2025-02", "", "Unmapped", 4),
        ("2025-04", "1", "A", 1)], "month_key string, employee_id string, cost_center string, direct_payroll_cost int")
    allocated = spark.createDataFrame([("2025-01", "A", 10), ("2025-02", "C", 7), ("2025-03", "A", 1)],
                                      "month_key string, cost_center string, total_allocated_amount int")
    rows = movements.cost_center_cost_bridge(direct, allocated).collect()
    got = {(r.month_key, r.cost_center): tuple(map(int, r[2:])) for r in rows}
    assert got == {  # previous, joined, departed, moved, pay change, overhead change, current
        ("2025-02", "A"): (160, 0, -50, 35, 10, -10, 145), ("2025-02", "B"): (30, 20, 0, -30, 0, 0, 20),
        ("2025-02", "C"): (0, 0, 0, 0, 0, 7, 7), ("2025-02", "Unmapped"): (5, 0, 0, 0, -1, 0, 4)}


def test_bridge_parts_add_up(spark):
    for r in q.cost_center_cost_bridge(spark, data_root("sf0.001")).collect():
        assert r.joined + r.departed + r.moved + r.pay_change + r.overhead_change == r.current_cost - r.previous_cost


def resent_model(spark):
    head = ["Code", "Salary", "No."]
    first = payroll_sheet("payroll 0125 a.xlsx", [head, ["1", "100", "1"], [None, "9", "2"]], 1, dt.datetime(2025, 2, 1))
    again = payroll_sheet("payroll 0125 a (1).xlsx", [head, ["001", "90", "1"]], 10, dt.datetime(2025, 3, 31, 23, 30))
    other = payroll_sheet("payroll 0125 b.xlsx", [head, ["2", "40", "1"]], 20, dt.datetime(2025, 1, 5))
    sheets = [overhead_sheet("2025-01", "book", "IT", [("V", "E", "1", amount)], line, loaded_at=when) for amount, line, when in (
        ("10", 1, dt.datetime(2025, 2, 1)), ("12", 2, dt.datetime(2025, 2, 9)), ("5", 3, dt.datetime(2025, 4, 1)))]
    return CostModel(spark, payroll_wide=spark.createDataFrame(first + again + other, PAYROLL_SCHEMA),
                     overhead_lines=spark.createDataFrame(sum(sheets, []), OVERHEAD_SCHEMA))


def test_files_sent_again_replace_earlier_ones(spark):
    m = resent_model(spark)
    deliveries = movements.payroll_deliveries(m.payroll_wide, m.payroll_fact)
    assert {r.source_file: r.replaced_by for r in deliveries.collect()} == {
        "payroll 0125 a.xlsx": "payroll 0125 a (1).xlsx", "payroll 0125 a (1).xlsx": "payroll 0125 a (1).xlsx",
        "payroll 0125 b.xlsx": "payroll 0125 b.xlsx"}
    rows = movements.payroll_resend_correction(m.payroll_fact, m.pay_items, deliveries).collect()
    assert {r.employee_id: tuple(map(int, r[2:])) for r in rows} == {"1": (190, 90, 100), "": (9, 0, 9), "2": (40, 40, 0)}


def test_cost_as_known_month_by_month(spark):
    m = resent_model(spark)
    rows = movements.cost_development(m.payroll_wide, m.payroll_fact, m.pay_items, m.overhead_lines, m.allocation_fact).collect()
    assert {r.as_of_month: (int(r.payroll_cost), int(r.allocated_cost)) for r in rows} == {
        "2025-01": (40, 0), "2025-02": (149, 12), "2025-03": (239, 12), "2025-04": (239, 5)}


def test_last_known_cost_is_the_cost(spark):
    root = data_root("sf0.001")
    last = {r.month_key: r for r in sorted(q.cost_development(spark, root).collect(), key=lambda r: r.as_of_month)}
    totals = {r.month_key: r.t for r in q.allocation_fact(spark, root).groupBy("month_key").agg({"allocated_amount": "sum"})
              .toDF("month_key", "t").collect()}
    assert {m: r.allocated_cost for m, r in last.items() if m in totals} == totals


def test_worked_example_has_no_comparison_without_a_second_paid_month(spark):
    m = CostModel(spark, **worked_example_tables(spark))
    months = {r.month_key for r in movements.cost_center_cost_bridge(m.employee_direct_cost, m.allocation_by_cost_center).collect()}
    assert months == {"2026-03"}
