"""Cost of the year so far, worked out by hand."""

from __future__ import annotations

from landed_rows import data_root
from ledgerline import queries as q
from ledgerline.operators.summaries import year_to_date_cost


def test_year_to_date_beside_the_year_before(spark):
    direct = spark.createDataFrame([("2024-01", "A", 10), ("2024-03", "A", 5), ("2025-01", "A", 7), ("2025-02", "B", 1)],
                                   "month_key string, cost_center string, direct_payroll_cost int")
    allocated = spark.createDataFrame([("2025-02", "A", 2), ("2024-02", "", 4)],
                                      "month_key string, cost_center string, total_allocated_amount int")
    got = {(r.month_key, r.cost_center): tuple(map(int, (r.month_cost, r.ytd_cost, r.prior_ytd_cost, r.change)))
           for r in year_to_date_cost(direct, allocated).collect()}
    assert got == {
        ("2024-01", "A"): (10, 10, 0, 10), ("2024-02", "A"): (0, 10, 0, 10), ("2024-03", "A"): (5, 15, 0, 15),
        ("2024-01", ""): (0, 0, 0, 0), ("2024-02", ""): (4, 4, 0, 4), ("2024-03", ""): (0, 4, 0, 4),
        ("2025-01", "A"): (7, 7, 10, -3), ("2025-02", "A"): (2, 9, 10, -1),
        ("2025-01", "B"): (0, 0, 0, 0), ("2025-02", "B"): (1, 1, 0, 1),
        ("2025-01", ""): (0, 0, 0, 0), ("2025-02", ""): (0, 0, 4, -4)}


def test_labelled_summaries_hold_all_three_tables(spark):
    rows = q.labelled_summaries(spark, data_root("sf0.001"))
    assert {r.dataset for r in rows.select("dataset").distinct().collect()} == {"cost_center_summary", "employee_detail", "salary_diff"}
