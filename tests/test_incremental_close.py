"""Closing only the months that changed gives what a full close gives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landed_rows import OVERHEAD_SCHEMA, PAYROLL_SCHEMA, data_root, overhead_sheet, payroll_sheet, worked_example_tables
from ledgerline import queries as q
from ledgerline.operators.costing import SUMMARY_COLUMNS
from ledgerline.plans import incremental, runs
from ledgerline.plans.model import CostModel


def rows_of(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*SUMMARY_COLUMNS).collect())


def test_a_late_file_closes_its_month_again_and_no_other(spark, scratch):
    tables = worked_example_tables(spark)
    first = incremental.close_changed_months(spark, CostModel(spark, **tables), scratch)
    assert {r.month_key: (r.rows_before, r.rows_after) for r in first.collect()} == {"2026-02": (0, 3), "2026-03": (0, 5)}
    held = runs.current(spark, scratch)

    assert incremental.close_changed_months(spark, CostModel(spark, **tables), scratch).count() == 0
    assert runs.current(spark, scratch) == held  # nothing changed, nothing was written

    late = payroll_sheet("payroll 0226 late.xlsx", [["Code", "Name", "Salary"], ["8", "Gil", "50"]], 900)
    useless = payroll_sheet("payroll 0326 notes.xlsx", [["Remark", "Other"], ["8", "text"]], 950)
    tables["payroll_wide"] = tables["payroll_wide"].union(spark.createDataFrame(late + useless, PAYROLL_SCHEMA))
    model = CostModel(spark, **tables)
    again = incremental.close_changed_months(spark, model, scratch).collect()
    assert [tuple(r) for r in again] == [("2026-02", 3, 4, 1, 4700.0, 4750.0)]
    manifest = {r.month_key: r.run for r in runs.manifest(spark, runs.current(spark, scratch)).collect()}
    assert manifest["2026-03"] == held.name != manifest["2026-02"]
    assert rows_of(incremental.stored_summary(spark, scratch)) == rows_of(model.employee_cost_summary)


def test_a_month_that_vanishes_or_only_has_overhead_is_told(spark, scratch):
    tables = worked_example_tables(spark)
    incremental.close_changed_months(spark, CostModel(spark, **tables), scratch)
    tables["payroll_wide"] = tables["payroll_wide"].where("source_file != 'payroll 0226 unit.xlsx'")
    tables["overhead_lines"] = tables["overhead_lines"].union(spark.createDataFrame(
        overhead_sheet("2026-05", "book", "Rent", [("V", "E", "1", "2")], 700), OVERHEAD_SCHEMA))
    model = CostModel(spark, **tables)
    got = {r.month_key: (r.rows_before, r.rows_after, r.changed_rows) for r in incremental.close_changed_months(spark, model, scratch).collect()}
    assert got == {"2026-02": (3, 0, 3), "2026-05": (0, 0, 0)}
    assert rows_of(incremental.stored_summary(spark, scratch)) == rows_of(model.employee_cost_summary)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replayed_landings_end_in_the_full_close(spark, scratch, folder):
    root = data_root(folder)
    model = CostModel(spark, root)
    got = incremental.restated_since(spark, model, scratch).collect()
    assert rows_of(incremental.stored_summary(spark, scratch)) == rows_of(q.employee_cost_summary(spark, root))
    latest = max(model.payroll_wide.agg(F.max("loaded_at")).first()[0], model.overhead_lines.agg(F.max("loaded_at")).first()[0])
    since = latest - dt.timedelta(days=180)
    files = model.payroll_wide.groupBy("source_file").agg(F.max("loaded_at").alias("at")).where(F.col("at") >= since)
    touched = {r[0] for r in model.payroll_fact.join(files, "source_file").select("month_key").distinct().collect()}
    touched |= {r[0] for r in model.overhead_lines.where(F.col("loaded_at") >= since).select("month_key").distinct().collect()}
    assert {r.month_key for r in got} == touched
    assert sum(r.changed_rows for r in got) > 0
