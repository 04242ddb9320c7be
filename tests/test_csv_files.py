"""Payroll files delivered as CSV, and monthly tables exported as CSV."""

from __future__ import annotations

import csv
import glob
import os
from decimal import Decimal

from landed_rows import data_root, worked_example_tables
from ledgerline.plans import jobs
from ledgerline.plans.model import CostModel
from ledgerline.sources import csv_payroll


def test_csv_payroll_keeps_cells_under_their_own_header(spark, scratch):
    files = {"payroll 0125 ก.csv": [["Code", "Name", "Salary", "OT"], ["1", ' A, "b" \\\nc', "10", ""], ["1", ' A, "b" \\\nc', "10", ""]],
             "payroll 0225.csv": [["Bonus", "รหัสพนักงาน"], ["7", "2"], [], ["x"]], "pay.csv": [["Code", "Salary"], ["1", "5"]],
             "payroll 0325.csv": [["Other"], ["1"]]}
    os.mkdir(f"{scratch}/in")
    for name, rows in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8-sig", newline="") as out:
            csv.writer(out).writerows(rows)
    # A made-up file that isn't UTF-8.
    with open(f"{scratch}/in/payroll 0425.csv", "wb") as out:
        out.write(b"Code,Salary\n\xff,1\n")
    fact = jobs.payroll_csv_ingest(spark, csv_payroll.csv_files(spark, f"{scratch}/in"), f"{scratch}/out")
    assert sorted((r.month_key, r.employee_id, r.employee_name, r.pay_item, int(r.amount), r.source_file) for r in fact.collect()) == [
        ("2025-01", "1", 'A, "b" \\\nc', "Salary", 10, "payroll 0125 ก.csv"),
        ("2025-01", "1", 'A, "b" \\\nc', "Salary", 10, "payroll 0125 ก.csv"),
        ("2025-02", "2", "", "Bonus", 7, "payroll 0225.csv")]
    rejects = {r.source_file for r in spark.read.parquet(f"{scratch}/out/payroll_rejects").collect()}
    assert rejects == {"pay.csv", "payroll 0325.csv", "payroll 0425.csv"}


def exported(spark, model, folder):
    """Every written table as (labels, rows), and the returned columns."""
    columns = jobs.labelled_summary_exports(spark, model, folder).orderBy("month_key", "dataset", "column_no").collect()
    tables = {}
    for path in glob.glob(f"{folder}/labelled/*/*/*/*.txt"):
        month, dataset = (part.split("=")[1] for part in path.split("/")[-4:-2])
        with open(path, encoding="utf-8", newline="") as lines:
            head, *rows = csv.reader(lines)
        known = tables.setdefault((month, dataset), (head, []))
        assert known[0] == head
        known[1].extend(rows)
    return columns, tables


def check(columns, tables):
    assert {(c.month_key, c.dataset) for c in columns} == set(tables)
    for c in columns:
        head, rows = tables[c.month_key, c.dataset]
        assert head[c.column_no - 1] == c.label and len(rows) == c.row_count and len(set(head)) == len(head)
        if c.total is not None:
            assert sum(Decimal(r[c.column_no - 1]) for r in rows) == c.total


def test_exported_tables_hold_their_totals(spark, scratch):
    columns, tables = exported(spark, CostModel(spark, **worked_example_tables(spark)), scratch)
    check(columns, tables)
    assert tables["2026-03", "cost_center_summary"][0] == ["เดือน", "Cost Center", "แผนก", "จำนวนพนักงาน", "เงินเดือน", "Bonus", "OT"]
    check(*exported(spark, CostModel(spark, data_root("sf0.001")), f"{scratch}/shared"))


def test_repeated_labels_are_numbered(spark):
    from pyspark.sql import functions as F
    from ledgerline.operators.exports import _unused
    labels = spark.sql("select array('a', 'a', 'a (2)', 'b', 'a') as labels").select(F.aggregate(
        "labels", F.array().cast("array<string>"), lambda used, label: F.concat(used, F.array(_unused(label, used)))))
    assert labels.first()[0] == ["a", "a (2)", "a (2) (2)", "b", "a (3)"]
