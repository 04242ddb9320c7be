"""Master changes between months and unabsorbed overhead, against row-by-row pandas versions."""

from __future__ import annotations

import pandas as pd
import pytest

from landed_rows import data_root
from ledgerline.operators import costing, discovery, reconciliation
from ledgerline.plans.model import CostModel

FIELDS = reconciliation.MASTER_CHANGE_FIELDS
MASTER_SCHEMA = ("month_key string, employee_id string, employee_name string, department string, "
                 "cost_center string, employee_type string, front_back string")


def prev_month(m: str) -> str:
    y, mo = int(m[:4]), int(m[5:])
    return f"{y - 1}-12" if mo == 1 else f"{y}-{mo - 1:02d}"


def expected_changes(master: pd.DataFrame) -> set:
    by_month = {k: g.set_index("employee_id") for k, g in master.groupby("month_key")}
    out = set()
    for m, cur in by_month.items():
        p = prev_month(m)
        if p not in by_month:
            continue
        prv = by_month[p]
        for e in set(cur.index) | set(prv.index):
            if e not in prv.index:
                out.add((m, e, "joined", ""))
            elif e not in cur.index:
                out.add((m, e, "left", ""))
            else:
                diff = [c for c in FIELDS
                        if str(cur.at[e, c]).strip() and str(prv.at[e, c]).strip()
                        and str(cur.at[e, c]).strip().lower() != str(prv.at[e, c]).strip().lower()]
                if diff:
                    out.add((m, e, "changed", ",".join(diff)))
    return out


def test_master_changes_by_hand(spark):
    rows = [("2024-01", "1", "A", "Sales", "000001", "F-Inc", "Front"),
            ("2024-01", "2", "B", "Legal", "000002", "B-Fix", ""),
            ("2024-01", "3", "C", "IT", "000003", "B-Fix", "Back"),
            ("2024-02", "1", "A", "Sales", "000004", "F-Inc", "Front"),   # moved center
            ("2024-02", "2", "B", "Legal", "000002", "B-FIX", "Back"),    # case and a newly stated field only
            ("2024-02", "4", "D", "HR", "000005", "B-Fix", "Back"),      # joined
            ("2024-04", "1", "A", "Sales", "000001", "F-Inc", "Front")]  # March has no master
    got = reconciliation.master_changes(spark.createDataFrame(rows, MASTER_SCHEMA)).collect()
    assert {(r.month_key, r.previous_key, r.employee_id, r.change_type, r.changed_fields) for r in got} == {
        ("2024-02", "2024-01", "1", "changed", "cost_center"),
        ("2024-02", "2024-01", "3", "left", ""),
        ("2024-02", "2024-01", "4", "joined", "")}
    moved = [r for r in got if r.employee_id == "1"][0]
    assert (moved.previous_cost_center, moved.cost_center) == ("000001", "000004")


@pytest.fixture(scope="module")
def model(spark):
    return CostModel(spark, data_root("sf0.01"))


def test_master_changes_match_pandas(model):
    master = model.employee_master.toPandas()
    got = {(r.month_key, r.employee_id, r.change_type, r.changed_fields)
           for r in reconciliation.master_changes(model.employee_master).collect()}
    assert got == expected_changes(master)
    assert len(got) > 0


def test_overhead_unabsorbed_match_pandas(model):
    alloc = model.allocation_by_cost_center.toPandas()
    direct = model.employee_direct_cost.toPandas()
    staffed = set(zip(direct.loc[direct.is_mapped, "month_key"], direct.loc[direct.is_mapped, "cost_center"]))
    paid = set(direct.month_key)
    want = set()
    for r in alloc.itertuples():
        if (r.month_key, r.cost_center) in staffed:
            continue
        reason = ("no payroll in month" if r.month_key not in paid
                  else "blank cost center" if not r.cost_center else "no staff in cost center")
        want.add((r.month_key, r.cost_center, float(r.total_allocated_amount), reason))
    got = {(r.month_key, r.cost_center, float(r.unabsorbed_amount), r.reason)
           for r in costing.overhead_unabsorbed(model.allocation_by_cost_center, model.employee_direct_cost).collect()}
    assert got == want and len(got) > 0
    # What is absorbed plus what is not is all allocated overhead.
    summary = model.employee_cost_summary.toPandas()
    absorbed = summary["allocated_overhead_employee"].sum()
    unabsorbed = sum(x[2] for x in got)
    assert abs(absorbed + unabsorbed - alloc["total_allocated_amount"].astype(float).sum()) < 0.01


def test_mapping_rejects_by_hand(spark):
    layout = spark.createDataFrame([("a.xlsx", "2024-01", 0), ("b.xlsx", "2024-01", None), ("c.xlsx", "2024-02", 1),
                                    ("d.xlsx", "2024-02", 0), ("e.xlsx", "2024-03", 2)],
                                   "source_file string, month_key string, sheet_idx int")
    chosen = spark.createDataFrame([("a.xlsx", "2024-01", 0), ("c.xlsx", "2024-02", None), ("d.xlsx", "2024-02", 0),
                                    ("e.xlsx", "2024-03", 2)],
                                   "source_file string, month_key string, sheet_idx int")
    deduped = spark.createDataFrame([("a.xlsx", "2024-01", 0, "101"), ("d.xlsx", "2024-02", 0, " "),
                                     ("d.xlsx", "2024-02", 0, None), ("e.xlsx", "2024-03", 2, "7")],
                                    "source_file string, month_key string, sheet_idx int, employee_id string")
    got = {(r.source_file, r.reason) for r in discovery.mapping_rejects(layout, chosen, deduped).collect()}
    assert got == {("b.xlsx", "no candidate mapping sheet"), ("c.xlsx", "no mapping sheet could be chosen"),
                   ("d.xlsx", "no employee rows with an id")}


def test_overhead_unabsorbed_by_hand(spark):
    alloc = spark.createDataFrame([
        ("2024-01", "000001", "100.0000"),   # staffed: absorbed
        ("2024-01", "000002", "50.0000"),    # only an unmapped employee carries this center text
        ("2024-01", "", "7.0000"),           # blank center, no mapped staff on it
        ("2024-01", None, "3.0000"),         # missing center
        ("2024-02", "000001", "20.0000"),    # no payroll at all in February
    ], "month_key string, cost_center string, total_allocated_amount string").selectExpr(
        "month_key", "cost_center", "CAST(total_allocated_amount AS DECIMAL(20,4)) AS total_allocated_amount")
    direct = spark.createDataFrame([
        ("2024-01", "1", "000001", True),
        ("2024-01", "2", "000002", False),
    ], "month_key string, employee_id string, cost_center string, is_mapped boolean")
    got = {(r.month_key, r.cost_center, float(r.unabsorbed_amount), r.reason)
           for r in costing.overhead_unabsorbed(alloc, direct).collect()}
    assert got == {("2024-01", "000002", 50.0, "no staff in cost center"),
                   ("2024-01", "", 7.0, "blank cost center"),
                   ("2024-01", None, 3.0, "blank cost center"),
                   ("2024-02", "000001", 20.0, "no payroll in month")}
