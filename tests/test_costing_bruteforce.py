"""Costing on the shared tables agrees with brute-force pandas versions of the same rules.

The base tables (payroll fact, employee master, allocation fact) come from the Spark
queries; the rules on top of them are recomputed here row by row in pandas.
"""

from __future__ import annotations

import re

import pandas as pd
import pytest

from landed_rows import data_root
from ledgerline import queries as q
from ledgerline.plans.model import CostModel

NON_COST = ("no.", "no", "ลำดับ", "count", "code", "รหัส", "costcenter", "center", "department", "dept", "type",
            "front/back", "front", "back", "remark")
SALARY = ("เงินเดือน", "salary", "wage", "basic")


def is_cost(item: str) -> bool:
    norm = item.strip().lower().replace(" ", "")
    return not any(t in norm for t in NON_COST)


def is_salary(item: str) -> bool:
    return any(k in item.lower() for k in SALARY)


def valid(v) -> bool:
    return v is not None and str(v).strip().lower() not in ("", "nan", "<na>", "none", "null")


def canon(i: str) -> str:
    return re.sub(r"^0+(?=\d+$)", "", i)


@pytest.fixture(scope="module")
def base(spark):
    root = data_root("sf0.01")
    m = CostModel(spark, root)
    fact = m.payroll_fact.toPandas()
    master = m.employee_master.toPandas()
    alloc = m.allocation_fact.toPandas()
    for df, col in ((fact, "amount"), (alloc, "allocated_amount")):
        df[col] = df[col].astype(float)
    return m, fact, master, alloc


def mapped(fact, master):
    fact = fact.copy()
    fact["cid"] = [canon(i) if i != "" else None for i in fact["employee_id"]]
    m = master.rename(columns={"employee_id": "cid", "employee_name": "employee_name_master"})
    out = fact.merge(m, on=["month_key", "cid"], how="left", indicator=True)
    out["is_mapped"] = out["_merge"] == "both"
    return out


def test_employee_cost_summary(spark, base):
    m, fact, master, alloc = base
    rows = mapped(fact, master)
    rows = rows[rows["pay_item"].map(is_cost)].copy()
    rows["department"] = rows["department"].where(rows["is_mapped"], "Unmapped")
    rows["cost_center"] = rows["cost_center"].where(rows["is_mapped"], "Unmapped")
    keys = ["month_key", "employee_id", "employee_name", "department", "cost_center"]
    direct = rows.groupby(keys, as_index=False, dropna=False)["amount"].sum()
    pools = alloc.groupby(["month_key", "cost_center"])["allocated_amount"].sum().to_dict()
    out = {}
    for (month, cc), grp in direct.groupby(["month_key", "cost_center"]):
        pool = 0.0 if cc == "Unmapped" else pools.get((month, cc), 0.0)
        total, n = grp["amount"].sum(), len(grp)
        for r in grp.itertuples():
            share = r.amount / total if total > 0 else 1.0 / n
            out[(r.month_key, r.employee_id, r.employee_name, r.department, r.cost_center)] = (r.amount, pool * share)
    got = m.employee_cost_summary.toPandas()
    assert len(got) == len(out)
    for r in got.itertuples():
        d, o = out[(r.month_key, r.employee_id, r.employee_name, r.department, r.cost_center)]
        assert r.direct_payroll_cost == pytest.approx(d, abs=1e-6)
        assert r.allocated_overhead_employee == pytest.approx(o, rel=1e-9, abs=1e-6)
        assert r.fully_allocated_cost == pytest.approx(d + o, rel=1e-9, abs=1e-6)


def test_cost_center_salaries(spark, base):
    m, fact, master, alloc = base
    rows = mapped(fact, master)
    rows = rows[rows["employee_id"].map(valid) & rows["pay_item"].map(is_cost)]
    rows = rows[rows["cost_center"].map(valid)].copy()
    rows["sal"] = rows["pay_item"].map(is_salary)
    expected = {}
    for month, grp in rows.groupby("month_key"):
        has_salary = grp["sal"].any()
        for cc, g in grp.groupby("cost_center"):
            expected[(month, cc)] = g.loc[g["sal"], "amount"].sum() if has_salary else g["amount"].sum()
    got = q.salary_by_cost_center(spark, data_root("sf0.01")).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert float(r.salary) == pytest.approx(expected[(r.month_key, r.cost_center)], abs=1e-6)


def test_salary_diff(spark, base):
    m, fact, master, alloc = base
    months = set(fact["month_key"])
    prev = {mo: (pd.Period(mo, "M") - 1).strftime("%Y-%m") for mo in months}
    expected = {}
    for mo in sorted(months):
        p = prev[mo]
        if p not in months:
            continue
        cur = fact[fact["month_key"] == mo].copy()
        old = fact[fact["month_key"] == p].copy()
        old["month_key"] = mo
        sides = []
        for side, df in (("cur", cur), ("prev", old)):
            r = mapped(df, master[master["month_key"] == mo])
            r = r[r["employee_id"].map(valid) & r["pay_item"].map(is_cost) & r["pay_item"].map(is_salary)]
            r = r.assign(side=side)
            sides.append(r)
        both = pd.concat(sides)
        for cid, g in both.groupby("cid"):
            c = g.loc[g["side"] == "cur", "amount"].sum()
            pv = g.loc[g["side"] == "prev", "amount"].sum()
            if abs(c - pv) > 0.01:
                expected[(mo, cid)] = c - pv
    got = q.salary_diff(spark, data_root("sf0.01")).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert float(r.difference) == pytest.approx(expected[(r.month_key, canon(r.employee_id))], abs=1e-6)
