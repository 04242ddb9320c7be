"""Spark queries agree with independent DuckDB statements over the shared test tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from landed_rows import data_root
from ledgerline import queries as q
from ledgerline.plans import jobs
from ledgerline.operators.reference_sql import STATEMENTS

TABLES = ("payroll_wide", "workbook_cells", "overhead_lines", "inbox_files")
FOLDERS = ("sf0.001", "sf0.01", "odd")


def _duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 4) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return round(float(v), 4)
    return v


def _rows(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    root = data_root(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    cols, expected = _duck(root, STATEMENTS[name])
    # A sink is checked through its job, which writes the data and returns what it wrote.
    run = getattr(q, name, None) or getattr(jobs, f"{name}_job")
    got = [r.asDict() for r in run(spark, root).select(*cols).collect()]
    assert len(got) == len(expected)
    assert _rows(got, cols) == _rows(expected, cols)
