"""Edge cases of the column functions, and their agreement with Python's own string rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import matching as M
from ledgerline.functions import text as T


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize("value, expected", [
    ("'00 12.0", "0012"), (None, ""), ("NULL", ""), ("Null", "Null"), ("12.50", "12.50"),
    ("\u00a012\u200b", "12"), ("\u200b'77", "77"), ("\t'88 ", "88"), ("nan", ""), ("<NA>", ""),
])
def test_clean_id(spark, value, expected):
    assert one(spark, T.clean_id, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("050346", "50346"), ("000", "0"), ("00A1", "00A1"), ("'00001234", "1234"), ("1234.0", "1234"),
])
def test_canonical_id(spark, value, expected):
    assert one(spark, T.canonical_id, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("101.0", "000101"), ("1234567", "1234567"), ("HQ", "HQ"), (" 103 ", "000103"), ("000103.0", "000103"),
    (None, ""),
])
def test_pad_cost_center(spark, value, expected):
    assert one(spark, T.pad_cost_center, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("1e3", Decimal("1000")), ("1,200", None), ("(50)", None), (" 7 ", Decimal("7")), ("tbd", None),
    ("-", None), ("NaN", None), ("-12.5", Decimal("-12.5")),
])
def test_to_amount(spark, value, expected):
    assert one(spark, T.to_amount, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("(1,200.50)", Decimal("-1200.5")), ("-", None), ("35,000.00", Decimal("35000")), ("n/a", None),
])
def test_accounting_amount(spark, value, expected):
    assert one(spark, T.accounting_amount, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("x 0326", "2026-03"), ("03-26", "2026-03"), ("03_26", "2026-03"), ("1326", None), ("032026", None),
    ("2026-03", None), ("01-03-26", "2003-01"), ("Payroll_09-24_U (1).xls", "2024-09"),
    ("PAYROLL 03 25 U.xlsx", "2025-03"), ("payroll final v0.xlsx", None),
])
def test_month_from_filename(spark, value, expected):
    assert one(spark, T.month_from_filename, value) == expected


@pytest.mark.parametrize("month, prev, period, suffix, hint", [
    ("2026-01", "2025-12", "01/01/2026-31/01/2026", "01 26", "1-69"),
    ("2024-02", "2024-01", "01/02/2024-29/02/2024", "02 24", "2-67"),
    ("2025-03", "2025-02", "01/03/2025-31/03/2025", "03 25", "3-68"),
])
def test_month_labels(spark, month, prev, period, suffix, hint):
    assert one(spark, T.previous_month, month) == prev
    assert one(spark, T.period_text, month) == period
    assert one(spark, T.month_suffix, month) == suffix
    assert one(spark, T.sheet_hint, month) == hint


@pytest.mark.parametrize("item, is_cost", [
    ("Bonus", True), ("Total", True), ("No.", False), ("COUNT", False), ("Back Pay", False),
    ("Notice Pay", False), ("Soc.", True), ("Cost Center", False),
])
def test_cost_item(spark, item, is_cost):
    assert one(spark, T.is_cost_item, item) is is_cost


@pytest.mark.parametrize("item, column", [
    ("Accrued Bonus", "accrued_bonus"), ("Bonus", "bonus"), ("Car Allowance", "car_allowance"),
    ("Allowance", "allowance"), ("Total", None), ("OT", "ot"), ("Soc.", "soc"), ("PF พนง.", "pf_employee"),
    ("เงินเดือน", "salary"), ("Salary", "salary"), ("Tel", "tel"), ("Incentive", "incentive"),
])
def test_report_column(spark, item, column):
    assert one(spark, M.report_column, item) == column


@pytest.mark.parametrize("item, group", [
    ("Salary", 1), ("Bonus", 2), ("Incentive", 5), ("OT", 6), ("Car Allowance", 7), ("Soc.", 13),
    ("PF บริษัท", 16), ("Mystery", 20),
])
def test_pay_item_group(spark, item, group):
    assert one(spark, M.pay_item_group_rank, item) == group


@pytest.mark.parametrize("value, expected", [
    ("000101, 000202", 2), ("", 0), (None, 0), ("nan", 0), (" , 000404,", 1), ("None", 0),
])
def test_count_list_tokens(spark, value, expected):
    assert one(spark, T.count_list_tokens, value) == expected


# Text built from white space, apostrophes, digits and letters, as typed into sheet cells.
_cell_text = st.text(alphabet=st.sampled_from(list(" \t\u00a0 \u3000'0123A.x")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(_cell_text, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", T.strip("v").alias("s")).collect()
    for r in rows:
        assert r.s == r.v.strip()


def test_usual_spellings_take_the_same_values_as_odd_ones(spark):
    odd = ["1234", "00001234", "٣٤", "0", "000", "000103", "103", "900100\n", "0000103.0", "'0012", " 7 ", "-5", "-5.50", "1e3", ".5", "5.",
           "nan", "", None, "12 3", "9" * 30, "5\n", "A01", " 42 "]
    rows = spark.createDataFrame([(v,) for v in odd], "v string").select("v", T.clean_id("v"), T.canonical_digits("v"), T.pad_cost_center("v"),
                                                                         T.to_amount("v"), T.is_number("v")).collect()
    got = {r[0]: tuple(r)[1:] for r in rows}
    assert got["00001234"] == ("00001234", "1234", "00001234", Decimal(1234), True)
    assert got["900100\n"] == ("900100", "900100\n", "900100", Decimal(900100), True)
    assert got["0000103.0"] == ("0000103", "0000103.0", "0000103", Decimal(103), True)
    assert got["-5.50"] == ("-5.50", "-5.50", "-5.50", Decimal("-5.5"), True)
    assert got["103"] == ("103", "103", "000103", Decimal(103), True)
    assert got["9" * 30] == ("9" * 30, "9" * 30, "9" * 30, None, True)
    assert got[None] == ("", None, "", None, False)
    assert got[" 42 "][3:] == (Decimal(42), True)
