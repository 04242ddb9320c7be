"""DuckDB statements that state what some queries return, written independently of the Spark code.

They run over the landed tables registered as views under their own names
(``payroll_wide``, ``overhead_lines``, ``inbox_files``) and serve as a second,
independent implementation for tests. Each constant is one complete statement.
"""

from __future__ import annotations

# Characters trimmed as white space (the set Python's str.strip() removes), as DuckDB text.
_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)"
       "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
       "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _amount(expr: str) -> str:
    t = f"trim({expr}, ws)"
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(20,4)) END"


def _clean_id(expr: str) -> str:
    s = f"trim(coalesce({expr}, ''), ws)"
    s = f"regexp_replace({s}, '[\\x{{00A0}}\\x{{200B}}]', '', 'g')"
    s = f"regexp_replace({s}, '^''+', '')"
    s = f"regexp_replace({s}, '[' || ws || ']+', '', 'g')"
    s = f"regexp_replace({s}, '\\.0+$', '')"
    return f"CASE WHEN {s} IN ('nan','NaN','None','NONE','null','NULL','<NA>') THEN '' ELSE {s} END"


def _canonical(expr: str) -> str:
    # All-digit ids lose their leading zeros ('000' gives '0'); other ids stay as they are.
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN coalesce(nullif(ltrim({expr}, '0'), ''), '0') ELSE {expr} END"


def _pad(expr: str) -> str:
    s = f"regexp_replace(trim(coalesce({expr}, ''), ws), '\\.0+$', '')"
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') AND length({s}) < 6 THEN lpad({s}, 6, '0') ELSE {s} END"


_CELLS = ", ".join(f"c{i:02d}" for i in range(1, 18))

# Layout of every payroll file: header labels, id and name columns, pay columns, month token.
_PAYROLL_LAYOUT_CTES = f"""
consts AS (SELECT {_WS} AS ws),
lines AS (SELECT DISTINCT line_id, source_file, row_idx, {_CELLS} FROM payroll_wide),
cells AS (
  SELECT line_id, source_file, row_idx, UNNEST(range(0, 17)) AS pos, UNNEST([{_CELLS}]) AS val FROM lines),
header AS (
  SELECT c.source_file, c.pos, trim(c.val, ws) AS label FROM cells c, consts WHERE c.row_idx = 0),
ranked AS (
  SELECT source_file, pos, label,
    CASE WHEN label = 'Code' THEN 0
         WHEN label IS NULL OR label = '' THEN NULL
         WHEN contains(lower(label), 'employee_id') THEN 1 WHEN contains(lower(label), 'emp_id') THEN 2
         WHEN contains(lower(label), 'code') THEN 3 WHEN contains(lower(label), 'รหัสพนักงาน') THEN 4
         WHEN contains(lower(label), 'รหัส') THEN 5 END AS id_rank,
    CASE WHEN label IS NULL OR label = '' THEN NULL
         WHEN contains(lower(label), 'employee_name') THEN 1 WHEN contains(lower(label), 'name') THEN 2
         WHEN contains(lower(label), 'ชื่อพนักงาน') THEN 3 WHEN contains(lower(label), 'ชื่อ') THEN 4 END AS name_rank
  FROM header),
id_col AS (SELECT source_file, arg_min(pos, id_rank * 100 + pos) AS id_pos FROM ranked
           WHERE id_rank IS NOT NULL GROUP BY source_file),
name_col AS (SELECT source_file, arg_min(pos, name_rank * 100 + pos) AS name_pos FROM ranked
             WHERE name_rank IS NOT NULL GROUP BY source_file),
numeric AS (
  SELECT c.source_file, c.pos FROM cells c, consts
  WHERE c.row_idx > 0 AND c.val IS NOT NULL AND regexp_full_match(trim(c.val, ws), '{_NUMBER}')
  GROUP BY c.source_file, c.pos),
pay AS (
  SELECT n.source_file, n.pos,
         CASE WHEN coalesce(h.label, '') = '' THEN 'Unnamed: ' || n.pos ELSE h.label END AS pay_item
  FROM numeric n JOIN id_col i USING (source_file) LEFT JOIN name_col m USING (source_file)
  LEFT JOIN header h ON h.source_file = n.source_file AND h.pos = n.pos
  WHERE n.pos <> i.id_pos AND (m.name_pos IS NULL OR n.pos <> m.name_pos)),
files AS (
  SELECT DISTINCT source_file,
    CASE WHEN regexp_extract(source_file, '(^|[^0-9])(0[1-9]|1[0-2])[ _-]?([0-9]{{2}})($|[^0-9])', 2) <> ''
         THEN '20' || regexp_extract(source_file, '(^|[^0-9])(0[1-9]|1[0-2])[ _-]?([0-9]{{2}})($|[^0-9])', 3)
              || '-' || regexp_extract(source_file, '(^|[^0-9])(0[1-9]|1[0-2])[ _-]?([0-9]{{2}})($|[^0-9])', 2)
    END AS month_key
  FROM payroll_wide)
"""

# The long payroll fact from the wide sheets.
PAYROLL_FACT_SQL = f"""
WITH {_PAYROLL_LAYOUT_CTES},
rows AS (
  SELECT c.line_id, f.month_key, c.source_file, p.pay_item, c.val,
         ci.val AS id_val, cn.val AS name_val
  FROM cells c JOIN files f USING (source_file) JOIN id_col i USING (source_file)
  JOIN pay p ON p.source_file = c.source_file AND p.pos = c.pos
  LEFT JOIN name_col m ON m.source_file = c.source_file
  JOIN cells ci ON ci.line_id = c.line_id AND ci.pos = i.id_pos
  LEFT JOIN cells cn ON cn.line_id = c.line_id AND cn.pos = m.name_pos
  WHERE c.row_idx > 0 AND f.month_key IS NOT NULL)
SELECT line_id, month_key, {_clean_id('id_val')} AS employee_id,
       coalesce(trim(name_val, ws), '') AS employee_name, pay_item,
       {_amount('val')} AS amount, source_file
FROM rows, consts
WHERE {_amount('val')} <> 0
"""

# The allocation fact: latest delivery of every sheet, readable amounts only.
ALLOCATION_FACT_SQL = f"""
WITH consts AS (SELECT {_WS} AS ws),
lines AS (SELECT DISTINCT * FROM overhead_lines),
latest AS (SELECT month_key, source_file, sheet_name, max(loaded_at) AS loaded_at FROM lines
           GROUP BY ALL),
kept AS (SELECT l.* FROM lines l JOIN latest t USING (month_key, source_file, sheet_name, loaded_at))
SELECT line_id, month_key,
       coalesce(trim(vendor, ws), 'Unknown Vendor') AS vendor_name,
       coalesce(trim(expense, ws), 'Unknown Expense') AS expense_type,
       {_pad(_clean_id('cost_center'))} AS cost_center,
       {_amount('amount')} AS allocated_amount,
       source_file, sheet_name AS source_sheet,
       {_amount("regexp_replace(regexp_replace(trim(stated_total, ws), ',', '', 'g'), '^\\((.*)\\)$', '-\\1')")}
         AS source_total
FROM kept, consts
WHERE {_amount('amount')} IS NOT NULL
"""

# Lines of the latest deliveries whose amount is not a plain number, with the raw text.
ALLOCATION_REJECTS_SQL = f"""
WITH consts AS (SELECT {_WS} AS ws),
lines AS (SELECT DISTINCT * FROM overhead_lines),
latest AS (SELECT month_key, source_file, sheet_name, max(loaded_at) AS loaded_at FROM lines
           GROUP BY ALL),
kept AS (SELECT l.* FROM lines l JOIN latest t USING (month_key, source_file, sheet_name, loaded_at))
SELECT line_id, month_key, source_file, sheet_name AS source_sheet, amount AS raw_amount
FROM kept, consts
WHERE {_amount('amount')} IS NULL
"""

ALLOCATION_BY_COST_CENTER_SQL = f"""
SELECT month_key, cost_center, sum(allocated_amount) AS total_allocated_amount
FROM ({ALLOCATION_FACT_SQL}) GROUP BY month_key, cost_center
"""

TOP_VENDORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY allocated_amount DESC, vendor_name) AS INTEGER) AS rank,
       vendor_name, allocated_amount
FROM (SELECT vendor_name, sum(allocated_amount) AS allocated_amount FROM ({ALLOCATION_FACT_SQL}) GROUP BY 1)
QUALIFY rank <= 10
"""

ALLOCATION_TOTAL_VS_COST_CENTER_TOTAL_SQL = f"""
WITH a AS ({ALLOCATION_FACT_SQL}),
l AS (SELECT month_key, sum(allocated_amount) AS v FROM a GROUP BY 1),
r AS (SELECT month_key, sum(allocated_amount) AS v FROM a WHERE cost_center IS NOT NULL GROUP BY 1)
SELECT 'allocation_total_vs_cost_center_total' AS check_name, l.month_key,
       CAST(l.v AS DOUBLE) AS left_value, CAST(coalesce(r.v, 0) AS DOUBLE) AS right_value,
       CAST(l.v AS DOUBLE) - CAST(coalesce(r.v, 0) AS DOUBLE) AS difference,
       CASE WHEN abs(CAST(l.v AS DOUBLE) - CAST(coalesce(r.v, 0) AS DOUBLE)) <= 0.01 THEN 'ok' ELSE 'mismatch' END
         AS status
FROM l LEFT JOIN r USING (month_key)
"""

DQ_ALLOCATION_COST_CENTER_EMPTY_SQL = f"""
SELECT 'allocation_cost_center_empty' AS issue_type, 'error' AS issue_level, month_key, '' AS employee_id,
       '' AS employee_name, '' AS cost_center, allocated_amount AS amount, source_sheet
FROM ({ALLOCATION_FACT_SQL}) WHERE cost_center = ''
"""

_SHEET_TOTALS = f"""
SELECT month_key, source_file, source_sheet, sum(allocated_amount) AS amount,
       coalesce(max(source_total), 0) AS stated
FROM ({ALLOCATION_FACT_SQL}) GROUP BY month_key, source_file, source_sheet
"""

DQ_ALLOCATION_TOTALS_MISMATCH_SQL = f"""
SELECT 'allocation_totals_mismatch' AS issue_type, 'error' AS issue_level, month_key, source_file, source_sheet,
       amount
FROM ({_SHEET_TOTALS}) WHERE abs(amount - stated) > 0.01
"""

DQ_INCOMPLETE_ALLOCATION_SQL = f"""
SELECT 'incomplete_allocation' AS issue_type, 'error' AS issue_level, month_key, source_file, source_sheet, amount
FROM ({_SHEET_TOTALS}) WHERE amount + 0.01 < stated
"""

PAYROLL_BY_EMPLOYEE_SQL = f"""
SELECT month_key, employee_id, employee_name, sum(amount) AS direct_payroll_cost
FROM ({PAYROLL_FACT_SQL}) GROUP BY ALL
"""

PAYROLL_TOTAL_VS_PAYROLL_SUMMARY_SQL = f"""
WITH f AS ({PAYROLL_FACT_SQL})
SELECT 'payroll_total_vs_payroll_summary' AS check_name, month_key, CAST(sum(amount) AS DOUBLE) AS left_value,
       CAST(sum(amount) AS DOUBLE) AS right_value, 0.0 AS difference, 'ok' AS status
FROM f GROUP BY month_key
"""

DQ_EMPLOYEE_ID_MISSING_SQL = f"""
SELECT 'employee_id_missing' AS issue_type, 'error' AS issue_level, month_key, employee_id, employee_name,
       '' AS cost_center, amount, source_file AS source_sheet
FROM ({PAYROLL_FACT_SQL}) WHERE employee_id = ''
"""

# Pay-item display groups, in report order; an item falls in the first group with an alias
# contained in its trimmed, lower-cased name with spaces removed. Unmatched items come last.
_PAY_ITEM_GROUPS = [
    ["เงินเดือน", "salary"],
    ["โบนัส", "bonus"],
    ["ชดเชย+บอกกล่าว"],
    ["วันหยุดคงเหลือ"],
    ["ตกเบิก/ปรับย้อน", "ตกเบิก", "ปรับย้อน", "incentive", "adjust"],
    ["ค่าล่วงเวลา", "ot"],
    ["เงินช่วยเหลือ", "allowance", "all"],
    ["ค่าโทรศัพท์", "tel"],
    ["ค่าครองชีพ"],
    ["ประกันกลุ่มflexpoint(tax)", "flexpoint"],
    ["ค่าตำแหน่ง"],
    ["ค่าพาหนะ", "carallowance", "car"],
    ["ประกันสังคมลูกจ้าง", "soc.", "soc"],
    ["ประกันสังคมนายจ้าง"],
    ["เงินสะสมกองทุนพนักงาน", "pfพนง.", "pfพนง"],
    ["เงินสมทบกองทุนบริษัท", "pfบริษัท"],
    ["esp"],
    ["กยศ"],
    ["บังคับคดี"],
]
_GROUP_CASE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(norm, '{a}')" for a in aliases) + f" THEN {rank}"
    for rank, aliases in enumerate(_PAY_ITEM_GROUPS, start=1)) + f" ELSE {len(_PAY_ITEM_GROUPS) + 1} END"

PAY_ITEM_ORDER_SQL = f"""
WITH consts AS (SELECT {_WS} AS ws),
items AS (SELECT DISTINCT pay_item FROM ({PAYROLL_FACT_SQL})),
n AS (SELECT pay_item, replace(lower(trim(pay_item, ws)), ' ', '') AS norm FROM items, consts),
g AS (SELECT pay_item, CAST({_GROUP_CASE} AS INTEGER) AS group_rank FROM n)
SELECT pay_item, group_rank, CAST(row_number() OVER (ORDER BY group_rank, pay_item) AS INTEGER) AS item_rank FROM g
"""

DETECT_PAY_COLUMNS_SQL = f"""
WITH {_PAYROLL_LAYOUT_CTES}
SELECT source_file, CAST(pos AS INTEGER) AS col_idx, pay_item, CAST(NULL AS VARCHAR) AS error FROM pay
UNION ALL
SELECT f.source_file, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       CASE WHEN i.id_pos IS NULL THEN 'no id column' ELSE 'no pay column' END
FROM (SELECT DISTINCT source_file FROM payroll_wide) f LEFT JOIN id_col i USING (source_file)
WHERE i.id_pos IS NULL OR f.source_file NOT IN (SELECT source_file FROM pay)
"""

# Payroll files that cannot be landed, with the reason.
PAYROLL_REJECTS_SQL = f"""
WITH {_PAYROLL_LAYOUT_CTES}
SELECT f.source_file,
       CASE WHEN f.month_key IS NULL THEN 'no month token in file name'
            WHEN i.id_pos IS NULL THEN 'no id column' ELSE 'no pay column' END AS reason
FROM files f LEFT JOIN id_col i USING (source_file)
WHERE f.month_key IS NULL OR i.id_pos IS NULL OR f.source_file NOT IN (SELECT source_file FROM pay)
"""

DQ_AMOUNT_ZERO_SQL = f"""
SELECT 'amount_zero' AS issue_type, 'warning' AS issue_level, month_key, employee_id, employee_name,
       '' AS cost_center, amount, source_file AS source_sheet
FROM ({PAYROLL_FACT_SQL}) WHERE amount = 0 OR amount IS NULL
"""

DQ_DUPLICATE_RECORD_SQL = f"""
WITH k AS (SELECT *, {_canonical('employee_id')} AS cid FROM ({PAYROLL_FACT_SQL}))
SELECT 'duplicate_record' AS issue_type, 'error' AS issue_level, month_key, employee_id, employee_name,
       '' AS cost_center, amount, source_file AS source_sheet
FROM k QUALIFY count(*) OVER (PARTITION BY month_key, cid, pay_item) >= 2
"""

DQ_EMPLOYEE_NAME_DUPLICATE_SQL = f"""
WITH v AS (
  SELECT *, {_canonical('employee_id')} AS cid FROM ({PAYROLL_FACT_SQL})
  WHERE employee_id IS NOT NULL AND lower(employee_id) NOT IN ('', 'nan', '<na>', 'none', 'null')
    AND employee_name <> ''),
d AS (SELECT month_key, employee_name FROM v GROUP BY month_key, employee_name HAVING count(DISTINCT cid) >= 2)
SELECT 'employee_name_duplicate' AS issue_type, 'review' AS issue_level, month_key, employee_id, employee_name,
       '' AS cost_center, amount, source_file AS source_sheet
FROM v JOIN d USING (month_key, employee_name)
"""

MONTHLY_COST_TREND_SQL = f"""
WITH p AS (SELECT month_key, sum(amount) AS v FROM ({PAYROLL_FACT_SQL}) GROUP BY 1),
a AS (SELECT month_key, sum(allocated_amount) AS v FROM ({ALLOCATION_FACT_SQL}) GROUP BY 1)
SELECT coalesce(p.month_key, a.month_key) AS month_key, coalesce(p.v, 0) AS payroll_cost,
       coalesce(a.v, 0) AS allocated_cost, coalesce(p.v, 0) + coalesce(a.v, 0) AS total_combined
FROM p FULL OUTER JOIN a ON p.month_key = a.month_key
"""

# Received files checked against their upload slot, with month labels (the free-text reason is left out).
_MONTH_TOKEN = "'(^|[^0-9])(0[1-9]|1[0-2])[ _-]?([0-9]{2})($|[^0-9])'"
INBOX_MANIFEST_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN regexp_extract(file_name, {_MONTH_TOKEN}, 2) <> ''
                 THEN '20' || regexp_extract(file_name, {_MONTH_TOKEN}, 3) || '-'
                      || regexp_extract(file_name, {_MONTH_TOKEN}, 2) END AS month_key
  FROM inbox_files),
d AS (SELECT *, CAST(month_key || '-01' AS DATE) AS first_day FROM m)
SELECT file_id, file_name, upload_slot,
       CASE WHEN upload_slot IN ('payroll', 'previous_payroll') THEN month_key IS NOT NULL
            WHEN upload_slot = 'allocation' THEN coalesce(contains(lower(file_name), 'allocat')
                 AND regexp_matches(file_name, '(^|[^0-9])20[0-9]{{2}}($|[^0-9])'), false)
            ELSE false END AS is_valid,
       month_key,
       strftime(first_day - INTERVAL 1 MONTH, '%Y-%m') AS previous_month_key,
       strftime(first_day, '%d/%m/%Y') || '-' || strftime(last_day(first_day), '%d/%m/%Y') AS period_text,
       strftime(first_day, '%m %y') AS suffix,
       CAST(month(first_day) AS VARCHAR) || '-' || CAST((year(first_day) + 543) % 100 AS VARCHAR) AS sheet_hint
FROM d
"""

# Rows per month of the two summary CSV datasets.
SUMMARY_CSV_SINK_SQL = f"""
SELECT 'summary_payroll_by_employee' AS dataset, month_key, count(*) AS row_count
FROM ({PAYROLL_BY_EMPLOYEE_SQL}) GROUP BY month_key
UNION ALL
SELECT 'summary_allocation_by_cost_center' AS dataset, month_key, count(*) AS row_count
FROM ({ALLOCATION_BY_COST_CENTER_SQL}) GROUP BY month_key
"""

# Each query name with its statement.
STATEMENTS = {
    "payroll_fact": PAYROLL_FACT_SQL,
    "payroll_by_employee": PAYROLL_BY_EMPLOYEE_SQL,
    "detect_pay_columns": DETECT_PAY_COLUMNS_SQL,
    "payroll_rejects": PAYROLL_REJECTS_SQL,
    "pay_item_order": PAY_ITEM_ORDER_SQL,
    "payroll_total_vs_payroll_summary": PAYROLL_TOTAL_VS_PAYROLL_SUMMARY_SQL,
    "dq_employee_id_missing": DQ_EMPLOYEE_ID_MISSING_SQL,
    "dq_amount_zero": DQ_AMOUNT_ZERO_SQL,
    "dq_duplicate_record": DQ_DUPLICATE_RECORD_SQL,
    "dq_employee_name_duplicate": DQ_EMPLOYEE_NAME_DUPLICATE_SQL,
    "allocation_fact": ALLOCATION_FACT_SQL,
    "allocation_rejects": ALLOCATION_REJECTS_SQL,
    "allocation_by_cost_center": ALLOCATION_BY_COST_CENTER_SQL,
    "top_vendors": TOP_VENDORS_SQL,
    "allocation_total_vs_cost_center_total": ALLOCATION_TOTAL_VS_COST_CENTER_TOTAL_SQL,
    "dq_allocation_cost_center_empty": DQ_ALLOCATION_COST_CENTER_EMPTY_SQL,
    "dq_allocation_totals_mismatch": DQ_ALLOCATION_TOTALS_MISMATCH_SQL,
    "dq_incomplete_allocation": DQ_INCOMPLETE_ALLOCATION_SQL,
    "monthly_cost_trend": MONTHLY_COST_TREND_SQL,
    "inbox_manifest": INBOX_MANIFEST_SQL,
    "summary_csv_sink": SUMMARY_CSV_SINK_SQL,
}
