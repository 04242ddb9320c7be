"""Business rules shared by every job: keyword lists, aliases, tolerances and labels.

The lists are the payroll and allocation conventions the jobs recognise. They are
kept together, in priority order, so that a team can review or extend them in one
place. Matching is case-insensitive unless a comment says otherwise.
"""

from __future__ import annotations

from decimal import Decimal


# Values that mean "no value" once an id has been cleaned (compared exactly).
NULL_ID_SPELLINGS = ("nan", "NaN", "None", "NONE", "null", "NULL", "<NA>")

# Lower-cased spellings that make an id or cost center invalid.
INVALID_KEY_SPELLINGS = ("", "nan", "<na>", "none", "null")

# Payroll file columns: the id column is a label exactly "Code", else the first of these.
PAYROLL_ID_EXACT = "Code"
PAYROLL_ID_KEYWORDS = ("employee_id", "emp_id", "code", "รหัสพนักงาน", "รหัส")
PAYROLL_NAME_KEYWORDS = ("employee_name", "name", "ชื่อพนักงาน", "ชื่อ")

# Header-row detection on mapping sheets.
HEADER_ID_KEYWORDS = ("employee_id", "emp_id", "employee code", "personnel", "รหัสพนักงาน", "รหัส")
HEADER_NAME_KEYWORDS = ("name", "ชื่อ")
HEADER_DEPARTMENT_KEYWORDS = ("department", "แผนก", "dept")
HEADER_COST_CENTER_KEYWORDS = ("cost center", "cost_center", "ศูนย์ต้นทุน")
HEADER_COST_CENTER_EXACT = "cc"
HEADER_SCAN_ROWS = 20
HEADER_MIN_SCORE = 3

# Column roles of a mapping sheet, each list in priority order.
MASTER_ID_EXACT = "Code"
MASTER_ROLE_KEYWORDS = {
    "id": ("employee_id", "emp_id", "employee code", "personnel", "staff id", "code", "no.", "no",
           "รหัสพนักงาน", "รหัส"),
    "name": ("employee_name", "emp_name", "name", "ชื่อพนักงาน", "ชื่อ"),
    "department": ("department", "dept", "ฝ่าย", "แผนก"),
    "cost_center": ("cost_center", "cost center", "costcenter", "cc", "ศูนย์ต้นทุน"),
    "type": ("employee_type", "emp_type", "type", "ประเภทพนักงาน"),
    "front_back": ("front_back", "front/back", "front", "back"),
}
MASTER_ROLES = ("id", "name", "department", "cost_center", "type", "front_back")

# Id-column inference for sheets without an id header.
ID_INFERENCE_PATTERN = r"^[A-Za-z0-9\-_]+$"
ID_INFERENCE_DISTINCT_WEIGHT = 0.6
ID_INFERENCE_PATTERN_WEIGHT = 0.4
ID_INFERENCE_MIN_SCORE = 0.55

# Mapping-sheet choice by layout: keywords scored on the first row.
LAYOUT_SCORE_KEYWORDS = ("code", "employee", "name", "department", "dept", "cost center", "cost_center",
                         "costcenter", "type", "front/back", "front", "back")
LAYOUT_MIN_SCORE = 4

# Salary-like pay items (also used for the salary column of a mapping sheet).
SALARY_KEYWORDS = ("เงินเดือน", "salary", "wage", "basic")

# Mapping-sheet total: labels with any of these are not money columns.
SHEET_TOTAL_EXCLUDED = ("employee", "emp_", "code", "no", "name", "department", "dept", "cost", "center",
                        "type", "front", "back", "remark", "source")

# A pay item whose normalised name contains one of these is not a cost.
NON_COST_TOKENS = ("no.", "no", "ลำดับ", "count", "code", "รหัส", "costcenter", "center", "department", "dept",
                   "type", "front/back", "front", "back", "remark")

# Pay items excluded from the cost-center item totals (exact match; the first ignoring case).
SUMMARY_EXCLUDED_ITEM_CI = "salary"
SUMMARY_EXCLUDED_ITEM_EXACT = "เงินเดือน"

# Display order of pay items: alias groups matched on the normalised name, in order.
PAY_ITEM_GROUPS = (
    ("เงินเดือน", "salary"),
    ("โบนัส", "bonus"),
    ("ชดเชย+บอกกล่าว",),
    ("วันหยุดคงเหลือ",),
    ("ตกเบิก/ปรับย้อน", "ตกเบิก", "ปรับย้อน", "incentive", "adjust"),
    ("ค่าล่วงเวลา", "ot"),
    ("เงินช่วยเหลือ", "allowance", "all"),
    ("ค่าโทรศัพท์", "tel"),
    ("ค่าครองชีพ",),
    ("ประกันกลุ่มflexpoint(tax)", "flexpoint"),
    ("ค่าตำแหน่ง",),
    ("ค่าพาหนะ", "carallowance", "car"),
    ("ประกันสังคมลูกจ้าง", "soc.", "soc"),
    ("ประกันสังคมนายจ้าง",),
    ("เงินสะสมกองทุนพนักงาน", "pfพนง.", "pfพนง"),
    ("เงินสมทบกองทุนบริษัท", "pfบริษัท"),
    ("esp",),
    ("กยศ",),
    ("บังคับคดี",),
)

# The sixteen report amount columns, in output order, with their aliases.
REPORT_COLUMNS = (
    ("salary", ("salary", "เงินเดือน")),
    ("bonus", ("bonus", "โบนัส")),
    ("incentive", ("incentive",)),
    ("severance", ("ชดเชย+บอกกล่าว",)),
    ("unused_leave", ("วันหยุดคงเหลือ",)),
    ("ot", ("ot", "ค่าล่วงเวลา")),
    ("allowance", ("allowance", "เงินช่วยเหลือ", "all")),
    ("car_allowance", ("car allowance", "car", "ค่าพาหนะ")),
    ("cost_of_living", ("ค่าครองชีพ",)),
    ("group_insurance", ("flex point", "ประกันกลุ่ม")),
    ("position_allowance", ("ค่าตำแหน่ง",)),
    ("tel", ("tel", "ค่าโทรศัพท์")),
    ("soc", ("soc", "ประกันสังคมลูกจ้าง")),
    ("pf_employee", ("pf พนง", "เงินสะสมกองทุนพนักงาน")),
    ("pf_company", ("pf บริษัท", "เงินสมทบกองทุนบริษัท")),
    ("accrued_bonus", ("accrued bonus",)),
)
REPORT_COLUMN_NAMES = tuple(name for name, _ in REPORT_COLUMNS)

# Report labels of the published layouts, in output order.
MARKETING_LABELS = ("Code", "No.", "Name", "Department", "Cost Center", "Type", "Front/Back", "Remark", "COUNT",
                    "Salary", "Bonus", "Incentive", "ชดเชย+บอกกล่าว", "วันหยุดคงเหลือ", "OT", "Allowance",
                    "Car Allowance ", "ค่าครองชีพ", "ประกันกลุ่ม Flex Point (Tax)", "ค่าตำแหน่ง", "Tel", "Soc.",
                    "PF พนง.", "PF บริษัท", "Accrued Bonus")
ACCOUNTING_LABELS = ("No.", "Center", "Dept.", "Type", "Salary", "Bonus", "Incentive", "ชดเชย+บอกกล่าว",
                     "วันหยุดคงเหลือ", "OT", "ALL", "Car", "ค่าครองชีพ", "ประกันกลุ่ม Flex Point (Tax)", "ค่าตำแหน่ง",
                     "Tel", "Soc.", "PF พนง.", "PF บริษัท", "Accrued Bonus")

# Employee types that appear on the marketing report (trimmed, lower-cased).
MARKETING_EMPLOYEE_TYPES = ("f-fix 1", "f-inc")

# Thai labels of exported summaries.
THAI_LABELS = {
    "month_key": "เดือน",
    "employee_id": "รหัสพนักงาน",
    "employee_name": "ชื่อพนักงาน",
    "department": "แผนก",
    "cost_center": "Cost Center",
    "direct_payroll_cost": "เงินเดือน",
    "employee_count": "จำนวนพนักงาน",
    "current_salary": "เงินเดือนเดือนปัจจุบัน",
    "previous_salary": "เงินเดือนเดือนก่อน",
    "difference": "ผลต่าง",
    "change_type": "สถานะ",
}
EMPLOYEE_ITEM_LABEL_PREFIX = "รายการค่าใช้จ่าย: "

# Allocation sheets: labels given to missing vendor and expense text.
UNKNOWN_VENDOR = "Unknown Vendor"
UNKNOWN_EXPENSE = "Unknown Expense"

# Label of payroll rows without a master match in the cost summaries.
UNMAPPED = "Unmapped"
UNKNOWN_DEPARTMENT = "Unknown"

# Money compares within this tolerance.
TOLERANCE = Decimal("0.01")

# Cost centers are zero-padded to this width when they are all digits.
COST_CENTER_WIDTH = 6

# Offset from the Gregorian to the Thai Buddhist year, used by mapping sheet names.
BUDDHIST_YEAR_OFFSET = 543

# Upload file-name rules: allocation workbooks name "allocat" and a 20dd year.
ALLOCATION_NAME_TOKEN = "allocat"

MONEY = "decimal(20,4)"


# One sentence per reconciliation check, shown beside its result.
CHECK_DESCRIPTIONS = {
    "payroll_total_vs_payroll_summary":
        "Payroll total equals the sum of the per-employee payroll totals.",
    "allocation_total_vs_cost_center_total":
        "Allocation total equals the sum of the per-cost-center allocation totals.",
    "payroll_mapped_to_cost_center":
        "Payroll total compared with the part whose employee is found in the employee master.",
    "duplicate_employee_name":
        "Employee rows whose name is shared with another employee id.",
    "duplicate_employee_code":
        "Employee rows whose id appears with more than one name.",
    "payroll_employee_total_vs_cost_center_total":
        "Total of all cost rows compared with the total cost of the cost-center summary.",
    "cost_center_set_match":
        "Cost centers of the summary compared with those of allocation and master.",
    "current_salary_total_vs_previous_month_salary":
        "Salary total compared with the previous calendar month's salary total.",
    "previous_month_file_parse_error":
        "A previous-month payroll file could not be read, so salaries were not compared.",
}
