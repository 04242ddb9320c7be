"""Fixed-layout monthly reports: marketing (per employee) and accounting (per cost center).

Each cost pay item goes to at most one of sixteen report amount columns (see
``functions.matching.report_column``); a column takes one item of each employee or center.
Amounts are pivoted over the fixed column list, so the report schema never depends on the
data. Rows are numbered over range slices, so no task sorts a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.functions.matching import report_alias_exact, report_column
from ledgerline.operators.ordering import number_within


def _zero():
    return F.lit(0).cast(config.MONEY)
AMOUNT_COLUMNS = list(config.REPORT_COLUMN_NAMES)


def report_item_matching(costs: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Report column of every distinct cost pay item (null when no alias matches)."""
    distinct = costs.select("pay_item").distinct()
    if items is None:
        return distinct.select("pay_item", report_column(F.col("pay_item")).alias("report_column"))
    return distinct.join(items.select("pay_item", "report_column"), "pay_item")


def column_amounts(rows: DataFrame, keys: list[str], dim: DataFrame | None = None) -> DataFrame:
    """Per keys and report column, the total of one item: an exact alias match first, then by code point.

    The item is chosen among those the employee or center itself has, so files with English and
    Thai labels can share a month. ``rows``: keys, pay_item, amount. ``dim``: the pay-item
    dimension, if already built.
    """
    totals = rows.groupBy(*keys, "pay_item").agg(F.sum("amount").alias("amount"))
    if dim is None:
        tagged = totals.withColumns({"report_column": report_column(F.col("pay_item")),
                                     "report_exact": report_alias_exact(F.col("pay_item"))})
    else:
        tagged = totals.join(dim.select("pay_item", "report_column", "report_exact"), "pay_item")
    first = F.struct(F.when(F.col("report_exact"), 0).otherwise(1), "pay_item")
    return tagged.where(F.col("report_column").isNotNull()).groupBy(*keys, "report_column").agg(
        F.min_by("amount", first).alias("amount"))


def _pivot_amounts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Long (keys, report_column, amount) to one column per report amount, 0 where absent."""
    wide = rows.groupBy(*keys).pivot("report_column", AMOUNT_COLUMNS).agg(F.sum("amount"))
    for c in AMOUNT_COLUMNS:
        wide = wide.withColumn(c, F.coalesce(F.col(c), _zero()).cast(config.MONEY))
    return wide


def number_rows(df: DataFrame, group: str, outer: str, inner: list[str], name: str = "row_no") -> DataFrame:
    """Number rows from 1 per ``group`` ordered by ``outer`` then ``inner``, without sorting a whole group.

    A single ``outer`` value (one cost center) may hold a large share of a month, so the rows
    are numbered over range slices (see ``ordering.number_within``).
    """
    return number_within(df, [group], [outer, *inner], name)


def marketing_report(costs: DataFrame, first_attrs: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Front-office employees of each month with sixteen pay amounts, numbered by cost center then id."""
    kept = first_attrs.where(F.lower(T.strip("employee_type")).isin(*config.MARKETING_EMPLOYEE_TYPES))
    keys = ["month_key", "employee_id"]
    own = costs.join(kept.select(*keys), keys, "left_semi").select(*keys, "pay_item", "amount")
    wide = _pivot_amounts(column_amounts(own, keys, dim), keys)
    rows = kept.join(wide, ["month_key", "employee_id"], "left")
    for c in AMOUNT_COLUMNS:
        rows = rows.withColumn(c, F.coalesce(F.col(c), _zero()))
    rows = number_rows(rows, "month_key", "cost_center", ["employee_id"])
    return rows.select("month_key", "row_no", "employee_id", "employee_name", "department", "cost_center",
                       "employee_type", "front_back", F.lit("").alias("remark"), F.lit(1).alias("count_flag"),
                       *AMOUNT_COLUMNS)


def accounting_report(cc_summary: DataFrame, front_back: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """One numbered row per summary cost center with department text, front/back type and sixteen amounts."""
    keys = ["month_key", "cost_center"]
    items = cc_summary.where(F.col("pay_item").isNotNull()).select(*keys, "pay_item", F.col("item_total").alias("amount"))
    amounts = column_amounts(items.where("amount != 0"), keys, dim).where("report_column != 'salary'")
    centers = cc_summary.groupBy("month_key", "cost_center").agg(
        F.first("department").alias("dept"), F.first("direct_payroll_cost").alias("salary_total"))
    wide = _pivot_amounts(amounts, ["month_key", "cost_center"]).drop("salary")
    rows = (centers.join(wide, ["month_key", "cost_center"], "left")
            .join(front_back, ["month_key", "cost_center"], "left"))
    rank = F.row_number().over(Window.partitionBy("month_key").orderBy("cost_center"))
    rows = rows.withColumn("row_no", rank.cast("bigint"))
    return rows.select(
        "month_key", "row_no", "cost_center", "dept", F.coalesce("front_back", F.lit("")).alias("center_type"),
        F.col("salary_total").cast(config.MONEY).alias("salary"),
        *[F.coalesce(F.col(c), _zero()).alias(c) for c in AMOUNT_COLUMNS if c != "salary"])


def labelled_marketing_report(report: DataFrame) -> DataFrame:
    """The marketing report under the labels of its published layout (month kept for splitting)."""
    columns = ["employee_id", "row_no", "employee_name", "department", "cost_center", "employee_type", "front_back",
               "remark", "count_flag", *AMOUNT_COLUMNS]
    return report.select("month_key", *[F.col(c).alias(label) for c, label in zip(columns, config.MARKETING_LABELS, strict=True)])


def labelled_accounting_report(report: DataFrame) -> DataFrame:
    """The accounting report under the labels of its published layout (month kept for splitting)."""
    columns = ["row_no", "cost_center", "dept", "center_type", *AMOUNT_COLUMNS]
    return report.select("month_key", *[F.col(c).alias(label) for c, label in zip(columns, config.ACCOUNTING_LABELS, strict=True)])


def labelled_salary_diff(diff: DataFrame) -> DataFrame:
    """Salary differences with the exported Thai labels (month kept for splitting)."""
    cols = ["employee_id", "employee_name", "cost_center", "department", "current_salary", "previous_salary",
            "difference", "change_type"]
    return diff.select("month_key", *[F.col(c).alias(config.THAI_LABELS[c]) for c in cols])


def labelled_cost_center_summary(cc_summary: DataFrame) -> DataFrame:
    """Cost-center summary in long form with Thai labels; item columns keep their own names."""
    return cc_summary.select(
        F.col("month_key").alias(config.THAI_LABELS["month_key"]),
        F.col("cost_center").alias(config.THAI_LABELS["cost_center"]),
        F.col("department").alias(config.THAI_LABELS["department"]),
        F.col("employee_count").alias(config.THAI_LABELS["employee_count"]),
        F.col("direct_payroll_cost").alias(config.THAI_LABELS["direct_payroll_cost"]),
        F.col("total_allocated_amount"),
        F.col("pay_item"), F.col("item_total"))


def labelled_employee_detail(detail: DataFrame) -> DataFrame:
    """Employee detail with Thai labels; each item is labelled with the expense prefix."""
    return detail.select(
        F.col("month_key").alias(config.THAI_LABELS["month_key"]),
        F.col("employee_id").alias(config.THAI_LABELS["employee_id"]),
        F.col("employee_name").alias(config.THAI_LABELS["employee_name"]),
        F.col("department").alias(config.THAI_LABELS["department"]),
        F.col("cost_center").alias(config.THAI_LABELS["cost_center"]),
        F.concat(F.lit(config.EMPLOYEE_ITEM_LABEL_PREFIX), F.col("pay_item")).alias("item_label"),
        "item_rank", "item_total")
