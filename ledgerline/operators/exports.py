"""Monthly summaries as wide tables under the report's Thai labels.

Every month has its own pay items, so its tables have their own columns. Columns are worked out per
month from sums; the tables themselves are written as CSV text by one job for all months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.operators.summaries import cost_center_totals

CENTERS, EMPLOYEES = "cost_center_summary", "employee_detail"
CENTER_COLUMNS = ("month_key", "cost_center", "department", "employee_count", "direct_payroll_cost")
EMPLOYEE_COLUMNS = ("month_key", "employee_id", "employee_name", "department", "cost_center")
TABLE = ["month_key", "dataset"]
ROWS_PER_FILE = 50_000


def _unused(label: Column, used: Column) -> Column:
    """The label, or the first of 'label (2)', 'label (3)' and so on that isn't used yet."""
    numbered = F.transform(F.sequence(F.lit(2), F.size(used) + 2), lambda n: F.concat(label, F.lit(" ("), n.cast("string"), F.lit(")")))
    free = F.filter(numbered, lambda x: ~F.array_contains(used, x))
    return F.when(F.array_contains(used, label), F.get(free, F.lit(0))).otherwise(label)


def _columns(rows: DataFrame, dataset: str, fixed: tuple, summed: tuple, items: DataFrame, prefix: str) -> DataFrame:
    """Columns of one table per month: the fixed ones, then the month's items in their order."""
    money = lambda c: c.cast(config.MONEY)
    months = rows.groupBy("month_key").agg(F.count("*").alias("row_count"), *[F.sum(c).alias(c) for c in summed])
    first = F.array(*[F.struct(F.lit(config.THAI_LABELS[c]).alias("label"), F.lit(None).cast("string").alias("pay_item"),
                               money(F.col(c) if c in summed else F.lit(None)).alias("total")) for c in fixed])
    ordered = items.groupBy("month_key").agg(F.array_sort(F.collect_list(
        F.struct("item_rank", "pay_item", money(F.col("total")).alias("total")))).alias("items"))
    rest = F.transform(F.coalesce("items", F.array().cast(ordered.schema["items"].dataType)), lambda i: F.struct(
        F.concat(F.lit(prefix), i.pay_item).alias("label"), i.pay_item.alias("pay_item"), i.total.alias("total")))
    listed = months.join(ordered, "month_key", "left").select(
        "month_key", F.lit(dataset).alias("dataset"), "row_count", F.concat(first, rest).alias("columns"))
    labels = F.aggregate("columns", F.array().cast("array<string>"),
                         lambda used, c: F.concat(used, F.array(_unused(c.label, used))))
    return listed.withColumn("labels", labels)


def labelled_columns(cc_summary: DataFrame, summary: DataFrame, costs: DataFrame, order: DataFrame) -> DataFrame:
    """Per month and table: its row count, labels, and columns with the item they hold and their total."""
    center_items = cc_summary.where(F.col("pay_item").isNotNull()).groupBy("month_key", "pay_item").agg(
        F.sum("item_total").alias("total"))
    # An employee whose name or center differs within a month has several rows, each with the id's total.
    times = summary.groupBy("month_key", "employee_id").agg(F.count("*").alias("times"))
    employee_items = costs.groupBy("month_key", "employee_id", "pay_item").agg(F.sum("amount").alias("amount")).join(
        times, ["month_key", "employee_id"]).groupBy("month_key", "pay_item").agg(
        F.sum(F.col("amount") * F.col("times")).alias("total"))
    ranks = order.select("pay_item", "item_rank")
    return _columns(cost_center_totals(cc_summary), CENTERS, CENTER_COLUMNS, CENTER_COLUMNS[3:],
                    center_items.join(ranks, "pay_item"), "").unionByName(
        _columns(summary, EMPLOYEES, EMPLOYEE_COLUMNS, (), employee_items.join(ranks, "pay_item"),
                 config.EMPLOYEE_ITEM_LABEL_PREFIX))


def column_totals(tables: DataFrame) -> DataFrame:
    """One row per column of every table."""
    return tables.select(*TABLE, "row_count", "labels", F.posexplode("columns").alias("pos", "column")).select(
        *TABLE, (F.col("pos") + 1).alias("column_no"), F.get("labels", F.col("pos")).alias("label"), "row_count",
        "column.total")


def _csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.concat(
        F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))), ",")


def labelled_files(tables: DataFrame, cc_summary: DataFrame, summary: DataFrame, costs: DataFrame) -> DataFrame:
    """The tables as CSV texts of some 50,000 rows, each under its header: month_key, dataset, part and value."""
    def totals(rows: DataFrame, keys: list[str], amount: str) -> DataFrame:
        sums = rows.where(F.col("pay_item").isNotNull()).groupBy(*keys, "pay_item").agg(F.sum(amount).cast(config.MONEY).alias("total"))
        return sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("pay_item", "total"))).alias("totals"))

    def rows_of(rows: DataFrame, dataset: str, fixed: tuple, keys: list[str], items: DataFrame) -> DataFrame:
        return rows.join(items, keys, "left").select(
            "month_key", F.lit(dataset).alias("dataset"), "totals", F.array(*[F.col(c).cast("string") for c in fixed]).alias("fixed"))

    center, employee = ["month_key", "cost_center"], ["month_key", "employee_id"]
    rows = rows_of(cost_center_totals(cc_summary), CENTERS, CENTER_COLUMNS, center, totals(cc_summary, center, "item_total")).unionByName(
        rows_of(summary, EMPLOYEES, EMPLOYEE_COLUMNS, employee, totals(costs, employee, "amount")))
    items = F.filter(F.col("columns.pay_item"), lambda item: item.isNotNull())
    # Two rows a calendar month, so the broadcast stays small at any size of the payroll.
    heads = F.broadcast(tables.select(*TABLE, "row_count", items.alias("items"), _csv_line(F.col("labels")).alias("head")))
    amounts = F.transform("items", lambda item: F.coalesce(F.try_element_at("totals", item), F.lit(0).cast(config.MONEY)).cast("string"))
    part = F.pmod(F.xxhash64("fixed"), F.ceil(F.col("row_count") / ROWS_PER_FILE)).cast("int")
    lines = rows.join(heads, TABLE).select(*TABLE, part.alias("part"), "head", _csv_line(F.concat("fixed", amounts)).alias("line"))
    return lines.groupBy(*TABLE, "part").agg(F.concat_ws(
        "\n", F.first("head"), F.array_sort(F.collect_list("line"))).alias("value"))
