"""Summaries of the cost model: per cost center, per employee, per month and overall.

Pay-item pivots are returned in long form (one row per item); widening them is a
presentation step done only on aggregated rows. Top-k lists use a row-number filter
that Spark evaluates as a per-partition group limit before the shuffle, so only k
rows per group and partition ever move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.functions.matching import pay_item_group_rank

MONEY = config.MONEY


def _zero():
    return F.lit(0).cast(config.MONEY)


def payroll_by_employee(fact: DataFrame) -> DataFrame:
    """All pay items per month, employee id as spelled and name, as direct_payroll_cost."""
    return fact.groupBy("month_key", "employee_id", "employee_name").agg(
        F.sum("amount").alias("direct_payroll_cost"))


def valid_cc(c="cost_center"):
    return T.is_valid_key(c)


def salary_by_cost_center(costs: DataFrame) -> DataFrame:
    """Salary per month and valid cost center; months without salary items sum all cost rows."""
    rows = costs.where(valid_cc())
    per_cc = rows.groupBy("month_key", "cost_center").agg(
        F.sum(F.when(F.col("is_salary"), F.col("amount")).otherwise(_zero())).alias("_salary"),
        F.sum("amount").alias("_all"),
        F.max(F.col("is_salary").cast("int")).alias("_has_salary"))
    month = per_cc.groupBy("month_key").agg(F.max("_has_salary").alias("_month_salary"))
    return per_cc.join(month, "month_key").select(
        "month_key", "cost_center",
        F.when(F.col("_month_salary") == 1, F.col("_salary")).otherwise(F.col("_all")).alias("salary"))


def headcount_by_cost_center(summary: DataFrame) -> DataFrame:
    """Distinct valid employee ids (as spelled) per month and valid cost center."""
    rows = summary.where(T.is_valid_key("employee_id") & valid_cc())
    return rows.groupBy("month_key", "cost_center").agg(F.count_distinct("employee_id").alias("employee_count"))


def _mapped_valid(mapped: DataFrame) -> DataFrame:
    return mapped.where(F.col("is_mapped") & T.is_valid_key("employee_id") & valid_cc())


def departments_by_cost_center(mapped: DataFrame) -> DataFrame:
    """Sorted distinct non-blank departments of mapped employees per month and cost center."""
    rows = _mapped_valid(mapped).select("month_key", "cost_center", T.clean_text("department").alias("d"))
    return rows.groupBy("month_key", "cost_center").agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("d") != "", F.col("d")))), ", ").alias("departments"))


def front_back_by_cost_center(mapped: DataFrame) -> DataFrame:
    """Front/back flag of the first mapped payroll row (smallest line_id) per center.

    The first line of each flag is found by hashing; only these few rows are compared with their text.
    """
    flags = _mapped_valid(mapped).where(F.col("front_back") != "").groupBy("month_key", "cost_center", "front_back").agg(
        F.min("line_id").alias("line_id"))
    return flags.groupBy("month_key", "cost_center").agg(
        F.min(F.struct("line_id", "front_back")).getField("front_back").alias("front_back"))


def first_employee_attributes(mapped: DataFrame) -> DataFrame:
    """Attributes of each mapped employee's first payroll row of the month.

    An employee has few different sets of attributes, so these are reduced by hashing before their text is compared.
    """
    attributes = ["employee_name", "department", "cost_center", "employee_type", "front_back"]
    sets = mapped.where(F.col("is_mapped") & T.is_valid_key("employee_id")).groupBy(
        "month_key", "employee_id", *attributes).agg(F.min("line_id").alias("line_id"))
    first = sets.groupBy("month_key", "employee_id").agg(F.min(F.struct("line_id", *attributes)).alias("f"))
    return first.select("month_key", "employee_id", *[f"f.{c}" for c in attributes])


def _is_summary_item(item):
    return ~((F.lower(item) == config.SUMMARY_EXCLUDED_ITEM_CI) | (item == config.SUMMARY_EXCLUDED_ITEM_EXACT))


def cost_center_summary(costs: DataFrame, summary: DataFrame, mapped: DataFrame, alloc_by_cc: DataFrame) -> DataFrame:
    """Cost centers of each month with departments, headcount, salary, overhead and item totals (long form).

    Centers are those with salary or allocation; a center with neither is absent even if
    it has other pay. Items named exactly salary or เงินเดือน are left out of the item rows.
    """
    salary = salary_by_cost_center(costs)
    alloc = alloc_by_cc.where(valid_cc()).select("month_key", "cost_center", "total_allocated_amount")
    centers = salary.join(alloc, ["month_key", "cost_center"], "full")
    heads = headcount_by_cost_center(summary)
    depts = departments_by_cost_center(mapped)
    items = (costs.where(valid_cc() & _is_summary_item(F.col("pay_item")))
             .groupBy("month_key", "cost_center", "pay_item").agg(F.sum("amount").alias("item_total")))
    base = (centers.join(depts, ["month_key", "cost_center"], "left")
            .join(heads, ["month_key", "cost_center"], "left")
            .select("month_key", "cost_center",
                    F.coalesce("departments", F.lit("")).alias("department"),
                    F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("employee_count"),
                    F.coalesce("salary", _zero()).alias("direct_payroll_cost"),
                    F.coalesce("total_allocated_amount", _zero()).alias("total_allocated_amount")))
    return base.join(items, ["month_key", "cost_center"], "left")


def cost_center_totals(cc_summary: DataFrame) -> DataFrame:
    """One row per cost center of the summary (the item rows folded)."""
    return cc_summary.groupBy("month_key", "cost_center").agg(
        F.first("department").alias("department"), F.first("employee_count").alias("employee_count"),
        F.first("direct_payroll_cost").alias("direct_payroll_cost"),
        F.first("total_allocated_amount").alias("total_allocated_amount"),
        F.sum("item_total").alias("items_total"),
        F.max(F.col("pay_item").isNotNull().cast("int")).alias("has_items"))


def pay_item_order(fact: DataFrame) -> DataFrame:
    """Every distinct pay item with its alias group (20 when unmatched) and display rank.

    The distinct item list is small (one row per item label), so ranking it in one
    window is cheap.
    """
    items = fact.select("pay_item").distinct().withColumn("group_rank", pay_item_group_rank(F.col("pay_item")))
    rank = F.row_number().over(Window.orderBy("group_rank", "pay_item"))
    return items.select("pay_item", "group_rank", rank.cast("int").alias("item_rank"))


def employee_pay_pivot(costs: DataFrame) -> DataFrame:
    """Long pivot: each employee of a month's cost rows by each item of that month, 0 if none."""
    # An employee has few rows in a month, so they are brought together as they are, once for all that follows.
    rows = costs.select("month_key", "employee_id", "pay_item", "amount")
    return _zero_filled(rows, "employee_id", rows.repartition("month_key", "employee_id"))


def _zero_filled(costs: DataFrame, key: str, placed: DataFrame | None = None) -> DataFrame:
    """The total of every pay item of a month for every ``key`` of that month, 0 where it has none.

    A key's own totals travel together, as one row, to the month's list of items (tens of labels), so the
    many zeros are made last and are never shuffled. ``placed`` holds the same rows, already brought together by key.
    """
    totals = (costs if placed is None else placed).groupBy("month_key", key, "pay_item").agg(F.sum("amount").alias("t"))
    own = totals.groupBy("month_key", key).agg(F.map_from_entries(F.collect_list(F.struct("pay_item", "t"))).alias("own"))
    items = costs.select("month_key", "pay_item").distinct().groupBy("month_key").agg(F.collect_list("pay_item").alias("items"))
    filled = own.join(F.broadcast(items), "month_key").select("month_key", key, "own", F.explode("items").alias("pay_item"))
    return filled.select("month_key", key, "pay_item", F.coalesce(F.try_element_at("own", "pay_item"), _zero()).alias("item_total"))


def cost_center_pay_pivot(costs: DataFrame) -> DataFrame:
    """Long pivot per valid cost center and month item as 'pay_total_<item>', 0 when none."""
    return _zero_filled(costs.where(valid_cc()), "cost_center").select(
        "month_key", "cost_center", F.concat(F.lit("pay_total_"), F.col("pay_item")).alias("column"), "item_total")


def department_totals(summary: DataFrame) -> DataFrame:
    """Per month and department (blank as 'Unknown'): direct, overhead and fully allocated sums."""
    dept = F.when(F.col("department") == "", F.lit(config.UNKNOWN_DEPARTMENT)).otherwise(F.col("department"))
    return summary.groupBy("month_key", dept.alias("department")).agg(
        F.sum("direct_payroll_cost").alias("direct_payroll_cost"),
        F.sum("allocated_overhead_employee").alias("allocated_overhead_employee"),
        F.sum("fully_allocated_cost").alias("fully_allocated_cost"))


def top_departments(summary: DataFrame, n: int = 15) -> DataFrame:
    """Per month, the n departments with the largest fully allocated cost."""
    d = department_totals(summary)
    rank = F.row_number().over(Window.partitionBy("month_key").orderBy(F.desc("fully_allocated_cost"),
                                                                       "department"))
    return (d.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select("month_key", "rank", "department", "direct_payroll_cost", "allocated_overhead_employee",
                    "fully_allocated_cost"))


def department_cost_long(summary: DataFrame) -> DataFrame:
    """Department totals of direct cost and allocated overhead, one row per cost type."""
    d = department_totals(summary)
    return d.unpivot(["month_key", "department"], ["direct_payroll_cost", "allocated_overhead_employee"],
                     "cost_type", "amount")


def employee_pay_detail(summary: DataFrame, pivot: DataFrame, order: DataFrame) -> DataFrame:
    """Employee summary rows with each of the employee's month items and totals (long form).

    The pivot is by far the largest of the three, so the ranks, one row per label, are sent to it; it is never shuffled
    by label, of which there are few.
    """
    keys = summary.select("month_key", "employee_id", "employee_name", "department", "cost_center")
    p = pivot.join(F.broadcast(order.select("pay_item", "item_rank")), "pay_item", "left")
    return keys.join(p, ["month_key", "employee_id"], "left").select(
        "month_key", "employee_id", "employee_name", "department", "cost_center", "pay_item", "item_rank",
        "item_total")


def top_cost_centers(mapped: DataFrame, n: int = 10) -> DataFrame:
    """The n cost centers with the largest mapped payroll over all months (blank '' kept)."""
    t = mapped.where(F.col("cost_center").isNotNull()).groupBy("cost_center").agg(
        F.sum("amount").alias("total_cost"))
    top = t.orderBy(F.desc("total_cost"), "cost_center").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_cost"), "cost_center"))
    return top.select(rank.cast("int").alias("rank"), "cost_center", "total_cost")


def top_vendors(alloc: DataFrame, n: int = 10) -> DataFrame:
    """The n vendors with the largest allocated amount over all months."""
    t = alloc.groupBy("vendor_name").agg(F.sum("allocated_amount").alias("allocated_amount"))
    top = t.orderBy(F.desc("allocated_amount"), "vendor_name").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("allocated_amount"), "vendor_name"))
    return top.select(rank.cast("int").alias("rank"), "vendor_name", "allocated_amount")


def unmapped_sample(costs: DataFrame, n: int = 30) -> DataFrame:
    """Per month, the first n employees (by id text, then name) whose cost center is missing or invalid."""
    rows = costs.where(~valid_cc()).select("month_key", "employee_id", "employee_name").distinct()
    rank = F.row_number().over(Window.partitionBy("month_key").orderBy("employee_id", "employee_name"))
    return (rows.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select("month_key", "rank", "employee_id", "employee_name"))


def executive_kpis(fact: DataFrame, alloc: DataFrame, master: DataFrame) -> DataFrame:
    """Headline totals over the whole input; empty inputs give 0."""
    p = fact.agg(F.coalesce(F.sum("amount"), _zero()).alias("total_cost"))
    a = alloc.agg(F.coalesce(F.sum("allocated_amount"), _zero()).alias("total_allocated_cost"))
    m = master.agg(F.count("*").alias("employee_count"),
                   F.count_distinct(F.when(F.col("cost_center") != "", F.col("cost_center"))).alias(
                       "cost_center_count"))
    return p.crossJoin(a).crossJoin(m).select(
        F.col("total_cost").cast(MONEY), F.col("total_allocated_cost").cast(MONEY),
        F.col("employee_count").cast("bigint"), F.col("cost_center_count").cast("bigint"))


def view_kpis(fact: DataFrame, alloc: DataFrame, costs: DataFrame, summary: DataFrame,
              cc_summary: DataFrame) -> DataFrame:
    """Per month: cost of rows whose center is summarised, allocated total, employees and centers."""
    centers = cc_summary.select("month_key", "cost_center").distinct()
    cost = (costs.join(centers, ["month_key", "cost_center"], "left_semi")
            .groupBy("month_key").agg(F.sum("amount").alias("total_cost")))
    allocated = alloc.groupBy("month_key").agg(F.sum("allocated_amount").alias("total_allocated"))
    emps = (summary.where(T.is_valid_key("employee_id")).groupBy("month_key")
            .agg(F.count_distinct("employee_id").alias("employee_count")))
    ccs = centers.groupBy("month_key").agg(F.count("*").alias("cost_center_count"))
    months = fact.select("month_key").union(alloc.select("month_key")).distinct()
    return (months.join(cost, "month_key", "left").join(allocated, "month_key", "left")
            .join(emps, "month_key", "left").join(ccs, "month_key", "left")
            .select("month_key", F.coalesce("total_cost", _zero()).alias("total_cost"),
                    F.coalesce("total_allocated", _zero()).alias("total_allocated"),
                    F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("employee_count"),
                    F.coalesce("cost_center_count", F.lit(0)).cast("bigint").alias("cost_center_count")))


def monthly_cost_trend(fact: DataFrame, alloc: DataFrame) -> DataFrame:
    """Monthly payroll cost and allocated cost side by side, with their sum."""
    p = fact.groupBy("month_key").agg(F.sum("amount").alias("payroll_cost"))
    a = alloc.groupBy("month_key").agg(F.sum("allocated_amount").alias("allocated_cost"))
    j = p.join(a, "month_key", "full").select(
        "month_key", F.coalesce("payroll_cost", _zero()).alias("payroll_cost"),
        F.coalesce("allocated_cost", _zero()).alias("allocated_cost"))
    return j.withColumn("total_combined", (F.col("payroll_cost") + F.col("allocated_cost")).cast(MONEY))


def mapping_coverage(fact: DataFrame, costs: DataFrame) -> DataFrame:
    """Per month: valid ids in payroll, in view (cost rows), mapped to a valid center, and not."""
    in_month = (fact.where(T.is_valid_key("employee_id")).groupBy("month_key")
                .agg(F.count_distinct("employee_id").alias("in_month")))
    per_emp = costs.groupBy("month_key", "employee_id").agg(F.max(valid_cc().cast("int")).alias("ok"))
    view = per_emp.groupBy("month_key").agg(F.count("*").alias("in_view"), F.sum("ok").alias("mapped"))
    return in_month.join(view, "month_key", "left").select(
        "month_key", "in_month",
        F.coalesce("in_view", F.lit(0)).cast("bigint").alias("in_view"),
        F.coalesce("mapped", F.lit(0)).cast("bigint").alias("mapped"),
        (F.coalesce("in_view", F.lit(0)) - F.coalesce("mapped", F.lit(0))).cast("bigint").alias("unmapped"))


def view_control_totals(costs: DataFrame, cc_summary: DataFrame) -> DataFrame:
    """Cost rows with a valid center versus the summary's item columns, per center and per month."""
    totals = cost_center_totals(cc_summary)
    item_total = F.when(F.col("has_items") == 1, F.col("items_total")).otherwise(F.col("direct_payroll_cost"))
    per_cc_items = totals.select("month_key", "cost_center", item_total.alias("item_columns_total"))
    rows = costs.where(valid_cc()).groupBy("month_key", "cost_center").agg(F.sum("amount").alias("r"))
    per_cc = per_cc_items.join(rows, ["month_key", "cost_center"], "left").select(
        "month_key", "cost_center", F.coalesce("r", _zero()).alias("cost_rows_total"), "item_columns_total")
    month_items = totals.groupBy("month_key").agg(
        F.sum("items_total").alias("it"), F.max("has_items").alias("hi"),
        F.sum("direct_payroll_cost").alias("dp"))
    month_rows = costs.where(valid_cc()).groupBy("month_key").agg(F.sum("amount").alias("r"))
    per_month = month_items.join(month_rows, "month_key", "left").select(
        "month_key", F.lit(None).cast("string").alias("cost_center"),
        F.coalesce("r", _zero()).alias("cost_rows_total"),
        F.when(F.col("hi") == 1, F.col("it")).otherwise(F.col("dp")).alias("item_columns_total"))
    out = per_cc.unionByName(per_month)
    return out.select("month_key", "cost_center", F.col("cost_rows_total").cast(MONEY).alias("cost_rows_total"),
                      F.col("item_columns_total").cast(MONEY).alias("item_columns_total"),
                      (F.col("cost_rows_total") - F.col("item_columns_total")).cast(MONEY).alias("difference"))


def dimension_values(fact: DataFrame, master: DataFrame, alloc: DataFrame) -> DataFrame:
    """Filter values: payroll months, non-blank cost centers of master and allocation, master departments."""
    months = fact.select(F.lit("month").alias("dimension"), F.col("month_key").alias("value"))
    ccs = (master.select(T.pad_cost_center("cost_center").alias("value"))
           .union(alloc.select(T.pad_cost_center("cost_center").alias("value")))
           .where(F.col("value") != "").select(F.lit("cost_center").alias("dimension"), "value"))
    depts = master.select(F.lit("department").alias("dimension"), T.clean_text("department").alias("value")).where(
        F.col("value") != "")
    return months.union(ccs).union(depts).distinct()


def view_filter(summary: DataFrame, alloc: DataFrame, month: str | None = None, cost_centers=(),
                departments=()) -> DataFrame:
    """Employee summary and allocation rows of a month under cost-center and department lists.

    Filtering happens after overhead is spread, so it never moves overhead between
    employees. Departments do not filter allocation. Empty lists mean all.
    """
    e = summary
    a = alloc
    if month is not None:
        e = e.where(F.col("month_key") == month)
        a = a.where(F.col("month_key") == month)
    if cost_centers:
        e = e.where(F.col("cost_center").isin(list(cost_centers)))
        a = a.where(F.col("cost_center").isin(list(cost_centers)))
    if departments:
        e = e.where(F.col("department").isin(list(departments)))
    emp = e.select(F.lit("employee").alias("view"), "month_key", "employee_id", "cost_center", "department",
                   F.col("fully_allocated_cost").cast("double").alias("amount"))
    al = a.select(F.lit("allocation").alias("view"), "month_key", F.lit(None).cast("string").alias("employee_id"),
                  "cost_center", F.lit(None).cast("string").alias("department"),
                  F.col("allocated_amount").cast("double").alias("amount"))
    return emp.unionByName(al)


def approx_headcount_by_cost_center(mapped: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct canonical employees per month and cost center (HyperLogLog++)."""
    rows = _mapped_valid(mapped)
    return rows.groupBy("month_key", "cost_center").agg(
        F.approx_count_distinct(T.canonical_id("employee_id"), rsd).alias("approx_employees"))


def approx_vendor_reach(alloc: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-blank cost centers per vendor and month, with the exact total."""
    return alloc.groupBy("month_key", "vendor_name").agg(
        F.approx_count_distinct(F.when(F.col("cost_center") != "", F.col("cost_center")), rsd).alias(
            "approx_cost_centers"),
        F.sum("allocated_amount").alias("total_allocated"))


def year_to_date_cost(direct: DataFrame, allocated: DataFrame) -> DataFrame:
    """Per month and cost center, the year's cost so far beside that of the same months a year earlier.

    ``direct`` holds direct_payroll_cost per employee, ``allocated`` total_allocated_amount per center.
    A center appears in all months of the years in which it had cost, and of the year after.
    """
    year, month = F.substring("month_key", 1, 4).cast("int"), F.substring("month_key", 6, 2).cast("int")
    cost = (direct.select("month_key", "cost_center", F.col("direct_payroll_cost").alias("cost"))
            .unionByName(allocated.select("month_key", "cost_center", F.col("total_allocated_amount").alias("cost")))
            .groupBy("month_key", "cost_center").agg(F.sum("cost").alias("cost")))
    none = F.lit(0).cast(config.MONEY)
    counted = cost.select("cost_center", month.alias("in_month"), F.inline(F.array(
        F.struct(year.alias("year"), F.col("cost").cast(config.MONEY).alias("own"), none.alias("prior")),
        F.struct((year + 1).alias("year"), none.alias("own"), F.col("cost").cast(config.MONEY).alias("prior")))))
    months = cost.select("month_key", year.alias("year"), month.alias("month")).distinct()
    so_far = F.col("in_month") <= F.col("month")
    out = months.join(counted, "year").groupBy("month_key", "cost_center").agg(*[
        F.coalesce(F.sum(F.when(when, F.col(c))), none).cast(config.MONEY).alias(name)
        for name, when, c in (("month_cost", F.col("in_month") == F.col("month"), "own"), ("ytd_cost", so_far, "own"),
                              ("prior_ytd_cost", so_far, "prior"))])
    return out.withColumn("change", (F.col("ytd_cost") - F.col("prior_ytd_cost")).cast(config.MONEY))
