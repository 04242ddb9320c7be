"""Reconciliation checks (one row per check and month), cost-center set differences and salary changes.

Month-over-month comparisons do not use ``lag``: the previous month's rows are
relabelled with the month they are compared against and stacked with the current
rows, so both sides meet in one aggregation per month and employee. Employees who
left (present only last month) are kept, which a lag over current rows would miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.operators import costing

CHECK_COLUMNS = ["check_name", "month_key", "left_value", "right_value", "difference", "status"]
REPORT_COLUMNS = CHECK_COLUMNS + ["missing_in_alloc_map", "extra_in_alloc_map", "description"]


def _zero():
    return F.lit(0).cast(config.MONEY)


def _check(df: DataFrame, name: str, left, right, difference=None, status=None) -> DataFrame:
    diff = _difference(left, right) if difference is None else difference
    st = F.when(F.abs(diff) <= config.TOLERANCE, "ok").otherwise("mismatch") if status is None else status
    return df.select(F.lit(name).alias("check_name"), "month_key", F.coalesce(left.cast("double"), F.lit(0.0)).alias("left_value"),
                     F.coalesce(right.cast("double"), F.lit(0.0)).alias("right_value"), diff.cast("double").alias("difference"),
                     st.alias("status"))


def _difference(left, right):
    """Left minus right as money: as doubles, 100.01 and 100.00 would differ by more than a cent."""
    wide = [F.coalesce(v.cast("decimal(30,4)"), _zero()) for v in (left, right)]
    return wide[0] - wide[1]


def payroll_total_vs_payroll_summary(fact: DataFrame, by_employee: DataFrame) -> DataFrame:
    left = fact.groupBy("month_key").agg(F.sum("amount").alias("l"))
    right = (by_employee.where(F.col("employee_id").isNotNull() & F.col("employee_name").isNotNull())
             .groupBy("month_key").agg(F.sum("direct_payroll_cost").alias("r")))
    return _check(left.join(right, "month_key", "left"), "payroll_total_vs_payroll_summary", F.col("l"), F.col("r"))


def allocation_total_vs_cost_center_total(alloc: DataFrame, alloc_by_cc: DataFrame) -> DataFrame:
    left = alloc.groupBy("month_key").agg(F.sum("allocated_amount").alias("l"))
    right = (alloc_by_cc.where(F.col("cost_center").isNotNull()).groupBy("month_key")
             .agg(F.sum("total_allocated_amount").alias("r")))
    return _check(left.join(right, "month_key", "left"), "allocation_total_vs_cost_center_total",
                  F.col("l"), F.col("r"))


def payroll_mapped_to_cost_center(mapped: DataFrame) -> DataFrame:
    t = mapped.groupBy("month_key").agg(F.sum("amount").alias("l"),
                                        F.sum(F.when(F.col("is_mapped"), F.col("amount"))).alias("r"))
    return _check(t, "payroll_mapped_to_cost_center", F.col("l"), F.col("r"))


def _pairs(costs: DataFrame) -> DataFrame:
    return costs.select("month_key", "employee_id", "employee_name").distinct()


def duplicate_employee_name(costs: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs of a month whose non-blank name occurs in two or more pairs."""
    p = _pairs(costs)
    per_name = p.groupBy("month_key", "employee_name").agg(F.count("*").alias("n"))
    counted = per_name.groupBy("month_key").agg(
        F.sum(F.when((F.col("n") >= 2) & (F.col("employee_name") != ""), F.col("n")).otherwise(0)).alias("l"))
    return _check(counted, "duplicate_employee_name", F.col("l"), F.lit(0),
                  status=F.when(F.col("l") == 0, "ok").otherwise("mismatch"))


def duplicate_employee_code(costs: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs of a month whose id occurs in two or more pairs."""
    p = _pairs(costs)
    per_id = p.groupBy("month_key", "employee_id").agg(F.count("*").alias("n"))
    counted = per_id.groupBy("month_key").agg(
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("l"))
    return _check(counted, "duplicate_employee_code", F.col("l"), F.lit(0),
                  status=F.when(F.col("l") == 0, "ok").otherwise("mismatch"))


def payroll_employee_total_vs_cost_center_total(costs: DataFrame, kpis: DataFrame) -> DataFrame:
    left = costs.groupBy("month_key").agg(F.sum("amount").alias("l"))
    j = left.join(kpis.select("month_key", F.col("total_cost").alias("r")), "month_key", "left")
    return _check(j, "payroll_employee_total_vs_cost_center_total", F.col("l"), F.col("r"))


def cost_center_set_diff(cc_summary: DataFrame, alloc: DataFrame, master: DataFrame) -> DataFrame:
    """Per month, summary centers missing from allocation ∪ master, and the reverse."""
    s = cc_summary.select("month_key", "cost_center").distinct()
    r = (alloc.select("month_key", T.pad_cost_center("cost_center").alias("cost_center"))
         .union(master.select("month_key", T.pad_cost_center("cost_center").alias("cost_center")))
         .where(T.is_valid_key("cost_center")).distinct())
    missing = s.join(r, ["month_key", "cost_center"], "left_anti").withColumn("side", F.lit("missing"))
    extra = r.join(s, ["month_key", "cost_center"], "left_anti").withColumn("side", F.lit("extra"))
    return missing.unionByName(extra).select("month_key", "side", "cost_center")


def cost_center_set_match(cc_summary: DataFrame, alloc: DataFrame, master: DataFrame) -> DataFrame:
    """Set sizes of summary and reference centers per month, with the sorted missing and extra lists."""
    s = cc_summary.select("month_key", "cost_center").distinct()
    r = (alloc.select("month_key", T.pad_cost_center("cost_center").alias("cost_center"))
         .union(master.select("month_key", T.pad_cost_center("cost_center").alias("cost_center")))
         .where(T.is_valid_key("cost_center")).distinct())
    both = (s.withColumn("in_s", F.lit(1)).join(r.withColumn("in_r", F.lit(1)), ["month_key", "cost_center"], "full"))
    agg = both.groupBy("month_key").agg(
        F.sum(F.coalesce("in_s", F.lit(0))).alias("l"),
        F.sum(F.coalesce("in_r", F.lit(0))).alias("r"),
        F.array_sort(F.collect_list(F.when(F.col("in_r").isNull(), F.col("cost_center")))).alias("miss"),
        F.array_sort(F.collect_list(F.when(F.col("in_s").isNull(), F.col("cost_center")))).alias("extra"))
    diff = (F.size("miss") + F.size("extra")).cast("double")
    out = _check(agg.withColumn("d", diff), "cost_center_set_match", F.col("l"), F.col("r"), F.col("d"),
                 F.when(F.col("d") == 0, "ok").otherwise("mismatch"))
    lists = agg.select("month_key", F.array_join("miss", ", ").alias("missing_in_alloc_map"),
                       F.array_join("extra", ", ").alias("extra_in_alloc_map"))
    return out.join(lists, "month_key")


def set_match_list_counts(set_match: DataFrame) -> DataFrame:
    """Entries of the missing and extra lists of the set-match check, per month."""
    return set_match.select("month_key", T.count_list_tokens("missing_in_alloc_map").alias("missing_count"),
                            T.count_list_tokens("extra_in_alloc_map").alias("extra_count"))


def compared_months(fact: DataFrame) -> DataFrame:
    """Months with payroll whose previous calendar month also has payroll: month_key, previous_key."""
    months = fact.select("month_key").distinct()
    prev = months.select(F.col("month_key").alias("previous_key"))
    return (months.withColumn("previous_key", T.previous_month("month_key"))
            .join(prev, "previous_key").select("month_key", "previous_key"))


def salary_diff(fact: DataFrame, master: DataFrame, months: DataFrame | None = None,
                items: DataFrame | None = None) -> DataFrame:
    """Employees whose salary differs from the previous calendar month, with the kind of change.

    Salaries are summed once per month and employee; this small table is compared with itself a month
    later, and only the result is joined to the master of the later month.
    """
    months = compared_months(fact) if months is None else months
    salaries = costing.cost_rows(fact, items).where("is_salary").groupBy(
        "month_key", T.canonical_digits("employee_id").alias("_cid"), "employee_id", "employee_name").agg(
        F.sum("amount").alias("salary"), F.min("line_id").alias("line_id"))
    sides = salaries.withColumn("side", F.lit(0)).unionByName(
        salaries.withColumn("month_key", T.next_month("month_key")).withColumn("side", F.lit(1)))
    agg = sides.join(months.select("month_key"), "month_key", "left_semi").groupBy("month_key", "_cid").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == side, F.col("salary"))), _zero()).alias(name)
          for side, name in enumerate(("current_salary", "previous_salary"))],
        F.min(F.struct("side", "line_id", "employee_id", "employee_name")).alias("a"))
    agg = agg.join(master.select("month_key", F.col("employee_id").alias("_cid"), "cost_center", "department"),
                   ["month_key", "_cid"], "left")
    diff = (F.col("current_salary") - F.col("previous_salary")).cast(config.MONEY)
    kind = (F.when((F.col("previous_salary") == 0) & (F.col("current_salary") != 0), "new_in_current")
            .when((F.col("current_salary") == 0) & (F.col("previous_salary") != 0), "missing_in_current")
            .otherwise("changed"))
    return agg.select(
        "month_key", F.col("a.employee_id").alias("employee_id"), F.col("a.employee_name").alias("employee_name"),
        F.coalesce("cost_center", F.lit("")).alias("cost_center"), F.coalesce("department", F.lit("")).alias("department"),
        F.col("current_salary").cast(config.MONEY).alias("current_salary"),
        F.col("previous_salary").cast(config.MONEY).alias("previous_salary"),
        diff.alias("difference"), kind.alias("change_type"),
    ).where(F.abs(F.col("difference")) > config.TOLERANCE)


def salary_diff_summary(diff: DataFrame) -> DataFrame:
    return diff.groupBy("month_key").agg(F.count("*").alias("change_rows"),
                                         F.sum("difference").alias("net_difference"),
                                         F.count_distinct("employee_id").alias("employees"))


def previous_month_file_parse_error(fact: DataFrame, layout: DataFrame) -> DataFrame:
    """Months whose previous month has a payroll file (with a month token) that could not be read."""
    bad = (layout.where(F.col("month_key").isNotNull() & F.col("error").isNotNull())
           .select(F.col("month_key").alias("previous_key"), "source_file", "error"))
    months = fact.select("month_key").distinct().withColumn("previous_key", T.previous_month("month_key"))
    j = months.join(bad, "previous_key").groupBy("month_key").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat("source_file", F.lit(" ("), "error", F.lit(")")))), "; ")
        .alias("files"))
    return j.select(F.lit("previous_month_file_parse_error").alias("check_name"), "month_key",
                    F.lit(0.0).alias("left_value"), F.lit(0.0).alias("right_value"), F.lit(0.0).alias("difference"),
                    F.concat(F.lit("error: previous month payroll file could not be read: "), F.col("files"))
                    .alias("status"))


def current_salary_total_vs_previous_month_salary(fact: DataFrame, master: DataFrame,
                                                  parse_errors: DataFrame | None = None,
                                                  items: DataFrame | None = None) -> DataFrame:
    """Salary totals of each compared month and its previous month; a side with no salary uses all cost rows.

    Both sides are cost rows mapped with the current month's master, but which rows are
    cost rows (valid id, cost item) does not depend on the mapping, so each month is summed
    once and joined to the month before on a table of one row per month.
    """
    months = compared_months(fact)
    if parse_errors is not None:
        months = months.join(parse_errors.select("month_key"), "month_key", "left_anti")
    rows = costing.cost_rows(fact.withColumn("is_mapped", F.lit(False)), items)
    totals = rows.groupBy("month_key").agg(
        F.sum(F.when(F.col("is_salary"), F.col("amount"))).alias("s"), F.sum("amount").alias("a"))
    cur = totals.select("month_key", F.col("s").alias("cs"), F.col("a").alias("ca"))
    prv = totals.select(F.col("month_key").alias("previous_key"), F.col("s").alias("ps"), F.col("a").alias("pa"))
    agg = months.join(cur, "month_key", "left").join(prv, "previous_key", "left")
    cur_total = F.when(F.coalesce("cs", _zero()) != 0, F.col("cs")).otherwise(F.coalesce("ca", _zero()))
    prv_total = F.when(F.coalesce("ps", _zero()) != 0, F.col("ps")).otherwise(F.coalesce("pa", _zero()))
    return _check(agg, "current_salary_total_vs_previous_month_salary", cur_total, prv_total,
                  status=F.when(F.abs(_difference(cur_total, prv_total)) <= config.TOLERANCE, "same").otherwise("review"))


def reconciliation_report(checks: list[DataFrame]) -> DataFrame:
    """All checks stacked, with the set lists on set-match rows and a description per check."""
    out = None
    for c in checks:
        if "missing_in_alloc_map" not in c.columns:
            c = c.withColumn("missing_in_alloc_map", F.lit(None).cast("string")).withColumn(
                "extra_in_alloc_map", F.lit(None).cast("string"))
        c = c.select(*CHECK_COLUMNS, "missing_in_alloc_map", "extra_in_alloc_map")
        out = c if out is None else out.unionByName(c)
    desc = F.create_map(*[x for k, v in config.CHECK_DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    return out.withColumn("description", desc[F.col("check_name")])



MASTER_CHANGE_FIELDS = ["cost_center", "department", "employee_type", "front_back"]


def _known_change(before, after):
    b, a = F.lower(F.trim(F.coalesce(before, F.lit("")))), F.lower(F.trim(F.coalesce(after, F.lit(""))))
    return (b != "") & (a != "") & (b != a)


def master_changes(master: DataFrame) -> DataFrame:
    """Employees whose master entry changed since the previous calendar month's master.

    For each month M whose previous calendar month P also has a master, the two masters are
    matched on the canonical id. change_type is 'joined' (only in M), 'left' (only in P) or
    'changed' (in both, with at least one of cost center, department, employee type or
    front/back different); unchanged employees are not listed. A field differs only when
    both months state it (blank means the month's sheet has no such value) and the trimmed
    texts differ ignoring case. changed_fields names the fields that differ,
    comma-separated in a fixed order. Both masters are keyed by
    (month_key, employee_id), so the match is one co-partitioned outer join.
    """
    months = master.select("month_key").distinct()
    pairs = (months.withColumn("previous_key", T.previous_month("month_key"))
             .join(months.select(F.col("month_key").alias("previous_key")), "previous_key"))
    cur = master.join(pairs, "month_key", "left_semi").select(
        "month_key", "employee_id", "employee_name", *MASTER_CHANGE_FIELDS, F.lit(True).alias("_in_cur"))
    prv = master.join(pairs.select(F.col("previous_key").alias("month_key")), "month_key", "left_semi").select(
        T.next_month("month_key").alias("month_key"), "employee_id",
        F.col("employee_name").alias("previous_employee_name"),
        *[F.col(c).alias("previous_" + c) for c in MASTER_CHANGE_FIELDS], F.lit(True).alias("_in_prv"))
    both = cur.join(prv, ["month_key", "employee_id"], "full_outer")
    in_cur = F.col("_in_cur").isNotNull()
    in_prv = F.col("_in_prv").isNotNull()
    differs = [F.when(_known_change(F.col("previous_" + c), F.col(c)), F.lit(c)) for c in MASTER_CHANGE_FIELDS]
    fields = F.concat_ws(",", *differs)
    change = (F.when(in_cur & ~in_prv, "joined").when(~in_cur & in_prv, "left")
              .when(fields != "", "changed"))
    return (both.select("*", change.alias("change_type"),
                        F.when(in_cur & in_prv, fields).otherwise(F.lit("")).alias("changed_fields"))
            .where(F.col("change_type").isNotNull())
            .select("month_key", T.previous_month("month_key").alias("previous_key"), "employee_id",
                    F.coalesce("employee_name", "previous_employee_name").alias("employee_name"),
                    "change_type", "changed_fields",
                    *[x for c in MASTER_CHANGE_FIELDS for x in (F.col("previous_" + c), F.col(c))]))
