"""Employee costing: map payroll to cost centers and spread overhead by payroll share.

Every join and grouping carries ``month_key``: each month is costed with its own
master and its own overhead, so a run over many months equals the union of
single-month runs. Group totals are computed by aggregation and joined back rather
than by unordered windows, so a hot group (such as all unmapped employees, or a
shared-services center) is pre-aggregated map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T

MASTER_FIELDS = ["department", "cost_center", "employee_type", "front_back"]


def join_key(employee_id: str, line_id: str) -> Column:
    """Master join key of a payroll row: the canonical id, or a never-matching spread key when blank.

    Blank ids match nothing. Were they a null key, every blank row would hash to one
    shuffle partition; a key that starts with a control character (never part of a clean
    id) and varies with the line spreads them instead, and is the same on every recompute.
    """
    spread = F.concat(F.lit("\u0000"), (F.col(line_id) % 4096).cast("string"))
    return F.when(F.col(employee_id) != "", T.canonical_digits(employee_id)).otherwise(spread)


def payroll_with_mapping(fact: DataFrame, master: DataFrame) -> DataFrame:
    """Each payroll fact row with its master attributes (month and canonical id); row count kept.

    Without a match the master fields are null; a matched blank stays ''. A blank payroll
    id matches nothing.
    """
    m = master.select("month_key", F.col("employee_id").alias("_cid"),
                      F.col("employee_name").alias("employee_name_master"), *MASTER_FIELDS,
                      F.lit(True).alias("_matched"))
    f = fact.withColumn("_cid", join_key("employee_id", "line_id"))
    return (f.join(m, ["month_key", "_cid"], "left")
            .withColumn("is_mapped", F.coalesce(F.col("_matched"), F.lit(False)))
            .drop("_cid", "_matched"))


PWM_COLUMNS = ["line_id", "month_key", "employee_id", "employee_name", "pay_item", "amount", "source_file",
               "employee_name_master", "department", "cost_center", "employee_type", "front_back"]


def pay_item_dimension(items: DataFrame) -> DataFrame:
    """Classification of every distinct pay-item label.

    Labels are few (a payroll has tens of pay columns), so the text rules run once per
    label here and the result is joined back to the fact by label; Spark broadcasts this
    small table when its measured size allows.
    """
    from ledgerline.functions.matching import pay_item_group_rank, report_alias_exact, report_column_of_key, report_key
    item = F.col("pay_item")
    keyed = items.select("pay_item").distinct().select("pay_item", report_key(item).alias("_key"))
    return keyed.select(
        "pay_item", T.is_cost_item(item).alias("is_cost"), T.is_salary_item(item).alias("is_salary"),
        pay_item_group_rank(item).alias("group_rank"), report_column_of_key(F.col("_key")).alias("report_column"),
        report_alias_exact(item).alias("report_exact"))


def classify_items(rows: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Attach ``is_cost`` and ``is_salary`` to rows by pay item.

    ``items`` should be a stored dimension (see ``CostModel.pay_items``): its flags are
    plain columns there, so a filter on them stays on the small side. Derived on the fly,
    the optimizer would rewrite the flag back into the text rule and infer it onto every
    fact row through the join, so without a stored dimension the rules run per row instead.
    """
    if items is None:
        return rows.withColumn("is_cost", T.is_cost_item("pay_item")).withColumn(
            "is_salary", T.is_salary_item("pay_item"))
    return rows.join(items.select("pay_item", "is_cost", "is_salary"), "pay_item")


def cost_rows(mapped: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Mapped or unmapped payroll rows with a valid id and a cost pay item, flagged ``is_salary``."""
    return (classify_items(mapped, items).where(T.is_valid_key("employee_id") & F.col("is_cost"))
            .drop("is_cost"))


COST_ROW_COLUMNS = ["line_id", "month_key", "employee_id", "employee_name", "pay_item", "amount", "department",
                    "cost_center", "employee_type", "front_back", "is_salary"]


def salary_rows(costs: DataFrame) -> DataFrame:
    """Salary per month and canonical id; name and cost center from the row with the smallest line_id."""
    named = costs.where(F.col("is_salary")).groupBy(
        "month_key", T.canonical_id("employee_id").alias("_cid"), "employee_name", "cost_center").agg(
        F.sum("amount").alias("salary"), F.min("line_id").alias("line_id"))
    agg = named.groupBy("month_key", "_cid").agg(
        F.sum("salary").cast("decimal(30,4)").alias("salary"),
        F.min(F.struct("line_id", "employee_name", "cost_center")).alias("first"))
    return agg.select("month_key", F.col("_cid").alias("employee_id"), F.col("first.employee_name").alias(
        "employee_name"), F.col("first.cost_center").alias("cost_center"), "salary")


def employee_direct_cost(mapped: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Direct cost per month and employee over cost items; unmatched employees are 'Unmapped'."""
    rows = classify_items(mapped, items).where(F.col("is_cost")).select(
        "month_key", "employee_id", "employee_name", "amount",
        F.when(F.col("is_mapped"), F.col("department")).otherwise(F.lit(config.UNMAPPED)).alias("department"),
        F.when(F.col("is_mapped"), F.col("cost_center")).otherwise(F.lit(config.UNMAPPED)).alias("cost_center"),
        F.col("is_mapped"),
    )
    return rows.groupBy("month_key", "employee_id", "employee_name", "department", "cost_center").agg(
        F.sum("amount").alias("direct_payroll_cost"),
        F.max(F.col("is_mapped").cast("int")).cast("boolean").alias("is_mapped"))


def allocation_by_cost_center(alloc: DataFrame) -> DataFrame:
    """Allocated overhead per month and (padded) cost center, the blank center included."""
    return alloc.groupBy("month_key", "cost_center").agg(F.sum("allocated_amount").alias("total_allocated_amount"))


def employee_overhead_pool(direct: DataFrame, alloc_by_cc: DataFrame) -> DataFrame:
    """Each employee-month with its cost center's monthly overhead (0 if none); 'Unmapped' matches nothing."""
    pool = alloc_by_cc.select("month_key", "cost_center", F.col("total_allocated_amount").alias("_pool"),
                              F.lit(True).alias("is_mapped"))
    out = direct.join(pool, ["month_key", "cost_center", "is_mapped"], "left")
    return out.withColumn("pool", F.coalesce(F.col("_pool"), F.lit(0).cast(config.MONEY))).drop("_pool")


def overhead_unabsorbed(alloc_by_cc: DataFrame, direct: DataFrame) -> DataFrame:
    """Per month and cost center, allocated overhead that the spread gives to no employee.

    A center's overhead is spread over the mapped employee-months of that center, so it is
    absorbed exactly when the month has at least one. The rest is listed with a reason:
    'no payroll in month', 'blank cost center' or 'no staff in cost center'. Both sides are
    reduced to one row per (month, center) before the anti-join.
    """
    staffed = direct.where(F.col("is_mapped")).select("month_key", "cost_center").distinct()
    paid_months = direct.select("month_key").distinct().withColumn("_paid", F.lit(True))
    rest = alloc_by_cc.join(staffed, ["month_key", "cost_center"], "left_anti").join(
        paid_months, "month_key", "left")
    reason = (F.when(F.col("_paid").isNull(), "no payroll in month")
              .when(F.coalesce(F.col("cost_center"), F.lit("")) == "", "blank cost center")
              .otherwise("no staff in cost center"))
    return rest.select("month_key", "cost_center", F.col("total_allocated_amount").alias("unabsorbed_amount"),
                       reason.alias("reason"))


def employee_cost_summary(pooled: DataFrame) -> DataFrame:
    """Spread each center's monthly overhead over its employees by payroll share.

    share = direct / center total when that total is > 0, else 1 / head count. Negative pay
    takes a negative share; nothing is rounded. Values are doubles.
    """
    keys = ["month_key", "cost_center", "is_mapped"]
    groups = pooled.groupBy(*keys).agg(F.sum("direct_payroll_cost").alias("_t"), F.count("*").alias("_n"))
    j = pooled.join(groups, keys)
    direct = F.col("direct_payroll_cost").cast("double")
    total = F.col("_t").cast("double")
    share = F.when(total > 0, direct / total).otherwise(F.lit(1.0) / F.col("_n"))
    pool = F.col("pool").cast("double")
    overhead = pool * share
    return j.select(
        "month_key", "employee_id", "employee_name", "department", "cost_center",
        direct.alias("direct_payroll_cost"),
        pool.alias("allocated_overhead_cost_center"),
        overhead.alias("allocated_overhead_employee"),
        (direct + overhead).alias("fully_allocated_cost"),
        "is_mapped",
    )


SUMMARY_COLUMNS = ["month_key", "employee_id", "employee_name", "department", "cost_center",
                   "direct_payroll_cost", "allocated_overhead_cost_center", "allocated_overhead_employee",
                   "fully_allocated_cost"]
