"""How cost changes: between months, as files land late, and when payroll files are sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.operators.facts import SHEET_KEY, unique_lines

BRIDGE_PARTS = ("joined", "departed", "moved", "pay_change", "overhead_change")


def _none() -> Column:
    return F.lit(0).cast(config.MONEY)


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), _none()).cast(config.MONEY)


def cost_center_cost_bridge(direct: DataFrame, allocated: DataFrame) -> DataFrame:
    """Each cost center's change in cost since the previous calendar month, split by cause.

    ``direct`` holds direct_payroll_cost per employee and center, ``allocated`` total_allocated_amount
    per center. An employee is one canonical id, and all blank ids together are one. The parts
    ``joined``, ``departed``, ``moved``, ``pay_change`` and ``overhead_change`` add up to the change.
    Months without pay, or without pay in the month before, have no rows.
    """
    pay = direct.groupBy("month_key", T.canonical_digits("employee_id").alias("employee_id"), "cost_center").agg(
        _total(F.col("direct_payroll_cost")).alias("pay"))
    now = pay.select("month_key", "employee_id", F.col("cost_center").alias("center"), F.col("pay").alias("current"))
    before = pay.select(T.next_month("month_key").alias("month_key"), "employee_id",
                        F.col("cost_center").alias("old_center"), F.col("pay").alias("previous"))
    part = (F.when(F.col("old_center").isNull(), "joined").when(F.col("center").isNull(), "departed")
            .when(F.col("center") == F.col("old_center"), "pay_change").otherwise("moved"))
    people = now.join(before, ["month_key", "employee_id"], "full").select("month_key", part.alias("part"), F.inline(F.array(
        F.struct(F.col("center").alias("cost_center"), _none().alias("previous"), F.col("current").alias("current")),
        F.struct(F.col("old_center").alias("cost_center"), F.col("previous").alias("previous"), _none().alias("current")),
    ))).where(F.col("cost_center").isNotNull())
    overhead = allocated.select(F.lit("overhead_change").alias("part"), "cost_center", F.inline(F.array(
        F.struct(F.col("month_key").alias("month_key"), _none().alias("previous"),
                 F.col("total_allocated_amount").cast(config.MONEY).alias("current")),
        F.struct(T.next_month("month_key").alias("month_key"), F.col("total_allocated_amount").cast(config.MONEY).alias("previous"),
                 _none().alias("current")))))
    change = F.col("current") - F.col("previous")
    centers = people.unionByName(overhead).groupBy("month_key", "cost_center").agg(
        _total(F.col("previous")).alias("previous_cost"),
        *[_total(F.when(F.col("part") == name, change)).alias(name) for name in BRIDGE_PARTS],
        _total(F.col("current")).alias("current_cost"))
    paid = direct.select("month_key").distinct()
    compared = paid.join(paid.select(T.next_month("month_key").alias("month_key")), "month_key", "left_semi")
    return centers.join(compared, "month_key", "left_semi")


def _utc_month(time: str) -> Column:
    return F.date_format(F.to_utc_timestamp(F.col(time), F.current_timezone()), "yyyy-MM")


def cost_development(payroll_wide: DataFrame, payroll_fact: DataFrame, pay_items: DataFrame,
                     overhead_lines: DataFrame, allocation_fact: DataFrame) -> DataFrame:
    """Each month's payroll and overhead cost as known at the end of every later calendar month.

    A payroll file counts from the month in which its last line landed. An overhead sheet counts with
    the newest delivery known then: each delivery adds the difference to the one before it, so
    only one row per delivery is ordered, and the rest are sums over months.
    """
    landed = payroll_wide.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    payroll = (payroll_fact.join(pay_items.where("is_cost").select("pay_item"), "pay_item", "left_semi")
               .groupBy("month_key", "source_file").agg(F.sum("amount").alias("payroll_cost"))
               .join(landed, "source_file")
               .select("month_key", _utc_month("loaded_at").alias("landed"), "payroll_cost", _none().alias("allocated_cost")))
    deliveries = (unique_lines(overhead_lines.select("line_id", *SHEET_KEY, "loaded_at", "amount"))
                  .groupBy(*SHEET_KEY, "loaded_at").agg(_total(T.to_amount("amount")).alias("total")))
    earlier = F.lag("total", 1).over(Window.partitionBy(*SHEET_KEY).orderBy("loaded_at"))
    overhead = deliveries.select("month_key", _utc_month("loaded_at").alias("landed"), _none().alias("payroll_cost"),
                                 (F.col("total") - F.coalesce(earlier, _none())).alias("allocated_cost"))
    changes = payroll.unionByName(overhead).groupBy("month_key", "landed").agg(
        F.sum("payroll_cost").alias("payroll_cost"), F.sum("allocated_cost").alias("allocated_cost"))
    last = (payroll_wide.select("loaded_at").unionByName(overhead_lines.select("loaded_at"))
            .agg(F.max("loaded_at").alias("loaded_at")).select(T.month_start(_utc_month("loaded_at")).alias("last")))
    first = T.month_start("month_key")
    # ``last`` is a single row.
    months = payroll_fact.select("month_key").union(allocation_fact.select("month_key")).distinct().crossJoin(last)
    grid = months.select("month_key", F.explode(F.sequence(
        first, F.greatest(first, "last"), F.expr("interval 1 month"))).alias("as_of")).select(
        "month_key", F.date_format("as_of", "yyyy-MM").alias("as_of_month"))
    known = F.col("landed") <= F.col("as_of_month")
    return grid.join(changes, "month_key", "left").groupBy("month_key", "as_of_month").agg(
        _total(F.when(known, F.col("payroll_cost"))).alias("payroll_cost"),
        _total(F.when(known, F.col("allocated_cost"))).alias("allocated_cost"))


def payroll_deliveries(payroll_wide: DataFrame, payroll_fact: DataFrame) -> DataFrame:
    """Every payroll file with the file that stands for it: the latest of those sent under one name.

    A file sent again carries ' (1)', ' (2)' and so on before the extension. Of equal landing times the
    last name counts. Files without payroll rows take no part.
    """
    landed = payroll_wide.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    series = F.regexp_replace("source_file", r" \(\d+\)(?=(\.[^.]*)?\z)", "")
    files = (payroll_fact.select("month_key", "source_file").distinct().join(landed, "source_file")
             .withColumn("series", series))
    newest = files.groupBy("month_key", "series").agg(
        F.max(F.struct("loaded_at", "source_file")).getField("source_file").alias("replaced_by"))
    return files.join(newest, ["month_key", "series"]).select("month_key", "source_file", "loaded_at", "replaced_by")


def payroll_resend_correction(payroll_fact: DataFrame, pay_items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per employee and month, the cost booked from all payroll files and from those that still stand."""
    stands = deliveries.select("month_key", "source_file", (F.col("source_file") == F.col("replaced_by")).alias("stands"))
    costs = payroll_fact.join(pay_items.where("is_cost").select("pay_item"), "pay_item", "left_semi")
    sums = costs.join(stands, ["month_key", "source_file"]).groupBy(
        "month_key", T.canonical_digits("employee_id").alias("employee_id")).agg(
        _total(F.col("amount")).alias("booked_amount"),
        _total(F.when(F.col("stands"), F.col("amount"))).alias("corrected_amount"))
    return sums.withColumn("overstated_amount",
                           (F.col("booked_amount") - F.col("corrected_amount")).cast(config.MONEY))
