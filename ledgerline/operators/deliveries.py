"""Who delivered what, and when: files missing for a month can be asked for before the close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text as T


def sender_delivery_gaps(inbox: DataFrame, payroll: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per sender and month, the payroll files and workbooks received, and the days from month end to the first.

    ``payroll`` and ``workbooks`` say which months a source_file holds. Each sender has a row for every month
    from its first to the last month anybody delivered; a kind without files has 0 of them and no days.
    """
    kinds = payroll.select("source_file", "month_key", F.lit("payroll").alias("kind")).unionByName(
        workbooks.select("source_file", "month_key", F.lit("workbook").alias("kind"))).distinct()
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / 86400).cast("int"))
    files = inbox.select(F.lower(T.strip("sender")).alias("sender"), F.col("file_name").alias("source_file"), day.alias("day"))
    counted = files.join(kinds, "source_file").groupBy("sender", "month_key", "kind").agg(
        F.count_distinct("source_file").alias("files"), F.min("day").alias("first_day"))
    ends = F.datediff("first_day", F.last_day(T.month_start("month_key")))
    found = counted.groupBy("sender", "month_key").agg(*(
        F.max(F.when(F.col("kind") == kind, value)).alias(f"{kind}_{name}")
        for name, value in (("files", F.col("files")), ("days", ends)) for kind in ("payroll", "workbook")))
    last = found.agg(F.max("month_key").alias("last"))
    first = found.groupBy("sender").agg(F.min("month_key").alias("first"))
    months = first.join(last, F.col("first") <= F.col("last")).select("sender", F.explode(F.sequence(
        T.month_start("first"), T.month_start("last"), F.expr("interval 1 month"))).alias("start"))
    return months.select("sender", F.date_format("start", "yyyy-MM").alias("month_key")).join(found, ["sender", "month_key"], "left").select(
        "sender", "month_key", *(F.coalesce(f"{k}_files", F.lit(0)).cast("long").alias(f"{k}_files") for k in ("payroll", "workbook")),
        "payroll_days", "workbook_days")
