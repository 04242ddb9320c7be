"""Validation of received files: slot rules, month and report labels per file name, and what was landed from each."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T

_YEAR_TOKEN = r"(?U)(?<!\d)20\d{2}(?!\d)"


def inbox_manifest(inbox: DataFrame) -> DataFrame:
    """One row per received file with its validity, reason, month and report labels.

    Payroll and previous-payroll uploads need a month token in their name. Allocation
    uploads need 'allocat' (any case) and a standalone 20dd year. Other slots are invalid.
    """
    name = F.col("file_name")
    slot = F.col("upload_slot")
    month = T.month_from_filename(name)
    is_payroll = slot.isin("payroll", "previous_payroll")
    alloc_ok = (F.lower(name).contains(config.ALLOCATION_NAME_TOKEN) & name.rlike(_YEAR_TOKEN))
    valid = (F.when(is_payroll, month.isNotNull())
             .when(slot == "allocation", F.coalesce(alloc_ok, F.lit(False)))
             .otherwise(F.lit(False)))
    error = (F.when(valid, F.lit(None).cast("string"))
             .when(is_payroll, F.lit("payroll file name needs a month token such as 0325 or 03-25"))
             .when(slot == "allocation", F.lit("allocation file name needs 'allocat' and a year such as 2025"))
             .when(slot.isNull(), F.lit("no upload slot"))
             .otherwise(F.concat(F.lit("unsupported upload slot: "), slot)))
    return inbox.select(
        "file_id", "file_name", "upload_slot", valid.alias("is_valid"), error.alias("error"),
        month.alias("month_key"), T.previous_month(month).alias("previous_month_key"),
        T.period_text(month).alias("period_text"), T.month_suffix(month).alias("suffix"),
        T.sheet_hint(month).alias("sheet_hint"))


def landing_audit(inbox: DataFrame, payroll_wide: DataFrame, workbook_cells: DataFrame,
                  overhead_lines: DataFrame) -> DataFrame:
    """Every file name received or landed, with what was landed from it and how many other files share its content.

    Names match only if exactly equal. Names received with the same set of checksums are counted as one
    before sets are compared, so a content sent under many names makes no pairs.
    """
    received = inbox.where(F.col("file_name").isNotNull())
    contents = received.where(F.col("checksum").isNotNull()).groupBy("file_name").agg(
        F.array_sort(F.collect_set("checksum")).alias("contents"))
    sets = contents.groupBy("contents").agg(F.count("*").alias("names"))
    one = sets.select("contents", F.explode("contents").alias("checksum"))
    other = sets.select(F.col("contents").alias("other"), "names", F.explode("contents").alias("checksum"))
    sharing = one.join(other, "checksum").select("contents", "other", "names").distinct().groupBy("contents").agg(
        (F.sum("names") - 1).alias("same_content_files"))
    counts = [received.groupBy("file_name").agg(F.count("*").alias("times_received"))]
    for lines, name, count in ((payroll_wide, "payroll_lines", F.count_distinct("line_id")),
                               (workbook_cells, "mapping_cells", F.count("*")),
                               (overhead_lines, "overhead_lines", F.count_distinct("line_id"))):
        counts.append(lines.where(F.col("source_file").isNotNull())
                      .groupBy(F.col("source_file").alias("file_name")).agg(count.alias(name)))
    counts.append(contents.join(sharing, "contents").select("file_name", "same_content_files"))
    names = ["times_received", "payroll_lines", "mapping_cells", "overhead_lines", "same_content_files"]
    files = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("file_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    landed = F.col("payroll_lines") + F.col("mapping_cells") + F.col("overhead_lines") > 0
    return files.withColumn("status", F.when(F.col("times_received") == 0, "not_received").when(landed, "landed").otherwise(
        "not_landed"))
