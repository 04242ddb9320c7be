"""Base facts: the long payroll fact, the allocation fact and their rejects.

Wide payroll sheets land one row per sheet row with cells ``c01..c17`` by position;
row 0 of each file holds the header labels. Every file has its own layout, so the
layout (id, name and pay columns) is worked out per file by aggregating its header
and its cells, and then applied to all data rows at once. The per-file layout table
has one row per file, so joining it back is cheap; Spark's adaptive execution
broadcasts it when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import text as T
from ledgerline.functions.matching import first_keyword_rank
from ledgerline.plans.staging import stage

PAYROLL_FACT_COLUMNS = ["line_id", "month_key", "employee_id", "employee_name", "pay_item", "amount",
                        "source_file"]


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each delivered line once.

    Few lines are delivered twice, and then as identical rows with one line_id. They are found by that column
    alone; only these lines are compared, all others stay where they are.

    Ids are first counted by blocks of 64, each with a bit per id: a block with more lines than bits repeats one.
    Neighbouring ids mostly land together, so that few blocks move instead of every id.
    """
    block = F.shiftright("line_id", 6)
    bit = F.expr("shiftleft(1L, CAST(line_id & 63 AS INT))")
    crowded = stage(lines.groupBy(block.alias("block")).agg(F.count("line_id").alias("n"), F.bit_or(bit).alias("ids"))
                    .where(F.col("n") > F.bit_count("ids")).select("block"), "crowded_blocks")
    if crowded.isEmpty():
        return lines
    repeated = stage(lines.select("line_id", block.alias("block")).join(crowded, "block", "left_semi").groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("line_id"), "repeated_lines")
    return lines.join(repeated, "line_id", "left_anti").unionByName(
        lines.join(repeated, "line_id", "left_semi").distinct()).select(*lines.columns)


def cell_columns(payroll_wide: DataFrame) -> list[str]:
    """The cell columns c01, c02, … in order; sheets may be of any width."""
    return sorted((c for c in payroll_wide.columns if re.fullmatch(r"c\d+", c)), key=lambda c: int(c[1:]))


def _cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cells", F.array(*cell_columns(df)))


def payroll_layout(payroll_wide: DataFrame) -> DataFrame:
    """Layout of every payroll file.

    One row per source_file: month_key (from the file name, null without a token),
    id_pos and name_pos (0-based column positions, null when absent), ``pay`` (array of
    ``pos, pay_item`` for every other column holding a number) and ``error``.
    """
    # Copies of a line are identical, so labels and "holds a number" need no de-duplication.
    lines = _cells(payroll_wide.select("source_file", "row_idx", *cell_columns(payroll_wide)))
    # A header line delivered twice must not repeat the file's pay columns.
    header = (lines.where(F.col("row_idx") == 0)
              .select("source_file", F.posexplode("cells").alias("pos", "raw"))
              .select("source_file", "pos", T.strip("raw").alias("label")).distinct())
    # One row of flags per file, reduced where the lines are read.
    numeric = (payroll_wide.where(F.col("row_idx") > 0).groupBy("source_file")
               .agg(F.array(*(F.max(T.is_number(c).cast("int")) for c in cell_columns(payroll_wide))).alias("flags"))
               .select("source_file", F.posexplode("flags").alias("pos", "numeric")))
    label = F.col("label")
    id_rank = F.when(label == config.PAYROLL_ID_EXACT, F.lit(0)).otherwise(
        first_keyword_rank(label, config.PAYROLL_ID_KEYWORDS))
    name_rank = first_keyword_rank(label, config.PAYROLL_NAME_KEYWORDS)
    ranked = header.select("source_file", "pos", "label", id_rank.alias("id_rank"), name_rank.alias("name_rank"))
    roles = ranked.groupBy("source_file").agg(
        F.min(F.when(F.col("id_rank").isNotNull(), F.struct("id_rank", "pos"))).alias("id_b"),
        F.min(F.when(F.col("name_rank").isNotNull(), F.struct("name_rank", "pos"))).alias("name_b"),
    )
    files = payroll_wide.select("source_file").distinct()
    cols = (numeric.where(F.col("numeric") == 1)
            .join(ranked.select("source_file", "pos", "label"), ["source_file", "pos"], "left")
            .join(roles, "source_file", "left")
            .where(F.col("id_b").isNotNull()
                   & (F.col("pos") != F.col("id_b.pos"))
                   & (F.col("name_b").isNull() | (F.col("pos") != F.col("name_b.pos"))))
            .select("source_file", F.struct(
                "pos",
                F.when(F.coalesce(F.col("label"), F.lit("")) == "", F.concat(F.lit("Unnamed: "), F.col("pos")))
                .otherwise(F.col("label")).alias("pay_item")).alias("col"))
            .groupBy("source_file").agg(F.array_sort(F.array_distinct(F.collect_list("col"))).alias("pay")))
    out = files.join(roles, "source_file", "left").join(cols, "source_file", "left")
    return out.select(
        "source_file",
        T.month_from_filename("source_file").alias("month_key"),
        F.col("id_b.pos").alias("id_pos"),
        F.col("name_b.pos").alias("name_pos"),
        F.coalesce(F.col("pay"), F.array().cast("array<struct<pos:int,pay_item:string>>")).alias("pay"),
        F.when(F.col("id_b").isNull(), F.lit("no id column"))
        .when(F.col("pay").isNull(), F.lit("no pay column")).alias("error"),
    )


def detect_pay_columns(layout: DataFrame) -> DataFrame:
    """One row per payroll file and pay column; failing files get one row with an error."""
    ok = (layout.where(F.col("error").isNull())
          .select("source_file", F.explode("pay").alias("c"))
          .select("source_file", F.col("c.pos").cast("int").alias("col_idx"), F.col("c.pay_item").alias("pay_item"),
                  F.lit(None).cast("string").alias("error")))
    bad = layout.where(F.col("error").isNotNull()).select(
        "source_file", F.lit(None).cast("int").alias("col_idx"), F.lit(None).cast("string").alias("pay_item"),
        "error")
    return ok.unionByName(bad)


def payroll_fact(payroll_wide: DataFrame, layout: DataFrame) -> DataFrame:
    """Long payroll fact: one row per data line and pay column holding a non-zero number.

    Files without a month token, id column or pay column contribute nothing.
    """
    usable = layout.where(F.col("month_key").isNotNull() & F.col("error").isNull()).select(
        "source_file", "month_key", "id_pos", "name_pos", "pay")
    lines = _cells(unique_lines(payroll_wide.where(F.col("row_idx") > 0).select(
        "line_id", "source_file", "row_idx", *cell_columns(payroll_wide))))
    joined = lines.join(usable, "source_file")
    cells = F.col("cells")
    # Id and name are cleaned once per line, before the line becomes one row per pay column.
    people = joined.select(
        "line_id", "month_key", "source_file",
        T.clean_id(F.get(cells, F.col("id_pos"))).alias("employee_id"),
        F.when(F.col("name_pos").isNull(), F.lit("")).otherwise(
            T.clean_text(F.get(cells, F.col("name_pos")))).alias("employee_name"),
        "pay", "cells",
    )
    exploded = people.select("line_id", "month_key", "source_file", "employee_id", "employee_name",
                             F.explode("pay").alias("c"), "cells")
    fact = exploded.select(
        "line_id", "month_key", "employee_id", "employee_name",
        F.col("c.pay_item").alias("pay_item"),
        T.to_amount(F.get(cells, F.col("c.pos"))).alias("amount"),
        "source_file",
    ).where(F.col("amount") != 0)
    return fact.select(*PAYROLL_FACT_COLUMNS)


def payroll_rejects(layout: DataFrame) -> DataFrame:
    """Payroll files that cannot be landed, with the reason."""
    reason = (F.when(F.col("month_key").isNull(), F.lit("no month token in file name"))
              .otherwise(F.col("error")))
    return layout.select("source_file", reason.alias("reason")).where(F.col("reason").isNotNull())


ALLOCATION_COLUMNS = ["line_id", "month_key", "vendor_name", "expense_type", "cost_center", "allocated_amount",
                      "source_file", "source_sheet", "source_total"]
SHEET_KEY = ["month_key", "source_file", "sheet_name"]


def latest_delivery(overhead_lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of every allocation sheet, each line_id once.

    The latest loaded_at per sheet is aggregated (one row per sheet) and joined back,
    so no task ever holds a whole sheet. That small table is stored first: with its size known,
    Spark sends it to the lines instead of shuffling them. Copies of a line do not change it.
    """
    lines = unique_lines(overhead_lines)
    latest = stage(overhead_lines.groupBy(*SHEET_KEY).agg(F.max("loaded_at").alias("loaded_at")), "latest_deliveries")
    return lines.join(latest, [*SHEET_KEY, "loaded_at"], "left_semi")


def parse_allocation_lines(lines: DataFrame) -> DataFrame:
    """Allocation columns of overhead lines, with the amount parsed (null when unreadable)."""
    return lines.select(
        "line_id", "month_key",
        F.coalesce(T.strip("vendor"), F.lit(config.UNKNOWN_VENDOR)).alias("vendor_name"),
        F.coalesce(T.strip("expense"), F.lit(config.UNKNOWN_EXPENSE)).alias("expense_type"),
        T.pad_cost_center(T.clean_id("cost_center")).alias("cost_center"),
        T.to_amount("amount").alias("allocated_amount"),
        "source_file",
        F.col("sheet_name").alias("source_sheet"),
        T.accounting_amount("stated_total").alias("source_total"),
        F.col("amount").alias("raw_amount"),
        "loaded_at",
    )


def allocation_fact(overhead_lines: DataFrame) -> DataFrame:
    """Latest delivery of every overhead sheet with parsed amounts and padded cost centers.

    Lines whose amount is not a plain number are left out (see ``allocation_rejects``).
    """
    parsed = parse_allocation_lines(latest_delivery(overhead_lines))
    return parsed.where(F.col("allocated_amount").isNotNull()).select(*ALLOCATION_COLUMNS)


def allocation_rejects(overhead_lines: DataFrame) -> DataFrame:
    """Lines of the latest deliveries whose amount is not a plain number: line_id, sheet and raw amount."""
    parsed = parse_allocation_lines(latest_delivery(overhead_lines))
    return parsed.where(F.col("allocated_amount").isNull()).select(
        "line_id", "month_key", "source_file", "source_sheet", "raw_amount")
