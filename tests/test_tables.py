"""Landed tables are found as a file or a folder, by local path or by address."""

from __future__ import annotations

from ledgerline.sources.tables import read_table


def test_tables_are_files_or_folders(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/payroll_wide")
    spark.range(3).write.parquet(f"{scratch}/overhead_lines.parquet")
    for root in (scratch, f"file://{scratch}/"):
        assert read_table(spark, root, "payroll_wide").count() == 2
        assert read_table(spark, root, "overhead_lines").count() == 3
