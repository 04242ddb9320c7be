"""Readers of the landed tables.

Each landed table is a Parquet dataset (a file or a folder) under one root folder:
``payroll_wide``, ``workbook_cells``, ``overhead_lines`` and ``inbox_files``. The
readers only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PAYROLL_WIDE = "payroll_wide"
WORKBOOK_CELLS = "workbook_cells"
OVERHEAD_LINES = "overhead_lines"
INBOX_FILES = "inbox_files"

# Cell columns of a wide payroll sheet, by position.
PAYROLL_CELL_COLUMNS = tuple(f"c{i:02d}" for i in range(1, 18))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of a landed table: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    folder = f"{root.rstrip('/')}/{name}"
    return f"{folder}.parquet" if path_exists(spark, f"{folder}.parquet") else folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, name))


@dataclass(frozen=True)
class Landed:
    """The four landed tables of one delivery root."""

    payroll_wide: DataFrame
    workbook_cells: DataFrame
    overhead_lines: DataFrame
    inbox_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landed":
        return cls(
            payroll_wide=read_table(spark, root, PAYROLL_WIDE),
            workbook_cells=read_table(spark, root, WORKBOOK_CELLS),
            overhead_lines=read_table(spark, root, OVERHEAD_LINES),
            inbox_files=read_table(spark, root, INBOX_FILES),
        )
