"""Payroll files delivered as CSV, each with its own columns.

A file is read whole by one task under its own header row; commas, quotes, line breaks and outer
spaces stay in their cells, and an empty cell is null. A file that isn't UTF-8 gives one row with ``error``.
"""

from __future__ import annotations

import csv
import io
import itertools

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_SCHEMA = "source_file string, row_idx bigint, cells array<string>, error string"
BATCH_ROWS = 10_000
MAX_CELL = 2**31 - 1


def csv_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The name and content of every CSV file in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content")


def _parse(batches):
    csv.field_size_limit(MAX_CELL)
    for batch in batches:
        for name, content in zip(batch["source_file"], batch["content"]):
            rows = enumerate(csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")))
            try:
                while chunk := list(itertools.islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame({"source_file": name, "row_idx": [i for i, _ in chunk],
                                        "cells": [[cell or None for cell in row] for _, row in chunk], "error": None})
            except UnicodeDecodeError as problem:
                yield pd.DataFrame({"source_file": [name], "row_idx": [None], "cells": [None], "error": [str(problem)]})


def csv_rows(files: DataFrame) -> DataFrame:
    """Rows of CSV files given as (source_file, content); row 0 is a file's header."""
    return files.select("source_file", "content").mapInPandas(_parse, ROWS_SCHEMA)


def landed_rows(rows: DataFrame) -> DataFrame:
    """Rows of readable CSV files as landed payroll rows, as wide as the widest file."""
    bad = rows.where(F.col("error").isNotNull()).select("source_file")
    width = rows.agg(F.max(F.size("cells"))).first()[0] or 1
    return rows.join(bad, "source_file", "left_anti").select(
        F.col("row_idx").alias("line_id"), "source_file", "row_idx",
        *[F.get("cells", F.lit(i)).alias(f"c{i + 1:02d}") for i in range(width)])
