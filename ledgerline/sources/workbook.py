"""Reading allocation workbooks (.xlsx) into the long ``cells`` table.

Spark has no spreadsheet source, so workbooks are read with the ``binaryFile``
source (one row per file, with its bytes). An .xlsx file is a zip of XML parts: each file is first
split into its sheets, one row each, which Spark spreads over tasks; then every sheet is read row by row
with the standard library. A task holds its sheets packed, the texts that a workbook's sheets share, and
``CELLS_AT_ONCE`` cells, however long a sheet is.

Only cell values are read (no formulas, styles or dates). A file that can't be opened yields one row with
``error`` set instead of failing the job, and so does a damaged sheet, in place of all its cells.

Output columns: source_file, month_key, sheet_name, sheet_idx, row_idx, col_idx,
value, error. ``month_key`` comes from the workbook name ``... YYYY (MM) ...``.
"""

from __future__ import annotations

import gzip
import io
import os
import re
import shutil
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.staging import stage

CELLS_SCHEMA = ("source_file string, month_key string, sheet_name string, sheet_idx int, row_idx bigint, "
                "col_idx int, value string, error string")
SHEETS_SCHEMA = ("source_file string, month_key string, sheet_name string, sheet_idx int, sheet binary, "
                 "shared_texts binary, error string")
CELLS_AT_ONCE = 50_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")
_MONTH = re.compile(r"(20\d{2})\s*\((\d{1,2})\)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _packed(book: zipfile.ZipFile, part: str) -> bytes:
    """One part of a workbook, compressed on its own; never held unpacked."""
    out = io.BytesIO()
    with book.open(part) as source, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as target:
        shutil.copyfileobj(source, target)
    return out.getvalue()


def workbook_sheets(content: bytes) -> Iterator[tuple[str, int, bytes, bytes | None]]:
    """(name, position, packed sheet, packed shared texts) of every sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        texts = "xl/sharedStrings.xml"
        shared = _packed(book, texts) if texts in book.namelist() else None
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target").lstrip("/") for r in rels.findall("p:Relationship", _NS)}
        sheets = ElementTree.fromstring(book.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS)
        for idx, sheet in enumerate(sheets):
            part = target[sheet.get(f"{{{_NS['r']}}}id")]
            yield sheet.get("name"), idx, _packed(book, part if part.startswith("xl/") else f"xl/{part}"), shared


def _elements(packed: bytes, name: str) -> Iterator[ElementTree.Element]:
    """Elements of one name in a packed part, one at a time; each is released once the next is asked for."""
    above = []
    for event, node in ElementTree.iterparse(gzip.GzipFile(fileobj=io.BytesIO(packed)), ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == f"{{{_NS['m']}}}{name}":
            yield node
            above[-1].clear()


def sheet_cells(sheet: bytes, shared: list[str]) -> Iterator[tuple[int, int, str]]:
    """(row, column, value) of every non-empty cell of a packed sheet, in sheet order."""
    for row in _elements(sheet, "row"):
        for cell in row.iterfind("m:c", _NS):
            ref = _REF.match(cell.get("r", ""))
            if ref is None:
                continue
            kind = cell.get("t")
            if kind == "inlineStr":
                value = _text(cell)
            else:
                value = cell.findtext("m:v", "", _NS)
                if kind == "s" and value:
                    value = shared[int(value)]
            if value:
                yield int(ref.group(2)) - 1, _col_index(ref.group(1)), value


def in_chunks(read: Callable[[], Iterator], size: int) -> Iterator[list]:
    """What ``read`` yields, in lists of ``size``.

    More than one list is read to the end once before the first leaves, so a fault further down shows
    before anything was returned.
    """
    rows = read()
    first = list(islice(rows, size))
    if len(first) < size:
        yield first
        return
    for _ in rows:
        pass
    rows = read()
    while chunk := list(islice(rows, size)):
        yield chunk


def _month_of(name: str):
    m = _MONTH.search(name)
    return f"{m.group(1)}-{int(m.group(2)):02d}" if m else None


def _split_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sheet of each file, or one with the error that keeps the file from being opened."""
    columns = ["sheet_name", "sheet_idx", "sheet", "shared_texts", "error"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = os.path.basename(path.replace("%20", " "))
            try:
                rows = [(*sheet, None) for sheet in workbook_sheets(bytes(content))]
            except Exception as exc:  # any unreadable file becomes an error row
                rows = [(None, None, None, None, f"{type(exc).__name__}: {exc}")]
            yield pd.DataFrame(rows, columns=columns).assign(source_file=name, month_key=_month_of(name))


def read_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells of packed sheets, ``CELLS_AT_ONCE`` at a time; errors pass through."""
    for batch in batches:
        for s in batch.itertuples(index=False):
            of = dict(source_file=s.source_file, month_key=s.month_key, sheet_name=s.sheet_name, sheet_idx=s.sheet_idx)
            error = s.error
            if error is None:
                try:
                    shared = [_text(t) for t in _elements(s.shared_texts, "si")] if s.shared_texts else []
                    for cells in in_chunks(lambda: sheet_cells(s.sheet, shared), CELLS_AT_ONCE):
                        yield pd.DataFrame(cells, columns=["row_idx", "col_idx", "value"]).assign(**of, error=None)
                except Exception as exc:  # any damaged sheet becomes an error row
                    error = f"{type(exc).__name__}: {exc}"
            if error is not None:
                yield pd.DataFrame([dict(of, row_idx=None, col_idx=None, value=None, error=error)])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Non-empty cells of every workbook under ``path``; unreadable files and sheets give an error row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    sheets = files.mapInPandas(_split_workbooks, SHEETS_SCHEMA).repartition("source_file", "sheet_idx")
    return sheets.mapInPandas(read_sheets, CELLS_SCHEMA)


def payroll_sheet_rows(cells: DataFrame) -> DataFrame:
    """Payroll workbooks as landed payroll rows: the first sheet, one row per sheet row.

    ``cells`` is the output of ``read_workbooks`` over payroll files. Each row of the first
    sheet (sheet_idx 0) becomes (source_file, row_idx, c01, c02, …), as wide as the widest
    sheet, the header row included, so the payroll layout and fact read it like any landed
    payroll table. Empty rows do not appear (the reader keeps non-empty cells only); unreadable files are left out here and reported by the reader's error
    rows. line_id numbers rows by file name, then row; loaded_at is the time of this read.
    The pivot is one aggregation per (file, row) with a fixed column list.

    Layout and fact go over the rows several times. Cells and rows are stored, so that every workbook is opened once.
    """
    sheet = stage(cells.where((F.col("sheet_idx") == 0) & F.col("error").isNull()).select(
        "source_file", "row_idx", "col_idx", "value"), "payroll_sheet_cells")
    cols = [f"c{i + 1:02d}" for i in range((sheet.agg(F.max("col_idx")).first()[0] or 0) + 1)]
    wide = sheet.groupBy("source_file", "row_idx").agg(
        *[F.max(F.when(F.col("col_idx") == i, F.col("value"))).alias(c) for i, c in enumerate(cols)])
    # Files are numbered over the list of file names, a table with one row per file.
    files = sheet.select("source_file").distinct().withColumn(
        "_file_no", F.row_number().over(Window.orderBy("source_file")).cast("bigint"))
    return stage(wide.join(files, "source_file").select(
        ((F.col("_file_no") * F.lit(1 << 32)) + F.col("row_idx")).alias("line_id"), "source_file",
        F.current_timestamp().alias("loaded_at"), "row_idx", *cols), "payroll_sheet_rows")
