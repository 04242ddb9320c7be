"""Workbooks made by the tests: values, damaged parts, and memory that doesn't grow with a sheet."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pandas as pd

from ledgerline.sources import workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx(sheets, shared=()):
    """Bytes of a workbook whose sheets are given as {name: XML of the rows}."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                      f'2006/relationships">{links}</Relationships>')
        if shared:
            texts = "".join(f"<si><t>{t}</t></si>" for t in shared)
            book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{texts}</sst>")
        for i, rows in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_values_and_damaged_parts(spark, scratch):
    good = ('<row r="1"><c r="A1" t="s"><v>1</v></c><c r="AB1" t="inlineStr"><is><t>in</t><t>line</t></is></c></row>'
            '<row r="4"><c r="B4"><v>12.5</v></c><c r="C4"/><c r="D4" t="s"><v>0</v></c></row>')
    files = {"Allocation 2026 (03) a.xlsx": xlsx({"First": good, "Empty": "", "Damaged": '<row r="1"><c r="A1"><v>1</v></c></row><row'},
                                                 ("", "Code")),
             "Allocation 2026 (04) b.xlsx": b"not a zip file"}
    for name, content in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(content)
    rows = workbook.read_workbooks(spark, scratch).collect()
    cells = {(r.month_key, r.sheet_name, r.sheet_idx, r.row_idx, r.col_idx, r.value) for r in rows if r.error is None}
    assert cells == {("2026-03", "First", 0, 0, 0, "Code"), ("2026-03", "First", 0, 0, 27, "inline"),
                     ("2026-03", "First", 0, 3, 1, "12.5")}
    errors = sorted((r.source_file, r.sheet_name, r.sheet_idx, r.error.split(":")[0]) for r in rows if r.error)
    assert errors == [("Allocation 2026 (03) a.xlsx", "Damaged", 2, "ParseError"),
                      ("Allocation 2026 (04) b.xlsx", None, None, "BadZipFile")]


def packed_sheet(rows):
    name, idx, sheet, shared = next(workbook.workbook_sheets(xlsx({"Long": rows})))
    return pd.DataFrame([dict(source_file="a.xlsx", month_key=None, sheet_name=name, sheet_idx=idx, sheet=sheet,
                              shared_texts=shared, error=None)])


def test_memory_follows_a_chunk_not_the_sheet(monkeypatch):
    monkeypatch.setattr(workbook, "CELLS_AT_ONCE", 500)
    peaks = []
    for n in (2_000, 20_000):
        batch = packed_sheet("".join(f'<row r="{i + 1}"><c r="A{i + 1}"><v>{i}</v></c></row>' for i in range(n)))
        tracemalloc.start()
        seen = 0
        for cells in workbook.read_sheets(iter([batch])):
            assert len(cells) <= 500 and list(cells["value"]) == [str(i) for i in range(seen, seen + len(cells))]
            seen += len(cells)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert seen == n
    assert peaks[1] < 1.5 * peaks[0]


def test_a_late_fault_leaves_no_partial_sheet(monkeypatch):
    monkeypatch.setattr(workbook, "CELLS_AT_ONCE", 3)
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 9))
    batch = packed_sheet(rows + '<row r="9"><c r="A9" t="s"><v>7</v></c></row>')  # names a shared text that isn't there
    [only] = workbook.read_sheets(iter([batch]))
    assert only["error"][0].startswith("IndexError") and only["value"].isna().all()
