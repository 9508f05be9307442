"""Workbook decoding on a hand-built .xlsx: shared strings, a date-formatted
serial, a boolean, sparse cells, a repeated and a blank header.  The
workbook content is made up for the test."""

from __future__ import annotations

import io
import os
import zipfile

from lastmile.plans.refresh import land_workbooks
from lastmile.sources import workbooks
from lastmile.sources.store import TableStore
from lastmile.sources.workbooks import _number_text, decode_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

SHEET = f"""<worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>1</v></c>
<c r="E1" t="s"><v>2</v></c><c r="F1" t="s"><v>3</v></c></row>
<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="inlineStr"><is><t> recibido </t></is></c>
<c r="C2" t="s"><v>5</v></c><c r="D2"><v>7</v></c><c r="E2" s="1"><v>46083.5</v></c><c r="F2" t="b"><v>1</v></c></row>
<row r="4"><c r="A4" t="s"><v>6</v></c><c r="F4" t="b"><v>0</v></c></row>
</sheetData></worksheet>"""
STRINGS = ["Nº de Etiqueta", "Estado", "Fecha", "Activa", "SO1-1", "cerrado", "SO2-1"]


# Made up for the test: rows and cells without references, a day number in a
# workbook that counts from 1904, date cells in ISO form, and a reading aid.
PLAIN_SHEET = f"""<worksheet xmlns="{MAIN}"><sheetData>
<row><c t="inlineStr"><is><t>Fecha</t></is></c><c t="inlineStr"><is><r><t>No</t></r><r><t>ta</t></r><rPh sb="0" eb="1"><t>x</t></rPh></is></c></row>
<row><c s="1"><v>44621.5</v></c><c t="d"><v>2026-03-02T08:15:00</v></c></row>
<row r="5"><c t="d"><v>2026-03-02</v></c></row><row><c><v>3</v></c></row>
</sheetData></worksheet>"""


def workbook(sheet: str = SHEET, settings: str = "") -> bytes:
    shared = "".join(f"<si><t>{s}</t></si>" for s in STRINGS)
    parts = {
        "[Content_Types].xml": "<Types xmlns=\"http://schemas.openxmlformats.org/package/2006/content-types\"/>",
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets>'
        f'<sheet name="Otra" sheetId="1" r:id="rId1"/><sheet name="DEVOLUCIONES" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
        f'<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="x"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{shared}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_decode_headers_and_cells():
    headers, rows = decode_workbook(workbook(), "DEVOLUCIONES")
    assert headers == ["Nº de Etiqueta", "Estado", "Estado_1", "", "Fecha", "Activa"]
    assert rows[0] == (2, ["SO1-1", " recibido ", "cerrado", "7", "2026-03-02 12:00:00", "True"])
    assert rows[1] == (4, ["SO2-1", None, None, None, None, "False"])
    assert decode_workbook(workbook(), "NO EXISTE") == ([], [])


def test_rows_without_numbers_and_other_kinds_of_dates():
    headers, rows = decode_workbook(workbook(PLAIN_SHEET, '<workbookPr date1904="1"/>'), "DEVOLUCIONES")
    assert headers == ["Fecha", "Nota"]
    assert rows == [
        (2, ["2026-03-02 12:00:00", "2026-03-02 08:15:00"]), (5, ["2026-03-02 00:00:00", None]), (6, ["3", None])
    ]


def test_read_workbooks_on_spark(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for name in ("devoluciones_CT01_20260302_1.xlsx", "devoluciones_CT02_20260302_2.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(workbook())
    df = read_workbooks(spark, folder, "DEVOLUCIONES")
    assert df.columns == ["archivo", "fila", "Nº de Etiqueta", "Estado", "Estado_1", "Fecha", "Activa"]
    rows = sorted(tuple(r) for r in df.collect())
    assert len(rows) == 4
    assert rows[0] == ("devoluciones_CT01_20260302_1.xlsx", 2, "SO1-1", " recibido ", "cerrado", "2026-03-02 12:00:00", "True")


def test_received_workbooks_land_and_damaged_ones_are_listed(spark, scratch):
    # The files are made up for the test; three of them are broken on purpose.
    good = workbook()
    books = spark.createDataFrame(
        [(1, "a.xlsx", good), (2, "b.xlsx", good[: len(good) // 2]), (3, "c.xlsx", None), (4, "d.xlsx", b""), (5, "e.xlsx", good)],
        "libro_id bigint, archivo string, contenido binary",
    )
    headers = {"Nº de Etiqueta": "nro_etiqueta", "Estado": "estado_recepcion", "Estado_1": "estado_devolucion", "Seller": "seller"}
    store = TableStore(spark, os.path.join(scratch, "store"))
    landed = land_workbooks(store, books, "DEVOLUCIONES", headers, "bronze_devoluciones", "DEVOLUCIONES", "2026-03-02T20:00:00")
    assert landed.columns[:6] == ["libro_id", "fila", *headers.values()]
    rows = sorted(tuple(r)[:6] for r in landed.collect())
    assert rows == [
        (book, *row)
        for book in (1, 5)
        for row in [(2, "SO1-1", " recibido ", "cerrado", None), (4, "SO2-1", None, None, None)]
    ]
    broken = store.read("bronze_devoluciones_ilegibles").collect()
    assert sorted(r["libro_id"] for r in broken) == [2, 3, 4] and all(r["problema"] for r in broken)
    assert land_workbooks(store, books, "OTRA", headers, "bronze_otra", "OTRA", "x").count() == 0


def test_number_text():
    stored = {"0.089800000000000005": "0.0898", "12.0": "12", "1E-5": "0.00001", "-3": "-3", "1E21": "1000000000000000000000"}
    assert {s: _number_text(s) for s in stored} == stored


def test_plain_sheets_are_not_read_as_trees(monkeypatch):
    """Large sheets decode in time only by columns; the row-by-row way gives the same."""
    # Made up for the test: escapes, an empty row, markers of a missing value and all kinds of cells.
    rows = [
        '<row r="1"><c r="A1" t="inlineStr"><is><t>NA</t></is></c><c r="C1" t="str"><v>a &amp; b</v></c></row>',
        '<row r="2" spans="1:3"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> &lt;&#233;&#xE9;&gt; </t></is></c><c r="C2" s="1"><v>1.5</v></c></row>',
        '<row r="4"/><row><c r="B5" s="2"/><c r="A5" t="e"><v>#N/A</v></c><c r="C5" t="b"><v>1</v></c></row>',
        '<row r="9"><c r="A9" t="inlineStr"><is><t>NA</t></is></c><c r="AB9" t="s"><v>4</v></c><c r="C9"></c></row>',
    ]
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows * 3)}</sheetData></worksheet>'
    as_tree = decode_workbook(workbook(sheet.replace("</sheetData>", "<!-- made up --></sheetData>")), "DEVOLUCIONES")
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 500)
    monkeypatch.delattr(workbooks, "_tree_tables")
    headers, data = decode_workbook(workbook(sheet), "DEVOLUCIONES")
    assert (headers, data) == as_tree
    assert headers[:3] == ["NA", "", "a & b"] and len(headers) == 28
    assert data[0] == (2, [" <éé> ", None, "1899-12-31 12:00:00", *[None] * 25])
    assert data[1:3] == [(4, [None] * 28), (5, [None, None, "True", *[None] * 25])]
    assert data[3] == (9, [None] * 27 + ["SO1-1"])
