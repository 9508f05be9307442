"""Decode delivered spreadsheet workbooks (.xlsx) on the cluster.

Workbook files are read with Spark's ``binaryFile`` source and decoded inside
the tasks (``mapInArrow``), one file at a time, so parallelism is across
files and no file content passes through the driver.  A workbook cannot be
split, but its size is bounded by the format (at most 1,048,576 rows per
sheet), and the number of files per task by ``spark.sql.files.maxPartitionBytes``.

Every cell comes back as text, the way the sheets are landed: shared and
inline strings as written, booleans as ``True``/``False``, numbers as the
shortest decimal of the same value, and numbers in a date format as
``YYYY-MM-DD HH:MM:SS``.  Errors and markers of a missing value are null.  The
first row holds the headers; a repeated header gets a ``_1``, ``_2`` suffix
by position and columns with a blank header are dropped.

Most sheets are plain: every cell names its place and holds one text or value.
Their cells are found by one pattern, some megabytes at a time, and put into columns
together; of cells that differ only in place and text, the XML parser sees one.  Sheets
with anything else, such as formatted parts of a text, comments or broken XML, are read
row by row as a tree.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lastmile.operators.columns import dedupe_headers

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{" + _NS["m"] + "}"
# Built-in number formats that display dates or times (ECMA-376, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(45, 48))
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_COLUMN = re.compile(r"^([A-Z]+)")
# Texts that stand for a missing value.
MISSING_MARKERS = frozenset(
    ["", "#N/A", "#N/A N/A", "#NA", "N/A", "NA", "n/a", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None"]
    + ["1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)
# Decoded rows handed to Spark at a time.
SLICE_ROWS = 10_000
# Bytes of a sheet that are decoded at a time.
PIECE_BYTES = 4 << 20
# A row's attributes, or a cell's column, opening tags, text and closing tags.
_ROW_OR_CELL = re.compile(
    r'<row\b([^<>]*>)|<c r="([A-Z]+)[0-9]+"([^<>]*>(?:<v>|<is><t[^<>]*>)?)([^<]*)((?:</v>|</t></is>)?</c>)?'
)
_ESCAPE = re.compile("&(?:#([0-9]+);|#x([0-9a-fA-F]+);|(amp|lt|gt|quot|apos);)?")
_ESCAPED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
# Characters that XML forbids, and one that it changes.
_CONTROLS = bytes(set(range(32)) - set(b"\t\n"))


def _column_index(ref: str) -> int:
    letters = _CELL_COLUMN.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    for s in book.findall("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            target = targets[s.get("{" + _NS["r"] + "}id")]
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return None


def _text(item) -> str:
    """The text of a string item; reading aids for Asian scripts are left out."""
    runs = (part.find("m:t", _NS) if part.tag == _M + "r" else part for part in item if part.tag in (_M + "t", _M + "r"))
    return "".join(t.text or "" for t in runs if t is not None)


def _epoch(zf: zipfile.ZipFile) -> dt.datetime:
    """Day 0 of the workbook's date numbers: some count from 1904."""
    settings = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if from_1904 else _EXCEL_EPOCH


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.findall("m:numFmts/m:numFmt", _NS)
    }

    def is_date(fmt_id: int) -> bool:
        if fmt_id in _BUILTIN_DATE_FORMATS:
            return True
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt_id, "")).lower()
        return bool(code) and any(ch in code for ch in "dmyhs")

    xfs = root.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if is_date(int(xf.get("numFmtId", "0")))}


def _number_text(stored: str) -> str:
    """The shortest decimal of the same double, whole numbers without a point."""
    text = format(Decimal(repr(float(stored))), "f")
    return text.removesuffix(".0")


def _date_text(moment: dt.datetime) -> str:
    return (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0, tzinfo=None).isoformat(" ")


class _Values:
    """What the stored values of a workbook's cells mean."""

    def __init__(self, zf: zipfile.ZipFile):
        self.shared, self.date_styles, self.epoch = _shared_strings(zf), _date_styles(zf), _epoch(zf)

    def text(self, kind: str, style: int, value: str | None) -> str | None:
        if not value or kind == "e":
            return None
        if kind == "s":
            return self.shared[int(value)]
        if kind == "b":
            return "True" if value.strip() == "1" else "False"
        if kind == "d":
            return _date_text(dt.datetime.fromisoformat(value.strip()))
        if kind != "n":
            return value
        if style in self.date_styles:
            return _date_text(self.epoch + dt.timedelta(days=float(value)))
        return _number_text(value)


def _cell_text(c, values: _Values) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        item = c.find("m:is", _NS)
        return "" if item is None else _text(item)
    return values.text(kind, int(c.get("s", "0")), c.findtext("m:v", None, _NS))


def _tree_rows(sheet, values: _Values) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: text}) for every row of any sheet."""
    number = 0
    for _, elem in ElementTree.iterparse(sheet):
        if elem.tag != _M + "row":
            continue
        cells = {}
        for position, c in enumerate(elem.findall("m:c", _NS)):
            ref = c.get("r")
            cells[_column_index(ref) if ref else position] = _cell_text(c, values)
        # A row without a number follows the one before it.
        number = int(elem.get("r") or number + 1)
        yield number, cells
        elem.clear()


def _tree_tables(sheet, values: _Values) -> Iterator[pa.Table]:
    rows, headers = _tree_rows(sheet, values), 1
    while some := list(itertools.islice(rows, SLICE_ROWS)):
        places = sorted({place for _, cells in some for place in cells})
        for _, cells in some[headers:]:
            cells.update({place: None for place, text in cells.items() if text in MISSING_MARKERS})
        columns = {str(i): pa.array([cells.get(i) for _, cells in some], pa.string()) for i in places}
        yield pa.table({"fila": pa.array([n for n, _ in some], pa.int64()), **columns})
        headers = 0


# Sheets are decoded into tables of ``fila`` and a column for every place, the row of
# headers first; below it, markers of a missing value are null.
class _NotPlain(Exception):
    """The sheet has to be read as a tree."""


def _pieces(sheet) -> Iterator[tuple[str, str]]:
    """The rows of a sheet as text, some whole rows at a time, and all text before them."""
    head, rest = "", b""
    while data := sheet.read(PIECE_BYTES):
        whole, end, rest = (rest + data).rpartition(b"</row>")
        if not end:
            continue
        if not head:
            before, begun, whole = whole.partition(b"<sheetData>")
            head = (before + begun).decode()
            encoding = re.search("encoding=.([^\"']*)", head)
            if not begun or f'xmlns="{_NS["m"]}"' not in head or encoding and encoding[1].lower() != "utf-8":
                raise _NotPlain
        if len(whole.translate(None, _CONTROLS)) < len(whole) or b"\xef\xbf" in whole:
            raise _NotPlain
        yield head, (whole + end).decode()
    if not head or b"<row" in rest:
        raise _NotPlain
    ElementTree.fromstring(head + rest.decode())


def _unescaped(text: str) -> str:
    def character(found: re.Match) -> str:
        decimal, hexadecimal, name = found.groups()
        code = int(decimal or hexadecimal or "0", 10 if decimal else 16)
        if not name and (code < 32 or code > 0xD7FF):
            raise _NotPlain
        return _ESCAPED[name] if name else chr(code)

    return _ESCAPE.sub(character, text) if "&" in text else text


def _changed(texts: pa.Array, where: np.ndarray, new: list[str | None]) -> pa.Array:
    return pc.replace_with_mask(texts, pa.array(where), pa.array(new, pa.string()))


def _plain_tables(sheet, values: _Values) -> Iterator[pa.Table]:
    number = done = 0
    for head, piece in _pieces(sheet):
        rows, letters, opened, texts, closed = (pa.array(part, pa.string()) for part in zip(*_ROW_OR_CELL.findall(piece)))
        starts = pc.equal(letters, "").to_numpy(zero_copy_only=False)
        tags = ["<row" + row + ("" if row.endswith("/>") else "</row>") for row in rows.filter(pa.array(starts)).to_pylist()]
        numbers, known = [], sum(tag.count("<") for tag in tags)
        for row in ElementTree.fromstring("".join([head, *tags, "</sheetData></worksheet>"])).iter(_M + "row"):
            number = int(row.get("r") or number + 1)
            numbers.append(number)

        if "&" in piece:
            escaped = pc.match_substring(texts, "&")
            texts = _changed(texts, escaped.to_numpy(zero_copy_only=False), [_unescaped(t) for t in texts.filter(escaped).to_pylist()])
        opened, closed = opened.dictionary_encode(), closed.dictionary_encode()
        forms = opened.indices.to_numpy().astype(np.int64) * len(closed.dictionary) + closed.indices.to_numpy()
        forms[starts] = -1
        for form in np.unique(forms[~starts]):
            tags = [part.dictionary[int(at)].as_py() for part, at in zip((opened, closed), divmod(form, len(closed.dictionary)))]
            cell, these = ElementTree.fromstring("<c" + "".join(tags)), forms == form
            known += int(these.sum()) * (1 + "".join(tags).count("<"))
            kind = cell.get("t", "n")
            if kind != "inlineStr":
                stored = texts.filter(pa.array(these)).to_pylist() if cell.find("v") is not None else [None] * int(these.sum())
                texts = _changed(texts, these, [values.text(kind, int(cell.get("s", "0")), value) for value in stored])
            elif cell.find("is") is None:
                texts = _changed(texts, these, [None] * int(these.sum()))
        if known != piece.count("<"):
            raise _NotPlain

        owner, coded = np.cumsum(starts) - 1, letters.dictionary_encode()
        data = pa.array(owner + done > 0)
        texts = pc.if_else(pc.and_(data, pc.is_in(texts, pa.array(sorted(MISSING_MARKERS)))), None, texts)
        columns = np.array([_column_index(name) if name else -1 for name in coded.dictionary.to_pylist()])
        place = np.full((columns.max() + 1, len(numbers)), -1)
        place[columns[coded.indices.to_numpy()[~starts]], owner[~starts]] = np.flatnonzero(~starts)
        placed = texts.take(pa.array(place.ravel(), mask=place.ravel() < 0))
        filled = {str(i): placed.slice(i * len(numbers), len(numbers)) for i in range(len(place))}
        yield pa.table({"fila": pa.array(numbers, pa.int64()), **filled})
        done += len(numbers)


def decode_sheet(content: bytes, sheet: str) -> tuple[list[str], pa.Table]:
    """Headers (deduplicated, blanks as "") and data rows of one sheet: ``fila``
    and a column of text for every header, named by its position."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    part, tables = _sheet_part(zf, sheet), []
    if part is not None:
        values = _Values(zf)
        try:
            with zf.open(part) as opened:
                tables = list(_plain_tables(opened, values))
        except (_NotPlain, ElementTree.ParseError, UnicodeDecodeError):
            with zf.open(part) as opened:
                tables = list(_tree_tables(opened, values))
    if not tables:
        return [], pa.table({"fila": pa.array([], pa.int64())})
    table = pa.concat_tables(tables, promote_options="default")
    width = max((int(name) + 1 for name in table.column_names[1:]), default=0)
    columns = [table[str(i)] if str(i) in table.column_names else pa.nulls(len(table), pa.string()) for i in range(width)]
    headers = dedupe_headers([column[0].as_py() for column in columns])
    return headers, pa.table([table["fila"], *columns], names=["fila", *map(str, range(width))]).slice(1)


def decode_workbook(content: bytes, sheet: str) -> tuple[list[str], list[tuple[int, list[str | None]]]]:
    """The same as Python values: every row's number and texts."""
    headers, table = decode_sheet(content, sheet)
    numbers, *columns = (column.to_pylist() for column in table.columns)
    return headers, [(n, [column[at] for column in columns]) for at, n in enumerate(numbers)]


def named_rows(content: bytes, sheet: str, columns: list[str]) -> pa.Table:
    """Row number and the named columns of every data row; null where a sheet
    lacks a column."""
    headers, table = decode_sheet(content, sheet)
    where = {h: str(i) for i, h in enumerate(headers) if h}
    named = [table[where[c]] if c in where else pa.nulls(len(table), pa.string()) for c in columns]
    return pa.table([table["fila"], *named], names=["fila", *columns])


def _slices(rows: pa.Table, schema: pa.Schema, **same) -> Iterator[pa.RecordBatch]:
    """The rows in parts for Spark, after columns with the same value in all of them."""
    for start in range(0, len(rows), SLICE_ROWS):
        part = rows.slice(start, SLICE_ROWS).combine_chunks()
        first = [pa.repeat(pa.scalar(value, schema.field(name).type), len(part)) for name, value in same.items()]
        yield from pa.table([*first, *part.columns], schema=schema).to_batches()


def _file_name(path: str) -> str:
    return posixpath.basename(path)


def _header_frames(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for content in pdf["content"]:
                headers, _ = decode_sheet(bytes(content), sheet)
                out.extend((i, h) for i, h in enumerate(headers) if h)
            yield pd.DataFrame(out, columns=["posicion", "encabezado"])

    return run


def workbook_headers(files: DataFrame, sheet: str) -> list[str]:
    """The union of the sheet's named headers over all files, ordered by
    position.  Only the (few) distinct header names reach the driver."""
    schema = StructType([StructField("posicion", LongType()), StructField("encabezado", StringType())])
    found = files.select("content").mapInPandas(_header_frames(sheet), schema)
    ordered = found.groupBy("encabezado").agg(F.min("posicion").alias("p")).orderBy("p", "encabezado")
    return [r["encabezado"] for r in ordered.collect()]


def _schema(numbers: list[str], names: list[str]) -> pa.Schema:
    return pa.schema([(name, pa.int64() if name in numbers else pa.string()) for name in names])


def _row_batches(sheet: str, columns: list[str], file_col: str, row_col: str):
    schema = _schema([row_col], [file_col, row_col, *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = named_rows(content.as_py(), sheet, columns)
                yield from _slices(rows, schema, **{file_col: _file_name(path.as_py())})

    return run


def read_workbooks(
    spark: SparkSession,
    paths: str | list[str],
    sheet: str,
    columns: list[str] | None = None,
    file_col: str = "archivo",
    row_col: str = "fila",
) -> DataFrame:
    """Sheet rows of every workbook under ``paths`` as text.

    ``columns`` fixes the output headers; when omitted they are discovered
    from the files first.  Output: ``archivo`` (file name), ``fila`` (sheet
    row number, header is row 1) and one text column per header.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    _ship_by_value()
    if columns is None:
        columns = workbook_headers(files, sheet)
    schema = StructType(
        [StructField(file_col, StringType()), StructField(row_col, LongType())]
        + [StructField(c, StringType()) for c in columns]
    )
    return files.select("path", "content").mapInArrow(_row_batches(sheet, columns, file_col, row_col), schema)


def _received_batches(sheet: str, columns: list[str], names: list[str]):
    schema = _schema(["libro_id", "fila"], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for book, file, content in zip(batch["libro_id"], batch["archivo"], batch["contenido"]):
                content = content.as_py()
                try:
                    damaged = zipfile.ZipFile(io.BytesIO(content or b"")).testzip()
                    if damaged:
                        raise zipfile.BadZipFile(f"damaged part {damaged}")
                    rows, problem = named_rows(content, sheet, columns), None
                except Exception as error:  # A broken file can fail in any step of the decoding.
                    rows = pa.table([pa.nulls(1, schema.field(n).type) for n in ["fila", *columns]], names=["fila", *columns])
                    problem = f"{type(error).__name__}: {error}"
                yield from _slices(rows, schema, libro_id=book.as_py(), archivo=file.as_py(), problema=problem)

    return run


def decode_received(books: DataFrame, sheet: str, columns: list[str]) -> DataFrame:
    """Sheet rows of the workbooks held in ``contenido``, as text.

    Output: ``libro_id``, ``archivo``, ``problema``, ``fila`` and the columns.
    A workbook that cannot be read gives a single row that says why in
    ``problema`` and has no ``fila``; one without the sheet gives no row.
    """
    _ship_by_value()
    names = ["libro_id", "archivo", "problema", "fila", *columns]
    numbers = {"libro_id", "fila"}
    schema = StructType([StructField(n, LongType() if n in numbers else StringType()) for n in names])
    return books.select("libro_id", "archivo", "contenido").mapInArrow(_received_batches(sheet, columns, names), schema)


def _ship_by_value() -> None:
    """Send this module's code with the tasks, so executors need not have
    the library installed to decode."""
    from pyspark import cloudpickle

    from lastmile.operators import columns

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(columns)
