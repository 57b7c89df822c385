"""Decoding ``.xlsx`` workbooks into headerless typed grids, on the executors.

An ``.xlsx`` file is a zip archive of XML parts.  Only values are needed:
sheet order comes from ``xl/workbook.xml`` through its relationships part,
strings from the shared-string table, inline strings or rich-text runs, and
numbers from ``<v>`` (a formula cell by its cached value).  Error cells are
blank, and so are references to strings that the file lacks.  The standard
library's :mod:`zipfile` and :mod:`xml.etree` suffice.  Sheets are streamed
and given out one by one, so memory is bounded by the rows of one sheet.

Each workbook yields one *sheet record* per sheet (``row_idx`` NULL, with its
size) or one error record, plus one *row record* per sheet row.  A filter on
sheet names keeps other sheets from being read at all; sheets keep their
position.  Since rows leave before later sheets are decoded, all sheets to be
read are first checked to be well-formed: a workbook gives all its rows or
none.  Spark runs :func:`decode_batches` with ``mapInArrow``; each workbook is
decoded in one task, once.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa

OLE_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
WORKBOOK_PART = "xl/workbook.xml"

_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")


class WorkbookError(Exception):
    """The workbook's parts cannot be read."""


def workbook_kind(content: bytes | None) -> str:
    """'xlsx' for a complete zip holding xl/workbook.xml, 'xls' for a legacy file, else 'corrupt'."""
    if content is None:
        return "corrupt"
    if content[:8] == OLE_SIGNATURE:
        return "xls"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return "xlsx" if WORKBOOK_PART in z.namelist() else "corrupt"
    except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError):
        return "corrupt"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(elem: ET.Element) -> str:
    """Concatenated <t> text of a string item or inline string, phonetic runs excluded."""
    parts: list[str] = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_list(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part name) in workbook order."""
    wb = ET.fromstring(z.read(WORKBOOK_PART))
    rels_name = "xl/_rels/workbook.xml.rels"
    targets: dict[str, str] = {}
    if rels_name in z.namelist():
        for rel in ET.fromstring(z.read(rels_name)):
            t = rel.get("Target") or ""
            part = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
            targets[rel.get("Id")] = part
    out = []
    for el in wb.iter():
        if _local(el.tag) == "sheet":
            rid = next((v for k, v in el.attrib.items() if _local(k) == "id"), None)
            part = targets.get(rid)
            if part is None:
                raise WorkbookError("sheet without a part")
            out.append((el.get("name"), part))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in z.namelist():
        return []
    root = ET.fromstring(z.read(name))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _sheet_cells(z: zipfile.ZipFile, part: str, strings: list[str]) -> dict[int, dict[int, tuple]]:
    """Non-blank cells of one sheet: {row: {col: (text, num)}}."""
    rows: dict[int, dict[int, tuple]] = {}
    next_row = 0
    cur_row = 0
    next_col = 0
    with z.open(part) as fh:
        for event, el in ET.iterparse(fh, events=("start", "end")):
            name = _local(el.tag)
            if event == "start":
                if name == "row":
                    r = el.get("r")
                    cur_row = int(r) - 1 if r and r.isdigit() else next_row
                    next_row = cur_row + 1
                    next_col = 0
                continue
            if name != "c":
                continue
            ref = el.get("r")
            m = _REF.match(ref) if ref else None
            if m:
                col, row = _col_index(m.group(1)), int(m.group(2)) - 1
            else:
                col, row = next_col, cur_row
            next_col = col + 1
            t = el.get("t") or "n"
            v = None
            inline = None
            for child in el:
                cn = _local(child.tag)
                if cn == "v":
                    v = child.text
                elif cn == "is":
                    inline = _text_of(child)
            value: tuple | None = None
            if t == "s" and v is not None:
                value = (strings[int(v)], None) if v.isdigit() and int(v) < len(strings) else None
            elif t == "inlineStr":
                value = (inline if inline is not None else (v or ""), None)
            elif t == "str":
                value = (v or "", None)
            elif t == "d":
                value = (v, None) if v is not None else None
            elif t == "e":
                value = None
            elif v is not None and v.strip() != "":
                try:
                    value = (None, float(v))
                except ValueError:
                    value = None
            if value is not None:
                rows.setdefault(row, {})[col] = value
            el.clear()
    return rows


# A sheet: its position, name, rows (row_idx, cells), number of rows and number of columns.
Sheet = tuple[int, str, list[tuple[int, list[dict]]], int, int]


def decode_workbook(content: bytes, wanted: Callable[[str], bool] | None = None) -> Iterator[Sheet]:
    """Sheets of an .xlsx workbook in its order, one at a time; only those whose name is `wanted`, if given.

    Rows run from 0 to the last row holding a non-blank cell; blank rows in
    between are kept.  A row's cells run to its last non-blank cell.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            sheets = [(i, *s) for i, s in enumerate(_sheet_list(z)) if wanted is None or wanted(s[0])]
            for _, _, part in sheets:
                with z.open(part) as fh:
                    expat.ParserCreate().ParseFile(fh)
            strings = _shared_strings(z)
            for i, name, part in sheets:
                cells = _sheet_cells(z, part, strings)
                n_rows = max(cells) + 1 if cells else 0
                n_cols = max((max(r) for r in cells.values() if r), default=-1) + 1
                grid = []
                for at in range(n_rows):
                    r = cells.get(at, {})
                    width = max(r) + 1 if r else 0
                    grid.append((at, [{"text": r[j][0], "num": r[j][1]} if j in r else {"text": None, "num": None}
                                      for j in range(width)]))
                yield i, name, grid, n_rows, n_cols
    except WorkbookError:
        raise
    except (zipfile.BadZipFile, KeyError, ValueError, IndexError, ET.ParseError, expat.ExpatError, OSError, EOFError,
            NotImplementedError) as e:
        raise WorkbookError(str(e)) from e


CELL_TYPE = pa.list_(pa.struct([("text", pa.string()), ("num", pa.float64())]))
RECORD_SCHEMA = pa.schema([
    ("path", pa.string()), ("sheet_idx", pa.int32()), ("sheet_name", pa.string()), ("row_idx", pa.int32()),
    ("cells", CELL_TYPE), ("n_rows", pa.int32()), ("n_cols", pa.int32()), ("error", pa.string()),
    ("kind", pa.string()),
])
# Rows per output batch, so one large sheet does not become one huge Arrow batch.
ROWS_PER_BATCH = 4096


def _records(path: str, content: bytes | None, wanted: Callable[[str], bool] | None) -> Iterator[tuple]:
    kind = workbook_kind(content)
    if kind != "xlsx":
        yield (path, None, None, None, None, None, None, kind, kind)
        return
    try:
        for idx, name, grid, n_rows, n_cols in decode_workbook(content, wanted):
            yield (path, idx, name, None, None, n_rows, n_cols, None, kind)
            for row_idx, cells in grid:
                yield (path, idx, name, row_idx, cells, None, None, None, kind)
    except WorkbookError:
        yield (path, None, None, None, None, None, None, "corrupt", kind)


def decode_batches(batches: Iterator[pa.RecordBatch], wanted: Callable[[str], bool] | None = None) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (path, content) batches in, sheet and row records out."""
    buf: list[tuple] = []

    def flush():
        cols = list(zip(*buf)) if buf else [[] for _ in RECORD_SCHEMA.names]
        return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, RECORD_SCHEMA)],
                                          schema=RECORD_SCHEMA)

    for b in batches:
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            for rec in _records(path, content, wanted):
                buf.append(rec)
                if len(buf) >= ROWS_PER_BATCH:
                    yield flush()
                    buf = []
    if buf:
        yield flush()
