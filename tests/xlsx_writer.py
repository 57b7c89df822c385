"""A minimal .xlsx writer for tests: values only, shared or inline strings, sparse cell references."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_letters(j: int) -> str:
    s = ""
    j += 1
    while j:
        j, r = divmod(j - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(sheets: list[tuple[str, list[list]]], shared: bool = True, extra_cells: dict | None = None) -> bytes:
    """sheets: (name, rows); a row is a list of str, float or None.  extra_cells: {(sheet, ref): raw xml}."""
    strings: list[str] = []
    index: dict[str, int] = {}
    parts = {}
    for si, (_, rows) in enumerate(sheets):
        xml = [f'<worksheet xmlns="{NS}"><sheetData>']
        for i, row in enumerate(rows):
            cells = []
            for j, v in enumerate(row):
                ref = f"{col_letters(j)}{i + 1}"
                if v is None:
                    continue
                if isinstance(v, str):
                    if shared and (i + j) % 2 == 0:
                        if v not in index:
                            index[v] = len(strings)
                            strings.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{repr(float(v))}</v></c>')
            for (s, ref), raw in (extra_cells or {}).items():
                if s == si and int("".join(ch for ch in ref if ch.isdigit())) == i + 1:
                    cells.append(raw)
            if cells:
                xml.append(f'<row r="{i + 1}">{"".join(cells)}</row>')
        xml.append("</sheetData></worksheet>")
        parts[f"xl/worksheets/sheet{si + 1}.xml"] = "".join(xml)
    wb = [f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>']
    rels = ['<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    for si, (name, _) in enumerate(sheets):
        wb.append(f'<sheet name="{escape(name)}" sheetId="{si + 1}" r:id="rId{si + 1}"/>')
        rels.append(f'<Relationship Id="rId{si + 1}" Type="{RNS}/worksheet" Target="worksheets/sheet{si + 1}.xml"/>')
    wb.append("</sheets></workbook>")
    rels.append("</Relationships>")
    parts["xl/workbook.xml"] = "".join(wb)
    parts["xl/_rels/workbook.xml.rels"] = "".join(rels)
    if strings:
        parts["xl/sharedStrings.xml"] = (f'<sst xmlns="{NS}">' + "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()
