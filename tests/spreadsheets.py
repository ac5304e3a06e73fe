"""Helpers for building small XLSX files for round-trip tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Complete cell XML, written verbatim without a cell reference."""


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="rId{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{elements}</Relationships>'


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_text: bool = True
) -> bytes:
    """Build an XLSX file with the given rows on each sheet. Cells set to None are omitted."""
    shared_strings: list[str] = []

    def build_cell_xml(value: object, cell_ref: str) -> str:
        if value is None or isinstance(value, RawCell):
            return value or ""
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared_text:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            build_cell_xml(value, f"{chr(65 + i)}{row_number}")
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = [f"sheets/part{9 - index}.xml" for index in range(len(sheets))]
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="rId{i}"/>' for i, name in enumerate(sheets)
    )
    relationships = [
        *(("worksheet", part) for part in parts),
        ("sharedStrings", "/xl/texts.xml"),
    ]
    members = {
        "_rels/.rels": _build_relationships_xml([("officeDocument", "xl/book.xml")]),
        "xl/_rels/book.xml.rels": _build_relationships_xml(relationships),
        "xl/book.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheet_elements}</sheets></workbook>'
        ),
    }
    for part, rows in zip(parts, sheets.values()):
        rows_xml = "".join(
            build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, 1)
        )
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"xl/{part}"] = sheet_xml
    members["xl/texts.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
