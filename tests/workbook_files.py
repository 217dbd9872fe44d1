"""Build small .xlsx files for tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a workbook from the row XML of each sheet and the XML of each shared string.

    Sheet files are numbered in reverse tab order, so readers must resolve the relationships to find the right file.
    """
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    tabs_xml = "".join(
        f'<sheet name="{name}" sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    relationships = {
        f"s{sheet_id}": (
            "worksheet",
            f"{'/xl/' if sheet_id % 2 else ''}worksheets/sheet{sheet_id}.xml",
        )
        for sheet_id in sheet_ids.values()
    }
    parts = {
        "_rels/.rels": _build_relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_OFFICE_RELATIONSHIPS_NS}"><sheets>{tabs_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            relationships | {"strings": ("sharedStrings", "sharedStrings.xml")}
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for name, rows_xml in sheets.items():
        sheet_xml = f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for path, xml in parts.items():
            package.writestr(path, xml)
    return buffer.getvalue()


def build_listing_workbook(entries: Sequence[tuple]) -> bytes:
    """Build a listing workbook with a header row followed by ``(code, market)`` rows, omitting columns A and C."""
    rows = enumerate([("コード", "市場・商品区分"), *entries], start=1)
    xml = "".join(
        f'<row r="{row_number}">{cell(f"B{row_number}", code)}{cell(f"D{row_number}", market)}</row>'
        for row_number, (code, market) in rows
    )
    return build_workbook(
        {"notes": f'<row r="2">{cell("B2", "9999")}</row>', "Sheet1": xml}
    )


def cell(address: str, value: str | float | None) -> str:
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return (
        f'<c r="{address}"/>'
        if value is None
        else f'<c r="{address}"><v>{value}</v></c>'
    )


def _build_relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{xml}</Relationships>'
