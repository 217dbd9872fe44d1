"""Pure Python reference implementations of the logic shared by jobs that have no reference SQL query."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from itertools import pairwise
from math import inf

from tests.support import read_records

Series = dict[str, dict[date, float]]


def is_positive(value: float | None) -> bool:
    return value is not None and 0 < value < inf


def series(data_dir: str, column: str = "close") -> Series:
    """Return each code's daily values of ``column``, in date order."""
    tie_break = 1 if column == "close" else -1
    valid_rows = [
        row for row in read_records(data_dir, "stocks") if is_positive(row[column])
    ]
    values_by_code: Series = defaultdict(dict)
    for row in sorted(
        valid_rows, key=lambda row: (row["datetime"], tie_break * row[column])
    ):
        values_by_code[row["code"]].setdefault(row["datetime"].date(), row[column])
    return values_by_code


def returns(data_dir: str, limit: float = 0.25) -> Series:
    returns_by_code: Series = defaultdict(dict)
    for code, closes in series(data_dir).items():
        for (_, previous_close), (day, close) in pairwise(closes.items()):
            if abs(close / previous_close - 1) <= limit:
                returns_by_code[code][day] = close / previous_close - 1
    return returns_by_code


def parse_sheet_cells(content: bytes) -> dict[tuple[int, int], str] | None:
    """Parse Sheet1 with regular expressions and return its cells by (row, column), or None if the sheet is missing."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        r'<sheet name="Sheet1"[^>]* r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return None
    target = re.search(
        rf'Id="{sheet_match[1]}"[^>]*Target="(?:/xl/)?([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = {}
    sheet = parts[f"xl/{target}"]
    for column_letter, row, cell_type, xml in re.findall(
        r'<c r="(\D)(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet, re.DOTALL
    ):
        text = _strip_xml(
            shared_strings[int(_strip_xml(xml))] if cell_type == "s" else xml
        )
        is_integer = not cell_type and float(text).is_integer()
        cells[int(row), ord(column_letter) - 64] = (
            str(int(float(text))) if is_integer else text
        )
    return cells


def _strip_xml(xml: str) -> str:
    return html.unescape(re.sub(r"<rPh.*?</rPh>|<[^>]*>", "", xml, flags=re.DOTALL))
