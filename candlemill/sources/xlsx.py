"""Decodes the cell values of one worksheet (ECMA-376). Styles and formulas are ignored."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, iterparse

SheetRows = dict[int, list[str | None]]

_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384
_MAX_EXPONENT = 308
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class WorkbookError(Exception):
    """Raised when a file's rows cannot be read. ``problem`` is ``unreadable``, ``no_sheet`` or ``hidden_folder``."""

    def __init__(self, problem: str, detail: str):
        super().__init__(detail)
        self.problem = problem


def read_sheet(content: bytes, sheet: str) -> SheetRows:
    """Return the sheet's non-empty rows keyed by row number, each as a list of cells starting at column A."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            workbook_part = {
                rel_type: part
                for rel_type, part in _read_relationships(package, "").values()
            }["officeDocument"]
            relationships = _read_relationships(package, workbook_part)
            sheet_rel_ids = {
                element.get("name"): _get_relationship_id(element)
                for element in _iter_elements(package, workbook_part, "sheet")
            }
            if sheet not in sheet_rel_ids:
                raise WorkbookError(
                    "no_sheet", f"no sheet {sheet!r} among {list(sheet_rel_ids)}"
                )
            string_parts = [
                part
                for rel_type, part in relationships.values()
                if rel_type == "sharedStrings"
            ]
            shared_strings = [
                _join_text_runs(item)
                for part in string_parts
                for item in _iter_elements(package, part, "si")
            ]
            return _rows(
                _iter_elements(package, relationships[sheet_rel_ids[sheet]][1], "row"),
                shared_strings,
            )
    except _CORRUPT_FILE_ERRORS as error:
        raise WorkbookError("unreadable", f"{type(error).__name__}: {error}") from error


def _rows(elements: Iterator[Element], shared_strings: list[str]) -> SheetRows:
    rows: SheetRows = {}
    row_no = 0
    for row in elements:
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row.iterfind("{*}c"):
            row_no, column_no = (
                _parse_cell_address(cell.get("r"))
                if cell.get("r")
                else (row_no, column_no + 1)
            )
            if not (1 <= row_no <= _MAX_ROWS and 1 <= column_no <= _MAX_COLUMNS):
                raise ValueError(
                    f"row {row_no}, column {column_no} is outside a worksheet"
                )
            value = _parse_cell_value(cell, shared_strings)
            if value is not None:
                cells = rows.setdefault(row_no, [])
                cells.extend([None] * (column_no - len(cells)))
                cells[column_no - 1] = value
    return rows


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _join_text_runs(inline)
    if not raw_value:
        return raw_value if cell_type == "str" else None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return _normalize_number(raw_value) if cell_type == "n" else raw_value


def _normalize_number(raw_value: str) -> str:
    """Format whole numbers as integers, so code ``1301.0`` becomes ``1301``. Return other values unchanged."""
    try:
        number = Decimal(raw_value)
    except ArithmeticError:
        return raw_value
    is_integer = (
        number.is_finite()
        and number.adjusted() <= _MAX_EXPONENT
        and number == number.to_integral_value()
    )
    return str(int(number)) if is_integer else raw_value


def _join_text_runs(item: Element) -> str:
    """Concatenate a string's text runs. Phonetic readings are stored in other elements and are excluded."""
    return "".join(
        text.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for text in item.iterfind(path)
    )


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters = address.rstrip("0123456789")
    column_no = sum(
        (ord(letter) - ord("A") + 1) * 26**place
        for place, letter in enumerate(letters.upper()[::-1])
    )
    return int(address[len(letters) :]), column_no


def _get_relationship_id(sheet_element: Element) -> str | None:
    return next(
        (value for name, value in sheet_element.items() if name.endswith("}id")), None
    )


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in _iter_elements(
            package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()
