"""Parse cell values from a single XLSX file. This is the per-file step of :mod:`aquifold.sources.workbooks`."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, timedelta
from xml.etree import ElementTree

Cell = str | float | date
Row = tuple[int, dict[int, Cell]]

# Exceptions raised when reading an empty, truncated, encrypted or non-XLSX file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

# Built-in number formats that display a date.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|\\.')


class Workbook:
    """An open workbook. ``sheets`` lists each sheet's (name, archive part path), in order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_xml = self._parse("xl/workbook.xml")
        relationships = {
            rel.get("Id"): rel.attrib["Target"]
            for rel in self._parse("xl/_rels/workbook.xml.rels")
        }
        self.sheets = [
            (sheet.attrib["name"], posixpath.join("/xl", relationships[rel_id])[1:])
            for sheet in workbook_xml.iterfind("{*}sheets/*")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        uses_1904_epoch = any(
            option.get("date1904") in ("1", "true")
            for option in workbook_xml.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        self._texts = [
            _parse_string_item(item)
            for item in self._parse("xl/sharedStrings.xml", optional=True)
        ]
        self._date_styles = _date_styles(self._parse("xl/styles.xml", optional=True))

    def rows(self, part: str) -> Iterator[Row]:
        """Yield a sheet's non-empty rows as (row number, values by column number). Both numbers are 1-based."""
        row_no = 0
        for _, row in ElementTree.iterparse(self._archive.open(part)):
            if row.tag.rpartition("}")[2] != "row":
                continue
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            values = {}
            for cell in row:
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if (value := self._value(cell)) != "":
                    values[column_no] = value
            row.clear()
            if values:
                yield row_no, values

    def _value(self, cell: ElementTree.Element) -> Cell:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(cell.tag[:-1] + "v", "")
        if cell_type == "inlineStr":
            return "".join(map(_parse_string_item, cell))
        if not raw_value or cell_type == "e":
            return ""
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        # Fall back to the raw string if the value does not match its declared type, so the other cells still load.
        with suppress(ValueError, IndexError):
            if cell_type == "n":
                return self._number(float(raw_value), cell.get("s"))
            if cell_type == "s":
                return self._texts[int(raw_value)]
            if cell_type == "d":
                return date.fromisoformat(raw_value[:10])
        return raw_value

    def _number(self, number: float, style: str | None) -> float | date:
        """Convert a date-formatted serial number to a date. Out-of-range values, such as 20200615, stay numeric."""
        if style in self._date_styles:
            with suppress(OverflowError, ValueError):
                return self._day_zero + timedelta(number)
        return number

    def _parse(self, part: str, optional: bool = False) -> ElementTree.Element:
        if optional and part not in self._archive.namelist():
            return ElementTree.Element("absent")
        return ElementTree.fromstring(self._archive.read(part))


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a string item, stored either as plain text or as rich-text runs."""
    text_nodes = [child for child in item if child.tag.endswith("}t")] or item.findall(
        "{*}r/{*}t"
    )
    return "".join([node.text or "" for node in text_nodes])


def _date_styles(styles: ElementTree.Element) -> set[str]:
    date_formats = _DATE_FORMAT_IDS | {
        custom_format.get("numFmtId")
        for custom_format in styles.iterfind("{*}numFmts/*")
        if re.search(
            "[dy]",
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")),
            re.IGNORECASE,
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_formats
    }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
