"""Builders for small test inputs: Arrow tables, raw table folders and XLSX workbooks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifold.sources.tables import SCHEMAS

_MAIN_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
_STYLES_XML = f"""<styleSheet {_MAIN_NAMESPACE}>
    <numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='0" days"'/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples, dicts (missing columns are null), or scalars for a single column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(
                zip(arrow_schema.names, row if isinstance(row, tuple) else (row,))
            )
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_raw_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``folder``. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if schema:
            pq.write_table(
                build_arrow_table(schema, tables.get(name, ())),
                folder / f"{name}.parquet",
            )
    return str(folder)


def _cell_xml(address: str, value) -> str:
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _rows(rows: Mapping[int, Sequence]) -> str:
    return "".join(
        f'<row r="{row_number}">{"".join(_cell_xml(f"{chr(65 + col_index)}{row_number}", v) for col_index, v in enumerate(values))}</row>'
        for row_number, values in rows.items()
    )


def workbook(
    sheets: Mapping[str, Mapping[int, Sequence] | str],
    shared_strings: str = "",
    options: str = "",
) -> bytes:
    """Build an XLSX workbook. Each sheet is a mapping of row numbers to values, or a string of raw XML rows."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="r{index}"/>'
            for index, name in enumerate(sheets)
        )
        relationships_xml = "".join(
            f'<Relationship Id="r{index}" Target="s{index}.xml"/>'
            for index in range(len(sheets))
        )
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {_MAIN_NAMESPACE} {_RELATIONSHIPS_NAMESPACE}>{options}<sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr("xl/styles.xml", _STYLES_XML)
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_NAMESPACE}>{shared_strings}</sst>"
        )
        for index, rows in enumerate(sheets.values()):
            rows_xml = rows if isinstance(rows, str) else _rows(rows)
            archive.writestr(
                f"xl/s{index}.xml",
                f"<worksheet {_MAIN_NAMESPACE}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()
