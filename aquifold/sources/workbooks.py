"""Read tables from XLSX workbooks, decoding the files in parallel on the executors.

Readers take a DataFrame of files with their bytes in ``content`` and pass its other columns through. An unreadable
workbook yields a single row with its ``error`` and does not affect the other files.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from aquifold.functions.arguments import as_column, quote_identifier, sql_literal
from aquifold.sources.xlsx import READ_ERRORS, Cell, Row, Workbook
from aquifold.workspace import repartition_for_parallelism

# An exact sheet name, a 1-based sheet index, or a regex to search for in the sheet name.
SheetSelector = str | int | re.Pattern

_ROWS_PER_BATCH = 20_000
_VALUE_COLUMNS = {str: "text_value", float: "number_value", date: "date_value"}
_CELL_COLUMNS = {
    "sheet_no": pa.int32(),
    "row_no": pa.int32(),
    "column_no": pa.int32(),
    "sheet_name": pa.string(),
    "text_value": pa.string(),
    "number_value": pa.float64(),
    "date_value": pa.date32(),
}


@dataclass(frozen=True)
class SheetLayout:
    """The location and column mapping of a table in a workbook.

    ``texts`` and ``dates`` map output columns to regexes that must match an entire header, so column order does not
    matter. ``header_noise`` is removed from headers before matching. Date columns are read only from date-typed cells.
    """

    name: str
    sheet: SheetSelector
    header_row: int
    texts: Mapping[str, str]
    dates: Mapping[str, str] = field(default_factory=dict)
    header_noise: str = ""

    def records(self, rows: Iterable[Row]) -> Iterator[dict]:
        text_positions, date_positions = {}, {}
        for row_no, values in rows:
            if row_no == self.header_row:
                text_positions, date_positions = self._positions(
                    self.texts, values
                ), self._positions(self.dates, values)
            elif row_no > self.header_row:
                yield {
                    "sheet": self.name,
                    "row_no": row_no,
                    **{
                        name: _as_text(values[column_no])
                        for name, column_no in text_positions.items()
                        if column_no in values
                    },
                    **{
                        name: values[column_no]
                        for name, column_no in date_positions.items()
                        if isinstance(values.get(column_no), date)
                    },
                }

    def _positions(
        self, patterns: Mapping[str, str], headers: Mapping[int, Cell]
    ) -> dict[str, int]:
        positions = {}
        for column_no, header in headers.items():
            for name, pattern in patterns.items():
                if re.fullmatch(
                    pattern, _as_text(header).replace(self.header_noise, "")
                ):
                    positions.setdefault(name, column_no)
        return positions


def _as_text(value: Cell) -> str:
    return repr(value).removesuffix(".0") if isinstance(value, float) else str(value)


def _matches_sheet(selector: SheetSelector, sheet_no: int, name: str) -> bool:
    return (
        bool(selector.search(name))
        if isinstance(selector, re.Pattern)
        else selector in (sheet_no, name)
    )


def _decode_workbooks(
    files: DataFrame,
    extract: Callable[[Workbook], Iterable[dict]],
    columns: Mapping[str, pa.DataType],
) -> DataFrame:
    """Apply ``extract`` to each workbook to get records with ``columns``. A read error discards that file's records."""
    passthrough_fields = [column for column in files.schema if column.name != "content"]
    passthrough_names = [column.name for column in passthrough_fields]
    record_schema = pa.schema({**columns, "error": pa.string()})

    def decode_to_arrow(content: bytes) -> list[pa.Array]:
        """Extract a workbook's records, converting them to Arrow arrays incrementally to limit memory use."""
        arrays = []
        try:
            records = iter(extract(Workbook(content)))
            while chunk := list(islice(records, _ROWS_PER_BATCH)):
                arrays.append(pa.array(chunk, pa.struct(record_schema)))
        except READ_ERRORS as exc:
            return [
                pa.array(
                    [{"error": f"{type(exc).__name__}: {exc}"}],
                    pa.struct(record_schema),
                )
            ]
        return arrays

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (file_index, array)
                for file_index, content in enumerate(batch["content"])
                for array in decode_to_arrow(content.as_py())
            )
            for file_indices, records in _batch_records(chunks):
                passthrough = batch.select(passthrough_names).take(file_indices)
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + records.flatten(),
                    passthrough_names + record_schema.names,
                )

    return repartition_for_parallelism(files).mapInArrow(
        decode_files,
        StructType([*passthrough_fields, *from_arrow_schema(record_schema)]),
    )


def _batch_records(
    chunks: Iterable[tuple[int, pa.Array]],
) -> Iterator[tuple[list[int], pa.Array]]:
    """Concatenate records from small files into batches, along with each record's source file index."""
    file_indices, arrays = [], []
    for file_index, array in chunks:
        file_indices += [file_index] * len(array)
        arrays.append(array)
        if len(file_indices) >= _ROWS_PER_BATCH:
            yield file_indices, pa.concat_arrays(arrays)
            file_indices, arrays = [], []
    if file_indices:
        yield file_indices, pa.concat_arrays(arrays)


def read_cells(
    files: DataFrame,
    sheets: Sequence[SheetSelector] | None = None,
    rows: range | None = None,
    columns: range | None = None,
) -> DataFrame:
    """Return one row per non-empty cell, optionally limited to the given ``sheets``, ``rows`` and ``columns``."""

    def extract_cells(workbook: Workbook) -> Iterator[dict]:
        for sheet_no, (name, part) in enumerate(workbook.sheets, start=1):
            if sheets is not None and not any(
                _matches_sheet(selector, sheet_no, name) for selector in sheets
            ):
                continue
            for row_no, values in workbook.rows(part):
                address = {"sheet_no": sheet_no, "sheet_name": name, "row_no": row_no}
                for column_no, value in values.items():
                    if (rows is None or row_no in rows) and (
                        columns is None or column_no in columns
                    ):
                        yield {
                            **address,
                            "column_no": column_no,
                            _VALUE_COLUMNS[type(value)]: value,
                        }

    return _decode_workbooks(files, extract_cells, _CELL_COLUMNS)


def pivot_cells_to_table(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Pivot ``cells`` into data rows with one string column per header, for sheets whose headers vary.

    Only the distinct headers (at most 16,384 per sheet) are collected to the driver. Numbers keep full precision.
    """
    sheet_key = ["file_path", "sheet_no"]
    headers = cells.where(f"row_no = {header_row:d}").selectExpr(
        *sheet_key, "column_no", "text_value AS header"
    )
    column_names = sorted(headers.agg(F.collect_set("header")).first()[0])
    integer_value = F.col("number_value").try_cast("bigint")
    values = (
        "text_value",
        F.when(integer_value == F.col("number_value"), integer_value),
        "number_value",
        "date_value",
    )
    text = F.coalesce(*(as_column(value).cast("string") for value in values))
    return (
        cells.where(f"row_no > {header_row:d}")
        .join(headers, [*sheet_key, "column_no"])
        .groupBy(*sheet_key, "row_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("column_no", "header", text.alias("text")))
            ).alias("row")
        )
        .selectExpr("row.header AS headers", "row.text AS texts")
        .selectExpr(
            *(
                f"get(texts, int(array_position(headers, {sql_literal(name)})) - 1) AS {quote_identifier(name)}"
                for name in column_names
            )
        )
    )


def read_sheets(files: DataFrame, *layouts: SheetLayout) -> DataFrame:
    """Read the data rows for all ``layouts``, decoding each workbook once. ``sheet`` holds each row's layout name."""

    def extract_records(workbook: Workbook) -> Iterator[dict]:
        for sheet_no, (name, part) in enumerate(workbook.sheets, start=1):
            for layout in layouts:
                if _matches_sheet(layout.sheet, sheet_no, name):
                    yield from layout.records(workbook.rows(part))

    columns = {"sheet": pa.string(), "row_no": pa.int32()}
    for layout in layouts:
        columns |= dict.fromkeys(layout.texts, pa.string()) | dict.fromkeys(
            layout.dates, pa.date32()
        )
    return _decode_workbooks(files, extract_records, columns)


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """Return the files with at least one unreadable sheet, along with the ``error``."""

    def validate_sheets(workbook: Workbook) -> list[dict]:
        for _, part in workbook.sheets:
            deque(workbook.rows(part), maxlen=0)
        return []

    return _decode_workbooks(files, validate_sheets, {})
