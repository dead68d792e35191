"""Export open data as delimited text.

Spark's CSV writer quotes either all fields or only those that need it, and does not support a decimal comma.
Lines are therefore formatted with column expressions, and the writer only adds a header to each file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from aquifold.functions.arguments import quote_identifier, sql_literal
from aquifold.functions.numbers import format_decimal
from aquifold.sinks.store import Store

# Make Spark's CSV reader and writer treat each line as a single field, with no quoting, escaping or trimming.
_FIELD_SEPARATOR = "\x1f"
_RAW_LINE_OPTIONS = {
    "header": True,
    "sep": _FIELD_SEPARATOR,
    "quote": "",
    "escape": "",
    "comment": "\x1e",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV formatting options. Line breaks within strings are replaced with spaces unless ``multi_line`` is set.

    With ``quote=False``, a string is still quoted if it contains the separator or starts with a double quote.
    """

    sep: str = ";"
    decimal_mark: str = "."
    null_text: str = ""
    quote: bool = True
    encoding: str = "UTF-8"
    multi_line: bool = False

    def __post_init__(self) -> None:
        if self.sep == self.decimal_mark:
            raise ValueError(
                f"{self.sep!r} cannot be both the separator and the decimal mark"
            )
        if self.multi_line and not self.quote:
            raise ValueError("only quoted text can hold line breaks")

    def line(self, schema: StructType) -> Column:
        """Return a column that formats each row as a CSV line, aliased to the header line."""
        line = F.array_join(
            F.array(*map(self._field, schema)), self.sep, self.null_text
        )
        for control_char in (
            _FIELD_SEPARATOR if self.multi_line else ("\r", "\n", _FIELD_SEPARATOR)
        ):
            line = F.replace(line, F.lit(control_char), F.lit(" "))
        names = (
            '"' + name.replace('"', '""') + '"' if self.quote else name
            for name in schema.names
        )
        return line.alias(self.sep.join(names))

    def _field(self, field: StructField) -> Column:
        name = quote_identifier(field.name)
        if isinstance(field.dataType, FractionalType):
            return format_decimal(name, self.decimal_mark)
        if not isinstance(field.dataType, StringType):
            return F.expr(f"upper(cast({name} AS string))")
        quoted = f"""concat('"', replace({name}, '"', '""'), '"')"""
        needs_quoting = (
            f"""contains({name}, {sql_literal(self.sep)}) OR startswith({name}, '"')"""
        )
        return F.expr(
            quoted if self.quote else f"IF({needs_quoting}, {quoted}, {name})"
        )


QUOTED = CsvFormat()
UNQUOTED = CsvFormat(quote=False)
DECIMAL_COMMA = CsvFormat(decimal_mark=",")
TAB_SEPARATED = CsvFormat(sep="\t", quote=False)


def _publish_lines(lines_df: DataFrame, store: Store, name: str, encoding: str) -> None:
    with store.transaction():
        staging_dir = store.draft(name)
        lines_df.write.options(**_RAW_LINE_OPTIONS, encoding=encoding).csv(
            staging_dir.path
        )
        store.record(
            name,
            home=name,
            folders=[staging_dir.name],
            encoding=encoding,
            header=lines_df.columns[0],
        )


def export_csv(
    df: DataFrame, store: Store, name: str, csv_format: CsvFormat = QUOTED
) -> None:
    """Write ``df`` as CSV files, each with a header, and publish them, replacing the previous export."""
    _publish_lines(
        df.select(csv_format.line(df.schema)), store, name, csv_format.encoding
    )


def export_by_series(
    df: DataFrame,
    store: Store,
    column: str,
    names: Mapping[str, str],
    csv_format: CsvFormat = QUOTED,
) -> None:
    """Atomically publish one export per value of ``column``; ``names`` maps those values to export names.

    ``df`` is scanned once and written to one directory per export. An empty series gets a header-only file.
    """
    exports = sorted(set(names.values()))
    base_dir = f"by_{column}"
    export_ids = F.create_map(
        *(
            F.lit(item)
            for value, name in names.items()
            for item in (value, exports.index(name))
        )
    )
    series = F.col(quote_identifier(column))
    lines_df = df.where(series.isin(*names)).select(
        csv_format.line(df.schema), export_ids[series].alias("export_no")
    )
    with store.transaction():
        staging_dir = store.draft(base_dir)
        metadata = {"encoding": csv_format.encoding, "header": lines_df.columns[0]}
        lines_df.write.options(
            **_RAW_LINE_OPTIONS, encoding=csv_format.encoding
        ).partitionBy("export_no").csv(staging_dir.path)
        written_dirs = store.files.names(staging_dir.path)
        for export_id, name in enumerate(exports):
            if (partition_dir := f"export_no={export_id}") in written_dirs:
                store.record(
                    name,
                    home=base_dir,
                    folders=[f"{staging_dir.name}/{partition_dir}"],
                    **metadata,
                )
            else:
                _publish_lines(
                    lines_df.drop("export_no").limit(0),
                    store,
                    name,
                    csv_format.encoding,
                )


def read_exported_lines(store: Store, name: str) -> DataFrame:
    """Read the raw lines of a published export, excluding headers."""
    entry = store.entry(name)
    reader = store.spark.read.schema(StructType().add(entry["header"], StringType()))
    return (
        reader.options(**_RAW_LINE_OPTIONS, encoding=entry["encoding"])
        .csv(store.folders(name))
        .toDF("line")
    )
