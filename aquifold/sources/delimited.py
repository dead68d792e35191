"""Readers for delimited text: plain CSV tables, and delivered files with banner lines before the header."""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aquifold.functions.arguments import quote_identifier, sql_literal
from aquifold.operators.columns import with_column_evaluated_once
from aquifold.sources.splitting import RANGE_BYTES, split_csv_records
from aquifold.workspace import (
    materialize,
    repartition_for_parallelism,
    target_partition_count,
)

LARGE_FILE_BYTES = 4 * 2**20

# Spark also reads a quoted empty string as null unless nullValue is set to something else.
_SENTINEL_CHAR = "\x00"
# Spark reports file paths as URLs, in which a plus sign must not be decoded as a space.
_FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    *,
    sep: str = ";",
    quote: bool = True,
    trim: bool = False,
    encoding: str = "UTF-8",
    multi_line: bool = True,
    malformed: str | None = None,
    origin: str | None = None,
    range_bytes: int = RANGE_BYTES,
    lazy: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by header name, in any order. Explicit types preserve leading zeros in codes.

    Missing columns and mismatched headers across files are errors. An empty field is null, and a quoted empty field
    is an empty string. Quoted fields may contain line breaks unless ``multi_line`` is disabled. Large files are read
    in parallel either way: in multiline mode, they are split into ranges of ``range_bytes``, provided that they are
    uncompressed and use an ASCII-compatible encoding. A malformed line fails the read unless ``malformed`` names a
    corrupt record column. ``origin`` names a column for each row's source file path.

    With ``malformed``, the rows are first materialized to the shared directory. Callers that use every column of
    the result can set ``lazy`` to skip that step.
    """
    options = {
        "sep": sep,
        "quote": '"' if quote else "",
        "escape": '"',
        "nullValue": _SENTINEL_CHAR,
        "ignoreLeadingWhiteSpace": str(trim),
        "ignoreTrailingWhiteSpace": str(trim),
        **(
            {"columnNameOfCorruptRecord": malformed}
            if malformed
            else {"mode": "FAILFAST"}
        ),
    }
    multi_line = multi_line and quote
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=multi_line,
        encoding=encoding,
        **options,
    )
    column_types = {
        column.name: column.dataType for column in StructType.fromDDL(schema)
    }
    headers = {
        header.lstrip("\ufeff").strip('"'): header
        for header in reader.csv(path).columns
    }
    if missing := [name for name in column_types if name not in headers]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    file_schema = StructType(
        [
            StructField(header, column_types.get(name, StringType()))
            for name, header in headers.items()
        ]
    )
    columns = [
        F.col(quote_identifier(headers[name])).alias(name) for name in column_types
    ]
    if malformed:
        file_schema = file_schema.add(malformed, StringType())
        columns = [*columns, malformed]
    if origin:
        columns.append(F.col("_path").alias(origin))
    csv_rows = reader.csv(path, file_schema)
    rows = csv_rows.withColumn("_path", F.expr(_FILE_PATH))

    should_split = (F.col("_metadata.file_size") > range_bytes) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    large_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(should_split)
        .selectExpr("path", "length AS size_bytes")
    )
    if (
        multi_line
        and list(f'{sep}"\n'.encode(encoding)) == [ord(sep[0]), *b'"\n']
        and not large_files.isEmpty()
    ):
        records = split_csv_records(large_files, sep, trim, range_bytes)
        large_file_rows = _parse_records(
            records, file_schema, list(headers), options, encoding
        )
        rows = (
            csv_rows.where(~should_split)
            .withColumn("_path", F.expr(_FILE_PATH))
            .unionByName(large_file_rows)
        )
    # Column pruning affects which rows Spark flags as malformed, so materialize the result with all columns read.
    return (
        materialize(rows.select(*columns))
        if malformed and not lazy
        else rows.select(*columns)
    )


def _parse_records(
    records: DataFrame,
    layout: StructType,
    headers: list[str],
    options: dict[str, str],
    encoding: str,
) -> DataFrame:
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    text = (
        F.make_valid_utf8(F.col("record").cast("string"))
        if is_utf8
        else F.decode("record", encoding)
    )
    actual_header = F.from_csv(
        text, ", ".join(f"_{i} string" for i in range(len(headers))), options
    )
    header_matches = actual_header == F.struct(
        *(F.lit(header).alias(f"_{i}") for i, header in enumerate(headers))
    )
    header_error = F.raise_error(
        F.concat("path", F.lit(" has another CSV header than the other files"))
    )
    rows = records.where(
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    parsed = with_column_evaluated_once(
        rows, "row", F.from_csv(text, layout.toDDL(), options)
    )
    return parsed.selectExpr("row.*", "path AS _path")


def _split_fields_sql(line: str, sep: str, null_values: Sequence[str]) -> str:
    """Build SQL that splits a line and unquotes its fields. ``from_csv`` cannot handle column counts that vary by file."""
    escaped_sep = re.escape(sep)
    field_pattern = sql_literal(
        f'("[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}]*+){escaped_sep}'
    )
    null_literals = ", ".join(
        sql_literal(token) for value in null_values for token in (value, f'"{value}"')
    )
    return f"""transform(regexp_extract_all(concat({line}, {sql_literal(sep)}), {field_pattern}), f -> CASE
        WHEN f IN ({null_literals or 'NULL'}) THEN NULL
        WHEN startswith(f, '"') AND endswith(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
        ELSE f END)"""


def parse_delimited_files(
    files: DataFrame,
    *,
    banner_lines: int = 0,
    sep: str = ";",
    null_values: Sequence[str] = ("", "NA"),
) -> DataFrame:
    """Parse each UTF-8 file in ``content`` into one row per non-empty line after the banner and header.

    Rows keep their file's other columns and gain ``line_no``, ``header`` and ``fields``. Each file has its own
    header, so column order can vary between deliveries; select columns with :func:`field`. Lines from large
    files are repartitioned before being split into fields; lines from other files are not shuffled.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    banner_pattern = sql_literal(rf"\A\x{{FEFF}}?(?:[^\n]*+\n?){{{banner_lines}}}")
    text = f"regexp_replace(make_valid_utf8(cast(content AS string)), {banner_pattern}, '')"

    def explode_lines(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(
                *passthrough_columns,
                rf"array_remove(split({text}, '\\r?\\n'), '') AS lines",
            )
            .selectExpr(
                *passthrough_columns,
                f"{_split_fields_sql('get(lines, 0)', sep, ())} AS header",
                "lines",
            )
            .selectExpr(
                *passthrough_columns,
                "header",
                "posexplode(slice(lines, 2, size(lines))) AS (line_no, line)",
            )
        )

    is_large = F.length("content") > LARGE_FILE_BYTES
    large_file_lines = explode_lines(files.where(is_large)).repartition(
        target_partition_count(files.sparkSession), "line_no"
    )
    lines = explode_lines(repartition_for_parallelism(files.where(~is_large))).unionAll(
        large_file_lines
    )
    return with_column_evaluated_once(
        lines, "fields", F.expr(_split_fields_sql("line", sep, null_values))
    ).drop("line")


def field(name: str) -> Column:
    """Return the string value of column ``name`` in a delimited record, or null if its file has no such column."""
    return F.expr(f"get(fields, int(array_position(header, {sql_literal(name)})) - 1)")
