"""Split a large CSV or GeoJSON file so that many tasks can read it in parallel.

A task that starts mid-file cannot tell whether it is inside a quoted string, or at what nesting depth.
Each byte range is therefore first summarised for every possible initial parser state. A prefix sum over the summaries
gives each range its actual state (Ge et al., *Speculative Distributed CSV Data Parsing*, 2019), and hence the offset
of its first record. Python only finds the record boundaries; Spark parses the records.

Input files are described by their absolute ``path`` and their ``size_bytes``.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifold.sources.files import resolve_filesystem
from aquifold.workspace import target_partition_count

RANGE_BYTES = 16 * 2**20

_LOOKAHEAD_BYTES = 4096
_QUOTE = ord('"')
_RANGE_WINDOW_SPEC = "PARTITION BY path ORDER BY start"
_FEATURES_KEY = re.compile(rb'"features"\s*:\s*\[')


def split_csv_records(
    files: DataFrame, sep: str, trim: bool, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return each non-blank CSV ``record`` as bytes, with an ``is_header`` flag. Quoted fields may span lines.

    A quote opens a quoted field only at the start of the field, so an inch mark in an unquoted field is safe. As in
    Spark's CSV reader, the line ending is detected from the first line break, and is normalised to LF within fields.
    """
    dialect = ord(sep), b" \t".replace(sep.encode(), b"") if trim else b""
    summary_ddl = "exits array<int>, firsts array<bigint>"
    summaries = _map_ranges(
        _build_byte_ranges(files, range_bytes),
        partial(_summarize_csv_range, dialect),
        summary_ddl,
    )
    # A range either ends in a fixed quote state regardless of its initial state, or preserves or toggles that state.
    spans = (
        summaries.selectExpr(
            "*", f"count_if(exits[0] = exits[1]) OVER ({_RANGE_WINDOW_SPEC}) AS known"
        )
        .selectExpr(
            "*",
            "int(sum(exits[0]) OVER (PARTITION BY path, known ORDER BY start) % 2) AS exit",
        )
        .selectExpr(
            "path",
            "size_bytes",
            f"IF(start = 0, 0, firsts[lag(exit, 1, 0) OVER ({_RANGE_WINDOW_SPEC})]) AS start",
        )
        .where("start IS NOT NULL")
        .selectExpr(
            "path",
            "start",
            f"nvl(lead(start) OVER ({_RANGE_WINDOW_SPEC}), size_bytes) AS end",
        )
    )
    return _map_ranges(
        spans, partial(_split_csv_range, dialect), "record binary, is_header boolean"
    ).drop("start", "end")


def split_geojson(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split each FeatureCollection into smaller ones in ``content``, dividing the features and copying other members.

    A file with unbalanced brackets or no features array yields a single empty chunk.
    """
    summaries = _map_ranges(
        _build_byte_ranges(files, range_bytes),
        _summarize_json_range,
        "quotes bigint, climbs array<bigint>",
    )
    states = summaries.selectExpr(
        "*", f"int((sum(quotes) OVER ({_RANGE_WINDOW_SPEC}) - quotes) % 2) AS in_text"
    )
    states = states.selectExpr(
        "*",
        f"sum(climbs[in_text]) OVER ({_RANGE_WINDOW_SPEC}) - climbs[in_text] AS depth",
    )
    file_window = "OVER (PARTITION BY path)"
    is_balanced = f"sum(climbs[in_text]) {file_window} = 0"
    spans = (
        _map_ranges(
            states,
            _find_feature_boundaries,
            "opens bigint, closes array<bigint>, element bigint",
        )
        .selectExpr("*", f"IF({is_balanced}, min(opens) {file_window}, NULL) AS head")
        .selectExpr(
            "*",
            f"min(array_min(filter(closes, close -> close >= head))) {file_window} AS tail",
        )
        .where("start = 0 OR element > head AND element < tail")
        .selectExpr(
            *files.columns, "head", "tail", "IF(start = 0, head, element) AS start"
        )
        .selectExpr("*", f"nvl(lead(start) OVER ({_RANGE_WINDOW_SPEC}), tail) AS end")
    )
    return _map_ranges(spans, _read_geojson_chunk, "content binary").select(
        *files.columns, "content"
    )


def _build_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    starts = files.withColumn(
        "start",
        F.expr(f"explode(sequence(0L, greatest(size_bytes - 1, 0), {range_bytes}L))"),
    )
    return starts.withColumn("end", F.least(F.col("start") + range_bytes, "size_bytes"))


def _map_ranges(
    ranges: DataFrame,
    read_range: Callable[[pa.NativeFile, dict], dict],
    result_ddl: str,
) -> DataFrame:
    """Repartition the ranges evenly and append the columns ``read_range`` returns, with one or many rows per range."""
    schema = StructType([*ranges.schema, *StructType.fromDDL(result_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(span["path"])
            with filesystem.open_input_file(path) as file:
                result_cols = read_range(file, span)
            num_rows = len(next(iter(result_cols.values())))
            passthrough_cols = {
                name: pa.repeat(
                    pa.scalar(value, arrow_schema.field(name).type), num_rows
                )
                for name, value in span.items()
            }
            yield pa.record_batch(passthrough_cols | result_cols, arrow_schema)

    return ranges.repartition(target_partition_count(ranges.sparkSession)).mapInArrow(
        read_partition, schema
    )


def _read_aligned(
    file: pa.NativeFile, span: dict, boundary: re.Pattern
) -> tuple[int, bytes]:
    """Return a range's start offset and bytes, with both ends advanced to the next ``boundary`` match.

    The pattern may use a one-byte lookbehind.
    """

    def align_offset(offset: int) -> int:
        while 0 < offset < span["size_bytes"]:
            if match := boundary.search(
                file.read_at(_LOOKAHEAD_BYTES + 1, offset - 1), 1
            ):
                return offset - 1 + match.start()
            offset += _LOOKAHEAD_BYTES
        return min(offset, span["size_bytes"])

    start = align_offset(span["start"])
    end = align_offset(span["end"])
    return start, file.read_at(end - start, start)


def _detect_line_ending(file: pa.NativeFile) -> bytes:
    match = re.search(rb"\r\n|\n|\r(?=.)", file.read_at(16 * _LOOKAHEAD_BYTES, 0))
    return match[0] if match else b"\n"


def _scan_quote_states(
    data: bytes, line_end: int, sep: int, whitespace: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line-end offsets, and the quote state at each of them and at the end of ``data``.

    States are computed for both possible initial states: outside quotes (0) and inside quotes (1).
    """
    byte_values = np.frombuffer(b"\n" + data, np.uint8)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(byte_values == _QUOTE, append=False)).reshape(-1, 2).T
    )
    # Doubled quotes preserve the state. An odd-length run closes a quoted field, or else opens one at a field start.
    odd_run_starts = run_starts[(run_ends - run_starts) % 2 == 1]
    prev_offsets = odd_run_starts.copy()
    while (is_whitespace := np.isin(byte_values[prev_offsets], list(whitespace))).any():
        prev_offsets -= is_whitespace
    toggles_state = np.isin(byte_values[prev_offsets], [sep, line_end, ord("\n")])
    run_indices = np.arange(len(odd_run_starts) + 1)
    last_close = np.maximum.accumulate(
        np.where(np.append(True, toggles_state), 0, run_indices)
    )
    states = (
        np.stack(
            [run_indices - last_close, run_indices - last_close + (last_close == 0)]
        )
        % 2
    )
    line_breaks = np.flatnonzero(byte_values[1:] == line_end) + 1
    return (
        line_breaks,
        states[
            :, np.searchsorted(odd_run_starts, np.append(line_breaks, len(byte_values)))
        ],
    )


def _summarize_csv_range(
    dialect: tuple[int, bytes], file: pa.NativeFile, span: dict
) -> dict:
    start, data = _read_aligned(file, span, re.compile(b'[^"%s]' % dialect[1]))
    if (
        start < len(codecs.BOM_UTF8)
        and file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
    ):
        start, data = len(codecs.BOM_UTF8), data[len(codecs.BOM_UTF8) - start :]
    line_breaks, states = _scan_quote_states(
        data, _detect_line_ending(file)[-1], *dialect
    )
    first_record_offsets = [
        next(iter((start + line_breaks[in_quotes[:-1] == 0][:1]).tolist()), None)
        for in_quotes in states
    ]
    return {"exits": [states[:, -1].tolist()], "firsts": [first_record_offsets]}


def _split_csv_range(
    dialect: tuple[int, bytes], file: pa.NativeFile, span: dict
) -> dict:
    data = file.read_at(span["end"] - span["start"], span["start"]).replace(
        _detect_line_ending(file), b"\n"
    )
    data = data if span["start"] else data.removeprefix(codecs.BOM_UTF8)
    line_breaks, (in_quotes, _) = _scan_quote_states(data, ord("\n"), *dialect)
    boundaries = [0, *line_breaks[in_quotes[:-1] == 0].tolist(), len(data) + 1]
    records = [
        record
        for start, end in zip(boundaries, boundaries[1:])
        if (record := data[start : end - 1]).strip(b" ")
    ]
    has_header = (
        not file.read_at(min(span["start"], _LOOKAHEAD_BYTES), 0)
        .removeprefix(codecs.BOM_UTF8)
        .strip()
    )
    return {"record": records, "is_header": np.arange(len(records)) < has_header}


def _scan_brackets(
    file: pa.NativeFile, span: dict
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return a JSON range's quote count, and each bracket's offset, depth delta and number of preceding quotes."""
    start, data = _read_aligned(file, span, re.compile(rb"(?s)(?<!\\)."))
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    depth_deltas = np.zeros(256, np.int8)
    depth_deltas[list(b"[{")], depth_deltas[list(b"]}")] = 1, -1
    quote_offsets = np.flatnonzero(byte_values == _QUOTE)
    bracket_offsets = np.flatnonzero(depth_deltas[byte_values])
    return (
        len(quote_offsets),
        start + bracket_offsets,
        depth_deltas[byte_values[bracket_offsets]],
        np.searchsorted(quote_offsets, bracket_offsets),
    )


def _summarize_json_range(file: pa.NativeFile, span: dict) -> dict:
    num_quotes, _, depth_deltas, quotes_before = _scan_brackets(file, span)
    return {
        "quotes": [num_quotes],
        "climbs": [
            [
                int(depth_deltas[quotes_before % 2 == in_string].sum())
                for in_string in (0, 1)
            ]
        ],
    }


def _find_feature_boundaries(file: pa.NativeFile, span: dict) -> dict:
    """Scan a range for the offsets of the features array's start, its candidate ends, and the first array element."""
    _, offsets, depth_deltas, quotes_before = _scan_brackets(file, span)
    offsets, depth_deltas = (
        values[quotes_before % 2 == span["in_text"]]
        for values in (offsets, depth_deltas)
    )
    depths = span["depth"] + np.cumsum(depth_deltas)
    member_starts = offsets[(depth_deltas > 0) & (depths == 2)]
    member_ends = offsets[(depth_deltas < 0) & (depths == 1)]
    features_start = None
    if len(member_starts):
        start = max(int(member_starts[0]) - _LOOKAHEAD_BYTES, 0)
        match_ends = (
            start + match.end()
            for match in _FEATURES_KEY.finditer(
                file.read_at(member_starts[-1] + 1 - start, start)
            )
        )
        features_start = next(
            (end for end in match_ends if end - 1 in member_starts), None
        )
    first_element = offsets[
        (depth_deltas > 0) & (depths == 3) & (offsets > (features_start or 0))
    ][:1].tolist() or [None]
    return {
        "opens": [features_start],
        "closes": [
            [*member_ends[:1], *member_ends[member_ends >= (features_start or 0)][:1]]
        ],
        "element": first_element,
    }


def _read_geojson_chunk(file: pa.NativeFile, span: dict) -> dict:
    if span["tail"] is None:
        return {"content": [b""]}
    features = file.read_at(span["end"] - span["start"], span["start"])
    features = (
        features
        if span["end"] == span["tail"]
        else features.rstrip().removesuffix(b",")
    )
    suffix = file.read_at(span["size_bytes"] - span["tail"], span["tail"])
    return {"content": [file.read_at(span["head"], 0) + features + suffix]}
