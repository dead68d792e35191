"""Read and write ZIP-packaged web archives (WACZ): WARC files stored without ZIP compression, plus a CDXJ index.

The reader never extracts a member. It parses an archive's ZIP directory, streams its index, and maps each entry
to a byte range within the archive. The ranges are partitioned into splits by offset, so that many tasks can read a
large archive in parallel and adjacent records are fetched in a single read. Tasks access the files through PyArrow,
so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aquifold.filesystem import FileSystem
from aquifold.llm.batches import column, text_or_empty
from aquifold.llm.warc_records import (
    Capture,
    build_record,
    format_count_line,
    format_index_line,
    parse_count_line,
    parse_index_line,
    parse_record,
    payload_digest,
)
from aquifold.llm.zip_directory import (
    STORED,
    read_data_offset,
    iter_member_lines,
    read_directory,
)
from aquifold.operators.joins import join_null_safe, join_dimension
from aquifold.sources.files import resolve_filesystem
from aquifold.workspace import broadcast_if_small, materialize, target_partition_count

MAX_READ_BYTES = 4 * 2**20

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    [
        *_INDEX_ENTRY_SCHEMA,
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to_record", pa.string()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
_WARC_MEMBER_PATTERN = re.compile(r"archive/.+\.warc(\.gz)?")
_INDEX_MEMBER_PATTERN = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_DATA_FILE = "data.warc.gz"
_ENTRIES_PER_BATCH = 10_000
# Reading through a gap of up to this size is cheaper than issuing another request.
_MAX_GAP_BYTES = 2**16


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to ``folder``, which must be new or empty, and return the ``archive`` paths.

    The payload is the UTF-8 encoded page, or empty if the page is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest key (nulls last, ties broken by URL) becomes the
    response and the others become revisits. Only digests are shuffled to find duplicates. Rows with the same key, URL
    and page produce identical records. Pages without a URL get a URN, nothing is truncated, other columns are not
    read, and empty input produces no archives. Each archive is written atomically, and a retried task overwrites its
    own output.
    """
    if FileSystem(pages.sparkSession, folder).names(folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = text_or_empty(html).cast("binary")
    rows = pages.select(
        F.struct(
            column(key).cast("long").alias("page_id"),
            column(url).cast("string").alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_digest.agg(
        F.expr("min(struct(page.page_id IS NULL, page)).page AS first"),
        F.count("*").alias("rows"),
    )
    joined = join_dimension(
        rows,
        broadcast_if_small(originals.where("rows > 1")),
        {"content": "content"},
        "first",
    )
    records = joined.selectExpr(
        "page", "payload", "IF(first = page, NULL, first) AS original"
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    location = FileSystem(pages.sparkSession, folder).qualified(folder)
    return materialize(
        records.mapInArrow(partial(_write_archive, location, date), "archive string")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``archive`` path of every ``*.wacz`` file under ``folder``, without opening the files."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(folder).selectExpr("path AS archive")


def read_indexes(archives: DataFrame) -> DataFrame:
    """Return each indexed record's ``archive``, WARC ``member``, ``offset`` within the archive and ``length``.

    Null paths are skipped. If an archive is corrupt, has no index, or contains a ZIP-compressed WARC file, the job
    fails with an error naming it, so records are never dropped silently.
    """
    return (
        archives.select("archive")
        .dropna()
        .mapInArrow(_read_indexes, from_arrow_schema(_INDEX_ENTRY_SCHEMA))
    )


def read_records(entries: DataFrame, stretch_bytes: int = MAX_READ_BYTES) -> DataFrame:
    """Read the record headers and ``payload`` for any subset of the rows from :func:`read_indexes`.

    ``payload_digest`` is the base32 SHA-1 of the bytes read. Revisits have no payload and keep their declared digest.
    """
    num_partitions = target_partition_count(entries.sparkSession)
    split_id = F.expr(f"offset div {stretch_bytes}")
    partitioned = entries.select(*_INDEX_ENTRY_SCHEMA.names).repartition(
        num_partitions, "archive", split_id
    )
    sorted_entries = partitioned.sortWithinPartitions("archive", "offset")
    records = sorted_entries.mapInArrow(
        partial(_read_records, stretch_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace each payload with its size, ``payload_bytes``, and add ``refers_to``, a revisit's original page ID.

    A revisit inherits the size and digest of its response, which may be in any archive. If the response is missing,
    the size is null.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    non_revisits = metadata.where(~is_revisit)
    originals = non_revisits.dropna(subset="record_id").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = originals.agg(
        F.expr("min(struct(page_id, payload_bytes, payload_digest)) AS original")
    )
    inherited_columns = {
        "payload_bytes": F.col("original.payload_bytes"),
        "payload_digest": F.coalesce("original.payload_digest", "payload_digest"),
        "refers_to": F.col("original.page_id"),
    }
    revisits = join_null_safe(
        metadata.where(is_revisit), originals, ["refers_to_record"], "left"
    )
    return (
        revisits.withColumns(inherited_columns)
        .drop("original")
        .unionByName(non_revisits, allowMissingColumns=True)
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_filesystem(archive)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, LookupError, EOFError, OSError, zlib.error) as error:
            raise ValueError(
                f"cannot read the web archive {archive}: {error}"
            ) from error


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    (fs, path), name = (
        resolve_filesystem(folder),
        f"pages-{TaskContext.get().partitionId():06d}.wacz",
    )
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    index = []
    with fs.open_output_stream(
        temp_path, buffer_size=2**20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = [
            _write_member(
                package,
                f"archive/{_DATA_FILE}",
                _serialize_records(chain([first_row], rows), date, index),
            )
        ]
        lines = map(str.encode, [format_count_line(len(index)), *sorted(index)])
        resources.append(_write_member(package, "indexes/index.cdxj", lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"]})


def _serialize_records(
    rows: Iterable[dict], date: str, index: list[str]
) -> Iterator[bytes]:
    """Yield a serialized WARC record for each row, appending its CDXJ line to ``index``."""
    offset = 0
    for row in rows:
        page = Capture(**row["page"])
        original = row["original"] and Capture(**row["original"])
        digest = payload_digest(row["payload"])
        mime = "warc/revisit" if original else "text/html"
        record = build_record(page, row["payload"], digest, date, original)
        location = {"offset": offset, "length": len(record), "filename": _DATA_FILE}
        index.append(
            format_index_line(
                page, date, mime=mime, status=200, digest=f"sha1:{digest}", **location
            )
        )
        offset += len(record)
        yield record


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member of any size and return its manifest entry."""
    digest = hashlib.sha256()
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(name).file_size
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(
        _iter_index_entries(row["archive"]) for row in _rows(batches)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _INDEX_ENTRY_SCHEMA)


def _iter_index_entries(archive: str) -> Iterator[dict]:
    with _open_archive(archive) as file:
        members = read_directory(file)
        warcs = [
            member for member in members if _WARC_MEMBER_PATTERN.fullmatch(member.name)
        ]
        indexes = [
            member for member in members if _INDEX_MEMBER_PATTERN.fullmatch(member.name)
        ]
        if any(member.method != STORED for member in warcs):
            raise ValueError(
                "a WARC file is not stored as it is, so its records cannot be read by range"
            )
        if warcs and not indexes:
            raise ValueError("it has no index")
        data_offsets = {
            posixpath.basename(member.name): (
                member.name,
                read_data_offset(file, member),
            )
            for member in warcs
        }
        for index in indexes:
            lines, actual_count = iter_member_lines(file, index), 0
            expected_count = parse_count_line(first_line := next(lines, b""))
            for name, offset, length in filter(
                None, map(parse_index_line, chain([first_line], lines))
            ):
                (member, start), actual_count = (
                    data_offsets[posixpath.basename(name)],
                    actual_count + 1,
                )
                yield {
                    "archive": archive,
                    "member": member,
                    "offset": start + offset,
                    "length": length,
                }
            if expected_count not in (None, actual_count):
                raise ValueError(
                    f"its index lists {actual_count} of {expected_count} records"
                )


def _read_records(
    stretch_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive, entries in groupby(_rows(batches), itemgetter("archive")):
        with _open_archive(archive) as file:
            for start, end, range_entries in _coalesce_ranges(entries, stretch_bytes):
                data = file.read_at(end - start, start)
                for entry in range_entries:
                    entry |= parse_record(
                        data[
                            entry["offset"]
                            - start : entry["offset"]
                            - start
                            + entry["length"]
                        ]
                    )
                yield pa.RecordBatch.from_pylist(range_entries, _RECORD_SCHEMA)


def _coalesce_ranges(
    entries: Iterable[dict], stretch_bytes: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Coalesce nearby entries, sorted by offset, into range reads. Yield the start, end and entries of each range."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        if range_entries and (
            entry["offset"] > end + _MAX_GAP_BYTES
            or entry["offset"] >= start + stretch_bytes
        ):
            yield start, end, range_entries
            range_entries = []
        if not range_entries:
            start = end = entry["offset"]
        range_entries.append(entry)
        end = max(end, entry["offset"] + entry["length"])
    yield start, end, range_entries
