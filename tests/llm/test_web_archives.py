from __future__ import annotations

import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from aquifold.catalogue import build_sql_query
from aquifold.llm.jobs import archived_pages, read_table
from aquifold.llm.warc_records import Capture, format_index_line, parse_index_line
from aquifold.llm.web_archives import (
    find_archives,
    read_indexes,
    read_records,
    resolve_revisits,
    write_archives,
)
from aquifold.llm.zip_directory import (
    read_data_offset,
    iter_member_lines,
    read_directory,
)
from tests.comparison import assert_rows_equal, connect_duckdb

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL that attempts header injection and a body that looks like a WARC record.
EDGE_CASE_PAGES = [
    (9, "http://example.org/b", "<p>same</p>"),
    (3, "http://example.org/é x\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/d", "WARC/1.1\r\n\r\n\x00🙂\r\n\r\n"),
    (7, "http://example.org/long", "long " * 1_000_000),
    (8, "http://example.org/twice", "twice"),
    (8, "http://example.org/twice", "twice"),
]


def build_third_party_archive(
    warc_method: int = zipfile.ZIP_STORED, indexed: bool = True
) -> bytes:
    """Build a WACZ archive as another tool might, with non-gzipped records and a deflated multi-member gzip index."""
    template = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:%d\r\nContent-Length: 6\r\n\r\nbody %d\r\n\r\n"
    records = [template % (n, n) for n in range(3)]
    buffer = io.BytesIO()
    size = len(records[0])
    entries = [
        json.dumps({"filename": "a.warc", "offset": str(n * size), "length": size})
        for n in range(3)
    ]
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06 is only part of this comment"
        archive.writestr("pages/é.jsonl", "{}")
        archive.writestr("archive/a.warc", b"".join(records), warc_method)
        if indexed:
            index = b"".join(
                gzip.compress(f"urn 2020 {entry}\n".encode()) for entry in entries
            )
            archive.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


@pytest.mark.parametrize("is_wide", [False, True])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, is_wide):
    if is_wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    content = build_third_party_archive()
    assert (b"PK\x06\x06" in content) == is_wide
    file = pa.BufferReader(content)
    pages, warc, index = read_directory(file)
    assert (pages.name, warc.name) == ("pages/é.jsonl", "archive/a.warc")
    assert file.read_at(warc.packed_size, read_data_offset(file, warc)).endswith(
        b"body 2\r\n\r\n"
    )
    assert [line[:8] for line in iter_member_lines(file, index)] == [
        b"urn 2020"
    ] * 3 + [b""]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"PK\x05\x06",
        build_third_party_archive()[:-50],
        build_third_party_archive()[10:],
    ],
    ids=len,
)
def test_rejects_corrupt_zip_directory(content):
    with pytest.raises(ValueError, match="ZIP"):
        read_directory(pa.BufferReader(content))


def test_finds_and_reads_third_party_archives(spark, tmp_path):
    Path(tmp_path, "a 100% crawl.wacz").write_bytes(build_third_party_archive())
    records = read_records(read_indexes(find_archives(spark, str(tmp_path))))
    assert_rows_equal(
        records.select("url", "payload"),
        [(f"urn:{n}", b"body %d" % n) for n in range(3)],
    )


@pytest.mark.parametrize(
    "options", [{"warc_method": zipfile.ZIP_DEFLATED}, {"indexed": False}], ids=str
)
def test_error_names_archive_that_does_not_support_range_reads(
    spark, tmp_path, options
):
    Path(tmp_path, "bad.wacz").write_bytes(build_third_party_archive(**options))
    with pytest.raises(PythonException, match="bad.wacz"):
        read_indexes(find_archives(spark, str(tmp_path))).collect()


def test_edge_case_pages_round_trip_through_valid_archives(frame, target):
    pages = frame(PAGES_SCHEMA, EDGE_CASE_PAGES).withColumns(
        {name: F.lit(1) for name in ("payload", "page", "content", "first")}
    )
    records = read_records(read_indexes(write_archives(pages.repartition(3), target)))
    payloads = records.where("record_type = 'response'").select("page_id", "payload")
    assert_rows_equal(
        payloads,
        [
            (page_id, (html or "").encode())
            for page_id, _, html in EDGE_CASE_PAGES
            if page_id not in (9, None, 5)
        ],
    )
    revisits = resolve_revisits(records).where("record_type = 'revisit'")
    assert_rows_equal(
        revisits.select("page_id", "payload_bytes", "refers_to"),
        [(9, 11, 3), (None, 11, 3), (5, 0, 4)],
    )

    for path in Path(target).iterdir():
        with zipfile.ZipFile(path) as archive:
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        write_archives(pages, target)


def test_small_payloads_are_not_deduplicated_and_single_archive_is_read_in_parallel(
    spark, target
):
    pages = spark.range(0, 300, numPartitions=1).selectExpr(
        "id AS page_id", "'urn:x' AS url", "'same' AS html"
    )
    entries = read_indexes(write_archives(pages, target, min_revisit_bytes=5))
    records = (
        read_records(entries, stretch_bytes=4_096)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.page_id for row in records if row.payload == b"same") == list(
        range(300)
    )
    assert (
        len({row.archive for row in records}) == 1 < len({row.task for row in records})
    )
    assert (
        read_records(entries.where(F.col("offset") == records[7].offset))
        .first()
        .page_id
        == records[7].page_id
    )


@given(st.text() | st.text().map("http://".__add__))
@example("!bad")
@example("http://example.!/")
def test_index_line_round_trips_for_any_url(url):
    line = format_index_line(
        Capture(1, url), "2020", filename="a.warc", offset=3, length=4
    )
    assert line.count("\n") == 1 and parse_index_line(line.encode()) == ("a.warc", 3, 4)


def test_rejects_index_with_missing_entry(frame, target):
    archives = write_archives(
        frame(PAGES_SCHEMA, [(1, "!bad", "x"), (2, "good", "x")]).coalesce(1), target
    )
    actual = resolve_revisits(read_records(read_indexes(archives)))
    assert_rows_equal(
        actual.select("page_id", "payload_bytes", "refers_to"),
        [(1, 1, None), (2, 1, 1)],
    )
    (path,) = Path(target).iterdir()
    path.write_bytes(path.read_bytes().replace(b"\ngood ", b"\n!ood "))
    with pytest.raises(PythonException, match="1 of 2 records"):
        read_indexes(archives).collect()


def test_empty_input_produces_no_archives(frame, target):
    assert (
        resolve_revisits(
            read_records(read_indexes(write_archives(frame(PAGES_SCHEMA, []), target)))
        ).collect()
        == []
    )


def test_archived_pages_job_matches_reference_sql(spark, tiny, tmp_path):
    pages = read_table(spark, tiny, "pages")
    duplicates = pages.selectExpr(
        "page_id + IF(page_id % 2 = 0, 5000, -5000)",
        "url",
        "IF(page_id > 3, html, NULL)",
    )
    pages.unionAll(duplicates).write.parquet(str(tmp_path / "pages.parquet"))
    with connect_duckdb(tmp_path) as connection:
        connection.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
            "pages"
        )
        assert_rows_equal(
            archived_pages(spark, str(tmp_path)),
            connection.sql(build_sql_query("archived_pages")).fetchall(),
        )
