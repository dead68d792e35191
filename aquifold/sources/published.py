"""Streaming source for a stored table, using the store's published versions as offsets.

Spark's file source cannot stream these tables, because their directories also contain in-progress writes and aborted
writes that will never be published. This source reads the manifests instead. A micro-batch consists of the files added
by a range of versions, so it contains only complete loads and returns the same rows when replayed after a restart.
Each file is read by one task. The store is accessed through PyArrow on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifold.filesystem import FileSystem
from aquifold.sinks.store import MANIFEST_NAME, MANIFESTS, NULL_PARTITION, StoredTable
from aquifold.sources.files import resolve_filesystem

_BYTES_PER_BATCH = 16 * 2**20


def stream_published(
    table: StoredTable, progress: str, files_per_batch: int, *, reread: bool = False
) -> DataFrame:
    """Stream each row of ``table`` once, in publication order.

    A micro-batch takes whole versions until it reaches ``files_per_batch`` files. ``progress`` is a directory dedicated
    to this stream, like its checkpoint. If rows already streamed are overwritten, the stream fails because it cannot
    retract them. With ``reread``, it emits the replacement rows instead, for jobs that tolerate duplicates.
    """
    spark = table.store.spark
    spark.dataSource.register(PublishedVersionsDataSource)
    options = {
        "root": table.store.files.qualified(table.store.root),
        "table": table.name,
        "progress": FileSystem(spark, progress).qualified(progress),
        "files_per_batch": files_per_batch,
        "reread": reread,
    }
    return (
        spark.readStream.format(PublishedVersionsDataSource.name())
        .schema(table.schema)
        .options(**options)
        .load()
    )


class PublishedVersionsDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "aquifold_published"

    def streamReader(self, schema: StructType) -> VersionStreamReader:
        return VersionStreamReader(self.options, schema)


class VersionStreamReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._options = dict(options)
        self._schema = to_arrow_schema(schema)

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        """Return the end offset of the next micro-batch. Versions that only changed other tables do not trigger one.

        Spark does not give a source its current offset after a restart, so each offset is persisted before it is returned.
        """
        last_offset = max(_list_file_numbers(self._options["progress"], ""), default=0)
        published_versions = _list_file_numbers(
            f"{self._options['root']}/{MANIFESTS}", ".json"
        )
        end_offset = last_offset
        previous_parts = self._parts(last_offset)
        file_count = 0
        for version in (
            number for number in published_versions if number > last_offset
        ):
            if (parts := self._parts(version)) != previous_parts:
                file_count += len(self._files(parts - previous_parts))
                end_offset, previous_parts = version, parts
            if file_count >= int(self._options["files_per_batch"]):
                break
        if end_offset > last_offset:
            filesystem, folder = resolve_filesystem(self._options["progress"])
            filesystem.create_dir(folder)
            filesystem.open_output_stream(f"{folder}/{end_offset}").close()
        return {"version": end_offset}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        start_parts = self._parts(start["version"])
        end_parts = self._parts(end["version"])
        if start_parts - end_parts and self._options["reread"] != "true":
            raise ValueError(
                f"rows of {self._options['table']} were replaced after version {start['version']}"
            )
        return [InputPartition(file) for file in self._files(end_parts - start_parts)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, folder = self._table_folder()
        partition_values = dict(
            segment.split("=", 1) for segment in partition.value.split("/")[1:-1]
        )
        with pq.ParquetFile(
            f"{folder}/{partition.value}",
            filesystem=filesystem,
            coerce_int96_timestamp_unit="us",
        ) as file:
            for group_index in range(file.num_row_groups):
                row_group = file.metadata.row_group(group_index)
                rows_per_batch = max(
                    row_group.num_rows
                    * _BYTES_PER_BATCH
                    // max(row_group.total_byte_size, 1),
                    1,
                )
                for batch in file.iter_batches(
                    min(rows_per_batch, 10_000), [group_index]
                ):
                    for name, raw_value in partition_values.items():
                        value = pa.scalar(
                            None if raw_value == NULL_PARTITION else unquote(raw_value),
                            pa.string(),
                        )
                        batch = batch.append_column(
                            unquote(name), pa.repeat(value, len(batch))
                        )
                    yield batch.select(self._schema.names).cast(self._schema)

    def _table_folder(self) -> tuple[fs.FileSystem, str]:
        return resolve_filesystem(f"{self._options['root']}/{self._options['table']}")

    def _parts(self, version: int) -> set[str]:
        """Return the directories and files that make up the table at ``version``."""
        if not version:
            return set()
        filesystem, root = resolve_filesystem(self._options["root"])
        with filesystem.open_input_stream(
            f"{root}/{MANIFESTS}/{MANIFEST_NAME.format(version)}"
        ) as manifest:
            return set(
                json.load(manifest).get(self._options["table"], {}).get("folders", ())
            )

    def _files(self, parts: set[str]) -> list[str]:
        (filesystem, folder), files = self._table_folder(), []
        for part in parts:
            listing = (
                []
                if part.endswith(".parquet")
                else filesystem.get_file_info(fs.FileSelector(f"{folder}/{part}"))
            )
            files += [f"{part}/{file.base_name}" for file in listing] or [part]
        return sorted(file for file in files if file.endswith(".parquet"))


def _list_file_numbers(folder: str, suffix: str) -> list[int]:
    filesystem, path = resolve_filesystem(folder)
    names = (
        file.base_name
        for file in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )
    return sorted(
        int(number) for name in names if (number := name.removesuffix(suffix)).isdigit()
    )
