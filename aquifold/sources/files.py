"""List and read raw files on the executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore. Ingestion must
account for every file, so this module uses PyArrow to access a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from aquifold.filesystem import FileSystem
from aquifold.workspace import materialize, target_partition_count

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_BYTES_PER_BATCH = 16 * 2**20


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def list_files(spark: SparkSession, root: str, shared_levels: int = 0) -> DataFrame:
    """Return a snapshot of the relative ``file_path``, ``size_bytes`` and ``modified_at`` of every file under ``root``.

    Directories in the first ``shared_levels`` levels are repartitioned so that their contents are listed in parallel.
    """
    location = FileSystem(spark, root).qualified(root)
    schema = from_arrow_schema(_LISTING_SCHEMA)
    entries = spark.createDataFrame(
        pa.Table.from_pylist([{"file_path": "", "is_folder": True}], _LISTING_SCHEMA)
    )
    for _ in range(shared_levels):
        entries = entries.mapInArrow(partial(_expand_folders, location, False), schema)
        entries = entries.repartition(target_partition_count(spark), "file_path")
    entries = entries.mapInArrow(partial(_expand_folders, location, True), schema)
    return materialize(entries.where("NOT is_folder").drop("is_folder"))


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read each ``file_path`` under ``root`` into a new binary ``content`` column."""
    spark = listing.sparkSession
    schema = StructType([*listing.schema, StructField("content", BinaryType())])
    read_partition = partial(_read_contents, FileSystem(spark, root).qualified(root))
    return listing.repartition(target_partition_count(spark), "file_path").mapInArrow(
        read_partition, schema
    )


def _expand_folders(
    location: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(location)
    for batch in batches:
        yield batch.filter(
            [not is_folder for is_folder in batch["is_folder"].to_pylist()]
        ).cast(_LISTING_SCHEMA)
        for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder), recursive=recursive)
            )
            entries = [
                (
                    posixpath.relpath(info.path, root),
                    info.size,
                    info.mtime,
                    not info.is_file,
                )
                for info in file_infos
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_LISTING_SCHEMA))
            )


def _read_contents(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(location)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
            with filesystem.open_input_file(f"{root}/{path}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
