"""A job's output directory, with atomic commits through a manifest.

Spark's built-in append and overwrite modes leave a table partially written when a job fails. Here every write
goes to a new Parquet directory, and a small manifest file then lists the directories that make up each table.
A failure before the manifest is written has no visible effect, and one manifest can commit several tables
atomically. Published directories are never modified or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquifold.filesystem import StagingDirectory, FileSystem
from aquifold.functions.arguments import quote_identifier
from aquifold.operators.sets import require_same_schema
from aquifold.workspace import (
    new_shared_path,
    run_concurrently,
    concurrent_output_writers,
)

MANIFESTS = "_manifests"
MANIFEST_NAME = "{:010d}.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_ID_PREFIX = "write_id="


class Store:
    """The latest published tables and exports under ``root``, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "store")
        self.files = FileSystem(spark, self.root)
        manifests = [
            name
            for name in self.files.names(f"{self.root}/{MANIFESTS}")
            if name.endswith(".json")
        ]
        self._version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self._entries: dict[str, dict] = (
            json.loads(self.files.read_text(self._manifest())) if manifests else {}
        )
        self._drafts: list[StagingDirectory] | None = None

    def table(
        self, name: str, partition_by: str | None = None, options: Mapping | None = None
    ) -> StoredTable:
        return StoredTable(self, name, partition_by, options)

    def names(self) -> list[str]:
        return sorted(self._entries)

    def entry(self, name: str) -> dict:
        """Return the manifest entry for a table, export or stream, or an empty dict if ``name`` is unknown."""
        return self._entries.get(name, {})

    def record(self, name: str, **metadata: Any) -> None:
        """Merge ``metadata`` into the manifest entry for ``name``."""
        with self.transaction():
            self._entries[name] = self.entry(name) | metadata

    def withdraw(self, name: str) -> None:
        """Remove ``name`` from the manifest without deleting its files."""
        with self.transaction():
            del self._entries[name]

    def folders(self, name: str) -> list[str]:
        """Return the data paths of a table or export. Partly replaced directories are listed as individual files."""
        entry = self._entries[name]
        return [
            f"{self.root}/{entry.get('home', name)}/{path}" for path in entry["folders"]
        ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it raises.

        Within the block, this store reads its own uncommitted writes. A nested transaction joins the outer one.
        """
        if self._drafts is not None:
            yield
            return
        old_entries, self._drafts = dict(self._entries), []
        try:
            yield
        except BaseException:
            for staging_dir in self._drafts:
                staging_dir.discard()
            raise
        finally:
            new_entries, self._entries, self._drafts = self._entries, old_entries, None
        if new_entries != old_entries:
            self.files.create_text(
                self._manifest(step=1), json.dumps(new_entries, indent=1)
            )
            self._version, self._entries = self._version + 1, new_entries

    def publish(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run writes to different tables concurrently in one transaction and return their results."""
        with self.transaction():
            return run_concurrently(self.spark, *writes)

    def draft(self, name: str) -> StagingDirectory:
        """Return a new staging directory for one write in the current transaction."""
        staging_dir = self.files.draft_folder(
            f"{self.root}/{name}", f"{_WRITE_ID_PREFIX}v{self._version + 1}-"
        )
        self._drafts.append(staging_dir)
        return staging_dir

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a staged copy of ``df`` for auditing. The copy is not visible to readers and is deleted on exit."""
        staging_dir = self.files.draft_folder(f"{self.root}/_staging", "rows-")
        try:
            df.write.parquet(staging_dir.path)
            yield self.spark.read.schema(df.schema).parquet(staging_dir.path)
        finally:
            staging_dir.discard()

    def _manifest(self, step: int = 0) -> str:
        return f"{self.root}/{MANIFESTS}/{MANIFEST_NAME.format(self._version + step)}"


class StoredTable:
    """A Parquet table in a store. Writes pass ``options`` to the Parquet writer and return the written row count."""

    def __init__(
        self,
        store: Store,
        name: str,
        partition_by: str | None,
        options: Mapping | None = None,
    ):
        self.store = store
        self.name = name
        self.partition_by = self._entry.get("partition_by", partition_by)
        self._options = options or {}

    @property
    def _entry(self) -> dict:
        return self.store.entry(self.name)

    @property
    def comment(self) -> str | None:
        return self._entry.get("comment")

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise LookupError(
                f"no table {self.name!r} is published in {self.store.root}"
            )
        return StructType.fromJson(self._entry["schema"])

    def exists(self) -> bool:
        return "schema" in self._entry

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``files``. Later writes do not affect it; filters prune partitions."""
        return self._scan(files).selectExpr(*map(quote_identifier, self.schema.names))

    def files_with(self, filter_fn: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Return the files containing rows that pass ``filter_fn``. Only the columns it references are read."""
        matched_df = filter_fn(
            self._scan().selectExpr(
                *map(quote_identifier, self.schema.names),
                "_metadata.file_path AS _file",
            )
        )
        paths = (
            unquote(path) for (path,) in matched_df.select("_file").distinct().collect()
        )
        return {
            _WRITE_ID_PREFIX + path.rpartition(f"/{_WRITE_ID_PREFIX}")[2]
            for path in paths
        }

    def append(self, df: DataFrame) -> int:
        """Append ``df``, creating the table if it does not exist."""
        return self.replace_partitions(df, ())

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may itself read from the table."""
        with self.store.transaction():
            row_count, new_paths = self._write(df)
            self._record(df, new_paths)
        return row_count

    def replace_partitions(
        self, df: DataFrame, values: Iterable[Any] | None = None
    ) -> int:
        """Drop the partitions with the given ``values`` (by default, those present in ``df``) and append ``df``.

        Other partitions are neither read nor rewritten.
        """
        if not self.exists():
            return self.replace(df)
        df = self._conformed(df)
        with self.store.transaction():
            row_count, new_paths = self._write(df)
            dropped_values = set(
                map(_parse_partition_value, new_paths)
                if values is None
                else map(_format_partition_value, values)
            )
            retained_paths = [
                path
                for path in self._entry["folders"]
                if _parse_partition_value(path) not in dropped_values
            ]
            self._record(df, retained_paths + new_paths)
        return row_count

    def replace_files(self, df: DataFrame, files: Collection[str]) -> int:
        """Replace ``files``, as returned by :meth:`files_with`, with ``df``. Other files are unchanged."""
        df, affected_dirs, existing_paths = (
            self._conformed(df),
            {file.rpartition("/")[0] for file in files},
            [],
        )
        for path in self._entry["folders"]:
            names = (
                self.store.files.names(f"{self.store.root}/{self.name}/{path}")
                if path in affected_dirs
                else []
            )
            existing_paths += [
                f"{path}/{name}" for name in names if name.endswith(".parquet")
            ] or [path]
        with self.store.transaction():
            row_count, new_paths = self._write(df)
            self._record(
                df, [path for path in existing_paths if path not in files] + new_paths
            )
        return row_count

    def stamp(self, comment: str) -> None:
        self.store.record(self.name, comment=comment)

    def log_run(self, inserted_count: int) -> None:
        """Append a record to the table's run history."""
        run = {
            "run": len(self.runs()) + 1,
            "loaded_on": date.today().isoformat(),
            "rows_inserted": inserted_count,
        }
        self.store.record(self.name, runs=[*self.runs(), run])

    def runs(self) -> list[dict]:
        """Return the run history, oldest first. Each record has ``run``, ``loaded_on`` and ``rows_inserted``."""
        return self._entry.get("runs", [])

    def note_maximum(self, column: str, value: str | None) -> None:
        """Cache a column's maximum value in the manifest as a string. The next write invalidates it."""
        self.store.record(self.name, maxima={column: value})

    def noted_maximum(self, column: str) -> str | None:
        return self._entry.get("maxima", {}).get(column)

    def _scan(self, files: Collection[str] | None = None) -> DataFrame:
        base_path = f"{self.store.root}/{self.name}"
        reader = self.store.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(
            *(
                f"{base_path}/{path}"
                for path in (self._entry["folders"] if files is None else files)
            )
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        require_same_schema(
            [(field.name, field.dataType.simpleString()) for field in self.schema],
            df.dtypes,
        )
        return (
            df
            if df.columns == self.schema.names
            else df.select(*map(quote_identifier, self.schema.names))
        )

    def _write(self, df: DataFrame) -> tuple[int, list[str]]:
        staging_dir = self.store.draft(self.name)
        observation = Observation()
        writer = df.observe(observation, F.expr("count(*) AS rows")).write.options(
            **self._options
        )
        with concurrent_output_writers(df.sparkSession):
            writer.parquet(staging_dir.path, partitionBy=self.partition_by)
        row_count = observation.get["rows"]
        if not self.partition_by:
            return row_count, [staging_dir.name] if row_count else []
        partitions = [
            name for name in self.store.files.names(staging_dir.path) if "=" in name
        ]
        return row_count, [
            f"{staging_dir.name}/{partition}" for partition in partitions
        ]

    def _record(self, df: DataFrame, paths: list[str]) -> None:
        schema = df.schema.toNullable().jsonValue()
        self.store.record(
            self.name,
            schema=schema,
            partition_by=self.partition_by,
            folders=paths,
            maxima={},
        )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2].partition("/")[0])


def _format_partition_value(value: Any) -> str:
    """Format a partition value as Spark does for directory names."""
    if value is None or value == "":
        return NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)
