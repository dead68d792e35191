"""Session catalog tables as load targets, with multi-table transactions.

Readers query a view. Each write is a *load*: a separate partition of a hidden Parquet backing table, which the view
exposes only after the commit. Readers therefore still see the previous rows if a write fails or is rolled back, and an
append copies no existing data. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aquifold.filesystem import FileSystem
from aquifold.functions.arguments import quote_identifier, sql_literal
from aquifold.operators.joins import semi_join_null_safe
from aquifold.operators.sets import require_same_schema
from aquifold.sinks.views import LOAD_COLUMN, Version, VersionedViews
from aquifold.workspace import new_shared_path, run_concurrently, target_partition_count

_SESSION_CATALOG = "spark_catalog"
_KEY_HASH = "_key_hash"
_MIN_BUCKETS = 4


def ensure_catalog_schema(spark: SparkSession, name: str | None = None) -> str:
    """Create the schema ``name`` if missing. Without a name, create a uniquely named one in the shared directory."""
    location = (
        "" if name else f"LOCATION {sql_literal(new_shared_path(spark, 'schema'))}"
    )
    name = name or f"water_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({sql_literal(name)}) {location}")
    return name


class CatalogSchema:
    """A schema with multi-table transactions. Without ``name``, a new schema is created in the shared directory."""

    def __init__(self, spark: SparkSession, name: str | None = None):
        self.spark = spark
        self.name = name or ensure_catalog_schema(spark)
        self._views = VersionedViews(spark, self.name)
        self._pending: dict[str, Version] | None = None
        self._undo: list[Callable[[], object]] = []

    @property
    def in_transaction(self) -> bool:
        return self._pending is not None

    def table(
        self, name: str, partition_by: str | None = None, bucket_by: Sequence[str] = ()
    ) -> CatalogTable:
        return CatalogTable(
            self.spark, f"{self.name}.{name}", partition_by, bucket_by, schema=self
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block together, unless it raises or calls :meth:`rollback`.

        Within the block, reads of this schema's tables see uncommitted writes. A nested block joins the outer one.
        """
        if self.in_transaction:
            yield
            return
        self._pending, self._undo = {}, []
        try:
            yield
        except BaseException:
            self.rollback()
            raise
        finally:
            changes, self._pending = self._pending, None
        if changes:
            self._views.commit(changes)

    def rollback(self) -> None:
        """Discard all writes made so far in the open transaction."""
        self._pending.clear()
        while self._undo:
            self._undo.pop()()

    def publish(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run writes to different tables concurrently in one transaction, and return their results."""
        with self.transaction():
            return run_concurrently(self.spark, *writes)

    def version(self, name: str) -> Version | None:
        """Return the table version visible to this writer. In a transaction, first recover any interrupted commit."""
        if not self.in_transaction:
            return self._views.current(name)
        if name not in self._pending:
            self._views.settle(name)
        return self._pending.get(name) or self._views.current(name)

    def stage(self, name: str, version: Version) -> None:
        with self.transaction():
            self._pending[name] = version

    def new_storage(self, name: str, version: Version, df: DataFrame) -> Version:
        """Create an empty backing table for the schema of ``df``, and return a version that points to it."""
        folder = FileSystem(self.spark, self._views.folder).draft_folder(
            self._views.folder, f"{name}_"
        )
        storage = f"{self._views.hidden_schema}.{folder.name}"
        columns = df.schema.toNullable().toDDL()
        layout = f"PARTITIONED BY ({', '.join(map(quote_identifier, filter(None, [LOAD_COLUMN, version.partition_by])))})"
        if version.bucket_by:
            columns += f", {_KEY_HASH} bigint"
            layout += f" CLUSTERED BY ({_KEY_HASH}) INTO {version.buckets} BUCKETS"
        location = f"LOCATION {sql_literal(folder.path)}"
        self.spark.sql(
            f"CREATE TABLE {storage} ({columns}, {LOAD_COLUMN} string) USING parquet {layout} {location}"
        )
        self._undo += folder.discard, partial(self.spark.sql, f"DROP TABLE {storage}")
        return replace(version, storage=storage)

    def new_load(self, version: Version) -> Version:
        """Return a copy of ``version`` with a new, empty load partition."""
        table_path = f"{self._views.folder}/{version.storage.rpartition('.')[2]}"
        folder = FileSystem(self.spark, table_path).draft_folder(
            table_path, f"{LOAD_COLUMN}="
        )
        self._undo.append(folder.discard)
        return replace(version, loads=[*version.loads, folder.name.partition("=")[2]])


class CatalogTable:
    """A catalog table with an optionally qualified name. Writes return the number of rows written.

    A new table is partitioned by ``partition_by`` and bucketed by ``bucket_by``; an existing one keeps its layout.
    ``buckets`` defaults to roughly the number of input files in the first load.

    A plain table created externally is appended to directly. Replacing it, or writing to it in a transaction, first
    migrates it to a versioned view. Tables outside the session catalog always keep their native format.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        schema: CatalogSchema | None = None,
    ):
        self.spark, self.name = spark, name
        qualifier, _, self._own_name = name.lower().rpartition(".")
        self._schema = schema or CatalogSchema(
            spark, qualifier or spark.catalog.currentDatabase()
        )
        self._layout = Version(
            {}, partition_by=partition_by, bucket_by=bucket_by, buckets=buckets or 0
        )
        self._is_elsewhere = (
            qualifier.rpartition(".")[0] or spark.catalog.currentCatalog()
        ) != _SESSION_CATALOG

    @property
    def _version(self) -> Version | None:
        return None if self._is_elsewhere else self._schema.version(self._own_name)

    @property
    def partition_by(self) -> str | None:
        return (self._version or self._layout).partition_by

    @property
    def comment(self) -> str | None:
        return (
            version.comment
            if (version := self._version)
            else self.spark.catalog.getTable(self.name).description
        )

    def exists(self) -> bool:
        return bool(self._version) or self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, including uncommitted changes when called within a transaction."""
        version = self._schema.in_transaction and self._version
        return (
            self.spark.sql(version.query()) if version else self.spark.table(self.name)
        )

    def transaction(self) -> AbstractContextManager:
        return nullcontext() if self._is_plain() else self._schema.transaction()

    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if it does not exist."""
        if self._is_plain():
            return _write_and_count(
                df,
                lambda observed_df: observed_df.write.saveAsTable(
                    self.name, mode="append"
                ),
            )
        with self._schema.transaction():
            if not (version := self._adopted_version()):
                return self.replace(df)
            require_same_schema(list(version.columns.items()), df.dtypes)
            return self._load(df, version)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may itself read from the table."""
        if self._is_elsewhere:
            return _write_and_count(
                df, lambda observed_df: observed_df.writeTo(self.name).createOrReplace()
            )
        with self._schema.transaction():
            layout = self._adopted_version() or self._layout
            if layout.bucket_by and not layout.buckets:
                num_buckets = min(
                    len(df.inputFiles()), target_partition_count(self.spark)
                )
                layout = replace(layout, buckets=max(num_buckets, _MIN_BUCKETS))
            return self._load(
                df,
                replace(
                    layout,
                    columns=dict(df.dtypes),
                    storage=None,
                    loads=(),
                    adopted=None,
                ),
            )

    def stamp(self, comment: str) -> None:
        if self._is_plain():
            self.spark.sql(f"COMMENT ON TABLE {self.name} IS {sql_literal(comment)}")
        else:
            self._schema.stage(
                self._own_name, replace(self._adopted_version(), comment=comment)
            )

    def is_bucketed_within(self, keys: Sequence[str]) -> bool:
        """Return whether the table is bucketed by a subset of ``keys``, so rows with equal keys share a bucket."""
        return bool(
            (version := self._version)
            and version.bucket_by
            and set(version.bucket_by) <= set(keys)
        )

    def lacking(
        self,
        df: DataFrame,
        keys: Sequence[str],
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the null-safe anti join of ``df`` against this bucketed table, after filtering it with ``prune``.

        The distinct incoming keys are shuffled to match the buckets, so no stored row is shuffled.
        """
        version = self._version
        key = F.struct(*map(quote_identifier, keys))
        stored = prune(self.spark.sql(version.query(_KEY_HASH))).select(
            _KEY_HASH, key.alias("_stored")
        )
        incoming_keys = (
            df.select(*keys)
            .distinct()
            .withColumn(_KEY_HASH, F.xxhash64(*version.bucket_by))
        )
        # Use between instead of equality, which would add equi-join keys that do not match the table's bucketing.
        missing_keys = incoming_keys.withColumnRenamed(_KEY_HASH, "_offered").join(
            stored,
            (F.col("_offered") == F.col(_KEY_HASH))
            & key.between(stored._stored, stored._stored),
            "left_anti",
        )
        return semi_join_null_safe(df, missing_keys, keys)

    def _is_plain(self) -> bool:
        if self._is_elsewhere or self._schema.in_transaction:
            return self._is_elsewhere
        with self._schema.transaction():
            return not self._version and self.exists()

    def _adopted_version(self) -> Version | None:
        if not self._version and self.exists():
            VersionedViews(self.spark, self._schema.name).adopt(self._own_name)
        return self._version

    def _load(self, df: DataFrame, version: Version) -> int:
        schema = self._schema
        version = schema.new_load(
            version
            if version.storage
            else schema.new_storage(self._own_name, version, df)
        )
        rebalance_cols = [version.partition_by] if version.partition_by else []
        if version.bucket_by:
            df = df.withColumn(_KEY_HASH, F.xxhash64(*version.bucket_by))
            df = df.withColumn("_bucket", F.pmod(F.hash(_KEY_HASH), version.buckets))
            rebalance_cols = [*rebalance_cols, "_bucket"]
        load_df = (
            df.hint("rebalance", *rebalance_cols) if rebalance_cols else df
        ).withColumn(LOAD_COLUMN, F.lit(version.loads[-1]))
        load_df = load_df.select(
            *map(quote_identifier, self.spark.table(version.storage).columns)
        )
        row_count = _write_and_count(
            load_df, lambda observed_df: observed_df.write.insertInto(version.storage)
        )
        schema.stage(self._own_name, version)
        return row_count


def _write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    observation = Observation()
    write(df.observe(observation, F.expr("count(*) AS rows")))
    return observation.get["rows"]
