"""Table load strategies. All are safe to rerun after a failure without losing or duplicating rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.columns import with_provenance, drop_provenance
from aquifold.operators.joins import (
    semi_join_null_safe,
    join_dimension,
    anti_join_null_safe,
)
from aquifold.sinks.catalog import CatalogSchema, CatalogTable
from aquifold.sinks.store import Store, StoredTable
from aquifold.workspace import materialize

log = logging.getLogger(__name__)

_CATALOG_PREFIX = "catalog:"


class Target(Protocol):
    """A writable table in a store, the session catalog or a database."""

    name: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> int: ...

    def replace(self, df: DataFrame) -> int: ...

    def stamp(self, comment: str) -> None: ...


class AuditFailedError(Exception):
    """Raised when staged data fails its audit and is not published."""


def open_table(
    spark: SparkSession,
    target: Target | str | None,
    name: str,
    partition_by: str | None = None,
    keys: Sequence[str] = (),
) -> Target:
    """Resolve a job's output table from ``target``: a table object, ``catalog:<schema>`` or a store path.

    Catalog tables are bucketed by ``keys``, the key columns used to load them.
    """
    if hasattr(target, "append"):
        return target
    if str(target).startswith(_CATALOG_PREFIX):
        return CatalogTable(
            spark, f"{target.removeprefix(_CATALOG_PREFIX)}.{name}", partition_by, keys
        )
    return Store(spark, target).table(name, partition_by)


def repartition_for_write(df: DataFrame, target: Target) -> DataFrame:
    """Rebalance by a stored table's partition column, so file count depends on data size rather than task count."""
    return (
        df.hint("rebalance", target.partition_by)
        if isinstance(target, StoredTable) and target.partition_by
        else df
    )


def _transaction_for(target: Target) -> AbstractContextManager:
    if isinstance(target, CatalogTable):
        return target.transaction()
    return (
        target.store.transaction() if isinstance(target, StoredTable) else nullcontext()
    )


def record_run(target: Target, inserted_count: int) -> int:
    """Log the inserted row count and, for a stored table, add it to the run history."""
    log.info("%s: %d rows inserted", target.name, inserted_count)
    if isinstance(target, StoredTable):
        target.log_run(inserted_count)
    return inserted_count


def reload_table(df: DataFrame, target: Target, source: str) -> DataFrame:
    """Overwrite the target with ``df`` plus source and load date columns, then read it back without those columns."""
    log.info(
        "%s: reloaded with %d rows",
        target.name,
        target.replace(with_provenance(df, source)),
    )
    return drop_provenance(target.read())


def append_newer(
    df: DataFrame,
    target: Target,
    time_col: str,
    *,
    floor: date | None = None,
    ceiling: date | None = None,
) -> int:
    """Append rows strictly after the target's watermark (its maximum ``time_col``) and update the table comment.

    A missing or empty target is loaded from ``floor``, inclusive. Rows after ``ceiling`` or with a null time are
    never loaded. Late-arriving rows are skipped; use :func:`append_missing` or :func:`upsert_by_key` to load them.
    A stored table caches its watermark, so it is not scanned unless another write has invalidated it.
    """
    event_time = F.col(time_col)
    is_stored_table = isinstance(target, StoredTable)
    observation = Observation()
    max_time = F.max(time_col).cast("string").alias("latest")
    watermark = target.noted_maximum(time_col) if is_stored_table else None
    if watermark is None and target.exists():
        watermark = target.read().agg(max_time).first().latest
    if watermark is not None:
        # Use a literal watermark so the filter can be pushed down to the source.
        load_filter = event_time > F.lit(watermark).cast(df.schema[time_col].dataType)
    else:
        load_filter = event_time.isNotNull() if floor is None else event_time >= floor
    if ceiling is not None:
        load_filter &= event_time <= ceiling
    with _transaction_for(target):
        inserted_count = record_run(
            target, target.append(df.where(load_filter).observe(observation, max_time))
        )
        if is_stored_table:
            target.note_maximum(
                time_col, observation.get["latest"] if inserted_count else watermark
            )
        if inserted_count:
            target.stamp(f"Updated on {date.today()}: {inserted_count} rows inserted")
    return inserted_count


def append_missing(
    df: DataFrame, target: Target, keys: Sequence[str], partitions: list | None = None
) -> int:
    """Append rows whose key is not in the target. Matching is null-safe, so reruns do not duplicate null keys."""
    with _transaction_for(target):
        return record_run(
            target,
            target.append(
                repartition_for_write(
                    filter_new_rows(df, target, keys, partitions), target
                )
            ),
        )


def filter_new_rows(
    df: DataFrame, target: Target, keys: Sequence[str], partitions: list | None = None
) -> DataFrame:
    """Return rows whose key is not in the target, or all rows if the target does not exist.

    Pass ``partitions`` to skip the scan that collects partition values. It must cover every row of ``df``.
    """
    if not target.exists():
        return df
    prune = _build_partition_filter(df, target, keys, partitions)
    if isinstance(target, CatalogTable) and target.is_bucketed_within(keys):
        return target.lacking(df, keys, prune)
    return anti_join_null_safe(df, prune(target.read()), keys)


def read_matching_partitions(
    df: DataFrame, target: Target, keys: Sequence[str]
) -> DataFrame:
    """Read the target, pruned to the partitions present in ``df`` if ``keys`` includes the partition column."""
    return _build_partition_filter(df, target, keys)(target.read())


def _build_partition_filter(
    df: DataFrame, target: Target, keys: Sequence[str], partitions: list | None = None
) -> Callable[[DataFrame], DataFrame]:
    partition_col = getattr(target, "partition_by", None)
    if partition_col not in keys:
        return lambda target_df: target_df
    values = (
        [value for (value,) in df.select(partition_col).distinct().collect()]
        if partitions is None
        else partitions
    )
    return lambda target_df: target_df.where(
        F.col(partition_col).isin(values)
        | (F.col(partition_col).isNull() & F.lit(None in values))
    )


def _rewrite_matching_files(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    rewrite: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the files containing keys from ``df`` with ``rewrite`` applied to their contents. It may add rows."""
    prune = _build_partition_filter(df, table, keys)
    matched_files = table.files_with(
        lambda target_df: semi_join_null_safe(prune(target_df), df, keys)
    )
    table.replace_files(
        repartition_for_write(rewrite(table.read(matched_files)), table), matched_files
    )


def replace_groups(
    df: DataFrame, table: StoredTable, groups_df: DataFrame, keys: Sequence[str]
) -> None:
    """Delete existing rows whose key is in ``groups_df`` and insert ``df``, which need not cover every group."""
    if table.exists():
        _rewrite_matching_files(
            table,
            groups_df,
            keys,
            lambda target_df: anti_join_null_safe(
                target_df, groups_df, keys
            ).unionByName(df),
        )
    else:
        table.replace(repartition_for_write(df, table))


def update_by_key(
    table: StoredTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    *,
    only_nulls: bool = False,
) -> None:
    """Update matching rows with the non-key values of ``updates_df``, including nulls. No rows are inserted.

    ``updates_df`` must have one row per key, and null keys never match. With ``only_nulls``, only nulls are filled.
    Only files with changed values are rewritten, so repeating an update is a no-op.
    """
    columns = [name for name in updates_df.columns if name not in keys]

    def with_updated_values(target_df: DataFrame) -> DataFrame:
        joined_df = join_dimension(
            target_df,
            updates_df,
            {key: key for key in keys},
            f"struct({', '.join(columns)}) AS _new",
        )
        sql_template = (
            "coalesce({0}, _new.{0}) AS {0}"
            if only_nulls
            else "IF(_new IS NULL, {0}, _new.{0}) AS {0}"
        )
        return joined_df.withColumn(
            "_values", F.expr(f"struct({', '.join(map(sql_template.format, columns))})")
        )

    prune = _build_partition_filter(updates_df, table, keys)
    is_changed = F.col("_new").isNotNull() & (F.col("_values") != F.struct(columns))
    if matched_files := table.files_with(
        lambda target_df: with_updated_values(prune(target_df)).where(is_changed)
    ):
        result_df = with_updated_values(table.read(matched_files)).withColumns(
            {name: F.col("_values")[name] for name in columns}
        )
        table.replace_files(
            repartition_for_write(result_df.drop("_new", "_values"), table),
            matched_files,
        )


def upsert_by_key(
    df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert ``df``, rewriting only the files that contain matching keys.

    By default, incoming rows replace existing rows with the same key. ``merge_fn(target_df, df)`` overrides this;
    it must return the full new contents of those files, including unchanged and inserted rows.
    """
    if not table.exists():
        table.replace(repartition_for_write(df, table))
        return
    df = materialize(df)

    def merge_rows(target_df: DataFrame) -> DataFrame:
        return (
            merge_fn(target_df, df)
            if merge_fn
            else anti_join_null_safe(target_df, df, keys).unionByName(df)
        )

    _rewrite_matching_files(table, df, keys, merge_rows)


def replace_where(df: DataFrame, table: StoredTable, predicate: Column) -> None:
    """Overwrite the rows matching ``predicate`` with ``df``, rewriting only the files that contain a match.

    Where the predicate is false or null, existing rows are kept and incoming rows ignored, so reruns are idempotent.
    """
    if not table.exists():
        table.replace(df.where(predicate))
        return
    matched_files = table.files_with(lambda target_df: target_df.where(predicate))
    table.replace_files(
        table.read(matched_files)
        .where(~predicate.eqNullSafe(True))
        .unionByName(df.where(predicate)),
        matched_files,
    )


def write_audit_publish(
    store: Store | CatalogSchema,
    writes: Sequence[Callable[[], object]],
    checks: Mapping[str, Callable[[], bool]],
) -> list:
    """Run ``writes``, run the named ``checks`` against the staged tables, and publish only if all checks pass."""
    with store.transaction():
        results = store.publish(*writes)
        failed_checks = [name for name, check in checks.items() if not check()]
        if failed_checks:
            raise AuditFailedError(
                f"nothing was published; failed: {', '.join(failed_checks)}"
            )
    return results


def load_or_compute(
    table: StoredTable, fingerprint: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result cached in ``table``, recomputing it unless the input ``fingerprint`` matches."""
    if table.comment != fingerprint:
        with table.store.transaction():
            table.replace(compute())
            table.stamp(fingerprint)
    return table.read()


def snapshot_tables(tables: Mapping[str, DataFrame], store: Store) -> None:
    """Atomically replace the entire contents of ``store`` with ``tables``."""
    with store.transaction():
        for name in store.names():
            store.withdraw(name)
        store.publish(
            *(partial(store.table(name).replace, df) for name, df in tables.items())
        )


def restore_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables of the latest committed snapshot at ``path``."""
    store = Store(spark, path)
    if not store.names():
        raise LookupError(f"no finished snapshot in {path}")
    return {name: store.table(name).read() for name in store.names()}
