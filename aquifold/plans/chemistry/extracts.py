"""Ingest laboratory extracts: one folder per delivery date, each with semicolon-delimited files of analyses.

A folder is named ``2021-06-30`` or ``date_livraison=2021-06-30`` and is ingested as a unit. When its files change,
because one arrived late or was resent, it is ingested again and its partition is overwritten. Changes are detected
from file names, sizes and modification times, without reading the contents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquifold.operators.joins import anti_join_null_safe
from aquifold.operators.sets import union_all
from aquifold.sinks.loads import filter_new_rows, write_audit_publish
from aquifold.sinks.store import Store
from aquifold.sources.delimited import read_delimited
from aquifold.sources.files import list_files
from aquifold.sources.tables import SCHEMAS
from aquifold.workspace import checkpoint, materialize_with_metric

DELIVERY_DATE_COLUMN = "date_livraison"

# The glob for Spark's readers and the regex match the same files. Both exclude hidden files and lock files.
_EXTRACT_GLOB = "[^~._]*.{csv,csv.gz}"
_EXTRACT_PATH_PATTERN = (
    rf"\A(?:{DELIVERY_DATE_COLUMN}=)?(\d{{4}}-\d\d-\d\d)/[^~._/][^/]*\.csv(\.gz)?\z"
)


def ingest_extracts(folder: str, store: Store, **reading: object) -> list[int]:
    """Ingest the new and changed deliveries under ``folder``, and return the affected sampling years.

    Valid lines go to ``lab_analyses``, and malformed lines or lines without an ID to ``lab_rejected_lines``.
    ``lab_deliveries`` has one row per delivery, and ``lab_ignored_files`` lists the files that are not extracts.
    Deleting a folder does not remove its ingested data. Nothing is published if a line ID would be duplicated.
    ``reading`` holds options for :func:`read_delimited`.
    """
    delivery_date = F.regexp_extract("file_path", _EXTRACT_PATH_PATTERN, 1).try_cast(
        "date"
    )
    files = list_files(store.spark, folder, 1).withColumn(
        DELIVERY_DATE_COLUMN, delivery_date
    )
    deliveries_table = store.table("lab_deliveries")
    is_extract = F.col(DELIVERY_DATE_COLUMN).isNotNull() & (F.col("size_bytes") > 0)
    changed = filter_new_rows(
        _fingerprint_deliveries(files.where(is_extract)),
        deliveries_table,
        [DELIVERY_DATE_COLUMN, "listing"],
    )
    changed, days = materialize_with_metric(
        checkpoint, changed, f"collect_set({DELIVERY_DATE_COLUMN})"
    )
    if not days and not deliveries_table.exists():
        raise LookupError(
            f"no extract in {folder}; they belong in <yyyy-mm-dd>/<name>.csv"
        )
    with store.transaction():
        store.table("lab_ignored_files").replace(
            files.where(~is_extract).drop(DELIVERY_DATE_COLUMN)
        )
        if not days:
            return []
        return _replace_deliveries(
            partial(_read_lines, store, folder, reading), changed, days, store
        )


def summarize_deliveries(store: Store, standardized: DataFrame) -> DataFrame:
    """Return each delivery's sampling date range and its counts of rejected, incomplete, duplicate and kept lines."""
    kept_counts = standardized.groupBy(DELIVERY_DATE_COLUMN).agg(
        F.count("*").alias("kept")
    )
    delivery_stats = (
        store.table("lab_deliveries")
        .read()
        .join(kept_counts, DELIVERY_DATE_COLUMN, "left")
        .fillna(0, ["kept"])
    )
    outcome_exprs = (
        "rejected",
        "incomplete",
        "received - rejected - incomplete - kept AS repeated",
        "kept",
    )
    return delivery_stats.selectExpr(
        DELIVERY_DATE_COLUMN, "first_day", "last_day", "received", *outcome_exprs
    )


def _fingerprint_deliveries(files: DataFrame) -> DataFrame:
    fingerprint = F.bit_xor(F.xxhash64("file_path", "size_bytes", "modified_at"))
    return files.groupBy(DELIVERY_DATE_COLUMN).agg(
        F.count("*").alias("files"), fingerprint.alias("listing")
    )


def _read_lines(store: Store, folder: str, reading: dict, days: list) -> DataFrame:
    """Read all lines delivered on ``days``, adding ``file_path``, the delivery date and ``problem`` (null if valid)."""
    paths = [
        f"{folder}/{{{day},{DELIVERY_DATE_COLUMN}={day}}}/{_EXTRACT_GLOB}"
        for day in days
    ]
    file_schema = StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS["lab_analyses"])
            if field.name != DELIVERY_DATE_COLUMN
        ]
    )
    lines = read_delimited(
        store.spark,
        paths,
        file_schema.toDDL(),
        malformed="line",
        origin="file_path",
        lazy=True,
        **reading,
    )
    rejection_reason = F.expr(
        "CASE WHEN line IS NOT NULL THEN 'malformed' WHEN ligne_id IS NULL THEN 'unnumbered' END"
    )
    # This is evaluated per row, so parse only the end of the path.
    day = F.expr(
        "date(right(substring_index(substring_index(file_path, '/', -2), '/', 1), 10))"
    )
    return lines.withColumns({DELIVERY_DATE_COLUMN: day, "problem": rejection_reason})


def _compute_delivery_stats(lines: DataFrame) -> DataFrame:
    """Compute per-delivery statistics, pre-aggregating by year because ``collect_set`` over all lines would be slow."""
    yearly_aggs = (
        "count(*) AS lines",
        "count_if(resultat IS NULL OR date_prelevement IS NULL) AS incomplete",
        "min(date_prelevement) AS first_day",
        "max(date_prelevement) AS last_day",
        "min(ligne_id) AS first_line",
        "max(ligne_id) AS last_line",
    )
    valid_filter = "FILTER (WHERE problem IS NULL)"
    delivery_aggs = (
        "sum(lines) AS received",
        "sum(nvl2(problem, lines, 0)) AS rejected",
        "sum(nvl2(problem, 0, incomplete)) AS incomplete",
        f"min(first_day) {valid_filter} AS first_day",
        f"max(last_day) {valid_filter} AS last_day",
        f"collect_set(year) {valid_filter} AS years",
        f"min(first_line) {valid_filter} AS first_line",
        f"max(last_line) {valid_filter} AS last_line",
    )
    yearly_stats = lines.groupBy(
        DELIVERY_DATE_COLUMN, "problem", F.year("date_prelevement").alias("year")
    ).agg(*map(F.expr, yearly_aggs))
    return yearly_stats.groupBy(DELIVERY_DATE_COLUMN).agg(*map(F.expr, delivery_aggs))


def _replace_deliveries(
    read_lines: Callable[[list], DataFrame],
    fingerprints: DataFrame,
    days: list,
    store: Store,
) -> list[int]:
    """Overwrite the partitions for ``days`` and return the affected sampling years. Requires an open transaction.

    Valid lines are written as they are parsed. Only deliveries with rejected lines are read a second time.
    """
    analyses_table, rejected_table = (
        store.table(name, DELIVERY_DATE_COLUMN)
        for name in ("lab_analyses", "lab_rejected_lines")
    )
    deliveries_table = store.table("lab_deliveries")
    is_valid = F.col("problem").isNull()
    observation = Observation()
    lines = read_lines(days)
    observed_lines = lines.observe(
        observation,
        F.expr(f"collect_set(nvl2(problem, {DELIVERY_DATE_COLUMN}, NULL)) AS days"),
    )
    analyses_table.replace_partitions(
        observed_lines.where(is_valid).drop("file_path", "line", "problem"), days
    )
    rejected_table.replace_partitions(
        (
            read_lines(days_with_rejects).where(~is_valid)
            if (days_with_rejects := observation.get["days"])
            else lines.limit(0)
        ),
        days,
    )

    stored_lines = union_all(analyses_table.read(), rejected_table.read()).where(
        F.col(DELIVERY_DATE_COLUMN).isin(days)
    )
    new_stats = fingerprints.join(
        _compute_delivery_stats(stored_lines), DELIVERY_DATE_COLUMN, "left"
    ).fillna(0, ["received", "rejected", "incomplete"])
    new_stats, line_id_range = materialize_with_metric(
        checkpoint, new_stats, "array(min(first_line), max(last_line))"
    )
    existing_stats = (
        deliveries_table.read() if deliveries_table.exists() else new_stats.limit(0)
    )

    def line_ids_are_unique() -> bool:
        # Line IDs increase across deliveries, so this range predicate lets the scan skip earlier deliveries.
        in_range = analyses_table.read().where(
            F.col("ligne_id").between(*map(F.lit, line_id_range))
        )
        return in_range.groupBy("ligne_id").count().where("count > 1").isEmpty()

    write_audit_publish(
        store,
        [
            lambda: deliveries_table.replace(
                union_all(
                    anti_join_null_safe(
                        existing_stats, new_stats, [DELIVERY_DATE_COLUMN]
                    ),
                    new_stats,
                )
            )
        ],
        {"no line number occurs twice": line_ids_are_unique},
    )
    # Include the previous versions, since a year removed from a corrected delivery is also affected.
    delivery_versions = union_all(
        existing_stats.where(F.col(DELIVERY_DATE_COLUMN).isin(days)), new_stats
    )
    return (
        delivery_versions.select(F.explode("years").alias("year"))
        .agg(F.sort_array(F.collect_set("year")))
        .first()[0]
    )
