"""Load each landed file into the table for its file family, and track the load status of every file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.sets import union_all
from aquifold.plans.groundwater.bulletins import (
    CUMULATIVE,
    MONTHLY,
    RATINGS_SHEET,
    build_bulletin_series,
)
from aquifold.plans.invertebrates import records
from aquifold.plans.invertebrates.records import INDICES, PRESSURES
from aquifold.sinks.store import Store
from aquifold.sources.deliveries import IS_LOCK_FILE, filter_usable_files
from aquifold.sources.workbooks import read_sheets
from aquifold.workspace import materialize

ROW_TABLES = ("delivered_indices", "delivered_pressures", "delivered_bulletins")
STATUS_TABLE = "delivery_statuses"

_STATUS_SQL = f"""CASE
    WHEN {IS_LOCK_FILE} THEN 'lock'
    WHEN family NOT IN {(INDICES, PRESSURES, CUMULATIVE, MONTHLY)} THEN 'other_family'
    WHEN error IS NOT NULL THEN 'unreadable'
    ELSE 'loaded'
END AS status"""


def load_files(
    files: DataFrame, store: Store, sites: DataFrame, codes: DataFrame
) -> None:
    """Append the rows from a batch of files, tagged with their ``file_path``, and record each file's status.

    Existing table data is not read. Files without a period load normally. The landing ``run`` is null if unknown.
    """
    files = materialize(
        files
        if "run" in files.columns
        else files.withColumn("run", F.lit(None).cast("int"))
    )
    workbooks = filter_usable_files(files, CUMULATIVE, MONTHLY).select(
        "file_path", "family", "period_start", "content"
    )
    ratings = materialize(read_sheets(workbooks, RATINGS_SHEET))
    pressures = records.label_pressure_results(
        records.join_labelled_sites(records.read_records(files, PRESSURES), sites),
        codes,
    )
    file_results = files.join(
        ratings.select("file_path", "error").dropna(), "file_path", "left"
    )
    outputs = (
        records.index_results(records.read_records(files, INDICES)).select(
            *records.INDEX_COLUMNS
        ),
        pressures.select("file_path", *records.PRESSURE_COLUMNS),
        build_bulletin_series(ratings, sites, codes),
        file_results.selectExpr(
            "file_path", "family", "period_start", "run", _STATUS_SQL
        ),
    )
    tables = map(store.table, (*ROW_TABLES, STATUS_TABLE))
    store.publish(*(partial(table.append, df) for table, df in zip(tables, outputs)))


def reconcile_files(store: Store) -> DataFrame:
    """Return each file's load status with its stored row count and distinct site count."""
    loaded_rows = union_all(
        *(
            store.table(name).read().select("file_path", "site_code")
            for name in ROW_TABLES
        )
    )
    counts = loaded_rows.groupBy("file_path").agg(
        F.expr("count(*) AS stored_rows"), F.expr("count(DISTINCT site_code) sites")
    )
    return (
        store.table(STATUS_TABLE)
        .read()
        .join(counts, "file_path", "left")
        .fillna(0, ["stored_rows", "sites"])
    )
